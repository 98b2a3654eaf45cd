"""Streaming jobs: route-day revenue, daily review NPS and loyalty balances."""
