"""Reusable DataFrame operators: change-feed versions, ranking, quantiles, rules."""
