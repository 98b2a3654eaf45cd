"""A tiny hand-made airline with the edge cases the models must handle.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from skyledger.sources.catalog import Sources
from skyledger.sources.schemas import SOURCE_SCHEMAS

D = dt.date
T = dt.datetime

ROWS = {
    "airports": [
        ("AAA", "Alpha Intl", "Alpha City", "Xland", "UTC", 1.0, 2.0),
        ("BBB", "Béta Field", "Beta Town", "Yland", "UTC", 3.0, 4.0),
    ],
    "routes": [
        ("R1", "AAA", "BBB", "Domestic", 500, 60),
        ("R2", "BBB", "AAA", "International", 3000, 300),
        ("R3", "AAA", "ZZZ", "regional", 800, 90),  # unknown airport, odd spelling
        ("R4", "AAA", "BBB", "Regional", 1000, 120),  # no flights
        ("R5", "BBB", "AAA", "Domestic", 670, 60),  # half-cent navigation fee
    ],
    "aircraft_fleet": [("T1", "Maker", 100, 10, 0, 90, 2000, 4000, 500, 2015, 3)],
    "fuel_prices_monthly": [("2025-07", 0.80, 3.0)],
    "customers": [
        ("C1", "Ann", "Lee", "F", "1980-01-02", "Xland", "Alpha City", "Business", "Gold", D(2024, 1, 1), "Web"),
        ("C2", "Bob", None, "M", "02/03/1970", "Yland", "Beta Town", "Standard", None, D(2024, 2, 1), None),
        ("C3", "  CID ", "Ng", None, None, "Xland", "Alpha City", " business", "Silver", D(2024, 3, 1), "Web"),
        ("C4", "Dee", "Fox", "X", "1990-05-06 00:00:00", "Yland", "Beta Town", "Premium", "Silver", D(2024, 4, 1), "Web"),
    ],
    "flights": [
        ("F1", "HX1", "R1", D(2025, 7, 1), "08:00:00", "08:00:00", "09:00:00", "09:00:00", "T1", 100, "On Time", 0),
        ("F2", "HX1", "R1", D(2025, 7, 2), "08:00:00", "08:15:00", "09:00:00", "09:15:00", "T1", 100, "Delayed", 15),
        ("F3", "HX2", "R2", D(2025, 7, 3), "10:00:00", "10:16:00", "15:00:00", "15:16:00", "T1", 100, "Delayed", 16),
        ("F4", "HX2", "R2", D(2025, 8, 1), "10:00:00", None, "15:00:00", None, "T1", 100, "Cancelled", None),
        ("F5", "HX3", "R3", D(2025, 7, 5), "12:00:00", "12:00:00", "13:30:00", "13:30:00", "UNK", 50, "On Time", 0),
        ("F6", "HX4", "R5", D(2025, 7, 6), "23:00:00", "23:00:00", "00:00:00", "00:00:00", "T1", 1, "On Time", 0),
    ],
    "bookings": [
        ("B1", "C1", "F1", D(2025, 6, 1), "Economy", "Basic", "Web", "Flown", 100.0, 10.0, T(2025, 6, 1, 10)),
        ("B2", "C1", "F1", D(2025, 6, 2), "Economy", "Flex", "Web", "Confirmed", 150.0, 0.0, T(2025, 6, 2, 10)),
        ("B2", "C1", "F1", D(2025, 6, 2), "Business", "Flex", "Web", "Confirmed", 200.0, 0.0, T(2025, 6, 3, 10)),
        ("B2", "C1", "F1", D(2025, 6, 2), "Business", "Flex", "Web", "Confirmed", 200.0, 0.0, T(2025, 6, 3, 10)),
        ("B3", "C2", "F1", D(2025, 6, 5), "Economy", "Basic", "Mobile App", "Cancelled", 50.0, 0.0, T(2025, 6, 5, 10)),
        ("B4", "C3", "F4", D(2025, 6, 6), "Economy", "Standard", "Web", "Flown", 300.0, 0.0, T(2025, 6, 6, 10)),
        ("B5", "C9", "F99", D(2025, 6, 7), "Economy", "Basic", "Web", "Flown", 80.0, 0.0, T(2025, 6, 7, 10)),
    ],
    "ancillary_purchases": [
        ("P1", "B1", "I8", "lounge", "Lounge", 1, 10.0, 10.0),
        ("P1", "B1", "I8", "lounge", "Lounge", 1, 10.0, 10.0),
        ("P2", "B1", "I6", "meal", "Meal", 1, 5.0, 5.0),
        ("P3", "B7", "I3", "seat", "Seat", 1, 3.0, 3.0),
    ],
    "loyalty_transactions": [
        ("L1", "C1", D(2025, 7, 1), "Earn", 100, "B1", None),
        ("L1", "C1", D(2025, 7, 1), "Earn", 100, "B1", None),
        ("L2", "C1", D(2025, 7, 9), "Redeem", -40, None, "seat"),
        ("L3", "C1", D(2025, 7, 10), "Bonus", 5, None, None),
        ("L4", "C9", D(2025, 7, 11), "Earn", 10, "B5", None),
    ],
    "disruption_log": [
        ("D1", "F3", "Weather", "Storm", "Made up", None),
        ("D2", "F3", "Crew", "Late crew", "Made up", "Swap"),
        ("D3", "F4", "Technical", "Engine", "Made up", "Cancel"),
    ],
    "support_tickets": [
        ("K1", "C1", "B1", "F1", D(2025, 7, 2), D(2025, 7, 3), "Email", "Baggage", "High", "Closed", 24.0),
        ("K2", "C1", None, None, D(2025, 7, 4), None, "Chat", "Other", "Low", "Open", None),
    ],
    "customer_reviews": [
        ("V1", "B1", "C1", "F1", D(2025, 7, 3), 5, "Great,  \"smooth\"\tflight", "en", "punctuality;cabin-comfort"),
        ("V2", "B4", "C3", "F4", D(2025, 8, 3), 1, "Bag lost 100% _again_", "en", "baggage"),
        ("V3", "B5", "C9", "F99", D(2025, 7, 9), None, None, None, None),
        ("V4", "B1", "C1", "F3", D(2025, 7, 5), 3, "", "fr", "Value_for_money"),
    ],
}


def sources(spark) -> Sources:
    frames = {name: spark.createDataFrame(rows, SOURCE_SCHEMAS[name]) for name, rows in ROWS.items()}
    return Sources.from_frames(spark, frames)
