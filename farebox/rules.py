"""Thresholds, codes and labels of the trip model, gathered in one place.

Every job takes a ``TripRules`` so a team can tune the cleaning without
touching code; the defaults are the published staging rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Miles to kilometres.
KM_PER_MILE = 1.60934

# Validity rule names, in the order a rejected row lists them.
REASONS: tuple[str, ...] = (
    "out_of_period",
    "not_chronological",
    "bad_distance",
    "too_long",
    "negative_amount",
    "bad_payment",
)

# Bucket edges (inclusive upper bounds) and labels; the last label takes the rest.
DISTANCE_BUCKETS = ((1, "0-1 km"), (5, "1-5 km"), (10, "5-10 km"), (20, "10-20 km"))
DISTANCE_OVERFLOW = "20+ km"
DURATION_BUCKETS = ((5, "0-5 min"), (15, "5-15 min"), (30, "15-30 min"), (60, "30-60 min"))
DURATION_OVERFLOW = "60+ min"
FARE_BUCKETS = ((10, "$0-10"), (25, "$10-25"), (50, "$25-50"), (100, "$50-100"))
FARE_OVERFLOW = "$100+"
SPEED_BUCKETS = ((10, "Crawl (0-10)"), (20, "Slow (10-20)"), (40, "Normal (20-40)"))
SPEED_OVERFLOW = "Fast (40+)"

# Card tip rate labels.
TIP_NONE = "No tip"
TIP_LOW = "Low (1-10%)"
TIP_STANDARD = "Standard (10-20%)"
TIP_GENEROUS = "Generous (20%+)"

# Party size labels.
PARTY_SOLO = "Solo"
PARTY_PAIR = "Pair"
PARTY_SMALL = "Small group (3-4)"
PARTY_LARGE = "Large group (5+)"
PARTY_UNKNOWN = "Unknown"

# Time-of-day labels by pickup hour.
EARLY_MORNING = "Early morning (5-8)"
MORNING = "Morning (8-12)"
AFTERNOON = "Afternoon (12-17)"
EVENING = "Evening (17-21)"
NIGHT = "Night (21-1)"
LATE_NIGHT = "Late night (1-5)"

# Rush hours, inclusive ranges, on every day of the week.
RUSH_HOURS = ((7, 9), (16, 19))

CARD_PAYMENT = 1
AIRPORT_SERVICE_ZONE = "Airports"


@dataclass(frozen=True)
class TripRules:
    """Staging validity rules. Timestamps are wall-clock text."""

    period_start: str = "2024-01-01 00:00:00"
    period_end: str = "2025-12-31 00:00:00"
    max_km: float = 35.0
    max_minutes: int = 75
    payment_codes: tuple[int, ...] = field(default=(1, 2, 3, 4, 5, 6))


DEFAULT_RULES = TripRules()
