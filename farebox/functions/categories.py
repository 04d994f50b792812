"""Dashboard buckets of staged trips. Upper edges are inclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox import rules as R


def bucket(col: Column, edges: Sequence[tuple[float, str]], overflow: str) -> Column:
    """Label of the first edge ``col`` does not exceed, else ``overflow`` (NULL too)."""
    out = None
    for edge, label in edges:
        out = F.when(col <= edge, label) if out is None else out.when(col <= edge, label)
    return out.otherwise(overflow)


def distance_category(km_rounded: Column) -> Column:
    return bucket(km_rounded, R.DISTANCE_BUCKETS, R.DISTANCE_OVERFLOW)


def duration_category(minutes: Column) -> Column:
    return bucket(minutes, R.DURATION_BUCKETS, R.DURATION_OVERFLOW)


def fare_category(fare: Column) -> Column:
    return bucket(fare, R.FARE_BUCKETS, R.FARE_OVERFLOW)


def speed_category(speed: Column) -> Column:
    return bucket(speed, R.SPEED_BUCKETS, R.SPEED_OVERFLOW)


def tip_category(payment: Column, tip_pct: Column) -> Column:
    """NULL unless a card trip; negative rates fall in the low bucket."""
    return (
        F.when(payment != R.CARD_PAYMENT, F.lit(None).cast("string"))
        .when(tip_pct.isNull() | (tip_pct == 0), R.TIP_NONE)
        .when(tip_pct <= 10, R.TIP_LOW)
        .when(tip_pct <= 20, R.TIP_STANDARD)
        .otherwise(R.TIP_GENEROUS)
    )


def party_size(passengers: Column) -> Column:
    return (
        F.when(passengers == 1, R.PARTY_SOLO)
        .when(passengers == 2, R.PARTY_PAIR)
        .when(passengers.between(3, 4), R.PARTY_SMALL)
        .when(passengers >= 5, R.PARTY_LARGE)
        .otherwise(R.PARTY_UNKNOWN)
    )
