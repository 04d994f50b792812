"""Row validity rules of staging, as NULL-safe boolean columns.

A NULL in any column a rule tests fails that rule. The same expressions drive
the clean filter, the quarantine with reasons and the reject audits, so every
view of "invalid" agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox import rules as R
from farebox.functions.measures import km
from farebox.functions.time import minutes_between, ntz


def _fails(passes: Column) -> Column:
    return ~F.coalesce(passes, F.lit(False))


def rule_failures(rules: R.TripRules = R.DEFAULT_RULES) -> dict[str, Column]:
    """Reason name -> column that is true when a raw row fails that rule."""
    pickup = F.col("tpep_pickup_datetime")
    dropoff = F.col("tpep_dropoff_datetime")
    dist = F.col("trip_distance")
    return {
        "out_of_period": _fails(pickup.between(ntz(rules.period_start), ntz(rules.period_end))),
        "not_chronological": _fails(dropoff > pickup),
        "bad_distance": _fails((dist > 0) & (km(dist) <= F.lit(float(rules.max_km)))),
        "too_long": _fails(minutes_between(pickup, dropoff) <= rules.max_minutes),
        "negative_amount": _fails((F.col("fare_amount") >= 0) & (F.col("total_amount") >= 0)),
        "bad_payment": _fails(F.col("payment_type").isin(*rules.payment_codes)),
    }


def is_valid(rules: R.TripRules = R.DEFAULT_RULES) -> Column:
    """True when a raw row passes every rule; never NULL."""
    failures = list(rule_failures(rules).values())
    any_fail = failures[0]
    for f in failures[1:]:
        any_fail = any_fail | f
    return ~any_fail


def valid_trips(raw: DataFrame, rules: R.TripRules = R.DEFAULT_RULES) -> DataFrame:
    """Raw rows passing every rule, unchanged, repeats kept.

    The period bounds are plain comparisons on the bare pickup column so the
    scan can skip row groups outside the period.
    """
    pickup = F.col("tpep_pickup_datetime")
    return raw.where(
        (pickup >= ntz(rules.period_start)) & (pickup <= ntz(rules.period_end))
    ).where(is_valid(rules))


def reasons_column(rules: R.TripRules = R.DEFAULT_RULES) -> Column:
    """Array of failed rule names in fixed order; empty for a valid row."""
    failures = rule_failures(rules)
    return F.array_compact(
        F.array(*[F.when(failures[name], F.lit(name)) for name in R.REASONS])
    )


def with_reasons(raw: DataFrame, rules: R.TripRules = R.DEFAULT_RULES) -> DataFrame:
    return raw.withColumn("reasons", reasons_column(rules))


def invalid_trips(raw: DataFrame, rules: R.TripRules = R.DEFAULT_RULES) -> DataFrame:
    """Raw rows failing at least one rule, with the list of failed rules."""
    return with_reasons(raw, rules).where(F.size("reasons") > 0)
