"""Data checks over staging, the marts and the raw load.

Each check returns its violating rows (no rows = pass); ``data_quality_report``
runs all of them, including those that pass, and returns one row per check.
Checks on a table are folded into as few passes as possible: all not-null
counts of a table come from one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import ntz
from farebox.operators.joins import broadcast_if_small
from farebox.operators.quality import null_counts, repeated_values, values_outside

# Columns each published table declares NOT NULL.
NOT_NULL_COLUMNS: dict[str, list[str]] = {
    "stg_yellow_trips": [
        "trip_id",
        "vendor_id",
        "pickup_location_id",
        "dropoff_location_id",
        "payment_type_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_date",
        "trip_distance_km",
        "trip_duration_minutes",
        "fare_amount",
        "total_amount",
        "_loaded_at",
        "_source_file",
    ],
    "daily_summary": ["pickup_month", "pickup_date", "pickup_day_of_week", "is_weekend", "total_trips"],
    "hourly_patterns": ["pickup_month", "pickup_hour", "is_weekend", "total_trips"],
    "zone_analysis": ["location_id", "trips_as_origin"],
}

ACCEPTED_PAYMENT_CODES = (1, 2, 3, 4, 5, 6)
LEADING_BOROUGH = "Manhattan"
TIP_FLOOR_PCT = 15.0
FRESHNESS_WARN_DAYS = 65


def _status(failing: Column) -> Column:
    return F.when(failing, F.lit("fail")).otherwise(F.lit("pass"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL counts for every declared not-null column, passing ones included."""
    parts = [null_counts(tables[name], name, cols) for name, cols in NOT_NULL_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", _status(F.col("null_rows") > 0))


def check_unique_keys(stg: DataFrame, zone: DataFrame) -> DataFrame:
    """Repeated non-NULL staged trip_id and zone-mart location_id values."""
    def rep(df, table, col):
        return repeated_values(df, [col], skip_nulls=True).select(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"),
            "occurrences",
        )

    return rep(stg, "stg_yellow_trips", "trip_id").unionByName(
        rep(zone, "zone_analysis", "location_id")
    )


def check_accepted_payment_codes(stg: DataFrame, accepted=ACCEPTED_PAYMENT_CODES) -> DataFrame:
    return values_outside(stg, "payment_type_id", accepted)


def check_daily_grain_unique(daily: DataFrame) -> DataFrame:
    """(pickup_date, pickup_borough) pairs repeated in the daily mart; NULL is a value."""
    return repeated_values(daily, ["pickup_date", "pickup_borough"], skip_nulls=False)


def check_no_negative_amounts(stg: DataFrame) -> DataFrame:
    return stg.where((F.col("fare_amount") < 0) | (F.col("total_amount") < 0)).select(
        "trip_id", "fare_amount", "total_amount"
    )


def check_rush_above_offpeak(hourly: DataFrame) -> DataFrame:
    """Weekday months whose rush-hour rows do not average more trips than off-peak rows."""
    by_month = (
        hourly.where(~F.col("is_weekend"))
        .groupBy("pickup_month")
        .agg(
            F.avg(F.when(F.col("is_rush_hour"), F.col("total_trips"))).alias("avg_rush_trips"),
            F.avg(F.when(~F.col("is_rush_hour"), F.col("total_trips"))).alias("avg_nonrush_trips"),
        )
    )
    return by_month.where(F.col("avg_rush_trips") <= F.col("avg_nonrush_trips"))


def check_zone_activity_coherent(zone: DataFrame) -> DataFrame:
    return zone.where(F.col("total_zone_activity") < F.col("trips_as_origin")).select(
        "location_id", "trips_as_origin", "total_zone_activity"
    )


def monthly_borough_rollup(daily: DataFrame) -> DataFrame:
    """The daily mart rolled up to (pickup_month, pickup_borough), NULL boroughs dropped.

    The tip rate is the unweighted mean of the daily rates, as the business
    checks read it.
    """
    weekend = F.col("is_weekend")
    return (
        daily.where(F.col("pickup_borough").isNotNull())
        .groupBy("pickup_month", "pickup_borough")
        .agg(
            F.sum("total_trips").alias("monthly_trips"),
            F.sum(F.when(~weekend, F.col("total_trips"))).alias("weekday_trips"),
            F.sum(F.when(weekend, F.col("total_trips"))).alias("weekend_trips"),
            F.avg("avg_tip_pct_card").alias("avg_daily_tip_pct_card"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def check_manhattan_busiest(daily: DataFrame, leader: str = LEADING_BOROUGH) -> DataFrame:
    """Months where ``leader`` is not strictly the busiest pickup borough.

    One pass over the monthly rollup: the leader's trips and the best other
    borough's trips are two conditional maxima, no self-join.
    """
    monthly = monthly_borough_rollup(daily)
    is_leader = F.col("pickup_borough") == leader
    per_month = monthly.groupBy("pickup_month").agg(
        F.max(F.when(is_leader, F.col("monthly_trips"))).alias("manhattan_trips"),
        F.max(F.when(~is_leader, F.col("monthly_trips"))).alias("max_other_borough_trips"),
    )
    return per_month.where(F.col("manhattan_trips") <= F.col("max_other_borough_trips"))


def check_weekday_exceeds_weekend(daily: DataFrame) -> DataFrame:
    """Months whose weekday trips do not exceed weekend trips (all boroughs)."""
    weekend = F.col("is_weekend")
    per_month = daily.groupBy("pickup_month").agg(
        F.sum(F.when(~weekend, F.col("total_trips"))).alias("weekday_trips"),
        F.sum(F.when(weekend, F.col("total_trips"))).alias("weekend_trips"),
    )
    return per_month.where(F.col("weekday_trips") <= F.col("weekend_trips"))


def check_manhattan_tip_floor(
    daily: DataFrame, borough: str = LEADING_BOROUGH, floor: float = TIP_FLOOR_PCT
) -> DataFrame:
    """Months whose mean of daily card tip rates in ``borough`` is below ``floor``."""
    per_month = (
        daily.where((F.col("pickup_borough") == borough) & F.col("avg_tip_pct_card").isNotNull())
        .groupBy("pickup_month")
        .agg(F.avg("avg_tip_pct_card").alias("monthly_avg_tip_pct"))
    )
    return per_month.where(F.col("monthly_avg_tip_pct") < F.lit(float(floor)))


def source_freshness(
    raw: DataFrame, as_of: str, warn_days: int = FRESHNESS_WARN_DAYS
) -> DataFrame:
    """Newest load time, its age in days at ``as_of`` and 'warn' when older than
    ``warn_days`` days. ``as_of`` is passed in, never read from the clock."""
    newest = F.max("_loaded_at")
    age_us = F.timestamp_diff("MICROSECOND", newest, ntz(as_of))
    return raw.agg(
        newest.alias("newest_loaded_at"),
        (age_us / F.lit(86_400_000_000.0)).alias("age_days"),
        F.when(
            newest.isNull() | (age_us > F.lit(warn_days * 86_400_000_000)), F.lit("warn")
        )
        .otherwise(F.lit("pass"))
        .alias("status"),
    )


def mart_reconciliation(
    stg: DataFrame, daily: DataFrame, hourly: DataFrame, zone: DataFrame
) -> DataFrame:
    """Trip totals of each mart against staging; difference 0 passes.

    The five totals are gathered as (name, value) rows of one union, folded
    into a single row and unfolded into one row per mart: no join needed.
    """
    totals = (
        stg.agg(F.count(F.lit(1)).alias("v")).select(F.lit("staged").alias("k"), "v")
        .unionByName(stg.agg(F.count("pickup_location_id").alias("v")).select(F.lit("staged_pickup").alias("k"), "v"))
        .unionByName(daily.agg(F.sum("total_trips").alias("v")).select(F.lit("daily_summary").alias("k"), "v"))
        .unionByName(hourly.agg(F.sum("total_trips").alias("v")).select(F.lit("hourly_patterns").alias("k"), "v"))
        .unionByName(zone.agg(F.sum("trips_as_origin").alias("v")).select(F.lit("zone_analysis").alias("k"), "v"))
    )

    def total(name: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("k") == name, F.col("v"))), F.lit(0)).cast("long")

    one = totals.agg(*[total(n).alias(n) for n in ["staged", "staged_pickup", "daily_summary", "hourly_patterns", "zone_analysis"]])
    rows = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("mart_name"), F.col(base).alias("staged_trips"), F.col(m).alias("mart_trips"))
                    for m, base in [
                        ("daily_summary", "staged"),
                        ("hourly_patterns", "staged"),
                        ("zone_analysis", "staged_pickup"),
                    ]
                ]
            )
        ).alias("r")
    ).select("r.*")
    return rows.select(
        "mart_name",
        "staged_trips",
        "mart_trips",
        (F.col("mart_trips") - F.col("staged_trips")).alias("difference"),
        _status(F.col("mart_trips") != F.col("staged_trips")).alias("status"),
    )


def zone_reference_check(stg: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged trips whose pickup or dropoff id is NULL or missing from the zone lookup.

    Trips are first counted per (side, id), so the anti-join sees one row per
    id, not per trip.
    """
    sides = stg.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("pickup_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_location_id").alias("location_id")),
            )
        ).alias("s")
    ).select("s.*")
    counted = sides.groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = broadcast_if_small(zones.select(F.col("locationid")))
    return counted.join(known, counted.location_id == known.locationid, "left_anti")


def _staging_row_checks(stg: DataFrame) -> DataFrame:
    """Not-null counts, negative amounts and offending payment codes of staging,
    all from one scan: (table_name, check_name, failures) rows."""
    pay = F.col("payment_type_id")
    bad_code = F.when(pay.isNotNull() & ~pay.isin(*ACCEPTED_PAYMENT_CODES), pay)
    cols = NOT_NULL_COLUMNS["stg_yellow_trips"]
    one = stg.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{i}") for i, c in enumerate(cols)],
        F.count_if((F.col("fare_amount") < 0) | (F.col("total_amount") < 0)).alias("negative"),
        F.count_distinct(bad_code).alias("bad_codes"),
    )
    entries = [(f"not_null:{c}", f"nn_{i}") for i, c in enumerate(cols)] + [
        ("accepted_values:payment_type_id", "bad_codes"),
        ("no_negative_amounts", "negative"),
    ]
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(check).alias("check_name"), F.col(col).cast("long").alias("failures"))
                    for check, col in entries
                ]
            )
        ).alias("e")
    ).select(F.lit("stg_yellow_trips").alias("table_name"), "e.check_name", "e.failures")


def _count_rows(df: DataFrame, table: str, check: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), "failures"
    )


def data_quality_report(
    raw: DataFrame,
    stg: DataFrame,
    daily: DataFrame,
    hourly: DataFrame,
    zone: DataFrame,
    as_of: str,
) -> DataFrame:
    """One row per check: table, check name, failures and pass / warn / fail."""
    tables = {
        "stg_yellow_trips": stg,
        "daily_summary": daily,
        "hourly_patterns": hourly,
        "zone_analysis": zone,
    }
    marts_only = {k: v for k, v in NOT_NULL_COLUMNS.items() if k != "stg_yellow_trips"}
    mart_nulls = [null_counts(tables[name], name, cols) for name, cols in marts_only.items()]
    parts: list[DataFrame] = [
        _staging_row_checks(stg),
        *[
            m.select(
                "table_name",
                F.concat(F.lit("not_null:"), F.col("column_name")).alias("check_name"),
                F.col("null_rows").alias("failures"),
            )
            for m in mart_nulls
        ],
        _count_rows(
            repeated_values(stg, ["trip_id"], skip_nulls=True), "stg_yellow_trips", "unique:trip_id"
        ),
        _count_rows(
            repeated_values(zone, ["location_id"], skip_nulls=True), "zone_analysis", "unique:location_id"
        ),
        _count_rows(
            check_daily_grain_unique(daily),
            "daily_summary",
            "unique_combination:pickup_date,pickup_borough",
        ),
        _count_rows(check_rush_above_offpeak(hourly), "hourly_patterns", "rush_above_offpeak"),
        _count_rows(check_zone_activity_coherent(zone), "zone_analysis", "zone_activity_coherent"),
        _count_rows(check_manhattan_busiest(daily), "daily_summary", "manhattan_busiest_borough"),
        _count_rows(check_weekday_exceeds_weekend(daily), "daily_summary", "weekday_exceeds_weekend"),
        _count_rows(check_manhattan_tip_floor(daily), "daily_summary", "manhattan_card_tips_floor"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.withColumn("status", _status(F.col("failures") > 0))
    fresh = source_freshness(raw, as_of).select(
        F.lit("raw_trips").alias("table_name"),
        F.lit("freshness").alias("check_name"),
        F.when(F.col("status") == "warn", F.lit(1)).otherwise(F.lit(0)).cast("long").alias("failures"),
        F.when(F.col("status") == "warn", F.lit("warn")).otherwise(F.lit("pass")).alias("status"),
    )
    return report.unionByName(fresh)


# ---------------------------------------------------------------------------
# The checks as DuckDB SQL over the tables ``raw_trips``, ``taxi_zones``, ``staged_trips``
# and the three marts.

_STG = "staged_trips"
_DAILY = "daily_summary"
_HOURLY = "hourly_patterns"
_ZONE = "zone_analysis"

CHECK_NOT_NULL_SQL = (
    "WITH stg AS (SELECT * FROM " + _STG + " s), daily AS (SELECT * FROM " + _DAILY
    + " d), hourly AS (SELECT * FROM " + _HOURLY + " h), zone AS (SELECT * FROM " + _ZONE
    + " z), counts AS ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {alias}"
        for t, alias in [
            ("stg_yellow_trips", "stg"),
            ("daily_summary", "daily"),
            ("hourly_patterns", "hourly"),
            ("zone_analysis", "zone"),
        ]
        for c in NOT_NULL_COLUMNS[t]
    )
    + ") SELECT table_name, column_name, null_rows, CASE WHEN null_rows = 0 THEN 'pass' ELSE 'fail' END AS status FROM counts"
)

CHECK_UNIQUE_KEYS_SQL = f"""
SELECT 'stg_yellow_trips' AS table_name, 'trip_id' AS column_name, trip_id AS value, count(*) AS occurrences
FROM {_STG} s WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'zone_analysis', 'location_id', CAST(location_id AS VARCHAR), count(*)
FROM {_ZONE} z WHERE location_id IS NOT NULL GROUP BY location_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_PAYMENT_CODES_SQL = f"""
SELECT payment_type_id, count(*) AS occurrences FROM {_STG} s
WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY payment_type_id
"""

CHECK_DAILY_GRAIN_UNIQUE_SQL = f"""
SELECT pickup_date, pickup_borough, count(*) AS occurrences FROM {_DAILY} d
GROUP BY pickup_date, pickup_borough HAVING count(*) > 1
"""

CHECK_NO_NEGATIVE_AMOUNTS_SQL = f"""
SELECT trip_id, fare_amount, total_amount FROM {_STG} s WHERE fare_amount < 0 OR total_amount < 0
"""

CHECK_ZONE_ACTIVITY_COHERENT_SQL = f"""
SELECT location_id, trips_as_origin, total_zone_activity FROM {_ZONE} z
WHERE total_zone_activity < trips_as_origin
"""

MONTHLY_BOROUGH_ROLLUP_SQL = f"""
SELECT pickup_month, pickup_borough,
  CAST(sum(total_trips) AS BIGINT) AS monthly_trips,
  CAST(sum(CASE WHEN NOT is_weekend THEN total_trips END) AS BIGINT) AS weekday_trips,
  CAST(sum(CASE WHEN is_weekend THEN total_trips END) AS BIGINT) AS weekend_trips,
  avg(avg_tip_pct_card) AS avg_daily_tip_pct_card,
  count(*) AS days
FROM {_DAILY} d WHERE pickup_borough IS NOT NULL
GROUP BY pickup_month, pickup_borough
"""


SOURCE_FRESHNESS_SQL = """
SELECT max(_loaded_at) AS newest_loaded_at,
  epoch_us(TIMESTAMP '2026-04-20 00:00:00' - max(_loaded_at)) / 86400000000.0 AS age_days,
  CASE WHEN max(_loaded_at) IS NULL OR max(_loaded_at) < TIMESTAMP '2026-04-20 00:00:00' - INTERVAL 65 DAY
       THEN 'warn' ELSE 'pass' END AS status
FROM raw_trips
"""

MART_RECONCILIATION_SQL = f"""
WITH s AS (SELECT count(*) AS all_rows, count(pickup_location_id) AS with_pickup FROM {_STG} x),
m AS (
  SELECT 'daily_summary' AS mart_name, CAST(sum(total_trips) AS BIGINT) AS mart_trips, false AS p FROM {_DAILY} d
  UNION ALL SELECT 'hourly_patterns', CAST(sum(total_trips) AS BIGINT), false FROM {_HOURLY} h
  UNION ALL SELECT 'zone_analysis', CAST(sum(trips_as_origin) AS BIGINT), true FROM {_ZONE} z
)
SELECT mart_name, CASE WHEN p THEN with_pickup ELSE all_rows END AS staged_trips, mart_trips,
  mart_trips - CASE WHEN p THEN with_pickup ELSE all_rows END AS difference,
  CASE WHEN mart_trips = CASE WHEN p THEN with_pickup ELSE all_rows END THEN 'pass' ELSE 'fail' END AS status
FROM m, s
"""

ZONE_REFERENCE_CHECK_SQL = f"""
WITH s AS (SELECT * FROM {_STG} x)
SELECT 'pickup' AS side, pickup_location_id AS location_id, count(*) AS trips FROM s
WHERE pickup_location_id IS NULL OR pickup_location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY pickup_location_id
UNION ALL
SELECT 'dropoff', dropoff_location_id, count(*) FROM s
WHERE dropoff_location_id IS NULL OR dropoff_location_id NOT IN (SELECT locationid FROM taxi_zones)
GROUP BY dropoff_location_id
"""
