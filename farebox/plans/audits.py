"""Audits of the raw load: rejects, profiles, lineage and repeated trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox import rules as R
from farebox.functions.rounding import pct_rounded
from farebox.functions.time import file_month, minutes_between, ntz
from farebox.operators.dedup import copies_per_key
from farebox.plans import sqltext as Q
from farebox.operators.validity import invalid_trips, is_valid, reasons_column, valid_trips
from farebox.schemas import LOADED_AT, NUMERIC_RAW_COLUMNS, RAW_COLUMNS, SOURCE_FILE, TRIP_KEY


def quarantine_invalid_trips(raw: DataFrame, rules: R.TripRules = R.DEFAULT_RULES) -> DataFrame:
    """Every raw row failing a rule, unchanged, with the list of failed rules."""
    return invalid_trips(raw.select(*RAW_COLUMNS), rules)


def vendor_reject_rates(raw: DataFrame, rules: R.TripRules = R.DEFAULT_RULES) -> DataFrame:
    """Raw, valid and rejected rows per vendor and file month."""
    agg = raw.groupBy("vendorid", file_month(F.col(SOURCE_FILE)).alias("file_month")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_valid(rules)).alias("valid_rows")
    )
    rejected = F.col("raw_rows") - F.col("valid_rows")
    return agg.select(
        "vendorid",
        "file_month",
        "raw_rows",
        "valid_rows",
        rejected.alias("rejected_rows"),
        pct_rounded(rejected, F.col("raw_rows")).alias("reject_pct"),
    )


def raw_column_profile(raw: DataFrame, columns: Sequence[str] = NUMERIC_RAW_COLUMNS) -> DataFrame:
    """Per source file and numeric column: NULL-or-NaN rows, min, max, negatives, zeros.

    One aggregation computes all statistics of all columns; the wide row is
    then unfolded into one row per column.
    """
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        missing = v.isNull() | F.isnan(v)
        present = F.when(~missing, v)
        aggs += [
            F.count_if(missing).alias(f"{c}__nulls"),
            F.min(present).alias(f"{c}__min"),
            F.max(present).alias(f"{c}__max"),
            F.count_if(present < 0).alias(f"{c}__neg"),
            F.count_if(present == 0).alias(f"{c}__zero"),
        ]
    wide = raw.groupBy(SOURCE_FILE).agg(*aggs)
    stats = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__nulls").alias("null_rows"),
                    F.col(f"{c}__min").alias("min_value"),
                    F.col(f"{c}__max").alias("max_value"),
                    F.col(f"{c}__neg").alias("negative_rows"),
                    F.col(f"{c}__zero").alias("zero_rows"),
                )
                for c in columns
            ]
        )
    ).alias("s")
    return wide.select(F.col(SOURCE_FILE).alias("source_file"), stats).select("source_file", "s.*")


def load_audit_by_file(raw: DataFrame) -> DataFrame:
    """Rows, loads, load times, pickup range and rows outside the named month, per file.

    Two aggregation steps: per (file, load time) first, which leaves a handful
    of rows per file, then per file; the number of loads is the number of
    first-step rows, so no distinct aggregate is needed.
    """
    pickup = F.col("tpep_pickup_datetime")
    fm = file_month(F.col(SOURCE_FILE))
    month_start = fm.cast("timestamp_ntz")
    month_end = F.add_months(fm, 1).cast("timestamp_ntz")
    inside = F.coalesce((pickup >= month_start) & (pickup < month_end), F.lit(False))
    per_load = raw.groupBy(SOURCE_FILE, LOADED_AT).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(pickup).alias("lo"),
        F.max(pickup).alias("hi"),
        F.count_if(~inside).alias("outside"),
    )
    return per_load.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("loads"),
        F.min(LOADED_AT).alias("first_loaded_at"),
        F.max(LOADED_AT).alias("last_loaded_at"),
        F.min("lo").alias("min_pickup"),
        F.max("hi").alias("max_pickup"),
        F.sum("outside").alias("rows_outside_month"),
    ).select(
        "source_file",
        "rows",
        "loads",
        "first_loaded_at",
        "last_loaded_at",
        "min_pickup",
        "max_pickup",
        file_month(F.col("source_file")).alias("file_month"),
        "rows_outside_month",
    )


def rejects_by_file_and_reason(raw: DataFrame, rules: R.TripRules = R.DEFAULT_RULES) -> DataFrame:
    """Rejected rows per (file, failed rule) against the file's total rows.

    Each raw row contributes one "all rows" entry plus one per failed rule;
    one aggregation counts both, and a window over the few aggregated rows of
    a file attaches its total.
    """
    entries = raw.select(
        F.col(SOURCE_FILE).alias("source_file"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), reasons_column(rules))).alias("reason"),
    )
    counted = entries.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n"))
    file_rows = F.max(F.when(F.col("reason").isNull(), F.col("n"))).over(
        Window.partitionBy("source_file")
    )
    return (
        counted.withColumn("file_rows", file_rows)
        .where(F.col("reason").isNotNull())
        .select(
            "source_file",
            "reason",
            F.col("n").alias("rejected_rows"),
            "file_rows",
            pct_rounded(F.col("n"), F.col("file_rows")).alias("rejected_pct"),
        )
    )


def monthly_file_names(first: str = "2024-01", last: str = "2025-12") -> list[str]:
    """``yellow_tripdata_YYYY-MM.parquet`` for every month from ``first`` to ``last``."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    names = []
    while (y, m) <= (ly, lm):
        names.append(f"yellow_tripdata_{y:04d}-{m:02d}.parquet")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return names


def rows_for_file(raw: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Raw rows whose source path contains each name, ignoring case, as plain text.

    Rows are first counted per distinct source path (a few per loaded file);
    only those path counts are matched against the names, inside one
    expression per path, so no join pairs rows with names.
    """
    names = list(dict.fromkeys(names if names is not None else monthly_file_names()))
    spark = raw.sparkSession
    per_path = raw.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("n"))
    wanted = F.array(*[F.lit(n) for n in names])
    path = F.lower(F.col(SOURCE_FILE))
    matched = per_path.select(
        F.explode(F.filter(wanted, lambda name: path.contains(F.lower(name)))).alias("file_name"), "n"
    )
    counts = matched.groupBy("file_name").agg(F.sum("n").alias("rows"))
    listed = spark.createDataFrame([(n,) for n in names], "file_name string")
    return listed.join(counts, "file_name", "left").select(
        "file_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def trip_cutoff_percentiles(
    raw: DataFrame,
    rules: R.TripRules = R.DEFAULT_RULES,
    quantiles: Sequence[float] = (0.5, 0.95, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Distance (km) and duration (minutes) percentiles of plausible raw trips per
    pickup month, with the share of them beyond the staging cut-offs.

    Plausible: pickup in the period, dropoff after pickup, positive distance.
    The staging limits (35 km, 75 minutes) were set near the 99th percentiles;
    this report shows whether new months still agree. Quantiles come from
    mergeable sketches, so no month is sorted or collected whole.
    """
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    km = F.col("trip_distance") * F.lit(R.KM_PER_MILE)
    minutes = minutes_between(pickup, dropoff)
    plausible = raw.where(
        pickup.between(ntz(rules.period_start), ntz(rules.period_end))
        & (dropoff > pickup)
        & (F.col("trip_distance") > 0)
    ).select(F.trunc(F.to_date(pickup), "month").alias("pickup_month"), km.alias("km"), minutes.cast("double").alias("minutes"))
    qs = list(quantiles)
    agg = plausible.groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("km", qs, accuracy).alias("kq"),
        F.percentile_approx("minutes", qs, accuracy).alias("mq"),
        F.count_if(F.col("km") > F.lit(float(rules.max_km))).alias("over_km"),
        F.count_if(F.col("minutes") > F.lit(float(rules.max_minutes))).alias("over_minutes"),
    )
    cols = ["pickup_month", "trips"]
    for i, q in enumerate(qs):
        tag = f"p{round(q * 100):02d}"
        cols += [F.col("kq")[i].alias(f"{tag}_km"), F.col("mq")[i].alias(f"{tag}_minutes")]
    return agg.select(
        *cols,
        pct_rounded(F.col("over_km"), F.col("trips")).alias("over_km_pct"),
        pct_rounded(F.col("over_minutes"), F.col("trips")).alias("over_minutes_pct"),
    )


LAG_EDGES_DAYS = (30, 60, 90, 365)


def late_row_lag_by_file(raw: DataFrame, edges: Sequence[int] = LAG_EDGES_DAYS) -> DataFrame:
    """How late rows arrive: per source file, the delay from pickup to load in days
    (largest and mean) and how many rows arrived more than each edge of days
    after their pickup. Rows without a pickup are counted apart.

    One hash aggregation per file; the delay is computed per row in
    microseconds of wall-clock time.
    """
    lag_days = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col(LOADED_AT)) / F.lit(
        86_400_000_000.0
    )
    return raw.groupBy(F.col(SOURCE_FILE).alias("source_file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("tpep_pickup_datetime").isNull()).alias("rows_without_pickup"),
        F.max(lag_days).alias("max_lag_days"),
        F.avg(lag_days).alias("mean_lag_days"),
        *[F.count_if(lag_days > F.lit(float(e))).alias(f"rows_over_{e}_days") for e in edges],
    )


def duplicate_trip_report(raw: DataFrame, rules: R.TripRules = R.DEFAULT_RULES) -> DataFrame:
    """Valid trip keys that arrived more than once: copies, loads, files and whether
    the copies differ."""
    valid = valid_trips(raw.select(*RAW_COLUMNS), rules)
    return copies_per_key(valid, TRIP_KEY, LOADED_AT, SOURCE_FILE)


# ---------------------------------------------------------------------------
# DuckDB restatements (test oracles) over ``raw_trips``.

_FILE_MONTH_SQL = (
    "CASE WHEN regexp_matches(_source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet$') "
    "THEN CAST(regexp_extract(_source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})[.]parquet$', 1) || '-01' AS DATE) END"
)

_REASON_TESTS = [
    ("out_of_period", "tpep_pickup_datetime BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'"),
    ("not_chronological", "tpep_dropoff_datetime > tpep_pickup_datetime"),
    ("bad_distance", "trip_distance > 0 AND trip_distance * 1.60934 <= 35"),
    ("too_long", "date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 75"),
    ("negative_amount", "fare_amount >= 0 AND total_amount >= 0"),
    ("bad_payment", "payment_type IN (1, 2, 3, 4, 5, 6)"),
]

_REASONS_SQL = (
    "list_filter([" + ", ".join(
        f"CASE WHEN coalesce({test}, false) THEN NULL ELSE '{name}' END" for name, test in _REASON_TESTS
    ) + "], lambda x: x IS NOT NULL)"
)

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT * FROM (SELECT *, {_REASONS_SQL} AS reasons FROM raw_trips) r WHERE len(reasons) > 0
"""

VENDOR_REJECT_RATES_SQL = f"""
SELECT vendorid, file_month, raw_rows, valid_rows, raw_rows - valid_rows AS rejected_rows,
  {Q.pct("raw_rows - valid_rows", "raw_rows")} AS reject_pct
FROM (SELECT vendorid, {_FILE_MONTH_SQL} AS file_month, count(*) AS raw_rows,
        count(*) FILTER (WHERE len({_REASONS_SQL}) = 0) AS valid_rows
      FROM raw_trips GROUP BY 1, 2) g
"""

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT _source_file AS source_file, '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL OR isnan(CAST({c} AS DOUBLE))) AS null_rows,
  min(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS min_value,
  max(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan(CAST({c} AS DOUBLE))) AS max_value,
  count(*) FILTER (WHERE {c} < 0) AS negative_rows,
  count(*) FILTER (WHERE {c} = 0) AS zero_rows
FROM raw_trips GROUP BY _source_file"""
    for c in NUMERIC_RAW_COLUMNS
)

LOAD_AUDIT_BY_FILE_SQL = f"""
SELECT _source_file AS source_file, count(*) AS rows, count(DISTINCT _loaded_at) AS loads,
  min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
  min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
  any_value({_FILE_MONTH_SQL}) AS file_month,
  count(*) FILTER (WHERE NOT coalesce(
      tpep_pickup_datetime >= CAST({_FILE_MONTH_SQL} AS TIMESTAMP)
      AND tpep_pickup_datetime < CAST({_FILE_MONTH_SQL} + INTERVAL 1 MONTH AS TIMESTAMP), false)) AS rows_outside_month
FROM raw_trips GROUP BY _source_file
"""

REJECTS_BY_FILE_AND_REASON_SQL = f"""
WITH r AS (SELECT _source_file, {_REASONS_SQL} AS reasons FROM raw_trips),
t AS (SELECT _source_file, count(*) AS file_rows FROM raw_trips GROUP BY 1),
x AS (SELECT _source_file, unnest(reasons) AS reason FROM r)
SELECT x._source_file AS source_file, reason, count(*) AS rejected_rows, any_value(t.file_rows) AS file_rows,
  {Q.pct("count(*)", "any_value(t.file_rows)")} AS rejected_pct
FROM x JOIN t USING (_source_file) GROUP BY 1, 2
"""

ROWS_FOR_FILE_SQL = (
    "WITH names(file_name) AS (VALUES "
    + ", ".join(f"('{n}')" for n in monthly_file_names())
    + ") SELECT file_name, (SELECT count(*) FROM raw_trips WHERE contains(lower(_source_file), lower(file_name))) AS rows FROM names"
)

VALID_TRIPS_SQL = f"SELECT * FROM raw_trips WHERE len({_REASONS_SQL}) = 0"

DUPLICATE_TRIP_REPORT_SQL = f"""
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount,
  count(*) AS copies, count(DISTINCT _loaded_at) AS loads, count(DISTINCT _source_file) AS files,
  count(DISTINCT ({", ".join(RAW_COLUMNS)})) > 1 AS values_differ
FROM ({VALID_TRIPS_SQL}) v
GROUP BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, fare_amount
HAVING count(*) > 1
"""

ROUTED_TRIPS_SQL = f"""
SELECT *, CASE WHEN len(reasons) = 0 THEN 'valid' ELSE 'rejected' END AS outcome
FROM (SELECT *, {_REASONS_SQL} AS reasons FROM raw_trips) r
"""

LATE_ROW_LAG_BY_FILE_SQL = """
SELECT _source_file AS source_file, count(*) AS rows,
  count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS rows_without_pickup,
  max(epoch_us(_loaded_at - tpep_pickup_datetime) / 86400000000.0) AS max_lag_days,
  avg(epoch_us(_loaded_at - tpep_pickup_datetime) / 86400000000.0) AS mean_lag_days,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE epoch_us(_loaded_at - tpep_pickup_datetime) / 86400000000.0 > {e}) AS rows_over_{e}_days"
    for e in LAG_EDGES_DAYS
) + """
FROM raw_trips GROUP BY _source_file
"""
