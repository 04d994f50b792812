"""Every check flags corrupted input and passes clean input."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.plans import checks

DAILY_SCHEMA = (
    "pickup_month timestamp_ntz, pickup_date date, pickup_day_of_week int, is_weekend boolean, "
    "pickup_borough string, total_trips bigint, avg_tip_pct_card double"
)
M1 = dt.datetime(2024, 1, 1)
M2 = dt.datetime(2024, 2, 1)


def daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_not_null_counts_every_declared_column(spark):
    stg = spark.createDataFrame([(None, 1)], "trip_id string, vendor_id bigint")
    for c in checks.NOT_NULL_COLUMNS["stg_yellow_trips"]:
        if c not in stg.columns:
            stg = stg.withColumn(c, F.lit(1))
    tables = {"stg_yellow_trips": stg}
    for name, cols in checks.NOT_NULL_COLUMNS.items():
        if name != "stg_yellow_trips":
            tables[name] = spark.range(1).select(*[F.lit(1).alias(c) for c in cols])
    out = {(r.table_name, r.column_name): (r.null_rows, r.status) for r in checks.check_not_null(tables).collect()}
    assert len(out) == 25
    assert out[("stg_yellow_trips", "trip_id")] == (1, "fail")
    assert out[("stg_yellow_trips", "vendor_id")] == (0, "pass")


def test_unique_keys_and_payment_codes(spark):
    stg = spark.createDataFrame(
        [("a", 1), ("a", 7), (None, 2), (None, 2)], "trip_id string, payment_type_id bigint"
    )
    zone = spark.createDataFrame([(5,), (5,), (6,)], "location_id bigint")
    dup = {(r.table_name, r.value): r.occurrences for r in checks.check_unique_keys(stg, zone).collect()}
    assert dup == {("stg_yellow_trips", "a"): 2, ("zone_analysis", "5"): 2}
    bad = checks.check_accepted_payment_codes(stg).collect()
    assert [(r.payment_type_id, r.occurrences) for r in bad] == [(7, 1)]


def test_daily_grain_null_is_a_value(spark):
    d = daily(spark, [(M1, dt.date(2024, 1, 2), 2, False, None, 1, None)] * 2)
    assert checks.check_daily_grain_unique(d).count() == 1


def test_negative_amounts_and_zone_coherence(spark):
    stg = spark.createDataFrame([("x", -1.0, 5.0), ("y", 1.0, 2.0)], "trip_id string, fare_amount double, total_amount double")
    assert [r.trip_id for r in checks.check_no_negative_amounts(stg).collect()] == ["x"]
    zone = spark.createDataFrame([(1, 2, 1), (2, 2, 3)], "location_id bigint, trips_as_origin bigint, total_zone_activity bigint")
    assert [r.location_id for r in checks.check_zone_activity_coherent(zone).collect()] == [1]


def test_ties_fail_and_missing_side_passes(spark):
    hourly = spark.createDataFrame(
        [
            (dt.date(2024, 1, 1), False, True, 10),
            (dt.date(2024, 1, 1), False, False, 10),
            (dt.date(2024, 2, 1), False, True, 5),
        ],
        "pickup_month date, is_weekend boolean, is_rush_hour boolean, total_trips bigint",
    )
    assert [r.pickup_month for r in checks.check_rush_above_offpeak(hourly).collect()] == [dt.date(2024, 1, 1)]
    d = daily(
        spark,
        [
            (M1, dt.date(2024, 1, 1), 1, False, "Manhattan", 5, None),
            (M1, dt.date(2024, 1, 6), 6, True, "Queens", 5, None),
            (M2, dt.date(2024, 2, 5), 1, False, "Manhattan", 5, None),
        ],
    )
    assert [r.pickup_month for r in checks.check_manhattan_busiest(d).collect()] == [M1]
    assert [r.pickup_month for r in checks.check_weekday_exceeds_weekend(d).collect()] == [M1]


def test_tip_floor(spark):
    def rates(a, b):
        return daily(
            spark,
            [
                (M1, dt.date(2024, 1, 1), 1, False, "Manhattan", 1, a),
                (M1, dt.date(2024, 1, 2), 2, False, "Manhattan", 1, b),
            ],
        )

    assert checks.check_manhattan_tip_floor(rates(10.0, 19.0)).count() == 1
    assert checks.check_manhattan_tip_floor(rates(10.0, 20.0)).count() == 0


def test_freshness(spark):
    raw = spark.createDataFrame([(dt.datetime(2026, 2, 13),)], "_loaded_at timestamp_ntz")
    (stale,) = checks.source_freshness(raw, "2026-04-20 00:00:00").collect()
    assert stale.status == "warn" and stale.age_days == 66.0
    raw = spark.createDataFrame([(dt.datetime(2026, 2, 15),)], "_loaded_at timestamp_ntz")
    assert checks.source_freshness(raw, "2026-04-20 00:00:00").first().status == "pass"


def test_report_has_every_check(spark, data_root):
    from farebox import jobs

    rows = jobs.data_quality_report(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 36
    assert len({(r.table_name, r.check_name) for r in rows}) == 36
    fresh = [r for r in rows if r.check_name == "freshness"][0]
    assert fresh.status in ("pass", "warn")
    assert all(r.status == ("pass" if r.failures == 0 else ("warn" if r.check_name == "freshness" else "fail")) for r in rows)


def test_report_row_checks_flag_bad_staging_rows(spark):
    cols = checks.NOT_NULL_COLUMNS["stg_yellow_trips"]
    base = spark.range(4).select("id", *[F.lit(1).alias(c) for c in cols])
    stg = (
        base.withColumn("vendor_id", F.when(F.col("id") == 0, F.lit(None)).otherwise(F.lit(1)))
        .withColumn("payment_type_id", F.array(F.lit(7), F.lit(7), F.lit(9), F.lit(1))[F.col("id").cast("int") % 4])
        .withColumn("fare_amount", F.when(F.col("id") == 3, F.lit(-1.0)).otherwise(F.lit(5.0)))
        .withColumn("total_amount", F.lit(6.0))
    )
    got = {r.check_name: r.failures for r in checks._staging_row_checks(stg).collect()}
    assert got["not_null:vendor_id"] == 1
    assert got["not_null:trip_id"] == 0
    assert got["accepted_values:payment_type_id"] == 2
    assert got["no_negative_amounts"] == 1
    assert len(got) == len(cols) + 2
