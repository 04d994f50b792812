"""Physical plan shape of staging, and results independent of partitioning."""

from farebox.plans.marts import daily_summary


def test_key_only_jobs_shuffle_only_the_trip_key(spark, data_root):
    import re

    from farebox import jobs

    for job in (jobs.zone_hourly_demand, jobs.low_volume_days, jobs.top_routes_by_month):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"tip_amount|_loaded_at|_source_file|airport_fee", plan)


def test_marts_shuffle_only_what_they_use(spark, data_root):
    import re

    from farebox import jobs

    plan = jobs.monthly_borough_rollup(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "total_amount" in plan
    assert not re.search(r"_source_file|airport_fee|store_and_fwd|mta_tax", plan)


def test_second_build_replaces_the_mart(spark, scratch):
    import datetime as dt

    from farebox import jobs
    from farebox.sources.versions import read_table
    from tests.rows import raw_rows, zones

    zones(spark).write.parquet(f"{scratch}/taxi_zones.parquet")
    for day in (4, 5):
        pickup = dt.datetime(2024, 3, day, 8)
        row = {"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=9)}
        raw_rows(spark, [row]).write.mode("overwrite").parquet(f"{scratch}/raw_trips.parquet")
        jobs.build_daily_summary(spark, scratch, warehouse=f"{scratch}/marts")
        stored = read_table(spark, f"{scratch}/marts", "daily_summary").collect()
        assert [(r.pickup_date, r.total_trips) for r in stored] == [(dt.date(2024, 3, day), 1)]
