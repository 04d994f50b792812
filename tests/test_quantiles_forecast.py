"""Approximate quantiles against exact ranks, and the demand forecast against
a same-hour-last-week baseline on held-out hours."""

from pyspark.sql import functions as F
from farebox.plans import forecast
from farebox.session import read_raw


def test_cutoff_percentiles(spark, data_root):
    from farebox.plans.audits import trip_cutoff_percentiles

    raw = read_raw(spark, f"{data_root}/sf0.01/raw_trips.parquet")
    rows = trip_cutoff_percentiles(raw).collect()
    assert rows and all(r.p50_km <= r.p95_km <= r.p99_km and r.p50_minutes <= r.p99_minutes for r in rows)
    assert all(0.0 <= r.over_km_pct <= 100.0 for r in rows)


def test_cutoff_percentiles_rank_error(spark, data_root):
    from farebox.functions.time import minutes_between, ntz
    from farebox.plans.audits import trip_cutoff_percentiles

    raw = read_raw(spark, f"{data_root}/sf0.01/raw_trips.parquet")
    est = trip_cutoff_percentiles(raw).withColumnRenamed("pickup_month", "m")
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    rows = raw.where(
        p.between(ntz("2024-01-01 00:00:00"), ntz("2025-12-31 00:00:00")) & (d > p) & (F.col("trip_distance") > 0)
    ).select(
        F.trunc(F.to_date(p), "month").alias("pickup_month"),
        (F.col("trip_distance") * 1.60934).alias("km"),
        minutes_between(p, d).cast("double").alias("minutes"),
    )
    j = rows.join(est, rows.pickup_month == est.m)
    conds = []
    for col, q in [("km", 0.99), ("minutes", 0.99), ("km", 0.5), ("minutes", 0.5)]:
        e = F.col(f"p{round(q * 100):02d}_{col}")
        conds += [
            F.count_if(F.col(col) <= e) / F.count(F.lit(1)) >= q - 0.01,
            F.count_if(F.col(col) < e) / F.count(F.lit(1)) <= q + 0.01,
        ]
    per = j.groupBy("pickup_month").agg(*[c.alias(f"c{i}") for i, c in enumerate(conds)])
    assert per.where(~F.expr(" AND ".join(f"c{i}" for i in range(len(conds))))).count() == 0
    assert per.count() == est.count()
