"""Loading drifting monthly files: conform, read, stamp, ingest once, resume."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from farebox.schemas import TRIP_COLUMNS
from farebox.sources import  zones
from tests.rows import raw_rows

LOADED_AT = "2026-04-20 06:00:00"


def write_file(df, folder, name):
    """Write ``df`` as the single Parquet file ``folder/name``."""
    tmp = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, name))


def landed(spark, folder):
    """An old-layout 2024 file and a new-layout 2025 file with an unknown column."""
    base = raw_rows(spark, [{}, {"vendorid": 2}, {"passenger_count": None}])
    old = base.select(
        F.col("vendorid").alias("VendorID"),
        *[F.col(c) for c in TRIP_COLUMNS[1:3]],
        F.col("passenger_count").cast("long").alias("passenger_count"),
        *[F.col(c) for c in TRIP_COLUMNS[4:19] if c not in ("pulocationid", "airport_fee")],
        F.col("pulocationid").alias("PULocationID"),
        F.col("airport_fee").alias("Airport_fee"),
    )
    new = base.select(*TRIP_COLUMNS, F.lit("x").alias("note")).withColumn("cbd_congestion_fee", F.lit(0.75))
    lan = os.path.join(folder, "yellow")
    os.makedirs(lan)
    write_file(old, lan, "yellow_tripdata_2024-06.parquet")
    write_file(new, lan, "yellow_tripdata_2025-01.parquet")
    return lan


LISTING = [
    ("landing/yellow/yellow_tripdata_2025-09.parquet", "yellow_tripdata_2025-09.parquet"),
    ("landing/yellow/yellow_tripdata_2025-12.parquet", "yellow_tripdata_2025-12.parquet"),
    ("landing/yellow/YELLOW_TRIPDATA_2025-12.PARQUET", "YELLOW_TRIPDATA_2025-12.PARQUET"),
    ("landing/yellow/yellow_tripdata_2025-13.parquet", "yellow_tripdata_2025-13.parquet"),
    ("landing/yellow/yellow_tripdata_2026-03.parquet.tmp", "yellow_tripdata_2026-03.parquet.tmp"),
    ("landing/yellow/archive/yellow_tripdata_2025-11.parquet", "yellow_tripdata_2025-11.parquet"),
    ("landing/green/green_tripdata_2025-11.parquet", "green_tripdata_2025-11.parquet"),
    ("landing/yellow/_SUCCESS", "_SUCCESS"),
]


def listing(spark):
    return spark.createDataFrame(
        [(p, n, 1, dt.datetime(2026, 1, 1)) for p, n in LISTING],
        "path string, file_name string, size_bytes bigint, modified_at timestamp_ntz",
    )


def test_zone_csv_round_trip(spark, scratch):
    # Zone names made up for the test: commas, slashes and non-ASCII letters.
    rows = [(1, "EWR", "Newark, Airport", "EWR"), (2, "N/A", "Crème/Brûlée", "N/A"), (3, "Unknown", "  spaced ", "Boro Zone")]
    df = spark.createDataFrame(rows, "locationid bigint, borough string, zone string, service_zone string")
    path = os.path.join(scratch, "zones")
    zones.write_zone_csv(df, path)
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == '"LocationID","Borough","Zone","service_zone"'
    back = sorted(tuple(r) for r in zones.read_zone_csv(spark, path).collect())
    assert back == rows
