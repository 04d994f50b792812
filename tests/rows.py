"""Small raw trip rows built by the tests; all values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from farebox.schemas import RAW_COLUMNS, RAW_SCHEMA

BASE = {
    "vendorid": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 8, 8, 0, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 8, 8, 15, 0),
    "passenger_count": 1.0,
    "trip_distance": 2.0,
    "ratecodeid": 1.0,
    "store_and_fwd_flag": "N",
    "pulocationid": 161,
    "dolocationid": 236,
    "payment_type": 1,
    "fare_amount": 14.0,
    "extra": 0.0,
    "mta_tax": 0.5,
    "tip_amount": 2.8,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 18.3,
    "congestion_surcharge": 0.0,
    "airport_fee": 0.0,
    "cbd_congestion_fee": None,
    "_loaded_at": dt.datetime(2024, 3, 15, 6, 0, 0),
    "_source_file": "yellow_tripdata_2024-01.parquet",
}

ZONES = [
    (1, "EWR", "Harbour Field", "EWR"),
    (132, "Queens", "North Runway", "Airports"),
    (138, "Queens", "Bay Runway", "Airports"),
    (161, "Manhattan", "Clock Square", "Yellow Zone"),
    (236, "Manhattan", "Mill Gardens", "Yellow Zone"),
    (264, "Unknown", "Unlisted", "N/A"),
    (265, "N/A", "Beyond the City", "N/A"),
]


def raw_rows(spark, changes: list[dict]):
    """One raw row per change dict, each the base row with those fields replaced."""
    rows = []
    for ch in changes:
        r = {**BASE, **ch}
        rows.append(tuple(r[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def zones(spark):
    return spark.createDataFrame(ZONES, "locationid bigint, borough string, zone string, service_zone string")
