"""Marts, file counts and the forecast on a few made-up trips, with results worked out by hand."""

import datetime as dt

from farebox.plans.audits import rows_for_file
from farebox.plans.forecast import fit_demand_model
from farebox.plans.marts import daily_summary, hourly_patterns, zone_analysis
from tests.rows import raw_rows

TRIPS = [
    {},  # 161 to 236: 3.22 km, 15 min, $14, tip 20 percent
    {  # within one zone: 1.61 km, 20 min, $15, cash
        "dolocationid": 161,
        "tpep_dropoff_datetime": dt.datetime(2024, 1, 8, 8, 20, 0),
        "trip_distance": 1.0,
        "passenger_count": 2.0,
        "payment_type": 2,
        "tip_amount": 0.0,
        "fare_amount": 15.0,
        "total_amount": 20.0,
    },
    {"pulocationid": 236, "dolocationid": None},
    {"pulocationid": 999, "dolocationid": 161},  # a zone that the zone table lacks
]


def test_repeated_file_names_count_once(spark):
    name = "yellow_tripdata_2024-01.parquet"
    assert [tuple(r) for r in rows_for_file(raw_rows(spark, TRIPS), [name, name]).collect()] == [(name, 4)]
