"""Hand-computed answers for single changes to one base trip."""

import datetime as dt

import pytest

from farebox.operators.validity import valid_trips
from tests.rows import raw_rows


def t(h, m, s, day=8):
    return dt.datetime(2024, 1, day, h, m, s)


def test_null_in_tested_column_fails(spark):
    df = raw_rows(spark, [{"fare_amount": None}, {"tpep_dropoff_datetime": None}, {"trip_distance": None}, {}])
    assert valid_trips(df).count() == 1
