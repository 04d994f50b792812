"""Cube, daily summaries, refunds and fee effect, each against a plain recomputation of
small made-up trips."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from farebox.plans import revenue, summaries

STAGED = (
    "pickup_date date, pickup_borough string, dropoff_borough string, time_of_day string, is_weekend boolean, payment_type_id long, "
    "fare_amount double, trip_distance_km double, trip_duration_minutes double, total_amount double, tip_percentage double"
)


def test_cube_equals_grouping_each_subset(spark):
    rng = random.Random(1)
    rows = [
        (dt.date(2024, rng.randint(1, 2), rng.randint(1, 3)), rng.choice(["A", "B", None]), rng.choice(["A", None]), rng.choice(["am", "pm"]),
         rng.random() < 0.5, rng.choice([1, 2]), rng.randint(3, 9) * 1.0, 2.0, rng.randint(1, 9) * 1.0, 10.0, rng.choice([0.0, 20.0]))
        for _ in range(80)
    ]
    want = defaultdict(list)
    for r in rows:
        values = dict(zip(summaries.DIMENSIONS, (r[0].replace(day=1), *r[1:6]), strict=True))
        for n in range(7):
            for subset in combinations(summaries.DIMENSIONS, n):
                want[",".join(subset), *(values[d] if d in subset else None for d in summaries.DIMENSIONS)].append(r)
    found = {tuple(r[:7]): r for r in summaries.dashboard_cube(spark.createDataFrame(rows, STAGED)).collect()}
    assert found.keys() == want.keys()
    for key, group in want.items():
        row, tips = found[key], [r[10] for r in group if r[5] == 1]
        assert (row.trips, row.active_days) == (len(group), len({r[0] for r in group}))
        assert row.total_revenue == 10 * len(group) and row.avg_fare == pytest.approx(sum(r[6] for r in group) / len(group))
        assert row.avg_tip_pct_card == (pytest.approx(sum(tips) / len(tips)) if tips else None)


def test_period_quantiles_stay_within_one_percent(spark):
    rng = random.Random(2)
    rows = []
    for day in range(120):
        for _ in range(rng.choice([1, 5, 900])):  # a fifth of the fares is one value
            fare = 70.0 if rng.random() < 0.2 else round(rng.lognormvariate(2.5, 0.7), 2)
            rows.append((dt.date(2024, 1, 1) + dt.timedelta(day), rng.choice(["A", None]), fare, float(rng.randint(1, 60))))
    trips = spark.createDataFrame(rows, "pickup_date date, pickup_borough string, fare_amount double, trip_duration_minutes double")
    daily = summaries.daily_value_summaries(trips)
    assert all(max(len(r.fares), len(r.minutes)) <= 400 for r in daily.collect())
    want = defaultdict(list)
    for day, borough, *values in rows:
        for period, month in (("month", day.month), ("quarter", (day.month - 1) // 3 * 3 + 1), ("year", 1)):
            want[period, dt.date(2024, month, 1), borough].append(values)
    found = summaries.quantiles_by_period(daily).collect()
    assert {tuple(r[:3]) for r in found} == want.keys() and len(found) == len(want)
    for r in found:
        group = want[tuple(r[:3])]
        assert r.trips == len(group)
        for at, q, estimate in ((0, 0.5, r.median_fare), (0, 0.95, r.p95_fare), (1, 0.5, r.median_duration_min), (1, 0.95, r.p95_duration_min)):
            values = [v[at] for v in group]
            assert estimate in values
            assert sum(v <= estimate for v in values) >= (q - 0.01) * len(values)
            assert sum(v < estimate for v in values) <= (q + 0.01) * len(values)


def test_fee_effect(spark):
    day = dt.date(2025, 3, 4)
    before = day - dt.timedelta(364)
    # Zone 1 is charged, zone 2 only half of the time; the last rows are outside the period.
    rows = [(1, day, 0.75, 20.0)] * 3 + [(1, before, 0.0, 10.0)] * 4 + [(2, day, 0.75, 10.0), (2, day, 0.0, None)]
    rows += [(None, before, 0.0, 10.0), (None, dt.date(2025, 1, 2), 0.0, 1.0), (1, dt.date(2025, 12, 31), 0.75, 1.0)]
    table = spark.createDataFrame(rows, "pickup_location_id long, pickup_date date, cbd_congestion_fee double, speed_kmh double")
    found = {r.pickup_month.month: tuple(r[1:]) for r in revenue.congestion_fee_effect(table).collect()}
    assert len(found) == 12
    assert found[3] == (4, 3, 1, 2, 10.0, 20.0, 10.0, 10.0, 0.375, 2.0)
    assert found[12] == (0, 0, 0, 0) + (None,) * 6
