"""Revisions, build comparison, incidents, missing cabs, weather and trip durations,
each against a plain recomputation of small made-up trips."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import pytest

from farebox.jobs import estimate_trip_duration
from farebox.plans import demand, duration, history
from tests.rows import raw_rows

TRIP = "pickup_location_id long, dropoff_location_id long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"


def test_revisions_equal_a_replay_per_load(spark):
    rng = random.Random(3)
    loads = [dt.datetime(2024, m, 15) for m in (3, 4, 5, 6)]
    rows = []
    for _ in range(150):
        pickup = dt.datetime(2024, rng.choice([1, 2]), rng.randint(1, 4), 8)
        rows.append({"tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=9), "vendorid": rng.choice([1, 2, None]),
                     "total_amount": rng.choice([10.1, 20.2, 30.35, -1.0]), "_loaded_at": rng.choice(loads)})
    found = {(r.pickup_month, r.loaded_at): r for r in history.kpi_revisions_by_load(raw_rows(spark, rows + rows[:9])).collect()}
    valid = [r for r in rows if r["total_amount"] > 0]
    key = lambda r: (r["tpep_pickup_datetime"], r["vendorid"])
    expected = {}
    for month in (1, 2):
        mine = [r for r in valid if r["tpep_pickup_datetime"].month == month]
        for load in sorted({r["_loaded_at"] for r in mine}):
            newest = {}
            for r in sorted((r for r in mine if r["_loaded_at"] <= load), key=lambda r: (r["_loaded_at"], r["total_amount"])):
                newest[key(r)] = r["total_amount"]
            now, before = ({key(r) for r in mine if test(r["_loaded_at"])} for test in (load.__eq__, load.__gt__))
            expected[dt.date(2024, month, 1), load] = (len(newest), len(now - before), len(now & before), round(sum(newest.values()), 2), round(len(newest) / len(set(map(key, mine))), 9))
    assert {k: (r.trips, r.new_trips, r.reloaded_trips, r.total_revenue, round(r.complete_pct / 100, 9)) for k, r in found.items()} == expected


def test_builds_compared(spark):
    table = lambda rows: spark.createDataFrame(rows, "location_id long, trips long, zone string, fare double")
    old = table([(1, 5, "a", 2.0), (2, 6, None, None), (None, 7, "c", 1.0), (4, 1, "d", 1.0)])
    new = table([(1, 5, "b", 2.5), (2, 9, None, 3.0), (None, 4, None, 1.0), (5, 1, "e", 1.0), (6, 1, "f", 1.0)])
    keys = {"zone_analysis": ["location_id"]}
    compare = lambda a, b: [tuple(r)[1:] for r in history.compare_builds({"zone_analysis": a}, {"zone_analysis": b}, keys).collect()]
    assert compare(old, new) == [("trips", 1, 2, 3, 2, 3.0), ("zone", 1, 2, 3, 2, None), ("fare", 1, 2, 3, 2, 0.5)]
    assert compare(old, old) == [("trips", 0, 0, 4, 0, 0.0), ("zone", 0, 0, 4, 0, None), ("fare", 0, 0, 4, 0, 0.0)]


def test_incidents(spark):
    first = dt.date(2024, 1, 1)
    counts = {first + dt.timedelta(days=i): 40 if i % 7 else 80 for i in range(120)}
    for i, n in [(50, 0), (51, 10), (52, 19), (60, 21), (119, 3)]:  # the 60th is not low enough
        counts[first + dt.timedelta(days=i)] = n
    trips = spark.createDataFrame([(d,) for d, n in counts.items() for _ in range(n)], "pickup_date date")
    found = [tuple(r) for r in history.volume_incidents(trips, "2024-01-01", "2024-04-29").orderBy("start_date").collect()]
    day = lambda i: first + dt.timedelta(days=i)
    assert found == [(day(50), day(52), 3, 29, 120.0, 91.0), (day(119), day(119), 1, 3, 80.0, 77.0)]
    few = trips.sample(0.02, seed=1)  # chance dips of a few trips are no incident
    assert history.volume_incidents(few, "2024-01-01", "2024-04-29").count() == 0


def test_cabs_needed_equal_a_sweep(spark):
    rng = random.Random(8)
    midnight, rows = dt.datetime(2024, 5, 1), []
    for _ in range(400):
        start = midnight + dt.timedelta(seconds=rng.choice([0, 5, 86_399, 86_400, *range(0, 170_000, 9000)]))
        rows.append((rng.choice([1, 2, None]), rng.choice([1, 2, 3]), start, start + dt.timedelta(seconds=rng.choice([0, 5, 3600]))))
    events = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for a, b, start, end in rows:
        for zone, at, side in ((a, start, 0), (b, end, 1)):
            if zone is not None:
                events[zone, at.date()][at][side] += 1
    expected = {}
    for key, seconds in events.items():
        balance, most, at = 0, 0, None
        for second in sorted(seconds):
            balance += seconds[second][0] - seconds[second][1]
            if balance > most:
                most, at = balance, second
        expected[key] = (*map(sum, zip(*seconds.values())), most, at)
    found = demand.cabs_needed_by_zone_day(spark.createDataFrame(rows, TRIP)).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected


def test_weather_by_hand(spark):
    """Mondays at 8 and 9 in May: rain on the 6th at 8, dry on the 13th and 20th."""
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    weather = [(at(6, 8), "rain"), (at(13, 8), "dry"), (at(20, 8), "dry"), (at(6, 9), "dry"), (at(11, 8), "dry"), (at(13, 9), "rain")]
    trips = [("Queens", at(6, 8))] * 3 + [("Queens", at(13, 8))] * 4 + [("Queens", at(11, 8))] * 9 + [("Queens", at(7, 8))]
    trips += [(None, at(6, 8)), ("Bronx", at(6, 9)), ("Bronx", at(6, 9))]
    frame = spark.createDataFrame(trips, "pickup_borough string, pickup_datetime timestamp_ntz")
    found = demand.weather_demand_effect(frame, spark.createDataFrame(weather, "hour timestamp_ntz, weather string")).collect()
    assert {tuple(r) for r in found} == {
        ("Queens", "rain", 2, 3, 2.0, 1.5),  # 4 trips in 2 dry hours, and none at 9
        (None, "rain", 2, 1, 0.0, None),  # no trip in any dry hour
        ("Bronx", "rain", 2, 0, 2.0, 0.0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_durations_beat_the_median(spark, data_root, scale):
    minutes = "(unix_timestamp(date_trunc('minute', dropoff_datetime)) - unix_timestamp(date_trunc('minute', pickup_datetime))) / 60"
    estimated = estimate_trip_duration(spark, f"{data_root}/{scale}").selectExpr("estimated_minutes", f"{minutes} AS minutes").collect()
    usual = median(r.minutes for r in estimated)
    assert min(r.estimated_minutes for r in estimated) > 0
    assert sum(abs(r.estimated_minutes - r.minutes) for r in estimated) < 0.9 * sum(abs(usual - r.minutes) for r in estimated)


def test_duration_of_unseen_zones(spark):
    at = lambda m: dt.datetime(2024, 5, 1, 8, m)
    rows = [(1, 2, at(0), at(0), 10), (1, 2, at(1), at(1), 20), (2, 2, at(2), at(2), 12), (1, 9, dt.datetime(2025, 1, 1), at(2), 999)]
    trips = spark.createDataFrame(rows, f"{TRIP}, trip_duration_minutes int")
    model = duration.fit_duration_model(trips, "2024-06-01 00:00:00")
    assert 999 not in {r.location_id for r in model.collect()}
    unseen = spark.createDataFrame([(None, 77, at(0), at(0))], TRIP)
    assert [r.estimated_minutes for r in duration.estimate_durations(unseen, model).collect()] == [12.0]
    nothing = duration.fit_duration_model(trips, "2000-01-01 00:00:00")
    assert [r.estimated_minutes for r in duration.estimate_durations(unseen, nothing).collect()] == [1.0]
