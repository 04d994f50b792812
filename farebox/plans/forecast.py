"""Hourly pickup demand per zone: fit on history, forecast the next week.

Model: for each zone and hour of the week, an expected count that blends
the zone's own average at that hour, recent weeks counting most, with its overall rate
shaped by the city-wide hour-of-week profile (pooling keeps sparse zones
from being driven by noise). The point forecast is the median of a Poisson
distribution with that mean, since the median minimises absolute error,
the error measure (weighted absolute percentage error) forecasts are
evaluated with.

Everything is an aggregation over the history; the forecast grid is
generated per zone (168 hours each) and joined to the model on
(zone, hour of week).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.time import hour_start, minutes_between, ntz

HOURS_PER_WEEK = 168


def hour_of_week(ts: Column) -> Column:
    """0 = Sunday 00:00 ... 167 = Saturday 23:00."""
    return ((F.dayofweek(ts) - 1) * 24 + F.hour(ts)).cast("int")


def poisson_median(mean: Column) -> Column:
    """Median of a Poisson distribution with the given mean (0 for a mean <= ln 2)."""
    approx = F.floor(mean + F.lit(1.0 / 3.0) - F.lit(0.02) / mean)
    return F.when(mean <= F.lit(0.6931471805599453), F.lit(0.0)).otherwise(
        F.greatest(approx, F.lit(0.0)).cast("double")
    )


def fit_demand_model(
    stg: DataFrame, train_end: str, half_life_weeks: float = 6.0, own_weight: float = 0.5
) -> DataFrame:
    """Expected pickups per (location_id, hour_of_week) from all trips before
    ``train_end`` (exclusive). A trip's weight halves with every ``half_life_weeks``
    of age, so the whole history counts and recent weeks count most."""
    end = ntz(dt.datetime.fromisoformat(train_end).isoformat(sep=" "))
    pickup = F.col("pickup_datetime")
    decay = 0.5 ** (1.0 / half_life_weeks)
    hist = stg.where((pickup < end) & F.col("pickup_location_id").isNotNull()).select(
        F.col("pickup_location_id").alias("location_id"),
        hour_of_week(pickup).alias("how"),
        F.floor((minutes_between(pickup, end) - 1) / (7 * 24 * 60)).alias("age"),
    )
    weekly = hist.groupBy("location_id", "how", "age").agg(F.count(F.lit(1)).alias("n"))
    cell = weekly.groupBy("location_id", "how").agg(
        F.sum(F.col("n") * F.pow(F.lit(decay), "age")).alias("n"), F.max("age").alias("oldest")
    )
    # The weight of one hour of the week in all weeks since the first trip.
    weeks = (1 - F.pow(F.lit(decay), F.max(F.max("oldest")).over(Window.partitionBy()) + 1)) / (1 - decay)
    # Zone totals and the city-wide profile are aggregates of the cell sums.
    zone_rate = cell.groupBy("location_id").agg(F.sum("n").alias("zone_n"), weeks.alias("weeks")).select(
        "location_id", "weeks", (F.col("zone_n") / (F.col("weeks") * HOURS_PER_WEEK)).alias("zone_rate")
    )
    profile = cell.groupBy("how").agg(F.sum("n").alias("how_n"))
    profile = profile.select(
        "how",
        (F.col("how_n") * F.lit(float(HOURS_PER_WEEK)) / F.sum("how_n").over(Window.partitionBy())).alias("shape"),
    )
    grid = zone_rate.select(
        "location_id", "weeks", "zone_rate", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("how")
    )
    model = (
        grid.join(cell, ["location_id", "how"], "left")
        .join(F.broadcast(profile), "how", "left")
        .select(
            "location_id",
            "how",
            (F.coalesce(F.col("n"), F.lit(0.0)) / F.col("weeks")).alias("own_mean"),
            (F.col("zone_rate") * F.coalesce(F.col("shape"), F.lit(0.0))).alias("pooled_mean"),
        )
    )
    return model.withColumn(
        "expected",
        F.lit(own_weight) * F.col("own_mean") + F.lit(1.0 - own_weight) * F.col("pooled_mean"),
    )


def forecast_demand(
    model: DataFrame, zones: DataFrame, horizon_start: str, hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Predicted pickups for each zone in ``zones`` (column location_id) and each of
    the ``hours`` hours from ``horizon_start``."""
    start = dt.datetime.fromisoformat(horizon_start)
    last = start + dt.timedelta(hours=hours - 1)
    grid = zones.select(
        "location_id",
        F.explode(
            F.sequence(ntz(start.isoformat(sep=" ")), ntz(last.isoformat(sep=" ")), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start"),
    ).withColumn("how", hour_of_week(F.col("hour_start")))
    joined = grid.join(model.select("location_id", "how", "expected"), ["location_id", "how"], "left")
    return joined.select(
        "location_id",
        "hour_start",
        poisson_median(F.coalesce(F.col("expected"), F.lit(0.0))).alias("predicted_trips"),
    )


def zones_active_in(stg: DataFrame, month_start: str, month_end: str) -> DataFrame:
    """Pickup zones with at least one staged trip in [month_start, month_end)."""
    pickup = F.col("pickup_datetime")
    return (
        stg.where((pickup >= ntz(month_start)) & (pickup < ntz(month_end)))
        .where(F.col("pickup_location_id").isNotNull())
        .select(F.col("pickup_location_id").alias("location_id"))
        .distinct()
    )


def wape(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Weighted absolute percentage error of a forecast against actual counts
    (location_id, hour_start, trips; absent = 0), as one row."""
    j = forecast.join(actual, ["location_id", "hour_start"], "left")
    a = F.coalesce(F.col("trips"), F.lit(0)).cast("double")
    return j.agg((F.sum(F.abs(F.col("predicted_trips") - a)) / F.sum(a)).alias("wape"))


def naive_last_week(actual: DataFrame, grid: DataFrame) -> DataFrame:
    """Baseline: each grid hour predicted by the same zone's count 168 hours before."""
    shifted = actual.select(
        "location_id",
        (F.col("hour_start") + F.expr("INTERVAL 7 DAYS")).alias("hour_start"),
        F.col("trips").cast("double").alias("predicted_trips"),
    )
    return grid.select("location_id", "hour_start").join(shifted, ["location_id", "hour_start"], "left").select(
        "location_id", "hour_start", F.coalesce(F.col("predicted_trips"), F.lit(0.0)).alias("predicted_trips")
    )


def hourly_actuals(stg: DataFrame) -> DataFrame:
    return (
        stg.where(F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("location_id"), hour_start(F.col("pickup_datetime")).alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
