"""What moves demand: cabs missing per zone, and the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cabs_needed_by_zone_day(trips: DataFrame) -> DataFrame:
    """The most empty cabs that each zone lacks on each day, and the earliest moment of it.

    A trip takes a cab out of its pickup zone and brings one into its dropoff zone; what
    counts is the largest excess of pickups over dropoffs since midnight. Events are first
    combined per second, so a zone's day has at most 86,400 rows however busy it is.
    ``trips`` needs both location ids and times; a NULL id gives no event.
    """
    event = lambda end, taken: F.struct(
        F.col(f"{end}_location_id").alias("location_id"), F.col(f"{end}_datetime").alias("at"), F.lit(taken).alias("taken")
    )
    seconds = (
        trips.select(F.explode(F.array(event("pickup", 1), event("dropoff", 0))).alias("e"))
        .select("e.*")
        .where("location_id is not null and at is not null")
        .groupBy("location_id", F.date_trunc("second", "at").cast("timestamp_ntz").alias("at"))
        .agg(F.sum("taken").alias("out"), F.sum(1 - F.col("taken")).alias("in"))
        .withColumn("service_date", F.to_date("at"))
    )
    day = Window.partitionBy("location_id", "service_date").orderBy("at")
    # Of equal balances the earliest second is the greatest pair.
    peak = F.max(F.struct("balance", (F.lit(0) - F.hour("at") * 3600 - F.minute("at") * 60 - F.second("at")).alias("early"), "at"))
    return (
        seconds.withColumn("balance", F.sum(F.col("out") - F.col("in")).over(day))
        .groupBy("location_id", "service_date")
        .agg(F.sum("out").alias("pickups"), F.sum("in").alias("dropoffs"), peak.alias("peak"))
        .select(
            "location_id", "service_date", "pickups", "dropoffs",
            F.greatest("peak.balance", F.lit(0)).cast("long").alias("cabs_needed"),
            F.when(F.col("peak.balance") > 0, F.col("peak.at")).alias("short_at"),
        )
    )


def weather_demand_effect(trips: DataFrame, weather: DataFrame, dry: str = "dry") -> DataFrame:
    """Trips in wet hours against those expected from comparable dry hours, per borough.

    ``trips`` needs ``pickup_datetime`` and ``pickup_borough``; ``weather`` has one row per
    ``hour`` with its ``weather``. Comparable are the dry hours of the same month, hour of
    day and part of the week. Hours without trips count 0, which the number of hours in
    ``weather`` accounts for; trips in other hours are ignored. A wet hour without any
    comparable dry hour expects no trips, and the ratio is NULL when nothing is expected.
    """
    at = F.col("hour")
    hours = weather.select(
        "hour", "weather",
        F.struct(F.trunc(at, "month").alias("m"), F.hour(at).alias("h"), F.dayofweek(at).isin(1, 7).alias("w")).alias("like"),
    )
    by_kind = hours.groupBy("like", "weather").agg(F.count(F.lit(1)).alias("hours"))
    counts = trips.groupBy("pickup_borough", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("trip_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    seen = (
        counts.join(hours, F.col("trip_hour") == F.col("hour"))
        .groupBy("pickup_borough", "like", "weather")
        .agg(F.sum("trips").alias("trips"))
    )
    is_dry = F.col("weather") == dry
    dry_hours = by_kind.where(is_dry).select(F.col("like").alias("dry_like"), F.col("hours").alias("dry_hours"))
    wet_hours = by_kind.where(~is_dry).join(dry_hours, F.col("like") == F.col("dry_like")).select(
        "dry_like", "weather", (F.col("hours") / F.col("dry_hours")).alias("share")
    )
    expected = seen.where(is_dry).select("pickup_borough", "like", "trips").join(wet_hours, F.col("like") == F.col("dry_like")).select(
        "pickup_borough", "weather", F.lit(0).cast("long").alias("trips"), (F.col("trips") * F.col("share")).alias("expected")
    )
    # A row for every borough and kind of weather, also where neither holds a trip.
    kinds = {r.weather: r.hours for r in by_kind.where(~is_dry).groupBy("weather").agg(F.sum("hours").alias("hours")).collect()}
    if not kinds:
        kinds_column = F.explode(F.array().cast("array<string>"))
    else:
        kinds_column = F.explode(F.array(*map(F.lit, sorted(kinds))))
    none = F.lit(0)
    every = seen.select("pickup_borough").distinct().select("pickup_borough", kinds_column.alias("weather"), none.cast("long").alias("trips"), none.cast("double").alias("expected"))
    wet = seen.where(~is_dry).select("pickup_borough", "weather", "trips", none.cast("double").alias("expected"))
    n_hours = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair]) if kinds else F.create_map(F.lit(""), F.lit(0))
    return (
        every.union(wet).union(expected)
        .groupBy("pickup_borough", "weather")
        .agg(F.sum("trips").alias("trips"), F.sum("expected").alias("expected_trips"))
        .select(
            "pickup_borough", "weather", n_hours[F.col("weather")].cast("long").alias("hours"), "trips", "expected_trips",
            F.try_divide("trips", F.nullif("expected_trips", F.lit(0.0))).alias("demand_ratio"),
        )
    )
