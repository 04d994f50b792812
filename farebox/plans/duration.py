"""Estimate at pickup how long a trip will take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A zone's own effect counts fully only with many more trips than this.
FEW_TRIPS = 30
SIDES = ["pickup", "dropoff"]


def fit_duration_model(trips: DataFrame, until: str) -> DataFrame:
    """Learn from trips picked up before ``until``: the median minutes of all trips, what
    each pickup zone adds to it, then what each dropoff zone adds to both.

    Returns ``side, location_id, minutes``, with side 'all' for the median. Effects of
    zones with few trips are pulled towards 0. Medians of whole minutes keep one counter
    per distinct value, whatever the number of trips.
    """
    known = trips.where(F.col("pickup_datetime") < F.lit(until).cast("timestamp_ntz"))
    left = known.select(*[f"{s}_location_id" for s in SIDES], F.col("trip_duration_minutes").cast("double").alias("left"))
    model = left.agg(F.median("left").alias("minutes")).select(
        F.lit("all").alias("side"), F.lit(None).cast("long").alias("location_id"), F.coalesce("minutes", F.lit(1.0)).alias("minutes")
    )
    overall = model.first().minutes
    left = left.withColumn("left", F.col("left") - overall)
    for side in SIDES:
        n = F.count(F.lit(1))
        effect = left.groupBy(F.col(f"{side}_location_id").alias("location_id")).agg((F.median("left") * n / (n + FEW_TRIPS)).alias("minutes"))
        model = model.union(effect.where("location_id is not null").select(F.lit(side), "location_id", "minutes"))
        left = _with_effect(left, effect, side).withColumn("left", F.col("left") - F.col("effect")).drop("effect")
    return model


def _with_effect(trips: DataFrame, effects: DataFrame, side: str) -> DataFrame:
    """Add the zone's ``effect``: 0 for a NULL zone and one never seen."""
    known = effects.select(F.col("location_id").alias("known_id"), F.col("minutes").alias("known_minutes"))
    return (
        trips.join(known, F.col(f"{side}_location_id") == F.col("known_id"), "left")
        .withColumn("effect", F.coalesce("known_minutes", F.lit(0.0)))
        .drop("known_id", "known_minutes")
    )


def estimate_durations(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``estimated_minutes``, at least 1, from both zones alone."""
    out = trips.withColumn("estimated_minutes", F.lit(model.where("side = 'all'").first().minutes))
    for side in SIDES:
        out = _with_effect(out, model.where(F.col("side") == side), side)
        out = out.withColumn("estimated_minutes", F.col("estimated_minutes") + F.col("effect")).drop("effect")
    return out.withColumn("estimated_minutes", F.greatest("estimated_minutes", F.lit(1.0)))
