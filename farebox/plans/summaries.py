"""Small tables that answer many questions without reading trips again: a cube of trip
figures, and daily summaries from which quantiles of any period follow."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ["pickup_month", "pickup_borough", "dropoff_borough", "time_of_day", "is_weekend", "payment_type_id"]
CUBE_MEASURES = ["payment_type_id", "trip_distance_km", "total_amount", "tip_percentage"]


def dashboard_cube(stg: DataFrame) -> DataFrame:
    """Trip figures for every subset of ``DIMENSIONS`` and combination of their values.

    ``grouped_by`` names the subset, so that a NULL value of a dimension in it differs from
    a dimension left out. Trips are first added up per day and finest combination; only
    those sums are repeated for the 64 subsets. Each subset keeps one row per day until the
    last step, where counting rows gives the active days without a distinct count.
    """
    card_tip = F.when(F.col("payment_type_id") == 1, F.col("tip_percentage"))
    averaged = {
        "avg_fare": F.col("fare_amount"),
        "avg_distance_km": F.col("trip_distance_km"),
        "avg_duration_min": F.col("trip_duration_minutes"),
        "avg_tip_pct_card": card_tip,
    }
    partial = [F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_revenue")]
    for name, value in averaged.items():
        partial += [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_n")]
    sums = ["trips", "total_revenue", *(f"{name}_{part}" for name in averaged for part in ("sum", "n"))]
    add_up = [F.sum(c).alias(c) for c in sums]

    days = stg.withColumn("pickup_month", F.trunc("pickup_date", "month")).groupBy(*DIMENSIONS, "pickup_date").agg(*partial)
    subsets = [[*s, "pickup_date"] for n in range(len(DIMENSIONS) + 1) for s in combinations(DIMENSIONS, n)]
    by_day = days.groupingSets(subsets, *DIMENSIONS, "pickup_date").agg(F.grouping_id().alias("left_out"), *add_up)
    # The first dimension is the highest bit, and the date, always there, the lowest.
    bits = {name: 1 << (len(DIMENSIONS) - i) for i, name in enumerate(DIMENSIONS)}
    names = [F.when(F.col("left_out").bitwiseAND(F.lit(bit)) == 0, F.lit(name)) for name, bit in bits.items()]
    return (
        by_day.groupBy("left_out", *DIMENSIONS)
        .agg(F.count(F.lit(1)).alias("active_days"), *add_up)
        .select(
            F.concat_ws(",", *names).alias("grouped_by"),
            *DIMENSIONS,
            "trips",
            "active_days",
            "total_revenue",
            *[F.try_divide(f"{name}_sum", f"{name}_n").alias(name) for name in averaged],
        )
    )


SUMMARISED = {"fares": "fare_amount", "minutes": "trip_duration_minutes"}


def daily_value_summaries(stg: DataFrame, blocks: int = 200) -> DataFrame:
    """One small row per pickup date and borough: ``trips``, and points of fares and minutes.

    The sorted values of a day are cut into ``blocks`` equal blocks. Each point is the
    largest value of a block with the number of trips it stands for; a value that reaches
    over several blocks is a point of its own. So there are at most twice as many points
    as blocks, however many trips there are. Trips are counted per distinct value first.
    """
    group = ["pickup_date", "pickup_borough", "measure"]
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("value")) for m, c in SUMMARISED.items()])
    counts = (
        stg.select("pickup_date", "pickup_borough", F.explode(values).alias("v"))
        .select("pickup_date", "pickup_borough", "v.*")
        .where("value is not null")
        .groupBy(*group, "value")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    sorted_values, whole = Window.partitionBy(*group).orderBy("value"), Window.partitionBy(*group)
    block = lambda rank: F.floor(rank * blocks / F.col("all"))
    points = (
        counts.withColumn("upto", F.sum("trips").over(sorted_values))
        .withColumn("all", F.sum("trips").over(whole))
        .select(*group, "value", "trips", block(F.col("upto") - F.col("trips")).alias("first"), block(F.col("upto") - 1).alias("last"))
        .groupBy(*group, "first", "last")
        .agg(F.max("value").alias("value"), F.sum("trips").alias("trips"))
    )
    listed = [
        F.sort_array(F.collect_list(F.when(F.col("measure") == m, F.struct("value", "trips")))).alias(m) for m in SUMMARISED
    ]
    trips = F.sum(F.when(F.col("measure") == "fares", F.col("trips"))).alias("trips")
    return points.groupBy("pickup_date", "pickup_borough").agg(trips, *listed)


def quantiles_by_period(summaries: DataFrame) -> DataFrame:
    """Medians and 95th percentiles per month, quarter and year, from daily summaries alone.

    Each estimate is a value that occurs. Its rank is off by at most one block of each
    day, that is by one part in ``blocks`` of the period's trips, in whatever order days
    are combined.
    """
    periods = F.explode(
        F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("pickup_date", p).alias("period_start")) for p in ("month", "quarter", "year")])
    )
    key = ["period", "period_start", "pickup_borough"]
    days = summaries.select(periods.alias("p"), "*").select("p.*", "pickup_borough", "trips", *SUMMARISED)

    def tagged(m: str) -> Column:
        return F.transform(m, lambda x: F.struct(F.lit(m).alias("measure"), x["value"].alias("value"), x["trips"].alias("n")))

    points = (
        days.select(*key, F.explode(F.concat(*map(tagged, SUMMARISED))).alias("x"))
        .groupBy(*key, "x.measure", "x.value")
        .agg(F.sum("x.n").alias("n"))
    )
    group = Window.partitionBy(*key, "measure")
    ranked = points.withColumn("upto", F.sum("n").over(group.orderBy("value"))).withColumn("all", F.sum("n").over(group))
    at = lambda m, q: F.min(F.when((F.col("measure") == m) & (F.col("upto") >= F.col("all") * q), F.col("value")))
    return ranked.groupBy(*key).agg(
        F.sum(F.when(F.col("measure") == "fares", F.col("n"))).alias("trips"),
        at("fares", 0.5).alias("median_fare"),
        at("fares", 0.95).alias("p95_fare"),
        at("minutes", 0.5).alias("median_duration_min"),
        at("minutes", 0.95).alias("p95_duration_min"),
    )
