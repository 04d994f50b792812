"""The three KPI marts built from staging.

Each mart is one hash aggregation with map-side combine, so hot groups
(Manhattan holds most pickups) are reduced inside each task before the
shuffle. Means and sums run on integer units (see ``functions.rounding``):
exact, and identical whatever the partitioning. Attributes that follow from
a grouping key (day of week from the date, time of day from the hour) are
derived after the aggregation, keeping the shuffled rows narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox import rules as R
from farebox.functions import time as TM
from farebox.functions.rounding import (
    mean_rounded,
    pct_rounded,
    rounded_ratio,
    sum_money,
    to_units,
)

# The measures of staging that each mart reads, besides what follows from the trip key.
DAILY_MEASURES = [
    "passenger_count",
    "trip_distance_km",
    "fare_per_km",
    "payment_type_id",
    "tip_amount",
    "tip_percentage",
    "total_amount",
]
HOURLY_MEASURES = [
    "passenger_count",
    "trip_distance_km",
    "speed_kmh",
    "payment_type_id",
    "tip_percentage",
    "total_amount",
]
ZONE_MEASURES = ["passenger_count", "trip_distance_km", "payment_type_id", "tip_percentage", "total_amount"]


def _card(col: str):
    return F.when(F.col("payment_type_id") == R.CARD_PAYMENT, F.col(col))


def daily_summary(stg: DataFrame) -> DataFrame:
    """KPIs per pickup date and pickup borough (a NULL borough is its own group)."""
    agg = stg.groupBy("pickup_date", "pickup_borough").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("passenger_count").cast("long").alias("total_passengers"),
        mean_rounded(F.col("passenger_count"), 2, scale=0).alias("avg_nb_passengers"),
        mean_rounded(F.col("trip_distance_km"), 2).alias("avg_distance_km"),
        mean_rounded(F.col("trip_duration_minutes"), 1, scale=0).alias("avg_duration_min"),
        mean_rounded(F.col("fare_per_km"), 2).alias("avg_fare_per_km"),
        mean_rounded(_card("tip_amount"), 2).alias("avg_tip_amount_card"),
        mean_rounded(F.col("tip_percentage"), 2).alias("avg_tip_pct_card"),
        mean_rounded(F.col("total_amount"), 2).alias("avg_total_amount"),
        sum_money(F.col("total_amount")).alias("total_revenue"),
        F.count_if(F.col("is_airport_trip")).alias("airport_trips"),
    )
    dow = (F.dayofweek("pickup_date") - 1).cast("int")
    return agg.select(
        F.trunc("pickup_date", "month").cast("timestamp_ntz").alias("pickup_month"),
        "pickup_date",
        dow.alias("pickup_day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        "pickup_borough",
        "total_trips",
        "total_passengers",
        "avg_nb_passengers",
        "avg_distance_km",
        "avg_duration_min",
        "avg_fare_per_km",
        "avg_tip_amount_card",
        "avg_tip_pct_card",
        "avg_total_amount",
        "total_revenue",
        "airport_trips",
        pct_rounded(F.col("airport_trips"), F.col("total_trips")).alias("airport_trip_pct"),
    )


def _totals(**measures: tuple[Column, int]) -> list[Column]:
    """Aggregates: each measure's sum in whole units and its number of values. Totals of
    parts add up to those of the whole, exactly."""
    out = []
    for name, (col, scale) in measures.items():
        units = to_units(col, scale)
        out += [F.sum(units).alias(f"{name}_sum"), F.count(units).alias(f"{name}_n")]
    return out


def _mean(name: str, dp: int, scale: int = 2) -> Column:
    return rounded_ratio(F.col(f"{name}_sum"), F.col(f"{name}_n") * 10**scale, dp)


def _added_up(totals: DataFrame, keys: list[str]) -> DataFrame:
    rest = [c for c in totals.columns if c not in {*keys, "pickup_date"}]
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rest])


HOURLY_KEYS = ["pickup_month", "pickup_hour", "is_weekend"]
ZONE_KEYS = ["location_id", "borough", "zone", "service_zone"]


def hourly_totals(stg: DataFrame, *more_keys: str) -> DataFrame:
    """What the hourly mart is made of, per its keys and ``more_keys``."""
    month = F.trunc("pickup_date", "month").alias("pickup_month")
    return stg.groupBy(month, "pickup_hour", "is_weekend", *more_keys).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("is_airport_trip")).alias("airport_trips"),
        *_totals(
            passengers=(F.col("passenger_count"), 0),
            km=(F.col("trip_distance_km"), 2),
            minutes=(F.col("trip_duration_minutes"), 0),
            speed=(F.col("speed_kmh"), 2),
            fare=(F.col("fare_amount"), 2),
            total=(F.col("total_amount"), 2),
            tip=(_card("tip_percentage"), 2),
        ),
    )


def hourly_patterns(stg: DataFrame) -> DataFrame:
    """KPIs per pickup month, hour and weekday/weekend, ordered by month,
    weekend flag (false first) and hour."""
    return hourly_of_totals(hourly_totals(stg))


def hourly_of_daily_totals(totals: DataFrame) -> DataFrame:
    """The hourly mart from totals kept per pickup date."""
    return hourly_of_totals(_added_up(totals, HOURLY_KEYS))


def hourly_of_totals(totals: DataFrame) -> DataFrame:
    # Ratio of means; with equal counts it is the ratio of sums, exact in integers.
    fare_per_km = F.when(
        F.col("fare_n") == F.col("km_n"), rounded_ratio(F.col("fare_sum"), F.col("km_sum"), 2)
    ).otherwise(
        F.round(
            F.try_divide(
                F.col("fare_sum") / F.col("fare_n"),
                F.nullif(F.col("km_sum") / F.col("km_n"), F.lit(0.0)),
            ),
            2,
        )
    )
    hour = F.col("pickup_hour")
    return totals.select(
        "pickup_month",
        "pickup_hour",
        TM.time_of_day_of(hour).alias("time_of_day"),
        TM.rush_hour_of(hour).alias("is_rush_hour"),
        "is_weekend",
        "total_trips",
        F.col("passengers_sum").alias("total_passengers"),
        _mean("km", 2).alias("avg_distance_km"),
        _mean("minutes", 1, scale=0).alias("avg_duration_min"),
        _mean("speed", 1).alias("avg_speed_kmh"),
        _mean("fare", 2).alias("avg_fare"),
        fare_per_km.alias("avg_fare_per_km"),
        _mean("total", 2).alias("avg_total_amount"),
        (F.col("total_sum") / F.lit(100.0)).alias("total_revenue"),
        _mean("tip", 2).alias("avg_tip_pct_card"),
        "airport_trips",
        pct_rounded(F.col("airport_trips"), F.col("total_trips")).alias("airport_trip_pct"),
    ).orderBy("pickup_month", "is_weekend", "pickup_hour")


def zone_totals(stg: DataFrame, *more_keys: str) -> DataFrame:
    """What the zone mart is made of, per zone and ``more_keys``.

    Every trip is read once and emitted twice, as its origin and as its
    destination, then one aggregation by zone computes both sides. The zone
    attributes come from the trip's own side; both sides share one lookup, so
    they agree per id.
    """
    side = lambda end, origin: F.struct(
        F.col(f"{end}_location_id").alias("location_id"),
        F.col(f"{end}_borough").alias("borough"),
        F.col(f"{end}_zone").alias("zone"),
        F.col(f"{end}_service_zone").alias("service_zone"),
        F.lit(origin).alias("origin"),
    )
    measures = ["passenger_count", "trip_distance_km", "trip_duration_minutes", "fare_amount", "total_amount"]
    sides = (
        stg.select(
            F.explode(F.array(side("pickup", True), side("dropoff", False))).alias("s"),
            *measures, "is_airport_trip", _card("tip_percentage").alias("card_tip"), *more_keys,
        )
        .select("s.*", *measures, "is_airport_trip", "card_tip", *more_keys)
        .where(F.col("location_id").isNotNull())
    )
    start, end = F.col("origin"), ~F.col("origin")
    return sides.groupBy(*ZONE_KEYS, *more_keys).agg(
        F.count_if(start).alias("trips_as_origin"),
        F.count_if(end).alias("trips_as_destination"),
        F.count_if(start & F.col("is_airport_trip")).alias("airport_trips"),
        *_totals(
            passengers=(F.when(start, F.col("passenger_count")), 0),
            km=(F.when(start, F.col("trip_distance_km")), 2),
            minutes=(F.when(start, F.col("trip_duration_minutes")), 0),
            fare=(F.when(start, F.col("fare_amount")), 2),
            total=(F.when(start, F.col("total_amount")), 2),
            tip=(F.when(start, F.col("card_tip")), 2),
            passengers_in=(F.when(end, F.col("passenger_count")), 0),
            total_in=(F.when(end, F.col("total_amount")), 2),
        ),
    )


def zone_analysis(stg: DataFrame) -> DataFrame:
    """Origin measures and destination volumes per pickup zone, by total activity. A zone
    with dropoffs but no pickups has no row."""
    return zone_of_totals(zone_totals(stg))


def zone_of_daily_totals(totals: DataFrame) -> DataFrame:
    """The zone mart from totals kept per pickup date."""
    return zone_of_totals(_added_up(totals, ZONE_KEYS))


def zone_of_totals(totals: DataFrame) -> DataFrame:
    return (
        totals.where(F.col("trips_as_origin") > 0)
        .select(
            *ZONE_KEYS,
            "trips_as_origin",
            F.col("passengers_sum").alias("passengers_as_origin"),
            _mean("km", 2).alias("avg_trip_distance_km"),
            _mean("minutes", 1, scale=0).alias("avg_trip_duration_min"),
            _mean("fare", 2).alias("avg_fare"),
            rounded_ratio(F.col("fare_sum"), F.col("km_sum"), 2).alias("avg_fare_per_km"),
            (F.col("total_sum") / F.lit(100.0)).alias("total_revenue_as_origin"),
            "airport_trips",
            _mean("tip", 2).alias("avg_tip_pct_card"),
            "trips_as_destination",
            F.coalesce("passengers_in_sum", F.lit(0)).cast("long").alias("passengers_as_destination"),
            F.coalesce(F.col("total_in_sum") / F.lit(100.0), F.lit(0.0)).alias("total_revenue_as_destination"),
            (F.col("trips_as_origin") + F.col("trips_as_destination")).alias("total_zone_activity"),
        )
        .orderBy(F.col("total_zone_activity").desc(), F.col("location_id"))
    )
