"""Revenue without refunded trips, and what the congestion fee changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What a refund repeats of its trip: raw column, staging column.
_REFUND_KEY = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
_REVERSED = ["fare_amount", "total_amount"]


def net_out_refunds(stg: DataFrame, raw: DataFrame) -> DataFrame:
    """Revenue per month and borough with and without trips that were refunded.

    A refund is a raw row with a negative total whose fare and total are those of a trip
    with reversed sign, and whose vendor, times and zones are the same (NULL equals NULL).
    Repeated refunds count once, so loading them again changes nothing.
    """
    refunds = raw.where("total_amount < 0").select(*_REFUND_KEY, *[(-F.col(c)).alias(c) for c in _REVERSED]).distinct()
    same = [F.col(f"t.{trip}").eqNullSafe(F.col(f"r.{row}")) for row, trip in _REFUND_KEY.items()]
    same += [F.col(f"t.{c}") == F.col(f"r.{c}") for c in _REVERSED]
    kept = stg.select("pickup_date", "pickup_borough", *_REFUND_KEY.values(), *_REVERSED)
    refunded = F.col("r.total_amount").isNotNull()
    return (
        kept.alias("t")
        .join(refunds.alias("r"), same, "left")
        .groupBy(F.trunc("pickup_date", "month").alias("pickup_month"), "pickup_borough")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(refunded).alias("refunded_trips"),
            F.sum("t.total_amount").alias("gross_revenue"),
            F.sum(F.when(refunded, 0.0).otherwise(F.col("t.total_amount"))).alias("net_revenue"),
        )
    )


def congestion_fee_effect(stg: DataFrame, fee_from: str = "2025-01-05", last: str = "2025-12-30") -> DataFrame:
    """Trips and speed in charged and other zones, against the same weekday a year before.

    A pickup zone is charged when more than half of its trips since ``fee_from`` paid the
    fee. Days are compared with those 364 days earlier, up to ``last``. Returns one row per
    month from ``fee_from`` to ``last``. An effect is the change in charged zones divided by
    that in all others; it is NULL where a value is missing or a divisor is 0.
    """
    start, end = (F.lit(x).cast("date") for x in (fee_from, last))
    days = stg.groupBy("pickup_location_id", "pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("cbd_congestion_fee") > 0).alias("paid"),
        F.sum("speed_kmh").alias("speeds"),
        F.count("speed_kmh").alias("timed"),
    )
    after = F.col("pickup_date") >= start
    since = lambda c: F.sum(F.when(after, F.col(c)).otherwise(0)).over(Window.partitionBy("pickup_location_id"))
    charged = F.col("pickup_location_id").isNotNull() & (since("paid") * 2 > since("trips"))
    compared = (
        days.withColumn("charged", charged)
        .withColumn("after", after)
        .withColumn("day", F.when(after, F.col("pickup_date")).otherwise(F.date_add("pickup_date", 364)))
        .where(F.col("day").between(start, end))
    )
    cells = {f"{zone}_{{}}_{time}": (F.col("charged") == (zone == "charged")) & (F.col("after") == (time == "after"))
             for zone in ("charged", "other") for time in ("before", "after")}
    total = lambda cell, c: F.sum(F.when(cell, F.col(c)))
    figures = compared.groupBy(F.trunc("day", "month").alias("month")).agg(
        *[F.coalesce(total(cell, "trips"), F.lit(0)).alias(name.format("trips")) for name, cell in cells.items()],
        *[F.try_divide(total(cell, "speeds"), total(cell, "timed")).alias(name.format("speed")) for name, cell in cells.items()],
    )
    months = stg.sparkSession.range(1).select(
        F.explode(F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))).alias("pickup_month")
    )

    def effect(what: str) -> Column:
        change = lambda zone: F.try_divide(f"{zone}_{what}_after", f"{zone}_{what}_before")
        return F.try_divide(change("charged"), change("other")).alias(f"{'demand' if what == 'trips' else what}_effect")

    counts, speeds = ([name.format(what) for name in cells] for what in ("trips", "speed"))
    return (
        months.join(figures, F.col("pickup_month") == F.col("month"), "left")
        .fillna(0, counts)
        .select("pickup_month", *counts, *speeds, effect("trips"), effect("speed"))
    )
