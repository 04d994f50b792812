"""Analytics over staged trips and the marts: the dashboard's tables.

All reports aggregate first (hash aggregation with map-side combine) and only
then rank, window or join the small aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox import rules as R
from farebox.functions.rounding import mean_rounded, pct_rounded, rounded_ratio, sum_money, to_units
from farebox.functions.time import hour_start
from farebox.operators.ranking import top_n_per_group
from farebox.plans import sqltext as Q
from farebox.schemas import CATEGORY_COLUMNS

QUANTILE_ACCURACY = 10_000


def _month():
    return F.trunc("pickup_date", "month").alias("pickup_month")


def weekday_hour_profile(stg: DataFrame) -> DataFrame:
    """Trips, trips per calendar day, speed and fare per (day of week, hour)."""
    speed, fare = to_units(F.col("speed_kmh")), to_units(F.col("fare_amount"))
    # Trips are read once; both parts below roll up these rows, 24 a day at most.
    hours = stg.groupBy("pickup_date", "pickup_day_of_week", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(speed).alias("speed"),
        F.count(speed).alias("speed_n"),
        F.sum(fare).alias("fare"),
        F.count(fare).alias("fare_n"),
    )
    cells = hours.groupBy("pickup_day_of_week", "pickup_hour").agg(
        F.sum("n").alias("trips"),
        rounded_ratio(F.sum("speed"), F.sum("speed_n") * 100, 1).alias("avg_speed_kmh"),
        rounded_ratio(F.sum("fare"), F.sum("fare_n") * 100, 2).alias("avg_fare"),
    )
    # At most seven rows: one per day of week.
    days = (
        hours.select("pickup_day_of_week", "pickup_date")
        .distinct()
        .groupBy("pickup_day_of_week")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return cells.join(F.broadcast(days), "pickup_day_of_week").select(
        "pickup_day_of_week",
        "pickup_hour",
        "trips",
        (F.col("trips") / F.col("days")).alias("avg_trips_per_day"),
        "avg_speed_kmh",
        "avg_fare",
    )


def top_zones_by_borough(zone: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most active zones of each non-NULL borough of the zone mart."""
    ranked = top_n_per_group(
        zone.where(F.col("borough").isNotNull()),
        ["borough"],
        [F.col("total_zone_activity").desc(), F.col("location_id").asc()],
        n,
        "zone_rank",
    )
    return ranked.select(
        "borough",
        F.col("zone_rank").cast("int"),
        "location_id",
        "zone",
        "trips_as_origin",
        "trips_as_destination",
        "total_zone_activity",
    )


def borough_flow_matrix(stg: DataFrame) -> DataFrame:
    """Monthly trips, revenue, duration and distance between pickup and dropoff boroughs."""
    return stg.groupBy(_month(), "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        sum_money(F.col("total_amount")).alias("total_revenue"),
        mean_rounded(F.col("trip_duration_minutes"), 1, scale=0).alias("avg_duration_min"),
        mean_rounded(F.col("trip_distance_km"), 2).alias("avg_distance_km"),
    )


def top_routes_by_month(stg: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest ordered (pickup, dropoff) zone pairs of each month."""
    routes = (
        stg.where(F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull())
        .groupBy(_month(), "pickup_location_id", "dropoff_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            mean_rounded(F.col("fare_amount"), 2).alias("avg_fare"),
        )
    )
    ranked = top_n_per_group(
        routes,
        ["pickup_month"],
        [F.col("trips").desc(), F.col("pickup_location_id").asc(), F.col("dropoff_location_id").asc()],
        n,
        "route_rank",
    )
    return ranked.select(
        "pickup_month",
        F.col("route_rank").cast("int"),
        "pickup_location_id",
        "dropoff_location_id",
        "trips",
        "avg_fare",
    )


def monthly_kpi_trend(stg: DataFrame) -> DataFrame:
    """Trips, revenue and card tip rate per month and pickup borough, against the
    previous calendar month of the same borough (a gap month is not skipped)."""
    card_tip = F.when(F.col("payment_type_id") == R.CARD_PAYMENT, F.col("tip_percentage"))
    cur = stg.groupBy(_month(), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        sum_money(F.col("total_amount")).alias("total_revenue"),
        mean_rounded(card_tip, 2).alias("avg_tip_pct_card"),
    )
    # Previous row of the same borough by month; kept only when it is the
    # calendar month before (a gap month gives NULL, never an older month).
    w = Window.partitionBy("pickup_borough").orderBy("pickup_month")
    prev_trips = F.when(
        F.lag("pickup_month").over(w) == F.add_months("pickup_month", -1), F.lag("trips").over(w)
    )
    return cur.withColumn("prev_month_trips", prev_trips).select(
        "pickup_month",
        "pickup_borough",
        "trips",
        "total_revenue",
        "avg_tip_pct_card",
        "prev_month_trips",
        pct_rounded(F.col("trips") - F.col("prev_month_trips"), F.col("prev_month_trips")).alias(
            "trips_change_pct"
        ),
    )


def payment_mix_by_month(stg: DataFrame) -> DataFrame:
    """Share of trips, revenue and mean tip per payment type and month."""
    per = stg.groupBy(_month(), "payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        sum_money(F.col("total_amount")).alias("total_revenue"),
        mean_rounded(F.col("tip_amount"), 2).alias("avg_tip_amount"),
    )
    month_trips = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return per.select(
        "pickup_month",
        "payment_type_id",
        "trips",
        pct_rounded(F.col("trips"), month_trips).alias("trip_share_pct"),
        "total_revenue",
        "avg_tip_amount",
    )


def airport_trips_summary(stg: DataFrame) -> DataFrame:
    """Monthly volume, fare, duration, total and tolls from and to each airport zone.

    A trip becomes up to two rows, one per airport end, before aggregating.
    """
    airport = F.lit(R.AIRPORT_SERVICE_ZONE)
    ends = stg.select(
        _month(),
        F.explode(
            F.array(
                F.struct(
                    F.col("pickup_location_id").alias("location_id"),
                    F.lit("from").alias("direction"),
                    F.coalesce(F.col("pickup_service_zone") == airport, F.lit(False)).alias("hit"),
                ),
                F.struct(
                    F.col("dropoff_location_id").alias("location_id"),
                    F.lit("to").alias("direction"),
                    F.coalesce(F.col("dropoff_service_zone") == airport, F.lit(False)).alias("hit"),
                ),
            )
        ).alias("e"),
        "fare_amount",
        "trip_duration_minutes",
        "total_amount",
        "tolls_amount",
    ).where(F.col("e.hit"))
    return ends.groupBy("pickup_month", F.col("e.location_id").alias("location_id"), F.col("e.direction").alias("direction")).agg(
        F.count(F.lit(1)).alias("trips"),
        mean_rounded(F.col("fare_amount"), 2).alias("avg_fare"),
        mean_rounded(F.col("trip_duration_minutes"), 1, scale=0).alias("avg_duration_min"),
        mean_rounded(F.col("total_amount"), 2).alias("avg_total_amount"),
        mean_rounded(F.coalesce(F.col("tolls_amount"), F.lit(0.0)), 2).alias("avg_tolls"),
    )


def cbd_fee_summary(stg: DataFrame) -> DataFrame:
    """Monthly count and total of congestion-zone fees per pickup borough."""
    fee = F.col("cbd_congestion_fee")
    agg = stg.groupBy(_month(), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(fee > 0).alias("charged_trips"),
        sum_money(fee).alias("total_cbd_fee"),
    )
    return agg.withColumn("charged_pct", pct_rounded(F.col("charged_trips"), F.col("trips")))


def low_volume_days(
    stg: DataFrame,
    start_date: str = "2024-01-01",
    end_date: str = "2025-12-31",
    threshold: int = 50_000,
) -> DataFrame:
    """Every calendar day of the period with its staged trips (0 if none) and a flag
    for days under ``threshold``. The day spine is generated, not read."""
    spark = stg.sparkSession
    spine = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date)), F.expr("INTERVAL 1 DAY"))
        ).alias("pickup_date")
    )
    counts = stg.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"))
    trips = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    # Staged trips lie in the staging period, so the counts hold at most one
    # row per day of that period: a proven bound.
    return spine.join(F.broadcast(counts), "pickup_date", "left").select(
        "pickup_date", trips.alias("total_trips"), (trips < threshold).alias("is_low")
    )


def approx_fare_quantiles(stg: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of fare and duration per month and pickup borough.

    Mergeable quantile sketches (relative rank error 1/accuracy) are built per
    task and combined, so no group is sorted or collected whole.
    """
    fq = F.percentile_approx(F.col("fare_amount"), [0.5, 0.9], accuracy)
    dq = F.percentile_approx(F.col("trip_duration_minutes").cast("double"), [0.5, 0.9], accuracy)
    agg = stg.groupBy(_month(), "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"), fq.alias("fq"), dq.alias("dq")
    )
    return agg.select(
        "pickup_month",
        "pickup_borough",
        "trips",
        F.col("fq")[0].alias("median_fare"),
        F.col("fq")[1].alias("p90_fare"),
        F.col("dq")[0].alias("median_duration_min"),
        F.col("dq")[1].alias("p90_duration_min"),
    )


def category_mix_by_month(stg: DataFrame, categories: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Trips per (month, category, label) and their share of the month's trips."""
    labels = stg.select(
        _month(),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("label")) for c in categories])
        ).alias("c"),
    ).select("pickup_month", "c.category", "c.label")
    per = labels.groupBy("pickup_month", "category", "label").agg(F.count(F.lit(1)).alias("trips"))
    month_trips = F.sum("trips").over(Window.partitionBy("pickup_month", "category"))
    return per.select(
        "pickup_month",
        "category",
        "label",
        "trips",
        pct_rounded(F.col("trips"), month_trips).alias("share_pct"),
    )


def tip_rate_by_distance_bucket(stg: DataFrame) -> DataFrame:
    """Card trips per month and distance bucket: count, mean tip rate and the share
    that left no tip, to see how tipping varies with trip length."""
    card = stg.where(F.col("payment_type_id") == R.CARD_PAYMENT)
    agg = card.groupBy(_month(), "distance_category").agg(
        F.count(F.lit(1)).alias("card_trips"),
        mean_rounded(F.col("tip_percentage"), 2).alias("avg_tip_pct"),
        F.count_if(F.col("tip_category") == R.TIP_NONE).alias("_no_tip"),
    )
    return agg.select(
        "pickup_month",
        "distance_category",
        "card_trips",
        "avg_tip_pct",
        pct_rounded(F.col("_no_tip"), F.col("card_trips")).alias("no_tip_pct"),
    )


def hourly_demand_by_service_zone(stg: DataFrame) -> DataFrame:
    """Pickups per month, pickup service zone (Yellow Zone, Boro Zone, Airports, ...;
    NULL for unknown ids) and hour, with the share of that month-hour's pickups,
    to size the fleet per area and hour."""
    per = stg.groupBy(_month(), "pickup_service_zone", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips")
    )
    hour_trips = F.sum("trips").over(Window.partitionBy("pickup_month", "pickup_hour"))
    return per.select(
        "pickup_month",
        "pickup_service_zone",
        "pickup_hour",
        "trips",
        pct_rounded(F.col("trips"), hour_trips).alias("share_of_hour_pct"),
    )


def zone_hourly_demand(stg: DataFrame) -> DataFrame:
    """Pickups per zone and wall-clock hour; hours without trips have no row."""
    return (
        stg.where(F.col("pickup_location_id").isNotNull())
        .groupBy(
            F.col("pickup_location_id").alias("location_id"),
            hour_start(F.col("pickup_datetime")).alias("hour_start"),
        )
        .agg(F.count(F.lit(1)).alias("trips"))
    )


# ---------------------------------------------------------------------------
# The reports as DuckDB SQL over ``staged_trips`` and ``zone_analysis``.

_STG = "staged_trips s"
_M = "CAST(date_trunc('month', pickup_date) AS DATE)"

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH s AS (SELECT * FROM {_STG}),
days AS (SELECT pickup_day_of_week, count(DISTINCT pickup_date) AS days FROM s GROUP BY 1)
SELECT c.pickup_day_of_week, c.pickup_hour, c.trips, c.trips / d.days AS avg_trips_per_day,
  c.avg_speed_kmh, c.avg_fare
FROM (SELECT pickup_day_of_week, pickup_hour, count(*) AS trips,
        {Q.mean("speed_kmh", 1)} AS avg_speed_kmh, {Q.mean("fare_amount", 2)} AS avg_fare
      FROM s GROUP BY 1, 2) c JOIN days d USING (pickup_day_of_week)
"""

TOP_ZONES_BY_BOROUGH_SQL = f"""
SELECT borough, CAST(zone_rank AS INTEGER) AS zone_rank, location_id, zone, trips_as_origin,
  trips_as_destination, total_zone_activity
FROM (SELECT *, row_number() OVER (PARTITION BY borough ORDER BY total_zone_activity DESC, location_id) AS zone_rank
      FROM zone_analysis z WHERE borough IS NOT NULL) r
WHERE zone_rank <= 5
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT {_M} AS pickup_month, pickup_borough, dropoff_borough, count(*) AS trips,
  {Q.money_sum("total_amount")} AS total_revenue,
  {Q.mean("trip_duration_minutes", 1, 0)} AS avg_duration_min,
  {Q.mean("trip_distance_km", 2)} AS avg_distance_km
FROM {_STG} GROUP BY 1, 2, 3
"""

TOP_ROUTES_BY_MONTH_SQL = f"""
SELECT pickup_month, CAST(route_rank AS INTEGER) AS route_rank, pickup_location_id, dropoff_location_id, trips, avg_fare
FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_month ORDER BY trips DESC, pickup_location_id, dropoff_location_id) AS route_rank
  FROM (SELECT {_M} AS pickup_month, pickup_location_id, dropoff_location_id, count(*) AS trips,
          {Q.mean("fare_amount", 2)} AS avg_fare
        FROM {_STG} WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
        GROUP BY 1, 2, 3) r
) q WHERE route_rank <= 10
"""

MONTHLY_KPI_TREND_SQL = f"""
WITH m AS (
  SELECT {_M} AS pickup_month, pickup_borough, count(*) AS trips,
    {Q.money_sum("total_amount")} AS total_revenue,
    {Q.mean("CASE WHEN payment_type_id = 1 THEN tip_percentage END", 2)} AS avg_tip_pct_card
  FROM {_STG} GROUP BY 1, 2
)
SELECT c.pickup_month, c.pickup_borough, c.trips, c.total_revenue, c.avg_tip_pct_card,
  p.trips AS prev_month_trips,
  {Q.pct("c.trips - p.trips", "p.trips")} AS trips_change_pct
FROM m c LEFT JOIN m p
  ON p.pickup_month = CAST(c.pickup_month - INTERVAL 1 MONTH AS DATE)
 AND p.pickup_borough IS NOT DISTINCT FROM c.pickup_borough
"""

PAYMENT_MIX_BY_MONTH_SQL = f"""
SELECT pickup_month, payment_type_id, trips,
  {Q.pct("trips", "sum(trips) OVER (PARTITION BY pickup_month)")} AS trip_share_pct,
  total_revenue, avg_tip_amount
FROM (SELECT {_M} AS pickup_month, payment_type_id, count(*) AS trips,
        {Q.money_sum("total_amount")} AS total_revenue, {Q.mean("tip_amount", 2)} AS avg_tip_amount
      FROM {_STG} GROUP BY 1, 2) p
"""

AIRPORT_TRIPS_SUMMARY_SQL = f"""
WITH s AS (SELECT * FROM {_STG}),
e AS (
  SELECT {_M} AS pickup_month, pickup_location_id AS location_id, 'from' AS direction, * FROM s
  WHERE pickup_service_zone = 'Airports'
  UNION ALL
  SELECT {_M}, dropoff_location_id, 'to', * FROM s WHERE dropoff_service_zone = 'Airports'
)
SELECT pickup_month, location_id, direction, count(*) AS trips,
  {Q.mean("fare_amount", 2)} AS avg_fare,
  {Q.mean("trip_duration_minutes", 1, 0)} AS avg_duration_min,
  {Q.mean("total_amount", 2)} AS avg_total_amount,
  {Q.mean("coalesce(tolls_amount, 0)", 2)} AS avg_tolls
FROM e GROUP BY 1, 2, 3
"""

CBD_FEE_SUMMARY_SQL = f"""
SELECT {_M} AS pickup_month, pickup_borough, count(*) AS trips,
  count(*) FILTER (WHERE cbd_congestion_fee > 0) AS charged_trips,
  {Q.money_sum("cbd_congestion_fee")} AS total_cbd_fee,
  {Q.pct("count(*) FILTER (WHERE cbd_congestion_fee > 0)", "count(*)")} AS charged_pct
FROM {_STG} GROUP BY 1, 2
"""

LOW_VOLUME_DAYS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS pickup_date
              FROM range(DATE '2024-01-01', DATE '2025-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
c AS (SELECT pickup_date, count(*) AS n FROM {_STG} GROUP BY 1)
SELECT days.pickup_date, coalesce(c.n, 0) AS total_trips, coalesce(c.n, 0) < 50000 AS is_low
FROM days LEFT JOIN c USING (pickup_date)
"""

CATEGORY_MIX_BY_MONTH_SQL = f"""
WITH s AS (SELECT * FROM {_STG}),
l AS (
  {" UNION ALL ".join(f"SELECT {_M} AS pickup_month, '{c}' AS category, {c} AS label FROM s" for c in CATEGORY_COLUMNS)}
)
SELECT pickup_month, category, label, trips,
  {Q.pct("trips", "sum(trips) OVER (PARTITION BY pickup_month, category)")} AS share_pct
FROM (SELECT pickup_month, category, label, count(*) AS trips FROM l GROUP BY 1, 2, 3) g
"""

ZONE_HOURLY_DEMAND_SQL = f"""
SELECT pickup_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips
FROM {_STG} WHERE pickup_location_id IS NOT NULL GROUP BY 1, 2
"""

DAILY_BOROUGH_TRIPS_SQL = f"""
SELECT pickup_date, pickup_borough, count(*) AS trips FROM {_STG} GROUP BY 1, 2
"""

TIP_RATE_BY_DISTANCE_BUCKET_SQL = f"""
SELECT {_M} AS pickup_month, distance_category, count(*) AS card_trips,
  {Q.mean("tip_percentage", 2)} AS avg_tip_pct,
  {Q.pct("count(*) FILTER (WHERE tip_category = 'No tip')", "count(*)")} AS no_tip_pct
FROM {_STG} WHERE payment_type_id = 1 GROUP BY 1, 2
"""

HOURLY_DEMAND_BY_SERVICE_ZONE_SQL = f"""
SELECT pickup_month, pickup_service_zone, pickup_hour, trips,
  {Q.pct("trips", "sum(trips) OVER (PARTITION BY pickup_month, pickup_hour)")} AS share_of_hour_pct
FROM (SELECT {_M} AS pickup_month, pickup_service_zone, pickup_hour, count(*) AS trips
      FROM {_STG} GROUP BY 1, 2, 3) g
"""
