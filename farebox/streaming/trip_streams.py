"""Streaming jobs over raw trip rows as they are loaded.

Sources are folders of raw Parquet files; each micro-batch takes newly
arrived files. No watermark is used: raw pickup times are wall-clock values
and loads arrive months late, so no row may be dropped for lateness. What a
stream must remember (the trips seen so far) is a table partitioned by pickup
date, of which a batch reads and rewrites only the dates it touches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import rules as R
from farebox.functions.time import hour_start
from farebox.operators.dedup import latest_per_key
from farebox.operators.joins import broadcast_if_small
from farebox.operators.validity import reasons_column, valid_trips
from farebox.schemas import LOADED_AT, RAW_COLUMNS, RAW_SCHEMA, SOURCE_FILE, TRIP_KEY


def raw_stream(
    spark: SparkSession, source_dir: str, glob: str | None = None, max_files_per_trigger: int = 500
) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source_dir).select(*RAW_COLUMNS)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def validate_and_route(
    stream: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    rules: R.TripRules = R.DEFAULT_RULES,
) -> None:
    """Route each raw row to the clean sink (no failed rule) or the quarantine sink
    (with its reasons). Each micro-batch writes its own ``batch_id=N`` partition
    with overwrite, so a batch replayed after a failure replaces its earlier
    partial output instead of adding to it."""
    tagged = stream.withColumn("reasons", reasons_column(rules)).withColumn(
        "outcome", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("rejected"))
    )

    def route(batch: DataFrame, batch_id: int) -> None:
        for path, outcome in ((clean_path, "valid"), (quarantine_path, "rejected")):
            (
                batch.where(F.col("outcome") == outcome)
                .write.mode("overwrite")
                .parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
            )

    _run(tagged.writeStream.foreachBatch(route), checkpoint)


def read_routed(spark: SparkSession, *paths: str) -> DataFrame:
    """Rows of the routed sinks, without the batch partition column."""
    parts = [spark.read.parquet(p).drop("batch_id") for p in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _finished_merge(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    """The merged rows of this batch, if an earlier attempt wrote them completely."""
    try:
        done = spark.read.schema("id long").parquet(f"{folder}/done")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    return None if done.where(F.col("id") == batch_id).isEmpty() else spark.read.parquet(f"{folder}/rows")


def _replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Replace the partitions that ``rows`` hold. Rows are range-partitioned first, so each
    task writes a contiguous run of partitions: few files each, and none whole in one task."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.repartitionByRange(n, *columns, *[c for c in rows.columns if c not in columns][:2])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def _merge_batch(
    rows: DataFrame, batch_id: int, table_path: str, checkpoint: str, combine: Callable[[DataFrame], DataFrame], buckets: int
) -> DataFrame:
    """Merge a batch of trips into the stored table and return all rows of the
    partitions (pickup date and hash bucket of the trip key) that it touches.

    The merged rows are written beside the stream's checkpoint before the table is
    changed. If the batch is interrupted while partitions are being replaced, its replay
    finds them there and publishes them again, so stored rows are never lost. Two
    folders take turns, as a batch is only replayed until the next one starts.
    """
    spark = rows.sparkSession
    folder = f"{checkpoint.rstrip('/')}/merged-{batch_id % 2}"
    merged = _finished_merge(spark, folder, batch_id)
    if merged is None:
        rows = rows.withColumns(
            {
                "pickup_date": F.to_date("tpep_pickup_datetime"),
                "key_bucket": F.pmod(F.xxhash64(*TRIP_KEY), F.lit(buckets)).cast("int"),
            }
        )
        stored = read_stored(spark, table_path)
        if stored is not None:
            # At most (days x buckets) values.
            touched = rows.select("pickup_date", "key_bucket").distinct().collect()
            pairs = F.concat_ws("/", F.col("pickup_date").cast("string"), F.col("key_bucket").cast("string"))
            rows = rows.unionByName(
                stored.where(
                    F.col("pickup_date").isin(sorted({t.pickup_date for t in touched}))
                    & pairs.isin([f"{t.pickup_date.isoformat()}/{t.key_bucket}" for t in touched])
                )
            )
        combine(rows).write.mode("overwrite").parquet(f"{folder}/rows")
        spark.range(batch_id, batch_id + 1, 1, 1).write.mode("overwrite").parquet(f"{folder}/done")
        merged = spark.read.parquet(f"{folder}/rows")
    _replace_partitions(merged, table_path, "pickup_date", "key_bucket")
    return merged


def upsert_latest(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    rules: R.TripRules = R.DEFAULT_RULES,
    buckets: int = 1,
) -> None:
    """Maintain one row per valid trip key, the latest loaded copy, in a table
    partitioned by pickup date and ``buckets`` hash buckets of the trip key.

    Each micro-batch is merged with the stored rows of only the partitions it touches,
    and those are replaced. The trip key holds the pickup time, so a key never spans two
    partitions. Raise ``buckets`` on large tables so one late row rewrites a slice of a
    day, not the whole day. An interrupted batch is completed by its replay.
    """
    keys = [*TRIP_KEY, "pickup_date", "key_bucket"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = lambda rows: latest_per_key(rows, keys, [LOADED_AT, SOURCE_FILE])
        _merge_batch(valid_trips(batch, rules), batch_id, table_path, checkpoint, latest, buckets)

    _run(stream.writeStream.foreachBatch(merge), checkpoint)


def read_stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The table at ``table_path``, or None before its first batch with rows."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _count_trips(
    stream: DataFrame, table_path: str, checkpoint: str, rules: R.TripRules, count: Callable[[DataFrame], DataFrame]
) -> None:
    """Keep ``count`` of the distinct valid trips of each pickup date up to date.

    The trip keys seen so far are stored beside the checkpoint. A batch adds its own and
    recounts the dates it touches, so late rows count and copies count once.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        keys = valid_trips(batch, rules).select(*TRIP_KEY)
        trips = _merge_batch(keys, batch_id, f"{checkpoint.rstrip('/')}/trips", checkpoint, DataFrame.distinct, 1)
        _replace_partitions(count(trips), table_path, "pickup_date")

    _run(stream.writeStream.foreachBatch(publish), checkpoint)


def daily_borough_counts(
    stream: DataFrame, zones: DataFrame, table_path: str, checkpoint: str,
    rules: R.TripRules = R.DEFAULT_RULES,
) -> None:
    """Running count of distinct valid trips per pickup date and pickup borough, in a
    table partitioned by pickup date."""
    lookup = broadcast_if_small(zones.select("locationid", F.col("borough").alias("pickup_borough")))

    def count(trips: DataFrame) -> DataFrame:
        enriched = trips.join(lookup, trips.pulocationid == lookup.locationid, "left")
        return enriched.groupBy("pickup_date", "pickup_borough").agg(F.count(F.lit(1)).alias("trips"))

    _count_trips(stream, table_path, checkpoint, rules, count)


def zone_hourly_pickups(
    stream: DataFrame, table_path: str, checkpoint: str, rules: R.TripRules = R.DEFAULT_RULES
) -> None:
    """Event-time hourly pickup counts per zone, late rows included, in a table
    partitioned by pickup date."""

    def count(trips: DataFrame) -> DataFrame:
        return (
            trips.where(F.col("pulocationid").isNotNull())
            .groupBy(
                "pickup_date",
                F.col("pulocationid").alias("location_id"),
                hour_start(F.col("tpep_pickup_datetime")).alias("hour_start"),
            )
            .agg(F.count(F.lit(1)).alias("trips"))
        )

    _count_trips(stream, table_path, checkpoint, rules, count)
