"""Streams over raw rows split into several files, processed one file per
micro-batch, with a stop and restart in the middle."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.schemas import RAW_SCHEMA
from farebox.streaming import trip_streams as TS
from tests.compare import rows_of_spark


def split_by_load(spark, raw, folder, parts=4):
    """Write raw rows as ``parts`` files in load-time order, one write per file,
    so later loads arrive in later micro-batches."""
    bounds = raw.select(F.percentile_approx("_loaded_at", [i / parts for i in range(1, parts)]).alias("q")).first().q
    edges = [None, *bounds, None]
    for i in range(parts):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_loaded_at") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("_loaded_at") <= F.lit(hi))
        raw.where(cond).coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder):
    return TS.raw_stream(spark, folder, max_files_per_trigger=1)


def bag(df):
    return Counter(rows_of_spark(df))


def test_later_copy_replaces_emitted_one(spark, scratch):
    from tests.rows import raw_rows
    import datetime as dt

    src = os.path.join(scratch, "src")
    raw_rows(spark, [{}]).write.parquet(src)
    table = os.path.join(scratch, "latest")
    TS.upsert_latest(stream_of(spark, src), table, os.path.join(scratch, "cp"))
    raw_rows(spark, [{"tip_amount": 3.0, "_loaded_at": dt.datetime(2024, 5, 1)}]).write.mode("append").parquet(src)
    TS.upsert_latest(stream_of(spark, src), table, os.path.join(scratch, "cp"))
    rows = spark.read.parquet(table).collect()
    assert len(rows) == 1 and rows[0].tip_amount == 3.0
    assert spark.read.schema(RAW_SCHEMA).parquet(src).count() == 2


def test_batch_stopped_while_replacing_partitions_loses_no_rows(spark, scratch, monkeypatch):
    from tests.rows import raw_rows
    import datetime as dt
    import pytest

    src, table, checkpoint = (os.path.join(scratch, x) for x in ("src", "latest", "cp"))
    raw_rows(spark, [{"fare_amount": 5.0}, {"fare_amount": 6.0}]).coalesce(1).write.parquet(src)
    TS.upsert_latest(stream_of(spark, src), table, checkpoint)
    later = {"fare_amount": 7.0, "_loaded_at": dt.datetime(2024, 5, 1)}
    raw_rows(spark, [later]).coalesce(1).write.mode("append").parquet(src)

    def stop_midway(rows, path, *columns):
        # As when the process ends after the old partition is gone and before the new one is there.
        spark.read.parquet(path).where("false").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(TS, "_replace_partitions", stop_midway)
        with pytest.raises(Exception, match="stopped"):
            TS.upsert_latest(stream_of(spark, src), table, checkpoint)
    assert spark.read.parquet(table).count() == 0
    TS.upsert_latest(stream_of(spark, src), table, checkpoint)
    assert sorted(r.fare_amount for r in spark.read.parquet(table).collect()) == [5.0, 6.0, 7.0]


def test_merged_copies_do_not_pile_up(spark, scratch):
    from tests.rows import raw_rows

    src, table, checkpoint = (os.path.join(scratch, x) for x in ("src", "latest", "cp"))
    for fare in range(1, 5):
        raw_rows(spark, [{"fare_amount": float(fare)}]).coalesce(1).write.mode("append").parquet(src)
    TS.upsert_latest(stream_of(spark, src), table, checkpoint)
    assert spark.read.parquet(table).count() == 4
    assert len([x for x in os.listdir(checkpoint) if x.startswith("merged")]) == 2


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.stream_daily_borough_counts, 1),
        (jobs.stream_dedup_trips, 2),
        (jobs.stream_validate_and_quarantine, 3),
        (jobs.stream_zone_hourly_pickups, 1),
    ],
)
def test_streamed_raw_table_may_be_a_file_or_a_folder(spark, scratch, job, expected):
    from tests.rows import raw_rows, zones

    # Two trips of one hour and a row without distance, in two files.
    rows = raw_rows(spark, [{}, {"fare_amount": 6.0}, {"trip_distance": 0.0}]).repartition(2)
    rows.write.parquet(f"{scratch}/folder/raw_trips.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/parts")
    part = next(f for f in os.listdir(f"{scratch}/parts") if f.startswith("part-"))
    os.mkdir(f"{scratch}/file")
    os.link(f"{scratch}/parts/{part}", f"{scratch}/file/raw_trips.parquet")
    found = []
    for tables in ("folder", "file"):
        zones(spark).write.parquet(f"{scratch}/{tables}/taxi_zones.parquet")
        found.append(bag(job(spark, f"{scratch}/{tables}")))
    assert found[0] == found[1]
    assert found[0].total() == expected
