"""Spark session and storage-location helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import RAW_SCHEMA, ZONE_SCHEMA

# Runtime settings the jobs apply to any session they are given. The staging
# projection is wide; HotSpot does not JIT-compile a method over 8000 bytes of
# bytecode, so whole-stage code generation is limited to methods the JIT will
# compile (larger plans fall back to per-operator generated code, which is
# split into small methods).
JOB_RUNTIME_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Session settings the jobs are written for: adaptive execution (coalescing
# and skew splitting of shuffles), wall-clock timestamps read as
# timestamp_ntz, and a fixed session zone so no result depends on the host.
RECOMMENDED_CONF = {
    **JOB_RUNTIME_CONF,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    app_name: str = "farebox",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_job_settings(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_RUNTIME_CONF`` (runtime SQL settings only) to ``spark``."""
    for k, v in JOB_RUNTIME_CONF.items():
        spark.conf.set(k, v)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or the
    checkpoint folder set on the SparkContext). A session in local mode that names
    none gets a temporary folder."""
    if spark.sparkContext.master.partition("[")[0] == "local":
        use_local_checkpoint_dir_if_unset(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate tables need a "
            "shared folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder under the shared checkpoint
    folder and return the table read back: the plan runs once, its lineage is
    cut, and later readers scan only the columns they need."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw trip table (a Parquet file or folder) with its declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def read_zone_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ZONE_SCHEMA).parquet(path)


def use_local_checkpoint_dir_if_unset(spark: SparkSession, folder: str | None = None) -> None:
    """For local runs and tests only: point checkpoints at ``folder``, by default a new
    temporary one, when the session names no checkpoint folder."""
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(folder or tempfile.mkdtemp(prefix="farebox-checkpoints-"))
