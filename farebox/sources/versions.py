"""Tables whose parts are replaced together by one small write.

New data goes to folders of its own first. A log under the tables' folder then names, in
one file, all tables and parts that it replaces: readers see either none or all of them,
and a job that stops earlier leaves only folders that nobody reads. There is one writer
at a time. Replaced folders stay, for readers that still use them; expire them by age.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "version long, table_name string, part string, path string"


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_present(spark, f"{root.rstrip('/')}/_versions/log", _LOG_SCHEMA)


def new_folder(root: str) -> str:
    """A fresh folder that plain readers of ``root`` do not see."""
    return f"{root.rstrip('/')}/_versions/{uuid.uuid4().hex}"


def switch(spark: SparkSession, root: str, replaced: Iterable[tuple[str, str | None, str]]) -> None:
    """Make ``(table, part, folder)`` current, all at once. A null part is the whole table."""
    log = _log(spark, root)
    last = log.agg(F.max("version")).first()[0] if log is not None else None
    rows = [((last or 0) + 1, *r) for r in replaced]
    spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/_versions/log"
    )


def current(spark: SparkSession, root: str, table: str) -> tuple[str | None, dict[str, str]]:
    """The folder of the whole table, if it has one, and those of parts replaced since."""
    log = _log(spark, root)
    if log is None:
        return None, {}
    newest = log.where(F.col("table_name") == table).groupBy("part").agg(
        F.max("version").alias("version"), F.max_by("path", "version").alias("path")
    )
    rows = {r.part: r for r in newest.collect()}  # one row per part
    whole = rows.pop(None, None)
    since = whole.version if whole else 0
    return whole.path if whole else None, {part: r.path for part, r in rows.items() if r.version > since}


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> None:
    """Replace the tables in full. Readers see the old ones until all are written."""
    folders = {name: new_folder(root) for name in tables}
    for name, df in tables.items():
        df.write.parquet(folders[name])
    switch(spark, root, [(name, None, folder) for name, folder in folders.items()])


def read_table(spark: SparkSession, root: str, table: str, date_column: str = "pickup_date") -> DataFrame:
    """The current rows of a published table, of which single dates may have been replaced."""
    whole, parts = current(spark, root, table)
    if whole is None:
        raise FileNotFoundError(f"no table {table} under {root}")
    df = spark.read.parquet(whole)
    if not parts:
        return df
    by_folder: dict[str, list[dt.date]] = defaultdict(list)
    for part, folder in parts.items():
        by_folder[folder].append(dt.date.fromisoformat(part))
    schema, day = df.schema, F.col(date_column)
    df = df.where(~day.isin([d for dates in by_folder.values() for d in dates]))
    for folder, dates in by_folder.items():
        df = df.unionByName(spark.read.schema(schema).parquet(folder).where(day.isin(dates)))
    return df
