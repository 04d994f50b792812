"""Keep one row per key: the most recently loaded copy.

Written as ``row_number() == 1`` over the key, which Spark plans as a
partial top-1 on the map side, one shuffle on the key, and a final top-1.
The map-side step collapses repeated copies of a hot key before they cross
the network, so a key holding a large share of the rows does not land whole
in one reducer. The order is total (every column breaks ties), so a task
recomputed after an executor loss picks the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys`` (NULL equals NULL): the row greatest by
    ``newest_first``, ties broken by the remaining columns."""
    rest = [c for c in df.columns if c not in set(keys) | set(newest_first)]
    order = [F.col(c).desc_nulls_last() for c in newest_first] + [
        F.col(c).asc_nulls_last() for c in rest
    ]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def copies_per_key(df: DataFrame, keys: Sequence[str], loaded_at: str, source: str) -> DataFrame:
    """Keys with more than one row: copies, distinct loads and files, and whether
    the copies differ in any column (NULL equal to NULL).

    Two hash aggregations, both with map-side combine. The first groups by the
    whole row and counts it, collapsing exact repeats where they sit; the
    second groups by key: the copies differ exactly when more than one
    distinct row is left for the key.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        rows.groupBy(*keys)
        .agg(
            F.sum("_n").alias("copies"),
            F.count_distinct(F.col(loaded_at)).alias("loads"),
            F.count_distinct(F.col(source)).alias("files"),
            (F.count(F.lit(1)) > 1).alias("values_differ"),
        )
        .where(F.col("copies") > 1)
        .select(*keys, "copies", "loads", "files", "values_differ")
    )
