"""Top-n rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Rows ranked 1..n within each group by a total ``order``.

    ``row_number() <= n`` lets Spark keep only n rows per group on each side
    of the shuffle, so a large group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
