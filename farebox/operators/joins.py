"""Joins to small dimensions, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we are willing to ship to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the plain
    DataFrame is returned and Spark plans a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_dimension(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: dict[str, str],
    small_dim: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``fact_key = dim_key`` adding ``columns`` (dim name -> new
    name). Unmatched and NULL keys give NULLs; fact rows never multiply as long
    as ``dim_key`` is unique."""
    side = small_dim if small_dim is not None else broadcast_if_small(dim)
    renamed = side.select(
        F.col(dim_key).alias(f"__{fact_key}_k"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    return facts.join(renamed, F.col(fact_key) == F.col(f"__{fact_key}_k"), "left").drop(
        f"__{fact_key}_k"
    )
