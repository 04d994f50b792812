"""Stable text identifiers built from key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_SENTINEL = "__null__"


def surrogate_key(cols: Sequence[str | Column], sentinel: str = NULL_SENTINEL) -> Column:
    """MD5 (32 lower-case hex chars) of the values as text joined with '-';
    NULL renders as ``sentinel`` so equal keys, NULLs included, get equal ids."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(sentinel))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))
