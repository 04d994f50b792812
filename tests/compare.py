"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("raw_trips", "taxi_zones", "trip_feed", "landing_files")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of_spark(df, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v, places) for v in r) for r in cur.fetchall()]


def diff_bags(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    """Empty string when both bags are equal, else a short report."""
    lc, rc = Counter(left), Counter(right)
    if lc == rc:
        return ""
    only_l = list((lc - rc).elements())
    only_r = list((rc - lc).elements())
    return (
        f"{len(left)} vs {len(right)} rows; {len(only_l)} only in spark, {len(only_r)} only in oracle\n"
        f"spark: {sorted(only_l, key=repr)[:limit]}\noracle: {sorted(only_r, key=repr)[:limit]}"
    )


def assert_same(df, con, sql: str, places: int = 6) -> None:
    cols, expected = rows_of_duck(con, sql, places)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    report = diff_bags(rows_of_spark(df, places), expected)
    assert not report, report
