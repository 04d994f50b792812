"""Text helpers for the DuckDB statements that restate each job as plain SQL.

The statements serve as an independent statement of what a job returns; the
tests run them in DuckDB over the same tables and compare. Rounding follows
the same rules as the Spark jobs: per-row values round their decimal text
half away from zero; means and shares are exact in integer units.
"""

from __future__ import annotations


def rnd(expr: str, dp: int) -> str:
    """Round a double half away from zero on its shortest decimal text."""
    return (
        f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38,9)), {dp}) AS DOUBLE)"
    )


def ratio(num: str, den: str, dp: int) -> str:
    """Exact num/den of integers rounded half away from zero to dp decimals."""
    n = f"(CAST(({num}) AS HUGEINT) * {10**dp})"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) / {float(10**dp)} END)"
    )


def units(expr: str, scale: int = 2) -> str:
    return f"CAST(round(({expr}) * {10**scale}) AS BIGINT)"


def mean(expr: str, dp: int, scale: int = 2) -> str:
    """Aggregate: exact mean of values with at most ``scale`` decimals, rounded."""
    u = units(expr, scale)
    return ratio(f"sum({u})", f"count({u}) * {10**scale}", dp)


def money_sum(expr: str, scale: int = 2) -> str:
    return f"(sum({units(expr, scale)}) / {float(10**scale)})"


def pct(part: str, whole: str, dp: int = 2) -> str:
    return ratio(f"({part}) * 100", whole, dp)
