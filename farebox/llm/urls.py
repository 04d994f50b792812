"""URL filter: rules on host and path, carried over to redirect and canonical aliases."""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farebox.llm.components import connected_components
from farebox.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, A-Z lower-cased, and the
    path up to a query or fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def address(host: Column, path: Column) -> Column:
    """The address that ``www.`` and ``m.`` hosts and trailing slashes redirect to; the
    scheme, query and fragment are not part of it."""
    bare = F.regexp_replace(host, r"^(www|m)\.(?=.*\.)", "")
    return F.when(host != "", F.concat(bare, F.regexp_replace(path, "/+$", "")))


def _join(base: str | None, target: str | None) -> str | None:
    try:
        return urljoin(base, target) if base and target else None
    except ValueError:  # such as an unclosed bracket in the host
        return None


@F.pandas_udf(StringType())
def _joined(bases: pd.Series, targets: pd.Series) -> pd.Series:
    return pd.Series([_join(*pair) for pair in zip(bases, targets, strict=True)], dtype=object)


def link_target(source: Column, target: Column) -> Column:
    """The full url of a link on the page ``source``; null if it can't be read as one."""
    host, path = host_and_path(source)
    # The scheme is not part of an address; a known one lets any url serve as the base.
    joined = _joined(F.concat(F.lit("http://"), host, path), target)
    return F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), target).otherwise(joined)


def _matching_rule(host: Column, path: Column, rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    found = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every page by its url.

    ``pages`` needs ``page_id, url, html``; ``redirects`` may add known ones as
    ``(source, target)`` urls. Returns one row per page: ``page_id, host, path, rule,
    verdict``. The longest rule that fits a url decides. A url without a rule takes the
    verdict of its aliases: urls that are one address but for ``www.``, ``m.``, scheme,
    query, fragment or a trailing slash, or that redirects, refresh tags or canonical
    links connect over any number of steps. An allowed alias wins over a blocked one;
    without either the url is allowed. Null urls and urls without ``://`` have an empty
    host and path, no aliases and are allowed. Relative targets start from the page's url.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*",
        _matching_rule(F.col("host"), F.col("path"), rules, lambda r: r.host + r.path).alias("rule"),
        _matching_rule(F.col("host"), F.col("path"), rules, lambda r: r.verdict).alias("by_rule"),
        address(F.col("host"), F.col("path")).alias("address"),
    )
    linked = pages.where(F.col("html").rlike("(?i)canonical|http-equiv")).select(
        F.col("url").alias("source"),
        F.explode(
            F.concat(
                F.regexp_extract_all("html", F.lit(_CANONICAL), 1), F.regexp_extract_all("html", F.lit(_REFRESH), 1)
            )
        ).alias("target"),
    )
    if redirects is not None:
        linked = linked.union(redirects.select("source", "target"))
    linked = linked.select("source", link_target(F.col("source"), F.col("target")).alias("target"))
    edges = linked.select(
        address(*host_and_path(F.col("source"))).alias("a"), address(*host_and_path(F.col("target"))).alias("b")
    )
    # Components read the edges in every round, the pages only once.
    groups = connected_components(materialize(edges.where("a is not null and b is not null").distinct(), "edges"))
    placed = judged.join(groups, F.col("address") == F.col("node"), "left").withColumn(
        "alias_group", F.coalesce("component", "address")
    )
    decided = (
        placed.where("by_rule is not null")
        .groupBy(F.col("alias_group").alias("decided_group"))
        .agg(F.max((F.col("by_rule") == "allow").cast("int")).alias("allowed"))
    )
    inherited = F.when(F.col("allowed") == 0, "block").otherwise("allow")
    return placed.join(decided, F.col("alias_group") == F.col("decided_group"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", inherited).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for the urls of ``pages``."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
