"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import materialize


def _stars(edges: DataFrame, upward: bool) -> DataFrame:
    """Relink every node's neighbours to the smallest node it knows.

    ``upward`` relinks the larger neighbours (edges taken both ways), else the
    smaller ones and the node itself. The minimum is a partial aggregation and
    the join splits skewed keys, so a node with very many neighbours is spread.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    if upward:
        links = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    least = links.groupBy(F.col("node").alias("of")).agg(F.min("near").alias("low"))
    joined = links.join(least, links.node == least.of).withColumn("low", F.least("low", "node"))
    if upward:
        relinked = joined.where("near > node").select(F.col("low").alias("a"), F.col("near").alias("b"))
    else:
        relinked = joined.select(
            F.col("low").alias("a"), F.explode(F.array("near", "node")).alias("b")
        ).where("a <> b")
    return relinked.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edges ``(a, b)`` of comparable ids.

    Returns ``(node, component)``, component being the smallest node reachable.
    Null ends and loops are ignored; a node without an edge has no row. Alternates
    relinking towards larger and smaller neighbours until only stars are left
    (a number of passes logarithmic in the graph's size). Each pass is written to
    the shared checkpoint folder, so a lost executor repeats one pass at most.
    """
    edges = edges.select("a", "b").where("a <> b")
    before = None
    while True:
        edges = materialize(_stars(_stars(edges, upward=True), upward=False), "components")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    members = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return members.union(roots)
