"""Approximate nearest neighbours from several shifted space-filling curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.text import map_batches, map_groups

DIMENSIONS, BITS = 15, 4
# Vectors that one group holds at about most, for a curve without a crowded point.
TILE = 2000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer grid cells (row, dimension)."""
    x = cells.T.astype(np.uint64)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        high, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for i in range(len(x)):
            inverted = (x[i] & high) > 0
            swapped = np.where(inverted, np.uint64(0), (x[0] ^ x[i]) & low)
            x[0] = np.where(inverted, x[0] ^ low, x[0] ^ swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips = np.where((x[-1] >> np.uint64(bit)) & one, flips ^ np.uint64((1 << bit) - 1), flips)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << one | (row >> np.uint64(bit)) & one
    return keys


@dataclass
class CurveIndex:
    """Projections, shifts and range bounds of each curve, fitted on a sample."""

    centre: np.ndarray
    maps: np.ndarray  # (curve, input, projected)
    low: np.ndarray
    width: np.ndarray
    shift: np.ndarray
    bounds: list[np.ndarray] | None = None

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        cells = ((vectors - self.centre) @ self.maps[curve] - self.low[curve]) / self.width[curve] + self.shift[curve]
        top = (1 << BITS) - 1
        return hilbert_keys(np.clip(cells / 1.5 * (top + 1), 0, top).astype(np.int64), BITS)

    def ranges(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        """The number of the key range that holds each vector."""
        return np.searchsorted(self.bounds[curve], self.keys(vectors, curve), side="right")


def fit_curves(sample: np.ndarray, curves: int, ranges: int, seed: int = 0) -> CurveIndex:
    """Project on the sample's principal axes, turn and shift them anew for each curve,
    and cut each curve into ranges that hold equal shares of the sample."""
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    axes = np.linalg.svd(sample - centre, full_matrices=False)[2][:DIMENSIONS].T
    dims = axes.shape[1]
    maps = np.stack([axes @ np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(curves)])
    projected = np.einsum("nd,cdp->cnp", sample - centre, maps)
    low = projected.min(axis=1)
    width = np.maximum(projected.max(axis=1) - low, 1e-12)
    index = CurveIndex(centre, maps, low, width, rng.random((curves, dims)) / 2)
    shares = np.arange(1, ranges) / ranges
    index.bounds = [
        np.quantile(index.keys(sample, c), shares, method="inverted_cdf").astype(np.uint64) for c in range(curves)
    ]
    return index


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, curves: int = 8, max_ranges: int = 20, reach: int = 2, sample: int = 4000
) -> DataFrame:
    """The ``k`` nearest rows to each query by Euclidean distance, approximately.

    ``vectors`` needs ``vec_id`` and ``embedding``; rows where the column ``is_query``
    holds are queries. Returns ``query_id, rank, vec_id, score``, nearest first, ties to
    the smaller vec_id; a row is no neighbour of its own vec_id.

    All vectors lie in the key ranges of several Hilbert curves, fitted on a sample of
    at most ``sample`` vectors. On each curve a query is compared with the vectors of its
    own range and of ``reach`` ranges on either side; the nearest over all curves remain.
    Distances are exact, in double precision. Where vectors have no structure in few
    dimensions, a recall of 0.9 needs windows that cover most of them: the ranges are a
    fixed share of the table. Small tables are one window and give exact results.

    Vectors that are null, all zero, of another length than most, or that hold a null or
    non-finite component take no part.
    """
    embedding = F.col("embedding").cast("array<double>")
    usable = (
        vectors.where("vec_id is not null and embedding is not null")
        .select(F.col("vec_id").cast("long"), embedding.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
        .where(F.exists("vector", lambda x: x != 0))
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(2).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], schema)
    length, total = lengths[0]
    usable = usable.where(F.size("vector") == length)
    chosen = usable.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    ranges = int(min(max_ranges, max(1, total // 250)))
    index = fit_curves(np.array([r.vector for r in chosen]), curves, ranges)
    slices = -(-total // (ranges * TILE))

    def place(batch: pa.RecordBatch) -> dict:
        """Each vector goes to one slice of its range per curve, each query to all slices
        of the ranges it reaches."""
        rows = np.array(batch["vector"].to_pylist())
        ids, asks = batch["vec_id"].to_numpy(), batch["query"].to_numpy(zero_copy_only=False)
        tiles, at, roles = [], [], []
        for curve in range(curves):
            of = index.ranges(rows, curve)
            tile = lambda r, s: (curve * ranges + r) * slices + s
            tiles.append(tile(of, ids % slices))
            at.append(np.arange(len(ids)))
            roles.append(np.zeros(len(ids), bool))
            for step in range(-reach, reach + 1):
                near = np.flatnonzero(asks & (of + step >= 0) & (of + step < ranges))
                for s in range(slices):
                    tiles.append(tile(of[near] + step, s))
                    at.append(near)
                    roles.append(np.ones(len(near), bool))
        at = np.concatenate(at)
        return {
            "tile": pa.array(np.concatenate(tiles).astype(np.int64)),
            "query": pa.array(np.concatenate(roles)),
            "vec_id": pa.array(ids[at]),
            "vector": batch["vector"].take(pa.array(at)),
        }

    def compare(table: pa.Table, starts: np.ndarray) -> dict:
        ids, asks = table["vec_id"].to_numpy(), table["query"].to_numpy()
        rows = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), length)
        found = []
        for low, high in zip(starts[:-1], starts[1:], strict=True):
            own, group = ids[low:high], rows[low:high]
            targets = np.flatnonzero(~asks[low:high])
            if not len(targets):
                continue
            squares = (group[targets] ** 2).sum(axis=1)
            for q in np.flatnonzero(asks[low:high]):
                rough = squares - 2 * (group[targets] @ group[q])
                rough[own[targets] == own[q]] = np.inf
                # All that rounding may have put behind the k-th are measured exactly.
                limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
                near = targets[(rough <= limit + 1e-9 * (1 + squares.max())) & (rough < np.inf)]
                distance = np.sqrt(((group[near] - group[q]) ** 2).sum(axis=1))
                best = np.lexsort((own[near], distance))[:k]
                found += [(own[q], own[near[i]], distance[i]) for i in best]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return {name: pa.array(v, kind) for (name, kind), v in zip(kinds.items(), columns, strict=True)}

    placed = map_batches(usable, place, "tile long, query boolean, vec_id long, vector array<double>")
    pairs = map_groups(placed, "tile", compare, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        pairs.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest of ``embeddings`` for every vector whose id is divisible by 100."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
