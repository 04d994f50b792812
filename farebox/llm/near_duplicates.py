"""Near-duplicate documents by MinHash similarity sketches, banding and exact checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.text import NON_SPACE, map_batches, map_groups, mix, shingle_hashes, texts_as_bytes, word_hashes
from farebox.session import materialize

BANDS = 32
ROWS_PER_BAND = 6
# Members of a bucket that are compared in one group.
TILE = 1000
_SKETCH = BANDS * ROWS_PER_BAND
_SEEDS = mix(np.arange(1, 2 * _SKETCH + 1, dtype=np.uint64))


def similarity_sketch(shingles: np.ndarray) -> np.ndarray:
    """A MinHash-style sketch whose every coordinate is filled.

    In each of the first rounds every shingle is hashed into one coordinate and
    the smallest value of the earliest round stays there. A coordinate that all
    of them missed gets the minimum over the whole set in a round of its own, so
    none stays empty. Two sets agree in a coordinate with probability equal to
    their Jaccard similarity, and the share of agreeing coordinates is as
    concentrated as with independent hash functions, at the cost of a few passes
    over the set instead of one per coordinate.
    """
    sketch = np.full(_SKETCH, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    while done < _SKETCH and (not done or sketch.max() == np.iinfo(np.uint64).max):
        rounds = min(_SKETCH - done, max(1, -(-2 * _SKETCH // len(shingles))))
        values = mix(shingles[None, :] ^ _SEEDS[done : done + rounds, None])
        order = np.arange(done, done + rounds, dtype=np.uint64)[:, None] << np.uint64(48)
        np.minimum.at(
            sketch, (values % np.uint64(_SKETCH)).astype(np.int64).ravel(), (order | values >> np.uint64(16)).ravel()
        )
        done += rounds
    for missed in np.flatnonzero(sketch == np.iinfo(np.uint64).max):
        values = mix(shingles ^ _SEEDS[_SKETCH + missed]) >> np.uint64(16)
        sketch[missed] = np.uint64(_SKETCH + missed) << np.uint64(48) | values.min()
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of coordinates; keys of different bands differ."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sketch.reshape(BANDS, ROWS_PER_BAND).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([shingles.sum(), mix(shingles ^ _SEEDS[0]).sum()], np.uint64).tobytes()


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    def make(batch: pa.RecordBatch) -> dict:
        sets = [shingle_hashes(word_hashes(x, NON_SPACE), size) for x in texts_as_bytes(batch["text"])]
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
            "set_key": pa.array([_set_key(x) if len(x) else None for x in sets], pa.binary()),
            "bands": pa.array([band_keys(similarity_sketch(x)) if len(x) else None for x in sets], pa.list_(pa.int64())),
        }

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        make,
        "doc_id long, n_shingles long, set_key binary, bands array<long>",
    )


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """Each document's sorted distinct shingle hashes, eight bytes apiece."""

    def make(batch: pa.RecordBatch) -> dict:
        sets = [shingle_hashes(word_hashes(x, NON_SPACE), size).tobytes() for x in texts_as_bytes(batch["text"])]
        return {"doc_id": batch["doc_id"], "shingles": pa.array(sets, pa.binary())}

    return map_batches(docs, make, "doc_id long, shingles binary")


def _similar(shared: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (left + right - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets have at least ``percent`` similarity."""

    def make(batch: pa.RecordBatch) -> dict:
        keep = []
        for a, b in zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist(), strict=True):
            left, right = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            keep.append(bool(_similar(shared, len(left), len(right), percent)))
        kept = batch.select(["a", "b"]).filter(pa.array(keep))
        return {"a": kept["a"], "b": kept["b"]}

    sides = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    return map_batches(sides.select("a", "b", "set_a", "set_b"), make, "a long, b long")


def _links_between_parts(parts: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the parts of one bucket as far as its sets allow.

    Every member outside the largest part is compared with all members that are
    not yet joined to it; nothing is compared twice within a part.
    """
    _, part = np.unique(parts, return_inverse=True)
    lengths = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    links = []
    for i in np.flatnonzero(part != np.bincount(part).argmax()):
        own = codes[starts[i] : starts[i] + lengths[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        for j in np.flatnonzero(_similar(shared, lengths, lengths[i], percent) & (part != part[i])):
            if part[j] != part[i]:
                links.append((i, j))
                part[part == part[j]] = part[i]
    return links


def _missing_links(buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the parts that meet in a bucket: rows ``(band, member, part)``.

    A bucket of more than ``TILE`` members is dealt into blocks, and each pair of
    blocks becomes a group of its own, so no task holds a large bucket.
    """

    def make(table: pa.Table, starts: np.ndarray) -> dict:
        members, parts = table["member"].to_numpy(), table["part"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        found = [
            (members[low + i], members[low + j])
            for low, high in zip(starts[:-1], starts[1:], strict=True)
            for i, j in _links_between_parts(parts[low:high], sets[low:high], percent)
        ]
        return {"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())}

    sized = buckets.groupBy("band").agg(
        F.ceil(F.count("*") / TILE).alias("blocks"), F.min("part").alias("low"), F.max("part").alias("high")
    )
    dealt = (
        buckets.join(sized.where("low < high"), "band")
        .withColumn("block", F.pmod(F.xxhash64("member"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("tile"), "member", "part")
    )
    return map_groups(dealt.join(sets, dealt.member == sets.doc_id).drop("doc_id"), "tile", make, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets are at least ``percent`` similar.

    Words are runs of non-space characters with A-Z lower-cased. ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id, n_shingles, component_id, kept``, where ``component_id`` is the
    smallest doc_id reachable over links and ``kept`` marks that document.

    Null and empty texts have no shingles and are linked with nothing. A text with
    fewer words than a shingle is one shingle. Rows that share a doc_id count as one
    document with several texts. Rows with a null doc_id take no part and are kept.

    Documents with equal sets are merged first, so groups of copies of any size
    cost one representative. Representatives meet in the bands of their sketches
    (a pair at 80 percent similarity is missed once in 15,000). Each is first
    compared with one leader per bucket; buckets that this leaves in several
    components are then compared in full, block against block.
    """
    docs = docs.select("doc_id", "text")
    sketched = materialize(_sketched(docs, shingle_size), "sketches")
    classes = sketched.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("member"), F.first("bands").alias("bands")
    )
    buckets = classes.select("member", F.explode("bands").alias("band"))
    # The band's key is random, so this takes another leader in each band of a large group.
    leader = F.min(F.col("member").bitwiseXOR(F.col("band"))).bitwiseXOR(F.col("band"))
    leaders = buckets.groupBy("band").agg(leader.alias("leader"), F.count("*").alias("size")).where("size > 1")
    shared = materialize(buckets.join(leaders, "band").select("band", "member", "leader"), "buckets")

    involved = shared.select(F.col("member").alias("doc_id")).distinct()
    sets = materialize(_sets(docs.join(involved, "doc_id", "left_semi"), shingle_size), "shingle_sets")
    first = shared.where("member <> leader").select(F.col("leader").alias("a"), F.col("member").alias("b")).distinct()
    links = materialize(_confirmed(first, sets, percent), "links")
    found = connected_components(links)
    placed = shared.join(found, F.col("member") == F.col("node"), "left").select(
        "band", "member", F.coalesce("component", "member").alias("part")
    )
    more = materialize(_missing_links(materialize(placed, "buckets"), sets, percent), "links")
    same_set = (
        sketched.where("set_key is not null and doc_id is not null")
        .join(classes.select("set_key", "member"), "set_key")
        .select(F.col("member").alias("a"), F.col("doc_id").alias("b"))
        .where("a <> b")
    )
    groups = connected_components(links.union(more).union(same_set))
    return (
        sketched.join(groups, sketched.doc_id == groups.node, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_pairs_of_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_size=2)
