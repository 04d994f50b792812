"""Draw documents that resemble a target text collection, by importance resampling."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.checksums import crc32_of_spans
from farebox.llm.text import ALPHANUMERIC, LOWER, map_batches, texts_as_bytes
from farebox.session import materialize

BUCKETS = 10_000
SEED = 7
SHARE_PERCENT = 25
MIN_WORDS = 20

# Texts are read together up to this many bytes, and their words in blocks.
_TOGETHER = 4 << 20
_WORDS = 1 << 16


def _together(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    low = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _TOGETHER:
            yield low, i
            low, size = i, 0
        size += len(text)
    if texts:
        yield low, len(texts)


def features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words and pairs of consecutive words of UTF-8 texts, block by block: the text
    each word belongs to, the text each feature belongs to, and the feature's CRC-32.

    Words are runs of letters, digits and bytes beyond ASCII with A-Z lower-cased; a
    pair is joined by one space.
    """
    for low, high in _together(texts):
        data = np.frombuffer(b"\0".join(texts[low:high]) + b"\0", np.uint8)
        bounds = np.cumsum([len(x) + 1 for x in texts[low:high]])
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = ALPHANUMERIC[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        all_starts, all_ends = edges[::2], edges[1::2]
        for at in range(0, len(all_starts), _WORDS):
            starts, ends = all_starts[at : at + _WORDS + 1], all_ends[at : at + _WORDS + 1]
            own = min(_WORDS, len(starts))  # one word more, for the last pair
            part = data[starts[0] : ends[-1] + 1]
            keep = ALPHANUMERIC[part]
            keep[ends - starts[0]] = True
            words = np.where(ALPHANUMERIC[part], LOWER[part], 0x20)[keep]
            word_ends = np.cumsum(ends - starts + 1) - 1
            word_starts = word_ends - (ends - starts)
            text = np.searchsorted(bounds, starts, side="right") + low
            pairs = np.flatnonzero(text[1:] == text[:-1])
            yield (
                text[:own],
                np.concatenate([text[:own], text[pairs]]),
                crc32_of_spans(
                    words,
                    np.concatenate([word_starts[:own], word_starts[pairs]]),
                    np.concatenate([word_ends[:own], word_ends[pairs + 1]]),
                ),
            )


def bucket_counts(rows: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, crc in features(texts_as_bytes(batch["text"])):
                total += np.bincount(crc % np.uint32(BUCKETS), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int64), "n": total[used]})

    counted = rows.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():  # at most BUCKETS rows
        out[row.bucket] = row.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed target to source frequency, per bucket."""
    totals = float(target.sum() + BUCKETS), float(source.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((float(t) + 1) * totals[1] / ((float(s) + 1) * totals[0])))
            for s, t in zip(source, target, strict=True)
        ],
        np.int64,
    )


def _weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    def make(batch: pa.RecordBatch) -> dict:
        n = batch.num_rows
        n_words, n_features, total = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for words, texts, crc in features(texts_as_bytes(batch["text"])):
            n_words += np.bincount(words, minlength=n)
            n_features += np.bincount(texts, minlength=n)
            # Whole numbers far below 2^53, so the sums are exact.
            total += np.bincount(texts, gains[crc % np.uint32(BUCKETS)], minlength=n).astype(np.int64)
        return {
            "doc_id": batch["doc_id"],
            "n_words": n_words,
            "n_features": n_features,
            "weight": total // np.maximum(n_features, 1),
        }

    schema = "doc_id long, n_words long, n_features long, weight long"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)


def _with_noise(weighted: DataFrame, seed: int) -> DataFrame:
    """Add each document's Gumbel noise, taken from a hash of its doc_id: the highest
    scores are then a draw without replacement in proportion to the weights' powers."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return weighted.withColumn("score", F.col("weight") + F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))))


def _ranked(scored: DataFrame, share_percent: int, min_words: int) -> DataFrame:
    """Number the drawn documents from the highest score.

    Scores are whole thousandths of logarithms of 32-bit fractions and count ratios, so
    they take some ten thousand values however many documents there are. Their counts
    give each value its first rank; only documents of equal score are sorted together.
    """
    fits = F.col("n_words") >= min_words
    counts = sorted(((r.score, r["n"]) for r in scored.where(fits).groupBy("score").agg(F.count("*").alias("n")).collect()), reverse=True)
    left = share_percent * sum(n for _, n in counts) // 100
    first, before = [], 0
    for score, n in counts:
        if before >= left:
            break
        first.append((score, before))
        before += n
    ahead = scored.sparkSession.createDataFrame(first, "drawn_score long, before long")
    lowest = first[-1][0] if first else None
    among_equals = F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "n_words"))
    candidate = fits & F.coalesce(F.col("score") >= F.lit(lowest), F.lit(False))
    drawn = (
        scored.where(candidate)
        .withColumn("nth", among_equals)
        .join(F.broadcast(ahead), F.col("score") == F.col("drawn_score"))
        .withColumn("rank", F.col("before") + F.col("nth"))
        .withColumn("rank", F.when(F.col("rank") <= left, F.col("rank")))
    )
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(*columns).union(scored.where(~candidate).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def resample_towards(
    docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw ``share_percent`` of ``docs`` so that their words resemble those of ``target``.

    Words and pairs of consecutive words are counted in hashed buckets over all of both
    tables. A document's weight is the mean log ratio of target to source frequency over
    its features, in thousandths; noise from a hash of its doc_id turns the ranking into
    a random draw that any rerun repeats. ``docs`` needs ``doc_id`` and ``text``,
    ``target`` needs ``text``; other columns are ignored.

    Returns one row per input row: ``doc_id, n_features, weight, score, rank``. Only
    documents with at least ``min_words`` words can be drawn; ``rank`` counts the drawn
    ones from the highest score, ties to the smaller doc_id, and is null for the others.
    Null and empty texts have no features and weight 0. An empty target makes all words
    of the source equally unusual. Rows that repeat a doc_id are drawn on their own.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = materialize(_with_noise(_weighted(docs, gains), seed), "importance")
    return _ranked(scored, share_percent, min_words)


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw the quarter of ``documents`` that resembles the benchmark's texts."""
    return resample_towards(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
