"""Token ids of a corpus in compressed files that any range can be read from.

The ids of all documents, in ascending doc_id order and each followed by an end id, form
one sequence. It is stored in two Parquet tables of a folder:

``shards``: one row per run of up to ``SHARD`` ids. ``part`` and ``at`` place it (ids of
the same part before it); ``n_ids`` counts its ids; ``doc_ids`` and ``doc_lengths`` list
its documents with their ids in this shard, and ``skipped`` says how many ids of the first
one lie in earlier shards. ``symbols``, ``rules`` and ``lengths`` are the shard's grammar
(see ``grammar``) as little-endian unsigned 32-bit integers, ``first_rule`` its first rule.

``parts``: the place in the whole sequence where each part starts.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.checksums import crc32_joined
from farebox.llm.grammar import Grammar, compress
from farebox.llm.text import map_batches
from farebox.llm.tokens import ByteLevelTokenizer, WordCache, pieces_of, words_of
from farebox.session import new_work_dir

SHARD = 1 << 20
END_ID = 2
# Texts are encoded in groups, and long ones in pieces, of about this many characters.
_TOGETHER = 1 << 20

_SHARD_SCHEMA = (
    "part long, at long, n_ids long, skipped long, doc_ids array<long>, doc_lengths array<long>, "
    "first_rule long, rules binary, lengths binary, symbols binary"
)


@functools.cache
def _tokenizer(path: str) -> tuple[ByteLevelTokenizer, WordCache]:
    """Kept for all tasks of a worker process."""
    tokenizer = ByteLevelTokenizer(path)

    def encode(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        # The first word of a text stands behind a space that is not part of it.
        first = np.array([x.startswith(" ") for x in words])
        ids, lengths = tokenizer.encode_words([x for x in words if x[0] != " "])
        first_ids, first_lengths = tokenizer.encode([x[1:] for x in words if x[0] == " "])
        all_lengths = np.empty(len(words), np.int64)
        all_lengths[first], all_lengths[~first] = first_lengths, lengths
        out, of_first = np.empty(all_lengths.sum(), np.int64), np.repeat(first, all_lengths)
        out[of_first], out[~of_first] = first_ids, ids
        return [(out, all_lengths)]

    return tokenizer, WordCache(encode, 12 << 20)


def _encoded(batch: pa.RecordBatch, cache: WordCache, end_id: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Documents or pieces of them: doc_ids, their numbers of ids, and the ids. A null
    number marks that the document goes on."""
    docs, words, sizes, last, size = [], [], [], [], 0

    def flush():
        ids, lengths = cache.columns[0].take(rows) if len(rows := cache.look_up(words)) else (np.empty(0, np.int64),) * 2
        ends = np.cumsum(lengths)[np.cumsum(sizes) - 1]
        closing = np.array(last)
        counts = np.diff(ends, prepend=0) + closing
        return docs, counts, np.insert(ids, ends[closing], end_id), closing

    for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
        pieces = pieces_of(text.as_py() or "", _TOGETHER)
        piece = next(pieces)
        first = " "
        while piece is not None:
            following = next(pieces, None)
            found = words_of(piece)
            found[0] = first + found[0]
            docs.append(doc)
            words += found
            sizes.append(len(found))
            last.append(following is None)
            size += len(piece)
            first, piece = "", following
            if size >= _TOGETHER:
                yield flush()
                docs, words, sizes, last, size = [], [], [], [], 0
    if docs:
        yield flush()


class _Open:
    """Ids that wait for their shard to fill."""

    def __init__(self, part: int, first_rule: int):
        self.part, self.first_rule, self.at, self.skipped = part, first_rule, 0, 0
        self.docs: list = []
        self.counts, self.closing, self.ids = np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)

    def add(self, docs: list, counts: np.ndarray, ids: np.ndarray, closing: np.ndarray) -> None:
        self.docs = self.docs + docs
        self.counts = np.concatenate([self.counts, counts])
        self.closing = np.concatenate([self.closing, closing])
        self.ids = np.concatenate([self.ids, ids])

    def take(self, size: int) -> pa.RecordBatch:
        """Write out the first ``size`` ids."""
        ends = np.cumsum(self.counts)
        full = int(np.searchsorted(ends, size, side="right"))  # entries that end in this shard
        inside = size - (int(ends[full - 1]) if full else 0)
        counts = np.append(self.counts[:full], [inside] if inside else []).astype(np.int64)
        # Pieces of one document count as one entry.
        opens = np.concatenate([[True], self.closing[: len(counts) - 1]])
        starts = np.flatnonzero(opens)
        lengths = np.add.reduceat(counts, starts)
        grammar = compress(self.ids[:size], self.first_rule)
        row = {
            "part": self.part,
            "at": self.at,
            "n_ids": size,
            "skipped": self.skipped,
            "doc_ids": [self.docs[i] for i in starts],
            "doc_lengths": lengths.tolist(),
            "first_rule": self.first_rule,
            "rules": grammar.rules.astype("<u4").tobytes(),
            "lengths": grammar.lengths.astype("<u4").tobytes(),
            "symbols": grammar.symbols.astype("<u4").tobytes(),
        }
        ended = not inside and self.closing[full - 1]
        self.skipped = 0 if ended else int(lengths[-1]) + (self.skipped if len(starts) == 1 else 0)
        self.at += size
        if inside:
            self.counts[full] -= inside
        self.docs, self.counts, self.closing = self.docs[full:], self.counts[full:], self.closing[full:]
        self.ids = self.ids[size:]
        return pa.RecordBatch.from_pylist([row])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, shard: int = SHARD
) -> None:
    """Encode every whole text and write the ids to ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts hold the end id only. Rows that repeat a doc_id follow each other, and a null
    doc_id comes first. ``tokenizer`` is the path of a byte-level tokenizer file, at the
    same place on every executor.
    """
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, cache = _tokenizer(tokenizer)
        waiting = _Open(TaskContext.get().partitionId(), max(encoder.size, end_id + 1))
        for batch in batches:
            for found in _encoded(batch, cache, end_id):
                waiting.add(*found)
                while len(waiting.ids) > shard:
                    yield waiting.take(shard)
        if len(waiting.ids):
            yield waiting.take(len(waiting.ids))

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, _SHARD_SCHEMA).write.parquet(f"{folder}/shards")
    # One small row for each task that wrote shards.
    sizes = read_shards(spark, folder).groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r.n for r in sizes)]).tolist()
    rows = [(r.part, start) for r, start in zip(sizes, starts, strict=False)]
    spark.createDataFrame(rows, "part long, part_start long").coalesce(1).write.parquet(f"{folder}/parts")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _placed(spark: SparkSession, folder: str) -> DataFrame:
    """Shards with the place of their first id in the whole sequence."""
    parts = spark.read.schema("part long, part_start long").parquet(f"{folder}/parts")
    return read_shards(spark, folder).join(parts, "part").withColumn("start", F.col("part_start") + F.col("at"))


def _grammar(row: dict) -> Grammar:
    rules, lengths, symbols = (np.frombuffer(row[k], "<u4") for k in ("rules", "lengths", "symbols"))
    return Grammar(row["first_rule"], rules.reshape(-1, 2), lengths.astype(np.int64), symbols)


def read_ids(spark: SparkSession, folder: str, start: int, end: int) -> np.ndarray:
    """The ids [start, end) of the whole sequence; only symbols that hold them are expanded."""

    def make(batch: pa.RecordBatch) -> dict:
        rows = batch.to_pylist()
        return {
            "start": batch["start"],
            "ids": pa.array([_grammar(r).ids(start - r["start"], end - r["start"]).tolist() for r in rows], pa.list_(pa.int64())),
        }

    held = _placed(spark, folder).where((F.col("start") < end) & (F.col("start") + F.col("n_ids") > start))
    held = held.select("start", "first_rule", "rules", "lengths", "symbols")
    found = map_batches(held, make, "start long, ids array<long>").orderBy("start").collect()
    return np.array([i for r in found for i in r.ids], np.int64)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie, and their checksum, from the files alone.

    Returns ``doc_id, start, n_tokens, ids_crc32``: the ids before the document, its own
    ids with the end id, and the CRC-32 of these as little-endian 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = memoryview(_grammar(row).ids().astype("<u4")).cast("B")
                ends = np.cumsum(row["doc_lengths"])
                begins = ends - row["doc_lengths"]
                starts = begins + row["start"]
                starts[0] -= row["skipped"]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": starts,
                        "at": begins + row["start"],
                        "n": ends - begins,
                        "crc": pa.array([zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(begins, ends, strict=True)], pa.int64()),
                    }
                )

    def join(batch: pa.RecordBatch) -> dict:
        checksums = []
        for runs in batch["runs"].to_pylist():
            crc = runs[0]["crc"]
            for run in runs[1:]:
                crc = crc32_joined(crc, run["crc"], 4 * run["n"])
            checksums.append(crc)
        return {"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": batch["n_tokens"], "ids_crc32": pa.array(checksums, pa.int64())}

    runs = _placed(spark, folder).drop("part", "part_start", "at").mapInArrow(digest, "doc_id long, start long, at long, n long, crc long")
    # A document has one run per shard that it lies in.
    grouped = runs.groupBy("doc_id", "start").agg(
        F.sum("n").alias("n_tokens"), F.sort_array(F.collect_list(F.struct("at", "n", "crc"))).alias("runs")
    )
    return map_batches(grouped, join, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of ``documents`` and read back where each document lies."""
    folder = new_work_dir(spark, "token_ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer)
    return read_documents(spark, folder)
