"""Benchmark decontamination: training passages that hold test items."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import ALPHANUMERIC, map_batches, mix, shingle_hashes, texts_as_bytes, word_hashes
from farebox.session import materialize

# Items per index (a larger benchmark is searched in as many passes), and per block.
ITEMS, BLOCK_ITEMS = 1000, 16
# Words of a text that are looked up at once.
_STRETCH = 1 << 13
_SCALE = 1 << 16
_K1, _B = 1.2, 0.75
SHINGLE = 5
# In a shorter part, one changed word can void more than half of the shingles.
_SHORT = 3 * SHINGLE - 1


def _terms(words: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words: the terms of index and queries."""
    return mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) > 1 else words


@dataclass
class Item:
    item_id: int
    question: np.ndarray
    answer: np.ndarray


def edits(part: np.ndarray, text: np.ndarray) -> int:
    """The fewest words to change, add or drop so that ``part`` stands somewhere in ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for word in part:
        best = np.concatenate([[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + (text != word))])
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min())


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [start, end), and the range that each comes from."""
    counts = ends - starts
    of = np.repeat(np.arange(len(counts)), counts)
    return np.arange(len(of)) + (starts - np.cumsum(counts) + counts)[of], of


class ItemIndex:
    """A BM25 inverted index of test items, with each term's largest score per block of items.

    ``postings`` has a row per item and distinct term: ``item, term, times``, the item's
    ``length`` in terms and the term's ``frequency``, the number of items that hold it.
    Scores are shares of an item's score for its own text, in units of 1/65536 rounded
    up. An item's length sets the length of the passages that it is compared with: at
    least twice its own, so that it lies whole in some passage. Nothing depends on which
    other items share the index.
    """

    def __init__(self, postings: pa.Table, n_items: int, mean_length: float):
        item, length, times, frequency = (postings[c].to_numpy() for c in ("item", "length", "times", "frequency"))
        idf = np.log(1 + (n_items - frequency + 0.5) / (frequency + 0.5))
        weight = idf * times * (_K1 + 1) / (times + _K1 * (1 - _B + _B * length / mean_length))
        self.keys, first, number = np.unique(item, return_index=True, return_inverse=True)
        impact = np.ceil(weight / np.bincount(number, weight * times)[number] * _SCALE)
        # Lengths are rounded up to powers of 1.2; items of one such length share blocks.
        stride = np.ceil(1.2 ** np.ceil(np.log(length[first]) / np.log(1.2))).astype(np.int64)
        order = np.argsort(stride, kind="stable")
        same = np.searchsorted(stride[order], stride[order])
        pieces = np.stack([stride[order], (np.arange(len(order)) - same) // BLOCK_ITEMS])
        blocks, of_block = np.unique(pieces, axis=1, return_inverse=True)
        self.strides, self.block_of = blocks[0], np.empty(len(order), np.int64)
        self.block_of[order] = of_block.ravel()
        # Postings by term, block and item; an entry is all those of one term and block.
        self.vocabulary, term = np.unique(postings["term"].to_numpy().view(np.uint64), return_inverse=True)
        by = np.lexsort((number, self.block_of[number], term))
        self.item, self.impact = number[by], impact[by]
        entry = term[by] * len(self.strides) + self.block_of[self.item]
        starts = np.flatnonzero(np.diff(entry, prepend=-1))
        self.postings = np.append(starts, len(entry))
        self.entry_block = entry[starts] % len(self.strides)
        self.entry_max = np.maximum.reduceat(self.impact, starts)
        self.entries = np.searchsorted(term[by][starts], np.arange(len(self.vocabulary) + 1))

    def search(self, terms: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """All ``(item key, first, last, score)`` with a passage [first, last) of the text
        at or above the threshold."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        places = np.flatnonzero(self.vocabulary[at] == terms)
        reach = 2 * int(self.strides.max())
        for begin in range(0, len(terms), _STRETCH):
            end = min(len(terms), begin + _STRETCH)
            here = places[slice(*np.searchsorted(places, (begin, end + reach)))]
            if len(here):
                yield from self._passages(at[here], here, begin, end, threshold * _SCALE)

    def _passages(self, terms: np.ndarray, places: np.ndarray, begin: int, end: int, least: float):
        """Search the passages that start in [begin, end). Postings of a block are read only
        for passages in which the sum of the terms' largest scores there reaches ``least``."""
        first = -(-begin // self.strides)
        count = -(-end // self.strides) - first
        offset = np.cumsum(count) - count
        entry, of = _ranges(self.entries[terms], self.entries[terms + 1])
        block = self.entry_block[entry]
        # A place lies in the passage that starts in its stride and in the one before.
        nth = places[of] // self.strides[block] - first[block]
        entry, block, nth = np.tile(entry, 2), np.tile(block, 2), np.concatenate([nth, nth - 1])
        inside = (nth >= 0) & (nth < count[block])
        entry, passage = entry[inside], (offset[block] + nth)[inside]
        able = np.bincount(passage, self.entry_max[entry], count.sum())[passage] >= least
        posting, of = _ranges(self.postings[entry[able]], self.postings[entry[able] + 1])
        pairs, pair = np.unique(passage[able][of] * len(self.keys) + self.item[posting], return_inverse=True)
        scores = np.bincount(pair, self.impact[posting])
        for i in np.flatnonzero(scores >= least):
            nth, item = divmod(int(pairs[i]), len(self.keys))
            block = self.block_of[item]
            stride = int(self.strides[block])
            start = int(nth - offset[block] + first[block]) * stride
            yield int(self.keys[item]), start, start + 2 * stride, float(scores[i]) / _SCALE


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of a part's five-word shingles that a passage holds, both given as words.

    For a part of less than 14 words, the share of its words and word pairs (any two in
    order) that the closest stretch of the passage keeps counts if it is larger: from
    three words on, one changed, added or dropped word leaves at least half of them.
    """
    if not len(part):
        return 1.0
    # A part shorter than a shingle is one by itself.
    wanted = shingle_hashes(part, SHINGLE)
    share = len(np.intersect1d(wanted, shingle_hashes(passage, min(SHINGLE, len(part))), assume_unique=True)) / len(wanted)
    if share < 1 and 1 < len(part) < _SHORT:
        kept = len(part) - edits(part, passage)
        share = max(share, kept * (kept + 1) / (len(part) * (len(part) + 1)))
    return share


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.5, min_overlap: float = 0.5) -> DataFrame:
    """Documents that hold test items: ``doc_id, item_id, score, question_overlap, answer_overlap``.

    ``items`` needs ``item_id, question, answer``. Every overlapping passage of every
    document is a BM25 query; each item it retrieves with ``threshold`` of the item's own
    score is verified: the passage must hold ``min_overlap`` of the question and as
    much of the answer, as measured by ``overlap``. A pair is returned once, with its best score.
    Words are runs of letters and digits in any case. Null or empty texts hold nothing;
    items without a word are never found, and an empty question or answer counts as held.
    """
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "question", "answer").distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "question", "answer"))
    terms = materialize(_item_terms(items), "item_terms")
    size = terms.select("item", "length").distinct().agg(F.count("*").alias("items"), F.avg("length").alias("mean")).first()
    postings = terms.join(terms.groupBy("term").agg(F.count("*").alias("frequency")), "term")
    passes = max(1, -(-size["items"] // ITEMS))
    found = []
    for i in range(passes):
        part = F.pmod("item", F.lit(passes)) == i
        # About ITEMS items reach the driver at a time.
        index = ItemIndex(postings.where(part).toArrow(), size["items"], size["mean"]) if size["items"] else None
        found.append(_leaks_of(docs, items.where(part).collect(), index, threshold, min_overlap))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"),
        F.max("question_overlap").alias("question_overlap"),
        F.max("answer_overlap").alias("answer_overlap"),
    )


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode(), ALPHANUMERIC)


def _item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item, with their number there and the item's length."""

    def make(batch: pa.RecordBatch) -> dict:
        texts = zip(batch["question"].to_pylist(), batch["answer"].to_pylist(), strict=True)
        every = [_terms(_words(f"{question or ''} {answer or ''}")) for question, answer in texts]
        counted = [np.unique(terms, return_counts=True) for terms in every]
        distinct = [len(terms) for terms, _ in counted]
        return {
            "item": np.repeat(batch["item"].to_numpy(), distinct),
            "term": np.concatenate([terms for terms, _ in counted]).view(np.int64),
            "times": np.concatenate([times for _, times in counted]).astype(np.int64),
            "length": np.repeat([len(terms) for terms in every], distinct).astype(np.int64),
        }

    return map_batches(items.select("item", "question", "answer"), make, "item long, term long, times long, length long")


def _leaks_of(docs: DataFrame, rows: list, index: ItemIndex | None, threshold: float, min_overlap: float) -> DataFrame:
    items = {r["item"]: Item(r.item_id, _words(r.question), _words(r.answer)) for r in rows}

    def make(batch: pa.RecordBatch) -> dict:
        out = []
        for doc_id, data in zip(batch["doc_id"].to_pylist(), texts_as_bytes(batch["text"]), strict=True):
            text = word_hashes(data, ALPHANUMERIC)
            for key, first, last, score in index.search(_terms(text), threshold) if index else ():
                item = items[key]
                held = [overlap(part, text[first : last + 1]) for part in (item.question, item.answer)]
                if min(held) >= min_overlap:
                    out.append((doc_id, item.item_id, score, *held))
        columns = list(zip(*out, strict=True)) or [[]] * 5
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        names = ("doc_id", "item_id", "score", "question_overlap", "answer_overlap")
        return {n: pa.array(v, k) for n, v, k in zip(names, columns, kinds, strict=True)}

    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)


def items_of_passages(benchmark: DataFrame) -> DataFrame:
    """Test items that are one text: its last quarter of words stands for the answer."""
    words = F.split(F.trim("text"), r"\s+")
    asked = F.ceil(F.size(words) * 0.75).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, F.lit(1), F.greatest(asked, F.lit(1))), " ").alias("question"),
        F.array_join(F.slice(words, asked + 1, F.size(words)), " ").alias("answer"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` that ``documents`` hold."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, items_of_passages(items))
