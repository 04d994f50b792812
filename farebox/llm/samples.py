"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Classifiers know at most this many label values, the most frequent ones.
MAX_LABELS = 100


def for_training(docs: DataFrame) -> DataFrame:
    """Three quarters of the documents, chosen by doc_id; the rest is held out."""
    return docs.where(~held_out())


def held_out():
    """True for the quarter of documents that classifiers never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _labelled_rows(
    docs: DataFrame, labels: DataFrame, label: str, size: int, max_chars: int, of_each: bool = False
) -> DataFrame:
    """At most ``size`` labelled documents (``of_each``: of each label value) as rows ``(text, label)``.

    Chosen by a hash of doc_id, so the same tables give the same sample. Rows with a
    null id, label or text and texts of over ``max_chars`` characters are not chosen, and
    with ``of_each`` only the ``MAX_LABELS`` most frequent label values are.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("label is not null and doc_id is not null")
    known = known.withColumn("part", F.col("label") if of_each else F.lit(0))
    parts = known.groupBy("part").agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "part").limit(MAX_LABELS)
    # Hashes below this share of their range hold about twice the rows wanted, so that no
    # task gets many more than that, however many rows there are.
    share = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    near = known.join(F.broadcast(parts), "part").where(share * F.col("rows") < 2 * size + 50)
    nth = F.row_number().over(Window.partitionBy("part").orderBy(F.xxhash64("doc_id"), "doc_id", "label"))
    chosen = near.withColumn("nth", nth).where(F.col("nth") <= size).select("doc_id", "label")
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    # The chosen ids are bounded by size (times the number of labels).
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label").distinct()


def _in_order(rows: list) -> list:
    return sorted(rows, key=lambda row: (str(row[1]), row[0]))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, size: int, max_chars: int, of_each: bool = False
) -> list:
    """The rows of ``_labelled_rows``, sorted by label and text."""
    return _in_order(_labelled_rows(docs, labels, label, size, max_chars, of_each).collect())


def fit_in_a_task(
    docs: DataFrame, labels: DataFrame, label: str, size: int, max_chars: int, fit: Callable[[list[str], list], Any]
) -> Any:
    """What ``fit`` makes of the texts and labels of such a sample. It runs in one task,
    so that the driver holds neither texts nor what training needs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(r["text"], r["label"]) for batch in batches for r in batch.to_pylist()]
        model = fit(*([r[i] for r in _in_order(rows)] for i in (0, 1)))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    sample = _labelled_rows(docs, labels, label, size, max_chars)
    fitted = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit([], [])
