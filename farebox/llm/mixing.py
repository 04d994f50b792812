"""Mixing a corpus to target weights with soft domain memberships."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.language import LanguageModel, fit_language_model
from farebox.llm.samples import labelled_sample
from farebox.llm.text import NON_SPACE, map_batches, texts_as_bytes
from farebox.session import materialize

# Wanted shares of all tokens, by language and quality grade.
TARGETS = {
    "en/1": 0.38,
    "de/1": 0.19,
    "fr/1": 0.19,
    "es/1": 0.19,
    "en/0": 0.02,
    "de/0": 0.01,
    "fr/0": 0.01,
    "es/0": 0.01,
}


def _word_count(data: bytes) -> int:
    inside = NON_SPACE[np.frombuffer(data, np.uint8)]
    return int(inside[:1].sum() + (inside[1:] > inside[:-1]).sum())


def _memberships(docs: DataFrame, model: LanguageModel) -> DataFrame:
    def make(batch: pa.RecordBatch) -> dict:
        data = texts_as_bytes(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_tokens": pa.array([_word_count(x) for x in data], pa.int64()),
            "memberships": pa.array([model.probabilities(x) for x in data], pa.list_(pa.float64())),
        }

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    return map_batches(keyed, make, "doc_id long, row_key long, n_tokens long, memberships array<double>")


def _rates(memberships: np.ndarray, duals: list[np.ndarray], ridge: float) -> np.ndarray:
    """Each document's rate after the given gradient steps, starting from 1."""
    rate = np.ones(len(memberships))
    for dual in duals:
        rate = np.maximum(0, rate - memberships @ dual - ridge * (rate - 1))
    return rate


def _matrix(batch: pa.RecordBatch, domains: int) -> np.ndarray:
    return batch["memberships"].flatten().to_numpy().reshape(-1, domains)


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float] = TARGETS,
    sample: int = 300,
    steps: int = 40,
    ridge: float = 1e-3,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Fit a sampling rate for every document so that expected domain shares meet targets.

    ``labelled`` names the ``domain`` of some documents by ``doc_id``. A classifier
    fitted on at most ``sample`` of each domain gives every document its memberships.
    Rates, at least 0, minimise the squared gap between the expected tokens of each
    domain and its target share of all tokens, with a slight pull towards 1. Each
    projected gradient step is one aggregation over all documents; only the domains'
    totals reach the driver.

    Returns one row per input row: ``doc_id, row_key, n_tokens, domain, rate``; rows
    with equal doc_id and text share a row_key. Targets are scaled to sum to 1; domains
    without a target have target 0, and a target without labelled documents can't be met.
    Null and empty texts have no tokens and don't count; without labels all rates are 1.
    """
    rows = labelled_sample(docs, labelled, "domain", sample, max_chars=50_000, of_each=True)
    model = fit_language_model([r.text for r in rows], [r.label for r in rows])
    domains = model.languages or [""]
    wanted = np.array([targets.get(d, 0.0) for d in domains])
    known = materialize(_memberships(docs, model), "memberships")
    duals: list[np.ndarray] = []
    tokens = masses = None

    def totals(batch: pa.RecordBatch) -> dict:
        of = _matrix(batch, len(domains)) * batch["n_tokens"].to_numpy()[:, None]
        weighted = (_rates(_matrix(batch, len(domains)), duals, ridge)[:, None] * of).sum(axis=0)
        return {"domain": pa.array(range(len(domains)), pa.int32()), "plain": of.sum(axis=0), "weighted": weighted}

    while wanted.sum() > 0 and len(duals) < steps:
        sums = map_batches(known.select("n_tokens", "memberships"), totals, "domain int, plain double, weighted double")
        found = sorted(sums.groupBy("domain").agg(F.sum("plain"), F.sum("weighted")).collect())
        if not found or not sum(r[1] for r in found):
            break
        tokens = sum(r[1] for r in found)
        masses = np.array([r[1] for r in found]) / tokens
        gap = np.array([r[2] for r in found]) / tokens - wanted / wanted.sum()
        if np.abs(gap[masses > 1e-6]).max() < tolerance:
            break
        duals.append(np.where(masses > 1e-6, gap / np.maximum(masses, 1e-6), 0))

    def finish(batch: pa.RecordBatch) -> dict:
        of = _matrix(batch, len(domains))
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "n_tokens": batch["n_tokens"],
            "domain": pa.array([domains[i] for i in of.argmax(axis=1)], pa.string()),
            "rate": _rates(of, duals, ridge),
        }

    return map_batches(known, finish, "doc_id long, row_key long, n_tokens long, domain string, rate double")


def language_and_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of each document with a quality label: its language and grade."""
    graded = labels.select("doc_id", "quality").where("quality is not null")
    return docs.select("doc_id", "lang").join(graded, "doc_id").select(
        "doc_id", F.concat_ws("/", "lang", "quality").alias("domain")
    ).where("lang is not null")


def document_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that bring ``documents`` to the target shares of language and quality."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return mixing_rates(docs, language_and_quality(docs, labels)).drop("row_key")
