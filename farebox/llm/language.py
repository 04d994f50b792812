"""Language identification: sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.samples import for_training, held_out, labelled_sample
from farebox.llm.text import BLOCK, LOWER, map_batches

BUCKETS = 1 << 13
UNDETERMINED = "und"


def ngram_counts(data: bytes) -> np.ndarray:
    """Counts of the text's byte pairs and triples (A-Z as a-z), hashed into buckets."""
    counts = np.zeros(BUCKETS)
    whole = np.frombuffer(data, np.uint8)
    for at in range(0, len(whole), BLOCK):
        block = LOWER[whole[at : at + BLOCK + 2]].astype(np.uint32)
        pairs = block[:-1] | block[1:] << np.uint32(8)
        triples = pairs[:-1] | block[2:] << np.uint32(16)
        if at + BLOCK + 2 <= len(whole):  # the next block begins with the last pair
            pairs = pairs[:-1]
        for codes in (pairs, triples | np.uint32(1 << 24)):
            counts += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)
    return counts


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Weights per hashed n-gram and language; most are zero."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        counts = ngram_counts(data)
        at = np.flatnonzero(counts)
        values = np.log1p(counts[at]) * self.idf[at]
        return at, values / max(np.linalg.norm(values), 1e-9)

    def probabilities(self, data: bytes) -> np.ndarray:
        at, values = self.features(data)
        return _softmax(values @ self.weights[at] / self.temperature)


def fit_language_model(
    texts: list[str],
    languages: list[str],
    epochs: int = 4,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel:
    """Follow-the-regularised-leader with elastic-net penalties on TF-IDF features.

    Every fifth text is kept aside and sets the softmax temperature.
    """
    known = sorted(set(languages))
    order = np.random.default_rng(7).permutation(len(texts))
    data = [texts[i].encode() for i in order]
    target = np.array([known.index(languages[i]) for i in order])
    seen = sum((ngram_counts(x) > 0).astype(float) for x in data) if data else np.zeros(BUCKETS)
    model = LanguageModel(known, np.log((1 + len(data)) / (1 + seen)) + 1, np.zeros((BUCKETS, max(1, len(known)))))
    rows = [model.features(x) for x in data]
    aside = len(rows) // 5 if len(rows) >= 50 else 0
    total, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for (at, values), label in zip(rows[aside:], target[aside:], strict=True):
            gradient = _softmax(values @ model.weights[at])
            gradient[label] -= 1
            step = values[:, None] * gradient
            z, n = total[at], squares[at]
            root = np.sqrt(n + step**2)
            z += step - (root - np.sqrt(n)) / rate * model.weights[at]
            total[at], squares[at] = z, n + step**2
            shrunk = np.sign(z) * l1 - z
            model.weights[at] = np.where(np.abs(z) > l1, shrunk / ((1 + root) / rate + l2), 0)
    if aside:
        scores = np.array([values @ model.weights[at] for at, values in rows[:aside]])
        losses = {
            t: -np.log(_softmax(scores / t)[np.arange(aside), target[:aside]] + 1e-12).mean()
            for t in np.geomspace(0.02, 5, 40)
        }
        model.temperature = float(min(losses, key=losses.get))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id, lang_pred, score`` per input row. A text that is null or has no
    letter gets ``und`` with score 0, and so does every text if the model has seen no
    language. Only ``doc_id`` and ``text`` are read.
    """

    def make(batch: pa.RecordBatch) -> dict:
        names, scores = [], []
        for text in batch["text"].to_pylist():
            name, score = UNDETERMINED, 0.0
            if text and model.languages and any(map(str.isalpha, text)):
                p = model.probabilities(text.encode())
                name, score = model.languages[p.argmax()], float(p.max())
            names.append(name)
            scores.append(score)
        return {"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str, per_language: int = 600) -> DataFrame:
    """Predicted language of every document, learned from at most ``per_language``
    documents of each language outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sample = labelled_sample(docs, for_training(docs), "lang", per_language, max_chars=50_000, of_each=True)
    model = fit_language_model([r.text for r in sample], [r.label for r in sample])
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
