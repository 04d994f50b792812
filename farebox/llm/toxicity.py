"""Toxicity scores from a bidirectional gated recurrent network with attention pooling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.samples import fit_in_a_task, for_training, held_out
from farebox.llm.text import ALPHANUMERIC, BLOCK, LOWER, map_batches, prefix_hashes, span_hashes, word_blocks

WINDOW, STRIDE = 32, 24
HIDDEN = 8
WORD_DIMS = CHAR_DIMS = 8
# A fixed random direction per hashed group of characters.
CHAR_VECTORS = np.random.default_rng(1).choice(np.array([-1, 1], np.float32), (4096, CHAR_DIMS))
VOCABULARY = 1024
PREFIX, SUFFIX = 5, 3
PREFIX_BITS = 16
THRESHOLD = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def word_inputs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, and the hashes of its first ``PREFIX`` and last ``SUFFIX`` bytes."""
    found = [(np.empty(0, np.uint64),) * 3]
    for block, words, starts, ends in word_blocks(data, ALPHANUMERIC):
        prefix = prefix_hashes(LOWER[block].astype(np.uint64) + np.uint64(1))
        first = span_hashes(prefix, starts, np.minimum(starts + PREFIX, ends))
        found.append((words, first, span_hashes(prefix, np.maximum(ends - SUFFIX, starts), ends)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def window_starts(n_words: int) -> np.ndarray:
    """Starts of the overlapping windows that cover all words; the last may be short."""
    return np.arange(0, max(n_words - (WINDOW - STRIDE), 1), STRIDE) if n_words else np.empty(0, np.int64)


class ToxicityModel:
    """The network's parameters, its passes in numpy, and its training.

    A word enters as its own vector, if it is in the vocabulary, beside a vector of its
    character pairs and the toxic log odds of its first letters. One gated recurrent layer reads each window
    forwards, another backwards; attention weighs the states, and a logistic unit
    scores their weighted sum.
    """

    def __init__(self, vocabulary: np.ndarray, evidence: np.ndarray, prefix_odds: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.prefix_odds = prefix_odds.astype(np.float32)
        order = np.argsort(vocabulary)
        self.vocabulary = vocabulary[order]
        words = rng.normal(0, 0.1, (len(vocabulary) + 1, WORD_DIMS))
        words[-1] = 0  # any other word
        words[:-1, 0] = evidence[order]
        dims = WORD_DIMS + CHAR_DIMS
        self.p = {
            "words": words,
            "attend": np.zeros(2 * HIDDEN),
            "out": rng.normal(0, 0.3, 2 * HIDDEN),
            "bias": np.array([-2.0]),
        }
        for side in "fb":
            self.p |= {
                f"in_{side}": rng.normal(0, dims**-0.5, (dims, 3 * HIDDEN)),
                f"bias_{side}": np.zeros(3 * HIDDEN),
                f"state_{side}": rng.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)),
            }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def char_inputs(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A vector per word from its first and last characters, (dimension, word)."""
        out = (CHAR_VECTORS[first >> np.uint64(52)] + CHAR_VECTORS[last >> np.uint64(52)]).T / 2
        out[0] = self.prefix_odds[first >> np.uint64(64 - PREFIX_BITS)]
        return out

    # Arrays of the passes below are (feature, time, window): each step then works on
    # long contiguous rows.
    def _run(self, x: np.ndarray, side: str, tape: list | None = None) -> np.ndarray:
        """Hidden states of one direction for its projected inputs."""
        u, h = self.p[f"state_{side}"].T.copy(), np.zeros((HIDDEN, x.shape[2]), np.float32)
        states = np.empty((HIDDEN, *x.shape[1:]), np.float32)
        for t in range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1):
            s = u @ h
            gates = _sigmoid(x[: 2 * HIDDEN, t] + s[: 2 * HIDDEN])
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(x[2 * HIDDEN :, t] + reset * s[2 * HIDDEN :])
            if tape is not None:
                tape.append((t, h, keep, reset, new, s[2 * HIDDEN :]))
            h = new + keep * (h - new)
            states[:, t] = h
        return states

    def _pool(self, states: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = np.where(valid, np.tensordot(self.p["attend"], states, 1), np.float32(-1e9))
        weights = np.exp(scores - scores.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = (weights * states).sum(axis=1)
        return weights, pooled, _sigmoid(self.p["out"] @ pooled + self.p["bias"][0])

    def score(self, hashes: np.ndarray, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability per window [start, end) of words; ``chars`` are their ``char_inputs``."""
        ids = self.word_ids(hashes)
        dims, projected = WORD_DIMS, {}
        for side in "fb":
            of_word = self.p["words"] @ self.p[f"in_{side}"][:dims] + self.p[f"bias_{side}"]
            projected[side] = of_word.T[:, ids] + self.p[f"in_{side}"][dims:].T @ chars
        out = np.empty(len(starts), np.float32)
        for low in range(0, len(starts), 2048):
            first, last = starts[low : low + 2048], ends[low : low + 2048]
            at = first + np.arange(min(WINDOW, (last - first).max()))[:, None]
            valid = at < last
            at = np.minimum(at, len(ids) - 1)
            states = np.concatenate([self._run(projected[side][:, at], side) for side in "fb"])
            out[low : low + 2048] = self._pool(states, valid)[2]
        return out

    def fit(self, words: np.ndarray, chars: np.ndarray, valid: np.ndarray, labels: np.ndarray, epochs: int) -> None:
        """Adam on log loss. ``words`` and ``valid`` are (time, window), ``chars`` are
        (dimension, time, window)."""
        rng = np.random.default_rng(11)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step = 0
        for _ in range(epochs):
            for rows in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 128)):
                step += 1
                gradients = self._gradients(words[:, rows], chars[:, :, rows], valid[:, rows], labels[rows])
                for k, g in gradients.items():
                    g = np.clip(g, -1, 1) + 1e-4 * self.p[k]
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    root = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                    self.p[k] -= (0.01 * (mean[k] / (1 - 0.9**step)) / root).astype(np.float32)

    def _gradients(self, words: np.ndarray, chars: np.ndarray, valid: np.ndarray, labels: np.ndarray) -> dict:
        p, n = self.p, len(labels)
        x = np.concatenate([p["words"].T[:, words], chars]).astype(np.float32)
        tapes = {side: [] for side in "fb"}
        project = lambda s: np.tensordot(p[f"in_{s}"].T, x, 1) + p[f"bias_{s}"][:, None, None]
        states = np.concatenate([self._run(project(s), s, tapes[s]) for s in "fb"])
        weights, pooled, predicted = self._pool(states, valid)
        delta = (predicted - labels) / np.float32(n)
        grads = {"out": pooled @ delta, "bias": np.array([delta.sum()], np.float32)}
        d_pooled = p["out"][:, None] * delta
        d_score = weights * ((d_pooled[:, None] * states).sum(axis=0) - (d_pooled * pooled).sum(axis=0))
        grads["attend"] = (d_score * states).sum(axis=(1, 2))
        d_states = weights * d_pooled[:, None] + p["attend"][:, None, None] * d_score
        d_x = np.zeros_like(x)
        for i, side in enumerate("fb"):
            u, carried = p[f"state_{side}"], np.zeros((HIDDEN, n), np.float32)
            d_u, d_in = np.zeros_like(u), np.zeros((3 * HIDDEN, len(words), n), np.float32)
            for t, before, keep, reset, new, s in reversed(tapes[side]):
                d_h = carried + d_states[i * HIDDEN : (i + 1) * HIDDEN, t]
                d_new = d_h * (1 - keep) * (1 - new**2)
                d_keep = d_h * (before - new) * keep * (1 - keep)
                d_reset = d_new * s * reset * (1 - reset)
                d_in[:, t] = np.concatenate([d_keep, d_reset, d_new])
                d_s = np.concatenate([d_keep, d_reset, d_new * reset])
                d_u += before @ d_s.T
                carried = d_h * keep + u @ d_s
            grads |= {
                f"state_{side}": d_u,
                f"in_{side}": np.tensordot(x, d_in, ([1, 2], [1, 2])),
                f"bias_{side}": d_in.sum(axis=(1, 2)),
            }
            d_x += np.tensordot(p[f"in_{side}"], d_in, 1)
        grads["words"] = np.zeros_like(p["words"])
        np.add.at(grads["words"], words, d_x[:WORD_DIMS].transpose(1, 2, 0))
        grads["words"][-1] = 0
        return grads


def _log_odds(keys: list[np.ndarray], words: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys, their log odds for the toxic texts less 1.5 standard errors, and
    how often they occur.

    A key counts once for each different word after it, so copies of a text count once.
    """
    after = [np.append(x[1:], np.uint64(0)) for x in words]
    found = []
    for label in (0, 1):
        mine = np.flatnonzero(labels == label)
        of = np.concatenate([keys[i] for i in mine] or [np.empty(0, np.uint64)])
        pair = of * np.uint64(3) + np.concatenate([after[i] for i in mine] or [np.empty(0, np.uint64)])
        found.append(np.unique(of[np.unique(pair, return_index=True)[1]], return_counts=True))
    every = np.union1d(found[0][0], found[1][0])
    clean, toxic = (np.zeros(len(every)) for _ in range(2))
    clean[np.searchsorted(every, found[0][0])] = found[0][1]
    toxic[np.searchsorted(every, found[1][0])] = found[1][1]
    odds = np.log((toxic + 0.5) / (toxic.sum() + 1)) - np.log((clean + 0.5) / (clean.sum() + 1))
    error = np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    return every, np.sign(odds) * np.maximum(np.abs(odds) - 1.5 * error, 0), clean + toxic


def fit_toxicity_model(texts: list[str], labels: list[int], epochs: int = 12) -> ToxicityModel:
    """Train on whole labelled texts, of which no one says where the toxic part is.

    Each text gives the window with the strongest toxic evidence by its words' log
    odds, and each clean text another two. Labels of one kind only show no difference
    to learn; every text then scores low.
    """
    inputs = [word_inputs(x.encode()) for x in texts]
    words = [x[0] for x in inputs]
    target = np.array(labels, np.int64)
    known_words, odds, times = _log_odds(words, words, target)
    common = times >= 4
    strength = np.where(common, odds * np.sqrt(times), -np.inf)
    chosen = np.union1d(np.argsort(-strength)[: VOCABULARY // 2], np.argsort(-times)[: VOCABULARY // 2]).astype(int)
    chosen = chosen[common[chosen]]
    shift = np.uint64(64 - PREFIX_BITS)
    buckets, bucket_odds, seen = _log_odds([x[1] >> shift for x in inputs], words, target)
    prefix_odds = np.zeros(1 << PREFIX_BITS)
    prefix_odds[buckets.astype(int)] = np.where(seen >= 4, np.clip(bucket_odds, -2, 8) / 4, 0)
    model = ToxicityModel(known_words[chosen], np.clip(odds[chosen], -2, 8) / 4, prefix_odds)
    if len(set(labels)) < 2:
        model.p["out"][:] = 0
        model.p["bias"][:] = -4.0
        return model
    weight = np.append(np.clip(model.p["words"][:-1, 0], 0, None) ** 2, 0)
    prefix_weight = np.clip(model.prefix_odds, 0, None) ** 2
    rng = np.random.default_rng(3)
    ids, chars, valid, marks = [], [], [], []
    for (hashes, first, last), label in zip(inputs, target, strict=True):
        starts = window_starts(len(hashes))
        if not len(starts):
            continue
        known = model.word_ids(hashes)
        vectors = model.char_inputs(first, last)
        sums = np.append(0, np.cumsum(np.maximum(weight[known], prefix_weight[first >> shift])))
        best = int(np.argmax(sums[np.minimum(starts + WINDOW, len(hashes))] - sums[starts]))
        for i in [best] if label else {best, *rng.integers(0, len(starts), 2).tolist()}:
            low, high = starts[i], min(starts[i] + WINDOW, len(hashes))
            pad = WINDOW - (high - low)
            ids.append(np.pad(known[low:high], (0, pad), constant_values=len(chosen)))
            chars.append(np.pad(vectors[:, low:high], ((0, 0), (0, pad))))
            valid.append(np.arange(WINDOW) < high - low)
            marks.append(label)
    if marks:
        model.fit(np.stack(ids, 1), np.stack(chars, 2), np.stack(valid, 1), np.array(marks, np.float32), epochs)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score all overlapping windows of every whole text; a text gets its highest.

    Returns ``doc_id, score`` per input row, score between 0 and 1. Null texts and
    texts without a word score 0. Only ``doc_id`` and ``text`` are read.
    """

    def make(batch: pa.RecordBatch) -> dict:
        scores = np.zeros(batch.num_rows)
        held: list[tuple] = []

        def flush() -> None:
            if not held:
                return
            sizes = np.array([len(x[1]) for x in held])
            base = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            starts = [window_starts(n) for n in sizes]
            of = np.repeat([x[0] for x in held], [len(x) for x in starts])
            first = np.concatenate([x + b for x, b in zip(starts, base, strict=True)])
            ends = np.minimum(first + WINDOW, np.repeat(base + sizes, [len(x) for x in starts]))
            hashes, *ends_of_words = (np.concatenate([x[i] for x in held]) for i in (1, 2, 3))
            found = model.score(hashes, model.char_inputs(*ends_of_words), first, ends)
            np.maximum.at(scores, of, found)
            held.clear()

        size = 0
        for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            inputs = word_inputs(text or b"")
            if len(inputs[0]):
                held.append((i, *inputs))
                size += len(text)
            if size > BLOCK // 4:
                flush()
                size = 0
        flush()
        return {"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64())}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, "doc_id long, score double")


def document_toxicity(spark: SparkSession, sf_dir: str, sample: int = 6000) -> DataFrame:
    """Toxicity of every document, learned from at most ``sample`` labelled documents
    outside the held-out quarter."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, toxicity_model(docs, labels, sample))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> ToxicityModel:
    """Fit on a bounded sample of the documents with a toxic label, 0 or 1."""
    known = for_training(labels.where("toxic in (0, 1)"))
    return fit_in_a_task(docs, known, "toxic", sample, 50_000, fit_toxicity_model)
