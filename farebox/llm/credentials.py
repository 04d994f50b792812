"""Secrets in documents: fixed patterns, and formats learned as probabilistic automata."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.text import map_batches
from farebox.session import materialize

# The fixed patterns, in the order in which spans with one start are listed: the
# pattern, the group that must be long enough, and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),  # shorter runs fail anyway
}
LEARNED = "format"
_ORDER = [*PATTERNS, LEARNED]
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

# Characters that the automata don't tell apart share a symbol.
_SYMBOLS = {c: s for s, chars in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "+/_=-")) for c in chars}
_SIZES = (10, 6, 20, 6, 20, 5)
_END = len(_SIZES)


class _State:
    __slots__ = ("counts", "next")

    def __init__(self) -> None:
        self.counts = [0] * (_END + 1)
        self.next: dict[int, _State] = {}


def _compatible(a: _State, b: _State, alpha: float) -> bool:
    """Whether two states' next-symbol frequencies may come from one distribution
    (Hoeffding's bound), and those of the states that follow."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        m, n = sum(a.counts), sum(b.counts)
        bound = math.sqrt(0.5 * math.log(2 / alpha)) * (m**-0.5 + n**-0.5)
        if any(abs(x / m - y / n) > bound for x, y in zip(a.counts, b.counts, strict=True)):
            return False
        if bound < 1:  # further down too few are left to tell
            pairs += [(a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys() if a.next[s] is not b.next[s]]
    return True


def _fold(into: _State, branch: _State) -> None:
    """Add the counts of ``branch``, a tree, to ``into`` and what follows it."""
    pairs = [(into, branch)]
    while pairs:
        a, b = pairs.pop()
        a.counts = [x + y for x, y in zip(a.counts, b.counts, strict=True)]
        for symbol, after in b.next.items():
            if symbol in a.next:
                pairs.append((a.next[symbol], after))
            else:
                a.next[symbol] = after


@dataclass
class FormatAutomaton:
    """Log probabilities per state and symbol, and the state that follows."""

    log_p: list[list[float]]
    after: list[list[int]]

    def log_likelihood(self, text: str) -> float:
        """Log probability of a whole string, each character of a symbol being alike."""
        total, state = 0.0, 0
        for c in text:
            symbol = _SYMBOLS[c]
            total += self.log_p[state][symbol]
            state = self.after[state][symbol]
        return total


def infer_format(examples: list[str], alpha: float = 0.01) -> FormatAutomaton:
    """Infer a probabilistic automaton from example strings.

    The examples' prefix tree is walked from the root; each state merges into the first
    kept state that is statistically compatible, or else is kept itself.
    """
    root = _State()
    for text in examples:
        state = root
        for c in text:
            symbol = _SYMBOLS[c]
            state.counts[symbol] += 1
            state = state.next.setdefault(symbol, _State())
        state.counts[_END] += 1
    kept, open_ends = [root], [(root, s) for s in sorted(root.next)]
    while open_ends:
        at = max(range(len(open_ends)), key=lambda i: sum(open_ends[i][0].next[open_ends[i][1]].counts))
        parent, symbol = open_ends.pop(at)
        state = parent.next[symbol]
        match = next((k for k in kept if _compatible(k, state, alpha)), None)
        if match is None:
            kept.append(state)
        else:
            parent.next[symbol] = match
            _fold(match, state)
        known = {id(k) for k in kept}
        open_ends = [(k, s) for k in kept for s in sorted(k.next) if id(k.next[s]) not in known]
    number = {id(k): i for i, k in enumerate(kept)}
    smooth = lambda k, s: math.log((k.counts[s] + 0.1) / (sum(k.counts[:_END]) + 0.1 * _END) / _SIZES[s])
    return FormatAutomaton(
        [[smooth(k, s) for s in range(_END)] for k in kept],
        [[number[id(k.next[s])] if s in k.next else 0 for s in range(_END)] for k in kept],
    )


@dataclass
class FormatModel:
    """Automata of credentials, and one of other long strings to compare with."""

    credentials: list[FormatAutomaton]
    ordinary: FormatAutomaton
    margin: float = 0.5

    def score(self, text: str) -> float:
        """Log-likelihood ratio per character of the best credential format."""
        best = max((a.log_likelihood(text) for a in self.credentials), default=-math.inf)
        return (best - self.ordinary.log_likelihood(text)) / len(text)


def _base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` of the fixed patterns."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def _other_strings(text: str, spans: list[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Long strings that overlap none of ``spans``, which are sorted by start."""
    at = reach = 0
    for match in _CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < match.end():
            reach = max(reach, spans[at][2])
            at += 1
        if reach <= match.start():
            yield match


def _examples(docs: DataFrame, limit: int) -> list:
    """Up to ``limit`` distinct long strings of each kind (a pattern's, or none)."""

    def make(batch: pa.RecordBatch) -> dict:
        found: Counter = Counter()
        for text in batch["text"].to_pylist():
            spans = _base_spans(text or "")
            for low, kind, high in spans:
                pattern, group, _ = list(PATTERNS.values())[kind]
                for value in _CANDIDATE.findall(pattern.match(text, low, high)[group]):
                    found[_ORDER[kind], value[:256]] += 1
            for match in _other_strings(text or "", spans):
                found["", match[0][:256]] += 1
        # The smallest by hash stand for each kind; the same in every run.
        kept, each = [], Counter()
        for kind, value in sorted(found, key=lambda x: hashlib.md5(x[1].encode()).digest()):
            each[kind] += 1
            if each[kind] <= limit:
                kept.append((kind, value))
        return {"kind": pa.array([x[0] for x in kept], pa.string()), "value": pa.array([x[1] for x in kept], pa.string())}

    strings = materialize(map_batches(docs.select("text"), make, "kind string, value string").distinct(), "strings")
    parts = [strings.where(F.col("kind") == k).orderBy(F.md5("value"), "value").limit(limit) for k in ("", *PATTERNS)]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.collect()


def learn_formats(docs: DataFrame, examples: int = 1000) -> FormatModel:
    """Infer credential formats from the strings that the fixed patterns label.

    At most ``examples`` distinct strings of each pattern, and as many other long
    strings, are learned from (of longer ones the first 256 characters).
    """
    rows = _examples(docs, examples)
    of = {kind: [r.value for r in rows if r.kind == kind] for kind in ("", *PATTERNS)}
    # A few plain words keep the comparison defined where a corpus has no long ones.
    ordinary = infer_format([*of[""], "international-development", "9999999999999999"])
    return FormatModel([infer_format(of[k]) for k in PATTERNS if len(of[k]) >= 5], ordinary)


def find_secrets(docs: DataFrame, model: FormatModel) -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per input row: ``doc_id, n_assign, n_access, n_hex, base_sha256,
    spans``. Spans read ``kind:start:end`` in characters, end exclusive, comma-joined by
    start. The fixed patterns' spans always stand; the hash is that of their list. Kind
    ``format`` marks other strings of 16 and more characters whose likelihood under a
    learned credential format exceeds that of ordinary strings by the model's margin.
    Null texts count as empty.
    """

    def make(batch: pa.RecordBatch) -> dict:
        counts, digests, listed = [], [], []
        for text in batch["text"].to_pylist():
            base = _base_spans(text or "")
            more = [
                (m.start(), len(PATTERNS), m.end())
                for m in _other_strings(text or "", base)
                if model.score(m[0]) > model.margin
            ]
            names = lambda spans: ",".join(f"{_ORDER[kind]}:{low}:{high}" for low, kind, high in spans)
            counts.append([sum(kind == k for _, kind, _ in base) for k in range(len(PATTERNS))])
            digests.append(hashlib.sha256(names(base).encode()).hexdigest())
            listed.append(names(sorted(base + more)))
        return {
            "doc_id": batch["doc_id"],
            **{f"n_{k}": pa.array([c[i] for c in counts], pa.int64()) for i, k in enumerate(PATTERNS)},
            "base_sha256": digests,
            "spans": pa.array(listed, pa.string()),
        }

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)


def redact_secrets(docs: DataFrame, model: FormatModel, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and, where there is a
    column ``n_chars``, the new length in it. All rows and columns stay."""

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda text: _redacted(text, model, mark), na_action="ignore")

    out = docs.withColumn("text", clean("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def _redacted(text: str, model: FormatModel, mark: str) -> str:
    base = _base_spans(text)
    spans = base + [(m.start(), 0, m.end()) for m in _other_strings(text, base) if model.score(m[0]) > model.margin]
    parts, at = [], 0
    for low, _, high in sorted(spans):
        if low >= at:
            parts += [text[at:low], mark]
        at = max(at, high)
    return "".join([*parts, text[at:]])


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return find_secrets(docs, learn_formats(docs))
