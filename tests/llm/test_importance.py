"""Checksums of spans, and the importance draw against a plain recomputation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from farebox.llm.checksums import crc32_joined, crc32_of_spans
from farebox.llm.importance import resample_towards

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_checksums_of_spans_of_any_length():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 9000, dtype=np.uint8)
    starts = rng.integers(0, 4000, 300)
    ends = starts + np.concatenate([rng.integers(1, 20, 150), rng.integers(200, 5000, 150)])
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert crc32_of_spans(data, starts, ends).tolist() == expected
    assert crc32_joined(zlib.crc32(b"abc" * 99), zlib.crc32(b"xy" * 700), 1400) == zlib.crc32(b"abc" * 99 + b"xy" * 700)


def features(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = WORD.findall(lowered)
    return len(words), [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(docs, target, share, min_words):
    found = {i: features(text) for i, text in docs}
    source, wanted = Counter(), Counter()
    for _, buckets in found.values():
        source.update(buckets)
    for text in target:
        wanted.update(features(text)[1])
    totals = source.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * totals[0] / ((source[b] + 1) * totals[1])))
    rows, scores = {}, []
    for i, (n_words, buckets) in found.items():
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = (len(buckets), weight, score)
        if n_words >= min_words:
            scores.append((-score, i))
    drawn = sorted(scores)[: share * len(scores) // 100]
    ranks = {i: n + 1 for n, (_, i) in enumerate(drawn)}
    return sorted((i, *row, ranks.get(i)) for i, row in rows.items())


def test_draw_equals_plain_recomputation(spark):
    rng = np.random.default_rng(3)
    words = ["Taxi", "fare", "ÉCOLE", "zone", "rain", "7th", "x" * 700, "tip", "naïve", "Berlin"]
    docs = [(i, " ".join(rng.choice(words, int(rng.integers(0, 60))))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! ..."), (303, "taxi, fare; " * 70_000), (304, "y" * 90_000)]
    docs += [(305 + i, docs[3][1]) for i in range(50)]  # copies
    target = ["taxi fare zone", None, "Taxi fare", "rain"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = resample_towards(frame, wanted).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in rows) == plain_draw(docs, target, 25, 20)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (None, "a b " * 20), (2, None)], "doc_id long, text string")
    nothing = docs.where("false")
    assert resample_towards(nothing, docs).count() == 0
    rows = resample_towards(docs, nothing, share_percent=100).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]
    assert {r["rank"] for r in rows if r.doc_id == 2} == {None}
