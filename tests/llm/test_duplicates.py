"""Near duplicates, components and repeated passages against brute force."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from farebox.llm import repeats
from farebox.llm.components import connected_components
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.repeats import LENGTH, remove_repeats

SCHEMA = "doc_id long, text string, set_key int, band string"


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def made_up_documents():
    """Invented texts: copies, near copies, odd ones, and one passage in many texts."""
    rng = random.Random(1)
    texts = [None, "", "one", "ONE", "two words", "é" * 300, "ab" * 400]
    base = words(rng, 150)
    for edits in [0, 0, 1, 2, 5, 8, 12, 20, 40] * 2:
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
        texts.append(" ".join(copy))
    passage = " ".join(words(rng, 60))
    texts += [f"{' '.join(words(rng, 30))} {passage} {' '.join(words(rng, 30))}" for _ in range(20)]
    return list(enumerate(texts, 1))


def frame(spark, docs):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, None, "x") for i, t in docs], SCHEMA)


def smallest_reachable(links, nodes):
    part = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(400 + i, 401 + i) for i in range(40)]
    edges += [(500, 501 + i) for i in range(60)] + [(7, 7), (None, 3)]
    real = [(a, b) for a, b in edges if a is not None and a != b]
    want = smallest_reachable(real, sorted({x for e in real for x in e}))
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want


def test_near_duplicates_equal_brute_force(spark):
    docs = made_up_documents()
    sets = {}
    for i, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = set(zip(w, w[1:])) or {tuple(w)} - {()}
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(links, sorted(sets))
    rows = near_duplicates(frame(spark, docs), shingle_size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }


def test_near_duplicates_odd_rows(spark):
    rows = near_duplicates(frame(spark, [(None, "a b"), (5, "a b"), (5, "a b"), (6, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.doc_id) == [(5, 5, True), (5, 5, True), (6, 5, False)]
    assert [r.kept for r in rows if r.doc_id is None] == [True]
    assert near_duplicates(frame(spark, [])).count() == 0


def check_repeats(spark, docs):
    data = {i: (text or "").encode() for i, text in docs}
    starts = {}
    for i, x in data.items():
        for p in range(len(x) - LENGTH + 1):
            starts.setdefault(x[p : p + LENGTH], []).append((i, p))
    covered = {i: [False] * len(x) for i, x in data.items()}
    for places in starts.values():
        if len(places) > 1:
            for i, p in places:
                covered[i][p : p + LENGTH] = [True] * LENGTH
    rows = {r.doc_id: r for r in remove_repeats(frame(spark, docs)).collect()}
    for i, x in data.items():
        kept = bytes(b for b, gone in zip(x, covered[i]) if not gone)
        runs = sum(now and not before for before, now in zip([False, *covered[i]], covered[i]))
        got = rows[i]
        assert (got.n_bytes, got.n_removed, got.n_spans) == (len(x), sum(covered[i]), runs)
        assert got.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert sum(map(sum, covered.values())) > 5000


def test_repeats_equal_brute_force(spark):
    check_repeats(spark, made_up_documents())


def test_no_task_gets_all_occurrences_of_a_common_passage(spark, monkeypatch):
    sizes = []

    def watched(rows, key, make, schema, map_groups=repeats.map_groups):
        sizes.append(rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0)
        return map_groups(rows, key, make, schema)

    monkeypatch.setattr(repeats, "map_groups", watched)
    monkeypatch.setattr(repeats, "GROUP", 6, raising=False)
    # Invented texts that share parts of different lengths of one passage.
    rng = random.Random(8)
    passage = " ".join(words(rng, 90))
    parts = [passage[rng.randrange(150) : 350 + rng.randrange(150)] for _ in range(40)]
    texts = [f"{' '.join(words(rng, 20))} {part} {' '.join(words(rng, 20))}" for part in parts]
    check_repeats(spark, [*made_up_documents(), *enumerate([*texts, *parts], 1000)])
    assert max(sizes) <= 6


def test_repeats_of_copied_rows_and_empty_tables(spark):
    rows = remove_repeats(frame(spark, [(1, "q" + "z" * 198 + "y"), (1, "q" + "z" * 198 + "y"), (None, None)])).collect()
    assert sorted(r.n_removed for r in rows) == [0, 200, 200]
    assert remove_repeats(frame(spark, [])).select(F.count("*")).first()[0] == 0


def test_texts_of_a_large_batch_are_held_a_few_at_a_time(spark, monkeypatch):
    # Made-up texts, as one batch: 3,000 of them share a passage.
    passage = "".join(chr(97 + i * i % 26) for i in range(300)) + "".join(map(str, range(100)))
    docs = spark.range(0, 3000, 1, 1).select(
        F.col("id").alias("doc_id"), F.concat(F.col("id").cast("string"), F.lit(f" {passage}")).alias("text")
    )
    held = spark.sparkContext.accumulator(0)
    too_many = spark.sparkContext.accumulator(0)
    convert = repeats.texts_as_bytes

    def counted(column):
        held.add(len(column))
        too_many.add(int(len(column) > 256))
        return convert(column)

    monkeypatch.setattr(repeats, "texts_as_bytes", counted)
    assert remove_repeats(docs).where("n_removed > 0").count() == 3000
    assert held.value >= 3000 and too_many.value == 0


def test_each_text_is_searched_for_anchors_once(spark, monkeypatch):
    searched = spark.sparkContext.accumulator(0)
    search = repeats.anchors

    def counted(data):
        searched.add(1)
        return search(data)

    monkeypatch.setattr(repeats, "anchors", counted)
    docs = [(i, text) for i, text in made_up_documents() if len((text or "").encode()) >= LENGTH]
    assert remove_repeats(frame(spark, docs)).where("n_removed > 0").count() > 20
    assert searched.value == len(docs)
