"""Classifiers, neighbours and mixing: held-out accuracy and exact comparisons."""

import random

import numpy as np
from pyspark.sql import functions as F

from farebox.llm.language import fit_language_model, identify_languages
from farebox.llm.mixing import mixing_rates
from farebox.llm.neighbours import nearest_neighbours
from farebox.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity

DOCS = "doc_id long, text string, score string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ö"]}


def made_up_text(rng, language, n=60):
    """Invented words from the syllables of an invented language."""
    return " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n))


def test_language(spark):
    rng = random.Random(1)
    known = [(made_up_text(rng, x), x) for x in ("aa", "bb") * 60]
    model = fit_language_model(*zip(*known))
    texts = [made_up_text(rng, "aa"), made_up_text(rng, "bb", 40_000), None, "", "12 !"]
    rows = identify_languages(spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS), model).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["aa", "bb", "und", "und", "und"]
    assert (model.weights == 0).mean() > 0.5


def test_toxicity_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = ToxicityModel(np.arange(5, dtype=np.uint64), np.zeros(5), np.zeros(1 << 16))
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    model.p["attend"] += 0.3
    words, chars = rng.integers(0, 5, (6, 4)), rng.normal(size=(8, 6, 4))
    valid, labels = np.arange(6)[:, None] < np.array([6, 3, 5, 1]), np.array([0.0, 1, 1, 0])

    def loss():
        x = np.concatenate([model.p["words"].T[:, words], chars])
        runs = [
            model._run(np.tensordot(model.p[f"in_{s}"].T, x, 1) + model.p[f"bias_{s}"][:, None, None], s) for s in "fb"
        ]
        p = model._pool(np.concatenate(runs), valid)[2]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    gradients = model._gradients(words, chars, valid, labels)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.p[name][at] += 1e-2
        high = loss()
        model.p[name][at] -= 2e-2
        assert abs((high - loss()) / 2e-2 - gradient[at]) < 0.02 * abs(gradient[at]) + 1e-4, name
        model.p[name][at] += 1e-2


def test_toxicity(spark):
    rng = random.Random(5)

    def text(toxic, n=120):
        words = made_up_text(rng, "aa", n).split()
        if toxic:  # an invented insult
            for _ in range(3):
                words[rng.randrange(n)] = "grumbold"
        return " ".join(words)

    model = fit_toxicity_model(*zip(*[(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]))
    rows = [(i, text(i < 20, 200), "") for i in range(80)] + [(80, None, ""), (81, "", "")]
    scores = [r.score for r in sorted(score_toxicity(spark.createDataFrame(rows, DOCS), model).collect())]
    assert min(scores[:20]) >= 0.3 > max(scores[20:])
    assert scores[80:] == [0, 0]


def test_neighbours_equal_brute_force_on_small_tables(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist(), "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], "x") for i in range(30)]
    odd = [None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, [], [1.0]]
    table = spark.createDataFrame(rows + [(400 + i, v, "") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, score string")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 5 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    vectors = np.array([v for _, v, _ in rows])
    for q in range(0, 330, 5):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        want = np.lexsort((np.arange(330), distance))[:10]
        assert [found[q][k][0] for k in range(1, 11)] == want.tolist()
    assert set(found) == set(range(0, 330, 5))
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_mixing_meets_targets(spark):
    rng = random.Random(6)
    docs = [(i, made_up_text(rng, "aa" if i % 4 else "bb", 20 + i % 50), "x") for i in range(400)] + [(None, None, None)]
    table = spark.createDataFrame(docs, DOCS)
    labelled = table.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 4 == 0, "bb").otherwise("aa").alias("domain"))
    rows = mixing_rates(table, labelled, {"aa": 0.5, "bb": 0.5}).collect()
    total = sum(r.n_tokens for r in rows)
    share = {d: sum(r.rate * r.n_tokens for r in rows if r.domain == d) / total for d in ("aa", "bb")}
    assert len(rows) == 401 and min(r.rate for r in rows) >= 0
    assert abs(share["aa"] - 0.5) < 0.02 and abs(share["bb"] - 0.5) < 0.02
    assert {r.rate for r in mixing_rates(table, labelled.limit(0)).collect()} == {1.0}
