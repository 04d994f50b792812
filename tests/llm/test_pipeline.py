"""The five corpus stages on small made-up tables; the credential below is invented."""

import random

import pytest

import corpus_pipeline
from farebox.llm.samples import held_out
from farebox.llm.toxicity import fit_toxicity_model

RNG = random.Random(4)
WORDS = ["".join(RNG.choices(["ka", "lo", "mi", "tu", "re"], k=3)) for _ in range(90)]


def text(n=60):
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Extra columns of ``documents`` have the names that the stages use themselves."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text(), "en") for i in range(400)]
    toxic = set(range(0, 400, 5))
    for i in toxic:
        words = rows[i][1].split()
        words[10:40:10] = ["grumbold"] * 3  # an invented insult
        rows[i] = (i, " ".join(words), "en")
    question = text(40)
    rows += [(1001, rows[1][1], "en"), (1002, rows[2][1] + " end", "en"), (1003, f"{text(20)} {question} {text(20)}", "en")]
    rows += [(1004, f"{text(20)} password = Zx81kQpw77Lm {text(20)}", "en"), (1005, None, None), (1006, "", "en"), (None, text(), None)]
    frame = spark.createDataFrame([(*r, "x", "y", 1, 2) for r in rows], "doc_id long, text string, lang string, domain string, rate string, row_key int, dropped_id int")
    frame.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, int(i in toxic)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, toxic


def test_each_stage_acts_on_what_the_last_one_kept(spark, tables):
    folder, toxic = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {name: None for name, _ in corpus_pipeline.STAGES}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert set(docs.columns) == set(before.columns)
    assert not toxic & set(kept["toxicity"]) and len(kept["toxicity"]) == 408 - len(toxic) - 1
    assert set(kept["toxicity"]) - set(kept["near duplicates"]) == {1001, 1002}
    assert set(kept["near duplicates"]) - set(kept["benchmark leaks"]) == {1003}
    assert "Zx81kQpw77Lm" not in kept["secrets"][1004] and set(kept["secrets"]) == set(kept["benchmark leaks"])
    assert {None, 1005, 1006} <= set(kept["mixing"]) and set(kept["mixing"]) == set(kept["secrets"])
    assert docs.where("rate is null or rate < 0").count() == 0


def test_labels_of_one_kind_reject_nothing():
    model = fit_toxicity_model(["ka lo mi"] * 20, [1] * 20)
    assert model.p["bias"][0] < 0 and not model.p["out"].any()


def test_held_out_documents_are_never_learned_from(spark, tables):
    """Changing the labels of held-out documents changes no score."""
    from pyspark.sql import functions as F

    from farebox.llm.toxicity import toxicity_model

    docs, labels = (spark.read.parquet(f"{tables[0]}/{x}.parquet") for x in ("documents", "labels"))
    changed = labels.withColumn("toxic", F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    first, second = toxicity_model(docs, labels), toxicity_model(docs, changed)
    assert labels.where(held_out()).count() > 50
    assert all((first.p[k] == second.p[k]).all() for k in first.p)
