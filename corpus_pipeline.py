"""From raw documents to a weighted training corpus, in five stages.

Each stage takes the documents that the one before kept, as written to storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.credentials import learn_formats, redact_secrets
from farebox.llm.decontamination import find_leaks, items_of_passages
from farebox.llm.mixing import language_and_quality, mixing_rates
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.toxicity import THRESHOLD, score_toxicity, toxicity_model
from farebox.session import materialize


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose doc_id is not listed; those with a null doc_id stay."""
    return docs.alias("doc").join(
        ids.select("doc_id").distinct().alias("dropped"), F.col("doc.doc_id") == F.col("dropped.doc_id"), "left_anti"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity network scores at or above its threshold.

    Null and empty texts stay. All rows with the doc_id of a dropped one go with it. With
    labels of one kind only, or none, every document stays.
    """
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, score_toxicity(docs, model).where(F.col("score") >= THRESHOLD))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Null and empty texts stay, and so do rows that repeat a kept doc_id.
    """
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, with all rows of their doc_id. Null
    and empty texts stay, and without benchmark items everything does."""
    items = items_of_passages(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, find_leaks(docs, items))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every row stays, null and empty texts unchanged."""
    return redact_secrets(docs, learn_formats(docs))


def weigh(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``domain`` and the ``rate`` at which to sample it.

    The result is a weighted corpus: readers take each document ``rate`` times on average,
    and with these weights the domains meet their target shares. Every row stays, null
    and empty texts included. Columns that have these names already are replaced.
    """
    labelled = language_and_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rates = mixing_rates(docs, labelled).select("row_key", "domain", "rate").dropDuplicates(["row_key"])
    kept = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("domain", "rate")]
    same_row = F.xxhash64("doc.doc_id", "doc.text") == F.col("weight.row_key")
    return docs.alias("doc").join(rates.alias("weight"), same_row).select(*kept, "weight.domain", "weight.rate")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact),
    ("mixing", weigh),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
