"""License notices and phrases in documents, by votes of word pairs on offset diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license by themselves.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening words of common license notices.
NOTICES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction",
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in "
    "compliance with the license you may obtain a copy of the license at",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
    "general public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under cc by sa 4 0",
    "cc-by": "licensed under a creative commons attribution 4 0 international license",
}

# Diagonals this close belong to one notice with words added or left out.
NEAR_DIAGONALS = 3


def _words(text: Column) -> Column:
    """Lower-case runs of letters, digits and all characters beyond ASCII."""
    return F.filter(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _pairs(rows: DataFrame, words: str, *keep: str) -> DataFrame:
    """A row per word with the hash of that word and the next: ``keep, place, pair``."""
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    zipped = F.arrays_zip(F.col(words).alias("w"), following.alias("v"))
    return (
        rows.select(*keep, F.posexplode(zipped).alias("place", "two"))
        .where("two.v is not null")
        .select(*keep, "place", F.xxhash64("two.w", "two.v").alias("pair"))
    )


def find_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, min_share: float = 0.7
) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Every pair of neighbouring words is joined to the template positions that hold it;
    pairs of one template at one offset lie on a diagonal and vote for that place. A
    phrase needs all its pairs. For a notice, neighbouring diagonals are merged, and the
    span must hold ``min_share`` of the notice's different pairs, so that repeating a few
    of its words is not enough.

    Returns one row per input row: ``doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score``. ``n_base`` counts the places of phrases, first_word and
    last_word are their smallest and largest start (null without any); labels are
    distinct, sorted and comma-joined, and score is the largest share found. Null and
    empty texts have no words. Phrases and notices have 2 to 64 words.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(
        [(f"phrase:{i}", label, True, text.split()) for i, (text, label) in enumerate(phrases.items())]
        + [(f"notice:{label}", label, False, text.split()) for label, text in notices.items()],
        "template string, label string, is_phrase boolean, template_words array<string>",
    ).withColumn("needed", F.size("template_words") - 1)
    # A few hundred rows, given by the templates above.
    places = _pairs(templates, "template_words", "template", "label", "is_phrase", "needed").withColumnRenamed(
        "place", "template_place"
    )
    keyed = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")
    )
    key = ["id_key", "text_key"]
    texts = keyed.where("text is not null").select(*key, _words(F.col("text")).alias("words"))
    diagonals = (
        _pairs(texts, "words", *key)
        .join(F.broadcast(places), "pair")
        .select(*key, "template", "label", "is_phrase", "needed", "template_place", (F.col("place") - F.col("template_place")).alias("diagonal"))
        # Rows that repeat a document share their keys: each place votes once.
        .groupBy(*key, "template", "label", "is_phrase", "needed", "diagonal")
        .agg(F.bit_or(F.expr("shiftleft(1L, template_place)")).alias("held"))
        .withColumn("votes", F.bit_count("held"))
    )
    along = Window.partitionBy(*key, "template").orderBy("diagonal")
    notices_found = (
        diagonals.where("not is_phrase")
        .withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(along) > NEAR_DIAGONALS).cast("int"))
        .withColumn("span", F.sum("new").over(along))
        .groupBy(*key, "template", "label", "span")
        .agg((F.bit_count(F.bit_or("held")) / F.first("needed")).alias("share"))
        .where(F.col("share") >= min_share)
        .select(*key, "label", "share", F.lit(None).cast("int").alias("start"))
    )
    phrases_found = diagonals.where("is_phrase and votes = needed").select(
        *key, "label", F.lit(1.0).alias("share"), F.col("diagonal").alias("start")
    )
    based = F.col("start").isNotNull()
    found = phrases_found.union(notices_found).groupBy(*key).agg(
        F.count("start").alias("n_base"),
        F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(based, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    count = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    return (
        keyed.select("doc_id", *key, F.coalesce(count, F.lit(0)).cast("long").alias("n_words"))
        .join(found, key, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            "first_word",
            "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License labels of every document."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
