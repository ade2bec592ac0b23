"""License notices in documents, found by votes of word k-grams for offsets.

All k-grams of a document are joined to the places where known notices have
them.  Each match votes for a diagonal: the place in the document less the
place in the notice.  A full diagonal is a verbatim copy; neighbouring
diagonals together show a copy with a few words added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM_WORDS = 3
#: Phrases that name a license wherever they stand.
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}
#: Opening words of common notices.
NOTICES = {
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction"],
    "apache-2": ["licensed under the apache license version 2 0 the license you may not use this file except in "
                 "compliance with the license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is "
            "hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
              "was not distributed with this file you can obtain one at"],
    "epl-2": ["this program and the accompanying materials are made available under the terms of the eclipse public "
              "license 2 0"],
    "boost": ["distributed under the boost software license version 1 0"],
    "zlib": ["this software is provided as is without any express or implied warranty in no event will the authors be "
             "held liable for any damages arising from the use of this software"],
    "unlicense": ["this is free and unencumbered software released into the public domain anyone is free to copy modify "
                  "publish use compile sell or distribute this software"],
    "lgpl": ["this library is free software you can redistribute it and or modify it under the terms of the gnu lesser "
             "general public license as published by the free software foundation"],
    "agpl": ["this program is free software you can redistribute it and or modify it under the terms of the gnu affero "
             "general public license as published by the free software foundation"],
    "gpl": ["licensed under the gnu general public license version",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"],
    "cc-by-nc": ["licensed under a creative commons attribution noncommercial 4 0 international license"],
    "cc-by-sa": ["licensed under a creative commons attribution sharealike 4 0 international license"],
    "cc-by": ["licensed under a creative commons attribution 4 0 international license"],
}
#: Diagonals at most so far apart belong to one copy of a notice.
NEIGHBOURS = 2
#: Share of a notice's k-grams that a copy must have.
MIN_COVER = 0.7
#: So many k-grams of a longer text, one close after the other, are an excerpt of it.
EXCERPT_GRAMS = 25

_UPPER = "".join(chr(c) for c in range(ord("A"), ord("Z") + 1))
_OTHER = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def text_words(text: Column) -> Column:
    """Words of ASCII letters, digits and characters outside ASCII, with A-Z in lower case."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _OTHER, _UPPER.lower() + " " * len(_OTHER))
    return F.array_remove(F.split(plain, " "), "")


def _grams(words: str) -> Column:
    """Hash of the k words from each place on; the last places hash the words that are left."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, GRAM_WORDS))))


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """``label`` and ``text`` of notices given by label."""
    texts = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, all_ in notices.items() for text in all_]
    return spark.range(1).select(F.inline(F.array(*texts)))


def _templates(phrases: DataFrame, notices: DataFrame) -> DataFrame:
    """One row for each k-gram of each phrase and notice: ``gram``, ``at``, ``label``, ``template``, ``grams``, ``exact``."""
    texts = [table.select("label", F.col("text").alias("template"), F.lit(exact).alias("exact"))
             for exact, table in ((True, phrases), (False, notices))]
    words = texts[0].union(texts[1]).withColumn("words", text_words(F.col("template")))
    grams = F.size("words") - GRAM_WORDS + 1
    return (words.select("label", "template", "exact", grams.alias("grams"), F.posexplode(_grams("words")).alias("at", "gram"))
            .where("at < grams"))


def license_matches(docs: DataFrame, phrases: dict[str, list[str]] = PHRASES,
                    notices: DataFrame | None = None) -> DataFrame:
    """Copies of phrases and notices: ``doc_id``, ``label``, ``exact``, ``first_word``, ``last_word`` and ``cover``.

    ``notices`` has ``label`` and ``text``, which can be a notice or a whole
    license; NOTICES if not given.  A phrase (``exact``) must be complete; a
    notice needs MIN_COVER of its k-grams within a stretch at most half as long
    again, or EXCERPT_GRAMS as close together, and is left out where a notice of
    another label has more k-grams around the same words.  Phrases
    and notices have at least GRAM_WORDS words.  Rows with equal ids are one document;
    rows without an id and null or empty texts have no match.
    """
    spark, given = docs.sparkSession, notices is not None
    notices = notices if given else notice_table(spark, NOTICES)
    templates = _templates(notice_table(spark, phrases), notices)
    if not given:
        templates = F.broadcast(templates)  # fixed texts, a few hundred rows
    placed = (docs.where("doc_id is not null").select("doc_id", text_words(F.col("text")).alias("words"))
              .select("doc_id", F.posexplode(_grams("words")).alias("place", "gram")))
    diagonals = (placed.join(templates, "gram")
                 .groupBy("doc_id", "label", "template", "exact", "grams", (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("at").alias("votes"), F.min("place").alias("first_word"), F.max("place").alias("last_word")))
    one = ["doc_id", "template"]
    in_order = Window.partitionBy(*one).orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > NEIGHBOURS), F.lit(True))
    merged = (diagonals.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(in_order))
              .groupBy(*one, "label", "exact", "grams", "copy")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("votes")))).alias("found"),
                   F.min("first_word").alias("first_word"), (F.max("last_word") + GRAM_WORDS - 1).alias("last_word")))
    cover = F.col("found") / F.col("grams")
    length = F.col("last_word") - F.col("first_word") + 1
    verified = F.when(F.col("exact"), F.col("found") == F.col("grams")).otherwise(
        ((cover >= MIN_COVER) & (length <= 1.5 * (F.col("grams") + GRAM_WORDS)))
        | ((F.col("found") >= EXCERPT_GRAMS) & (length <= 1.5 * (F.col("found") + GRAM_WORDS))))
    # No copy has more words than the longest notice has characters, so few copies start in this stretch.
    longest = (notices.agg(F.max(F.length("text"))).first()[0] or 0) + GRAM_WORDS
    around = Window.partitionBy("doc_id").orderBy("first_word").rangeBetween(-longest, 0)
    copy = F.struct("label", "exact", "found", "last_word")
    fuller = F.exists("around", lambda x: ~x["exact"] & (x["label"] != F.col("label")) & (x["found"] > F.col("found"))
                      & (x["last_word"] >= F.col("last_word")))
    return (merged.where(verified).withColumn("around", F.collect_list(copy).over(around)).where(F.col("exact") | ~fuller)
            .select("doc_id", "label", "exact", "first_word", "last_word", cover.alias("cover")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that each document names by phrase (``base_labels``) or by any notice (``labels``)."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    phrase = F.when(F.col("exact"), F.col("first_word")).cast("long")
    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(labels))

    found = license_matches(docs).groupBy("doc_id").agg(
        F.count(phrase).alias("n_base"), F.min(phrase).alias("first_word"), F.max(phrase).alias("last_word"),
        joined(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("cover").alias("score"))
    counted = docs.select("doc_id", F.size(text_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
