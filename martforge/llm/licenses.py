"""License scans: find license phrases and notices in documents by voting for
the diagonals on which a text and a template run in step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.splitting import split_words

GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
KELVIN_SIGN = "\u212a"
GRAM = 2

# Short phrases count where they stand word for word.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
# Opening sentences of common license notices; parts may be changed or missing.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)


def license_words(text: Column) -> Column:
    """Words of a text in lower case; punctuation separates words.

    The Kelvin sign is the only other character whose lower case is an ASCII
    letter on its own; it must not turn into a ``k``.
    """
    return split_words(F.lower(F.replace(text, F.lit(KELVIN_SIGN), F.lit("\u00df"))), GAPS)


def grams(df: DataFrame, *keep: str) -> DataFrame:
    """One row for each two-word gram of column ``words``: its hash, its
    position and the words themselves."""
    shifted = [F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(GRAM)]
    pair = [f"w{k}" for k in range(GRAM)]
    placed = df.select(*keep, *shifted).select(*keep, F.posexplode(F.arrays_zip(*pair)).alias("at", "pair"))
    whole = placed.filter(F.col(f"pair.w{GRAM - 1}").isNotNull()).select(*keep, "at", "pair.*")
    return whole.withColumn("gram", F.xxhash64(*pair))


def template_grams(spark: SparkSession, phrases, notices) -> DataFrame:
    """Every gram of every template with its position. Templates are a fixed
    parameter of a few hundred words, so this table is always small."""
    rows = [(label, text, True) for label, text in phrases] + [(label, text, False) for label, text in notices]
    if sum(len(text) for _, text, _ in rows) > 1_000_000:
        raise ValueError("templates are broadcast and must stay below a million characters")
    table = F.inline(
        F.array(*[
            F.struct(F.lit(k).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("exact"))
            for k, (label, text, exact) in enumerate(rows)
        ])
    )
    templates = spark.range(1).select(table).withColumn("words", license_words(F.col("text")))
    templates = templates.withColumn("n_grams", F.size("words") - GRAM + 1)
    return grams(templates, "template", "label", "exact", "n_grams").withColumnsRenamed(
        {"at": "t_at", "w0": "t0", "w1": "t1"}
    )


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    phrases=PHRASES,
    notices=NOTICES,
    slack: int = 4,
    min_votes: int = 3,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Places of license templates: ``id``, ``label``, ``exact`` (phrase or
    notice), ``first_word``, ``last_word`` and ``coverage``.

    All two-word grams of all texts join the template grams by hash, and the
    words are compared. Each hit votes for the diagonal (position in the text
    minus position in the template). A phrase stands where a diagonal has every
    gram of it. For notices, diagonals within ``slack`` words of each other are
    merged, so inserted or dropped words don't split a notice; it is reported
    when ``min_coverage`` of its grams are there.

    Null and empty texts have no places. Rows repeated under one id add their
    votes to one another only where they are equal, and count once.
    """
    spark = docs.sparkSession
    templates = F.broadcast(template_grams(spark, phrases, notices))
    texts = docs.select(F.col(id_col).alias("id"), license_words(F.col(text)).alias("words"))
    hits = grams(texts, "id").join(templates, "gram").filter("w0 = t0 and w1 = t1")
    diagonals = hits.groupBy("id", "template", "label", "exact", "n_grams", (F.col("at") - F.col("t_at")).alias("diagonal")).agg(
        F.collect_set("t_at").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    votes = F.size("places")
    enough = F.when(F.col("exact"), votes == F.col("n_grams")).otherwise(votes >= min_votes)
    found = F.size(F.array_distinct(F.flatten(F.collect_list("places"))))  # each place in a template counts once
    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack)
    places = (
        diagonals.filter(enough)
        .withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("place", F.sum("apart").over(along))
        .groupBy("id", "template", "label", "exact", "n_grams", "place")
        .agg(found.alias("votes"), F.min("first").alias("first_word"), (F.max("last") + GRAM - 1).alias("last_word"))
        .withColumn("coverage", F.col("votes") / F.col("n_grams"))
    )
    return places.filter(F.col("coverage") >= min_coverage).select("id", "label", "exact", "first_word", "last_word", "coverage")
