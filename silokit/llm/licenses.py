"""Licence scan by diagonal voting.

Every word 3-gram of every text is joined to the places where it stands in the licence phrases
below. A match votes for the diagonal (place in the text minus place in the phrase) on which the
whole phrase would lie. A phrase that holds all its votes on one diagonal stands there word for
word; for the longer notices, neighbouring diagonals are merged, so that words put in or left out
do not hide them, and the merged span is kept when most of the notice lies within it.

The phrases are a fixed small table, so the join needs no shuffle; only matches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silokit.llm.tables import let, read
from silokit.llm.words import words

#: Phrases that count only where all their words stand one after another, with their labels.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]
#: Notices that also count when a few of their words differ, with their labels, and the words that must
#: stand unchanged because they tell the licence from its relatives.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software "
     "and associated documentation files to deal in the software without restriction", "mit", ""),
    ("licensed under the apache license version 2 0 you may not use this file except in compliance "
     "with the license", "apache-2", "apache license version 2"),
    *((f"licensed under the gnu {kind}general public license version {version}", f"{label}-{version}",
       f"gnu {kind}general public license version {version}")
      for kind, label, versions in [("", "gpl", "23"), ("lesser ", "lgpl", "23"), ("affero ", "agpl", "3")] for version in versions),
    *((f"you can redistribute it and or modify it under the terms of the gnu {kind}general public license as "
       "published by the free software foundation", label, f"gnu {kind}general public license")
      for kind, label in [("", "gpl"), ("lesser ", "lgpl"), ("affero ", "agpl")]),
    ("redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met", "bsd", ""),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2", "mozilla public license v 2"),
    ("permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted", "isc", ""),
    *((f"licensed under a creative commons attribution {terms}4 0 international license", f"cc-by{label}", f"commons attribution {terms}4 0")
      for terms, label in [("", ""), ("noncommercial ", "-nc"), ("sharealike ", "-sa"), ("noderivatives ", "-nd"),
                           ("noncommercial sharealike ", "-nc-sa"), ("noncommercial noderivatives ", "-nc-nd")]),
]
GRAM = 3
#: How far neighbouring matches' diagonals may lie apart, and the least share of a notice's grams.
DIAGONAL_GAP, LEAST_SHARE = 3, 0.7


def _grams(w: Column) -> Column:
    """Hashes of all runs of three words, in order."""
    return F.transform(F.sequence(F.lit(0), F.size(w) - GRAM),
                       lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(GRAM))))


def phrase_grams(spark: SparkSession) -> DataFrame:
    """(gram, phrase, place, grams, exact, label, fixed, n_fixed): where each gram stands in each phrase,
    and whether it is one of the ``n_fixed`` that must be there."""
    rows = [(i, text, label, i < len(PHRASES), must[0] if must else "") for i, (text, label, *must) in enumerate(PHRASES + NOTICES)]
    split, must = F.split("text", " "), F.split("must", " ")
    fixed = F.when(F.size(must) >= GRAM, _grams(must)).otherwise(F.array().cast("array<bigint>"))
    return (spark.createDataFrame(rows, "phrase int, text string, label string, exact boolean, must string")
            .select("phrase", "label", "exact", (F.size(split) - GRAM + 1).alias("grams"), F.size(fixed).alias("n_fixed"), fixed.alias("must"),
                    F.posexplode(_grams(split)).alias("place", "gram"))
            .withColumn("fixed", F.array_contains("must", F.col("gram"))).drop("must"))


def scan(docs: DataFrame) -> DataFrame:
    """Licences of every row of (``doc_id``, ``text``); other columns are left out.

    A null text is empty and has no words. Repeated rows each give a row. ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` tell of the exact phrases, ``labels`` and
    ``score`` (the best share of a phrase or notice found) of all.
    """
    # the null in front makes one row for each text, whatever it holds
    grams = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.concat(F.array(F.lit(None).cast("long")),
                 F.when(F.size(w) >= GRAM, _grams(w)).otherwise(F.array().cast("array<bigint>"))).alias("g")))
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), grams.alias("t"))
            .select("doc_id", "text_hash", "t.n_words", F.posexplode("t.g").alias("at", "gram")))
    text, phrase = ["doc_id", "text_hash", "n_words"], ["phrase", "label", "grams", "n_fixed", "exact"]
    votes = (rows.join(F.broadcast(phrase_grams(docs.sparkSession)), "gram", "left")
             .groupBy(*text, *phrase, (F.col("at") - 1 - F.col("place")).alias("diagonal"), F.floor(F.col("place") / 64).alias("part"))
             .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("places"),
                  F.bit_or(F.expr("if(fixed, shiftleft(1L, place % 64), 0L)")).alias("fixed"),
                  F.sum(F.when(F.col("at") == 0, 1).otherwise(0)).alias("copies")))
    line = Window.partitionBy(*text, "phrase").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(line) > DIAGONAL_GAP
    spans = (votes.withColumn("span", F.when(F.col("exact"), F.col("diagonal"))
                              .otherwise(F.sum(F.when(apart, 1).otherwise(0)).over(line)))
             .groupBy(*text, *phrase, "span", "part")
             .agg(F.bit_or("places").alias("places"), F.bit_or("fixed").alias("fixed"), F.max("copies").alias("copies"))
             .groupBy(*text, *phrase, "span")  # 64 places of a phrase are one number
             .agg((F.sum(F.bit_count("places")) / F.col("grams")).alias("share"), F.sum(F.bit_count("fixed")).alias("fixed"),
                  F.max("copies").alias("copies")))
    base = F.col("exact") & (F.col("share") == 1)
    found = base | (~F.col("exact") & (F.col("share") >= LEAST_SHARE) & (F.col("fixed") == F.col("n_fixed")))
    joined = lambda hit: F.array_join(F.sort_array(F.collect_set(F.when(hit, F.col("label")))), ",")
    return (spans.groupBy(*text)
            .agg(F.max("copies").alias("copies"), F.count(F.when(base, 1)).alias("n_base"),
                 F.min(F.when(base, F.col("span"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("span"))).cast("long").alias("last_word"),
                 joined(base).alias("base_labels"), joined(found).alias("labels"),
                 F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .drop("text_hash", "copies", "copy"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, with the places of the exact phrases."""
    return scan(read(spark, folder, "documents"))
