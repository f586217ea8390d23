"""Licence statements in documents, found by a trained paragraph classifier and confirmed by templates.

Everything runs as DataFrame functions and Spark ML stages inside the executors' JVMs.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestrec.llm.storage import stored

NONE, UNKNOWN = "none", "unknown"
#: Usual statements of each licence family.
TEMPLATES = {
    "apache": ("Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License"),
    "mit": ("Released under the MIT License", "This project is licensed under the terms of the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "gpl": ("This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "lgpl": ("Licensed under the GNU Lesser General Public License, version 3",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "agpl": ("Licensed under the GNU Affero General Public License, version 3",),
    "bsd": ("Released under the BSD License", "Licensed under the 3-clause BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
    "cc-by": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "public-domain": ("This is free and unencumbered software released into the public domain", "dedicated to the public domain under CC0 1.0"),
}
FEATURES = 1 << 14
VARIANTS = 40               # training copies of each statement, every one without some of its words
STATEMENT_SHARE = 0.4       # weight of all statements against that of all other training text, at least
CONFIRMED = 0.8             # share of a template's words that a paragraph must hold


def _words(text: Column) -> Column:
    """Words in lower case; version numbers are left out, so all versions of a licence look alike."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def _terms(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def _likeness(words: Column, family: str) -> Column:
    """Largest share of one of the family's templates that the words cover."""
    def covered(template: str) -> Column:
        own = F.array_distinct(_words(F.lit(template)))
        return F.size(F.array_intersect(own, words)) / F.size(own)
    return F.greatest(F.lit(0.0), *map(covered, TEMPLATES[family]))


def _reads_otherwise(words: Column) -> Column:
    """Whether the words cover no template of any family."""
    known = sorted({w for ts in TEMPLATES.values() for t in ts for w in re.findall(r"[^\W\d_]+", t.lower())})
    # Few words of ordinary text occur in a template, so only those are held against each of them.
    shared = F.array_intersect(words, F.array(*map(F.lit, known)))
    return F.size(F.filter(F.array(shared), lambda held: reduce(F.greatest, (_likeness(held, f) for f in TEMPLATES)) >= CONFIRMED)) == 0


def paragraphs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line with words: ``doc_id``, ``paragraph`` (its number from 0) and ``words``."""
    lines = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(text, "\n")).alias("paragraph", "line"))
    return lines.select("doc_id", "paragraph", _words(F.col("line")).alias("words")).where(F.size("words") > 0)


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Licence statements: one row per paragraph with ``doc_id``, ``paragraph``, ``licence``, ``probability``, ``likeness``.

    A sparse logistic regression over words and word pairs tells the licence families and ordinary
    text apart. It learns from the families' usual statements and from the paragraphs of half of all
    documents. The other half is held back: the probability that a paragraph must reach is set above that of
    every ordinary paragraph in it, 0.5 at least. A paragraph that reaches it is given its
    family if it covers ``CONFIRMED`` of one of the family's templates, and is ``unknown`` if not.

    Paragraphs are lines; null and empty texts have none. Repeated rows are reported again, and an
    empty table gives an empty result.
    """
    spark, families = docs.sparkSession, [NONE, *TEMPLATES]
    statements = spark.createDataFrame([(families.index(f), t) for f, ts in TEMPLATES.items() for t in ts], "label int, line string")
    chance = F.pmod(F.xxhash64(F.lit(seed), "variant", "word"), F.lit(100))
    thinned = (statements.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
               .select("label", "line", "variant", F.posexplode(_words(F.col("line"))).alias("at", "word"))
               .where((F.col("variant") == 0) | (chance >= 15)).groupBy("label", "line", "variant")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("held")).select("label", F.col("held.word").alias("words")))
    held_back = F.xxhash64("doc_id") % 2 == 0
    other = stored(paragraphs(docs, doc_id, text).where(~held_back).where(_reads_otherwise(F.col("words"))).select("words"), "other-paragraphs")
    examples = thinned.union(other.select(F.lit(0).alias("label"), "words")).select(
        F.col("label").cast("double").alias("label"), _terms(F.col("words")).alias("terms"))

    # The more text there is, the more a statement weighs, so that text alone never decides.
    weight = max(5.0, STATEMENT_SHARE * other.count() / (VARIANTS * sum(map(len, TEMPLATES.values()))))
    weighted = examples.withColumn("weight", F.when(F.col("label") > 0, weight).otherwise(1.0))
    model = Pipeline(stages=[
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="counts"), Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, weightCol="weight")]).fit(weighted)

    def judged(rows: DataFrame) -> DataFrame:
        """``rows`` with the likeliest class other than ordinary text and the probability that it is not that."""
        terms = rows.withColumn("terms", _terms(F.col("words"))).withColumn("weight", F.lit(1.0))
        scored = model.transform(terms).select(*rows.columns, vector_to_array("probability").alias("p"))
        named = F.slice("p", 2, len(TEMPLATES))
        return scored.select(*rows.columns, (1 - F.col("p")[0]).alias("probability"),
                             F.array_position(named, F.array_max(named)).cast("int").alias("family"))
    likely = stored(judged(paragraphs(docs, doc_id, text)).where(F.col("probability") > 0.5), "likely-licences")
    highest = likely.where(held_back).where(_reads_otherwise(F.col("words"))).agg(F.max("probability")).first()[0]
    found = likely.where(F.col("probability") > (highest or 0.0))
    likeness = F.coalesce(*(F.when(F.col("family") == i, _likeness(F.col("words"), f)) for i, f in enumerate(TEMPLATES, 1)))
    return found.withColumn("likeness", likeness).select(
        "doc_id", "paragraph", F.when(F.col("likeness") >= CONFIRMED, F.array(*map(F.lit, families))[F.col("family")]).otherwise(
            UNKNOWN).alias("licence"), "probability", "likeness")
