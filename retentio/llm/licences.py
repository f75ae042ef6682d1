"""Licence notices in texts, by a paragraph classifier confirmed against templates."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.sources.storage import materialise

# Notices by licence family.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "CC BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC0": ("Released under CC0 1.0 into the public domain.", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "LGPL": ("This library is licensed under the GNU Lesser General Public License, version 3.",),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "All rights reserved": ("All rights reserved.", "Copyright, all rights reserved. No part of this work may be reproduced without permission."),
}
# What may stand around a notice in the same paragraph.
FRAMES = ("{}", "Copyright (c) the authors. {}", "Notice: {}", "{} See the file LICENSE for details.", "The text of this page: {}", "{} Other terms may apply on request.")
# Sentences that speak of licences or rights but grant none.
OTHER_SENTENCES = (
    "The driver lost his licence after the second accident.",
    "All rights of way are shown on the map.",
    "The version was released on a Monday under heavy rain.",
    "She was licensed to teach in public schools.",
    "The general public may visit the museum free of charge.",
    "They reserved a table for all of us.",
    "A copy of the letter was found in the file.",
    "The apache helicopter landed near the station.",
)
UNKNOWN = "unknown"
# Share of the shorter side's n-grams that a paragraph and a template of the family must have in common.
LEAST_OVERLAP = 0.6


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """Each line with a letter or digit: ``doc_id, paragraph`` (from 0), ``text``."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"[\p{L}\p{N}]"))


def _with_grams(rows: DataFrame) -> DataFrame:
    # Marks at both ends let a short notice differ from the same words in a sentence.
    framed = F.concat(F.lit("< "), F.lower("text"), F.lit(" >"))
    words = rows.withColumn("_words", F.split(framed, r"[^\p{L}\p{N}<>]+"))
    return NGram(n=2, inputCol="_words", outputCol="grams").transform(words).drop("_words")


def _notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(family, text) for family, texts in TEMPLATES.items() for text in texts], "family string, template string")


class LicenceClassifier:
    """Multinomial logistic regression over the word pairs of notices, with a threshold below which a paragraph is unknown."""

    def __init__(self, pairs: CountVectorizerModel, model: LogisticRegressionModel, families: list[str], threshold: float):
        self.pairs, self.model, self.families, self.threshold = pairs, model, families, threshold

    @classmethod
    def fit(cls, corpus_paragraphs: DataFrame) -> "LicenceClassifier":
        """Learn the families from framed notices, and the unknown class from other sentences and all paragraphs of the corpus.

        Only word pairs of the sentences given here can speak for a licence. Paragraphs with
        the same ones look alike to the model, so the corpus is reduced to its distinct sets of
        such pairs, with their numbers. Paragraphs that share a quarter of their pairs with a notice are
        left out. A third of the sets is kept from training and sets the
        threshold: at most one in a thousand of their paragraphs that resemble a licence passes it.
        """
        spark = corpus_paragraphs.sparkSession
        families = [UNKNOWN, *sorted(TEMPLATES)]
        known = [(frame.format(text), float(families.index(family))) for family, texts in TEMPLATES.items() for text in texts for frame in FRAMES]
        known += [(text, 0.0) for text in OTHER_SENTENCES for _ in FRAMES]
        examples = _with_grams(spark.createDataFrame(known, "text string, label double").coalesce(1))
        pairs_of = lambda rows: {g for r in rows.select("grams").collect() for g in r.grams}
        of_notices = pairs_of(_with_grams(_notices(spark).select(F.col("template").alias("text"))))
        # Pairs of notices come first, so a paragraph's places below their number count what it shares with them.
        vocabulary = [*sorted(of_notices), *sorted(pairs_of(examples) - of_notices)]
        pairs = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features").setBinary(True)
        places = F.unwrap_udt("features")["indices"]
        shared = F.size(F.filter(places, lambda place: place < len(of_notices)))
        others = pairs.transform(_with_grams(corpus_paragraphs.select("text"))).where(shared * 4 < F.size("grams"))
        sets = materialise(others.groupBy("features").agg(F.count("*").alias("n")))
        held = F.pmod(F.xxhash64(places), F.lit(3)) == 0
        learned = sets.where(~held)
        # Known and unknown paragraphs weigh the same in all.
        weight = len(known) / max(1, learned.count())
        rows = pairs.transform(examples).select("features", "label", F.lit(1.0).alias("weight")).union(learned.select("features", F.lit(0.0), F.lit(weight)))
        model = LogisticRegression(regParam=1e-4, maxIter=60, family="multinomial", weightCol="weight").fit(rows)
        fitted = cls(pairs, model, families, 0.5)
        passing = fitted._judged(sets.where(held)).where(F.col("family") != UNKNOWN).agg(F.percentile("probability", 0.999, F.col("n"))).first()[0]
        fitted.threshold = min(0.9, max(0.5, passing or 0.0))
        return fitted

    def _judged(self, rows: DataFrame) -> DataFrame:
        scored = self.model.transform(rows).withColumn("_each", vector_to_array("probability"))
        family = F.element_at(F.array(*map(F.lit, self.families)), F.col("prediction").cast("int") + 1)
        return scored.select(*rows.columns, family.alias("family"), F.array_max("_each").alias("probability"))

    def _scored(self, rows: DataFrame) -> DataFrame:
        return self._judged(self.pairs.transform(_with_grams(rows))).drop("features")

    def find(self, paragraphs: DataFrame) -> DataFrame:
        """The paragraphs that are licence notices, with ``family, probability, overlap``.

        A prediction counts when it passes the threshold and a template of
        its family confirms it.
        """
        templates = _with_grams(_notices(paragraphs.sparkSession).withColumnRenamed("template", "text"))
        templates = templates.groupBy("family").agg(F.collect_list("grams").alias("templates"))
        likely = self._scored(paragraphs).where((F.col("family") != UNKNOWN) & (F.col("probability") >= self.threshold))
        common = lambda grams: F.size(F.array_intersect("grams", grams)) / F.least(F.size(F.array_distinct("grams")), F.size(grams))
        overlap = F.array_max(F.transform("templates", common))
        return likely.join(F.broadcast(templates), "family").withColumn("overlap", overlap).where(F.col("overlap") >= LEAST_OVERLAP).drop("grams", "templates")


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence families named in each text: ``doc_id, n_notices, licences`` (sorted) and ``probability`` of the surest notice.

    One row per id; texts without a notice, null texts and empty ones have none
    and a null probability. Rows that repeat an id are read as one text. Other
    columns of ``docs`` are ignored. No rows give no rows.
    """
    paragraphs = paragraphs_of(docs)
    found = LicenceClassifier.fit(paragraphs).find(paragraphs)
    notices = found.groupBy("doc_id").agg(F.count("*").alias("n_notices"), F.sort_array(F.collect_set("family")).alias("licences"), F.max("probability").alias("probability"))
    return docs.select("doc_id").distinct().join(notices, "doc_id", "left").select(
        "doc_id", F.coalesce("n_notices", F.lit(0)).alias("n_notices"), F.coalesce("licences", F.array().cast("array<string>")).alias("licences"), "probability"
    )
