"""Licence scan: which licence family each paragraph belongs to.

A logistic regression over word n-grams is trained on the paragraphs of full
licence texts, whole and in windows as long as a line, on short notices of
these and other licences, and on ordinary paragraphs of the corpus. It tells
licences from ordinary text, the class ``none``, and names the family; notices
of licences without a text here are the class ``unknown licence``. A comparison
with the known texts of the family confirms it.
"""

from __future__ import annotations

import math
import re
from functools import cache
from importlib.resources import files

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.storage import stored

NONE, UNKNOWN = "none", "unknown licence"
LINE_WORDS = 12
# So few words, without a legal term, tell no licence.
FEW_WORDS = 4

# Short notices by which texts declare a licence, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Distributed under the Apache License 2.0.", "This project is licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0."],
    "artistic": ["Licensed under the Artistic License.", "Released under the Artistic License 2.0."],
    "boost": ["Distributed under the Boost Software License, Version 1.0.", "Licensed under the Boost Software License."],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Released under the BSD License.", "Licensed under the 3-Clause BSD License.", "This software is licensed under the BSD License."],
    "creative-commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC 4.0.", "Released under CC0 1.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License."],
    "gfdl": ["Licensed under the GNU Free Documentation License.", "Released under the GFDL, version 1.3."],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU GPL version 2 or later.",
        "Released under the GNU Lesser General Public License, version 2.1."],
    "isc": ["Licensed under the ISC License.", "Released under the ISC License."],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "The MIT License (MIT)", "Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License."],
    "mozilla": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.", "Released under the Mozilla Public License, version 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain.", "Released under the Unlicense."],
    "zlib": ["Licensed under the zlib License.", "Released under the zlib/libpng License."],
}
# Notices of licences without a text here, and ordinary sentences with the same words.
OTHER_NOTICES = [form.format(name) for name in (
    "Eclipse Public License 2.0", "European Union Public Licence", "Common Development and Distribution License", "SIL Open Font License",
    "Microsoft Public License", "Python Software Foundation License", "Open Database License", "PHP License, version 3.01",
    "Business Source License 1.1", "Academic Free License", "Server Side Public License", "terms of a commercial license")
    for form in ("Licensed under the {}.", "Released under the {}.", "This project is distributed under the {}.",
                 "This software is made available under the {}.")]
ORDINARY = """He renewed his driving licence last week.
The pub lost its licence to sell alcohol after complaints.
You need a fishing license to fish in this lake.
The company licensed its brand to a toy maker.
Copyright 2019 by the author. All rights reserved.
The court ruled on a copyright dispute between two singers.
The car comes with a five year warranty.
Police issued a warrant for the arrest of the driver.
The new software was released under pressure from investors.
The government plans to redistribute income to poor families.
She asked for permission to leave the room.
The pilot had a valid license and many hours of experience.
Food was distributed under the bridge to people without a home.
The general public is welcome to visit the gardens free of charge.
The terms and conditions of the sale were not known.
A copy of the letter was found in the house.
The minister has no licence to speak for the whole party.
He took some poetic license with the history of the town.
The state revoked the license of the clinic in March.
She holds a patent on a new kind of water pump.
The company is liable for the damage caused by the storm.
The source code of the program was shown at the museum.
They asked the contributors to the book to check their chapters.
The field was covered with snow until late spring.
The owner modified the old kitchen without permission.
The singer endorsed the mayor before the vote.
The police found a stolen license plate in the garage.
The school gave free software to all of its students.
The film is in the public domain and was shown for free.
Copyright law protects writers for many years after their death.
A heat wave covered the region and crops were lost.""".splitlines()
# Legal terms. Lines of the corpus with any of these are not taken as examples of ordinary text.
TERMS = (r"(?i)licen[sc]|copyright|warrant|redistribut|liab|infring|patent|contributor|derivative|covered|public domain|"
         r"permission|free software|source code|endorse|modifi|\bcc0?\b|\bgfdl\b|gpl\b")


def normal_words(text: Column) -> Column:
    """Lower-case words of letters and digits, parted and framed by single spaces."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))


def with_ngrams(texts: DataFrame) -> DataFrame:
    """``texts`` with ``grams``, the single words and pairs of words of ``words``, each framed by spaces."""
    space = F.lit(" ")
    single = F.transform("parts", lambda word: F.concat(space, word, space))
    pairs = F.zip_with(F.slice("parts", 1, F.size("parts") - 1), F.slice("parts", 2, F.size("parts") - 1),
                       lambda word, following: F.concat(space, word, space, following, space))
    return (texts.withColumn("parts", computed_once(F.split(F.trim("words"), " ")))
            .withColumn("grams", F.concat(single, pairs)).drop("parts"))


@cache
def licence_texts() -> dict[str, list[str]]:
    """The paragraphs of the full licence texts, by family."""
    found: dict[str, list[str]] = {}
    for file in sorted(files("casebook.llm").joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        parts = re.split(r"\n\s*\n", file.read_text("utf-8"))
        # Headings and the names of copyright holders tell no licence.
        family = file.name.split(".")[0]
        # Several licences end in the MIT licence's disclaimer; it is only known as that one's.
        found.setdefault(family, []).extend(
            " ".join(p.split()) for p in parts if len(p.split()) > 4 and (family == "mit" or not p.startswith("THE SOFTWARE IS PROVIDED"))
            and not re.match(r"\s*copyright \(c\)(\s+\S+){1,15}\s*$", p, re.I))
    return found


class LicenceModel:
    """The hashed n-grams, their weights for each class, the temperature, and the known texts to compare with."""

    def __init__(self, classes: list[str], grams: HashingTF, weights: LogisticRegressionModel,
                 templates: DataFrame, temperature: float = 1.0):
        self.classes, self.grams, self.weights = classes, grams, weights
        self.templates, self.temperature = templates, temperature

    def score(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` with ``odds``, the calibrated probability of each class in the order of ``classes``."""
        counted = self.grams.transform(with_ngrams(paragraphs))
        scored = self.weights.transform(counted).withColumn("raw", computed_once(vector_to_array("rawPrediction")))
        powers = F.transform("raw", lambda x: F.exp((x - F.array_max("raw")) / self.temperature))
        scored = scored.withColumn("powers", computed_once(powers))
        total = F.aggregate("powers", F.lit(0.0), lambda a, x: a + x)
        return scored.select(*paragraphs.columns, F.transform("powers", lambda x: x / total).alias("odds"))

    def confirm(self, predicted: DataFrame) -> DataFrame:
        """``words`` and ``template_match`` of texts with a predicted ``class``, where they share telling words with it.

        Words count by how few families use them. The match is the share in
        common with the closest text of that family, of the text that has less.
        """
        families = len(self.classes) - 2
        used = self.templates.select("class", "word").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("families"))
        weight = F.log(F.lit(families + 0.5) / F.coalesce("families", F.lit(1)))
        known = self.templates.join(used, "word").select("class", "template", "word", weight.alias("weight"))
        known = known.join(known.groupBy("template").agg(F.sum("weight").alias("all_known")), "template")
        own = predicted.select("words", "class", F.explode(distinct_words("words")).alias("word"))
        own = own.join(used, "word", "left").groupBy("words").agg(F.sum(weight).alias("all_own"))
        shared = (predicted.select("words", "class", F.explode(distinct_words("words")).alias("word"))
                  .join(known, ["class", "word"]).groupBy("words", "template", "all_known")
                  .agg(F.sum("weight").alias("shared")))
        return (shared.join(own, "words").groupBy("words")
                .agg(F.max(F.col("shared") / F.least("all_known", "all_own")).alias("template_match")))


def distinct_words(words: str) -> Column:
    return F.array_distinct(F.split(F.trim(words), " "))


def computed_once(value: Column) -> Column:
    """``value`` as the only row of an explode, which keeps the planner from repeating it wherever it is used."""
    return F.explode(F.array(value))


def lines_of(documents: DataFrame) -> DataFrame:
    """The lines of every text: ``doc_id``, ``paragraph`` (from 0), ``text`` and ``words``."""
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
            .withColumn("words", normal_words(F.col("text"))).where("length(words) > 2"))


def known_texts(notices: dict[str, list[str]] | None) -> dict[str, list[str]]:
    """Notices and paragraphs of licence texts by family; only ``notices`` where they are given."""
    return notices or {name: NOTICES.get(name, []) + licence_texts().get(name, []) for name in sorted({*NOTICES, *licence_texts()})}


def taught_texts(spark: SparkSession, classes: list[str], known: dict[str, list[str]]) -> DataFrame:
    """The texts to learn from: ``label``, ``words``, and ``template``, a number for whole texts of a known family.

    Long texts are also shown in windows as long as a line. The table is stored, so that no later plan holds the texts.
    """
    rows = [(0, "", text) for text in ORDINARY * 3] + [(1, "", text) for text in OTHER_NOTICES]
    for name, texts in known.items():
        for text in texts:
            words, label = text.split(), classes.index(name)
            rows.append((label, len(rows), text))
            rows += [(label, "", text)] * (2 if len(words) <= 2 * LINE_WORDS else 0)
            if len(words) > LINE_WORDS:
                rows += [(label, "", " ".join(words[i:i + LINE_WORDS])) for i in range(0, len(words) - 4, LINE_WORDS)]
    lines = F.lit("\n".join(f"{label}\t{template}\t{' '.join(text.split())}" for label, template, text in rows))
    part = F.split("line", "\t")
    return stored(spark.range(1).select(F.explode(F.split(lines, "\n")).alias("line")).select(
        part[0].cast("double").alias("label"), part[1].try_cast("int").alias("template"),
        normal_words(part[2]).alias("words")), "licence-texts")


def fit(documents: DataFrame, notices: dict[str, list[str]] | None = None, max_documents: int = 500,
        max_paragraphs: int = 2000, penalty: float = 0.00001, features: int = 2 ** 15) -> LicenceModel:
    """Train on the known licences and on ordinary paragraphs.

    These are at most ``max_paragraphs`` lines of ``max_documents`` documents,
    both chosen by a hash, so that the model is the same in every run.
    """
    known = known_texts(notices)
    classes = [NONE, UNKNOWN, *sorted(known)]
    taught = taught_texts(documents.sparkSession, classes, known)
    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    # Any line with such a term may be a licence itself; the ordinary use of the terms is taught by ORDINARY.
    # So may a line that a known text holds word for word.
    printed = taught.where("template is not null").select(F.col("words").alias("licence"))
    part_of_licence = F.contains("licence", "words") & (F.size(F.split(F.trim("words"), " ")) > FEW_WORDS)
    ordinary = (lines_of(documents.join(F.broadcast(chosen), "doc_id")).select("words").distinct()
                .where(~F.rlike("words", F.lit(TERMS))).join(F.broadcast(printed), part_of_licence, "left_anti").orderBy(F.xxhash64("words"), "words").limit(max_paragraphs))
    ordinary = stored(ordinary.select(F.lit(0.0).alias("label"), "words"), "ordinary-lines")
    # Notices also occur amid other text, so short ones are shown again behind ordinary words.
    amid = F.concat("words", F.lit("the river runs past old stone houses while people walk along its banks "))
    mixed = taught.where("label > 0 and length(words) < 150").select("label", amid.alias("words")).distinct()
    # The licences themselves are all trained on; an eighth of the rest is kept for the temperature.
    kept = F.pmod(F.xxhash64("words"), F.lit(8)) == 0
    examples = stored(with_ngrams(taught.select("label", "words", F.lit(False).alias("kept"))
                                  .unionByName(mixed.unionByName(ordinary).withColumn("kept", kept)))
                      .coalesce(4), "licence-examples")
    grams = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    # Every class weighs the same, however long its licences are.
    trained = examples.where(~F.col("kept"))
    weight = (1 / F.count(F.lit(1))).alias("weight")
    # Each partition sends the driver a gradient as large as the model at every step. The examples are few, however
    # many documents there are, so that one partition holds them.
    vectors = (grams.transform(trained.join(F.broadcast(trained.groupBy("label").agg(weight)), "label"))
               .select("label", "features", "weight").coalesce(1).persist())
    trainer = LogisticRegression(family="multinomial", regParam=penalty, standardization=False, maxIter=60,
                                 weightCol="weight")
    weights = trainer.fit(vectors)
    vectors.unpersist()
    templates = taught.where("template is not null").select(
        F.col("label").cast("int").alias("class"), "template", F.explode(distinct_words("words")).alias("word"))
    fitted = LicenceModel(classes, grams, weights, templates)
    fitted.temperature = best_temperature(fitted.score(examples.where("kept").select("label", "words")))
    return fitted


def best_temperature(scored: DataFrame) -> float:
    """The temperature with the least log loss on examples kept from training; 1 if there are none."""
    def loss(temperature: float) -> Column:
        powers = F.transform("odds", lambda x: F.pow(x, F.lit(1 / temperature)))
        total = F.aggregate(powers, F.lit(0.0), lambda a, x: a + x)
        return F.avg(-F.log(F.greatest(F.get(powers, F.col("label").cast("int")) / total, F.lit(1e-12))))

    choices = (1.0, 0.5, 0.7, 1.4, 2.0, 2.8, 4.0)
    losses = scored.select(*map(loss, choices)).first()
    return min(zip(choices, losses), key=lambda choice: math.inf if choice[1] is None else choice[1])[0]


def find_licences(documents: DataFrame, model: LicenceModel | None = None, notices: dict[str, list[str]] | None = None,
                  min_probability: float = 0.5, min_match: float = 0.6) -> DataFrame:
    """Every paragraph that declares a licence or is part of one.

    Returns ``doc_id``, ``paragraph`` (its line number from 0), ``family``,
    ``probability`` (that it is a licence at all), ``template_match`` and
    ``text``. The classifier names the family. A family whose texts share less
    than ``min_match`` with the paragraph is not confirmed, and becomes
    ``unknown licence``, as do paragraphs that the classifier gives to that
    class, if they use a legal term. Every line is judged; those below
    ``min_probability`` are ordinary text and left out. NULL
    and empty texts have no paragraphs; repeated rows are reported each.
    """
    model = model or fit(documents, notices)
    likeliest = F.array_max(F.slice("odds", 2, len(model.classes)))
    lines = stored(model.score(lines_of(documents))
                   .withColumn("probability", 1 - F.get("odds", F.lit(0))).where(F.col("probability") >= min_probability)
                   .withColumn("class", (F.array_position("odds", likeliest) - 1).cast("int")).drop("odds"), "licence-lines")
    # Licences repeat word for word, so each different line is compared once.
    judged = lines.groupBy("words").agg(F.first("class").alias("class"), F.first("probability").alias("probability"))
    name = F.get(F.array(*map(F.lit, model.classes)), F.col("class"))
    named = judged.join(model.confirm(judged), "words", "left").select(
        "words", F.when(F.col("template_match") >= min_match, name).otherwise(UNKNOWN).alias("family"), "probability",
        F.coalesce("template_match", F.lit(0.0)).alias("template_match"))
    # What is like no known text is an unknown licence only where it speaks in legal terms.
    found = lines.select("doc_id", "paragraph", "text", "words").join(named, "words")
    like_known = (F.col("template_match") >= min_match) & (F.size(F.split(F.trim("words"), " ")) > FEW_WORDS)
    return found.where(like_known | F.rlike("text", F.lit(TERMS))).select(
        "doc_id", "paragraph", "family", "probability", "template_match", "text")
