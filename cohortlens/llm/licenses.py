"""License notices in texts, by phrases and by diagonal voting against templates.

Every run of three words of a text is looked up among those of known notices. Hits
whose distance between place in the text and place in the notice is equal lie on one
diagonal and vote for one copy of the notice; neighbouring diagonals (a word added or
lost) are merged. A copy counts once enough of the notice's words stand there in their
order, and no other notice fits the same place better.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.grams import let, to_all, windows, words
from cohortlens.llm.rows import read

#: Words that name a license wherever they stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices and the paragraphs of short licenses: (label, text).
NOTICES = [
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is"
               " distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
            " the following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
            " following disclaimer"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
            " products derived from this software without specific prior written permission"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
            " the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
            " granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published"
             " by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
            " of the Software"),
    ("mit", "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED"
            " TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
RUN = 3
#: Words of a notice for each word that a copy may have more or fewer.
WORDS_A_SHIFT = 10


def _phrase_places(text: Column, split: Column, phrases: dict[str, str]) -> Column:
    """(at, label) of every place where the words of a phrase stand together."""
    starts = list({p.split()[0] for p in phrases})

    def here(w: Column, word: Column, at: Column) -> Column:
        found = F.lit(None).cast("string")
        for phrase, label in phrases.items():
            first, *rest = phrase.split()
            stands = word == first
            for step, other in enumerate(rest, 1):
                stands = stands & F.coalesce(F.get(w, at + step) == other, F.lit(False))
            found = F.when(stands, F.lit(label)).otherwise(found)
        return F.struct(at.alias("at"), found.alias("label"))

    places = let(split, lambda w: F.filter(
        F.transform(w, lambda word, at: F.when(word.isin(starts), here(w, word, at))),
        lambda place: place["label"].isNotNull()))
    # Most texts lack the longest word of every phrase and need no look at their words.
    possible = F.lit(False)
    for phrase in phrases:
        possible = possible | F.contains(F.lower(text), F.lit(max(phrase.split(), key=len)))
    return F.when(possible, places).otherwise(F.array().cast("array<struct<at:int,label:string>>"))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES, least: float = 0.6, drift: int = 3) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``places`` (at, label) of the
    phrases and ``copies`` (label, share, start) of the notices.

    ``share`` is the part of the notice's word runs that stand in the text in their order, at
    least ``least``; diagonals up to ``drift`` words apart are merged, fewer for short
    notices. Of notices at one place those with the greatest share count. A null or
    empty text has neither; repeated rows repeat their result.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(n, label, notice) for n, (label, notice) in enumerate(notices)],
                                  "notice int, label string, text string")
    known = known.withColumn("grams", windows(words(F.col("text")), RUN)).select(
        "notice", "label", F.size("grams").alias("runs"), F.posexplode("grams").alias("place", "gram"))
    # The notice -1 with the gram 0 stands for the text itself, which so keeps its row.
    known = known.unionByName(spark.range(1).select(
        F.lit(-1).alias("notice"), F.lit(None).cast("string").alias("label"), F.lit(1).alias("runs"),
        F.lit(0).alias("place"), F.lit(0).cast("long").alias("gram"))).checkpoint()
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.col(key).alias("doc_id"), F.xxhash64(body).alias("content"), body.alias("text"), words(body).alias("words"))
    split = split.select("doc_id", "content", F.size("words").cast("long").alias("n_words"),
                         _phrase_places(F.col("text"), F.col("words"), phrases).alias("places"),
                         F.concat(F.array(F.lit(0).cast("long")), windows(F.col("words"), RUN)).alias("grams"))
    hits = split.select("doc_id", "content", "n_words", "places", F.posexplode("grams").alias("at", "gram")).join(
        to_all(known), "gram").where((F.col("at") == 0) == (F.col("notice") == -1))
    row = ["doc_id", "content", "n_words", "places"]
    diagonals = hits.groupBy(*row, "notice", "label", "runs", (F.col("at") - 1 - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.collect_set(F.struct("at", "place")).alias("found"))
    by_notice = Window.partitionBy("doc_id", "content", "notice").orderBy("diagonal")
    shift = F.least(F.lit(drift), F.floor((F.col("runs") + RUN - 1) / WORDS_A_SHIFT))
    fresh = (F.col("diagonal") - F.lag("diagonal").over(by_notice) <= shift)
    merged = diagonals.withColumn("fresh", F.when(fresh, 0).otherwise(1)).withColumn(
        "copy", F.sum("fresh").over(by_notice)).groupBy(*row, "notice", "label", "runs", "copy").agg(
        F.sum("votes").alias("votes"), F.min("diagonal").alias("start"),
        F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    # Runs count in the order of the text while their places in the notice rise with them.
    in_order = F.aggregate(
        "found", F.struct(F.lit(0).alias("runs"), F.lit(-1).alias("last")),
        lambda so_far, run: F.when(run["place"] > so_far["last"], F.struct(
            (so_far["runs"] + 1).alias("runs"), run["place"].alias("last"))).otherwise(so_far),
        lambda total: total["runs"])
    share = in_order / F.col("runs")
    copies = merged.groupBy(*row).agg(
        F.max(F.when(F.col("notice") == -1, F.col("votes"))).alias("rows"),
        F.array_sort(F.collect_list(F.when((F.col("notice") >= 0) & (share >= least), F.struct(
            "label", share.alias("share"), F.greatest("start", F.lit(0)).alias("start"),
            (F.col("start") + F.col("runs")).alias("end"))))).alias("all"))
    better = lambda one, other: (other["share"] > one["share"]) & (other["start"] < one["end"]) & (one["start"] < other["end"])
    best = F.filter("all", lambda one: ~F.exists("all", lambda other: better(one, other)))
    return copies.select(
        "doc_id", "n_words", "places", F.transform(best, lambda c: F.struct(
            c["label"].alias("label"), c["share"].alias("share"), c["start"].alias("start"))).alias("copies"),
        F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("col")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document, with the best evidence as a score:
    1 for a phrase, else the share of a notice that is there."""
    found = find_licenses(read(spark, data_dir, "documents"))
    at, labels = F.transform("places", lambda p: p["at"].cast("long")), F.transform("places", lambda p: p["label"])
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"), listed(labels).alias("base_labels"),
        listed(F.concat(labels, F.transform("copies", lambda c: c["label"]))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("copies", lambda c: c["share"])), F.lit(0.0))).alias("score"))
