"""License phrases, notices and texts in documents, found by diagonal voting.

Every run of two and of five neighbouring words of a document is joined with the
places where it stands in the templates: short phrases are looked up by pairs, and
license texts by runs of five, which ordinary prose seldom shares with them.  A
hit at document word p and template word t votes for the diagonal p - t, so a
whole quotation collects all its votes on one diagonal, and one with words added
or left out on a few neighbouring ones.  Neighbouring diagonals are merged, and a
span counts when enough of its template's runs are there, close together, and
among them the words that tell the template from similar ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``exact`` templates must stand word for word; others may differ in some words, but not in the ``telling`` ones.

    ``telling`` holds words or short phrases with commas between them.  ``size`` is the number of words looked up at once.
    """

    label: str
    words: str
    exact: bool = True
    telling: str = ""
    size: int = 2

    def places(self) -> list[tuple[int, str, int]]:
        """Start and words of each run, and which telling phrases it holds, as bits.

        A run that a text repeats can't tell where it stands, so it is left out.
        """
        words, telling = self.words.split(), self.telling.split(",") if self.telling else []
        runs = [" ".join(words[at : at + self.size]) for at in range(len(words) - self.size + 1)]
        return [
            (at, run, sum(1 << i for i, phrase in enumerate(telling) if f" {phrase} " in f" {run} "))
            for at, run in enumerate(runs) if self.exact or runs.count(run) == 1
        ]


def _text(label: str, words: str, telling: str) -> Template:
    return Template(label, words, exact=False, telling=telling, size=LONG_RUN)


SHORT_RUN, LONG_RUN = 2, 5
PHRASES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
# Versions of the licenses above, and the first words of widely used notices.
NOTICES = (
    Template("apache-2.0", "apache license version 2 0", exact=False, telling="apache,2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", exact=False, telling="source,binary,or,modification"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("gpl-3.0", "gnu general public license version 3", exact=False, telling="gnu,3"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software", exact=False, telling="person,this,software"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license", exact=False, telling="mozilla"),
)
_GNU = (
    "this {work} is free software you can redistribute it and or modify it under the terms of the gnu {name} public license "
    "as published by the free software foundation either version {version} of the license or at your option any later version"
)
# The operative words of widely used licenses, and the notices that put a file under one.
TEXTS = (
    _text("agpl-3.0", _GNU.format(work="program", name="affero general", version="3"), "gnu affero,version 3"),
    _text(
        "apache-2.0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at",
        "apache license version 2",
    ),
    _text(
        "bsd-3-clause",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer "
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer "
        "in the documentation and or other materials provided with the distribution neither the name of the copyright holder nor the "
        "names of its contributors may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
        "endorse or promote",
    ),
    _text(
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to "
        "prepare derivative works of the software and to permit third parties to whom the software is furnished to do so",
        "derivative works",
    ),
    _text(
        "epl-2.0",
        "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0 which is "
        "available at",
        "eclipse public license 2",
    ),
    _text("gpl-2.0", _GNU.format(work="program", name="general", version="2"), "gnu general,version 2"),
    _text("gpl-3.0", _GNU.format(work="program", name="general", version="3"), "gnu general,version 3"),
    _text(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
        "without fee",
    ),
    _text("lgpl-2.1", _GNU.format(work="library", name="lesser general", version="2 1"), "gnu lesser,version 2 1"),
    _text("lgpl-3.0", _GNU.format(work="library", name="lesser general", version="3"), "gnu lesser,version 3"),
    _text(
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do "
        "so subject to the following conditions the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software",
        "merge publish distribute sublicense",
    ),
    _text(
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with "
        "this file you can obtain one at",
        "the mpl",
    ),
    _text(
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or "
        "distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by "
        "any means",
        "free and unencumbered software",
    ),
    _text(
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any "
        "damages arising from the use of this software permission is granted to anyone to use this software for any purpose including "
        "commercial applications and to alter it and redistribute it freely subject to the following restrictions",
        "alter it and redistribute it",
    ),
)
#: The share of a template's runs that must be there.  One changed word costs a text five of its runs.
MIN_SHARE = {SHORT_RUN: 0.75, LONG_RUN: 0.5}
MAX_SHIFT = 3
#: How far apart the last hit of one diagonal and the first of the next may be; a text may have two changes close together.
MAX_GAP = {SHORT_RUN: 4, LONG_RUN: 12}


def plain_words(text: Column) -> Column:
    """Array of the text's words in their own case; null counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def _runs(words: Column) -> Column:
    """Each word with the next four; null beyond the end."""
    later = (F.slice(words, at + 1, F.greatest(F.size(words), F.lit(1))).alias(f"w{at}") for at in range(1, LONG_RUN))
    return F.arrays_zip(words.alias("w0"), *later)


def find_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES + TEXTS) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words`` and ``licenses``.

    ``licenses`` holds a struct for each span: ``label``, ``phrase`` (whether it
    is one of ``phrases``), ``start`` (first word, from 0) and ``score`` (the
    share of the template that is there).  It is empty for texts without any,
    null and empty ones included.
    """
    rows = [
        (number, t.label, number < len(phrases), t.exact, t.size, at, run, len(places), len(t.words.split()), told, (1 << len(t.telling.split(","))) - 1 if t.telling else 0)
        for number, t in enumerate((*phrases, *notices))
        for places in [t.places()]
        for at, run, told in places
    ]
    places = docs.sparkSession.createDataFrame(
        rows,
        "template int, label string, phrase boolean, exact boolean, size int, at int, t_run string, runs int, length int, told int, telling int",
    ).withColumn("t_hash", F.xxhash64("t_run"))

    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", plain_words(F.col("text")).alias("words"))
    starts = words.select("row", "doc_id", F.posexplode_outer(_runs(F.col("words"))).alias("pos", "run"))
    word = lambda at: F.col("run")[f"w{at}"]
    run = lambda size: F.when(word(size - 1).isNotNull(), F.concat_ws(" ", *map(word, range(size))))
    runs = starts.select(
        "row", "doc_id", "pos", word(1).isNull().alias("ends"), F.explode(F.array(run(SHORT_RUN), run(LONG_RUN))).alias("run")
    )
    # lower() also changes letters beyond A-Z, so what it finds is compared again.
    same = (F.xxhash64(F.lower("run")) == F.col("t_hash")) & (F.translate("run", _UPPER, _LOWER) == F.col("t_run"))
    # The templates are under two thousand rows.  A text's last word, which begins no run, keeps its row.
    hits = runs.join(F.broadcast(places), same, "left").where("template is not null or ends").repartition("row")
    diagonals = hits.groupBy("row", "doc_id", "template", "label", "phrase", "exact", "size", "runs", "length", "telling", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"), F.bit_or("told").alias("told")
    )
    by_size = lambda limits: F.when(F.col("size") == SHORT_RUN, limits[SHORT_RUN]).otherwise(limits[LONG_RUN])
    by_place = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    apart = (
        F.col("exact")
        | (F.abs(F.col("diagonal") - F.lag("diagonal").over(by_place)) > MAX_SHIFT)
        | (F.col("first") - F.lag("last").over(by_place) > by_size(MAX_GAP))
    )
    merged = (
        diagonals.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(by_place))
        .groupBy("row", "doc_id", "template", "label", "phrase", "exact", "size", "runs", "length", "telling", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("diagonal").alias("diagonal"),
             F.bit_or("told").alias("told"))
    )
    share = F.least(F.col("votes") / F.col("runs"), F.lit(1.0))
    near = F.col("last") - F.col("first") < F.col("length") - F.col("size") + 1 + MAX_SHIFT
    counts = F.when(F.col("exact"), F.col("votes") == F.col("runs")).otherwise((share >= by_size(MIN_SHARE)) & near & (F.col("told") == F.col("telling")))
    found = F.struct("label", "phrase", F.when(F.col("exact"), F.col("diagonal")).otherwise(F.col("first")).cast("long").alias("start"), share.alias("score"))
    return merged.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.coalesce(F.max(F.when(F.col("template").isNull(), F.col("last") + 1)), F.lit(0)).cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(counts, found))).alias("licenses"),
    ).drop("row")
