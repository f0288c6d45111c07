"""Licence notices inside documents, found by their word shingles.

Overlapping windows slide over a document.  The MinHash bands of a window lead to
the templates that resemble it, and the share of a template's shingles inside the
window decides.  Windows are as long as the templates they serve and half a
template apart, so one of them holds any copy whole, and the number of bands
follows from the similarity that such a window has at least.

Licences of one family differ in a few words only, so a window must also hold those
that tell the template from its relatives.

A window that holds four fifths of a template holds one of a few telling words of
it.  Only windows around these words are looked at; no other one can match.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.tables import read

WIDTH = 5
#: Notices by the name of their licence; a name may have several, numbered after a slash.
#: What stands in braces tells a licence or version from its relatives and has five words or more.
TEMPLATES = {
    "AGPL-3.0/1": "This work is licensed under the {GNU Affero General Public License, version 3}.",
    "AGPL-3.0/2": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "{GNU Affero General Public License} as published by the Free Software {Foundation, either version 3 of} the License",
    "Apache-2.0/1": "Licensed under the {Apache License, Version 2.0}.",
    "Apache-2.0/2": 'Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except '
    "in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "CC-BY-4.0/1": "This work is licensed under a {Creative Commons Attribution 4.0} International License.",
    "CC-BY-4.0/2": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0/1": "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License.",
    "CC-BY-NC-4.0/2": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0/1": "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License.",
    "CC-BY-SA-4.0/2": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring "
    "rights to this work.",
    "GPL-2.0/1": "This work is licensed under the {GNU General Public License, version 2}.",
    "GPL-2.0/2": "This program is free software; you can redistribute it and/or modify it under the terms of the "
    "{GNU General Public License as} published by the Free Software {Foundation; either version 2 of} the License",
    "GPL-3.0/1": "This work is licensed under the {GNU General Public License, version 3}.",
    "GPL-3.0/2": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "{GNU General Public License as} published by the Free Software {Foundation, either version 3 of} the License",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the "
    "{GNU Lesser General Public License} as published by the Free Software {Foundation; either version 2.1 of} the License",
    "LGPL-3.0/1": "This work is licensed under the {GNU Lesser General Public License, version 3}.",
    "LGPL-3.0/2": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "{GNU Lesser General Public License} as published by the Free Software {Foundation, either version 3 of} the License",
    "MIT/1": "Released under the MIT License.",
    "MIT/2": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
}


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _runs(text: str) -> list[list[str]]:
    """Every run of five words of a text."""
    words = _words(text)
    return [words[i : i + WIDTH] for i in range(len(words) - WIDTH + 1)]


def _needed(shingles: int, percent: int) -> int:
    return -(-percent * shingles // 100)


def telling_words(templates: dict[str, str], percent: int) -> list[str]:
    """Words of which every match of every template has one: long ones first, until none can do without."""
    chosen: set[str] = set()
    for text in templates.values():
        words = _words(text)
        if len(words) < WIDTH:
            raise ValueError(f"a template needs {WIDTH} words: {text!r}")
        shingles = {tuple(words[i : i + WIDTH]) for i in range(len(words) - WIDTH + 1)}
        left = [s for s in shingles if not chosen & set(s)]
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if len(left) < _needed(len(shingles), percent):
                break
            if any(word in s for s in left):
                chosen.add(word)
                left = [s for s in left if word not in s]
    return sorted(chosen)


def bands_for(similarity: float, rows: int, chance: float) -> int:
    """Bands of ``rows`` hashes so that sets of a similarity meet in one with the given chance."""
    return math.ceil(math.log(1 - chance) / math.log(1 - min(similarity, 0.999) ** rows))


def _shingles(words: str, first: str, count: str) -> str:
    run = ", ".join(f"{words}[i + {k}]" for k in range(WIDTH))
    return f"array_distinct(transform(sequence({first}, {first} + {count} - 1), i -> xxhash64({run})))"


def _bands(shingles: str, rows: int) -> Column:
    """The MinHash bands of an array of shingles, each as one number that tells its place and group too."""
    least = ", ".join(f"array_min(transform({shingles}, x -> xxhash64(x, b * {rows} + {r})))" for r in range(rows))
    return F.explode(F.expr(f"transform(sequence(1, bands), b -> xxhash64(wanted, b, {least}))")).alias("band")


def license_matches(
    docs: DataFrame, templates: dict[str, str] | None = None, percent: int = 80, rows: int = 1, chance: float = 0.999
) -> DataFrame:
    """Licences found in documents: (doc_id, license, share, first_word).

    A licence is found where a window holds ``percent`` of the five-word shingles
    of one of its notices, and all that lie in braces there; letters' case and
    punctuation do not matter.  ``share``
    is the largest share found, and ``first_word`` the number of the first word
    of the earliest window with it.  ``chance`` is the least chance of finding a
    match just at the limit.  Documents without a match, such as those with a
    null or empty text, have no row; repeated rows give one.  The notices are sent
    to every task, so ``templates`` is for texts that a program can hold.
    """
    templates = TEMPLATES if templates is None else templates
    spark, telling = docs.sparkSession, telling_words(templates, percent)
    pattern = rf"(?i)(?<![a-z0-9])(?:{'|'.join(telling)})(?![a-z0-9])"
    named = ", ".join(f"'{w}'" for w in telling)
    told = docs.where(F.col("text").rlike(pattern)).select(
        "doc_id", F.regexp_extract_all(F.lower("text"), F.lit("[a-z0-9]+"), F.lit(0)).alias("words")
    )
    told = told.where(f"size(words) >= {WIDTH}").withColumn(
        "telling", F.expr(f"filter(transform(words, (w, i) -> if(w in ({named}), i, null)), i -> i is not null)")
    )
    by_size: dict[int, list[tuple[str, str, list[list[str]]]]] = {}
    for name, text in templates.items():
        own = [run for part in re.findall("{(.*?)}", text) for run in _runs(part)]
        notice = (name.split("/")[0], " ".join(_words(text)), own)
        by_size.setdefault(len(set(map(tuple, _runs(text)))), []).append(notice)
    notices, starts = [], []
    for size, group in sorted(by_size.items()):
        longest = max(len(text.split()) for _, text, _ in group) - WIDTH + 1
        step = max(1, size // 2)
        window = longest + step - 1
        share = _needed(size, percent)
        bands = bands_for(share / (window + size - share), rows, chance)
        notices += [(*notice, size, bands) for notice in group]
        starts.append(
            f"""array_distinct(flatten(transform(telling, p -> transform(
                sequence(cast(greatest(0, p - {WIDTH + window - 2}) / {step} as int), cast(p / {step} as int)),
                k -> named_struct('at', k * {step}, 'length', {window}, 'wanted', {size}, 'bands', {bands})))))"""
        )
    windows = (
        told.select("doc_id", "words", F.inline(F.expr(f"concat({', '.join(starts)})")))
        .where(f"at <= size(words) - {WIDTH}")
        .withColumn("has", F.expr(_shingles("words", "at", f"least(length, size(words) - {WIDTH - 1} - at)")))
        .select("doc_id", "at", "has", _bands("has", rows))
    )
    known = (
        spark.createDataFrame(notices, "license string, notice string, own array<array<string>>, wanted int, bands int")
        .withColumn("words", F.split("notice", " "))
        .withColumn("notice", F.expr(_shingles("words", "0", f"(size(words) - {WIDTH - 1})")))
        .withColumn("own", F.expr(f"transform(own, run -> xxhash64({', '.join(f'run[{k}]' for k in range(WIDTH))}))"))
        .select("license", "notice", "own", _bands("notice", rows))
    )
    found = (
        windows.join(F.broadcast(known), "band")
        .withColumn("shared", F.size(F.array_intersect("has", "notice")))
        .where((100 * F.col("shared") >= percent * F.size("notice")) & (F.size(F.array_except("own", "has")) == 0))
        .select("doc_id", "license", (F.col("shared") / F.size("notice")).alias("share"), "at")
    )
    best = F.max(F.struct("share", (-F.col("at")).alias("at"))).alias("best")
    return (
        found.groupBy("doc_id", "license")
        .agg(best)
        .select("doc_id", "license", "best.share", (-F.col("best.at")).cast("long").alias("first_word"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return license_matches(read(spark, data_dir, "documents"))
