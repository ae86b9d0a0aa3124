"""Licence notices in texts: Dice coefficient of word bigrams between runs of words and templates.

A notice may stand within a line or be wrapped over several. Everything is one
projection of built-in functions. Runs are compared only where enough of a
template's bigrams stand close together for the coefficient to reach the threshold.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import let, read_table

# Licences that differ from one another by a word or a number, and the notices that all of a family use.
GNU = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
GNU_NOTICES = (
    "This work is licensed under the GNU {family} Public License, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {family} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version.",
)
CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
CREATIVE_COMMONS_NOTICES = ("Licensed under CC {short} 4.0.",
                            "This work is licensed under a Creative Commons {long} 4.0 International License.")

# Licence name and a notice or paragraph by which it is granted.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    *((name, notice.format(family=family, version=version))
      for name, family, version in GNU for notice in GNU_NOTICES),
    *((f"CC-{short}-4.0", notice.format(short=short, long=long))
      for short, long in CREATIVE_COMMONS for notice in CREATIVE_COMMONS_NOTICES),
)
LEAST_DICE = 0.8
NOT_WORDS = r"[^\p{L}\p{N}]+"


def _template(licence: str, notice: str, least_dice: float) -> tuple[Column, list[str]]:
    """A template as a struct, and its bigrams."""
    words = re.findall(r"[^\W_]+", notice.lower())
    grams = sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})
    # Even if a run holds nothing else, it must share this many bigrams, and even if it
    # holds all of the template, they must lie within this many places.
    least = math.ceil(len(grams) * least_dice / (2 - least_dice) - 1e-9)
    reach = math.floor((len(words) - 1) * (2 - least_dice) / least_dice + 1e-9)
    return F.struct(F.lit(licence).alias("licence"), F.array(*[F.lit(g) for g in grams]).alias("grams"),
                    F.lit(len(words)).alias("words"), F.lit(least).alias("least"), F.lit(reach).alias("reach")), grams


def _bigrams(words: Column) -> Column:
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda x, i: F.concat_ws(" ", x, F.get(words, i + 1)))


def licence_notices(text: Column, templates=TEMPLATES, least_dice: float = LEAST_DICE) -> Column:
    """An array of ``(line, licence, dice)``, one per notice in ``text``, in order.

    Compared are runs of as many words as the template has, wherever they
    begin, and runs of whole lines. Of runs that overlap the most similar one
    counts, then the longest, then the licence that is last by name. ``line`` is where
    the notice begins; lines count from 0 and end at line feeds. A null or
    empty text has none.
    """
    prepared = [_template(*t, least_dice) for t in templates]
    known = sorted({g for _, grams in prepared for g in grams})

    def similar(doc: Column, hits: Column, template: Column) -> Column:
        """The runs of ``doc`` that resemble ``template``."""

        def runs(own: Column, hit: Column, k: Column) -> Column:
            begin = F.greatest(F.lit(0), F.least(hit["at"], F.size(doc["words"]) - template["words"]))
            window = F.struct(begin.alias("begin"), F.least(begin + template["words"], F.size(doc["words"])).alias("end"))
            line = F.get(doc["line"], hit["at"])
            line_begin = (F.array_position(doc["line"], line) - 1).cast("int")
            last_lines = F.array_distinct(F.transform(
                F.filter(F.slice(own, k + template["least"], template["reach"]),
                         lambda h: h["at"] - hit["at"] < template["reach"]),
                lambda h: F.get(doc["line"], h["at"] + 1)))
            whole_lines = F.transform(last_lines, lambda last: F.struct(line_begin.alias("begin"), (
                F.array_position(doc["line"], last) - 1 + F.size(F.get(doc["lines"], last))).cast("int").alias("end")))
            return F.concat(F.array(window), whole_lines)

        def scored(run: Column) -> Column:
            words = F.slice(doc["words"], run["begin"] + 1, run["end"] - run["begin"])
            dice = let(let(words, lambda w: F.array_distinct(_bigrams(w))), lambda grams: F.size(
                F.array_intersect(grams, template["grams"])) * 2 / (F.size(grams) + F.size(template["grams"])))
            return F.struct(dice.alias("dice"), (run["end"] - run["begin"]).alias("length"),
                            template["licence"].alias("licence"), (-run["begin"]).alias("before"))

        def of_hits(own: Column) -> Column:
            found = F.transform(own, lambda hit, k: F.when(
                F.get(own, k + template["least"] - 1)["at"] - hit["at"] < template["reach"], runs(own, hit, k)))
            distinct = F.array_distinct(F.flatten(F.filter(found, lambda r: r.isNotNull())))
            return F.filter(F.transform(distinct, scored), lambda m: m["dice"] >= least_dice)

        return let(F.filter(hits, lambda h: F.array_contains(template["grams"], h["gram"])), of_hits)

    def apart(matches: Column) -> Column:
        """The best of the runs that overlap."""
        none = F.array().cast("array<struct<dice:double,length:int,licence:string,before:int>>")
        return F.aggregate(F.sort_array(matches, asc=False), none, lambda kept, m: F.when(
            F.exists(kept, lambda k: (-k["before"] < m["length"] - m["before"]) & (-m["before"] < k["length"] - k["before"])),
            kept).otherwise(F.concat(kept, F.array(m))))

    def notices(doc: Column) -> Column:
        hits = F.filter(F.transform(_bigrams(doc["words"]), lambda gram, at: F.struct(at.alias("at"), gram.alias("gram"))),
                        lambda h: h["gram"].isin(known))
        matches = let(hits, lambda h: F.flatten(F.transform(
            F.array(*[t for t, _ in prepared]), lambda template: similar(doc, h, template))))
        return F.array_sort(F.transform(apart(matches), lambda m: F.struct(
            F.get(doc["line"], -m["before"]).alias("line"), (-m["before"]).alias("begin"), m["licence"].alias("licence"),
            F.round(m["dice"], 6).alias("dice"))))

    lines = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n", -1),
                        lambda line: F.array_remove(F.split(line, NOT_WORDS, -1), ""))
    doc = let(lines, lambda x: F.struct(x.alias("lines"), F.flatten(x).alias("words"), F.flatten(
        F.transform(x, lambda words, i: F.array_repeat(i, F.size(words)))).alias("line")))
    return F.transform(let(doc, notices), lambda n: F.struct(n["line"], n["licence"], n["dice"]))


def licence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its licence notices and the distinct licences among them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", licence_notices(F.col("text")).alias("notices"))
    return docs.select("doc_id", F.size("notices").alias("n_notices"),
                       F.array_sort(F.array_distinct(F.col("notices.licence"))).alias("licences"), "notices")
