"""Licence scan: pieces of text compared with licence notices by Dice's coefficient over word pairs.

Only built-in column expressions run in tasks. Each notice has some rare word pairs, so many that no piece of text can
be similar enough without one of them. Texts with none are done at once. In the others, lines, paragraphs and windows
of the notice's length around its rare pairs are compared.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.quality import bind

#: Licences of the GNU family: identifier, what the usual notice calls the work, title, version and date.
GNU = [
    ("GPL-2.0", "program", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "program", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "program", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3", "19 November 2007"),
]
#: Creative Commons licences by their short names.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: What both BSD licences begin and end with; the one of three clauses has one more in between.
BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""

#: Usual notices of licences, by SPDX identifier. Close relatives all have theirs, so that the best match is the right one.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-2-Clause", BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. " + BSD_END),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    *((f"{name}-only", f"This work is licensed under the {title}, version {version}.") for name, _, title, version, _ in GNU),
    *((f"{name}-or-later", f"This work is licensed under the {title}, version {version} or later.") for name, _, title, version, _ in GNU),
    *(
        (f"{name}-or-later", f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
        for name, work, title, version, _ in GNU
    ),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License.") for short, title in CREATIVE_COMMONS.items()),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    # Heads of full licence texts.
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    *((f"{name}-only", f"{title} Version {version}, {date}") for name, _, title, version, date in GNU),
]
# Tags that name the licence of a file.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in TEMPLATES)]

#: Similarity from which a piece of text counts as the notice.
LEAST_SIMILARITY = 0.8


MATCHES = "array<struct<unlike: double, order: int, license: string, piece: string>>"
#: A word with what follows up to the next one.
WORD = r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"


def word_pairs(text: Column) -> Column:
    """Hashes of the pairs of neighbouring words in order, in lower case and without punctuation."""
    words = F.split(F.lower(F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))), " ")
    return bind(
        words,
        lambda w: F.when(F.size(w) < 2, F.array().cast("array<long>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)))
        ),
    )


def pieces_of(text: Column) -> Column:
    """The lines of a text, and its paragraphs of more than one line."""
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda p: F.btrim(p).contains("\n"))
    return F.filter(F.concat(F.split(text, "\n"), paragraphs), lambda piece: F.btrim(piece) != "")


def rare_places(text: str, least: float) -> list[int]:
    """Places of the word pairs with the most letters, one more than a piece of ``least`` similarity can lack."""
    words = re.findall(r"[^\W_]+", text.lower())
    first = {pair: place for place, pair in reversed(list(enumerate(zip(words, words[1:]))))}
    lacking = int(len(first) * (2 - 2 * least) / (2 - least) + 1e-9)
    return sorted(first.values(), key=lambda k: (-len(words[k] + words[k + 1]), k))[: lacking + 1]


def constant(value: object, kind: str) -> Column:
    """``value`` as one constant of the plan, which Spark reads once, however many parts it has."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def prepared_templates(spark: SparkSession, least: float) -> tuple[Column, Column, Column]:
    """Constants: the templates, all rare pairs, and for each of these the templates with the places that hold it."""
    texts = constant([text for _, text in TEMPLATES], "array<string>")
    hashed = spark.range(1).select(F.transform(texts, word_pairs)).first()[0]
    holders: dict[int, list[dict]] = {}
    for number, ((_, text), pairs) in enumerate(zip(TEMPLATES, hashed)):
        for place in rare_places(text, least):
            holders.setdefault(pairs[place], []).append({"template": number, "place": place})
    templates = [{"license": name, "pairs": list(dict.fromkeys(pairs)), "length": len(pairs)} for (name, _), pairs in zip(TEMPLATES, hashed)]
    return (
        constant(templates, "array<struct<license: string, pairs: array<long>, length: int>>"),
        constant(list(holders), "array<long>"),
        constant(list(holders.values()), "array<array<struct<template: int, place: int>>>"),
    )


def find_licenses(docs: DataFrame, text_column: str = "text", least: float = LEAST_SIMILARITY) -> DataFrame:
    """``docs`` with license, similarity, and licenses: every notice found with the piece of text it matches.

    Where notices overlap, the one with the most word pairs in common counts. A line or paragraph that is similar only as
    a whole, such as a shortened notice, goes to its most similar template, the first identifier on a tie. The added
    columns replace those of the same name; license and similarity are those of the best piece, the longest on a tie,
    and null without a notice or a text.
    """
    templates, rare, holders = prepared_templates(docs.sparkSession, least)

    def rate(pairs: Column, template: Column) -> Column:
        """Pairs in common, and similarity."""
        common = F.size(F.array_intersect(pairs, template["pairs"]))
        return F.struct(common.alias("common"), (2.0 * common / (F.size(pairs) + F.size(template["pairs"]))).alias("similarity"))

    def windows(pairs: Column) -> Column:
        """Similar windows that don't overlap, as places of words."""
        held = F.filter(F.transform(pairs, lambda h, i: F.struct(F.array_position(rare, h).cast("int").alias("rare"), i.alias("at"))), lambda x: x["rare"] > 0)
        begins = F.array_distinct(F.flatten(F.transform(
            held, lambda x: F.transform(F.get(holders, x["rare"] - 1), lambda t: F.struct(t["template"].alias("template"), (x["at"] - t["place"]).alias("begin")))
        )))

        def window(x: Column) -> Column:
            template = F.get(templates, x["template"])
            begin, end = F.greatest(x["begin"], F.lit(0)), F.least(x["begin"] + template["length"], F.size(pairs))
            return bind(rate(F.array_distinct(F.slice(pairs, begin + 1, end - begin)), template), lambda rated: F.struct(
                (-rated["common"]).alias("order"), (-rated["similarity"]).alias("unlike"), template["license"].alias("license"), begin.alias("begin"), end.alias("end")
            ))

        similar = F.array_sort(F.filter(F.transform(begins, window), lambda m: m["unlike"] <= -least))
        none = F.filter(similar, lambda m: F.lit(False))
        apart = lambda taken, m: ~F.exists(taken, lambda t: (t["begin"] <= m["end"]) & (m["begin"] <= t["end"]))
        return F.aggregate(similar, none, lambda taken, m: F.when(apart(taken, m), F.concat(taken, F.array(m))).otherwise(taken))

    def match(unlike: Column, order: Column, license: Column, piece: Column) -> Column:
        return F.struct(unlike.alias("unlike"), order.alias("order"), license.alias("license"), piece.alias("piece"))

    def whole(piece: Column) -> Column:
        """The template that a line or paragraph is most similar to."""
        def with_pairs(pairs: Column) -> Column:
            size = F.size(pairs)
            possible = F.filter(templates, lambda t: 2 * F.least(size, F.size(t["pairs"])) >= least * (size + F.size(t["pairs"])))
            return F.array_min(F.transform(possible, lambda t: bind(rate(pairs, t), lambda x: match(-x["similarity"], -x["common"], t["license"], piece))))

        return bind(F.array_distinct(word_pairs(piece)), with_pairs)

    text = F.col(text_column)
    bare = lambda piece: F.regexp_replace(piece, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")

    def search(pairs: Column) -> Column:
        def with_words(words: Column) -> Column:
            cut = lambda m: F.regexp_replace(F.array_join(F.slice(words, m["begin"] + 1, m["end"] - m["begin"] + 1), ""), r"\s[^\p{L}\p{N}]*$", "")
            return F.transform(windows(pairs), lambda m: match(m["unlike"], m["order"], m["license"], cut(m)))

        def with_windows(inside: Column) -> Column:
            lines = F.filter(F.transform(pieces_of(text), whole), lambda m: m["unlike"] <= -least)
            return F.concat(inside, F.filter(lines, lambda m: ~F.exists(inside, lambda x: m["piece"].contains(x["piece"]) | x["piece"].contains(bare(m["piece"])))))

        return bind(bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), with_words), with_windows)

    found = bind(word_pairs(text), lambda pairs: F.when(F.arrays_overlap(pairs, rare), search(pairs)).when(pairs.isNotNull(), F.array().cast(MATCHES)))
    names = ("license", "similarity", "licenses")
    kept = [F.col(c) for c in docs.columns if c not in names]
    best = F.array_min("__found")
    return docs.withColumn("__found", found).select(
        *kept, best["license"].alias("license"), (-best["unlike"]).alias("similarity"),
        F.transform("__found", lambda m: F.struct(m["license"].alias("license"), (-m["unlike"]).alias("similarity"), m["piece"].alias("piece"))).alias("licenses"),
    )
