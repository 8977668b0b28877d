"""Corpus operators against brute force on small made-up rows with odd ones among them."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import language_model, licenses, mixing, passages, quality, shingles, substrings, tokens

random.seed(5)
WORDS = [f"w{k}" for k in range(400)]
BASE = [random.choice(WORDS) for _ in range(120)]
PASSAGE = " ".join(BASE[:30])
#: Made-up texts: copies, near copies, shared passages, blanks only, empty and null.
TEXTS = [
    " ".join(BASE), " ".join(BASE), " ".join([*BASE[:60], "changed", *BASE[61:]]), f"alone {PASSAGE} end", f"other {PASSAGE}\n\tlast",
    f"{PASSAGE} twice {PASSAGE}", "three words only", "three words only", "", " \n\t ", None, "Ünïcode ß " * 12,
]
SCHEMA = "doc_id long, text string, source string, spans int, n_words int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "a" if k % 3 else None, 1, 2) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_windows(sequences, size, within):
    seen, kept = {}, {}
    for number, sequence in enumerate(sequences):
        gone = [False] * len(sequence)
        for at in range(len(sequence) - size + 1):
            first = seen.setdefault(tuple(sequence[at : at + size]), (number, at))
            if first[0] < number or (within and first != (number, at)):
                gone[at : at + size] = [True] * size
        kept[number] = [s for s, g in zip(sequence, gone) if not g]
    return kept


def test_repeated_passages_are_cut(docs):
    found = {r.doc_id: words(r.text) for r in passages.drop_repeated_passages(docs).collect()}
    assert found == without_windows([words(t) for t in TEXTS], 20, True)


def test_repeated_bytes_are_cut(docs):
    found = {r.doc_id: list(r.text) for r in substrings.drop_repeated_substrings(docs).collect()}
    assert found == without_windows([(t or "").encode() for t in TEXTS], 50, False)


def test_suffix_automaton_finds_longest_matches():
    known, text = [random.randrange(3) for _ in range(80)], [random.randrange(3) for _ in range(80)]
    automaton = passages.SuffixAutomaton()
    automaton.add(known[:40])
    automaton.add(known[40:])
    inside = lambda x: any(x == part[k : k + len(x)] for part in (known[:40], known[40:]) for k in range(len(part)))
    expected = [max(n for n in range(end + 1) if inside(text[end - n : end]) or n == 0) for end in range(1, 81)]
    assert automaton.match_lengths(text) == expected


def test_near_duplicates_are_grouped(docs):
    found = {r.id: r.component_id for r in shingles.group_near_duplicates(docs).collect()}
    assert found == {k: {1: 0, 2: 0, 4: 3, 7: 6}.get(k, k) for k in range(len(TEXTS))}


def test_texts_are_scored_by_the_counts_of_the_others(docs):
    sequences = [[*words((t or "").replace("W", "w")), None] for t in TEXTS]
    known = Counter(w for k, s in enumerate(sequences) if k % 3 for w in s)
    total, whole = known.total(), known.total() + 0.5 * (len(known) + 1)
    found = {r.id: r for r in language_model.score_texts(docs.withColumn("held_out", docs.doc_id % 3 == 0)).collect()}
    assert len(found) == len(TEXTS)
    for k, sequence in enumerate(sequences):
        row = found[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(sequence), sum(w in known for w in sequence), total)
        assert row.base_score == pytest.approx(sum(math.log10((known[w] + 0.5) / whole) for w in sequence))
        assert row.score <= 0
    assert found[1].score > found[1].base_score


def test_scores_use_word_pairs_seen_once(spark):
    texts = ["a b c a b", "b c d", "a b", "c a x", "d e", "e f"]
    held = [False, False, False, True, False, True]
    rows = spark.createDataFrame(list(zip(range(6), texts, held)), "doc_id long, text string, held_out boolean")
    learned = [["<", *t.split(), ">"] for t, h in zip(texts, held) if not h]
    known, pairs = Counter(w for s in learned for w in s), Counter(p for s in learned for p in zip(s, s[1:]))
    total = known.total() - known["<"]
    kinds = [n for w, n in known.items() if w != "<"]
    unknown = (kinds.count(1) + 0.5) / (total + 1)

    def step(before, word):
        alone = (1 - unknown) * known[word] / total if known[word] else unknown
        return math.log10(0.2 * pairs[before, word] / known[before] + 0.8 * alone if known[before] else alone)

    found = {r.id: r.score for r in language_model.score_texts(rows).collect()}
    for k, text in enumerate(texts):
        sequence = ["<", *text.split(), ">"]
        assert found[k] == pytest.approx(sum(map(step, sequence, sequence[1:])))


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert passages.drop_repeated_passages(empty).count() == 0
    assert quality.rate_documents(empty).count() == 0
    assert licenses.find_licenses(empty).count() == 0
    assert language_model.score_texts(empty.selectExpr("*", "true as held_out")).count() == 0


def test_notices_are_found_inside_longer_pieces(spark):
    header = """# Copyright 2019 The Authors
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License."""
    texts = ["The tool was written in 2019 by the team. Released under the MIT License.", header, "Prose.\nReleased under the MIT License.\nMore prose.", "No notice here.", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses and [tuple(x) for x in r.licenses] for r in licenses.find_licenses(rows).collect()}
    mit = [("MIT", 1.0, "Released under the MIT License.")]
    assert (found[0], found[2], found[3], found[4], found[5]) == (mit, mit, [], [], None)
    assert [x[:2] for x in found[1]] == [("Apache-2.0", 1.0)]


def test_tags_and_heads_of_full_texts_are_found(spark):
    tags = [name for name in dict.fromkeys(name for name, _ in licenses.TEMPLATES)]
    heads = {
        "GPL-2.0-only": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.,",
        "LGPL-3.0-only": "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007",
        "AGPL-3.0-only": "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\nCopyright (C) 2007",
        "Apache-2.0": "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy",
    }
    expected = [*((name, f"#!/bin/sh\n# SPDX-License-Identifier: {name}\nset -e") for name in tags), *heads.items()]
    expected += [(None, "SPDX-License-Identifier: EPL-2.0"), (None, "The license identifier is missing."), (None, "Version 3 came out on 29 June 2007.")]
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(rows).collect()}
    assert [found[k] for k in range(len(expected))] == [name for name, _ in expected]


def test_related_licenses_are_told_apart(spark):
    free = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    clauses = """

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    expected = [
        ("GPL-2.0-or-later", free.format("program", ";", "", ";", "2")),
        ("GPL-3.0-or-later", free.format("program", ":", "", ",", "3")),
        ("LGPL-2.1-or-later", free.format("library", ";", "Lesser ", ";", "2.1")),
        ("LGPL-3.0-or-later", free.format("program", ":", "Lesser ", ",", "3")),
        ("AGPL-3.0-or-later", free.format("program", ":", "Affero ", ",", "3")),
        ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
        ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
        ("CC-BY-4.0", "Licensed under CC BY 4.0."),
        ("CC0-1.0", "Licensed under CC0 1.0."),
        ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
        ("BSD-2-Clause", bsd + clauses),
        ("BSD-3-Clause", bsd),
    ]
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(expected)], "doc_id long, text string")
    found = {r.doc_id: r.license for r in licenses.find_licenses(rows).collect()}
    assert [found[k] for k in range(len(expected))] == [name for name, _ in expected]


def test_quality_counts_repeated_words(spark):
    rows = [(1, "a b c a b c x", "h", 0, 0), (2, None, None, 0, 0), (3, "x y z\nx y z\n#", "h", 0, 0)]
    found = {r.doc_id: r for r in quality.rate_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(found[k].n_words, found[k].n_repeat_words, found[k].n_dup_lines, found[k].n_symbols) for k in (1, 2, 3)] == [(7, 6, 0, 0), (0, 0, 0, 0), (7, 6, 1, 1)]


def test_lines_of_many_distinct_documents_are_boilerplate(spark):
    page = lambda k, shared, own: "\n".join([*(f"{shared} {n}" for n in range(10)), *(f"own {k} {n}" for n in range(own))])
    pages = [("many", page(k, "menu", 10)) for k in range(150)]
    copied = [("copied", f"banner\nown {k}\nmore {k}") for k in range(120)] + [("copied", "banner\nsame\ntext")] * 200
    edited = [("edited", "\n".join(f"edit {k}" if n == k % 10 else f"line {n}" for n in range(10))) for k in range(150)]
    rows = [(k, text, host, 0, 0) for k, (host, text) in enumerate(pages + copied + edited)]
    found = {r.doc_id: r.clean_text for r in quality.rate_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, text, host, *_ in rows:
        expected = text if host == "edited" else "\n".join(line for line in text.split("\n") if not line.startswith(("menu", "banner")))
        assert found[k] == expected


def test_rates_meet_their_target():
    size, number = np.array([0.0, 3, 10, 400]), np.array([2, 50, 20, 1])
    for target in (30.0, 700.0, 1400.0, 1500.0):
        assert abs(size * number @ mixing.balanced_rates(size, number, target) - min(target, 1500)) < 1


def test_tokens_equal_those_of_the_library():
    library = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.WORD_VOCABULARY)
    own, other = tokens.Encoder(tokens.Vocabulary(path)), library.Tokenizer.from_file(path)
    texts = [*(t or "" for t in TEXTS), "ΣΑΣ I'll 12³ <|endoftext|>x", "aaaaaaa é é\x1c😀"]
    expected = [other.encode(t, add_special_tokens=False).ids for t in texts]
    assert [list(x) for x in own.encode(texts)] == expected
    assert [own.vocabulary.decode(x) for x in expected] == [other.decode(x, skip_special_tokens=False) for x in expected]
