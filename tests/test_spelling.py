"""Spelling suggestions against edit distances computed pair by pair."""

from __future__ import annotations

import random

from tidewater.operators.spelling import suggest_spellings

NAMES = ["Books", "Boots", "Toys", "Garden", "Kitchen", "ab", "x"]


def edits(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


def nearest(word: str) -> tuple[str, int] | None:
    ranked = sorted((edits(word.lower(), name.lower()), name) for name in NAMES)
    (distance, name), (second, _) = ranked[:2]
    return (name, distance) if distance <= 2 and distance < second else None


def test_suggestions_equal_the_nearest_names(spark):
    """Words are made by random edits of the names, with empty, long, repeated and null ones among them."""
    rng = random.Random(5)
    words = ["", "q", "BOOKS", "Boobs", "books" * 10_000, "Toys", "Toys"]
    for _ in range(400):
        word = list(rng.choice(NAMES))
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "o", "K", "é"])
        words.append("".join(word))
    frame = spark.createDataFrame([(w,) for w in [*words, None]], "name string")
    names = spark.createDataFrame([(n,) for n in NAMES], "name string")
    found = suggest_spellings(frame, names, "name").collect()
    assert len(found) == len({r.name for r in found})
    assert {r.name: (r.suggestion, r.distance) for r in found} == {w: nearest(w) for w in words if nearest(w)}
    assert suggest_spellings(frame, names.limit(0), "name").count() == suggest_spellings(frame.limit(0), names, "name").count() == 0
