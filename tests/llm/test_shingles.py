"""Near-duplicate groups against the similarity of all pairs, on made-up texts close to the threshold."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tidewater.llm import shingles


def every_group(texts):
    """(size of the shingle set, smallest linked id) of each text, comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))})
    group = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b in range(a):
            if left and 100 * len(left & sets[b]) >= 80 * len(left | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = []
    for size in (12, 40, 150, 400):
        template = words(size)
        for _ in range(45):
            # Pages of one template: some alike enough, more of them just not.
            page, changed = list(template), rng.choice([0.0, 0.01, 0.02, 0.03, 0.05])
            for at in range(size):
                if rng.random() < changed:
                    page[at] = f"x{rng.randrange(10**6)}"
            start = rng.randrange(size)
            texts.append(" ".join(page[:start] + words(rng.choice([0, 0, size // 12, size // 5])) + page[start:]))
    texts += ["one two", "one two", "ONE TWO", "", None, " \t "]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(k, text, 1) for k, text in enumerate(texts)], "doc_id long, text string, part int").repartition(4)
    found = {r.id: (r.n_shingles, r.component_id) for r in shingles.group_near_duplicates(docs).collect()}
    expected = every_group(texts)
    assert found == expected
    groups = {g for _, g in expected.values()}
    assert 30 < len(groups) < len(texts) - 60


def test_an_empty_table_gives_no_groups(spark):
    assert shingles.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_set_is_compared_by_a_fifth_of_its_shingles():
    texts = pa.array([" ".join(f"w{n}_{k}" for k in range(n + 4)) for n in (1, 9, 100, 700, 1700)])
    hashes, offsets = shingles.distinct_shingles(texts)
    frequency = np.zeros(1 << shingles.FREQUENCY_BITS, dtype=np.uint8)
    _, _, sets, sizes = shingles.sketch_parts(frequency)(pa.array(range(5)), hashes, offsets)
    rows = {int(size): int((sizes == size).sum()) for size in np.unique(sizes)}
    assert rows == {1: 1, 9: 2, 100: 21, 700: 141, 1700: 341}


def test_small_tasks_count_only_what_several_documents_share():
    """Otherwise a table in many files returns nearly every shingle of every file."""
    texts = [" ".join(["the same line in all of them", *(f"w{n}_{k}" for k in range(300))]) for n in range(20)]
    (counted,) = shingles.count_frequencies(iter([pa.record_batch({"text": texts})]))
    assert 3 <= counted.num_rows <= 10 and set(counted.column("documents").to_pylist()) >= {20}


def test_long_texts_need_more_than_a_common_line(spark):
    """Pairs that share one line aren't compared in full; alike ones are, and come once."""
    rng = random.Random(5)
    line, base = "one line that many pages have", [f"b{k}" for k in range(6000)]
    texts = [" ".join([line, *(f"w{rng.randrange(10**9)}" for _ in range(6000))]) for _ in range(12)]
    texts += [" ".join([*base[:at], "changed", *base[at + 1 :]]) for at in (1000, 3000)]
    hashes, offsets = shingles.distinct_shingles(pa.array(texts))
    _, ids, sizes, names, sketches = shingles.find_sets(pa.array(range(len(texts))), hashes, offsets)
    # The table of frequencies ranks every other shingle behind the common line.
    frequency = np.ones(1 << shingles.FREQUENCY_BITS, dtype=np.uint8)
    frequency[(shingles.distinct_shingles(pa.array([line]))[0] >> np.uint64(64 - shingles.FREQUENCY_BITS)).astype(np.int64)] = 0
    _, parts, owners, counts = shingles.sketch_parts(frequency)(ids, hashes, offsets)
    placed = spark.createDataFrame(list(zip(parts.tolist(), owners.tolist(), counts.tolist(), owners.tolist())), "part long, set long, size int, group long")
    sets = spark.createDataFrame([(int(s), x.tolist()) for s, x in zip(names, sketches)], "set long, sketch array<long>")
    pairs = [tuple(r) for r in shingles.open_pairs(placed, sets, leading=True).collect()]
    assert [set(p) for p in pairs] == [set(names[12:].tolist())]
    assert len(shingles.open_pairs(placed, sets, leading=False).collect()) > 30


def test_sets_that_share_many_parts_leave_the_join_a_few_times(spark):
    """Not once for each of the 130 parts or so that they share; and no pair is lost."""
    rng = random.Random(12)
    pool = [rng.randrange(-(2**63), 2**63) for _ in range(300)]
    placed = [(part, name, 1000, name) for name in range(20) for part in rng.sample(pool, 200)]
    placed = spark.createDataFrame(placed, "part long, set long, size int, group long")
    sets = spark.createDataFrame([(name, [0] * (shingles.SKETCH_BITS // 64)) for name in range(20)], "set long, sketch array<long>")
    pairs = {(a, b) for b in range(20) for a in range(b)}
    for leading in (True, False):
        rows = [(r.a, r.b) for r in shingles.meetings(placed, sets, leading).collect()]
        assert set(rows) == pairs and len(rows) <= 1.5 * len(pairs)
        assert sorted(tuple(r) for r in shingles.open_pairs(placed, sets, leading).collect()) == sorted(pairs)
