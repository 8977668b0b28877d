"""Near-duplicate documents: an exact Jaccard join of word shingles by their rarest ones.

At most a fifth of a document's distinct shingles are missing in one that is similar enough. So if the shingles of
all documents are taken in one global order, the first n/5 + 1 of both must have one in common. Rare shingles come
first, which keeps passages that many documents share from bringing unlike documents together.

A candidate pair first compares short bit sketches, in which every shingle flips one bit: their Hamming distance
never exceeds the symmetric difference. Only pairs that pass are verified with their full sets: first each
document with one centre for each shared part, then what is still in different groups. No group of copies is
expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import rolling
from tidewater.llm.tables import group_links, join_groups, written

SHINGLE = 5
#: Least similarity in percent.
LEAST_PERCENT = 80
#: Size of the table of shingle frequencies: 2 ** FREQUENCY_BITS bytes, whatever the corpus.
FREQUENCY_BITS = 19
#: Bits of the sketch that pairs compare before their sets.
SKETCH_BITS = 1024
#: Fewest documents of a task that make a slot of the table common.
LEAST_COMMON = 4
#: Parts before it, and after it, that each part of a set has with it, so that two sets meet where they first share one.
BEFORE = 8

SETS = "id long, n_shingles long, set long, sketch array<long>"
PACKED = "set long, n long, shingles binary"
PARTS = "part long, set long, size int"


def distinct_shingles(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in one flat array, and each text's offset.

    A text with fewer words than a shingle has its whole sequence as one; without words it has none.
    """
    words, firsts = rolling.words_of(texts, fold_case=True)
    fits = np.flatnonzero(rolling.inside(firsts, size))
    hashes = rolling.mix(rolling.grams(words, size)[fits]) if len(fits) else np.zeros(0, dtype=np.uint64)
    text = np.searchsorted(firsts, fits, side="right") - 1
    counts = np.diff(firsts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.array([int(rolling.mix(rolling.grams(words[firsts[k] : firsts[k + 1]], int(counts[k])) + np.uint64(counts[k]))[0]) for k in short], dtype=np.uint64)
    hashes, text = np.append(hashes, whole), np.append(text, short)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))[: len(hashes)]
    hashes, text = hashes[new], text[new]
    return hashes, np.searchsorted(text, np.arange(len(texts) + 1))


def set_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set of shingles; equal sets have equal ones."""
    sums = np.append(np.uint64(0), np.cumsum(rolling.mix(hashes)))[offsets]
    return rolling.mix(np.diff(sums) + np.diff(offsets).astype(np.uint64)).view(np.int64)


def over_texts(kinds: list[pa.DataType], use: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that gives ``use(ids, hashes, offsets)`` for every slice of the batches (id, text)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in rolling.slices(batch.column("text")):
                found = use(batch.column("id").slice(begin, len(texts)), *distinct_shingles(texts))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(found[1:], kinds)], names=found[0])

    return task


def find_sets(ids: pa.Array, hashes: np.ndarray, offsets: np.ndarray) -> tuple:
    """Size, hash and bit sketch of each document's set."""
    owner = np.repeat(np.arange(len(ids)), np.diff(offsets))
    bits = owner * SKETCH_BITS + (hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    parity = np.bincount(bits, minlength=len(ids) * SKETCH_BITS) & 1
    sketch = np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(len(ids), -1)
    return ["id", "n_shingles", "set", "sketch"], ids, np.diff(offsets), set_hashes(hashes, offsets), list(sketch)


def pack_sets(ids: pa.Array, hashes: np.ndarray, offsets: np.ndarray) -> tuple:
    """Each set with its size and all of its shingles."""
    packed = [hashes[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return ["set", "n", "shingles"], set_hashes(hashes, offsets), np.diff(offsets), packed


def count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that counts the documents of each slot of the frequency table.

    Only slots with over twice an even share, and with several documents, are returned: the rest tell nothing about
    how common a shingle is, and in small tasks nearly every shingle has such a slot.
    """
    counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    for batch in batches:
        for _, texts in rolling.slices(batch.column("text")):
            slots = (distinct_shingles(texts)[0] >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)
            counts += np.bincount(slots, minlength=len(counts))
    slots = np.flatnonzero(counts > max(2 * (counts.sum() // len(counts)), LEAST_COMMON - 1))
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], names=["slot", "documents"])


def shingle_frequencies(texts: DataFrame) -> np.ndarray:
    """Power of two of the number of documents in each slot of shingle hashes, as one byte each."""
    counted = texts.select("text").mapInArrow(count_frequencies, "slot int, documents long").groupBy("slot").agg(F.sum("documents").alias("documents"))
    found = counted.select("slot", F.log2("documents").cast("byte").alias("power")).toArrow()
    table = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint8)
    table[found.column("slot").to_numpy()] = found.column("power").to_numpy()
    return table


def leading_shingles(hashes: np.ndarray, offsets: np.ndarray, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of each set in the global order, and the number of the set they belong to."""
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rare = frequency[(hashes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)].astype(np.uint64)
    # Hashes rise within a set, so a stable sort leaves those of equal keys in the same order everywhere.
    order = np.lexsort(((rare << np.uint64(58)) | (hashes >> np.uint64(6)), owner))
    leading = np.arange(len(owner)) - offsets[owner] <= sizes[owner] * (100 - LEAST_PERCENT) // 100
    return hashes[order][leading], owner[leading]


def sketch_parts(frequency: np.ndarray) -> Callable:
    def use(ids: pa.Array, hashes: np.ndarray, offsets: np.ndarray) -> tuple:
        sets, first = np.unique(set_hashes(hashes, offsets), return_index=True)
        filled = np.diff(offsets)[first] > 0
        sets, first = sets[filled], first[filled]
        sizes = np.diff(offsets)[first]
        own = np.append(0, np.cumsum(sizes))
        rows = np.repeat(offsets[first] - own[:-1], sizes) + np.arange(own[-1])
        parts, owner = leading_shingles(hashes[rows], own, frequency)
        return ["part", "set", "size"], parts.view(np.int64), sets[owner], sizes[owner].astype(np.int32)

    return use


def verify(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose Jaccard similarity is large enough."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right, sizes in zip(batch.column("of_a"), batch.column("of_b"), batch.column("sizes").to_pylist()):
                left, right = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                merged = np.sort(np.concatenate([left, right]), kind="stable")
                unlike = len(merged) - 2 * int(np.count_nonzero(merged[1:] == merged[:-1]))
                similar.append(alike(unlike, sizes))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    of_a, of_b = (packed.select(F.col("set").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    both = pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "of_a", "of_b", (F.col("n_a") + F.col("n_b")).alias("sizes"))
    return both.mapInArrow(task, "a long, b long")


def alike(unlike, sizes):
    """Whether two sets of ``sizes`` shingles together are similar enough if ``unlike`` shingles are in one of them only."""
    # similarity = (sizes - unlike) / (sizes + unlike)
    return (100 + LEAST_PERCENT) * unlike <= (100 - LEAST_PERCENT) * sizes


def fitting(smaller: str, larger: str) -> F.Column:
    """Whether two set sizes, in any order, allow the similarity."""
    return 100 * F.least(smaller, larger) >= LEAST_PERCENT * F.greatest(smaller, larger)


def enough_shared(shared: F.Column, left: str, right: str) -> F.Column:
    """Whether two sets with so many leading shingles in common can be similar enough.

    Take the set whose leading shingles end first in the global order. What it has in common with the other is
    among those, or among the shingles after them.
    """
    larger = F.greatest(left, right)
    after = larger - F.floor(larger * (100 - LEAST_PERCENT) / 100) - 1
    return (100 + LEAST_PERCENT) * (shared + after) >= LEAST_PERCENT * (F.col(left) + F.col(right))


def close_sketches(left: str, right: str, sizes: F.Column) -> F.Column:
    """Whether two bit sketches allow the similarity for sets of ``sizes`` shingles together."""
    unlike = sum(F.bit_count(F.get(left, F.lit(k)).bitwiseXOR(F.get(right, F.lit(k)))) for k in range(SKETCH_BITS // 64))
    return alike(unlike, sizes)


def plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose sketches and numbers of leading shingles that others have don't rule the similarity out."""
    of_a, of_b = (sets.select(F.col("set").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("left").alias(f"left_{x}"), F.col("sketch").alias(f"of_{x}")) for x in "ab")
    enough = enough_shared(F.least("left_a", "left_b"), "n_a", "n_b")
    return pairs.join(of_a, "a").join(of_b, "b").filter(enough & close_sketches("of_a", "of_b", F.col("n_a") + F.col("n_b"))).select("a", "b")


def link(texts: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (a, b) of ``sets`` that are similar enough; one document stands for each set."""
    pairs = written(plausible(pairs, sets), "pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = written(sets.join(named, "set").select("id"), "ids")
    packed = texts.join(wanted, "id", "left_semi").mapInArrow(over_texts([pa.int64(), pa.int64(), pa.binary()], pack_sets), PACKED)
    return written(verify(pairs, written(packed, "sets")), "links")


def meetings(placed: DataFrame, sets: DataFrame, leading: bool) -> DataFrame:
    """(a, b, n_a, n_b, again) of sets of different groups that first share a row of ``placed`` (part, set, size, group) there.

    Sketches are compared inside the join, so however many unlike sets a common passage brings together, they don't
    leave it. Each part knows the few before it in its set. If the other set has one of those there too, the pair has
    already met, so alike sets leave the join about once, however many parts they share. With ``leading``, sets with
    too few parts left that any other group has go too, and ``again`` tells whether the pair also shares one of the next few.
    """
    of_part, of_set = Window.partitionBy("part"), Window.partitionBy("set")
    parts = placed.withColumn("open", F.min("group").over(of_part) != F.max("group").over(of_part)).filter("open").drop("open")
    before = F.collect_list("part").over(of_set.orderBy("part").rowsBetween(-BEFORE, -1))
    after = F.collect_list("part").over(of_set.orderBy("part").rowsBetween(1, BEFORE)) if leading else F.array().cast("array<long>")
    parts = written(parts.withColumns({"before": before, "after": after, "left": F.count("*").over(of_set)}).join(sets.select("set", "sketch"), "set"), "parts")
    # Both sides are the same plan, so Spark shuffles the parts once.
    one, other = parts.alias("one"), parts.alias("other")
    close = close_sketches("one.sketch", "other.sketch", F.col("one.size") + F.col("other.size"))
    if leading:
        close = enough_shared(F.least("one.left", "other.left"), "one.size", "other.size") & close
    pairs = one.join(other, F.col("one.part") == F.col("other.part")).filter(
        (F.col("one.group") < F.col("other.group")) & fitting("one.size", "other.size") & close & ~F.arrays_overlap("one.before", "other.before"))
    return pairs.select(F.col("one.set").alias("a"), F.col("other.set").alias("b"), F.col("one.size").alias("n_a"), F.col("other.size").alias("n_b"), F.arrays_overlap("one.after", "other.after").alias("again"))


def open_pairs(placed: DataFrame, sets: DataFrame, leading: bool) -> DataFrame:
    """Pairs (a, b) of sets of different groups that share a row of ``placed`` (part, set, size, group) and can be similar.

    With ``leading``, the parts are all leading shingles, and pairs with too few in common go.
    """
    pairs = meetings(placed, sets, leading)
    if not leading:
        return pairs.select("a", "b").distinct()
    # A pair that never shares one of the next few has left the join at every shared part.
    pairs = pairs.groupBy("a", "b", "n_a", "n_b").agg(F.max("again").alias("again"), F.count("*").alias("shared"))
    return pairs.filter(F.col("again") | enough_shared(F.col("shared"), "n_a", "n_b")).select("a", "b")


def similar_sets(texts: DataFrame, sets: DataFrame, shared: DataFrame, leading: bool) -> DataFrame:
    """(node, group) of all sets linked to another; ``shared`` has the candidate keys (part, set, size, centre)."""
    sets = sets.groupBy("set").agg(F.min_by(F.struct("id", "n_shingles", "sketch"), "id").alias("one")).select("set", "one.*")
    # Sets that share no part are in no pair.
    left = shared.groupBy("set").agg(F.count("*").alias("left") if leading else F.max("size").cast("long").alias("left"))
    sets = written(sets.join(left, "set"), "sets")
    # A centre meets all others of its part here, so that part doesn't need it any more.
    others = shared.filter(F.col("set") != F.col("centre.set"))
    stars = others.filter(fitting("size", "centre.size")).select(F.col("centre.set").alias("a"), F.col("set").alias("b")).distinct()
    stars = written(stars, "stars")
    groups = group_links(link(texts, sets, stars))
    placed = others.join(groups, F.col("set") == F.col("node"), "left").select("part", "set", "size", F.coalesce("group", "set").alias("group"))
    rest = open_pairs(placed, sets, leading).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = link(texts, sets, rest.join(stars, ["a", "b"], "left_anti"))
    return groups if more.isEmpty() else join_groups(groups, more)


def group_by_parts(texts: DataFrame, parts: DataFrame, leading: bool = False) -> DataFrame:
    """(id, n_shingles, component_id) of ``texts`` (id, text); sets that share a row of ``parts`` are compared.

    ``leading`` tells that the parts are the leading shingles of each set.
    """
    sets = written(texts.mapInArrow(over_texts([pa.int64()] * 3 + [pa.list_(pa.int64())], find_sets), SETS), "sets")
    of_part = Window.partitionBy("part")
    shared = (
        parts.withColumn("centre", F.min(F.struct("set", "size")).over(of_part))
        .withColumn("several", F.max("set").over(of_part) != F.col("centre.set"))
        .filter("several").drop("several").distinct()
    )
    groups = similar_sets(texts, sets, written(shared, "parts"), leading)
    grouped = sets.join(groups, sets["set"] == groups["node"], "left")
    key = F.when(F.col("n_shingles") > 0, F.coalesce("group", "set"))
    grouped = grouped.select("id", "n_shingles", key.alias("group"))
    least = grouped.filter("group is not null").groupBy("group").agg(F.min("id").alias("least"))
    return grouped.join(least, "group", "left").select("id", "n_shingles", F.coalesce("least", "id").alias("component_id"))


def group_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of each document; the component is the smallest id reachable by links.

    Two documents link from LEAST_PERCENT Jaccard similarity of their distinct shingles of five words, A-Z in
    lower case. Documents without words link with nothing. Rows without an id are left out; rows that repeat an
    id stay. An empty table gives an empty one.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter("id is not null")
    kinds = [pa.int64(), pa.int64(), pa.int32()]
    return group_by_parts(texts, texts.mapInArrow(over_texts(kinds, sketch_parts(shingle_frequencies(texts))), PARTS), leading=True)
