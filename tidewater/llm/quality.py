"""Quality rules: statistics of each text, and lines that too many documents of one host share.

Everything is a built-in column expression or aggregation; no Python runs in tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import written

#: Blank characters between words.
BLANKS = " \t\n\x0b\x0c\r"
#: Characters counted as symbols rather than prose.
SYMBOLS = r"[#*$%&|<>]"

#: A text needs so many words, with at most this share of them in repeated three-word windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: A line is boilerplate if more than so many distinct documents of a host have it.
MOST_DOCUMENTS_PER_LINE = 100
#: Documents of a host are copies of each other, and count once, if at least this share of the larger one's lines agree.
COPIES_AGREE_PERCENT = 80
#: Orders of the lines by which copies find each other: two documents meet if the first line of one order is the same.
LINE_ORDERS = 8
#: Boilerplate lines up to this number (8 bytes each) are sent to all tasks; beyond it, documents are joined with their own.
MOST_LINES_SENT = 1_000_000
#: Lists into which the boilerplate lines of a host are dealt, so that a line is looked for in a short one.
LINE_LISTS = 1024
#: A document is depleted if less than this share of its characters is left without boilerplate lines.
LEAST_LEFT_PERCENT = 30


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def pieces_of(text: Column) -> Column:
    """A text split at every blank: its words, and an empty piece for each blank too many.

    Plain replacement and splitting by one character cost half as much as a pattern.
    """
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.split(text, " ")


def count_repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that occur twice or more in ``words``."""
    last = F.size(words) - 3
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def spread(places: Column) -> Column:
        """Words that windows at these sorted places cover: three each, or up to the next place."""
        shares = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(shares, F.lit(0).cast("long"), lambda total, share: total + share)

    def twins(placed: Column) -> Column:
        """Places of the windows that stand beside an equal one once sorted."""
        same = lambda i, h: F.get(placed, i)["hash"] == h
        found = F.transform(placed, lambda w, i: F.when(same(i - 1, w["hash"]) | same(i + 1, w["hash"]), w["place"]))
        return F.sort_array(F.filter(found, lambda place: place.isNotNull()))

    def count(hashed: Column) -> Column:
        placed = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), F.lit(0).cast("long")).otherwise(
            bind(placed, lambda p: bind(twins(p), spread))
        )

    return F.when(last < 1, F.lit(0).cast("long")).otherwise(bind(hashes, count))


def line_hash(line: Column) -> Column:
    """Hash of a line without case and outer blanks; the same for every line without a word."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def lines_of(text: Column) -> Column:
    """Hash and number of characters of each line."""
    return F.transform(F.split(text, "\n"), lambda line: F.struct(line_hash(line).alias("line"), F.length(line).alias("size")))


def copy_groups(documents: DataFrame) -> DataFrame:
    """(copy, group) for those of ``documents`` (host, document, lines) that are copies of another one, edited ones too.

    The first lines in several hashed orders bring copies together. Each document is compared only with one centre for each
    of them, and takes the smallest one it is a copy of.
    """
    first = lambda order: F.array_min(F.transform("lines", lambda line: F.xxhash64(line, F.lit(order))))
    met = documents.select("document", F.explode(F.array(*(F.xxhash64("host", F.lit(k), first(k)) for k in range(LINE_ORDERS)))).alias("meeting"))
    centres = met.groupBy("meeting").agg(F.min("document").alias("centre"), F.max("document").alias("last")).filter("centre != last")
    pairs = met.join(centres, "meeting").filter("centre < document").select("document", "centre").distinct()
    other = documents.select(F.col("document").alias("centre"), F.col("lines").alias("its_lines"))
    compared = pairs.join(documents.select("document", "lines"), "document").join(other, "centre")
    agree = 100 * F.size(F.array_intersect("lines", "its_lines")) >= COPIES_AGREE_PERCENT * F.greatest(F.size("lines"), F.size("its_lines"))
    groups = written(compared.filter(agree).groupBy(F.col("document").alias("copy")).agg(F.min("centre").alias("group")), "copies")
    # A centre may itself be a copy of a smaller one.
    further = groups.select(F.col("copy").alias("group"), F.col("group").alias("further"))
    return groups.join(further, "group", "left").select("copy", F.coalesce("further", "group").alias("group"))


def boilerplate_lines(lines: DataFrame, most: int = MOST_DOCUMENTS_PER_LINE) -> DataFrame:
    """(host, line) of the lines that more than ``most`` distinct documents of a host have.

    ``lines`` has the columns host and lines. Copies count once, edited ones too: see COPIES_AGREE_PERCENT.
    """
    hashes = F.sort_array(F.array_remove(F.array_distinct(F.col("lines.line")), line_hash(F.lit(""))))
    distinct = lines.select("host", hashes.alias("lines")).filter("size(lines) > 0").distinct()
    documents = written(distinct.select("host", F.xxhash64("host", "lines").alias("document"), "lines"), "documents")
    each = documents.select("host", "document", F.explode("lines").alias("line"))
    often = written(each.groupBy("host", "line").count().filter(F.col("count") > most).select(F.col("host").alias("of"), F.col("line").alias("often")), "lines")
    found = each.join(often, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("often")), "left_semi")
    counted = found.join(copy_groups(documents), F.col("document") == F.col("copy"), "left")
    distinct_groups = counted.select("host", "line", F.coalesce("group", "document").alias("group")).distinct()
    return written(distinct_groups.groupBy("host", "line").count().filter(F.col("count") > most).select("host", "line"), "boilerplate")


def with_boilerplate(rated: DataFrame, bad: DataFrame) -> DataFrame:
    """``rated`` (id, host, lines) with ``bad``: the hashes of its boilerplate lines, NULL if it has none."""
    if bad.count() > MOST_LINES_SENT:
        found = rated.filter("id is not null").select("id", "host", F.explode(F.array_distinct(F.col("lines.line"))).alias("line"))
        same = found["host"].eqNullSafe(bad["host"]) & (found["line"] == bad["line"])
        of_document = found.join(bad, same, "left_semi").groupBy(F.col("id").alias("of")).agg(F.collect_set("line").alias("bad"))
        return rated.join(of_document, F.col("id") == F.col("of"), "left")
    place = lambda line: F.pmod(line, F.lit(LINE_LISTS)).cast("int")
    listed = bad.groupBy(F.col("host").alias("of"), place(F.col("line")).alias("place")).agg(F.collect_list("line").alias("some"))
    by_host = listed.groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("place", "some"))).alias("map"))
    by_host = by_host.select("of", F.transform(F.sequence(F.lit(0), F.lit(LINE_LISTS - 1)), lambda k: F.try_element_at("map", k)).alias("lists"))
    joined = rated.join(F.broadcast(by_host), F.col("host").eqNullSafe(F.col("of")) & F.col("id").isNotNull(), "left")
    own = F.filter(F.array_distinct(F.col("lines.line")), lambda line: F.array_contains(F.get("lists", place(line)), line))
    return joined.withColumn("bad", F.when(F.col("lists").isNotNull(), bind(own, lambda found: F.when(F.size(found) > 0, found))))


def rate_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
    most_documents_per_line: int = MOST_DOCUMENTS_PER_LINE,
) -> DataFrame:
    """``docs`` with text statistics, base_failed, kept, and clean_text without boilerplate lines.

    The added columns (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    clean_text) replace those of the same name. All rows stay. A null text counts as empty, which fails. A null
    host is a host of its own. A document without an id keeps all its lines.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "clean_text"]
    own = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), F.col(host_column).alias("host"), text.alias("text"))
    plain = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def words(pieces: Column) -> Column:
        return bind(
            F.array_remove(pieces, ""),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"), (F.size(pieces) - 1).alias("blanks"), count_repeated_words(w).alias("n_repeat_words")
            ),
        )

    rated = own.select(
        "row", "id", "host", "text",
        F.length("text").cast("long").alias("size"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        bind(plain, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        bind(pieces_of(F.col("text")), words).alias("words"),
        lines_of(F.col("text")).alias("lines"),
    )
    bad = boilerplate_lines(own.select("host", lines_of(F.col("text")).alias("lines")), most_documents_per_line)
    joined = with_boilerplate(rated, bad)
    left = F.aggregate(
        F.filter("lines", lambda x: ~F.array_contains("bad", x["line"])), F.lit(0).cast("long"), lambda total, x: total + x["size"]
    )
    n_words, n_repeat = F.col("words.n_words"), F.col("words.n_repeat_words")
    failed = (n_words < LEAST_WORDS) | (100 * n_repeat > MOST_REPEATED_PERCENT * n_words)
    depleted = F.col("bad").isNotNull() & (100 * left < LEAST_LEFT_PERCENT * F.col("size"))
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("bad", line_hash(line))), "\n")
    return joined.select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in names),
        n_words.alias("n_words"), (F.col("size") - F.col("words.blanks")).alias("word_chars"), "n_symbols", "n_dup_lines", n_repeat.alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & ~depleted).alias("kept"),
        F.when(F.col("bad").isNull(), F.col("text")).otherwise(clean).alias("clean_text"),
    )
