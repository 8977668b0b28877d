"""Written intermediate tables, columns computed from texts in batches, and groups of linked rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import rolling
from tidewater.session import run_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to the shared work folder and read again, so later steps don't redo it."""
    spark = frame.sparkSession
    path = run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def add_text_columns(docs: DataFrame, text_column: str, columns: dict[str, str], compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` with further ``columns`` (name to type), which replace those of the same name.

    ``compute`` gets the texts of a part of a batch, about 1 MB or one longer text, and returns the columns in order.
    """
    kept = [f for f in docs.schema.fields if f.name not in columns]
    added = [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in columns.items()]
    names = [f.name for f in [*kept, *added]]
    # Numbers stand for the names inside, which may hold any character.
    inner = [T.StructField(str(place), f.dataType) for place, f in enumerate([*kept, *added])]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in rolling.slices(batch.column("text")):
                own = [batch.column(place).slice(begin, len(texts)) for place in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*own, *compute(texts)], names=[f.name for f in inner])

    given = [F.col(f"`{f.name}`").alias(str(place)) for place, f in enumerate(kept)]
    return docs.select(*given, F.col(text_column).alias("text")).mapInArrow(task, T.StructType(inner)).toDF(*names)


def group_links(links: DataFrame) -> DataFrame:
    """(node, group) for all nodes of the undirected ``links`` (a, b); group is the smallest reachable node.

    Each round takes the smallest group among a node's neighbours, then that group's own group, so chains
    shorten by half. It ends when nothing changes.

    Before that, each node keeps the link to its smallest neighbour only, and that one is linked with the node's other
    smaller neighbours. In a large group most of those links are the same.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    first = links.groupBy("b").agg(F.min("a").alias("first"))
    moved = links.join(first, "b").filter(F.col("a") > F.col("first")).select("first", "a")
    links = written(first.select(F.col("first").alias("a"), "b").union(moved).distinct(), "links")
    both = written(links.union(links.select("b", "a")).distinct(), "links")
    groups = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("group"))
    while True:
        groups = written(groups, "groups")
        near = both.join(groups, both["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("least"))
        closer = groups.join(near, groups["node"] == near["a"]).select("node", "group", F.least("group", "least").alias("next"))
        jump = groups.select(F.col("node").alias("next"), F.col("group").alias("further"))
        moved = written(closer.join(jump, "next").select("node", "group", F.least("next", "further").alias("next")), "groups")
        if moved.filter(F.col("group") != F.col("next")).isEmpty():
            return groups
        groups = moved.select("node", F.col("next").alias("group"))


def join_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The (node, group) of ``groups`` after further ``links`` (a, b), which may bring new nodes."""
    ends = links.select("a", "b")
    for end in "ab":
        of_end = groups.select(F.col("node").alias(end), F.col("group").alias(f"of_{end}"))
        ends = ends.join(of_end, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
    merged = group_links(ends.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).filter("a != b").distinct())
    new = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(groups, "node", "left_anti")
    every = groups.select("node", "group").union(new.select("node", F.col("node").alias("group")))
    merged = merged.select(F.col("node").alias("group"), F.col("group").alias("least"))
    return every.join(merged, "group", "left").select("node", F.coalesce("least", "group").alias("group"))
