"""Turns the documents table into token ids for training: filter, deduplicate, mix, encode.

Each stage maps all documents that the stage before it kept; its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import mixing, passages, quality, shingles, tokens
from tidewater.llm.tables import written
from tidewater.session import run_dir


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, written once so that it stays the same; ids may be null or repeat."""
    return written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered_documents")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep, without lines that are boilerplate of their source."""
    kept = quality.rate_documents(docs).filter("kept")
    return kept.select(*(F.col("clean_text").alias("text") if c == "text" else c for c in docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows without an id go; rows that repeat an id stay or go together.
    """
    groups = shingles.group_near_duplicates(docs).filter("id = component_id").select(F.col("id").alias("doc_id"))
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand earlier in the corpus; empty ones go."""
    return passages.drop_repeated_passages(docs).filter("n_words > n_removed").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """As many copies of each row as bring its source to its target."""
    rows = numbered(docs)
    copies = mixing.mix_sources(rows, "__row").filter("copies > 0").select(F.col("id").alias("__row"), "copies")
    repeated = rows.join(copies, "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the ids of their tokens, and without their texts, which the ids decode to."""
    return tokens.encode_texts(docs, tokens.default_vocabulary()).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{target}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
