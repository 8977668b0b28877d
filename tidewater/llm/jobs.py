"""Jobs over the ``documents`` table of a folder: each applies one operator with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    fingerprints,
    language_model,
    languages,
    licenses,
    mixing,
    neighbours,
    passages,
    quality,
    runs,
    search,
    shingles,
    substrings,
    tokens,
)

#: Runs of blanks between words.
BLANKS = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(f"{folder}/documents.parquet")
    return table.select(*columns) if columns else table


def one_line(text: str) -> F.Column:
    """The words of a text joined by single spaces."""
    return F.trim(F.regexp_replace(text, BLANKS, " "))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 20 words or more seen earlier are gone."""
    kept = passages.drop_repeated_passages(documents(spark, folder, "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(one_line("text"), 256).alias("kept_sha256"))


def repeated_substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once byte strings of 50 bytes or more of earlier documents are gone."""
    kept = substrings.drop_repeated_substrings(documents(spark, folder, "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of the tokens of each document, and of the text they decode to."""
    return tokens.digest_tokens(documents(spark, folder, "doc_id", "text"), tokens.default_vocabulary()).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    return quality.rate_documents(documents(spark, folder, "doc_id", "text", "source")).drop("text", "source", "clean_text")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    return licenses.find_licenses(documents(spark, folder, "doc_id", "text")).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's shingle set, and the group of near duplicates it belongs to."""
    return shingles.group_near_duplicates(documents(spark, folder, "doc_id", "text")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with the target of its source."""
    mixed = mixing.mix_sources(documents(spark, folder, "doc_id", "text", "source"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, folder, "doc_id", "text", "lang").withColumn("held_out", held_out)
    counts = languages.learn_languages(docs.filter("not held_out").select("text", "lang"))
    return languages.predict_languages(docs.select("doc_id", "text", "held_out"), counts).drop("text")


def fingerprint_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, how like the next document's it is, and the group of near duplicates."""
    docs = documents(spark, folder, "doc_id", "text")
    groups = fingerprints.group_by_fingerprints(docs).groupBy("id").agg(F.min("component_id").alias("component_id"))
    return fingerprints.compare_with_next(docs).join(groups, "id", "left").withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a model of four fifths of all documents, and under word counts alone."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = documents(spark, folder, "doc_id", "text").withColumn("held_out", held_out)
    return language_model.score_texts(docs).withColumnRenamed("id", "doc_id")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return search.rank_documents(documents(spark, folder, "doc_id", "text"), items).withColumnRenamed("id", "doc_id")


#: A document counts as good from this score on.
GOOD = 0.3


def neighbour_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document by its labelled neighbours; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, folder, "doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out).withColumnRenamed("quality", "label")
    scored = neighbours.score_by_neighbours(docs, neighbours.learn_voters(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number and digest of the periodic runs of each document, its most repetitive run, and the digest of its collapsed text."""
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    more = "best is null or r.length * best.period > best.length * r.period or (r.length * best.period = best.length * r.period and (r.start, r.period) < (best.start, best.period))"
    best = F.expr(f"aggregate(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>), (best, r) -> if({more}, r, best))")
    listed = F.expr(r"array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
