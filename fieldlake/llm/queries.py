"""The text operators applied to the tables of a folder.

Each function takes a session and a folder that holds the tables as
``{name}.parquet`` and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm import (
    collocations, decontaminate, divergence, language_model, packing, page_text, personal_data, quality, secrets,
    simhash, substrings, toxicity, vector_search)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return language_model.scores(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row for each pair."""
    return decontaminate.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the patterns find, and all spans."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = personal_data.find(table(spark, folder, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with a quarter of the labels held out of the fit to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = table(spark, folder, "labels").where(~held_out)
    return (quality.quality(table(spark, folder, "documents"), labels)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    return vector_search.nearest(table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    return toxicity.severity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return page_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents."""
    return secrets.find(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its fingerprint in hexadecimal and the smallest id of its group of near copies."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those removed as repeats of earlier windows of 20 words, and a digest of the rest."""
    kept = substrings.without_repeats(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and the 50 terms that mark each source most."""
    return divergence.divergence(table(spark, folder, "documents"))


def set_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most beyond chance."""
    return collocations.collocations(table(spark, folder, "documents"))
