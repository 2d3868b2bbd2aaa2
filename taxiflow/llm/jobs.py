"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.llm import (
    contamination,
    host_rules,
    main_text,
    pseudo_likelihood,
    repeated_bytes,
    repeated_lines,
    shingle_join,
    subwords,
    toxicity,
    vector_duplicates,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold word windows of benchmark items, and how much of them."""
    return contamination.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    return toxicity.toxicity_report(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return shingle_join.near_duplicates(table(spark, folder, "documents"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones hold."""
    return repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"), with_text=False)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place holds."""
    cut = repeated_lines.remove_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "text", "removed_lines")


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, checked by decoding them."""
    coded = subwords.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), subwords.load_vocabulary())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies every vector has, and the component they form."""
    return vector_duplicates.near_duplicate_vectors(table(spark, folder, "embeddings"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text.page_report(table(spark, folder, "pages"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well the words of every document are predicted from their neighbours."""
    return pseudo_likelihood.likelihood_report(table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every vector."""
    return whitening.whiten(table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document, and whether it and its host pass the quality rules."""
    return host_rules.host_quality(table(spark, folder, "documents"))
