"""Prepares a text corpus for training: languages, near copies, repeated passages, benchmark leaks, tokens.

Each stage takes the documents that the stage before it kept.  All stages but the last return the columns of
``documents``; the last returns the token ids of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import config
from reelrank.llm import corpus, decontamination, encoding, language, repeated_passages, simhash


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with text in a known language; ``lang`` becomes the detected one.

    Without any labelled text there is no language to know: then all documents with a letter stay as they are."""
    model = language.LanguageModel(language.learning_sample(docs))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = corpus.free_name(docs, "found")
    return (docs.withColumn(found, language.detected_language(spark, F.col("text"), model))
            .where(F.col(f"{found}.lang_pred") != language.UNKNOWN)
            .withColumn("lang", F.col(f"{found}.lang_pred")).select(*docs.columns))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the lowest id of every group of near copies; repeated rows count once."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"))
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    content = corpus.free_name(docs, "content")
    return (docs.join(copies, "doc_id", "left_anti").withColumn(content, F.xxhash64("text"))
            .dropDuplicates(["doc_id", content]).select(*docs.columns))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long passages that several places of the corpus share."""
    left = corpus.free_name(docs, "left")
    cleaned = repeated_passages.remove_repeats(docs, left).withColumn("text", F.col(f"{left}.kept"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = corpus.free_name(docs, "found")
    marked = decontamination.mark_contamination(docs, corpus.table(spark, data_dir, "benchmark"), found)
    return marked.where(F.size(f"{found}.hits") == 0).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document."""
    ids = encoding.token_ids(F.col("text"), encoding.load_definition())
    return docs.select("doc_id", "lang", "source", ids.alias("input_ids")).withColumn("n_tokens", F.size("input_ids"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_passages", without_benchmark_passages),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the ``documents`` that remain; each stage's table is kept in the shared folder."""
    docs = corpus.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = config.output_dir(spark, data_dir, f"corpus_{name}")
        stage(spark, docs, data_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
