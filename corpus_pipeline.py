"""Cleaning a corpus of documents for language-model training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns what
it keeps of ``docs``, with the same columns; the last returns token ids. ``run`` applies them
to the table ``documents`` of ``data_dir``, writing each step's result before the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, line_runs, near_duplicates, piece_codec, toxicity
from shoplens.session import fresh_dir
from shoplens.sources import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score above the toxicity threshold of their language."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model, scored = toxicity.train_and_score(docs, labels)
    return scored.where(~toxicity.is_toxic(model, lang="doc.lang")).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that repeat earlier text, and documents that consist of them."""
    # All other columns travel in one, as the operator adds columns of its own.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_others")
    cleaned = line_runs.remove_repeated_lines(docs.select("doc_id", "text", others))
    left = (F.col("n_removed") == 0) | (F.trim("text") != "")
    return cleaned.where(left).select("text", "_others.*").select(
        *[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    dropped = near_duplicates.find_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents largely made of benchmark passages; cut such passages from others."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return decontamination.remove_contamination(docs, decontamination.build_automaton(benchmark))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the remaining texts; returns ``doc_id``, ``ids`` and the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.encode_documents(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("SentencePiece ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
