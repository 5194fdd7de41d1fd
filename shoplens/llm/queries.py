"""The operators applied to the standard tables, whole and with production parameters.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; a table lies at
``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    collocations,
    decontamination,
    exact_duplicates,
    language_id,
    line_runs,
    near_duplicates,
    piece_codec,
    ranked_search,
    repeated_passages,
    token_files,
    toxicity,
    warc,
)
from shoplens.session import fresh_dir
from shoplens.sources import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = _fold(5) == 0
    model, scored = toxicity.train_and_score(
        _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels").where(~held_out),
        keep_text=False)
    return scored.select("doc.doc_id", "doc.lang", "score").select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        toxicity.is_toxic(model).alias("rejected"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    pages, folder = _read(spark, data_dir, "pages"), fresh_dir(spark, "archives")
    warc.write_archives(warc.find_revisits(pages), folder, warc.build_dictionary(pages))
    records = warc.read_archives(spark, folder, payloads=False)
    return records.select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), "url")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and describe what they hold."""
    folder, vocabulary = fresh_dir(spark, "tokens"), _tokenizer("word_bpe_49k.json")
    token_files.tokenize(_read(spark, data_dir, "documents"), vocabulary, end_id=1).write.parquet(
        f"{folder}/ids")
    token_files.write_token_files(spark.read.parquet(f"{folder}/ids"), folder,
                                  token_files.id_type(vocabulary))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""

    def describe(ids: np.ndarray, decoded: str) -> tuple[int, str, str]:
        return (len(ids), hashlib.sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())

    return piece_codec.encode_documents(
        _read(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"),
        "n_tokens long, ids_sha256 string, decoded_sha256 string", describe)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages of 50 words and more that repeat earlier text."""
    return line_runs.remove_repeated_lines(_read(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the group of near copies it belongs to, by pairs of words."""
    return near_duplicates.find_near_duplicates(
        _read(spark, data_dir, "documents"), shingle_words=2)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, by white-space-normalised text."""
    docs, state = _read(spark, data_dir, "documents"), fresh_dir(spark, "exact-copies")
    exact_duplicates.update_index(spark, table_path(data_dir, "documents"), docs.schema, state)
    found = exact_duplicates.find_copies(docs, exact_duplicates.read_index(spark, state))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256", "locator")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the words covered by benchmark passages and the items found."""
    automaton = decontamination.build_automaton(_read(spark, data_dir, "benchmark"))
    found = decontamination.scan_documents(_read(spark, data_dir, "documents"), automaton)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs, held_out = _read(spark, data_dir, "documents"), _fold(4) == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.detect(docs, model, "doc_id", held_out.alias("held_out"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document what is left without passages of 35 words found elsewhere too."""
    cleaned = repeated_passages.remove_repeated_passages(
        _read(spark, data_dir, "documents"), window=35)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def best_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_read(spark, data_dir, "documents"),
                                        _read(spark, data_dir, "benchmark"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words stand together more often than by chance."""
    return collocations.find_collocations(_read(spark, data_dir, "documents"))
