"""Ranked lexical search: the best documents for every item of a query set.

The score is a BM25 in whole numbers, so it is the same on every machine. Documents are read
once per block of items; what is kept of them is their length and how often they hold terms of
the block. A task then works on chunks of documents. For each item, bitmaps of its terms give
every document a mask of the terms that it holds. Documents with the same mask share an upper
bound: the score of the shortest document of the chunk with the highest counts. Masks are
evaluated from the highest bound down, until the bound falls below the score of the last place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches
from shoplens.llm.words import ALPHANUMERIC, split_words
from shoplens.session import fresh_dir

# Counts of a chunk's documents: a table of this many cells, terms by documents.
CHUNK_CELLS = 8_000_000


def item_blocks(items: DataFrame, block_terms: int) -> Iterator[dict[object, set[bytes]]]:
    """The terms of each item, in blocks of at most ``block_terms`` terms (or a single item).

    Rows with the same ``item_id`` are one item; null texts and texts without terms have none.
    """
    block, size = {}, 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        terms = set(split_words(row["text"], ALPHANUMERIC))
        if size + len(terms) > block_terms and row["item_id"] not in block and block:
            yield block
            block, size = {}, 0
        if terms:
            block.setdefault(row["item_id"], set()).update(terms)
            size += len(terms)
    if block:
        yield block


def count_terms(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Per document with terms: ``doc_id``, ``n`` (all its terms), and ``terms`` and ``counts``
    of those in ``places``."""

    def make():
        def apply(batch):
            out = {"n": [], "terms": [], "counts": []}
            for text in batch.column("text"):
                words = split_words(text.as_py(), ALPHANUMERIC)
                found = np.fromiter(map(places.get, words, repeat(-1)), np.int32, len(words))
                terms, counts = np.unique(found[found >= 0], return_counts=True)
                out["n"].append(len(words))
                out["terms"].append(terms)
                out["counts"].append(counts)
            return {"doc_id": batch.column("doc_id")} | out

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), make,
                       f"doc_id {kind}, n long, terms array<int>, counts array<int>").where("n > 0")


def term_scores(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What terms with these counts add to a score per unit of weight."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class BestDocuments:
    """The ``top`` highest-scoring documents of one item seen so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, top: int):
        self.terms, self.weights, self.top = terms, weights[:, None], top
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, counts: np.ndarray, length: np.ndarray) -> None:
        """Take in a chunk: ids, counts (terms by documents) and the lengths' share of scores."""
        counts = counts[self.terms].astype(np.int64)
        masks = np.packbits(counts > 0, axis=0)
        masks = np.concatenate((masks, np.zeros((-len(masks) % 8, len(docs)), np.uint8)))
        masks = np.ascontiguousarray(masks.T).view(np.uint64)
        # One number per distinct mask: pair up the words of long masks.
        group = np.zeros(len(docs), np.int64)
        for word in masks.T:
            _, part = np.unique(word, return_inverse=True)
            first, group = np.unique(group * len(docs) + part, return_index=True,
                                     return_inverse=True)[1:]
        most = self.weights * term_scores(counts.max(axis=1, keepdims=True), length.min())
        bounds = ((counts[:, first] > 0) * most).sum(axis=0)[group]
        order, at, size = np.argsort(-bounds, kind="stable"), 0, 64
        while at < len(order) and bounds[order[at]] > 0 and (
                len(self.docs) < self.top or bounds[order[at]] >= self.scores[-1]):
            some = order[at:at + size]
            scores = (self.weights * term_scores(counts[:, some], length[some])).sum(axis=0)
            scores = np.concatenate((self.scores, scores))
            ids = np.concatenate((self.docs, docs[some]))
            best = np.lexsort((ids, -scores))[:self.top]
            best = best[scores[best] > 0]
            self.scores, self.docs = scores[best], ids[best]
            at, size = at + size, 2 * size


def _rank_block(postings: DataFrame, items: dict[object, set[bytes]], places: dict[bytes, int],
                item_type: str, top: int) -> DataFrame:
    """Candidates for the best documents of each item: ``top`` per item and task."""
    documents, total = postings.agg(F.count("n"), F.sum("n")).first()
    weights = np.zeros(len(places), np.int64)
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    for term, count in held.collect():  # at most one row per term of the block
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
    terms = {item: np.array(sorted(places[t] for t in found)) for item, found in items.items()}
    chunk = max(1, CHUNK_CELLS // len(places))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: BestDocuments(t, weights[t], top) for item, t in terms.items()}
        for batch in batches:
            for at in range(0, len(batch), chunk):
                part = batch.slice(at, chunk)
                size = part.column("terms").value_lengths().to_numpy()
                counts = np.zeros((len(places), len(part)), np.int32)
                counts[part.column("terms").flatten().to_numpy(),
                       np.repeat(np.arange(len(part)), size)] = (
                    part.column("counts").flatten().to_numpy())
                length = 10 + 90 * part.column("n").to_numpy() * documents // total
                docs = part.column("doc_id").to_numpy()
                for one in best.values():
                    one.add(docs, counts, length)
        rows = [(item, int(d), int(s)) for item, b in best.items()
                for d, s in zip(b.docs, b.scores)]
        yield pa.RecordBatch.from_pylist(
            [{"item_id": i, "doc_id": d, "score": s} for i, d, s in rows], schema=schema)

    result = f"item_id {item_type}, doc_id long, score long"
    schema = pa.schema([("item_id", pa.int64() if item_type == "bigint" else pa.string()),
                        ("doc_id", pa.int64()), ("score", pa.int64())])
    return postings.where("size(terms) > 0 and doc_id is not null").mapInArrow(run, result)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10,
                   block_terms: int = 5000) -> DataFrame:
    """The ``top`` best documents per item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with
    A-Z in lower case. Only scores above 0 count; equal scores rank by ``doc_id``, which must be
    a whole number. Documents without an id count in the statistics but aren't ranked. Items
    are taken in blocks of ``block_terms`` terms, each with its own pass over the documents,
    so a long query set takes longer but no more memory.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "ranked-search")
    item_type = items.schema["item_id"].dataType.simpleString()
    item_type = item_type if item_type == "bigint" else "string"
    found = [spark.createDataFrame([], f"item_id {item_type}, doc_id long, score long")]
    items = items.withColumn("item_id", F.col("item_id").cast(item_type))
    for number, block in enumerate(item_blocks(items, block_terms)):
        places = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
        count_terms(docs, places).write.parquet(f"{folder}/{number}")
        postings = spark.read.parquet(f"{folder}/{number}")
        if not postings.isEmpty():
            found.append(_rank_block(postings, block, places, item_type, top))
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
