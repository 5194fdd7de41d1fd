"""Removing word passages that occur more than once, with a compacted De Bruijn graph.

Every run of ``window`` words is an edge of the graph, from its first ``window - 1`` words to
its last. Edges that follow one another in a document and share their smallest word group (the
``GROUP`` consecutive words with the smallest hash) form a stretch, so a path without branches
is a few stretches instead of very many edges. Stretches are joined across the corpus:

* All stretches of a group are equal: the path doesn't branch there. If they have more than one
  source coordinate, all their edges are repeated.
* They differ: paths branch there. Equal stretches at several coordinates are repeated as a
  whole. The edges of one copy of each different stretch are then joined one by one.

An edge counts as repeated only if its smallest and largest source coordinates differ.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.arrow import map_batches, worker_object
from shoplens.llm.words import WordHashes, mix, split_words
from shoplens.session import fresh_dir

GROUP = 10
MULTIPLIER = 0x9E3779B97F4A7C15
PLACE_BITS = np.uint64(28)
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
KEY = ["_id", "_version"]
KEEP_CASE = bytes(range(256))


class RunHashes:
    """Hashes of any runs of a sequence of word hashes, each in constant time."""

    powers = np.ones((2, 1), np.uint64)  # of the multiplier and of its inverse

    def __init__(self, words: np.ndarray):
        if len(self.powers[0]) <= len(words):
            steps = np.full((2, 2 * len(words) + 2), MULTIPLIER, np.uint64)
            steps[1] = pow(MULTIPLIER, -1, 2**64)
            steps[:, 0] = 1
            RunHashes.powers = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[0][:len(words)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        content = (self.sums[ends] - self.sums[starts]) * self.powers[1][starts]
        return mix(content + (ends - starts).astype(np.uint64))


def smallest_groups(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every ``span`` consecutive group hashes, the position of the smallest, the first of
    equal ones."""
    least = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of a document's edges: hash of the shared group, hash of the whole content,
    first edge and number of edges."""
    edges = len(words) - window + 1
    if edges < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    runs, size = RunHashes(words), min(GROUP, window)
    at = np.arange(len(words) - size + 1)
    groups = runs.of(at, at + size)
    places = smallest_groups(groups, window - size + 1)
    first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
    count = np.diff(np.append(first, edges))
    return groups[places[first]], runs.of(first, first + count + window - 1), first, count


def _stretches_of(docs: DataFrame, window: int) -> DataFrame:
    """One row per document: its key and ``stretches``."""

    def make():
        hashes = worker_object(("word hashes",), WordHashes)

        def apply(batch):
            found = [stretches(hashes.of(split_words(t.as_py(), KEEP_CASE)), window)
                     for t in batch.column("text")]
            names = ("groups", "contents", "first", "count")
            return {k: batch.column(k) for k in KEY} | {
                name: [f[i].view(np.int64) for f in found] for i, name in enumerate(names)}

        return apply

    return map_batches(docs, make, "_id long, _version long, groups array<long>, "
                                   "contents array<long>, first array<int>, count array<int>")


def _edges_of(docs: DataFrame, window: int) -> DataFrame:
    """The single edges of the stretches ``picked`` (first edge, count) of each document."""

    def make():
        hashes = worker_object(("word hashes",), WordHashes)

        def apply(batch):
            out = {"edges": [], "checks": [], "first": []}
            texts = batch.column("doc").field("text")
            for text, picked in zip(texts, batch.column("picked").to_pylist()):
                words = hashes.of(split_words(text.as_py(), KEEP_CASE))
                at = np.concatenate([np.arange(p["first"], p["first"] + p["count"])
                                     for p in picked])
                # Two hashes of different runs of the edge's words make chance hits unlikely.
                runs = RunHashes(words)
                out["edges"].append(runs.of(at, at + window).view(np.int64))
                out["checks"].append(runs.of(at, at + window // 2).view(np.int64))
                out["first"].append(at)
            return {k: batch.column(k) for k in KEY} | out

        return apply

    rows = map_batches(docs, make, "_id long, _version long, edges array<long>, "
                                   "checks array<long>, first array<int>")
    return rows.select(*KEY, F.inline(F.arrays_zip("edges", "checks", "first"))).toDF(
        *KEY, "edge", "check", "first")


def _written(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` from a table. A join with it can split hot keys; one with an aggregate can't."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _repeated(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` grouped ``by`` columns, with the smallest and largest source coordinate."""
    return rows.groupBy(*by).agg(F.min("place").alias("source"), F.max("place").alias("last"))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` without the words that lie in a run of ``window`` words found anywhere else.

    All occurrences go, the first one too; what counts is the text before any removal. Words
    are separated by ASCII white space and compared as they are. The columns ``n_words``
    (before) and ``n_removed`` are added, or take the place of columns of these names. Null
    texts stay null and have no words. Rows that agree in ``doc_id`` and ``text`` count as one
    document.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "repeated-passages")
    keys = [F.xxhash64("doc_id").alias("_id"), F.xxhash64("text").alias("_version")]
    texts = docs.select(*keys, "text").where("text is not null")
    _stretches_of(texts, window).write.parquet(f"{folder}/stretches")
    parts = F.arrays_zip("groups", "contents", "first", "count")
    rows = (spark.read.parquet(f"{folder}/stretches").select(*KEY, F.inline(parts))
            .toDF(*KEY, "group", "content", "first", "count")
            .withColumn("place", F.xxhash64(*KEY, "first")))
    groups = (rows.groupBy("group")
              .agg(F.min("place").alias("source"), F.max("place").alias("last"),
                   (F.min("content") != F.max("content")).alias("branches"))
              .where("source <> last").select("group", "branches"))
    groups = _written(groups, f"{folder}/groups")
    candidates = _written(rows.join(groups, "group").drop("place"), f"{folder}/candidates")

    place = F.xxhash64(*KEY, "first")
    branching = candidates.where("branches").withColumn("place", place)
    contents = _written(_repeated(branching, "group", "content"), f"{folder}/contents")
    compared = _written(branching.join(contents, ["group", "content"]).select(
        *KEY, "first", "count", (F.col("source") != F.col("last")).alias("repeated"),
        (F.col("place") == F.col("source")).alias("picked")), f"{folder}/compared")

    picked = (compared.where("picked").groupBy(*KEY)
              .agg(F.collect_set(F.struct("first", "count")).alias("picked")))
    # Both joins with the documents read them whole, so Spark deals them out only once.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *keys)
    edges = _edges_of(keyed.join(picked, KEY), window).withColumn("place", place)
    known = _repeated(edges, "edge", "check").where("source <> last").select("edge", "check")
    single = edges.join(known, ["edge", "check"]).select(*KEY, "first", F.lit(1).alias("count"))
    whole = (candidates.where("not branches").select(*KEY, "first", "count")
             .unionByName(compared.where("repeated").select(*KEY, "first", "count")))
    found = (whole.unionByName(single).groupBy(*KEY)
             .agg(F.collect_set(F.struct("first", "count")).alias("_repeated")))
    return _cut(keyed.join(found, KEY, "left").select("doc", "_repeated"), docs.schema, window)


def without_runs(text: str, runs: list[dict], window: int) -> tuple[str, int, int]:
    """``text`` without the words of the given edges, its words before, and those removed."""
    raw = text.encode("utf-8", "surrogatepass")
    size = len(raw.split())
    steps = np.zeros(size + 1, np.int64)
    for run in runs:
        steps[run["first"]] += 1
        steps[run["first"] + run["count"] + window - 1] -= 1
    gone = np.cumsum(steps)[:size] > 0
    if gone.any():
        # Each word goes with the white space after it.
        starts = [m.start() for m in WORD.finditer(raw)] + [len(raw)]
        turns = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
        cuts = [0, *(starts[i] for i in turns.tolist()), len(raw)]
        text = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2])).decode(
            "utf-8", "surrogatepass")
    return text, size, int(gone.sum())


def _cut(rows: DataFrame, schema: StructType, window: int) -> DataFrame:
    """The documents ``doc`` of ``rows`` without the words of the edges in ``_repeated``."""

    def make():
        def apply(batch):
            docs = batch.column("doc")
            found = zip(docs.field("text"), batch.column("_repeated").to_pylist())
            cut = [without_runs(text.as_py(), runs or [], window) if text.is_valid
                   else (None, 0, 0) for text, runs in found]
            return {n: docs.field(n) for n in schema.names} | {
                name: [c[i] for c in cut] for i, name in enumerate(("text", "n_words", "n_removed"))}

        return apply

    kept = StructType([f for f in schema if f.name not in ("n_words", "n_removed")])
    return map_batches(rows, make, kept.add("n_words", "long").add("n_removed", "long"))
