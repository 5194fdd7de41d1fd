"""Removing passages that repeat earlier text, by winnowing over line hashes.

From every line of a document, the shortest runs of lines onwards and backwards with enough
words are windows. The line with the smallest hash in a window is its fingerprint. Neighbouring
windows mostly choose the same line, so there are far fewer fingerprints than windows, and any
two documents that share a long enough passage share fingerprints. Those that occur once in the
corpus are dropped. A common line can be a fingerprint in many different passages, so the windows
around the others tell which position holds the same passage first. From there the match is
extended line by line in both directions, and the later copy of the run is deleted.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches
from shoplens.llm.words import mix
from shoplens.session import work_dir

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)


def line_hashes(text: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Position, hash and number of words of every line that is not blank."""
    at, hashes, words = [], [], []
    for i, line in enumerate(text.split("\n")):
        count = len(line.split())
        if count:
            at.append(i)
            hashes.append(xxhash.xxh3_64_intdigest(line.strip()))
            words.append(count)
    return at, np.array(hashes, np.uint64), np.array(words, np.int64)


def fingerprints(hashes: np.ndarray, words: np.ndarray, min_words: int) -> list[dict]:
    """The lines that have the smallest hash in a window of at least ``min_words`` words: their
    ``hash``, position (``line``) and a key of the content of each such window (``windows``)."""
    before = np.concatenate(([0], np.cumsum(words)))
    every = np.arange(len(words))
    # Shortest runs from each line onwards, and from each line backwards.
    starts = np.concatenate((every, np.searchsorted(before, before[1:] - min_words, "right") - 1))
    ends = np.concatenate((np.searchsorted(before, before[:-1] + min_words), every + 1))
    starts, ends = np.unique(np.stack((starts, ends))[:, (starts >= 0) & (ends <= len(words))], axis=1)
    if not len(starts):
        return []
    with np.errstate(over="ignore"):
        powers = np.full(len(hashes) + 1, MULTIPLIER, np.uint64)
        powers[0] = 1
        sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * np.cumprod(powers)[:-1],
                                                         dtype=np.uint64)))
        back = np.full(len(hashes) + 1, INVERSE, np.uint64)
        back[0] = 1
        keys = mix((sums[ends] - sums[starts]) * np.cumprod(back)[starts]
                   + (ends - starts).astype(np.uint64))
    chosen = {}
    for key, start, end in zip(keys.view(np.int64).tolist(), starts.tolist(), ends.tolist()):
        chosen.setdefault(start + int(hashes[start:end].argmin()), []).append(key)
    signed = hashes.view(np.int64)
    return [{"hash": int(signed[line]), "line": line, "windows": windows}
            for line, windows in chosen.items()]


def extend(anchors: list[int], first: int, own: np.ndarray, source: np.ndarray) -> list[int]:
    """Positions of ``own`` in the runs around ``anchors`` that equal ``source``, whose first
    line lies beside position ``first``."""
    both = min(len(own) - first, len(source))
    equal = own[first:first + both] == source[:both]
    # Between two differences lies one run; an anchor selects the run it is in.
    gaps = np.concatenate(([-1], np.flatnonzero(~equal), [both]))
    runs = np.unique(np.searchsorted(gaps, np.array(anchors) - first))
    return [i + first for r in runs for i in range(gaps[r - 1] + 1, gaps[r])]


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id`` and ``lines``: the sorted line numbers (from 0) of each document that lie in
    a run of at least ``min_words`` words found earlier in the corpus.

    Earlier means in a document with a smaller id, or further up in the same one. Lines are
    compared without surrounding white space, and blank lines are passed over. Rows with a
    null id or text have no such lines; rows sharing an id are one document each, of which
    only those with the same lines at the same places are told apart from repeats.
    """
    work_dir(docs.sparkSession)

    def make():
        def apply(batch):
            out = {"at": [], "hashes": [], "fingerprints": []}
            for text in batch.column("text"):
                at, hashes, words = line_hashes(text.as_py())
                out["at"].append(at)
                out["hashes"].append(hashes.view(np.int64))
                out["fingerprints"].append(fingerprints(hashes, words, min_words))
            return {"doc_id": batch.column("doc_id")} | out

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    lined = map_batches(
        docs.select("doc_id", "text").where("doc_id is not null and text is not null"), make,
        f"doc_id {kind}, at array<int>, hashes array<long>, "
        "fingerprints array<struct<hash:long,line:int,windows:array<long>>>").checkpoint()
    positions = lined.select("doc_id", F.inline("fingerprints"))
    shared = positions.groupBy("hash").count().where("count > 1").select("hash")
    windows = (positions.join(shared, "hash", "left_semi")
               .select("doc_id", "line", F.explode("windows").alias("key")))
    firsts = (windows.groupBy("key").agg(F.min(F.struct("doc_id", "line")).alias("first"),
                                         F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("key", "first"))
    matches = (windows.join(firsts, "key").where(F.struct("doc_id", "line") > F.col("first"))
               .groupBy("doc_id", F.col("first.doc_id").alias("source"),
                        (F.col("line") - F.col("first.line")).alias("shift"))
               .agg(F.collect_set("line").alias("anchors")))
    sources = lined.select(F.col("doc_id").alias("source"), F.col("hashes").alias("source_hashes"))
    # Of a long source, only the lines beside the document's own are passed on.
    beside = F.slice("source_hashes", F.greatest(F.lit(0), -F.col("shift")) + 1, F.size("hashes"))
    matched = (matches.join(lined.select("doc_id", "at", "hashes"), "doc_id")
               .join(sources, "source")
               .select("doc_id", "at", "anchors", "hashes", beside.alias("source_hashes"),
                       F.greatest(F.lit(0), "shift").alias("first")))

    def extend_all():
        def apply(batch):
            rows = zip(*(batch.column(c).to_pylist()
                         for c in ("at", "anchors", "first", "hashes", "source_hashes")))
            return {"doc_id": batch.column("doc_id"), "lines": [
                [at[i] for i in extend(anchors, first, np.array(own), np.array(source))]
                for at, anchors, first, own, source in rows]}

        return apply

    runs = map_batches(matched, extend_all, f"doc_id {kind}, lines array<int>")
    return runs.groupBy("doc_id").agg(F.array_sort(F.array_distinct(
        F.flatten(F.collect_list("lines")))).alias("lines"))


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` deleted from ``text``, and the columns
    ``n_lines`` (before) and ``n_removed``. All rows stay; a text may end up empty."""
    repeated = repeated_lines(docs, min_words).select(
        F.col("doc_id").alias("_doc_id"), F.col("lines").alias("_lines"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, i: ~F.array_contains("_lines", i))
    joined = docs.join(repeated, F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.withColumns({
        "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
        "n_lines": F.coalesce(F.size(lines), F.lit(0)),
        "n_removed": F.coalesce(F.size("_lines"), F.lit(0))}).drop("_doc_id", "_lines")
