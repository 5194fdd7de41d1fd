"""Near-duplicate documents by fast similarity sketching.

A document is its set of word shingles. Sketching throws all shingles into the bins of a
sketch in rounds, each with a new hash, until every bin is filled; a bin keeps its smallest
value, and values of earlier rounds are smaller. After as many rounds as there are bins,
each further round fills one given bin, so every bin is filled in the end, also for tiny
sets. Two sketches then agree in a bin with a chance equal to the sets' Jaccard similarity.

Documents that agree in all bins of one band are candidates. Every band bucket is a star
around its most central member, the one that shares the most with others. The star's
members are compared on their full shingle sets: first all with the centre, then those it
does not link with all others. So a bucket of near copies costs little more than one
comparison per member and still loses no link. A large star is split into blocks; the centre
visits each of them, and after it only the members that it doesn't link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches, worker_object
from shoplens.llm.components import connected_components
from shoplens.llm.words import WordHashes, mix, split_words
from shoplens.session import work_dir

BINS, BAND = 200, 5
EMPTY = np.uint64(2**64 - 1)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive word hashes; of a shorter sequence the
    whole as one; none without words."""
    count = max(1, len(words) - size + 1) if len(words) else 0
    total = np.zeros(count, np.uint64)
    for i in range(min(size, len(words))):
        total = mix(total + words[i:i + count] + np.uint64(i + 1))
    return np.unique(total)


def sketches(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values per set, which must not be empty; at most 256 bins."""
    table = np.full(len(sets) * bins, EMPTY)
    items = np.concatenate(sets)
    first_bin = np.repeat(np.arange(len(sets)) * bins, [len(s) for s in sets])
    for turn in range(2 * bins):
        hashed = mix(items + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        if turn < bins:
            place = ((hashed & np.uint64(0xFFFFFFFF)) * np.uint64(bins) >> np.uint64(32)).astype(int)
        else:
            place = turn - bins
        np.minimum.at(table, first_bin + place, np.uint64(turn << 55) | hashed >> np.uint64(9))
        open_sets = (table.reshape(-1, bins) == EMPTY).any(axis=1)
        if not open_sets.any():
            break
        still = open_sets[first_bin // bins]
        items, first_bin = items[still], first_bin[still]
    return table.reshape(-1, bins)


def band_keys(table: np.ndarray, band: int = BAND) -> np.ndarray:
    """One 64-bit key per band of ``band`` bins and row."""
    parts = table.reshape(len(table), -1, band)
    keys = np.arange(parts.shape[1], dtype=np.uint64)[None, :].repeat(len(table), 0)
    for i in range(band):
        keys = mix(keys + parts[:, :, i])
    return keys.view(np.int64)


def links_within(names: np.ndarray, sets: list[np.ndarray], asking: list[int], percent: int,
                 complete: bool = True) -> tuple[list[tuple[int, int]], list[int]]:
    """Links of a similarity of ``percent`` that the members at the positions ``asking`` have
    with others, leaving out links between members already connected, and the positions of
    those not connected with the first of ``asking``. With ``complete``, these are then
    compared with all others too, and none are left.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    shingles, column = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(sets))
    marked = np.zeros(len(shingles), bool)
    links = []

    def compare(one: int) -> None:
        own = column[starts[one]:starts[one] + sizes[one]]
        marked[own] = True
        common = np.add.reduceat(marked[column], starts, dtype=np.int64)
        marked[own] = False
        similar = 100 * common >= percent * (sizes + sizes[one] - common)
        for other in np.flatnonzero(similar & (group != group[one])).tolist():
            if group[other] != group[one]:
                links.append((int(names[one]), int(names[other])))
                group[group == group[other]] = group[one]

    for one in asking:
        compare(one)
    left = np.flatnonzero(group != group[asking[0]]).tolist() if asking else []
    if complete:
        for one in left:
            compare(one)
    return links, [] if complete else left


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``content`` (a digest of the set) and ``bands``."""

    def make():
        hashes = worker_object(("word hashes",), WordHashes)

        def apply(batch):
            sets = [shingle_set(hashes.of(split_words(t.as_py())), size)
                    for t in batch.column("text")]
            bands = [[]] * len(sets)
            filled = [i for i, s in enumerate(sets) if len(s)]
            for at in range(0, len(filled), 256):
                some = filled[at:at + 256]
                for i, keys in zip(some, band_keys(sketches([sets[i] for i in some]))):
                    bands[i] = keys
            return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in sets],
                    "content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "bands": bands}

        return apply

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, n_shingles long, content binary, bands array<long>")


def _stars(nodes: DataFrame) -> DataFrame:
    """``centre``, ``node``, ``n_shingles``: the members of every band bucket with company,
    each centre among its own members."""
    rows = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = rows.join(sizes, "bucket").checkpoint()
    weights = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    centres = (shared.join(weights, "node").groupBy("bucket")
               .agg(F.max_by("node", F.struct("weight", -F.col("node"))).alias("centre")))
    return (shared.join(centres, "bucket").select("centre", "node", "n_shingles").distinct())


def _in_blocks(stars: DataFrame, block_shingles: int) -> DataFrame:
    """``stars`` with ``blocks``, the number of blocks of at most about ``block_shingles`` that
    the star is split into, and ``block``, the member's own."""
    blocks = stars.groupBy("centre").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    return stars.join(blocks, "centre").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))


def _compare(members: DataFrame, sets: DataFrame, percent: int, complete: bool) -> DataFrame:
    """Compare the members of each block with those that are ``asking``, which visit all blocks.

    Returns links (``a``, ``b``). Unless ``complete``, members of split stars that aren't linked
    with the asking one come as rows with ``a`` and ``star``.
    """
    visited = F.when(F.col("asking"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array("block"))
    groups = members.select("centre", "node", "asking", (F.col("blocks") > 1).alias("split"),
                            F.explode(visited).alias("block")).join(sets, "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, names, sets, asking = None, [], [], []

        def finished():
            links, left = links_within(np.array(names), sets, asking, percent,
                                       complete=not current[2])
            stars = [None] * len(links) + [current[0]] * (0 if complete else len(left))
            rows = links + [(int(names[i]), None) for i in left if not complete]
            return pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                                    pa.array([r[1] for r in rows], pa.int64()),
                                    pa.array(stars, pa.int64())], ["a", "b", "star"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("centre", "block", "split")))
            for key, node, asks, shingles in zip(keys, *(batch.column(c) for c in (
                    "node", "asking", "shingles"))):
                if key != current:
                    if len(names) > 1:
                        yield finished()
                    current, names, sets, asking = key, [], [], []
                if asks.as_py():
                    asking.append(len(names))
                names.append(node.as_py())
                sets.append(np.frombuffer(shingles.as_py(), np.uint64))
        if len(names) > 1:
            yield finished()

    return (groups.repartition("centre", "block").sortWithinPartitions("centre", "block")
            .mapInArrow(run, "a long, b long, star long"))


def find_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                         block_shingles: int = 1_000_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Words are separated by ASCII white space, with A-Z in lower case. Documents are linked if
    their sets of ``shingle_words``-word shingles have at least ``percent`` % in common;
    ``component_id`` is the smallest id reachable over links, and its document is kept. Texts
    without words, and null ids, are linked with nothing and kept. Rows with the same id count
    as one document. A link of exactly 80 % is missed with a chance of about 1 in 8 million.
    """
    work_dir(docs.sparkSession)
    described = _describe(docs, shingle_words).checkpoint()
    linkable = described.where("n_shingles > 0 and doc_id is not null")
    # Documents with the same set are one node, named by the smallest id.
    nodes = linkable.groupBy("content").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"))
    stars = _stars(nodes).checkpoint()

    def make():
        hashes = worker_object(("word hashes",), WordHashes)
        return lambda batch: {"node": batch.column("doc_id"), "shingles": [
            shingle_set(hashes.of(split_words(t.as_py())), shingle_words).tobytes()
            for t in batch.column("text")]}

    members = docs.select(F.col("doc_id").cast("long"), "text").join(
        stars.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = map_batches(members, make, "node long, shingles binary").where("length(shingles) > 0")
    placed = _in_blocks(stars, block_shingles)
    found = _compare(placed.withColumn("asking", F.col("node") == F.col("centre")), sets,
                     percent, complete=False).checkpoint()
    links = found.where("b is not null").select("a", "b")
    left = found.where("b is null").select(F.col("star").alias("centre"), F.col("a").alias("node"))
    if not left.isEmpty():
        asking = placed.where("blocks > 1").join(
            left.distinct().withColumn("left", F.lit(True)), ["centre", "node"], "left")
        links = links.unionByName(_compare(
            asking.withColumn("asking", F.coalesce("left", F.lit(False))), sets, percent,
            complete=True).select("a", "b"))
    components = connected_components(links)
    names = nodes.select("content", "node").join(components, "node", "left").select(
        "content", F.coalesce("component", "node").alias("component_id"))
    found = described.drop("bands").join(names, "content", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"),
                        F.col("doc_id").eqNullSafe(own).alias("kept"))
