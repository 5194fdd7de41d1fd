"""Mining word collocations with an FM-index per shard of the corpus.

A shard holds the words of some documents of one language as numbers. Its FM-index finds the
occurrences of a phrase as a range of rows and extends the phrase by every word after it at once.
So each shard lists its distinct windows of five words with their counts, shorter ones only
before a break. Sorting the windows of all shards brings the occurrences of every phrase together,
as it begins neighbouring windows: phrases are counted in one pass over them, and what is common
needn't be sent back to the shards. A phrase can't be more frequent than its words, so words that
are too rare in all shards together count as breaks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches
from shoplens.llm.words import LOWER
from shoplens.session import fresh_dir

BREAK = b"\xff"  # no byte of any UTF-8 text
PIECES = bytes(BREAK[0] if chr(b) in ".,;:!?\n\v\f\r" else LOWER[b] for b in range(256))
LONGEST = 5
WORD_GROUPS = 4096


class WordIndex:
    """FM-index of word numbers in which 0 marks a break.

    Its rows are the places of the sequence, sorted by the word there, then by the three before
    it. So the occurrences of a phrase of up to ``LONGEST - 1`` words are a range of rows.
    """

    def __init__(self, words: np.ndarray):
        pairs = words.astype(np.int64) << 32 | np.roll(words, 1)
        order = np.argsort(np.roll(pairs, 2), kind="stable")
        order = order[np.argsort(pairs[order], kind="stable")]
        self.after = np.roll(words, -1)[order]
        self.moved = np.empty(len(words), np.int64)  # row of the phrase one word longer
        self.moved[np.argsort(self.after, kind="stable")] = np.arange(len(words))

    def extend(self, start: np.ndarray, size: np.ndarray) -> tuple:
        """Extend phrases, given their first rows and numbers of rows, by each word after them.

        Returns phrase and word of every extension, and its own ``start`` and ``size``.
        """
        first = np.cumsum(size) - size
        phrase = np.repeat(np.arange(len(size)), size)
        rows = np.arange(len(phrase)) + (start - first)[phrase]
        found = phrase << 32 | self.after[rows]
        order = np.argsort(found, kind="stable")
        found = found[order]
        at = np.flatnonzero(np.diff(found, prepend=-1))
        count = np.diff(np.append(at, len(found)))
        return found[at] >> 32, found[at] & 0xFFFFFFFF, self.moved[rows[order[at]]], count


def windows(numbers: np.ndarray, some: int = 500_000) -> Iterator[tuple]:
    """The distinct windows of ``LONGEST`` words, and those of 2 words or more that a break ends
    (filled up with 0), with their counts; those of about ``some`` places at a time."""
    index = WordIndex(numbers)
    words, sizes = np.unique(numbers, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(starts // some)) + 1):
        part = part[words[part] > 0]
        start, size = starts[part], sizes[part]
        found = np.zeros((len(part), LONGEST), np.int32)
        found[:, 0] = words[part]
        for length in range(1, LONGEST):
            of, word, start, count = index.extend(start, size)
            found = found[of]
            found[:, length] = word
            ended = word == 0
            if length > 1:
                yield found[ended], count[ended]
            found, start, size = found[~ended], start[~ended], count[~ended]
        yield found, size


def _build_shards(docs: DataFrame, shard_words: int) -> DataFrame:
    """``lang``, ``words`` (the shard's vocabulary), their ``counts``, and ``numbers``, the
    compressed sequence of word numbers from 1, with 0 at every break."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())),
                        ("counts", pa.list_(pa.int64())), ("numbers", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = {}

        def finish(lang):
            places, parts, _ = shards.pop(lang)
            numbers = np.concatenate(parts)
            words = pa.array(list(places)[1:], pa.binary()).cast(pa.string())
            counts = np.bincount(numbers, minlength=len(places))[1:]
            packed = zstandard.compress(numbers.tobytes(), 1)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang]), pa.array([words], pa.list_(pa.string())),
                 pa.array([counts], pa.list_(pa.int64())), pa.array([packed])], schema=schema)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                if lang not in shards:
                    places = defaultdict()
                    places.default_factory = places.__len__
                    shards[lang] = [places, [np.array([places[BREAK]], np.int32)], 0]
                shard = shards[lang]
                raw = text.as_py().encode("utf-8", "surrogatepass").translate(PIECES) + BREAK
                words = raw.replace(BREAK, b" " + BREAK + b" ").split()
                shard[1].append(np.fromiter(map(shard[0].__getitem__, words), np.int32, len(words)))
                shard[2] += len(words)
                if shard[2] >= shard_words:
                    yield finish(lang)
        for lang in list(shards):
            yield finish(lang)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.where("text is not null").mapInArrow(
        run, "lang string, words array<string>, counts array<long>, numbers binary")


def _frequent(counts: DataFrame, min_count: int) -> DataFrame:
    """The rows of words that all shards of a language together hold at least ``min_count`` times,
    with that sum as ``a`` and an ``id`` that is the same in all shards and nowhere 0.

    Sums and ids come from one shuffle by groups of words. Ids are numbered in their group."""
    group = F.pmod(F.hash("lang", "phrase"), F.lit(WORD_GROUPS))
    total = F.sum("a").over(Window.partitionBy("group", "lang", "phrase"))
    place = F.dense_rank().over(Window.partitionBy("group").orderBy("lang", "phrase"))
    return (counts.withColumn("group", group).repartition("group")
            .withColumn("a", total).where(F.col("a") >= min_count)
            .withColumn("id", place * WORD_GROUPS + F.col("group")).drop("group"))


def _list_windows(shards: DataFrame) -> DataFrame:
    """``w1`` to ``w5``, ids of words or 0, and the count ``a`` of each window of each shard.

    ``frequent`` has the ``id`` of every word ``number`` of the shard that is no break."""
    names = [*(f"w{i + 1}" for i in range(LONGEST)), "a"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, frequent in zip(batch.column("numbers"), batch.column("frequent")):
                numbers = np.frombuffer(zstandard.decompress(packed.as_py()), np.int32)
                ids = np.zeros(numbers.max() + 1, np.int32)
                ids[frequent.values.field("number").to_numpy()] = frequent.values.field("id")
                numbers = ids[numbers]
                numbers = numbers[(numbers > 0) | (np.roll(numbers, 1) > 0)]
                for found, count in windows(np.append(numbers, np.int32(0))):
                    columns = [*found.T, count.astype(np.int32)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.ascontiguousarray(c)) for c in columns], names)

    schema = ", ".join(f"{name} int" for name in names)
    return shards.select("numbers", "frequent").mapInArrow(run, schema)


def _count_phrases(found: DataFrame, min_count: int) -> DataFrame:
    """``ids`` and count ``a`` of all phrases that begin at least ``min_count`` windows."""

    def make():
        def apply(batch):
            one_two, three_four, five_a = (c.to_numpy() for c in batch.columns)
            words = np.stack((one_two >> 32, one_two & 0xFFFFFFFF, three_four >> 32,
                              three_four & 0xFFFFFFFF, five_a >> 32), axis=1)
            new = np.ones(words.shape, bool)
            new[1:] = np.logical_or.accumulate(words[1:] != words[:-1], axis=1)
            ids, sizes, counts = [], [], []
            for length in range(2, LONGEST + 1):
                at = np.flatnonzero(new[:, length - 1])
                count = np.add.reduceat(five_a & 0xFFFFFFFF, at)
                kept = count >= min_count
                kept[[0, -1]] = True  # may go on in the batches before and after
                kept &= words[at, length - 1] > 0
                ids.append(words[at[kept], :length].ravel())
                sizes.append(np.full(kept.sum(), length))
                counts.append(count[kept])
            ends = np.append(0, np.cumsum(np.concatenate(sizes)))
            return {"ids": pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(ids)),
                    "a": np.concatenate(counts)}

        return apply

    # Three numbers instead of six sort faster; equal words stay together.
    keys = [F.shiftleft(F.col(high).cast("long"), 32).bitwiseOR(F.col(low).cast("long")).alias(high)
            for high, low in (("w1", "w2"), ("w3", "w4"), ("w5", "a"))]
    counted = map_batches(found.select(keys).sort("w1", "w3", "w5"), make, "ids array<int>, a long")
    return counted.groupBy("ids").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)


def _spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and ``a`` of phrases given as ``ids`` of ``words``."""
    parts = phrases.select("*", F.posexplode("ids").alias("place", "id")).join(
        words.select("id", "lang", F.col("phrase").alias("word")).hint("merge"), "id")
    placed = F.array_sort(F.collect_list(F.struct("place", "word")))
    return parts.groupBy("ids", "lang", "a").agg(placed.alias("placed")).select(
        "lang", F.array_join("placed.word", " ").alias("phrase"), "a")


def find_collocations(docs: DataFrame, min_count: int = 100, top: int = 2000,
                      shard_words: int = 4_000_000) -> DataFrame:
    """The ``top`` phrases per language whose words stand together more often than by chance:
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have 2 to 5 words, none across one of ``.,;:!?`` or a line end, with A-Z in lower
    case, and occur ``a >= min_count`` times. Cut in two parts that occur ``l`` and ``r`` times
    among the ``n`` words of the language, a phrase scores ``1000 * a * n / (l * r)``, rounded
    down; its lowest-scoring cut counts, of equal ones the first. A phrase that never occurs
    outside a longer one is left out. Null languages are ``und``; null texts have no words.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "collocations")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    shards = written(_build_shards(docs, shard_words).withColumn(
        "shard", F.monotonically_increasing_id()), "shards")
    counts = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "shard", "lang", (F.col("pos") + 1).alias("number"), F.col("col.words").alias("phrase"),
        F.col("col.counts").alias("a"))
    frequent = written(_frequent(counts, min_count), "frequent")
    words = written(frequent.select("id", "lang", "phrase", "a").distinct(), "words")
    in_shard = frequent.groupBy("shard").agg(
        F.collect_list(F.struct("number", "id")).alias("frequent"))
    # A merge join at every size: what is frequent grows with the corpus.
    shards = shards.select("shard", "numbers").join(
        written(in_shard, "frequent-in-shard").hint("merge"), "shard")

    found = written(_list_windows(shards), "windows")
    phrases = written(_spelled(_count_phrases(found, min_count), words), "phrases")
    totals = (spark.read.parquet(f"{folder}/shards")
              .select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y)
                      .alias("n")).groupBy("lang").agg(F.sum("n").alias("n")))
    counts = phrases.unionByName(words.drop("id"))
    return _best(_scored(_outside_longer(phrases), counts, totals), top)


def _outside_longer(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that always occur in a phrase that is one word longer."""
    words = F.split("phrase", " ")
    parts = F.array(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1))
    inside = (phrases.select("lang", "a", F.explode(parts).alias("part"))
              .groupBy("lang", F.array_join("part", " ").alias("phrase"))
              .agg(F.max("a").alias("longer")))
    return (phrases.join(inside, ["lang", "phrase"], "left")
            .where("longer is null or longer < a").drop("longer"))


def _scored(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with ``l``, ``r``, ``n`` and ``score`` of their lowest-scoring cut."""
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.select("*", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ")
                       .alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)),
                         ["lang", side])
    whole = "cast({} as decimal(19, 0))"
    score = F.expr(f"({whole.format('1000 * a')} * {whole.format('n')}) "
                   f"div ({whole.format('l')} * {whole.format('r')})")
    return (cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each language; first of parts of it, as one may hold most rows."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.hash("phrase"), F.lit(64))
    some = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return (scored.withColumn("rank", some).where(F.col("rank") <= top)
            .withColumn("rank", rank).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                    "score"))
