"""Language identification with bitmask n-gram filters.

Every slot of one Bloom filter table holds a bitmask with one bit per language. A learned
n-gram sets the bits of its languages in each of its slots; looking an n-gram up is the AND
of its slots and returns all languages that contain it at once. A text's n-grams are
looked up together, the hits counted per language and corrected for the filter's known
rate of false positives. The language with the largest corrected share wins.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches
from shoplens.llm.words import mix

UNDETERMINED = "und"
NGRAM = 4
HASHES = 3
_ROLL = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F,
                                0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def letter_table() -> np.ndarray:
    """True for each code point that is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool,
                       sys.maxunicode + 1)


def ngram_hashes(text: str, letters: np.ndarray) -> np.ndarray:
    """Hashes of all n-grams of the lower-cased text, one separator kept between words;
    empty if the text has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letters[points]
    if not letter.any():
        return np.empty(0, np.uint64)
    points = np.where(letter, points, np.uint32(32))
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    points = np.concatenate(([32], points[keep], [32] * (NGRAM - 1))).astype(np.uint64)
    count = len(points) - NGRAM + 1
    total = points[:count] * _ROLL[0]
    for i in range(1, NGRAM):
        total += points[i:i + count] * _ROLL[i]
    return mix(total)


@dataclass
class LanguageFilter:
    """``table`` holds a language bitmask per slot; bit i stands for ``languages[i]``."""

    languages: list[str]
    table: np.ndarray

    def slots(self, hashes: np.ndarray) -> list[np.ndarray]:
        size = np.uint64(len(self.table) - 1)
        return [(hashes >> np.uint64(20 * i)) & size for i in range(HASHES)]

    def false_positive_rates(self) -> np.ndarray:
        """Per language, the chance that an n-gram it lacks still has its bit everywhere."""
        return np.array([np.mean((self.table >> self.table.dtype.type(i)) & 1 == 1) ** HASHES
                         for i in range(len(self.languages))])

    def shares(self, hashes: np.ndarray, rates: np.ndarray) -> np.ndarray:
        """Per language, the share of the n-grams that it contains, corrected."""
        first, *rest = self.slots(hashes)
        masks = self.table[first]
        for slots in rest:
            masks &= self.table[slots]
        hits = np.array([np.count_nonzero(masks & masks.dtype.type(1 << i))
                         for i in range(len(self.languages))])
        return np.clip((hits / len(hashes) - rates) / (1 - rates), 0, 1)


def labelled_sample(docs: DataFrame, documents_per_language: int) -> DataFrame:
    """About ``documents_per_language`` different labelled texts of each language, all if there are
    fewer, chosen by a hash of the text."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in
              labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not counts:
        return labelled.select("lang", "text")
    if len(counts) > 64:
        raise ValueError(f"{len(counts)} languages; a bitmask holds at most 64")
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, int(2**31 * min(1, documents_per_language / n)))])
    return labelled.where(F.pmod(F.xxhash64("text"), F.lit(2**31)) < share[F.col("lang")]
                          ).select("lang", "text").distinct()


def train(docs: DataFrame, documents_per_language: int = 1000, slots_log2: int = 20,
          keep_share: float = 0.2) -> LanguageFilter:
    """Learn a filter from ``docs`` (``text``, ``lang``); rows with either null are ignored.

    At most about ``documents_per_language`` texts of each language are used and brought
    to the driver. An n-gram counts for a language if at least two of its occurrences were
    seen there and its relative frequency is at least ``keep_share`` of the highest among
    all languages, so foreign words quoted in a text teach nothing.
    """
    letters, grams = letter_table(), {}
    for row in labelled_sample(docs, documents_per_language).toLocalIterator():
        grams.setdefault(row["lang"], []).append(ngram_hashes(row["text"], letters))
    languages = sorted(grams)
    kind = next(t for bits, t in ((8, np.uint8), (16, np.uint16), (32, np.uint32), (64, np.uint64))
                if len(languages) <= bits)
    model = LanguageFilter(languages, np.zeros(1 << slots_log2, kind))
    seen = [np.unique(np.concatenate(grams.pop(lang)), return_counts=True) for lang in languages]
    if not seen:
        return model
    every = np.unique(np.concatenate([values for values, _ in seen]))
    best = np.zeros(len(every))
    for values, counts in seen:
        at = np.searchsorted(every, values)
        best[at] = np.maximum(best[at], counts / max(1, counts.sum()))
    for i, (values, counts) in enumerate(seen):
        common = counts / max(1, counts.sum()) >= keep_share * best[np.searchsorted(every, values)]
        for slots in model.slots(values[common & (counts > 1)]):
            model.table[slots] |= kind(1 << i)
    return model


def detect(docs: DataFrame, model: LanguageFilter, *keep: str | Column) -> DataFrame:
    """The language of every ``text`` of ``docs``: columns ``keep``, ``lang_pred``, ``score``.

    The score is the winner's part of the sum of all languages' corrected shares. Texts
    that are null or have no letter, and all texts under an empty model, get ``und`` and 0;
    of equal shares the language first in alphabetical order wins. Kept columns named
    ``lang_pred`` or ``score`` make way for the result's.
    """
    kept = docs.select(F.col("text").alias("_text"), *keep)
    kept = kept.select("_text", *[c for c in kept.columns[1:] if c not in ("lang_pred", "score")])
    names = kept.columns[1:]

    def make():
        letters = letter_table()
        rates = model.false_positive_rates()

        def one(text: str | None) -> tuple[str, float]:
            hashes = ngram_hashes(text or "", letters)
            if not len(hashes) or not model.languages:
                return UNDETERMINED, 0.0
            shares = model.shares(hashes, rates)
            best = int(np.argmax(shares))
            return model.languages[best], float(shares[best] / max(shares.sum(), 1e-12))

        def apply(batch):
            found = [one(t.as_py()) for t in batch.column("_text")]
            return {name: batch.column(name) for name in names} | {
                "lang_pred": [lang for lang, _ in found], "score": [s for _, s in found]}

        return apply

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema
                       if f.name != "_text")
    return map_batches(kept, make, f"{fields}, lang_pred string, score double")
