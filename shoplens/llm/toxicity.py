"""Toxicity scores from a small convolutional text classifier, trained in numpy.

The first letters of each word, which its inflected forms share, are hashed to a row of an
embedding table. Filters of several widths slide over the text, which is cut into segments of
similar length. Each filter keeps its strongest response in every segment (max pooling); a
logistic unit weighs the strongest of these and their mean, as one insult in a long text says
less than one in every paragraph. One embedding dimension starts as the log-odds of appearing
in toxic text, which gives the filters something to find from the first step. Models that leave out a part of the
examples score that part, which calibrates the scores to the true share of toxic texts. Each
language's threshold weighs missed toxic against lost clean texts among all labelled ones.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches, worker_object
from shoplens.llm.words import ALPHANUMERIC, WordHashes, split_words
from shoplens.session import fresh_dir

BUCKETS = 1 << 17
DIMENSIONS = 16
WIDTHS = (1, 2, 3)
FILTERS = 8
SEGMENT = 64  # words in a segment, at most
STEM = 5  # letters of a word that count
FOLDS = 4
LEVELS = 10_000  # scores are counted in steps of 1 / LEVELS to choose thresholds


class StemHashes(WordHashes):
    """Hash of the first ``STEM`` letters per word."""

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word.decode("utf-8", "replace")[:STEM].encode())
        self[word] = value
        return value


def word_rows(hashes: StemHashes, text: str | None) -> np.ndarray:
    """Embedding rows of the words of ``text``, padded to segments of equal length, and enough
    padding behind them for the widest filter."""
    rows = hashes.of(split_words(text, ALPHANUMERIC)) % np.uint64(BUCKETS)
    parts = max(1, -(-len(rows) // SEGMENT))
    padded = np.full(max(1, -(-len(rows) // parts)) * parts + max(WIDTHS) - 1, BUCKETS, np.int32)
    padded[:len(rows)] = rows
    return padded


def in_segments(values: np.ndarray, columns: int = FILTERS) -> np.ndarray:
    """Values at each word as (segment, word, column)."""
    return values.reshape(-(-len(values) // SEGMENT), -1, columns)


def summary(pooled: np.ndarray) -> np.ndarray:
    """What the logistic unit gets of the filters' strongest responses per segment."""
    return np.concatenate((pooled.max(axis=0), pooled.mean(axis=0)))


@dataclass
class ToxicityModel:
    words: np.ndarray  # one row per bucket; the last one, all zero, is padding
    filters: list[np.ndarray]  # per width: (position, dimension, filter)
    weights: np.ndarray
    bias: float = 0.0
    scale: float = 1.0  # calibration of the logit
    shift: float = 0.0
    thresholds: dict[str, float] | None = None
    threshold: float = 0.5

    def responses(self) -> list[np.ndarray]:
        """Per filter position, what each bucket adds to the filters there."""
        return [self.words @ part for kernel in self.filters for part in kernel]

    @staticmethod
    def pool(responses: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
        """The :func:`summary` of the strongest response of every filter in every segment."""
        best, at, count = [], 0, len(rows) - max(WIDTHS) + 1
        for width in WIDTHS:
            total = responses[at][rows[:count]]
            for i in range(1, width):
                total += responses[at + i][rows[i:count + i]]
            best.append(in_segments(total).max(axis=1))
            at += width
        return summary(np.maximum(np.concatenate(best, axis=1), 0))

    def logit(self, pooled: np.ndarray) -> np.ndarray:
        return self.scale * (pooled @ self.weights + self.bias) + self.shift


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def initial_model(texts: list[np.ndarray], toxic: np.ndarray, random) -> ToxicityModel:
    # The share of a text's segments that hold a word, added up over the texts of each class.
    seen = np.zeros((2, BUCKETS + 1))
    for rows, label in zip(texts, toxic):
        parts = in_segments(rows[:1 - max(WIDTHS)], 1)[:, :, 0]
        for part in parts:
            seen[int(label), np.unique(part)] += 1 / len(parts)
    odds = np.log((seen[1] + 0.3) / (toxic.sum() + 2)) - np.log((seen[0] + 0.3) / ((1 - toxic).sum() + 2))
    # A word never seen says nothing, whatever the sizes of the two classes.
    odds[seen.sum(axis=0) == 0] = 0
    words = random.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    words[:, 0] = odds
    words[BUCKETS] = 0
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for width, kernel in zip(WIDTHS, filters):
        kernel[:, 0] += 1 / width
    weights = np.full(2 * len(WIDTHS) * FILTERS, 0.05, np.float32)
    return ToxicityModel(words, filters, weights, -2.0)


def fit(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 2, batch: int = 32,
        rate: float = 0.02, seed: int = 1) -> ToxicityModel:
    """Train on ``texts`` (see :func:`word_rows`) with AdaGrad."""
    random = np.random.default_rng(seed)
    model = initial_model(texts, toxic, random)
    squares = [np.full_like(x, 1e-2) for x in (model.words, *model.filters, model.weights)]
    square_bias = 1e-2
    for _ in range(epochs if texts else 0):
        for chosen in np.array_split(random.permutation(len(texts)), -(-len(texts) // batch)):
            inputs, strongest, found = [], [], []
            for rows in (texts[i] for i in chosen):
                vectors, count = model.words[rows], len(rows) - max(WIDTHS) + 1
                best, where = [], []
                for width, kernel in zip(WIDTHS, model.filters):
                    out = in_segments(sum(vectors[j:count + j] @ kernel[j] for j in range(width)))
                    at = out.argmax(axis=1)
                    best.append(np.take_along_axis(out, at[:, None], axis=1)[:, 0])
                    where.append(at + np.arange(len(out))[:, None] * out.shape[1])
                best, where = np.concatenate(best, axis=1), np.concatenate(where, axis=1)
                inputs.append(summary(np.maximum(best, 0)))
                strongest.append((best > 0) * np.stack((best == best.max(axis=0),
                                                        np.full(best.shape, 1 / len(best)))))
                found.append(rows[where[:, :, None] + np.arange(max(WIDTHS))])
            pooled = np.array(inputs)
            error = (sigmoid(pooled @ model.weights + model.bias) - toxic[chosen]) / len(chosen)
            # How much each segment's strongest response adds to the error, per filter.
            back = np.concatenate([e * (model.weights.reshape(2, 1, -1) * s).sum(axis=0)
                                   for e, s in zip(error, strongest)])
            found = np.concatenate(found)
            steps = [np.zeros_like(k) for k in model.filters]
            changes, changed = [], []
            for k, (width, kernel) in enumerate(zip(WIDTHS, model.filters)):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for j in range(width):
                    rows = found[:, own, j]
                    steps[k][j] = np.einsum("nf,nfd->df", back[:, own], model.words[rows])
                    changes.append((back[:, own, None] * kernel[j].T).reshape(-1, DIMENSIONS))
                    changed.append(rows.reshape(-1))
            changed = np.concatenate(changed)
            order = np.argsort(changed, kind="stable")
            rows, starts = np.unique(changed[order], return_index=True)
            step = np.add.reduceat(np.concatenate(changes)[order], starts)
            step[rows == BUCKETS] = 0
            squares[0][rows] += step ** 2
            model.words[rows] -= rate * step / np.sqrt(squares[0][rows])
            for value, gradient, square in zip([*model.filters, model.weights],
                                               [*steps, error @ pooled], squares[1:]):
                square += gradient ** 2
                value -= rate * gradient / np.sqrt(square)
            square_bias += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(square_bias)
    return model


def calibrate(model: ToxicityModel, raw: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
    """Set the model's calibration from responses to texts not trained on. ``weight`` undoes
    the sampling of the classes and says how much a text of each matters."""
    both = np.array([1.0, 0.0])
    for _ in range(50):
        chance = sigmoid(both[0] * raw + both[1])
        inputs = np.stack((raw, np.ones_like(raw)))
        slope = inputs @ (weight * (chance - toxic)) + 1e-3 * (both - [1, 0])
        curve = (inputs * (weight * chance * (1 - chance))) @ inputs.T + 1e-3 * np.eye(2)
        both -= np.clip(np.linalg.solve(curve, slope), -1, 1)
    model.scale, model.shift = map(float, both)


def cross_fit(texts: list[np.ndarray], toxic: np.ndarray,
              weight: np.ndarray) -> tuple[ToxicityModel, np.ndarray]:
    """A model trained without the first fold of ``texts``, and for every text the score of a
    model trained without its fold. All models learn from equally many texts and are
    calibrated on the fold they lack, so that their scores compare."""
    fold, scores, first = np.arange(len(texts)) % FOLDS, np.zeros(len(texts)), None
    for k in range(min(FOLDS, len(texts))):
        out = fold == k
        model = fit([t for t, o in zip(texts, out) if not o], toxic[~out])
        responses = model.responses()
        pooled = np.array([model.pool(responses, t) for t, o in zip(texts, out) if o])
        calibrate(model, pooled @ model.weights + model.bias, toxic[out], weight[out])
        scores[out] = sigmoid(model.logit(pooled))
        first = first or model
    return first or fit([], toxic), scores


def best_threshold(counts: Counter, clean_per_toxic: float) -> float | None:
    """The score above which texts are best dropped if a missed toxic text weighs as much as
    ``clean_per_toxic`` lost clean ones; of equally good ones the highest. ``counts`` has the
    texts per (level, toxic); None unless there are both toxic and clean ones."""
    levels = sorted({level for level, _ in counts})
    clean, toxic = (np.array([0] + [counts[level, k] for level in levels]) for k in (0, 1))
    if not clean.any() or not toxic.any():
        return None
    # Entry i: the texts of the first i levels pass.
    cost = clean_per_toxic * np.cumsum(toxic) + clean.sum() - np.cumsum(clean)
    passing = int(np.flatnonzero(cost == cost.min())[-1])
    return (levels[passing - 1] + 0.5 if passing else levels[0] - 0.5) / LEVELS


def set_thresholds(model: ToxicityModel, counts: Counter, clean_per_toxic: float) -> None:
    """Set the thresholds from the number of texts per (language, level, toxic). Languages
    without toxic or without clean texts use the threshold of all languages together."""
    every, by_language = Counter(), defaultdict(Counter)
    for (lang, level, toxic), count in counts.items():
        every[level, toxic] += count
        if lang is not None:
            by_language[lang][level, toxic] += count
    common = best_threshold(every, clean_per_toxic)
    model.threshold = 0.5 if common is None else common
    found = {lang: best_threshold(own, clean_per_toxic) for lang, own in by_language.items()}
    model.thresholds = {lang: value for lang, value in found.items() if value is not None}


def train_and_score(docs: DataFrame, labels: DataFrame, documents_per_class: int = 3000,
                    clean_per_toxic: float = 2,
                    keep_text: bool = True) -> tuple[ToxicityModel, DataFrame]:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``) with ``labels`` (``doc_id``,
    ``toxic``), and score all of ``docs``: a written table with each document as the struct
    ``doc``, without its text unless ``keep_text``, and its ``score``. Rows with a null label
    are ignored.

    The classifier learns from about ``documents_per_class`` labelled documents of each class,
    all if there are fewer, chosen by a hash of the id; only their word numbers reach the
    driver. The thresholds come from all labelled documents, each scored by a model that was
    not trained on it; a missed toxic one weighs as much as ``clean_per_toxic`` lost clean ones.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = {k: min(1.0, documents_per_class / counts[k]) if counts.get(k) else 1.0 for k in (0, 1)}
    limit = F.when(F.col("toxic") == 1, int(2**31 * share[1])).otherwise(int(2**31 * share[0]))
    in_sample = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) < limit
    # Bounded by documents_per_class, so it may be broadcast.
    chosen = F.broadcast(labels.where(in_sample))

    def make():
        hashes = worker_object(("stem hashes",), StemHashes)
        return lambda batch: {name: batch.column(name) for name in ("doc_id", "toxic", "lang")} | {
            "rows": [word_rows(hashes, t.as_py()).tobytes() for t in batch.column("text")]}

    sample = map_batches(
        docs.select("doc_id", "text", "lang").join(chosen, "doc_id").select(
            F.col("doc_id").cast("string"), F.col("toxic").cast("int"), "lang", "text"),
        make, "doc_id string, toxic int, lang string, rows binary").collect()
    sample.sort(key=lambda r: (r["doc_id"], bytes(r["rows"])))
    texts = [np.frombuffer(r["rows"], np.int32) for r in sample]
    toxic = np.array([r["toxic"] for r in sample], float)
    weight = np.where(toxic == 1, clean_per_toxic / share[1], 1 / share[0])
    model, scores = cross_fit(texts, toxic, weight)
    levels = np.rint(LEVELS * scores).astype(int).tolist()
    counts = Counter((r["lang"], level, r["toxic"]) for r, level in zip(sample, levels))
    folder = fresh_dir(docs.sparkSession, "toxicity-scores")
    kept = [F.col(f"`{c}`") for c in docs.columns if keep_text or c != "text"]
    score_documents(docs, model, F.struct(*kept).alias("doc")).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    level = F.rint(LEVELS * F.col("score")).cast("int").alias("level")
    others = (scored.select("doc.doc_id", "doc.lang", level)
              .join(labels.where(~in_sample), "doc_id")
              .groupBy("lang", "level", F.col("toxic").cast("int").alias("toxic")).count())
    for r in others.collect():
        counts[r["lang"], r["level"], r["toxic"]] += r["count"]
    set_thresholds(model, counts, clean_per_toxic)
    return model, scored


def train(docs: DataFrame, labels: DataFrame, **options) -> ToxicityModel:
    """The model of :func:`train_and_score` alone."""
    return train_and_score(docs, labels, keep_text=False, **options)[0]


def score_documents(docs: DataFrame, model: ToxicityModel, *keep: str | Column) -> DataFrame:
    """Columns ``keep`` of every document and ``score``, the chance that its ``text`` is toxic.
    Null and empty texts get the score of a text in which no filter finds anything. A kept
    column named ``score`` makes way for it."""
    kept = docs.select(F.col("text").alias("_text"), *keep)
    kept = kept.select("_text", *[c for c in kept.columns[1:] if c != "score"])
    names = kept.columns[1:]

    def make():
        hashes = worker_object(("stem hashes",), StemHashes)
        responses = model.responses()

        def apply(batch):
            pooled = [model.pool(responses, word_rows(hashes, t.as_py()))
                      for t in batch.column("_text")]
            scores = sigmoid(model.logit(np.array(pooled))) if pooled else []
            return {name: batch.column(name) for name in names} | {"score": scores}

        return apply

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema
                       if f.name != "_text")
    return map_batches(kept, make, f"{fields}, score double")


def is_toxic(model: ToxicityModel, score: str = "score", lang: str = "lang") -> Column:
    """True where a score exceeds the threshold of the document's language."""
    known = model.thresholds or {}
    limit = F.lit(model.threshold)
    for language, value in known.items():
        limit = F.when(F.col(lang) == language, value).otherwise(limit)
    return F.col(score) > limit
