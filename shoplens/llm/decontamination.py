"""Removing benchmark passages from training text.

All test items go into one suffix automaton over words. Training words stream through it;
after each word the automaton knows the longest passage ending there that occurs in some
item. Where that length reaches the window, the words are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches
from shoplens.llm.words import ALPHANUMERIC, split_words

WINDOW = 13


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, one sequence per test item.

    A window is ``window`` consecutive words of an item, or the whole item if it has fewer.
    """

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names: list[object] = []
        ends: list[set[int]] = [set()]
        whole: list[tuple[int, int, int]] = []
        for name, words in items:
            if not words:
                continue
            item, state = len(self.names), 0
            self.names.append(name)
            for word in words:
                token = self.vocabulary.setdefault(word, len(self.vocabulary))
                state = self._extend(state, token)
                ends.extend(set() for _ in range(len(self.length) - len(ends)))
                ends[state].add(item)
            if len(words) < window:
                whole.append((state, len(words), item))
        self.shortest = min([window, *(size for _, size, _ in whole)])
        order = sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True)
        # Items in which a state's longest string of at least `window` words ends.
        for state in order:
            if self.length[self.link[state]] >= window:
                ends[self.link[state]] |= ends[state]
        self.items = [tuple(e) if n >= window else () for e, n in zip(ends, self.length)]
        # Whole short items (length, item) that end each state's strings.
        self.short: list[tuple[tuple[int, int], ...]] = [()] * len(self.length)
        for state, size, item in whole:
            self.short[state] += ((size, item),)
        for state in reversed(order):
            self.short[state] += self.short[self.link[state]]

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(edges)
        return len(self.length) - 1

    def _clone(self, state: int, token: int, target: int) -> int:
        """Split off the strings of ``target`` that end a string of ``state`` plus token."""
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int) -> int:
        """The state of the current item after one more word."""
        target = self.next[last].get(token)
        if target is not None:
            fits = self.length[target] == self.length[last] + 1
            return target if fits else self._clone(last, token, target)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][token]
            fits = self.length[target] == self.length[last] + 1
            self.link[state] = target if fits else self._clone(last, token, target)
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit spans (first word, end) in order, merged, and the items found."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        if len(words) < self.shortest or not self.names:
            return spans, found
        known = self.vocabulary.get
        tokens = np.fromiter((known(w, -1) for w in words), np.int64, len(words))
        # Only stretches of item words that are long enough can hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], tokens >= 0, [False]))))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                self._scan_stretch(tokens[start:end].tolist(), start, spans, found)
        return spans, found

    def _scan_stretch(self, tokens, offset, spans, found) -> None:
        state = matched = 0
        for i, token in enumerate(tokens, offset + 1):
            while token not in self.next[state] and state:
                state = self.link[state]
                matched = self.length[state]
            if token not in self.next[state]:
                continue
            state = self.next[state][token]
            matched += 1
            hit = 0
            if matched >= self.window:
                hit, at = self.window, state
                while self.length[self.link[at]] >= self.window:
                    at = self.link[at]
                found.update(self.items[at])
            for size, item in self.short[state]:
                if size <= matched:
                    found.add(item)
                    hit = max(hit, size)
            if hit:
                start = i - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i))


def build_automaton(benchmark: DataFrame, window: int = WINDOW,
                    max_chars: int = 4_000_000) -> ItemAutomaton:
    """The automaton of ``benchmark`` (``item_id``, ``text``).

    It is sent to every task, so its size is checked first. A million characters take about
    220 MB in the driver and in every Python worker; more than ``max_chars`` of them raise an
    error. Split such a benchmark and scan once per part.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > max_chars:
        raise ValueError(f"the benchmark has {size} characters, over the limit of {max_chars}")
    rows = benchmark.select("item_id", "text").collect()
    return ItemAutomaton(((r["item_id"], split_words(r["text"], ALPHANUMERIC)) for r in rows),
                         window)


def scan_documents(docs: DataFrame, automaton: ItemAutomaton) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside item windows),
    ``items`` (sorted ids, as strings, of the items found) and ``spans`` (hit word ranges).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower
    case. Null and empty texts have no words; items without words are never found; items
    with the same id count once.
    """
    def make():
        def apply(batch):
            out = {name: [] for name in ("n_words", "n_hit", "items", "spans")}
            for text in batch.column("text"):
                words = split_words(text.as_py(), ALPHANUMERIC)
                spans, found = automaton.scan(words)
                out["n_words"].append(len(words))
                out["n_hit"].append(sum(end - start for start, end in spans))
                out["items"].append(sorted({str(automaton.names[i]) for i in found}))
                out["spans"].append([{"start": s, "end": e} for s, e in spans])
            return {"doc_id": batch.column("doc_id")} | out

        return apply

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), make,
                       f"doc_id {kind}, n_words long, n_hit long, items array<string>, "
                       "spans array<struct<start:int,end:int>>")


def is_contaminated(words_per_hit: int = 20) -> Column:
    """True where at least one in ``words_per_hit`` words of a scanned document is hit."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and the separators between them."""
    words = list(_WORD.finditer(text))
    pieces, at = [], 0
    for start, end in spans:
        pieces.append(text[at:words[start].start()])
        at = words[end - 1].end()
    return "".join([*pieces, text[at:]])


def remove_contamination(docs: DataFrame, automaton: ItemAutomaton,
                         words_per_hit: int = 20) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    Documents over the coverage limit (see :func:`is_contaminated`) are dropped; from the
    others every hit span is cut out of ``text``.
    """
    def make():
        def apply(batch):
            keep, cleaned = [], []
            for text in batch.column("text"):
                text = text.as_py()
                words = split_words(text, ALPHANUMERIC)
                spans, _ = automaton.scan(words)
                hit = sum(end - start for start, end in spans)
                keep.append(not hit or hit * words_per_hit < len(words))
                if keep[-1]:
                    cleaned.append(cut_words(text, spans) if spans else text)
            kept = batch.filter(pa.array(keep, pa.bool_()))
            return {name: kept.column(name) for name in kept.schema.names} | {"text": cleaned}

        return apply

    return map_batches(docs, make, docs.schema)
