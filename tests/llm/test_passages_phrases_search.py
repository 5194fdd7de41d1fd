"""Repeated passages, collocations and ranked search against brute force, on small rows made up
for the tests: nulls, empty and very long texts, ties, repeated rows and clashing columns."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoplens.llm import collocations, ranked_search, repeated_passages

SCHEMA = "doc_id long, text string, lang string, n_words string, _id string, score string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, texts, langs=("en",)):
    """Documents numbered from 0, with columns whose names operators also use."""
    rows = [(i, t, langs[i % len(langs)], "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(seed):
    """Few distinct words, so that runs also overlap and repeat by chance; copied passages in
    changing surroundings; white space of all kinds."""
    rnd = random.Random(seed)
    shared = [[f"s{rnd.randrange(30)}" for _ in range(rnd.randint(3, 60))] for _ in range(6)]
    texts = [None, "", " \t\n", "word", " é\x1cx \x0b", "same " * 70, "a b " * 900]
    for _ in range(60):
        words = []
        for _ in range(rnd.randint(0, 4)):
            words += [f"w{rnd.choice('ABcd')}{rnd.randrange(200)}" for _ in range(rnd.randint(0, 40))]
            passage = rnd.choice(shared)
            words += passage[rnd.randint(0, 3):len(passage) - rnd.randint(0, 3)]
        texts.append("".join(w + rnd.choice([" ", " ", "  ", "\n", "\t", ". ", ", "]) for w in words))
    return texts


@pytest.mark.parametrize("window", [1, 4, 12, 35])
def test_repeated_passages_equal_brute_force(spark, window):
    texts = made_up_texts(window)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in enumerate(texts)}
    seen = Counter(tuple(w[j:j + window]) for w in words.values() for j in range(len(w) - window + 1))
    want = {}
    for i, found in words.items():
        gone = [any(seen[tuple(found[j:j + window])] > 1 for j in range(
            max(0, at - window + 1), min(at, len(found) - window) + 1)) for at in range(len(found))]
        want[i] = (len(found), sum(gone), [w for w, g in zip(found, gone) if not g])
    cleaned = repeated_passages.remove_repeated_passages(table(spark, texts), window)
    rows = {r["doc_id"]: r for r in cleaned.collect()}
    assert {i: (r["n_words"], r["n_removed"], re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
            for i, r in rows.items()} == want
    assert all((r["_id"], r["score"], r["lang"]) == ("b", "c", "en") for r in rows.values())
    assert rows[0]["text"] is None and rows[2]["text"] == " \t\n"


def test_passages_of_repeated_rows_null_ids_and_empty_tables(spark):
    rnd = random.Random(4)
    once, twice = (" ".join(f"{p}{rnd.randrange(10**6)}" for _ in range(80)) for p in "xy")
    rows = [(1, once), (1, once), (2, twice), (None, "before " + twice), (2, "other text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(tuple(r) for r in repeated_passages.remove_repeated_passages(docs).collect())
    assert got == Counter({(1, once, 80, 0): 2, (2, "", 80, 80): 1, (None, "before ", 81, 80): 1,
                           (2, "other text", 2, 0): 1})
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_stretches_cover_all_edges_and_agree_between_copies():
    rnd = np.random.default_rng(1)
    passage = rnd.integers(0, 2**63, 300, np.uint64)
    found = []
    for before in (0, 17):
        words = np.concatenate((rnd.integers(0, 2**63, before, np.uint64), passage))
        groups, contents, first, count = repeated_passages.stretches(words, 35)
        assert first[0] == 0 and (first[1:] == (first + count)[:-1]).all()
        assert first[-1] + count[-1] == len(words) - 34
        found.append(set(zip(groups.tolist(), contents.tolist())))
    # Far fewer stretches than edges, and all inner ones are the same in both copies.
    assert len(found[0]) < 266 / 5 and len(found[0] - found[1]) <= 1


def phrase_counts(texts, langs):
    counts, totals = defaultdict(Counter), Counter()
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at:at + size])] += 1
    return counts, totals


@pytest.mark.parametrize("min_count, top, shard_words", [(3, 10_000, 150), (6, 12, 4_000_000)])
def test_collocations_equal_brute_force(spark, min_count, top, shard_words):
    texts, langs = made_up_texts(9), ("en", "de", None)
    counts, totals = phrase_counts(texts, langs)
    want = set()
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:j] for p, a in phrases.items() for i in range(len(p))
                  for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        scored = []
        for p in phrases.keys() - inside:
            score, cut = min((1000 * own[p] * totals[lang] // (own[p[:k]] * own[p[k:]]), k)
                             for k in range(1, len(p)))
            scored.append((-score, -own[p], " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            want.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    got = collocations.find_collocations(table(spark, texts, langs).repartition(3), min_count, top,
                                         shard_words)
    assert {tuple(r) for r in got.collect()} == want and len(want) > 20


def test_no_collocations_without_documents(spark):
    assert collocations.find_collocations(table(spark, [None, ""]).limit(0)).count() == 0
    assert collocations.find_collocations(table(spark, [None, "", "one two"])).count() == 0


def test_collocation_steps_grow_with_the_text(spark, monkeypatch, tmp_path):
    """Four times the text makes many more pairs common; what passes between steps must not grow
    by more pairs times more shards."""
    rnd = random.Random(2)
    texts = [" ".join(f"w{rnd.randrange(60)}" for _ in range(500)) for _ in range(128)]
    held = []
    for docs in (32, 128):
        folder = tmp_path / str(docs)
        monkeypatch.setattr(collocations, "fresh_dir", lambda *_, folder=folder: str(folder))
        found = collocations.find_collocations(table(spark, texts[:docs]), 12, shard_words=1000)
        assert found.count() > 0
        held.append({step.name: sum(
            group.column(i).num_values for part in step.glob("*.parquet")
            for file in [pq.ParquetFile(part).metadata] for group in map(file.row_group, range(
                file.num_row_groups)) for i in range(group.num_columns))
            for step in folder.iterdir()})
    # The phrases themselves are the result: as many as are common.
    assert all(held[1][step] < 5 * n for step, n in held[0].items() if step != "phrases"), held


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force_ranks(texts, items, top):
    docs = {i: Counter(terms_of(t)) for i, t in enumerate(texts) if terms_of(t)}
    total = sum(sum(d.values()) for d in docs.values())
    want = set()
    for item, terms in items.items():
        scored = []
        for i, found in docs.items():
            length, score = 10 + 90 * sum(found.values()) * len(docs) // total, 0
            for term in terms & found.keys():
                held = sum(term in d for d in docs.values())
                weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 8 * length))
            if score > 0:
                scored.append((-score, i))
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)}
    return want


@pytest.mark.parametrize("block_terms", [5, 5000])
def test_ranked_search_equals_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "CHUNK_CELLS", 2000)  # several chunks per task
    texts = made_up_texts(3)
    texts += texts[10:30]  # ties
    queries = [(1, "wA1 WA2, s3!"), (2, " ".join(filter(None, texts))[:3000]), (3, None), (4, "?"),
               (5, "s1 s1 s2"), (5, "S4"), (6, "unknown"), (5, "s1 s1 s2")]
    items = defaultdict(set)
    for item, text in queries:
        items[item] |= set(terms_of(text))
    got = ranked_search.rank_documents(
        table(spark, texts), spark.createDataFrame(queries, "item_id long, text string"),
        top=7, block_terms=block_terms)
    assert {tuple(r) for r in got.collect()} == brute_force_ranks(texts, items, 7)


def test_ranked_search_without_documents_or_items(spark):
    docs = table(spark, ["some text", None])
    items = spark.createDataFrame([(1, "some")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.rank_documents(docs, items).count() == 1
