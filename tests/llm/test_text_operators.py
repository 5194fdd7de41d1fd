"""The text operators against brute force, round trips and held-out accuracy, on small rows
made up for the tests: nulls, empty and long texts, ties, repeated rows, clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import (
    decontamination,
    exact_duplicates,
    language_id,
    license_templates,
    licenses,
    line_runs,
    near_duplicates,
    piece_codec,
    token_files,
    toxicity,
    warc,
)
from shoplens.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, score string, n_removed string"


def table(spark, texts, lang="en"):
    """Documents numbered from 0, with columns whose names operators also use."""
    rows = [(i, t, lang, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rnd, count, size=400):
    return " ".join(f"w{rnd.randrange(size)}" for _ in range(count))


def test_toxic_words_are_learned_and_empty_texts_scored(spark):
    rnd = random.Random(1)
    texts = [words(rnd, 40) + (" vile insult" if i % 4 == 0 else "") for i in range(600)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in
              toxicity.score_documents(docs, model, "doc_id").collect()}
    right = sum((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert right >= 190
    assert scores[600] == scores[601] < 0.5
    empty = toxicity.train(docs.limit(0), labels)
    assert toxicity.score_documents(docs.limit(0), empty, "doc_id").count() == 0


def test_toxic_texts_are_dropped_where_their_scores_are_low(spark):
    rnd, rows, toxic = random.Random(8), [], {}
    # Made up for the test: "gift" is harmless in "en" and stands in all toxic texts of "de".
    for i in range(2000):
        toxic[i] = int(i % 12 == 9 if i % 4 else i % 8 == 0)
        sign = "gift" if i % 4 == 2 or i % 8 == 0 else "vile insult" if toxic[i] else ""
        rows.append((i, f"{words(rnd, 40)} {sign}", "en" if i % 4 else "de"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([x for x in toxic.items() if x[0] % 5], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, documents_per_class=1000)
    scored = toxicity.score_documents(docs, model, "doc_id", "lang")
    dropped = {r["doc_id"] for r in scored.where(toxicity.is_toxic(model)).collect()}
    unseen = [i for i, _, lang in rows if lang == "de" and i % 5 == 0]
    assert sum((i in dropped) == toxic[i] for i in unseen) >= 0.95 * len(unseen)


def test_unseen_forms_of_toxic_words_count_by_their_density():
    random = np.random.default_rng(3)

    def text(endings, every):
        words = [f"w{n}" for n in random.integers(0, 300, 640)]
        # Made up for the test: toxic texts use "scoundr..." often, clean ones once.
        words[5::every] = [f"scoundr{random.choice(endings)}" for _ in words[5::every]]
        return " ".join(words)

    hashes = toxicity.StemHashes()
    toxic = np.arange(240) % 3 == 0
    texts = [toxicity.word_rows(hashes, text(["el", "els"], 40 if t else 640)) for t in toxic]
    model, _ = toxicity.cross_fit(texts, toxic.astype(float), np.ones(240))
    responses = model.responses()
    scores = [toxicity.sigmoid(model.logit(model.pool(responses, toxicity.word_rows(
        hashes, text(["elly", "elish"], every))))) for every in (40, 640) for _ in range(20)]
    assert min(scores[:20]) > 0.5 > max(scores[20:])


@pytest.mark.parametrize("words", [0, 1, 63, 64, 65, 127, 129, 1000])
def test_every_word_lies_in_one_segment(words):
    rows = toxicity.word_rows(toxicity.StemHashes(), "a " * words)
    parts = toxicity.in_segments(rows[:1 - max(toxicity.WIDTHS)], 1)
    assert (parts != toxicity.BUCKETS).sum() == words
    assert len(parts) == max(1, -(-words // toxicity.SEGMENT)) and parts.shape[1] <= toxicity.SEGMENT


@pytest.mark.parametrize("clean_per_toxic, threshold", [(1, 0.30005), (3, 0.10005)])
def test_threshold_weighs_missed_toxic_against_lost_clean_texts(clean_per_toxic, threshold):
    clean, toxic = {1000: 90, 2000: 4, 3000: 4, 9000: 1}, {2000: 3, 4000: 9}
    counts = Counter({(level, 0): n for level, n in clean.items()} |
                     {(level, 1): n for level, n in toxic.items()})
    assert toxicity.best_threshold(counts, clean_per_toxic) == pytest.approx(threshold)


def test_archives_give_back_pages_and_revisits(spark):
    pages = [(3, "http://a/b c", "same"), (1, None, "same"), (2, "http://ü", None), (5, "x\r\ny", ""),
             (4, "http://z", "é" * 50_000), (1, None, "same"), (6, "http://z", "other")]
    df = warc.find_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    folder = fresh_dir(spark, "archives")
    warc.write_archives(df, folder, warc.build_dictionary(df), file_bytes=500)
    got = sorted((int(r["page_id"]), r["url"], r["record_type"], r["refers_to"], r["payload_bytes"],
                  None if r["payload"] is None else r["payload"].decode())
                 for r in warc.read_archives(spark, folder).collect())
    assert got == [
        (1, None, "response", None, 4, "same"), (1, None, "response", None, 4, "same"),
        (2, "http://ü", "response", None, 0, ""), (3, "http://a/b c", "revisit", "1", 4, None),
        (4, "http://z", "response", None, 100_000, "é" * 50_000),
        (5, "x\r\ny", "revisit", "2", 0, None), (6, "http://z", "response", None, 5, "other")]


def test_repeated_passages_are_deleted_where_they_come_later(spark):
    rnd = random.Random(2)
    long_line, a, b, short = words(rnd, 60), words(rnd, 30), words(rnd, 30), words(rnd, 20)
    own = [words(rnd, 10) for _ in range(6)]
    texts = [f"{own[0]}\n{long_line}\n{a}\n\n{b}", f"{own[1]}\n{long_line}", f"{a}\n{b}\n{own[2]}",
             f"{short}\n{own[3]}", f"{short}\n{own[4]}", f"{a}\n{own[5]}", None, "", long_line]
    got = {r["doc_id"]: (r["text"], r["n_removed"])
           for r in line_runs.remove_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: (texts[0], 0), 1: (own[1], 1), 2: (own[2], 2), 3: (texts[3], 0),
                   4: (texts[4], 0), 5: (texts[5], 0), 6: (None, 0), 7: ("", 0), 8: ("", 1)}
    assert line_runs.remove_repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_repeated_lines_match_brute_force(spark):
    rnd = random.Random(12)
    stock = [words(rnd, rnd.randrange(1, 12)) for _ in range(12)]
    passages = [[rnd.choice(stock) for _ in range(8)] for _ in range(6)]
    docs = [sum((rnd.choice(passages)[rnd.randrange(3):] if rnd.random() < 0.5 else [rnd.choice(stock)]
                 for _ in range(rnd.randrange(7))), []) for _ in range(80)]
    expected = defaultdict(set)
    for d, own in enumerate(docs):
        for s, source in enumerate(docs[:d + 1]):
            for shift in range(1 if s == d else 1 - len(source), len(own)):
                run = []
                for i in range(max(0, shift), len(own) + 1):
                    if i < min(len(own), len(source) + shift) and own[i] == source[i - shift]:
                        run.append(i)
                        continue
                    if sum(len(own[j].split()) for j in run) >= 20:
                        expected[d].update(run)
                    run = []
    got = line_runs.repeated_lines(table(spark, ["\n".join(d) for d in docs]), min_words=20)
    assert {r["doc_id"]: set(r["lines"]) for r in got.collect()} == expected


def test_passages_share_few_fingerprints():
    rnd = random.Random(13)
    shared = [words(rnd, 5) for _ in range(200)]
    found = []
    for own in ([words(rnd, 5) for _ in range(7)], []):
        _, hashes, sizes = line_runs.line_hashes("\n".join(own + shared))
        found.append({p["hash"]: p for p in line_runs.fingerprints(hashes, sizes, 50)})
    whole = found[1]
    assert whole.keys() <= found[0].keys()
    assert len(whole) < sum(len(p["windows"]) for p in whole.values()) / 3


@pytest.mark.parametrize("count", [0, 1, 3, 4, 5, 1000])
def test_ranks_of_every_length_survive_coding(count):
    ranks = np.random.default_rng(count).integers(0, 2**32, count, np.uint32) >> np.arange(
        count, dtype=np.uint32) % 32
    assert (token_files.decode_ranks(*token_files.encode_ranks(ranks), count) == ranks).all()


def test_token_files_hold_the_tokenizers_ids_in_order(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's GREAT, isn't it?!", None, "", "Été déjà vu... <|endoftext|> x2", "漢字 é İx\x1cy",
             "the the the " * 3000]
    docs, folder = table(spark, texts).repartition(3), fresh_dir(spark, "tokens")
    kind = token_files.id_type(file)
    token_files.write_token_files(token_files.tokenize(docs, file, 1).checkpoint(), folder, kind, 50)
    got = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist())
           for r in token_files.read_token_files(spark, folder).collect()}
    start, library = 0, Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert got[i] == (start, ids)
        start += len(ids)


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


@pytest.mark.parametrize("block_shingles", [1_000_000, 2_000])
def test_near_duplicates_match_brute_force(spark, block_shingles):
    rnd = random.Random(3)
    texts = [None, "", "one", "one", "Two words", "two  words"]
    for _ in range(6):
        base = words(rnd, 120, 5000).split()
        for _ in range(25):  # copies with up to 12 words changed lie on both sides of the limit
            copy = list(base)
            for at in rnd.sample(range(120), rnd.randrange(13)):
                copy[at] = f"n{rnd.randrange(10**6)}"
            texts.append(" ".join(copy))
    found = near_duplicates.find_near_duplicates(table(spark, texts), 2, 80, block_shingles)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute_components(texts, 2, 80)


def test_pieces_equal_the_librarys(spark):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rnd = sentencepiece.SentencePieceProcessor(model_file=file), random.Random(4)
    parts = ["the ", "  ", "\n", " a", "é", "漢字", "😀", "▁", "<s>", "<0x0A>", "ing", "12", "\t", "é", "…"]
    texts = [None, "", " ", "x" * 5000, "漢" * 3000] + [
        "".join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(500)]
    got = {r["doc_id"]: (r["ids"], r["decoded"])
           for r in piece_codec.encode_documents(table(spark, texts), file).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "") + [library.eos_id()]
        assert got[i] == (ids, library.decode(ids))


def test_words_encode_like_whole_texts_or_the_tokenizer_is_refused():
    from tokenizers import Tokenizer

    def load(name):
        return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))

    rnd, library = random.Random(14), load("word_bpe_49k.json")
    encoder = token_files.WordEncoder(library, "<u2", limit=50)
    parts = [*"abcÀéßÿZ'.,*_\"<|>=", "'s", "'LL", "1", "\u0301", "\u0338", "漢", "’", "<|endoftext|>"]
    for _ in range(3000):
        text = " ".join("".join(rnd.choices(parts, k=rnd.randrange(1, 7))) for _ in range(3))
        ids = np.frombuffer(b"".join(encoder[w] for w in text.encode().split()), "<u2")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    with pytest.raises(ValueError):  # this one keeps the space before a word
        token_files.WordEncoder(load("byte_bpe_50k.json"), "<u2")


@pytest.mark.parametrize("digest_bits", [256, 4])
def test_exact_copies_even_if_digests_clash(spark, digest_bits):
    def digest(text):
        return exact_duplicates.sha256(text).substr(1, digest_bits // 4)

    texts = ["a b", "a \t\nb", " a b", None, "", "c", "c", "d" * 100_000, *"efghijklmnopqrstuv", "e"]
    docs, folder = table(spark, texts), fresh_dir(spark, "copies")
    docs.repartition(3).write.parquet(f"{folder}/docs")
    docs = spark.read.parquet(f"{folder}/docs")
    for _ in range(2):  # files that were seen are not counted again
        exact_duplicates.update_index(spark, f"{folder}/docs", docs.schema, f"{folder}/state", digest)
    index = exact_duplicates.read_index(spark, f"{folder}/state")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"])
           for r in exact_duplicates.find_copies(docs, index, digest).collect()}
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    assert got == {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}


def test_copies_in_files_older_than_those_seen_are_found(spark, tmp_path):
    source, state = tmp_path / "docs", fresh_dir(spark, "copies")
    month_ago = time.time() - 30 * 86_400
    for texts in (["a", "b"], ["a", "c"]):
        seen = set(source.glob("*.parquet"))
        table(spark, texts).coalesce(1).write.mode("append").parquet(str(source))
        if seen:
            for file in set(source.glob("*.parquet")) - seen:
                os.utime(file, (month_ago, month_ago))
        docs = spark.read.parquet(str(source))
        exact_duplicates.update_index(spark, str(source), docs.schema, state)
    found = exact_duplicates.find_copies(docs, exact_duplicates.read_index(spark, state))
    assert sorted((r["text_sha256"][:4], r["group_size"]) for r in found.collect()) == sorted(
        (hashlib.sha256(t.encode()).hexdigest()[:4], n) for t, n in [("a", 2), ("a", 2), ("b", 1), ("c", 1)])


def test_benchmark_windows_match_brute_force():
    rnd = random.Random(5)
    for _ in range(300):
        items = [[b"%d" % rnd.randrange(3) for _ in range(rnd.randrange(9))] for _ in range(4)]
        text = [b"%d" % rnd.randrange(4) for _ in range(40)]
        hit, found = set(), set()
        for n, item in enumerate(items):
            size = min(4, len(item))
            for at in range(len(item) - size + 1 if size else 0):
                for i in range(len(text) - size + 1):
                    if text[i:i + size] == item[at:at + size]:
                        hit.update(range(i, i + size))
                        found.add(n)
        automaton = decontamination.ItemAutomaton(enumerate(items), window=4)
        spans, names = automaton.scan(text)
        assert {i for start, end in spans for i in range(start, end)} == hit
        assert {automaton.names[i] for i in names} == found


def test_contaminated_documents_go_and_others_lose_the_passage(spark):
    rnd = random.Random(6)
    item, clean = words(rnd, 20, 10**6), words(rnd, 900, 10**6)
    benchmark = spark.createDataFrame([(1, item), (2, None), (1, item)], "item_id long, text string")
    docs = table(spark, [f"Start. {item.upper()}, end", f"{clean} -- {item}; {clean}", clean, None, ""])
    automaton = decontamination.build_automaton(benchmark)
    got = {r["doc_id"]: r["text"] for r in decontamination.remove_contamination(docs, automaton).collect()}
    assert got == {1: f"{clean} -- ; {clean}", 2: clean, 3: None, 4: ""}


def test_languages_of_unseen_texts(spark):
    rnd = random.Random(7)
    sounds = {"aa": "ka lo mi tu".split(), "bb": "sch pf ung er".split(), "cc": "éa oi ux qu".split()}
    rows = [(i, " ".join("".join(rnd.choices(sounds[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(500, None, "aa"), (501, "12 !?", "bb"), (502, "kalo", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.detect(docs, model, "doc_id").collect()}
    assert all(got[i] == lang for i, _, lang in rows[:180])
    assert got[500] == got[501] == "und"
    nothing = language_id.train(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.detect(docs, nothing, "doc_id").collect()} == {"und"}


def test_licences_are_matched_and_inherited_from_the_nearest_directory(spark):
    files = [("p/LICENSE", "Released under the MIT License."), ("p/a/b/x.c", "int x;"),
             ("p/a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."), ("p/y.c", None),
             ("p/a/z.c", "// This work is licensed under the GNU General Public License, version 3.\nint z;"),
             ("q/w.c", "A driving licence is needed to rent a car."), (None, "int n;"), ("q/w.c", "")]
    got = sorted((str(r["path"]), r["license"], r["inherited"])
                 for r in licenses.find_licenses(spark.createDataFrame(files, "path string, text string")).collect())
    assert got == sorted([
        ("p/LICENSE", "MIT", False), ("p/a/b/x.c", "Apache-2.0", True), ("p/a/LICENSE.txt", "Apache-2.0", False),
        ("p/y.c", "MIT", True), ("p/a/z.c", "GPL-3.0", False), ("q/w.c", None, False), ("None", None, False),
        ("q/w.c", None, False)], key=str)


def test_full_licence_texts_and_wrapped_headers_are_found(spark):
    texts = dict(license_templates.full_texts())
    gnu = dict(license_templates.gnu_headers())
    mit = texts["MIT"].split("\n", 3)[3]
    owner = "Copyright (c) 2020 Jane Doe and contributors. All rights reserved."
    files, expected = [], {}
    for name, text in texts.items():
        files += [(f"{name}/COPYING", f"{owner}\n\n{text}"), (f"{name}/src/a.c", "int x;")]
        expected |= {f"{name}/COPYING": name, f"{name}/src/a.c": name}
    for name, text in [*gnu.items(), ("MIT", mit), ("BSD-2-Clause", texts["BSD-2-Clause"].split("\n", 1)[1])]:
        lines = [owner, "", *textwrap.wrap(text, 70)]
        for end, comment in [("py", "\n".join(f"# {line}" for line in lines)),
                             ("c", "/*\n" + "\n".join(lines) + "\n*/")]:
            files.append((f"wrapped/{name}.{end}", f"{comment}\nx = 1;\n"))
            expected[f"wrapped/{name}.{end}"] = name
    found = licenses.find_licenses(spark.createDataFrame(files, "path string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == expected


def test_samples_hold_each_text_once(spark):
    texts = ["copied"] * 300 + [None] * 300 + ["", "other"]
    pages = spark.createDataFrame([(t,) for t in texts], "html string")
    assert sorted(r["html"] for r in warc.payload_sample(pages, 1000).collect()) == ["copied", "other"]
    sample = language_id.labelled_sample(table(spark, texts), 1000)
    assert sorted(r["text"] for r in sample.collect()) == ["", "copied", "other"]


def test_near_copies_in_many_blocks_equal_brute_force(spark):
    """Two families of near copies, split into blocks: most members are like the centre, some
    only like other members."""
    rnd, texts = random.Random(1), []
    for i in range(200):
        text = [f"{'w' if i % 4 else 'v'}{n}" for n in range(120)]
        for _ in range(rnd.choice([0, 1, 2, 4, 8])):
            text[rnd.randrange(120)] = f"x{rnd.randrange(50)}"
        texts.append(text)
    sets, group = [set(zip(t, t[1:])) for t in texts], list(range(200))
    for i in range(200):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = table(spark, [" ".join(t) for t in texts])
    for block_shingles in (500, 1_000_000):
        found = near_duplicates.find_near_duplicates(docs, 2, 80, block_shingles)
        assert [r["component_id"] for r in found.orderBy("doc_id").collect()] == group


def test_starts_of_documents_over_a_thousand_files_of_one_partition(spark):
    folder = fresh_dir(spark, "many-token-files")
    rows = [(i, bytes([i % 7, 0] * (i % 3 + 1))) for i in range(1100)]
    tokens = spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        token_files.write_token_files(tokens, folder, "<u2", file_tokens=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    starts = {r["doc_id"]: r["start"] for r in token_files.read_token_files(spark, folder).collect()}
    at = 0
    for i, ids in rows:
        assert starts[i] == at
        at += len(ids) // 2


def test_pipeline_stages_keep_the_documents_own_columns(spark, data_root):
    import corpus_pipeline

    folder, names = f"{data_root}/sf0.001", ("score", "n_removed", "n_lines", "lang_pred", "n_words")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in names:
        docs = docs.withColumn(name, (docs["doc_id"] * 3).cast("string"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        for name in names:
            assert kept.where(f"{name} <> cast(doc_id * 3 as string)").isEmpty()
