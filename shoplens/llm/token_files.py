"""Token ids in compact binary files.

Ids are replaced by their frequency ranks, so common tokens get small numbers, and written
in one to four bytes each. The byte counts of four ranks share one control byte, kept apart
from the data: numpy decodes a whole file by looking the control bytes up in a table.

A file holds a header, the rank table, the ids and lengths of its documents, the control
bytes and the data bytes. Files in the order of the two numbers in their names (of the
partition, and of the file in it) hold the documents in ascending id order. A small index table
beside them has the number of ids before each file.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.arrow import map_batches, worker_object
from shoplens.llm.binary_files import read_files, write_files

MAGIC = b"TOKRANK1"
HEADER = "<8sQQQQ"  # magic; numbers of ranks, documents, tokens, data bytes
PUNCTUATION = punctuation.encode()
NULL_ID = np.iinfo(np.int64).min
# Bytes of each of the four ranks that a control byte describes, two bits for each.
LENGTHS = np.array([[(c >> 2 * i & 3) + 1 for i in range(4)] for c in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of 32-bit ranks."""
    ranks = np.ascontiguousarray(ranks, "<u4")
    code = (ranks > 0xFF).astype(np.uint8)
    code += ranks > 0xFFFF
    code += ranks > 0xFFFFFF
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) <= code[:, None]]
    fours = np.zeros((-(-len(code) // 4), 4), np.uint8)
    fours.reshape(-1)[:len(code)] = code
    return fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6, data


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ranks behind control and data bytes."""
    lengths = LENGTHS[control].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[starts].astype(np.uint32)
    for i in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > i)
        ranks[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return ranks


class WordEncoder(dict):
    """Ids of each white-space-delimited word, as bytes. About twice ``limit`` words are
    remembered, those not used for longest are forgotten first.

    For tokenizers that split at white space and drop it, a text's ids are those of its
    words in order. They must also cut letters off closing punctuation and normalise Latin
    letters one by one. Most new words then need no more than a lookup of their letters'
    normal forms and the merging itself; all others go through the whole tokenizer.
    A tokenizer that treats a sample text otherwise is refused.
    """

    SAMPLE = "Two  naïve WORDS,\tÉté?! \"quoted\" (it's) 3.5%%\nword*** end... a_b word"

    def __init__(self, tokenizer, kind: str, limit: int = 200_000):
        super().__init__()
        self.tokenizer, self.limit, self.older, self.pieces = tokenizer, limit, {}, {}
        self.code = "H" if kind == "<u2" else "I"
        self.merge = tokenizer.model.tokenize
        self.letters = {c: self._normal(chr(c)) for c in range(256) if chr(c).isalpha()}
        letters = ascii_letters.encode()
        self.ascii = bytes.maketrans(letters, letters.decode().translate(self.letters).encode())
        if b"".join(self[w] for w in self.SAMPLE.encode().split()) != self._encode(self.SAMPLE):
            raise ValueError("the tokenizer doesn't encode texts word by word")

    def _normal(self, letter: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        if self.tokenizer.pre_tokenizer is None:
            return normal
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = ids = self.older.get(word) or self._ids(word)
        return ids

    def _ids(self, word: bytes) -> bytes:
        body = word.rstrip(PUNCTUATION)
        if body.isalpha():  # of bytes: ASCII letters only
            piece = body.translate(self.ascii).decode()
        else:
            text = body.decode("utf-8", "replace")
            if not text.isalpha() or max(text) > "ÿ":
                return self._encode(word.decode("utf-8", "replace"))
            piece = text.translate(self.letters)
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) >= 2 * self.limit:
                self.pieces.clear()
            merged = [token.id for token in self.merge(piece)]
            ids = self.pieces[piece] = array(self.code, merged).tobytes()
        return ids if len(body) == len(word) else ids + self[word[len(body):]]

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array(self.code, ids).tobytes()


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian, 2 bytes each if the vocabulary allows, else 4)
    of every whole ``text``, closed by ``end_id``. Null counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = id_type(tokenizer_file)

    def make():
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = worker_object(("tokens", hash(definition)),
                              lambda: WordEncoder(Tokenizer.from_str(definition), kind))
        end = np.array([end_id], kind).tobytes()

        def apply(batch):
            return {"doc_id": batch.column("doc_id"), "ids": [
                b"".join(map(words.__getitem__, (text.as_py() or "").encode().split())) + end
                for text in batch.column("text")]}

        return apply

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), make,
                       "doc_id long, ids binary")


def id_type(tokenizer_file: str) -> str:
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def frequency_order(tokens: DataFrame, kind: str) -> np.ndarray:
    """All ids that occur, the most frequent first (of equals, the smaller id). Only counts
    per id reach the driver, as many as the vocabulary has entries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = b"".join(batch.column("ids").to_pylist())
            seen = np.bincount(np.frombuffer(ids, kind))
            if len(seen) > len(total):
                total = np.pad(total, (0, len(seen) - len(total)))
            total[:len(seen)] += seen
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["id", "n"])

    counts = (tokens.select("ids").mapInArrow(count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).collect())
    return np.array([r["id"] for r in sorted(counts, key=lambda r: (-r["n"], r["id"]))], "<u4")


def pack(doc_ids: list, documents: list[np.ndarray], order: np.ndarray, rank: np.ndarray) -> bytes:
    """The content of one file."""
    control, data = encode_ranks(rank[np.concatenate(documents)])
    names = np.array([NULL_ID if d is None else d for d in doc_ids], "<i8")
    lengths = np.array([len(d) for d in documents], "<i8")
    header = struct.pack(HEADER, MAGIC, len(order), len(names), int(lengths.sum()), len(data))
    return b"".join(x if isinstance(x, bytes) else x.tobytes()
                    for x in (header, order, names, lengths, control, data))


def unpack(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, their lengths and all token ids of one file."""
    magic, ranks, documents, tokens, size = struct.unpack_from(HEADER, content)
    if magic != MAGIC:
        raise ValueError("not a token file")
    at, parts = struct.calcsize(HEADER), []
    for kind, count in (("<u4", ranks), ("<i8", documents), ("<i8", documents),
                        ("u1", -(-tokens // 4)), ("u1", size)):
        parts.append(np.frombuffer(content, kind, count, at))
        at += parts[-1].nbytes
    order, names, lengths, control, data = parts
    return names, lengths, order[decode_ranks(control, data, tokens)]


def write_token_files(tokens: DataFrame, folder: str, kind: str,
                      file_tokens: int = 4_000_000) -> None:
    """Write ``tokens`` (``doc_id``, ``ids``) to files in ``folder`` in ascending id order.

    ``tokens`` is read several times, so it should be a written table. A file is closed once
    it holds ``file_tokens``. Null ids come first; rows with equal ids are ordered by content.
    """
    order = frequency_order(tokens, kind)
    rank = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, documents, size = [], [], 0

        def closed():
            content = pack(names, documents, order, rank)
            return pa.record_batch([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for name, ids in zip(batch.column("doc_id"), batch.column("ids")):
                names.append(name.as_py())
                documents.append(np.frombuffer(ids.as_py(), kind))
                size += len(documents[-1])
                if size >= file_tokens:
                    yield closed()
                    names, documents, size = [], [], 0
        if names:
            yield closed()

    files = (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
             .select("doc_id", "ids").mapInArrow(run, "content binary"))
    write_files(files, "content", f"{folder}/files")

    def sizes():
        return lambda batch: {"path": batch.column("path"), "tokens": [
            struct.unpack_from(HEADER, c.as_py())[3] for c in batch.column("content")]}

    # One row per file: few enough to be summed in order in one task.
    before = Window.orderBy(*_file_numbers()).rowsBetween(Window.unboundedPreceding, -1)
    (map_batches(_files(tokens.sparkSession, folder), sizes, "path string, tokens long")
     .select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
     .write.parquet(f"{folder}/index"))


def _file_numbers() -> list[Column]:
    """Partition and file number in names such as ``part-00012-<id>-c1000.txt``. Names don't
    sort by them: the numbers have leading zeros only up to a fixed width."""
    return [F.regexp_extract("path", pattern, 1).cast("long")
            for pattern in (r"^part-(\d+)-", r"-c(\d+)\b[^-]*$")]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    name = F.element_at(F.split("path", "/"), -1)
    return read_files(spark, f"{folder}/files").select(name.alias("path"), "content")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (number of ids in all documents before it)
    and ``ids`` (32-bit little-endian)."""

    def make():
        def apply(batch):
            out = {"doc_id": [], "start": [], "ids": []}
            for first, content in zip(batch.column("first"), batch.column("content")):
                names, lengths, ids = unpack(content.as_py())
                ends = np.cumsum(lengths)
                out["doc_id"] += [None if n == NULL_ID else n for n in names.tolist()]
                out["start"] += (ends - lengths + first.as_py()).tolist()
                out["ids"] += [ids[e - n:e].tobytes() for e, n in zip(ends, lengths)]
            return out

        return apply

    index = spark.read.parquet(f"{folder}/index")
    return map_batches(_files(spark, folder).join(index, "path"), make,
                       "doc_id long, start long, ids binary")
