"""SentencePiece BPE encoding in linear time with a table of prefixes.

The encoding of a text ends, for each of its prefixes, in one certain token. The table
stores that token per prefix: among the pieces that an automaton finds ending there, it is
the one that may follow the last token of the prefix before it. Two tokens may follow each
other if merging their joined text gives back exactly these two. The ids are then read off
the table backwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoplens.llm.arrow import map_batches, worker_object

SPACE = "▁"
NEVER = float("inf")


class PieceEncoder:
    """Encodes like the model's own library. Models must be BPE models with byte fallback
    whose pieces have spaces only at their start."""

    def __init__(self, model: bytes, remember: int = 400_000):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        trainer = proto.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback:
            raise ValueError("only BPE models with byte fallback are supported")
        kinds = proto.SentencePiece
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces) or any(
                SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("user-defined, unused or multi-word pieces are not supported")
        # A smaller rank merges first.
        self.rank = {p.piece: -p.score for p in proto.pieces if p.type == kinds.NORMAL}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces)
                         if p.type == kinds.BYTE}
        self.end_id = self.library.eos_id()
        self.alphabet = set("".join(self.ids))
        # Neighbours within some piece; between any others a text can be cut.
        self.joined = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.pieces = ahocorasick.Automaton()
        for piece in {*self.ids, *self.alphabet}:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.histories: dict[str, tuple | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}
        self.remember = remember

    def history(self, piece: str) -> tuple | None:
        """How merging builds ``piece`` from its characters: the rank of every merge, and the
        first and the last symbol before each and at the end. None if it never arises."""
        if piece not in self.histories:
            symbols, ranks, firsts, lasts = list(piece), [], [piece[0]], [piece[-1]]
            while len(symbols) > 1:
                rank, at = min((self.rank.get(a + b, NEVER), i)
                               for i, (a, b) in enumerate(zip(symbols, symbols[1:])))
                if rank == NEVER:
                    break
                symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
                ranks.append(rank)
                firsts.append(symbols[0])
                lasts.append(symbols[-1])
            done = len(symbols) == 1
            self.histories[piece] = ([*ranks, NEVER], firsts, lasts) if done else None
        return self.histories[piece]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends in exactly these two tokens.

        Both sides merge as they do alone, always the better merge first. They stay apart
        unless at some moment a merge across the seam is better than the next one of either.
        """
        a, b = self.history(left), self.history(right)
        if a is None or b is None:
            return False
        (ranks_a, _, lasts), (ranks_b, firsts, _) = a, b
        i = j = 0
        while True:
            seam, next_a, next_b = self.rank.get(lasts[i] + firsts[j], NEVER), ranks_a[i], ranks_b[j]
            # Of equal merges the leftmost comes first.
            if seam < next_a and seam <= next_b and seam < NEVER:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1

    def tokens(self, text: str) -> list[str]:
        """The tokens of a text without characters outside the alphabet."""
        last: list[str | None] = [None] * (len(text) + 1)
        pairs = self.pairs
        for end, piece in self.pieces.iter(text):
            if last[end + 1] is not None:
                continue
            start = end + 1 - len(piece)
            if start:
                pair = (last[start], piece)
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= self.remember:
                        pairs.clear()
                    fits = pairs[pair] = self.compatible(*pair)
            else:
                fits = self.history(piece) is not None
            if fits:
                last[end + 1] = piece
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= len(last[at])
        return found[::-1]

    def word(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of a stretch of text that no piece reaches out of."""
        ids = self.words.get(word)
        if ids is None:
            # Words recur more often without the full stop or comma behind them.
            if 1 < len(word) <= 100 and (word[-2], word[-1]) not in self.joined:
                ids = self.word(word[:-1]) + self.word(word[-1])
            else:
                ids = self._encode_word(word)
            if len(self.words) >= self.remember:
                self.words.clear()
            if len(word) <= 100:
                self.words[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        found: list[int] = []
        # Characters that no piece has stand alone.
        for strange, part in self._parts(word):
            for token in [part] if strange else self.tokens(part):
                known = self.ids.get(token)
                found += [known] if known is not None else map(self.byte_ids.get, token.encode())
        return np.array(found, "<i4").tobytes()

    def _parts(self, word: str):
        if self.alphabet.issuperset(word):
            return [(False, word)]
        strange = "".join(re.escape(c) for c in set(word) - self.alphabet)
        return [(m[0] not in self.alphabet if len(m[0]) == 1 else False, m[0])
                for m in re.finditer(f"[{strange}]|[^{strange}]+", word)]

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` with the end id."""
        parts = []
        # No piece has a space after another character, nor a line feed.
        for line in re.split("(\n)", self.library.normalize(text)):
            first, *rest = line.split(SPACE)
            if "" in rest:
                parts += re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", line)
            else:
                parts += [first] if first else []
                parts += [SPACE + word for word in rest]
        ids = b"".join(map(self.word, parts)) + self.end_id.to_bytes(4, "little")
        return np.frombuffer(ids, "<i4")


def encode_documents(docs: DataFrame, model_file: str, schema: str = "ids array<int>, decoded string",
                     describe: Callable[[np.ndarray, str], tuple] = lambda *both: both) -> DataFrame:
    """Encode every whole ``text`` with an end id and decode the ids again.

    Returns ``doc_id`` and what ``describe`` makes of the ids and the decoded text, with
    columns as in ``schema``; by default the two themselves. Null counts as the empty text,
    which has the end id only.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def make():
        encoder = worker_object(("pieces", hash(model)), lambda: PieceEncoder(model))

        def one(text: str | None) -> tuple:
            # A batch holds millions of ids: as arrays they take a tenth of the memory of lists.
            ids = encoder.encode(text or "")
            return describe(ids, encoder.library.decode(ids.tolist()))

        def apply(batch):
            rows = [one(text.as_py()) for text in batch.column("text")]
            return {"doc_id": batch.column("doc_id")} | dict(
                zip(names, zip(*rows) if rows else [[]] * len(names)))

        return apply

    names = StructType.fromDDL(schema).names
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), make, f"doc_id {kind}, {schema}")
