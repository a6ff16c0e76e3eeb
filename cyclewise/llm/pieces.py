"""SentencePiece BPE encoding and decoding with array operations.

All words of a batch are merged at once. A round finds the best-ranked pair of each word, merges
its places from the left, and closes the gaps; words without a pair drop out. Words are cut first
where no piece spans two neighbouring characters, so a long word takes few rounds too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclewise.llm.words import WordCodec, gather, slices

SPACE = "▁"  # stands for a space in pieces
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
_NONE = np.int64(2**40)  # ranks below any pair


def _split(text: str) -> list[str]:
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return _WORDS.findall(SPACE + text.replace(" ", SPACE))
    return [SPACE + w for w in text.split(" ")]


class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback and an identity normaliser."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids = {self.texts[i]: i for i in plain}
        self.bytes = [b""] * size
        self.byte_ids = np.zeros(256, np.int64)
        for i in range(size):
            if model.is_byte(i):
                value = int(self.texts[i][1:-1], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
        for i in plain:
            self.bytes[i] = self.texts[i].replace(SPACE, " ").encode()
        # Equal scores share a rank; the leftmost pair goes first among them.
        scores = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        # Single characters that pieces are built from, but that are no pieces themselves.
        self.symbols = dict(ids)
        for text in list(ids):
            for c in text:
                self.symbols.setdefault(c, size + len(self.symbols))
        pairs = [
            (self.symbols[t[:k]] << 32 | self.symbols[t[k:]], scores[model.get_score(i)] << 20 | i)
            for t, i in ids.items()
            for k in range(1, len(t))
            if t[:k] in self.symbols and t[k:] in self.symbols
        ]
        order = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.keys, self.values = order[:, 0].copy(), order[:, 1].copy()
        self.size = size
        inside = {self.symbols[a] << 32 | self.symbols[b] for t in ids for a, b in zip(t, t[1:])}
        self.neighbours = np.array(sorted(inside), np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of each pair in one number, or ``_NONE``."""
        if not len(self.keys):
            return np.full(len(left), _NONE)
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], _NONE)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        known, inverse = np.unique(points, return_inverse=True)
        # A character outside the model keeps its code point, shifted beyond all symbols.
        far = 1 << 24
        table = np.array([self.symbols.get(chr(c), far + int(c)) for c in known], np.int64)
        symbols = table[inverse]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        cut = np.ones(len(symbols), bool)
        cut[1:] = (owner[1:] != owner[:-1]) | ~np.isin(symbols[:-1] << 32 | symbols[1:], self.neighbours)
        ids, parts = self._merge(symbols, np.cumsum(cut) - 1)
        return self._fall_back(ids, owner[cut][parts], len(words), far)

    def _merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.arange(len(symbols))  # keeps the order of finished and unfinished symbols
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ranks = np.full(len(symbols), _NONE)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(first, len(symbols)))
            best = np.minimum.reduceat(ranks, first) >> 20
            merging = best < _NONE >> 20
            if not merging.all():
                keep = np.repeat(merging, sizes)
                done.append((place[~keep], symbols[~keep], owner[~keep]))
                place, symbols, owner, ranks = place[keep], symbols[keep], owner[keep], ranks[keep]
                best, sizes = best[merging], sizes[merging]
            if not len(symbols):
                break
            at = self._places(symbols, owner, ranks, best, sizes)
            symbols[at] = ranks[at] & (2**20 - 1)
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            place, symbols, owner, ranks = place[stays], symbols[stays], owner[stays], ranks[stays]
            self._rank_again(at, symbols, owner, ranks)
            before = at[at > 0] - 1
            self._rank_again(before, symbols, owner, ranks)
        if not done:
            return symbols, owner
        place, symbols, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(place)
        return symbols[order], owner[order]

    def _places(self, symbols: np.ndarray, owner: np.ndarray, ranks: np.ndarray, best: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where to merge in this round: the places of each word's best rank, from the left up to
        the first whose merged piece forms a pair that must go before the next place."""
        at = np.flatnonzero(ranks >> 20 == np.repeat(best, sizes))
        if len(at) == len(best):
            return at
        # Neighbouring places share a symbol: from the left, every other one can be merged.
        run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), at, 0))
        at = at[(at - run) % 2 == 0]
        word = owner[at]
        merged, rank = ranks[at] & (2**20 - 1), ranks[at] >> 20
        # When a place is merged, what lies before it has been merged already, what follows has not.
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        previous = np.where(np.append(False, np.diff(at) == 2), np.roll(merged, 1), symbols[before])
        early = (owner[before] == word) & (before < at) & (self.pair_ranks(previous, merged) >> 20 <= rank)
        early |= (owner[after] == word) & (after == at + 2) & (self.pair_ranks(merged, symbols[after]) >> 20 <= rank)
        earlier = np.cumsum(early) - early
        start = np.maximum.accumulate(np.where(np.append(True, word[1:] != word[:-1]), np.arange(len(at)), 0))
        return at[earlier == earlier[start]]

    def _rank_again(self, at: np.ndarray, symbols: np.ndarray, owner: np.ndarray, ranks: np.ndarray) -> None:
        ranks[at] = _NONE
        at = at[at + 1 < len(symbols)]
        at = at[owner[at] == owner[at + 1]]
        ranks[at] = self.pair_ranks(symbols[at], symbols[at + 1])

    def _fall_back(self, ids: np.ndarray, owner: np.ndarray, words: int, far: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters that are no pieces as their UTF-8 bytes."""
        odd = np.flatnonzero(ids >= self.size)
        if len(odd):
            names = {v: k for k, v in self.symbols.items() if v >= self.size}
            spelled = {int(s): (names.get(int(s)) or chr(int(s) - far)).encode() for s in np.unique(ids[odd])}
            lengths = np.ones(len(ids), np.int64)
            lengths[odd] = [len(spelled[int(s)]) for s in ids[odd]]
            starts = np.cumsum(lengths) - lengths
            out = np.repeat(ids, lengths)
            raw = np.frombuffer(b"".join(spelled[int(s)] for s in ids[odd]), np.uint8)
            out[gather(starts[odd], lengths[odd])] = self.byte_ids[raw]
            ids, owner = out, np.repeat(owner, lengths)
        return ids, np.bincount(owner, minlength=words).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """The text of a document's ids; the space set before its first word is dropped."""
        table = self.bytes
        text = b"".join([table[i] for i in ids.tolist()])
        return text.removeprefix(b" ").decode("utf-8", "replace")


@cache
def _model(model_file: str) -> tuple[PieceModel, WordCodec]:
    model = PieceModel(model_file)
    return model, WordCodec(_split, model.encode_words)


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col`` (array of int), the whole text's ids without begin or end ids.

    All other columns stay, except that ``text_col`` leaves; a column that is already called
    ``ids_col`` is replaced. Null and empty texts have no ids.
    """
    kept = docs.drop(text_col, ids_col)
    rows = docs.select(F.struct(*[docs[c] for c in kept.columns]).alias("row"), F.col(text_col).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, codec = _model(model_file)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for start, stop in slices(texts):
                ids, counts = codec.encode(texts[start:stop])
                ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                lists = pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["row"].slice(start, stop - start), lists], ["row", "ids"])

    schema = T.StructType([rows.schema["row"], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encoded, schema).select("row.*", F.col("ids").alias(ids_col))


def decode_pieces(rows: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the text that the ids in ``ids_col`` stand for (null: empty)."""

    @F.pandas_udf("string")
    def decoded(ids):
        model, _ = _model(model_file)
        return ids.map(lambda x: "" if x is None else model.decode(np.asarray(x)))

    return rows.withColumn(text_col, decoded.asNondeterministic()(F.col(ids_col)))
