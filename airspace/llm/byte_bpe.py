"""Byte-level BPE encoding and decoding with numpy merge rounds.

A text is cut by the split pattern, and every distinct piece is encoded once: pieces of similar
length form padded matrices of token ids, in which each round every row merges its leftmost pair
of minimum rank. Merged ids come from a hash table of token pairs, and finished rows leave the
matrix. Ranks are read from a vocabulary file with one base64 token and its rank per line.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space beside other white space.
_UNEVEN_SPACE = re.compile(r" (?:\s|(?<=\s ))")
_NO_TOKEN = np.int32(2**31 - 1)
_LONG_PIECE = 256
_KNOWN_WORDS = 100_000
_SLICE_CHARS = _SLICE_IDS = 1 << 20


class PairTable:
    """Hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = self._keys(left, right)
        bits = int(2 * len(keys) + 2).bit_length()
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._slots = np.full(1 << bits, np.uint64(2**64 - 1))
        self._merged = np.full(1 << bits, _NO_TOKEN)
        slot, left_over = self._slot(keys), np.arange(len(keys))
        while len(left_over):
            at = slot[left_over]
            free = self._slots[at] == np.uint64(2**64 - 1)
            self._slots[at[free]] = keys[left_over[free]]
            placed = self._slots[at] == keys[left_over]
            self._merged[at[placed]] = merged[left_over[placed]]
            left_over = left_over[~placed]
            slot[left_over] = (slot[left_over] + 1) & self._mask

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids, which are also the pairs' ranks; a number above all ids where none merges."""
        keys = self._keys(left, right).ravel()
        slot = self._slot(keys)
        seen = self._slots[slot]
        out = np.where(seen == keys, self._merged[slot], _NO_TOKEN)
        open_ = np.flatnonzero((seen != keys) & (seen != np.uint64(2**64 - 1)))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self._mask
            seen = self._slots[slot[open_]]
            hit = seen == keys[open_]
            out[open_[hit]] = self._merged[slot[open_[hit]]]
            open_ = open_[~hit & (seen != np.uint64(2**64 - 1))]
        return out.reshape(left.shape)


def _ranks(vocabulary: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}


def _by_rank(ranks: dict[bytes, int]) -> list[bytes]:
    """Tokens at the places of their ranks."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class ByteBpe:
    """Encoder for one vocabulary of ranks."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN):
        self._rank = _ranks(vocabulary)
        self._token = _by_rank(self._rank)
        pairs = [
            (self._rank[token[:k]], self._rank[token[k:]], rank)
            for token, rank in self._rank.items()
            for k in range(1, len(token))
            if token[:k] in self._rank and token[k:] in self._rank
        ]
        self._pairs = PairTable(*(np.array(x, dtype=np.int32) for x in zip(*pairs))) if pairs else None
        self._of_byte = np.array([self._rank.get(bytes([b]), _NO_TOKEN) for b in range(256)], dtype=np.int32)
        self._find = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of them per text."""
        words = []
        for text in texts:
            if _UNEVEN_SPACE.search(text):
                words.append(self._find(text))
            else:  # between single spaces no piece reaches over a word's start
                first, *rest = text.split(" ")
                words.append([first, *[" " + x for x in rest]])
        if len(self._known) > _KNOWN_WORDS:
            self.forget()
        self._learn([w for w in set(chain.from_iterable(words)) if w not in self._known])
        ids = [b"".join(map(self._known.__getitem__, own)) for own in words]
        return np.frombuffer(b"".join(ids), dtype=np.int32), np.array([len(x) // 4 for x in ids], dtype=np.int64)

    def forget(self) -> None:
        """Let go of the words met so far."""
        self._known = {}

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before and remember their ids, as bytes of 32-bit integers."""
        pieces = [[w] if w[1:].isalpha() and w[0] == " " else self._find(w) for w in words]
        ids = self._encode_pieces(set(chain.from_iterable(pieces)))
        for word, own in zip(words, pieces):
            self._known[word] = ids[own[0]] if len(own) == 1 else b"".join([ids[p] for p in own])

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        out: dict[str, bytes] = {}
        buckets: dict[int, tuple[list[str], list[bytes]]] = defaultdict(lambda: ([], []))
        for piece in pieces:
            raw = piece.encode()
            if (whole := self._rank.get(raw)) is not None:
                out[piece] = whole.to_bytes(4, "little")
            elif len(raw) > _LONG_PIECE:
                out[piece] = self._merge_long(raw).tobytes()
            else:
                bucket = buckets[-(-len(raw) // 4) * 4]
                bucket[0].append(piece)
                bucket[1].append(raw)
        for width, (members, raws) in buckets.items():
            padded = np.frombuffer(b"".join([raw.ljust(width, b"\0") for raw in raws]), dtype=np.uint8)
            lengths = np.array([len(raw) for raw in raws])
            tokens = np.where(np.arange(width) < lengths[:, None], self._of_byte[padded].reshape(-1, width), _NO_TOKEN)
            merged = self._merge_rows(tokens)
            flat = merged[merged != _NO_TOKEN].tobytes()
            ends = (4 * np.cumsum((merged != _NO_TOKEN).sum(axis=1))).tolist()
            for piece, start, end in zip(members, [0, *ends], ends):
                out[piece] = flat[start:end]
        return out

    def _merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merge each padded row until no pair of it has a rank."""
        out = np.empty_like(tokens)
        rows, columns = np.arange(len(tokens)), np.arange(tokens.shape[1])
        while len(rows):
            ranks = self._pairs.find(tokens[:, :-1], tokens[:, 1:])
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            over = best == _NO_TOKEN
            if over.any():
                out[rows[over]] = tokens[over]
                rows, tokens, at, best = rows[~over], tokens[~over], at[~over], best[~over]
            moved = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            tokens = np.take_along_axis(tokens, moved, axis=1)
            tokens[:, -1] = _NO_TOKEN
            tokens[np.arange(len(rows)), at] = best
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, whose next pair comes from a heap."""
        ids = self._of_byte[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        token, rank = self._token, self._rank

        def pair(k: int) -> int | None:
            return rank.get(token[ids[k]] + token[ids[after[k]]]) if 0 <= k and after[k] < len(ids) else None

        heap = [(r, k) for k in range(len(ids) - 1) if (r := pair(k)) is not None]
        heapq.heapify(heap)
        while heap:
            best, k = heapq.heappop(heap)
            if ids[k] is None or pair(k) != best:
                continue  # one of the two tokens has been merged meanwhile
            gone = after[k]
            ids[k], ids[gone], after[k] = best, None, after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            for j in (before[k], k):
                if j >= 0 and (r := pair(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return np.array([x for x in ids if x is not None], dtype=np.int32)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    """Texts in groups of about a million characters; a null text is an empty one."""
    part, held = [], 0
    for value in texts:
        part.append(value.as_py() or "")
        held += len(part[-1])
        if held > _SLICE_CHARS:
            yield part
            part, held = [], 0
    if part:
        yield part


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(vocabulary, pattern)


@lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> pa.Array:
    return pa.array(_by_rank(_ranks(vocabulary)), pa.binary())


def _encoded(batches: Iterable[pa.Array], codec: ByteBpe) -> Iterator[pa.Array]:
    """Token ids of all texts, a slice at a time. A worker outlives its task, so the words met are let go at the end."""
    try:
        for texts in batches:
            for part in _slices(texts):
                ids, counts = codec.encode(part)
                offsets = np.concatenate([[0], np.cumsum(counts)])
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
    finally:
        codec.forget()


def _decoded(batches: Iterable[pa.Array], tokens: pa.Array) -> Iterator[pa.Array]:
    """Bytes of all lists of token ids, about a million ids at a time."""
    for lists in batches:
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        cuts = (np.flatnonzero(np.diff(ends // _SLICE_IDS)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(lists)]):
            part = lists[start:end]
            offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))])
            pieces = pc.fill_null(tokens.take(part.flatten()), b"")
            yield pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces), b"")


def encode_bpe(text: Column | str, vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as ``array<int>``; a null text is an empty one.

    ``vocabulary`` is the content of the rank file. No special tokens are recognised or added.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoded(texts, _codec(vocabulary, pattern))

    # Marked so that the optimizer never repeats the work for each use of the ids.
    return encode.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def decode_bpe(ids: Column | str, vocabulary: bytes) -> Column:
    """Bytes that a column of token ids stands for; null ids, or a null list, stand for none."""

    @F.arrow_udf("binary")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _decoded(lists, _tokens(vocabulary))

    return decode(F.col(ids) if isinstance(ids, str) else ids)
