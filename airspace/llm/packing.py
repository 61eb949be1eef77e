"""Pack documents into training sequences of several lengths, without padding.

Documents are routed to tiers by length: one that is longer than the longest window fills windows of its
own, and what is left of it, like every shorter document, opens a window of the smallest tier that holds
it. Tiers are packed from the longest down. The gap in a window is filled with the longest piece of the
shorter tiers that fits, and closed by cutting one piece. Every task packs the documents it reads, a few
million tokens at a time, and closes its last few tokens with ever shorter windows, so no text is shuffled
and no window is padded.

For training, windows of one length are dealt into steps of equally many tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspace.llm.token_files import word_tokenizer

#: Most tokens of documents that a task holds at a time, besides one document.
BLOCK_TOKENS = 1 << 21
_PART_BITS = 40
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("place", pa.int64()),
])


class Piece(NamedTuple):
    """Consecutive tokens of one document; ``ids`` are those of the whole document, four bytes each."""

    doc_id: int | None
    ids: bytes
    start: int
    length: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(length=length), self._replace(start=self.start + length, length=self.length - length)


class PiecePool:
    """Pieces by length. Bit n of ``_lengths`` tells whether there are any of n tokens."""

    def __init__(self):
        self._pieces: dict[int, list[Piece]] = defaultdict(list)
        self._lengths = 0
        self.tokens = 0

    def put(self, piece: Piece) -> None:
        self._pieces[piece.length].append(piece)
        self._lengths |= 1 << piece.length
        self.tokens += piece.length

    def longest(self, most: int) -> int:
        """Length of the longest piece of up to ``most`` tokens, 0 if there is none."""
        return max(0, (self._lengths & (1 << most + 1) - 1).bit_length() - 1)

    def take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            self._lengths ^= 1 << length
        self.tokens -= length
        return piece

    def fill(self, window: int) -> list[Piece]:
        """Pieces of ``window`` tokens together; the pool must hold that many."""
        out, room = [], window
        while room:
            if fitting := self.longest(room):
                out.append(self.take(fitting))
            else:  # all are too long, so the shortest is cut
                piece, rest = self.take((self._lengths & -self._lengths).bit_length() - 1).cut(room)
                self.put(rest)
                out.append(piece)
            room -= out[-1].length
        return out

    def pack(self, windows: list[int]) -> Iterator[tuple[int, list[Piece]]]:
        """Full windows, tier by tier; fewer tokens than the longest window stay in the pool."""
        for window in windows:
            least = window // 2 if window > windows[-1] else 0
            while self.tokens >= window and self.longest(window) > least:
                yield window, self.fill(window)


def pack_pieces(documents: Iterator[tuple[int | None, bytes]], windows: list[int]) -> Iterator[tuple[int, list[Piece]]]:
    """Windows with their pieces, for documents given as identifier and ids of four bytes each."""
    pool, longest = PiecePool(), windows[0]
    for doc_id, ids in documents:
        piece = Piece(doc_id, ids, 0, len(ids) // 4)
        while piece.length >= longest:
            own, piece = piece.cut(longest)
            yield longest, [own]
        if piece.length:
            pool.put(piece)
        if pool.tokens >= BLOCK_TOKENS:
            yield from pool.pack(windows)
    yield from pool.pack(windows)
    for halvings in range(longest.bit_length()):
        while pool.tokens >= longest >> halvings:
            yield longest >> halvings, pool.fill(longest >> halvings)


def pack_documents(
    docs: DataFrame,
    definition: str,
    end_id: int,
    windows: tuple[int, ...] = (2048, 1024, 512, 256),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Encode ``docs`` and pack them: one row per piece of a document.

    ``definition`` is the content of a tokenizer's JSON file, whose tokens must not depend on text beyond
    white space; ``end_id`` closes every document. ``windows`` are powers of two, longest first. Columns:
    ``doc_id``; ``start``, the document's tokens before the piece; ``length``; ``ids``, little-endian unsigned
    32-bit integers; ``doc_tokens``; ``sequence_id``; ``offset`` in that sequence; ``window``, the sequence's
    length, which its pieces fill exactly; ``place``, its number among those of its length in one task.

    A null text is an empty one and gives a piece of one token. Every row is a document of its own, also
    where identifiers are null or repeated. Run again over the same files, the result is the same.
    """
    windows = sorted(windows, reverse=True)
    if not windows or any(w < 1 or w & (w - 1) for w in windows):
        raise ValueError("windows are powers of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(definition), TaskContext.get().partitionId()

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for owner, value in zip(batch.column(0), batch.column(1)):
                    ids = np.frombuffer(tokenizer.encode(value.as_py() or ""), dtype=f"<u{tokenizer.width}")
                    yield owner.as_py(), np.append(ids, end_id).astype("<u4").tobytes()

        places, rows, held = defaultdict(int), [], 0
        for number, (window, pieces) in enumerate(pack_pieces(encoded(), windows)):
            offset = 0
            for owner, ids, start, length in pieces:
                own = ids[4 * start : 4 * (start + length)]
                rows.append((owner, start, length, own, len(ids) // 4, part << _PART_BITS | number, offset, window, places[window]))
                offset += length
            places[window] += 1
            held += window
            if held >= 1 << 19:
                yield _batch(rows)
                rows, held = [], 0
        yield _batch(rows)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, window int, place long"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(_SCHEMA)
    return pa.record_batch([pa.array(x, kind.type) for x, kind in zip(columns, _SCHEMA)], schema=_SCHEMA)


def balance_steps(pieces: DataFrame, step_tokens: int = 1 << 19) -> DataFrame:
    """Add ``step`` to packed pieces: sequences of one window length in steps of ``step_tokens`` tokens.

    Only the last step of each length has fewer. Steps count from 0 for each length. ``pieces`` is read
    twice and should be a stored table.
    """
    part = F.shiftrightunsigned("sequence_id", _PART_BITS)
    of_parts = pieces.where("offset = 0").groupBy(part.alias("part"), "window").count()
    before = Window.partitionBy("window").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = of_parts.select("part", "window", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    number = F.col("base") + F.col("place")
    return pieces.withColumn("part", part).join(bases, ["part", "window"]).select(
        *pieces.columns, F.floor(number * F.col("window") / step_tokens).alias("step")
    )
