"""Exact duplicates found by radix tries that own all texts of one length-and-hash partition.

Every scan task first gathers its own texts in a compressed radix (Patricia) trie, so a text that
fills a third of the corpus leaves each task once. The remaining texts are partitioned by byte
length and content hash and inserted, as full byte strings, into the trie of their partition. A
terminal node holds the document that stays and the number of copies.

A trie that outgrows its memory spills its heaviest subtree: the terminals leave as rows of their
own and later copies of their texts start anew. A closing sum by digest, over rows without text,
puts such parts together again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspace.sources.tables import materialize

TRIE_BYTES = 96 << 20
_BATCH_BYTES = 8 << 20


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner, self.copies = label, {}, None, 0


class PatriciaTrie:
    """Byte strings with the owner (largest or smallest identifier) and number of their copies."""

    def __init__(self, keep: str = "largest"):
        self._better = {"largest": max, "smallest": min}[keep]
        self._root = _Node(b"")
        self.held_bytes = 0

    def add(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self._root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = _Node(text[at:])
                node.children[text[at]] = child
                self.held_bytes += len(child.label) + 300
            elif not text.startswith(child.label, at):
                child = self._split(node, child, _shared(child.label, text, at))
            node, at = child, at + len(child.label)
        owners = [x for x in (node.owner, owner) if x is not None]
        node.owner = self._better(owners) if owners else None
        node.copies += copies

    def _split(self, parent: _Node, child: _Node, length: int) -> _Node:
        upper = _Node(child.label[:length])
        child.label = child.label[length:]
        upper.children[child.label[0]] = child
        parent.children[upper.label[0]] = upper
        self.held_bytes += 300
        return upper

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove the heaviest subtree below the root and give its texts."""
        weights = {first: _weight(child) for first, child in self._root.children.items()}
        heaviest = max(weights, key=weights.get)
        self.held_bytes -= weights[heaviest]
        yield from _terminals(self._root.children.pop(heaviest))

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        yield from _terminals(self._root)


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the common start of ``label`` and ``text[at:]``, by bisection."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if text.startswith(label[:middle], at) else (low, middle - 1)
    return low


def _terminals(top: _Node) -> Iterator[tuple[bytes, int | None, int]]:
    stack = [(top, b"")]
    while stack:
        node, before = stack.pop()
        text = before + node.label
        if node.copies:
            yield text, node.owner, node.copies
        stack.extend((child, text) for child in node.children.values())


def _weight(top: _Node) -> int:
    total, stack = 0, [top]
    while stack:
        node = stack.pop()
        total += len(node.label) + 300
        stack.extend(node.children.values())
    return total


def _gather(batches: Iterator[pa.RecordBatch], keep: str, most_bytes: int, digests: bool) -> Iterator[pa.RecordBatch]:
    """Insert all rows into one trie; give each text, or its digest, with its owner and copies."""
    trie = PatriciaTrie(keep)

    def rows(found):
        out, held = ([], [], []), 0
        for text, owner, copies in found:
            held += len(text)
            for column, value in zip(out, (hashlib.sha256(text).digest() if digests else text, owner, copies)):
                column.append(value)
            if held > _BATCH_BYTES:
                yield _batch(out)
                out, held = ([], [], []), 0
        if out[0]:
            yield _batch(out)

    for batch in batches:
        for text, owner, copies in zip(*(batch.column(k) for k in range(3))):
            trie.add(text.as_py(), owner.as_py(), copies.as_py())
            if trie.held_bytes > most_bytes:
                yield from rows(trie.spill())
    yield from rows(trie.items())


def _batch(columns: tuple[list, list, list]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.int64(), pa.int64())
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["content", "owner", "copies"])


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the text's bytes, a null text being an empty one."""
    return F.unhex(F.sha2(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary"), 256))


def distinct_texts(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """One row per distinct text: ``text_digest``, ``keep_id`` and ``group_size``.

    A null text equals an empty one. Of equal texts the row with the largest (or smallest)
    identifier stays; rows without an identifier count as copies and stay only if no other does.
    """
    schema = "content binary, owner long, copies long"
    rows = docs.select(
        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("content"),
        F.col(doc_id).cast("long").alias("owner"),
        F.lit(1).cast("long").alias("copies"),
    )
    local = rows.mapInArrow(lambda batches: _gather(batches, keep, trie_bytes, False), schema)
    owned = local.repartition(F.octet_length("content"), F.xxhash64("content")).mapInArrow(
        lambda batches: _gather(batches, keep, trie_bytes, True), schema
    )
    best = F.max if keep == "largest" else F.min
    return owned.groupBy(F.col("content").alias("text_digest")).agg(
        best("owner").alias("keep_id"), F.sum("copies").alias("group_size")
    )


def label_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest"
) -> DataFrame:
    """Every row of ``docs`` as ``doc_id, keep_id, group_size, kept, text_digest``.

    A text with at least a thousandth of all rows is looked up in a table sent to every task, as there are
    at most a thousand of them. Its rows are then dealt by identifier, so that no task gets them all.
    """
    groups = materialize(distinct_texts(docs, doc_id, text, keep))
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("text_digest"))
    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    common = F.col("group_size") * 1000 >= total
    found = F.struct("keep_id", "group_size")
    known = rows.join(F.broadcast(groups.where(common).select("text_digest", found.alias("common"))), "text_digest", "left")
    # The hash of an identifier has at most eight bytes, so it never equals a digest of 32.
    key = F.when(F.col("common").isNull(), F.col("text_digest")).otherwise(F.unhex(F.hex(F.xxhash64("doc_id"))))
    rare = groups.where(~common).select(F.col("text_digest").alias("key"), found.alias("rare"))
    return known.withColumn("key", key).join(rare, "key", "left").withColumn("group", F.coalesce("common", "rare")).select("*", "group.*").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "largest"
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that repeat both identifier and text stay or go together.
    """
    stays = distinct_texts(docs, doc_id, text, keep).select(
        F.col("text_digest").alias("__digest"), F.col("keep_id").alias("__keep_id")
    )
    return docs.join(
        stays, text_digest(docs[text]).eqNullSafe(F.col("__digest")) & docs[doc_id].eqNullSafe(F.col("__keep_id")), "left_semi"
    )
