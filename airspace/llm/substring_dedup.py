"""Remove passages that an earlier document already has, found through difference-cover anchors.

Two copies of a passage can begin at any two places of their documents. Anchors are short word
sequences taken only at positions that lie, modulo the period, in a difference cover: for any two
beginnings there is an offset below the period that puts both copies on such a position. So every
passage of ``window`` words that two documents share contains a shared anchor, though less than half of
all positions are hashed. Only around shared anchors is the match extended to whole windows, whose
smallest document is then found.

Documents are dealt into chunks, and a chunk sends each anchor or window once, so a passage that
stands in a third of the corpus makes as many rows as there are chunks, not documents. All steps read
the same shuffled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspace.llm.words import Words, places_of, sequence_hashes, slices, split_words

PERIOD = 7
#: Every difference modulo the period is one between two of these.
COVER = (0, 1, 3)
_LAST = np.iinfo(np.int64).max
_CHUNKS_PER_PARTITION = 4


def _parts(docs: pa.Table) -> Iterator[tuple[pa.Table, Words, np.ndarray, np.ndarray]]:
    """Documents in ascending order in slices: rows, words, and words before and from each word on."""
    for batch in docs.sort_by("doc_id").combine_chunks().to_batches():
        for part in slices(batch, "text"):
            words = split_words(part["text"])
            row = words.row_of_word()
            at = np.arange(len(row))
            yield part, words, at - words.first[row], words.first[row + 1] - at


def _ends_of_runs(keys: list[np.ndarray], owners: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the first and last of their owners, which come in ascending order."""
    key, owner = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *owners])
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    return key[begins], owner[begins], owner[np.append(begins[1:], len(key))[: len(begins)] - 1]


def _anchors(words: Words, before: np.ndarray, left: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the anchors, and their hashes.

    A hash that two anchors share by chance costs some work but changes no result, so 48 bits suffice.
    """
    length = window - PERIOD + 1
    hashes = sequence_hashes(words.hashes, length) >> np.uint64(16)
    at = np.flatnonzero(np.isin(before % PERIOD, COVER) & (left >= length))
    return at, hashes[at]


def _rows(chunk: int, keys: np.ndarray, first: np.ndarray, last: np.ndarray, with_first: bool) -> pa.Table:
    columns = {"key": keys.view(np.int64), "chunk": np.full(len(keys), chunk, np.int32), "several": first != last}
    return pa.table(columns | ({"first": first} if with_first else {}))


def remove_repeated_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out every word that lies in ``window`` words which also stand in a document before its own.

    Documents are in order of identifier; those without one come last and never count as before each
    other, nor do rows with the same identifier. Words are runs of bytes other than ASCII white space,
    unchanged. All windows are judged on the texts as they came. Returns one row per document:
    ``doc_id``, ``text`` (what is left, joined by single spaces), ``n_words`` and ``n_removed``. A null text
    is an empty one.
    """
    if window < PERIOD:
        raise ValueError(f"a window has {PERIOD} words at least")
    chunks = _CHUNKS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))

    def list_anchors(own: pa.Table) -> pa.Table:
        keys, owners = [], []
        for part, words, before, left in _parts(own):
            at, hashes = _anchors(words, before, left, window)
            keys.append(hashes)
            owners.append(part["doc_id"].to_numpy()[words.row_of_word()[at]])
        return _rows(own["chunk"][0].as_py(), *_ends_of_runs(keys, owners), with_first=False)

    def list_windows(own: pa.Table, shared: pa.Table) -> pa.Table:
        wanted, keys, owners = np.sort(shared["key"].to_numpy().view(np.uint64)), [], []
        for part, words, before, left in _parts(own) if own.num_rows else ():
            at, hashes = _anchors(words, before, left, window)
            hits = np.zeros(len(before) + PERIOD + 1, dtype=np.int64)
            hits[at[places_of(hashes, wanted) >= 0] + 1] = 1
            hits = np.cumsum(hits)
            starts = np.flatnonzero((left >= window) & (hits[PERIOD : PERIOD + len(left)] > hits[: len(left)]))
            keys.append(sequence_hashes(words.hashes, window)[starts])
            owners.append(part["doc_id"].to_numpy()[words.row_of_word()[starts]])
        return _rows(own["chunk"][0].as_py() if own.num_rows else 0, *_ends_of_runs(keys, owners), with_first=True)

    def take_out(own: pa.Table, owned: pa.Table) -> pa.Table:
        order = np.argsort(owned["key"].to_numpy().view(np.uint64))
        wanted, owners = owned["key"].to_numpy().view(np.uint64)[order], owned["owner"].to_numpy()[order]
        out: dict[str, list] = {"doc_id": [], "text": [], "n_words": [], "n_removed": []}
        for part, words, _, left in _parts(own) if own.num_rows else ():
            ids = part["doc_id"].to_numpy()
            starts = np.flatnonzero(left >= window)
            place = places_of(sequence_hashes(words.hashes, window)[starts], wanted)
            known = place >= 0
            starts, place = starts[known], place[known]
            starts = starts[owners[place] < ids[words.row_of_word()[starts]]] if len(starts) else starts
            edges = np.zeros(len(left) + 1, dtype=np.int64)
            edges[starts] += 1
            np.subtract.at(edges, starts + window, 1)
            kept = np.cumsum(edges[:-1]) == 0
            for row, (a, b) in enumerate(zip(words.first, words.first[1:])):
                own_words = (part["text"][row].as_py() or "").encode().split()
                left_over = [w for w, keep in zip(own_words, kept[a:b].tolist()) if keep]
                out["text"].append(b" ".join(left_over).decode())
                out["n_removed"].append(len(own_words) - len(left_over))
            out["doc_id"] += [None if x == _LAST else x for x in ids.tolist()]
            out["n_words"] += np.diff(words.first).tolist()
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
        return pa.table({name: pa.array(x, kind) for (name, x), kind in zip(out.items(), kinds)})

    same_key = Window.partitionBy("key")
    several = F.col("several") | (F.count("*").over(same_key) > 1)
    anchors = rows.groupBy("chunk").applyInArrow(list_anchors, "key long, chunk int, several boolean")
    shared = anchors.withColumn("several", several).where("several").select("chunk", "key")
    windows = rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        list_windows, "key long, chunk int, several boolean, first long"
    )
    # A chunk needs no window that only the owner itself has there.
    owned = windows.withColumn("owner", F.min("first").over(same_key)).where("first > owner or several").select("chunk", "key", "owner")
    return rows.groupBy("chunk").cogroup(owned.groupBy("chunk")).applyInArrow(
        take_out, "doc_id long, text string, n_words long, n_removed long"
    )
