"""Near duplicates by fast similarity sketches, banding and exact confirmation.

A document's shingles are thrown into the sketch's bins in rounds, each with a hash of its own. A bin
keeps the smallest value of the first round that reaches it, and a second series of rounds aims at one
bin after another, so every coordinate is filled however few shingles there are. Two sketches agree in
each coordinate with the probability of the sets' similarity, as closely concentrated as with one full
hash function per coordinate.

Sets that agree in a band of coordinates meet in a bucket. Members are not paired with each other: each
is first compared with one pivot that its buckets have in common, and what is still apart in a bucket is
compared further only where it shares rare shingles. Every link is confirmed on the full shingle sets of both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspace.llm.words import mix, numbered_hashes, places_of, sequence_hashes, slices, split_words
from airspace.sources.tables import run_dir

SHINGLE_WORDS = 5
LEAST_PERCENT = 75
COORDINATES = 128
#: At a similarity of 0.75, 32 bands of 4 coordinates all differ for 5 pairs in a million.
BAND = 4
_EMPTY = np.uint64(2**64 - 1)
_CHUNKS_PER_PARTITION = 4
_NOTHING_EARLY = pa.table({x: pa.array([], pa.int64()) for x in ("shingle", "set_id", "size", "reach")} | {"first": pa.array([], pa.bool_())})


def shingle_sets(texts: pa.Array, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, ordered by both.

    A text with fewer than ``length`` words has its whole word sequence as its only shingle.
    """
    words = split_words(texts, lower=True)
    row, counts = words.row_of_word(), np.diff(words.first)
    full = np.flatnonzero(words.first[row + 1] - np.arange(len(row)) >= length)
    short = np.flatnonzero((counts > 0) & (counts < length))
    whole = [sequence_hashes(words.hashes[words.first[r] : words.first[r + 1]], int(counts[r])) for r in short]
    rows = np.concatenate([row[full], short])
    hashes = np.concatenate([sequence_hashes(words.hashes, length)[full], *whole])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def similarity_sketches(rows: np.ndarray, hashes: np.ndarray, n_rows: int, size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` coordinates per set; ``size`` is a power of two. Empty sets have empty bins."""
    out = np.full((n_rows, size), _EMPTY)
    open_, rows = np.unique(rows, return_inverse=True)
    bins = np.full((len(open_), size), _EMPTY)
    shift = np.uint64(64 - (size.bit_length() - 1))
    for turn, factor in enumerate(numbered_hashes(2 * size, 23)):
        if not len(open_):
            break
        values = mix(hashes * factor)
        aimed = (values >> shift).astype(np.int64) if turn < size else turn - size
        placed = np.full(bins.size, _EMPTY)
        np.minimum.at(placed, rows * size + aimed, values)
        bins = np.where(bins == _EMPTY, placed.reshape(bins.shape), bins)
        unfilled = (bins == _EMPTY).any(axis=1)
        if not unfilled.all():
            out[open_[~unfilled]] = bins[~unfilled]
            stays = unfilled[rows]
            rows, hashes = (np.cumsum(unfilled) - 1)[rows[stays]], hashes[stays]
            open_, bins = open_[unfilled], bins[unfilled]
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles, identity of the shingle set, and band keys of every document."""
    for batch in batches:
        for part in slices(batch, "text"):
            rows, hashes = shingle_sets(part["text"])
            ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes))])
            sketch = similarity_sketches(rows, hashes, part.num_rows).reshape(part.num_rows, -1, BAND)
            keys = mix((sketch * numbered_hashes(BAND, 31)).sum(axis=2) + numbered_hashes(sketch.shape[1], 37))
            size = np.diff(ends)
            keys = pa.array(keys[size > 0].ravel().view(np.int64))
            offsets = np.concatenate([[0], np.cumsum((size > 0) * sketch.shape[1])])
            yield pa.record_batch({
                "doc_id": part["doc_id"],
                "text_hash": part["text_hash"],
                "n_shingles": pa.array(size, pa.int64()),
                "set_id": pa.array(mix(sums[ends[1:]] - sums[ends[:-1]]).view(np.int64), mask=size == 0),
                "bands": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), keys),
            })


def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Size of the intersection of two texts' shingle sets."""
    counts = []
    for part in slices(pa.record_batch([left, right], names=["left", "right"]), "left"):
        rows, hashes = (np.concatenate(x) for x in zip(shingle_sets(part["left"]), shingle_sets(part["right"])))
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        twice = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
        counts.append(np.bincount(rows[1:][twice], minlength=part.num_rows))
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them from there, so that nothing is computed twice."""
    path = f"{run_dir(rows.sparkSession, 'near_dedup')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``member, component`` for every linked member but the smallest, which names the component.

    ``links`` has two columns of numbers. Each round hangs all neighbours of a member below the
    smallest of them, first the larger and then the smaller ones, so rounds grow with the logarithm of
    the longest chain.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("member"), F.least(a, b).alias("component"))
    edges, before = _stored(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("member", "component").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("component", "member")).toDF("at", "other")
        least = both.groupBy("at").agg(F.least(F.min("other"), F.col("at")).alias("least"))
        large = both.join(least, "at").where("other > at").select(F.col("other").alias("member"), F.col("least").alias("component")).distinct()
        least = large.groupBy("member").agg(F.min("component").alias("least"))
        small = large.join(least, "member").select(F.explode(F.array("member", "component")).alias("member"), F.col("least").alias("component"))
        edges = _stored(small.where("member != component").distinct())


def _near_in_size(a: str, b: str) -> Column:
    """Sets whose sizes alone rule out a link are never compared."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * LEAST_PERCENT


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets are similar enough."""
    left, right = (texts.toDF(x, f"size_{x}", f"text_{x}") for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", F.arrow_udf(shared_shingles, "long")("text_a", "text_b"))
    return _stored(both.where(F.col("shared") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("shared")) * LEAST_PERCENT).select("a", "b"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    named = components.withColumnRenamed("member", "set_id")
    return rows.join(named, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def early_shingles(sets: DataFrame) -> DataFrame:
    """Shared shingles at the early places of each set, by which sets that can be similar enough meet.

    Shingles are ordered from the rarest to the most frequent one. The first shingle that two similar sets
    share stands early in both, or too few would follow it: within the first seventh of the smaller set and
    the first quarter of the larger one. So texts that share a template, but not enough of it, never meet:
    their own shingles fill the early places. ``sets`` has ``set_id, n_shingles, text``. Returns ``shingle,
    set_id, size``, ``reach`` (shingles from this one on), and ``first`` (whether in the first seventh).
    """
    chunks = _CHUNKS_PER_PARTITION * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = sets.withColumn("chunk", F.pmod(F.xxhash64("set_id"), F.lit(chunks)).cast("int"))
    counts = sets.select("chunk", "text").groupBy("chunk").applyInArrow(_count_shingles, "chunk int, shingle long, held long")
    total = F.sum("held").over(Window.partitionBy("shingle"))  # a row for each chunk at most
    shared = counts.withColumn("total", total).where("total > 1").select("chunk", "shingle", "total")
    return _stored(
        sets.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
            _early_shingles, "shingle long, set_id long, size long, reach long, first boolean"
        )
    )


def _can_be_similar(a: str, b: str) -> str:
    """Whether enough shingles can follow a shared one, in sets of different components."""
    return (
        f"component_{a} != component_{b} "
        f"and least(reach_{a}, reach_{b}) * {100 + LEAST_PERCENT} >= (size_{a} + size_{b}) * {LEAST_PERCENT}"
    )


def pairs_with_typical_sets(early: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets with one other set for each of their early shingles: the one with the fewest rare shingles.

    In a group of edited copies that is the copy most like all others, so most links of a group are among these pairs.
    """
    typical = early.groupBy("shingle").agg(F.max_by(F.struct("set_id", "size", "reach", "component"), F.struct(F.col("reach") / F.col("size"), "set_id")).alias("b"))
    columns = ("set_id", "size", "reach", "component")
    typical = typical.select("shingle", *(F.col(f"b.{x}").alias(f"{x}_b") for x in columns))
    sets = early.select("shingle", *(F.col(x).alias(f"{x}_a") for x in columns))
    return sets.join(typical, "shingle").where(_can_be_similar("a", "b")).select("set_id_a", "set_id_b").distinct().toDF("a", "b")


def pairs_by_rare_shingles(early: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of different components that can be similar enough, and few others."""
    # Where most sets of a shingle are linked already, only the others are held against them.
    main = early.groupBy("shingle", "component").count().groupBy("shingle").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")
    )
    early = _stored(early.join(main.where("n > 1").drop("n"), "shingle").withColumn("outside", F.expr("component != main")).drop("main"))
    smaller, larger = (early.select("shingle", *(F.col(x).alias(f"{x}_{side}") for x in early.columns if x != "shingle")) for side in "ab")
    smaller = smaller.where("first_a")
    wanted = f"(size_a < size_b or size_a = size_b and set_id_a < set_id_b) and {_can_be_similar('a', 'b')}"
    met = smaller.where("outside_a").join(larger, "shingle").where(wanted).select("set_id_a", "set_id_b")
    met = met.union(smaller.where("not outside_a").join(larger.where("outside_b"), "shingle").where(wanted).select("set_id_a", "set_id_b"))
    return met.distinct().toDF("a", "b")


def _count_shingles(own: pa.Table) -> pa.Table:
    """Every shingle of a chunk of texts, and how many of the texts hold it."""
    found = [shingle_sets(part["text"])[1] for batch in own.to_batches() for part in slices(batch, "text")]
    shingles, held = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
    return pa.table({"chunk": np.full(len(held), own["chunk"][0].as_py(), np.int32), "shingle": shingles.view(np.int64), "held": held})


def _early_shingles(own: pa.Table, shared: pa.Table) -> pa.Table:
    """Shared shingles at the early places of each text, with the number of shingles from there on."""
    order = np.argsort(shared["shingle"].to_numpy().view(np.uint64))
    known, totals = shared["shingle"].to_numpy().view(np.uint64)[order], shared["total"].to_numpy()[order]
    parts = []
    for batch in own.to_batches():
        for part in slices(batch, "text"):
            rows, hashes = shingle_sets(part["text"])
            place = places_of(hashes, known)
            total = np.where(place >= 0, totals[place], 1) if len(known) else np.ones(len(rows), np.int64)
            order = np.lexsort((hashes, total, rows))
            rows, hashes, total = rows[order], hashes[order], total[order]
            size = np.bincount(rows, minlength=part.num_rows)
            reach = np.cumsum(size)[rows] - np.arange(len(rows))
            early = np.flatnonzero((total > 1) & (reach * 100 >= size[rows] * LEAST_PERCENT))
            rows, reach = rows[early], reach[early]
            parts.append(pa.table({
                "shingle": hashes[early].view(np.int64),
                "set_id": part["set_id"].take(pa.array(rows)),
                "size": size[rows],
                "reach": reach,
                "first": reach * (100 + LEAST_PERCENT) >= size[rows] * 2 * LEAST_PERCENT,
            }))
    return pa.concat_tables(parts) if parts else _NOTHING_EARLY


def _link_sets(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Components of the distinct shingle sets."""
    members = _stored(sets.select("set_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket")))
    pivots = members.groupBy("bucket").agg(F.min(F.struct("set_id", "size")).alias("pivot"), F.count("*").alias("n"))
    buckets = _stored(
        members.join(pivots.where("n > 1"), "bucket").select("bucket", "set_id", "size", F.col("pivot.set_id").alias("pivot"), F.col("pivot.size").alias("pivot_size"))
    )
    wanted = sets.join(buckets.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "n_shingles", "source.*")
    same_text = ["doc_id", "text_hash"]  # a row may be repeated
    texts = _stored(
        docs.join(wanted, same_text).groupBy(*same_text).agg(*(F.first(x).alias(x) for x in ("set_id", "n_shingles", "text"))).drop(*same_text)
    )

    # One pivot for each set settles most members of large groups.
    to_pivot = buckets.where(F.col("set_id") != F.col("pivot")).where(_near_in_size("size", "pivot_size"))
    links = _confirm(to_pivot.groupBy(F.col("set_id").alias("a")).agg(F.min("pivot").alias("b")), texts)
    components = connected_components(links)

    # Then the pivots of all buckets, where they are still apart.
    of_pivot = components.toDF("pivot", "pivot_component")
    apart = _with_component(to_pivot, components).join(of_pivot, "pivot", "left").where(
        F.col("component") != F.coalesce("pivot_component", "pivot")
    )
    links = _confirm(apart.select(F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct(), texts)
    components = connected_components(components.union(links))

    # Last, sets that still share a bucket with another component, through the rare shingles they have in common.
    placed = _with_component(buckets.select("bucket", "set_id"), components).select("bucket", "set_id", "component")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    early = early_shingles(texts.join(placed.join(mixed, "bucket", "left_semi").select("set_id").distinct(), "set_id"))
    for pairs_of in (pairs_with_typical_sets, pairs_by_rare_shingles):
        links = _confirm(pairs_of(_with_component(early, components)), texts)
        components = connected_components(components.union(links))
    return components


def label_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` as ``doc_id, n_shingles, component_id, kept``.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. Documents are linked if
    their sets of five-word shingles have a similarity of 0.75 or more; ``component_id`` is the smallest
    identifier that links lead to. Texts that are null or without words have no shingles and no links.
    Rows without an identifier are linked with nothing and kept; rows that repeat an identifier and its
    text are kept or not together.
    """
    return _label(docs, doc_id, text).drop("text_hash")


def _label(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Labels with ``text_hash``, which tells rows apart that share an identifier."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    described = _stored(docs.mapInArrow(_describe, "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"))
    sets = described.where("doc_id is not null and set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("source"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    sets = _stored(sets)
    placed = _with_component(sets.select("set_id", "source.doc_id"), _link_sets(sets, docs))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = _stored(placed.join(smallest, "component").select("set_id", "component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.join(named, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest identifier of their component, with all their columns."""
    gone = _label(docs, doc_id, text).where(~F.col("kept")).select(F.col("doc_id").alias("__gone"), F.col("text_hash").alias("__text_hash"))
    same = (docs[doc_id] == F.col("__gone")) & (F.xxhash64(docs[text]) == F.col("__text_hash"))
    return docs.join(gone, same, "left_anti")
