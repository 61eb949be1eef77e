"""Token ids in flat binary files with 64-bit document offsets.

A folder of token files holds, for each part, ``*.ids``: the ids of its documents one after the
other, as little-endian unsigned integers of 16 bits (32 where the vocabulary needs them), and
``*.idx``: the offsets of its n documents and of the end, n + 1 unsigned 64-bit integers, then n
signed 64-bit document identifiers. Parts and documents are in ascending order of identifier. The
Parquet dataset ``manifest`` names the files of each part with their sizes; a part's first position in
the whole sequence is the prefix sum of the tokens before it. Files that a lost or repeated task left
behind are not in the manifest, so readers never see them.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_KNOWN_WORDS = 1_000_000
_NO_ID = np.iinfo(np.int64).min
_MANIFEST = "part int, file string, documents long, tokens long, width int"


class WordTokenizer:
    """Encodes texts with a tokenizer that never looks beyond white space, each new word once."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian integers of ``width`` bytes."""
        words = text.replace("\n", " ").split(" ")
        found = list(map(self._known.get, words))
        if None in found:
            if len(self._known) > _KNOWN_WORDS:
                self._known, found = {}, [None] * len(words)
            new = list({word: None for word, ids in zip(words, found) if ids is None})
            for word, encoded in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self._known[word] = np.array(encoded.ids, dtype=f"<u{self.width}").tobytes()
            found = map(self._known.__getitem__, words)
        return b"".join(found)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, kept with its known words for a worker's later tasks."""
    return WordTokenizer(definition)


def _filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    """The folder's filesystem and the path in it; local files are memory-mapped."""
    if folder.startswith("s3a://"):
        folder = "s3://" + folder.removeprefix("s3a://")
    if "://" in folder and not folder.startswith("file:"):
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(use_mmap=True), "/" + folder.removeprefix("file:").lstrip("/")


def write_token_files(
    docs: DataFrame, folder: str, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode ``docs`` and write its token files to a new ``folder`` that all executors share.

    ``definition`` is the content of a tokenizer's JSON file, whose tokens must not depend on text
    beyond white space. ``end_id`` closes every document; no special tokens are added otherwise. A
    null text is an empty one; a null identifier comes first. Every row becomes a document of its own.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        end = int(end_id).to_bytes(tokenizer.width, "little")
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        owners, offsets, out = [], [0], None
        for batch in batches:
            for owner, value in zip(batch.column(0), batch.column(1)):
                if out is None:
                    files, path = _filesystem(folder)
                    files.create_dir(path, recursive=True)
                    out = files.open_output_stream(f"{path}/{name}.ids")
                ids = tokenizer.encode(value.as_py() or "") + end
                out.write(ids)
                owners.append(_NO_ID if owner.as_py() is None else owner.as_py())
                offsets.append(offsets[-1] + len(ids) // tokenizer.width)
        if out is not None:
            out.close()
            with files.open_output_stream(f"{path}/{name}.idx") as index:
                index.write(np.array(offsets, dtype="<u8").tobytes() + np.array(owners, dtype="<i8").tobytes())
            row = ([part], [name], [len(owners)], [offsets[-1]], [tokenizer.width])
            kinds = (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32())
            yield pa.record_batch([pa.array(x, k) for x, k in zip(row, kinds)], names=["part", "file", "documents", "tokens", "width"])

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text))
    ordered = rows.repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(write, _MANIFEST).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the tokens of all documents before it; ``ids_crc32`` is the checksum of the ids
    as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _filesystem(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with files.open_input_file(f"{path}/{row['file']}.idx") as source:
                index, n = source.read_buffer(), row["documents"]
            offsets = np.frombuffer(index, dtype="<u8", count=n + 1).astype(np.int64)
            owners = np.frombuffer(index, dtype="<i8", offset=8 * (n + 1))
            with files.open_input_file(f"{path}/{row['file']}.ids") as source:
                ids = np.frombuffer(source.read_buffer(), dtype=f"<u{row['width']}")
            for at in range(0, n, 2000):
                own = offsets[at : at + 2001]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(own, own[1:])]
                owner = owners[at : at + 2000]
                columns = {
                    "doc_id": pa.array(owner, pa.int64(), mask=owner == _NO_ID),
                    "start": pa.array(own[:-1] + row["base"]),
                    "n_tokens": pa.array(np.diff(own)),
                    "ids_crc32": pa.array(sums, pa.int64()),
                }
                if with_ids:
                    flat = pa.array(ids[own[0] : own[-1]].astype(np.int32))
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(own - own[0], pa.int32()), flat)
                yield pa.record_batch(columns)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest").withColumn(
        "base", F.coalesce(F.sum("tokens").over(before), F.lit(0))
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a fixed number, so that small rows stay apart
    return parts.repartition(spread, "part").mapInArrow(read, schema)
