"""The operators applied to the corpus tables: one row per document (or query vector) each.

Every function takes the session and the folder that holds one Parquet dataset per table, reads
whole tables and whole texts, and derives small checkable columns from an operator's real output.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.llm import (
    byte_bpe,
    conversation_repair,
    exact_dedup,
    hard_negatives,
    language_id,
    license_scan,
    mixing,
    near_dedup,
    packing,
    quality,
    substring_dedup,
    token_files,
    top_k_search,
)
from airspace.sources.tables import read_table, run_dir

#: Pattern of a word in corpus statistics.
WORD = r"[^\x20\x09-\x0D]+"


def tokenizer_file(name: str) -> Path:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode the ids again."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()
    encoded = read_table(spark, tables_dir, "documents").select(
        "doc_id", byte_bpe.encode_bpe("text", vocabulary).alias("ids")
    )
    decoded = encoded.withColumn("decoded", byte_bpe.decode_bpe("ids", vocabulary))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays: the one with the largest identifier."""
    labelled = exact_dedup.label_exact_duplicates(read_table(spark, tables_dir, "documents"))
    return labelled.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("text_digest")).alias("text_sha256")
    )


def _fold(doc_id: str, folds: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def learn_quality_labels(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model of the documents' labels, one fold in three held out."""
    taught = labels.where(_fold("doc_id", 3) != 1).select("doc_id", (F.col("quality") == 1).alias("good"))
    return quality.learn_quality(docs.where(_fold("doc_id", 3) != 1), taught)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document; a third of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_quality_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), quality.quality_score("text", model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements of every document, with the places of the phrases always reported."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").cast("long").alias("first_word"),
        F.array_max("phrase_starts").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("confidence").alias("score"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_dedup.label_near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def damaged_turns(conversations: DataFrame) -> DataFrame:
    """Conversations with one turn in four dropped, emptied, cut short, repeated or given another role."""
    turns = conversations.select("conv_id", "turn", *(F.coalesce(x, F.lit(" ")).alias(x) for x in ("role", "text")))
    key = F.concat_ws(":", "conv_id", F.coalesce(F.col("turn").cast("long").cast("string"), F.lit(" ")))
    damage = F.crc32(key.cast("binary")) % 20
    text = F.when(damage == 1, "").when(damage == 2, F.regexp_replace("text", "[.!?]", "")).otherwise(F.col("text"))
    return turns.where(damage != 0).select(
        "conv_id", "turn", F.when(damage == 4, "user").otherwise(F.col("role")).alias("role"), text.alias("text"),
        F.explode(F.when(damage == 3, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("copy"),
    )


def _conversation_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every conversation, whose turns come in order; only the digest is held."""
    owner = digest = None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch[x].to_pylist() for x in ("conv_id", "role", "text"))):
            if conv_id != owner:
                done.append((owner, digest))
                owner, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_rows(done)
    yield _digest_rows([(owner, digest)])


def _digest_rows(done: list[tuple]) -> pa.RecordBatch:
    done = [(owner, digest.hexdigest()) for owner, digest in done if digest]
    return pa.record_batch([pa.array([x for x, _ in done], pa.int64()), pa.array([x for _, x in done], pa.string())], names=["conv_id", "repaired_sha256"])


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage the conversations in a fixed way, repair their structure, and report faults, edits and the result."""
    conversations = read_table(spark, tables_dir, "conversations")
    report, turns = conversation_repair.repair_conversations(damaged_turns(conversations))
    in_order = turns.repartition("conv_id").sortWithinPartitions("conv_id", "section", "position")
    digests = in_order.mapInArrow(_conversation_digests, "conv_id long, repaired_sha256 string")
    numbers = {x: 0 for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    nothing = numbers | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    every = conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(digests, "conv_id", "left")
    return every.fillna(nothing).select("conv_id", *nothing)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Number of words of every document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes.

    Every row of ``documents`` has its own result, also where identifiers are missing or repeated.
    """
    sizes = document_sizes(read_table(spark, tables_dir, "documents")).withColumn("row", F.monotonically_increasing_id())
    stored = f"{run_dir(spark, 'source_mix')}/sizes"  # row numbers must not change between uses
    sizes.write.parquet(stored)
    return mixing.mix_sources(spark.read.schema(sizes.schema).parquet(stored), row="row").groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken"),
    ).drop("row")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files and read back where each one lies."""
    folder = run_dir(spark, "token_files")
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    token_files.write_token_files(docs, folder, definition, end_id=1)
    return token_files.read_token_files(spark, folder, with_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, and deal those into training steps."""
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), definition, end_id=1)
    stored = f"{run_dir(spark, 'packing')}/pieces"
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(stored)
    return packing.balance_steps(spark.read.parquet(stored)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "window", "step"
    )


def usable_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``embeddings`` with whole components ``floor(scale * x)`` as ``vector``, without vectors that lack any."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.col("embedding").isNotNull() & usable).withColumn("vector", whole)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector; a seventh of the labels is shifted to act as label noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), 256).select("vec_id", label.alias("label"), "vector")
    return hard_negatives.mine_hard_negatives(vectors.where("vec_id % 50 = 0"), vectors)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector, components in 64ths."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), 64).select("vec_id", "vector")
    return top_k_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents")
    counts = language_id.learn_languages(docs.where(_fold("doc_id", 5) != 0))
    return docs.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), language_id.identify_language("text", counts).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
