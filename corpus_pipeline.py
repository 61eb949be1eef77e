"""Prepare the corpus for training: keep good texts once, mix the sources, and encode the result.

Every stage works on what the one before it kept, written as Parquet, so a lost executor costs no more
than the stage at hand. Stages take and return the columns of ``documents``; the last one returns the
token ids. An empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspace.llm import byte_bpe, exact_dedup, mixing, near_dedup, quality, queries
from airspace.sources.tables import read_table, run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose quality score is below one half; null and empty texts are scored too."""
    model = queries.learn_quality_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score("text", model) >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the one with the largest identifier."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest identifier."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    Rows of one source that share an identifier are taken together.
    """
    key = ["doc_id", "source"]
    sizes = queries.document_sizes(docs).groupBy(*key).agg(F.sum("size").alias("size"))
    taken = mixing.mix_sources(sizes).where("taken").groupBy(*key).agg(F.count("*").cast("int").alias("__times"))
    taken = taken.toDF("__doc_id", "__source", "__times")
    same = docs["doc_id"].eqNullSafe(F.col("__doc_id")) & docs["source"].eqNullSafe(F.col("__source"))
    repeated = docs.join(taken, same).withColumn("__repeat", F.explode(F.sequence(F.lit(1), "__times")))
    return repeated.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix; a null text has none."""
    vocabulary = queries.tokenizer_file("byte_bpe_50k.tiktoken").read_bytes()
    encoded = docs.select("doc_id", "source", byte_bpe.encode_bpe("text", vocabulary).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
