"""Turns raw documents into token ids for training.

Four stages run one after the other, each over everything its predecessor
kept and each written as Parquet before the next one reads it: documents of
poor quality go, one document of each near-duplicate group stays, the rest is
sampled to target shares of sources, languages and topics, and what remains
is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import bpe, mixing, queries, quality, simhash, tables
from orderlake.plans.workspace import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = queries.quality_model(spark, docs, sf_dir)
    return docs.where(quality.quality_score(F.col("text"), model) >= queries.GOOD)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    tables.bound_batches(spark)
    return simhash.drop_near_duplicates(docs)


def keep_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    tables.bound_batches(spark)
    return mixing.mix(docs).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their packed token ids, checked by decoding them."""
    tables.bound_batches(spark)
    codec = bpe.BytePairCodec(spark, bpe.read_ranks())
    coded = docs.select("doc_id", "source", "lang", "text", codec.round_trip(F.col("text")).alias("coded"))
    return coded.select(
        "doc_id", "source", "lang", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.ids",
        (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("mixture", keep_mixture),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's result."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
