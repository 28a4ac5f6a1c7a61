"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` holds the labels and benchmark
tables, and works on all that the stage before it kept.  Rows that share a ``doc_id``
stay or go together; rows without one can't be named by a decision and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm import decontamination, mixing, ngram_join, passage_quality, queries, ring_sharding
from roadflow.session import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    score = passage_quality.scorer(queries.quality_model(spark, sf_dir))
    return docs.where(score("text") >= queries.GOOD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies (0.8 of their 5-word shingles in common) keep the document with the smallest id."""
    copies = ngram_join.near_copies(docs, width=5, percent=80).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold much of a benchmark's items."""
    found = decontamination.contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents an order in which every stretch holds the sources in their target weights: adds mix_slot and mix_offset."""
    return mixing.mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards of equal size, each in the order of the mixture: shard and slot replace the mixture's columns."""
    place = ["mix_slot", "mix_offset"]
    keys = docs.select("doc_id", F.crc32(F.col("text").cast("binary")).alias("code"), *place)
    dealt = ring_sharding.assign_shards(keys, F.col("code")).select("shard", *place, F.floor(F.col("mix_slot") / 1024).alias("cell"))
    dealt = ring_sharding.numbered(dealt, "shard", ring_sharding.cell_starts(dealt, "shard"), *place).withColumnRenamed("rank", "slot")
    return docs.drop("shard", "slot").join(dealt, place).drop(*place)


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next begins."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
