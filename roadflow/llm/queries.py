"""The corpus operators applied to whole tables: each function takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadflow.llm import decontamination, line_runs, mixing, ngram_join, passage_quality, personal_data, piece_tokenizer, ring_sharding, secret_tagging, spot_signatures, suffix_dedup, token_alignment

#: Documents that score less are taken for junk.
GOOD = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """Every fifth document or so, by its id, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str) -> passage_quality.AttentionModel:
    """A model of the labelled quality, fitted without the held-out documents."""
    labels = _table(spark, tables_dir, "labels").where(~_held_out()).select("doc_id", F.col("quality").cast("double").alias("label"))
    return passage_quality.train(_table(spark, tables_dir, "documents"), labels)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, and whether it counts as good."""
    score = passage_quality.scorer(quality_model(spark, tables_dir))
    scored = _table(spark, tables_dir, "documents").select("doc_id", _held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once 50-byte strings of earlier documents are removed."""
    cut = suffix_dedup.remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it stands in passages of the benchmark's items."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies, by the smallest doc_id in it."""
    return ngram_join.near_copies(_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard and a place in it for each document, with equal numbers of rows in all shards."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return ring_sharding.assign_shards(sizes, F.col("text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a mixture of all sources by their damped weights."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(documents)


def _with_next(documents: DataFrame, run: int = 256) -> DataFrame:
    """Each document with ``next``, the text of the one before it by doc_id; the first gets the last.

    Documents are ordered within short ranges of doc_id.  The highest one below each range
    joins it for the comparison, so no more than a range ever meets in a task.
    """
    ranges = documents.groupBy(F.floor(F.col("doc_id") / run).alias("range")).agg(F.max("doc_id").alias("top"))
    ranges = ranges.withColumn("wide", F.floor(F.col("range") / run))
    falling = Window.orderBy(F.desc("wide"))
    wide = ranges.groupBy("wide").agg(F.max("top").alias("top"))
    wide = wide.select("wide", F.coalesce(F.lead("top").over(falling), F.first("top").over(falling)).alias("after"))
    follows = F.lead("top").over(Window.partitionBy("wide").orderBy(F.desc("range")))
    links = ranges.select("range", "wide", follows.alias("follows")).join(wide, "wide")
    links = links.select("range", F.coalesce("follows", "after").alias("doc_id"), F.lit(True).alias("added"))
    rows = documents.withColumn("range", F.floor(F.col("doc_id") / run)).withColumn("added", F.lit(False))
    rows = rows.unionByName(documents.join(links, "doc_id"))
    order = Window.partitionBy("range").orderBy("added", F.desc("doc_id"))
    return rows.withColumn("next", F.lead("text").over(order)).where("not added").drop("range", "added")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each text and of an edited form that ends in words of the next document.

    The last third of the characters gives way to the first ones of the next document by
    falling doc_id; likenesses of the fingerprints show how well they tell an edit from
    another text.
    """
    documents = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next", F.lit(1), third))
    rows = _with_next(documents).select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "text", "next")
    spots = [spot_signatures.signatures(F.col(c)).alias(f"{c}_spots") for c in ("text", "edited", "next")]
    rows = rows.select("doc_id", "n_chars", "edited", *spots)
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.array_join(F.col("text_spots").cast("array<string>"), ",").alias("fingerprint"),
        F.array_join(F.col("edited_spots").cast("array<string>"), ",").alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("text_spots"), F.col("edited_spots")).alias("near_edited"),
        spot_signatures.likeness(F.col("text_spots"), F.col("next_spots")).alias("near_next"),
    )


def _span_list(spans: Column, kinds: tuple[str, ...]) -> Column:
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind and where it stands."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS[:4])],
        F.sha2(_span_list(F.col("known"), personal_data.KINDS), 256).alias("base_sha256"),
        _span_list(F.array_sort(F.concat("known", "added")), personal_data.KINDS).alias("spans"),
    )


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind and where they stand."""
    documents = _table(spark, tables_dir, "documents")
    found = secret_tagging.find_secrets(documents, secret_tagging.train(documents))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{name}") for kind, name in enumerate(secret_tagging.KINDS[:3])],
        F.sha2(_span_list(F.col("known"), secret_tagging.KINDS), 256).alias("base_sha256"),
        _span_list(F.array_sort(F.concat("known", "added")), secret_tagging.KINDS).alias("spans"),
    )


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without runs of lines that an earlier one already holds."""
    return line_runs.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def encode_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document as ids of the 32,000-piece vocabulary, and the text that they decode to, as digests."""
    tokens = piece_tokenizer.tokenize(_table(spark, tables_dir, "documents"))
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        "agrees",
    )


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens of each document line up, and how usual the linked pairs are in all documents."""
    scored = token_alignment.score_links(_table(spark, tables_dir, "documents"))
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
