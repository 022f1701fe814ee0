"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import decontamination, line_dedup, main_text, mixing, personal_data, quality_rules, sharding, simhash, token_counts, toxicity, web_archives
from trafficlens.llm.storage import stored
from trafficlens.tables import read_table
from trafficlens.workspace import fresh_folder


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that its source repeats, and how many lines went."""
    return line_dedup.cleaned_pages(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item whose word shingles it contains to 0.8 or more."""
    found = decontamination.find_contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("row_key")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels, by id hash, is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document for the 50k byte-level vocabulary in TOKENIZER_DIR, and whether they exceed 1,024."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, with a digest of the kinds found by pattern and check alone."""
    found = read_table(spark, data_dir, "documents").select("doc_id", F.explode(F.array(personal_data.personal_data("text"))).alias("spans"))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archive packages in the shared folder, then read every record back."""
    folder = fresh_folder(spark, "web-archives")
    packages = stored(web_archives.write_packages(read_table(spark, data_dir, "pages"), folder), "web-archive-list")
    return web_archives.read_packages(spark, packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page and its length."""
    pages = read_table(spark, data_dir, "pages")
    text = main_text.extract_main_text("html", main_text.train(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of eight with equal row counts, and its place there."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))
