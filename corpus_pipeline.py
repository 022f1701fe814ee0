"""From raw documents to a training mix: filter, clean, deduplicate, decontaminate, mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; `run` writes
each result as Parquet and hands it, reread, to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import decontamination, line_dedup, mixing, simhash, toxicity
from trafficlens.llm.storage import stored
from trafficlens.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score is 0.5 or more."""
    model = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score("text", model) < 0.5)


def without_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of the texts that a large share of their source's documents repeat."""
    return line_dedup.drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints lie within 3 bits of each other."""
    return simhash.keep_one_of_each_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words the weighted mix takes of each remaining document."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
