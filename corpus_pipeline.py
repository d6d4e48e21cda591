"""The corpus pipeline: filter, score, deduplicate and pack documents, one stored table after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopseg.llm.packing import pack_table
from shopseg.llm.quality_network import KEEP_SCORE, fit_quality, quality_score
from shopseg.llm.quality_rules import fit_ratios, good_labels, judged
from shopseg.llm.repeated_spans import without_repeats
from shopseg.llm.simhash import near_duplicate_groups
from shopseg.llm.storage import stored


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word counts and read like trusted ones."""
    return judged(docs, fit_ratios(docs, good_labels(spark, sf_dir))).filter("kept").select("row.*")


def keep_by_network(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the byte network takes for good; it learns from all labelled documents, rejected ones too."""
    weights = fit_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_score(F.col("text"), weights) >= KEEP_SCORE)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows without doc_id stay."""
    groups = near_duplicate_groups(docs)
    later = groups.filter("doc_id > component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; n_chars follows the text."""
    columns = docs.columns
    cut = without_repeats(docs)
    return cut.withColumn("n_chars", F.when(F.col("removed_sentences") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_table(docs)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_network),
    ("near duplicates", keep_first_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
