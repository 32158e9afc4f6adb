"""Prepares a text corpus for training: filter, de-duplicate, decontaminate, mix, tokenize.

Each stage takes the documents that the one before kept and works on all of them. Stages are
functions of (spark, docs, location); `location` also holds the benchmark to keep out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import quality_rules
from tillpoint.llm.decontamination import find_benchmark_text
from tillpoint.llm.jobs import read
from tillpoint.llm.mixing import mix_sources, repeat_documents
from tillpoint.llm.ngram_join import near_duplicates
from tillpoint.llm.storage import stored
from tillpoint.llm.token_files import read_token_files, write_token_files


def keep_good(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents that fail the standard quality rules."""
    ledger = quality_rules.rule_ledger(docs)
    return ledger.where(quality_rules.passes(quality_rules.STANDARD)).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.

    Documents without an id cannot be compared and stay. Different texts under one id count as
    documents of their own; of rows with equal ids and texts one stays.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        others = stored(near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct(), "duplicates")
        return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    rows = docs.withColumn("_text", F.xxhash64("text"))
    numbers = rows.where("doc_id IS NOT NULL").select("doc_id", "_text").distinct().orderBy("doc_id", "_text")
    numbers = stored(numbers.withColumn("_number", F.monotonically_increasing_id()), "document-numbers")
    rows = stored(rows.join(numbers, ["doc_id", "_text"], "left"), "numbered-documents")
    groups = near_duplicates(rows.select(F.col("_number").alias("doc_id"), "text"))
    others = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_number")).distinct(), "duplicates")
    kept = rows.join(others, "_number", "left_anti")
    return kept.where("_number IS NULL").unionByName(
        kept.where("_number IS NOT NULL").dropDuplicates(["_number"])).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drops documents that repeat ten consecutive words of a benchmark item."""
    key = F.xxhash64("doc_id", "text")
    found = find_benchmark_text(docs, read(spark, location, "benchmark"), key)
    hit = stored(found.where("n_hit > 0").select(F.col("key").alias("_key")).distinct(), "contaminated")
    return docs.join(hit, key == F.col("_key"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeats or samples documents until the sources have their shares of the mix."""
    return repeat_documents(mix_sources(docs, (3.0, 1.0, 2.0), share=1.5, max_epochs=2.0)).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Writes the token files and returns each document's place in them."""
    return read_token_files(write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing sources to target weights", mix),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Applies all stages to the documents table; each stage's result is stored."""
    docs = read(spark, location, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, location), name.replace(" ", "-"))
    return docs
