"""Corpus jobs over the tables of a folder; each returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm import decontamination, mixing, quality_classifier, quality_rules, sharding, toxicity, training
from tillpoint.llm.hard_negatives import mine_hard_negatives
from tillpoint.llm.ngram_join import near_duplicates
from tillpoint.llm.substring_dedup import remove_repeated_passages
from tillpoint.llm.suffix_dedup import remove_repeated_strings
from tillpoint.llm.token_files import read_token_files, write_token_files
from tillpoint.llm.url_filter import UrlRule, judge_urls
from tillpoint.llm.vector_codes import compress_vectors
from tillpoint.llm.vectors import whole_vectors
from tillpoint.operators.scans import broadcast_if_small
from tillpoint.session import join_path


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(join_path(location, f"{table}.parquet"))


def document_quality(spark: SparkSession, location: str, threshold: float = 0.3) -> DataFrame:
    """Scores every document's quality with a classifier trained on the labelled ones."""
    documents = read(spark, location, "documents")
    fold = training.held_out_fold(5, 0)
    model = quality_classifier.train(training.training_rows(
        documents, read(spark, location, "labels"), "quality", fold, max_rows=4000))
    scored = quality_classifier.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, location: str, threshold: float = 0.3) -> DataFrame:
    """Scores every document's toxicity with a machine trained on the labelled ones."""
    documents = read(spark, location, "documents")
    fold = training.held_out_fold(4, 2)
    model = toxicity.train(training.training_rows(
        documents, read(spark, location, "labels"), "toxic", fold, max_rows=2000))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, location: str, policy: quality_rules.Policy = quality_rules.STANDARD) -> DataFrame:
    """Measurements of every document, and whether the base rules and the policy keep it."""
    ledger = quality_rules.rule_ledger(read(spark, location, "documents").select("doc_id", "text"))
    base = quality_rules.passes(quality_rules.BASE)
    return ledger.select("doc_id", *[f"measurements.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~base).alias("base_failed"), (base & quality_rules.passes(policy)).alias("kept"), "failed_rules")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    documents = read(spark, location, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(documents, (3.0, 1.0, 2.0), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, location: str, shards: int = 24) -> DataFrame:
    """Places every document into shards of near equal bytes."""
    placed = sharding.shard_documents(read(spark, location, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, location: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and reports each document as read from them.

    `tokenizer` is the path of a byte-level vocabulary file, by default the 50k one in
    TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read(spark, location, "documents"), tokenizer))


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of a benchmark item."""
    found = decontamination.find_benchmark_text(
        read(spark, location, "documents"), read(spark, location, "benchmark"), F.col("doc_id"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What remains of each document without passages that earlier documents hold."""
    cut = remove_repeated_passages(read(spark, location, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, location: str) -> DataFrame:
    """What remains of each document without strings of 50 bytes or more that earlier documents hold."""
    cut = remove_repeated_strings(read(spark, location, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, location: str) -> DataFrame:
    """Four bytes for each embedding, with its error and that of all embeddings of its label."""
    coded = compress_vectors(whole_vectors(read(spark, location, "embeddings"), 1024))
    by_label = coded.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.rows.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(coded.digest()).alias("codebooks_sha256"))


def hard_negatives(spark: SparkSession, location: str) -> DataFrame:
    """Rows of another label that score nearly as high as a positive, for every hundredth embedding.

    A seventh of the labels are moved on by one first, which gives close rows of different labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = whole_vectors(read(spark, location, "embeddings").where("label IS NOT NULL").withColumn("label", label), 256)
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word shingles, similarity 0.85 or more."""
    return near_duplicates(read(spark, location, "documents"), length=4, percent=85)


URL_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def page_verdicts(spark: SparkSession, location: str, rules: tuple[UrlRule, ...] = URL_RULES) -> DataFrame:
    """Which pages to keep by their URLs."""
    return judge_urls(read(spark, location, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "score")
