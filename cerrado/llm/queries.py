"""Jobs over the tables of a folder, one per operator, with the parameters for production runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.llm import (clustering, decontamination, exact_duplicates, mixing, near_duplicates, page_text, personal_data,
                         repeated_passages, sharding, toxicity, url_rules, whitening)
from cerrado.sources.tables import read_table


def shard_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes over all documents."""
    return sharding.assign_shards(read_table(spark, root, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_duplicates.exact_duplicates(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(read_table(spark, root, "documents"), (1, 2, 3), 3).select(
        "doc_id", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat passages of benchmark items, also in another order."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_articles(read_table(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    return repeated_passages.drop_repeated_passages(read_table(spark, root, "documents"), 20).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs, read_table(spark, root, "labels"), use=~held_out)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    counts = [personal_data.count_kind("fixed", k).alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("fixed_text", 256).alias("base_sha256"), F.col("all_text").alias("spans"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"), 3, 85).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 entries, after ten moves of their centroids."""
    found = clustering.cluster_vectors(read_table(spark, root, "embeddings"), k=8, dims=64, factor=1024, rounds=10,
                                       order=F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding; each distinct vector counts once."""
    return whitening.whiten_vectors(read_table(spark, root, "embeddings"), components=16, factor=64, shift=1_000_000)


CRAWL_POLICY = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to take by their URLs: the crawl policy first, then what it says about URLs that look alike."""
    return url_rules.judge_urls(read_table(spark, root, "pages"), CRAWL_POLICY).select("page_id", "host", "path", "rule", "verdict", "learned")
