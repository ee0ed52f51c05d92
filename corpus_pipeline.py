"""The corpus pipeline: from raw documents to the shards of a training mix.

Toxic documents go, one document of each near-duplicate group stays, documents
that repeat benchmark items go, sources are mixed to target weights, and the
result is cut into shards of equal size. Every stage is written as Parquet in
the shared folder before the next one reads it, so a lost executor repeats a
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cerrado.llm.decontamination import drop_leaks
from cerrado.llm.mixing import mixed_documents
from cerrado.llm.near_duplicates import drop_near_duplicates
from cerrado.llm.sharding import shard_documents
from cerrado.llm.stored import stored
from cerrado.llm.toxicity import drop_toxic, fit
from cerrado.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learned from the folder's labels does not call toxic."""
    return drop_toxic(docs, fit(docs, read_table(spark, sf_dir, "labels")), threshold=0.3)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return drop_near_duplicates(docs, shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources that weigh 1, 2 and 3 in turn; documents of small sources repeat up to three times."""
    return mixed_documents(docs, weights=(1, 2, 3), max_repeats=3)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard, 0 to 7."""
    return shard_documents(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
