"""Contiguous shards of nearly equal size.

Documents are ordered by ``doc_id``. The running total of their sizes is cut at
equal targets, so every shard is one stretch of that order and differs from the
others by less than one document. Sizes are UTF-8 bytes of the text and one
more for a separator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.llm.running_totals import running_totals


def _size() -> Column:
    return F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0)) + 1


def _text_crc32() -> Column:
    return F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The shard of each document and its place there.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id, size, text_crc32, shard`` (from 0) and ``slot``
    (gapless from 0 in each shard, in order of ``doc_id``). A null text counts
    as empty. Rows with a null ``doc_id`` come first; repeated rows keep a slot
    each. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", _size().alias("size"), _text_crc32().alias("text_crc32"), F.lit(1).alias("row"))
    placed = running_totals(rows, ["doc_id", "text_crc32", "size"], ["size", "row"])
    # The middle of a document decides, so a cut is never further off than half a document.
    middle = (2 * F.col("size_before") + F.col("size")).cast("decimal(38,0)")
    shard = F.floor(middle * shards / (2 * F.col("size_total"))).cast("int")
    placed = placed.withColumn("shard", F.least(shard, F.lit(shards - 1)))
    first = placed.groupBy(F.col("shard").alias("of_shard")).agg(F.min("row_before").alias("first_row"))
    return placed.join(first, F.col("shard") == F.col("of_shard")).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row_before") - F.col("first_row")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The documents with their ``shard``, for writing them with ``partitionBy("shard")``.

    Only sizes and keys are shuffled. The first key of each shard, one row per
    shard, then decides where a document belongs, so texts stay where they are
    read. Rows alike in ``doc_id`` and text share a shard. An input column
    named ``shard`` is replaced.
    """
    key = F.struct(F.col("doc_id"), F.col("text_crc32"), F.col("size"))
    firsts = assign_shards(docs, shards).groupBy("shard").agg(F.min(key).alias("key")).orderBy("shard").collect()
    own = F.struct(F.col("doc_id"), _text_crc32().alias("text_crc32"), _size().alias("size"))

    def literal(first) -> Column:
        return F.struct(F.lit(first.doc_id).cast(docs.schema["doc_id"].dataType).alias("doc_id"),
                        F.lit(first.text_crc32).cast("bigint").alias("text_crc32"),
                        F.lit(first.size).cast("bigint").alias("size"))

    shard = reduce(lambda rest, row: F.when(own >= literal(row.key), F.lit(row.shard)).otherwise(rest), firsts, F.lit(0))
    return docs.withColumn("shard", shard.cast("int"))
