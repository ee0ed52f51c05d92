"""Token counts of documents in flat token files that have no index.

A token file is a row of token ids in which a separator ends each document. It
is read in blocks, in any order and by many tasks. Each block is searched for
separators at once; a prefix scan over the blocks' small summaries then tells
where each block begins and which document runs into it, so documents that
cross blocks are counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_tokens(blocks: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Tokens of each document: ``file_no, document_no, n_tokens, first_token``.

    ``blocks`` has ``file_no, block_no, tokens``; blocks of a file follow each
    other by ``block_no`` and hold whole little-endian ids of ``width`` bytes.
    Documents are numbered from 0 in each file; separators do not count.
    ``first_token`` is the document's place in the file. What follows the last
    separator is a document too, unless it is empty. Null and empty blocks
    hold no tokens, and an empty table gives an empty result.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_py() or b"", f"<u{width}") for b in batch["tokens"]]
            ends = [np.flatnonzero(tokens == separator) for tokens in found]
            yield pa.record_batch([batch["file_no"], batch["block_no"], pa.array([len(t) for t in found], pa.int64()),
                                   pa.array(ends, pa.list_(pa.int64()))], ["file_no", "block_no", "n", "ends"])

    scanned = blocks.select(F.col("file_no").cast("bigint"), F.col("block_no").cast("bigint"), "tokens").mapInArrow(
        scan, "file_no bigint, block_no bigint, n bigint, ends array<bigint>")
    order = Window.partitionBy("file_no").orderBy("block_no")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = scanned.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    placed = placed.withColumn("last_end", F.col("base") + F.element_at(F.when(F.size("ends") > 0, F.col("ends")), -1))
    placed = placed.select("file_no", "base", "n", "ends",
                           F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("documents_before"),
                           F.coalesce(F.max("last_end").over(earlier), F.lit(-1)).alias("end_before"),
                           F.lead("base").over(order).isNull().alias("is_last"))
    ends = F.transform("ends", lambda e: e + F.col("base"))
    ends = F.concat(ends, F.when(F.col("is_last"), F.array(F.col("base") + F.col("n"))).otherwise(F.array().cast("array<bigint>")))
    begins = F.concat(F.array("end_before"), ends)
    rows = placed.select("file_no", "documents_before", "is_last", F.size("ends").alias("n_ends"), begins.alias("begins"), F.posexplode(ends).alias("k", "end"))
    rows = rows.withColumn("first_token", F.element_at("begins", F.col("k") + 1) + 1)
    return rows.where("NOT (is_last AND k = n_ends AND end = first_token)").select(
        "file_no", (F.col("documents_before") + F.col("k")).alias("document_no"), (F.col("end") - F.col("first_token")).alias("n_tokens"), "first_token")
