"""Structured Streaming job: broker records -> parsed messages -> three tables keyed by id.

Each micro-batch is parsed against the fixed message schema, invalid messages
go to a reject table, and the valid ones are reduced to the latest per id and
written as the batch's own part of the keyed tables. A batch thus costs what
it holds, however large the tables have grown. Reading the tables resolves
the parts with the same ``max_by`` aggregation. Parts are named by batch id
and written with overwrite, so a replayed batch leaves the tables unchanged;
the checkpoint makes a restart resume after the last committed batch. Write
errors propagate and fail the batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.plans import incidents
from cerrado.session import shuffle_tasks, tasks_for, work_path
from cerrado.sources import feed
from cerrado.sources.tables import read_stored, table_path

MERGE_EVERY = 50
TABLES_DIR = "tables"
BASES_DIR = "bases"
MERGED_DIR = "merged"
REJECTS_DIR = "rejects"
METRICS_DIR = "batch_metrics"
CHECKPOINT_DIR = "_checkpoint"


def empty_tables(spark: SparkSession) -> DataFrame:
    cols = ", ".join(["table_name string"] + [f"{f} string" for f in feed.MESSAGE_FIELDS]
                     + ["timestamp timestamp", "topic string", "partition int", "offset bigint"])
    return spark.createDataFrame([], cols)


def _part(out: str, kind: str, batch_id: int, merge_every: int) -> str:
    return os.path.join(out, kind, f"generation={batch_id // merge_every}", f"batch={batch_id}")


def process_batch(batch: DataFrame, batch_id: int, out: str, merge_every: int = MERGE_EVERY) -> None:
    """Write one micro-batch's part of the keyed tables, its rejects and its row counts.

    Each table reads the batch anew. Parsed messages take many times the space
    of stored ones, so a batch kept in memory would have tasks read far more
    than their share of the feed. The larger a batch is, the more tasks merge it.
    """
    spark = batch.sparkSession
    rows, text_bytes = batch.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0))).first()
    parsed = feed.parse_messages(batch)
    valid = parsed.where(F.col("reject_reason").isNull()).select(
        "topic", "partition", "offset", "timestamp", *[F.col(f"msg.{f}").alias(f) for f in feed.MESSAGE_FIELDS])
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("reject_reason").alias("reason"), "raw")
    latest = incidents.merge_latest(incidents.project_to_table(valid))
    with shuffle_tasks(spark, tasks_for(text_bytes)):
        latest.write.mode("overwrite").parquet(_part(out, TABLES_DIR, batch_id, merge_every))
    rejects_path = os.path.join(out, REJECTS_DIR, f"batch={batch_id}")
    rejects.write.mode("overwrite").parquet(rejects_path)
    rejected = spark.read.schema(rejects.schema).parquet(rejects_path).count()
    counts = {"batch_id": batch_id, "rows": rows, "valid_rows": rows - rejected, "rejected_rows": rejected}
    spark.range(1).select(*[F.lit(n).cast("bigint").alias(c) for c, n in counts.items()]).write.mode("overwrite").parquet(
        _part(out, METRICS_DIR, batch_id, merge_every))
    if (batch_id + 1) % merge_every == 0:
        merge_generation(spark, out, batch_id // merge_every)


def _is_merged(spark: SparkSession, out: str, generation: int) -> bool:
    """Whether the base before ``generation`` is complete; the first generation has none and needs none."""
    if generation == 0:
        return True
    try:
        return not spark.read.parquet(os.path.join(out, MERGED_DIR, f"generation={generation}")).isEmpty()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def _generation_rows(spark: SparkSession, out: str, generation: int) -> DataFrame:
    """The base before a generation and the generation's committed parts, not yet resolved by id."""
    schema = empty_tables(spark).schema
    metrics = read_stored(spark, os.path.join(out, METRICS_DIR, f"generation={generation}"))
    rows = empty_tables(spark)
    if metrics is not None:
        last = metrics.agg(F.max("batch_id")).first()[0]
        parts = spark.read.schema(schema.add("batch", "long")).parquet(os.path.join(out, TABLES_DIR, f"generation={generation}"))
        rows = parts.where(F.col("batch") <= last).drop("batch")
    if generation:
        rows = rows.unionByName(spark.read.schema(empty_tables(spark).schema).parquet(os.path.join(out, BASES_DIR, f"generation={generation}")))
    return rows


def _resolved(spark: SparkSession, out: str, generation: int) -> DataFrame:
    """The keyed tables after a generation's committed parts.

    Large tables are dealt out by id to as many tasks as their size asks for.
    An id has one row at most in the base and in each part, so none is frequent.
    """
    rows = _generation_rows(spark, out, generation)
    text = sum((F.coalesce(F.octet_length(f), F.lit(0)).cast("bigint") for f in feed.MESSAGE_FIELDS), F.lit(0))
    tasks = tasks_for(rows.agg(F.coalesce(F.sum(text), F.lit(0))).first()[0])
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        rows = rows.repartition(tasks, "table_name", "id")
    return incidents.merge_latest(rows)


def merge_generation(spark: SparkSession, out: str, generation: int) -> None:
    """Merge a full generation of parts into the base of the next one.

    A note written last makes the base count. A merge that stops before that
    changes nothing for readers and is done again when its batch is repeated.
    Bases and parts of earlier generations are no longer read.
    """
    if _is_merged(spark, out, generation + 1):
        return
    _resolved(spark, out, generation).write.mode("overwrite").parquet(os.path.join(out, BASES_DIR, f"generation={generation + 1}"))
    spark.range(1).write.mode("overwrite").parquet(os.path.join(out, MERGED_DIR, f"generation={generation + 1}"))


def current_generation(spark: SparkSession, out: str) -> int:
    """The newest generation with a complete base, found in a number of looks that grows with the logarithm of theirs."""
    step = 1
    while _is_merged(spark, out, step):
        step *= 2
    low, high = step // 2, step          # low is merged, high isn't
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if _is_merged(spark, out, middle) else (low, middle)
    return low


def run_stream(stream: DataFrame, out: str, available_now: bool = True, merge_every: int = MERGE_EVERY):
    """Start the routing query; with ``available_now`` it drains what is there and stops.

    ``merge_every`` must stay the same for all runs into one folder.
    """
    writer = (stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out, merge_every))
              .option("checkpointLocation", os.path.join(out, CHECKPOINT_DIR)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def final_tables(spark: SparkSession, out: str) -> DataFrame:
    """The keyed tables after the last committed batch."""
    return _resolved(spark, out, current_generation(spark, out)).select("table_name", *feed.MESSAGE_FIELDS)


def batch_metrics(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, METRICS_DIR)).select("batch_id", "rows", "valid_rows",
                                                                     "rejected_rows")


def consume(spark: SparkSession, feed_path: str, out: str | None = None, files_per_trigger: int | None = None,
            merge_every: int = MERGE_EVERY) -> str:
    """Stream stored broker records at ``feed_path`` through the routing job into ``out``."""
    out = out or work_path(spark, "incident-stream")
    q = run_stream(feed.read_file_stream(spark, feed_path, files_per_trigger), out, merge_every=merge_every)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return out


# -------------------------------------------------------------- (spark, root)

def incident_stream_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Consume the feed as a stream from the earliest record and return the three keyed tables."""
    return final_tables(spark, consume(spark, table_path(root, "incident_feed")))


def incident_batch_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each micro-batch of a stream run over the feed."""
    return batch_metrics(spark, consume(spark, table_path(root, "incident_feed")))
