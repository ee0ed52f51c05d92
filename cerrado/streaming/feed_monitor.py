"""Figures about the incident feed that are kept while it streams.

Sums and hashes per group live in the stream's state, so repeated and late
records count wherever they belong, and a restart goes on from the checkpoint.
Each batch writes the groups it changed under its own number; a batch that is
repeated writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cerrado.plans import incidents
from cerrado.session import work_path
from cerrado.sources import feed
from cerrado.sources.tables import table_path


def keep_groups(groups: DataFrame, out: str) -> StreamingQuery:
    """Start a query that stores every changed group of a streaming aggregation, until the stream is drained."""
    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/groups/batch={batch_id}")

    return (groups.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True).start())


def latest_groups(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The last state of every group that ``keep_groups`` stored."""
    rows = spark.read.parquet(f"{out}/groups")
    values = [c for c in rows.columns if c not in [*keys, "batch"]]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("last")).select(*keys, "last.*")


def throughput(records: DataFrame) -> DataFrame:
    """Messages, rejected messages and bytes per topic and clock hour (UTC) of the broker's timestamp."""
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)) * 3600)
    return feed.parse_messages(records).groupBy("topic", hour.alias("hour")).agg(
        F.count("*").alias("messages"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"))


def watch(records: DataFrame, out: str) -> None:
    """Bring the stored throughput (``out/throughput``) and deliveries per id (``out/deliveries``) up to date with a stream."""
    queries = [keep_groups(throughput(records), f"{out}/throughput"),
               keep_groups(incidents.deliveries_by_id(feed.valid_messages(records)), f"{out}/deliveries")]
    for query in queries:
        query.awaitTermination()


# -------------------------------------------------------------- (spark, root)

def feed_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    """The figures after the last record of the feed."""
    out = work_path(spark, "feed-monitor")
    keep_groups(throughput(feed.read_file_stream(spark, table_path(root, "incident_feed"))), out).awaitTermination()
    return latest_groups(spark, out, ["topic", "hour"])
