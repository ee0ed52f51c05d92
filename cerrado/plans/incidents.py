"""Incident feed: parsed messages, rejects, the three keyed tables and their reports.

The keyed tables are one ``max_by`` aggregation per (table, id) over the valid
messages, ordered by broker time and position. The aggregation is combined on
the map side, so an id delivered many times, or a municipality present in a
large share of the messages, never gathers in one task. The streaming job in
:mod:`cerrado.streaming.incident_stream` applies the same merge per
micro-batch, so both give the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.text import parse_count
from cerrado.sources import feed
from cerrado.sources.tables import read_table

TABLE_FIELDS = {
    "municipio": feed.MESSAGE_FIELDS,
    "estado": feed.COMMON_FIELDS + feed.INDICATOR_FIELDS,
    "geral": feed.COMMON_FIELDS,
}
ORDER = ["timestamp", "topic", "partition", "offset"]


def table_name(granularity: Column) -> Column:
    """Routing by exact granularity: municipio, estado, anything else (NULL too) geral."""
    return (F.when(granularity == "municipio", "municipio").when(granularity == "estado", "estado")
            .otherwise("geral"))


def project_to_table(messages: DataFrame) -> DataFrame:
    """Messages tagged with their table; fields the table lacks are NULL."""
    t = table_name(F.col("granularidade"))
    cols = [t.alias("table_name")]
    for f in feed.MESSAGE_FIELDS:
        if f in TABLE_FIELDS["geral"]:
            cols.append(F.col(f))
        elif f in TABLE_FIELDS["estado"]:
            cols.append(F.when(t != "geral", F.col(f)).alias(f))
        else:
            cols.append(F.when(t == "municipio", F.col(f)).alias(f))
    return messages.select(*cols, *ORDER)


def merge_latest(rows: DataFrame, fields: list[str] = feed.MESSAGE_FIELDS) -> DataFrame:
    """One row per (table_name, id): the message greatest in (timestamp, topic, partition, offset).

    Only ``fields`` of it are kept and moved between tasks.
    """
    kept = [f for f in fields if f != "id"] + ORDER
    value = F.struct(*kept)
    out = rows.groupBy("table_name", "id").agg(F.max_by(value, F.struct(*ORDER)).alias("__v"))
    return out.select("table_name", "id", *[F.col(f"__v.{c}").alias(c) for c in kept])


def keyed_tables(records: DataFrame, fields: list[str] = feed.MESSAGE_FIELDS) -> DataFrame:
    """The three keyed tables, or some of their fields, from a batch of broker records."""
    return merge_latest(project_to_table(feed.valid_messages(records)), fields).select("table_name", *fields)


def totals_by_municipality(municipio_rows: DataFrame) -> DataFrame:
    return (municipio_rows.groupBy("codigo_municipio")
            .agg(F.count(F.lit(1)).alias("linhas"), F.sum(parse_count("ocorrencias")).alias("ocorrencias"),
                 F.sum(parse_count("vitimas")).alias("vitimas")))


def by_state_month(estado_rows: DataFrame) -> DataFrame:
    return (estado_rows.groupBy("uf", parse_count("ano").cast("int").alias("ano"),
                                parse_count("mes").cast("int").alias("mes"))
            .agg(F.count(F.lit(1)).alias("linhas"), F.sum(parse_count("ocorrencias")).alias("ocorrencias"),
                 F.sum(parse_count("vitimas")).alias("vitimas")))


COMPARED_FIELDS = sorted(f for f in feed.MESSAGE_FIELDS if f != "id")


def deliveries_by_id(messages: DataFrame) -> DataFrame:
    """How often each id was delivered, when, and which fields differ between its copies.

    A field is compared by the least and greatest 64-bit hash of its values,
    NULL being one, so every id has a small state of fixed size however often
    it is sent; that serves batches and streams alike.
    """
    marks = {f: F.xxhash64(F.col(f).isNull(), F.coalesce(f, F.lit(""))) for f in COMPARED_FIELDS}
    groups = messages.groupBy("id").agg(
        F.count("*").alias("deliveries"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        *[agg(mark).alias(f"{side}_{f}") for f, mark in marks.items() for side, agg in (("least", F.min), ("most", F.max))])
    changed = F.array_compact(F.array(*[F.when(F.col(f"least_{f}") != F.col(f"most_{f}"), f) for f in COMPARED_FIELDS]))
    return groups.select("id", "deliveries", changed.alias("changed_fields"), "first_timestamp", "last_timestamp")


def repeated_ids(deliveries: DataFrame) -> DataFrame:
    """The ids delivered more than once, and whether any field changed."""
    return deliveries.where("deliveries > 1").select(
        "id", "deliveries", (F.size("changed_fields") > 0).alias("changed"), "changed_fields", "first_timestamp", "last_timestamp")


# -------------------------------------------------------------- (spark, root)

def _feed(spark, root):
    return read_table(spark, root, "incident_feed")


def incident_messages_parsed_job(spark: SparkSession, root: str) -> DataFrame:
    return feed.valid_messages(_feed(spark, root))


def incident_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return feed.rejected_messages(_feed(spark, root))


def incident_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    return repeated_ids(deliveries_by_id(feed.valid_messages(_feed(spark, root))))


def keyed_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the three keyed tables (equal to the streaming job's result)."""
    return keyed_tables(_feed(spark, root))


def incident_totals_by_municipality_job(spark: SparkSession, root: str) -> DataFrame:
    t = keyed_tables(_feed(spark, root), ["codigo_municipio", "ocorrencias", "vitimas"])
    return totals_by_municipality(t.where(F.col("table_name") == "municipio"))


def incidents_by_state_month_job(spark: SparkSession, root: str) -> DataFrame:
    t = keyed_tables(_feed(spark, root), ["uf", "ano", "mes", "ocorrencias", "vitimas"])
    return by_state_month(t.where(F.col("table_name") == "estado"))
