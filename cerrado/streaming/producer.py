"""Producer side of the incident feed: resource choice, CSV reading, header mapping, stamping, publishing.

The open-data catalogue lists each dataset's resources; the first CSV named with
"municip" is preferred, else the first CSV. Its latest download is read record
by record, header variants are mapped onto the 24-field message, each record is
stamped with an id, and messages are published to the topic of their granularity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.session import work_path
from cerrado.sources import feed
from cerrado.sources.csv_files import csv_records
from cerrado.sources.tables import read_table
from cerrado.streaming import incident_stream

# Header variants tried after the canonical name, per message field.
HEADER_ALIASES = {
    "ano": ["Ano"], "mes": ["Mês", "mês"], "mes_ano": ["Mês-Ano"], "uf": ["UF", "sigla_uf"],
    "uf_nome": ["UF Nome"], "codigo_municipio": ["Código Município"], "municipio": ["Município"],
    "regiao": ["Região"], "tipo_crime": ["Tipo Crime"], "vitimas": ["Vítimas", "vítimas"],
    "ocorrencias": ["Ocorrências", "ocorrências", "quantidade"],
}
MUNICIPALITY_ONLY = ["codigo_municipio", "municipio", "regiao"]


STAMPED = ["id", "dataset_id", "resource_id", "granularidade", "data_extracao"]


def chosen_resource(resources: Column) -> Column:
    """The first CSV resource named with "municip", else the first CSV, else null; the case of both doesn't matter."""
    tables = F.filter(resources, lambda r: F.lower(r["format"]) == "csv")
    by_town = F.filter(tables, lambda r: F.lower(r["name"]).contains("municip"))
    return F.coalesce(F.get(by_town, F.lit(0)), F.get(tables, F.lit(0)))


def select_resource(catalogs: DataFrame) -> DataFrame:
    """``catalog_id, dataset_id, resource_id, granularidade, url`` of the resource to read; null without a CSV.

    ``granularidade`` is ``municipio`` if the resource's name says so, else ``estado``.
    """
    rows = catalogs.select("catalog_id", "dataset_id", chosen_resource(F.col("resources")).alias("taken"))
    level = F.when(F.lower("taken.name").contains("municip"), "municipio").when(F.col("taken").isNotNull(), "estado")
    return rows.select("catalog_id", "dataset_id", F.col("taken.id").alias("resource_id"), level.alias("granularidade"),
                       F.col("taken.url").alias("url"), F.col("taken").isNotNull().alias("has_csv"))


def latest_files(files: DataFrame) -> DataFrame:
    """``url, file_id, readable`` of each address's last download; readable tells whether it holds UTF-8 text."""
    readable = F.coalesce(F.is_valid_utf8(F.col("content").cast("string")), F.lit(False))
    return files.groupBy("url").agg(F.max("file_id").alias("file_id"), F.max_by(readable, "file_id").alias("readable"))


def resource_records(taken: DataFrame, files: DataFrame) -> DataFrame:
    """The CSV records of the chosen resources' latest files; a file that several datasets name is read once."""
    wanted = taken.select("url").join(latest_files(files), "url").select("file_id").distinct()
    return csv_records(files.join(wanted, "file_id", "left_semi"))


def resource_load_report(catalogs: DataFrame, files: DataFrame) -> DataFrame:
    """Per catalogue entry: the resource taken, how many records it holds, or why there are none.

    ``status`` is ``no_csv``, ``no_url``, ``no_file`` (never downloaded, or not
    text), ``no_data`` or ``success``.
    """
    taken = select_resource(catalogs)
    counts = resource_records(taken, files).groupBy("file_id").agg(F.count("*").alias("registros"))
    found = taken.join(latest_files(files), "url", "left").join(counts, "file_id", "left")
    records = F.coalesce("registros", F.lit(0))
    status = (F.when(~F.col("has_csv"), "no_csv").when(F.coalesce("url", F.lit("")) == "", "no_url")
              .when(~F.coalesce("readable", F.lit(False)), "no_file").when(records == 0, "no_data").otherwise("success"))
    return found.select("catalog_id", "dataset_id", "resource_id", "granularidade", status.alias("status"),
                        F.when(status == "success", records).otherwise(0).cast("bigint").alias("registros"))


def _cell(field: str) -> Column:
    """The cell below the field's header: ``''`` without such a header, null where the record is too short."""
    def place(name: str) -> Column:
        from_end = F.array_position(F.reverse("header"), name)       # of equal headers the last one counts
        return F.when(from_end > 0, F.size("header") - from_end)

    at = F.coalesce(*[place(name) for name in [field, *HEADER_ALIASES.get(field, [])]])
    return F.when(at.isNull(), "").otherwise(F.get("cells", at.cast("int")))


def canonicalize_incidents(records: DataFrame) -> DataFrame:
    """Map ``header, cells`` of every record onto the message fields; other columns stay.

    Only records of ``granularidade`` ``municipio`` carry the municipality fields.
    """
    fields = [f for f in feed.MESSAGE_FIELDS if f not in STAMPED]
    by_town = F.col("granularidade") == "municipio"
    values = [F.when(by_town, _cell(f)) if f in MUNICIPALITY_ONLY else _cell(f) for f in fields]
    return records.select("*", *[v.alias(f) for v, f in zip(values, fields, strict=True)]).drop("header", "cells")


def incident_records(catalogs: DataFrame, files: DataFrame) -> DataFrame:
    """Every record of every dataset's chosen resource in the fields of a message; datasets without data give none."""
    taken = select_resource(catalogs).where("url <> ''")
    sources = taken.join(latest_files(files), "url").select("catalog_id", "dataset_id", "resource_id", "granularidade", "file_id")
    return canonicalize_incidents(resource_records(taken, files).join(sources, "file_id")).drop("file_id")


def stamp_records(records: DataFrame, extracted_at: dt.datetime) -> DataFrame:
    """Add the id, a hash of where the record stands and what it holds, and the ISO time of the run.

    Reading an unchanged resource again gives the same ids, so the keyed tables
    merge what is sent twice.
    """
    ident = F.md5(F.to_json(F.struct(*records.columns)))
    return records.select(ident.alias("id"), "*", F.lit(extracted_at.replace(tzinfo=None).isoformat(timespec="seconds")).alias("data_extracao"))


def to_messages(records: DataFrame) -> DataFrame:
    """(topic, value) rows: one unkeyed UTF-8 JSON message per record, topic by granularity."""
    topic = (F.when(F.col("granularidade") == "municipio", feed.TOPICS["municipio"])
             .when(F.col("granularidade") == "estado", feed.TOPICS["estado"]).otherwise(feed.TOPICS["geral"]))
    ordered = [F.col(f) for f in feed.MESSAGE_FIELDS if f in records.columns]
    return records.select(topic.alias("topic"), F.to_json(F.struct(*ordered)).cast("binary").alias("value"))


def publish(messages: DataFrame, servers: str | None = None, path: str | None = None) -> None:
    """Send messages to the broker (needs the Kafka connector) or append them to a folder as a broker would deliver them."""
    if servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    elif path:
        messages.select("topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
                        F.lit(None).cast("binary").alias("key"), "value").write.mode("append").parquet(path)
    else:
        raise ValueError("give a broker address or a path")


def run_producer(catalogs: DataFrame, files: DataFrame, out: str, extracted_at: dt.datetime) -> DataFrame:
    """Read all datasets, publish their records and consume them into the keyed tables; returns the records.

    Under ``out``: ``records``, the published ``messages``, and the tables of
    the stream job in ``consumed``.
    """
    spark = catalogs.sparkSession
    stamp_records(incident_records(catalogs, files), extracted_at).write.mode("errorifexists").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    publish(to_messages(records), path=f"{out}/messages")
    incident_stream.consume(spark, f"{out}/messages", f"{out}/consumed")
    return records.select("catalog_id", "record_no", *feed.MESSAGE_FIELDS)


# -------------------------------------------------------------- (spark, root)

def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "resource_catalogs"), read_table(spark, root, "resource_files")


def resource_load_report_job(spark: SparkSession, root: str) -> DataFrame:
    return resource_load_report(*_inputs(spark, root))


def canonicalize_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """The records of all chosen CSV resources in the fields of a message, before they are stamped."""
    return incident_records(*_inputs(spark, root))


def incident_producer_job(spark: SparkSession, root: str) -> DataFrame:
    """The messages of a producer run, with their topics."""
    records = stamp_records(incident_records(*_inputs(spark, root)), dt.datetime.now())
    return to_messages(records).select("topic", F.col("value").cast("string").alias("message"))


def published_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    """A full run: read, publish, consume into the keyed tables."""
    return run_producer(*_inputs(spark, root), work_path(spark, "producer-run"), dt.datetime.now())
