"""Incident messages from the broker: decoding, the fixed 24-field schema and validity."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_FIELDS = ["id", "dataset_id", "resource_id", "granularidade", "ano", "mes", "mes_ano", "uf", "uf_nome",
                 "tipo_crime", "vitimas", "ocorrencias", "data_extracao"]
INDICATOR_FIELDS = ["homicidio_doloso", "lesao_corp_morte", "latrocinio", "roubo_veiculo", "roubo_carga",
                    "roubo_inst_financeira", "furto_veiculo", "estupro"]
MUNICIPALITY_FIELDS = ["codigo_municipio", "municipio", "regiao"]
MESSAGE_FIELDS = COMMON_FIELDS + INDICATOR_FIELDS + MUNICIPALITY_FIELDS

MESSAGE_SCHEMA = ", ".join(f"{f} string" for f in MESSAGE_FIELDS)
POSITION = ["topic", "partition", "offset"]

# Broker record layout, as a Kafka source or a stored copy of one delivers it.
RECORD_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, timestampType int, "
                 "key binary, value binary")

# Topics by granularity.
TOPICS = {"municipio": "seg.ocorrencias.municipio", "estado": "seg.ocorrencias.estado",
          "geral": "seg.ocorrencias.geral"}


def decoded_value(value: Column) -> Column:
    """UTF-8 text of the message bytes; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_messages(records: DataFrame) -> DataFrame:
    """Broker records with ``raw`` (decoded text), ``msg`` (the parsed fields) and ``reject_reason``.

    A message is valid when its text is a JSON object whose ``id`` is present
    and not NULL; fields are read as strings exactly as sent.

    A parser may stop after the first value, so the text is read as the first
    of two list items: whatever follows the object then breaks the list. The
    parsed items leave a generator, which filters on them can't be pushed
    through, so every text is parsed once.
    """
    items = F.from_json(F.concat(F.lit("["), F.col("raw"), F.lit(",{}]")), f"array<struct<{MESSAGE_SCHEMA.replace(' string', ': string')}>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    out = records.withColumn("raw", decoded_value(F.col("value"))).select("*", F.explode(F.array(items)).alias("items"))
    is_object = F.coalesce(F.col("raw").rlike(r"^\s*\{") & (F.size("items") == 2), F.lit(False))
    message = F.get("items", F.lit(0))
    reason = F.when(~is_object, "invalid_json").when(message["id"].isNull(), "missing_id")
    return out.withColumns({"msg": message, "reject_reason": reason}).drop("items")


def valid_messages(records: DataFrame) -> DataFrame:
    """One row per valid message, repeated deliveries included, with its broker position."""
    p = parse_messages(records)
    return p.where(F.col("reject_reason").isNull()).select(
        "topic", "partition", "offset", "timestamp", *[F.col(f"msg.{f}").alias(f) for f in MESSAGE_FIELDS])


def rejected_messages(records: DataFrame) -> DataFrame:
    """Messages that cannot be parsed or carry no id, with the reason and the decoded text."""
    p = parse_messages(records)
    return p.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", F.col("reject_reason").alias("reason"), "raw")


def read_kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "earliest") -> DataFrame:
    """Subscribe to the incident topics from the earliest (or latest) offset.

    Needs the Kafka connector on the classpath; a stored copy of the topics
    can be streamed with :func:`read_file_stream` instead.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", starting)
            .option("failOnDataLoss", "true").load())


def read_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream stored broker records (Parquet files with the Kafka record layout) in arrival order."""
    r = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    if os.path.isfile(path):
        # A single stored file: stream its folder, restricted to that file name.
        return r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return r.parquet(path)
