"""Forecast service responses: fixed payload schema and flattening to readings.

A response body holds scalar site metadata plus ``hourly`` and ``daily``
objects of parallel arrays. The body is parsed once with ``from_json`` against
a fixed schema (measures are kept as written until they are cast to their exact
types); bodies that are not one JSON object are left out. Flattening is a
``posexplode`` of the time array with ``get(array, pos)`` for every measure, so
a missing or short measure array yields NULLs instead of failing the row, and a
value that does not fit its type is NULL alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cerrado.functions.text import is_json_object

# Hourly measures in payload order, with their stored types.
HOURLY_MEASURES = [
    ("temperature_2m", "decimal(5,2)"),
    ("relative_humidity_2m", "int"),
    ("precipitation", "decimal(6,2)"),
    ("wind_speed_10m", "decimal(5,2)"),
    ("wind_direction_10m", "int"),
    ("surface_pressure", "decimal(7,2)"),
    ("cloud_cover", "int"),
    ("visibility", "decimal(8,2)"),
    ("weather_code", "int"),
]

# Daily measures in payload order; sunrise and sunset are local time strings.
DAILY_MEASURES = [
    ("temperature_2m_max", "decimal(5,2)"),
    ("temperature_2m_min", "decimal(5,2)"),
    ("precipitation_sum", "decimal(7,2)"),
    ("rain_sum", "decimal(7,2)"),
    ("wind_speed_10m_max", "decimal(5,2)"),
    ("sunrise", "string"),
    ("sunset", "string"),
    ("uv_index_max", "decimal(4,2)"),
]


def _arrays(measures) -> str:
    return ", ".join(f"{name}: array<string>" for name, _ in measures)


PAYLOAD_SCHEMA = (
    "latitude decimal(9,6), longitude decimal(9,6), elevation decimal(7,2), "
    "timezone string, utc_offset_seconds int, "
    f"hourly struct<time: array<string>, {_arrays(HOURLY_MEASURES)}>, "
    f"daily struct<time: array<string>, {_arrays(DAILY_MEASURES)}>"
)


def parse_payloads(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``payload`` (the parsed body) and ``payload_ok`` (parsed as a JSON object)."""
    return (responses.withColumn("payload", F.from_json(F.col(body_col), PAYLOAD_SCHEMA))
            .withColumn("payload_ok", is_json_object(body_col)))


def local_to_utc(local_text: Column, offset_seconds: Column) -> Column:
    """A zone-less local ``yyyy-MM-ddTHH:mm`` string minus its UTC offset, as an instant.

    A malformed time string gives NULL rather than failing the whole run.
    """
    as_utc = F.try_to_timestamp(F.concat(local_text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mmX"))
    return F.timestamp_seconds(F.unix_seconds(as_utc) - F.coalesce(offset_seconds, F.lit(0)).cast("bigint"))


def _measure(array: str, typ: str) -> Column:
    """The value at ``pos`` in its stored type; NULL where it is missing or does not fit."""
    value = F.get(F.col(array), F.col("pos"))
    return value.try_cast("decimal(38,9)").try_cast(typ)


def _successful(responses: DataFrame) -> DataFrame:
    return parse_payloads(responses).where((F.col("status_code") == 200) & F.col("payload_ok"))


def flatten_hourly(responses: DataFrame) -> DataFrame:
    """One row per element of ``hourly.time`` of every successful response."""
    ok = _successful(responses).where(F.col("payload.hourly.time").isNotNull())
    exploded = ok.select("response_id", "location_id", "payload",
                         F.posexplode("payload.hourly.time").alias("pos", "t"))
    p = "payload"
    cols = [
        F.col("response_id"), F.col("location_id"),
        local_to_utc(F.col("t"), F.col(f"{p}.utc_offset_seconds")).alias("timestamp"),
        F.col(f"{p}.latitude").alias("latitude"), F.col(f"{p}.longitude").alias("longitude"),
        F.col(f"{p}.elevation").alias("elevation"), F.col(f"{p}.timezone").alias("timezone"),
    ]
    cols += [_measure(f"{p}.hourly.{m}", t).alias(m) for m, t in HOURLY_MEASURES]
    return exploded.select(*cols)


def flatten_daily(responses: DataFrame) -> DataFrame:
    """One row per element of ``daily.time`` of every successful response."""
    ok = _successful(responses).where(F.col("payload.daily.time").isNotNull())
    exploded = ok.select("response_id", "location_id", "payload",
                         F.posexplode("payload.daily.time").alias("pos", "t"))
    p = "payload"
    off = F.col(f"{p}.utc_offset_seconds")
    cols = [
        F.col("response_id"), F.col("location_id"),
        F.try_to_date(F.col("t")).alias("date"),
        F.col(f"{p}.latitude").alias("latitude"), F.col(f"{p}.longitude").alias("longitude"),
    ]
    for m, t in DAILY_MEASURES:
        array = f"{p}.daily.{m}"
        value = local_to_utc(F.get(F.col(array), F.col("pos")), off) if t == "string" else _measure(array, t)
        cols.append(value.alias(m))
    return exploded.select(*cols)


def payload_failures(responses: DataFrame) -> DataFrame:
    """Requests that yield no readings, with a reason, so the rest of a run goes on."""
    parsed = parse_payloads(responses)
    failed = (F.col("status_code").isNull() | (F.col("status_code") != 200)
              | ~F.col("payload_ok"))
    reason = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(~F.col("payload_ok"), F.lit("invalid_json"))
              .otherwise(F.concat(F.lit("http_"), F.coalesce(F.col("status_code").cast("string"), F.lit("")))))
    return parsed.where(failed).select("response_id", "location_id", "requested_at", "status_code",
                                       reason.alias("reason"))
