"""Climate pipeline: raw copies -> keyed raw tables -> staging -> daily fact mart -> alerts.

Plan shape: the raw copy is resolved by one aggregation on its key (map-side
combined), staging is a projection, the mart joins the site seed (a small
dimension that adaptive execution broadcasts once its measured size is under
the broadcast threshold, and sort-merge joins otherwise) and computes the
30-row rolling baseline with one window partitioned by site. After the key
resolution a site holds at most one row per date, so every window partition is
bounded by the length of the calendar, not by the size of the raw copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions import climate as cf
from cerrado.operators.upsert import resolve_latest, upsert
from cerrado.sources import payloads
from cerrado.sources.tables import read_table

HOURLY_MEASURE_COLS = [m for m, _ in payloads.HOURLY_MEASURES]
HOURLY_SITE_COLS = ["latitude", "longitude", "elevation", "timezone"]
DAILY_MEASURE_COLS = ["temperature_2m_max", "temperature_2m_min", "precipitation_sum", "rain_sum",
                      "wind_speed_10m_max", "sunrise", "sunset", "uv_index_max"]
DAILY_SITE_COLS = ["latitude", "longitude"]

HOURLY_RAW_COLUMNS = ["id", "location_id", "timestamp", *HOURLY_SITE_COLS, *HOURLY_MEASURE_COLS, "_extracted_at"]
DAILY_RAW_COLUMNS = ["id", "location_id", "date", *DAILY_SITE_COLS, *DAILY_MEASURE_COLS, "_extracted_at"]

SITE_COLUMNS = ["city_name", "state_name", "state_code", "country", "region", "latitude", "longitude", "altitude_m"]

# Reporting clock of the dashboards and checks.
DEFAULT_AS_OF = dt.date(2024, 12, 31)
DEFAULT_CHECK_TIME = dt.datetime(2025, 1, 3, 0, 0)

# Alert rules, first match wins: (type, condition on the fact row).
ALERT_RULES = [
    ("extreme_heat", lambda: F.col("temp_max_c") > 40),
    ("frost", lambda: F.col("temp_min_c") < 0),
    ("heavy_rain", lambda: F.col("precipitation_mm") > 80),
    ("high_winds", lambda: F.col("wind_speed_max_kmh") > 90),
    ("extreme_uv", lambda: F.col("uv_index_max") >= 11),
    ("heat_anomaly", lambda: F.col("temp_anomaly_c") > 5),
    ("cold_anomaly", lambda: F.col("temp_anomaly_c") < -5),
    ("precip_anomaly", lambda: F.col("precip_anomaly_mm") > 40),
]
ALERT_TYPES = [name for name, _ in ALERT_RULES]
SEVERITIES = ["critical", "high", "medium", "low"]


# ---------------------------------------------------------------- raw tables

FIRST_EXTRACTED = "_first_extracted_at"


def resolve_hourly(raw: DataFrame, with_first: bool = False) -> DataFrame:
    """Keyed hourly table from its append-only copy: latest extraction wins the
    measures (NULLs included, ties to the greater id), the earliest keeps the
    site columns. ``with_first`` adds the time of that earliest extraction."""
    raw = raw.withColumn(FIRST_EXTRACTED, F.col("_extracted_at"))
    out = resolve_latest(raw, ["location_id", "timestamp"], ["_extracted_at", "id"],
                         ["id", *HOURLY_MEASURE_COLS, "_extracted_at"], [*HOURLY_SITE_COLS, FIRST_EXTRACTED])
    return out.select(*HOURLY_RAW_COLUMNS, *([FIRST_EXTRACTED] if with_first else []))


def resolve_daily(raw: DataFrame, with_first: bool = False) -> DataFrame:
    """Keyed daily table from its append-only copy (same rule as hourly)."""
    raw = raw.withColumn(FIRST_EXTRACTED, F.col("_extracted_at"))
    out = resolve_latest(raw, ["location_id", "date"], ["_extracted_at", "id"],
                         ["id", *DAILY_MEASURE_COLS, "_extracted_at"], [*DAILY_SITE_COLS, FIRST_EXTRACTED])
    return out.select(*DAILY_RAW_COLUMNS, *([FIRST_EXTRACTED] if with_first else []))


# ------------------------------------------------------------------- staging

def stage_daily(resolved: DataFrame, loaded_at=None) -> DataFrame:
    """Renamed, typed daily readings with the daily mean; rows without date or site dropped."""
    loaded = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    mx, mn = F.col("temperature_2m_max"), F.col("temperature_2m_min")
    return (resolved.where(F.col("date").isNotNull() & F.col("location_id").isNotNull())
            .select(
                "location_id", "date", "latitude", "longitude",
                mx.alias("temp_max_c"), mn.alias("temp_min_c"),
                ((mx + mn) / F.lit(2).cast("decimal(1,0)")).cast("decimal(6,3)").alias("temp_avg_c"),
                F.col("precipitation_sum").alias("precipitation_mm"),
                F.col("rain_sum").alias("rain_mm"),
                F.col("wind_speed_10m_max").alias("wind_speed_max_kmh"),
                "uv_index_max",
                F.col("sunrise").alias("sunrise_at"), F.col("sunset").alias("sunset_at"),
                "_extracted_at", loaded.alias("_loaded_at")))


def stage_hourly(resolved: DataFrame, loaded_at=None) -> DataFrame:
    """Renamed, typed hourly readings; rows without time or site dropped."""
    loaded = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    names = ["temperature_c", "relative_humidity_pct", "precipitation_mm", "wind_speed_kmh",
             "wind_direction_deg", "surface_pressure_hpa", "cloud_cover_pct", "visibility_m",
             "wmo_weather_code"]
    return (resolved.where(F.col("timestamp").isNotNull() & F.col("location_id").isNotNull())
            .select("location_id", F.col("timestamp").alias("observed_at"), "latitude", "longitude",
                    F.col("elevation").alias("elevation_m"), "timezone",
                    *[F.col(src).alias(dst) for src, dst in zip(HOURLY_MEASURE_COLS, names)],
                    "_extracted_at", loaded.alias("_loaded_at")))


def hourly_conditions(staged_hourly: DataFrame) -> DataFrame:
    """Fahrenheit temperature, Beaufort force and weather label of staged hourly readings."""
    return staged_hourly.select(
        "location_id", "observed_at",
        cf.to_fahrenheit("temperature_c").alias("temperature_f"),
        cf.beaufort("wind_speed_kmh").alias("beaufort"),
        cf.wmo_label("wmo_weather_code").alias("weather_label"))


# ---------------------------------------------------------------------- mart

FACT_COLUMNS = [
    "date", "year", "month", "day", "year_month", "day_of_week", "is_weekend", "quarter",
    "location_id", "city_name", "state_name", "state_code", "country", "region",
    "latitude", "longitude", "altitude_m",
    "temp_max_c", "temp_min_c", "temp_avg_c", "temp_amplitude_c", "temp_anomaly_c", "temp_avg_30d_c",
    "precipitation_mm", "rain_mm", "precip_avg_30d_mm", "precip_anomaly_mm", "precipitation_class",
    "wind_speed_max_kmh", "uv_index_max", "uv_risk_level", "sunrise_at", "sunset_at", "daylight_hours",
    "_extracted_at",
]


def rolling_mean_rows(df: DataFrame, key: str, order: str, columns: dict[str, str], rows: int = 30) -> DataFrame:
    """Trailing mean over ``rows`` rows (the current one included) per ``key``.

    Adds ``<out>__sum`` and ``<out>__n`` (exact decimal sum and non-NULL count)
    and ``<out>`` (their ratio as a double). Short frames at the start of a
    series use the rows available; a frame without values gives NULL.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-(rows - 1), 0)
    for src, out in columns.items():
        df = (df.withColumn(f"{out}__sum", F.sum(src).over(w))
                .withColumn(f"{out}__n", F.count(src).over(w)))
        ratio = F.col(f"{out}__sum") / F.col(f"{out}__n").cast("decimal(20,0)")
        df = df.withColumn(out, F.when(F.col(f"{out}__n") > 0, ratio.cast("double")))
    return df


def _anomaly(value: str, base: str, out_type: str):
    mean = F.col(f"{base}__sum") / F.col(f"{base}__n").cast("decimal(20,0)")
    return F.round(F.col(value) - mean, 2).cast(out_type)


def build_daily_facts(staged: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily fact mart: staged days with site attributes, calendar, 30-row
    baselines and anomalies, rain and UV classes and daylight."""
    site = sites.select("location_id", *SITE_COLUMNS)
    d = staged.drop("latitude", "longitude").join(site, "location_id", "left")
    d = rolling_mean_rows(d, "location_id", "date",
                          {"temp_avg_c": "temp_avg_30d_c", "precipitation_mm": "precip_avg_30d_mm"})
    cal = cf.calendar_columns("date")
    return d.select(
        "date", *[cal[c].alias(c) for c in ["year", "month", "day", "year_month", "day_of_week",
                                             "is_weekend", "quarter"]],
        "location_id", *SITE_COLUMNS[:5], "latitude", "longitude", "altitude_m",
        "temp_max_c", "temp_min_c", "temp_avg_c",
        F.round(F.col("temp_max_c") - F.col("temp_min_c"), 2).cast("decimal(6,2)").alias("temp_amplitude_c"),
        _anomaly("temp_avg_c", "temp_avg_30d_c", "decimal(7,2)").alias("temp_anomaly_c"),
        "temp_avg_30d_c",
        "precipitation_mm", "rain_mm", "precip_avg_30d_mm",
        _anomaly("precipitation_mm", "precip_avg_30d_mm", "decimal(8,2)").alias("precip_anomaly_mm"),
        cf.precipitation_class("precipitation_mm").alias("precipitation_class"),
        "wind_speed_max_kmh", "uv_index_max",
        cf.uv_risk_level("uv_index_max").alias("uv_risk_level"),
        "sunrise_at", "sunset_at",
        cf.daylight_hours("sunrise_at", "sunset_at").alias("daylight_hours"),
        "_extracted_at",
    )


def derive_alerts(facts: DataFrame) -> DataFrame:
    """At most one alert per site and day, by the first matching rule, with a
    severity computed independently of the type. Days without alert drop out."""
    kind = None
    for name, cond in ALERT_RULES:
        c = cond()
        kind = F.when(c, F.lit(name)) if kind is None else kind.when(c, F.lit(name))
    tmax, rain = F.col("temp_max_c"), F.col("precipitation_mm")
    severity = (F.when((tmax > 45) | (rain > 150), "critical")
                .when((tmax > 40) | (rain > 80), "high")
                .when((F.col("temp_anomaly_c") > 5) | (F.col("uv_index_max") >= 11), "medium")
                .otherwise("low"))
    return (facts.withColumn("alert_type", kind).where(F.col("alert_type").isNotNull())
            .select("date", "location_id", "city_name", "state_name", "state_code", "region",
                    "alert_type", severity.alias("severity"), "temp_max_c", "temp_min_c",
                    "temp_anomaly_c", "precipitation_mm", "wind_speed_max_kmh", "uv_index_max"))


# ------------------------------------------------------------------ writers

def write_fact_mart(facts: DataFrame, path: str) -> None:
    """Publish the mart fully rebuilt: partitioned by month, files sorted by site.

    Tasks take ranges of month and site, so a month is written by as many
    tasks as its size asks for, and every file holds few sites (Parquet
    min/max statistics then skip files).
    """
    (facts.repartitionByRange("year_month", "location_id").sortWithinPartitions("year_month", "location_id", "date")
     .write.mode("overwrite").option("overwriteSchema", "true")
     .partitionBy("year_month").parquet(path))


def write_months(facts: DataFrame, path: str) -> None:
    """Replace the months that ``facts`` holds in a published mart; other months keep their files."""
    (facts.repartitionByRange("year_month", "location_id").sortWithinPartitions("year_month", "location_id", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(path))


def read_fact_mart(spark: SparkSession, path: str, since: dt.date | None = None) -> DataFrame:
    """Read a published mart; with ``since`` only the month folders that can hold those dates are listed.

    A ``date`` predicate alone does not prune ``year_month`` folders, so the
    matching partition predicate is added explicitly.
    """
    facts = spark.read.parquet(path)
    if since is not None:
        facts = facts.where((F.col("year_month") >= since.strftime("%Y-%m")) & (F.col("date") >= F.lit(since)))
    return facts.select(*FACT_COLUMNS)


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Publish the alert table, fully rebuilt each run."""
    alerts.sortWithinPartitions("location_id", "date").write.mode("overwrite").parquet(path)


# -------------------------------------------------------------- (spark, root)

def load_sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_sites")


def upsert_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed hourly readings resolved from the replicated copy."""
    return resolve_hourly(read_table(spark, root, "weather_hourly"))


def upsert_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed daily readings resolved from the replicated copy."""
    return resolve_daily(read_table(spark, root, "weather_daily"))


def stage_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_daily(upsert_daily_job(spark, root))


def stage_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_hourly(upsert_hourly_job(spark, root))


def hourly_conditions_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_conditions(stage_hourly_job(spark, root))


def daily_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily fact mart built from the raw daily copy and the site seed."""
    return build_daily_facts(stage_daily_job(spark, root), load_sites(spark, root)).select(*FACT_COLUMNS)


def alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return derive_alerts(daily_facts_job(spark, root))


def flatten_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_hourly(read_table(spark, root, "forecast_payloads"))


def flatten_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_daily(read_table(spark, root, "forecast_payloads"))


def payload_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return payloads.payload_failures(read_table(spark, root, "forecast_payloads"))


def collect_updates(resolved: DataFrame, flattened: DataFrame, responses: DataFrame, key: str,
                    measure_cols, site_cols, columns) -> DataFrame:
    """Upsert flattened readings (extraction time = the response's request time)."""
    updates = flattened.join(responses.select("response_id", F.col("requested_at").alias("_extracted_at")),
                             "response_id")
    merged = upsert(resolved, updates, ["location_id", key], "_extracted_at", measure_cols, site_cols,
                    id_col="id", update_tiebreak="response_id", first_col=FIRST_EXTRACTED)
    return merged.select(*columns)


def climate_collect_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Collector run: flattened responses upserted into the resolved raw tables.

    Returns the new hourly table. With ``out`` both new versions (hourly and
    daily) and the failed requests are written under it as fresh folders;
    inputs are never overwritten, so a re-run after a stop repeats no effect.
    """
    responses = read_table(spark, root, "forecast_payloads")
    hourly = collect_updates(resolve_hourly(read_table(spark, root, "weather_hourly"), with_first=True), payloads.flatten_hourly(responses), responses,
                             "timestamp", HOURLY_MEASURE_COLS, HOURLY_SITE_COLS, HOURLY_RAW_COLUMNS)
    if out:
        daily = collect_updates(resolve_daily(read_table(spark, root, "weather_daily"), with_first=True), payloads.flatten_daily(responses), responses,
                                "date", DAILY_MEASURE_COLS, DAILY_SITE_COLS, DAILY_RAW_COLUMNS)
        hourly.write.mode("overwrite").parquet(f"{out}/weather_hourly")
        daily.write.mode("overwrite").parquet(f"{out}/weather_daily")
        payloads.payload_failures(responses).write.mode("overwrite").parquet(f"{out}/payload_failures")
    return hourly


def incremental_replication_job(spark: SparkSession, root: str,
                                cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Append-only replication by cursor: target rows plus source rows newer than the target's cursor."""
    from cerrado.operators.replication import replicate_incremental
    raw = read_table(spark, root, "weather_hourly")
    target = (raw.where(F.col("_airbyte_extracted_at") < F.lit(cutoff).cast("timestamp"))
              .select(*HOURLY_RAW_COLUMNS))
    return replicate_incremental(upsert_hourly_job(spark, root), target, "_extracted_at")
