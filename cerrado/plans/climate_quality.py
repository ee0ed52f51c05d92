"""Data checks of the climate layers (raw copies, staging, mart, alerts) and the suite runner."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions.climate import PRECIPITATION_CLASSES, UV_RISK_LEVELS
from cerrado.operators import quality as q
from cerrado.plans import climate
from cerrado.session import shared_folder
from cerrado.sources.tables import read_table

# Columns each layer declares not null.
NOT_NULL = {
    "raw_hourly": ["location_id", "timestamp", "_extracted_at"],
    "raw_daily": ["location_id", "date", "_extracted_at"],
    "stg_hourly": ["location_id", "observed_at", "latitude", "longitude", "_extracted_at", "_loaded_at"],
    "stg_daily": ["location_id", "date"],
    "facts": ["date", "location_id", "city_name", "year", "temp_max_c", "precipitation_class"],
    "alerts": ["date", "location_id", "alert_type", "severity"],
}

# Accepted inclusive ranges per layer and column.
RANGES = {
    "raw_hourly": {"temperature_2m": (-20, 55), "relative_humidity_2m": (0, 100), "precipitation": (0, 200),
                   "wind_speed_10m": (0, 300)},
    "raw_daily": {"temperature_2m_max": (-20, 60), "temperature_2m_min": (-30, 55), "precipitation_sum": (0, 500),
                  "uv_index_max": (0, 20)},
    "stg_hourly": {"latitude": (-35, 5), "longitude": (-75, -30), "temperature_c": (-20, 55),
                   "relative_humidity_pct": (0, 100), "precipitation_mm": (0, 200), "wind_direction_deg": (0, 360)},
    "stg_daily": {"precipitation_mm": (0, 500), "uv_index_max": (0, 20)},
    "facts": {"month": (1, 12), "temp_max_c": (-20, 60), "temp_min_c": (-30, 55), "temp_amplitude_c": (0, 40),
              "temp_anomaly_c": (-25, 25), "precipitation_mm": (0, 500), "uv_index_max": (0, 20),
              "daylight_hours": (10, 14)},
}

CHECK_TIME = climate.DEFAULT_CHECK_TIME
AS_OF = climate.DEFAULT_AS_OF


def layers(spark: SparkSession, root: str, materialize: bool = False) -> dict[str, DataFrame]:
    """The six checked layers. With ``materialize`` the fact mart, which most checks read, is
    checkpointed once in the shared checkpoint folder instead of being rebuilt by each check."""
    raw_daily = read_table(spark, root, "weather_daily")
    raw_hourly = read_table(spark, root, "weather_hourly")
    facts = climate.daily_facts_job(spark, root)
    if materialize:
        shared_folder(spark)
        facts = facts.checkpoint(eager=True)
    return {
        "raw_hourly": raw_hourly,
        "raw_daily": raw_daily,
        "stg_hourly": climate.stage_hourly(climate.resolve_hourly(raw_hourly)),
        "stg_daily": climate.stage_daily(climate.resolve_daily(raw_daily)),
        "facts": facts,
        "alerts": climate.derive_alerts(facts),
    }


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def not_null_violations(models: dict[str, DataFrame]) -> DataFrame:
    return _union([q.not_null(models[m], m, cols) for m, cols in NOT_NULL.items()])


def range_violations(models: dict[str, DataFrame]) -> DataFrame:
    return _union([q.accepted_range(models[m], m, r) for m, r in RANGES.items()])


def accepted_values_violations(models: dict[str, DataFrame], sites: DataFrame) -> DataFrame:
    return _union([
        q.accepted_values(models["raw_hourly"], "raw_hourly", "location_id", sites.select("location_id")),
        q.accepted_values(models["facts"], "facts", "precipitation_class", PRECIPITATION_CLASSES),
        q.accepted_values(models["facts"], "facts", "uv_risk_level", UV_RISK_LEVELS),
        q.accepted_values(models["alerts"], "alerts", "alert_type", climate.ALERT_TYPES),
        q.accepted_values(models["alerts"], "alerts", "severity", climate.SEVERITIES),
    ])


def orphan_alerts(alerts: DataFrame, sites: DataFrame) -> DataFrame:
    return q.orphans(alerts, sites, "location_id").select("date", "location_id", "alert_type", "severity")


def inverted_temperatures(facts: DataFrame) -> DataFrame:
    return q.inverted_range(facts, "temp_min_c", "temp_max_c").select("location_id", "date", "temp_min_c",
                                                                      "temp_max_c")


def date_gaps(facts: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return q.date_gaps(facts, "location_id", "date", as_of, 30)


def stale_locations(sites: DataFrame, raw_daily: DataFrame, now: dt.datetime = CHECK_TIME) -> DataFrame:
    return q.stale_keys(sites, raw_daily, "location_id", "_extracted_at", now, 25).select(
        "location_id", "latest_extracted_at", "age_hours", "status")


def source_freshness(raw_hourly: DataFrame, raw_daily: DataFrame, now: dt.datetime = CHECK_TIME) -> DataFrame:
    return (q.source_freshness(raw_hourly, "hourly", "_extracted_at", now)
            .unionByName(q.source_freshness(raw_daily, "daily", "_extracted_at", now)))


def checks(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every climate check by name, each returning its failing rows."""
    m = layers(spark, root, materialize=True)
    sites = read_table(spark, root, "weather_sites")
    return {
        "not_null_violations": not_null_violations(m),
        "range_violations": range_violations(m),
        "accepted_values_violations": accepted_values_violations(m, sites),
        "duplicate_fact_keys": q.duplicate_keys(m["facts"], ["location_id", "date"]),
        "orphan_alerts": orphan_alerts(m["alerts"], sites),
        "inverted_temperatures": inverted_temperatures(m["facts"]),
        "date_gaps": date_gaps(m["facts"]),
        "stale_locations": stale_locations(sites, m["raw_daily"]),
    }


def run_suite(spark: SparkSession, root: str, failures_dir: str | None = None) -> DataFrame:
    """Run every check at error severity; one (check_name, failures, status) row per check.

    With ``failures_dir`` each failing check's rows are stored in their own
    table there, and the run raises when any check fails. Without it the
    report is returned lazily (one union of per-check counts).
    """
    parts = []
    for name, df in checks(spark, root).items():
        if failures_dir:
            path = os.path.join(failures_dir, name)
            df.write.mode("overwrite").parquet(path)
            df = spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures"))
    report = _union(parts).withColumn("status", F.when(F.col("failures") > 0, "fail").otherwise("pass"))
    if failures_dir:
        failed = [r.check_name for r in report.where(F.col("status") == "fail").select("check_name").collect()]
        if failed:
            raise RuntimeError(f"data checks failed: {', '.join(sorted(failed))}")
    return report


# -------------------------------------------------------------- (spark, root)

def not_null_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return not_null_violations(layers(spark, root))


def range_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return range_violations(layers(spark, root))


def accepted_values_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return accepted_values_violations(layers(spark, root), read_table(spark, root, "weather_sites"))


def duplicate_daily_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return q.duplicate_keys(read_table(spark, root, "weather_daily"), ["location_id", "date"])


def orphan_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_alerts(climate.alerts_job(spark, root), read_table(spark, root, "weather_sites"))


def inverted_temperatures_job(spark: SparkSession, root: str) -> DataFrame:
    return inverted_temperatures(climate.daily_facts_job(spark, root))


def date_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return date_gaps(climate.daily_facts_job(spark, root))


def stale_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_locations(read_table(spark, root, "weather_sites"), read_table(spark, root, "weather_daily"))


def source_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return source_freshness(read_table(spark, root, "weather_hourly"), read_table(spark, root, "weather_daily"))


def climate_quality_suite_job(spark: SparkSession, root: str) -> DataFrame:
    return run_suite(spark, root)
