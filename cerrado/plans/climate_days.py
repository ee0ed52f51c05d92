"""Reports that join the hourly and daily series, and runs of consecutive days.

A day is the calendar day in the zone in which both series are requested.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions import climate as cf
from cerrado.plans import climate

ZONE = "America/Sao_Paulo"
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def local_day(observed_at: str = "observed_at") -> Column:
    """The calendar day of an instant in ``ZONE``, whatever the session's zone is."""
    return F.convert_timezone(None, F.lit(ZONE), F.col(observed_at).cast("timestamp_ntz")).cast("date")


def consecutive_days(rows: DataFrame, keys: Sequence[str], date: str = "date") -> DataFrame:
    """Add ``run_start_key``, which is the same for all rows of an unbroken run of days.

    There must be one row per key and day, so a window is bounded by the calendar.
    """
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(date))
    return rows.withColumn("run_start_key", F.date_sub(date, number))


def alert_episodes(alerts: DataFrame) -> DataFrame:
    """Alerts of one site and type on consecutive days as one event, with its length and peaks."""
    kind = ["location_id", "alert_type"]
    rank = F.array_position(F.array(*map(F.lit, climate.SEVERITIES)), F.col("severity"))
    return consecutive_days(alerts, kind).groupBy(*kind, "run_start_key").agg(
        F.max("city_name").alias("city_name"), F.max("region").alias("region"), F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("days"), F.min_by("severity", rank).alias("peak_severity"), F.max("temp_max_c").alias("temp_max_c"),
        F.min("temp_min_c").alias("temp_min_c"), F.sum("precipitation_mm").cast("decimal(17,2)").alias("precipitation_mm"),
        F.max("wind_speed_max_kmh").alias("wind_speed_max_kmh")).select(
        "location_id", "city_name", "region", "alert_type", "start_date", "end_date", "days", "peak_severity", "temp_max_c", "temp_min_c",
        "precipitation_mm", "wind_speed_max_kmh")


def backfill_requests(sites: DataFrame, daily: DataFrame, hourly: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """For every site, the unbroken date ranges without a daily row or without any hourly one.

    Each site's own calendar is compared with its readings, so gaps at the
    edges of the period are found too, and sites without readings ask for all of it.
    """
    calendar = F.sequence(F.lit(first), F.lit(last))
    wanted = sites.select("location_id", "latitude", "longitude", F.explode(calendar).alias("date"))
    inside = F.col("date").between(F.lit(first), F.lit(last))
    held = daily.select("location_id", "date").where(inside).distinct().join(
        hourly.select("location_id", local_day().alias("date")).where(inside).distinct(), ["location_id", "date"])
    missing = consecutive_days(wanted.join(held, ["location_id", "date"], "left_anti"), ["location_id"])
    return missing.groupBy("location_id", "latitude", "longitude", "run_start_key").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").cast("int").alias("days")).select(
        "location_id", "start_date", "end_date", "days", "latitude", "longitude")


def hourly_daily_consistency(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Days whose hourly temperatures give another maximum or minimum than the daily series."""
    days = hourly.groupBy("location_id", local_day().alias("date")).agg(
        F.count("temperature_c").alias("readings"), F.max("temperature_c").alias("hourly_max_c"), F.min("temperature_c").alias("hourly_min_c"))
    both = days.join(daily.select("location_id", "date", "temp_max_c", "temp_min_c"), ["location_id", "date"])
    return both.where("hourly_max_c <> temp_max_c OR hourly_min_c <> temp_min_c").select(
        "location_id", "date", "readings", "hourly_max_c", "temp_max_c", "hourly_min_c", "temp_min_c")


def hourly_day_summary(hourly: DataFrame) -> DataFrame:
    """One row per site and day with means, extremes and the most frequent wind sector and weather."""
    key = ["location_id", "date"]
    degrees = F.col("wind_direction_deg")
    sector = F.when(degrees.between(0, 360), (F.floor((degrees + 22.5) / 45) % 8).cast("int"))
    means = {"humidity_avg_pct": "relative_humidity_pct", "pressure_avg_hpa": "surface_pressure_hpa", "cloud_cover_avg_pct": "cloud_cover_pct"}
    # One row per weather code first, so that the most frequent code needs no list of readings.
    codes = hourly.withColumn("date", local_day()).groupBy(*key, "wmo_weather_code").agg(
        F.count("*").alias("n"), *[f(c).alias(f"{out}_{part}") for out, c in means.items() for part, f in (("sum", F.sum), ("n", F.count))],
        F.min("visibility_m").alias("visibility_min_m"), F.count_if(F.col("precipitation_mm") > 0).alias("wet_hours"),
        *[F.count_if(sector == i).alias(f"sector_{i}") for i in range(len(SECTORS))])
    code = F.when(F.col("wmo_weather_code").isNotNull(), F.struct("n", "wmo_weather_code"))
    winds = F.array(*[F.sum(f"sector_{i}") for i in range(len(SECTORS))])
    days = codes.groupBy(*key).agg(
        F.sum("n").alias("readings"), *[(F.sum(f"{out}_sum").cast("double") / F.nullif(F.sum(f"{out}_n"), F.lit(0))).alias(out) for out in means],
        F.min("visibility_min_m").alias("visibility_min_m"), F.sum("wet_hours").alias("wet_hours"), winds.alias("winds"), F.max(code).alias("code"))
    most = F.array_max("winds")
    wind = F.when(most > 0, F.element_at(F.array(*map(F.lit, SECTORS)), F.array_position("winds", most).cast("int")))
    return days.select(*key, "readings", *means, "visibility_min_m", "wet_hours", wind.alias("wind_sector"),
                       F.when(F.col("code").isNotNull(), cf.wmo_label("code.wmo_weather_code")).alias("weather_label"))


# -------------------------------------------------------------- (spark, root)

def alert_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return alert_episodes(climate.alerts_job(spark, root))


def backfill_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """What to collect for 2024."""
    return backfill_requests(climate.load_sites(spark, root), climate.stage_daily_job(spark, root), climate.stage_hourly_job(spark, root),
                             dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def hourly_daily_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_daily_consistency(climate.stage_hourly_job(spark, root), climate.stage_daily_job(spark, root))


def hourly_day_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return hourly_day_summary(climate.stage_hourly_job(spark, root))
