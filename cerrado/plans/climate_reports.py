"""Dashboard queries over the daily fact mart and the alert table.

Each report is a filter, a grouped aggregate and an ordering; Spark runs the
aggregate in two phases (partial before the shuffle, final after), so a large
mart moves only one small row per group and task. Top-k reports end in
``orderBy().limit(k)``, which Spark plans as a per-task top-k followed by a
single small merge. "Last N days" means ``date >= as_of - N`` with no upper
bound. Means of decimals are computed exactly (``sum / count``) before
rounding half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions.climate import PRECIPITATION_CLASSES, UV_RISK_LEVELS, rounded_mean
from cerrado.plans import climate
from cerrado.sources.tables import read_table

AS_OF = climate.DEFAULT_AS_OF
DEFAULT_REGION = "Litoral"


def _since(as_of: dt.date, days: int) -> Column:
    return F.col("date") >= F.date_sub(F.lit(as_of), days)


def _rank_order(col: str, values: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(v) for v in values]), F.col(col))


def busiest_location(facts: DataFrame) -> Column:
    """Scalar subquery: the site with the most fact rows (ties: smallest id)."""
    top = (facts.groupBy("location_id").count()
           .orderBy(F.col("count").desc(), F.col("location_id").asc()).limit(1))
    return top.select("location_id").scalar()


# ----------------------------------------------------------------- reports

def climate_overview(facts: DataFrame) -> DataFrame:
    return facts.agg(
        F.count_distinct("location_id").alias("total_locais"),
        F.count_distinct("date").alias("total_dias"),
        F.min("date").alias("data_inicial"),
        F.max("date").alias("data_final"),
        rounded_mean("temp_avg_c", 1, "decimal(7,1)").alias("temp_media_geral_c"),
        rounded_mean("precipitation_mm", 1, "decimal(8,1)").alias("precip_media_diaria_mm"))


def active_alert_count(alerts: DataFrame, as_of: dt.date = AS_OF, days: int = 7) -> DataFrame:
    return alerts.where(_since(as_of, days)).agg(F.count(F.lit(1)).alias("total_alertas"))


def temperature_trend(facts: DataFrame, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    return (facts.where(_since(as_of, days)).groupBy("date")
            .agg(rounded_mean("temp_max_c", 1, "decimal(6,1)").alias("temp_max"),
                 rounded_mean("temp_avg_c", 1, "decimal(7,1)").alias("temp_media"),
                 rounded_mean("temp_min_c", 1, "decimal(6,1)").alias("temp_min"))
            .orderBy("date"))


def _severity_count(level: str) -> Column:
    return F.count_if(F.col("severity") == level)


def alerts_by_type(alerts: DataFrame, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    return (alerts.where(_since(as_of, days)).groupBy(F.col("alert_type").alias("tipo_alerta"))
            .agg(F.count(F.lit(1)).alias("total"),
                 _severity_count("critical").alias("criticos"), _severity_count("high").alias("altos"),
                 _severity_count("medium").alias("medios"), _severity_count("low").alias("baixos"))
            .orderBy(F.col("total").desc(), F.col("tipo_alerta")))


def region_summary(facts: DataFrame, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    return (facts.where(_since(as_of, days)).groupBy(F.col("region").alias("regiao"))
            .agg(F.count_distinct("location_id").alias("cidades"),
                 rounded_mean("temp_avg_c", 1, "decimal(7,1)").alias("temp_media_c"),
                 rounded_mean("precipitation_mm", 1, "decimal(8,1)").alias("precip_media_mm"),
                 rounded_mean("temp_anomaly_c", 2, "decimal(8,2)").alias("anomalia_media_c"))
            .orderBy(F.col("temp_media_c").desc_nulls_last(), F.col("regiao").asc_nulls_first()))


def _one_site(facts: DataFrame, location, as_of: dt.date | None, days: int | None) -> DataFrame:
    loc = busiest_location(facts) if location is None else F.lit(location)
    out = facts.where(F.col("location_id") == loc)
    return out.where(_since(as_of, days)) if days is not None else out


def location_summary(facts: DataFrame, location: str | None = None, as_of: dt.date = AS_OF,
                     days: int = 90) -> DataFrame:
    return (_one_site(facts, location, as_of, days).groupBy("city_name", "state_name", "region")
            .agg(rounded_mean("temp_max_c", 1, "decimal(6,1)").alias("media_maxima"),
                 rounded_mean("temp_min_c", 1, "decimal(6,1)").alias("media_minima"),
                 rounded_mean("temp_avg_c", 1, "decimal(7,1)").alias("media_temperatura"),
                 F.round(F.max("temp_max_c"), 1).cast("decimal(5,1)").alias("recorde_max"),
                 F.round(F.min("temp_min_c"), 1).cast("decimal(5,1)").alias("recorde_min"),
                 rounded_mean("temp_anomaly_c", 2, "decimal(8,2)").alias("anomalia_media"),
                 F.round(F.avg("daylight_hours"), 1).alias("horas_luz_media")))


def period_summary(facts: DataFrame, location: str | None = None, as_of: dt.date = AS_OF,
                   days: int = 90) -> DataFrame:
    return _one_site(facts, location, as_of, days).agg(
        rounded_mean("temp_max_c", 1, "decimal(6,1)").alias("media_maxima"),
        rounded_mean("temp_min_c", 1, "decimal(6,1)").alias("media_minima"),
        rounded_mean("temp_avg_c", 1, "decimal(7,1)").alias("media_temperatura"),
        F.round(F.max("temp_max_c"), 1).cast("decimal(5,1)").alias("recorde_calor"),
        F.round(F.min("temp_min_c"), 1).cast("decimal(5,1)").alias("recorde_frio"),
        F.round(F.sum("precipitation_mm"), 0).cast("decimal(17,0)").alias("chuva_acumulada_mm"),
        F.count_if(F.col("precipitation_mm") > 0).alias("dias_com_chuva"),
        F.round(F.avg("daylight_hours"), 1).alias("horas_luz_media"),
        rounded_mean("temp_anomaly_c", 2, "decimal(8,2)").alias("anomalia_media_c"))


def monthly_anomaly(facts: DataFrame, location: str | None = None) -> DataFrame:
    return (_one_site(facts, location, None, None).groupBy("year_month")
            .agg(rounded_mean("temp_anomaly_c", 2, "decimal(8,2)").alias("anomalia_media"),
                 rounded_mean("temp_avg_c", 1, "decimal(7,1)").alias("temp_media"),
                 F.round(F.avg("temp_avg_30d_c"), 1).alias("baseline_30d"))
            .orderBy("year_month"))


def rainfall_by_city(facts: DataFrame, region: str = DEFAULT_REGION, as_of: dt.date = AS_OF,
                     days: int = 90) -> DataFrame:
    return (facts.where((F.col("region") == region) & _since(as_of, days))
            .groupBy("city_name", "state_code")
            .agg(F.round(F.sum("precipitation_mm"), 1).cast("decimal(18,1)").alias("acumulado_90d_mm"),
                 rounded_mean("precipitation_mm", 1, "decimal(8,1)").alias("media_diaria_mm"),
                 F.count_if(F.col("precipitation_mm") > 0).alias("dias_com_chuva"),
                 F.count_if(F.col("precipitation_class") == "heavy").alias("dias_chuva_forte"),
                 F.count_if(F.col("precipitation_class") == "extreme").alias("dias_chuva_extrema"),
                 rounded_mean("precip_anomaly_mm", 2, "decimal(9,2)").alias("anomalia_media_mm"))
            .orderBy(F.col("acumulado_90d_mm").desc_nulls_last(), F.col("city_name").asc_nulls_first()))


def monthly_rainfall(facts: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    return (facts.where(F.col("region") == region).groupBy("year_month", "city_name")
            .agg(F.round(F.sum("precipitation_mm"), 1).cast("decimal(18,1)").alias("acumulado_mensal_mm"),
                 F.count_if(F.col("precipitation_mm") > 0).alias("dias_com_chuva"))
            .orderBy("year_month", "city_name"))


def alerts_by_severity(alerts: DataFrame, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    return (alerts.where(_since(as_of, days)).groupBy(F.col("severity").alias("severidade"))
            .agg(F.count(F.lit(1)).alias("total"))
            .orderBy(_rank_order("severidade", climate.SEVERITIES)))


def daily_alert_history(alerts: DataFrame, as_of: dt.date = AS_OF, days: int = 60) -> DataFrame:
    return (alerts.where(_since(as_of, days)).groupBy("date")
            .agg(F.count(F.lit(1)).alias("total_alertas"),
                 _severity_count("critical").alias("criticos"), _severity_count("high").alias("altos"))
            .orderBy("date"))


def uv_distribution(facts: DataFrame, location: str | None = None, as_of: dt.date = AS_OF,
                    days: int = 90) -> DataFrame:
    return (_one_site(facts, location, as_of, days).groupBy(F.col("uv_risk_level").alias("nivel_uv"))
            .agg(F.count(F.lit(1)).alias("dias"),
                 rounded_mean("uv_index_max", 1, "decimal(8,1)").alias("uv_medio"))
            .orderBy(_rank_order("nivel_uv", UV_RISK_LEVELS)))


def location_catalog(facts: DataFrame) -> DataFrame:
    return (facts.select(F.col("location_id").alias("cidade"), "city_name", "state_code", "region")
            .distinct()
            .orderBy(F.col("region").asc_nulls_first(), F.col("city_name").asc_nulls_first(), "cidade"))


def load_summary(raw_daily: DataFrame) -> DataFrame:
    return raw_daily.groupBy("location_id").agg(F.count(F.lit(1)).alias("linhas"),
                                                F.max("_extracted_at").alias("ultima_extracao"))


def rain_class_share(facts: DataFrame, region: str = DEFAULT_REGION, as_of: dt.date = AS_OF,
                     days: int = 90) -> DataFrame:
    per_class = (facts.where((F.col("region") == region) & _since(as_of, days))
                 .groupBy(F.col("precipitation_class").alias("classe")).agg(F.count(F.lit(1)).alias("dias")))
    # At most five rows remain, so the grand total is a window over one tiny partition.
    total = F.sum("dias").over(Window.partitionBy())
    share = F.col("dias").cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return (per_class.withColumn("percentual", F.round(share, 1).cast("double"))
            .orderBy(_rank_order("classe", PRECIPITATION_CLASSES)))


def latest_collections(facts: DataFrame, k: int = 10) -> DataFrame:
    return (facts.groupBy("city_name", "state_code")
            .agg(F.max("date").alias("ultima_data"), F.max("_extracted_at").alias("ultima_coleta"))
            .orderBy(F.col("ultima_coleta").desc_nulls_last(), F.col("city_name").asc_nulls_first(),
                     F.col("state_code").asc_nulls_first())
            .limit(k))


def top_alert_cities(alerts: DataFrame, as_of: dt.date = AS_OF, days: int = 30, k: int = 15) -> DataFrame:
    return (alerts.where(_since(as_of, days)).groupBy("city_name", "state_code", "region")
            .agg(F.count(F.lit(1)).alias("total_alertas"), _severity_count("critical").alias("criticos"),
                 F.array_join(F.array_sort(F.collect_set("alert_type")), ", ").alias("tipos_detectados"))
            .orderBy(F.col("total_alertas").desc(), F.col("city_name").asc_nulls_first(),
                     F.col("state_code").asc_nulls_first(), F.col("region").asc_nulls_first())
            .limit(k))


def top_rain_anomalies(facts: DataFrame, region: str = DEFAULT_REGION, as_of: dt.date = AS_OF,
                       days: int = 60, k: int = 50) -> DataFrame:
    return (facts.where((F.col("region") == region) & _since(as_of, days)
                        & (F.abs("precip_anomaly_mm") > 5))
            .orderBy(F.abs("precip_anomaly_mm").desc(), "date", "location_id").limit(k)
            .select("date", "location_id", "city_name", "precipitation_mm", "precip_avg_30d_mm",
                    "precip_anomaly_mm"))


def latest_day_ranking(facts: DataFrame) -> DataFrame:
    latest = facts.select(F.max("date")).scalar()
    return (facts.where(F.col("date") == latest)
            .orderBy(F.col("temp_anomaly_c").desc_nulls_last(), "location_id")
            .select("location_id", "city_name", "state_code", "region", "temp_avg_c", "temp_anomaly_c",
                    "temp_avg_30d_c"))


SERIES_COLUMNS = ["date", "temp_max_c", "temp_avg_c", "temp_min_c", "temp_avg_30d_c", "temp_anomaly_c",
                  "temp_amplitude_c", "precipitation_mm", "precip_avg_30d_mm", "precipitation_class",
                  "wind_speed_max_kmh", "uv_index_max", "uv_risk_level", "daylight_hours", "is_weekend"]


def location_series(facts: DataFrame, location: str | None = None, as_of: dt.date = AS_OF,
                    days: int = 90) -> DataFrame:
    return _one_site(facts, location, as_of, days).select(*SERIES_COLUMNS).orderBy("date")


def region_rain_series(facts: DataFrame, region: str = DEFAULT_REGION, as_of: dt.date = AS_OF,
                       days: int = 90) -> DataFrame:
    return (facts.where((F.col("region") == region) & _since(as_of, days))
            .select("date", "location_id", "city_name", "precipitation_mm", "precipitation_class",
                    "precip_avg_30d_mm", "precip_anomaly_mm")
            .orderBy("date", F.col("city_name").asc_nulls_first(), "location_id"))


def recent_alerts(alerts: DataFrame, facts: DataFrame, location: str | None = None,
                  as_of: dt.date = AS_OF) -> DataFrame:
    """Three alert lists in one frame, tagged by ``lista``; an alert may be in several."""
    loc = busiest_location(facts) if location is None else F.lit(location)
    cols = ["date", "location_id", "city_name", "state_name", "region", "alert_type", "severity",
            "temp_max_c", "temp_min_c", "temp_anomaly_c", "precipitation_mm", "wind_speed_max_kmh",
            "uv_index_max"]
    recent = alerts.where(_since(as_of, 30))
    parts = [
        recent.select(F.lit("recentes").alias("lista"), *cols),
        recent.where(F.col("severity") == "critical").select(F.lit("criticos").alias("lista"), *cols),
        alerts.where((F.col("location_id") == loc) & _since(as_of, 90)).select(F.lit("cidade").alias("lista"), *cols),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.orderBy("lista", F.col("date").desc(), F.col("severity").desc(), "location_id")


# -------------------------------------------------------------- (spark, root)

def _facts(spark, root):
    return climate.daily_facts_job(spark, root)


def _alerts(spark, root):
    return climate.alerts_job(spark, root)


def climate_overview_job(spark: SparkSession, root: str) -> DataFrame:
    return climate_overview(_facts(spark, root))


def active_alert_count_job(spark: SparkSession, root: str) -> DataFrame:
    return active_alert_count(_alerts(spark, root))


def temperature_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return temperature_trend(_facts(spark, root))


def alerts_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts_by_type(_alerts(spark, root))


def region_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return region_summary(_facts(spark, root))


def location_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return location_summary(_facts(spark, root))


def period_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return period_summary(_facts(spark, root))


def monthly_anomaly_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_anomaly(_facts(spark, root))


def rainfall_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return rainfall_by_city(_facts(spark, root))


def monthly_rainfall_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_rainfall(_facts(spark, root))


def alerts_by_severity_job(spark: SparkSession, root: str) -> DataFrame:
    return alerts_by_severity(_alerts(spark, root))


def daily_alert_history_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_alert_history(_alerts(spark, root))


def uv_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return uv_distribution(_facts(spark, root))


def location_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    return location_catalog(_facts(spark, root))


def load_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return load_summary(read_table(spark, root, "weather_daily"))


def rain_class_share_job(spark: SparkSession, root: str) -> DataFrame:
    return rain_class_share(_facts(spark, root))


def latest_collections_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_collections(_facts(spark, root))


def top_alert_cities_job(spark: SparkSession, root: str) -> DataFrame:
    return top_alert_cities(_alerts(spark, root))


def top_rain_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return top_rain_anomalies(_facts(spark, root))


def latest_day_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_day_ranking(_facts(spark, root))


def location_series_job(spark: SparkSession, root: str) -> DataFrame:
    return location_series(_facts(spark, root))


def region_rain_series_job(spark: SparkSession, root: str) -> DataFrame:
    return region_rain_series(_facts(spark, root))


def recent_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    facts = _facts(spark, root)
    return recent_alerts(climate.derive_alerts(facts), facts)
