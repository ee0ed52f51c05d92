"""The daily climate run: new readings are merged into stored tables, and only what they touch is computed again.

A reading enters the 30-row baselines of its own day and of the 29 rows that
follow for its site. Those days are recomputed and their months replaced in the
fact table; all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.operators.stored_upsert import upsert_buckets, write_buckets
from cerrado.operators.upsert import upsert
from cerrado.plans import climate
from cerrado.session import work_path
from cerrado.sources import payloads
from cerrado.sources.tables import read_table

KEY = ["location_id", "date"]
BASELINE_ROWS = 30


def start_tables(raw_daily: DataFrame, sites: DataFrame, out: str) -> None:
    """Store the resolved daily readings, the facts and the alerts under ``out`` for later runs."""
    spark = raw_daily.sparkSession
    write_buckets(climate.resolve_daily(raw_daily, with_first=True), f"{out}/daily", ["location_id"])
    daily = spark.read.parquet(f"{out}/daily")
    climate.write_fact_mart(climate.build_daily_facts(climate.stage_daily(daily), sites), f"{out}/facts")
    climate.write_alerts(climate.derive_alerts(climate.read_fact_mart(spark, f"{out}/facts")), f"{out}/alerts")


def _touched_rows(daily: DataFrame, changed: DataFrame) -> DataFrame:
    """The rows needed to recompute what ``changed`` rows touch; ``is_touched`` marks those whose facts may differ.

    A window holds the days of one site, so it is bounded by the calendar.
    """
    rows = daily.join(changed.select("location_id").distinct(), "location_id", "left_semi")
    rows = rows.join(changed.withColumn("is_changed", F.lit(True)), KEY, "left")
    by_day = Window.partitionBy("location_id").orderBy("date")
    reach = BASELINE_ROWS - 1
    rows = rows.withColumn("is_touched", F.coalesce(F.max("is_changed").over(by_day.rowsBetween(-reach, 0)), F.lit(False)))
    needed = F.max("is_changed").over(by_day.rowsBetween(-reach, reach))
    return rows.withColumn("is_needed", needed).where("is_needed").drop("is_changed", "is_needed")


def compare_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every site and day whose alert is new, cleared or changed in type or severity."""
    old, new = ([F.col(c).alias(f"{side}_{c}") for c in ("alert_type", "severity")] for side in ("old", "new"))
    both = before.select(*KEY, *old).join(after.select(*KEY, *new), KEY, "full")
    change = (F.when(F.col("old_alert_type").isNull(), "new").when(F.col("new_alert_type").isNull(), "cleared")
              .when((F.col("old_alert_type") != F.col("new_alert_type")) | (F.col("old_severity") != F.col("new_severity")), "changed"))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *KEY, "change", "old_alert_type", "old_severity", "new_alert_type", "new_severity")


def collect_daily(responses: DataFrame, sites: DataFrame, out: str) -> DataFrame:
    """Merge forecast responses into the tables under ``out``; returns the alerts that changed.

    The alerts' changes are stored before a fact is replaced. Collecting the
    same responses again changes nothing and reports nothing.
    """
    spark = responses.sparkSession
    updates = payloads.flatten_daily(responses).join(responses.select("response_id", F.col("requested_at").alias("_extracted_at")), "response_id")

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return upsert(stored, new, ["location_id", "date"], "_extracted_at", climate.DAILY_MEASURE_COLS, climate.DAILY_SITE_COLS,
                      id_col="id", update_tiebreak="response_id", first_col=climate.FIRST_EXTRACTED)

    changed = upsert_buckets(f"{out}/daily", updates, KEY, ["location_id"], merge)
    ready = work_path(spark, "climate-run")
    rows = _touched_rows(spark.read.parquet(f"{out}/daily"), changed)
    touched = rows.where("is_touched").select(*KEY)
    facts = climate.build_daily_facts(climate.stage_daily(rows), sites).join(touched, KEY, "left_semi")
    facts.write.parquet(f"{ready}/facts")
    facts = spark.read.parquet(f"{ready}/facts").select(*climate.FACT_COLUMNS)

    months = [r.year_month for r in facts.select("year_month").distinct().collect()]      # bounded by the calendar
    held = spark.read.parquet(f"{out}/facts").where(F.col("year_month").isin(months)).select(*climate.FACT_COLUMNS)
    before = held.join(facts.select(*KEY), KEY, "left_semi")
    compare_alerts(climate.derive_alerts(before), climate.derive_alerts(facts)).write.parquet(f"{ready}/changes")
    held.join(facts.select(*KEY), KEY, "left_anti").select(*climate.FACT_COLUMNS).unionByName(facts).write.parquet(f"{ready}/months")
    climate.write_months(spark.read.parquet(f"{ready}/months"), f"{out}/facts")
    climate.write_alerts(climate.derive_alerts(climate.read_fact_mart(spark, f"{out}/facts")), f"{out}/alerts")
    return spark.read.parquet(f"{ready}/changes")


# -------------------------------------------------------------- (spark, root)

def alert_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """One run of the collector over all stored responses."""
    out, sites = work_path(spark, "climate"), climate.load_sites(spark, root)
    start_tables(read_table(spark, root, "weather_daily"), sites, out)
    return collect_daily(read_table(spark, root, "forecast_payloads"), sites, out)
