"""Data-quality checks. A check returns its violating rows and passes when there are none.

Column checks over one table run as a single aggregation (one ``count_if``
per checked column, all in the same pass) and are then unpivoted to one row
per failing column, so a table is scanned once however many columns it checks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _unpivot_counts(df: DataFrame, model: str, counts: dict[str, Column], value_name: str) -> DataFrame:
    agg = df.agg(*[c.alias(name) for name, c in counts.items()])
    long = agg.unpivot([], list(counts), "column_name", value_name)
    return long.select(F.lit(model).alias("model"), "column_name", F.col(value_name).cast("bigint"))


def not_null(df: DataFrame, model: str, columns: Sequence[str]) -> DataFrame:
    """(model, column_name, failures) for every listed column that holds NULLs."""
    out = _unpivot_counts(df, model, {c: F.count_if(F.col(c).isNull()) for c in columns}, "failures")
    return out.where(F.col("failures") > 0)


def accepted_range(df: DataFrame, model: str, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """(model, column_name, failures) for non-NULL values outside an inclusive range."""
    counts = {c: F.count_if(~F.col(c).between(lo, hi)) for c, (lo, hi) in ranges.items()}
    return _unpivot_counts(df, model, counts, "failures").where(F.col("failures") > 0)


def accepted_values(df: DataFrame, model: str, column: str, values: Iterable[str] | DataFrame) -> DataFrame:
    """(model, column_name, value, n) for non-NULL values outside the accepted set.

    The set is a literal list or a one-column DataFrame (a lookup table),
    which is used through an anti join.
    """
    present = df.where(F.col(column).isNotNull())
    if isinstance(values, DataFrame):
        ref = values.select(F.col(values.columns[0]).alias("__v")).distinct()
        bad = present.join(ref, F.col(column) == F.col("__v"), "left_anti")
    else:
        bad = present.where(~F.col(column).isin(list(values)))
    return (bad.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "n"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, most frequent first."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            .orderBy(F.col("n").desc(), *keys))


def orphans(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` matches no row of ``parent`` (exact comparison)."""
    return df.join(parent.select(key).distinct(), key, "left_anti")


def inverted_range(df: DataFrame, low: str, high: str) -> DataFrame:
    """Rows whose low bound exceeds their high bound (NULL sides are not listed)."""
    return df.where(F.col(low) > F.col(high))


def date_gaps(df: DataFrame, key: str, date: str, as_of: dt.date, days: int = 30) -> DataFrame:
    """Gaps longer than one day between consecutive dates of each key.

    The window filter runs before the ``lag``, so gaps that begin before the
    window are not seen. One row per key and date is assumed (a keyed mart),
    which bounds every window partition by the calendar length.
    """
    recent = df.where(F.col(date) >= F.date_sub(F.lit(as_of), days)).select(key, date)
    prev = F.lag(date).over(Window.partitionBy(key).orderBy(date))
    with_prev = recent.withColumn("gap_start", prev)
    gap = F.datediff(F.col(date), F.col("gap_start"))
    return (with_prev.where(gap > 1)
            .select(key, "gap_start", F.col(date).alias("gap_end"), gap.cast("int").alias("gap_days"))
            .orderBy(key, "gap_start"))


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def _age_hours(ts: Column, now: dt.datetime) -> Column:
    """Hours from a zone-less timestamp to ``now`` (both read as UTC wall clock)."""
    return F.timestamp_diff("MICROSECOND", ts, ntz_literal(now)) / F.lit(3_600_000_000.0)


def stale_keys(expected: DataFrame, loads: DataFrame, key: str, loaded_col: str, now: dt.datetime,
               max_age_hours: float = 25) -> DataFrame:
    """Expected keys that were never loaded or whose latest load is too old."""
    latest = loads.groupBy(key).agg(F.max(loaded_col).alias("latest_extracted_at"))
    joined = expected.select(key).distinct().join(latest, key, "left")
    age = _age_hours(F.col("latest_extracted_at"), now)
    status = (F.when(F.col("latest_extracted_at").isNull(), "never_loaded")
              .when(F.col("age_hours") > max_age_hours, "stale").otherwise("fresh"))
    return (joined.withColumn("age_hours", age).withColumn("status", status)
            .where(F.col("status") != "fresh")
            .orderBy(F.col("age_hours").desc_nulls_first(), key))


def source_freshness(df: DataFrame, source: str, loaded_col: str, now: dt.datetime,
                     warn_hours: float = 25, error_hours: float = 49) -> DataFrame:
    """Age of a table's latest load: pass, warn or error."""
    out = df.agg(F.max(loaded_col).alias("max_loaded_at"))
    out = out.withColumn("age_hours", _age_hours(F.col("max_loaded_at"), now))
    status = (F.when(F.col("age_hours") > error_hours, "error").when(F.col("age_hours") > warn_hours, "warn")
              .otherwise("pass"))
    return out.select(F.lit(source).alias("source"), "max_loaded_at", "age_hours", status.alias("status"))


def validate_batch(df: DataFrame, min_rows: int = 10) -> DataFrame:
    """Batch verdict: ``success`` with rows, ``warning`` with none; ``low_volume`` under ``min_rows``."""
    n = F.count(F.lit(1))
    return df.agg(n.alias("rows")).select(
        "rows",
        F.when(F.col("rows") > 0, "success").otherwise("warning").alias("status"),
        (F.col("rows") < min_rows).alias("low_volume"))


def schema_violations(df: DataFrame, required: Sequence[str], non_null: Sequence[str] = (),
                        max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Columns missing from the schema, NULLs in non-NULL columns and over-long strings.

    One row per (rule, column_name) with the number of failing rows; a missing
    column counts as one failure.
    """
    spark = df.sparkSession
    missing = [c for c in required if c not in df.columns]
    rows = [("missing_column", c, 1) for c in missing]
    counts = {f"null:{c}": F.count_if(F.col(c).isNull()) for c in non_null if c in df.columns}
    counts.update({f"length:{c}": F.count_if(F.length(c) > n)
                   for c, n in (max_lengths or {}).items() if c in df.columns})
    schema = "rule string, column_name string, failures bigint"
    out = spark.createDataFrame(rows, schema)
    if counts:
        long = df.agg(*[v.alias(k) for k, v in counts.items()]).unpivot([], list(counts), "k", "failures")
        parsed = long.select(F.split("k", ":")[0].alias("rule"), F.split("k", ":")[1].alias("column_name"),
                             F.col("failures").cast("bigint"))
        out = out.unionByName(parsed)
    return out.where(F.col("failures") > 0)
