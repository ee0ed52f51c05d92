"""Slowly changing dimensions, calendars and keyed fact loads as set-based DataFrame steps.

The change feeds are applied as whole batches: ordering inside a business key
(``lag`` / ``lead`` over that key's changes) replaces row-by-row procedures,
and surrogate keys come from :func:`cerrado.operators.keys.assign_keys`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.operators.keys import assign_keys


def _null_safe_differs(cols: Sequence[str], prev_prefix: str) -> Column:
    cond = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.col(f"{prev_prefix}{c}"))
        cond = d if cond is None else (cond | d)
    return cond


def _relevant_events(changes: DataFrame, key: str, order: Sequence[str], insert_value: str = "insert") -> DataFrame:
    """Events from each key's first insert on: that insert plus later non-insert changes.

    Updates before the first insert and repeated inserts do nothing, so they
    are dropped here. The first insert is a window aggregate over the key, so
    this step and the ordered windows that follow share one shuffle on the key.
    """
    pos = F.struct(*order)
    first = F.min(F.when(F.col("op") == insert_value, pos)).over(Window.partitionBy(key))
    ev = changes.withColumn("__pos", pos).withColumn("__first", first)
    return ev.where((F.col("__pos") == F.col("__first"))
                    | ((F.col("op") != insert_value) & (F.col("__pos") > F.col("__first"))))


def apply_scd2(changes: DataFrame, key: str, tracked: Sequence[str], effective: str, seq: str,
               sk: str, start_col: str = "data_inicio", end_col: str = "data_fim",
               current_col: str = "ativo") -> DataFrame:
    """Type 2 dimension from a change feed.

    Changes apply in (effective, seq) order. An update whose tracked values
    differ NULL-safely from the current version's closes that version at its
    effective date and opens a new one. Because a no-change update leaves the
    state equal to its own values, the current state after every relevant
    event is that event's values; a version opens wherever they differ from
    the previous relevant event's. Surrogate keys number versions in opening
    order.
    """
    order = [effective, seq]
    ev = _relevant_events(changes, key, order)
    w = Window.partitionBy(key).orderBy(*order)
    for c in tracked:
        ev = ev.withColumn(f"__prev_{c}", F.lag(c).over(w))
    first_event = F.lag(F.lit(1)).over(w).isNull()
    ev = ev.withColumn("__first_event", first_event)
    opens = ev.where(F.col("__first_event") | _null_safe_differs(tracked, "__prev_"))
    wv = Window.partitionBy(key).orderBy(*order)
    versions = opens.select(key, *tracked, F.col(effective).alias(start_col), seq,
                            F.lead(effective).over(wv).alias(end_col))
    versions = versions.withColumn(current_col, F.col(end_col).isNull())
    keyed = assign_keys(versions, [start_col, seq], sk)
    return keyed.select(sk, key, *tracked, start_col, end_col, current_col)


def apply_scd3(changes: DataFrame, key: str, col: str, previous_col: str, effective: str, seq: str,
               sk: str, carried: Sequence[str] = ()) -> DataFrame:
    """Type 3 dimension: the current value and the one it replaced.

    An insert creates the row (previous NULL); an update with a different
    value moves the current one to ``previous_col``. Same-value updates and
    unknown keys do nothing. ``carried`` columns come from the insert.
    Surrogate keys number rows in insert order.
    """
    order = [effective, seq]
    ev = _relevant_events(changes, key, order)
    w = Window.partitionBy(key).orderBy(*order)
    ev = ev.withColumn("__prev", F.lag(col).over(w))
    ev = ev.withColumn("__change", F.col("__prev").isNotNull() & ~F.col(col).eqNullSafe(F.col("__prev")))
    last = F.struct(*order)
    per_key = ev.groupBy(key).agg(
        F.max_by(F.col(col), last).alias(col),
        F.max_by(F.when(F.col("__change"), F.col("__prev")), F.when(F.col("__change"), last)).alias(previous_col),
        F.min_by(F.struct(*carried, *order), last).alias("__ins") if carried else F.min(last).alias("__ins"),
    )
    out = per_key.select(key, *[F.col(f"__ins.{c}").alias(c) for c in carried], col, previous_col,
                         F.col(f"__ins.{effective}").alias("__ins_eff"), F.col(f"__ins.{seq}").alias("__ins_seq"))
    keyed = assign_keys(out, ["__ins_eff", "__ins_seq"], sk)
    return keyed.select(sk, key, *carried, col, previous_col)


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date, sk: str = "sk_data") -> DataFrame:
    """One row per day, both ends included; key = days since ``start`` + 1."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range(days).select((F.col("id") + 1).cast("int").alias(sk), d.alias("data_completa"),
                                    F.dayofmonth(d).alias("dia"), F.month(d).alias("mes"), F.year(d).alias("ano"))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Gap-free dates from ``start`` up to but excluding ``end``."""
    days = max((end - start).days, 0)
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
