"""Keyed upserts expressed as one aggregation.

A keyed table fed by an append-only copy (or by a batch of updates) is
resolved by grouping on the key and picking, per column group, the value of
the latest or the earliest row. ``max_by`` / ``min_by`` are ordinary
aggregates, so Spark pre-aggregates on the map side before the shuffle: a key
that holds a large share of the rows costs one small buffer per task, never a
whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _struct(cols: Sequence[str | Column]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


def resolve_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   latest_cols: Sequence[str], earliest_cols: Sequence[str] = (),
                   earliest_order: Sequence[str | Column] | None = None) -> DataFrame:
    """One row per key: ``latest_cols`` from the row greatest in ``order``,
    ``earliest_cols`` from the row least in ``earliest_order`` (default ``order``).

    NULLs in the chosen row are kept (a NULL in the latest row stays NULL).
    Exact repeated rows do not change the result, and the result does not
    depend on row order as long as ``order`` is a total order within a key, so
    the operation is idempotent.
    """
    earliest_order = list(earliest_order) if earliest_order is not None else list(order)
    aggs = [F.max_by(_struct(latest_cols), _struct(order)).alias("__latest")]
    if earliest_cols:
        aggs.append(F.min_by(_struct(earliest_cols), _struct(earliest_order)).alias("__earliest"))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"__latest.{c}").alias(c) for c in latest_cols]
    cols += [F.col(f"__earliest.{c}").alias(c) for c in earliest_cols]
    return out.select(*cols)


def upsert(existing: DataFrame, updates: DataFrame, keys: Sequence[str], extracted_col: str,
           update_cols: Sequence[str], keep_cols: Sequence[str], id_col: str | None = None,
           update_tiebreak: str | None = None, first_col: str | None = None) -> DataFrame:
    """Merge a batch of updates into a keyed table.

    A key on one side only keeps that side's values. On conflict the row with
    the later ``extracted_col`` supplies ``update_cols`` and ``extracted_col``
    (the update wins ties; among updates the greater ``update_tiebreak``);
    ``keep_cols`` stay those of the earliest extraction (existing side first on
    ties). ``id_col`` is kept from the existing row; new keys get NULL.

    A stored row's ``extracted_col`` is that of its latest update. Name in
    ``first_col`` the column that holds its earliest extraction, else a later
    batch can replace what an earlier extraction set; the result carries the
    column on, so applying a batch twice changes nothing.
    """
    tb = F.col(update_tiebreak).cast("bigint") if update_tiebreak else F.lit(0).cast("bigint")
    e = existing.select(*keys, *(update_cols + [extracted_col]), *keep_cols,
                        *( [id_col] if id_col else []),
                        F.lit(0).alias("__side"), F.lit(0).cast("bigint").alias("__tb"),
                        F.col(first_col or extracted_col).alias("__first"))
    u = updates.select(*keys, *(update_cols + [extracted_col]), *keep_cols,
                       *([F.lit(None).cast("bigint").alias(id_col)] if id_col else []),
                       F.lit(1).alias("__side"), tb.alias("__tb"), F.col(extracted_col).alias("__first"))
    both = e.unionByName(u)
    latest = list(update_cols) + [extracted_col]
    aggs = [
        F.max_by(_struct(latest), _struct([extracted_col, "__side", "__tb"])).alias("__latest"),
        F.min_by(_struct(keep_cols), _struct(["__first", "__side", "__tb"])).alias("__earliest"),
    ]
    if first_col:
        aggs.append(F.min("__first").alias(first_col))
    if id_col:
        aggs.append(F.max(F.when(F.col("__side") == 0, F.col(id_col))).alias(id_col))
    out = both.groupBy(*keys).agg(*aggs)
    cols = ([F.col(id_col)] if id_col else []) + [F.col(k) for k in keys]
    cols += [F.col(f"__earliest.{c}").alias(c) for c in keep_cols]
    cols += [F.col(f"__latest.{c}").alias(c) for c in latest]
    return out.select(*cols, *([first_col] if first_col else []))
