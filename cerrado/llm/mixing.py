"""Mixing sources to target weights, measured in words.

Every source gets a share of the corpus by its weight, up to a number of
repeats of its own words; what a small source cannot fill goes to the others by
weight. Documents of a source are taken in an order of hashed keys until the
source's budget is spent, the whole source again and again first if the budget
is larger than the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cerrado.llm.running_totals import running_totals
from cerrado.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
SOURCES = 100_000      # up to so many sources, their cuts are sent to every task


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def _text_key() -> Column:
    return F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))


def source_targets(sources: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Add ``target``, the words to take from each source, to rows of ``source, source_size``.

    Weights go round over the sources by code point, null last. The targets
    sum to the size of all sources; each is its weight times one common level,
    or ``max_repeats`` times the source where that is less. With sources in the
    order in which they reach that bound, the level is the largest of
    (words left) / (weight left) over all places to cut the order. There is
    one row per source, so these windows stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    bound = max_repeats * F.col("source_size")
    rows = sources.withColumn("weight", weight).withColumn("full_at", bound / F.col("weight"))
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(filled), F.lit(0))) / F.sum("weight").over(left)
    rows = rows.withColumn("level", level)
    return rows.withColumn("target", F.least(bound.cast("double"), F.max("level").over(everything) * F.col("weight"))).drop(
        "weight", "full_at", "level")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document.

    Takes ``doc_id, text, source``; other columns are ignored. Returns one row
    per input row: ``doc_id, source, size`` (words), ``source_size, target``
    and ``taken``, the words taken with repeats counted. In each source, taken
    words add up to its target exactly (rounded): the document at the cut gives
    only a part. A null text has no words and gives none, a null source is a
    source of its own, and repeated rows count each. The same input gives the
    same result, however it is partitioned.
    """
    rows = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("size"),
                       _key(seed).alias("random_key"), _text_key().alias("text_key"))
    rows = stored(rows.fillna({"size": 0}), "sizes")
    placed = running_totals(rows, ["random_key", "doc_id", "text_key", "size"], ["size"], ["source"])
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of_source")
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest(F.col("source_size"), F.lit(1)))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    last = F.least(F.greatest(rest - F.col("size_before"), F.lit(0)), F.col("size"))
    return placed.select("doc_id", "source", "size", "source_size", "target", "random_key", "text_key",
                         (epochs * F.col("size") + last).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, with the columns of ``docs``.

    Documents stay whole: the one at a source's cut is taken if at least half
    of it fits. Two figures per source decide for each document, the number of
    whole repeats and the last key of the final, partial one. They go to every
    task, so texts are not shuffled, unless there are more than ``SOURCES``
    sources. Documents without words follow their key like any other.
    """
    taken = mix_sources(docs, weights, max_repeats, seed)
    place = F.struct(F.col("random_key"), F.col("doc_id"), F.col("text_key"))
    repeats = F.floor(F.round("target") / F.greatest(F.col("source_size"), F.lit(1))).cast("int")
    partly = F.col("size") > 0
    cuts = taken.groupBy(F.col("source").alias("of_source")).agg(
        F.max(repeats).alias("repeats"),
        F.max(F.when(partly & (2 * (F.col("taken") - repeats * F.col("size")) >= F.col("size")), place)).alias("last_place"))
    cuts = stored(cuts, "cuts")
    if cuts.count() <= SOURCES:
        cuts = F.broadcast(cuts)
    own = F.struct(_key(seed).alias("random_key"), F.col("doc_id"), _text_key().alias("text_key"))
    rows = docs.select(F.struct("*").alias("document"), "source", own.alias("place"))
    times = F.col("repeats") + F.coalesce((F.col("place") <= F.col("last_place")).cast("int"), F.lit(0))
    return rows.join(cuts, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "document", F.explode(F.array_repeat(F.lit(1), times))).select("document.*")
