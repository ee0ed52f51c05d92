"""Domestic-violence spreadsheets: municipality and type columns followed by month columns, unpivoted.

A sheet arrives as rows of cells (``sheet_id``, ``row_no`` from 0, ``url``,
``link_text``, ``cells``). Row 0 holds the column names. Under a merged title,
row 1 names the months instead; it has no municipality, so it gives no records.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions import text as tx
from cerrado.sources.tables import read_table

DEFAULT_YEAR = 2025
NO_NAME = ["", "nan", "none"]      # what empty municipality cells read as, besides NULL


def _named_month(cell: Column) -> Column:
    """The month whose full name or abbreviation is the whole cell."""
    name = F.lower(F.trim(cell))
    return reduce(lambda rest, m: F.when(name == m[0], m[1]).otherwise(rest), tx.MONTH_NAMES + tx.MONTH_ABBREVIATIONS, F.lit(None).cast("int"))


def _held_month(cell: Column) -> Column:
    """The first month, by calendar, whose abbreviation stands in the cell."""
    return F.coalesce(*[F.when(F.lower(cell).contains(short), month) for short, month in tx.MONTH_ABBREVIATIONS])


def unpivot_months(sheets: DataFrame) -> DataFrame:
    """One row per positive monthly count: ``sheet_id, row_no, municipio, tipo, mes, quantidade, ano, semestre, fonte``.

    Counts are decimal numbers, cut to whole ones; other cells are skipped. A
    month comes from row 1 if it names one in that column, else from the column
    name, else it is NULL. Year and semester come from the link's text, the
    year also from the address; without one it is 2025.
    """
    def cells_of(row_no: int) -> Column:
        return F.max(F.when(F.col("row_no") == row_no, F.col("cells")))

    heads = sheets.where("row_no <= 1").groupBy("sheet_id").agg(cells_of(0).alias("names"), cells_of(1).alias("below"))
    name = F.trim(F.get("cells", F.lit(0)))
    rows = sheets.where((F.col("row_no") > 0) & name.isNotNull() & ~F.lower(name).isin(NO_NAME)).select(
        "sheet_id", "row_no", "url", "link_text", name.alias("municipio"), F.trim(F.get("cells", F.lit(1))).alias("tipo"),
        F.posexplode("cells").alias("place", "cell"))
    whole = F.regexp_extract(F.trim("cell"), r"^\+?(\d+)(?:\.\d*)?$", 1).try_cast("bigint")
    counts = rows.where("place >= 2").withColumn("quantidade", whole).where("quantidade > 0").join(heads, "sheet_id", "left")
    month = F.coalesce(_named_month(F.get("below", "place")), _held_month(F.get("names", "place")))
    year = F.coalesce(tx.first_year("link_text"), tx.first_year("url"), F.lit(DEFAULT_YEAR))
    return counts.select("sheet_id", "row_no", "municipio", "tipo", month.cast("int").alias("mes"), "quantidade", year.alias("ano"),
                         tx.semester_from_text("link_text").alias("semestre"), F.col("url").alias("fonte"))


def domestic_violence_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_months(read_table(spark, root, "sheet_cells"))
