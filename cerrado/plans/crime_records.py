"""All crime records in one place: bulletins, municipal homicide series and domestic-violence sheets.

Every category is a table of its own, replaced as a whole by each load. A load
marks rows that break the declared columns and sets them aside.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cerrado.functions import text as tx
from cerrado.plans import bulletins, portal
from cerrado.plans.spreadsheets import unpivot_months
from cerrado.session import work_path
from cerrado.sources.tables import read_table

COLUMNS = ["categoria", "ano", "mes", "semestre", "municipio", "tipo", "quantidade", "fonte"]
PORTAL_TABLE = "dados_seguranca"
TABLES = ["roubo", "furto", "mortes_violentas", "homicidio", "violencia_domestica", PORTAL_TABLE]
# Characters that the text columns of the tables take.
MAX_LENGTHS = {"municipio": 200, "tipo": 200, "tipo_ocorrencia": 200, "regiao": 100, "periodo": 100, "fonte": 500}
MAX_COUNT = 2**31 - 1
FAULTS = ["sem_ano", "quantidade_invalida", "texto_longo"]

_SERIES = r"^\s*([\p{L}'\-][\p{L}'\- ]*?)\s+([0-9O)\s]+)$"


def homicide_history(pages: DataFrame) -> DataFrame:
    """Municipal homicides per year: ``municipio, ano, quantidade, doc_id, fonte``.

    Every bulletin repeats the counts of five years, from page 4 on, in lines of
    a name and numbers; scanned zeros may read as letters. Where bulletins
    differ, the newest one counts. Only names that are municipalities on a first
    page are taken, so totals and headings drop out.
    """
    lines = pages.where(F.col("page_no") >= bulletins.HOMICIDE_SERIES_PAGE).select(
        "doc_id", "page_no", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.col("line").rlike(_SERIES))
    numbers = F.regexp_extract_all(tx.repair_ocr_digits(F.regexp_extract("line", _SERIES, 2)), F.lit(r"(\d+)"), 1)
    counts = F.transform(F.slice("numbers", 1, 5), lambda n: n.try_cast("bigint"))
    series = lines.select("doc_id", "page_no", "line_no", F.upper(F.regexp_extract("line", _SERIES, 1)).alias("municipio"), numbers.alias("numbers"))
    series = series.where(F.size("numbers") >= 5).withColumn("counts", counts).where(~F.exists("counts", lambda n: n.isNull()))
    known = bulletins.known_places(pages).withColumnRenamed("place", "municipio")
    files = bulletins.bulletin_periods(pages).where("ano IS NOT NULL").withColumnRenamed("ano", "file_year")
    years = series.join(known, "municipio", "left_semi").join(files, "doc_id").select(
        "municipio", "file_year", "mes", "doc_id", "page_no", "line_no", "url", F.posexplode("counts").alias("place", "quantidade"))
    newest = F.struct("file_year", "mes", "doc_id", "page_no", "line_no")       # a null month sorts lowest
    return years.groupBy("municipio", (F.col("file_year") - 4 + F.col("place")).cast("int").alias("ano")).agg(
        F.max_by(F.struct("quantidade", "doc_id", F.col("url").alias("fonte")), newest).alias("last")).select("municipio", "ano", "last.*")


def crime_records(pages: DataFrame, sheets: DataFrame) -> DataFrame:
    """The records of all sources with the columns of the dashboard; those a source lacks are NULL."""
    sources = [bulletins.extract_bulletins(pages),
               homicide_history(pages).withColumns({"categoria": F.lit("homicidio"), "tipo": F.lit("Homicídio")}),
               unpivot_months(sheets).withColumn("categoria", F.lit("violencia_domestica"))]
    kinds = {"ano": "int", "mes": "int", "semestre": "int", "quantidade": "bigint"}
    return reduce(DataFrame.unionByName, [
        s.select(*[(F.col(c) if c in s.columns else F.lit(None)).cast(kinds.get(c, "string")).alias(c) for c in COLUMNS]) for s in sources])


def store_by_category(records: DataFrame, path: str) -> DataFrame:
    """Replace the stored table of each category in ``records``; other categories stay as they are."""
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("categoria").parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path).select(*records.columns)


def _faults(columns: list[str]) -> Column:
    """The names of the rules that a row breaks; NULL breaks none but the missing year."""
    too_long = reduce(Column.__or__, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in MAX_LENGTHS.items() if c in columns])
    rules = [F.col("ano").isNull(), ~F.coalesce(F.col("quantidade").between(0, MAX_COUNT), F.lit(True)), too_long]
    return F.array_compact(F.array(*[F.when(rule, name) for rule, name in zip(rules, FAULTS, strict=True)]))


def validated_load(records: DataFrame, from_portal: DataFrame, out: str) -> DataFrame:
    """Store what a run extracted, and report per table how many rows were offered, faulty and why.

    Accepted rows go to ``out/accepted/tabela=...``, the others with their
    ``faults`` to ``out/quarantine/tabela=...``; both are replaced by each load.
    A table without rows is warned of in the log. The sources are read once; the
    counts need only two columns of what was stored.
    """
    spark = records.sparkSession
    offered = records.withColumnRenamed("categoria", "tabela").unionByName(
        from_portal.withColumns({"tabela": F.lit(PORTAL_TABLE), "quantidade": F.col("quantidade").cast("bigint")}), allowMissingColumns=True)
    offered = offered.withColumn("faults", _faults(offered.columns))
    ready = work_path(spark, "offered-records")
    offered.write.parquet(ready)
    rows = spark.read.schema(offered.schema).parquet(ready)
    for name, part in [("accepted", rows.where("size(faults) = 0").drop("faults")), ("quarantine", rows.where("size(faults) > 0"))]:
        part.write.mode("overwrite").partitionBy("tabela").parquet(f"{out}/{name}")

    tests = {**{f: F.array_contains("faults", f) for f in FAULTS}, "rejeitados": F.size("faults") > 0}
    counts = rows.groupBy("tabela").agg(F.count("*").alias("registros"), *[F.count_if(test).alias(name) for name, test in tests.items()])
    found = {r.tabela: tuple(r) for r in counts.collect()}                  # a row per table
    for table in TABLES:
        if table not in found:
            logging.getLogger(__name__).warning("no data for table %s", table)
    schema = ", ".join(["tabela string", *[f"{name} bigint" for name in ("registros", *tests)]])
    report = spark.createDataFrame([found.get(t, (t, *[0] * (len(tests) + 1))) for t in TABLES], schema)
    return report.withColumn("status", F.when(F.col("registros") > 0, "success").otherwise("no_data"))


# -------------------------------------------------------------- (spark, root)

def _records(spark: SparkSession, root: str) -> DataFrame:
    return crime_records(read_table(spark, root, "bulletin_pages"), read_table(spark, root, "sheet_cells"))


def homicide_history_job(spark: SparkSession, root: str) -> DataFrame:
    return homicide_history(read_table(spark, root, "bulletin_pages"))


def crime_records_job(spark: SparkSession, root: str) -> DataFrame:
    """All records, stored by category."""
    return store_by_category(_records(spark, root), work_path(spark, "crime-records"))


def crime_load_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """What a run over all sources offers to the six crime tables, and what they refuse."""
    return validated_load(_records(spark, root), portal.portal_records(read_table(spark, root, "portal_pages")), work_path(spark, "crime-load"))
