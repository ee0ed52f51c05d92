"""Crime bulletins: records extracted from decoded page text and page tables, the audit log and reports.

Pages and table rows are exploded into lines and cells with their positions
(``posexplode``), so "first", "last" and "the section above" are decided by
position inside one page or one table, never across the corpus. Windows are
partitioned by page or by table, whose size is bounded by the document, not by
the corpus. Per-document choices (one file per period, audit counts) are
aggregations on the document id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.functions import text as tx
from cerrado.operators.quality import ntz_literal
from cerrado.plans.portal import bulletin_links
from cerrado.session import work_path
from cerrado.sources.tables import read_stored, read_table

# Names dropped from page-1 sections and from page-2 lines (compared ignoring case).
SECTION_DROPPED = ["TOTAL", "SUBTOTAL", "ESTADO", "SC", "SANTA CATARINA"]
DEATH_LINE_DROPPED = ["TOTAL", "SUBTOTAL", "ESTADO", "SC", "CVLI"]
# Column labels and totals that are not municipalities in bulletin tables.
THEFT_TABLE_DROPPED = ["TOTAL", "SUBTOTAL", "MUNICÍPIO", "MUNICIPIO"]
DEATH_TABLE_DROPPED = ["TOTAL", "SUBTOTAL", "MUNICÍPIO", "MUNICIPIO", "CVLI"]

# Terms that mark a candidate place name as not a municipality (substring test on upper-case text).
BLOCKED_PLACE_TERMS = [
    "TOTAL", "SUBTOTAL", "MÉDIA", "MEDIA", "ESTADO", "SC",
    "SANTA CATARINA", "BOLETIM", "MENSAL", "INDICADORES",
    "CVLI", "TAXA", "POR", "MIL", "HABITANTES", "ANO",
    "PERÍODO", "PERIODO", "ROUBO", "FURTO", "HOMICÍDIO",
    "HOMICIDIO", "FEMINICÍDIO", "FEMINICIDIO", "LATROCÍNIO",
    "LATROCINIO", "FONTE", "DADOS", "SEGURANÇA", "SEGURANCA",
    "PÚBLICA", "PUBLICA", "BOLETIM MENSAL", "DE MORTE",
    "POLÍCIA CIVIL", "POLICIA CIVIL", "POLÍCIA MILITAR", "POLICIA MILITAR",
    "MORTE", "CIVIL", "MILITAR", "LETAL", "INTENCIONAL", "CRIME",
    "VIOLENTO", "VIOLENTA", "INDICADOR", "NÚMERO", "NUMERO",
]

HOMICIDE_SERIES_PAGE = 4    # from this page on, series count homicides per municipality
CATEGORIES = ["roubo", "furto", "mortes_violentas", "homicidio", "violencia_domestica"]
RECORD_COLUMNS = ["doc_id", "page_no", "line_no", "categoria", "ano", "mes", "municipio", "tipo", "quantidade",
                  "fonte"]


# ------------------------------------------------------------------ periods

def bulletin_periods(pages: DataFrame) -> DataFrame:
    """Year and month of each bulletin file, read from its file name."""
    docs = pages.groupBy("doc_id").agg(F.min("url").alias("url"))
    f = F.lower(tx.last_path_segment("url"))
    return docs.select("doc_id", "url", tx.year_from_file_name(f).alias("ano"),
                       tx.month_from_file_name(f).alias("mes"))


# -------------------------------------------------------------- text lines

def page_lines(pages: DataFrame) -> DataFrame:
    """One row per line of each page (numbered from 1), with the parsed ``name count`` record if any."""
    lines = pages.select("doc_id", "page_no", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    is_record = F.col("line").rlike(tx.RECORD_LINE)
    name = F.trim(F.regexp_extract("line", tx.RECORD_LINE, 1))
    count = F.regexp_extract("line", tx.RECORD_LINE, 2)
    return lines.select(
        "doc_id", "page_no", (F.col("pos") + 1).alias("line_no"), "line",
        F.when(is_record & (name != ""), name).alias("name"),
        F.when(is_record & (name != ""), count.try_cast("decimal(38,0)")).alias("count"))


def _not_in_upper(col: Column, words: list[str]) -> Column:
    return ~F.upper(col).isin(words)


def section_lines(pages: DataFrame) -> DataFrame:
    """Page-1 theft and robbery counts per municipality, by the section they sit in."""
    lines = page_lines(pages.where(F.col("page_no") == 1))
    low = F.lower("line")
    opener = F.when(low.contains("furto"), "furto").when(low.contains("roubo"), "roubo")
    w = Window.partitionBy("doc_id", "page_no").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("opener", opener).withColumn("section", F.last("opener", ignorenulls=True).over(w))
    rec = lines.where(F.col("opener").isNull() & F.col("name").isNotNull() & F.col("section").isNotNull()
                      & _not_in_upper(F.col("name"), SECTION_DROPPED) & (F.col("count") > 0))
    return rec.select("doc_id", "page_no", "line_no", F.col("section").alias("categoria"),
                      F.col("name").alias("municipio"), F.col("count").try_cast("bigint").alias("quantidade"))


def death_lines(pages: DataFrame) -> DataFrame:
    """Page-2 violent-death counts: kind totals (a name holding a kind stem) or municipalities."""
    lines = page_lines(pages.where(F.col("page_no") == 2))
    rec = lines.where(F.col("name").isNotNull() & (F.col("count") > 0)
                      & _not_in_upper(F.col("name"), DEATH_LINE_DROPPED))
    is_kind = tx.contains_any(F.upper("name"), tx.DEATH_KIND_STEMS)
    return rec.select("doc_id", "page_no", "line_no",
                      F.when(~is_kind, F.col("name")).alias("municipio"),
                      F.when(is_kind, F.col("name")).alias("tipo"),
                      F.col("count").try_cast("bigint").alias("quantidade"))


def extract_bulletins(pages: DataFrame) -> DataFrame:
    """Section and death records tagged with year, month and source; one file kept per period.

    Per (year, month) only the least document that yields records is kept, so
    a second file for a period already loaded adds nothing; documents without
    a year are each their own period.
    """
    sections = section_lines(pages).select("doc_id", "page_no", "line_no", "categoria", "municipio",
                                           F.lit(None).cast("string").alias("tipo"), "quantidade")
    deaths = death_lines(pages).select("doc_id", "page_no", "line_no", F.lit("mortes_violentas").alias("categoria"),
                                       "municipio", "tipo", "quantidade")
    records = sections.unionByName(deaths)
    periods = bulletin_periods(pages)
    yielding = records.select("doc_id").distinct().join(periods, "doc_id")
    kept = (yielding.groupBy("ano", "mes", F.when(F.col("ano").isNull(), F.col("doc_id")).alias("__own"))
            .agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    out = records.join(kept, "doc_id", "left_semi").join(periods, "doc_id")
    return out.select(*RECORD_COLUMNS[:4], "ano", "mes", "municipio", "tipo", "quantidade",
                      F.col("url").alias("fonte"))


def of_loaded_periods(periods: DataFrame, loaded: DataFrame) -> DataFrame:
    """Bulletin files whose period has stored rows.

    A period is a year and a month, where a missing month is a value of its
    own. A file without a year is a period of its own.
    """
    def named(df: DataFrame) -> DataFrame:
        return df.withColumn("own", F.when(F.col("ano").isNull(), F.col("doc_id")))

    stored = named(loaded).select(*[F.col(c).alias(f"of_{c}") for c in ("ano", "mes", "own")]).distinct()
    same = F.lit(True)
    for c in ("ano", "mes", "own"):
        same = same & F.col(c).eqNullSafe(F.col(f"of_{c}"))
    return named(periods).join(stored, same, "left_semi").drop("own")


def unreadable_files(pages: DataFrame) -> DataFrame:
    """``doc_id`` of the files with a count, on a page that is read line by line, too large to be one."""
    lines = page_lines(pages.where(F.col("page_no").isin(1, 2)))
    return lines.where(F.col("name").isNotNull() & F.col("count").try_cast("bigint").isNull()).select("doc_id").distinct()


def bulletin_audit(pages: DataFrame, run_started: dt.datetime | None = None,
                   run_finished: dt.datetime | None = None, stored: DataFrame | None = None,
                   failed: DataFrame | None = None) -> DataFrame:
    """One audit row per bulletin file: source, year, status and inserted / skipped record counts.

    ``stored`` are the records that the run has added, by default all that
    ``extract_bulletins`` gives; files in ``failed`` get the status ``erro``.
    """
    inserted = (extract_bulletins(pages) if stored is None else stored).groupBy("doc_id").agg(F.count(F.lit(1)).alias("ins"))
    found = (section_lines(pages).select("doc_id").unionByName(death_lines(pages).select("doc_id"))
             .groupBy("doc_id").agg(F.count(F.lit(1)).alias("found")))
    blank = pages.groupBy("doc_id").agg(F.bool_and(F.col("text").rlike(r"^\s*$")).alias("all_blank"))
    if failed is not None:
        found = found.join(failed, "doc_id", "left_anti")
        blank = blank.join(failed.withColumn("failed", F.lit(True)), "doc_id", "left").select(
            "doc_id", (F.col("all_blank") | F.coalesce("failed", F.lit(False))).alias("all_blank"))
    periods = bulletin_periods(pages)
    a = (periods.join(blank, "doc_id", "left").join(inserted, "doc_id", "left").join(found, "doc_id", "left")
         .select("doc_id", "url", "ano", "all_blank", F.coalesce("ins", F.lit(0)).alias("ins"),
                 F.coalesce("found", F.lit(0)).alias("found")))
    skipped = F.col("found") - F.col("ins")
    status = (F.when(F.col("all_blank"), "erro").when((F.col("ins") == 0) & (skipped > 0), "ignorado")
              .otherwise("sucesso"))
    start = ntz_literal(run_started) if run_started else F.localtimestamp()
    end = ntz_literal(run_finished) if run_finished else F.localtimestamp()
    return a.select("doc_id", F.lit("boletim").alias("tipo_dados"), F.col("url").alias("fonte"),
                    F.col("ano").cast("string").alias("anos_processados"), status.alias("status"),
                    F.col("ins").cast("bigint").alias("registros_inseridos"),
                    skipped.cast("bigint").alias("registros_ignorados"),
                    start.alias("data_hora_inicio"), end.alias("data_hora_fim"))


def append_audit(audit: DataFrame, path: str) -> None:
    """Append this run's audit rows; earlier runs are never rewritten."""
    audit.write.mode("append").parquet(path)


def append_records(records: DataFrame, path: str, run_ts: dt.datetime) -> None:
    """Append records to the occurrence table with their collection time and a generated id."""
    (records.withColumn("data_coleta", ntz_literal(run_ts))
     .withColumn("id", F.md5(F.to_json(F.struct(*records.columns))))
     .write.mode("append").parquet(path))


def load_bulletins(pages: DataFrame, out: str, started: dt.datetime) -> DataFrame:
    """Add new bulletin files to the tables stored under ``out``; returns the run's audit rows.

    ``ocorrencias`` holds the records of all runs, ``historico`` one audit row
    for each file and run. Files of periods with stored records are not read:
    they are logged as ``ignorado`` with one skip. A file with an unreadable
    count is marked ``erro`` and adds nothing, while the others load. A run that
    stopped half-way is repeated with a new ``started`` and adds only what is missing.
    """
    spark = pages.sparkSession
    records_path, audit_path = f"{out}/ocorrencias", f"{out}/historico"
    loaded = read_stored(spark, records_path)
    known = bulletin_periods(pages)
    known = known.limit(0) if loaded is None else of_loaded_periods(known, loaded)
    # Kept as a table: the records this run appends must not change what was known before it.
    known_path = work_path(spark, "known-files")
    known.write.parquet(known_path)
    known = spark.read.schema(known.schema).parquet(known_path)
    new = pages.join(known, "doc_id", "left_anti")
    failed = unreadable_files(new)
    append_records(extract_bulletins(new.join(failed, "doc_id", "left_anti")), records_path, started)
    added = spark.read.parquet(records_path).where(F.col("data_coleta") == ntz_literal(started))
    audit = bulletin_audit(new, started, stored=added, failed=failed)
    skipped = known.select(
        "doc_id", F.lit("boletim").alias("tipo_dados"), F.col("url").alias("fonte"), F.col("ano").cast("string").alias("anos_processados"),
        F.lit("ignorado").alias("status"), F.lit(0).cast("bigint").alias("registros_inseridos"), F.lit(1).cast("bigint").alias("registros_ignorados"),
        ntz_literal(started).alias("data_hora_inicio"), F.localtimestamp().alias("data_hora_fim"))
    append_audit(audit.unionByName(skipped), audit_path)
    return spark.read.parquet(audit_path).where(F.col("data_hora_inicio") == ntz_literal(started))


def load_in_two_runs(pages: DataFrame, before_year: int, out: str) -> DataFrame:
    """Load the files dated before a year, then all files; the audit rows of both runs, numbered by ``execucao``."""
    early = bulletin_periods(pages).where(F.col("ano") < before_year)
    started = dt.datetime.now()
    runs = [load_bulletins(pages.join(early, "doc_id", "left_semi"), out, started),
            load_bulletins(pages, out, started + dt.timedelta(seconds=1))]
    return runs[0].withColumn("execucao", F.lit(1)).unionByName(runs[1].withColumn("execucao", F.lit(2)))


def missing_periods(loaded: DataFrame, links: DataFrame) -> DataFrame:
    """Periods without stored records, with the files the portal links for them: ``ano, mes, urls``.

    These are the periods of linked files, and every calendar month between the
    earliest and latest one that is stored or linked; where nothing is linked,
    ``urls`` is empty. ``links`` are the rows of ``portal.bulletin_links``.
    """
    linked = links.select("ano", tx.month_from_file_name(F.lower(tx.last_path_segment("url"))).alias("mes"), "url").groupBy("ano", "mes").agg(
        F.array_sort(F.collect_set("url")).alias("urls"))
    stored = loaded.select("ano", "mes").distinct()
    number = (F.col("ano") * 12 + F.col("mes") - 1).alias("number")
    ends = linked.select("ano", "mes").union(stored).select(number).agg(F.min("number").alias("first"), F.max("number").alias("last"))
    months = ends.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("number")).select(
        F.floor(F.col("number") / 12).cast("int").alias("ano"), (F.col("number") % 12 + 1).cast("int").alias("mes"))
    every = linked.unionByName(months.withColumn("urls", F.array().cast("array<string>"))).groupBy("ano", "mes").agg(F.max("urls").alias("urls"))
    known = stored.toDF("of_ano", "of_mes")
    return every.join(known, F.col("ano").eqNullSafe(F.col("of_ano")) & F.col("mes").eqNullSafe(F.col("of_mes")), "left_anti")


def run_summary(audit: DataFrame) -> DataFrame:
    return audit.agg(F.count(F.lit(1)).alias("total_execucoes"),
                     F.count_if(F.col("status") == "sucesso").alias("sucesso"),
                     F.count_if(F.col("status") == "erro").alias("erro"))


def recent_runs(audit: DataFrame, k: int = 50) -> DataFrame:
    return audit.orderBy(F.col("data_hora_inicio").desc(), F.col("doc_id").desc()).limit(k)


# ------------------------------------------------------------ table cells

def _cell_structs(cells: str = "cells") -> Column:
    """Cells as structs (i from 1, raw cell, trimmed text, is text cell)."""
    return F.transform(F.col(cells), lambda c, i: F.struct(
        (i + 1).alias("i"), c.alias("raw"), F.trim(c).alias("t"), tx.is_text_cell(c).alias("is_text")))


def _first(arr: Column, pred) -> Column:
    return F.get(F.filter(arr, pred), 0)


def _last(arr: Column, pred) -> Column:
    filtered = F.filter(arr, pred)
    return F.get(filtered, F.size(filtered) - 1)


def _tables_with_rows(cells: DataFrame, min_rows: int = 2) -> DataFrame:
    keys = ["doc_id", "page_no", "table_no"]
    big = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") >= min_rows)
    return cells.join(big.select(*keys), keys, "left_semi")


def _with_header(cells: DataFrame) -> DataFrame:
    keys = ["doc_id", "page_no", "table_no"]
    header = cells.where(F.col("row_no") == 0).select(
        *keys, F.lower(F.array_join("cells", " ")).alias("header_text"))
    return cells.where(F.col("row_no") > 0).join(header, keys, "inner")


def _separator_count(arr: Column, low: int, high: int) -> Column:
    """Last cell that is all digits once ``.`` and ``,`` are removed, with value in [low, high]."""
    def ok(x):
        d = tx.digits_after_removing_separators(x["raw"])
        v = d.try_cast("decimal(38,0)")
        return d.isNotNull() & v.between(low, high)
    last = _last(arr, ok)
    return tx.digits_after_removing_separators(last["raw"]).cast("bigint")


def state_totals(cells: DataFrame) -> DataFrame:
    """Page-1 rows naming exactly one of ROUBO and FURTO: state-wide totals."""
    c = _tables_with_rows(cells.where(F.col("page_no") == 1))
    arr = _cell_structs()
    joined = F.lower(F.array_join("cells", " "))
    has_r, has_f = joined.contains("roubo"), joined.contains("furto")
    cat = F.when(has_r & ~has_f, "roubo").when(has_f & ~has_r, "furto")
    last = _last(arr, lambda x: tx.digits_after_removing_separators(x["raw"]).isNotNull())
    count = tx.digits_after_removing_separators(last["raw"]).try_cast("bigint")
    out = c.select("doc_id", "table_no", "row_no", "cells", cat.alias("categoria"), count.alias("q"))
    return out.where(F.col("categoria").isNotNull() & (F.col("q") > 0)).select(
        "doc_id", "table_no", "row_no", "categoria", F.lit("Estado").alias("municipio"),
        F.col("q").alias("quantidade"), F.to_json("cells").alias("dados_brutos"))


def violent_death_rows(cells: DataFrame) -> DataFrame:
    """Page-2 table rows: municipality, kind and victims."""
    c = _tables_with_rows(cells.where(F.col("page_no") == 2)).where(F.col("row_no") > 0)
    arr = _cell_structs()
    c = c.withColumn("arr", arr)
    muni = _first(F.col("arr"), lambda x: x["is_text"] & (F.length(x["t"]) > 3))
    c = c.withColumn("muni", muni)
    kind = _first(F.col("arr"), lambda x: x["is_text"] & (x["i"] > F.col("muni.i"))
                  & tx.contains_any(F.lower(x["t"]), ["homicidio", "latrocinio", "morte"]))
    count_cell = _last(F.col("arr"), lambda x: x["raw"].isNotNull() & x["t"].rlike(r"^\d+$"))
    out = c.select("doc_id", "table_no", "row_no",
                   tx.clean_place_name(F.col("muni.t")).alias("municipio"),
                   F.when(F.col("muni").isNotNull(), F.coalesce(kind["t"], F.lit("Morte violenta"))).alias("tipo"),
                   count_cell["t"].try_cast("bigint").alias("q"))
    return out.where(F.col("municipio").isNotNull() & (F.col("q") > 0)).select(
        "doc_id", "table_no", "row_no", "municipio", "tipo", F.col("q").alias("quantidade"))


def theft_rows_by_header(cells: DataFrame) -> DataFrame:
    """Page-1 table rows whose category (robbery or theft) comes from the table header."""
    c = _with_header(_tables_with_rows(cells.where(F.col("page_no") == 1)))
    cat = F.when(F.col("header_text").contains("roubo"), "roubo").when(F.col("header_text").contains("furto"), "furto")
    arr = _cell_structs()
    muni = _first(arr, lambda x: x["is_text"] & (F.length(x["t"]) > 2)
                  & ~F.upper(x["t"]).isin(THEFT_TABLE_DROPPED))
    out = c.select("doc_id", "table_no", "row_no", cat.alias("categoria"), muni["t"].alias("municipio"),
                   _separator_count(arr, 1, 99999).alias("quantidade"))
    return out.where(F.col("categoria").isNotNull() & F.col("municipio").isNotNull()
                     & F.col("quantidade").isNotNull())


def death_rows_by_header(cells: DataFrame) -> DataFrame:
    """Page-2 table rows under a violent-death header: municipality or kind with a count."""
    c = _with_header(_tables_with_rows(cells.where(F.col("page_no") == 2)))
    c = c.where(tx.contains_any(F.col("header_text"), ["morte", "violenta", "homicid", "cvli"]))
    arr = _cell_structs()

    def long_text(x):
        return x["is_text"] & (F.length(x["t"]) > 3)

    def is_kind(x):
        return tx.contains_any(F.upper(x["t"]), tx.DEATH_KIND_STEMS)

    kind = _first(arr, lambda x: long_text(x) & is_kind(x))
    muni = _first(arr, lambda x: long_text(x) & ~is_kind(x) & ~F.upper(x["t"]).isin(DEATH_TABLE_DROPPED))
    out = c.select("doc_id", "table_no", "row_no", muni["t"].alias("municipio"), kind["t"].alias("tipo"),
                   _separator_count(arr, 1, 99999).alias("quantidade"))
    return out.where(F.col("quantidade").isNotNull() & (F.col("municipio").isNotNull() | F.col("tipo").isNotNull()))


def homicide_rows(cells: DataFrame, pages: DataFrame) -> DataFrame:
    """Homicide table rows on pages that mention homicide or femicide, under a ``homicid`` header.

    The municipality (first text cell longer than 3) is optional; the kind is
    the last later text cell naming doloso, culposo or feminicidio, else
    ``Homicídio``; the count is the last all-digit cell and must be above 0.
    """
    mention = F.lower("text").rlike("homic|feminic")
    pg = pages.where(mention).select("doc_id", "page_no").distinct()
    c = _with_header(_tables_with_rows(cells.join(pg, ["doc_id", "page_no"], "left_semi")))
    c = c.where(F.col("header_text").contains("homicid"))
    c = c.withColumn("arr", _cell_structs())
    c = c.withColumn("muni", _first(F.col("arr"), lambda x: x["is_text"] & (F.length(x["t"]) > 3)))
    after = F.coalesce(F.col("muni.i"), F.lit(0))
    kind = _last(F.col("arr"), lambda x: x["is_text"] & (x["i"] > after)
                 & tx.contains_any(F.lower(x["t"]), ["doloso", "culposo", "feminicidio"]))
    count_cell = _last(F.col("arr"), lambda x: x["raw"].isNotNull() & x["t"].rlike(r"^\d+$"))
    out = c.select("doc_id", "page_no", "table_no", "row_no", F.col("muni.t").alias("municipio"),
                   F.coalesce(kind["t"], F.lit("Homicídio")).alias("tipo"),
                   count_cell["t"].try_cast("bigint").alias("q"))
    return out.where(F.col("q") > 0).select("doc_id", "page_no", "table_no", "row_no", "municipio", "tipo",
                                            F.col("q").alias("quantidade"))


# ------------------------------------------------------------ place names

def known_places(pages: DataFrame) -> DataFrame:
    """A gazetteer derived from the corpus: municipality names of the page-1 sections."""
    return section_lines(pages).select(F.upper("municipio").alias("place")).distinct()


def validate_places(candidates: DataFrame, gazetteer: DataFrame, name_col: str = "name",
                    blocked: list[str] = BLOCKED_PLACE_TERMS) -> DataFrame:
    """Candidates of 3+ characters with a letter, holding no blocked term and containing a known place.

    The containment test against the gazetteer is exact but runs as an equi-join:
    each distinct name emits its substrings of the lengths that occur in the
    gazetteer (a handful of distinct lengths, bounded by the longest name),
    which are joined to the gazetteer on equality. Names are few next to the
    lines that repeat them, so little is shuffled; the valid names are then
    joined back to the candidates.
    """
    up = F.upper(F.trim(F.col(name_col)))
    cand = candidates.withColumn("__up", up)
    cand = cand.where((F.length(F.col(name_col)) >= 3) & F.col(name_col).rlike(r"\p{L}")
                      & ~tx.contains_any(F.col("__up"), blocked))
    places = gazetteer.select("place").where(F.length("place") > 0).distinct()
    # The distinct name lengths (a short array) arrive as a scalar subquery, evaluated once.
    lengths = places.select(F.array_sort(F.collect_set(F.length("place")))).scalar()
    up_len = F.length("__up")
    subs = F.flatten(F.transform(F.col("__lens"), lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(up_len - n + 1, F.lit(1))), lambda s: F.substr(F.col("__up"), s, n))))
    pieces = (cand.select("__up").distinct().withColumn("__lens", lengths)
              .select("__up", F.explode(F.array_distinct(subs)).alias("place")))
    hits = pieces.join(places, "place", "left_semi").select("__up").distinct()
    return cand.join(hits, "__up", "left_semi").drop("__up")


def _series_lines(pages: DataFrame, min_page: int) -> DataFrame:
    lines = pages.where(F.col("page_no") >= min_page).select(
        "doc_id", "page_no", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return lines.withColumn("line_no", F.col("pos") + 1).drop("pos")


def multi_year_lines(pages: DataFrame, min_page: int = 3) -> DataFrame:
    """Series-page lines ``NAME n1 n2 …`` of valid places: the first five numbers are the
    counts of bulletin year − 4 … year; counts in 1..10,000 are kept.

    The series up to page 3 count robberies, those after it homicides.
    """
    category = F.when(F.col("page_no") < HOMICIDE_SERIES_PAGE, "roubo").otherwise("homicidio")
    periods = bulletin_periods(pages).select("doc_id", "ano")
    lines = _series_lines(pages, min_page)
    pattern = r"^([\p{L} ]+?) +(\d.*)$"
    lines = lines.where((F.length(F.trim("line")) >= 5) & F.col("line").rlike(pattern))
    lines = lines.select("doc_id", "page_no", "line_no",
                         F.trim(F.regexp_extract("line", pattern, 1)).alias("name"),
                         F.slice(F.regexp_extract_all("line", F.lit(r"(\d{1,3}(?:\.\d{3})+|\d+)"), 1), 1, 5).alias("nums"))
    valid = validate_places(lines, known_places(pages))
    ex = valid.join(periods, "doc_id").select(
        "doc_id", "page_no", "line_no", "name", "ano", F.posexplode("nums").alias("i", "n"))
    ex = ex.withColumn("q", tx.parse_count("n"))
    return ex.where(F.col("q").between(1, 10000) & F.col("ano").isNotNull()).select(
        "doc_id", "page_no", "line_no", category.alias("categoria"), F.col("name").alias("municipio"),
        (F.col("ano") - 4 + F.col("i")).cast("int").alias("ano"), F.col("q").cast("bigint").alias("quantidade"))


def municipal_homicide_lines(pages: DataFrame, min_page: int = HOMICIDE_SERIES_PAGE) -> DataFrame:
    """Later-page lines ``NAME n1 … n5`` after OCR digit repair; five years each, zeros kept."""
    periods = bulletin_periods(pages).select("doc_id", "ano")
    pattern = r"^([\p{L}'\- ]+?) +([0-9O) ]+)$"
    lines = _series_lines(pages, min_page).where(F.col("line").rlike(pattern))
    nums = F.regexp_extract_all(tx.repair_ocr_digits(F.regexp_extract("line", pattern, 2)), F.lit(r"(\d+)"), 1)
    lines = lines.select("doc_id", "page_no", "line_no",
                         F.trim(F.regexp_extract("line", pattern, 1)).alias("name"), nums.alias("nums"))
    lines = lines.where(F.size("nums") >= 5)
    valid = validate_places(lines, known_places(pages))
    ex = valid.join(periods, "doc_id").select("doc_id", "page_no", "line_no", "name", "ano",
                                              F.posexplode(F.slice("nums", 1, 5)).alias("i", "n"))
    return ex.where(F.col("ano").isNotNull()).select(
        "doc_id", "page_no", "line_no", F.lit("homicidio").alias("categoria"), F.col("name").alias("municipio"),
        (F.col("ano") - 4 + F.col("i")).cast("int").alias("ano"),
        F.col("n").try_cast("bigint").alias("quantidade"))


# ------------------------------------------------------------------ reports

def incident_stats(records: DataFrame) -> DataFrame:
    """Total, rows, distinct municipalities and mean total per municipality (zeros when empty).

    Two aggregation levels: per municipality (NULL a group of its own), then
    one global row, so no group is ever gathered in one task.
    """
    per_muni = records.groupBy("municipio").agg(F.sum("quantidade").alias("t"), F.count(F.lit(1)).alias("n"))
    named = F.col("municipio").isNotNull()
    mean = (F.sum(F.when(named, F.col("t"))).cast("decimal(38,0)")
            / F.count_if(named).cast("decimal(20,0)"))
    return per_muni.agg(
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_ocorrencias"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_registros"),
        F.count_if(named).alias("municipios"),
        F.coalesce(F.round(mean, 2).cast("double"), F.lit(0.0)).alias("media_por_municipio"))


def incidents_by_category(records: DataFrame) -> DataFrame:
    return (records.groupBy("categoria").agg(F.sum("quantidade").cast("bigint").alias("total"))
            .orderBy(F.col("total").desc(), "categoria"))


def incidents_by_year(records: DataFrame) -> DataFrame:
    return (records.groupBy("ano").agg(F.sum("quantidade").cast("bigint").alias("total"))
            .orderBy(F.col("ano").asc_nulls_first()))


def incidents_by_year_category(records: DataFrame) -> DataFrame:
    return (records.groupBy("ano", "categoria").agg(F.sum("quantidade").cast("bigint").alias("total"))
            .orderBy(F.col("ano").asc_nulls_first(), "categoria"))


def top_municipalities(records: DataFrame, k: int = 15) -> DataFrame:
    return (records.where(F.col("municipio").isNotNull()).groupBy("municipio")
            .agg(F.sum("quantidade").cast("bigint").alias("total"))
            .orderBy(F.col("total").desc(), "municipio").limit(k))


def filter_options(records: DataFrame) -> DataFrame:
    """(campo, valor) rows offered by the dashboard filters."""
    spark = records.sparkSession
    munis = records.where(F.col("municipio").isNotNull()).select(
        F.lit("municipio").alias("campo"), F.col("municipio").alias("valor"), F.lit(None).cast("int").alias("__n")).distinct()
    years = records.where(F.col("ano").isNotNull()).select(
        F.lit("ano").alias("campo"), F.col("ano").cast("string").alias("valor"), F.col("ano").alias("__n")).distinct()
    consts = spark.createDataFrame(
        [("categoria", c, None) for c in CATEGORIES] + [("mes", str(m), m) for m in range(1, 13)],
        "campo string, valor string, __n int")
    out = munis.unionByName(years).unionByName(consts)
    return out.orderBy("campo", F.col("__n").asc_nulls_last(), "valor").drop("__n")


def filter_records(records: DataFrame, categoria: str | None = "roubo", ano: int | None = 2023,
                   mes: int | None = None, municipio: str | None = None, regiao: str | None = None) -> DataFrame:
    """Records equal to every set parameter (0 or empty means unset), newest month first."""
    out = records
    for col, value in [("categoria", categoria), ("ano", ano), ("mes", mes), ("municipio", municipio),
                       ("regiao", regiao)]:
        if value not in (None, 0, "") and col in records.columns:
            out = out.where(F.col(col) == value)
    return out.orderBy(F.col("ano").asc_nulls_first(), F.col("mes").desc_nulls_first())


def filter_incidents(records: DataFrame, categoria: str | None = "roubo", ano: int | None = 2023,
                     mes: int | None = None, municipio: str | None = None, regiao: str | None = None) -> DataFrame:
    """The dashboard's record list for the given filters."""
    return filter_records(records, categoria, ano, mes, municipio, regiao).select(
        "doc_id", "page_no", "line_no", "categoria", "ano", "mes", "municipio", "quantidade")


def occurrence_totals(records: DataFrame) -> DataFrame:
    """Row counts and sums per municipality, per category and per source file."""
    parts = []
    for dim in ["municipio", "categoria", "fonte"]:
        parts.append(records.groupBy(F.col(dim).alias("valor"))
                     .agg(F.count(F.lit(1)).alias("linhas"), F.sum("quantidade").cast("bigint").alias("total"))
                     .select(F.lit(dim).alias("dimensao"), "valor", "linhas", "total"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -------------------------------------------------------------- (spark, root)

def _pages(spark, root):
    return read_table(spark, root, "bulletin_pages")


def _cells(spark, root):
    return read_table(spark, root, "bulletin_cells")


def bulletin_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return bulletin_periods(_pages(spark, root))


def section_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return section_lines(_pages(spark, root))


def death_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return death_lines(_pages(spark, root))


def extract_bulletins_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_bulletins(_pages(spark, root))


def bulletin_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return bulletin_audit(_pages(spark, root))


SECOND_RUN_YEAR = 2023


def bulletin_second_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Two runs over a growing set of files: those before 2023, then all."""
    audit = load_in_two_runs(_pages(spark, root), SECOND_RUN_YEAR, work_path(spark, "bulletins"))
    return audit.select("execucao", "doc_id", "status", "registros_inseridos", "registros_ignorados")


def missing_bulletins_job(spark: SparkSession, root: str) -> DataFrame:
    """What to fetch after a run over the files before 2023."""
    pages, out = _pages(spark, root), work_path(spark, "bulletins")
    early = bulletin_periods(pages).where(F.col("ano") < SECOND_RUN_YEAR)
    load_bulletins(pages.join(early, "doc_id", "left_semi"), out, dt.datetime.now())
    return missing_periods(spark.read.parquet(f"{out}/ocorrencias"), bulletin_links(read_table(spark, root, "portal_pages")))


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return run_summary(bulletin_audit(_pages(spark, root)))


def recent_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return recent_runs(bulletin_audit(_pages(spark, root)))


def state_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return state_totals(_cells(spark, root))


def violent_death_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return violent_death_rows(_cells(spark, root))


def theft_rows_by_header_job(spark: SparkSession, root: str) -> DataFrame:
    return theft_rows_by_header(_cells(spark, root))


def death_rows_by_header_job(spark: SparkSession, root: str) -> DataFrame:
    return death_rows_by_header(_cells(spark, root))


def homicide_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return homicide_rows(_cells(spark, root), _pages(spark, root))


def multi_year_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return multi_year_lines(_pages(spark, root))


def municipal_homicide_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return municipal_homicide_lines(_pages(spark, root))


def validate_places_job(spark: SparkSession, root: str) -> DataFrame:
    """Candidate names from the series pages checked against the corpus gazetteer."""
    pages = _pages(spark, root)
    lines = _series_lines(pages, 3)
    pattern = r"^([\p{L}'\- ]+?) +\S*\d"
    cands = lines.where(F.col("line").rlike(pattern)).select(
        "doc_id", "page_no", "line_no", F.trim(F.regexp_extract("line", pattern, 1)).alias("name"))
    return validate_places(cands, known_places(pages))


def _records(spark, root):
    return extract_bulletins(_pages(spark, root))


def incident_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return incident_stats(_records(spark, root))


def incidents_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return incidents_by_category(_records(spark, root))


def incidents_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return incidents_by_year(_records(spark, root))


def incidents_by_year_category_job(spark: SparkSession, root: str) -> DataFrame:
    return incidents_by_year_category(_records(spark, root))


def top_municipalities_job(spark: SparkSession, root: str) -> DataFrame:
    return top_municipalities(_records(spark, root))


def filter_options_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_options(_records(spark, root))


def filter_incidents_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_incidents(_records(spark, root))


def occurrence_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return occurrence_totals(_records(spark, root))


# ------------------------------------------------------------------ export

# Header of the exported CSV report.
EXPORT_CSV_HEADER = "Tipo de Ocorrência,Município,Região,Ano,Mês,Quantidade"


def _quoted(col: Column) -> Column:
    return F.concat(F.lit('"'), F.coalesce(col.cast("string"), F.lit("")), F.lit('"'))


def export_report(records: DataFrame) -> DataFrame:
    """Each record as a JSON object without its NULL fields, and as a line of the six-column CSV.

    In the CSV NULL text is empty and a NULL count is 0. ``tipo`` falls back to
    the category for records without a kind.
    """
    tipo = F.coalesce(F.col("tipo"), F.col("categoria"))
    regiao = F.col("regiao") if "regiao" in records.columns else F.lit(None).cast("string")
    csv_line = F.concat_ws(",", _quoted(tipo), _quoted(F.col("municipio")), _quoted(regiao),
                           F.coalesce(F.col("ano").cast("string"), F.lit("")),
                           F.coalesce(F.col("mes").cast("string"), F.lit("")),
                           F.coalesce(F.col("quantidade"), F.lit(0)).cast("string"))
    return records.select("doc_id", "page_no", "line_no", F.to_json(F.struct(*records.columns)).alias("json"),
                          csv_line.alias("csv"))


def write_export(records: DataFrame, path: str, fmt: str = "json") -> None:
    """Write the export as JSON lines (NULL fields omitted) or as CSV with the report header."""
    out = export_report(records)
    if fmt == "json":
        out.select(F.col("json").alias("value")).write.mode("overwrite").text(path)
    else:
        region = F.col("regiao") if "regiao" in records.columns else F.lit(None).cast("string")
        values = [F.coalesce("tipo", "categoria"), F.col("municipio"), region, F.col("ano"), F.col("mes"), F.coalesce("quantidade", F.lit(0))]
        rows = records.select(*[v.cast("string").alias(n) for v, n in zip(values, EXPORT_CSV_HEADER.split(","), strict=True)])
        rows.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def export_report_job(spark: SparkSession, root: str) -> DataFrame:
    return export_report(filter_records(_records(spark, root)))


# ------------------------------------------------------------ routing

def _common(df: DataFrame, categoria: Column | None = None) -> DataFrame:
    """The columns that all extractors' records share; ``item_no`` is the row of a table or the line of a page."""
    cols = {
        "doc_id": F.col("doc_id"),
        "page_no": F.col("page_no") if "page_no" in df.columns else F.lit(None).cast("int"),
        "table_no": F.col("table_no") if "table_no" in df.columns else F.lit(None).cast("int"),
        "item_no": F.col("row_no") if "row_no" in df.columns else F.col("line_no"),
        "categoria": categoria if categoria is not None else F.col("categoria"),
        "municipio": F.col("municipio") if "municipio" in df.columns else F.lit(None).cast("string"),
        "tipo": F.col("tipo") if "tipo" in df.columns else F.lit(None).cast("string"),
        "quantidade": F.col("quantidade").cast("bigint"),
    }
    return df.select(*[v.alias(k) for k, v in cols.items()])


def extract_by_profile(pages: DataFrame, cells: DataFrame, profile: str) -> DataFrame:
    """Route bulletin pages to the extractors of one layout profile and union their records.

    ``tables``: page 1 state totals, page 2 violent deaths, homicide tables on any page;
    ``headers``: page 1 robbery/theft by table header, page 2 deaths by header;
    ``lines``: page 1 sections, page 2 death lines; ``multi_year``: robbery series, then
    homicide series from the page they start on.
    """
    if profile == "tables":
        parts = [_common(state_totals(cells).withColumn("page_no", F.lit(1))),
                 _common(violent_death_rows(cells).withColumn("page_no", F.lit(2)), F.lit("mortes_violentas")),
                 _common(homicide_rows(cells, pages), F.lit("homicidio"))]
    elif profile == "headers":
        parts = [_common(theft_rows_by_header(cells).withColumn("page_no", F.lit(1))),
                 _common(death_rows_by_header(cells).withColumn("page_no", F.lit(2)), F.lit("mortes_violentas"))]
    elif profile == "lines":
        parts = [_common(section_lines(pages)), _common(death_lines(pages), F.lit("mortes_violentas"))]
    elif profile == "multi_year":
        robberies = pages.where(F.col("page_no") < HOMICIDE_SERIES_PAGE)
        parts = [_common(multi_year_lines(robberies)), _common(municipal_homicide_lines(pages))]
    else:
        raise ValueError(f"unknown profile {profile!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_incidents(tables: dict[str, DataFrame]) -> DataFrame:
    """Concatenate per-category occurrence tables whose columns differ, tagging each row with its category."""
    out = None
    for category, df in tables.items():
        tagged = df.withColumn("categoria", F.lit(category))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
