"""Sales warehouse: dimensions from change feeds, a calendar, the keyed fact load and star reports.

The fact load resolves each candidate's natural keys against the dimensions
with left joins (so the same plan yields accepted rows and rejection reasons)
and keeps the first candidate per composite key with one ``min_by``
aggregation, which is combined on the map side: a product that appears in a
large share of the candidates does not end up in one task. The dimensions
are small next to the facts; adaptive execution broadcasts them once their
measured size is under the broadcast threshold and splits skewed partitions
of a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cerrado.operators.dimensions import apply_scd2, apply_scd3, date_dimension
from cerrado.operators.keys import assign_keys
from cerrado.session import work_path
from cerrado.sources.tables import read_stored, read_table

CALENDAR_START = dt.date(2021, 1, 1)
CALENDAR_END = dt.date(2031, 12, 31)
# Why a candidate is rejected, by the surrogate key that it lacks.
REJECT_REASONS = {"sk_produto": "unknown_product", "sk_cliente": "unknown_customer", "sk_canal": "unknown_channel", "sk_data": "unknown_date"}
FACT_KEYS = ["sk_produto", "sk_cliente", "sk_canal", "sk_data"]


# ---------------------------------------------------------------- dimensions

def product_dimension(changes: DataFrame) -> DataFrame:
    return apply_scd2(changes, "id_produto", ["nome", "categoria"], "effective_date", "change_id", "sk_produto")


def channel_dimension(changes: DataFrame) -> DataFrame:
    return apply_scd3(changes, "id_canal", "regiao", "regiao_anterior", "effective_date", "change_id",
                      "sk_canal", carried=["nome"])


def customer_dimension(accounts: DataFrame) -> DataFrame:
    keyed = assign_keys(accounts, ["id_cliente"], "sk_cliente")
    return keyed.select("sk_cliente", "id_cliente", "nome", "tipo", "cidade", "estado", "pais")


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    return date_dimension(spark, start, end)


def version_history(products: DataFrame) -> DataFrame:
    """Each product's versions numbered by start date (ties by surrogate key)."""
    w = Window.partitionBy("id_produto").orderBy("data_inicio", "sk_produto")
    return (products.withColumn("versao", F.row_number().over(w))
            .select("id_produto", "nome", "categoria", "data_inicio", "data_fim", "ativo", "versao")
            .orderBy("id_produto", "versao"))


def changed_channels(channels: DataFrame) -> DataFrame:
    return channels.where(F.col("regiao_anterior").isNotNull())


# ---------------------------------------------------------------- fact load

def resolve_candidates(candidates: DataFrame, products: DataFrame, customers: DataFrame,
                       channels: DataFrame, dates: DataFrame) -> DataFrame:
    """Candidates with their surrogate keys and ``reject_reasons`` (empty when all keys resolve)."""
    p = products.select(F.col("id_produto").alias("__pid"), "sk_produto", "data_inicio", "data_fim")
    c = candidates.alias("c")
    in_version = ((F.col("c.id_produto") == F.col("__pid")) & (F.col("data_inicio") <= F.col("c.data_venda"))
                  & (F.col("data_fim").isNull() | (F.col("c.data_venda") < F.col("data_fim"))))
    out = (c.join(p, in_version, "left").drop("__pid", "data_inicio", "data_fim")
           .join(customers.select("id_cliente", "sk_cliente"), "id_cliente", "left")
           .join(channels.select("id_canal", "sk_canal"), "id_canal", "left")
           .join(dates.select(F.col("data_completa").alias("data_venda"), "sk_data"), "data_venda", "left"))
    reasons = F.array_compact(F.array(*[F.when(F.col(key).isNull(), reason) for key, reason in REJECT_REASONS.items()]))
    return out.withColumn("reject_reasons", reasons)


def first_per_key(resolved: DataFrame) -> DataFrame:
    """Accepted rows, the least ``candidate_id`` winning per composite key."""
    accepted = resolved.where(F.size("reject_reasons") == 0)
    best = accepted.groupBy(*FACT_KEYS).agg(
        F.min_by(F.struct("quantidade", "valor_venda"), F.col("candidate_id")).alias("__v"))
    return best.select(*FACT_KEYS, F.col("__v.quantidade").alias("quantidade"),
                       F.col("__v.valor_venda").alias("valor_venda"))


def rejected_candidates(resolved: DataFrame) -> DataFrame:
    """The candidates with a key that doesn't resolve, as offered, with all their reasons."""
    return resolved.where(F.size("reject_reasons") > 0).drop(*REJECT_REASONS)


def rejections(rejected: DataFrame) -> DataFrame:
    """Candidates and their value per reason; one with several reasons counts under each."""
    return rejected.select(F.explode("reject_reasons").alias("reason"), "valor_venda").groupBy("reason").agg(
        F.count("*").alias("candidates"), F.sum("valor_venda").cast("decimal(20,2)").alias("valor_venda"))


def append_new_facts(existing: DataFrame, loaded: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Facts not yet in the table; appending them is idempotent.

    With ``products`` a sale counts as stored under any version of its product,
    so a late product change does not bring old sales in again.
    """
    if products is None:
        return loaded.join(existing.select(*FACT_KEYS), FACT_KEYS, "left_anti")
    versions = products.select("sk_produto", "id_produto")
    held = existing.join(versions, "sk_produto").select("id_produto", *FACT_KEYS[1:]).distinct()
    return loaded.join(versions, "sk_produto").join(held, ["id_produto", *FACT_KEYS[1:]], "left_anti").select(*loaded.columns)


def keep_keys(members: DataFrame, stored: DataFrame | None, natural: list[str], key: str) -> DataFrame:
    """Dimension members under the surrogate keys of earlier loads; new ones are numbered on, in the order of ``key``.

    Members that share their natural key, such as two versions that begin on
    one day, are told apart by their order in it.
    """
    if stored is None:
        return members
    within = Window.partitionBy(*natural).orderBy(key)
    held = stored.select(*natural, key, F.row_number().over(within).alias("nth")).withColumnRenamed(key, "held_key")
    placed = members.withColumn("nth", F.row_number().over(within)).join(held, [*natural, "nth"], "left")
    known = placed.where("held_key IS NOT NULL").withColumn(key, F.col("held_key"))
    top = held.agg(F.max("held_key")).first()[0] or 0
    new = placed.where("held_key IS NULL").withColumnRenamed(key, "place")
    new = assign_keys(new, ["place"], key, start=top + 1)
    return known.select(*members.columns).union(new.select(*members.columns))


class Warehouse:
    """The four dimensions, the calendar and the fact table built from the source feeds.

    ``stored`` names the folder of an earlier load, whose surrogate keys stay
    valid. ``feeds`` gives tables by name that replace those under ``root``.
    """

    DIMENSIONS = {"dim_produto": (["id_produto", "data_inicio"], "sk_produto"), "dim_canal": (["id_canal"], "sk_canal"),
                  "dim_cliente": (["id_cliente"], "sk_cliente")}

    def __init__(self, spark: SparkSession, root: str, stored: str | None = None, feeds: dict[str, DataFrame] | None = None):
        def feed(name: str) -> DataFrame:
            return feeds[name] if feeds and name in feeds else read_table(spark, root, name)

        self.stored = stored
        held = {name: read_stored(spark, os.path.join(stored, name)) if stored else None for name in [*self.DIMENSIONS, "fato_venda"]}
        missing = [name for name in self.DIMENSIONS if held[name] is None]
        if held["fato_venda"] is not None and missing:
            raise ValueError(f"{stored} holds sales but no {', '.join(missing)}; their keys would be numbered afresh")

        def keyed(members: DataFrame, name: str) -> DataFrame:
            return keep_keys(members, held[name], *self.DIMENSIONS[name])

        self.products = keyed(product_dimension(feed("product_changes")), "dim_produto")
        self.channels = keyed(channel_dimension(feed("channel_changes")), "dim_canal")
        self.customers = keyed(customer_dimension(feed("buyer_accounts")), "dim_cliente")
        self.dates = calendar(spark)
        self.resolved = resolve_candidates(feed("sale_candidates"), self.products, self.customers, self.channels, self.dates)
        self.facts = first_per_key(self.resolved)

    def star(self) -> DataFrame:
        """Facts joined to every dimension by surrogate key, with prefixed attributes."""
        p = self.products.select("sk_produto", F.col("nome").alias("nome_produto"), "categoria", "ativo")
        cu = self.customers.select("sk_cliente", F.col("nome").alias("nome_cliente"), "cidade", "estado")
        ch = self.channels.select("sk_canal", F.col("nome").alias("nome_canal"))
        d = self.dates.select("sk_data", "ano", "mes")
        return (self.facts.join(p, "sk_produto").join(cu, "sk_cliente").join(ch, "sk_canal").join(d, "sk_data"))

    def write(self, out: str) -> int:
        """Write the dimensions and calendar, and append only new sales to the fact table; returns the load's number.

        Each load's sales are a partition ``carga`` of their own. To load into
        a folder again, create the warehouse with ``stored=out``; without that,
        stored sales would lose their members, so the load stops.
        """
        spark = self.facts.sparkSession
        fact_path = os.path.join(out, "fato_venda")
        existing = read_stored(spark, fact_path)
        if existing is not None and self.stored != out:
            raise ValueError(f"{out} holds an earlier load; create the warehouse with stored={out!r}")
        new, load = self.facts, 1
        if existing is not None:
            new = append_new_facts(existing, self.facts, self.products)
            load = (existing.agg(F.max("carga")).first()[0] or 0) + 1
        tables = {"dim_produto": self.products, "dim_canal": self.channels, "dim_cliente": self.customers,
                  "dim_data": self.dates, "rejected_candidates": rejected_candidates(self.resolved), "fato_venda": new}
        # The dimensions read those of the earlier load, so everything is computed before a table is replaced.
        ready = work_path(spark, "warehouse-load")
        for name, rows in tables.items():
            rows.write.parquet(os.path.join(ready, name))
        for name in tables:
            rows = spark.read.parquet(os.path.join(ready, name))
            if name == "fato_venda":
                rows.withColumn("carga", F.lit(load)).write.mode("append").partitionBy("carga").parquet(fact_path)
            else:
                rows.write.mode("overwrite").parquet(os.path.join(out, name))
        return load


def stored_sales(spark: SparkSession, out: str, load: int | None = None) -> DataFrame:
    """The stored sales, or those of one load only, with the ids of their product, customer and channel and their date."""
    facts = spark.read.parquet(os.path.join(out, "fato_venda"))
    facts = facts if load is None else facts.where(F.col("carga") == load)
    for name, (natural, key) in Warehouse.DIMENSIONS.items():
        facts = facts.join(spark.read.parquet(os.path.join(out, name)).select(key, natural[0]), key)
    dates = spark.read.parquet(os.path.join(out, "dim_data")).select("sk_data", F.col("data_completa").alias("data_venda"), "ano")
    return facts.join(dates, "sk_data")


def load_steps(spark: SparkSession, root: str, day: dt.date) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The feeds of two loads: what was known before ``day`` (changes, private customers and sales), then everything."""
    dates = {"product_changes": "effective_date", "channel_changes": "effective_date", "sale_candidates": "data_venda"}
    late = {name: read_table(spark, root, name) for name in [*dates, "buyer_accounts"]}
    early = {name: late[name].where(F.col(date) < F.lit(day)) for name, date in dates.items()}
    return {**early, "buyer_accounts": late["buyer_accounts"].where("tipo = 'PF'")}, late


# ------------------------------------------------------------------ reports

def sales_by_product_channel(star: DataFrame) -> DataFrame:
    return (star.groupBy("nome_produto", "nome_canal")
            .agg(F.sum("valor_venda").cast("decimal(20,2)").alias("total_vendas"),
                 F.sum("quantidade").cast("bigint").alias("total_quantidade"))
            .orderBy(F.col("total_vendas").desc(), "nome_produto", "nome_canal"))


def sales_by_customer_month(star: DataFrame) -> DataFrame:
    return (star.groupBy("nome_cliente", "ano", "mes")
            .agg(F.sum("valor_venda").cast("decimal(20,2)").alias("total_vendas"),
                 F.sum("quantidade").cast("bigint").alias("total_quantidade")))


def sales_by_category_year(star: DataFrame) -> DataFrame:
    return (star.groupBy("categoria", "ano")
            .agg(F.sum("valor_venda").cast("decimal(20,2)").alias("total_vendas"),
                 F.sum("quantidade").cast("bigint").alias("total_quantidade"))
            .select("categoria", "total_vendas", "total_quantidade", "ano").orderBy("ano"))


def refresh_summary(summary: DataFrame, path: str) -> None:
    """Store a summary table, fully replaced on refresh."""
    summary.write.mode("overwrite").parquet(path)


SUMMARY = "resumo_categoria_ano"


def refresh_by_new_sales(spark: SparkSession, out: str) -> DataFrame:
    """Bring the stored summary by category and year up to date, reading only sales it doesn't hold yet.

    The summary holds sums, to which those of new loads are added. Each version
    is written beside the last, named by the latest load it covers, so a
    stopped refresh changes nothing. Returns the groups that gained sales:
    ``categoria, ano, vendas_antes, vendas_depois, quantidade_antes, quantidade_depois``.
    """
    path = os.path.join(out, SUMMARY)
    versions = read_stored(spark, path)
    covered = versions.agg(F.max("ate_carga")).first()[0] if versions is not None else None
    sales = stored_sales(spark, out).where(F.col("carga") > (covered or 0))
    categories = spark.read.parquet(os.path.join(out, "dim_produto")).select("sk_produto", "categoria")
    gained = sales.join(categories, "sk_produto").groupBy("categoria", "ano").agg(
        F.sum("valor_venda").cast("decimal(20,2)").alias("vendas"), F.sum("quantidade").cast("bigint").alias("quantidade"))
    latest = spark.read.parquet(os.path.join(out, "fato_venda")).agg(F.max("carga")).first()[0]
    held = versions.where(F.col("ate_carga") == covered).drop("ate_carga", "ganhou", "vendas_antes", "quantidade_antes") if covered else gained.limit(0)
    sums = [F.sum(F.when(~F.col("new"), F.col(c))).alias(f"{c}_antes") for c in ("vendas", "quantidade")]
    merged = held.withColumn("new", F.lit(False)).unionByName(gained.withColumn("new", F.lit(True))).groupBy("categoria", "ano").agg(
        F.sum("vendas").cast("decimal(20,2)").alias("vendas"), F.sum("quantidade").alias("quantidade"), *sums, F.max("new").alias("ganhou"))
    if covered is None or latest > covered:
        merged.write.parquet(os.path.join(path, f"ate_carga={latest}"))
        merged = spark.read.schema(merged.schema).parquet(os.path.join(path, f"ate_carga={latest}"))
    return merged.where("ganhou").select("categoria", "ano", F.col("vendas_antes").cast("decimal(20,2)"), F.col("vendas").alias("vendas_depois"),
                                         "quantidade_antes", F.col("quantidade").alias("quantidade_depois"))


def customer_profile(sales: DataFrame) -> DataFrame:
    """Every buying customer's purchases, first and last day, revenue, and where most of it went.

    ``sales`` are facts with ``id_cliente, nome, data_venda, valor_venda,
    categoria, canal``. Ties go to the name that comes first, a missing one last.
    """
    def favourite(column: str, name: str) -> DataFrame:
        spent = sales.groupBy("id_cliente", column).agg(F.sum("valor_venda").alias("spent"))
        return spent.groupBy("id_cliente").agg(F.min_by(column, F.struct(-F.col("spent"), F.col(column).isNull(), column)).alias(name))

    totals = sales.groupBy("id_cliente").agg(
        F.max("nome").alias("nome"), F.count("*").alias("compras"), F.min("data_venda").alias("primeira_compra"), F.max("data_venda").alias("ultima_compra"),
        F.sum("valor_venda").cast("decimal(20,2)").alias("receita_total"))
    return totals.join(favourite("categoria", "categoria_preferida"), "id_cliente").join(favourite("canal", "canal_preferido"), "id_cliente").select(
        "id_cliente", "nome", "compras", "primeira_compra", "ultima_compra", (F.col("primeira_compra") < F.col("ultima_compra")).alias("recorrente"),
        "receita_total", "categoria_preferida", "canal_preferido")


def customer_sales_report(star: DataFrame, customer: str | None = None, year: int | None = 2024) -> DataFrame:
    """Revenue and integer units by category, product, year and month; NULL arguments mean all."""
    s = star
    if customer is not None:
        s = s.where(F.col("nome_cliente") == customer)
    if year is not None:
        s = s.where(F.col("ano") == year)
    return (s.groupBy("categoria", "nome_produto", "ano", "mes")
            .agg(F.sum("valor_venda").cast("decimal(20,2)").alias("total_valor_venda"),
                 F.sum("quantidade").cast("int").alias("total_quantidade"))
            .orderBy("categoria", "nome_produto", "ano", "mes"))


def product_revenue(star: DataFrame) -> DataFrame:
    return (star.where(F.col("ativo")).groupBy(F.col("nome_produto").alias("produto"), "categoria")
            .agg(F.sum("quantidade").cast("bigint").alias("total_unidades"),
                 F.sum("valor_venda").cast("decimal(20,2)").alias("receita_total"),
                 F.round(F.sum("valor_venda") / F.count("valor_venda").cast("decimal(20,0)"), 2)
                 .cast("decimal(14,2)").alias("ticket_medio"))
            .orderBy(F.col("receita_total").desc(), "produto", "categoria"))


def monthly_sales(star: DataFrame) -> DataFrame:
    return (star.groupBy("ano", "mes")
            .agg(F.count(F.lit(1)).alias("total_transacoes"),
                 F.sum("quantidade").cast("bigint").alias("unidades_vendidas"),
                 F.sum("valor_venda").cast("decimal(20,2)").alias("receita"))
            .orderBy("ano", "mes"))


def top_customers(star: DataFrame, k: int = 10) -> DataFrame:
    return (star.groupBy(F.col("nome_cliente").alias("cliente"), "cidade", "estado")
            .agg(F.count(F.lit(1)).alias("total_compras"),
                 F.sum("valor_venda").cast("decimal(20,2)").alias("receita_total"))
            .orderBy(F.col("receita_total").desc(), F.col("cliente").asc_nulls_first(),
                     F.col("cidade").asc_nulls_first(), F.col("estado").asc_nulls_first())
            .limit(k))


# -------------------------------------------------------------- (spark, root)

def product_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    return product_dimension(read_table(spark, root, "product_changes"))


def channel_scd3_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_dimension(read_table(spark, root, "channel_changes"))


def customer_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_dimension(read_table(spark, root, "buyer_accounts"))


def version_history_job(spark: SparkSession, root: str) -> DataFrame:
    return version_history(product_scd2_job(spark, root))


def changed_channels_job(spark: SparkSession, root: str) -> DataFrame:
    return changed_channels(channel_scd3_job(spark, root))


def load_facts_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).facts


SECOND_LOAD_DAY = dt.date(2024, 1, 1)


def _two_loads(spark: SparkSession, root: str) -> str:
    out = work_path(spark, "warehouse")
    for feeds in load_steps(spark, root, SECOND_LOAD_DAY):
        Warehouse(spark, root, out, feeds).write(out)
    return out


def warehouse_second_load_job(spark: SparkSession, root: str) -> DataFrame:
    """All sales stored after a load up to 2024 and one of everything, with the load that stored them."""
    return stored_sales(spark, _two_loads(spark, root)).select(
        "sk_produto", "sk_cliente", "sk_canal", "data_venda", "id_produto", "id_cliente", "id_canal", "quantidade", "valor_venda", "carga")


def sales_summary_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The categories and years whose stored summary changes with the second of two loads."""
    out = work_path(spark, "warehouse")
    early, late = load_steps(spark, root, SECOND_LOAD_DAY)
    Warehouse(spark, root, out, early).write(out)
    refresh_by_new_sales(spark, out)
    Warehouse(spark, root, out, late).write(out)
    return refresh_by_new_sales(spark, out)


def sales_rejections_job(spark: SparkSession, root: str) -> DataFrame:
    """Rejected candidates are stored with their reasons, then counted."""
    path = work_path(spark, "rejected-candidates")
    rejected_candidates(Warehouse(spark, root).resolved).write.parquet(path)
    return rejections(spark.read.parquet(path))


def customer_profile_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    sales = (w.facts.join(w.products.select("sk_produto", "categoria"), "sk_produto").join(w.customers.select("sk_cliente", "id_cliente", "nome"), "sk_cliente")
             .join(w.channels.select("sk_canal", F.col("nome").alias("canal")), "sk_canal")
             .join(w.dates.select("sk_data", F.col("data_completa").alias("data_venda")), "sk_data"))
    path = work_path(spark, "customer-sales")
    sales.write.parquet(path)
    return customer_profile(spark.read.parquet(path))


def _star(spark, root):
    return Warehouse(spark, root).star()


def sales_by_product_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_product_channel(_star(spark, root))


def sales_by_customer_month_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_customer_month(_star(spark, root))


def sales_by_category_year_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_category_year(_star(spark, root))


def customer_sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_sales_report(_star(spark, root))


def product_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return product_revenue(_star(spark, root))


def monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales(_star(spark, root))


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(_star(spark, root))
