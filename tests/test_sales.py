import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cerrado.operators.keys import assign_keys
from cerrado.plans import sales


def _same(a, b):
    return (a == b) or (pd.isna(a) and pd.isna(b))


def scd2_by_procedure(changes: pd.DataFrame) -> pd.DataFrame:
    """The type 2 rules applied one change at a time."""
    versions, current = [], {}
    for r in changes.sort_values(["effective_date", "change_id"]).itertuples():
        if r.op == "insert":
            if r.id_produto in current:
                continue
        else:
            if r.id_produto not in current:
                continue
            v = versions[current[r.id_produto]]
            if _same(v["nome"], r.nome) and _same(v["categoria"], r.categoria):
                continue
            v["data_fim"], v["ativo"] = r.effective_date, False
        versions.append(dict(id_produto=r.id_produto, nome=r.nome, categoria=r.categoria,
                             data_inicio=r.effective_date, data_fim=None, ativo=True))
        current[r.id_produto] = len(versions) - 1
    out = pd.DataFrame(versions)
    out.insert(0, "sk_produto", range(1, len(out) + 1))
    return out


def scd3_by_procedure(changes: pd.DataFrame) -> pd.DataFrame:
    rows, order = {}, []
    for r in changes.sort_values(["effective_date", "change_id"]).itertuples():
        if r.op == "insert":
            if r.id_canal not in rows:
                rows[r.id_canal] = dict(id_canal=r.id_canal, nome=r.nome, regiao=r.regiao, regiao_anterior=None)
                order.append(r.id_canal)
        elif r.id_canal in rows and rows[r.id_canal]["regiao"] != r.regiao:
            rows[r.id_canal]["regiao_anterior"] = rows[r.id_canal]["regiao"]
            rows[r.id_canal]["regiao"] = r.regiao
    return pd.DataFrame([dict(sk_canal=i + 1, **rows[k]) for i, k in enumerate(order)])


def _rows(df: pd.DataFrame, cols):
    return sorted(tuple(None if pd.isna(v) else str(v) for v in r) for r in df[cols].itertuples(index=False))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scd2_equals_procedure(spark, request, which):
    root = request.getfixturevalue(which)
    expected = scd2_by_procedure(pd.read_parquet(f"{root}/product_changes.parquet"))
    ours = sales.product_scd2_job(spark, root).toPandas()
    cols = ["sk_produto", "id_produto", "nome", "categoria", "data_inicio", "data_fim", "ativo"]
    assert _rows(ours, cols) == _rows(expected, cols)
    current = ours[ours.ativo].groupby("id_produto").size()
    assert (current == 1).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scd3_equals_procedure(spark, request, which):
    root = request.getfixturevalue(which)
    expected = scd3_by_procedure(pd.read_parquet(f"{root}/channel_changes.parquet"))
    ours = sales.channel_scd3_job(spark, root).toPandas()
    cols = ["sk_canal", "id_canal", "nome", "regiao", "regiao_anterior"]
    assert _rows(ours, cols) == _rows(expected, cols)


def test_assign_keys_dense_in_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k"))
    keyed = assign_keys(df, ["k"], "sk", partitions=7).toPandas()
    assert sorted(keyed.sk) == list(range(1, 5001))
    assert (keyed.sort_values("k").sk.values == range(1, 5001)).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_facts_equals_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    wh = sales.Warehouse(spark, root)
    prod = wh.products.toPandas()
    cust = dict(wh.customers.select("id_cliente", "sk_cliente").toPandas().values)
    chan = dict(wh.channels.select("id_canal", "sk_canal").toPandas().values)
    start = sales.CALENDAR_START
    best = {}
    for r in pd.read_parquet(f"{root}/sale_candidates.parquet").sort_values("candidate_id").itertuples():
        versions = prod[(prod.id_produto == r.id_produto) & (prod.data_inicio <= r.data_venda)
                        & (prod.data_fim.isna() | (prod.data_fim > r.data_venda))]
        if len(versions) == 0 or r.id_cliente not in cust or r.id_canal not in chan:
            continue
        if not (start <= r.data_venda <= sales.CALENDAR_END):
            continue
        key = (int(versions.sk_produto.iloc[0]), int(cust[r.id_cliente]), int(chan[r.id_canal]),
               (r.data_venda - start).days + 1)
        best.setdefault(key, (int(r.quantidade), Decimal(r.valor_venda)))
    ours = {(r.sk_produto, r.sk_cliente, r.sk_canal, r.sk_data): (r.quantidade, r.valor_venda)
            for r in wh.facts.collect()}
    assert ours == best
    # Loading the same candidates again adds nothing.
    assert sales.append_new_facts(wh.facts, wh.facts).count() == 0


def test_reports_shapes(spark, sf001):
    star = sales.Warehouse(spark, sf001).star()
    report = sales.customer_sales_report(star, None, 2024)
    assert report.columns == ["categoria", "nome_produto", "ano", "mes", "total_valor_venda", "total_quantidade"]
    assert report.where(F.col("ano") != 2024).count() == 0
    top = sales.top_customers(star).collect()
    assert len(top) <= 10 and [r.receita_total for r in top] == sorted([r.receita_total for r in top], reverse=True)
    total = star.agg(F.sum("valor_venda")).first()[0]
    assert sales.monthly_sales(star).agg(F.sum("receita")).first()[0] == total


def test_two_loads_give_the_same_sales_as_one(spark, sf001, tmp_path):
    out, day = str(tmp_path), dt.date(2024, 1, 1)
    early, late = sales.load_steps(spark, sf001, day)
    assert sales.Warehouse(spark, sf001, out, early).write(out) == 1
    assert sales.refresh_by_new_sales(spark, out).where("vendas_antes IS NOT NULL").count() == 0
    first = spark.read.parquet(f"{out}/fato_venda").collect()
    members = {r.id_cliente: r.sk_cliente for r in spark.read.parquet(f"{out}/dim_cliente").collect()}
    for load in (2, 3):                                        # the third brings nothing new
        assert sales.Warehouse(spark, sf001, out, late).write(out) == load
        stored = sales.stored_sales(spark, out)
        assert set(first) <= set(spark.read.parquet(f"{out}/fato_venda").collect())
        columns = ["sk_produto", "sk_canal", "sk_data", "id_cliente", "quantidade", "valor_venda"]
        wh = sales.Warehouse(spark, sf001)
        once = wh.facts.join(wh.customers.select("sk_cliente", "id_cliente"), "sk_cliente")
        assert sorted(map(tuple, stored.select(columns).collect())) == sorted(map(tuple, once.select(columns).collect()))
        assert {r.carga for r in stored.select("carga").distinct().collect()} == {1, 2}
    keys = {r.id_cliente: r.sk_cliente for r in spark.read.parquet(f"{out}/dim_cliente").collect()}
    assert members.items() <= keys.items() and sorted(keys.values()) == list(range(1, len(keys) + 1))
    new = [c for c in sorted(keys) if c not in members]
    assert [keys[c] for c in new] == sorted(keys[c] for c in new)

    changed = sales.refresh_by_new_sales(spark, out).collect()
    by_load = {}
    for r in stored.join(spark.read.parquet(f"{out}/dim_produto").select("sk_produto", "categoria"), "sk_produto").collect():
        group = by_load.setdefault((r.categoria, r.ano), {1: [], 2: []})
        group[r.carga].append((r.valor_venda, r.quantidade))
    assert {(r.categoria, r.ano): tuple(r)[2:] for r in changed} == {
        key: (sum(v for v, _ in g[1]) if g[1] else None, sum(v for v, _ in g[1] + g[2]), sum(q for _, q in g[1]) if g[1] else None, sum(q for _, q in g[1] + g[2]))
        for key, g in by_load.items() if g[2]}
    assert sales.refresh_by_new_sales(spark, out).count() == 0


def test_rejections_and_profiles(spark):
    rows = [(1, None, None, 1, 1, "1.00"), (2, 1, None, 1, 1, "2.00"), (3, 1, 1, 1, 1, "4.00")]
    resolved = spark.createDataFrame([(*r[:5], Decimal(r[5])) for r in rows],
                                     "candidate_id long, sk_produto long, sk_cliente long, sk_canal long, sk_data int, valor_venda decimal(10,2)")
    reasons = F.array_compact(F.array(*[F.when(F.col(k).isNull(), r) for k, r in sales.REJECT_REASONS.items()]))
    found = sales.rejections(sales.rejected_candidates(resolved.withColumn("reject_reasons", reasons))).collect()
    assert {tuple(r) for r in found} == {("unknown_product", 1, Decimal("1.00")), ("unknown_customer", 2, Decimal("3.00"))}

    d = dt.date(2024, 1, 1)
    made = [(1, "n", d, "5.00", "b", "w"), (1, "n", d, "5.00", "a", None), (1, "n", d, "1.00", None, None), (2, "n", d, "1.00", None, "x"), (2, "n", dt.date(2024, 2, 1), "1.00", None, "x")]
    facts = spark.createDataFrame([(*r[:3], Decimal(r[3]), *r[4:]) for r in made],
                                  "id_cliente long, nome string, data_venda date, valor_venda decimal(10,2), categoria string, canal string")
    assert {tuple(r) for r in sales.customer_profile(facts).collect()} == {
        (1, "n", 3, d, d, False, Decimal("11.00"), "a", None), (2, "n", 2, d, dt.date(2024, 2, 1), True, Decimal("2.00"), None, "x")}
