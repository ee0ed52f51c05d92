"""Property tests on generated inputs: change feeds, keyed copies with a hot key."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cerrado.operators.dimensions import apply_scd2
from cerrado.operators.upsert import resolve_latest

from test_sales import scd2_by_procedure

CHANGE = st.tuples(
    st.integers(1, 4),                                    # product id
    st.sampled_from(["Cabo", "Mouse", "Mouse "]),         # name (trailing space is a change)
    st.sampled_from(["Rede", "rede", None]),              # category (case and NULL are changes)
    st.integers(0, 6),                                    # day offset (same-day changes happen)
    st.sampled_from(["insert", "update", "update"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CHANGE, min_size=1, max_size=25))
def test_scd2_matches_one_change_at_a_time(spark, changes):
    base = dt.date(2024, 1, 1)
    rows = [(i + 1, pid, nome, cat, base + dt.timedelta(days=d), op) for i, (pid, nome, cat, d, op) in enumerate(changes)]
    df = spark.createDataFrame(rows, "change_id long, id_produto long, nome string, categoria string, "
                                     "effective_date date, op string")
    got = apply_scd2(df, "id_produto", ["nome", "categoria"], "effective_date", "change_id", "sk_produto").toPandas()
    want = scd2_by_procedure(pd.DataFrame(rows, columns=["change_id", "id_produto", "nome", "categoria",
                                                         "effective_date", "op"]))
    cols = ["sk_produto", "id_produto", "nome", "categoria", "data_inicio", "data_fim", "ativo"]
    norm = lambda d: sorted(tuple(None if pd.isna(v) else str(v) for v in r) for r in d[cols].itertuples(index=False)) \
        if len(d) else []
    assert norm(got) == norm(want)
    # One current version per product and no overlapping versions.
    for _, g in got.groupby("id_produto"):
        assert g.ativo.sum() == 1
        g = g.sort_values(["data_inicio", "sk_produto"])
        ends = list(g.data_fim)[:-1]
        assert all(e is not None for e in ends)
        assert list(g.data_inicio)[1:] == ends


def test_resolution_with_a_hot_key(spark):
    # A third of the rows share one key, with repeats and late corrections.
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1000).cast("string")))
        .alias("k"),
        (F.col("id") % 97).alias("id"),
        F.timestamp_seconds(F.col("id") % 500).cast("timestamp_ntz").alias("_extracted_at"),
        (F.col("id") * 7 % 1000).alias("v"), (F.col("id") * 11 % 1000).alias("w"))
    got = {r.k: (r.id, r.v, r.w) for r in resolve_latest(df, ["k"], ["_extracted_at", "id"], ["id", "v"], ["w"]).collect()}
    pdf = df.toPandas()
    for k, g in pdf.groupby("k"):
        latest = g.sort_values(["_extracted_at", "id"]).iloc[-1]
        earliest = g.sort_values(["_extracted_at", "id"]).iloc[0]
        assert got[k][:2] == (latest.id, latest.v)
        assert got[k][2] == earliest.w or len(g[(g._extracted_at == earliest._extracted_at) & (g.id == earliest.id)]) > 1
