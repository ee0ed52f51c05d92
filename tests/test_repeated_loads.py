"""Second runs over stored tables: nothing is lost, repeated or renumbered."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from cerrado.functions.text import parse_count
from cerrado.operators.upsert import upsert
from cerrado.plans import sales


def test_second_load_keeps_keys_and_adds_only_new_sales(spark, tmp_path):
    # Made-up feeds: the second load brings a customer with the lowest id, a late product change and one new sale.
    day = dt.date(2022, 5, 1)

    def feeds(name, customers, changes, sales_rows):
        root = str(tmp_path / name)
        now = dt.datetime(2022, 6, 1)
        for table, rows, schema in [
            ("product_changes", [(k, 1, n, "c", d, op, now) for k, n, d, op in changes],
             "change_id long, id_produto long, nome string, categoria string, effective_date date, op string, received_at timestamp_ntz"),
            ("channel_changes", [(1, 1, "web", "sul", dt.date(2021, 1, 1), "insert")],
             "change_id long, id_canal long, nome string, regiao string, effective_date date, op string"),
            ("buyer_accounts", [(c, "n", "PF", "x", "SC", "BR") for c in customers],
             "id_cliente long, nome string, tipo string, cidade string, estado string, pais string"),
            ("sale_candidates", [(i, 1, c, 1, d, 1, Decimal("2.00"), now) for i, (c, d) in enumerate(sales_rows)],
             "candidate_id long, id_produto long, id_cliente long, id_canal long, data_venda date, quantidade int, "
             "valor_venda decimal(10,2), loaded_at timestamp_ntz"),
        ]:
            spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{table}.parquet"))
        return root

    out = str(tmp_path / "warehouse")
    first = [(1, "a", dt.date(2021, 1, 1), "insert")]
    sales.Warehouse(spark, feeds("one", [10, 20], first, [(10, day), (20, day)]), out).write(out)
    before = {tuple(r) for r in spark.read.parquet(f"{out}/fato_venda").collect()}
    later = [*first, (2, "b", dt.date(2022, 1, 1), "update")]
    root = feeds("two", [5, 10, 20], later, [(10, day), (20, day), (5, day)])
    for _ in range(2):
        sales.Warehouse(spark, root, out).write(out)
        after = {tuple(r) for r in spark.read.parquet(f"{out}/fato_venda").collect()}
        assert len(before) == 2 and before < after and len(after) == 3
        assert spark.read.parquet(f"{out}/fato_venda").count() == 3
        keys = {r.id_cliente: r.sk_cliente for r in spark.read.parquet(f"{out}/dim_cliente").collect()}
        assert keys == {10: 1, 20: 2, 5: 3}
    # Without the stored keys all members would be numbered afresh; without a dimension, its members.
    with pytest.raises(ValueError, match="holds an earlier load"):
        sales.Warehouse(spark, root).write(out)
    (tmp_path / "warehouse" / "dim_canal").rename(tmp_path / "elsewhere")
    with pytest.raises(ValueError, match="no dim_canal"):
        sales.Warehouse(spark, root, out)


def test_versions_of_one_day_keep_their_keys(spark):
    day = dt.date(2024, 1, 5)
    schema = "sk long, id long, since date, name string"
    stored = spark.createDataFrame([(4, 1, day, "a"), (5, 1, day, "b")], schema)
    members = spark.createDataFrame([(1, 2, day, "z"), (2, 1, day, "a"), (3, 1, day, "b"), (4, 1, day, "c"), (5, 1, dt.date(2023, 1, 1), "d")], schema)
    kept = sales.keep_keys(members, stored, ["id", "since"], "sk").collect()
    assert sorted((r.sk, r.name) for r in kept) == [(4, "a"), (5, "b"), (6, "z"), (7, "c"), (8, "d")]


def test_site_columns_stay_those_of_the_first_extraction(spark):
    schema = "k int, site string, v int, at timestamp_ntz"
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    stored = spark.createDataFrame([(1, "first", 5, t[4], t[0], 7)], f"{schema}, since timestamp_ntz, id long")
    updates = spark.createDataFrame([(1, "A", 6, t[1], 1), (1, "B", 8, t[4], 2)], f"{schema}, n long")

    def apply(table):
        return upsert(table, updates, ["k"], "at", ["v"], ["site"], id_col="id", update_tiebreak="n", first_col="since")

    once, twice = apply(stored).collect(), apply(apply(stored)).collect()
    assert once == twice and (once[0].site, once[0].v, once[0].since) == ("first", 8, t[0])


def test_counts_with_many_leading_zeros(spark):
    row = spark.createDataFrame([("0" * 20 + "7", "9" * 30)], "a string, b string").select(parse_count("a"), parse_count("b")).first()
    assert tuple(row) == (7, None)


def test_csv_export_has_a_header_and_escapes_quotes(spark, tmp_path):
    from cerrado.plans.bulletins import EXPORT_CSV_HEADER, write_export
    records = spark.createDataFrame([(1, 1, 1, "furto", None, 'A "B", C', 2023, 5, None)],
                                    "doc_id long, page_no int, line_no int, categoria string, tipo string, municipio string, ano int, mes int, quantidade long")
    write_export(records, str(tmp_path / "out"), "csv")
    lines = {r.value for r in spark.read.text(str(tmp_path / "out")).collect()}      # each file has the header
    assert lines == {EXPORT_CSV_HEADER, 'furto,"A ""B"", C",,2023,5,0'}
