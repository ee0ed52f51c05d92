import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cerrado.operators import quality as q
from cerrado.sources import feed
from cerrado.sources.csv_files import csv_records
from cerrado.streaming import incident_stream, producer

# Catalogue entries and files made up for the tests.
RESOURCES = "array<struct<id:string, name:string, format:string, url:string>>"
CATALOG = [
    (1, "d1", [("r1", "Estado", "CSV", "u1"), ("r2", "Dados por município", "csv", "u2"), ("r3", "municipios 2", "CSV", "u3")]),
    (2, "d2", [("r4", "Estado", "JSON", "u4"), None, ("r5", None, "csv", "u5")]),
    (3, "d3", [("r6", "Municipios", "CSV", "")]),
    (4, "d4", [("r7", "x", "PDF", "u7")]), (5, "d5", None), (6, "d6", []),
    (7, "d7", [("r8", "x", "csv", "u8")]), (8, "d8", [("r9", "x", "csv", "u9")]), (9, "d1", [("r3", "MUNICIPIOS", "Csv", "u3")]),
    (10, "d10", [("r10", "x", "csv", "u10")]), (11, "d11", [("r11", "x", "csv", None)])]
TOWNS = "\ufeffAno;mês;Município;quantidade;Ano;UF\r\n2023;07;\"Alto;\"\"Belo\"\"\r\nVale\";1.234;2024;SZ\r\n\r\n2022;8\r\n"
FILES = [(1, "u3", b"Ano\n1\n2\n3\n"), (2, "u3", TOWNS.encode()), (3, "u5", b"uf;sigla_uf;municipio;roubo_carga\nAA;BB;Alto;\n"), (4, "u8", b"ano;mes\n"),
         (5, "u9", b"ano\n\xff\xfe\n"), (6, "u10", b"ano\n1\n"), (7, "u10", None), (8, "unknown", b"ano\n1\n"), (9, "u1", b"ano\n1\n")]


@pytest.fixture(scope="module")
def inputs(spark):
    return (spark.createDataFrame(CATALOG, f"catalog_id long, dataset_id string, resources {RESOURCES}"),
            spark.createDataFrame(FILES, "file_id long, url string, content binary"))


def test_report_of_every_dataset(inputs):
    found = {r.catalog_id: tuple(r)[2:] for r in producer.resource_load_report(*inputs).collect()}
    assert found == {
        1: ("r3", "municipio", "success", 2),     # "município" (accented) does not contain "municip"
        2: ("r5", "estado", "success", 1), 3: ("r6", "municipio", "no_url", 0), 4: (None, None, "no_csv", 0), 5: (None, None, "no_csv", 0),
        6: (None, None, "no_csv", 0), 7: ("r8", "estado", "no_data", 0), 8: ("r9", "estado", "no_file", 0),
        9: ("r3", "municipio", "success", 2), 10: ("r10", "estado", "no_file", 0), 11: ("r11", "estado", "no_url", 0)}


def test_records_are_published_and_consumed(spark, inputs, tmp_path):
    rows = producer.run_producer(*inputs, str(tmp_path), dt.datetime(2024, 6, 1, 12)).collect()
    by_key = {(r.catalog_id, r.record_no): r for r in rows}
    assert sorted(by_key) == [(1, 1), (1, 2), (2, 1), (9, 1), (9, 2)]
    full, short, state = by_key[1, 1], by_key[1, 2], by_key[2, 1]
    # Of two equal headers the last one counts.
    assert (full.ano, full.mes, full.municipio, full.ocorrencias, full.uf, full.vitimas) == ("2024", "07", 'Alto;"Belo"\r\nVale', "1.234", "SZ", "")
    assert (short.ano, short.mes, short.municipio, short.estupro) == (None, "8", None, "")
    assert (state.uf, state.municipio, state.roubo_carga, state.granularidade, state.resource_id) == ("AA", None, "", "estado", "r5")
    assert {r.data_extracao for r in rows} == {"2024-06-01T12:00:00"}

    tables = {r.id: r for r in incident_stream.final_tables(spark, f"{tmp_path}/consumed").collect()}
    assert len(tables) == 5 and set(tables) == {r.id for r in rows}
    for r in rows:
        assert tables[r.id].table_name == r.granularidade
        assert [tables[r.id][f] for f in feed.MESSAGE_FIELDS] == [r[f] for f in feed.MESSAGE_FIELDS]
    sent = spark.read.parquet(f"{tmp_path}/messages").where(F.col("topic") == feed.TOPICS["municipio"]).collect()
    assert len(sent) == 4 and json.loads(sent[0].value)["dataset_id"] == "d1"
    again = producer.stamp_records(producer.incident_records(*inputs), dt.datetime(2025, 1, 1))
    assert {r.id for r in again.collect()} == set(tables)


def test_long_files_and_cells(spark):
    content = "a;b\n" + "".join(f'{i};"{"x" * (300_000 if i == 7 else 1)}"\n' for i in range(45_000))
    rows = csv_records(spark.createDataFrame([(1, content.encode()), (2, b""), (3, b"\n\n")], "file_id long, content binary"))
    assert rows.agg(F.count("*"), F.max("record_no"), F.max(F.length(F.col("cells")[1])), F.countDistinct("record_no")).first() == (45_000, 45_000, 300_000, 45_000)


def test_quality_operators(spark):
    df = spark.createDataFrame([(1, "ab", None), (2, "abcdef", 5), (None, "a", 50)], "k int, s string, v int")
    nn = {(r.column_name, r.failures) for r in q.not_null(df, "m", ["k", "s", "v"]).collect()}
    assert nn == {("k", 1), ("v", 1)}
    rng = {(r.column_name, r.failures) for r in q.accepted_range(df, "m", {"v": (0, 10), "k": (1, 2)}).collect()}
    assert rng == {("v", 1)}
    av = {(r.value, r.n) for r in q.accepted_values(df, "m", "s", ["ab", "a"]).collect()}
    assert av == {("abcdef", 1)}
    cv = {(r.rule, r.column_name, r.failures) for r in
          q.schema_violations(df, ["k", "s", "missing"], non_null=["k"], max_lengths={"s": 5}).collect()}
    assert cv == {("missing_column", "missing", 1), ("null", "k", 1), ("length", "s", 1)}
    vb = q.validate_batch(df).first()
    assert (vb.rows, vb.status, vb.low_volume) == (3, "success", True)
    assert q.validate_batch(df.limit(0)).first().status == "warning"
    fresh = q.source_freshness(spark.createDataFrame([(dt.datetime(2025, 1, 1, 23),)], "t timestamp_ntz"),
                               "x", "t", dt.datetime(2025, 1, 3)).first()
    assert (fresh.age_hours, fresh.status) == (25.0, "pass")
