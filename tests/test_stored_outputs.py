"""Tables and files that runs leave behind: what a first run stores and what a second one adds."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cerrado.operators.replication import append_increment
from cerrado.plans import bulletins, climate, climate_quality, sales
from cerrado.sources import feed, payloads

FIRST, SECOND = dt.datetime(2024, 3, 1, 6), dt.datetime(2024, 3, 2, 6)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, page_no int, url string, text string")


def test_bulletin_run_twice(spark, tmp_path):
    # Bulletin texts made up for the test; file 3 has a count that no number type holds, file 5 no date.
    host = "https://h.example/"
    rows = [(1, 1, host + "boletim_marco_2023.pdf", "FURTO\nALTO 3\nROUBO\nALTO 1"),
            (1, 2, host + "boletim_marco_2023.pdf", "SERRA 2"),
            (2, 1, host + "relatorio_marco_2023.pdf", "FURTO\nALTO 4"),
            (3, 1, host + "boletim_abril_2023.pdf", "FURTO\nALTO 5\nSERRA " + "9" * 23),
            (4, 1, host + "boletim_maio_2023.pdf", " \n "),
            (5, 1, host + "semdata.pdf", "ROUBO\nSERRA 7")]
    out = str(tmp_path)

    def run(rows, started):
        audit = bulletins.load_bulletins(_pages(spark, rows), out, started)
        return {r.doc_id: (r.status, r.registros_inseridos, r.registros_ignorados) for r in audit.collect()}

    assert run(rows, FIRST) == {1: ("sucesso", 3, 0), 2: ("ignorado", 0, 1), 3: ("erro", 0, 0), 4: ("erro", 0, 0), 5: ("sucesso", 1, 0)}
    stored = spark.read.parquet(f"{out}/ocorrencias").collect()
    assert sorted((r.fonte.rsplit("/", 1)[1], r.categoria, r.municipio, r.quantidade) for r in stored) == [
        ("boletim_marco_2023.pdf", "furto", "ALTO", 3), ("boletim_marco_2023.pdf", "mortes_violentas", "SERRA", 2),
        ("boletim_marco_2023.pdf", "roubo", "ALTO", 1), ("semdata.pdf", "roubo", "SERRA", 7)]
    assert len({r.id for r in stored}) == 4 and {r.data_coleta for r in stored} == {FIRST}

    # The next day file 3 is readable; everything else is there already.
    rows[3] = (3, 1, host + "boletim_abril_2023.pdf", "FURTO\nALTO 5\nSERRA 9")
    assert run(rows, SECOND) == {1: ("ignorado", 0, 1), 2: ("ignorado", 0, 1), 3: ("sucesso", 2, 0), 4: ("erro", 0, 0), 5: ("ignorado", 0, 1)}
    assert spark.read.parquet(f"{out}/ocorrencias").count() == 6
    log = spark.read.parquet(f"{out}/historico")
    assert log.count() == 10
    assert [r.data_hora_inicio for r in bulletins.recent_runs(log, 6).collect()] == [SECOND] * 5 + [FIRST]
    assert tuple(bulletins.run_summary(log).first()) == (10, 3, 3)


def test_files_without_a_month_are_a_period_of_their_own(spark, tmp_path):
    host = "https://h.example/"
    rows = [(1, 1, host + "boletim_marco_2022.pdf", "FURTO\nALTO 3"), (2, 1, host + "anual_2023.pdf", "FURTO\nALTO 9"),
            (3, 1, host + "boletim_maio_2023.pdf", "FURTO\nALTO 4"), (4, 1, host + "resumo_2022.pdf", "FURTO\nALTO 8")]
    pages = _pages(spark, rows)
    audit = bulletins.load_in_two_runs(pages.where("doc_id <> 4"), 2023, str(tmp_path)).collect()
    assert sorted((r.execucao, r.doc_id, r.status) for r in audit) == [(1, 1, "sucesso"), (2, 1, "ignorado"), (2, 2, "sucesso"), (2, 3, "sucesso")]
    bulletins.load_bulletins(pages, str(tmp_path), SECOND)
    stored = spark.read.parquet(f"{tmp_path}/ocorrencias")
    columns = bulletins.RECORD_COLUMNS
    assert sorted(map(tuple, stored.select(*columns).collect())) == sorted(map(tuple, bulletins.extract_bulletins(pages).select(*columns).collect()))

    links = spark.createDataFrame([(2022, host + "boletim_marco_2022.pdf"), (2022, host + "b_2022.pdf"), (2022, host + "x_junho_2022.pdf"),
                                   (2022, host + "a_junho_2022.pdf"), (2024, host + "geral_2024.pdf")], "ano int, url string")
    missing = {(r.ano, r.mes): r.urls for r in bulletins.missing_periods(stored.where("ano = 2022"), links).collect()}
    assert missing == {(2022, 4): [], (2022, 5): [], (2022, 6): [host + "a_junho_2022.pdf", host + "x_junho_2022.pdf"], (2024, None): [host + "geral_2024.pdf"]}


def test_series_are_counted_once_under_their_crime(spark):
    url = "https://h.example/boletim_marco_2023.pdf"
    pages = _pages(spark, [(1, 1, url, "FURTO\nALTO RIO 3"), (1, 3, url, "ALTO RIO 1.234 2 3 4 5"),
                           (1, 4, url, "ALTO RIO 6 7 8 9 1O")])
    cells = spark.createDataFrame([], "doc_id long, page_no int, table_no int, row_no int, cells array<string>")
    rows = bulletins.extract_by_profile(pages, cells, "multi_year").collect()
    assert sorted((r.page_no, r.categoria, r.quantidade) for r in rows) == [
        *[(3, "roubo", n) for n in (2, 3, 4, 5, 1234)], *[(4, "homicidio", n) for n in (6, 7, 8, 9, 10)]]
    years = {r.quantidade: r.ano for r in bulletins.multi_year_lines(pages.where("page_no < 4")).collect()}
    assert years == {1234: 2019, 2: 2020, 3: 2021, 4: 2022, 5: 2023}


def test_increment_is_appended_once(spark, tmp_path):
    path = str(tmp_path / "copy")
    source = spark.createDataFrame([(1, 10), (1, 20), (2, 30)], "k int, at int")
    source.where("at <= 10").write.parquet(path)
    before = {p.name for p in (tmp_path / "copy").glob("*.parquet")}
    for _ in range(2):
        append_increment(source, path, "at", spark.read.parquet)
        assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, 10), (1, 20), (2, 30)]
    assert before <= {p.name for p in (tmp_path / "copy").glob("*.parquet")}


def test_rebuilt_tables_replace_the_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "table")
    for write in (climate.write_alerts, sales.refresh_summary):
        for n in (3, 2):
            write(spark.range(n).select(F.lit("s").alias("location_id"), F.col("id").alias("date")), path)
            assert spark.read.parquet(path).count() == n


def test_check_suite_stores_failing_rows_and_fails(spark, tmp_path, odd):
    report = {r.check_name: r.failures for r in climate_quality.run_suite(spark, odd).collect()}
    failing = sorted(name for name, n in report.items() if n)
    assert failing
    with pytest.raises(RuntimeError, match=", ".join(failing)):
        climate_quality.run_suite(spark, odd, str(tmp_path))
    assert {name: spark.read.parquet(str(tmp_path / name)).count() for name in report} == report


def test_only_whole_json_objects_are_valid(spark):
    # Response bodies and messages made up for the test.
    good = '{"latitude": 1, "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00"], "relative_humidity_2m": [81.0, "x"]}}'
    rows = [(1, 200, good, None), (2, 200, '{"latitude":1} x', None), (3, 200, "[1]", None), (4, 200, None, None),
            (5, None, "{}", None), (6, 503, "{}", None), (7, 200, '{"a":1},{"b":2}', None), (8, 200, "", "timeout")]
    responses = spark.createDataFrame(rows, "response_id long, status_code int, body string, error string").withColumns(
        {"location_id": F.lit("s"), "requested_at": F.lit(FIRST)})
    assert {r.response_id: r.reason for r in payloads.payload_failures(responses).collect()} == {
        2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "http_", 6: "http_503", 7: "invalid_json", 8: "timeout"}
    assert [r.relative_humidity_2m for r in payloads.flatten_hourly(responses).orderBy("timestamp").collect()] == [81, None]
    records = spark.createDataFrame([("t", 0, i, b) for i, b in enumerate(['{"id":"1"}', '{"id":"1"} x', '{"id":null}', None])],
                                    "topic string, partition int, offset long, value string")
    assert {r.offset: r.reason for r in feed.rejected_messages(records).collect()} == {1: "invalid_json", 2: "missing_id", 3: "invalid_json"}
