import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cerrado.plans import bulletins as b
from cerrado.plans import climate
from cerrado.sources import documents, fetch, payloads


def test_fetch_isolates_failures_and_feeds_flattening(spark):
    sites = spark.createDataFrame([("a", Decimal("-7.5"), Decimal("-50.1")), ("b", Decimal("1.0"), Decimal("2.0")),
                                   ("c", Decimal("3.0"), Decimal("4.0"))],
                                  "location_id string, latitude decimal(9,6), longitude decimal(9,6)")
    reqs = fetch.build_requests(sites, dt.date(2024, 12, 31), "today")

    def fetcher(lat, lon, start, end):
        # A stand-in for the forecast service, made up for the test.
        if float(lat) == 1.0:
            raise TimeoutError("no answer")
        if float(lat) == 3.0:
            return 503, None, None
        return 200, ('{"latitude": %s, "longitude": %s, "utc_offset_seconds": 0, "hourly": {"time": '
                     '["%sT00:00", "%sT01:00"], "temperature_2m": [1.5, 2.5]}}' % (lat, lon, start, start)), None

    resp = fetch.fetch_payloads(reqs, fetcher, dt.datetime(2025, 1, 1, 6))
    rows = {r.location_id: r for r in resp.collect()}
    assert rows["a"].status_code == 200 and rows["b"].error.startswith("TimeoutError")
    assert rows["c"].error == "HTTP 503"
    hourly = payloads.flatten_hourly(resp).collect()
    assert [(r.location_id, r.temperature_2m) for r in hourly] == [("a", Decimal("1.50")), ("a", Decimal("2.50"))]
    assert sorted(r.reason for r in payloads.payload_failures(resp).collect()) == ["HTTP 503", "TimeoutError: no answer"]


def test_extract_pages_isolates_bad_files(spark, tmp_path):
    (tmp_path / "a.pdf").write_bytes("ROUBO\nALTO 3\n\fFURTO\nBAIXO 4".encode())
    (tmp_path / "b.pdf").write_bytes(b"\xff\xfe")
    (tmp_path / "c.pdf").write_bytes(b"\f")

    def decoder(data):
        # A stand-in decoder made up for the test: form feeds split pages.
        return [p for p in data.decode("utf-8").split("\f") if p]

    pages = documents.extract_pages(documents.read_files(spark, str(tmp_path), "*.pdf"), decoder)
    got = sorted((r.url.rsplit("/", 1)[-1], r.page_no, r.error is None) for r in pages.collect())
    assert got == [("a.pdf", 1, True), ("a.pdf", 2, True), ("b.pdf", None, False), ("c.pdf", None, False)]
    ids = documents.pages_with_ids(pages)
    assert ids.select("doc_id").distinct().count() == 1


def test_union_and_profiles(spark):
    a = spark.createDataFrame([("X", 1)], "municipio string, quantidade long")
    c = spark.createDataFrame([("Y", 2, "k")], "municipio string, quantidade long, tipo string")
    u = b.union_incidents({"roubo": a, "homicidio": c})
    assert sorted((r.categoria, r.tipo) for r in u.collect()) == [("homicidio", "k"), ("roubo", None)]
    pages = spark.createDataFrame([(1, 1, "https://h.example/boletim_marco_2023.pdf", "FURTO\nALTO 3"),
                                   (1, 2, "https://h.example/boletim_marco_2023.pdf", "SERRA 2")],
                                  "doc_id long, page_no int, url string, text string")
    cells = spark.createDataFrame([], "doc_id long, page_no int, table_no int, row_no int, cells array<string>")
    lines = sorted((r.categoria, r.municipio, r.quantidade) for r in b.extract_by_profile(pages, cells, "lines").collect())
    assert lines == [("furto", "ALTO", 3), ("mortes_violentas", "SERRA", 2)]
    assert b.extract_by_profile(pages, cells, "tables").count() == 0
    assert b.extract_by_profile(pages, cells, "headers").count() == 0


def test_materialize_partitions_and_reload(spark, tmp_path, sf001):
    from cerrado.operators.sinks import full_reload, materialize
    facts = climate.daily_facts_job(spark, sf001)
    path = str(tmp_path / "mart")
    materialize(facts, "facts", "table", path, ["year_month"], ["location_id", "date"])
    back = spark.read.parquet(path)
    assert back.count() == facts.count() and "year_month" in back.columns
    full_reload(facts.limit(3), path)
    assert spark.read.parquet(path).count() == 3


def test_published_mart_is_pruned_by_month(spark, tmp_path, sf001):
    import contextlib
    import io
    facts = climate.daily_facts_job(spark, sf001)
    path = str(tmp_path / "mart")
    climate.write_fact_mart(facts, path)
    since = dt.date(2024, 12, 1)
    recent = climate.read_fact_mart(spark, path, since)
    assert recent.count() == facts.where(F.col("date") >= F.lit(since)).count()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        recent.explain("formatted")
    assert "PartitionFilters: [isnotnull(year_month" in buf.getvalue()
