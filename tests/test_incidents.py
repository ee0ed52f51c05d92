import datetime as dt
import json

from pyspark.sql import functions as F

from cerrado import session
from cerrado.plans import incidents
from cerrado.sources import feed
from cerrado.sources.tables import read_table
from cerrado.streaming import incident_stream


def _msg(i, gran, **kw):
    d = {"id": i, "granularidade": gran, "ocorrencias": kw.pop("oc", "1"), "vitimas": "2", "ano": "2024", "mes": "7",
         "uf": "SZ", "codigo_municipio": "99", "municipio": "Alto"}
    d.update(kw)
    return json.dumps(d).encode("utf-8")


def _records(spark):
    # Broker records made up for the test: valid, repeated, corrected, invalid and undecodable messages.
    t = dt.datetime(2024, 6, 1)
    rows = [("m", 0, 0, t, _msg("a", "municipio")),
            ("m", 0, 1, t + dt.timedelta(1), _msg("a", "municipio", oc="1.234")),
            ("e", 0, 0, t, _msg("b", "estado", mes="07")),
            ("g", 0, 0, t, _msg("c", "Municipio")),
            ("g", 0, 1, t, _msg("d", "")),
            ("g", 0, 2, t, b'{"id": null, "granularidade": "geral"}'),
            ("g", 0, 3, t, b'{"granularidade": "geral"}'),
            ("g", 0, 4, t, b'{"id": "x", "gran'),
            ("g", 0, 5, t, None),
            ("g", 0, 6, t, b'{"id": "z\xff", "granularidade": "geral"}')]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_parse_and_reject(spark):
    recs = _records(spark)
    valid = feed.valid_messages(recs)
    assert valid.count() == 6
    assert "z�" in [r.id for r in valid.collect()]
    rej = {r.offset: r.reason for r in feed.rejected_messages(recs).collect()}
    assert rej == {2: "missing_id", 3: "missing_id", 4: "invalid_json", 5: "invalid_json"}


def test_keyed_tables_route_and_latest_wins(spark):
    t = {(r.table_name, r.id): r for r in incidents.keyed_tables(_records(spark)).collect()}
    assert set(t) == {("municipio", "a"), ("estado", "b"), ("geral", "c"), ("geral", "d"), ("geral", "z�")}
    assert t[("municipio", "a")].ocorrencias == "1.234"
    assert t[("estado", "b")].municipio is None and t[("geral", "c")].homicidio_doloso is None
    tot = incidents.totals_by_municipality(incidents.keyed_tables(_records(spark))
                                           .where(F.col("table_name") == "municipio")).first()
    assert (tot.linhas, tot.ocorrencias, tot.vitimas) == (1, 1234, 2)
    st = incidents.by_state_month(incidents.keyed_tables(_records(spark)).where(F.col("table_name") == "estado")).first()
    assert (st.ano, st.mes) == (2024, 7)


def test_stream_equals_batch_and_restart_changes_nothing(spark, sf001, tmp_path):
    feed_path = str(tmp_path / "feed")
    records = read_table(spark, sf001, "incident_feed")
    # Split the feed into several files so the stream runs several micro-batches.
    records.repartition(4).write.parquet(feed_path)
    out = str(tmp_path / "stream")
    incident_stream.consume(spark, feed_path, out, files_per_trigger=1)
    streamed = incident_stream.final_tables(spark, out)
    batch = incidents.keyed_tables(records)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    assert incident_stream.batch_metrics(spark, out).count() == 4
    # A restart with the same checkpoint finds nothing new and leaves the tables as they are.
    incident_stream.consume(spark, feed_path, out, files_per_trigger=1)
    again = incident_stream.final_tables(spark, out)
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_batch_is_counted_without_being_held_in_memory(spark, tmp_path, monkeypatch):
    held = spark.sparkContext._jsc.getPersistentRDDs
    before, merge, during = held().size(), incidents.merge_latest, []

    def watched(rows):
        rows.count()
        during.append(held().size())
        return merge(rows)

    monkeypatch.setattr(incidents, "merge_latest", watched)
    incident_stream.process_batch(_records(spark), 3, str(tmp_path))
    assert during == [before]
    assert [tuple(r) for r in incident_stream.batch_metrics(spark, str(tmp_path)).collect()] == [(3, 10, 6, 4)]


def test_stream_fills_its_tables_without_holding_messages_in_memory(spark, tmp_path, monkeypatch):
    records = _records(spark)
    records.write.parquet(str(tmp_path / "feed"))
    held = spark.sparkContext._jsc.getPersistentRDDs
    before, project, during = held().size(), incidents.project_to_table, []

    def watched(messages):
        messages.count()
        during.append(held().size())
        return project(messages)

    monkeypatch.setattr(incidents, "project_to_table", watched)
    out = incident_stream.consume(spark, str(tmp_path / "feed"), str(tmp_path / "stream"))
    assert during == [before]
    assert sorted(map(str, incident_stream.final_tables(spark, out).collect())) == sorted(map(str, incidents.keyed_tables(records).collect()))


def test_large_tables_are_merged_by_more_tasks_than_the_session_names(spark, tmp_path, monkeypatch):
    # Messages made up for the test: 80 ids, every one sent twice.
    rows = [("m", 0, i, dt.datetime(2024, 6, 1), _msg(f"id{i % 80}", "municipio", oc=str(i))) for i in range(160)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    records.coalesce(1).write.parquet(str(tmp_path / "feed"))
    settings = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(key) for key in settings]
    monkeypatch.setattr(session, "TASK_TEXT_BYTES", 200)
    out = incident_stream.consume(spark, str(tmp_path / "feed"), str(tmp_path / "stream"))
    incident_stream.process_batch(records, 1, out)
    for batch in (0, 1):
        assert len(list((tmp_path / "stream/tables/generation=0" / f"batch={batch}").glob("*.parquet"))) > 2 * int(before[0])
    tables = incident_stream.final_tables(spark, out)
    assert tables.rdd.getNumPartitions() > 2 * int(before[0])
    assert {r.id: r.ocorrencias for r in tables.collect()} == {f"id{i}": str(i + 80) for i in range(80)}
    assert [spark.conf.get(key) for key in settings] == before
