"""Streamed figures and merged stream tables against the whole feed at once."""

import datetime as dt
from collections import defaultdict

import pytest
from helpers import assert_same_rows
from pyspark.errors import StreamingQueryException

from cerrado.plans import incidents
from cerrado.sources import feed
from cerrado.sources.tables import read_table
from cerrado.streaming import feed_monitor, incident_stream


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_duplicates(spark, tables, request):
    root = request.getfixturevalue(tables)
    copies = defaultdict(list)
    for r in feed.valid_messages(read_table(spark, root, "incident_feed")).collect():
        copies[r.id].append(r)
    fields = sorted(set(feed.MESSAGE_FIELDS) - {"id"})
    expected = []
    for i, rows in copies.items():
        if len(rows) > 1:
            changed = [f for f in fields if len({r[f] for r in rows}) > 1]
            expected.append((i, len(rows), bool(changed), changed, min(r.timestamp for r in rows), max(r.timestamp for r in rows)))
    assert expected
    assert_same_rows(incidents.incident_duplicates_job(spark, root).collect(), expected)


def test_streamed_figures_equal_those_of_the_whole_feed(spark, sf001, tmp_path):
    records, out = read_table(spark, sf001, "incident_feed"), str(tmp_path / "out")
    early, late = records.randomSplit([0.6, 0.4], seed=1)
    for part in (early, late):                        # the second run goes on from the first one's checkpoint
        part.repartition(3).write.mode("append").parquet(str(tmp_path / "feed"))
        feed_monitor.watch(feed.read_file_stream(spark, str(tmp_path / "feed"), files_per_trigger=2), out)
    repeated = incidents.repeated_ids(feed_monitor.latest_groups(spark, f"{out}/deliveries", ["id"]))
    assert_same_rows(repeated.collect(), incidents.incident_duplicates_job(spark, sf001).collect())

    rejected = {(r.topic, r.partition, r.offset) for r in feed.rejected_messages(records).collect()}
    hours = defaultdict(lambda: [0, 0, 0])
    for r in records.collect():
        total = hours[r.topic, r.timestamp.replace(minute=0, second=0, microsecond=0)]
        total[0] += 1
        total[1] += (r.topic, r.partition, r.offset) in rejected
        total[2] += len(r.value or b"")
    expected = [(*key, *total) for key, total in hours.items()]
    assert_same_rows(feed_monitor.latest_groups(spark, f"{out}/throughput", ["topic", "hour"]).collect(), expected)
    assert_same_rows(feed_monitor.feed_throughput_job(spark, sf001).collect(), expected)


def test_parts_are_merged_while_streaming(spark, sf001, tmp_path, monkeypatch):
    records, out, path = read_table(spark, sf001, "incident_feed"), str(tmp_path / "out"), str(tmp_path / "feed")
    records.repartition(9).write.parquet(path)
    merge, stopped = incident_stream.merge_generation, []

    def stop_once(spark, out, generation):
        if generation == 1 and not stopped:
            # The merged rows are there, but not the note that makes them count.
            stopped.append(incident_stream.final_tables(spark, out).count())
            incident_stream.empty_tables(spark).write.parquet(f"{out}/bases/generation=2")
            assert incident_stream.final_tables(spark, out).count() == stopped[0]
            raise RuntimeError("stopped")
        merge(spark, out, generation)

    monkeypatch.setattr(incident_stream, "merge_generation", stop_once)
    with pytest.raises(StreamingQueryException, match="stopped"):
        incident_stream.consume(spark, path, out, files_per_trigger=1, merge_every=2)
    incident_stream.consume(spark, path, out, files_per_trigger=1, merge_every=2)
    assert incident_stream.current_generation(spark, out) == 4
    assert_same_rows(incident_stream.final_tables(spark, out).collect(), incidents.keyed_tables(records).collect())
    folders = {f.rsplit("/", 1)[0].split("/out/")[1] for f in incident_stream.final_tables(spark, out).inputFiles()}
    assert folders == {"bases/generation=4", "tables/generation=4/batch=8"}
    assert incident_stream.batch_metrics(spark, out).count() == 9


def test_only_whole_json_objects_are_messages(spark):
    texts = ['{"id":"1"}', ' {"id":"2"} ', '{"id":"3"} x', '{"id":"4"},{"id":"5"}', '[{"id":"6"}]', '{"id":7}', "{'id':'8'}", '{"id":"9"', "{}", "", '{"id":"10","ano":{"a":[1]}}', '"{"']
    t = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([("t", 0, i, t, x.encode()) for i, x in enumerate(texts)], "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert {r.id: r.ano for r in feed.valid_messages(rows).collect()} == {"1": None, "2": None, "7": None, "10": '{"a":[1]}'}
    assert {r.offset: r.reason for r in feed.rejected_messages(rows).collect()} == {i: "missing_id" if i == 8 else "invalid_json" for i in (2, 3, 4, 6, 7, 8, 9, 11)}
    plan = feed.valid_messages(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
