"""The incremental climate run against full rebuilds, and stored upserts that leave other parts alone."""

import os

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from cerrado.operators.stored_upsert import upsert_buckets, write_buckets
from cerrado.plans import climate, climate_updates
from cerrado.sources import payloads
from cerrado.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_run_equals_a_full_rebuild(spark, tables, request, tmp_path):
    root, out = request.getfixturevalue(tables), str(tmp_path)
    raw, responses, sites = (read_table(spark, root, t) for t in ("weather_daily", "forecast_payloads", "weather_sites"))
    climate_updates.start_tables(raw, sites, out)
    before = climate.alerts_job(spark, root)
    assert_same_rows(spark.read.parquet(f"{out}/alerts").select(*before.columns).collect(), before.collect())
    changes = climate_updates.collect_daily(responses, sites, out)

    daily = climate.collect_updates(climate.resolve_daily(raw, with_first=True), payloads.flatten_daily(responses), responses, "date",
                                    climate.DAILY_MEASURE_COLS, climate.DAILY_SITE_COLS, climate.DAILY_RAW_COLUMNS)
    facts = climate.build_daily_facts(climate.stage_daily(daily), sites).select(*climate.FACT_COLUMNS)
    assert_same_rows(climate.read_fact_mart(spark, f"{out}/facts").collect(), facts.collect())
    after = climate.derive_alerts(facts)
    assert_same_rows(spark.read.parquet(f"{out}/alerts").select(*after.columns).collect(), after.collect())

    old, new = ({(r.location_id, r.date): (r.alert_type, r.severity) for r in a.collect()} for a in (before, after))
    expected = [(*k, "new" if k not in old else "cleared" if k not in new else "changed", *old.get(k, (None, None)), *new.get(k, (None, None)))
                for k in old.keys() | new.keys() if old.get(k) != new.get(k)]
    assert expected
    assert_same_rows(changes.collect(), expected)
    assert climate_updates.collect_daily(responses, sites, out).count() == 0


def test_updates_rewrite_only_their_own_buckets(spark, tmp_path):
    path = str(tmp_path / "table")
    rows = spark.range(1000).select("id", (F.col("id") % 50).alias("site"), F.lit("old").alias("v"))
    write_buckets(rows, path, ["site"], buckets=16)

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    def merge(stored, new):
        return stored.join(new, ["id", "site"], "left_anti").unionByName(new)

    before = files()
    updates = spark.createDataFrame([(7, 7, "new"), (5000, 7, "new"), (57, 7, "old")], "id long, site long, v string")
    assert {r.id for r in upsert_buckets(path, updates, ["id"], ["site"], merge).collect()} == {7, 5000}
    after = files()
    assert len(after) == len(before) and len(before.items() - after.items()) == 1
    table = spark.read.parquet(path)
    assert table.count() == 1001 and {r.id for r in table.where("v = 'new'").collect()} == {7, 5000}
    assert upsert_buckets(path, updates, ["id"], ["site"], merge).count() == 0
    assert upsert_buckets(path, updates.limit(0), ["id"], ["site"], merge).count() == 0
    with pytest.raises(Exception, match="nowhere"):
        upsert_buckets(path, updates, ["id"], ["site"], lambda stored, new: stored.select("nowhere"))
    assert spark.read.parquet(path).count() == 1001
