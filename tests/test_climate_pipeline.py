import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cerrado.plans import climate
from cerrado.sources.tables import read_table

TABLES = ["weather_daily", "weather_sites", "weather_hourly"]


def test_resolution_is_idempotent_and_keyed(spark, odd):
    raw = read_table(spark, odd, "weather_hourly")
    once = climate.resolve_hourly(raw)
    twice = climate.resolve_hourly(once)
    assert once.count() == once.select("location_id", "timestamp").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    # Order of input rows does not matter.
    shuffled = climate.resolve_hourly(raw.orderBy(F.rand(7)))
    assert once.exceptAll(shuffled).count() == 0


def test_latest_extraction_wins_measures_earliest_keeps_site(spark):
    rows = [
        (1, "x", dt.date(2024, 1, 1), Decimal("1.000000"), Decimal("1.000000"), Decimal("30.00"), None,
         dt.datetime(2024, 1, 1, 10)),
        (1, "x", dt.date(2024, 1, 1), Decimal("2.000000"), Decimal("2.000000"), None, Decimal("10.00"),
         dt.datetime(2024, 1, 2, 10)),
        (1, "x", dt.date(2024, 1, 1), Decimal("2.000000"), Decimal("2.000000"), None, Decimal("10.00"),
         dt.datetime(2024, 1, 2, 10)),
    ]
    df = spark.createDataFrame(rows, "id long, location_id string, date date, latitude decimal(9,6), "
                                     "longitude decimal(9,6), temperature_2m_max decimal(5,2), "
                                     "temperature_2m_min decimal(5,2), _extracted_at timestamp_ntz")
    for c, t in [("precipitation_sum", "decimal(7,2)"), ("rain_sum", "decimal(7,2)"),
                 ("wind_speed_10m_max", "decimal(5,2)"), ("sunrise", "timestamp"), ("sunset", "timestamp"),
                 ("uv_index_max", "decimal(4,2)")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    r = climate.resolve_daily(df).collect()
    assert len(r) == 1
    assert r[0].temperature_2m_max is None and r[0].temperature_2m_min == Decimal("10.00")
    assert r[0].latitude == Decimal("1.000000")


def test_collect_upsert_rules(spark):
    key = ["location_id", "timestamp"]
    existing = spark.createDataFrame(
        [(10, "a", dt.datetime(2024, 1, 1), "old", Decimal("1.00"), dt.datetime(2024, 1, 5)),
         (11, "b", dt.datetime(2024, 1, 1), "old", Decimal("2.00"), dt.datetime(2024, 1, 5))],
        "id long, location_id string, timestamp timestamp, timezone string, temperature_2m decimal(5,2), "
        "_extracted_at timestamp_ntz")
    updates = spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 1, 1), "new", None, dt.datetime(2024, 1, 5)),
         (2, "a", dt.datetime(2024, 1, 1), "newer", Decimal("9.00"), dt.datetime(2024, 1, 5)),
         (3, "b", dt.datetime(2024, 1, 1), "new", Decimal("7.00"), dt.datetime(2024, 1, 4)),
         (4, "c", dt.datetime(2024, 1, 1), "new", Decimal("5.00"), dt.datetime(2024, 1, 4))],
        "response_id long, location_id string, timestamp timestamp, timezone string, "
        "temperature_2m decimal(5,2), _extracted_at timestamp_ntz")
    from cerrado.operators.upsert import upsert
    out = {r.location_id: r for r in upsert(existing, updates, key, "_extracted_at", ["temperature_2m"],
                                            ["timezone"], id_col="id", update_tiebreak="response_id").collect()}
    # Tie on extraction time: updates win, the larger response id among them.
    assert out["a"].temperature_2m == Decimal("9.00") and out["a"].timezone == "old" and out["a"].id == 10
    # Older update loses.
    assert out["b"].temperature_2m == Decimal("2.00")
    # New key: update values, no id yet.
    assert out["c"].id is None and out["c"].timezone == "new"
    again = upsert(upsert(existing, updates, key, "_extracted_at", ["temperature_2m"], ["timezone"], id_col="id",
                          update_tiebreak="response_id"), updates, key, "_extracted_at", ["temperature_2m"],
                   ["timezone"], id_col="id", update_tiebreak="response_id")
    assert {r.location_id: (r.temperature_2m, r.timezone) for r in again.collect()} == \
        {k: (v.temperature_2m, v.timezone) for k, v in out.items()}


def test_alert_rules_first_match_and_severity(spark):
    cols = ("date date, location_id string, city_name string, state_name string, state_code string, region string, "
            "temp_max_c decimal(5,2), temp_min_c decimal(5,2), precipitation_mm decimal(7,2), "
            "wind_speed_max_kmh decimal(5,2), uv_index_max decimal(4,2), temp_anomaly_c decimal(7,2), "
            "precip_anomaly_mm decimal(8,2)")
    d = dt.date(2024, 1, 1)
    rows = [
        (d, "heat", None, None, None, None, Decimal("46"), Decimal("-1"), None, None, None, None, None),
        (d, "frost", None, None, None, None, Decimal("10"), Decimal("-1"), None, None, None, None, None),
        (d, "rain", None, None, None, None, None, None, Decimal("151"), None, None, None, None),
        (d, "uv", None, None, None, None, None, None, None, None, Decimal("11"), Decimal("6"), None),
        (d, "cold", None, None, None, None, None, None, None, None, None, Decimal("-5.01"), None),
        (d, "calm", None, None, None, None, Decimal("20"), Decimal("10"), Decimal("0"), Decimal("5"),
         Decimal("3"), Decimal("0"), Decimal("40")),
    ]
    out = {r.location_id: (r.alert_type, r.severity)
           for r in climate.derive_alerts(spark.createDataFrame(rows, cols)).collect()}
    assert out == {"heat": ("extreme_heat", "critical"), "frost": ("frost", "low"),
                   "rain": ("heavy_rain", "critical"), "uv": ("extreme_uv", "medium"),
                   "cold": ("cold_anomaly", "low")}
