import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cerrado.functions import climate as cf
from cerrado.sources import payloads


def test_classes_and_conversions(spark):
    df = spark.createDataFrame(
        [(Decimal("0.00"), Decimal("2.99"), Decimal("0.99"), 0, Decimal("-40.00")),
         (Decimal("4.99"), Decimal("3.00"), Decimal("1.00"), 98, Decimal("36.55")),
         (Decimal("19.99"), Decimal("10.99"), Decimal("117.99"), 7, Decimal("0.25")),
         (Decimal("50.00"), Decimal("11.00"), Decimal("118.00"), 3, None),
         (None, None, None, None, Decimal("-17.78")),
         (Decimal("-1.00"), Decimal("7.99"), Decimal("61.99"), 48, Decimal("100.00"))],
        "rain decimal(7,2), uv decimal(4,2), wind decimal(5,2), code int, c decimal(5,2)")
    out = df.select(cf.precipitation_class("rain").alias("p"), cf.uv_risk_level("uv").alias("u"),
                    cf.beaufort("wind").alias("b"), cf.wmo_label("code").alias("w"),
                    cf.to_fahrenheit("c").alias("f")).collect()
    assert [r.p for r in out] == ["dry", "light", "moderate", "extreme", "extreme", "light"]
    assert [r.u for r in out] == ["low", "moderate", "very_high", "extreme", "extreme", "high"]
    assert [r.b for r in out] == [0, 1, 11, 12, 12, 7]
    assert [r.w for r in out] == ["Clear sky", "Unknown", "Unknown", "Overcast", "Unknown", "Icy fog"]
    assert [r.f for r in out] == [Decimal("-40.00"), Decimal("97.79"), Decimal("32.45"), None,
                                  Decimal("-0.00"), Decimal("212.00")]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 29),), (dt.date(2024, 12, 31),), (dt.date(2024, 3, 2),)], "d date")
    cal = cf.calendar_columns("d")
    rows = df.select(*[v.alias(k) for k, v in cal.items()]).collect()
    assert [(r.day_of_week, r.is_weekend, r.quarter, r.year_month) for r in rows] == [
        (0, True, 4, "2024-12"), (2, False, 4, "2024-12"), (6, True, 1, "2024-03")]


def test_rounded_mean_is_exact(spark):
    # 3 values whose exact mean is 0.05 above a tenth boundary; avg at a short scale would drift.
    df = spark.createDataFrame([(Decimal("0.05"),), (Decimal("0.05"),), (Decimal("0.05"),), (None,)], "x decimal(5,2)")
    assert df.agg(cf.rounded_mean("x", 1).alias("m")).first().m == Decimal("0.1")


BODY_OK = ('{"latitude": -7.5, "longitude": -50.25, "elevation": 100.5, "timezone": "America/Sao_Paulo", '
           '"utc_offset_seconds": -10800, "hourly": {"time": ["2024-01-01T00:00", "2024-01-01T01:00", "2024-01-01T02:00"], '
           '"temperature_2m": [20.5, null], "relative_humidity_2m": [50, 60, 70]}, '
           '"daily": {"time": ["2024-01-01"], "temperature_2m_max": [30.25], "sunrise": ["2024-01-01T05:30"]}}')
BODY_NO_DAILY = '{"latitude": 1, "longitude": 2, "hourly": {"time": ["2024-01-02T00:00"]}}'
BODY_CUT = '{"latitude": -7.5, "hourly": {"time": ["2024-01-01T00:00"'


def _responses(spark):
    return spark.createDataFrame(
        [(1, "a", dt.datetime(2024, 1, 5), 200, BODY_OK, None),
         (2, "a", dt.datetime(2024, 1, 5), 200, BODY_NO_DAILY, None),
         (3, "b", dt.datetime(2024, 1, 5), 200, BODY_CUT, None),
         (4, "b", dt.datetime(2024, 1, 5), 500, None, "HTTP 500"),
         (5, "b", dt.datetime(2024, 1, 5), None, None, "timeout"),
         (6, "c", dt.datetime(2024, 1, 5), 200, "[1, 2]", None)],
        "response_id long, location_id string, requested_at timestamp_ntz, status_code int, body string, error string")


def test_flatten_hourly_takes_measures_by_position(spark):
    rows = payloads.flatten_hourly(_responses(spark)).orderBy("response_id", "timestamp").collect()
    assert [(r.response_id, r.timestamp) for r in rows] == [
        (1, dt.datetime(2024, 1, 1, 3, 0)), (1, dt.datetime(2024, 1, 1, 4, 0)), (1, dt.datetime(2024, 1, 1, 5, 0)),
        (2, dt.datetime(2024, 1, 2, 0, 0))]
    assert [r.temperature_2m for r in rows[:3]] == [Decimal("20.50"), None, None]
    assert [r.relative_humidity_2m for r in rows[:3]] == [50, 60, 70]
    assert rows[0].latitude == Decimal("-7.500000") and rows[0].elevation == Decimal("100.50")
    assert rows[3].precipitation is None


def test_flatten_daily_and_failures(spark):
    daily = payloads.flatten_daily(_responses(spark)).collect()
    assert len(daily) == 1
    d = daily[0]
    assert d.date == dt.date(2024, 1, 1) and d.temperature_2m_max == Decimal("30.25")
    assert d.sunrise == dt.datetime(2024, 1, 1, 8, 30) and d.sunset is None and d.uv_index_max is None
    fails = {r.response_id: r.reason for r in payloads.payload_failures(_responses(spark)).collect()}
    assert fails == {3: "invalid_json", 4: "HTTP 500", 5: "timeout", 6: "invalid_json"}
