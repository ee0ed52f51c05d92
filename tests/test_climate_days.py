"""Reports over days and runs of days against plain Python loops over whole tables."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from helpers import assert_same_rows

from cerrado.functions.climate import WMO_LABELS
from cerrado.plans import climate, climate_days


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def hours(spark, root):
    """Hourly readings by site and local day."""
    days = defaultdict(list)
    rows = climate.stage_hourly_job(spark, root).withColumn("unix", climate_days.F.unix_timestamp("observed_at")).collect()
    for r in rows:
        days[r.location_id, dt.datetime.fromtimestamp(r.unix, ZoneInfo("America/Sao_Paulo")).date()].append(r)
    return days


def _runs(days):
    runs = []
    for d in sorted(days):
        if runs and runs[-1][-1] == d - dt.timedelta(days=1):
            runs[-1].append(d)
        else:
            runs.append([d])
    return runs


def test_day_summary(spark, root, hours):
    def mean(values):
        values = [v for v in values if v is not None]
        return float(sum(values)) / len(values) if values else None

    expected = []
    for (site, day), rows in hours.items():
        winds = Counter(min(range(9), key=lambda i: abs(r.wind_direction_deg - 45 * i)) % 8 for r in rows
                        if r.wind_direction_deg is not None and 0 <= r.wind_direction_deg <= 360)
        codes = Counter(r.wmo_weather_code for r in rows if r.wmo_weather_code is not None)
        seen = [r.visibility_m for r in rows if r.visibility_m is not None]
        expected.append((site, day, len(rows), mean([r.relative_humidity_pct for r in rows]), mean([r.surface_pressure_hpa for r in rows]),
                         mean([r.cloud_cover_pct for r in rows]), min(seen, default=None), sum((r.precipitation_mm or 0) > 0 for r in rows),
                         climate_days.SECTORS[min(winds, key=lambda i: (-winds[i], i))] if winds else None,
                         WMO_LABELS.get(max(codes, key=lambda c: (codes[c], c)), "Unknown") if codes else None))
    assert_same_rows(climate_days.hourly_day_summary_job(spark, root).collect(), expected)


def test_consistency_and_backfill(spark, root, hours):
    daily = {(r.location_id, r.date): r for r in climate.stage_daily_job(spark, root).collect()}
    expected = []
    for key in hours.keys() & daily.keys():
        temps = [r.temperature_c for r in hours[key] if r.temperature_c is not None]
        row = daily[key]
        if temps and (row.temp_max_c not in (None, max(temps)) or row.temp_min_c not in (None, min(temps))):
            expected.append((*key, len(temps), max(temps), row.temp_max_c, min(temps), row.temp_min_c))
    assert_same_rows(climate_days.hourly_daily_consistency_job(spark, root).collect(), expected)

    year = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    expected = [(s.location_id, run[0], run[-1], len(run), s.latitude, s.longitude) for s in climate.load_sites(spark, root).collect()
                for run in _runs([d for d in year if (s.location_id, d) not in hours or (s.location_id, d) not in daily])]
    assert_same_rows(climate_days.backfill_requests_job(spark, root).collect(), expected)


def test_episodes(spark, root):
    alerts = defaultdict(dict)
    for r in climate.alerts_job(spark, root).collect():
        alerts[r.location_id, r.alert_type][r.date] = r
    expected = []
    for (site, kind), days in alerts.items():
        for run in _runs(days):
            rows = [days[d] for d in run]

            def best(choose, column, rows=rows):
                return choose([r[column] for r in rows if r[column] is not None], default=None)

            rain = [r.precipitation_mm for r in rows if r.precipitation_mm is not None]
            expected.append((site, rows[0].city_name, rows[0].region, kind, run[0], run[-1], len(run), min((r.severity for r in rows), key=climate.SEVERITIES.index),
                             best(max, "temp_max_c"), best(min, "temp_min_c"), sum(rain, Decimal(0)) if rain else None, best(max, "wind_speed_max_kmh")))
    assert_same_rows(climate_days.alert_episodes_job(spark, root).collect(), expected)
