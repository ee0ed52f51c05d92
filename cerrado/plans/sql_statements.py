"""DuckDB statements that state what some queries return, used to test the Spark jobs.

Each ``sql/<query>.sql`` file is one statement over the raw tables registered
as views under their own names. Report statements may refer to the common
table expressions ``facts`` (the daily fact mart) and ``alerts``; the loader
prepends their definitions from ``sql/daily_facts.sql``. A statement may also
name another statement as ``{{name}}``, which the loader replaces by that
statement in parentheses.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
SHARED = {"daily_facts", "sales_star", "portal_anchors"}

ALERTS_SQL = """
SELECT date, location_id, city_name, state_name, state_code, region,
  CASE WHEN temp_max_c > 40 THEN 'extreme_heat' WHEN temp_min_c < 0 THEN 'frost'
       WHEN precipitation_mm > 80 THEN 'heavy_rain' WHEN wind_speed_max_kmh > 90 THEN 'high_winds'
       WHEN uv_index_max >= 11 THEN 'extreme_uv' WHEN temp_anomaly_c > 5 THEN 'heat_anomaly'
       WHEN temp_anomaly_c < -5 THEN 'cold_anomaly' WHEN precip_anomaly_mm > 40 THEN 'precip_anomaly' END AS alert_type,
  CASE WHEN temp_max_c > 45 OR precipitation_mm > 150 THEN 'critical'
       WHEN temp_max_c > 40 OR precipitation_mm > 80 THEN 'high'
       WHEN temp_anomaly_c > 5 OR uv_index_max >= 11 THEN 'medium' ELSE 'low' END AS severity,
  temp_max_c, temp_min_c, temp_anomaly_c, precipitation_mm, wind_speed_max_kmh, uv_index_max
FROM facts
"""


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read().strip().rstrip(";")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({_read(m.group(1))})", text)


def with_marts(body: str) -> str:
    """Prefix a statement with the ``facts`` and ``alerts`` definitions it refers to."""
    facts = _read("daily_facts")
    alerts = f"SELECT * FROM ({ALERTS_SQL}) WHERE alert_type IS NOT NULL"
    head = f"WITH facts AS ({facts}), alerts AS ({alerts})"
    if re.match(r"(?i)^\s*WITH\s", body):
        return head + ",\n" + re.sub(r"(?i)^\s*WITH\s", "", body, count=1)
    return f"{head}\n{body}"


def statements() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(SQL_DIR)):
        if not fn.endswith(".sql"):
            continue
        name = fn[:-4]
        if name in SHARED:
            continue
        body = _read(name)
        uses_marts = re.search(r"\b(facts|alerts)\b", body) is not None
        out[name] = with_marts(body) if uses_marts else body
    out["daily_facts_mart"] = with_marts("SELECT * FROM facts")
    out["climate_alerts_mart"] = with_marts("SELECT * FROM alerts")
    return out
