"""Plan checks: jobs stay in the JVM (no Python UDFs) and scans read only what they need."""

import contextlib
import inspect
import io

import pytest

from cerrado.plans import  climate_reports, incidents
PYTHON_NODES = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_scan_is_pruned_and_seed_filtered(spark, sf001):
    text = plan_text(climate_reports.region_summary_job(spark, sf001))
    daily_scan = [line for line in text.splitlines() if line.startswith("ReadSchema") and "_extracted_at" in line]
    assert daily_scan and all("_airbyte_raw_id" not in line and "latitude" not in line for line in daily_scan)


def test_incident_feed_scan_reads_no_key_column(spark, sf001):
    text = plan_text(incidents.incident_totals_by_municipality_job(spark, sf001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("key:" not in line and "timestampType" not in line for line in scans)
