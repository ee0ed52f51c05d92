"""cerrado: PySpark jobs for warehouse and pipeline analytics.

Four families of jobs share one library of DataFrame operators:

* climate: forecast payloads -> keyed raw readings -> staging -> a daily fact
  mart with rolling anomalies -> rule-based alerts, data checks and reports;
* sales: type 2 and type 3 dimensions, a calendar, a keyed fact load and
  star-schema reports;
* bulletins: crime counts extracted from portal pages, decoded bulletin text
  and bulletin tables, with an audit log and dashboard aggregates;
* incidents: a Structured Streaming job that parses broker messages and
  keeps three tables keyed by id.

Every job is a function ``(spark, root) -> DataFrame`` over Parquet tables in
``root``; the building blocks are plain ``DataFrame -> DataFrame`` functions.
"""

__all__ = ["session"]
