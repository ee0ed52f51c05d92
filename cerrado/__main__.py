"""Run one job from the command line.

    python -m cerrado plans.climate_reports:top_alert_cities_job /data/tables --show 20
    python -m cerrado plans.climate:daily_facts_job /data/tables --out /warehouse/facts

The job is ``module:function`` under the package, a function ``(spark, root) -> DataFrame``.
With ``--out`` the result is written as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from cerrado.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cerrado", description="Run one cerrado job.")
    parser.add_argument("job", help="module:function, e.g. plans.sales:top_customers_job")
    parser.add_argument("root", help="folder (or URI) holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master; the launcher's when omitted")
    args = parser.parse_args(argv)
    module, func = args.job.split(":")
    job = getattr(importlib.import_module(f"cerrado.{module}"), func)
    spark = build_session(args.master)
    df = job(spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
