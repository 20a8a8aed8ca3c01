"""Run one job from the command line and show or save its result.

    python -m laminar layered_jobs.policy_summary /data/insurance --show 20
    python -m laminar check_jobs.claims_check_suite /data/insurance --out /data/reports/suite

A job is named as ``<module>.<function>`` of ``laminar.plans`` (every job there takes the Spark
session and the data folder). ``--out`` writes the result as Parquet instead of showing it.
"""

from __future__ import annotations

import argparse
import importlib

from laminar.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m laminar", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> in laminar.plans, e.g. layered_jobs.policy_summary")
    parser.add_argument("data_dir", help="folder holding claims.parquet, policies.parquet, ...")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this path")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"laminar.plans.{module_name}"), function_name)
    spark = build_session(args.master) if args.master else build_session()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
