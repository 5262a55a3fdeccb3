"""Run one report or job from the command line.

    python -m privlytics event_reports.daily_event_metrics --data-dir /data/exports --out /data/out/daily
    python -m privlytics jobs.publish_zones_job --data-dir /data/exports --show 20

The report is a function ``(spark, data_dir)`` of a ``privlytics.plans``
module.  ``--out`` writes its result as Parquet; ``--show`` prints the first
rows.  ``--key-file`` names a file holding the HMAC key for reports that take
one, which refuse to run without it.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from privlytics.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="privlytics", description=__doc__.splitlines()[0])
    parser.add_argument("report", help="module.function under privlytics.plans, e.g. user_reports.user_cohorts")
    parser.add_argument("--data-dir", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--key-file", help="file with the HMAC key (UTF-8 text)")
    parser.add_argument("--master", help="Spark master, for local runs such as local[8]")
    args = parser.parse_args(argv)

    module_name, func_name = args.report.rsplit(".", 1)
    report = getattr(importlib.import_module(f"privlytics.plans.{module_name}"), func_name)
    spark = build_session(args.master)
    kwargs = {}
    if "key" in inspect.signature(report).parameters:
        if not args.key_file:
            parser.error(f"{args.report} needs --key-file: tokens and digests are only as safe as their key")
        with open(args.key_file, encoding="utf-8") as fh:
            kwargs["key"] = fh.read().strip()
    result = report(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
