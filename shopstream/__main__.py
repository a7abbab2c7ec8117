"""Run one named job over a folder of input tables.

    python -m shopstream list
    python -m shopstream run dau_by_hour /data/tables --param day=2025-12-10
    python -m shopstream run sale_page /data/tables --param keyword="red widget" --param page=2 \
        --out /data/out/sale_page --format parquet
"""

from __future__ import annotations

import argparse
import inspect

from shopstream.plans.catalog import JOBS
from shopstream.session import build_session


def _parse_params(job, pairs: list[str]) -> dict:
    sig = inspect.signature(job)
    params = {}
    for pair in pairs:
        key, _, raw = pair.partition("=")
        if key not in sig.parameters:
            raise SystemExit(f"{job.__name__} has no parameter {key!r}")
        default = sig.parameters[key].default
        params[key] = type(default)(raw) if isinstance(default, (int, float)) and not isinstance(default, bool) else raw
    return params


def main() -> None:
    parser = argparse.ArgumentParser(prog="shopstream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args()
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return
    job = JOBS[args.job]
    spark = build_session(f"shopstream-{args.job}", master=args.master)
    result = job(spark, args.tables_dir, **_parse_params(job, args.param))
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(50, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
