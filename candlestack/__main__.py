"""Run a job from the command line.

    python -m candlestack --list
    python -m candlestack JOB TABLES_DIR OUTPUT [name=value ...] [--master local[8]] [--format parquet]

The job reads the stored tables in TABLES_DIR and its result is written to OUTPUT, which must
not exist yet. Parameters take the type of the job's default (for example ``days=14`` or
``as_of="2025-07-01 00:30:00"``).
"""

import argparse
import inspect
import sys

from candlestack.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def parse_params(fn, pairs: list[str]) -> dict:
    signature = inspect.signature(fn).parameters
    params = {}
    for pair in pairs:
        name, sep, text = pair.partition("=")
        if not sep or name not in signature or name in ("spark", "tables_dir"):
            raise SystemExit(f"unknown parameter {pair!r}; the job takes {list(signature)[2:]}")
        default = signature[name].default
        params[name] = int(text) if isinstance(default, int) and not isinstance(default, bool) else text
    return params


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m candlestack", description="Run a candlestack job.")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, ...)")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")
    from candlestack.session import build_session

    fn = known[args.job]
    spark = build_session(args.master)
    fn(spark, args.tables_dir, **parse_params(fn, args.params)).write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
