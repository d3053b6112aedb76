"""Run one named job from the command line and write its result.

    python -m lapsekit <job> <tables-folder> <output-folder> [--as-of YYYY-MM-DD] [--store folder] [--format parquet]
    python -m lapsekit --list

The job reads its tables from ``<tables-folder>`` (one ``<name>.parquet``
per table), and its result is written to ``<output-folder>``. Run it with
``spark-submit`` on a cluster; the session's ``spark.checkpoint.dir`` names
the shared folder for outbox, audit trail and table versions, unless
``--store`` names another one. ``--as-of``
sets the reporting day (the run time keeps its time of day); without it the
standard parameters are used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from lapsekit import catalog
from lapsekit.params import DEFAULT
from lapsekit.session import build_session


def jobs() -> dict:
    """Every job of :mod:`lapsekit.catalog`, by name."""
    return {
        n: f for n, f in inspect.getmembers(catalog, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == catalog.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lapsekit", description="Run a lapsekit job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--as-of", dest="as_of", type=dt.date.fromisoformat, help="reporting day, YYYY-MM-DD")
    parser.add_argument("--store", help="shared folder for what the jobs keep between runs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in known or not args.tables or not args.output:
        parser.error("give a known job, a tables folder and an output folder (see --list)")
    spark = build_session()
    if args.store:
        spark.conf.set("lapsekit.store", args.store)
    job = known[args.job]
    kwargs = {}
    if args.as_of is not None and "params" in inspect.signature(job).parameters:
        kwargs["params"] = DEFAULT.on(args.as_of)
    job(spark, args.tables, **kwargs).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
