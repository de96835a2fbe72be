"""Run one job from the command line (locally or through ``spark-submit``).

    python -m tradebook marking.price_equities /data/book
    python -m tradebook book.close_expired_short_calls /data/book --out /data/out/audit
    spark-submit --py-files tradebook.zip tradebook/__main__.py exports.export_prices /data/book

The job is ``<module>.<function>`` under ``tradebook.plans`` or
``tradebook.streaming``. Jobs that write tables write them under the
session's ``spark.checkpoint.dir``; ``--out`` also saves the returned result
as Parquet, otherwise its row count is printed.
"""

from __future__ import annotations

import argparse
import importlib

from tradebook.session import build_session

PACKAGES = ("tradebook.plans", "tradebook.streaming")


def resolve(name: str):
    """The job function named ``<module>.<function>``."""
    module, _, function = name.rpartition(".")
    for package in PACKAGES:
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        if hasattr(mod, function):
            return getattr(mod, function)
    raise SystemExit(f"unknown job {name!r}; use <module>.<function>, e.g. marking.price_equities")


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job, save or count its result."""
    parser = argparse.ArgumentParser(prog="python -m tradebook", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. marking.price_equities")
    parser.add_argument("data_dir", help="folder holding the book's tables")
    parser.add_argument("--out", help="save the job's result here as Parquet")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master, app_name=f"tradebook {args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
