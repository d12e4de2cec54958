"""Run one job over a folder of landed tables: ``python -m shopstream JOB TABLES_DIR [key=value ...]``.

Examples::

    python -m shopstream dashboard_hour_series /data/landed date=2026-03-02
    python -m shopstream sale_page /data/landed date=2026-02-14 keyword="red shirt" offset=20 size=20
    python -m shopstream dau_backfill /data/landed --out /warehouse/dau_copy

Without ``--out`` the first rows are shown; with it the whole result is written as Parquet.
The session comes from ``SparkSession.builder`` (``spark-submit`` supplies the master) and
jobs that write need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shopstream.plans import activity, cdc, collector, dau_table, sales
from shopstream.streaming import cdc as cdc_stream
from shopstream.streaming import dau, events, ingest, new_devices, watermarked

MODULES = [activity, dau_table, collector, cdc, sales, dau, watermarked, new_devices, events, ingest, cdc_stream]


def find_job(name: str):
    """The public job function called ``name`` in the plan and streaming modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return fn
    raise SystemExit(f"unknown job: {name}")


def _value(text: str):
    if text.lstrip("-").isdigit():
        return int(text)
    if "," in text:
        return tuple(part.strip() for part in text.split(","))
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shopstream", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("params", nargs="*", help="job parameters as key=value")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=30, help="rows to show when not writing")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    spark = SparkSession.builder.appName(f"shopstream-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
