"""Command line: run one job over a data folder.

    python -m keelson --list
    python -m keelson train_tuned_tree /data/manifests
    python -m keelson score_unlabelled /data/manifests --show 20
    python -m keelson clean_manifest /data/manifests --output /out/clean

Run it under ``spark-submit`` (or with ``pyspark`` on the path) so that the
session gets the cluster's settings; ``spark.checkpoint.dir`` should name a
shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from keelson.plans import catalog, enrichment, model_choice


def jobs() -> dict[str, object]:
    """Public functions of the job modules that take ``(spark, data_dir)``."""
    out = {}
    for module in (catalog, enrichment, model_choice):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m keelson", description="Run a keelson job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="also write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"keelson-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("error").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
