"""Command line: run one job, or all layers, over a folder of input tables.

    python -m tidemark all-layers <tables_dir> --checkpoint-dir <shared folder>
    python -m tidemark job best_year <tables_dir> --out <folder>

``job`` writes the result as a new version of the table at ``--out`` (or
prints its first rows without ``--out``)."""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = (
    "answers", "quality", "catalog", "revisions", "sync", "acquisition", "versions", "refresh", "lookup_files", "feeds", "overviews",
    "sketches", "streams", "layers",
)


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"tidemark.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and stream progress")
    parser.add_argument("--shuffle-partitions", type=int)
    sub = parser.add_subparsers(dest="command", required=True)
    every = sub.add_parser("all-layers", help="raw, cleaned and answer tables, layer after layer")
    every.add_argument("tables_dir")
    one = sub.add_parser("job", help="run one job")
    one.add_argument("name")
    one.add_argument("tables_dir")
    one.add_argument("--out")
    args = parser.parse_args(argv)

    from tidemark.session import build_session
    from tidemark.sources.tables import replace_table

    if args.checkpoint_dir:
        spark = build_session("tidemark", args.checkpoint_dir, args.shuffle_partitions)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("tidemark").getOrCreate()
    if args.command == "all-layers":
        from tidemark.plans.layers import run_all_layers

        run_all_layers(spark, args.tables_dir).show(200, truncate=False)
    else:
        df = find_job(args.name)(spark, args.tables_dir)
        if args.out:
            print(replace_table(df, args.out))
        else:
            df.show(20, truncate=False)


if __name__ == "__main__":
    main()
