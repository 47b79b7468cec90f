"""Command line: run the nightly report batch.

    python -m blotter nightly --extract PATH --out DIR [--format csv|csv-lines] [--shared DIR]
        [--cutoff 2011-05-16] [--top-k 10] [--pairs-k 300]

Uses the active Spark session (as under spark-submit) or creates one.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from blotter.plans.nightly import run_nightly


def parse(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="write every summary report of an incident export")
    nightly.add_argument("--extract", required=True, help="path of the incident export")
    nightly.add_argument("--format", default="parquet", choices=("parquet", "csv", "csv-lines"),
                         help="file format of the export; csv-lines is CSV without line breaks in fields, which many tasks can read at once")
    nightly.add_argument("--shared", help="folder for intermediate tables that all executors share; needed on a cluster without spark.checkpoint.dir")
    nightly.add_argument("--out", required=True, help="folder that receives one subfolder per report")
    nightly.add_argument("--cutoff", default="2011-05-16", type=dt.date.fromisoformat,
                         help="last day of the first period of the rate test")
    nightly.add_argument("--top-k", default=10, type=int, help="blocks in the top-blocks report")
    nightly.add_argument("--pairs-k", default=300, type=int, help="pairs in the beat correlation report")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> list[tuple[str, int]]:
    args = parse(argv)
    spark = SparkSession.builder.appName("blotter-nightly").getOrCreate()
    if args.shared:
        spark.sparkContext.setCheckpointDir(args.shared)
    result = run_nightly(spark, args.extract, args.out, args.cutoff, args.top_k, args.pairs_k, args.format)
    rows = [(r.report, r.n_rows) for r in result.collect()]
    for report, n in rows:
        print(f"{report}\t{n}")
    return rows
