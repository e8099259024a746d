"""Command line: run the export, report on an export folder, or count its records.

    python -m cdxforge export --index ROOT --domains CSV_FOLDER --results FOLDER [--crawl C] [--subset S]
    python -m cdxforge report --folder EXPORT_FOLDER
    python -m cdxforge count --folder EXPORT_FOLDER

The Spark session comes from the environment (``spark-submit`` settings or
a local default); paths are anything Spark can read.
"""

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cdxforge.operators.filters import DEFAULT_CRAWL, DEFAULT_MIMES, DEFAULT_STATUSES, DEFAULT_SUBSET
from cdxforge.sources.cdx_files import DEFAULT_MAX_RECORDS_PER_FILE


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    from cdxforge.plans.export import export_from_storage

    path = export_from_storage(
        spark,
        args.index,
        args.domains,
        args.results,
        args.crawl,
        args.subset,
        overwrite=args.overwrite,
        max_records_per_file=args.max_records_per_file,
        statuses=args.status,
        mimes=args.mime,
    )
    print(f"export written to {path}")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    from cdxforge.plans.listing_reports import print_export_report
    from cdxforge.sources.listing import list_export_files

    files = list_export_files(spark, args.folder).select(
        F.col("path").alias("key"), "size", F.col("modified").alias("last_modified")
    )
    prefix = ""
    print_export_report(files, prefix).show(args.rows, truncate=False)


def _count(spark: SparkSession, args: argparse.Namespace) -> None:
    from cdxforge.sources.cdx_files import count_cdx_records, read_cdx_lines

    row = count_cdx_records(read_cdx_lines(spark, args.folder)).first()
    print(f"lines: {row['n_lines']}  non-empty: {row['n_nonempty']}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cdxforge")
    sub = parser.add_subparsers(dest="command", required=True)
    exp = sub.add_parser("export", help="newest HTML capture per digest of the listed domains")
    exp.add_argument("--index", required=True, help="root of the crawl=/subset= partitioned index")
    exp.add_argument("--domains", required=True, help="folder of CSV files with a 'domain' header")
    exp.add_argument("--results", required=True, help="results folder; the export goes to <crawl>-cdx-json/")
    exp.add_argument("--crawl", default=DEFAULT_CRAWL)
    exp.add_argument("--subset", default=DEFAULT_SUBSET)
    exp.add_argument("--overwrite", action="store_true", help="replace an existing export folder")
    exp.add_argument(
        "--max-records-per-file",
        type=int,
        default=DEFAULT_MAX_RECORDS_PER_FILE,
        help="cap on lines per gzip file, keeping files of moderate size",
    )
    exp.add_argument("--status", type=int, nargs="+", default=list(DEFAULT_STATUSES), help="HTTP statuses to keep")
    exp.add_argument("--mime", nargs="+", default=list(DEFAULT_MIMES), help="detected media types to keep")
    rep = sub.add_parser("report", help="per-file sizes and totals of an export folder")
    rep.add_argument("--folder", required=True)
    rep.add_argument("--rows", type=int, default=100)
    cnt = sub.add_parser("count", help="exact line count of an export folder")
    cnt.add_argument("--folder", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cdxforge-{args.command}").getOrCreate()
    {"export": _export, "report": _report, "count": _count}[args.command](spark, args)


if __name__ == "__main__":
    main()
