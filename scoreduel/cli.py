"""The command line: run a job, or answer one of the ready-made questions."""

import argparse
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreduel.operators.cohort import cohort_of_merged, build_limited_cohort
from scoreduel.plans.analysis import run_analysis
from scoreduel.plans.comparison_table import TABLE_NAME, ComparisonTable
from scoreduel.plans.end_to_end import CohortPipeline, run_end_to_end
from scoreduel.plans.extract import run_extract
from scoreduel.plans.load import MERGED_TABLE, run_load
from scoreduel.plans.merge import merge_files
from scoreduel.plans.stages import RetryPolicy
from scoreduel.queries import all_queries
from scoreduel.schemas import INPUT_TABLES
from scoreduel.session import session_builder
from scoreduel.sources.archives import read_archive_folder
from scoreduel.sources.database import CONNECTIONS_SETTING, Database
from scoreduel.sources.delimited import Delivery
from scoreduel.sources.layout import TapeLayout
from scoreduel.sources.parquet import replace_folder, require_no_input_overlap
from scoreduel.sources.portfolio import Portfolio
from scoreduel.workspace import scratch_scope


def extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Unpack the tape of every ZIP file into a raw folder."""
    return run_extract(read_archive_folder(spark, args.archives), args.output)


def merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Join delimited tape and score files into a Parquet folder."""
    options = {
        name: getattr(args, name)
        for name in ("tape_header", "infer_types", "single_file")
    }
    return merge_files(
        spark, args.tape, args.scores, args.layout, args.output, **options
    ).shapes()


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace a database table with a merged Parquet folder, and verify it."""
    return run_load(spark, args.merged, _build_database(args), args.table)


def analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the scores on a merged Parquet folder or, with --jdbc-url, on a database table."""
    merged = (
        _build_database(args).read_table(spark, args.merged)
        if args.jdbc_url
        else spark.read.parquet(args.merged)
    )
    cohort = (
        build_limited_cohort(cohort_of_merged, [merged], args.limit)
        if args.limit
        else cohort_of_merged(merged)
    )
    return run_analysis(cohort, args.output)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract, merge, load, analyse and clean up."""
    return run_end_to_end(
        read_archive_folder(spark, args.archives),
        Delivery.from_files(spark, args.scores),
        TapeLayout.read(spark, args.layout),
        args.output,
        table=args.table,
        database=_build_database(args) if args.jdbc_url else None,
        retry=RetryPolicy(delay=args.retry_delay),
    )


def build_cohort(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge, load and store a portfolio's cohort; after a stop, run it again to resume."""
    portfolio = Portfolio(spark, args.portfolio)
    return CohortPipeline(
        portfolio.tape, portfolio.scores, args.output, args.table
    ).run()


def build_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate a portfolio into the comparison table, and publish that with its views."""
    portfolio = Portfolio(spark, args.portfolio)
    table = ComparisonTable(spark, args.output)
    table.rebuild(portfolio.tape, portfolio.scores, strict=args.strict)
    return table.publish(args.table)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a ready-made question about a portfolio."""
    result = all_queries()[args.name](spark, args.portfolio)
    return replace_folder(result, args.output) if args.output else result


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a streaming job up to date; run it again with the same --output to take in what has arrived since."""
    return all_queries()[f"stream_{args.name}"](spark, args.portfolio, args.output)


def build_argument_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="scoreduel", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run, connections=None)
        if run in (load, analyse, report):
            options.add_argument(
                "--connections",
                type=int,
                help="how many tasks may use the database at once",
            )
        for location in locations:
            options.add_argument(f"--{location}", required=True)
        return options

    command(extract, "archives", "output")
    command(load, "merged", "jdbc-url").add_argument("--table", default=MERGED_TABLE)
    command(build_cohort, "portfolio", "output").add_argument(
        "--table", default=MERGED_TABLE
    )

    options = command(merge, "tape", "scores", "layout", "output")
    options.add_argument(
        "--no-tape-header",
        dest="tape_header",
        action="store_false",
        help="line 1 is a loan",
    )
    options.add_argument(
        "--infer-types",
        action="store_true",
        help="infer the tape fields without a declared type",
    )
    options.add_argument(
        "--single-file",
        action="store_true",
        help="write one Parquet file, from one task",
    )

    options = command(analyse, "merged", "output")
    options.add_argument("--jdbc-url", help="read --merged as a table of this database")
    options.add_argument(
        "--limit",
        type=int,
        help="take a quick look at only this many of the lowest loan numbers",
    )

    options = command(report, "archives", "scores", "layout", "output")
    options.add_argument(
        "--jdbc-url", help="load into this database instead of the catalog"
    )
    options.add_argument("--table", default=MERGED_TABLE)
    options.add_argument(
        "--retry-delay",
        type=float,
        default=300,
        help="seconds before a failed stage is retried",
    )

    options = command(build_table, "portfolio", "output")
    options.add_argument("--table", default=TABLE_NAME)
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail on any violation instead of quarantining",
    )

    options = command(query, "portfolio")
    options.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    options.add_argument(
        "--output", help="also store the result in this Parquet folder"
    )

    jobs = [
        name.removeprefix("stream_")
        for name in all_queries()
        if name.startswith("stream_")
    ]
    command(stream, "portfolio", "output").add_argument("name", choices=jobs)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = build_argument_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreduel").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    if args.connections:
        spark.conf.set(CONNECTIONS_SETTING, args.connections)
    if getattr(args, "output", None):
        require_no_input_overlap(spark, args.output, _get_input_paths(spark, args))
    with scratch_scope():
        args.run(spark, args).show(50, truncate=False)


def _get_input_paths(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    if "portfolio" in args:
        return [Portfolio(spark, args.portfolio).path(name) for name in INPUT_TABLES]
    return [
        getattr(args, name)
        for name in ("archives", "tape", "scores", "layout", "merged")
        if name in args
    ]


def _build_database(args: argparse.Namespace) -> Database:
    """Credentials come from the environment, so that they stay out of process listings."""
    credentials = {
        name: os.environ.get(f"SCOREDUEL_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return Database(
        args.jdbc_url, {name: value for name, value in credentials.items() if value}
    )
