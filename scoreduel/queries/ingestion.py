"""Ingestion queries on raw source data: archives, tape lines and score lines."""

from pyspark.sql import DataFrame, SparkSession

from scoreduel.operators.quality import count_type_violations
from scoreduel.plans.end_to_end import run_end_to_end
from scoreduel.plans.extract import log_skipped, run_extract, skipped_archives
from scoreduel.plans.merge import run_merge
from scoreduel.schemas import FICO, LOAN_ID, RATE, STATUS, UPB
from scoreduel.sources.archives import list_members, scan_archives
from scoreduel.sources.delimited import (
    infer_field_types,
    read_tape,
    extract_score_fields,
    extract_tape_fields,
)
from scoreduel.sources.layout import rename_by_position
from scoreduel.sources.portfolio import Portfolio
from scoreduel.workspace import new_folder


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of each archive and flag its tape file."""
    return list_members(Portfolio(spark, folder).table("tape_archives"))


def extract_tape_job(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each archive's tape into a raw folder and return one outcome per archive."""
    return run_extract(
        Portfolio(spark, folder).table("tape_archives"), new_folder(spark, "raw")
    )


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed loan records directly from the zipped tapes and log skipped archives."""
    portfolio = Portfolio(spark, folder)
    archives = portfolio.table("tape_archives")
    records, rejected = scan_archives(archives, portfolio.layout)
    log_skipped(skipped_archives(archives, rejected))
    fields = (LOAN_ID, "seller_name", RATE, UPB, FICO, STATUS, "servicer_remarks")
    return records.select("archive_id", "line_no", *fields)


def apply_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all tape fields into typed columns, using their full names from the glossary."""
    portfolio = Portfolio(spark, folder)
    records = read_tape(portfolio.delivery("tape_lines").lines, portfolio.layout)
    return rename_by_position(
        records.drop("file_name", "misshapen"), portfolio.layout.field_names()
    )


def infer_tape_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each tape file's column types, to reveal schema drift between deliveries."""
    portfolio = Portfolio(spark, folder)
    return infer_field_types(portfolio.delivery("tape_lines"), portfolio.layout)


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw field values that violate the comparison table's types, lengths or precisions."""
    portfolio = Portfolio(spark, folder)
    tape = extract_tape_fields(portfolio.delivery("tape_lines").lines, portfolio.layout)
    return count_type_violations(
        {
            "tape": tape,
            "scores": extract_score_fields(portfolio.delivery("score_lines")),
        }
    )


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw tape and score lines, and return the row and column counts of both inputs and the output."""
    portfolio = Portfolio(spark, folder)
    tape = portfolio.delivery("tape_lines")
    scores = portfolio.delivery("score_lines")
    return run_merge(
        tape, scores, portfolio.layout, new_folder(spark, "merged")
    ).shapes()


def archive_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline, from downloaded archives to the score comparison report."""
    portfolio = Portfolio(spark, folder)
    archives = portfolio.table("tape_archives")
    scores = portfolio.delivery("score_lines")
    return run_end_to_end(
        archives, scores, portfolio.layout, new_folder(spark, "report")
    )
