"""Queries on the join of tape and scores: merged rows, unmatched loans and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from scoreduel.operators import merge, quality
from scoreduel.plans.resolution import resolve_loans
from scoreduel.schemas import (
    DTI,
    FICO,
    LOAN_ID,
    LTV,
    PERIOD,
    POOL,
    QUARTER,
    STATUS,
    UPB,
    VS4,
)
from scoreduel.sources.parquet import replace_folder
from scoreduel.sources.portfolio import Portfolio
from scoreduel.workspace import new_folder


def merge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the tape and scores on loan ID, keeping all columns of both."""
    return Portfolio(spark, folder).merged()


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the five merged rows with the lowest loan IDs."""
    portfolio = Portfolio(spark, folder)
    return merge.preview_merge(portfolio.tape, portfolio.scores)


def match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count on each side of the join and the share of the tape with a matching score."""
    portfolio = Portfolio(spark, folder)
    return merge.match_rate(portfolio.tape, portfolio.scores)


def unmatched_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmatched loans from both sides of the join."""
    portfolio = Portfolio(spark, folder)
    return merge.find_unmatched_loans(portfolio.tape, portfolio.scores)


def cohort_exclusion_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether loans missing a score are riskier than loans with both scores."""
    portfolio = Portfolio(spark, folder)
    return merge.compute_exclusion_bias(portfolio.tape, portfolio.scores)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find null and duplicate loan IDs in each input, distinguishing exact duplicates from conflicting records."""
    portfolio = Portfolio(spark, folder)
    return quality.find_key_conflicts(
        {"tape": portfolio.tape, "scores": portfolio.scores}
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count merged rows violating each constraint; ``ComparisonTable.rebuild(strict=True)`` fails on any violation."""
    portfolio = Portfolio(spark, folder)
    return quality.count_violations(portfolio.tape, portfolio.scores)


def quarantined_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected merged rows in full to a quarantine folder, and list them with their rejection reasons."""
    portfolio = Portfolio(spark, folder)
    rejected = quality.rejected_loans(portfolio.tape, portfolio.scores)
    quarantined = replace_folder(rejected, new_folder(spark, "quarantine"))
    return quarantined.select(LOAN_ID, QUARTER, FICO, VS4, LTV, DTI, "reasons")


def resolve_repeated_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to one row per loan using its latest tape and score rows, avoiding join fan-out or rejection."""
    portfolio = Portfolio(spark, folder)
    loans = resolve_loans(
        portfolio.tape, portfolio.scores, new_folder(spark, "resolved")
    )
    tape_columns = (POOL, PERIOD, "reported_at", UPB, FICO, STATUS)
    score_columns = ("scored_at", QUARTER, VS4)
    return loans.select(
        LOAN_ID, *tape_columns, *score_columns, "tape_rows", "score_rows"
    )
