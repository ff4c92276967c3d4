"""Queries on delinquency and score updates in the months after the tape."""

from pyspark.sql import DataFrame, SparkSession

from scoreduel.operators import history, performance
from scoreduel.sources.portfolio import Portfolio


def delinquency_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-to-month delinquency roll rates, which indicate how reliable a one-month label is."""
    return performance.compute_roll_rates(
        Portfolio(spark, folder).table("status_reports")
    )


def survival_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compute delinquency-free survival of current loans by band, for each score."""
    portfolio = Portfolio(spark, folder)
    return performance.survival_by_band(
        portfolio.cohort(), portfolio.table("status_reports")
    )


def rescoring_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute migration between VS4 bands when loans are rescored."""
    portfolio = Portfolio(spark, folder)
    return performance.compute_rescoring_migration(
        portfolio.valid_loans(), portfolio.table("score_updates")
    )


def point_in_time_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Join each monthly status to the VS4 score known before its period, to evaluate updates without look-ahead bias."""
    portfolio = Portfolio(spark, folder)
    reports = portfolio.table("status_reports")
    updates = portfolio.table("score_updates")
    return history.join_scores_as_of(reports, portfolio.scores, updates)
