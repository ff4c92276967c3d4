"""Loan performance after the tape date: delinquency roll rates, survival curves and score migration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import months_delinquent, is_valid_score, score_band
from scoreduel.functions.statistics import ratio, total
from scoreduel.operators.frames import unpivot_columns
from scoreduel.operators.history import get_latest_scores, standing_reports
from scoreduel.schemas import COPIES, FICO, LABEL, LOAN_ID, PERIOD, VS4

SERIOUS_DELINQUENCY_MONTHS = 3


def compute_roll_rates(reports: DataFrame) -> DataFrame:
    """Compute transition rates between delinquency buckets from each calendar month to the next.

    Buckets range from 0 (current) to 3 (three months or more). A loan is counted only if its status is known
    in both months.
    """
    bucket = F.least(F.greatest("months", F.lit(0)), F.lit(SERIOUS_DELINQUENCY_MONTHS))
    loan_window = Window.partitionBy(LOAN_ID).orderBy(PERIOD)
    transitions = _get_known_monthly_statuses(reports).select(
        PERIOD,
        bucket.alias("from_months"),
        F.lead(bucket).over(loan_window).alias("to_months"),
        F.lead(PERIOD).over(loan_window).alias("next_period"),
    )
    counts = (
        transitions.filter(F.col("next_period") == F.add_months(PERIOD, 1))
        .groupBy(PERIOD, "from_months", "to_months")
        .agg(F.count("*").alias("loan_count"))
    )
    from_bucket_total = F.sum("loan_count").over(
        Window.partitionBy(PERIOD, "from_months")
    )
    return counts.withColumn("roll_rate", ratio("loan_count", from_bucket_total))


def survival_by_band(cohort: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of time to delinquency per score and band, for loans current on the tape.

    A loan is at risk until its first delinquent month, or is censored at its last known month, so repaid
    loans count neither as events nor as surviving indefinitely. Months with no event or censoring are omitted.
    """
    first_delinquency = F.min(F.when(F.col("months") > 0, F.col(PERIOD)))
    exits = (
        _get_known_monthly_statuses(reports)
        .groupBy(LOAN_ID)
        .agg(
            F.coalesce(first_delinquency, F.max(PERIOD)).alias(PERIOD),
            first_delinquency.isNotNull().alias("fell_behind"),
        )
    )
    bands = unpivot_columns(
        {score: score_band(score) for score in (FICO, VS4)}, "score_name", "band"
    )
    observed_loans = (
        cohort.filter(F.col(LABEL) == 0)
        .select(LOAN_ID, FICO, VS4, COPIES)
        .join(exits, LOAN_ID)
    )
    monthly_exits = (
        observed_loans.select(PERIOD, "fell_behind", COPIES, bands)
        .groupBy("score_name", "band", PERIOD)
        .agg(
            F.sum(COPIES).alias("leaving"),
            total(COPIES, F.col("fell_behind")).alias("new_arrears"),
        )
    )
    band_window = Window.partitionBy("score_name", "band").orderBy(PERIOD)
    at_risk = F.sum("leaving").over(
        band_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    survival = F.product(1 - ratio("new_arrears", "at_risk")).over(band_window)
    return monthly_exits.withColumn("at_risk", at_risk).select(
        "score_name",
        "band",
        PERIOD,
        "at_risk",
        "new_arrears",
        survival.alias("survival"),
    )


def compute_rescoring_migration(
    valid_loans: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compute the VS4 band migration matrix of rescored loans, from their stored score to their latest one."""
    latest_scores = get_latest_scores(
        updates.select(LOAN_ID, "issued_at", "update_id", VS4)
    ).filter(is_valid_score(VS4))
    stored_scores = valid_loans.select(LOAN_ID, F.col(VS4).alias("stored")).filter(
        F.col("stored").isNotNull()
    )
    transitions = (
        stored_scores.join(latest_scores, LOAN_ID)
        .groupBy(
            score_band("stored").alias("from_band"), score_band(VS4).alias("to_band")
        )
        .agg(
            F.count("*").alias("loan_count"),
            F.avg(F.col(VS4) - F.col("stored")).alias("avg_change"),
        )
    )
    from_band_total = F.sum("loan_count").over(Window.partitionBy("from_band"))
    return transitions.withColumn(
        "migration_share", ratio("loan_count", from_band_total)
    )


def _get_known_monthly_statuses(reports: DataFrame) -> DataFrame:
    return (
        standing_reports(reports)
        .select(LOAN_ID, PERIOD, months_delinquent().alias("months"))
        .dropna()
    )
