"""Streaming jobs that run until all available data in the portfolio folder is processed.

Each job starts from scratch in a new folder, or resumes from ``job_folder`` if one is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.functions.parsing import parse
from scoreduel.models.logistic import fit_score_models, save_models
from scoreduel.schemas import FICO, LOAN_ID, POOL, QUARTER, STATUS, VS4
from scoreduel.sources.portfolio import Portfolio
from scoreduel.streaming.ingest import (
    ArchiveIngest,
    ArrivalIntervalJoin,
    ScoreMerge,
    UpdateScoring,
)
from scoreduel.streaming.job import has_started
from scoreduel.streaming.monitors import AucMonitor, DailyQualityMonitor, QuarterMonitor
from scoreduel.streaming.upserts import DelinquencyLabels, LatestScores
from scoreduel.workspace import new_folder


def stream_archive_ingest(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Ingest each distinct archive once, and count the loaded records and delinquencies per pool."""
    portfolio = Portfolio(spark, folder)
    job_folder = job_folder or new_folder(spark, "ingest")
    records = ArchiveIngest(
        portfolio.stream("tape_archives"), portfolio.layout, job_folder
    ).catch_up()
    delinquent_count = F.count_if(parse(F.col(STATUS), "int") > 0)
    return records.groupBy(POOL).agg(
        F.count("*").alias("record_count"), delinquent_count.alias("delinquent_count")
    )


def stream_merge_scores(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Join the tape stream to the static scores table and compute score divergence."""
    portfolio = Portfolio(spark, folder)
    job_folder = job_folder or new_folder(spark, "merge")
    merged_df = ScoreMerge(
        portfolio.stream("loan_tape"), portfolio.scores, job_folder
    ).catch_up()
    return merged_df.select(
        LOAN_ID, QUARTER, FICO, VS4, STATUS, "score_difference", "divergence_category"
    )


def stream_pair_arrivals(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Interval-join tape rows to scores sent up to a week earlier or later, and compute the lag."""
    portfolio = Portfolio(spark, folder)
    job_folder = job_folder or new_folder(spark, "pairs")
    return ArrivalIntervalJoin(
        portfolio.stream("loan_tape"), portfolio.stream("loan_scores"), job_folder
    ).catch_up()


def stream_quarter_summary(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Update the quarterly score summary as score rows arrive."""
    portfolio = Portfolio(spark, folder)
    job_folder = job_folder or new_folder(spark, "quarters")
    return QuarterMonitor(
        portfolio.tape, portfolio.stream("loan_scores"), job_folder
    ).catch_up()


def stream_score_upsert(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Upsert each loan's latest scores from a stream that may contain late or duplicate updates."""
    updates = Portfolio(spark, folder).stream("score_updates")
    latest_df = LatestScores(
        updates, job_folder or new_folder(spark, "newest-scores")
    ).catch_up()
    return latest_df.select(
        LOAN_ID,
        "update_id",
        "issued_at",
        QUARTER,
        "vs4_current_method",
        VS4,
        "update_count",
    )


def stream_daily_quality(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Report missing keys, out-of-range values and unknown statuses in the tape stream by day."""
    tape = Portfolio(spark, folder).stream("loan_tape")
    return DailyQualityMonitor(
        tape, job_folder or new_folder(spark, "quality")
    ).catch_up()


def stream_model_scoring(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Predict each score update's delinquency probability with the VS4 model saved before the job's first run."""
    portfolio = Portfolio(spark, folder)
    job_folder = job_folder or new_folder(spark, "scoring")
    models_folder = f"{job_folder}/models"
    if not has_started(spark, job_folder):
        save_models(spark, fit_score_models(portfolio.cohort(), [VS4]), models_folder)
    return UpdateScoring(
        portfolio.stream("score_updates"), models_folder, job_folder
    ).catch_up()


def stream_auc_monitor(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Compute both AUCs over a one-week sliding window of the tape stream."""
    portfolio = Portfolio(spark, folder)
    job_folder = job_folder or new_folder(spark, "areas")
    return AucMonitor(
        portfolio.stream("loan_tape"), portfolio.scores, job_folder
    ).catch_up()


def stream_delinquency_labels(
    spark: SparkSession, folder: str, job_folder: str | None = None
) -> DataFrame:
    """Derive each loan's delinquency label from monthly status reports, applying corrections."""
    reports = Portfolio(spark, folder).stream("status_reports")
    return DelinquencyLabels(
        reports, job_folder or new_folder(spark, "labels")
    ).catch_up()
