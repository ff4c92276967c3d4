"""Resolve late-arriving, duplicate and corrected records in the score update and status report feeds.

Every operation selects the maximum row by a fixed ordering, so results do not depend on arrival order or batching.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import delinquency_label, months_delinquent, utc_date
from scoreduel.operators.frames import get_max_row_per_key, union_all
from scoreduel.schemas import LABEL, LOAN_ID, PERIOD, STATUS, VS4

# Prefer the latest period, then status reports over tape rows, then the most recently reported record.
STATUS_PRECEDENCE = (PERIOD, "is_report", "reported_at", "report_id", STATUS)


def get_latest_scores(updates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest score update for each loan. Nulls are not filled from older updates."""
    return get_max_row_per_key(
        _drop_null_loan_ids(updates), [LOAN_ID], ["issued_at", "update_id"], *extra_aggs
    )


def standing_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each loan and month, dropping those superseded by a correction."""
    return get_max_row_per_key(
        _drop_null_loan_ids(reports), [LOAN_ID, PERIOD], ["reported_at", "report_id"]
    )


def get_latest_status(df: DataFrame) -> DataFrame:
    """Return each loan's latest status and its precedence columns, from either tape rows or status reports."""
    is_report = "report_id" in df.columns
    report_id = F.col("report_id") if is_report else F.lit(None).cast("bigint")
    candidates = _drop_null_loan_ids(df).withColumns(
        {"is_report": F.lit(is_report), "report_id": report_id}
    )
    return get_max_row_per_key(
        candidates.select(LOAN_ID, *STATUS_PRECEDENCE), [LOAN_ID], STATUS_PRECEDENCE
    )


def get_status_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``incoming`` rows that are new loans or take precedence over the stored status."""
    precedence = F.struct(*STATUS_PRECEDENCE)
    joined = incoming.join(
        stored.select(LOAN_ID, precedence.alias("stored")), LOAN_ID, "left"
    )
    return joined.filter(
        F.col("stored").isNull() | (precedence > F.col("stored"))
    ).drop("stored")


def build_delinquency_labels(effective_reports: DataFrame) -> DataFrame:
    """Summarize each loan's delinquency history and label it by the latest month with a known status."""
    months = F.col("months")
    latest_known_status = F.max_by(months, F.when(months.isNotNull(), F.col(PERIOD)))
    return (
        effective_reports.withColumn("months", months_delinquent())
        .groupBy(LOAN_ID)
        .agg(
            F.count(months).alias("known_periods"),
            F.count_if(months > 0).alias("delinquent_periods"),
            F.min(F.when(months > 0, F.col(PERIOD))).alias("first_delinquent_period"),
            F.max(months).alias("worst_status"),
            delinquency_label(latest_known_status).alias(LABEL),
        )
    )


def join_scores_as_of(
    reports: DataFrame, scores: DataFrame, updates: DataFrame
) -> DataFrame:
    """As-of join each effective report's label to the latest VS4 score known before its period start (00:00 UTC).

    Timestamp ties prefer an update over an initial score, then the higher update ID, then the higher score. Scores
    are first deduplicated to one per loan and day, so a loan's timeline is bounded by days rather than input rows.
    """
    initial = scores.select(
        LOAN_ID,
        F.col("scored_at").alias("known_at"),
        F.lit("initial").alias("origin"),
        VS4,
    )
    updated = updates.select(
        LOAN_ID,
        F.col("issued_at").alias("known_at"),
        F.lit("update").alias("origin"),
        "update_id",
        VS4,
    )
    versions = union_all([initial, updated]).dropna(subset=[LOAN_ID, "known_at"])
    effective_date = F.date_add(utc_date("known_at"), 1).alias(PERIOD)
    latest_version = F.max(F.struct("known_at", "origin", "update_id", VS4)).alias(
        "version"
    )
    labels = standing_reports(reports).select(
        LOAN_ID, PERIOD, delinquency_label(months_delinquent()).alias(LABEL)
    )

    timeline = union_all(
        [labels, versions.groupBy(LOAN_ID, effective_date).agg(latest_version)]
    )
    effective_version = F.max("version").over(
        Window.partitionBy(LOAN_ID).orderBy(PERIOD)
    )
    scored_reports = timeline.withColumn("in_force", effective_version).filter(
        F.col("version").isNull()
    )
    return scored_reports.select(
        LOAN_ID,
        PERIOD,
        LABEL,
        "in_force.origin",
        "in_force.known_at",
        f"in_force.{VS4}",
    )


def _drop_null_loan_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col(LOAN_ID).isNotNull())
