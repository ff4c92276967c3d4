"""Discriminatory power of the scores: ROC AUC overall, by group and over time, with significance testing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import (
    delinquency_label,
    months_delinquent,
    segment_label,
    segment_attributes,
)
from scoreduel.functions.statistics import as_wide_integer, sum_amounts, ratio, total
from scoreduel.operators.cohort import (
    count_outcomes,
    loan_count,
    count_by_score_pair,
    count_by_score,
    with_outcomes,
)
from scoreduel.operators.frames import unpivot_columns, with_placeholder_rows
from scoreduel.operators.history import standing_reports
from scoreduel.operators.roc import (
    join_score_lookup,
    compute_continuous_auc,
    compare_cohort_auc,
    compute_auc,
    compare_auc_from_counts,
    with_running_totals,
)
from scoreduel.schemas import (
    ALL_SCORES,
    COPIES,
    FICO,
    LABEL,
    LOAN_ID,
    PERIOD,
    COMPARED_SCORES,
    STATUS,
    UPB,
    VS4,
)
from scoreduel.workspace import checkpoint

# Balance is the most granular feature: a range this wide holds at most 100,000 distinct cent values.
_FEATURE_RANGE_WIDTH = 1_000


def rank_scores(cohort: DataFrame, scores: Sequence[str] = ALL_SCORES) -> DataFrame:
    """Rank the scores by exact AUC, each computed over the loans where that score is non-null."""
    counts = with_placeholder_rows(
        count_by_score(cohort, scores=scores), zip(scores), "score_name string"
    )
    auc_rank = F.rank().over(Window.orderBy(F.desc_nulls_last("auc")))
    return compute_auc(counts).select(
        "score_name",
        F.col("bad").alias("delinquent_count"),
        F.col("good").alias("current_count"),
        "auc",
        F.when(F.col("auc").isNotNull(), auc_rank).alias("auc_rank"),
    )


def screen_features(cohort: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the AUC of each numeric feature, including continuous ones.

    An AUC below 0.5 means risk increases with the value. Counting per distinct value is exact and takes one
    pass over the loans, whereas quantile binning would take two.
    """
    numeric_df = cohort.withColumns(
        {name: F.col(name).cast("double") for name in features}
    )
    counts = with_placeholder_rows(
        count_by_score(numeric_df, scores=features), zip(features), "score_name string"
    )
    return compute_continuous_auc(counts, ["score_name"], _FEATURE_RANGE_WIDTH).select(
        F.col("score_name").alias("feature"),
        loan_count().alias("value_count"),
        F.col("bad").alias("delinquent_count"),
        "auc",
    )


def areas_by_segment(cohort: DataFrame) -> DataFrame:
    """Compute both AUCs for each segment of every segmentation dimension."""
    keys = ["dimension", "segment"]
    segments = unpivot_columns(
        {name: value.cast("string") for name, value in segment_attributes().items()},
        *keys,
    )
    # Aggregate on raw segment values and normalize afterwards, to avoid string processing on every loan.
    raw_counts = count_by_score(cohort.select(FICO, VS4, LABEL, COPIES, segments), keys)
    return compare_cohort_auc(
        raw_counts.withColumn("segment", segment_label(F.col("segment"))), keys
    ).drop("winner")


def areas_by_severity(
    cohort: DataFrame, thresholds: Sequence[int] = (1, 2, 3, 6)
) -> DataFrame:
    """Compute both AUCs per threshold, labelling loans at least ``min_months`` delinquent as bad."""
    status_counts = count_by_score(cohort, [STATUS])
    is_bad = {months: (F.col(STATUS) >= months).cast("int") for months in thresholds}
    relabelled = status_counts.select(
        "score_name",
        "score",
        loan_count().alias(COPIES),
        unpivot_columns(is_bad, "min_months", LABEL),
    )
    padded = with_placeholder_rows(relabelled, zip(thresholds), "min_months int")
    counts = count_outcomes(padded, "min_months", "score_name", "score")
    return compare_auc_from_counts(counts, ["min_months"]).select(
        "min_months",
        F.col("delinquent_count").alias("bad_count"),
        (F.col("loan_count") - F.col("delinquent_count")).alias("good_count"),
        "fico_auc",
        "vs4_auc",
    )


def compute_balance_weighted_aucs(cohort: DataFrame, by: str) -> DataFrame:
    """Compute both AUCs per group, weighting each pair of loans by the product of their (positive) balances."""
    with_balance = cohort.filter(F.col(UPB) > 0).withColumn("loan_count", F.col(COPIES))
    cent_weighted = with_outcomes(
        with_balance.withColumn(
            COPIES, as_wide_integer(F.col(UPB) * 100) * F.col(COPIES)
        )
    )
    measures = ("bad", "good", "loan_count")
    counts = (
        cent_weighted.unpivot([by, *measures], [FICO, VS4], "score_name", "score")
        .groupBy(by, "score_name", "score")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    aucs = compute_auc(
        counts, [by, "score_name"], F.sum("loan_count").alias("loan_count")
    )
    score_filters = {
        prefix: F.col("score_name") == score
        for prefix, score in COMPARED_SCORES.items()
    }
    return aucs.groupBy(by).agg(
        F.max("loan_count").alias("loan_count"),
        sum_amounts(loan_count() / 100, score_filters["fico"]).alias("upb_total"),
        sum_amounts(F.col("bad") / 100, score_filters["fico"]).alias("delinquent_upb"),
        *(
            F.max(F.when(cond, F.col("auc"))).alias(f"{prefix}_auc")
            for prefix, cond in score_filters.items()
        ),
    )


def compute_forward_aucs(cohort: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute both AUCs for each subsequent reporting month, over the loans that were current on the tape."""
    outcomes = standing_reports(reports).select(
        LOAN_ID, PERIOD, delinquency_label(months_delinquent()).alias(LABEL)
    )
    current_loans = cohort.filter(F.col(LABEL) == 0).select(LOAN_ID, FICO, VS4, COPIES)
    joined = current_loans.join(outcomes.filter(F.col(LABEL).isNotNull()), LOAN_ID)
    return compare_cohort_auc(joined, [PERIOD]).drop("winner")


def run_delong_test(cohort: DataFrame) -> DataFrame:
    """Run the DeLong, DeLong and Clarke-Pearson (1988) test for two AUCs measured on the same loans.

    A loan's placement value is the fraction of the opposite class that it is correctly ranked against. It
    depends only on the loan's score and class, so counts per score pair are sufficient.
    """
    pair_counts = checkpoint(count_by_score_pair(cohort))
    # Store placement values as doubled counts so they remain integers until the final step.
    placements = with_running_totals(count_by_score(pair_counts)).withColumns(
        {
            "bad_place": 2 * (F.col("good_total") - F.col("good_upto")) + F.col("good"),
            "good_place": 2 * F.col("bad_upto") - F.col("bad"),
        }
    )
    pair_placements = join_score_lookup(
        pair_counts, placements, ["bad_place", "good_place"]
    )

    def class_mean(value: Column, outcome: str) -> Column:
        return ratio(F.sum(value.cast("double") * F.col(outcome)), F.sum(outcome))

    def variance_component(outcome: str, other_outcome: str) -> Column:
        diff = (F.col(f"vs4_{outcome}_place") - F.col(f"fico_{outcome}_place")).cast(
            "double"
        )
        observed_diff = F.when(F.col(outcome) > 0, diff)
        raw_variance = class_mean(diff * diff, outcome) - class_mean(diff, outcome) ** 2
        variance = F.when(
            F.min(observed_diff) < F.max(observed_diff), raw_variance
        ).otherwise(0.0)
        return ratio(variance, (F.sum(outcome) - 1) * (2.0 * F.sum(other_outcome)) ** 2)

    metrics = pair_placements.agg(
        total("bad").alias("delinquent_count"),
        total("good").alias("current_count"),
        *(
            ratio(
                class_mean(F.col(f"{prefix}_bad_place"), "bad"), 2 * F.sum("good")
            ).alias(f"{prefix}_auc")
            for prefix in COMPARED_SCORES
        ),
        F.sqrt(
            variance_component("bad", "good") + variance_component("good", "bad")
        ).alias("std_error"),
    )
    return metrics.withColumn(
        "z_value", ratio(F.col("vs4_auc") - F.col("fico_auc"), "std_error")
    )
