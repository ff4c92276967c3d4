"""Score cutoff analysis: class separation, capture rates and swap sets."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import BANDS, divergence_category, score_band
from scoreduel.functions.statistics import as_wide_integer, ratio, integer_divide
from scoreduel.operators.cohort import (
    count_outcomes,
    loan_count,
    count_by_score_pair,
    count_by_score,
)
from scoreduel.operators.frames import with_placeholder_rows
from scoreduel.operators.roc import (
    has_both_classes,
    total_loan_count,
    cumulative_loan_count,
    with_running_totals,
)
from scoreduel.schemas import FICO, COMPARED_SCORES, VS4
from scoreduel.workspace import checkpoint


def compute_ks_statistic(cohort: DataFrame) -> DataFrame:
    """Compute each score's Kolmogorov-Smirnov statistic and the lowest cutoff that attains it."""
    cutoffs = with_running_totals(count_by_score(cohort)).filter(has_both_classes())
    gap = F.abs(
        as_wide_integer("bad_upto") * as_wide_integer("good_total")
        - as_wide_integer("good_upto") * as_wide_integer("bad_total")
    )
    gap_rank = F.row_number().over(
        Window.partitionBy("score_name").orderBy(gap.desc(), "score")
    )
    best_cutoffs = cutoffs.withColumn("place", gap_rank).filter(F.col("place") == 1)
    return best_cutoffs.select(
        "score_name",
        ratio(gap, as_wide_integer("bad_total") * as_wide_integer("good_total")).alias(
            "ks"
        ),
        F.col("score").alias("cutoff"),
        ratio("bad_upto", "bad_total").alias("delinquent_share"),
        ratio("good_upto", "good_total").alias("current_share"),
    )


def compute_precision_recall(cohort: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall for flagging loans at or below each cutoff."""
    return with_running_totals(count_by_score(cohort)).select(
        "score_name",
        F.col("score").alias("cutoff"),
        F.col("bad_upto").alias("true_positives"),
        F.col("good_upto").alias("false_positives"),
        (F.col("bad_total") - F.col("bad_upto")).alias("false_negatives"),
        (F.col("good_total") - F.col("good_upto")).alias("true_negatives"),
        ratio("bad_upto", cumulative_loan_count()).alias("precision_rate"),
        ratio("bad_upto", "bad_total").alias("recall_rate"),
    )


def compute_decile_gains(cohort: DataFrame) -> DataFrame:
    """Compute lift and cumulative capture rate per decile, riskiest first. Tied scores share a decile."""
    decile = 1 + integer_divide(
        10 * (cumulative_loan_count() - loan_count()), total_loan_count()
    )
    overall_rate = F.max(ratio("bad_total", total_loan_count()))
    return (
        with_running_totals(count_by_score(cohort))
        .groupBy("score_name", decile.cast("int").alias("decile"))
        .agg(
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            F.sum(loan_count()).alias("loan_count"),
            F.sum("bad").alias("delinquent_count"),
            ratio(ratio(F.sum("bad"), F.sum(loan_count())), overall_rate).alias("lift"),
            F.max(ratio("bad_upto", "bad_total")).alias("cumulative_capture"),
        )
    )


def compute_weight_of_evidence(cohort: DataFrame, bin_width: int = 20) -> DataFrame:
    """Compute the weight of evidence (WoE) per score bin and each score's information value.

    Both class counts in every bin are smoothed by adding 0.5, so WoE stays finite for single-class bins.
    """
    bin_low = F.col("score") - F.pmod("score", F.lit(bin_width))
    bin_counts = count_outcomes(
        count_by_score(cohort), "score_name", bin_low.alias("bin_low")
    )
    score_window = Window.partitionBy("score_name")
    smoothed = {outcome: F.col(outcome) + 0.5 for outcome in ("good", "bad")}
    shares = bin_counts.withColumns(
        {
            f"{outcome}_share": count / F.sum(count).over(score_window)
            for outcome, count in smoothed.items()
        }
    )
    woe = F.log(F.col("good_share") / F.col("bad_share"))
    return shares.select(
        "score_name",
        "bin_low",
        F.col("good").alias("current_count"),
        F.col("bad").alias("delinquent_count"),
        woe.alias("woe"),
        F.sum((F.col("good_share") - F.col("bad_share")) * woe)
        .over(score_window)
        .alias("information_value"),
    )


def build_band_matrix(cohort: DataFrame) -> DataFrame:
    """Build the full FICO-to-VS4 band migration matrix, with delinquency metrics for each cell."""
    bands = {
        f"{prefix}_band": score_band(score) for prefix, score in COMPARED_SCORES.items()
    }
    grid = with_placeholder_rows(
        cohort.withColumns(bands), product(BANDS, BANDS), "fico_band int, vs4_band int"
    )
    fico_band_total = F.sum(loan_count()).over(Window.partitionBy("fico_band"))
    return count_outcomes(grid, *bands).select(
        *bands,
        *_risk_metrics(),
        ratio(loan_count(), fico_band_total).alias("migration_share"),
    )


def compute_swap_sets(
    cohort: DataFrame, approval_percents: Sequence[int] = (70, 80, 90, 95)
) -> DataFrame:
    """Compute delinquency metrics for loans approved by both, one or neither score at equal approval rates."""
    pair_counts = checkpoint(count_by_score_pair(cohort))
    approved_count = total_loan_count() - cumulative_loan_count() + loan_count()

    def cutoff(percent: int, score: str) -> Column:
        meets_approval_rate = (F.col("score_name") == score) & (
            100 * approved_count >= percent * total_loan_count()
        )
        return F.max(F.when(meets_approval_rate, F.col("score")))

    cases = list(product(approval_percents, COMPARED_SCORES.values()))
    (cutoff_row,) = (
        with_running_totals(count_by_score(pair_counts))
        .agg(*(cutoff(*case) for case in cases))
        .collect()
    )
    cutoffs = dict(zip(cases, cutoff_row))

    def build_policy(percent: int) -> Column:
        policy_cutoffs = {
            f"{prefix}_cutoff": cutoffs[percent, score]
            for prefix, score in COMPARED_SCORES.items()
        }
        fields = {"approval_percent": percent, **policy_cutoffs}
        return F.struct(
            *(F.lit(value).cast("int").alias(name) for name, value in fields.items())
        )

    decisions = pair_counts.select(
        "*", F.inline(F.array(*map(build_policy, approval_percents)))
    )
    fico_ok = F.col(FICO) >= F.col("fico_cutoff")
    vs4_ok = F.col(VS4) >= F.col("vs4_cutoff")
    approved_by = (
        F.when(fico_ok & vs4_ok, "both")
        .when(fico_ok, "fico_only")
        .when(vs4_ok, "vs4_only")
        .otherwise("neither")
    )
    keys = ("approval_percent", "approved_by", "fico_cutoff", "vs4_cutoff")
    swap_sets = count_outcomes(decisions.withColumn("approved_by", approved_by), *keys)
    return swap_sets.select(*keys, *_risk_metrics())


def compute_divergence_outcomes(cohort: DataFrame) -> DataFrame:
    """Compare actual delinquencies with each score's expected count, by divergence category and direction."""

    def expected_delinquencies(score: str) -> Column:
        score_window = Window.partitionBy(score)
        return loan_count() * ratio(
            F.sum("bad").over(score_window), F.sum(loan_count()).over(score_window)
        )

    expected_cols = {
        f"{prefix}_expected": expected_delinquencies(score)
        for prefix, score in COMPARED_SCORES.items()
    }
    higher_score = (
        F.when(F.col(VS4) > F.col(FICO), "vs4")
        .when(F.col(VS4) < F.col(FICO), "fico")
        .otherwise("equal")
    )
    return (
        count_by_score_pair(cohort)
        .withColumns(expected_cols)
        .groupBy(
            divergence_category().alias("divergence_category"),
            higher_score.alias("higher_score"),
        )
        .agg(
            F.sum(loan_count()).alias("loan_count"),
            F.sum("bad").alias("delinquent_count"),
            *(F.sum(name).alias(name) for name in expected_cols),
        )
    )


def _risk_metrics() -> list[Column]:
    return [
        loan_count().alias("loan_count"),
        F.col("bad").alias("delinquent_count"),
        ratio("bad", loan_count()).alias("delinquency_rate"),
    ]
