"""Queries that measure how well the raw scores rank delinquent loans below current ones."""

from pyspark.sql import DataFrame, SparkSession

from scoreduel.functions.loans import CATEGORICAL_ATTRIBUTES
from scoreduel.operators import cutoffs, discrimination, roc
from scoreduel.operators.bootstrap import area_intervals
from scoreduel.operators.cohort import count_by_score
from scoreduel.schemas import ALL_SCORES, DTI, LTV, POOL, QUARTER, RATE, STATUS, UPB
from scoreduel.sources.portfolio import Portfolio


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Rank FICO and the five VS4 variants by exact ROC AUC."""
    return discrimination.rank_scores(Portfolio(spark, folder).cohort(*ALL_SCORES))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ROC curve points for both scores."""
    return roc.roc_curves(count_by_score(Portfolio(spark, folder).cohort()))


def auc_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both scores' AUCs by acquisition quarter."""
    return roc.compare_cohort_auc(Portfolio(spark, folder).cohort(QUARTER), [QUARTER])


def auc_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both AUCs by borrower and loan segment, such as first-time buyers."""
    return discrimination.areas_by_segment(
        Portfolio(spark, folder).cohort(*CATEGORICAL_ATTRIBUTES, LTV, DTI)
    )


def auc_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both AUCs at increasing delinquency severity thresholds."""
    return discrimination.areas_by_severity(Portfolio(spark, folder).cohort(STATUS))


def balance_weighted_auc_by_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both AUCs per pool, weighting loans by original unpaid principal balance."""
    return discrimination.compute_balance_weighted_aucs(
        Portfolio(spark, folder).cohort(POOL, UPB), POOL
    )


def forward_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both AUCs for future delinquency among loans that are current on the tape."""
    portfolio = Portfolio(spark, folder)
    return discrimination.compute_forward_aucs(
        portfolio.cohort(), portfolio.table("status_reports")
    )


def approx_auc_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen all scores and numeric loan features by approximate AUC."""
    features = (*ALL_SCORES, LTV, DTI, UPB, RATE)
    return discrimination.screen_features(
        Portfolio(spark, folder).cohort(*features), features
    )


def auc_difference_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run DeLong's test for a significant difference between the two AUCs."""
    return discrimination.run_delong_test(Portfolio(spark, folder).cohort())


def bootstrap_auc_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for both AUCs and their difference."""
    return area_intervals(Portfolio(spark, folder).cohort())


def ks_statistic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's Kolmogorov-Smirnov statistic and the cutoff at which it occurs."""
    return cutoffs.compute_ks_statistic(Portfolio(spark, folder).cohort())


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts, precision and recall at every cutoff of each score."""
    return cutoffs.compute_precision_recall(Portfolio(spark, folder).cohort())


def decile_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's gains table of delinquencies captured by risk decile."""
    return cutoffs.compute_decile_gains(Portfolio(spark, folder).cohort())


def weight_of_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each score's weight of evidence per 20-point bin, and its information value."""
    return cutoffs.compute_weight_of_evidence(Portfolio(spark, folder).cohort())


def score_band_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the FICO-to-VS4 band migration matrix, with the delinquency risk in each cell."""
    return cutoffs.build_band_matrix(Portfolio(spark, folder).cohort())


def swap_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the swap-in and swap-out sets from switching scores at equal approval rates."""
    return cutoffs.compute_swap_sets(Portfolio(spark, folder).cohort())


def divergence_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare both scores against observed outcomes where the scores diverge."""
    return cutoffs.compute_divergence_outcomes(Portfolio(spark, folder).cohort())
