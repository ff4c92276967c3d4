"""Queries on score distributions and agreement between the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.functions.loans import score_difference
from scoreduel.operators import agreement, distributions, pools, segments
from scoreduel.operators.comparison import DIVERGENCE_VIEW, SUMMARY_VIEW
from scoreduel.plans.comparison_table import publish_live_view
from scoreduel.schemas import ALL_SCORES, FICO, QUARTER, RATE, UPB, VS4
from scoreduel.sources.parquet import replace_folder
from scoreduel.sources.portfolio import Portfolio
from scoreduel.workspace import new_folder


def credit_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the score gap by acquisition quarter and register the result as a catalog view."""
    return publish_live_view(Portfolio(spark, folder), SUMMARY_VIEW)


def score_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each valid loan by score divergence and register the result as a catalog view."""
    return publish_live_view(Portfolio(spark, folder), DIVERGENCE_VIEW)


def score_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the range, mean and dispersion of all six scores, overall and by class."""
    return distributions.compute_score_moments(
        Portfolio(spark, folder).cohort(*ALL_SCORES)
    )


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 40-bin FICO histograms for current and delinquent loans."""
    return distributions.score_histogram(Portfolio(spark, folder).cohort())


def score_density(spark: SparkSession, folder: str) -> DataFrame:
    """Count loans per score pair."""
    return distributions.score_density(Portfolio(spark, folder).cohort())


def score_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stability index of each quarter's score distribution against the whole portfolio."""
    return distributions.compute_stability_index(Portfolio(spark, folder).valid_loans())


def approx_quarter_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quarterly percentiles of the score gap, balance and interest rate."""
    measures = {
        "score_difference": score_difference(),
        UPB: F.col(UPB),
        RATE: F.col(RATE),
    }
    return distributions.approximate_percentiles(
        Portfolio(spark, folder).valid_loans(), QUARTER, measures
    )


def score_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and dispersion of both scores and their Pearson correlation, without fitting a model."""
    return agreement.score_correlation(Portfolio(spark, folder).cohort())


def rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rank correlation between the two scores."""
    return agreement.compute_rank_correlation(Portfolio(spark, folder).cohort())


def variant_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compare FICO and the five VS4 variants pairwise, to assess whether two bureaus can substitute for three."""
    return agreement.compute_pairwise_agreement(
        Portfolio(spark, folder).weighted_merge(*ALL_SCORES)
    )


def score_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map each FICO value to the VS4 value at the same percentile, for converting cutoffs."""
    return agreement.score_crosswalk(Portfolio(spark, folder).weighted_merge(FICO, VS4))


def quarter_gap_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the score gap trend over calendar quarters."""
    return agreement.compute_quarterly_gap_trend(Portfolio(spark, folder).valid_loans())


def risk_flag_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the score gap by high LTV, high DTI and loan purpose, with all subtotals."""
    return segments.risk_flag_cube(Portfolio(spark, folder).valid_loans())


def divergent_segment_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the combinations of loan attributes with the greatest score divergence."""
    return segments.find_divergent_segments(Portfolio(spark, folder).valid_loans())


def top_divergent_per_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten loans with the greatest score divergence in each pool."""
    return pools.find_most_divergent_loans(Portfolio(spark, folder).valid_loans())


def pool_percentile_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each loan's percentile rank within its pool for each score."""
    return pools.compute_percentile_ranks(Portfolio(spark, folder).valid_loans())


def approx_distinct_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct loan counts per pool and for the whole tape from persisted, mergeable sketches."""
    sketches = pools.build_loan_sketches(Portfolio(spark, folder).tape)
    return pools.estimate_distinct_loans(
        replace_folder(sketches, new_folder(spark, "pool-sketches"))
    )
