"""Cohort sampling, train/test splits, and model fitting and validation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.models import challenger, grading, logistic, multivariate, validation
from scoreduel.models.conversion import conversion_lines
from scoreduel.operators import sampling
from scoreduel.operators.cohort import (
    COHORT_COLUMNS,
    build_cohort,
    build_limited_cohort,
)
from scoreduel.operators.merge import merge_scores
from scoreduel.plans.analysis import run_analysis, run_challenger
from scoreduel.schemas import (
    COPIES,
    DTI,
    FICO,
    LABEL,
    LOAN_ID,
    LTV,
    POOL,
    QUARTER,
    RATE,
    VS4,
)
from scoreduel.sources.portfolio import Portfolio
from scoreduel.workspace import new_folder


def compare_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a logistic delinquency model for each score and compare their holdout AUCs."""
    return run_analysis(
        Portfolio(spark, folder).cohort(), new_folder(spark, "analysis")
    )


def limit_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100,000 cohort rows with the lowest loan IDs as a quick, deterministic preview."""
    portfolio = Portfolio(spark, folder)
    limited_df = build_limited_cohort(build_cohort, [portfolio.tape, portfolio.scores])
    return limited_df.select(
        F.inline(F.array_repeat(F.struct(*COHORT_COLUMNS), F.col(COPIES).cast("int")))
    )


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted 10% sample of the cohort, stratified by quarter and label."""
    cohort = (
        Portfolio(spark, folder)
        .cohort(QUARTER)
        .select(LOAN_ID, QUARTER, LABEL, FICO, VS4, COPIES)
    )
    return sampling.stratified_sample(cohort, [QUARTER, LABEL]).drop(COPIES)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the cohort 70/30, preserving exact class proportions."""
    cohort = Portfolio(spark, folder).cohort().select(*COHORT_COLUMNS, COPIES)
    return sampling.stratified_split(cohort).rows.drop(COPIES)


def fit_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each score's logistic model on the full cohort and return the coefficients."""
    return logistic.fit_scores(Portfolio(spark, folder).cohort())


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort loan's split assignment and both predicted probabilities, for auditing the comparison."""
    return validation.predict_holdout(Portfolio(spark, folder).cohort())


def score_with_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save both models, then reload them to score every merged row."""
    portfolio = Portfolio(spark, folder)
    models_folder = new_folder(spark, "models")
    logistic.save_models(
        spark, logistic.fit_score_models(portfolio.cohort()), models_folder
    )
    merged_df = merge_scores(
        portfolio.tape.select(LOAN_ID, FICO), portfolio.scores.select(LOAN_ID, VS4)
    )
    return logistic.with_probabilities(
        merged_df, logistic.load_models(spark, models_folder)
    )


def calibration_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted and observed delinquency in each score band."""
    return validation.calibration_by_band(Portfolio(spark, folder).cohort())


def cross_validated_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both scores' AUCs with stratified five-fold cross-validation."""
    return validation.cross_validate(Portfolio(spark, folder).cohort())


def out_of_time_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Train models on quarters before 2022 and evaluate them on each later quarter."""
    return validation.validate_out_of_time(Portfolio(spark, folder).cohort(QUARTER))


def models_per_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both scores' models separately for each pool."""
    return validation.fit_models_per_pool(Portfolio(spark, folder).cohort(POOL))


def combined_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a model that uses both scores with the single-score models."""
    return multivariate.combined_score_models(Portfolio(spark, folder).cohort())


def risk_factor_models(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each score's incremental value after controlling for LTV, DTI, interest rate and risk flags."""
    return multivariate.risk_factor_models(
        Portfolio(spark, folder).cohort(LTV, DTI, RATE)
    )


def nonlinear_challenger(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout probabilities from one random forest per score, and save and log their AUCs."""
    return run_challenger(
        Portfolio(spark, folder).cohort(*challenger.FEATURE_COLUMNS),
        new_folder(spark, "challenger"),
    )


def score_conversion_line(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ordinary and robust linear regressions that convert FICO to VS4."""
    return conversion_lines(Portfolio(spark, folder).weighted_merge(FICO, VS4))


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a monotonically non-increasing mapping from score value to delinquency probability."""
    return grading.fit_isotonic_rates(Portfolio(spark, folder).cohort())


def optimal_score_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five risk grades that best separate the classes for each score."""
    return grading.find_optimal_bands(Portfolio(spark, folder).cohort())
