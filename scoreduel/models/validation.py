"""Evaluation of single-score models: holdout, cross-validation, out-of-time, calibration by band and per-pool fits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreduel.functions.loans import is_calendar_quarter, score_band
from scoreduel.functions.statistics import mean_log_loss, ratio, sigmoid
from scoreduel.models.logistic import (
    LogisticModel,
    fit_per_group,
    fit_score_models,
    with_log_odds,
    with_probabilities,
)
from scoreduel.operators.agreement import score_correlation
from scoreduel.operators.cohort import (
    COHORT_COLUMNS,
    count_outcomes,
    loan_count,
    count_by_score,
)
from scoreduel.operators.frames import union_all
from scoreduel.operators.roc import compute_auc, roc_curves, compare_auc_from_counts
from scoreduel.operators.sampling import fold_counts, split_counts, stratified_split
from scoreduel.operators.tiles import SEED
from scoreduel.schemas import COPIES, POOL, QUARTER
from scoreduel.workspace import checkpoint


@dataclass(frozen=True)
class HoldoutStudy:
    """Both score models, fitted on the same training split, and the score-pair counts of the train and test splits."""

    pairs: DataFrame
    models: Mapping[str, LogisticModel]

    @classmethod
    def fit(cls, cohort: DataFrame, seed: int = SEED) -> "HoldoutStudy":
        """Split the cohort 70/30 and fit the models. This is the only scan of the loan-level data."""
        pairs = split_counts(cohort, seed=seed)
        return cls(pairs, fit_score_models(_filter_split(pairs, "train")))

    def report(self) -> DataFrame:
        """Return one row with score statistics for the whole cohort and AUCs for the test split."""
        test_metrics = compare_auc_from_counts(self._test_counts(), []).select(
            F.col("loan_count").alias("test_rows"),
            F.col("delinquent_count").alias("test_delinquent"),
            "fico_auc",
            "vs4_auc",
        )
        metrics = union_all([score_correlation(self.pairs), test_metrics])
        return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))

    def roc_curves(self) -> DataFrame:
        """Return both models' ROC curves on the test split, flagging loans with probability >= ``threshold``."""
        curves = roc_curves(self._test_counts())
        return curves.withColumn("cutoff", sigmoid(-F.col("cutoff"))).withColumnRenamed(
            "cutoff", "threshold"
        )

    def _test_counts(self) -> DataFrame:
        counts = with_log_odds(
            count_by_score(_filter_split(self.pairs, "test")), self.models
        )
        return _count_by_prediction(counts, ["score_name"])


def predict_holdout(cohort: DataFrame, seed: int = SEED) -> DataFrame:
    """Return every cohort row with its split name and the probabilities from models fitted on the training split."""
    split = stratified_split(cohort.select(*COHORT_COLUMNS, COPIES), seed=seed)
    return with_probabilities(
        split.rows.drop(COPIES), fit_score_models(_filter_split(split.counts, "train"))
    )


def cross_validate(
    cohort: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Compute each score's AUC on each stratified fold, using a model fitted on the remaining folds."""
    counts = count_by_score(fold_counts(cohort, num_folds, seed), ["fold"])
    keys = ["score_name", "fold"]

    other_folds = F.explode(
        F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    )
    train_counts = count_outcomes(
        counts.withColumn("fold", other_folds), *keys, "score"
    )
    models = fit_per_group(train_counts, keys).select(*keys, "slope", "intercept")

    log_odds = F.col("intercept") + F.col("slope") * F.col("score")
    predictions = counts.join(models, keys).withColumn("log_odds", log_odds)
    return compute_auc(_count_by_prediction(predictions, keys), keys).select(
        *keys,
        loan_count().alias("test_rows"),
        F.col("bad").alias("test_delinquent"),
        "auc"
    )


def validate_out_of_time(
    cohort: DataFrame, first_test_quarter: str = "2022Q1"
) -> DataFrame:
    """Fit both models on quarters before ``first_test_quarter`` and evaluate them on that and each later quarter."""
    counts = checkpoint(count_by_score(cohort.filter(is_calendar_quarter()), [QUARTER]))
    is_test = F.col(QUARTER) >= first_test_quarter
    models = fit_score_models(counts.filter(~is_test))

    keys = ["score_name", QUARTER]
    log_odds = -F.col("score")
    test_counts = _count_by_prediction(
        with_log_odds(counts.filter(is_test), models), keys
    )
    quarterly_metrics = compute_auc(
        test_counts,
        keys,
        _mean_over_loans(sigmoid(log_odds)).alias("mean_probability"),
        mean_log_loss(log_odds, "bad", "good").alias("log_loss"),
    )
    count_columns = loan_count().alias("loan_count"), F.col("bad").alias(
        "delinquent_count"
    )
    return quarterly_metrics.select(
        *keys, *count_columns, "mean_probability", "log_loss", "auc"
    )


def calibration_by_band(cohort: DataFrame) -> DataFrame:
    """Compute observed and predicted delinquency rates and the Brier score for each band of each score."""
    counts = checkpoint(count_by_score(cohort))
    probability = sigmoid(F.col("log_odds"))
    squared_errors = (
        F.col("bad") * (1 - probability) ** 2 + F.col("good") * probability**2
    )
    return (
        with_log_odds(counts, fit_score_models(counts))
        .groupBy("score_name", score_band("score").alias("band"))
        .agg(
            F.sum(loan_count()).alias("loan_count"),
            ratio(F.sum("bad"), F.sum(loan_count())).alias("observed_rate"),
            _mean_over_loans(probability).alias("mean_probability"),
            ratio(F.sum(squared_errors), F.sum(loan_count())).alias("brier_score"),
        )
    )


def fit_models_per_pool(cohort: DataFrame, min_class_size: int = 5) -> DataFrame:
    """Fit both score models for every pool. Pools with too few loans in either class get null fit columns."""
    counts = count_by_score(cohort.filter(F.col(POOL).isNotNull()), [POOL])
    count_columns = loan_count().alias("loan_count"), F.col("bad").alias(
        "delinquent_count"
    )
    fits = fit_per_group(counts, [POOL, "score_name"], min_class_size)
    return fits.select(
        POOL, "score_name", *count_columns, "slope", "intercept", "log_loss"
    )


def _count_by_prediction(
    predictions: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Count outcomes per prediction, using negated ``log_odds`` as the ``score`` that the ROC operators rank."""
    return count_outcomes(predictions, *group_keys, (-F.col("log_odds")).alias("score"))


def _filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col("split_name") == split_name)


def _mean_over_loans(value: Column) -> Column:
    return ratio(F.sum(loan_count() * value), F.sum(loan_count()))
