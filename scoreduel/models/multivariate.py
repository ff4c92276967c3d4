"""Incremental predictive value of each score over the other score or over the loan's risk factors."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.functions.loans import PERCENT_RANGE, risk_flags
from scoreduel.functions.statistics import mean_log_loss
from scoreduel.models.logistic import fit_model
from scoreduel.operators.cohort import (
    count_outcomes,
    loan_count,
    count_by_score_pair,
    with_outcomes,
)
from scoreduel.operators.frames import create_dataframe
from scoreduel.operators.roc import compute_continuous_auc
from scoreduel.schemas import DTI, FICO, LTV, RATE, VS4
from scoreduel.workspace import (
    checkpoint,
    run_concurrently,
    scratch_scope,
    scratch_table,
)

# Log-odds span a few units, so this yields a few thousand ranges to rank in parallel.
_RANGE_WIDTH = 2.0**-10

_SCHEMA = "model_name string, train_rows bigint, intercept double, slopes map<string, double>, log_loss double, auc double"


def compare_models(
    counts: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Fit a logistic model for each named feature set and evaluate it on its training data.

    ``counts`` holds ``bad`` and ``good`` loan counts. Every iteration of every fit scans it, so pass a
    materialised table.
    """

    def fit_and_evaluate(name: str, features: Sequence[str]) -> tuple:
        model = fit_model(counts, features)
        ((train_rows, log_loss),) = counts.agg(
            F.sum(loan_count()), mean_log_loss(model.log_odds(), "bad", "good")
        ).collect()
        scored = counts.withColumn("score", -model.log_odds())
        ((auc,),) = (
            compute_continuous_auc(count_outcomes(scored, "score"), [], _RANGE_WIDTH)
            .select("auc")
            .collect()
        )
        return name, train_rows, model.intercept, model.slopes, log_loss, auc

    spark = counts.sparkSession
    return create_dataframe(
        spark,
        run_concurrently(
            spark, [partial(fit_and_evaluate, *entry) for entry in feature_sets.items()]
        ),
        _SCHEMA,
    )


@scratch_scope()
def combined_score_models(cohort: DataFrame) -> DataFrame:
    """Compare single-score models with a combined model to show whether the scores complement each other."""
    feature_sets = {"fico": [FICO], "vs4": [VS4], "both": [FICO, VS4]}
    return compare_models(checkpoint(count_by_score_pair(cohort)), feature_sets).select(
        "model_name",
        "intercept",
        F.col("slopes")[FICO].alias("fico_slope"),
        F.col("slopes")[VS4].alias("vs4_slope"),
        "log_loss",
        "auc",
    )


@scratch_scope()
def risk_factor_models(cohort: DataFrame) -> DataFrame:
    """Compare a baseline model of LTV, DTI, rate and the risk flags with models that add each score."""
    factors = {name: F.col(name) for name in (LTV, DTI, RATE)} | risk_flags()
    has_valid_ratios = F.col(LTV).between(*PERCENT_RANGE) & F.col(DTI).between(
        *PERCENT_RANGE
    )
    valid_loans = with_outcomes(
        cohort.filter(has_valid_ratios & F.col(RATE).isNotNull())
    )
    factor_columns = [
        value.cast("double").alias(name) for name, value in factors.items()
    ]
    counts = scratch_table(
        valid_loans.select(*factor_columns, FICO, VS4, "bad", "good"), "risk-factors"
    )

    feature_sets = {
        "base": [*factors],
        "fico": [*factors, FICO],
        "vs4": [*factors, VS4],
    }
    return compare_models(counts, feature_sets).select(
        "model_name",
        "train_rows",
        F.coalesce(F.col("slopes")[FICO], F.col("slopes")[VS4]).alias("score_slope"),
        "log_loss",
        "auc",
    )
