"""Analysis jobs that produce the comparison report, fitted models and chart data from a cohort."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from scoreduel.models.challenger import (
    predict_with_challengers,
    compute_prediction_aucs,
)
from scoreduel.models.logistic import save_models
from scoreduel.models.validation import HoldoutStudy
from scoreduel.operators.distributions import score_density, score_histogram
from scoreduel.operators.tiles import SEED
from scoreduel.sources.parquet import replace_folder
from scoreduel.workspace import run_concurrently, scratch_scope

log = logging.getLogger(__name__)


@scratch_scope()
def run_analysis(cohort: DataFrame, output_folder: str, seed: int = SEED) -> DataFrame:
    """Compare the scores on a single 70/30 train/test split and return the one-row report.

    Overwrites ``report``, ``models``, ``score_density``, ``fico_histogram`` and ``roc_curves`` in
    ``output_folder``.
    """
    spark = cohort.sparkSession
    study = HoldoutStudy.fit(cohort, seed)
    tables = {
        "report": study.report(),
        "score_density": score_density(study.pairs),
        "fico_histogram": score_histogram(study.pairs),
        "roc_curves": study.roc_curves(),
    }
    writes = [
        partial(replace_folder, df, f"{output_folder}/{name}")
        for name, df in tables.items()
    ]
    report, *_ = run_concurrently(
        spark,
        [*writes, partial(save_models, spark, study.models, f"{output_folder}/models")],
    )
    return report


@scratch_scope()
def run_challenger(
    cohort: DataFrame, output_folder: str, seed: int = SEED
) -> DataFrame:
    """Train a random forest per score and return the holdout predictions.

    Overwrites ``predictions`` and ``roc_areas`` in ``output_folder``.
    """
    predictions = replace_folder(
        predict_with_challengers(cohort, seed), f"{output_folder}/predictions"
    )
    aucs = replace_folder(
        compute_prediction_aucs(predictions), f"{output_folder}/roc_areas"
    )
    log.info("Held-out ROC areas of the forests: %s", dict(aucs.collect()))
    return predictions
