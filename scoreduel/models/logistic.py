"""Logistic regression models of delinquency.

Every model minimises the total log-loss plus an L2 penalty of half the sum of its squared slopes. Features are
not scaled and the intercept is not penalised.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from scoreduel.errors import ClassTooSmallError, ConvergenceError
from scoreduel.functions.statistics import sigmoid
from scoreduel.operators.cohort import loan_count, count_by_score
from scoreduel.operators.frames import create_dataframe, named
from scoreduel.schemas import FICO, COMPARED_SCORES, VS4
from scoreduel.sources.parquet import replace_folder

_MODEL_SCHEMA = "model_name string, intercept double, slopes map<string, double>"
_FIT_FIELDS = ("slope", "intercept", "log_loss")
_SCORE_FIT_SCHEMA = "score_name string, train_rows bigint, slope double, intercept double, log_loss double"
_MAX_STEPS = 500
_GRADIENT_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one slope per feature. Predictions are column expressions that work in batch and streaming."""

    intercept: float
    slopes: Mapping[str, float]

    def log_odds(self, **overrides: Column) -> Column:
        """Return the log-odds of delinquency, reading each feature from its named column unless overridden."""
        terms = (
            slope * overrides.get(name, F.col(name))
            for name, slope in self.slopes.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Return the probability of delinquency, or null if any feature is null."""
        return sigmoid(self.log_odds())


def fit_per_group(
    counts: DataFrame, group_keys: Sequence[str], min_class_size: int = 1
) -> DataFrame:
    """Fit a single-score model per group and return ``bad``, ``good``, slope, intercept and log-loss.

    Counts per score value are sufficient statistics, so a group's size is bounded by the number of distinct
    scores regardless of its loan count, and each task fits a whole batch of groups at once. The fit columns
    are null for groups with fewer than ``min_class_size`` loans in either class.
    """
    fit_udf = F.arrow_udf(
        _fit_batch, ", ".join(f"{name} double" for name in _FIT_FIELDS)
    )
    count_struct = F.struct(
        *(F.col(name).cast("double").alias(name) for name in ("score", "bad", "good"))
    )
    groups = counts.groupBy(*group_keys).agg(
        F.sum("bad").alias("bad"),
        F.sum("good").alias("good"),
        F.collect_list(count_struct).alias("cells"),
    )
    eligible_counts = F.when(
        F.least("bad", "good") >= min_class_size, F.sort_array("cells")
    )
    return groups.withColumn("fit", fit_udf(eligible_counts)).select(
        *group_keys, "bad", "good", "fit.*"
    )


def fit_scores(cohort: DataFrame, scores: Sequence[str] = (FICO, VS4)) -> DataFrame:
    """Eagerly fit one model per score and return its ``train_rows``, coefficients and mean log-loss."""
    return create_dataframe(
        cohort.sparkSession, _collect_score_fits(cohort, scores), _SCORE_FIT_SCHEMA
    )


def fit_score_models(
    cohort: DataFrame, scores: Sequence[str] = (FICO, VS4)
) -> dict[str, LogisticModel]:
    """Fit one model per score and return the models keyed by score column name."""
    fits = _collect_score_fits(cohort, scores)
    return {
        fit.score_name: LogisticModel(fit.intercept, {fit.score_name: fit.slope})
        for fit in fits
    }


def fit_model(counts: DataFrame, features: Sequence[str]) -> LogisticModel:
    """Fit a model with any number of features on materialised counts of ``bad`` and ``good`` loans.

    Uses Newton's method with step halving and one aggregation per iteration. Unlike a quasi-Newton solver, it is
    robust to features on very different scales. Raises :class:`ConvergenceError` if the gradient does not
    converge to zero.
    """
    medians = (F.percentile_approx(name, 0.5, 100) for name in features)
    ((bad, good, *centres),) = counts.agg(
        F.sum("bad"), F.sum("good"), *medians
    ).collect()
    if not (bad and good):
        raise ClassTooSmallError("A model needs both current and delinquent loans")
    inputs = {
        f"x{n}": F.col(name).cast("double") - centre
        for n, (name, centre) in enumerate(zip(features, centres), 1)
    }
    centred = counts.select("bad", "good", F.lit(1.0).alias("x0"), *named(inputs))

    weights = np.array([math.log(bad / good), *[0.0] * len(features)])
    objective, step, converged = _evaluate_objective(centred, weights)
    for _ in range(_MAX_STEPS):
        if converged:
            intercept, *slopes = (weights + step).tolist()
            return LogisticModel(
                intercept - float(np.dot(slopes, centres)), dict(zip(features, slopes))
            )
        trial = _evaluate_objective(centred, weights + step)
        if trial[0] <= objective * (1 + _ROUNDING_TOLERANCE):
            weights, (objective, step, converged) = weights + step, trial
        else:
            step = step / 2
    raise ConvergenceError(
        f"The model of {', '.join(features)} did not converge in {_MAX_STEPS} steps"
    )


def assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the unscaled ``features`` vector column that MLlib expects."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def with_probabilities(
    rows: DataFrame, models: Mapping[str, LogisticModel]
) -> DataFrame:
    """Add ``fico_probability`` and ``vs4_probability``, skipping any score that is missing from ``models``."""
    models_by_prefix = {
        prefix: models[score]
        for prefix, score in COMPARED_SCORES.items()
        if score in models
    }
    return rows.withColumns(
        {
            f"{prefix}_probability": model.probability()
            for prefix, model in models_by_prefix.items()
        }
    )


def with_log_odds(counts: DataFrame, models: Mapping[str, LogisticModel]) -> DataFrame:
    """Add a ``log_odds`` column to score counts, using the model for each row's ``score_name``."""
    cases = (
        F.when(F.col("score_name") == score, model.log_odds(**{score: F.col("score")}))
        for score, model in models.items()
    )
    return counts.withColumn("log_odds", F.coalesce(*cases))


def save_models(
    spark: SparkSession, models: Mapping[str, LogisticModel], path: str
) -> None:
    """Save the models as a table of coefficients, overwriting any existing models."""
    rows = [
        (name, model.intercept, dict(model.slopes)) for name, model in models.items()
    ]
    replace_folder(create_dataframe(spark, rows, _MODEL_SCHEMA), path)


def load_models(spark: SparkSession, path: str) -> dict[str, LogisticModel]:
    """Load the models written by :func:`save_models` with no loss of precision."""
    rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
    return {name: LogisticModel(intercept, slopes) for name, intercept, slopes in rows}


def _collect_score_fits(cohort: DataFrame, scores: Sequence[str]) -> list[Row]:
    fits = fit_per_group(count_by_score(cohort, scores=scores), ["score_name"])
    rows = [
        row
        for row in fits.select("score_name", loan_count(), *_FIT_FIELDS).collect()
        if row.slope is not None
    ]
    if len(rows) < len(scores):
        raise ClassTooSmallError("A model needs both current and delinquent loans")
    return rows


def _evaluate_objective(
    centred: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, bool]:
    """Return the objective, the Newton step and a convergence flag at the given weights."""
    inputs = [f"x{n}" for n in range(len(weights))]
    upper_indices = np.triu_indices(len(weights))
    # Pass the weights as one array so that codegen does not inline them and compiles once for all iterations.
    terms = F.zip_with(F.array(*inputs), F.lit(weights), lambda x, weight: x * weight)
    scored = centred.withColumn(
        "z", F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    )
    probabilities = scored.selectExpr(
        "*", "1 / (1 + exp(-z)) AS p", "1 / (1 + exp(z)) AS q"
    )
    ((loss, *sums),) = probabilities.selectExpr(
        "sum((bad + good) * log1p(exp(-abs(z))) + if(z > 0, good * z, -bad * z))",
        *(f"sum((good * p - bad * q) * {x})" for x in inputs),
        *(f"sum((good * p + bad * q) * abs({x}))" for x in inputs),
        *(
            f"sum((bad + good) * p * q * {inputs[i]} * {inputs[j]})"
            for i, j in zip(*upper_indices)
        ),
    ).collect()

    loss_gradient, magnitude, curvatures = np.split(
        sums, [len(inputs), 2 * len(inputs)]
    )
    penalty_mask = np.arange(len(weights)) > 0
    gradient = loss_gradient + penalty_mask * weights
    hessian = np.diag(penalty_mask * 1.0)
    hessian[upper_indices] += curvatures
    scale = np.sqrt(hessian.diagonal() + _ROUNDING_TOLERANCE)
    scaled_hessian = (hessian + np.triu(hessian, 1).T) / np.outer(scale, scale)
    step = -np.linalg.lstsq(scaled_hessian, gradient / scale)[0] / scale
    return (
        loss + weights[1:] @ weights[1:] / 2,
        step,
        bool(_has_converged(gradient, magnitude).all()),
    )


def _has_converged(gradient: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Check whether the gradient is negligible relative to ``size``, the summed magnitude of its terms."""
    return np.abs(gradient) <= _GRADIENT_TOLERANCE * (1 + size)


def _fit_batch(groups: pa.Array) -> pa.Array:
    is_valid = groups.is_valid().to_numpy(zero_copy_only=False)
    fits = np.zeros((len(_FIT_FIELDS), len(groups)))
    if is_valid.any():
        valid_groups = groups.drop_null()
        score, bad, good = (
            column.to_numpy() for column in valid_groups.flatten().flatten()
        )
        fits[:, is_valid] = _fit_newton(
            valid_groups.value_parent_indices().to_numpy(), score, bad, good
        )
    return pa.StructArray.from_arrays(list(fits), _FIT_FIELDS, mask=pa.array(~is_valid))


def _fit_newton(
    group_ids: np.ndarray, score: np.ndarray, bad: np.ndarray, good: np.ndarray
) -> np.ndarray:
    """Return each group's slope, intercept and mean log-loss, using Newton's method with step halving."""

    def sum_by_group(values: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, values)

    loan_counts = sum_by_group(bad + good)
    group_lengths = np.bincount(group_ids)
    centre = score[np.cumsum(group_lengths) - 1 - group_lengths // 2]
    x = score - centre[group_ids]

    def evaluate(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        intercept, slope = weights
        log_odds = intercept[group_ids] + slope[group_ids] * x
        bad_loss = np.logaddexp(0, -log_odds)
        good_loss = np.logaddexp(0, log_odds)
        p, q = np.exp(-bad_loss), np.exp(-good_loss)
        error = good * p - bad * q
        magnitude = good * p + bad * q
        curvature = (bad + good) * p * q
        # Centring on the curvature-weighted mean makes the Hessian diagonal, decoupling the intercept and slope steps.
        total_curvature = sum_by_group(curvature) + _ROUNDING_TOLERANCE
        x_mean = sum_by_group(curvature * x) / total_curvature
        dx = x - x_mean[group_ids]
        g0 = sum_by_group(error)
        g1 = sum_by_group(error * dx) + slope
        slope_step = -g1 / (sum_by_group(curvature * dx**2) + 1)
        converged = _has_converged(g0, sum_by_group(magnitude)) & _has_converged(
            g1, sum_by_group(magnitude * np.abs(dx))
        )
        objective = sum_by_group(bad * bad_loss + good * good_loss) + slope**2 / 2
        return (
            objective,
            np.array([-g0 / total_curvature - slope_step * x_mean, slope_step]),
            converged,
        )

    weights = np.array(
        [np.log(sum_by_group(bad) / sum_by_group(good)), np.zeros_like(loan_counts)]
    )
    objective, step, converged = evaluate(weights)
    for _ in range(_MAX_STEPS):
        if converged.all():
            intercept, slope = weights + step
            return np.array(
                [
                    slope,
                    intercept - slope * centre,
                    (objective - slope**2 / 2) / loan_counts,
                ]
            )
        trial_objective, trial_step, trial_converged = evaluate(weights + step)
        accepted = ~converged & (
            trial_objective <= objective * (1 + _ROUNDING_TOLERANCE)
        )
        weights = np.where(accepted, weights + step, weights)
        objective = np.where(accepted, trial_objective, objective)
        step = np.where(accepted, trial_step, np.where(converged, step, step / 2))
        converged |= accepted & trial_converged
    raise ConvergenceError(
        f"{np.sum(~converged)} one-score model(s) did not converge in {_MAX_STEPS} steps"
    )
