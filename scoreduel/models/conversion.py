"""Linear regression models that convert FICO to VS4."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.errors import ConvergenceError
from scoreduel.functions.loans import MEDIUM_DIVERGENCE
from scoreduel.functions.statistics import total, weighted_mean
from scoreduel.operators.frames import create_dataframe
from scoreduel.schemas import COPIES, FICO, VS4
from scoreduel.workspace import checkpoint, scratch_scope

_LINE_SCHEMA = "loss_name string, pair_count bigint, slope double, intercept double, mean_loss double"
_MAX_PASSES = 200
_MIN_DAMPING = 1e-6


@scratch_scope()
def conversion_lines(
    merged: DataFrame, huber_delta: float = MEDIUM_DIVERGENCE
) -> DataFrame:
    """Fit least-squares and Huber regression lines to the weighted rows that have both scores.

    Huber loss is linear for residuals beyond ``huber_delta``, which makes the fit robust to placeholder
    scores. MLlib's Huber regression is not used because it estimates this threshold and cannot hold it fixed.
    """
    complete = merged.filter(F.col(FICO).isNotNull() & F.col(VS4).isNotNull())
    pairs = checkpoint(complete.groupBy(FICO, VS4).agg(F.sum(COPIES).alias(COPIES)))
    ((count, fico_mean, has_variance),) = pairs.agg(
        total(COPIES), weighted_mean(FICO, COPIES), F.min(FICO) < F.max(FICO)
    ).collect()

    fits = dict.fromkeys(("squared", "huber"), (None, None, None))
    if has_variance:
        centred = pairs.select(
            (F.col(FICO) - fico_mean).alias("x"), F.col(VS4).alias("y"), COPIES
        )
        coefs = np.zeros(2)
        for name, delta in zip(fits, (math.inf, huber_delta)):
            coefs, loss = _minimise_loss(centred, delta, coefs)
            intercept, slope = coefs.tolist()
            fits[name] = (slope, intercept - slope * fico_mean, loss / count)
    rows = [(name, count, *fit) for name, fit in fits.items()]
    return create_dataframe(merged.sparkSession, rows, _LINE_SCHEMA)


@dataclass(frozen=True)
class _LossEvaluation:
    """The loss and its derivatives at a given intercept and slope.

    ``pull`` is the negative gradient, ``near`` is the Hessian from the inliers, and ``far`` is the
    reweighted least-squares curvature from the outliers.
    """

    loss: float
    pull: np.ndarray
    near: np.ndarray
    far: np.ndarray


def _minimise_loss(
    centred: DataFrame, delta: float, coefs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the Huber loss starting from ``coefs``, with one aggregation per iteration.

    Without damping this is Newton's method, which converges in a few passes. With full damping it is
    iteratively reweighted least squares (IRLS), which is slower but guaranteed to reduce the loss.
    """
    current = _evaluate_loss(centred, delta, coefs)
    damping = _MIN_DAMPING
    for _ in range(_MAX_PASSES):
        step = np.linalg.solve(current.near + damping * current.far, current.pull)
        if step @ current.pull <= 1e-18 * (1 + current.loss):
            return coefs, current.loss
        trial = _evaluate_loss(centred, delta, coefs + step)
        if trial.loss <= current.loss * (1 + 1e-14):
            coefs = coefs + step
            current = trial
            damping = max(damping / 10, _MIN_DAMPING)
        elif damping < 1:
            damping = min(damping * 100, 1)
        elif step @ current.pull <= 1e-12 * (1 + current.loss):
            # Any remaining improvement is within the floating-point error of the loss.
            return coefs, current.loss
        else:
            break
    raise ConvergenceError(
        "The search for a conversion line stopped short of the least loss"
    )


def _evaluate_loss(
    centred: DataFrame, delta: float, coefs: np.ndarray
) -> _LossEvaluation:
    intercept, slope = coefs.tolist()
    x = F.col("x")
    residual = F.col("residual")
    copies = F.col(COPIES)
    clipped_residual = F.greatest(F.least(residual, F.lit(delta)), F.lit(-delta))
    is_inlier = clipped_residual == residual
    weights = F.when(is_inlier, copies), F.when(
        ~is_inlier, copies * clipped_residual / residual
    )
    ((loss, *sums),) = (
        centred.withColumn("residual", F.col("y") - intercept - slope * x)
        .agg(
            F.sum(copies * clipped_residual * (residual - clipped_residual / 2)),
            F.sum(copies * clipped_residual),
            F.sum(copies * clipped_residual * x),
            *(
                total(weight * term)
                for weight in weights
                for term in (1.0, x, x, x * x)
            ),
        )
        .collect()
    )
    return _LossEvaluation(loss, np.array(sums[:2]), *np.reshape(sums[2:], (2, 2, 2)))
