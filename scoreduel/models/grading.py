"""Risk as a step function of the score: isotonic regression and optimal binning.

Spark aggregates the loans by score value, so the cost of fitting depends only on the number of distinct scores.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.functions.statistics import ratio
from scoreduel.operators.cohort import loan_count, count_by_score

_COUNTS_SCHEMA = "score_name string, score int, bad bigint, good bigint"


def fit_isotonic_rates(cohort: DataFrame) -> DataFrame:
    """Fit a least-squares delinquency rate per score value, constrained to be non-increasing in the score."""

    def fit_rates(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("score")
        return counts.assign(
            fitted_rate=_pool_adjacent_violators(
                counts["bad"].tolist(), counts["good"].tolist()
            )
        )

    grouped = count_by_score(cohort).groupBy("score_name")
    return grouped.applyInPandas(
        fit_rates, f"{_COUNTS_SCHEMA}, fitted_rate double"
    ).select(
        "score_name",
        F.col("score").alias("score_value"),
        loan_count().alias("loan_count"),
        F.col("bad").alias("delinquent_count"),
        "fitted_rate",
    )


def find_optimal_bands(
    cohort: DataFrame, num_bands: int = 5, min_percent: int = 5
) -> DataFrame:
    """Split each score into the contiguous bands whose delinquency rates minimise squared error.

    Each band must contain at least ``min_percent`` of the loans; a score with no feasible split returns no rows.
    Ties are broken in favour of the lowest cut points.
    """

    def assign_bands(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("score")
        edges = _find_optimal_edges(
            counts["bad"].to_numpy(), counts["good"].to_numpy(), num_bands, min_percent
        )
        band_ids = [
            band
            for band, (start, end) in enumerate(pairwise(edges), 1)
            for _ in range(start, end)
        ]
        return counts.iloc[: len(band_ids)].assign(band=band_ids)

    banded = (
        count_by_score(cohort)
        .groupBy("score_name")
        .applyInPandas(assign_bands, f"{_COUNTS_SCHEMA}, band int")
    )
    return banded.groupBy("score_name", "band").agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum(loan_count()).alias("loan_count"),
        F.sum("bad").alias("delinquent_count"),
        ratio(F.sum("bad"), F.sum(loan_count())).alias("delinquency_rate"),
    )


def _pool_adjacent_violators(bad: list[int], good: list[int]) -> list[float]:
    """Return non-increasing rates by merging adjacent blocks while the higher-score block has the higher rate."""
    blocks: list[tuple[int, int, int]] = []
    for bad_count, good_count in zip(bad, good):
        size, width = bad_count + good_count, 1
        while blocks and bad_count * blocks[-1][1] > blocks[-1][0] * size:
            prev_bad_count, prev_size, prev_width = blocks.pop()
            bad_count, size, width = (
                bad_count + prev_bad_count,
                size + prev_size,
                width + prev_width,
            )
        blocks.append((bad_count, size, width))
    return [bad_count / size for bad_count, size, width in blocks for _ in range(width)]


def _find_optimal_edges(
    bad: np.ndarray, good: np.ndarray, num_bands: int, min_percent: int
) -> tuple[int, ...]:
    """Return each band's start index followed by the end index, or an empty tuple if no split is feasible.

    Minimising squared error is equivalent to maximising the sum of (delinquent^2 / size) over the bands, which
    is solved by dynamic programming from the highest score down. Candidates are prefiltered in floating point
    and then compared exactly as fractions.
    """
    end = len(bad)
    cum_bad, cum_size = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (bad, bad + good)
    )
    min_size = max(-(-cum_size[-1] * min_percent // 100), 1)

    # Maps each start index to (best gain, edges) for the bands placed so far.
    best: dict[int, tuple[Fraction, tuple[int, ...]]] = {end: (Fraction(0), (end,))}
    for _ in range(num_bands):
        prev_best, best = best, {}
        starts = np.array(sorted(prev_best), dtype=int)
        gains = np.array([float(prev_best[start][0]) for start in starts])
        for start in range(end):
            is_feasible = cum_size[starts] - cum_size[start] >= min_size
            if not is_feasible.any():
                break
            stops = starts[is_feasible]
            delinquent, size = (
                cum_bad[stops] - cum_bad[start],
                cum_size[stops] - cum_size[start],
            )
            approx_gains = delinquent.astype(float) ** 2 / size + gains[is_feasible]
            exact_gains = {
                stops[i]: Fraction(int(delinquent[i]) ** 2, int(size[i]))
                + prev_best[stops[i]][0]
                for i in np.flatnonzero(
                    approx_gains >= approx_gains.max() * (1 - 1e-12)
                )
            }
            stop = max(exact_gains, key=exact_gains.get)
            best[start] = (exact_gains[stop], (start, *prev_best[stop][1]))
    return best[0][1] if 0 in best else ()
