"""Bootstrap confidence intervals for ROC AUC, without materializing resampled loans.

Resampling n loans with replacement is a multinomial draw over the counts per score pair and class. Each tile
of the score grid is sampled separately, and the per-score counts are then combined in blocks of resamples.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.operators.cohort import count_by_score_pair
from scoreduel.operators.frames import unpivot_columns, union_all
from scoreduel.operators.roc import compare_cohort_auc
from scoreduel.operators.tiles import SEED, sample_by_tile
from scoreduel.schemas import FICO, COMPARED_SCORES, VS4
from scoreduel.workspace import checkpoint

_RESAMPLES_PER_BLOCK = 50


def area_intervals(
    cohort: DataFrame, resamples: int = 500, confidence: float = 0.95, seed: int = SEED
) -> DataFrame:
    """Compute both AUCs and their difference, each with a paired bootstrap percentile interval."""
    pair_counts = checkpoint(count_by_score_pair(cohort))
    blocks = _resample_counts(pair_counts, resamples, seed).groupBy("block")
    resampled_aucs = blocks.applyInPandas(
        _compute_block_aucs, "fico_auc double, vs4_auc double"
    )
    aucs = union_all(
        [
            resampled_aucs,
            compare_cohort_auc(pair_counts, []).withColumn("is_cohort", F.lit(True)),
        ]
    )

    fico, vs4 = F.col("fico_auc"), F.col("vs4_auc")
    statistics = unpivot_columns(
        {"fico_auc": fico, "vs4_auc": vs4, "gap": vs4 - fico}, "statistic", "value"
    )
    resampled_value = F.when(F.col("is_cohort").isNull(), F.col("value"))
    tail_prob = (1 - confidence) / 2
    return (
        aucs.select("is_cohort", statistics)
        .groupBy("statistic")
        .agg(
            F.max(F.when(F.col("is_cohort"), F.col("value"))).alias("estimate"),
            F.percentile(resampled_value, tail_prob).alias("lower_bound"),
            F.percentile(resampled_value, 1 - tail_prob).alias("upper_bound"),
        )
    )


def _resample_counts(pair_counts: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Draw ``bad`` and ``good`` counts per tile, block, score name and score, with one array element per resample."""

    def allocate_samples(
        rng: np.random.Generator, tile_counts: np.ndarray
    ) -> np.ndarray:
        sizes = tile_counts.sum(axis=1)
        return (
            rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples).T
            if len(sizes)
            else sizes
        )

    schema = (
        "block int, score_name string, score int, bad array<bigint>, good array<bigint>"
    )
    return sample_by_tile(pair_counts, allocate_samples, _resample_tile, schema, seed)


def _resample_tile(
    rng: np.random.Generator, tile: pd.DataFrame, sizes: np.ndarray
) -> pd.DataFrame:
    weights = np.concatenate([tile["bad"], tile["good"]])
    marginals = []
    for block in range(0, len(sizes), _RESAMPLES_PER_BLOCK):
        draws = rng.multinomial(
            sizes[block : block + _RESAMPLES_PER_BLOCK], weights / weights.sum()
        )
        for name in (FICO, VS4):
            scores, bad, good = _sum_per_score(
                tile[name].to_numpy(), *np.vsplit(draws.T, 2)
            )
            marginal = {
                "block": block,
                "score_name": name,
                "score": scores,
                "bad": list(bad),
                "good": list(good),
            }
            marginals.append(pd.DataFrame(marginal))
    return pd.concat(marginals)


def _compute_block_aucs(block: pd.DataFrame) -> pd.DataFrame:
    """Compute both AUCs for each resample in a block, skipping resamples that lack either class."""
    aucs = {}
    for prefix, name in COMPARED_SCORES.items():
        score_rows = block[block["score_name"] == name]
        counts = (
            np.stack(score_rows[outcome].tolist()).astype(float)
            for outcome in ("bad", "good")
        )
        _, bad, good = _sum_per_score(score_rows["score"].to_numpy(), *counts)
        u_stat = (good * (bad.cumsum(axis=0) - bad / 2)).sum(axis=0)
        num_pairs = bad.sum(axis=0) * good.sum(axis=0)
        aucs[f"{prefix}_auc"] = u_stat[num_pairs > 0] / num_pairs[num_pairs > 0]
    return pd.DataFrame(aucs)


def _sum_per_score(
    scores: np.ndarray, bad: np.ndarray, good: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct scores in ascending order, with the ``bad`` and ``good`` rows summed per score."""
    order = np.argsort(scores)
    unique_scores, group_starts = np.unique(scores[order], return_index=True)
    return (
        unique_scores,
        np.add.reduceat(bad[order], group_starts),
        np.add.reduceat(good[order], group_starts),
    )
