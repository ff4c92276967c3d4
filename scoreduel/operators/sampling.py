"""Random splits, folds and samples with exact counts per stratum.

Loans with the same scores and class are indistinguishable to a model fitted on the scores. A split is therefore
first computed on the counts per score pair, which is sufficient for training and evaluation. It is applied to
individual loans only when row-level output is needed.

In that case every row gets a ``draw``: a hash of the seed, the row's values and, for duplicates, the copy index.
Sampling k of n rows means taking the k smallest draws. Small strata are sorted in full. Because draws are
uniform, the k-th draw of a large stratum lies in a narrow band around k/n, and only the few rows in that band
need sorting (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.errors import ClassTooSmallError
from scoreduel.functions.statistics import total, integer_divide
from scoreduel.operators.cohort import to_labelled_rows, loan_count, count_by_score_pair
from scoreduel.operators.skew import broadcast_if_small, expand_copies
from scoreduel.operators.tiles import SEED, sample_by_tile
from scoreduel.schemas import COPIES, FICO, LABEL, VS4
from scoreduel.workspace import checkpoint, scratch_table

TRAIN_PERCENT = 70

# Band half-width in units of 1/sqrt(n). The k-th draw falls outside it with probability 2 exp(-2 * 5^2) < 1e-21.
_BAND_HALF_WIDTH = 5
_MAX_SORTED_ROWS = 20_000


class Split(NamedTuple):
    """A train/test split: one row per copy with its ``split_name``, and the corresponding score-pair counts."""

    rows: DataFrame
    counts: DataFrame


def split_counts(
    cohort: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Return score-pair counts per ``split_name`` ("train" or "test"), stratified by class."""

    def get_split_sizes(bad: int, good: int) -> list[list[int]]:
        quotas = training_quotas(bad, good, train_percent)
        return [[quota, size - quota] for size, quota in zip((bad, good), quotas)]

    counts = _partition_pair_counts(cohort, get_split_sizes, 2, seed)
    return counts.withColumn(
        "split_name", F.when(F.col("part") == 0, "train").otherwise("test")
    ).drop("part")


def fold_counts(cohort: DataFrame, num_folds: int = 5, seed: int = SEED) -> DataFrame:
    """Return score-pair counts per zero-based ``fold``. Classes are split evenly; remainders go to the first folds."""

    def get_fold_sizes(*class_sizes: int) -> list[list[int]]:
        return [
            [(size + num_folds - 1 - fold) // num_folds for fold in range(num_folds)]
            for size in class_sizes
        ]

    return _partition_pair_counts(
        cohort, get_fold_sizes, num_folds, seed
    ).withColumnRenamed("part", "fold")


def stratified_split(
    cohort: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Split:
    """Assign the cohort's rows to train and test sets according to :func:`split_counts`."""
    rows = _expand_with_random_draws(cohort, seed)
    strata = (FICO, VS4, LABEL)
    counts = split_counts(rows, train_percent, seed)
    by_stratum = to_labelled_rows(counts).groupBy(*strata)
    quotas = by_stratum.agg(
        F.sum(COPIES).alias("size"),
        total(COPIES, F.col("split_name") == "train").alias("quota"),
    )
    split_name = F.when(F.col("chosen"), "train").otherwise("test")
    return Split(
        _mark_sampled_rows(rows, strata, quotas).select(
            *cohort.columns, split_name.alias("split_name")
        ),
        counts,
    )


def stratified_sample(
    cohort: DataFrame,
    strata: Sequence[str],
    downsample_factor: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Sample one in ``downsample_factor`` rows per stratum, rounded up, with an inverse-probability ``sample_weight``."""
    rows = _expand_with_random_draws(cohort, seed)
    size = F.count("*")
    quota = integer_divide(size + downsample_factor - 1, F.lit(downsample_factor))
    flagged = _mark_sampled_rows(
        rows,
        strata,
        rows.groupBy(*strata).agg(size.alias("size"), quota.alias("quota")),
    )
    return flagged.where("chosen").select(
        *cohort.columns, (F.col("size") / F.col("quota")).alias("sample_weight")
    )


def training_quotas(bad: int, good: int, train_percent: int) -> tuple[int, int]:
    """Return each class's training row count by the largest remainder method. Ties go to the ``good`` class."""
    train_size = (bad + good) * train_percent // 100
    quotient, remainder = divmod(train_size * bad, bad + good)
    bad_quota = quotient + (2 * remainder > bad + good)
    return bad_quota, train_size - bad_quota


def deal(
    rng: np.random.Generator, counts: np.ndarray, sizes: Sequence[int]
) -> np.ndarray:
    """Randomly allocate grouped loan counts to parts of the given sizes, returning a (groups, parts) matrix.

    Each iteration selects every candidate loan with probability 0.5. If the selection fits in the part it is
    assigned; otherwise it becomes the new candidate set. Unlike NumPy's hypergeometric sampling, this is not
    limited to a billion loans.
    """
    allocation = np.zeros((len(counts), len(sizes)), np.int64)
    for part, capacity in enumerate(sizes):
        candidates = counts - allocation.sum(axis=1)
        while capacity:
            selected = rng.binomial(candidates, 0.5)
            if selected.sum() > capacity:
                candidates = selected
            else:
                allocation[:, part] += selected
                candidates = candidates - selected
                capacity = capacity - selected.sum()
    return allocation


def _partition_pair_counts(
    cohort: DataFrame,
    get_part_sizes: Callable[[int, int], list[list[int]]],
    min_class_size: int,
    seed: int,
) -> DataFrame:
    """Return checkpointed score-pair counts per ``part``. ``get_part_sizes`` gives the sizes for bad and good loans."""

    def allocate_across_tiles(
        rng: np.random.Generator, tile_counts: np.ndarray
    ) -> np.ndarray:
        bad, good = tile_counts.sum(axis=0).tolist()
        if min(bad, good) < min_class_size:
            raise ClassTooSmallError(
                f"Need {min_class_size} loans of each class, found {bad} delinquent and {good} current"
            )
        return np.stack(
            [
                deal(rng, *class_args)
                for class_args in zip(tile_counts.T, get_part_sizes(bad, good))
            ],
            axis=1,
        )

    def allocate_within_tile(
        rng: np.random.Generator, tile: pd.DataFrame, quotas: np.ndarray
    ) -> pd.DataFrame:
        bad, good = (
            deal(rng, tile[name].to_numpy(), sizes)
            for name, sizes in zip(("bad", "good"), quotas)
        )
        scores = tile[[FICO, VS4]]
        return pd.concat(
            scores.assign(part=n, bad=bad[:, n], good=good[:, n])
            for n in range(bad.shape[1])
        )

    schema = f"{FICO} int, {VS4} int, part int, bad bigint, good bigint"
    return checkpoint(
        sample_by_tile(
            checkpoint(count_by_score_pair(cohort)),
            allocate_across_tiles,
            allocate_within_tile,
            schema,
            seed,
        ).where(loan_count() > 0)
    )


def _expand_with_random_draws(cohort: DataFrame, seed: int) -> DataFrame:
    """Expand the cohort to one row per copy and add a pseudorandom ``draw`` column."""
    columns = [name for name in cohort.columns if name != COPIES]
    distinct_rows = scratch_table(
        cohort.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)), "distinct-rows"
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    draw = F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns), "copy")
    return expand_copies(distinct_rows).select(
        *columns, F.lit(1).cast("bigint").alias(COPIES), draw.alias("draw")
    )


def _mark_sampled_rows(
    rows: DataFrame, strata: Sequence[str], quotas: DataFrame
) -> DataFrame:
    """Flag as ``chosen`` the ``quota`` rows with the smallest draws among the ``size`` rows of each stratum."""
    quotas = checkpoint(quotas)
    is_large = F.col("size") > _MAX_SORTED_ROWS
    ((stratum_count, large_count),) = quotas.agg(
        F.count("*"), F.count_if(is_large)
    ).collect()

    def join_on_strata(per_stratum: DataFrame) -> DataFrame:
        key_aliases = {name: f"_{name}" for name in strata}
        join_conditions = [
            F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
        ]
        lookup = broadcast_if_small(
            per_stratum.withColumnsRenamed(key_aliases), stratum_count
        )
        return rows.join(lookup, join_conditions).drop(*key_aliases.values())

    draw_rank = F.row_number().over(Window.partitionBy(*strata).orderBy("draw"))
    small_strata_rows = join_on_strata(quotas.where(~is_large)).withColumn(
        "chosen", draw_rank <= F.col("quota")
    )
    if not large_count:
        return small_strata_rows
    thresholds = checkpoint(
        _compute_draw_thresholds(join_on_strata(quotas.where(is_large)), strata)
    )
    within_threshold = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False))
    return small_strata_rows.unionByName(
        join_on_strata(thresholds)
        .withColumn("chosen", within_threshold)
        .drop("last_draw")
    )


def _compute_draw_thresholds(rows: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return the ``quota``-th smallest draw per stratum, or null if the quota is 0."""
    # Rows outside the band only need counting, so they are aggregated into one row on each side of it.
    offset = F.col("draw") / 2.0**64 + 0.5 - F.col("quota") / F.col("size")
    in_band = F.abs(offset) <= _BAND_HALF_WIDTH / F.sqrt("size")
    side = F.when(in_band, 0).otherwise(F.signum(offset))
    band_draw = F.when(in_band, F.col("draw"))
    draw_counts = rows.groupBy(
        *strata, "size", "quota", side.alias("side"), band_draw.alias("band_draw")
    ).count()

    preceding_count = F.sum("count").over(
        Window.partitionBy(*strata).orderBy("side", "band_draw")
    ) - F.col("count")
    chosen_draws = draw_counts.withColumn(
        "chosen_draw", F.when(preceding_count < F.col("quota"), F.col("band_draw"))
    )
    return chosen_draws.groupBy(*strata, "size", "quota").agg(
        F.max("chosen_draw").alias("last_draw")
    )
