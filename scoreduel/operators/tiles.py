"""Random sampling from a cohort using only its counts per score pair.

Sampling has two stages. First the loans are allocated to 64 tiles of the score plane; then each tile, in
parallel, distributes its allocation over its score pairs. The result has the same distribution as sampling
individual loans, and depends only on the counts and the seed, not on input order, partitioning or task retries.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.operators.cohort import count_outcomes
from scoreduel.schemas import FICO, VS4

SEED = 42

# Eight tiles of 2^7 points per axis cover the score range; out-of-range values wrap around.
_TILE_BITS = 7
_TILES_PER_AXIS = 8


def sample_by_tile(
    pair_counts: DataFrame,
    allocate_fn: Callable[[np.random.Generator, np.ndarray], Sequence[np.ndarray]],
    sample_fn: Callable[[np.random.Generator, pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
    seed: int,
) -> DataFrame:
    """Run two-stage sampling on materialised score pair counts.

    ``allocate_fn`` takes a row of (bad, good) counts per tile and returns an allocation per tile. ``sample_fn``
    takes one tile's score pairs and its allocation, and returns rows matching ``schema``.
    """
    tile_row, tile_column = (
        F.pmod(F.shiftright(score, _TILE_BITS), F.lit(_TILES_PER_AXIS))
        for score in (FICO, VS4)
    )
    tiled = pair_counts.withColumn("tile", tile_row * _TILES_PER_AXIS + tile_column)
    totals = np.array(
        sorted(count_outcomes(tiled, "tile").collect()), np.int64
    ).reshape(-1, 3)
    allocations = dict(
        zip(
            totals[:, 0].tolist(),
            allocate_fn(np.random.default_rng(seed), totals[:, 1:]),
        )
    )

    def sample_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile_id = int(tile["tile"].iloc[0])
        return sample_fn(
            np.random.default_rng([seed, 1, tile_id]),
            tile.sort_values([FICO, VS4]),
            allocations[tile_id],
        )

    # Tiles are small but compute-intensive, so fix the partition count rather than leave it to adaptive query execution.
    return (
        tiled.repartition(_TILES_PER_AXIS, "tile")
        .groupBy("tile")
        .applyInPandas(sample_tile, schema)
    )
