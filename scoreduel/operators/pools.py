"""Mortgage pool analytics. Pool sizes can be heavily skewed, so no pool is shuffled whole to a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import score_difference
from scoreduel.functions.statistics import total
from scoreduel.operators.roc import join_score_lookup
from scoreduel.schemas import FICO, LOAN_ID, POOL, VS4
from scoreduel.workspace import scratch_table

# 2^14 registers: at most 16 KB per pool, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def find_most_divergent_loans(valid_loans: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` loans per pool by absolute score difference. Spark applies the limit before the shuffle."""
    rank_window = Window.partitionBy(POOL).orderBy(
        F.abs("score_difference").desc(), LOAN_ID
    )
    return (
        _select_pooled_loans(valid_loans)
        .withColumn("score_difference", score_difference())
        .select(
            POOL,
            F.row_number().over(rank_window).alias("place"),
            LOAN_ID,
            FICO,
            VS4,
            "score_difference",
        )
        .filter(F.col("place") <= top_n)
    )


def compute_percentile_ranks(valid_loans: DataFrame) -> DataFrame:
    """Compute each loan's mid-rank percentile within its pool for both scores.

    Ranks are computed per pool and score value and joined back, which avoids sorting a pool's loans.
    """
    pooled_loans = scratch_table(_select_pooled_loans(valid_loans), "pooled-loans")
    by_score = pooled_loans.unpivot(POOL, [FICO, VS4], "score_name", "score")
    running_window = Window.partitionBy(POOL, "score_name").orderBy("score")
    pool_size = F.sum("count").over(
        running_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = (
        by_score.groupBy(POOL, "score_name", "score")
        .count()
        .withColumns(
            {
                "size": pool_size,
                "percentile": (F.sum("count").over(running_window) - F.col("count") / 2)
                / pool_size,
            }
        )
    )
    ranked_loans = join_score_lookup(
        pooled_loans, scratch_table(ranks, "pool-ranks"), ["size", "percentile"], [POOL]
    )
    return ranked_loans.select(
        LOAN_ID,
        POOL,
        F.col("fico_size").alias("pool_size"),
        "fico_percentile",
        "vs4_percentile",
    )


def build_loan_sketches(tape: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of the loan IDs for each pool."""
    sketch = F.hll_sketch_agg(LOAN_ID, SKETCH_PRECISION)
    return tape.groupBy(POOL).agg(
        F.count("*").alias("row_count"), sketch.alias("sketch")
    )


def estimate_distinct_loans(sketches: DataFrame) -> DataFrame:
    """Estimate distinct loans per pool and overall by merging the sketches of any number of deliveries."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    aggregates = total("row_count").alias("row_count"), estimate.alias("distinct_loans")
    per_pool = sketches.groupBy(F.lit("pool").alias("scope"), POOL).agg(*aggregates)
    return per_pool.unionByName(
        sketches.agg(F.lit("all").alias("scope"), *aggregates), allowMissingColumns=True
    )


def _select_pooled_loans(valid_loans: DataFrame) -> DataFrame:
    return valid_loans.select(LOAN_ID, POOL, FICO, VS4).dropna()
