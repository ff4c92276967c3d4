"""Score divergence analysis by portfolio segment."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import (
    is_calendar_quarter,
    is_high_divergence,
    risk_flags,
    score_difference,
    segment_label,
    segment_attributes,
)
from scoreduel.functions.statistics import sum_amounts, ratio
from scoreduel.operators.frames import named, unpivot_columns
from scoreduel.schemas import QUARTER, UPB
from scoreduel.workspace import checkpoint


def risk_flag_cube(valid_loans: DataFrame) -> DataFrame:
    """Aggregate the score difference by high LTV, high DTI and loan purpose, with all subtotals.

    ``rolled_up`` is the grouping ID, with bit values 4, 2 and 1 for these dimensions, and distinguishes a
    subtotal from a null value. Loans are pre-aggregated so that the cube does not expand each one eight times.
    """
    dimensions = [*risk_flags(), "loan_purpose"]
    measures = _gap_aggregates() | {
        "gap_count": F.count(score_difference()),
        "upb_sum": F.sum(UPB),
    }
    base_totals = (
        valid_loans.withColumns(risk_flags()).groupBy(*dimensions).agg(*named(measures))
    )
    cube_measures = {
        "loan_count": F.sum("loan_count"),
        "avg_score_diff": ratio(F.sum("gap_sum"), F.sum("gap_count")),
        "high_divergence_count": F.sum("high_count"),
        "upb_total": sum_amounts("upb_sum"),
    }
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *named(cube_measures)
    )
    return cube.select("rolled_up", *dimensions, *cube_measures)


def find_divergent_segments(
    valid_loans: DataFrame,
    *,
    max_attributes: int = 3,
    min_loans: int = 30,
    min_z: float = 4.0,
    top: int | None = None,
) -> DataFrame:
    """Find segments where the scores diverge, searching all combinations of up to ``max_attributes`` attributes.

    There are three types of ``finding``, each returned in full unless ``top`` is set: "wide_gaps" segments have
    a greater high-divergence rate than other loans, while "vs4_lead" and "fico_lead" segments have a mean
    difference shifted toward that score. Segments are ranked by ``z_value``, the z-score against all other
    loans, which accounts for both segment size and effect size. Because thousands of segments are tested, only
    those reaching ``min_z`` are ``significant``. A combination is returned only if every attribute contributes,
    meaning that it also reaches ``min_z`` against the rest of each parent segment. Both groups in each
    comparison need at least ``min_loans`` loans.
    """
    totals = checkpoint(
        _segment_totals(valid_loans, max_attributes).filter(
            F.col("loan_count") >= min_loans
        )
    )
    conditions = F.col("conditions")
    mean_gap = ratio("gap_sum", "loan_count")
    high_share = ratio("high_count", "loan_count")

    # Compare each segment with its parents (one condition removed) and with the whole portfolio.
    parents = F.transform(
        conditions, lambda condition: F.array_remove(conditions, condition)
    )
    portfolio_parent = F.array(F.slice(conditions, 1, 0))
    parent_stats = totals.select(
        conditions.alias("parent"),
        F.col("loan_count").alias("parent_count"),
        high_share.alias("parent_share"),
        mean_gap.alias("parent_gap"),
        (ratio("squared_gap_sum", "loan_count") - mean_gap**2).alias("parent_variance"),
    )
    comparisons = (
        totals.filter(F.size(conditions) > 0)
        .withColumn("parent", F.explode(F.array_union(parents, portfolio_parent)))
        .join(parent_stats, "parent")
    )

    def compute_z_score(deviation: Column, variance: Column) -> Column:
        is_testable = (F.col("parent_count") - F.col("loan_count") >= min_loans) & (
            variance > 0
        )
        standard_error = F.sqrt(
            variance * (1 / F.col("loan_count") - 1 / F.col("parent_count"))
        )
        return F.when(is_testable, ratio(deviation, standard_error)).otherwise(0.0)

    base_rate = F.col("parent_share")
    gap_z = compute_z_score(mean_gap - F.col("parent_gap"), F.col("parent_variance"))
    z_scores = {
        "wide_gaps": compute_z_score(
            high_share - base_rate, base_rate * (1 - base_rate)
        ),
        "vs4_lead": gap_z,
        "fico_lead": -gap_z,
    }
    is_portfolio = F.size("parent") == 0
    segment_stats = (
        comparisons.select("*", unpivot_columns(z_scores, "finding", "z"))
        .groupBy("finding", *totals.columns)
        .agg(
            F.max(F.when(is_portfolio, F.col("z"))).alias("z_value"),
            F.bool_and(is_portfolio | (F.col("z") >= min_z)).alias("every_trait_adds"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("finding").orderBy(F.desc("z_value"), conditions)
    )
    report = segment_stats.filter(
        (F.col("z_value") > 0) & F.col("every_trait_adds")
    ).select(
        "finding",
        rank.alias("place"),
        F.array_join(conditions, " & ").alias("segment"),
        "loan_count",
        mean_gap.alias("avg_score_diff"),
        ratio("abs_gap_sum", "loan_count").alias("avg_abs_diff"),
        high_share.alias("high_divergence_share"),
        "z_value",
        (F.col("z_value") >= min_z).alias("significant"),
    )
    return (report if top is None else report.filter(F.col("place") <= top)).orderBy(
        "finding", "place"
    )


def _gap_aggregates() -> dict[str, Column]:
    gap = score_difference()
    return {
        "loan_count": F.count("*"),
        "gap_sum": F.sum(gap),
        "abs_gap_sum": F.sum(F.abs(gap)),
        "squared_gap_sum": F.sum(gap * gap),
        "high_count": F.count_if(is_high_divergence(gap)),
    }


def _segment_totals(valid_loans: DataFrame, max_attributes: int) -> DataFrame:
    """Aggregate score differences per list of ``attribute=VALUE`` conditions; an empty list is the whole portfolio."""
    attributes = segment_attributes() | {
        "acquisition_year": F.when(is_calendar_quarter(), F.col(QUARTER).substr(1, 4))
    }
    measures = _gap_aggregates()
    raw_totals = (
        valid_loans.filter(score_difference().isNotNull())
        .groupBy(*named(attributes))
        .agg(*named(measures))
    )
    base_totals = raw_totals.withColumns(
        {name: segment_label(F.col(name)) for name in attributes}
    )
    grouping_sets = [
        list(subset)
        for size in range(max_attributes + 1)
        for subset in combinations(attributes, size)
    ]
    totals = base_totals.groupingSets(grouping_sets, *attributes).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    conditions = F.array_compact(
        F.array(*(F.concat(F.lit(f"{name}="), name) for name in attributes))
    )
    return totals.select(conditions.alias("conditions"), *measures)
