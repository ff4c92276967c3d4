"""Exact ROC curves and AUC, computed from counts per score value. A lower score always means higher risk.

Window functions here run over distinct score values, a few hundred per group, and never over individual loans.
Use :func:`compute_continuous_auc` for scores whose cardinality approaches the number of loans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.statistics import as_wide_integer, ratio, total
from scoreduel.operators.cohort import loan_count, count_by_score
from scoreduel.schemas import COMPARED_SCORES


def with_running_totals(
    counts: DataFrame, by: Sequence[str] = ("score_name",)
) -> DataFrame:
    """Add per-class loan counts at or below each score (``*_upto``) and for the whole group (``*_total``)."""
    running_window = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "bad_upto": F.sum("bad").over(running_window),
            "good_upto": F.sum("good").over(running_window),
            "bad_total": F.sum("bad").over(group_window),
            "good_total": F.sum("good").over(group_window),
        }
    )


def cumulative_loan_count() -> Column:
    """Return the number of loans at or below a row's score. Requires :func:`with_running_totals`."""
    return F.col("bad_upto") + F.col("good_upto")


def total_loan_count() -> Column:
    """Return the number of loans in a row's group. Requires :func:`with_running_totals`."""
    return F.col("bad_total") + F.col("good_total")


def has_both_classes() -> Column:
    """Return whether a row's group has both delinquent and current loans. Requires :func:`with_running_totals`."""
    return (F.col("bad_total") > 0) & (F.col("good_total") > 0)


def compute_auc(
    counts: DataFrame, by: Sequence[str] = ("score_name",), *extra_aggs: Column
) -> DataFrame:
    """Compute ``bad``, ``good``, ``auc`` (null if either class is missing) and any ``extra_aggs`` per group.

    ``points`` is the exact AUC numerator: 2 for each concordant delinquent-current pair and 1
    for each tie.
    """
    return _with_auc(_merge_ranges(_to_single_value_ranges(counts), by, *extra_aggs))


def compute_continuous_auc(
    counts: DataFrame, by: Sequence[str], range_width: float
) -> DataFrame:
    """Compute AUC like :func:`compute_auc`, for a score with too many distinct values to sort in one task.

    Pairs are first counted in parallel within ranges of ``range_width``, and then across ranges. The
    result is exact for any width.
    """
    binned = _to_single_value_ranges(counts).withColumn(
        "range", F.floor(F.col("score") / range_width)
    )
    ranges = _merge_ranges(binned, [*by, "range"]).withColumnRenamed("range", "score")
    return _with_auc(_merge_ranges(ranges, by))


def compare_cohort_auc(cohort: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the AUC of both scores, with one row per group; see :func:`compare_auc_from_counts`."""
    return compare_auc_from_counts(count_by_score(cohort, by), by)


def compare_auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's size, ``fico_auc``, ``vs4_auc`` and ``winner``, determined from the exact numerators."""
    pivot_aggs = [
        F.max(F.when(F.col("score_name") == score, F.col(measure))).alias(
            f"{prefix}_{measure}"
        )
        for prefix, score in COMPARED_SCORES.items()
        for measure in ("auc", "points")
    ]
    groups = compute_auc(counts, [*by, "score_name"]).groupBy(*by)
    pivoted = groups.agg(
        F.max(loan_count()).alias("loan_count"),
        F.max("bad").alias("delinquent_count"),
        *pivot_aggs,
    )
    points_diff = F.when(
        F.col("fico_auc").isNotNull(), F.col("vs4_points") - F.col("fico_points")
    )
    winner = (
        F.when(points_diff > 0, "vs4")
        .when(points_diff < 0, "fico")
        .when(points_diff == 0, "tie")
    )
    return pivoted.select(
        *by,
        "loan_count",
        "delinquent_count",
        "fico_auc",
        "vs4_auc",
        winner.alias("winner"),
    )


def roc_curves(counts: DataFrame) -> DataFrame:
    """Return the points of each score's ROC curve, starting at the origin.

    A cutoff with the same class counts as the next one is collinear with its neighbors and is dropped.
    """
    score_window = Window.partitionBy("score_name").orderBy("score")
    step = F.struct("bad", "good")
    is_vertex = (F.row_number().over(score_window) == 1) | ~step.eqNullSafe(
        F.lead(step).over(score_window)
    )
    vertices = (
        with_running_totals(counts)
        .withColumn("bends", is_vertex)
        .filter(F.col("bends") & has_both_classes())
        .withColumn("point_no", F.row_number().over(score_window))
    )
    point_schema = "struct<point_no: int, cutoff: {}, fpr: double, tpr: double>".format(
        dict(counts.dtypes)["score"]
    )
    rates = ratio("good_upto", "good_total"), ratio("bad_upto", "bad_total")
    point = F.struct("point_no", "score", *rates).cast(point_schema)
    origin = F.struct(F.lit(0), F.lit(None), F.lit(0), F.lit(0)).cast(point_schema)
    points = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return vertices.select("score_name", F.inline(points))


def join_score_lookup(
    df: DataFrame,
    score_lookup: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Inner join a lookup keyed by score value on both scores, adding ``columns`` as ``fico_*`` and ``vs4_*``."""
    for prefix, score in COMPARED_SCORES.items():
        value_columns = [
            F.col(column).alias(f"{prefix}_{column}") for column in columns
        ]
        lookup = score_lookup.filter(F.col("score_name") == score)
        df = df.join(
            lookup.select(*by, F.col("score").alias(score), *value_columns),
            [*by, score],
        )
    return df


def _to_single_value_ranges(counts: DataFrame) -> DataFrame:
    return counts.withColumn("points", as_wide_integer("bad") * as_wide_integer("good"))


def _merge_ranges(
    ranges: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge disjoint score ranges, summing their ``points`` and adding those for concordant pairs across ranges."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bad_below = F.coalesce(F.sum("bad").over(preceding_window), F.lit(0))
    with_points = ranges.withColumn(
        "points",
        F.col("points") + 2 * as_wide_integer(bad_below) * as_wide_integer("good"),
    )
    return with_points.groupBy(*by).agg(
        *(total(name).alias(name) for name in ("bad", "good", "points")), *extra_aggs
    )


def _with_auc(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "auc", ratio("points", 2 * as_wide_integer("bad") * as_wide_integer("good"))
    )
