"""Build and summarize the evaluation cohort: merged loans with both scores and a known status.

A cohort is a DataFrame of weighted rows with the loan ID, both scores, ``is_delinquent`` and ``copies``. It
is deliberately not validated: sentinel scores and duplicate loans are retained, as they are in the merged
table.

Most analyses first aggregate it into one of two summaries, whose size depends on the score range rather than
the number of loans. Both count delinquent loans as ``bad`` and current loans as ``good``. A summary can be
passed in place of the cohort as long as it has the required columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import delinquency_label, months_delinquent
from scoreduel.functions.statistics import total
from scoreduel.operators.frames import unpivot_columns
from scoreduel.operators.merge import weighted_merge
from scoreduel.operators.skew import profile_keys
from scoreduel.schemas import COPIES, FICO, LABEL, LOAN_ID, STATUS, VS4
from scoreduel.workspace import scratch_table, shuffle_partitions

COHORT_COLUMNS = (LOAN_ID, FICO, VS4, LABEL)

_MAX_TOP_ROWS = 100_000


def build_cohort(tape: DataFrame, scores: DataFrame, *extra: str) -> DataFrame:
    """Join a loan tape and its scores into a cohort, with ``extra`` columns from either. The status is numeric."""
    non_null_scores = scores.filter(F.col(VS4).isNotNull())
    key_profiles = profile_keys(LOAN_ID, tape, scores)
    return weighted_merge(
        label_tape(tape), non_null_scores, [FICO, VS4, LABEL, *extra], key_profiles
    )


def label_tape(tape: DataFrame) -> DataFrame:
    """Return the tape rows eligible for a cohort, with a numeric status and a delinquency label."""
    eligible = tape.withColumn(STATUS, months_delinquent()).filter(
        F.col(FICO).isNotNull() & F.col(STATUS).isNotNull()
    )
    return eligible.withColumn(LABEL, delinquency_label(F.col(STATUS)))


def cohort_of_merged(merged: DataFrame, *extra: str) -> DataFrame:
    """Build a cohort from already merged rows with a string or integer status.

    Requires no shuffle, and the null filters are pushed down to Parquet or JDBC scans.
    """
    months = (
        F.col(STATUS) if dict(merged.dtypes)[STATUS] == "int" else months_delinquent()
    )
    complete_rows = merged.filter(
        F.col(FICO).isNotNull() & F.col(VS4).isNotNull() & F.col(STATUS).isNotNull()
    )
    return (
        complete_rows.select(LOAN_ID, FICO, VS4, months.alias(STATUS), *extra)
        .filter(F.col(STATUS).isNotNull())
        .withColumns(
            {LABEL: delinquency_label(F.col(STATUS)), COPIES: F.lit(1).cast("bigint")}
        )
    )


def with_outcomes(cohort: DataFrame) -> DataFrame:
    """Add ``bad`` and ``good`` counts from each row's weight and label. Summaries are returned unchanged."""
    if "bad" in cohort.columns:
        return cohort
    bad = F.col(COPIES) * F.col(LABEL)
    return cohort.withColumns({"bad": bad, "good": F.col(COPIES) - bad})


def to_labelled_rows(summary: DataFrame) -> DataFrame:
    """Unpivot ``bad`` and ``good`` counts back into weighted, labelled rows."""
    unpivoted = summary.select(
        "*", unpivot_columns({1: F.col("bad"), 0: F.col("good")}, LABEL, COPIES)
    )
    return unpivoted.filter(F.col(COPIES) > 0).drop("bad", "good")


def loan_count() -> Column:
    """Return the number of loans represented by a summary row."""
    return F.col("bad") + F.col("good")


def count_outcomes(cohort: DataFrame, *by: Column | str) -> DataFrame:
    """Count ``bad`` and ``good`` loans per group, from a cohort or a finer-grained summary."""
    return (
        with_outcomes(cohort)
        .groupBy(*by)
        .agg(total("bad").alias("bad"), total("good").alias("good"))
    )


def count_by_score_pair(cohort: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``bad`` and ``good`` loans per group and score pair."""
    return count_outcomes(cohort, *by, FICO, VS4)


def count_by_score(
    cohort: DataFrame, by: Sequence[str] = (), scores: Sequence[str] = (FICO, VS4)
) -> DataFrame:
    """Count ``bad`` and ``good`` loans per group, ``score_name`` and non-null ``score``."""
    if "score_name" not in cohort.columns:
        cohort = with_outcomes(cohort).unpivot(
            [*by, "bad", "good"], list(scores), "score_name", "score"
        )
    return count_outcomes(
        cohort.filter(F.col("score").isNotNull()), *by, "score_name", "score"
    )


def build_limited_cohort(
    make_cohort: Callable[..., DataFrame],
    tables: Sequence[DataFrame],
    limit: int = 100_000,
) -> DataFrame:
    """Apply :func:`limit_cohort` to ``make_cohort(*tables)``, avoiding a full build where possible.

    Searches the first table for a loan ID upper bound that is verified to yield enough cohort rows, and filters
    every table by that bound before the join.
    """
    for upper_bound in _estimate_loan_number_bounds(tables[0], limit):
        bounded_cohort = make_cohort(
            *(table.filter(F.col(LOAN_ID) <= upper_bound) for table in tables)
        )
        ((cohort_size,),) = bounded_cohort.agg(total(COPIES)).collect()
        if cohort_size >= limit:
            return limit_cohort(bounded_cohort, limit)
    return limit_cohort(make_cohort(*tables), limit)


def limit_cohort(cohort: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` rows with the lowest loan IDs, counting each copy of a row toward the limit.

    Small limits use a single-task top-N. For larger limits, the cohort is range-partitioned and each partition is
    counted. Partitions that fit within the limit are kept whole, and only the boundary partition is sorted.
    """
    if limit <= _MAX_TOP_ROWS:
        return _truncate_copies(
            cohort.select(*COHORT_COLUMNS, COPIES)
            .orderBy(*COHORT_COLUMNS)
            .limit(limit),
            limit,
        )
    deduplicated = cohort.groupBy(*COHORT_COLUMNS).agg(F.sum(COPIES).alias(COPIES))
    partitioned = deduplicated.repartitionByRange(
        shuffle_partitions(cohort.sparkSession), *COHORT_COLUMNS
    )
    staged = scratch_table(
        partitioned.withColumn("range", F.spark_partition_id()), "cohort-ranges"
    )
    remaining = limit
    for partition_id, partition_size in sorted(
        staged.groupBy("range").agg(F.sum(COPIES)).collect()
    ):
        if partition_size > remaining:
            boundary_rows = _truncate_copies(
                staged.filter(F.col("range") == partition_id), remaining
            )
            return (
                staged.filter(F.col("range") < partition_id)
                .unionByName(boundary_rows)
                .drop("range")
            )
        remaining -= partition_size
    return staged.drop("range")


def _truncate_copies(df: DataFrame, limit: int) -> DataFrame:
    preceding_window = Window.orderBy(*COHORT_COLUMNS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining = limit - F.coalesce(F.sum(COPIES).over(preceding_window), F.lit(0))
    return df.withColumn(COPIES, F.least(F.col(COPIES), remaining)).filter(
        F.col(COPIES) > 0
    )


def _estimate_loan_number_bounds(tape: DataFrame, limit: int) -> list[int]:
    """Return ascending loan ID upper bounds that each cover roughly ``2 * limit`` tape rows or more."""
    row_count = tape.count()
    fractions = [
        fraction
        for fraction in (0.0001, 0.001, 0.01, 0.05, 0.25)
        if fraction * row_count >= 2 * limit
    ]
    if not fractions:
        return []
    ((bounds,),) = tape.agg(F.percentile_approx(LOAN_ID, fractions, 20_000)).collect()
    return bounds or []
