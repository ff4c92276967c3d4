"""Join the loan tape to its scores and report on unmatched rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import months_delinquent
from scoreduel.functions.statistics import ratio, total
from scoreduel.operators.frames import named, union_all
from scoreduel.operators.skew import KeyProfile, balanced_join, weighted_join
from scoreduel.schemas import FICO, LOAN_ID, RATE, UPB, VS4

PREVIEW_COLUMNS = (LOAN_ID, RATE, UPB, VS4, "vs4_current_method")


def merge_scores(
    tape: DataFrame, scores: DataFrame, profiles: Sequence[KeyProfile] | None = None
) -> DataFrame:
    """Inner join the tape and scores on loan ID, giving one row per matching pair. Null IDs never match."""
    return balanced_join(tape, scores, LOAN_ID, profiles)


def weighted_merge(
    tape: DataFrame,
    scores: DataFrame,
    columns: Sequence[str],
    profiles: Sequence[KeyProfile] | None = None,
) -> DataFrame:
    """Return the loan ID and ``columns`` of the joined rows, weighted by ``copies``."""
    tape, scores = (
        df.select(
            LOAN_ID,
            *(name for name in df.columns if name in columns and name != LOAN_ID),
        )
        for df in (tape, scores)
    )
    return weighted_join(tape, scores, LOAN_ID, profiles)


def count_per_loan(
    tape: DataFrame,
    scores: DataFrame,
    tape_predicates: Mapping[str, Column] | None = None,
    score_predicates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count ``tape_rows``, ``score_rows`` and the rows matching each named predicate, per loan ID.

    Null IDs form one group. Join statistics can be derived from these counts without running the join,
    which avoids fan-out on duplicate keys.
    """
    tape_predicates = {"tape_rows": F.lit(True), **(tape_predicates or {})}
    score_predicates = {"score_rows": F.lit(True), **(score_predicates or {})}
    combined = union_all(
        [
            tape.select(LOAN_ID, *named(tape_predicates)),
            scores.select(LOAN_ID, *named(score_predicates)),
        ]
    )
    return combined.groupBy(LOAN_ID).agg(
        *(
            F.count_if(name).alias(name)
            for name in (*tape_predicates, *score_predicates)
        )
    )


def is_matched() -> Column:
    """Return whether a :func:`count_per_loan` row has a non-null loan ID present on both sides of the join."""
    return (
        F.col(LOAN_ID).isNotNull()
        & (F.col("tape_rows") > 0)
        & (F.col("score_rows") > 0)
    )


def match_rate(tape: DataFrame, scores: DataFrame) -> DataFrame:
    """Return row counts before and after the join, and the percentage of tape rows with a matching score row.

    ``match_rate`` is measured after the inner join, so it is 0 for an empty result and 100 otherwise.
    Use ``coverage_rate`` for monitoring.
    """
    counts = count_per_loan(tape, scores).agg(
        total("tape_rows").alias("tape_rows"),
        total("score_rows").alias("score_rows"),
        total(F.col("tape_rows") * F.col("score_rows"), is_matched()).alias(
            "merged_rows"
        ),
        total("tape_rows", is_matched()).alias("matched_tape_rows"),
    )
    return counts.withColumns(
        {
            "match_rate": F.when(F.col("merged_rows") > 0, 100.0).otherwise(0.0),
            "coverage_rate": F.coalesce(
                100 * ratio("matched_tape_rows", "tape_rows"), F.lit(0.0)
            ),
        }
    )


def find_unmatched_loans(tape: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the loan IDs dropped by the join, with their source table and row count in that table."""
    unmatched = count_per_loan(tape, scores).filter(~is_matched())
    source_counts = unmatched.withColumnsRenamed(
        {"tape_rows": "tape", "score_rows": "scores"}
    )
    by_source = source_counts.unpivot(
        LOAN_ID, ["tape", "scores"], "found_in", "row_count"
    )
    return by_source.filter(F.col("row_count") > 0).select(
        "found_in", LOAN_ID, "row_count"
    )


def compute_exclusion_bias(tape: DataFrame, scores: DataFrame) -> DataFrame:
    """Compute tape delinquency rates by score coverage, to show whether unscored loans are riskier."""
    count_columns = ("loan_count", "known_count", "delinquent_count")
    outcomes = dict(
        zip(
            count_columns,
            (F.lit(True), F.col("months").isNotNull(), F.col("months") > 0),
        )
    )
    fico_coverage = {"with": F.col(FICO).isNotNull(), "without": F.col(FICO).isNull()}
    per_loan = count_per_loan(
        tape.withColumn("months", months_delinquent()),
        scores.dropna(subset=[LOAN_ID, VS4]),
        {
            f"{name}_{suffix}": outcomes[name] & predicate
            for suffix, predicate in fico_coverage.items()
            for name in count_columns
        },
    )

    def build_coverage_struct(suffix: str, vs4_label: str, no_vs4_label: str) -> Column:
        coverage = (
            F.when(F.col("score_rows") > 0, vs4_label)
            .otherwise(no_vs4_label)
            .alias("score_cover")
        )
        return F.struct(
            coverage, *(F.col(f"{name}_{suffix}").alias(name) for name in count_columns)
        )

    coverage_structs = F.array(
        build_coverage_struct("with", "both", "fico_only"),
        build_coverage_struct("without", "vs4_only", "neither"),
    )
    by_coverage = per_loan.select(F.inline(coverage_structs)).groupBy("score_cover")
    return (
        by_coverage.agg(*(F.sum(name).alias(name) for name in count_columns))
        .filter(F.col("loan_count") > 0)
        .select(
            "score_cover",
            "loan_count",
            ratio("loan_count", F.sum("loan_count").over(Window.partitionBy())).alias(
                "tape_share"
            ),
            "known_count",
            "delinquent_count",
            ratio("delinquent_count", "known_count").alias("delinquency_rate"),
        )
    )


def preview(merged: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the joined rows with the lowest loan IDs, as a deterministic preview of both sides of the join."""
    columns = [name for name in PREVIEW_COLUMNS if name in merged.columns]
    return merged.select(*columns).orderBy(*columns).limit(num_rows)


def preview_merge(tape: DataFrame, scores: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a :func:`preview` of the join without materializing it, reading only the preview columns."""
    projections = (
        df.select([name for name in PREVIEW_COLUMNS if name in df.columns])
        for df in (tape, scores)
    )
    return preview(merge_scores(*projections), num_rows)
