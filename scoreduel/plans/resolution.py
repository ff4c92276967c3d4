"""Deduplicate a portfolio to the latest record per loan, keeping an audit trail of discarded rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.operators.frames import get_max_row_per_key, union_all
from scoreduel.operators.skew import expand_copies, lookup_rows_by_key
from scoreduel.plans.load import require_count
from scoreduel.schemas import (
    COPIES,
    FICO,
    LOAN_ID,
    PERIOD,
    POOL,
    QUARTER,
    STATUS,
    UPB,
    VS4,
)
from scoreduel.sources.parquet import replace_folder
from scoreduel.workspace import run_concurrently, scratch_scope, scratch_table

# For each loan, keep the first row when ordered by these columns descending, nulls last.
TAPE_PRECEDENCE = (PERIOD, "reported_at", STATUS, FICO, UPB, POOL)
SCORE_PRECEDENCE = ("scored_at", VS4, QUARTER)


@scratch_scope()
def resolve_loans(tape: DataFrame, scores: DataFrame, output_folder: str) -> DataFrame:
    """Join each loan's latest tape and score rows, adding its input row counts as ``tape_rows`` and ``score_rows``.

    Overwrites ``loans``, ``tape_set_aside`` and ``scores_set_aside`` in ``output_folder``, and returns ``loans``.
    The other two hold every discarded row in full, with the ``reason`` "superseded", "unmatched" or "no_identifier".
    Retained and discarded row counts are reconciled against each input.
    """
    spark = tape.sparkSession

    def deduplicate(
        df: DataFrame, precedence: tuple[str, ...], count_column: str
    ) -> DataFrame:
        rows_with_id = df.filter(F.col(LOAN_ID).isNotNull())
        latest_rows = get_max_row_per_key(
            rows_with_id, [LOAN_ID], precedence, F.count("*").alias(count_column)
        )
        return scratch_table(
            latest_rows.select(*df.columns, count_column), "winning-rows"
        )

    dedup_args = [
        (tape, TAPE_PRECEDENCE, "tape_rows"),
        (scores, SCORE_PRECEDENCE, "score_rows"),
    ]
    latest_tape, latest_scores = run_concurrently(
        spark, [partial(deduplicate, *args) for args in dedup_args]
    )
    loans = replace_folder(
        latest_tape.join(latest_scores, LOAN_ID), f"{output_folder}/loans"
    )
    retained_count = loans.count()

    def write_discarded_and_reconcile(
        name: str, df: DataFrame, latest_rows: DataFrame, count_column: str
    ) -> None:
        discarded = replace_folder(
            _set_aside(df, latest_rows, count_column, loans),
            f"{output_folder}/{name}_set_aside",
        )
        require_count(
            f"The resolved {name}", retained_count + discarded.count(), df.count()
        )

    reconcile_args = [
        ("tape", tape, latest_tape, "tape_rows"),
        ("scores", scores, latest_scores, "score_rows"),
    ]
    run_concurrently(
        spark,
        [partial(write_discarded_and_reconcile, *args) for args in reconcile_args],
    )
    return loans


def _set_aside(
    df: DataFrame, latest_rows: DataFrame, count_column: str, loans: DataFrame
) -> DataFrame:
    """Return the input rows not retained in ``loans``. Only duplicated and unmatched loans are looked up again."""
    row_struct = F.struct(*df.columns)
    flagged = latest_rows.join(
        loans.select(LOAN_ID, F.lit(True).alias("matched")), LOAN_ID, "left"
    )
    affected_loans = flagged.filter(
        F.col("matched").isNull() | (F.col(count_column) > 1)
    )
    affected_loans = scratch_table(
        affected_loans.select(
            LOAN_ID, F.when(F.col("matched"), row_struct).alias("kept")
        ),
        "troubled",
    )

    reason = (
        F.when(F.col("kept").isNull(), "unmatched")
        .otherwise("superseded")
        .alias("reason")
    )
    versions = lookup_rows_by_key(df, affected_loans, LOAN_ID).groupBy(
        *df.columns, reason
    )
    discarded_count = F.count("*") - F.max(
        row_struct.eqNullSafe(F.col("kept")).cast("int")
    )
    discarded = scratch_table(
        versions.agg(discarded_count.alias(COPIES)).filter(F.col(COPIES) > 0),
        "spare-versions",
    )
    null_id_rows = df.filter(F.col(LOAN_ID).isNull()).withColumn(
        "reason", F.lit("no_identifier")
    )
    return union_all([expand_copies(discarded).drop("copy"), null_id_rows])
