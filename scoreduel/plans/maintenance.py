"""Persisted tables that are updated incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.operators.comparison import summary_of_counts
from scoreduel.operators.frames import union_all
from scoreduel.operators.history import (
    get_latest_status,
    get_latest_scores,
    get_status_upserts,
)
from scoreduel.operators.quality import (
    get_validated_columns,
    filter_unique_valid_rows,
    valid_loans,
)
from scoreduel.operators.skew import broadcast_if_small, lookup_rows_by_key
from scoreduel.schemas import COPIES, FICO, LOAN_ID, PERIOD, QUARTER, STATUS, VS4
from scoreduel.sources.keyed_table import KeyedTable
from scoreduel.workspace import scratch_scope, scratch_table

_SCORE_PAIR_KEYS = (QUARTER, FICO, VS4)


class QuarterSummary:
    """Quarterly summary of valid loans, persisted with the score pair counts it is derived from."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = KeyedTable(spark, folder, [QUARTER])
        self._counts = KeyedTable(spark, f"{folder}/counts", _SCORE_PAIR_KEYS)

    def rebuild(self, tape: DataFrame, scores: DataFrame) -> None:
        """Recompute and overwrite all quarters."""
        counts = self._counts.replace(
            valid_loans(tape, scores)
            .groupBy(*_SCORE_PAIR_KEYS)
            .agg(F.count("*").alias(COPIES))
        )
        self._store.replace(summary_of_counts(counts))

    def refresh(
        self, tape: DataFrame, scores: DataFrame, updates: DataFrame
    ) -> DataFrame:
        """Recompute the quarters that score updates move loans into or out of, and return those quarters.

        ``tape`` and ``scores`` must be the inputs of the last rebuild, and ``updates`` all score updates since. Only rescored
        loans are revalidated: they are subtracted from the stored counts at their old scores and added at their new ones.
        """
        latest_scores = scratch_table(
            get_latest_scores(updates).select(LOAN_ID, QUARTER, VS4), "newest-scores"
        )
        rescored_ids = latest_scores.select(LOAN_ID)
        old_scores = scratch_table(
            lookup_rows_by_key(
                scores.select(*latest_scores.columns), rescored_ids, LOAN_ID
            ),
            "replaced-scores",
        )
        affected_quarters = scratch_table(
            old_scores.unionByName(latest_scores).select(QUARTER).dropna().distinct(),
            "touched-quarters",
        )

        signed_scores = [
            filter_unique_valid_rows(df).withColumn(COPIES, F.lit(sign))
            for df, sign in ((old_scores, -1), (latest_scores, 1))
        ]
        tape_rows = lookup_rows_by_key(
            tape.select(LOAN_ID, *get_validated_columns(tape)), rescored_ids, LOAN_ID
        )
        deltas = (
            filter_unique_valid_rows(tape_rows)
            .join(union_all(signed_scores), LOAN_ID)
            .select(*_SCORE_PAIR_KEYS, COPIES)
        )
        stored_counts = self._counts.read().join(
            broadcast_if_small(affected_quarters, affected_quarters.count()), QUARTER
        )
        counts = (
            stored_counts.unionByName(deltas)
            .groupBy(*_SCORE_PAIR_KEYS)
            .agg(F.sum(COPIES).alias(COPIES))
        )
        summary = scratch_table(
            summary_of_counts(counts.filter(F.col(COPIES) > 0)), "refreshed-quarters"
        )
        self._store.upsert(
            summary, deleted_keys=affected_quarters.join(summary, QUARTER, "left_anti")
        )
        return affected_quarters

    def read(self) -> DataFrame:
        """Read the stored summary."""
        return self._store.read()


class LoanStatusTable:
    """Persisted table of each loan's latest delinquency status."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = KeyedTable(spark, folder, [LOAN_ID])

    def start_from(self, tape: DataFrame) -> None:
        """Initialise the table with each loan's latest status on the tape, replacing any existing rows."""
        self._store.replace(get_latest_status(tape))

    @scratch_scope()
    def merge(self, reports: DataFrame) -> None:
        """Upsert loan statuses. A late or replayed batch never overwrites newer data."""
        incoming = scratch_table(get_latest_status(reports), "incoming-statuses")
        existing = self._store.read(matching=incoming.select(LOAN_ID))
        self._store.upsert(get_status_upserts(incoming, existing))

    def catch_up(self, reports: DataFrame, num_batches: int = 3) -> None:
        """Merge a backlog in ``num_batches`` equal intervals of ``reported_at``, committing each separately."""
        reported_micros = F.unix_micros("reported_at")
        ((min_micros, max_micros),) = reports.agg(
            F.min(reported_micros), F.max(reported_micros)
        ).collect()
        if min_micros is None:
            return
        interval = (max_micros - min_micros) // num_batches + 1
        for start in range(min_micros, max_micros + 1, interval):
            bounds = (
                F.timestamp_micros(F.lit(micros))
                for micros in (start, start + interval - 1)
            )
            self.merge(reports.filter(F.col("reported_at").between(*bounds)))

    def read(self) -> DataFrame:
        """Read the stored statuses with their ``origin``: "tape" or "report"."""
        origin = F.when(F.col("is_report"), "report").otherwise("tape")
        return self._store.read().select(
            LOAN_ID, PERIOD, STATUS, origin.alias("origin")
        )
