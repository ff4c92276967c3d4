"""Stream-static join between each micro-batch and a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.operators.skew import KeyProfile, get_heavy_keys, profile_keys
from scoreduel.schemas import LOAN_ID
from scoreduel.sources.bucketed import write_bucketed
from scoreduel.workspace import scratch_path, scratch_table, shuffle_partitions

Join = Callable[[DataFrame, DataFrame, str, list[KeyProfile]], DataFrame]


class StreamStaticJoin:
    """Joins micro-batches to a static table on loan ID, profiling and shuffling the table at most once per run.

    The first batch reads the table directly, since a catch-up run may have only one batch. On the second,
    the table is bucketed by loan ID, and from then on only the batches are shuffled. Heavy keys are stored
    separately to avoid skewed buckets. Pass only the columns that are needed.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        self._profile: KeyProfile | None = None
        self._parts: tuple[DataFrame, DataFrame] | None = None

    def join(self, batch_df: DataFrame, join_fn: Join) -> DataFrame:
        """Join a micro-batch to the static table using ``balanced_join`` or ``weighted_join``."""
        if self._profile is None:
            batch_profile, self._profile = profile_keys(LOAN_ID, batch_df, self._table)
            return join_fn(
                batch_df, self._table, LOAN_ID, [batch_profile, self._profile]
            )

        bucketed_df, heavy_df = self._parts = self._parts or self._store()
        profiles = [*profile_keys(LOAN_ID, batch_df), self._profile]
        batch_heavy_keys = (
            batch_df.filter(F.col(LOAN_ID).isin(get_heavy_keys(profiles)))
            .select(LOAN_ID)
            .distinct()
            .collect()
        )
        is_heavy = F.col(LOAN_ID).isin([loan_id for (loan_id,) in batch_heavy_keys])
        unskewed_profiles = [
            KeyProfile(profile.rows, complete=profile.complete) for profile in profiles
        ]
        bucket_join_df = join_fn(
            batch_df.filter(~is_heavy), bucketed_df, LOAN_ID, unskewed_profiles
        )
        salted_join_df = join_fn(
            batch_df.filter(is_heavy),
            bucketed_df.unionByName(heavy_df).filter(is_heavy),
            LOAN_ID,
            profiles,
        )
        return bucket_join_df.unionByName(salted_join_df)

    def _store(self) -> tuple[DataFrame, DataFrame]:
        spark = self._table.sparkSession
        is_heavy = F.col(LOAN_ID).isin(get_heavy_keys([self._profile]))
        num_buckets = shuffle_partitions(spark)
        unskewed_df = self._table.filter(
            F.col(LOAN_ID).isNotNull() & ~is_heavy
        ).repartition(num_buckets, LOAN_ID)
        bucketed_df = write_bucketed(
            unskewed_df, scratch_path(spark, "static-side"), LOAN_ID, num_buckets
        )
        return bucketed_df, scratch_table(
            self._table.filter(is_heavy), "static-heavy-loans"
        )
