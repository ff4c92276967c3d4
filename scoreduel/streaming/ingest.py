"""Append-only streaming jobs for archive ingestion, score merging, interval joins and update scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from scoreduel.functions.loans import divergence_category, score_difference
from scoreduel.functions.statistics import integer_divide
from scoreduel.models.logistic import load_models, with_probabilities
from scoreduel.operators.frames import union_all
from scoreduel.operators.skew import (
    balanced_join,
    broadcast_if_small,
    lookup_rows_by_key,
)
from scoreduel.schemas import FICO, LOAN_ID, VS4
from scoreduel.sources.archives import scan_archives
from scoreduel.sources.layout import TapeLayout
from scoreduel.streaming.job import (
    LARGE_STATE_SETTINGS,
    BatchFolder,
    StreamJob,
    deduplicate_stream,
)
from scoreduel.streaming.static_side import StreamStaticJoin
from scoreduel.workspace import scratch_scope, scratch_table


class ArchiveIngest(StreamJob):
    """Appends records from incoming archives to a tape table, deduplicating archives by content.

    Uses a table of content hashes because streaming deduplication would shuffle entire archives.
    The input stream must include the archive bytes, as provided by ``stream_archive_folder``.
    """

    def __init__(self, archives: DataFrame, layout: TapeLayout, folder: str) -> None:
        super().__init__(archives.sparkSession, folder)
        self._archives = archives
        self._layout = layout
        self._tape = BatchFolder(self.spark, f"{folder}/tape")
        self._quarantine = BatchFolder(self.spark, f"{folder}/quarantine")
        self._digests = BatchFolder(self.spark, f"{folder}/digests")

    def writer(self) -> DataStreamWriter:
        return self._archives.select("archive_id", "content").writeStream.foreachBatch(
            self._ingest
        )

    def read(self) -> DataFrame:
        return self._tape.read().drop("batch")

    def quarantined(self) -> DataFrame:
        """Return the archives that are unreadable or contain no tape, with their ``outcome``."""
        return self._quarantine.read().drop("batch")

    @scratch_scope()
    def _ingest(self, archives: DataFrame, batch_id: int) -> None:
        # Fall back to the ID so that archives with null content are each quarantined instead of deduplicated.
        digest = F.coalesce(F.sha2("content", 256), F.col("archive_id").cast("string"))
        new_digests = archives.groupBy(digest.alias("digest")).agg(
            F.min("archive_id").alias("archive_id")
        )
        if batch_id > 0:
            new_digests = new_digests.join(
                self._digests.read().filter(F.col("batch") < batch_id),
                "digest",
                "left_anti",
            )
        new_digests = scratch_table(new_digests, "fresh-archives")

        new_ids = broadcast_if_small(
            new_digests.select("archive_id"), new_digests.count()
        )
        records_df, rejected_df = scan_archives(
            archives.join(new_ids, "archive_id", "left_semi"), self._layout
        )
        self._tape.append(records_df, batch_id)
        self._quarantine.append(rejected_df, batch_id)
        self._digests.append(new_digests, batch_id)


class ScoreMerge(StreamJob):
    """Joins incoming tape rows to static scores, categorises their divergence and appends them to a folder.

    The join runs per micro-batch so that it can detect and redistribute skewed loan IDs, as the merge job does.
    """

    def __init__(self, tape: DataFrame, scores: DataFrame, folder: str) -> None:
        super().__init__(tape.sparkSession, folder)
        self._tape = tape
        self._scores = StreamStaticJoin(scores)
        self._merged = BatchFolder(self.spark, f"{folder}/merged")

    def writer(self) -> DataStreamWriter:
        return self._tape.writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return self._merged.read().drop("batch")

    def _merge(self, tape: DataFrame, batch_id: int) -> None:
        divergence_columns = {
            "score_difference": score_difference(),
            "divergence_category": divergence_category(),
        }
        self._merged.append(
            self._scores.join(tape, balanced_join).withColumns(divergence_columns),
            batch_id,
        )


class ArrivalIntervalJoin(StreamJob):
    """Joins tape and score rows for the same loan whose event times are at most ``max_lag_hours`` apart.

    Either side can arrive arbitrarily late, so all events are retained in Parquet rather than in streaming state.
    Each micro-batch loads the history for its loans and time range, then joins to it as a batch query. This
    spreads skewed loan IDs across tasks even if the skew appears long after the stream starts.
    """

    def __init__(
        self, tape: DataFrame, scores: DataFrame, folder: str, max_lag_hours: int = 168
    ) -> None:
        super().__init__(tape.sparkSession, folder)
        sources = (tape, True, "reported_at", FICO), (scores, False, "scored_at", VS4)
        self._stream = union_all(
            df.select(
                LOAN_ID,
                F.lit(is_tape).alias("is_tape"),
                F.unix_micros(time_column).alias("sent"),
                score_column,
            )
            for df, is_tape, time_column, score_column in sources
        ).dropna(subset=[LOAN_ID, "sent"])
        self._max_lag = max_lag_hours * 3_600_000_000
        self._arrivals = BatchFolder(self.spark, f"{folder}/arrivals")
        self._pairs = BatchFolder(self.spark, f"{folder}/pairs")

    def writer(self) -> DataStreamWriter:
        return self._stream.writeStream.foreachBatch(self._pair)

    def read(self) -> DataFrame:
        return self._pairs.read().drop("batch")

    @scratch_scope()
    def _pair(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._arrivals.append(batch_df, batch_id)
        join_inputs = [(new_df, new_df)]
        if batch_id > 0:
            ((start, end),) = new_df.agg(
                F.min("sent") - self._max_lag, F.max("sent") + self._max_lag
            ).collect()
            in_range = self._arrivals.read().filter(
                (F.col("batch") < batch_id) & F.col("sent").between(start, end)
            )
            loan_ids = scratch_table(
                new_df.select(LOAN_ID).distinct(), "arriving-loans"
            )
            prior_df = scratch_table(
                lookup_rows_by_key(in_range.drop("batch"), loan_ids, LOAN_ID),
                "earlier-arrivals",
            )
            join_inputs = [(new_df, new_df.unionByName(prior_df)), (prior_df, new_df)]
        self._pairs.append(
            union_all(self._close_pairs(*sides) for sides in join_inputs), batch_id
        )

    def _close_pairs(
        self, tape_source: DataFrame, score_source: DataFrame
    ) -> DataFrame:
        """Range join on time buckets about twice the maximum lag wide, so a tape row maps to at most two."""

        def time_bucket(micros: Column) -> Column:
            width = F.lit(2 * self._max_lag + 1)
            return integer_divide(micros - F.pmod(micros, width), width)

        ts = F.col("sent")
        buckets = F.explode(
            F.sequence(time_bucket(ts - self._max_lag), time_bucket(ts + self._max_lag))
        )
        tape = tape_source.filter("is_tape").select(
            LOAN_ID, buckets.alias("span"), ts.alias("reported"), FICO
        )
        scores = score_source.filter("NOT is_tape").select(
            LOAN_ID, time_bucket(ts).alias("span"), ts.alias("scored"), VS4
        )
        lag = F.col("scored") - F.col("reported")
        matched_df = balanced_join(tape, scores, LOAN_ID, also_on=["span"]).filter(
            F.abs(lag) <= self._max_lag
        )
        times = (
            F.timestamp_micros(name).alias(f"{name}_at")
            for name in ("reported", "scored")
        )
        return matched_df.select(
            LOAN_ID,
            *times,
            integer_divide(lag, F.lit(1_000_000)).alias("lag_seconds"),
            FICO,
            VS4,
        )


class UpdateScoring(StreamJob):
    """Deduplicates score updates and appends them with probabilities from the VS4 model in ``models_folder``."""

    state_settings = LARGE_STATE_SETTINGS

    def __init__(self, updates: DataFrame, models_folder: str, folder: str) -> None:
        super().__init__(updates.sparkSession, folder)
        model = load_models(self.spark, models_folder)[VS4]
        deduplicated_df = deduplicate_stream(
            updates.select("update_id", LOAN_ID, VS4), "update_id"
        )
        self._scored = with_probabilities(deduplicated_df, {VS4: model})

    def writer(self) -> DataStreamWriter:
        return self._scored.writeStream.format("parquet").option(
            "path", f"{self.folder}/scored"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._scored.schema).parquet(
            f"{self.folder}/scored"
        )
