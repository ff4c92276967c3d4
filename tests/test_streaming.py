"""Test that each job gives the same result for a single batch as for out-of-order batches with restarts."""

import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from scoreduel import cli
from scoreduel.models.logistic import LogisticModel, load_models, save_models
from scoreduel.operators.skew import balanced_join
from scoreduel.schemas import INPUT_TABLES
from scoreduel.sources.archives import stream_archive_folder
from scoreduel.sources.portfolio import Portfolio
from scoreduel.streaming.ingest import (
    ArchiveIngest,
    ArrivalIntervalJoin,
    ScoreMerge,
    UpdateScoring,
)
from scoreduel.streaming.job import LARGE_STATE_SETTINGS
from scoreduel.streaming.monitors import AucMonitor, DailyQualityMonitor, QuarterMonitor
from scoreduel.streaming.static_side import StreamStaticJoin
from scoreduel.streaming.upserts import DelinquencyLabels, LatestScores
from tests.portfolios import make_zip
from tests.support import assert_same_rows, measured_work

DELIVERIES = 3


def update_scoring(source, stored, folder):
    save_models(
        stored.spark,
        {"vs4_trimerge": LogisticModel(9.0, {"vs4_trimerge": -0.02})},
        f"{folder}/models",
    )
    return UpdateScoring(source.stream("score_updates"), f"{folder}/models", folder)


JOBS = {
    "archives": lambda source, stored, dest: ArchiveIngest(
        source.stream("tape_archives"), stored.layout, dest
    ),
    "merge": lambda source, stored, dest: ScoreMerge(
        source.stream("loan_tape"), stored.scores, dest
    ),
    "pairs": lambda source, stored, dest: ArrivalIntervalJoin(
        *map(source.stream, ("loan_tape", "loan_scores")), dest
    ),
    "scoring": update_scoring,
    "newest": lambda source, stored, dest: LatestScores(
        source.stream("score_updates"), dest
    ),
    "labels": lambda source, stored, dest: DelinquencyLabels(
        source.stream("status_reports"), dest
    ),
    "quality": lambda source, stored, dest: DailyQualityMonitor(
        source.stream("loan_tape"), dest
    ),
    "quarters": lambda source, stored, dest: QuarterMonitor(
        stored.tape, source.stream("loan_scores"), dest
    ),
    "areas": lambda source, stored, dest: AucMonitor(
        source.stream("loan_tape"), stored.scores, dest
    ),
}


def deliver(source_dir, input_dir, batch_index):
    """Write one random split of each input table, so rows arrive out of order and duplicates span batches."""
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        row_indices = np.array_split(
            np.random.default_rng(3).permutation(len(table)), DELIVERIES
        )[batch_index]
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(row_indices),
            input_dir / f"{name}.parquet" / f"delivery-{batch_index}.parquet",
        )


def delete_last_commit(folder):
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(folder) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batching_restarts_and_replays(
    spark, awkward, tmp_path, name
):
    single_batch_job = JOBS[name](awkward, awkward, str(tmp_path / "at-once"))
    expected = single_batch_job.catch_up().collect()

    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "piecemeal")
    for batch_index in range(DELIVERIES):
        deliver(awkward.folder, input_dir, batch_index)
        if batch_index:
            delete_last_commit(output_dir)
        job = JOBS[name](Portfolio(spark, str(input_dir)), awkward, output_dir)
        job.catch_up()

    assert expected
    assert_same_rows(job.read().collect(), expected)
    if name == "archives":
        assert_same_rows(
            job.quarantined().collect(), single_batch_job.quarantined().collect()
        )


@pytest.mark.parametrize("name", ["merge", "quarters", "areas"])
def test_multiple_micro_batches_in_one_run_match_single_batch(
    spark, awkward, tmp_path, name
):
    for batch_index in range(DELIVERIES):
        deliver(awkward.folder, tmp_path / "inbox", batch_index)
    source = SimpleNamespace(
        stream=partial(
            Portfolio(spark, str(tmp_path / "inbox")).stream, files_per_batch=1
        )
    )
    result = JOBS[name](source, awkward, str(tmp_path / "batched")).catch_up()
    assert_same_rows(
        result.collect(),
        JOBS[name](awkward, awkward, str(tmp_path / "at-once")).catch_up().collect(),
    )


def test_later_batches_do_not_profile_or_shuffle_static_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    static = StreamStaticJoin(
        session.range(60_000).selectExpr(
            "if(id % 3 = 0, 0, id) AS loan_identifier", "id AS value"
        )
    )
    batch = session.range(1, 100).toDF("loan_identifier")
    assert [static.join(batch, balanced_join).count() for _ in range(2)] == [66, 66]
    with measured_work(spark) as metrics:
        assert len(static.join(batch, balanced_join).collect()) == 66
    assert metrics.rows_read < 61_000 and metrics.rows_shuffled < 1_000
    assert (
        static.join(session.range(2).toDF("loan_identifier"), balanced_join).count()
        == 20_001
    )


def test_hot_key_in_later_batch_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    source = Portfolio(session, str(tmp_path / "inbox"))

    def append_and_count_pairs(tape_rows, score_rows):
        for name, time_col, count in ("loan_tape", "reported_at", tape_rows), (
            "loan_scores",
            "scored_at",
            score_rows,
        ):
            df = session.range(count).selectExpr(
                "5L AS loan_identifier", f"timestamp_seconds(id) AS {time_col}"
            )
            df.write.mode("append").parquet(source.path(name))
        return JOBS["pairs"](source, None, str(tmp_path / "job")).catch_up().count()

    assert (append_and_count_pairs(1, 1), append_and_count_pairs(20_000, 0)) == (
        1,
        20_001,
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("job/pairs/batch=1/*.parquet")
        )
        < 8_000
    )


def test_invalid_archives_are_quarantined(awkward, tmp_path):
    job = JOBS["archives"](awkward, awkward, str(tmp_path))
    job.catch_up()
    outcomes = dict(
        job.quarantined()
        .filter("archive_id < 0")
        .select("archive_id", "outcome")
        .collect()
    )
    assert outcomes == dict.fromkeys((-3, -4, -9, -10), "unreadable") | dict.fromkeys(
        (-7, -8), "no_tape"
    )


def test_duplicate_archive_with_different_name_is_ingested_once(
    spark, sample, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    first_zip, second_zip = (
        make_zip([("tape.csv", f"header\n1|{loan_id}\n")]) for loan_id in (10, 20)
    )
    for name, content in {
        "monday.zip": first_zip,
        "resent.zip": first_zip,
        "tuesday.zip": second_zip,
    }.items():
        (landing_dir / name).write_bytes(content)
        job = ArchiveIngest(
            stream_archive_folder(spark, str(landing_dir)),
            sample.layout,
            str(tmp_path / "job"),
        )
        records = job.catch_up()
    assert sorted(records.select("loan_identifier").collect()) == [(10,), (20,)]


def test_running_job_updates_table_without_leaking_session_config(
    spark, awkward, tmp_path
):
    input_dir = tmp_path / "inbox"
    deliver(awkward.folder, input_dir, 0)
    job = JOBS["newest"](
        Portfolio(spark, str(input_dir)), awkward, str(tmp_path / "job")
    )
    query = job.start()
    try:
        query.processAllAvailable()
        initial_count = job.read().count()
        deliver(awkward.folder, tmp_path / "staging", 1)
        shutil.move(
            tmp_path / "staging/score_updates.parquet/delivery-1.parquet",
            input_dir / "score_updates.parquet",
        )
        query.processAllAvailable()
        assert job.read().count() > initial_count
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()
    assert all(
        spark.conf.get(setting, None) is None for setting in LARGE_STATE_SETTINGS
    )


def test_stream_command_reuses_initial_model_on_restart(spark, awkward, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "job"
    models = []
    for batch_index in range(DELIVERIES):
        deliver(awkward.folder, input_dir, batch_index)
        cli.main(
            [
                "stream",
                "model_scoring",
                f"--portfolio={input_dir}",
                f"--output={output_dir}",
            ]
        )
        models.append(load_models(spark, f"{output_dir}/models"))

    assert models == models[:1] * DELIVERIES
    scored_ids = spark.read.parquet(f"{output_dir}/scored").select("update_id")
    assert_same_rows(
        scored_ids.collect(),
        awkward.table("score_updates").select("update_id").distinct().collect(),
    )
