import math
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from scoreduel import cli, workspace
from scoreduel.errors import ClassTooSmallError, UnsafeOverwriteError
from scoreduel.plans.end_to_end import CohortPipeline, run_end_to_end
from scoreduel.queries import all_queries
from scoreduel.queries.ingestion import archive_to_report
from scoreduel.sources.database import Database
from scoreduel.sources.delimited import read_scores
from tests.support import (
    assert_same_rows,
    files_under,
    pairwise_auc,
    select,
    unpacked_records,
    write_files,
)


def raw_folders(spark):
    return set(Path(workspace.shared_root(spark)).glob("scoreduel/extracted-tapes-*"))


@pytest.mark.parametrize(
    ("stopped_stage", "runs"), [("load", (1, 2, 2)), ("cohort", (1, 1, 2))]
)
def test_interrupted_pipeline_resumes_in_new_application(
    spark, awkward, tmp_path, stopped_stage, runs
):
    pipeline = CohortPipeline(
        awkward.tape, awkward.scores, str(tmp_path), "resumed_loans"
    )

    def interrupt_after_partial_write():
        pipeline.output("merge").limit(100).write.parquet(pipeline.path(stopped_stage))
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        pipeline.ledger.resume(
            pipeline.stages() | {stopped_stage: interrupt_after_partial_write}
        )
    # Simulate a restart, which loses the in-memory catalog.
    spark.sql("DROP TABLE IF EXISTS resumed_loans")
    merge_files = files_under(pipeline.path("merge"))
    report = pipeline.run().collect()

    sources = {"merge": "merged", "load": "merged", "cohort": "cohort"}
    expected = [
        (
            stage,
            run,
            *select(
                awkward.folder, f"SELECT count(*), sum(original_upb) FROM {source}"
            )[0],
        )
        for (stage, source), run in zip(sources.items(), runs)
    ]
    assert_same_rows(report, expected)
    assert files_under(pipeline.path("merge")) == merge_files

    files_before_rerun = files_under(tmp_path)
    assert_same_rows(pipeline.run().collect(), expected)
    assert files_under(tmp_path) == files_before_rerun


def test_end_to_end_builds_report_from_archives(spark, awkward, tmp_path):
    archives_df = awkward.table("tape_archives")
    scores = awkward.delivery("score_lines")
    folders_before = raw_folders(spark)
    report = run_end_to_end(
        archives_df, scores, awkward.layout, str(tmp_path), table="reported_loans"
    ).first()

    tape_df = unpacked_records(
        awkward, dict(archives_df.select("archive_id", "content").collect())
    )
    merged_df = tape_df.join(read_scores(scores), "loan_identifier")
    non_null_df = merged_df.selectExpr(
        "fico_score", "vs4_trimerge", "try_cast(delinquency_status AS int)"
    ).dropna()
    fico, vs4, months = np.array(non_null_df.collect()).T
    assert report[:4] == (
        tape_df.count(),
        scores.lines.count(),
        merged_df.count(),
        len(months),
    )
    assert report.correlation == pytest.approx(np.corrcoef(fico, vs4)[0, 1])
    full_cohort_aucs = [pairwise_auc(-score, months > 0) for score in (fico, vs4)]
    assert report[5:] == pytest.approx(
        full_cohort_aucs, abs=1 / math.sqrt(0.3 * (months > 0).sum())
    )

    assert spark.table("reported_loans").count() == report.merged_rows
    assert (-7, "same.zip", "no_tape") in spark.read.parquet(
        str(tmp_path / "skipped_archives")
    ).collect()
    assert raw_folders(spark) == folders_before


def test_extracted_tapes_are_kept_on_pipeline_failure(spark, empty_folder):
    folders_before = raw_folders(spark)
    with pytest.raises(ClassTooSmallError):
        archive_to_report(spark, empty_folder)
    assert len(raw_folders(spark) - folders_before) == 1


def test_individual_commands_match_end_to_end_run(spark, sample, tmp_path):
    zips, raw, merged, stepwise, end_to_end = (
        tmp_path / name for name in ("zips", "raw", "merged", "a", "b")
    )
    zips.mkdir()
    for archive in sample.table("tape_archives").dropna().collect():
        (zips / f"{archive.archive_id}.zip").write_bytes(archive.content)
    inputs = {
        "scores": write_files(sample, "score_lines", tmp_path / "scores"),
        "layout": sample.path("tape_layout"),
    }
    url = Database.of_session(spark).url

    def run_cli(command, **options):
        cli.main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    run_cli("extract", archives=zips, output=raw)
    run_cli("merge", tape=raw, output=merged, **inputs)
    run_cli("load", merged=merged, jdbc_url=url, table="stepwise")
    run_cli("analyse", merged="stepwise", jdbc_url=url, output=stepwise)
    run_cli(
        "report",
        archives=zips,
        jdbc_url=url,
        output=end_to_end,
        retry_delay=0,
        **inputs,
    )

    reports = (
        spark.read.parquet(str(folder / "report")).collect()
        for folder in (stepwise, end_to_end / "analysis")
    )
    assert_same_rows(*reports)

    run_cli("analyse", merged=merged, limit=200, output=stepwise)
    assert spark.read.parquet(str(stepwise / "report")).first().samples == 200


@pytest.mark.parametrize(
    ("command", "heading"),
    [
        ("query match_rate", "coverage_rate"),
        ("build-table", "score_ratio"),
        ("build-cohort", "finished_in_run"),
    ],
)
def test_portfolio_commands_write_and_print_results(
    spark, sample_folder, tmp_path, capsys, command, heading
):
    cli.main(
        [*command.split(), "--portfolio", sample_folder, "--output", str(tmp_path)]
    )
    assert heading in capsys.readouterr().out and any(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("output", ["", "loan_tape.parquet"])
def test_command_refuses_to_overwrite_input_portfolio(spark, sample, tmp_path, output):
    for name in ("loan_tape", "loan_scores"):
        sample.table(name).write.parquet(str(tmp_path / f"{name}.parquet"))
    files_before = files_under(tmp_path)
    with pytest.raises(UnsafeOverwriteError):
        cli.main(
            [
                "query",
                "fit_logistic",
                f"--portfolio={tmp_path}",
                f"--output={tmp_path / output}",
            ]
        )
    assert files_under(tmp_path) == files_before


@pytest.mark.parametrize(
    "name",
    ["compare_scores", "combined_score_model", "risk_factor_models", "stage_counts"],
)
def test_completed_job_leaves_no_checkpoints(spark, sample_folder, name):
    def list_checkpoints():
        return set(Path(workspace.shared_root(spark)).glob("*/rdd-*"))

    checkpoints_before = list_checkpoints()
    assert all_queries()[name](spark, sample_folder).collect()
    assert list_checkpoints() == checkpoints_before


def test_scratch_table_is_written_to_checkpoint_dir(spark):
    (path,) = workspace.scratch_table(spark.range(1).coalesce(1), "trial").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_removes_only_its_own_tables(spark):
    def scratch_table_exists(prefix):
        return any(Path(workspace.shared_root(spark)).glob(f"scoreduel/{prefix}-*"))

    workspace.scratch_table(spark.range(1), "before-scope")
    with workspace.scratch_scope():
        workspace.scratch_table(spark.range(1), "in-scope")
        assert scratch_table_exists("in-scope")
    workspace.scratch_table(spark.range(1), "after-scope")
    assert (
        scratch_table_exists("before-scope")
        and scratch_table_exists("after-scope")
        and not scratch_table_exists("in-scope")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(session)
