from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scoreduel.errors import DataError, UnsafeOverwriteError
from scoreduel.plans.maintenance import QuarterSummary
from scoreduel.plans.resolution import resolve_loans
from scoreduel.queries import definition_sql
from scoreduel.sources.database import CONNECTIONS_SETTING, URL_SETTING, Database
from scoreduel.sources.keyed_table import RETENTION_SETTING, KeyedTable
from scoreduel.sources.parquet import lookup_clustered, replace_folder, write_clustered
from scoreduel.sources.portfolio import Portfolio
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    measured_work,
    physical_plan,
    select,
)

LOADED = datetime(2025, 5, 1, 12)
UPDATED = datetime(2025, 11, 1, 12)


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key int, value string")


@pytest.mark.parametrize("max_pending", [1, 2, 16])
def test_keyed_table_applies_changes_in_order(spark, tmp_path, max_pending):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_pending)
    table.upsert(pairs(spark, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(
        pairs(spark, (1, None), (4, "d")),
        deleted_keys=pairs(spark, (2, None), (9, None)),
    )
    table.upsert(pairs(spark, (2, "back")), deleted_keys=pairs(spark, (4, None)))

    assert sorted(table.read().collect()) == [(1, None), (2, "back"), (3, "c")]
    assert sorted(table.read(as_of=1).collect()) == [(1, None), (3, "c"), (4, "d")]
    assert table.read(
        matching=pairs(spark, (2, ""), (4, "")).select("key")
    ).collect() == [(2, "back")]
    assert_same_rows(
        spark.read.parquet(table.snapshot()).collect(), table.read().collect()
    )


def test_keyed_table_does_not_expose_failed_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(spark, (1, "a")))
    failing_df = spark.range(8).selectExpr(
        "int(id) AS key", "if(id = 7, raise_error('broken row'), 'x') AS value"
    )
    with pytest.raises(Exception, match="broken row"):
        table.replace(failing_df)
    assert table.read().collect() == [(1, "a")]
    table.upsert(pairs(spark, (2, "b")))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_keyed_table_retains_versions_needed_for_replay(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for value in "abc":
        table.replace(pairs(spark, (1, value)))
    assert [Path(path).name for path in table.superseded()] == ["0000000000-snapshot"]
    table.replace(pairs(spark, (1, "replayed")), version=2)
    with pytest.raises(DataError):
        table.replace(
            pairs(spark, (1, "from a stream that lost its progress")), version=0
        )
    assert table.read().collect() == [(1, "replayed")]


def test_refresh_deletes_empty_quarter_and_writes_only_affected_quarters(
    spark, sample, tmp_path
):
    summary = QuarterSummary(spark, str(tmp_path))
    summary.rebuild(sample.tape, sample.scores)
    before = dict(summary.read().select("acquisition_quarter", "loan_count").collect())
    reassigned = sample.scores.filter("acquisition_quarter = '2020Q4'").replace(
        "2020Q4", "2030Q1"
    )
    summary.refresh(
        sample.tape,
        sample.scores,
        reassigned.selectExpr("*", "1L AS update_id", "scored_at AS issued_at"),
    )

    after = dict(summary.read().select("acquisition_quarter", "loan_count").collect())
    assert after.pop("2030Q1") >= before.pop("2020Q4") and after == before
    (changes_path,) = tmp_path.glob("*-changes")
    assert sorted(pq.read_table(changes_path)["acquisition_quarter"].to_pylist()) == [
        "2020Q4",
        "2030Q1",
    ]


@pytest.mark.parametrize(
    "names", [["notes.txt"], ["loan_tape.parquet"], ["_SUCCESS", "notes.txt"]]
)
def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text("keep me")
    with pytest.raises(UnsafeOverwriteError):
        replace_folder(spark.range(1), str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == names


def test_dataframe_cannot_overwrite_its_source_folder(spark, tmp_path):
    path = str(tmp_path / "100% input")
    stored_df = replace_folder(spark.range(3), path)
    with pytest.raises(UnsafeOverwriteError):
        replace_folder(stored_df.filter("id > 0"), path)
    assert replace_folder(spark.range(stored_df.count() + 1), path).count() == 4


def test_partial_output_is_overwritten(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "part-00000.snappy.parquet").write_text("cut short for the test")
    assert replace_folder(spark.range(1), str(tmp_path)).collect() == [(0,)]


def test_clustered_layout_sorts_files_and_prunes_partitions(spark, awkward, tmp_path):
    stored_df = write_clustered(awkward.valid_loans(), str(tmp_path))
    assert_same_rows(stored_df.collect(), awkward.valid_loans().collect())
    for path in tmp_path.rglob("*.parquet"):
        scores = pq.read_table(path)["fico_score"].drop_null().to_pylist()
        assert scores == sorted(scores)

    for quarter in ("2021Q4", "2021q4", "", "a/b=c%"):
        result_df = lookup_clustered(spark, str(tmp_path), quarter, 620, 780)
        filter_sql = f"FROM valid_loans WHERE acquisition_quarter = '{quarter}' AND fico_score BETWEEN 620 AND 780"
        expected = select(awkward.folder, f"SELECT loan_identifier {filter_sql}")
        assert_same_rows(result_df.select("loan_identifier").collect(), expected)
        assert "PartitionFilters: [isnotnull(quarter_key" in physical_plan(result_df)
        assert "GreaterThanOrEqual(fico_score,620)" in physical_plan(result_df)


def test_resolution_accounts_for_every_input_row(spark, awkward, tmp_path):
    loans = resolve_loans(awkward.tape, awkward.scores, str(tmp_path))
    resolved_ids = {row.loan_identifier for row in loans.collect()}
    for name, table in {"tape": awkward.tape, "scores": awkward.scores}.items():
        discarded = spark.read.parquet(str(tmp_path / f"{name}_set_aside")).collect()
        assert_same_rows(
            loans.select(table.columns).collect() + [row[:-1] for row in discarded],
            table.collect(),
        )
        reasons = {
            (
                row.reason,
                row.loan_identifier is None,
                row.loan_identifier in resolved_ids,
            )
            for row in discarded
        }
        assert reasons == {
            ("no_identifier", True, False),
            ("unmatched", False, False),
            ("superseded", False, True),
        }


def test_jdbc_partitions_are_balanced_with_outlier_key(spark):
    session = spark.newSession()
    session.conf.set(CONNECTIONS_SETTING, 4)
    database = Database.of_session(session)
    loan_ids = session.range(4_000).selectExpr(
        "bigint(if(id = 1, 1e18, nullif(id, 2))) AS number"
    )
    database.replace_table("loans", loan_ids)
    sizes = (
        database.read_table(session, "loans", "number")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(sizes) == 4 and sum(size for _, size in sizes) == 4_000
    assert max(size for _, size in sizes) < 1_500


def test_jdbc_read_splits_hot_key_across_partitions(spark):
    database = Database.of_session(spark)
    key_expr = "if(id % 2 = 0, 2001, nullif(id, 7)) AS number"
    score_expr = "int(nullif(id % 551, 3)) AS score"
    loans = spark.range(4_000).selectExpr(
        key_expr, score_expr, "9223372036854775807 AS large"
    )
    database.replace_table("loans", loans)
    result_df = database.read_table(spark, "loans", "number")
    assert_same_rows(result_df.collect(), loans.collect())
    assert (
        max(
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 1_000
    )


def test_retention_setting_deletes_only_old_versions_from_current_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"]).replace(
        pairs(spark, (1, "from an earlier run"))
    )
    session = spark.newSession()
    session.conf.set(RETENTION_SETTING, True)
    table = KeyedTable(session, str(tmp_path), ["key"])
    for value in "abcd":
        table.replace(pairs(session, (1, value)))
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [0, 3, 4]
    assert table.read().collect() == [(1, "d")]


def test_materialized_summary_matches_view_and_incremental_refresh_shuffles_less(
    spark, medium_folder, tmp_path
):
    portfolio = Portfolio(spark, medium_folder)
    summary = QuarterSummary(spark, str(tmp_path))
    with measured_work(spark) as rebuild_metrics:
        summary.rebuild(portfolio.tape, portfolio.scores)
    assert_matches_sql(
        summary.read(), medium_folder, definition_sql("credit_score_summary")
    )
    with measured_work(spark) as refresh_metrics:
        affected = summary.refresh(
            portfolio.tape,
            portfolio.scores,
            portfolio.table("score_updates").dropna().limit(1),
        )
    assert (
        affected.count() > 0
        and refresh_metrics.rows_shuffled < rebuild_metrics.rows_shuffled / 10
    )


def test_database_url_is_read_from_session_config(spark):
    session = spark.newSession()
    session.conf.set(URL_SETTING, "jdbc:derby:memory:named")
    assert Database.of_session(session).url == "jdbc:derby:memory:named"
