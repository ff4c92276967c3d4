"""Check that results are unaffected by task retries or the caller's session configuration."""

import pytest

from scoreduel.operators.merge import merge_scores
from scoreduel.operators.sampling import stratified_split
from scoreduel.queries import all_queries, definition_sql
from scoreduel.sources.archives import extract_tapes
from scoreduel.sources.database import Database
from tests.support import assert_matches_sql, assert_same_rows, fail_first_task_attempt


def test_salted_join_is_unaffected_by_task_retries(awkward):
    assert_same_rows(
        merge_scores(
            fail_first_task_attempt(awkward.tape),
            fail_first_task_attempt(awkward.scores),
        ).collect(),
        awkward.merged().collect(),
    )


def test_split_is_unaffected_by_task_retries(awkward):
    cohort_df = awkward.cohort()
    assert_same_rows(
        stratified_split(fail_first_task_attempt(cohort_df)).rows.collect(),
        stratified_split(cohort_df).rows.collect(),
    )


def test_extraction_is_unaffected_by_task_retries(awkward, tmp_path):
    def extract(archives_df, folder):
        results = sorted(extract_tapes(archives_df, str(folder)).collect())
        return results, {
            path.name: path.read_bytes() for path in folder.glob("archive-*")
        }

    archives_df = awkward.table("tape_archives")
    assert extract(
        fail_first_task_attempt(archives_df), tmp_path / "retried"
    ) == extract(archives_df, tmp_path / "smooth")


def test_database_load_is_unaffected_by_task_retries(spark, sample):
    database = Database.of_session(spark)
    database.replace_table("loans", fail_first_task_attempt(sample.scores))
    assert_same_rows(
        database.read_table(spark, "loans").collect(), sample.scores.collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "auc_difference_test",
        "check_types",
        "credit_score_summary",
        "quarantined_loans",
        "stream_auc_monitor",
        "stream_pair_arrivals",
    ],
)
def test_query_is_unaffected_by_session_config(spark, awkward_folder, name):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", False)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.conf.set("spark.sql.shuffle.partitions", 3)
    assert_matches_sql(
        all_queries()[name](session, awkward_folder),
        awkward_folder,
        definition_sql(name),
    )
