"""Tests shared by the corpus queries: SQL equivalence, physical plans and task retries."""

import re

import pytest

from scoreduel.llm import corpus, definitions, queries
from tests.llm.corpora import assert_same_multiset
from tests.support import assert_matches_sql, fail_first_task_attempt, physical_plan

SQL_BY_QUERY = {
    queries.exact_neighbours: definitions.EXACT_NEIGHBOURS_SQL,
    queries.warc_round_trip: definitions.WARC_ROUND_TRIP_SQL,
    queries.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.simhash_groups,
    queries.substring_dedup,
    queries.language_predictions,
    queries.bpe_round_trip,
    queries.license_scan,
    queries.line_dedup,
    queries.balanced_shards,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_folder, query):
    assert_matches_sql(query(spark, sample_folder), sample_folder, SQL_BY_QUERY[query])


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_results_are_unaffected_by_task_retries_and_spark_config(
    spark, sample_folder, monkeypatch, query
):
    expected = query(spark, sample_folder).collect()
    session = spark.newSession()
    spark_conf = {
        "spark.sql.ansi.enabled": False,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    }
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    monkeypatch.setattr(
        queries,
        "read_table",
        lambda *args: fail_first_task_attempt(corpus.read_table(*args).repartition(2)),
    )
    result_df = query(session, sample_folder)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", physical_plan(result_df)
    )
    assert_same_multiset(result_df.collect(), expected)
