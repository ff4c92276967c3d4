"""Check that each query with a SQL definition matches it on typical, edge-case and empty portfolios."""

from functools import partial
from importlib.resources import files

import pytest

from scoreduel.queries import all_queries, definition_sql
from scoreduel.workspace import run_concurrently
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    name
    for name in all_queries()
    if (files("scoreduel.queries") / "sql" / f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(
    spark, medium_folder, awkward_folder, empty_folder, name
):
    def check_query(data_dir):
        assert_matches_sql(
            all_queries()[name](spark, data_dir), data_dir, definition_sql(name)
        )

    run_concurrently(
        spark,
        [
            partial(check_query, data_dir)
            for data_dir in (medium_folder, awkward_folder, empty_folder)
        ],
    )
