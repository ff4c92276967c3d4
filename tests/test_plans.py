"""Check the physical plan properties that queries need to perform well at scale."""

import re

import pytest

from scoreduel.queries import all_queries
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample_folder):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    return lambda name: physical_plan(all_queries()[name](session, sample_folder))


def test_cohort_scan_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("score_density")
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "loan_identifier:bigint,fico_score:int,delinquency_status:string",
        "loan_identifier:bigint,vs4_trimerge:int",
    ]
    assert re.search(r"PushedFilters: [^\]]*IsNotNull\(fico_score\)", plan)


def test_validation_and_join_share_one_shuffle_per_side(plan_of):
    plan = plan_of("score_divergence")
    assert plan.count("Exchange") == 2 and "seller_name" not in plan


def test_top_n_per_pool_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("top_divergent_per_pool"))


@pytest.mark.parametrize(
    "name",
    [
        "approx_auc_screen",
        "auc_by_segment",
        "check_constraints",
        "cohort_exclusion_bias",
        "credit_score_summary",
        "match_rate",
        "roc_curve",
        "score_crosswalk",
        "score_histogram",
        "score_stability",
        "variant_correlations",
    ],
)
def test_each_table_is_scanned_once_without_python_udfs_or_cross_joins(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 2
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|InArrow|InPandas", plan)
