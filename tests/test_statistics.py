"""Test statistics that cannot be expressed in SQL against brute-force results or their error bounds."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scoreduel.operators import agreement as agreement_operators
from scoreduel.operators import (
    cutoffs,
    discrimination,
    distributions,
    pools,
    roc,
    segments,
)
from scoreduel.operators.bootstrap import area_intervals
from scoreduel.operators.cohort import (
    cohort_of_merged,
    limit_cohort,
    build_limited_cohort,
    count_by_score,
)
from scoreduel.queries import agreement, ranking
from tests.support import assert_same_rows, pairwise_auc, select, make_cohort


def test_rank_correlations_match_brute_force(spark, awkward_folder):
    scores_pdf = pd.DataFrame(
        select(awkward_folder, "SELECT fico_score, vs4_trimerge FROM cohort")
    )
    fico, vs4 = (
        np.sign(values[:, None] - values) for values in scores_pdf.to_numpy().T
    )
    tau = (fico * vs4).sum() / np.sqrt(np.count_nonzero(fico) * np.count_nonzero(vs4))
    expected = [(len(scores_pdf), scores_pdf.rank().corr().iloc[0, 1], tau)]
    assert_same_rows(
        agreement.rank_correlation(spark, awkward_folder).collect(), expected
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], (0, None, None)),
        ([(700, 600, 0), (700, 800, 0)], (2, None, None)),
        ([(-(2**31), 3, 0), (0, 2, 0), (2**31 - 1, 1, 0)], (3, -1, -1)),
    ],
)
def test_rank_correlation_edge_cases(spark, rows, expected):
    assert (
        agreement_operators.compute_rank_correlation(make_cohort(spark, rows)).first()
        == expected
    )


@pytest.mark.parametrize("width", [0.001, 0.7, 1_000])
def test_continuous_auc_is_exact_for_any_bucket_width(spark, width):
    rng = np.random.default_rng(1)
    label = rng.integers(0, 2, 400)
    score = (rng.normal(size=400) - label).round(2)
    df = spark.createDataFrame(
        pd.DataFrame({"value": score, "is_delinquent": label, "copies": 1})
    )
    auc = (
        roc.compute_continuous_auc(count_by_score(df, scores=["value"]), [], width)
        .first()
        .auc
    )
    assert auc == pytest.approx(pairwise_auc(-score, label))


def test_single_class_has_no_auc_roc_curve_or_ks_statistic(spark):
    cohort = make_cohort(spark, [(600, 600, 0), (700, 700, 0)])
    assert roc.compare_cohort_auc(cohort, []).first() == (2, 0, None, None, None)
    assert discrimination.run_delong_test(cohort).first() == (
        0,
        2,
        None,
        None,
        None,
        None,
    )
    assert (
        roc.roc_curves(count_by_score(cohort)).isEmpty()
        and cutoffs.compute_ks_statistic(cohort).isEmpty()
    )


def test_identical_rankings_have_zero_standard_error(spark):
    cohort = make_cohort(
        spark, [(score, 2 * score, score % 3 // 2, 7) for score in range(30)]
    )
    assert discrimination.run_delong_test(cohort).select(
        "std_error", "z_value"
    ).first() == (0, None)


def test_histogram_bin_edges(spark):
    cohort = make_cohort(spark, [(300, 0, 0), (575, 0, 0), (850, 0, 0), (700, 0, 1, 2)])
    nonempty_bins = (
        distributions.score_histogram(cohort).where("loan_count > 0").collect()
    )
    expected = [
        (0, 0, 300.0, 313.75, 1),
        (0, 20, 575.0, 588.75, 1),
        (0, 39, 836.25, 850.0, 1),
    ]
    assert_same_rows(nonempty_bins, [*expected, (1, 20, 700.0, 700.025, 2)])


def test_cohort_limit_can_split_duplicate_rows(spark):
    cohort = make_cohort(spark, [(700, 700, 0, 2), (600, 600, 1, 5), (500, 500, 0)])
    assert sorted(limit_cohort(cohort, 4).collect()) == [
        (0, 700, 700, 0, 2),
        (1, 600, 600, 1, 2),
    ]


@pytest.mark.parametrize("cap", [400_001, 600_000, 700_000])
def test_large_cohort_limit_is_exact_and_uses_multiple_partitions(spark, cap):
    columns = (
        "id AS loan_identifier",
        "700 AS fico_score",
        "700 AS vs4_trimerge",
        "0 AS is_delinquent",
        "2L AS copies",
    )
    limited = limit_cohort(spark.range(300_000).selectExpr(*columns), cap)
    partition_stats = (
        limited.groupBy(F.spark_partition_id())
        .agg(F.sum("copies"), F.max("loan_identifier"))
        .collect()
    )
    _, row_counts, max_loan_ids = zip(*partition_stats)
    assert (
        sum(row_counts) == min(cap, 600_000)
        and max(max_loan_ids) == (sum(row_counts) - 1) // 2
    )
    assert max(row_counts) < sum(row_counts)


@pytest.mark.parametrize("first_scored", [0, 900, 9_000])
def test_cohort_limit_is_exact_when_low_loan_ids_are_missing(spark, first_scored):
    tape = spark.range(10_000).toDF("loan_identifier")
    cohort = make_cohort(spark, [(700, 700, 0)] * 10_000).where(
        F.col("loan_identifier") >= first_scored
    )
    limited_rows = build_limited_cohort(
        lambda _, scored: scored, [tape, cohort], 20
    ).collect()
    assert sorted(row.loan_identifier for row in limited_rows) == [
        *range(first_scored, first_scored + 20)
    ]


def test_bootstrap_interval_matches_normal_approximation(spark, medium_folder):
    *scores, label = np.array(
        select(
            medium_folder, "SELECT fico_score, vs4_trimerge, is_delinquent FROM cohort"
        )
    ).T
    fico, vs4 = (
        (np.sign(score[label == 0] - score[label == 1][:, None]) + 1) / 2
        for score in scores
    )
    intervals = {
        name: stats
        for name, *stats in ranking.bootstrap_auc_intervals(
            spark, medium_folder
        ).collect()
    }
    for name, concordance in {
        "fico_auc": fico,
        "vs4_auc": vs4,
        "gap": vs4 - fico,
    }.items():
        std_error = np.sqrt(
            sum(
                concordance.mean(axis).var(ddof=1) / concordance.shape[1 - axis]
                for axis in (0, 1)
            )
        )
        estimate, *bounds = intervals[name]
        assert estimate == pytest.approx(concordance.mean())
        assert bounds == pytest.approx(
            [estimate - 1.96 * std_error, estimate + 1.96 * std_error],
            abs=0.5 * std_error,
        )


def test_bootstrap_does_not_depend_on_partitioning(awkward):
    reshuffled = cohort_of_merged(awkward.merged().repartition(11))
    assert sorted(area_intervals(awkward.cohort(), 20).collect()) == sorted(
        area_intervals(reshuffled, 20).collect()
    )


@pytest.mark.parametrize(
    ("rows", "area"), [([], None), ([(600, 600, 1), (700, 700, 0)], 1.0)]
)
def test_resamples_without_both_classes_are_skipped(spark, rows, area):
    intervals = area_intervals(make_cohort(spark, rows), 50).collect()
    assert len(intervals) == 3 and ("fico_auc", area, area, area) in intervals


def test_approx_percentiles_are_within_rank_error_bounds(spark, medium_folder):
    measures = ("score_difference", "original_upb", "original_interest_rate")
    values = defaultdict(list)
    for quarter, *row in select(
        medium_folder,
        f"SELECT acquisition_quarter, {', '.join(measures)} FROM valid_loans",
    ):
        for measure, value in zip(measures, row):
            if value is not None:
                values[quarter, measure].append(float(value))

    estimates = agreement.approx_quarter_percentiles(spark, medium_folder).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 7 * len(values)
    for quarter, measure, percentile, count, estimate in estimates:
        group = np.array(values[quarter, measure])
        assert count == len(group) and estimate in group
        assert (group < estimate).sum() <= (percentile / 100 + 0.001) * count + 1
        assert (group <= estimate).sum() >= (percentile / 100 - 0.001) * count - 1


@pytest.mark.parametrize("portfolio", ["medium", "awkward", "empty"])
def test_approx_distinct_loan_counts_are_within_tolerance(spark, request, portfolio):
    folder = request.getfixturevalue(f"{portfolio}_folder")
    exact = select(
        folder,
        "SELECT if(grouping(pool_id) = 1, 'all', 'pool'), pool_id, count(*), count(DISTINCT loan_identifier)"
        " FROM loan_tape GROUP BY ROLLUP (pool_id)",
    )
    estimates = {
        row[:3]: row[3]
        for row in agreement.approx_distinct_loans(spark, folder).collect()
    }
    assert estimates == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.03)


def test_merged_sketches_count_overlapping_loans_once(spark):
    loans = spark.range(100).selectExpr("id AS loan_identifier", "1L AS pool_id")
    first, second = (
        pools.build_loan_sketches(loans.where(f"loan_identifier {bound}"))
        for bound in ("< 60", ">= 40")
    )
    merged = pools.estimate_distinct_loans(first.union(second))
    assert_same_rows(merged.collect(), [("pool", 1, 120, 100), ("all", None, 120, 100)])


@pytest.mark.parametrize(("gap", "lead"), [(80, "vs4_lead"), (-80, "fico_lead")])
def test_search_finds_injected_segment_without_redundant_subsegments(sample, gap, lead):
    in_segment = (F.col("loan_purpose") == "C") & (F.col("property_type") == "SF")
    loans = sample.valid_loans().withColumn(
        "vs4_trimerge", F.col("fico_score") + F.when(in_segment, gap).otherwise(5)
    )

    findings = segments.find_divergent_segments(loans).collect()
    for finding in ("wide_gaps", lead):
        best, *others = (row for row in findings if row.finding == finding)
        assert best.segment == "loan_purpose=C & property_type=SF"
        assert best.significant and best.high_divergence_share > 0.99
        assert not any(best.segment in other.segment for other in others)


def test_segment_metrics_match_sql_aggregates(spark, medium_folder):
    findings = agreement.divergent_segment_search(spark, medium_folder)
    (segment_row,) = findings.where(
        "finding = 'fico_lead' AND segment = 'high_dti_flag=TRUE'"
    ).collect()
    expected = select(
        medium_folder,
        "SELECT count(gap), avg(gap), avg(abs(gap)), avg(CAST(abs(gap) > 50 AS INT))"
        " FROM (SELECT score_difference AS gap FROM valid_loans WHERE original_dti > 43)",
    )
    assert_same_rows([segment_row[3:7]], expected)


def test_all_significant_segments_are_reported_unless_top_is_set(spark):
    exprs = dict.fromkeys(
        (
            "loan_purpose",
            "property_type",
            "occupancy_status",
            "first_time_homebuyer_flag",
        ),
        "'X'",
    )
    exprs |= {
        "property_state": "string(id % 30)",
        "acquisition_quarter": "'2020Q1'",
        "fico_score": "700",
    }
    exprs |= {
        "original_ltv": "50",
        "original_dti": "30",
        "vs4_trimerge": "if(id % 30 < 12, 760, 700)",
    }
    loans = spark.range(3_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
    assert (
        segments.find_divergent_segments(loans)
        .where("finding = 'wide_gaps' AND significant")
        .count()
        == 12
    )
    assert segments.find_divergent_segments(loans, top=2).count() == 6
