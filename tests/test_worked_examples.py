"""Small test cases with hand-calculated expected values, independent of both the operators and their SQL."""

from datetime import date, datetime, timedelta, timezone
from math import log

import pytest

from scoreduel.operators import (
    agreement,
    cutoffs,
    discrimination,
    distributions,
    history,
    performance,
)
from scoreduel.operators.frames import create_dataframe
from scoreduel.plans.resolution import resolve_loans
from scoreduel.schemas import INPUT_TABLES, to_ddl
from tests.support import assert_same_rows, make_cohort

APRIL, MAY, JUNE, JULY = (date(2025, month, 1) for month in (4, 5, 6, 7))
MAY_START = datetime(2025, 5, 1, tzinfo=timezone.utc)
VALID_SCHEMA = "loan_identifier bigint, acquisition_quarter string, fico_score int, vs4_trimerge int"


@pytest.fixture(scope="module")
def ten_loans(spark):
    """Return six current and four delinquent loans, with 3, 1 and 0 delinquent at FICO 600, 700 and 800."""
    rows = [
        (600, 600, 1, 3),
        (600, 700, 0, 1),
        (700, 600, 1, 1),
        (700, 700, 0, 2),
        (800, 700, 0, 3),
    ]
    return make_cohort(spark, rows)


def make_input_rows(spark, table_name, columns, rows):
    """Create a DataFrame with an input table's schema, filling unspecified columns with nulls."""
    padded_rows = (
        [*map(dict(zip(columns, row)).get, INPUT_TABLES[table_name])] for row in rows
    )
    return create_dataframe(spark, padded_rows, to_ddl(INPUT_TABLES[table_name]))


def make_status_reports(spark, *rows):
    """Create status reports from (loan, month, status); a later row for the same loan and month is a correction."""
    rows_with_ids = [(report_id, *row, MAY_START) for report_id, row in enumerate(rows)]
    return make_input_rows(
        spark, "status_reports", INPUT_TABLES["status_reports"], rows_with_ids
    )


def make_valid_loans(spark, *rows):
    return create_dataframe(
        spark, [(loan_id, *row) for loan_id, row in enumerate(rows)], VALID_SCHEMA
    )


def collect_fico_rows(metrics_df):
    return metrics_df.filter("score_name = 'fico_score'").drop("score_name").collect()


def test_ks_statistic(ten_loans):
    expected = [
        ("fico_score", 3 / 4 - 1 / 6, 600, 3 / 4, 1 / 6),
        ("vs4_trimerge", 1.0, 600, 1.0, 0.0),
    ]
    assert_same_rows(cutoffs.compute_ks_statistic(ten_loans).collect(), expected)


def test_decile_gains(ten_loans):
    expected = [
        (1, 600, 600, 4, 3, 15 / 8, 0.75),
        (5, 700, 700, 3, 1, 5 / 6, 1.0),
        (8, 800, 800, 3, 0, 0.0, 1.0),
    ]
    assert_same_rows(
        collect_fico_rows(cutoffs.compute_decile_gains(ten_loans)), expected
    )


def test_swap_sets(ten_loans):
    expected = [
        (60, "both", 700, 700, 5, 0, 0.0),
        (60, "fico_only", 700, 700, 1, 1, 1.0),
        (60, "vs4_only", 700, 700, 1, 0, 0.0),
        (60, "neither", 700, 700, 3, 3, 1.0),
    ]
    assert_same_rows(cutoffs.compute_swap_sets(ten_loans, [60]).collect(), expected)


def test_weight_of_evidence(ten_loans):
    # With additive smoothing of 0.5 per bin, current shares are 3/15, 5/15, 7/15 and delinquent 7/11, 3/11, 1/11.
    low_woe = log(33 / 105)
    mid_woe = log(55 / 45)
    high_woe = log(77 / 15)
    info_value = (
        (3 / 15 - 7 / 11) * low_woe
        + (5 / 15 - 3 / 11) * mid_woe
        + (7 / 15 - 1 / 11) * high_woe
    )
    expected = [
        (600, 1, 3, low_woe, info_value),
        (700, 2, 1, mid_woe, info_value),
        (800, 3, 0, high_woe, info_value),
    ]
    assert_same_rows(
        collect_fico_rows(cutoffs.compute_weight_of_evidence(ten_loans)), expected
    )


def test_population_stability_index(spark):
    loans = make_valid_loans(spark, ("A", 619, None), ("B", 780, None))
    # Smoothed shares per quarter: 3/8 in its loan's band, 1/8 elsewhere. Overall: 3/10 per outer band, 1/10 elsewhere.
    psi = (
        (3 / 8 - 0.3) * log(3 / 8 / 0.3)
        + (1 / 8 - 0.3) * log(1 / 8 / 0.3)
        + 4 * (1 / 8 - 0.1) * log(1 / 8 / 0.1)
    )
    assert_same_rows(
        collect_fico_rows(distributions.compute_stability_index(loans)),
        [("A", 1, psi), ("B", 1, psi)],
    )


def test_quarterly_gap_trend(spark):
    gaps = [
        ("2020Q1", 60),
        ("2020Q1", 20),
        ("2020Q4", -50),
        ("2021Q1", 10),
        ("2021q1", -300),
    ]
    loans = make_valid_loans(
        spark, *((quarter, 700, 700 + gap) for quarter, gap in gaps)
    )
    expected = [
        ("2020Q1", 2, 40.0, 2, 40.0, 1 / 2, None),
        ("2020Q4", 1, -50.0, 3, 10.0, 1 / 3, None),
        ("2021Q1", 1, 10.0, 2, -20.0, 0.0, 40.0),
    ]
    assert_same_rows(agreement.compute_quarterly_gap_trend(loans).collect(), expected)


def test_forward_aucs(spark):
    cohort = make_cohort(
        spark, [(600, 700, 0), (700, 700, 0), (800, 650, 0), (500, 500, 1)]
    )
    may_reports = [
        (0, MAY, "00"),
        (0, MAY, "01"),
        (1, MAY, "00"),
        (2, MAY, "00"),
        (3, MAY, "05"),
    ]
    reports = make_status_reports(spark, *may_reports, (0, JUNE, "XX"), (1, JUNE, "00"))
    expected = [(MAY, 3, 1, 1.0, 0.25), (JUNE, 1, 0, None, None)]
    assert_same_rows(
        discrimination.compute_forward_aucs(cohort, reports).collect(), expected
    )


def test_roll_rates(spark):
    statuses = {
        0: ("00", "01"),
        1: ("00", "00"),
        2: ("-1", "00"),
        3: ("07", "02"),
        4: ("XX", "00"),
    }
    report_rows = [
        (loan_id, *report)
        for loan_id, pair in statuses.items()
        for report in zip((APRIL, MAY), pair)
    ]
    expected = [(APRIL, 0, 0, 2, 2 / 3), (APRIL, 0, 1, 1, 1 / 3), (APRIL, 3, 2, 1, 1.0)]
    assert_same_rows(
        performance.compute_roll_rates(
            make_status_reports(spark, *report_rows, (0, JULY, "03"))
        ).collect(),
        expected,
    )


def test_survival_by_band(spark):
    cohort = make_cohort(spark, [(700, 700, 0)] * 4 + [(700, 700, 1)])
    reports = make_status_reports(
        spark,
        (0, APRIL, "01"),
        (0, MAY, "00"),
        (1, APRIL, "00"),
        (2, MAY, "02"),
        (3, JUNE, "00"),
        (4, MAY, "02"),
    )
    expected = [(3, APRIL, 4, 1, 3 / 4), (3, MAY, 2, 1, 3 / 8), (3, JUNE, 1, 0, 3 / 8)]
    assert_same_rows(
        collect_fico_rows(performance.survival_by_band(cohort, reports)), expected
    )


def test_rescoring_migration(spark):
    loans = make_valid_loans(spark, *[("A", None, 700)] * 4)
    rows = [
        (n, *row, MAY_START)
        for n, row in enumerate([(0, 500), (0, 740), (1, 710), (2, 730), (3, 999)])
    ]
    updates = make_input_rows(
        spark,
        "score_updates",
        ("update_id", "loan_identifier", "vs4_trimerge", "issued_at"),
        rows,
    )
    expected = [(3, 3, 2, 20.0, 2 / 3), (3, 4, 1, 40.0, 1 / 3)]
    assert_same_rows(
        performance.compute_rescoring_migration(loans, updates).collect(), expected
    )


def test_as_of_join_excludes_boundary_timestamp_and_preserves_null_scores(spark):
    before_midnight = MAY_START - timedelta(microseconds=1)
    initial = [(1, 700, before_midnight), (1, 720, MAY_START), (2, 650, None)]
    scores = make_input_rows(
        spark, "loan_scores", ("loan_identifier", "vs4_trimerge", "scored_at"), initial
    )
    updates = make_input_rows(
        spark,
        "score_updates",
        ("update_id", "loan_identifier", "issued_at"),
        [(9, 1, MAY_START)],
    )
    reports = make_status_reports(
        spark,
        (1, APRIL, "00"),
        (1, MAY, "XX"),
        (1, JUNE, "02"),
        (2, MAY, "00"),
        (None, MAY, "00"),
    )
    expected = [
        (1, APRIL, 0, None, None, None),
        (1, MAY, None, "initial", before_midnight, 700),
        (1, JUNE, 1, "update", MAY_START, None),
        (2, MAY, 0, None, None, None),
    ]
    assert_same_rows(
        history.join_scores_as_of(reports, scores, updates).collect(), expected
    )


def test_resolution_keeps_latest_record_without_backfilling_nulls(spark, tmp_path):
    versions = [
        (1, APRIL, 800),
        (1, MAY, None),
        (1, MAY, None),
        (1, None, 810),
        (2, MAY, 700),
    ]
    tape = make_input_rows(
        spark,
        "loan_tape",
        ("loan_identifier", "reporting_period", "fico_score"),
        versions,
    )
    scores = make_input_rows(
        spark, "loan_scores", ("loan_identifier", "vs4_trimerge"), [(1, 999), (1, 650)]
    )
    loans = resolve_loans(tape, scores, str(tmp_path))
    columns = (
        "loan_identifier",
        "reporting_period",
        "fico_score",
        "vs4_trimerge",
        "tape_rows",
        "score_rows",
    )
    assert loans.select(*columns).collect() == [(1, MAY, None, 999, 4, 2)]
