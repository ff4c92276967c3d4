import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreduel.errors import ClassTooSmallError
from scoreduel.operators import sampling
from scoreduel.operators.cohort import (
    COHORT_COLUMNS,
    cohort_of_merged,
    count_outcomes,
    count_by_score_pair,
)
from scoreduel.queries import modelling
from tests.support import assert_same_rows, select, make_cohort


def counts(df, *columns):
    return {tuple(key): count for *key, count in df.groupBy(*columns).count().collect()}


@settings(database=None)
@given(st.integers(2, 10**12), st.integers(2, 10**12))
def test_quotas_sum_to_train_size_and_preserve_class_proportions(
    current_count, delinquent_count
):
    quotas = sampling.training_quotas(delinquent_count, current_count, 70)
    total_count = current_count + delinquent_count
    assert sum(quotas) == 7 * total_count // 10
    assert 2 * abs(quotas[1] * total_count - sum(quotas) * current_count) <= total_count


def test_quota_rounding_tie_favours_current_class():
    assert sampling.training_quotas(5, 5, 70) == (3, 4)


def test_split_counts_are_exact_for_weighted_rows(spark):
    split_df = sampling.stratified_split(
        make_cohort(spark, [(700, 700, 0, 90), (600, 600, 1, 10)])
    ).rows
    split_sizes = counts(split_df, "is_delinquent", "split_name")
    assert split_sizes == {
        (0, "train"): 63,
        (0, "test"): 27,
        (1, "train"): 7,
        (1, "test"): 3,
    }


def test_split_distributes_high_weight_row_across_partitions(spark):
    split_df = sampling.stratified_split(
        make_cohort(spark, [(700, 700, 0, 999_990), (600, 600, 1, 10)])
    ).rows
    assert counts(split_df, "split_name") == {("train",): 700_000, ("test",): 300_000}
    assert max(counts(split_df, F.spark_partition_id()).values()) < 300_000


def test_split_is_complete_and_unbiased(spark, medium_folder):
    split_df = modelling.stratified_split(spark, medium_folder)
    cohort_rows = select(
        medium_folder,
        "SELECT loan_identifier, fico_score, vs4_trimerge, is_delinquent FROM cohort",
    )
    assert_same_rows(split_df.drop("split_name").collect(), cohort_rows)

    classes = split_df.toPandas().groupby("is_delinquent")
    quotas = dict(
        zip((1, 0), sampling.training_quotas(classes.size()[1], classes.size()[0], 70))
    )
    for label, pdf in classes:
        test_pdf = pdf[pdf.split_name == "test"]
        assert len(test_pdf) == len(pdf) - quotas[label]
        for column in ("loan_identifier", "fico_score"):
            assert abs(test_pdf[column].mean() - pdf[column].mean()) < 4 * pdf[
                column
            ].std() / math.sqrt(len(test_pdf))


def test_split_depends_on_seed_but_not_on_order_or_weighting(awkward):
    def collect_split(df, seed=42):
        return sorted(
            sampling.stratified_split(
                df.select(*COHORT_COLUMNS, "copies"), seed=seed
            ).rows.collect()
        )

    baseline = collect_split(awkward.cohort())
    assert collect_split(cohort_of_merged(awkward.merged().repartition(13))) == baseline
    assert collect_split(awkward.cohort(), seed=1) != baseline


def test_split_rows_match_split_counts_with_extra_columns(awkward):
    df = sampling.stratified_split(awkward.cohort("original_ltv", "original_dti")).rows
    counts_df = sampling.split_counts(awkward.cohort())
    assert_same_rows(
        count_by_score_pair(df, ["split_name"]).select(counts_df.columns).collect(),
        counts_df.collect(),
    )


def test_random_allocation_is_uniform_over_subsets():
    rng, trials = np.random.default_rng(0), 20_000
    observed = Counter(
        tuple(sampling.deal(rng, np.array([1, 2, 4]), [3, 4])[:, 0])
        for _ in range(trials)
    )
    subsets = Counter(
        tuple(map(subset.count, "abc")) for subset in combinations("abbcccc", 3)
    )
    expected = {outcome: count / subsets.total() for outcome, count in subsets.items()}
    assert {
        outcome: count / trials for outcome, count in observed.items()
    } == pytest.approx(expected, abs=0.012)


def test_split_counts_handle_large_weights_without_exploding_rows(spark):
    counts_df = sampling.split_counts(
        make_cohort(spark, [(700, 700, 0, 9 * 10**11), (600, 600, 1, 10**11)])
    )
    assert sorted(
        counts_df.where("split_name = 'test'").select("bad", "good").collect()
    ) == [(0, 27e10), (3e10, 0)]


def test_remainder_rows_are_assigned_to_first_folds(spark):
    cohort_df = make_cohort(
        spark, [(score, 700, 0) for score in range(1_003)] + [(600, 600, 1, 7)]
    )
    folds = count_outcomes(sampling.fold_counts(cohort_df), "fold").collect()
    assert sorted(folds) == [
        (0, 2, 201),
        (1, 2, 201),
        (2, 1, 201),
        (3, 1, 200),
        (4, 1, 200),
    ]


@pytest.mark.parametrize(
    ("deal", "rows"),
    [
        (sampling.stratified_split, []),
        (sampling.stratified_split, [(700, 700, 0, 50), (600, 600, 1, 1)]),
        (sampling.fold_counts, [(700, 700, 0, 50), (600, 600, 1, 4)]),
    ],
)
def test_split_raises_when_class_is_too_small(spark, deal, rows):
    with pytest.raises(ClassTooSmallError):
        deal(make_cohort(spark, rows))


@pytest.mark.parametrize("portfolio", ["awkward", "empty"])
def test_sample_takes_ten_percent_of_each_stratum(spark, request, portfolio):
    folder = request.getfixturevalue(f"{portfolio}_folder")
    sampled_rows = modelling.stratified_sample(spark, folder).collect()
    columns = (
        "loan_identifier, acquisition_quarter, is_delinquent, fico_score, vs4_trimerge"
    )
    cohort_rows = select(folder, f"SELECT {columns} FROM cohort")

    assert Counter(row[:5] for row in sampled_rows) <= Counter(cohort_rows)
    strata = Counter(row[1:3] for row in cohort_rows)
    expected = {
        (*stratum, size / math.ceil(size / 10)): math.ceil(size / 10)
        for stratum, size in strata.items()
    }
    assert Counter((*row[1:3], row.sample_weight) for row in sampled_rows) == expected


def test_sampling_above_sort_limit_matches_full_sort(spark, medium_folder, monkeypatch):
    queries = (modelling.stratified_sample, modelling.stratified_split)
    full_sort_results = [query(spark, medium_folder).collect() for query in queries]
    monkeypatch.setattr(sampling, "_MAX_SORTED_ROWS", 1)
    for query, expected in zip(queries, full_sort_results):
        assert_same_rows(query(spark, medium_folder).collect(), expected)
