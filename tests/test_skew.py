import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from scoreduel.operators import merge, quality, skew
from scoreduel.operators.cohort import build_cohort, limit_cohort, build_limited_cohort
from scoreduel.operators.discrimination import rank_scores
from tests.support import assert_same_rows, physical_plan


@pytest.fixture
def shuffling(spark):
    """Return a session without auto-broadcast or AQE partition coalescing, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def make_skewed_df(spark, row_count, hot_key_rows, value_col):
    key = F.when(F.col("id") < hot_key_rows, -1).when(
        F.col("id") % 50 > 0, F.col("id") + 2**40
    )
    return spark.range(row_count, numPartitions=16).select(
        key.alias("key"), (F.col("id") % 7).alias(value_col)
    )


def test_profile_counts_rows_and_finds_only_hot_keys(spark):
    skewed, uniform = skew.profile_keys(
        "key",
        make_skewed_df(spark, 90_000, 30_000, "a"),
        make_skewed_df(spark, 90_000, 20, "b"),
    )
    assert (skewed.rows, list(skewed.heavy)) == (90_000, [-1])
    assert skewed.heavy[-1] == pytest.approx(30_000, rel=0.01)
    assert uniform == skew.KeyProfile(90_000, {})


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ({}, {}, ({}, {})),
        ({7: 2_000}, {}, ({}, {})),
        ({7: 250_000}, {8: 500_000}, ({7: 8}, {8: 16})),
        ({7: 20_000}, {7: 20_000}, ({7: 6}, {7: 6})),
        ({7: 500_000}, {7: 1_000}, ({7: 32}, {})),
    ],
)
def test_salt_buckets_scale_with_output_rows_per_key(spark, left, right, expected):
    assert (
        skew.plan_salt_buckets(
            spark, skew.KeyProfile(10**6, left), skew.KeyProfile(10**6, right)
        )
        == expected
    )


def test_salting_both_sides_matches_plain_join(spark):
    left_df = make_skewed_df(spark, 300, 40, "a")
    right_df = make_skewed_df(spark, 200, 30, "b")
    salted_df = skew.salted_join(
        left_df, right_df, "key", {-1: 5, 2**40 + 60: 2}, {-1: 3}
    )
    assert_same_rows(salted_df.collect(), left_df.join(right_df, "key").collect())


def test_hot_key_is_distributed_across_partitions(shuffling):
    joined_df = skew.balanced_join(
        make_skewed_df(shuffling, 90_000, 60_000, "a"),
        make_skewed_df(shuffling, 90_000, 1, "b"),
        "key",
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)


def test_unskewed_keys_use_plain_join(shuffling):
    joined_df = skew.weighted_join(
        make_skewed_df(shuffling, 9_000, 5, "a"),
        make_skewed_df(shuffling, 8_000, 5, "b"),
        "key",
    )
    assert physical_plan(joined_df).count(
        "Exchange"
    ) == 2 and "Aggregate" not in physical_plan(joined_df)


def test_weighted_join_matches_plain_join_row_counts(spark):
    left_df = make_skewed_df(spark, 3_000, 1_500, "a")
    right_df = make_skewed_df(spark, 2_000, 9, "b")
    weights = Counter()
    for *row, weight in skew.weighted_join(left_df, right_df, "key").collect():
        weights[tuple(row)] += weight
    assert weights == Counter(map(tuple, left_df.join(right_df, "key").collect()))


def test_hot_key_on_both_sides_does_not_cause_join_explosion(spark):
    df = spark.range(1_000_000).withColumn("loan_identifier", F.lit(5).cast("bigint"))
    tape_df = df.selectExpr(
        "loan_identifier",
        "int(700 - id % 2) AS fico_score",
        "string(id % 2) AS delinquency_status",
    )
    scores_df = df.selectExpr("loan_identifier", "int(600 + id % 5) AS vs4_trimerge")
    cohort_df = build_cohort(tape_df, scores_df)

    auc_rows = rank_scores(cohort_df, ["fico_score", "vs4_trimerge"]).collect()
    class_size = 5 * 10**11
    assert_same_rows(
        auc_rows,
        [
            ("fico_score", class_size, class_size, 1.0, 1),
            ("vs4_trimerge", class_size, class_size, 0.5, 2),
        ],
    )
    assert limit_cohort(cohort_df, 3).collect() == [(5, 699, 600, 1, 3)]
    assert merge.match_rate(tape_df, scores_df).first().merged_rows == 10**12
    assert quality.valid_loans(tape_df, scores_df).count() == 0


def test_hot_key_is_detected_at_low_relative_frequency(spark):
    df = spark.range(10_000_000).select(
        F.when(F.col("id") % 2_000 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert skew.weighted_join(df, df.alias("other"), "key").filter(
        "key = -1"
    ).collect() == [(-1, 25_000_000)]


def test_exceeding_hot_key_limit_does_not_cause_join_explosion(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 2)
    df = spark.range(10_000).select((F.col("id") % 5).alias("key"))
    assert sorted(skew.weighted_join(df, df.alias("other"), "key").collect()) == [
        (n, 4_000_000) for n in range(5)
    ]


def test_hot_key_does_not_prevent_column_pruning_or_filter_pushdown(
    shuffling, sample, tmp_path
):
    shuffling.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    min_loan_id = sample.cohort().agg(F.min("loan_identifier")).first()[0]
    copy_index = F.explode(
        F.sequence(
            F.lit(1),
            F.when(F.col("loan_identifier") == min_loan_id, 5_000).otherwise(1),
        )
    )
    sample.tape.withColumn("copy", copy_index).drop("copy").write.parquet(
        str(tmp_path / "tape")
    )
    tables = [
        shuffling.read.parquet(path)
        for path in (str(tmp_path / "tape"), sample.path("loan_scores"))
    ]

    preview_plan = physical_plan(merge.preview_merge(*tables))
    assert "_left_piece" in preview_plan
    assert [
        schema.count(":")
        for schema in re.findall(r"ReadSchema: struct<(.*)>", preview_plan)
    ] == [3, 3]
    limited_plan = physical_plan(build_limited_cohort(build_cohort, tables, 100))
    assert "_left_piece" in limited_plan
    filters = re.findall(
        rf"PushedFilters: .*(LessThanOrEqual|EqualTo)\(loan_identifier,{min_loan_id}\)",
        limited_plan,
    )
    assert len(filters) == limited_plan.count("FileScan")


def test_table_is_broadcast_only_within_row_limit(shuffling):
    def get_join_plan(row_count):
        return physical_plan(
            shuffling.range(9).join(
                skew.broadcast_if_small(shuffling.range(9), row_count), "id"
            )
        )

    assert "Broadcast" in get_join_plan(9)
    assert "Broadcast" not in get_join_plan(skew.MAX_BROADCAST_ROWS + 1)
