from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreduel.functions import loans, parsing, statistics
from scoreduel.operators.frames import create_dataframe


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("sql_type", "cases"),
    [
        (
            "int",
            {
                " 007 ": 7,
                "-0": 0,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                "+1": None,
            },
        ),
        (
            "int",
            {
                "\t1": None,
                "1\n": None,
                "١": None,
                "": None,
                "- 1": None,
                "0" * 60 + "5": 5,
            },
        ),
        ("bigint", {"000000000501": 501, "9223372036854775808": None}),
        (
            "decimal(5,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "999.995": None,
                "1e2": None,
            },
        ),
        (
            "decimal(5,2)",
            {
                ".5": None,
                "5.": None,
                "9" * 60: None,
                "0.00" + "4" + "9" * 60: Decimal(0),
            },
        ),
        ("string", {" 07 ": " 07 ", "": None}),
        (
            "date",
            {
                "032025": date(2025, 3, 1),
                "132025": None,
                "32025": None,
                " 032025": None,
                "010000": None,
            },
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, sql_type, cases):
    assert evaluate(
        spark, parsing.parse(F.col("text"), sql_type), "text string", zip(cases)
    ) == [*cases.values()]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text('|"a \\é', max_size=12), min_size=100, max_size=100))
def test_lines_split_at_pipes_outside_quotes(spark, lines):
    def reference_split(line):
        fields, in_quotes = [""], False
        for character in line:
            if character == '"':
                in_quotes = not in_quotes
            elif character == "|" and not in_quotes:
                fields.append("")
            else:
                fields[-1] += character
        return fields

    fields = parsing.split_fields(F.col("line"))
    assert evaluate(spark, fields, "line string", zip(lines)) == [
        reference_split(line) for line in lines
    ]


def test_long_quoted_field_is_not_split(spark):
    remarks = "word | " * 200_000
    field = parsing.split_fields(F.col("line"))[1]
    assert evaluate(spark, field, "line string", [(f'a|"{remarks}"|b',)]) == [remarks]


def test_delinquency_label_is_null_for_unknown_status(spark):
    cases = {
        "00": 0,
        "01": 1,
        " 2 ": 1,
        "-1": 0,
        "XX": None,
        "NaN": None,
        "": None,
        "1234567890": None,
        None: None,
    }
    label = loans.delinquency_label(loans.months_delinquent())
    assert evaluate(spark, label, "delinquency_status string", zip(cases)) == [
        *cases.values()
    ]


def test_divergence_category_uses_absolute_difference(spark):
    rows = [
        (700, 725),
        (700, 726),
        (700, 650),
        (700, 649),
        (700, None),
        (-(2**31), 2**31 - 1),
    ]
    categories = evaluate(
        spark, loans.divergence_category(), "fico_score int, vs4_trimerge int", rows
    )
    assert [text and text.split()[0] for text in categories] == [
        "Low",
        "Medium",
        "Medium",
        "High",
        None,
        "High",
    ]


def test_score_ratio_rounds_half_up(spark):
    ratios = evaluate(
        spark,
        loans.score_ratio(),
        "fico_score int, vs4_trimerge int",
        [(800, 802), (0, 700)],
    )
    assert ratios == [Decimal("1.003"), None]


def test_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, timezone.utc)
        for year in (1969, 2025)
    ]
    assert evaluate(session, loans.utc_date("at"), "at timestamp", zip(timestamps)) == [
        ts.date() for ts in timestamps
    ]


def test_weighted_statistics_keep_precision_with_large_weights(spark):
    df = create_dataframe(
        spark, [(849, 700, 10**12), (851, 700, 10**12)], "x int, y int, n bigint"
    )
    stats_df = df.agg(
        statistics.weighted_mean("x", "n"),
        statistics.weighted_stddev("x", "n"),
        statistics.weighted_stddev("y", "n"),
        statistics.weighted_correlation("x", "y", "n"),
    )
    assert stats_df.first() == (850, pytest.approx(1, rel=1e-12), 0, None)
