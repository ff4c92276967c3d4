"""Pre-load data quality checks for the comparison table's constraints, which Parquet cannot enforce.

Apart from the primary key, each rule checks individual columns. It can therefore be evaluated on the tape and
the scores separately, before the join fans out on duplicate keys.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreduel.errors import ConstraintError
from scoreduel.functions.loans import PERCENT_RANGE, SCORE_RANGE
from scoreduel.functions.parsing import parse
from scoreduel.functions.statistics import total
from scoreduel.operators.frames import union_all
from scoreduel.operators.merge import count_per_loan, is_matched, merge_scores
from scoreduel.operators.skew import KeyProfile, profile_keys, lookup_rows_by_key
from scoreduel.schemas import (
    COMPARISON_TYPES,
    DTI,
    FICO,
    LOAN_ID,
    LTV,
    QUARTER,
    VS4,
    max_length,
)
from scoreduel.workspace import scratch_table

PRIMARY_KEY = "primary_key"
DELIVERY_TIMES = ("reported_at", "scored_at")

# Rule name -> the column and its inclusive bounds.
RANGE_RULES = {
    "chk_fico_range": (FICO, SCORE_RANGE),
    "chk_vs4_range": (VS4, SCORE_RANGE),
    "chk_ltv_range": (LTV, PERCENT_RANGE),
    "chk_dti_range": (DTI, PERCENT_RANGE),
}

# Rule name -> column -> SQL predicate. As in a SQL CHECK constraint, a predicate that evaluates to null passes.
RULES = {
    **{
        rule: {column: f"{column} BETWEEN {low} AND {high}"}
        for rule, (column, (low, high)) in RANGE_RULES.items()
    },
    "quarter_not_null": {QUARTER: f"{QUARTER} IS NOT NULL"},
    "text_length": {
        column: f"length({column}) <= {max_length(sql_type)}"
        for column, sql_type in COMPARISON_TYPES.items()
        if max_length(sql_type) and column != LOAN_ID
    },
}


def build_rules_predicate_sql(columns: Collection[str], *rules: str) -> str:
    """Build a SQL predicate that checks the named rules on ``columns`` only. It never evaluates to null."""
    predicates = [
        predicate
        for rule in rules
        for column, predicate in RULES[rule].items()
        if column in columns
    ]
    return (
        " AND ".join(f"({predicate}) IS NOT FALSE" for predicate in predicates)
        or "TRUE"
    )


def get_validated_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that at least one rule checks."""
    return [
        column
        for column in df.columns
        if any(column in predicates for predicates in RULES.values())
    ]


def violates_rules(df: DataFrame, *rules: str) -> Column:
    """Return whether a row violates any of the named rules, checking only the columns present in ``df``."""
    return ~F.expr(build_rules_predicate_sql(df.columns, *rules))


def filter_unique_valid_rows(table: DataFrame) -> DataFrame:
    """Return the tape or score rows that have a unique, non-null loan ID and pass all applicable rules."""
    return table.sparkSession.sql(
        _unique_valid_rows_sql("{table}", table.columns), table=table
    )


def valid_loans_sql(
    tape_columns: Collection[str], score_columns: Collection[str]
) -> str:
    """Build the query for :func:`valid_loans`, with ``{tape}`` and ``{scores}`` as table placeholders."""
    tape_sql = _unique_valid_rows_sql("{tape}", tape_columns)
    scores_sql = _unique_valid_rows_sql("{scores}", score_columns)
    return f"SELECT * FROM ({tape_sql}) JOIN ({scores_sql}) USING ({LOAN_ID})"


def valid_loans(tape: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the joined rows that pass every rule.

    All rows with a duplicate loan ID are dropped, since the correct one is unknown. Each side is aggregated
    to one row per loan first. Partial aggregation reduces hot keys before the shuffle, and the join reuses
    that shuffle.
    """
    return tape.sparkSession.sql(
        valid_loans_sql(tape.columns, scores.columns), tape=tape, scores=scores
    )


def rejected_loans(tape: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the full joined rows that :func:`valid_loans` excludes, with the violated rules in ``reasons``."""
    per_loan = count_per_loan(
        tape,
        scores,
        {"tape_faults": violates_rules(tape, *RULES)},
        {"score_faults": violates_rules(scores, *RULES)},
    )
    has_violations = F.col("tape_faults") + F.col("score_faults") > 0
    rejected_keys = per_loan.filter(is_matched() & (_is_duplicate() | has_violations))
    rejected_keys = scratch_table(
        rejected_keys.select(LOAN_ID, _is_duplicate().alias("repeated")),
        "rejected-loans",
    )

    profiles = profile_keys(LOAN_ID, tape, scores)
    tape_rows = lookup_rows_by_key(tape, rejected_keys, LOAN_ID, profiles[0])
    score_rows = lookup_rows_by_key(
        scores, rejected_keys.select(LOAN_ID), LOAN_ID, profiles[1]
    )
    merged = merge_scores(tape_rows, score_rows, profiles)
    violations = {rule: violates_rules(merged, rule) for rule in RULES} | {
        PRIMARY_KEY: F.col("repeated")
    }
    reasons = F.concat_ws(
        ",", *(F.when(violations[rule], rule) for rule in sorted(violations))
    )
    return merged.withColumn("reasons", reasons).drop("repeated")


def count_violations(tape: DataFrame, scores: DataFrame) -> DataFrame:
    """Count the joined rows that violate each rule. A row is counted under every rule it violates."""
    per_loan = count_per_loan(
        tape,
        scores,
        {f"tape_{rule}": ~violates_rules(tape, rule) for rule in RULES},
        {f"score_{rule}": ~violates_rules(scores, rule) for rule in RULES},
    )
    merged_rows = F.col("tape_rows") * F.col("score_rows")
    totals = per_loan.filter(is_matched()).agg(
        total(merged_rows).alias("checked_rows"),
        total(merged_rows, _is_duplicate()).alias(PRIMARY_KEY),
        *(
            total(merged_rows - F.col(f"tape_{rule}") * F.col(f"score_{rule}")).alias(
                rule
            )
            for rule in RULES
        ),
    )
    by_rule = totals.unpivot(
        "checked_rows", [*RULES, PRIMARY_KEY], "rule_name", "violations"
    )
    passed = F.col("violations") == 0
    return by_rule.select(
        "rule_name", "checked_rows", "violations", passed.alias("passed")
    )


def require_valid(tape: DataFrame, scores: DataFrame) -> None:
    """Raise :class:`ConstraintError` listing the violated rules if any joined row is invalid."""
    failed_rules = [
        rule for rule in count_violations(tape, scores).collect() if not rule.passed
    ]
    if failed_rules:
        details = ", ".join(
            f"{rule.rule_name} ({rule.violations} rows)" for rule in failed_rules
        )
        raise ConstraintError(f"Merged rows break {details}")


def find_key_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find the null and duplicate loan IDs in each named table, and flag those whose rows differ.

    Rows that differ only in delivery time are treated as redeliveries of the same version. Keys are counted
    first, so that full rows are shuffled only for duplicate keys.
    """
    counts = (
        table.groupBy(LOAN_ID).count().withColumn("found_in", F.lit(name))
        for name, table in tables.items()
    )
    duplicate_keys = scratch_table(
        union_all(counts).filter(F.col("count") > 1), "repeated-loans"
    )

    def count_versions(name: str, profile: KeyProfile) -> DataFrame:
        payload = tables[name].drop(*DELIVERY_TIMES)
        lookup_keys = duplicate_keys.filter(F.col("found_in") == name).select(LOAN_ID)
        null_key_rows = payload.filter(F.col(LOAN_ID).isNull())
        rows = lookup_rows_by_key(payload, lookup_keys, LOAN_ID, profile).unionByName(
            null_key_rows
        )
        per_loan = (
            rows.groupBy(*rows.columns)
            .count()
            .groupBy(F.lit(name).alias("found_in"), LOAN_ID)
        )
        return per_loan.agg(
            F.sum("count").alias("row_count"), F.count("*").alias("version_count")
        )

    version_counts = union_all(
        map(count_versions, tables, profile_keys(LOAN_ID, *tables.values()))
    )
    return version_counts.withColumn("conflicting", F.col("version_count") > 1)


def count_type_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the raw string values that do not conform to the comparison table's schema, per table and column."""

    def count_column_violations(column: str) -> Column:
        raw_value = F.col(column)
        sql_type = COMPARISON_TYPES[column]
        length_limit = max_length(sql_type)
        is_valid = (
            F.length(raw_value) <= length_limit
            if length_limit
            else parse(raw_value, sql_type).isNotNull()
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count_if(raw_value != "").alias("value_count"),
            F.count_if((raw_value != "") & ~is_valid).alias("violations"),
        )

    return union_all(
        table.agg(
            F.array(
                *(
                    count_column_violations(name)
                    for name in table.columns
                    if name in COMPARISON_TYPES
                )
            ).alias("all")
        ).select(F.lit(table_name).alias("found_in"), F.inline("all"))
        for table_name, table in tables.items()
    )


def _unique_valid_rows_sql(source: str, columns: Collection[str]) -> str:
    # Only single-row groups are kept, so max() returns that row's value.
    aggregates_sql = "".join(
        f", max(`{name}`) AS `{name}`" for name in columns if name != LOAN_ID
    )
    flagged_sql = f"SELECT *, {build_rules_predicate_sql(columns, *RULES)} AS passes FROM {source} WHERE {LOAN_ID} IS NOT NULL"
    return f"SELECT {LOAN_ID}{aggregates_sql} FROM ({flagged_sql}) GROUP BY {LOAN_ID} HAVING count(*) = 1 AND max(passes)"


def _is_duplicate() -> Column:
    return F.greatest("tape_rows", "score_rows") > 1
