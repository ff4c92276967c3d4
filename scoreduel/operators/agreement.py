"""Agreement metrics between scores, independent of loan outcomes."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import (
    is_calendar_quarter,
    is_high_divergence,
    is_valid_score,
    quarter_number,
    score_difference,
)
from scoreduel.functions.statistics import (
    comoment,
    as_wide_integer,
    ratio,
    total,
    weighted_correlation,
    weighted_mean,
    weighted_stddev,
)
from scoreduel.operators.cohort import loan_count, count_by_score_pair, count_by_score
from scoreduel.operators.frames import named, union_all, with_placeholder_rows
from scoreduel.operators.roc import (
    join_score_lookup,
    total_loan_count,
    cumulative_loan_count,
    with_running_totals,
)
from scoreduel.schemas import ALL_SCORES, COPIES, FICO, QUARTER, COMPARED_SCORES, VS4
from scoreduel.workspace import checkpoint


def score_correlation(cohort: DataFrame) -> DataFrame:
    """Compute the cohort size, each score's mean and sample standard deviation, and their Pearson correlation."""
    metrics = {"samples": total(loan_count())}
    for prefix, score in COMPARED_SCORES.items():
        metrics[f"{prefix}_mean"] = weighted_mean(score, loan_count())
        metrics[f"{prefix}_stddev"] = weighted_stddev(score, loan_count())
    metrics["correlation"] = weighted_correlation(FICO, VS4, loan_count())
    return count_by_score_pair(cohort).agg(*named(metrics))


def compute_pairwise_agreement(
    merged: DataFrame, scores: Sequence[str] = ALL_SCORES
) -> DataFrame:
    """Compute weighted gap statistics and correlation for each pair of score columns, where both are valid."""
    column_pairs = list(combinations(sorted(scores), 2))
    value_pairs = F.array(
        *(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in column_pairs)
    )
    valid_pairs = (
        merged.select(COPIES, F.posexplode(value_pairs).alias("pairing", "values"))
        .select("pairing", COPIES, "values.*")
        .filter(is_valid_score("a") & is_valid_score("b"))
    )
    a = F.col("a")
    b = F.col("b")
    weight = F.col(COPIES)

    def weighted_comoment(x: Column, y: Column) -> Column:
        return comoment(
            F.sum(weight), F.sum(weight * x), F.sum(weight * y), F.sum(weight * x * y)
        )

    metrics = {
        "pair_count": total(weight),
        "mean_gap": ratio(F.sum(weight * (b - a)), F.sum(weight)),
        "mean_abs_gap": ratio(F.sum(weight * F.abs(b - a)), F.sum(weight)),
        "high_divergence_count": total(weight, is_high_divergence(b - a)),
        "correlation": ratio(
            weighted_comoment(a, b),
            F.sqrt(weighted_comoment(a, a) * weighted_comoment(b, b)),
        ),
    }
    grouped = with_placeholder_rows(
        valid_pairs, zip(range(len(column_pairs))), "pairing int"
    ).groupBy("pairing")
    name_a, name_b = (
        F.lit(list(names))[F.col("pairing")] for names in zip(*column_pairs)
    )
    return grouped.agg(*named(metrics)).select(
        name_a.alias("score_a"), name_b.alias("score_b"), *metrics
    )


def compute_rank_correlation(cohort: DataFrame) -> DataFrame:
    """Compute exact, tie-corrected Spearman's rho and Kendall's tau-b from counts per score pair."""
    pair_counts = checkpoint(count_by_score_pair(cohort))
    ranks = with_running_totals(count_by_score(pair_counts)).withColumns(
        {
            # Midrank, centered on the overall mean rank and doubled.
            "rank": (
                2 * cumulative_loan_count() - loan_count() - total_loan_count()
            ).cast("double"),
            "untied": (total_loan_count() - loan_count()) / 2,
        }
    )

    def sum_rank_products(x: str, y: str) -> Column:
        return F.sum(loan_count() * F.col(f"{x}_rank") * F.col(f"{y}_rank"))

    spearman_denominator = F.sqrt(
        sum_rank_products("fico", "fico") * sum_rank_products("vs4", "vs4")
    )
    untied_pairs = F.sqrt(
        F.sum(loan_count() * F.col("fico_untied"))
        * F.sum(loan_count() * F.col("vs4_untied"))
    )
    rank_stats = join_score_lookup(pair_counts, ranks, ["rank", "untied"]).agg(
        total(loan_count()).alias("samples"),
        ratio(sum_rank_products("fico", "vs4"), spearman_denominator).alias("spearman"),
        untied_pairs.alias("untied_pairs"),
    )
    return union_all([rank_stats, _compute_net_concordance(pair_counts)]).agg(
        F.max("samples").alias("samples"),
        F.max("spearman").alias("spearman"),
        ratio(F.max("net_concordant"), F.max("untied_pairs")).alias("kendall_tau_b"),
    )


def _compute_net_concordance(pair_counts: DataFrame) -> DataFrame:
    """Count concordant minus discordant loan pairs without a self-join.

    Any two distinct FICO values have exactly one most significant differing bit. For each bit, values that
    share all higher bits form a block with a lower and an upper half. Running sums ordered by VS4 then count
    the pairs that span the two halves.
    """
    ((min_fico, max_fico),) = (
        pair_counts.agg(F.min(FICO), F.max(FICO)).fillna(0).collect()
    )
    offset_sql = f"(bigint({FICO}) - ({min_fico}))"
    bit_positions = F.sequence(
        F.lit(0), F.lit(max((max_fico - min_fico).bit_length() - 1, 0))
    )
    is_upper = F.expr(f"getbit({offset_sql}, bit) = 1")
    block_counts = (
        pair_counts.withColumn("bit", F.explode(bit_positions))
        .groupBy(
            "bit", F.expr(f"shiftright({offset_sql}, bit + 1)").alias("block"), VS4
        )
        .agg(
            total(loan_count(), ~is_upper).alias("lower"),
            total(loan_count(), is_upper).alias("upper"),
        )
    )
    lower_vs4_window = (
        Window.partitionBy("bit", "block")
        .orderBy(VS4)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant = as_wide_integer("upper") * as_wide_integer(
        F.sum("lower").over(lower_vs4_window)
    )
    discordant = as_wide_integer("lower") * as_wide_integer(
        F.sum("upper").over(lower_vs4_window)
    )
    return block_counts.select((concordant - discordant).alias("net")).agg(
        total("net").alias("net_concordant")
    )


def score_crosswalk(merged: DataFrame) -> DataFrame:
    """Map each valid FICO value to the VS4 value at the same weighted percentile."""
    valid_df = merged.filter(is_valid_score(FICO) & is_valid_score(VS4))
    score_counts = (
        valid_df.withColumn("vs4_sum", F.col(COPIES) * F.col(VS4))
        .unpivot([COPIES, "vs4_sum"], [FICO, VS4], "score_name", "score")
        .groupBy("score_name", "score")
        .agg(
            F.sum(COPIES).alias("loan_count"),
            ratio(F.sum("vs4_sum"), F.sum(COPIES)).alias("mean_vs4"),
        )
        .withColumn(
            "rank",
            F.sum("loan_count").over(Window.partitionBy("score_name").orderBy("score")),
        )
    )
    # Interleave both scales by rank. They total at most 1,102 values, so an unpartitioned window is safe.
    rank_desc_window = Window.orderBy(F.desc("rank"))
    matched = score_counts.withColumns(
        {
            "cumulative_share": ratio("rank", F.max("rank").over(rank_desc_window)),
            "equivalent_vs4": F.min(
                F.when(F.col("score_name") == VS4, F.col("score"))
            ).over(rank_desc_window),
        }
    )
    return matched.filter(F.col("score_name") == FICO).select(
        F.col("score").alias(FICO),
        "loan_count",
        "mean_vs4",
        "cumulative_share",
        "equivalent_vs4",
    )


def compute_quarterly_gap_trend(valid_loans: DataFrame) -> DataFrame:
    """Compute the average score gap per calendar quarter, with trailing four-quarter and prior-year values."""
    gap = score_difference()
    quarterly_totals = (
        valid_loans.filter(gap.isNotNull() & is_calendar_quarter())
        .groupBy(QUARTER)
        .agg(
            F.count("*").alias("loan_count"),
            F.sum(gap).alias("gap_sum"),
            F.count_if(is_high_divergence(gap)).alias("high_count"),
        )
    )
    quarter_window = Window.orderBy(quarter_number())

    def trailing_sum(column: str) -> Column:
        return F.sum(column).over(quarter_window.rangeBetween(-3, 0))

    avg_gap = ratio("gap_sum", "loan_count")
    return quarterly_totals.select(
        QUARTER,
        "loan_count",
        avg_gap.alias("avg_score_diff"),
        trailing_sum("loan_count").alias("trailing_count"),
        ratio(trailing_sum("gap_sum"), trailing_sum("loan_count")).alias(
            "trailing_avg_diff"
        ),
        ratio(trailing_sum("high_count"), trailing_sum("loan_count")).alias(
            "trailing_high_share"
        ),
        F.max(avg_gap)
        .over(quarter_window.rangeBetween(-4, -4))
        .alias("year_ago_avg_diff"),
    )


def compute_weighted_quarter_summary(merged: DataFrame) -> DataFrame:
    """Compute quarterly score statistics from weighted rows that have both scores."""
    gap = score_difference()
    return merged.groupBy(QUARTER).agg(
        F.sum(COPIES).alias("loan_count"),
        weighted_mean(FICO, COPIES).alias("avg_fico"),
        weighted_mean(VS4, COPIES).alias("avg_vs4"),
        weighted_mean(gap, COPIES).alias("avg_score_diff"),
        weighted_stddev(gap, COPIES).alias("stddev_score_diff"),
        F.percentile(gap, 0.5, F.col(COPIES)).alias("median_score_diff"),
        weighted_correlation(FICO, VS4, COPIES).alias("fico_vs4_correlation"),
    )
