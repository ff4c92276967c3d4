"""Distributions of scores and loan amounts: moments, histograms, percentiles and drift."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.functions.loans import BANDS, score_band
from scoreduel.functions.statistics import (
    total,
    weighted_mean,
    weighted_stddev,
    integer_divide,
)
from scoreduel.operators.cohort import (
    count_outcomes,
    to_labelled_rows,
    loan_count,
    count_by_score_pair,
    count_by_score,
)
from scoreduel.operators.frames import unpivot_columns, with_placeholder_rows
from scoreduel.schemas import ALL_SCORES, COPIES, FICO, LABEL, QUARTER, VS4

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_score_moments(
    cohort: DataFrame, scores: Sequence[str] = ALL_SCORES
) -> DataFrame:
    """Compute each score's count, range, mean and sample standard deviation for all, current and delinquent loans."""
    counts = with_placeholder_rows(
        count_by_score(cohort, scores=scores), zip(scores), "score_name string"
    )
    population_sizes = {
        "all": loan_count(),
        "current": F.col("good"),
        "delinquent": F.col("bad"),
    }
    observed_score = F.when(F.col("size") > 0, F.col("score"))
    return (
        counts.select(
            "score_name",
            "score",
            unpivot_columns(population_sizes, "population", "size"),
        )
        .groupBy("score_name", "population")
        .agg(
            total("size").alias("value_count"),
            F.min(observed_score).alias("min_score"),
            F.max(observed_score).alias("max_score"),
            weighted_mean("score", "size").alias("mean_score"),
            weighted_stddev("score", "size").alias("stddev_score"),
        )
    )


def score_histogram(cohort: DataFrame, score: str = FICO, bins: int = 40) -> DataFrame:
    """Compute an equal-width histogram of an integer score over each class's own range, including empty bins.

    Only the last bin includes its upper edge. A class with a single distinct value spans that value +/- 0.5.
    """
    score_counts = to_labelled_rows(
        count_outcomes(cohort, F.col(score).cast("bigint").alias("score"))
    )

    # Double the scores to keep the bounds integral, so rounding cannot put a loan in the wrong bin.
    doubled_score = 2 * F.col("score")
    class_window = Window.partitionBy(LABEL)
    padding = (F.count("*").over(class_window) == 1).cast("int")
    with_bounds = score_counts.withColumns(
        {
            "low": F.min(doubled_score).over(class_window) - padding,
            "high": F.max(doubled_score).over(class_window) + padding,
        }
    )
    span = F.col("high") - F.col("low")
    bin_no = F.least(
        integer_divide((doubled_score - F.col("low")) * bins, span), F.lit(bins - 1)
    ).cast("int")
    bin_counts = with_bounds.groupBy(LABEL, "low", "high", bin_no.alias("bin_no")).agg(
        F.sum(COPIES).alias("size")
    )
    histograms = bin_counts.groupBy(LABEL, "low", "high").agg(
        F.map_from_entries(F.collect_list(F.struct("bin_no", "size"))).alias("sizes")
    )

    def bin_edge(index: Column) -> Column:
        return (F.col("low") * bins + span * index) / (2 * bins)

    return histograms.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        LABEL,
        "bin_no",
        bin_edge(F.col("bin_no")).alias("bin_low"),
        bin_edge(F.col("bin_no") + 1).alias("bin_high"),
        F.coalesce(F.col("sizes")[F.col("bin_no")], F.lit(0)).alias("loan_count"),
    )


def score_density(cohort: DataFrame) -> DataFrame:
    """Count loans per score pair for a scatter plot. The output size is bounded regardless of portfolio size."""
    return count_by_score_pair(cohort).select(
        FICO,
        VS4,
        loan_count().alias("loan_count"),
        F.col("bad").alias("delinquent_count"),
    )


def compute_stability_index(valid_loans: DataFrame, by: str = QUARTER) -> DataFrame:
    """Compute the population stability index (PSI) of each group's score bands against the whole portfolio.

    Band counts are smoothed by adding 0.5, so the PSI stays finite when a band is empty.
    """
    scores = valid_loans.unpivot(by, [FICO, VS4], "score_name", "score").filter(
        F.col("score").isNotNull()
    )
    band_counts = (
        scores.withColumn("band", score_band("score"))
        .groupBy("score_name", by)
        .agg(
            F.count("*").alias("loan_count"),
            *(
                F.count_if(F.col("band") == band).alias(f"band_{band}")
                for band in BANDS
            ),
        )
    )
    portfolio_window = Window.partitionBy("score_name")

    def smoothed_share(count: Column, total_count: Column) -> Column:
        return (count + 0.5) / (total_count + 0.5 * len(BANDS))

    def psi_term(band_col: str) -> Column:
        actual = smoothed_share(F.col(band_col), F.col("loan_count"))
        expected = smoothed_share(
            F.sum(band_col).over(portfolio_window),
            F.sum("loan_count").over(portfolio_window),
        )
        return (actual - expected) * F.log(actual / expected)

    psi = sum(psi_term(f"band_{band}") for band in BANDS)
    return band_counts.select(
        "score_name", by, "loan_count", psi.alias("stability_index")
    )


def approximate_percentiles(
    df: DataFrame,
    by: str,
    measures: Mapping[str, Column],
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate each measure's percentiles per group with mergeable sketches, within ``rank_error`` of the true rank."""
    fractions = [percentile / 100 for percentile in percentiles]

    def summarize_measure(name: str, value: Column) -> Column:
        estimates = F.percentile_approx(
            value.cast("double"), fractions, int(1 / rank_error)
        )
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("value_count"),
            estimates.alias("estimates"),
        )

    summaries = df.groupBy(by).agg(
        F.array(*(summarize_measure(*entry) for entry in measures.items())).alias("all")
    )
    per_measure = summaries.select(by, F.inline("all")).filter(F.col("value_count") > 0)
    percentile_entries = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    )
    return per_measure.select(
        "*", percentile_entries.alias("percent_point", "estimate")
    ).select(by, "measure", "percent_point", "value_count", "estimate")
