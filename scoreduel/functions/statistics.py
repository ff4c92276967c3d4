"""Aggregate expressions over weighted rows.

Scores and counts are integers, so their moments are summed exactly before any division. This makes the results
independent of partitioning, and gives a constant score a variance of exactly zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def as_wide_integer(value: ColumnOrName) -> Column:
    """Cast to decimal(38,0) for safe multiplication: the pair count for ten billion loans overflows 64 bits."""
    return as_column(value).cast("decimal(38,0)")


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double; null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", as_column(numerator), as_column(denominator))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null when there are none."""
    value = as_column(value)
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))


def sum_amounts(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum balances with :func:`total` and cast to a decimal wide enough for portfolio totals."""
    return total(amount, where).cast("decimal(22,2)")


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the frequency-weighted mean of non-null integers."""
    return ratio(F.sum(as_wide_integer(weight) * as_column(value)), F.sum(weight))


def comoment(count: Column, sum_x: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Compute n squared times the population covariance from integer sums."""
    return (
        as_wide_integer(count) * as_wide_integer(sum_xy)
        - as_wide_integer(sum_x) * as_wide_integer(sum_y)
    ).cast("double")


def _weighted_comoment(
    x: ColumnOrName, y: ColumnOrName, weight: ColumnOrName
) -> Column:
    x = as_column(x)
    y = as_column(y)
    weight = as_wide_integer(weight)
    return comoment(
        F.sum(weight), F.sum(weight * x), F.sum(weight * y), F.sum(weight * x * y)
    )


def weighted_stddev(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute the weighted sample standard deviation of non-null integers; null for fewer than two observations."""
    count = F.sum(weight).cast("double")
    return F.sqrt(ratio(_weighted_comoment(value, value, weight), count * (count - 1)))


def weighted_correlation(
    x: ColumnOrName, y: ColumnOrName, weight: ColumnOrName
) -> Column:
    """Compute the weighted Pearson correlation of non-null integers; null when either column is constant."""
    denominator = F.sqrt(
        _weighted_comoment(x, x, weight) * _weighted_comoment(y, y, weight)
    )
    return ratio(_weighted_comoment(x, y, weight), denominator)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def mean_log_loss(
    log_odds: Column, bad_count: ColumnOrName, good_count: ColumnOrName
) -> Column:
    """Compute the mean log-loss from per-row counts of bad and good loans; numerically stable for extreme log-odds."""
    bad_count = as_column(bad_count)
    good_count = as_column(good_count)
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    return ratio(
        F.sum((bad_count + good_count) * softplus - bad_count * log_odds),
        F.sum(bad_count + good_count),
    )
