"""Loan-level column expressions: delinquency statuses, score differences, score bands and risk flags."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreduel.schemas import DTI, FICO, LTV, QUARTER, STATUS, VS4

# Inclusive bounds for credit scores, and for loan-to-value and debt-to-income percentages.
SCORE_RANGE = (300, 850)
PERCENT_RANGE = (0, 100)

# Exclusive thresholds: a ratio or absolute score difference must be strictly greater to qualify.
HIGH_LTV = 80
HIGH_DTI = 43
HIGH_DIVERGENCE = 50
MEDIUM_DIVERGENCE = 25

# Inclusive lower bounds of bands 1 to 5; lower scores fall in band 0.
BAND_LOWER_BOUNDS = (620, 660, 700, 740, 780)
BANDS = range(len(BAND_LOWER_BOUNDS) + 1)

# Defined as SQL strings because they are stored in catalog view definitions.
DIFFERENCE_SQL = f"try_subtract({VS4}, {FICO})"
_ABS_GAP_SQL = f"abs(bigint({VS4}) - {FICO})"
DIVERGENCE_SQL = (
    f"CASE WHEN {_ABS_GAP_SQL} <= {MEDIUM_DIVERGENCE} THEN 'Low Divergence'"
    f" WHEN {_ABS_GAP_SQL} <= {HIGH_DIVERGENCE} THEN 'Medium Divergence'"
    f" WHEN {_ABS_GAP_SQL} IS NOT NULL THEN 'High Divergence' END"
)

CATEGORICAL_ATTRIBUTES = (
    "loan_purpose",
    "property_type",
    "occupancy_status",
    "first_time_homebuyer_flag",
    "property_state",
)

_MICROS_PER_DAY = 86_400_000_000


def months_delinquent() -> Column:
    """Parse the delinquency status as an integer; null for codes such as XX, which must never count as current."""
    status = F.col(STATUS).cast("string")
    # Fast path: nearly every loan is current, so the first branch skips the regex for most rows.
    return F.when(status == "00", 0).when(
        status.rlike(r"^ *-?[0-9]{1,9} *\z"), status.try_cast("int")
    )


def delinquency_label(months: Column) -> Column:
    """Return 1 for a delinquent loan, 0 for a current loan, and null when unknown."""
    return (months > 0).cast("int")


def score_difference() -> Column:
    """Return VS4 minus FICO."""
    return F.expr(DIFFERENCE_SQL)


def score_ratio() -> Column:
    """Return VS4 / FICO rounded half up to three decimal places; null when FICO is 0."""
    # Scaled by 1000, rounding ties are exactly representable as doubles, which avoids a much slower decimal division.
    scaled_ratio = F.try_divide(1000.0 * F.col(VS4), F.col(FICO))
    rounded = (scaled_ratio + F.signum(scaled_ratio) / 2).cast("bigint")
    return (rounded * Decimal("0.001")).try_cast("decimal(5,3)")


def divergence_category() -> Column:
    """Classify the absolute score difference as low, medium or high divergence; null when either score is null."""
    return F.expr(DIVERGENCE_SQL)


def is_high_divergence(score_diff: Column) -> Column:
    """Return whether a score difference falls in the high divergence category."""
    return F.abs(score_diff) > HIGH_DIVERGENCE


def risk_flags() -> dict[str, Column]:
    """Return the high-LTV and high-DTI flags keyed by column name; each is null when its ratio is null."""
    return {
        "high_ltv_flag": F.col(LTV) > HIGH_LTV,
        "high_dti_flag": F.col(DTI) > HIGH_DTI,
    }


def is_valid_score(column: str) -> Column:
    """Return whether a score is in the valid range, which excludes sentinel values such as 0 or 999."""
    return F.col(column).between(*SCORE_RANGE)


def score_band(column: str) -> Column:
    """Return the score band, from 0 (riskiest) to 5."""
    return F.expr(
        " + ".join(
            f"int(`{column}` >= {lower_bound})" for lower_bound in BAND_LOWER_BOUNDS
        )
    )


def segment_label(value: Column) -> Column:
    """Normalize a segment value: trim, uppercase, and replace null or empty with UNKNOWN."""
    normalized = F.upper(F.trim(value.cast("string")))
    return F.when(normalized != "", normalized).otherwise("UNKNOWN")


def segment_attributes() -> dict[str, Column]:
    """Return the borrower and loan attributes used to segment a portfolio, without normalization."""
    return {name: F.col(name) for name in CATEGORICAL_ATTRIBUTES} | risk_flags()


def is_calendar_quarter() -> Column:
    """Return whether the acquisition quarter is formatted like 2020Q4, which sorts chronologically."""
    return F.col(QUARTER).rlike(r"^[0-9]{4}Q[1-4]\z")


def quarter_number() -> Column:
    """Convert the acquisition quarter to an index that increases by one per calendar quarter."""
    quarter = F.col(QUARTER)
    return quarter.substr(1, 4).try_cast("int") * 4 + quarter.substr(6, 1).try_cast(
        "int"
    )


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros(`{column}`)"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )
