"""Parameterized lookup queries that the comparison table's layout is optimized for."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreduel.functions.loans import HIGH_DIVERGENCE, HIGH_DTI, HIGH_LTV
from scoreduel.functions.statistics import sum_amounts, ratio
from scoreduel.operators.frames import named, unpivot_columns
from scoreduel.schemas import DTI, FICO, LTV, QUARTER, UPB, VS4

NEAR_PRIME = (620, 679)


@dataclass(frozen=True)
class LookupConditions:
    """Filter parameters for loan lookups. Score ranges are inclusive, and nulls never match."""

    quarter: str | None = None
    fico: tuple[int, int] = NEAR_PRIME
    vs4: tuple[int, int] = NEAR_PRIME
    difference_beyond: int = HIGH_DIVERGENCE
    purpose: str = "C"
    ltv_above: float = HIGH_LTV
    dti_above: float = HIGH_DTI

    def conditions(self) -> dict[str, Column]:
        """Return the predicates keyed by lookup name, each restricted to ``quarter`` if it is set."""
        in_quarter = (
            F.lit(True) if self.quarter is None else F.col(QUARTER) == self.quarter
        )
        in_fico_range = F.col(FICO).between(*self.fico)
        in_vs4_range = F.col(VS4).between(*self.vs4)
        predicates = {
            "fico": in_fico_range,
            "vs4": in_vs4_range,
            "fico_vs4": in_fico_range & in_vs4_range,
            "difference": ~F.col("score_difference").between(
                -self.difference_beyond, self.difference_beyond
            ),
            "purpose": F.col("loan_purpose") == self.purpose,
            "ltv": F.col(LTV) > self.ltv_above,
            "dti": F.col(DTI) > self.dti_above,
        }
        return {"quarter": in_quarter} | {
            name: in_quarter & condition for name, condition in predicates.items()
        }


def compute_lookup_totals(
    loans: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return the count, balance and mean score difference of matching rows per ``lookup_name`` and quarter.

    The table is scanned once for all lookups and pre-aggregated by combination of match flags before unpivoting.
    """
    match_flags = {
        f"matches_{name}": condition for name, condition in conditions.items()
    }
    matching_loans = loans.filter(reduce(or_, conditions.values()))
    partial_totals = matching_loans.groupBy(QUARTER, *named(match_flags)).agg(
        F.count("*").alias("loans"),
        F.sum(UPB).alias(UPB),
        F.sum("score_difference").alias("gap_sum"),
        F.count("score_difference").alias("gap_count"),
    )
    unpivoted_flags = unpivot_columns(
        {name: F.col(column) for name, column in zip(conditions, match_flags)},
        "lookup_name",
        "matches",
    )
    return (
        partial_totals.select("*", unpivoted_flags)
        .filter("matches")
        .groupBy("lookup_name", QUARTER)
        .agg(
            F.sum("loans").alias("loan_count"),
            sum_amounts(UPB).alias("upb_total"),
            ratio(F.sum("gap_sum"), F.sum("gap_count")).alias("avg_score_diff"),
        )
    )
