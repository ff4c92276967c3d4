"""Tape file layouts. Field names come from a glossary because tape headers are not meaningful."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreduel.errors import DataError
from scoreduel.schemas import FICO, STATUS

# Column name overrides for glossary fields that the jobs refer to by a different name.
_SHORT_NAMES = {
    "Borrower Credit Score at Origination": FICO,
    "Current Loan Delinquency Status": STATUS,
}


class Field(NamedTuple):
    """A tape field's 1-based position, glossary name and column name."""

    position: int
    field_name: str
    column_name: str


@dataclass(frozen=True)
class TapeLayout:
    """The ordered fields of a tape record."""

    fields: tuple[Field, ...]

    @classmethod
    def from_table(cls, glossary_df: DataFrame) -> "TapeLayout":
        """Build a layout from a glossary table with one row per field, in any order."""
        rows = glossary_df.select(
            F.col("field_position").cast("int"), "field_name", "column_name"
        ).collect()
        return cls(tuple(sorted(Field(*row) for row in rows)))

    @classmethod
    def from_field_names(cls, names: Sequence[str]) -> "TapeLayout":
        """Build a layout from ordered glossary field names, deriving snake_case column names."""
        columns = (
            _SHORT_NAMES.get(name) or re.sub(r"\W+", "_", name.lower()).strip("_")
            for name in names
        )
        return cls(
            tuple(
                Field(position, *pair)
                for position, pair in enumerate(zip(names, columns), 1)
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TapeLayout":
        """Read a Parquet glossary, or a ``.csv`` file whose "Field Name" column lists the fields in order."""
        if not path.endswith(".csv"):
            return cls.from_table(spark.read.parquet(path))
        glossary_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
        return cls.from_field_names(
            [name for (name,) in glossary_df.select("Field Name").dropna().collect()]
        )

    def positions(self) -> dict[str, int]:
        """Map each column name to its position. Duplicate names resolve to the first occurrence."""
        positions: dict[str, int] = {}
        for field in self.fields:
            positions.setdefault(field.column_name, field.position)
        return positions

    def field_names(self) -> list[str]:
        """Return the glossary field names in the order of :meth:`positions`."""
        used_positions = set(self.positions().values())
        return [
            field.field_name
            for field in self.fields
            if field.position in used_positions
        ]


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position in a single step. Extra columns keep their names; extra names are ignored."""
    new_names = [*names[: len(df.columns)], *df.columns[len(names) :]]
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    )
    if duplicates:
        raise DataError(f"Renaming would repeat the column names {duplicates}")
    return df.toDF(*new_names)
