"""Column expressions for splitting pipe-delimited lines and parsing their fields into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept "+1", "1e3" and tabs, which indicate corrupt data in the source files.
_INTEGER = r"^ *-?[0-9]+ *\z"
_PLAIN_DECIMAL = r"^ *-?[0-9]+(\.[0-9]+)? *\z"
_MONTH = r"^(0[1-9]|1[0-2])(?!0000)[0-9]{4}\z"

# Matches a pipe and captures the following field. An unclosed quote extends to the end of the line.
_PIPE_AND_FIELD = r'\|((?:[^|"]++|"[^"]*+"?)*+)'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a line on pipes outside double quotes and remove the quotes. Fields are not trimmed."""
    # For the few lines with quotes, rejoin the fields on newlines (which no line contains) to strip all quotes at once.
    # Stripping them field by field would nearly triple the loan tape scan time.
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit("|"), line), F.lit(_PIPE_AND_FIELD)
    )
    unquoted_fields = F.split(
        F.replace(F.array_join(raw_fields, "\n"), F.lit('"')), "\n"
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, r"\|"))


def is_integer(text: Column) -> Column:
    """Return whether text consists of digits with an optional minus sign, ignoring surrounding spaces."""
    return text.rlike(_INTEGER)


def is_plain_decimal(text: Column) -> Column:
    """Return whether text is an integer, optionally followed by a decimal point and more digits."""
    return text.rlike(_PLAIN_DECIMAL)


def parse(text: Column, sql_type: str) -> Column:
    """Parse text as ``sql_type``; null when empty, malformed or out of range. Decimals are rounded half up."""
    if sql_type in ("int", "bigint"):
        return F.when(is_integer(text), text.try_cast(sql_type))
    if sql_type == "double" or sql_type.startswith("decimal"):
        return F.when(is_plain_decimal(text), text.try_cast(sql_type))
    if sql_type == "date":
        year = text.substr(3, 4).try_cast("int")
        month = text.substr(1, 2).try_cast("int")
        return F.when(text.rlike(_MONTH), F.make_date(year, month, F.lit(1)))
    if sql_type == "string":
        return F.nullif(text, F.lit(""))
    raise ValueError(f"Delimited fields cannot be read as {sql_type}")
