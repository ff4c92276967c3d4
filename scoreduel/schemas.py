"""Column names and schemas for every table the library reads or writes."""

from collections.abc import Mapping

LOAN_ID = "loan_identifier"
POOL = "pool_id"
QUARTER = "acquisition_quarter"
PERIOD = "reporting_period"
FICO = "fico_score"
VS4 = "vs4_trimerge"
LTV = "original_ltv"
DTI = "original_dti"
UPB = "original_upb"
RATE = "original_interest_rate"
STATUS = "delinquency_status"
LABEL = "is_delinquent"

# Frequency weight: the number of identical rows that a weighted row represents.
COPIES = "copies"

VS4_VARIANTS = (
    "vs4_current_method",
    VS4,
    "vs4_bimerge_lowest",
    "vs4_bimerge_median",
    "vs4_bimerge_highest",
)
ALL_SCORES = (FICO, *VS4_VARIANTS)

# The two scores being compared, keyed by result column prefix.
COMPARED_SCORES = {"fico": FICO, "vs4": VS4}

SCORE_FIELDS = {
    LOAN_ID: "bigint",
    QUARTER: "string",
    **dict.fromkeys(VS4_VARIANTS, "int"),
}

# Types of the non-string tape fields. Dates have month precision and use the MMYYYY format.
TAPE_FIELD_TYPES = {
    POOL: "bigint",
    LOAN_ID: "bigint",
    PERIOD: "date",
    RATE: "decimal(6,3)",
    UPB: "decimal(12,2)",
    "current_upb": "decimal(12,2)",
    "loan_term": "int",
    "origination_month": "date",
    LTV: "decimal(5,2)",
    DTI: "decimal(5,2)",
    FICO: "int",
    "second_borrower_score": "int",
    "number_of_units": "int",
    "insurance_percent": "decimal(5,2)",
}

# The comparison table's base columns. Spark stores varchar as string, so the quality rules check lengths.
COMPARISON_TYPES = {
    LOAN_ID: "varchar(50)",
    QUARTER: "varchar(10)",
    **dict.fromkeys(VS4_VARIANTS, "int"),
    FICO: "int",
    LTV: "decimal(5,2)",
    DTI: "decimal(5,2)",
    UPB: "decimal(12,2)",
    RATE: "decimal(6,3)",
    "loan_purpose": "varchar(20)",
    "property_type": "varchar(20)",
    "number_of_units": "int",
    "occupancy_status": "varchar(20)",
    "first_time_homebuyer_flag": "varchar(1)",
}

_LINE_FIELDS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

INPUT_TABLES = {
    "loan_tape": {
        LOAN_ID: "bigint",
        POOL: "bigint",
        PERIOD: "date",
        "seller_name": "string",
        "property_state": "string",
        RATE: "decimal(6,3)",
        UPB: "decimal(12,2)",
        LTV: "decimal(5,2)",
        DTI: "decimal(5,2)",
        FICO: "int",
        "loan_purpose": "string",
        "property_type": "string",
        "number_of_units": "int",
        "occupancy_status": "string",
        "first_time_homebuyer_flag": "string",
        STATUS: "string",
        "reported_at": "timestamp",
    },
    "loan_scores": {**SCORE_FIELDS, "scored_at": "timestamp"},
    "score_updates": {"update_id": "bigint", **SCORE_FIELDS, "issued_at": "timestamp"},
    "status_reports": {
        "report_id": "bigint",
        LOAN_ID: "bigint",
        PERIOD: "date",
        STATUS: "string",
        "reported_at": "timestamp",
    },
    "tape_layout": {
        "field_position": "bigint",
        "field_name": "string",
        "column_name": "string",
        "description": "string",
    },
    "tape_lines": _LINE_FIELDS,
    "score_lines": _LINE_FIELDS,
    "tape_archives": {
        "archive_id": "bigint",
        "archive_name": "string",
        "landed_at": "timestamp",
        "content": "binary",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def max_length(sql_type: str) -> int | None:
    """Return the length limit of a ``varchar(n)`` type, or None for any other type."""
    name, _, length = sql_type.rstrip(")").partition("(")
    return int(length) if name == "varchar" else None
