"""Test portfolio builders. All added rows, lines and archives are synthetic, and many are deliberately malformed."""

import io
import random
import zipfile
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scoreduel.schemas import INPUT_TABLES, VS4_VARIANTS

HEAVY_LOAN = 77
MIDNIGHT = datetime(2025, 4, 10, tzinfo=timezone.utc)
WEEK = timedelta(hours=168)
TICK = timedelta(microseconds=1)

SCORES = (
    None,
    -7,
    0,
    299,
    300,
    619,
    620,
    675,
    700,
    725,
    726,
    750,
    751,
    780,
    850,
    851,
    999,
)
STATUSES = (
    None,
    "",
    "00",
    "00",
    "00",
    "0",
    "01",
    " 03 ",
    "6",
    "-1",
    "XX",
    "NaN",
    "1.0",
    "+1",
    "1\n",
    "1234567890",
)
QUARTERS = (
    None,
    "",
    "2021Q4",
    "2021Q4",
    "2022Q1",
    "2023Q3",
    "2021q4",
    "2021Q4 ",
    "2031Q1",
    "a/b=c%",
    "ELEVEN-CHAR",
)
TIMES = (
    None,
    MIDNIGHT,
    MIDNIGHT - TICK,
    MIDNIGHT + WEEK,
    MIDNIGHT + WEEK + TICK,
    MIDNIGHT - 1_500_000 * TICK,
)
MONTHS = tuple(date(2025, month, 1) for month in (3, 4, 5, 7))


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive containing the given (name, content) members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_empty_portfolio(source_dir, target_dir):
    """Write empty copies of the input tables, keeping only the glossary (``tape_layout``) populated."""
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name == "tape_layout" else table.slice(0, 0),
            Path(target_dir) / f"{name}.parquet",
        )
    return str(target_dir)


def write_edge_case_portfolio(source_dir, target_dir):
    """Copy a sample portfolio, adding boundary values, nulls, ties and a loan duplicated on both sides of the join."""
    rng = random.Random(7)
    extra_rows = {
        "loan_tape": _random_tape_rows(rng),
        "loan_scores": _random_score_rows(rng),
        "score_updates": _updates(rng),
        "status_reports": _reports(rng),
        "tape_lines": _to_numbered_lines(TAPE_FILES),
        "score_lines": _to_numbered_lines(SCORE_FILES),
        "tape_archives": _archives(),
        "tape_layout": [],
    }
    for name, rows in extra_rows.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist() + rows
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            Path(target_dir) / f"{name}.parquet",
        )
    return str(target_dir)


def _tape_line(*leading_fields):
    return "|".join([*leading_fields, *[""] * (25 - len(leading_fields))])


TAPE_FILES = {
    "odd one.csv": [
        "h1|h2",
        _tape_line(
            "1",
            "000000000501",
            "032025",
            "",
            '"A | B"',
            "3.1245",
            "1.005",
            "",
            "",
            "",
            "999.995",
            "-0",
        ),
        _tape_line(
            " 2 ",
            "502",
            "132025",
            "",
            " Zörn ",
            "1e3",
            "+5",
            "",
            "",
            "",
            "999.994",
            ".5",
            "7O2",
        ),
        _tape_line(
            "3",
            "502",
            " 032025",
            "",
            '""',
            "1000",
            "5.",
            "",
            "",
            "",
            "",
            "",
            "2147483648",
        ),
        "   ",
        "",
        "h1|h2",
        "4|9223372036854775808",
        '5|503|032025||"never closed|1|2',
        _tape_line("6", "504") + "|surplus|",
    ],
    "blank_top.csv": ["", "7|505|012024", "8|506.0"],
    "header_only.csv": ["h1|h2"],
}

SCORE_FILES = {
    "reordered.txt": [
        'vs4_trimerge|extra|"loan_identifier"|vs4_trimerge|acquisition_quarter',
        '700|x|501|1|"2020|Q4"',
        " 701 |x|0502|2| 2020Q4",
        "702.0|x|502",
        "",
        "*** END ***",
    ],
    "blank_top.txt": [" ", "loan_identifier|vs4_trimerge", "503|700"],
    "wrong_case.txt": ["Loan_Identifier|vs4_current_method", "504|650|9"],
}


def _to_numbered_lines(files):
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _archives():
    tape = "\r\n".join(TAPE_FILES["odd one.csv"])
    valid_zip = make_zip(
        [("notes/", ""), ("notes/tapé.csv", tape), ("second.csv", "h\n1|2\n")],
        zipfile.ZIP_STORED,
    )
    contents = [
        valid_zip,
        valid_zip,
        valid_zip[:-30],
        valid_zip.replace(b"surplus", b"SURPLUS"),
        make_zip([("late.csv", "\n".join(TAPE_FILES["blank_top.csv"]) + "\n")]),
        make_zip([("empty.csv", "")]),
        make_zip([("upper.CSV", tape)]),
        make_zip([]),
        b"",
        None,
    ]
    return [
        {
            "archive_id": -i,
            "archive_name": "same.zip",
            "landed_at": MIDNIGHT,
            "content": content,
        }
        for i, content in enumerate(contents, 1)
    ]


def _random_decimal(rng, *values):
    value = rng.choice((None, *values))
    return value and Decimal(value)


def _random_tape_rows(rng):
    def make_row(loan_id):
        return {
            "loan_identifier": loan_id,
            "pool_id": rng.choice((None, 1, 1, 1, 2, 3, loan_id)),
            "reporting_period": rng.choice((None, *MONTHS)),
            "seller_name": rng.choice(
                (None, "", "Padded  ", "Zörn \U0001f3e0", "x" * 500)
            ),
            "property_state": rng.choice((None, "ca", "CA ", " ", "ñm")),
            "original_interest_rate": _random_decimal(rng, "2.5", "4.125", "7"),
            "original_upb": _random_decimal(
                rng, "-1", "0", "0.01", "250000", "9999999999.99"
            ),
            "original_ltv": _random_decimal(
                rng, "0", "60", "80", "80.01", "100", "100.01"
            ),
            "original_dti": _random_decimal(
                rng, "-0.01", "0", "30", "43", "43.01", "100"
            ),
            "fico_score": rng.choice(SCORES),
            "loan_purpose": rng.choice(
                (None, "", "P", "P", "p ", "R", "é" * 20, "x" * 21)
            ),
            "occupancy_status": rng.choice((None, "P", "I")),
            "first_time_homebuyer_flag": rng.choice(
                (None, "", "Y", "Y", "N", "N", "N ")
            ),
            "delinquency_status": rng.choice(STATUSES),
            "reported_at": rng.choice(TIMES),
        }

    hot_key_rows = [make_row(HEAVY_LOAN) for _ in range(30)] * 50
    return [
        make_row(loan_id) for loan_id in (*range(1, 500), *range(1, 20), None, None)
    ] + hot_key_rows


def _random_score_record(rng, loan_id):
    scores = {name: rng.choice(SCORES) for name in VS4_VARIANTS}
    return {
        "loan_identifier": loan_id,
        "acquisition_quarter": rng.choice(QUARTERS),
        **scores,
    }


def _random_score_rows(rng):
    loan_ids = (*range(5, 450), *range(10, 30), 900, 900, None)
    hot_key_rows = [_random_score_record(rng, HEAVY_LOAN) | {"vs4_trimerge": 700}] * 2
    return [
        row | {"scored_at": rng.choice(TIMES)}
        for row in [_random_score_record(rng, loan_id) for loan_id in loan_ids]
        + hot_key_rows
    ]


def _updates(rng):
    loan_ids = [
        rng.choice((None, HEAVY_LOAN, *range(1, 30), *range(380, 520)))
        for _ in range(300)
    ]
    rows = [
        {
            "update_id": -i,
            "issued_at": rng.choice(TIMES[1:]),
            **_random_score_record(rng, loan_id),
        }
        for i, loan_id in enumerate(loan_ids, 1)
    ]
    return rows + rows[:40] + rows[:1] * 200


def _reports(rng):
    rows = [
        {
            "report_id": -i,
            "loan_identifier": rng.choice((None, HEAVY_LOAN, 900, *range(1, 120))),
            "reporting_period": rng.choice(MONTHS),
            "delinquency_status": rng.choice(STATUSES),
            "reported_at": rng.choice(TIMES[1:]),
        }
        for i in range(1, 700)
    ]
    return rows + rows[:40]
