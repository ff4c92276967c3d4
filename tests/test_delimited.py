import gzip

import pytest
from pyspark.sql import functions as F

from scoreduel.errors import DataError
from scoreduel.operators import skew
from scoreduel.operators.frames import create_dataframe
from scoreduel.plans.merge import merge_files
from scoreduel.queries import with_shared_ctes
from scoreduel.queries.ingestion import apply_layout
from scoreduel.sources.delimited import Delivery, read_scores, read_tape
from scoreduel.sources.layout import Field, TapeLayout, rename_by_position
from tests.support import assert_same_rows, physical_plan, run_sql, select, write_files


def assert_records(records_df, portfolio, cte_name):
    columns, expected = run_sql(
        portfolio.folder, with_shared_ctes(f"SELECT * FROM {cte_name}")
    )
    base_name = F.url_decode(F.substring_index("file_name", "/", -1))
    assert_same_rows(
        records_df.withColumn("file_name", base_name).select(columns).collect(),
        expected,
    )


def test_parsed_line_tables_match_sql_definitions(awkward):
    assert_records(
        read_tape(awkward.delivery("tape_lines").lines, awkward.layout),
        awkward,
        "tape_records",
    )
    assert_records(
        read_scores(awkward.delivery("score_lines")), awkward, "score_records"
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_files_split_across_partitions_match_sql_definitions(
    spark, awkward, tmp_path, line_end
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3_000)
    tape = Delivery.from_files(
        session, write_files(awkward, "tape_lines", tmp_path / "tape 100%", line_end)
    )
    scores = Delivery.from_files(
        session, write_files(awkward, "score_lines", tmp_path / "scores", line_end)
    )
    assert_records(read_tape(tape.lines, awkward.layout), awkward, "tape_records")
    assert_records(read_scores(scores), awkward, "score_records")


@pytest.mark.parametrize("split_bytes", [16, 1 << 20])
def test_files_and_line_tables_agree_on_control_characters_and_malformed_headers(
    spark, tmp_path, split_bytes
):
    # The malformed lines are synthetic test data.
    body = [
        "1|A\0B|700",
        "\t",
        "\x1a",
        "   ",
        "",
        "#2|x|710",
        "a|b",
        "3|ends in a return\r",
        "\0",
    ]
    headers = ["a|b", "\x01", "\u00a0", "", " ", "\t", "#", "1|A\0B|700"]
    numbered_lines = []
    for file_no, header in enumerate(headers):
        (tmp_path / str(file_no)).write_bytes("\r\n".join([header, *body]).encode())
        numbered_lines += [
            (str(file_no), *line) for line in enumerate([header, *body], 1)
        ]

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    file_delivery = Delivery.from_files(session, str(tmp_path))
    table_delivery = Delivery.from_line_table(
        create_dataframe(
            spark, numbered_lines, "file_name string, line_no int, line_text string"
        )
    )
    assert table_delivery.lines.count() == 7 * len(headers)
    for actual_df, expected_df in (file_delivery.lines, table_delivery.lines), (
        file_delivery.headers,
        table_delivery.headers,
    ):
        normalized_df = actual_df.withColumn(
            "file_name", F.substring_index("file_name", "/", -1)
        )
        assert_same_rows(normalized_df.collect(), expected_df.collect())


def test_long_headers_are_not_broadcast(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    lines_df = session.range(1, 3).selectExpr(
        "'a' AS file_name", "id AS line_no", "repeat('x', 2000) AS line_text"
    )
    delivery = Delivery.from_line_table(
        lines_df.withColumn("file_name", F.concat("file_name", F.signum("line_no")))
    )
    assert "Broadcast" in physical_plan(delivery.lines_with(size=F.length("header")))
    assert "Broadcast" not in physical_plan(delivery.lines_with(header=F.col("header")))


def test_handles_compressed_files_and_byte_order_marks(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(
        gzip.compress(b"vs4_trimerge|loan_identifier\n700|1")
    )
    (tmp_path / "b.txt").write_text(
        "loan_identifier|vs4_trimerge\n2|710\n", "utf-8-sig"
    )
    (tmp_path / "c.txt").write_text("")
    scores_df = read_scores(Delivery.from_files(spark, str(tmp_path)))
    assert sorted(scores_df.select("loan_identifier", "vs4_trimerge").collect()) == [
        (1, 700),
        (2, 710),
    ]


def test_line_is_split_once_when_filtering_on_multiple_fields(sample):
    tape_df = read_tape(sample.delivery("tape_lines").lines, sample.layout)
    assert (
        physical_plan(tape_df.filter("fico_score > 700 AND loan_identifier > 0")).count(
            "regexp_extract_all("
        )
        == 1
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_merge_job_overwrites_output_and_returns_summary(
    spark, awkward, tmp_path, single_file
):
    tape_dir = write_files(awkward, "tape_lines", tmp_path / "tape")
    scores_dir = write_files(awkward, "score_lines", tmp_path / "scores")
    output_dir = tmp_path / "merged"
    spark.range(3).write.parquet(str(output_dir))

    result = merge_files(
        spark,
        tape_dir,
        scores_dir,
        awkward.path("tape_layout"),
        str(output_dir),
        single_file=single_file,
    )

    columns = "loan_identifier, original_interest_rate, original_upb, vs4_trimerge, vs4_current_method"
    join_sql = (
        f"SELECT {columns} FROM tape_records JOIN score_records USING (loan_identifier)"
    )
    expected = select(awkward.folder, f"{join_sql} ORDER BY ALL NULLS FIRST")
    assert_same_rows(
        spark.read.parquet(str(output_dir)).select(columns.split(", ")).collect(),
        expected,
    )
    assert (result.merged, result.match_rate, result.preview) == (
        (len(expected), 31),
        100,
        expected[:5],
    )
    assert not single_file or len(list(output_dir.glob("*.parquet"))) == 1


def test_duplicate_column_name_resolves_to_first_occurrence():
    layout = TapeLayout.from_field_names(["Insurance %", "Orig. Month", "Insurance"])
    assert layout.fields[1] == Field(2, "Orig. Month", "orig_month")
    assert layout.positions() == {"insurance": 1, "orig_month": 2}
    assert layout.field_names() == ["Insurance %", "Orig. Month"]


@pytest.mark.parametrize(("tape_header", "loans"), [(True, [2]), (False, [1, 2])])
def test_merge_with_csv_glossary_and_inferred_types(
    spark, tmp_path, tape_header, loans
):
    known_fields = [
        "Loan Identifier",
        "Original Interest Rate",
        "Original UPB",
        "Borrower Credit Score at Origination",
    ]
    field_names = [*known_fields, "Age", "Fee", "Note", "Unused"]
    files = {
        "tape.txt": "01|3.5|100|700|12|1|a|\n02|4.5|200|N/A|24|1.5|b|\n",
        "scores.txt": "loan_identifier|vs4_trimerge\n1|710\n2|720\n",
        "glossary.csv": "Field Name,Notes\n"
        + "".join(f'{name},"two\nlines"\n' for name in field_names),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    paths = [str(tmp_path / name) for name in (*files, "merged")]
    merged_df = merge_files(
        spark, *paths, tape_header=tape_header, infer_types=True
    ).rows
    assert sorted(row.loan_identifier for row in merged_df.collect()) == loans
    expected_types = {
        "fico_score": "int",
        "age": "int",
        "fee": "double",
        "note": "string",
        "unused": "string",
    }
    assert dict(merged_df.dtypes[3:8]) == expected_types


def test_apply_layout_uses_glossary_field_names(spark, awkward_folder):
    records_df = apply_layout(spark, awkward_folder)
    glossary = select(
        awkward_folder, "SELECT field_name FROM tape_layout ORDER BY field_position"
    )
    assert [*zip(records_df.columns)] == glossary
    assert_same_rows(
        records_df.select("Loan Identifier", "Original Loan-to-Value (LTV)").collect(),
        select(
            awkward_folder, "SELECT loan_identifier, original_ltv FROM tape_records"
        ),
    )


def test_renames_columns_by_position(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert rename_by_position(df, ["b", "c", "unused"]).columns == ["b", "c"]
    assert rename_by_position(df, ["x"]).columns == ["x", "b"]
    with pytest.raises(DataError):
        rename_by_position(df, ["B"])
