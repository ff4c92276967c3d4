"""Assertion helpers and simple, unoptimised reference implementations of the statistics."""

import io
import json
import math
import zipfile
from collections import defaultdict
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from tempfile import TemporaryDirectory
from types import SimpleNamespace

import duckdb
import numpy as np
from pyspark import TaskContext

from scoreduel.queries import with_shared_ctes
from scoreduel.sources.delimited import read_tape

COHORT_SCHEMA = "loan_identifier bigint, fico_score int, vs4_trimerge int, is_delinquent int, copies bigint"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in a directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def select(data_dir, sql):
    """Return the rows of a DuckDB query that may reference shared CTEs such as ``cohort``."""
    return run_sql(data_dir, with_shared_ctes(sql))[1]


def assert_matches_sql(df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def make_cohort(spark, rows):
    """Build a cohort DataFrame from (fico, vs4, label) or (fico, vs4, label, copies) tuples."""
    return spark.createDataFrame(
        [(loan_id, *row, 1)[:5] for loan_id, row in enumerate(rows)], COHORT_SCHEMA
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def measured_work(spark):
    """Capture the block's task metrics via a temporary event log; ``rows_read`` and ``rows_shuffled`` are set on exit."""
    sc = spark.sparkContext._jsc.sc()
    scheduler = spark._jvm.org.apache.spark.scheduler
    metrics = SimpleNamespace()
    log_conf = sc.conf().clone().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = spark._jvm.java.net.URI(Path(log_dir).as_uri())
        attempt_id = spark._jvm.scala.Option.empty()
        listener = scheduler.EventLoggingListener(
            "events", attempt_id, log_uri, log_conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (Path(log_dir) / "events").read_text().splitlines())
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
    metrics.rows_read = sum(
        task["Input Metrics"]["Records Read"] for task in task_metrics
    )
    metrics.rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")

    return df.mapInArrow(fail_once, df.schema)


def unpack(content):
    """Extract an archive's first tape in memory and return (outcome, tape name, tape bytes)."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [
            (member.filename, archive.read(member)) for member in archive.infolist()
        ]
    except zipfile.BadZipFile:
        return "unreadable", None, None
    tapes = [
        (name, data)
        for name, data in members
        if name.endswith(".csv") or "CIRT" in name
    ]
    return ("extracted", *tapes[0]) if tapes else ("no_tape", None, None)


def unpacked_records(portfolio, contents):
    lines = [
        (archive_id, line_no, line.decode())
        for archive_id, content in contents.items()
        for line_no, line in enumerate((unpack(content)[2] or b"").splitlines(), 1)
        if line_no > 1 and line.strip(b" ")
    ]
    schema = "archive_id bigint, line_no bigint, line_text string"
    return read_tape(portfolio.spark.createDataFrame(lines, schema), portfolio.layout)


def write_files(portfolio, table_name, output_dir, line_end="\n"):
    lines_by_file = defaultdict(list)
    for name, _, text in sorted(portfolio.table(table_name).collect()):
        lines_by_file[name].append(text + line_end)
    output_dir.mkdir()
    for name, lines in lines_by_file.items():
        (output_dir / name).write_bytes("".join(lines).encode())
    return str(output_dir)


def files_under(root_dir):
    return {path: path.stat().st_mtime_ns for path in Path(root_dir).rglob("*")}


def pairwise_auc(risk_scores, labels):
    """Compute AUC as the fraction of (delinquent, current) pairs where the delinquent loan is riskier; ties count 0.5."""
    risk_scores = np.asarray(risk_scores, float)
    labels = np.asarray(labels)
    return (
        np.sign(risk_scores[labels == 1][:, None] - risk_scores[labels == 0]).mean() + 1
    ) / 2


def logistic_optimum(features, labels):
    """Fit L2 logistic regression to raw rows by Newton's method; return weights (intercept first) and per-row log-odds."""
    design = np.column_stack([np.ones(len(labels)), np.asarray(features, float)])
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(200):
        p = np.exp(-np.logaddexp(0, -design @ weights))
        gradient = design.T @ (p - np.asarray(labels)) + penalty @ weights
        weights -= (
            np.linalg.solve((design.T * p * (1 - p)) @ design + penalty, gradient) / 2
        )
    # Avoid matmul here: it may round identical rows differently in the last bit, which would break ties.
    return weights, (design * weights).sum(axis=1)


def log_loss(log_odds, labels):
    return float(np.mean(np.logaddexp(0, log_odds) - np.asarray(labels) * log_odds))


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _row_sort_key(row):
    non_floats = [
        (index, value)
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected
