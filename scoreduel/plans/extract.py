"""Job that extracts raw tape files from downloaded archives."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreduel.sources.archives import EXTRACTED, extract_tapes

log = logging.getLogger(__name__)


def run_extract(archives: DataFrame, raw_folder: str) -> DataFrame:
    """Extract each archive's tape into ``raw_folder``, log failures and return one outcome per archive."""
    outcomes = extract_tapes(archives, raw_folder)
    log_skipped(skipped_archives(archives, outcomes))
    return outcomes


def skipped_archives(archives: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the ID, name and outcome of each archive from which no tape was extracted."""
    skipped = outcomes.filter(F.col("outcome") != EXTRACTED).select(
        "archive_id", "outcome"
    )
    return archives.select("archive_id", "archive_name").join(skipped, "archive_id")


def log_skipped(skipped: DataFrame) -> None:
    """Log one error per failure outcome, with the number of skipped archives and an example."""
    for outcome, count, example in (
        skipped.groupBy("outcome").agg(F.count("*"), F.min("archive_name")).collect()
    ):
        log.error(
            "Skipped %d archive(s) with outcome %s, such as %s", count, outcome, example
        )
