"""Landing jobs that run on the ``source_files`` table and previously ingested tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.jobs.landing import area, layouts
from tallyflow.operators.quality import count_missing, normalize_missing
from tallyflow.operators.relate import union_by_name
from tallyflow.plans.staging import run_concurrently, scratch_path
from tallyflow.sinks.files import write_table
from tallyflow.sources.tables import read_table, read_word_lists

# Maps each CSV dataset to the header of the column that its summary is grouped by.
CSV_DATASETS = {
    "logs": "region",
    "metadata": "category",
    "posts": "Subreddit Name",
    "prices": "Ticker",
}
BATCH_TABLES = ("cricket_matches", "activity_logs", "content_metadata", "forum_posts")


def land_daily_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all source runs and return the landing report per dataset and day.

    Each day's highest-numbered run supersedes the others. Runs with an invalid date are rejected,
    and invalid lines are quarantined.
    """
    root = scratch_path(spark, "landing")
    area.ingest_files(read_table(spark, sf_dir, "source_files"), root)
    return area.build_landing_report(spark, root).drop("folder")


def normalize_missing_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the batch tables with markers such as NA set to null; count missing values per column."""
    missing_markers = read_word_lists(spark, sf_dir).missing_marks
    tables = {name: read_table(spark, sf_dir, name) for name in BATCH_TABLES}
    output = scratch_path(spark, "normalized")
    normalized_by_path = {
        f"{output}/{name}": normalize_missing(df, missing_markers)
        for name, df in tables.items()
    }
    run_concurrently(
        spark,
        *[partial(write_table, df, path) for path, df in normalized_by_path.items()],
    )
    return union_by_name(
        [
            count_missing(df, missing_markers).select(
                F.lit(name).alias("table_name"), "*"
            )
            for name, df in tables.items()
        ]
    )
