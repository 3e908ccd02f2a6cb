"""Build the content catalog from ingested metadata snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.operators.ranking import latest_per_key
from tallyflow.plans.staging import run_concurrently
from tallyflow.schemas import CONTENT_METADATA
from tallyflow.sinks.files import replace_partitions
from tallyflow.sinks.keyed_table import KeyedTable

ATTRIBUTES = ("title", "category", "length_s", "artist")
CATALOG_SCHEMA = {
    **{name: CONTENT_METADATA[name] for name in ("content_id", *ATTRIBUTES)},
    "first_seen": "date",
    "last_seen": "date",
    "row_id": "bigint",
}


def _to_catalog_entries(snapshots: DataFrame) -> DataFrame:
    date_cols = {"first_seen": F.col("ingest_date"), "last_seen": F.col("ingest_date")}
    return (
        snapshots.filter("content_id IS NOT NULL")
        .withColumns(date_cols)
        .select(*CATALOG_SCHEMA)
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    order_key = F.struct("last_seen", "row_id")
    return latest_per_key(
        entries, ["content_id"], order_key, first_seen=F.min("first_seen")
    )


def build_current_catalog(snapshots: DataFrame) -> DataFrame:
    """Return the latest record for each item, breaking ties in a snapshot by highest ``row_id``."""
    return _merge_entries(_to_catalog_entries(snapshots))


def catalog_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table that persists the result of ``build_current_catalog``."""
    return KeyedTable(
        spark, f"{output}/catalog", CATALOG_SCHEMA, ["content_id"], _merge_entries
    )


def upsert_snapshots(snapshots: DataFrame, output: str) -> None:
    """Upsert one or more complete snapshots into the catalog table.

    The upsert is idempotent and independent of load order. Rows with a null content id are
    quarantined in ``without_id``.
    """
    spark = snapshots.sparkSession
    null_id_rows = snapshots.filter("content_id IS NULL")
    run_concurrently(
        spark,
        partial(catalog_table(spark, output).upsert, _to_catalog_entries(snapshots)),
        partial(
            replace_partitions, null_id_rows, f"{output}/without_id", ["ingest_date"]
        ),
    )


def build_content_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per item version; ``valid_until`` is exclusive.

    Items are first deduplicated to one row per snapshot, which bounds the window partition size.
    """
    daily_records = latest_per_key(
        snapshots.filter("content_id IS NOT NULL"),
        ["content_id", "ingest_date"],
        "row_id",
    )
    window = Window.partitionBy("content_id").orderBy("ingest_date")
    attributes = F.struct(*ATTRIBUTES)
    return (
        daily_records.withColumn(
            "is_unchanged", attributes.eqNullSafe(F.lag(attributes).over(window))
        )
        .filter("NOT is_unchanged")
        .select(
            "content_id",
            F.col("ingest_date").alias("valid_from"),
            F.lead("ingest_date").over(window).alias("valid_until"),
            *ATTRIBUTES,
        )
    )
