"""Daily price bars: file ingestion, deduplication, upserts and return calculations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.numbers import finite
from tallyflow.operators.ranking import latest_per_key
from tallyflow.operators.relate import semi_join, join_dimension
from tallyflow.schemas import BAR_VALUES, PRICE_HISTORY
from tallyflow.sinks.files import write_table, write_if_not_empty
from tallyflow.sinks.keyed_table import KeyedTable
from tallyflow.sources.csv_files import csv_lines, fits_header, with_typed_fields

log = logging.getLogger(__name__)

BAR_KEY = ("ticker", "trade_date")

# Maps each bar column to its CSV header in price files and exports.
BAR_HEADERS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "dividends": "Dividends",
    "stock_splits": "Stock Splits",
    "capital_gains": "Capital Gains",
}
PRICE_FILE_SCHEMA = {
    "ticker": "string",
    "trade_date": "date",
    **BAR_VALUES,
    "currency": "string",
}
PRICE_FILE_HEADERS = ("Ticker", "Date", *BAR_HEADERS.values(), "Currency")


def union_price_files(files_df: DataFrame, output: str) -> DataFrame:
    """Union all price files by header name and write the records to the ``bars`` table.

    Files that yield no records are listed in ``files_without_records``.
    """
    records_df = csv_lines(files_df, PRICE_FILE_HEADERS).filter(fits_header())
    bars_df = with_typed_fields(records_df, PRICE_FILE_SCHEMA).select(
        "file_id", "line_no", *PRICE_FILE_SCHEMA
    )
    bars_df = write_if_not_empty(bars_df, f"{output}/bars")
    loaded_file_ids_df = bars_df.select("file_id").distinct()
    skipped_files_df = files_df.select("file_id", "file_name").join(
        loaded_file_ids_df, "file_id", "left_anti"
    )
    skipped_count = write_table(
        skipped_files_df, f"{output}/files_without_records"
    ).count()
    log.info("%d price files had no records", skipped_count)
    return bars_df


def current_bars(fetches_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest fetch per ticker and day, setting NaN and infinite prices to null."""
    price_cols = [name for name, dtype in BAR_VALUES.items() if dtype == "double"]
    cleaned_df = fetches_df.withColumns(
        {name: finite(F.col(name)) for name in price_cols}
    )
    return latest_per_key(cleaned_df, BAR_KEY, "fetched_at")


def bars_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table that persists ``current_bars``."""
    return KeyedTable(
        spark, f"{output}/current_bars", PRICE_HISTORY, BAR_KEY, current_bars
    )


def upsert_fetches(fetches_df: DataFrame, output: str) -> None:
    """Upsert a batch of bars. The latest ``fetched_at`` wins, so replayed or late batches are safe."""
    if fetches_df.isEmpty():
        log.info("The load has no bars, so nothing was written")
        return
    bars_table(fetches_df.sparkSession, output).upsert(fetches_df)


def compare_match_day_returns(
    fetches_df: DataFrame, tickers_df: DataFrame, match_days_df: DataFrame
) -> DataFrame:
    """Compare each ticker's mean close-to-close return over match days and over other periods.

    A ticker has one bar per day, which bounds the window partition size. Each return is exploded
    into the days it spans (usually one) and joined on ``match_day`` to avoid a range join.
    """
    closes_df = current_bars(semi_join(fetches_df, tickers_df, ["ticker"])).filter(
        "close_price > 0"
    )
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    spanned_days_df = closes_df.select(
        *BAR_KEY,
        (F.col("close_price") / F.lag("close_price").over(ticker_window) - 1).alias(
            "gain"
        ),
        F.sequence(
            F.date_add(F.lag("trade_date").over(ticker_window), 1), "trade_date"
        ).alias("days"),
    ).select(*BAR_KEY, "gain", F.explode("days").alias("match_day"))
    returns_df = (
        join_dimension(
            spanned_days_df,
            match_days_df.withColumn("played", F.lit(True)),
            ["match_day"],
        )
        .groupBy(*BAR_KEY)
        .agg(F.expr("any_value(gain) AS gain"), F.expr("count(played) > 0 AS is_match"))
    )
    return returns_df.groupBy("ticker").agg(
        F.expr("count_if(is_match) AS match_returns"),
        F.expr("count_if(NOT is_match) AS other_returns"),
        F.expr("avg(gain) FILTER (WHERE is_match) AS mean_match_return"),
        F.expr("avg(gain) FILTER (WHERE NOT is_match) AS mean_other_return"),
    )
