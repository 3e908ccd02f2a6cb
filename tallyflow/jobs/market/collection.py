"""Collect, export and summarise prices for a watchlist."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.jobs.market.bars import BAR_HEADERS, current_bars
from tallyflow.operators.profile import group_sheet, moments
from tallyflow.operators.relate import merge_overrides
from tallyflow.plans import storage
from tallyflow.plans.staging import materialize, run_concurrently
from tallyflow.schemas import BAR_VALUES, to_ddl
from tallyflow.sinks.files import write_csv, write_table
from tallyflow.sources.csv_files import read_export
from tallyflow.sources.tables import read_table

log = logging.getLogger(__name__)

SPONSORS_LIST_NAME = "sponsors"
DEFAULT_SECTORS = ("consumer-cyclical",)
LOOKBACK_MONTHS = 24
UNKNOWN_SECTOR = "N/A"

EXPORT_SCHEMA = {
    **BAR_VALUES,
    "ticker": "string",
    "trade_date": "date",
    "sector": "string",
    "description": "string",
}
EXPORT_HEADERS = {
    **BAR_HEADERS,
    "ticker": "Ticker",
    "trade_date": "Date",
    "sector": "Sector",
    "description": "Description",
}


@dataclass(frozen=True)
class MarketData:
    """Input tables for price collection: price history, ticker lists and ticker metadata."""

    prices: DataFrame
    lists: DataFrame
    info: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> MarketData:
        """Read the three input tables from ``data_dir``."""
        table_names = ("price_history", "ticker_lists", "ticker_info")
        return cls(*[read_table(spark, data_dir, name) for name in table_names])


def build_watchlist(
    ticker_lists_df: DataFrame, sectors: Sequence[str] | None = None
) -> DataFrame:
    """Merge the given sectors' funds (all by default) with the sponsors, which take precedence."""
    is_sponsor = F.col("list_name") == SPONSORS_LIST_NAME
    funds_df = ticker_lists_df.filter(~is_sponsor)
    if sectors is not None:
        funds_df = funds_df.filter(F.col("list_name").isin(*sectors))
    merged_df = merge_overrides(
        funds_df, ticker_lists_df.filter(is_sponsor), ["ticker"], "entry_id"
    )
    return merged_df.select("ticker", "description", "list_name", "overridden")


def _filter_lookback_window(prices_df: DataFrame, as_of: date | None) -> DataFrame:
    """Filter prices to the two years ending on ``as_of``, which defaults to the last trading day."""
    end_date = F.lit(as_of or prices_df.agg(F.max("trade_date")).first()[0]).cast(
        "date"
    )
    start_date = F.add_months(end_date, -LOOKBACK_MONTHS)
    return prices_df.filter(F.col("trade_date").between(start_date, end_date))


def _enrich_watchlist(market: MarketData, sectors: Sequence[str]) -> DataFrame:
    """Build the watchlist and left join the ticker metadata."""
    enriched_df = build_watchlist(market.lists, sectors).join(
        market.info, "ticker", "left"
    )
    return enriched_df.fillna({"sector": UNKNOWN_SECTOR})


def _get_watchlist_bars(
    market: MarketData, sectors: Sequence[str], as_of: date | None
) -> DataFrame:
    """Return the watchlist's current bars, filtering out other tickers before deduplication."""
    tickers_df = market.lists.filter(
        F.col("list_name").isin(SPONSORS_LIST_NAME, *sectors)
    )
    return current_bars(
        _filter_lookback_window(market.prices, as_of).join(
            tickers_df, "ticker", "left_semi"
        )
    )


def _enrich_bars(watchlist_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    enriched_df = bars_df.join(watchlist_df.filter("fetch_error IS NULL"), "ticker")
    is_sponsor = (F.col("list_name") == SPONSORS_LIST_NAME).alias("is_sponsor")
    return enriched_df.select(
        "ticker", "trade_date", *BAR_VALUES, "sector", "description", is_sponsor
    )


def _compute_ticker_statuses(watchlist_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    coverage_df = bars_df.groupBy("ticker").agg(
        F.count("*").alias("trading_days"),
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
    )
    status = (
        F.when(F.col("last_day").isNull(), "no_data")
        .when(F.col("fetch_error").isNotNull(), "error")
        .otherwise("collected")
    )
    return (
        watchlist_df.join(coverage_df, "ticker", "left")
        .fillna({"trading_days": 0})
        .select(
            "ticker", status.alias("status"), *coverage_df.columns[1:], "fetch_error"
        )
    )


def build_collection_report(
    market: MarketData,
    sectors: Sequence[str] = DEFAULT_SECTORS,
    as_of: date | None = None,
) -> DataFrame:
    """Report each requested ticker's status: ``collected``, ``no_data`` or ``error``."""
    return _compute_ticker_statuses(
        _enrich_watchlist(market, sectors), _get_watchlist_bars(market, sectors, as_of)
    )


def get_collected_bars(
    market: MarketData,
    sectors: Sequence[str] = DEFAULT_SECTORS,
    as_of: date | None = None,
) -> DataFrame:
    """Return the rows that ``collect_prices`` would export, with an ``is_sponsor`` flag."""
    return _enrich_bars(
        _enrich_watchlist(market, sectors),
        materialize(_get_watchlist_bars(market, sectors, as_of)),
    )


def collect_prices(
    market: MarketData,
    output: str,
    sectors: Sequence[str] = DEFAULT_SECTORS,
    as_of: date | None = None,
) -> DataFrame:
    """Export two years of the watchlist's bars, with sector and description, and return them.

    Each ticker's status is written to the ``tickers`` table. Tickers with no bars or a failed
    metadata lookup are skipped; if all are skipped, the previous export is left in place.
    """
    watchlist_df, current_bars_df = run_concurrently(
        market.prices.sparkSession,
        lambda: materialize(_enrich_watchlist(market, sectors)),
        lambda: materialize(_get_watchlist_bars(market, sectors, as_of)),
    )
    status_df = write_table(
        _compute_ticker_statuses(watchlist_df, current_bars_df), f"{output}/tickers"
    )
    statuses = ("collected", "no_data", "error")
    status_counts = status_df.agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in statuses]
    ).first()
    log.info(
        "Collected %d tickers; skipped %d without data and %d with an error",
        *status_counts,
    )

    bars_df = _enrich_bars(watchlist_df, current_bars_df).drop("is_sponsor")
    if status_counts.collected:
        write_csv(bars_df, f"{output}/prices", EXPORT_HEADERS)
    else:
        log.warning(
            "No prices were collected, so nothing was written to %s/prices", output
        )
    return bars_df


def read_exported_prices(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest export with ``EXPORT_SCHEMA``, or return an empty DataFrame if none exists."""
    if not storage.exists(spark, f"{output}/prices"):
        return spark.createDataFrame([], to_ddl(EXPORT_SCHEMA))
    return read_export(spark, f"{output}/prices", EXPORT_SCHEMA)


def summarise_prices(spark: SparkSession, output: str) -> DataFrame:
    """Profile the exported prices by ticker and write ``price_summary`` with one row per ticker."""
    profile_df = materialize(moments(read_exported_prices(spark, output), ["ticker"]))
    summary_df = group_sheet(
        profile_df, ["ticker"], BAR_HEADERS, ["mean", "min", "max", "std"]
    )
    write_csv(
        summary_df.withColumnRenamed("ticker", "Ticker"), f"{output}/price_summary"
    )
    return profile_df
