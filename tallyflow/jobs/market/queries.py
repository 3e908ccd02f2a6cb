"""Market job entry points that run on the stored price and ticker tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.jobs.cricket.rivalry import get_match_days
from tallyflow.jobs.market import bars, collection
from tallyflow.jobs.market.collection import MarketData
from tallyflow.jobs.market.sensitivity import compute_sector_sensitivity
from tallyflow.plans.staging import scratch_path
from tallyflow.sources.tables import read_table

NUM_PRICE_LOADS = 2


def collect_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and return two years of daily bars for the watchlist.

    Keeps the latest fetch per ticker and day, enriched with the ticker's sector and description.
    """
    return collection.collect_prices(
        MarketData.read(spark, sf_dir), scratch_path(spark, "prices")
    )


def profile_prices_by_ticker(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, min, max and standard deviation of each numeric price column per ticker."""
    output = scratch_path(spark, "prices")
    collection.collect_prices(MarketData.read(spark, sf_dir), output)
    return collection.summarise_prices(spark, output)


def ticker_watchlist_overlay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all sector fund lists and the sponsor list into one watchlist.

    If a ticker is listed more than once, its latest sponsor entry takes precedence.
    """
    return collection.build_watchlist(read_table(spark, sf_dir, "ticker_lists"))


def ticker_collection_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the collection status of each requested ticker.

    Shows which tickers the price job skipped and why: no bars or a failed lookup.
    """
    return collection.build_collection_report(MarketData.read(spark, sf_dir))


def sponsor_returns_after_rivalry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each sponsor's returns across rivalry match days with its returns on other days.

    The two means show whether these matches affect the sponsor's share price.
    """
    market_data = MarketData.read(spark, sf_dir)
    sponsors = market_data.lists.filter(
        F.col("list_name") == collection.SPONSORS_LIST_NAME
    )
    match_days = get_match_days(read_table(spark, sf_dir, "cricket_matches"))
    return bars.compare_match_day_returns(market_data.prices, sponsors, match_days)


def sponsor_sector_sensitivity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the beta and correlation of each sponsor's daily returns against the sector funds."""
    return compute_sector_sensitivity(
        collection.get_collected_bars(MarketData.read(spark, sf_dir))
    )
