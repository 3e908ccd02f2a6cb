"""Tests for unioning, collecting and merging daily price bars."""

from dataclasses import replace
from datetime import date

import pytest

from tallyflow.jobs.market import bars, collection, queries, sql
from tallyflow.jobs.market.collection import MarketData
from tallyflow.schemas import PRICE_HISTORY, TICKER_INFO, TICKER_LISTS
from tallyflow.sources.tables import read_table
from tests.builders import timestamp_at, with_row_counter, read_exported_csv, make_df
from tests.compare import assert_rows_equal


def test_files_without_records_are_reported_and_no_table_is_written(spark, tmp_path):
    schema = {"file_id": "bigint", "file_name": "string", "file_bytes": "binary"}
    files_df = make_df(
        spark, schema, [(1, "empty.csv", b""), (2, "header.csv", b"Ticker,Date\n")]
    )
    assert_rows_equal(bars.union_price_files(files_df, str(tmp_path)), [])
    assert not (tmp_path / "bars").exists()
    empty_files_df = spark.read.parquet(str(tmp_path / "files_without_records"))
    assert_rows_equal(empty_files_df, [(1, "empty.csv"), (2, "header.csv")])


@pytest.fixture
def market(spark):
    days = [date(2022, 2, 27), date(2022, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]
    prices = [
        (ticker, day, *[day.day] * 4, 100, 0, 0, None, timestamp_at(0))
        for ticker in ("OIL", "SHOP", "FAILED")
        for day in days
    ]
    ticker_lists = [(1, "energy", "OIL", "Oil, Inc."), (2, "retail", "SHOP", None)]
    ticker_lists += [(3, "sponsors", "FAILED", None), (4, "sponsors", "GONE", None)]
    return MarketData(
        make_df(spark, PRICE_HISTORY, prices),
        make_df(spark, TICKER_LISTS, ticker_lists),
        make_df(spark, TICKER_INFO, [("FAILED", None, None, "timeout")]),
    )


def test_export_covers_selected_sectors_and_two_year_lookback(spark, market, tmp_path):
    collection.collect_prices(market, str(tmp_path), ["retail"])
    collection.collect_prices(
        market, str(tmp_path), ["energy"], as_of=date(2024, 2, 29)
    )

    header, records = read_exported_csv(tmp_path / "prices")
    assert header == list(collection.EXPORT_HEADERS.values())
    expected_labels = [
        ("OIL", day, "N/A", "Oil, Inc.") for day in ("2022-02-28", "2024-02-29")
    ]
    assert_rows_equal([record[-4:] for record in records], expected_labels)
    status_df = spark.read.parquet(str(tmp_path / "tickers")).select("ticker", "status")
    assert_rows_equal(
        status_df, [("OIL", "collected"), ("FAILED", "error"), ("GONE", "no_data")]
    )

    collection.summarise_prices(spark, str(tmp_path))
    header, (summary_row,) = read_exported_csv(tmp_path / "price_summary")
    expected_fields = {
        "Ticker": "OIL",
        "Open mean": "28.5",
        "Volume std": "0.0",
        "Capital Gains max": "",
    }
    assert expected_fields.items() <= dict(zip(header, summary_row)).items()


def test_export_is_skipped_when_there_are_no_prices(market, tmp_path, caplog):
    assert_rows_equal(collection.collect_prices(market, str(tmp_path), sectors=[]), [])
    assert not (tmp_path / "prices").exists()
    assert "nothing was written" in caplog.text


def test_collect_prices_scans_price_history_at_most_twice(spark, tables, tmp_path):
    market = collection.MarketData.read(spark, tables("sf0.001"))
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_market = replace(
        market, prices=with_row_counter(market.prices, rows_read)
    )
    assert collection.collect_prices(instrumented_market, str(tmp_path)).count() > 0
    assert rows_read.value <= 2 * market.prices.count()
