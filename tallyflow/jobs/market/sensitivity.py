"""Beta and correlation of sponsor stocks against their sector's funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.plans.staging import materialize


def _compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's daily return (``gain``), excluding returns that span a missing day.

    A ticker has one bar per day, so the number of trading days bounds the size of both windows
    and of the broadcast calendar.
    """
    valid_bars = bars.filter("close_price > 0")
    prev_trade_date = F.lag("trade_date").over(Window.orderBy("trade_date"))
    calendar = (
        valid_bars.select("trade_date")
        .distinct()
        .withColumn("day_before", prev_trade_date)
    )
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    return valid_bars.select(
        "ticker",
        "is_sponsor",
        "trade_date",
        F.lag("trade_date").over(ticker_window).alias("day_before"),
        (F.col("close_price") / F.lag("close_price").over(ticker_window) - 1).alias(
            "gain"
        ),
    ).join(F.broadcast(calendar), ["trade_date", "day_before"], "left_semi")


def compute_sector_sensitivity(bars: DataFrame) -> DataFrame:
    """Compute each sponsor's ``beta`` and ``correlation`` against the funds' mean daily return.

    Both are null if the funds' return is constant. A stock with a constant return has beta 0.
    """
    returns = materialize(_compute_daily_returns(bars))
    sector_returns = (
        returns.filter("NOT is_sponsor")
        .groupBy("trade_date")
        .agg(F.avg("gain").alias("funds"))
    )
    # Compare min and max, since floating-point error can give equal values a nonzero variance.
    funds_vary, stock_varies = (F.min(name) < F.max(name) for name in ("funds", "gain"))
    covariance = F.when(stock_varies, F.covar_pop("gain", "funds"))
    beta = F.try_divide(F.coalesce(covariance, F.lit(0.0)), F.var_pop("funds"))
    correlation = F.try_divide(covariance, F.stddev_pop("gain") * F.stddev_pop("funds"))
    return (
        returns.filter("is_sponsor")
        .join(F.broadcast(sector_returns), "trade_date")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("day_count"),
            F.when(funds_vary, beta).alias("beta"),
            F.when(funds_vary, correlation).alias("correlation"),
        )
    )
