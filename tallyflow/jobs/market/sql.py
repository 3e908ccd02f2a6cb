"""DuckDB SQL equivalents of the market jobs."""

from tallyflow.jobs.cricket.sql import MATCH_DAYS
from tallyflow.operators.profile_sql import moments_sql
from tallyflow.schemas import BAR_VALUES

_FINITE_VALUES = ", ".join(
    f"if(isfinite({name}), {name}, NULL) AS {name}" for name in BAR_VALUES
)


def _build_watchlist_sql(condition: str) -> str:
    return f"""
    SELECT ticker, description, list_name, count(*) OVER (PARTITION BY ticker) - 1 AS overridden
    FROM ticker_lists WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY ticker ORDER BY list_name = 'sponsors' DESC, entry_id DESC) = 1
    """


_BARS_CTE = f"""
WITH bars AS (
    SELECT DISTINCT ticker, trade_date, {_FINITE_VALUES},
        make_timestamp(epoch_us(p.fetched_at)) AS fetched_at
    FROM price_history p
    QUALIFY p.fetched_at = max(p.fetched_at) OVER (PARTITION BY ticker, trade_date)
), recent AS (
    SELECT * EXCLUDE (fetched_at) FROM bars
    WHERE trade_date >= (SELECT max(trade_date) - INTERVAL 24 MONTH FROM price_history)
), watched AS (
    {_build_watchlist_sql("list_name IN ('sponsors', 'consumer-cyclical')")}
), collected AS (
    SELECT recent.*, coalesce(sector, 'N/A') AS sector, description
    FROM recent JOIN watched USING (ticker) LEFT JOIN ticker_info USING (ticker)
    WHERE fetch_error IS NULL
)
"""

WATCHLIST = _build_watchlist_sql("true")

CURRENT_BARS = f"{_BARS_CTE} SELECT * FROM bars"

COLLECTED_PRICES = f"{_BARS_CTE} SELECT * FROM collected"

TICKER_PROFILES = _BARS_CTE + moments_sql("collected", list(BAR_VALUES), "ticker")

COLLECTION_REPORT = f"""{_BARS_CTE}
SELECT ticker,
    CASE WHEN count(trade_date) = 0 THEN 'no_data'
        WHEN fetch_error IS NOT NULL THEN 'error' ELSE 'collected' END AS status,
    count(trade_date) AS trading_days, min(trade_date) AS first_day, max(trade_date) AS last_day,
    fetch_error
FROM watched LEFT JOIN recent USING (ticker) LEFT JOIN ticker_info USING (ticker)
GROUP BY ticker, fetch_error
"""

SPONSOR_RETURNS = f"""{_BARS_CTE}, gains AS (
    SELECT ticker, trade_date, lag(trade_date) OVER by_day AS day_before,
        close_price / lag(close_price) OVER by_day - 1 AS gain
    FROM bars
    WHERE close_price > 0 AND ticker IN (SELECT ticker FROM watched WHERE list_name = 'sponsors')
    WINDOW by_day AS (PARTITION BY ticker ORDER BY trade_date)
), classed AS (
    SELECT *, EXISTS (
        FROM ({MATCH_DAYS}) WHERE match_day > day_before AND match_day <= trade_date) AS is_match
    FROM gains WHERE day_before IS NOT NULL
)
SELECT ticker, count(*) FILTER (is_match) AS match_returns,
    count(*) FILTER (NOT is_match) AS other_returns,
    avg(gain) FILTER (is_match) AS mean_match_return,
    avg(gain) FILTER (NOT is_match) AS mean_other_return
FROM classed GROUP BY ticker
"""

SECTOR_SENSITIVITY = f"""{_BARS_CTE}, closes AS (
    SELECT ticker, close_price, dense_rank() OVER (ORDER BY trade_date) AS day_no,
        ticker IN (SELECT ticker FROM ticker_lists WHERE list_name = 'sponsors') AS is_sponsor
    FROM collected WHERE close_price > 0
), gains AS (
    SELECT later.*, later.close_price / earlier.close_price - 1 AS gain
    FROM closes later JOIN closes earlier
        ON later.ticker = earlier.ticker AND later.day_no = earlier.day_no + 1
), sector AS (
    SELECT day_no, avg(gain) AS funds FROM gains WHERE NOT is_sponsor GROUP BY day_no
)
SELECT ticker, count(*) AS day_count,
    if(count(DISTINCT funds) > 1, regr_slope(gain, funds), NULL) AS beta,
    if(count(DISTINCT funds) > 1 AND count(DISTINCT gain) > 1, corr(gain, funds), NULL) correlation
FROM gains JOIN sector USING (day_no) WHERE is_sponsor GROUP BY ticker
"""
