"""Table schemas, as mappings from column name to Spark type.

Unless noted otherwise, any value may be null or malformed and any row may be duplicated.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

# Raw road-sensor messages from the message bus, with JSON payloads. message_id is unique and
# reflects arrival order; only msg_key and payload are nullable.
TRAFFIC_MESSAGES = {
    "message_id": "bigint",
    "bus_partition": "bigint",
    "bus_offset": "bigint",
    "received_at": "timestamp",
    "msg_key": "string",
    "payload": "string",
}

# Monitoring metrics, scraped about every 15 seconds. Only sensor_id and sample_value are nullable.
# Rows that match on every column other than sample_value are duplicates.
METRIC_SAMPLES = {
    "scraped_at": "timestamp",
    "scrape_job": "string",
    "scrape_target": "string",
    "metric": "string",
    "sensor_id": "string",
    "sample_value": "double",
}

# Landing table of delivered files, one row per file_id, with no nulls. ingest_date is the raw
# string as entered; run_no increases when a date is redelivered.
SOURCE_FILES = {
    "file_id": "bigint",
    "dataset": "string",
    "ingest_date": "string",
    "run_no": "int",
    "file_name": "string",
    "file_bytes": "binary",
}

# Media-player events, each with its ingestion date.
ACTIVITY_LOGS = {
    "user_id": "bigint",
    "content_id": "bigint",
    "user_action": "string",
    "event_ts": "string",
    "device": "string",
    "user_region": "string",
    "session_id": "string",
    "ingest_date": "date",
}

# Content catalog snapshots by ingestion date. row_id is unique and reflects load order.
CONTENT_METADATA = {
    "row_id": "bigint",
    "content_id": "bigint",
    "title": "string",
    "category": "string",
    "length_s": "int",
    "artist": "string",
    "ingest_date": "date",
}

# One-day cricket matches. Dates are formatted as yyyy/MM/dd.
CRICKET_MATCHES = {
    "match_id": "bigint",
    "season": "string",
    "city": "string",
    "match_date": "string",
    "team1": "string",
    "team2": "string",
    "toss_winner": "string",
    "toss_decision": "string",
    "match_result": "string",
    "dl_applied": "int",
    "winner": "string",
    "win_by_runs": "int",
    "win_by_wickets": "int",
    "player_of_match": "string",
    "venue": "string",
    "umpire1": "string",
    "umpire2": "string",
    "umpire3": "string",
}

# Ball-by-ball data for a subset of the matches.
CRICKET_DELIVERIES = {
    "match_id": "bigint",
    "innings": "int",
    "ball": "double",
    "batting_team": "string",
    "bowling_team": "string",
    "striker": "string",
    "bowler": "string",
    "runs_off_bat": "int",
    "extras": "int",
    "wicket_type": "string",
    "player_dismissed": "string",
    "other_wicket_type": "string",
}

BAR_VALUES = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "bigint",
    "dividends": "double",
    "stock_splits": "double",
    "capital_gains": "double",
}

# Raw daily price bars. ticker, trade_date and fetched_at are never null, and rows that match on
# all three are duplicates.
PRICE_HISTORY = {
    "ticker": "string",
    "trade_date": "date",
    **BAR_VALUES,
    "fetched_at": "timestamp",
}

# Tickers to fetch, listed under "sponsors" or a sector. entry_id is unique and reflects insertion
# order; only description is nullable.
TICKER_LISTS = {
    "entry_id": "bigint",
    "list_name": "string",
    "ticker": "string",
    "description": "string",
}

# Ticker lookup results, at most one row per ticker.
TICKER_INFO = {
    "ticker": "string",
    "quote_type": "string",
    "sector": "string",
    "fetch_error": "string",
}

# Forum posts, one row per post_id. created_utc is in epoch seconds; only selftext and author are
# nullable.
FORUM_POSTS = {
    "post_id": "bigint",
    "title": "string",
    "selftext": "string",
    "url": "string",
    "author": "string",
    "created_utc": "bigint",
    "score": "int",
    "community": "string",
}

# Word lists that configure the text jobs: "keyword", "stop" and "missing".
WORD_LISTS = {"term": "string", "list_name": "string"}

TABLES: Mapping[str, Schema] = {
    "traffic_messages": TRAFFIC_MESSAGES,
    "metric_samples": METRIC_SAMPLES,
    "source_files": SOURCE_FILES,
    "activity_logs": ACTIVITY_LOGS,
    "content_metadata": CONTENT_METADATA,
    "cricket_matches": CRICKET_MATCHES,
    "cricket_deliveries": CRICKET_DELIVERIES,
    "price_history": PRICE_HISTORY,
    "ticker_lists": TICKER_LISTS,
    "ticker_info": TICKER_INFO,
    "forum_posts": FORUM_POSTS,
    "word_lists": WORD_LISTS,
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
