"""Tests that every query expressible in SQL matches its reference SQL run on DuckDB."""

import pytest

from tallyflow.jobs.activity import queries as activity
from tallyflow.jobs.activity import sql as activity_sql
from tallyflow.jobs.cricket import queries as cricket
from tallyflow.jobs.cricket import sql as cricket_sql
from tallyflow.jobs.forum import queries as forum
from tallyflow.jobs.forum import sql as forum_sql
from tallyflow.jobs.landing import queries as landing
from tallyflow.jobs.landing import sql as landing_sql
from tallyflow.jobs.market import queries as market
from tallyflow.jobs.market import sql as market_sql
from tallyflow.jobs.monitoring import queries as monitoring
from tallyflow.jobs.monitoring import sql as monitoring_sql
from tallyflow.jobs.traffic import queries as traffic
from tallyflow.jobs.traffic import sql as traffic_sql
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    traffic.traffic_clean_readings: traffic_sql.CLEAN_READINGS,
    traffic.traffic_rejected_messages: traffic_sql.REJECTED_MESSAGES,
    traffic.traffic_metrics_backfill: traffic_sql.METRIC_HISTORY,
    traffic.traffic_feed_quality: traffic_sql.FEED_QUALITY,
    traffic.traffic_late_arrivals: traffic_sql.LATE_ARRIVALS,
    traffic.traffic_offset_gaps: traffic_sql.OFFSET_GAPS,
    traffic.traffic_sensor_outages: traffic_sql.SENSOR_OUTAGES,
    traffic.traffic_trailing_metrics: traffic_sql.TRAILING_METRICS,
    traffic.traffic_congestion_episodes: traffic_sql.CONGESTION_EPISODES,
    traffic.traffic_ordered_speed_drops: traffic_sql.ORDERED_SPEED_DROPS,
    traffic.traffic_daily_summary: traffic_sql.DAILY_SUMMARY,
    traffic.scrape_gauges_to_samples: traffic_sql.SCRAPED_VOLUME_GAUGE,
    traffic.messages_to_volume_panel: traffic_sql.VOLUME_OVERSTATEMENT,
    monitoring.traffic_dashboard_refresh: monitoring_sql.DASHBOARD,
    monitoring.panel_volume_over_time: monitoring_sql.VOLUME_PANEL,
    monitoring.panel_average_speed: monitoring_sql.SPEED_PANEL,
    monitoring.panel_congestion_heatmap: monitoring_sql.CONGESTION_PANEL,
    monitoring.panel_busiest_top3: monitoring_sql.BUSIEST_PANEL,
    monitoring.busiest_leaderboard_table: monitoring_sql.LEADERBOARD,
    monitoring.samples_resample_hold: monitoring_sql.RESAMPLED,
    monitoring.samples_metrics_to_columns: monitoring_sql.METRIC_COLUMNS,
    monitoring.broker_metric_names: monitoring_sql.BROKER_NAMES,
    monitoring.scrape_target_health: monitoring_sql.TARGET_HEALTH,
    landing.normalize_missing_values: landing_sql.MISSING_VALUES,
    activity.refile_activity_by_event_day: activity_sql.COMPACTED_EVENTS,
    activity.content_catalog_upsert: activity_sql.CATALOG,
    activity.content_change_history: activity_sql.CONTENT_VERSIONS,
    activity.activity_with_content: activity_sql.LOGS_WITH_CONTENT,
    activity.activity_orphan_content: activity_sql.ORPHAN_CONTENT,
    activity.activity_daily_usage: activity_sql.DAILY_USAGE,
    activity.activity_top_content: activity_sql.TOP_CONTENT,
    activity.activity_sessions: activity_sql.SESSIONS,
    market.collect_price_history: market_sql.COLLECTED_PRICES,
    market.profile_prices_by_ticker: market_sql.TICKER_PROFILES,
    market.ticker_watchlist_overlay: market_sql.WATCHLIST,
    market.ticker_collection_report: market_sql.COLLECTION_REPORT,
    market.sponsor_returns_after_rivalry: market_sql.SPONSOR_RETURNS,
    cricket.rivalry_deliveries: cricket_sql.RIVALRY_DELIVERIES,
    cricket.head_to_head_records: cricket_sql.HEAD_TO_HEAD,
    forum.export_keyword_top_posts: forum_sql.TOP_POSTS,
    forum.exported_posts_word_cloud: forum_sql.WORD_CLOUD,
    forum.preview_posts: forum_sql.PREVIEW,
    forum.clean_post_text: forum_sql.CLEANED_POSTS,
    forum.keyword_monthly_mentions: forum_sql.MONTHLY_MENTIONS,
    forum.rivalry_post_buzz: forum_sql.POSTS_AROUND_MATCHES,
    forum.community_daily_text: forum_sql.DAILY_TEXT,
    forum.post_term_counts: forum_sql.TERM_COUNTS,
    forum.post_collocations: forum_sql.COLLOCATIONS,
    forum.forum_phrase_cloud: forum_sql.PHRASE_CLOUD,
    forum.community_top_terms: forum_sql.COMMUNITY_TERMS,
    forum.word_cloud_spellings: forum_sql.DISPLAY_SPELLINGS,
    cricket.player_career_records: cricket_sql.CAREER_RECORDS,
    market.sponsor_sector_sensitivity: market_sql.SECTOR_SENSITIVITY,
}

QUERIES_WITH_JOINS = (
    traffic.traffic_feed_quality,
    traffic.traffic_late_arrivals,
    activity.activity_with_content,
    activity.activity_orphan_content,
    activity.activity_sessions,
    market.collect_price_history,
    market.sponsor_returns_after_rivalry,
    cricket.rivalry_deliveries,
    cricket.head_to_head_records,
    forum.post_collocations,
)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_JOINS, ids=lambda query: query.__name__)
def test_query_matches_sql_with_broadcast_joins_disabled(
    spark, tables, no_broadcasts, query
):
    assert_matches_sql(
        query(spark, tables("odd")), REFERENCE_SQL_BY_QUERY[query], tables("odd")
    )
