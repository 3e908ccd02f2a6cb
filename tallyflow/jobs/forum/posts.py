"""Search, clean, export and import forum posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.numbers import parse_integer
from tallyflow.functions.text import (
    count_links,
    nullify_missing_markers,
    remove_links,
    strip,
)
from tallyflow.functions.times import MINUTE, floor_time, parse_time, utc_date, utc_text
from tallyflow.operators.ranking import top_n_per_group, top_n_rows
from tallyflow.operators.search import find_keywords
from tallyflow.plans.staging import cached, materialize, run_concurrently
from tallyflow.sinks.files import write_csv, write_table
from tallyflow.sources.csv_files import csv_records, read_export

COMMUNITY_DAY_KEY = ("community", "post_day")
POSTS_PER_KEYWORD = 100
PREVIEW_ROWS = 5
MATCH_WINDOW_DAYS = 3
DELETED_AUTHOR = "None"
SEARCH_COLUMNS = ("title", "selftext")

# Maps exported column names to their CSV headers.
EXPORT_HEADERS = {
    "title": "Title",
    "post_text": "Post Text",
    "url": "Submission URL",
    "author": "Author",
    "date_posted": "Date Posted",
    "score": "Upvotes",
    "community": "Subreddit Name",
}
EXPORT_SCHEMA = dict.fromkeys(EXPORT_HEADERS, "string") | {"score": "int"}


def _body() -> Column:
    return F.coalesce("selftext", F.lit(""))


def _author() -> Column:
    return F.coalesce("author", F.lit(DELETED_AUTHOR)).alias("author")


def _date_posted() -> Column:
    return utc_text(F.col("created_utc")).alias("date_posted")


def _post_day() -> Column:
    return utc_date(F.timestamp_seconds("created_utc")).alias("post_day")


def preview(posts: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the oldest posts. The result is deterministic regardless of partitioning."""
    oldest_posts = top_n_rows(posts, ["created_utc", "post_id"], num_rows, "row_no")
    return oldest_posts.select(
        "row_no", "post_id", "title", "author", "created_utc", "score"
    )


def clean_posts(posts: DataFrame) -> DataFrame:
    """Return each post's trimmed text without links, plus its link count, author and formatted time."""
    return posts.select(
        "post_id",
        strip(remove_links(_body())).alias("clean_text"),
        count_links(_body()).alias("link_count"),
        _author(),
        _date_posted(),
    )


def export_top_posts(
    posts: DataFrame,
    keywords: Sequence[str],
    output: str,
    per_keyword: int = POSTS_PER_KEYWORD,
) -> DataFrame:
    """Export the top-scoring posts per keyword to ``posts`` and return them with their ranks."""
    keyword_hits = find_keywords(posts, SEARCH_COLUMNS, keywords)
    keyword_hits = keyword_hits.select(
        F.explode("keywords").alias("keyword"), *posts.columns
    )
    top_posts = top_n_per_group(
        keyword_hits,
        ["keyword"],
        [F.desc("score"), "post_id"],
        per_keyword,
        "post_rank",
    )
    cleaned_columns = {
        "post_text": strip(_body()),
        "author": _author(),
        "date_posted": _date_posted(),
    }
    exported_posts = materialize(
        top_posts.withColumns(cleaned_columns).select(
            "keyword", "post_rank", "post_id", *EXPORT_HEADERS
        )
    )
    write_csv(exported_posts, f"{output}/posts", EXPORT_HEADERS)
    return exported_posts


def read_exported_posts(spark: SparkSession, output: str) -> DataFrame:
    """Read the most recent post export."""
    return read_export(spark, f"{output}/posts", EXPORT_SCHEMA)


def import_post_files(
    files: DataFrame, missing_markers: Sequence[str], output: str
) -> DataFrame:
    """Load CSV post exports into the typed ``imported_posts`` table and return it.

    Records that don't have exactly seven fields are written to ``rejected_records``.
    """
    parsed_columns = {
        name: nullify_missing_markers(F.get("fields", index), missing_markers)
        for index, name in enumerate(EXPORT_HEADERS)
    }
    parsed_columns["date_posted"] = parse_time(parsed_columns["date_posted"])
    parsed_columns["score"] = parse_integer(
        parsed_columns["score"], EXPORT_SCHEMA["score"]
    )
    is_valid = F.size("fields") == len(parsed_columns)
    record_key = ["file_id", "record_no"]
    raw_text = F.when(~is_valid, F.col("raw_text")).alias("raw_text")
    with cached(csv_records(files).select(*record_key, "fields", raw_text)) as records:
        valid_records = (
            records.filter(is_valid)
            .withColumns(parsed_columns)
            .select(*record_key, *parsed_columns)
        )
        valid_records = valid_records.withColumnRenamed("date_posted", "posted_at")
        rejected_records = records.filter(~is_valid).select(*record_key, "raw_text")
        imported_posts, _ = run_concurrently(
            files.sparkSession,
            partial(write_table, valid_records, f"{output}/imported_posts"),
            partial(write_table, rejected_records, f"{output}/rejected_records"),
        )
    return imported_posts


def aggregate_monthly_mentions(posts: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Aggregate post, author and community counts and total score per keyword and UTC month."""
    return (
        find_keywords(posts, SEARCH_COLUMNS, keywords)
        .withColumn("keyword", F.explode("keywords"))
        .groupBy("keyword", F.trunc(_post_day(), "month").alias("month_start"))
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct("author").alias("authors"),
            F.count_distinct("community").alias("communities"),
            F.sum("score").alias("total_score"),
        )
    )


def count_posts_around_matches(
    posts: DataFrame, keywords: Sequence[str], match_days: DataFrame
) -> DataFrame:
    """Count posts matching a keyword on each ``match_day`` and in the three days before and after."""
    daily_counts = (
        find_keywords(posts, SEARCH_COLUMNS, keywords).groupBy(_post_day()).count()
    )
    window_days = match_days.withColumn(
        "shift",
        F.explode(F.sequence(F.lit(-MATCH_WINDOW_DAYS), F.lit(MATCH_WINDOW_DAYS))),
    ).withColumn("post_day", F.date_add("match_day", "shift"))
    return (
        window_days.join(daily_counts, "post_day", "left")
        .fillna({"count": 0})
        .groupBy("match_day")
        .agg(
            F.expr("sum(count) FILTER (WHERE shift < 0) AS posts_before"),
            F.expr("sum(count) FILTER (WHERE shift = 0) AS posts_on_day"),
            F.expr("sum(count) FILTER (WHERE shift > 0) AS posts_after"),
        )
    )


def _prepare_post_bodies(
    posts: DataFrame, missing_markers: Sequence[str], bucket_seconds: int
) -> DataFrame:
    return posts.select(
        "community",
        _post_day(),
        floor_time(F.timestamp_seconds("created_utc"), bucket_seconds).alias("slot"),
        "created_utc",
        "post_id",
        F.lit(1).alias("post_count"),
        strip(F.col("selftext")).alias("joined_text"),
    ).filter(~F.col("joined_text").isin("", *missing_markers))


def _concat_in_order(texts: DataFrame, *group_keys: str) -> DataFrame:
    sorted_texts = F.sort_array(
        F.collect_list(F.struct("created_utc", "post_id", "joined_text"))
    )
    return texts.groupBy(*group_keys).agg(
        F.min("created_utc").alias("created_utc"),
        F.min("post_id").alias("post_id"),
        F.sum("post_count").alias("post_count"),
        F.array_join(sorted_texts["joined_text"], " ").alias("joined_text"),
    )


def concat_daily_text(posts: DataFrame, missing_markers: Sequence[str]) -> DataFrame:
    """Concatenate post bodies per community and day in chronological order.

    Posts are first sorted and concatenated in ten-minute buckets, so a skewed day is spread across
    many tasks and the final aggregation combines at most 144 strings. The result must still fit
    in a single 2 GB value; ``chunk_daily_text`` has no such limit.
    """
    bucket_texts = _concat_in_order(
        _prepare_post_bodies(posts, missing_markers, 10 * MINUTE),
        *COMMUNITY_DAY_KEY,
        "slot",
    )
    return _concat_in_order(bucket_texts, *COMMUNITY_DAY_KEY).drop(
        "created_utc", "post_id"
    )


def chunk_daily_text(
    posts: DataFrame, missing_markers: Sequence[str], part_bytes: int = 2**20
) -> DataFrame:
    """Return the text of ``concat_daily_text`` split into chunks numbered by ``part_no``.

    Joining the chunks with spaces in ``part_no`` order reproduces the full text. Chunk n holds the
    complete posts that start in the n-th ``part_bytes`` range of the day's text, so a longer post
    can leave a gap in the numbering. Byte offsets are accumulated per minute, then per day, so no
    single task has to process a full day of posts.
    """
    size_bytes = F.octet_length("joined_text").cast("long") + 1
    bodies = _prepare_post_bodies(posts, missing_markers, MINUTE)
    day_window = Window.partitionBy(*COMMUNITY_DAY_KEY).orderBy("slot")
    bucket_offsets = bodies.groupBy(*COMMUNITY_DAY_KEY, "slot").agg(
        (F.sum(F.sum(size_bytes)).over(day_window) - F.sum(size_bytes)).alias(
            "slot_start"
        )
    )
    bucket_window = Window.partitionBy(*COMMUNITY_DAY_KEY, "slot").orderBy(
        "created_utc", "post_id"
    )
    chunked_posts = (
        bodies.join(bucket_offsets, [*COMMUNITY_DAY_KEY, "slot"])
        .withColumn(
            "start",
            F.col("slot_start") + F.sum(size_bytes).over(bucket_window) - size_bytes,
        )
        .withColumn("part_no", F.expr(f"start div {part_bytes} + 1"))
    )
    return _concat_in_order(chunked_posts, *COMMUNITY_DAY_KEY, "part_no").drop(
        "created_utc", "post_id"
    )
