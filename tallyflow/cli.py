"""Run one of the jobs. Spark's own settings come from spark-submit or spark-defaults.conf."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyflow import schemas
from tallyflow.jobs.activity import catalog, events, usage
from tallyflow.jobs.activity import queries as activity
from tallyflow.jobs.cricket import extract, rivalry, teams
from tallyflow.jobs.cricket import queries as cricket
from tallyflow.jobs.forum import posts, vocabulary
from tallyflow.jobs.forum import queries as forum
from tallyflow.jobs.landing import area
from tallyflow.jobs.landing import queries as landing
from tallyflow.jobs.market import bars, collection
from tallyflow.jobs.market import queries as market
from tallyflow.jobs.monitoring import panels, samples
from tallyflow.jobs.monitoring import queries as monitoring
from tallyflow.jobs.summaries import (
    MISSING_MARKS,
    summarise_by_group,
    summarise_csv,
    write_summary,
)
from tallyflow.jobs.traffic import metrics, readings, streams
from tallyflow.jobs.traffic import queries as traffic
from tallyflow.jobs.traffic.exposition import expose_gauges
from tallyflow.session import build_session
from tallyflow.sinks.bus import publish
from tallyflow.sinks.files import write_csv, write_table
from tallyflow.sources.bus import stream_messages
from tallyflow.sources.csv_files import read_files
from tallyflow.sources.tables import read_table, read_word_lists, stream_parquet
from tallyflow.streaming.runner import StreamRun, await_queries

QUERY_MODULES = (traffic, monitoring, landing, activity, market, cricket, forum)
METRICS = {metric.name: metric for metric in metrics.METRICS}

# Incrementally loaded tables, each mapped to its input schema and merge function.
MERGE_TARGETS = {
    "events": (schemas.ACTIVITY_LOGS, events.refile),
    "catalog": (schemas.CONTENT_METADATA, catalog.upsert_snapshots),
    "bars": (schemas.PRICE_HISTORY, bars.upsert_fetches),
}

Job = Callable[[SparkSession, Namespace], None]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of all job packages, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_stream_run(spark: SparkSession, args: Namespace) -> StreamRun:
    config = StreamRun(
        args.checkpoint, args.output, args.interval, args.state_partitions
    )
    return config.sized_for(spark, args.source)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return stream_messages(spark, args.source, not args.interval, **dict(args.option))


def _read_parquet_stream(
    spark: SparkSession, args: Namespace, schema: schemas.Schema
) -> DataFrame:
    return stream_parquet(spark, args.source, schema, **dict(args.option))


def _gauges(spark: SparkSession, args: Namespace) -> None:
    """Keep every sensor's five traffic gauges current from the message stream."""
    config = _build_stream_run(spark, args)
    options = dict(args.option)
    streams.run_gauge_job(
        spark, args.source, config, args.log_changes, args.page, **options
    )


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Publish each new valid reading of the message stream to a folder or topic."""
    config = _build_stream_run(spark, args)
    options = dict(args.option)
    streams.run_feed_job(spark, args.source, config, args.sink, **options)


def _readings(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and store the stream's valid readings, and quarantine invalid messages."""
    await_queries(
        *streams.start_clean_readings(
            _read_message_stream(spark, args), _build_stream_run(spark, args)
        )
    )


def _windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain windowed totals of one traffic metric from the message stream."""
    messages = _read_message_stream(spark, args)
    await_queries(
        streams.start_window_totals(
            messages, METRICS[args.metric], _build_stream_run(spark, args)
        )
    )


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert whenever the message stream shows a sensor's speed halving."""
    await_queries(
        streams.start_speed_drop_alerts(
            _read_message_stream(spark, args), _build_stream_run(spark, args)
        )
    )


def _busiest(spark: SparkSession, args: Namespace) -> None:
    """Rank the three busiest sensors per half-hour window from the message stream."""
    await_queries(
        streams.start_busiest_sensors(
            _read_message_stream(spark, args), _build_stream_run(spark, args)
        )
    )


def _latest_samples(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest sample of each monitored series as samples arrive."""
    sample_stream = _read_parquet_stream(spark, args, schemas.METRIC_SAMPLES)
    await_queries(
        samples.start_latest_samples_stream(
            sample_stream, _build_stream_run(spark, args)
        )
    )


def _category_hours(spark: SparkSession, args: Namespace) -> None:
    """Count events and plays per hour and content category as activity logs arrive."""
    logs = _read_parquet_stream(spark, args, schemas.ACTIVITY_LOGS)
    snapshots = read_table(spark, args.data, "content_metadata")
    await_queries(
        usage.start_category_hours_stream(
            logs, snapshots, _build_stream_run(spark, args)
        )
    )


def _batting_profile(spark: SparkSession, args: Namespace) -> None:
    """Keep each team's numeric profile current as deliveries arrive."""
    deliveries = _read_parquet_stream(spark, args, schemas.CRICKET_DELIVERIES)
    await_queries(
        teams.start_batting_profile_stream(deliveries, _build_stream_run(spark, args))
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the history of all five traffic metrics from the stored messages."""
    messages = read_table(spark, args.data, "traffic_messages")
    metrics.backfill_metrics(readings.clean_readings(messages), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored messages' clean readings to a folder or kafka://host:port/topic."""
    messages = read_table(spark, args.data, "traffic_messages")
    publish(readings.serialize_readings(readings.clean_readings(messages)), args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of activity logs, catalog snapshots or price fetches into its target table."""
    schema, merge_fn = MERGE_TARGETS[args.table]
    merge_fn(spark.read.schema(schemas.to_ddl(schema)).parquet(args.load), args.output)


def _expose(spark: SparkSession, args: Namespace) -> None:
    """Export the gauges job's results in the output folder as text for a metrics collector."""
    expose_gauges(streams.read_gauges(spark, args.output), args.output).show(
        truncate=False
    )


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's panel data and leaderboard."""
    metric_samples = read_table(spark, args.data, "metric_samples")
    panels.refresh_dashboard(metric_samples, args.output, args.now)
    panels.export_leaderboard(metric_samples, args.output, args.now).show()


def _land(spark: SparkSession, args: Namespace) -> None:
    """Ingest a day's log and metadata files, overwriting any earlier delivery for that day."""
    paths = {"logs": args.logs, "metadata": args.metadata}
    provided_paths = {dataset: path for dataset, path in paths.items() if path}
    area.ingest_daily_files(
        spark, args.date, provided_paths, args.output, args.run_no
    ).show()


def _prices(spark: SparkSession, args: Namespace) -> None:
    """Export and summarise two years of daily bars for the sector funds and sponsors."""
    tables = collection.MarketData.read(spark, args.data)
    collection.collect_prices(tables, args.output, args.sectors, args.as_of)
    collection.summarise_prices(spark, args.output)


def _posts(spark: SparkSession, args: Namespace) -> None:
    """Export each keyword's top posts, with their summary and word cloud."""
    word_lists = read_word_lists(spark, args.data)
    forum_posts = read_table(spark, args.data, "forum_posts")
    keywords = args.keywords or word_lists.keywords
    posts.export_top_posts(forum_posts, keywords, args.output, args.per_keyword)
    exported_posts = posts.read_exported_posts(spark, args.output)
    write_summary(
        exported_posts, word_lists.missing_marks, args.output, posts.EXPORT_HEADERS
    )
    tokenised_posts = vocabulary.with_tokens(exported_posts, "post_text", word_lists)
    build_cloud = vocabulary.phrase_cloud if args.phrases else vocabulary.word_cloud
    write_csv(build_cloud(tokenised_posts, word_lists), f"{args.output}/word_cloud")


def _rivalry(spark: SparkSession, args: Namespace) -> None:
    """Export two teams' matches and deliveries from zip archives."""
    extract.extract_rivalry(
        read_files(spark, args.archives), args.output, tuple(args.teams)
    )


def _summary(spark: SparkSession, args: Namespace) -> None:
    """Summarise every column of a CSV dataset, overall or per group."""
    if args.group is None:
        summarise_csv(
            spark, args.csv, args.missing, args.output, not args.single_line
        ).show()
    else:
        files = read_files(spark, args.csv)
        summarise_by_group(files, args.group, args.missing, args.output).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the stored tables and write its result."""
    write_table(
        all_queries()[args.name](spark, args.data), f"{args.output}/{args.name}"
    ).show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallyflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, handler: Job, reads_tables: bool = False, is_stream: bool = False
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_arg = subparser.add_argument
        add_arg("--output", required=True, help="where to keep the job's results")
        if reads_tables:
            add_arg("--data", required=True, help="folder of the stored Parquet tables")
        if is_stream:
            add_arg(
                "--source", required=True, help="Parquet folder, or a topic of messages"
            )
            add_arg(
                "--checkpoint",
                required=True,
                help="shared folder for the stream's progress",
            )
            add_arg(
                "--interval",
                help="run until stopped, with a batch every e.g. '15 seconds'",
            )
            add_arg(
                "--state-partitions",
                type=int,
                help="fixed by the checkpoint's first run",
            )
            add_arg(
                "--option",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "VALUE"),
                help="an option of Spark's stream reader, such as maxOffsetsPerTrigger",
            )
        return add_arg

    add_arg = add_command("gauges", _gauges, is_stream=True)
    add_arg(
        "--log-changes",
        action="store_true",
        help="log the gauges that each batch changes",
    )
    add_arg(
        "--page", help="folder in which to rewrite the metrics page after each batch"
    )

    add_arg = add_command("feed", _feed, is_stream=True)
    add_arg(
        "--sink",
        required=True,
        help="folder, or kafka://host:port/topic, to publish to",
    )

    add_arg = add_command("windows", _windows, is_stream=True)
    add_arg("metric", choices=METRICS)

    add_command("readings", _readings, is_stream=True)
    add_command("alerts", _alerts, is_stream=True)
    add_command("busiest", _busiest, is_stream=True)
    add_command("latest-samples", _latest_samples, is_stream=True)
    add_command("category-hours", _category_hours, is_stream=True, reads_tables=True)
    add_command("batting-profile", _batting_profile, is_stream=True)
    add_command("backfill", _backfill, reads_tables=True)
    add_command("publish", _publish, reads_tables=True)
    add_command("expose", _expose)

    add_arg = add_command("dashboard", _dashboard, reads_tables=True)
    add_arg(
        "--now",
        type=datetime.fromisoformat,
        help="UTC time; default: the newest sample's",
    )

    add_arg = add_command("land", _land)
    add_arg("date", type=area.checked_date, help="the landing date, YYYY-MM-DD")
    add_arg("--logs", help="file, folder or pattern of activity-log CSV")
    add_arg("--metadata", help="file, folder or pattern of content-metadata CSV")
    add_arg(
        "--run-no", type=int, help="number of the delivery; default: the day's next"
    )

    add_arg = add_command("merge", _merge)
    add_arg("table", choices=MERGE_TARGETS)
    add_arg(
        "--load",
        required=True,
        help="Parquet file or folder; logs must be whole landing days",
    )

    add_arg = add_command("prices", _prices, reads_tables=True)
    add_arg(
        "--sectors",
        nargs="*",
        default=collection.DEFAULT_SECTORS,
        help="whose funds to collect",
    )
    add_arg("--as-of", type=date.fromisoformat, help="default: the last trading day")

    add_arg = add_command("posts", _posts, reads_tables=True)
    add_arg("--keywords", nargs="+", help="default: the keywords of word_lists")
    add_arg(
        "--per-keyword", type=int, default=posts.POSTS_PER_KEYWORD, help="posts to keep"
    )
    add_arg(
        "--phrases",
        action="store_true",
        help="show word pairs in the cloud as one term",
    )

    add_arg = add_command("rivalry", _rivalry)
    add_arg("--archives", required=True, help="file, folder or pattern of zip archives")
    add_arg("--teams", nargs=2, default=rivalry.DEFAULT_TEAMS, metavar="TEAM")

    add_arg = add_command("summary", _summary)
    add_arg("--csv", required=True, help="file, folder or pattern of CSV with a header")
    add_arg(
        "--missing", nargs="*", default=MISSING_MARKS, help="texts that mean 'no value'"
    )
    add_arg("--group", help="heading of the column whose values to summarise apart")
    add_arg(
        "--single-line",
        action="store_true",
        help="no field spans lines, so split large files",
    )

    add_arg = add_command("query", _query, reads_tables=True)
    add_arg("name", choices=all_queries(), metavar="name", help="one of: %(choices)s")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyflow").setLevel(logging.INFO)
    args.run(build_session(), args)
