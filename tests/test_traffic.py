"""Tests for publishing, backfilling and exposing traffic metrics."""

import json
import re

from tallyflow.jobs.traffic import metrics, queries, sql
from tallyflow.jobs.traffic.readings import clean_readings
from tallyflow.schemas import TRAFFIC_MESSAGES
from tests.builders import timestamp_at, make_df, make_payload
from tests.compare import assert_rows_equal


def test_repeated_backfill_overwrites_only_affected_windows(spark, tmp_path):
    def run_backfill(*payloads):
        rows = [
            (i, 0, i, timestamp_at(i), None, payload)
            for i, payload in enumerate(payloads)
        ]
        readings_df = clean_readings(make_df(spark, TRAFFIC_MESSAGES, rows))
        return metrics.backfill_metrics(readings_df, str(tmp_path))

    run_backfill(make_payload(second=0, count=1), make_payload(second=1800, count=2))
    history_df = run_backfill(
        make_payload(second=1800, count=2), make_payload(second=1801, count=30)
    ).read()
    volumes_df = history_df.filter(history_df.metric == metrics.VOLUME.name)
    assert_rows_equal(
        volumes_df.select("window_start", "metric_value"),
        [(timestamp_at(0), 1.0), (timestamp_at(1800), 32.0)],
    )
