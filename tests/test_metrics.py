"""Tests for average latency and median tool calls: aggregation, rounding, time labels and storage."""

import json
import statistics
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge import jobs
from fleetgauge.functions.instants import latest_occurrence, time_label
from fleetgauge.functions.numbers import round_tenths
from fleetgauge.operators.metrics import compute_window_metrics
from fleetgauge.plans import metrics
from fleetgauge.schemas import (
    AGENT_TYPES,
    MESSAGE_SCHEMA,
    METRIC_COLUMNS,
    REQUEST_SCHEMA,
    WINDOW_KEY,
)
from fleetgauge.sources.topics import FolderTopic
from tests.support import (
    at,
    event_json,
    make_df,
    make_ordered_messages,
    make_request,
    rows,
    write_dataset,
)


@pytest.mark.parametrize(
    "latencies, calls, average, median",
    [
        ([1000, 2000, 3000], [1, 5, 2], 2000.0, 2.0),
        ([1500, 2500], [2, 4], 2000.0, 3.0),
        ([1000, 1001], [0, 1], 1000.5, 0.5),
        ([2**31 - 1] * 2, [2**31 - 1, -(2**31)], 2147483647.0, -0.5),
    ],
)
def test_average_and_median_of_one_window(spark, latencies, calls, average, median):
    requests = make_df(
        spark,
        [make_request(1, 5, *pair) for pair in zip(latencies, calls)],
        REQUEST_SCHEMA,
    )
    assert rows(compute_window_metrics(requests)) == [
        (at(0), 1, len(calls), average, median)
    ]


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    requests = make_df(
        spark,
        [make_request(1, second) for second in (-1e-6, 0, 59.999999, 60)],
        REQUEST_SCHEMA,
    )
    counts = rows(compute_window_metrics(requests), "window_start", "event_count")
    assert counts == [(at(-60), 1), (at(0), 2), (at(60), 1)]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(1, 2**31 - 1), st.integers(-3, 9)), min_size=1),
        min_size=5,
    )
)
def test_metrics_match_python_round_and_median(spark, groups):
    requests = [
        make_request(type_id, 0, *pair)
        for type_id, group in enumerate(groups)
        for pair in group
    ]
    expected = [
        (type_id, round(sum(latencies) / len(latencies), 1), statistics.median(calls))
        for type_id, (latencies, calls) in enumerate(zip(*group) for group in groups)
    ]
    result = compute_window_metrics(make_df(spark, requests, REQUEST_SCHEMA))
    assert rows(result, "type_id", *METRIC_COLUMNS) == expected


@pytest.mark.parametrize("first_sum", [0, 20_000, 40 * 2**30])
@pytest.mark.parametrize("count", [20, 60, 7])
def test_rounding_matches_python_around_ties(spark, first_sum, count):
    sums = range(first_sum, first_sum + 20_000)
    rounded = spark.range(sums.start, sums.stop).select(
        "id", round_tenths(F.col("id") / count)
    )
    assert rows(rounded) == [(total, round(total / count, 1)) for total in sums]


@pytest.mark.parametrize(
    "zone", ["UTC", "Europe/Berlin", "Asia/Kathmandu", "America/St_Johns"]
)
def test_time_labels_use_local_time_across_dst_transition(spark, zone):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        *map(at, range(0, 900_000, 1799)),
    ]
    labels = make_df(spark, zip(timestamps), "t timestamp").select(
        "t", time_label("t", zone)
    )
    assert rows(labels) == [
        (t, f"{t.astimezone(ZoneInfo(zone)):%H:%M}") for t in timestamps
    ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
@pytest.mark.parametrize("clock_change", ["2025-03-30T01:00Z", "2025-10-26T01:00Z"])
def test_time_label_resolves_to_latest_occurrence(spark, zone, clock_change):
    last_seen, expected = {}, []
    for half_hours in range(-100, 100):
        now = datetime.fromisoformat(clock_change) + timedelta(minutes=30 * half_hours)
        last_seen[f"{now.astimezone(ZoneInfo(zone)):%H:%M}"] = now
        expected += [(now, *occurrence) for occurrence in sorted(last_seen.items())]
    df = make_df(spark, expected, "now timestamp, label string")
    assert rows(df.select("*", latest_occurrence("label", "now", zone))) == expected


def test_published_records_decode_to_the_minute_metrics(spark, dataset, tmp_path):
    published = metrics.publish_local_time_metrics(spark, dataset, str(tmp_path))
    columns = (*WINDOW_KEY, "type_name", *METRIC_COLUMNS)
    assert rows(published, *columns) == rows(
        metrics.minute_metrics(spark, dataset), *columns
    )
    for start, _, name, label, average, median, message in rows(published):
        assert label == f"{start.astimezone(ZoneInfo('Europe/Berlin')):%H:%M}"
        assert list(json.loads(message).values()) == [label, name, average, median]
    topic_messages = rows(
        FolderTopic(spark, str(tmp_path)).read(), "msg_key", "msg_value"
    )
    assert topic_messages == [
        (None, message) for (message,) in rows(published, "msg_value")
    ]


def test_backfill_overwrites_previous_output(spark, tmp_path):
    agent_types = make_df(spark, [(1, "A")], AGENT_TYPES)

    def run_backfill(*seconds):
        messages = make_df(
            spark,
            make_ordered_messages(event_json(1, second) for second in seconds),
            MESSAGE_SCHEMA,
        )
        return rows(
            jobs.backfill(messages, agent_types, str(tmp_path)),
            "window_start",
            "event_count",
        )

    assert run_backfill(0, 86_400) == [(at(0), 1), (at(86_400), 1)]
    assert len(list(tmp_path.glob("*/event_date=*"))) == 2
    assert run_backfill(0, 1) == run_backfill(0, 1) == [(at(0), 2)]


def test_late_data_upsert_is_idempotent_and_skips_unaffected_partitions(
    spark, tmp_path
):
    initial_load = [
        make_request(1, -86_400),
        make_request(1, 0, 100, 1),
        make_request(1, 1, 200, 9),
        make_request(1, 60),
    ]
    incremental_load = [make_request(1, 2, 600, 2, received=500), make_request(1, 500)]
    data_dir = write_dataset(
        tmp_path, agent_types=[(1, "A")], agent_requests=initial_load + incremental_load
    )
    for _ in range(2):
        assert rows(
            metrics.merge_late_corrections(spark, data_dir, f"{tmp_path}/out", at(500))
        ) == [
            (at(-86_400), 1, "A", 1, 100.0, 1.0, "kept"),
            (at(0), 1, "A", 3, 300.0, 2.0, "corrected"),
            (at(60), 1, "A", 1, 100.0, 1.0, "kept"),
            (at(480), 1, "A", 1, 100.0, 1.0, "inserted"),
        ]
    written_partitions = sorted(
        path.name for path in tmp_path.glob("out/*/event_date=*")
    )
    assert (
        written_partitions == ["event_date=2025-10-23"] + ["event_date=2025-10-24"] * 2
    )
