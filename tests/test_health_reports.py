"""Tests for the health reports against hand-computed expected results."""

import pytest

from fleetgauge.plans import dashboard, dimension, ingest, reports
from tests.support import (
    at,
    make_ordered_messages,
    metric_json,
    make_request,
    rows,
    write_dataset,
)

HOUR = 3600


def test_rejected_updates_are_deduplicated_and_report_first_validation_error(
    spark, tmp_path
):
    updates = [(1, at(0), None, None), (2, at(0), 5, None), (3, at(0), 5, "é" * 101)]
    data_dir = write_dataset(
        tmp_path, agent_type_updates=[*updates * 2, (4, at(0), 5, "é" * 100)]
    )
    rejected = rows(
        dimension.rejected_type_updates(spark, data_dir), "update_id", "reason"
    )
    assert rejected == [(1, "null_id"), (2, "null_name"), (3, "name_too_long")]


def test_detects_offset_gaps_within_and_across_blocks(spark, tmp_path):
    offsets = [(0, 3), (0, 4), (0, 7), (0, 2**33), (1, 5), (2, 65_535), (2, 65_536)]
    messages = [
        (*partition_offset, at(second), None, None)
        for second, partition_offset in enumerate(offsets)
    ]
    gaps_df = ingest.missing_offset_ranges(
        spark, write_dataset(tmp_path, event_messages=messages)
    )
    assert rows(gaps_df) == [(0, 5, 6, at(1), at(2)), (0, 8, 2**33 - 1, at(2), at(3))]


def test_publishing_delays_are_measured_from_window_end(spark, tmp_path):
    arrivals = [(150, "A"), (170, "B"), (660, "A")]
    messages = [
        (0, second, at(second), None, metric_json("09:00", name))
        for second, name in arrivals
    ]
    data_dir = write_dataset(tmp_path, metric_messages=messages)
    assert rows(dashboard.metric_publishing_delays(spark, data_dir)) == [
        (at(0), 2, 1, 100, 110, 600)
    ]


def test_stale_view_entries_include_suggested_name(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        metric_messages=make_ordered_messages([metric_json("09:00", "Router")]),
        dashboard_views=[(1, None, " Router ,router,,", ["Gone", None, "Router"])],
    )
    stale_entries = rows(dashboard.stale_view_entries(spark, data_dir))
    assert stale_entries == [
        (1, "hidden", "Gone", None),
        (1, "shown", "router", "Router"),
    ]


def test_slow_request_counts_toward_burn_rate_for_24_hours(spark, tmp_path):
    requests = [
        make_request(1, 0, 12_001),
        make_request(1, 0, 12_000),
        *[make_request(1, 23 * HOUR)] * 8,
    ]
    requests.append(make_request(1, 24 * HOUR))
    data_dir = write_dataset(tmp_path, agent_types=[(1, "A")], agent_requests=requests)
    burn_rates = rows(
        reports.slow_request_budget(spark, data_dir),
        "hour_start",
        "hour_burn",
        "day_burn",
    )
    assert [row[1:] for row in burn_rates] == [
        pytest.approx(expected) for expected in ((10, 10), (0, 2), (0, 0))
    ]
