"""Tests for dashboard views over a topic that spans midnight and contains a replayed window."""

import itertools
from datetime import UTC, datetime, timedelta

import pytest

from fleetgauge.operators import dashboard
from fleetgauge.operators.dashboard import View
from fleetgauge.operators.dated_records import DatedMetricsTable, recent_windows
from fleetgauge.operators.decoding import parse_metric_records
from fleetgauge.operators.scans import with_global_row_number
from fleetgauge.schemas import MESSAGE_SCHEMA
from tests.support import make_df, make_ordered_messages, metric_json, rows


def minute(offset: int) -> datetime:
    return datetime(2025, 10, 25, tzinfo=UTC) + timedelta(minutes=offset)


TOPIC_MESSAGES = [
    (0, 1, minute(-1), None, metric_json("23:58", "Router", 100.0)),
    (0, 2, minute(1), None, metric_json("23:59", "Router", 200.0)),
    (0, 3, minute(2), None, metric_json("00:00", "Coder", 300.0)),
    (0, 4, minute(2), None, metric_json("23:59", "Router", 250.0)),
    (0, 5, minute(3), None, "unreadable"),
]


@pytest.fixture
def messages(spark):
    return make_df(spark, TOPIC_MESSAGES, MESSAGE_SCHEMA)


@pytest.mark.parametrize(
    "view, offsets",
    [
        (View(last_n=2), [1, 2, 4]),
        (View(last_n=0), [1, 2, 3, 4]),
        (View(last_n=-1, hidden=["Coder", None]), [1, 2, 4]),
        (View(last_n=2, shown=["Coder"]), []),
        (View(shown=["Coder", "router"]), [3]),
        (View(shown=[]), []),
    ],
)
def test_view_selects_time_labels_lexicographically_before_filtering_names(
    messages, view, offsets
):
    assert rows(view.apply(parse_metric_records(messages)), "offset_no") == list(
        zip(offsets)
    )


@pytest.mark.parametrize(
    "link, view",
    [
        ("", View(30, None)),
        ("/?window=15&show=Ticket%20router,+B,", View(15, {"Ticket router", "B", ""})),
        ("?window=0min&show=", View(0, {""})),
        ("?window=all", View(30, None)),
    ],
)
def test_parses_view_from_link(link, view):
    assert View.from_link(link) == view


def test_refresh_includes_gaps_latest_values_and_counts(messages):
    history_df = dashboard.recent_history(messages, 3)
    assert rows(
        dashboard.build_refresh(history_df, View()).drop("median_tool_calls_count")
    ) == [
        ("Coder", "00:00", 300.0, True, 3, 3),
        ("Coder", "23:59", None, False, 3, 3),
        ("Router", "00:00", None, False, 3, 3),
        ("Router", "23:59", 250.0, True, 3, 3),
    ]
    filtered_df = dashboard.build_refresh(history_df, View(hidden=["Coder"]))
    assert rows(filtered_df) == [("Router", "23:59", 250.0, 2.0, True, 2, 3)]
    assert rows(dashboard.build_refresh(history_df, View(shown=[]))) == []


@pytest.mark.parametrize("unreadable", [0, 20, 200])
def test_history_skips_trailing_unparseable_messages(spark, unreadable):
    payloads = [metric_json("09:00", "A")] * 300 + [None] * unreadable
    history_df = dashboard.recent_history(
        make_df(spark, make_ordered_messages(payloads), MESSAGE_SCHEMA), 40
    )
    assert rows(history_df, "offset_no") == list(zip(range(260, 300)))


def test_recent_windows_are_ordered_across_midnight(messages):
    assert rows(recent_windows(messages, 2)) == [
        (minute(-1), "Router", 250.0, 2.0),
        (minute(0), "Coder", 300.0, 2.0),
    ]


def test_recent_windows_ignore_long_replay_of_older_windows(spark):
    replayed_messages = [
        (1, n, minute(10 + n), None, metric_json(f"12:{n:02}", "Old"))
        for n in range(40)
    ]
    recent_df = recent_windows(
        make_df(spark, TOPIC_MESSAGES + replayed_messages, MESSAGE_SCHEMA), 2
    )
    assert rows(recent_df, "window_start") == [(minute(-1),), (minute(0),)]


def test_filter_bar_and_table_use_different_collations(spark):
    code_unit_order = [" b", "3", "B", "a", "é", "é", "\U0001f331", "Ａ"]
    dictionary_order = [" b", "\U0001f331", "3", "a", "Ａ", "B", "é", "é"]
    names_df = make_df(spark, zip(code_unit_order), "type_name string")
    table_df = with_global_row_number(names_df, dashboard.dictionary_order())
    filter_bar_df = dashboard.type_names(names_df)
    assert rows(filter_bar_df, "sort_no", "type_name") == list(
        enumerate(code_unit_order, 1)
    )
    assert rows(table_df, "sort_no", "type_name") == list(
        enumerate(dictionary_order, 1)
    )


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    batches = [
        make_df(spark, records, MESSAGE_SCHEMA)
        for records in (TOPIC_MESSAGES[:2], TOPIC_MESSAGES[2:])
    ]
    for index, permutation in enumerate(itertools.permutations(batches)):
        table = DatedMetricsTable(spark, f"{tmp_path}/{index}")
        for batch_df in (*permutation, permutation[0]):
            table.merge(batch_df)
        assert rows(table.read().drop("median_tool_calls_count")) == [
            (minute(-2), "Router", 100.0, minute(-1), minute(-1)),
            (minute(-1), "Router", 250.0, minute(1), minute(2)),
            (minute(0), "Coder", 300.0, minute(2), minute(2)),
        ]
