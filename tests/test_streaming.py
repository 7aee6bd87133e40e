"""Tests for streaming queries across multiple input batches, with a stop and restart after each."""

import json
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.operators.archive import EventArchive
from fleetgauge.operators.encoding import encode_request_messages
from fleetgauge.plans import streams
from fleetgauge.plans.metrics import merge_late_corrections
from fleetgauge.schemas import AGENT_TYPES, REQUEST_SCHEMA
from fleetgauge.settings import Settings
from fleetgauge.sources.dimension import FileDimension
from fleetgauge.sources.stored import AppendTable
from fleetgauge.sources.topics import Console
from fleetgauge.streaming import progress
from fleetgauge.streaming.metrics_job import metrics_table, start_metrics_job
from fleetgauge.streaming.runner import Runner
from fleetgauge.streaming.serving import start_current_values
from fleetgauge.streaming.windows import start_sliding_metrics
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    IncrementalDataset,
    assert_equals_plain_sql,
    at,
    event_json,
    make_df,
    make_ordered_messages,
    metric_json,
    make_request,
    rows,
    write_dataset,
)


@pytest.fixture
def data(spark, tmp_path):
    dataset = IncrementalDataset(spark, tmp_path / "data")
    dataset.add("agent_types", [(1, "A"), (2, "B")])
    return dataset


@pytest.fixture
def settings(data, tmp_path):
    return Settings(
        topic_in=data.path("event_messages"),
        agent_types=data.path("agent_types"),
        topic_out=f"{tmp_path}/out",
        echo_to=f"{tmp_path}/echo",
        metrics_table=f"{tmp_path}/table",
        checkpoint_dir=f"{tmp_path}/checkpoint",
        trigger_seconds=0,
    )


def read_emitted_windows(spark, settings):
    metrics_df = metrics_table(spark, settings.metrics_table).read()
    return rows(metrics_df, "window_start", "type_name", "event_count")


def read_payloads(spark, settings, address):
    messages_df = settings.topic(spark, address).read()
    return [json.loads(payload) for (payload,) in rows(messages_df, "msg_value")]


def crash_after(monkeypatch, target, method_name, num_calls=1):
    """Patch a method to run normally, then raise right after call number ``num_calls`` completes."""
    original = getattr(target, method_name)
    results = []

    def failing_wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) == num_calls:
            raise OSError("simulated crash")

    monkeypatch.setattr(target, method_name, failing_wrapper)


def test_windows_are_emitted_exactly_once_across_restarts(spark, data, settings):
    def process_batch(*events):
        if events:
            data.add("event_messages", make_ordered_messages(events))
        start_metrics_job(spark, settings).awaitTermination()
        return read_emitted_windows(spark, settings)

    first_window = (at(0), "A", 3)
    second_window = (at(60), "A", 1)
    invalid_future_event = event_json(1, 9999, latency=0)
    unknown_type_event = event_json(99, 150)
    assert (
        process_batch(event_json(1, 10), event_json(1, 20), invalid_future_event, "{")
        == []
    )
    assert process_batch(event_json(1, 149.999)) == []
    assert process_batch(event_json(1, 30), unknown_type_event) == [first_window]
    assert process_batch(event_json(1, 40), event_json(2, 40), event_json(1, 200)) == [
        first_window
    ]
    assert process_batch(event_json(1, 70), event_json(99, 210)) == [
        first_window,
        second_window,
    ]
    assert process_batch() == [first_window, second_window]

    expected_records = [
        json.loads(metric_json(label, "A", 100.0, 1.0)) for label in ("09:00", "09:01")
    ]
    assert read_payloads(spark, settings, settings.topic_out) == expected_records
    assert read_payloads(spark, settings, settings.echo_to) == expected_records


@pytest.mark.parametrize("outputs_written", [1, 2, 3])
def test_crash_between_sink_writes_causes_no_data_loss_or_duplicates(
    spark, data, settings, monkeypatch, outputs_written
):
    data.add(
        "event_messages", make_ordered_messages([event_json(1, 0), event_json(1, 200)])
    )
    crash_after(monkeypatch, AppendTable, "append", outputs_written)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_metrics_job(spark, settings).awaitTermination()
    data.add(
        "event_messages",
        make_ordered_messages([event_json(1, 201), event_json(1, 400)], 2),
    )
    start_metrics_job(spark, settings).awaitTermination()

    assert read_emitted_windows(spark, settings) == [(at(0), "A", 1), (at(180), "A", 2)]
    for address in (settings.topic_out, settings.echo_to):
        records = read_payloads(spark, settings, address)
        assert [record["time"] for record in records] == ["09:00", "09:03"]


def test_running_job_uses_dimension_snapshot_from_startup(
    spark, data, settings, tmp_path, capsys
):
    dimension = FileDimension(spark, f"{tmp_path}/types")
    dimension.upsert(make_df(spark, [(1, "Before")], AGENT_TYPES))
    settings = replace(
        settings, agent_types=dimension.path, trigger_seconds=1, echo_to="console"
    )
    Path(settings.topic_in).mkdir()
    query = start_metrics_job(spark, settings)
    try:
        dimension.upsert(make_df(spark, [(1, "After")], AGENT_TYPES))
        requests_df = make_df(
            spark, [make_request(1, 0), make_request(1, 200)], REQUEST_SCHEMA
        )
        settings.topic(spark, settings.topic_in).publish(
            encode_request_messages(requests_df)
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_emitted_windows(spark, settings) == [(at(0), "Before", 1)]
    assert capsys.readouterr().out == metric_json("09:00", "Before", 100.0, 1.0) + "\n"


def test_windows_of_any_length_are_aligned_to_the_epoch(spark, data, settings):
    settings = replace(settings, window_minutes=11, max_out_of_orderness_sec=0)
    data.add(
        "event_messages", make_ordered_messages([event_json(1, 0), event_json(1, 660)])
    )
    start_metrics_job(spark, settings).awaitTermination()
    assert read_emitted_windows(spark, settings) == [
        (at(-(at(0).timestamp() % 660)), "A", 1)
    ]


def test_windows_wait_for_lagging_partition_but_close_despite_idle_partition(
    spark, data, tmp_path
):
    def process_batch(*messages):
        """Process (partition, event time) pairs and return all windows emitted so far."""
        message_rows = [
            (partition, second, at(second), None, event_json(1, second))
            for partition, second in messages
        ]
        data.add("event_messages", message_rows)
        windows_df = streams.stream_live_idle_partitions(
            spark, data.folder, f"{tmp_path}/out"
        )
        return rows(windows_df, "window_start", "event_count")

    assert process_batch((0, 400), (1, 10)) == []
    assert process_batch((0, 509), (1, 20)) == []
    assert process_batch((0, 510), (1, 30)) == [(at(0), 3)]
    assert process_batch((0, 870)) == [(at(0), 3), (at(360), 1)]


def test_replay_reports_lost_events_with_and_without_lag_allowance(spark, tmp_path):
    messages = [
        (1, 0, 400),
        (1, 1, 10),
        (2, 1, 20),
        (2, 0, 410),
        (3, 1, 30),
        (3, 0, 510),
    ]
    deliveries = [
        (
            partition,
            second,
            at(second),
            None,
            event_json(1, second),
            batch_id,
            at(400 + 60 * batch_id),
        )
        for batch_id, partition, second in messages
    ]
    data_dir = write_dataset(
        tmp_path, agent_types=[(1, "A")], event_deliveries=deliveries
    )
    for lag_seconds, expected_count in ((0, 1), (360, 3)):
        windows_df = streams.replay_recorded_deliveries(spark, data_dir, lag_seconds)
        first_window = rows(windows_df, "window_start", "event_count", "lost_events")[0]
        assert first_window == (at(0), expected_count, 3 - expected_count)


def test_progress_survives_restarts_and_new_consumer_group_reads_from_start(
    spark, awkward, tmp_path, monkeypatch
):
    data = IncrementalDataset(spark, tmp_path / "data")
    messages = generate_edge_case_tables()["event_deliveries"]
    run_stream = partial(
        streams.stream_consumer_progress, spark, data.folder, f"{tmp_path}/out"
    )
    for batch_ids in ([1], [], [3, 5], [7]):
        data.add(
            "event_deliveries",
            [message for message in messages if message[5] in batch_ids],
        )
        if 3 in batch_ids:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                crash_after(patch, AppendTable, "append")
                run_stream()
        progress_df = run_stream()
    assert_equals_plain_sql(progress_df, "stream_consumer_progress", awkward)
    assert rows(run_stream(group="a/b")) == [
        ("a/b", *row[1:]) for row in rows(progress_df)
    ]


def test_progress_log_records_each_micro_batch_of_live_topic(spark, data, tmp_path):
    for first_offset in (0, 5):
        data.add("event_messages", make_ordered_messages(["a", None], first_offset))
        runner = Runner(f"{tmp_path}/checkpoint")
        messages_df = data.stream("event_messages")
        progress.start_progress_log(
            messages_df, f"{tmp_path}/out", runner, "g"
        ).awaitTermination()
    progress_df = progress.progress_log_table(spark, f"{tmp_path}/out", "g").read()
    assert rows(progress_df.drop("lag_seconds")) == [
        ("g", 1, 0, 2, 2, 2),
        ("g", 2, 0, 2, 4, 7),
    ]


def test_custom_metric_pair_propagates_from_publisher_to_metric_records(
    spark, data, settings, tmp_path
):
    pairs = (-1, 1), (4, 2), (9, 0)
    requests = [
        make_request(1, 0, None, None, tokens=tokens, cost=cost)
        for tokens, cost in pairs
    ]
    data.add("agent_requests", [*requests, make_request(1, 150)])
    streams.stream_metric_pair(spark, data.folder, f"{tmp_path}/pair")
    events = read_payloads(spark, settings, f"{tmp_path}/pair/event_topic")
    assert {tuple(event) for event in events} == {
        ("type_id", "event_time", "cost_milli", "output_tokens")
    }
    assert read_payloads(spark, settings, f"{tmp_path}/pair/metrics_topic") == [
        {
            "time": "09:00",
            "type_name": "A",
            "avg_cost_milli": 1.5,
            "median_output_tokens": 1.5,
        }
    ]


def test_end_to_end_pipeline_ingests_new_requests(spark, data, tmp_path):
    def run_pipeline(*requests):
        if requests:
            data.add("agent_requests", requests)
        latest_df = streams.end_to_end_latest_values(
            spark, data.folder, f"{tmp_path}/out"
        )
        return rows(latest_df, "time_label", "avg_latency_ms")

    data.add("agent_type_updates", [])
    assert run_pipeline(make_request(1, 0, 10), make_request(1, 180, 20)) == [
        ("09:00", 10.0)
    ]
    assert (
        run_pipeline(make_request(1, 190, 40), make_request(1, 360, 50))
        == run_pipeline()
        == [("09:03", 30.0)]
    )
    assert spark.read.parquet(f"{tmp_path}/out/event_topic").count() == 4


def test_late_corrections_merge_each_incremental_load_once(spark, data, tmp_path):
    def merge(cutoff_seconds, *requests):
        if requests:
            data.add("agent_requests", requests)
        merged_df = merge_late_corrections(
            spark, data.folder, f"{tmp_path}/out", at(cutoff_seconds)
        )
        return rows(merged_df, "window_start", "event_count", "status")

    assert merge(60, make_request(1, 0), make_request(1, 60)) == [
        (at(0), 1, "kept"),
        (at(60), 1, "inserted"),
    ]
    expected_rows = [
        (at(0), 2, "corrected"),
        (at(60), 1, "kept"),
        (at(120), 1, "inserted"),
    ]
    assert (
        merge(100, make_request(1, 5, received=110), make_request(1, 120))
        == expected_rows
    )
    assert merge(100) == expected_rows


@pytest.mark.parametrize(
    "change", ["checkpoint_dir", "window_minutes", "consumer_group"]
)
def test_metrics_job_rejects_outputs_written_with_different_settings(
    spark, data, settings, tmp_path, change
):
    data.add(
        "event_messages", make_ordered_messages([event_json(1, 0), event_json(1, 400)])
    )
    start_metrics_job(spark, settings).awaitTermination()
    changed_settings = replace(
        settings, **{change: 2 if change == "window_minutes" else f"{tmp_path}/other"}
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        start_metrics_job(spark, changed_settings).awaitTermination()
    assert (
        len(read_emitted_windows(spark, settings))
        == len(read_payloads(spark, settings, settings.topic_out))
        == 1
    )


def test_job_requires_persistent_checkpoint_dir():
    with pytest.raises(ValueError, match="CHECKPOINT_DIR"):
        Runner.for_job(SimpleNamespace(conf={}), Settings(), "metrics")


def test_console_failure_does_not_block_persistent_sinks(
    spark, data, settings, monkeypatch
):
    data.add(
        "event_messages", make_ordered_messages([event_json(1, 0), event_json(1, 200)])
    )
    crash_after(monkeypatch, Console, "publish")
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        start_metrics_job(
            spark, replace(settings, echo_to="console")
        ).awaitTermination()
    assert (
        len(read_emitted_windows(spark, settings))
        == len(read_payloads(spark, settings, settings.topic_out))
        == 1
    )


def test_alert_fires_once_when_third_consecutive_slow_window_closes(
    spark, data, tmp_path
):
    def process_batch(*minutes):
        """Process one slow request per given minute. A request in minute m closes windows up to m - 2."""
        data.add(
            "agent_requests", [make_request(1, 60 * m + 30, 12_001) for m in minutes]
        )
        alerts_df = streams.stream_slow_type_alerts(
            spark, data.folder, f"{tmp_path}/out"
        )
        return rows(alerts_df, "slow_since", "alert_ts", "event_count")

    first_alert = (at(0), at(180), 3)
    assert process_batch(0, 1, 2, 3) == []
    assert process_batch(4) == [first_alert]
    assert process_batch(5, 7, 8, 10, 11) == [first_alert]
    assert process_batch(12, 20) == [first_alert, (at(600), at(780), 3)]


def test_session_spans_batches_and_gaps_of_exactly_one_minute(spark, data, tmp_path):
    def process_batch(*seconds):
        data.add("agent_requests", [make_request(1, second) for second in seconds])
        sessions_df = streams.stream_activity_sessions(
            spark, data.folder, f"{tmp_path}/out"
        )
        return rows(sessions_df, "session_start", "session_end", "event_count")

    assert process_batch(0, 120) == []
    assert process_batch(60, 180.000001, 269.999) == []
    assert process_batch(270) == [(at(0), at(180), 3)]


@pytest.mark.parametrize("name", ["stream_sliding_metrics", "stream_hourly_rollup"])
def test_windows_are_independent_of_batch_boundaries_without_late_data(
    spark, awkward, tmp_path, name
):
    tables = generate_edge_case_tables()
    data = IncrementalDataset(spark, tmp_path / "data")
    data.add("agent_types", tables["agent_types"])
    requests = sorted(
        (row for row in tables["agent_requests"] if row[1]), key=lambda row: row[1]
    )
    for start in range(0, len(requests), 1000):
        data.add("agent_requests", requests[start : start + 1000])
        result_df = getattr(streams, name)(spark, data.folder, f"{tmp_path}/out")
    assert_equals_plain_sql(result_df, name, awkward)


def test_dead_letters_contain_rejected_messages_unchanged(spark, awkward, tmp_path):
    streams.stream_event_archive(spark, awkward, str(tmp_path))
    dead_letters_df = EventArchive(spark, f"{tmp_path}/table").dead_letters()
    assert_equals_plain_sql(
        dead_letters_df.drop("broker_ts"), "quarantine_events", awkward
    )


def test_history_is_trimmed_after_each_batch(spark, data, tmp_path):
    for first_offset in (0, 4):
        data.add(
            "metric_messages",
            make_ordered_messages([metric_json("09:00", "A"), None] * 2, first_offset),
        )
        history_df = streams.stream_recent_history(
            spark, data.folder, f"{tmp_path}/out", size=3
        )
    assert rows(history_df, "recency", "offset_no") == [(1, 6), (2, 4), (3, 2)]


@pytest.mark.parametrize("job", ["current values", "sliding"])
def test_table_sink_rejects_stream_with_different_checkpoint(data, tmp_path, job):
    data.add("metric_messages", make_ordered_messages([metric_json("09:00", "A")]))
    data.add("agent_requests", [make_request(1, 0), make_request(1, 200)])

    def run_stream(checkpoint_name):
        start_query = partial(start_current_values, data.stream("metric_messages"))
        if job == "sliding":
            requests_df = data.stream("agent_requests")
            agent_types_df = data.read("agent_types")
            start_query = partial(start_sliding_metrics, requests_df, agent_types_df)
        start_query(
            f"{tmp_path}/out", Runner(f"{tmp_path}/{checkpoint_name}")
        ).awaitTermination()

    run_stream("first")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream("second")


def test_parquet_sink_rejects_stream_with_different_checkpoint(data, tmp_path):
    def run_stream(checkpoint_name):
        runner = Runner(f"{tmp_path}/{checkpoint_name}")
        runner.into_parquet(
            data.stream("agent_types"), f"{tmp_path}/out"
        ).awaitTermination()

    run_stream("first")
    with pytest.raises(RuntimeError, match="another checkpoint"):
        run_stream("second")
