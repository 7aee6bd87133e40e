"""Tests for the settings and CLI, using directory-backed topics."""

import json
from pathlib import Path

import pytest

from fleetgauge.cli import main
from fleetgauge.operators.archive import EventArchive
from fleetgauge.settings import Settings
from fleetgauge.sources.stored import SnapshotTable
from tests.support import at, make_request, rows, write_dataset


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    for variable in (
        "TOPIC_IN",
        "TOPIC_OUT",
        "AGENT_TYPES",
        "METRICS_TABLE",
        "CHECKPOINT_DIR",
    ):
        monkeypatch.setenv(variable, f"{tmp_path}/{variable.lower()}")
    monkeypatch.setenv("TRIGGER_SECONDS", "0")
    monkeypatch.setenv("ECHO_TO", "")
    return write_dataset(
        tmp_path,
        agent_types=[(1, "b")],
        agent_type_updates=[(1, at(0), 2, "A"), (2, at(0), None, "No id")],
        agent_requests=[
            make_request(1, 0, 10),
            make_request(1, 60, 31),
            make_request(2, 0, 5),
            make_request(1, 900),
        ],
    )


@pytest.fixture
def command(capsys):
    def run_cli(*args):
        main(args)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_default_settings(spark):
    settings = Settings.from_env({})
    assert (settings.window_minutes, settings.max_out_of_orderness_sec) == (1, 90)
    assert settings.topic(spark, settings.topic_in).name == "agent_events"
    assert settings.dimension(spark).url == "jdbc:postgresql://localhost:5432/agentsdb"


def test_password_is_passed_to_jdbc_but_hidden_from_repr(spark):
    # Dummy credentials for testing.
    settings = Settings.from_env({"PG_USER": "reader", "PG_PASSWORD": "made-up"})
    dimension = settings.dimension(spark)
    assert dimension.properties["password"] == "made-up"
    assert "made-up" not in repr(settings) + repr(dimension)


def test_consumer_groups_and_client_options_are_passed_to_kafka(spark):
    # Dummy credentials for testing.
    options = (
        '{"security.protocol": "SASL_SSL", "sasl.jaas.config": "made-up", "retries": 3}'
    )
    groups = {"CONSUMER_GROUP": "metrics", "DASHBOARD_GROUP": "board"}
    settings = Settings.from_env({"KAFKA_OPTIONS": options, **groups})
    event_topic = settings.event_topic(spark)
    metrics_topic = settings.metrics_topic(spark)
    assert [
        topic.source_options()["kafka.group.id"]
        for topic in (event_topic, metrics_topic)
    ] == [*groups.values()]
    assert event_topic.source_options()["kafka.security.protocol"] == "SASL_SSL"
    assert metrics_topic.sink_options()["kafka.retries"] == "3"
    assert "kafka.group.id" not in metrics_topic.sink_options()
    assert "made-up" not in repr(settings) + repr(event_topic)


@pytest.mark.parametrize(
    "variable, value",
    [
        ("WINDOW_MINUTES", "0"),
        ("MAX_OUT_OF_ORDERNESS_SEC", "soon"),
        ("LABEL_ZONE", "Nowhere"),
        ("KAFKA_OPTIONS", "[1]"),
        ("MEDIAN_FIELD", "latency_ms"),
        ("AVERAGED_FIELD", "a.b"),
    ],
)
def test_invalid_setting_error_includes_variable_name(variable, value):
    with pytest.raises(ValueError, match=variable):
        Settings.from_env({variable: value})


def test_pipeline_stages_run_individually(spark, folder, command, monkeypatch):
    monkeypatch.setenv("WINDOW_MINUTES", "2")
    monkeypatch.setenv("LABEL_ZONE", "Europe/Berlin")
    command("seed", f"{folder}/agent_types.parquet")
    rejected = command("update", f"{folder}/agent_type_updates.parquet")
    assert [update["reason"] for update in rejected] == ["null_id"]
    assert len(command("publish", f"{folder}/agent_requests.parquet", "--dry-run")) == 4
    command("publish", f"{folder}/agent_requests.parquet")
    command("metrics")

    assert sorted(tuple(record.values()) for record in command("consume")) == [
        ("11:00", "A", 5.0, 1.0),
        ("11:00", "b", 20.5, 1.0),
    ]
    (latest,) = command("dashboard", "--latest", "--link", "?show=A,b", "--hide", "A")
    assert (latest["type_name"], latest["shown_records"], latest["total_records"]) == (
        "b",
        1,
        2,
    )
    command("stream", "history", f"{folder}/recent")
    assert command("dashboard", "--history", f"{folder}/recent") == command("dashboard")
    command("backfill", f"{folder}/history")
    assert SnapshotTable(spark, f"{folder}/history").read().count() == 3
    command("stream", "current-values", f"{folder}/current")
    assert (
        rows(SnapshotTable(spark, f"{folder}/current").read(), "window_start")
        == [(at(0),)] * 2
    )


def test_end_to_end_run_is_idempotent(folder, command):
    for _ in range(2):
        assert [tuple(row.values()) for row in command("run", folder)] == [
            ("A", "09:00", 5.0, 1.0),
            ("b", "09:01", 31.0, 1.0),
        ]
    assert len(command("consume")) == 3


@pytest.mark.parametrize(
    "job, count", [("sessions", 2), ("updating", 4), ("archive", 4)]
)
def test_other_streams_read_the_event_topic(spark, folder, command, job, count):
    command("run", folder)
    command("stream", job, f"{folder}/out")
    assert spark.read.parquet(f"{folder}/out").count() == count


def test_dashboard_consumer_group_resumes_and_console_output_is_limited(
    folder, command, monkeypatch, caplog
):
    command("run", folder)
    monkeypatch.setenv("DASHBOARD_GROUP", "first")
    assert [len(command("consume")) for _ in range(2)] == [3, 0]
    monkeypatch.setenv("DASHBOARD_GROUP", "second")
    monkeypatch.setenv("CONSOLE_ROWS", "2")
    assert len(command("consume")) == 2 and "only the first 2 rows" in caplog.text


def test_redrives_and_expires_existing_archive(spark, folder, command):
    command("seed", f"{folder}/agent_types.parquet")
    command("publish", f"{folder}/agent_requests.parquet")
    command("stream", "archive", f"{folder}/out")
    command("update", f"{folder}/agent_type_updates.parquet")
    archive = EventArchive(spark, f"{folder}/out")
    assert archive.events().count() == 3
    command("redrive", f"{folder}/out")
    assert archive.events().count() == 4 and archive.dead_letters().isEmpty()
    unused_dirs = command("maintain", f"{folder}/out", "2025-10-25")
    assert archive.events().isEmpty()
    assert len(unused_dirs) == 3 and all(
        Path(entry["unused"]).is_dir() for entry in unused_dirs
    )


def test_named_query_accepts_only_known_parameters(folder, command):
    windows = command("query", "minute_metrics", folder, "--set", "minutes=60")
    assert [(row["window_start"], row["event_count"]) for row in windows] == [
        ("2025-10-24T09:00:00.000Z", 3)
    ]
    with pytest.raises(SystemExit, match="takes: minutes"):
        command("query", "minute_metrics", folder, "--set", "hours=1")
