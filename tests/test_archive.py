"""Tests for event archive retention, compaction and dead-letter redrive."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.archive import EventArchive
from fleetgauge.plans import ingest
from fleetgauge.schemas import AGENT_TYPES, MESSAGE_SCHEMA
from fleetgauge.sources.files import HadoopFileSystem
from tests.support import event_json, make_df, make_ordered_messages, rows, run_sql

DAY = 86_400
FIRST = date(2025, 10, 24)
SECOND = date(2025, 10, 25)


@pytest.fixture
def archive(spark, tmp_path):
    """Build a two-day archive with six events in three files per day, plus two dead letters."""
    events = [
        event_json(1, day * DAY + second) for day in (0, 1) for second in range(6)
    ]
    messages_df = make_df(
        spark, make_ordered_messages([*events, event_json(2, DAY), "{"]), MESSAGE_SCHEMA
    ).coalesce(1)
    archive = EventArchive(spark, str(tmp_path))
    archive.add(
        messages_df,
        make_df(spark, [(1, "Old")], AGENT_TYPES),
        lot=F.col("offset_no") % 3,
    )
    return archive


def list_data_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_maintenance_expires_and_compacts_idempotently(archive, tmp_path):
    retained_events = rows(archive.events())[6:]
    dead_letters = rows(archive.dead_letters())
    archive.maintain(SECOND)
    assert rows(archive.inventory(), "event_date", "rows", "files") == [(SECOND, 6, 1)]
    assert (
        rows(archive.events()) == retained_events
        and rows(archive.dead_letters()) == dead_letters
    )
    files = list_data_files(tmp_path)
    assert len(files) == 3 and archive.table.superseded() == []
    archive.maintain(SECOND)
    assert list_data_files(tmp_path) == files


def test_target_size_determines_file_count(archive):
    partition_bytes = archive.inventory().first()["bytes"]
    archive.maintain(FIRST, target_bytes=1)
    assert rows(archive.inventory(), "files") == [(3,), (3,)]
    archive.maintain(FIRST, target_bytes=partition_bytes * 2 // 3)
    assert rows(archive.inventory(), "rows", "files") == [(6, 2), (6, 2)]


@pytest.mark.parametrize("step", ["rename", "remove"])
def test_interrupted_maintenance_does_not_lose_or_duplicate_rows(
    spark, archive, monkeypatch, step
):
    def simulate_crash(*args):
        raise OSError("simulated crash")

    events = rows(archive.events())
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(HadoopFileSystem, step, simulate_crash)
        archive.maintain(FIRST)
    reopened = EventArchive(spark, archive.table.path)
    assert rows(reopened.events()) == events
    reopened.maintain(FIRST)
    assert (
        rows(reopened.events()) == events
        and rows(reopened.inventory(), "files") == [(1,)] * 2
    )


def test_redrive_recovers_only_valid_events_and_is_idempotent(spark, archive, tmp_path):
    agent_types_df = make_df(spark, [(1, "Renamed"), (2, "New")], AGENT_TYPES)
    archive.redrive(agent_types_df)
    assert rows(archive.events().groupBy("type_name").count()) == [
        ("New", 1),
        ("Old", 12),
    ]
    assert rows(archive.dead_letters(), "msg_value", "reason") == [("{", "malformed")]
    assert rows(
        archive.once_rejected(), "offset_no", "reason", "status", "type_name"
    ) == [
        (12, "unknown_type", "recovered", "New"),
        (13, "malformed", "still_rejected", None),
    ]
    files = list_data_files(tmp_path)
    archive.redrive(agent_types_df)
    assert list_data_files(tmp_path) == files


def test_maintenance_report_matches_source_topic(spark, dataset):
    query = """
        SELECT (event_ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n, sum(latency_ms) AS total,
               count(DISTINCT date_trunc('hour', message.broker_ts)) AS hours
        FROM valid_events
        JOIN event_messages AS message USING (partition_no, offset_no)
        JOIN agent_types ON id = type_id
        GROUP BY ALL ORDER BY ALL
    """
    report = sorted(ingest.maintain_event_archive(spark, dataset).collect())
    for row, expected in zip(report, run_sql(dataset, query).to_pylist(), strict=True):
        expected_after = (
            ("kept", expected["n"], expected["total"], 1)
            if expected["day"] >= FIRST
            else ("expired", 0, 0, 0)
        )
        assert (
            row.status,
            row.rows_after,
            row.latency_sum_ms,
            row.files_after,
        ) == expected_after
        assert (row.event_date, row.rows_before) == (expected["day"], expected["n"])
        assert row.files_before >= expected["hours"]
