"""Tests for stored tables, topics, dimension stores and the shared staging directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fleetgauge import jobs
from fleetgauge.operators.encoding import encode_request_messages
from fleetgauge.schemas import (
    AGENT_TYPES,
    MESSAGE_SCHEMA,
    REQUEST_SCHEMA,
    TYPE_UPDATE_SCHEMA,
)
from fleetgauge.settings import Settings
from fleetgauge.sources import workspace
from fleetgauge.sources.dimension import DatabaseDimension, FileDimension
from fleetgauge.sources.files import HadoopFileSystem
from fleetgauge.sources.stored import AppendTable, Delivery, SnapshotTable
from fleetgauge.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.support import at, make_df, make_request, rows


def test_append_is_idempotent_per_writer_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    for writer_id, batch_id in [("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]:
        table.append(spark.range(batch_id, batch_id + 1), Delivery(writer_id, batch_id))
    assert rows(table.read()) == [(0,), (0,), (1,)]


def test_table_discovers_new_commits_without_relisting(spark, tmp_path, monkeypatch):
    writer = AppendTable(spark, str(tmp_path))
    reader = AppendTable(spark, str(tmp_path))
    writer.append(spark.range(1))
    assert rows(reader.read()) == [(0,)]
    monkeypatch.delattr(HadoopFileSystem, "last_name")
    for batch_id in (1, 2):
        writer.append(spark.range(batch_id, batch_id + 1), Delivery("a", batch_id))
    assert reader.has(Delivery("a", 2)) and rows(reader.read_last_commit()) == [(2,)]


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(1))
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "if(id < 7, id, raise_error('lost')) id"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, Delivery("a", 0))
    assert not table.has(Delivery("a", 0))
    assert rows(table.read()) == rows(spark.read.parquet(str(tmp_path)), "id") == [(0,)]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(2), notes={"mark": 1})
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert rows(snapshot_df) == [(0,), (1,)] and rows(table.read()) == [(5,)]
    assert table.notes() == {"mark": 1}


def test_snapshot_table_removes_only_its_own_superseded_commits(spark, tmp_path):
    def make_single_row_df(partition):
        return make_df(spark, [(1, partition)], "id bigint, part string")

    SnapshotTable(spark, str(tmp_path), partition_by="part").replace(
        make_single_row_df("busy")
    )
    table = SnapshotTable(spark, str(tmp_path), partition_by="part")
    for partition in ["quiet"] + ["busy"] * 22:
        table.merge(
            make_single_row_df(partition), lambda existing_df, changes_df: changes_df
        )
    commit_ids = sorted(
        int(commit_dir.name.partition("=")[2]) for commit_dir in tmp_path.iterdir()
    )
    assert commit_ids == [1, 2, *range(5, 25)]
    assert [int(path.rpartition("=")[2]) for path in table.superseded()] == [
        1,
        *range(5, 24),
    ]
    assert rows(table.read()) == [(1, "busy"), (1, "quiet")]


def test_merge_rejects_changes_outside_specified_partitions(spark, tmp_path):
    two_partition_df = make_df(spark, [(1, "a"), (2, "b")], "id bigint, part string")
    table = SnapshotTable(spark, str(tmp_path), partition_by="part")
    table.replace(two_partition_df)
    with pytest.raises(ValueError, match="part=b"):
        table.merge(
            two_partition_df,
            lambda existing_df, changes_df: changes_df,
            partitions=["a"],
        )
    assert (
        rows(table.read()) == [(1, "a"), (2, "b")]
        and len(list(tmp_path.iterdir())) == 1
    )


def test_folder_topic_partitions_by_key_with_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for second in (0, 1):
        requests = [make_request(type_id % 200, second) for type_id in range(1000)]
        topic.publish(
            encode_request_messages(
                make_df(spark, requests, REQUEST_SCHEMA).repartition(3)
            )
        )
        topic.publish(encode_request_messages(make_df(spark, [], REQUEST_SCHEMA)))
    messages_pdf = topic.read().toArrow().to_pandas()
    assert len(messages_pdf) == 2000 and set(messages_pdf.partition_no) == set(
        range(24)
    )
    assert (messages_pdf.groupby("msg_key").partition_no.nunique() == 1).all()
    assert messages_pdf.offset_no.is_unique
    assert messages_pdf.sort_values("offset_no").broker_ts.is_monotonic_increasing


def test_kafka_topic_reads_from_earliest_offset_with_message_schema(spark):
    topic = Settings(kafka_broker="broker:9092").event_topic(spark)
    assert topic == KafkaTopic(spark, "broker:9092", "agent_events")
    assert topic.source_options()["startingOffsets"] == "earliest"
    assert (
        topic.source_options()["subscribe"]
        == topic.sink_options()["topic"]
        == "agent_events"
    )

    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka(
        make_df(spark, [(b"7", "é".encode(), 3, 2**40, at(0))], schema)
    )
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert rows(messages_df) == [(3, 2**40, at(0), "7", "é")]
    assert rows(to_kafka(messages_df), "key", "value") == [("7", "é")]


@pytest.fixture(params=["files", "database"])
def dimension(request, spark, tmp_path):
    """Return a dimension whose table does not exist yet. The database is Derby, embedded in the driver JVM."""
    if request.param == "files":
        return FileDimension(spark, f"{tmp_path}/types")
    java_system = spark.sparkContext._jvm.java.lang.System
    java_system.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    return DatabaseDimension(
        spark, url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    )


def test_update_dimension_upserts_valid_rows_and_rejects_invalid_rows(
    spark, dimension, caplog
):
    seed_df = make_df(spark, [(1, "Kept"), (2, "Old")], AGENT_TYPES)
    updates = [
        (2, at(0), 2, "Overwritten"),
        (1, at(1), 2, "It's é"),
        (3, at(2), 2, None),
        (4, at(0), -9, ""),
        (5, at(0), 7, "x" * 101),
    ]
    assert not dimension.exists()
    for _ in range(2):
        rejected_df = jobs.update_dimension(
            dimension, make_df(spark, updates, TYPE_UPDATE_SCHEMA), seed_df
        )
        assert rows(dimension.read()) == [(-9, ""), (1, "Kept"), (2, "It's é")]
        assert rows(rejected_df, "update_id", "reason") == [
            (3, "null_name"),
            (5, "name_too_long"),
        ]
    assert dimension.exists()
    assert "rejected 1 update(s) for name_too_long, first update 5" in caplog.text


@pytest.mark.parametrize("dimension", ["database"], indirect=True)
def test_failed_upsert_drops_staging_table(spark, dimension):
    dimension.upsert(make_df(spark, [(1, "Kept")], AGENT_TYPES))
    with pytest.raises(Exception, match="duplicate key"):
        dimension.upsert(
            make_df(spark, [(1, "Lost"), (2, "Twice"), (2, "Twice")], AGENT_TYPES)
        )
    tables_df = spark.read.jdbc(
        dimension.url, "sys.systables", properties=dimension.properties
    )
    assert rows(tables_df.where("tabletype = 'T'"), "tablename") == [("AGENT_TYPES",)]
    assert rows(dimension.read()) == [(1, "Kept")]


@pytest.mark.parametrize(
    "types, rule",
    [
        ([(1, "A"), (1, "A")], "repeated_id"),
        ([(None, "A")], "null_id"),
        ([(1, None)], "null_name"),
        ([(1, "x" * 101)], "name_too_long"),
    ],
)
def test_seed_dimension_rejects_invalid_data(spark, tmp_path, types, rule):
    dimension = FileDimension(spark, f"{tmp_path}/types")
    with pytest.raises(ValueError, match=rule):
        jobs.seed_dimension(dimension, make_df(spark, types, AGENT_TYPES))
    assert not dimension.exists()


def test_csv_dimension_is_read_only(spark, tmp_path):
    (tmp_path / "types.csv").write_text('id,type_name\n1,"A, ""B"""\n')
    dimension = FileDimension(spark, f"{tmp_path}/types.csv")
    assert rows(dimension.read()) == [(1, 'A, "B"')]
    with pytest.raises(ValueError, match="plain files"):
        dimension.upsert(dimension.read())


def test_staging_area_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace.staging_area(spark) as stage:
        staged_file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert staged_file.exists() and staged_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not staged_file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
