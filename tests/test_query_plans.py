"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.concurrency import hourly_peak_concurrency
from fleetgauge.operators.dashboard import get_latest_records
from fleetgauge.operators.lateness import compute_close_times
from fleetgauge.operators.scans import with_sort_position
from fleetgauge.plans import dashboard, ingest, metrics, reports
from fleetgauge.plans.inputs import Telemetry
from fleetgauge.sources.workspace import staged
from tests.support import get_plan_text, rows, session_settings

# The JVM does not JIT-compile methods above this size, making their stage several times slower.
JIT_LIMIT_BYTES = 8000
# Appears in the plan once for each time a topic is decoded.
DECODE_FUNCTION = "regexp_extract_all"


def get_shuffle_writes(spark, df):
    """Return (rows written, column count) per shuffle in execution order. The plan must have no joins."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    node = df._jdf.queryExecution().executedPlan()
    shuffle_writes = []
    while node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            shuffle_writes.append(
                (node.longMetric("shuffleRecordsWritten").value(), node.output().size())
            )
        node = node.children().head()
    return shuffle_writes[::-1]


def make_short_requests(spark, count, apart_ms):
    return spark.range(count, numPartitions=4).select(
        (F.col("id") % 2).alias("type_id"),
        F.timestamp_micros(F.col("id") * apart_ms * 1000 + 50_123).alias("event_ts"),
        F.lit(20).alias("latency_ms"),
    )


def test_minute_metrics_use_column_pruning_pushdown_and_partial_aggregation(
    spark, recording
):
    plan = get_plan_text(metrics.minute_metrics(spark, recording), "formatted")
    assert (
        "struct<type_id:bigint,event_ts:timestamp,latency_ms:int,tool_calls_count:int>"
        in plan
    )
    assert "GreaterThan(type_id,0), GreaterThan(latency_ms,0)" in plan
    assert "partial_sum(latency_ms" in plan and "BroadcastHashJoin" in plan
    assert plan.count("hashpartitioning") == 2


@pytest.mark.parametrize(
    "query",
    [
        ingest.parse_events,
        ingest.hourly_ingest_funnel,
        ingest.unknown_type_report,
        ingest.topic_partition_health,
        ingest.payload_field_census,
        dashboard.replay_metrics_topic,
        dashboard.pivot_metrics_by_type,
        dashboard.metric_replay_conflicts,
    ],
)
def test_messages_are_decoded_once_and_codegen_stays_below_jit_limit(
    spark, recording, query
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = query(spark, recording)
        plan = get_plan_text(result)
        generated_code = get_plan_text(result, "codegen")
    assert plan.count(DECODE_FUNCTION) == 1 and "Python" not in plan
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT_BYTES
    )


def test_top_n_limit_is_applied_before_the_shuffle(spark, recording):
    plan = get_plan_text(reports.slowest_requests_per_day(spark, recording))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    "query, column, filtered_by",
    [
        (reports.sample_requests_per_type, "latency_ms", "bucket"),
        (ingest.resent_payload_audit, "msg_value", "hash"),
    ],
)
def test_semi_join_filters_full_rows_before_the_shuffle(
    spark, recording, query, column, filtered_by
):
    plan = get_plan_text(query(spark, recording))
    scan_stage = plan.partition("FileScan")[0].rpartition("Exchange hashpartitioning")[
        2
    ]
    assert column in scan_stage.splitlines()[0]
    assert re.search(rf"Join .*{filtered_by}.*LeftSemi", scan_stage)


@pytest.mark.parametrize(
    "query", [reports.sample_requests_per_type, ingest.resent_payload_audit]
)
def test_results_are_unchanged_when_filter_exceeds_broadcast_threshold(
    spark, awkward, monkeypatch, query
):
    expected = rows(query(spark, awkward))
    monkeypatch.setattr("fleetgauge.operators.joins.BROADCAST_BYTES", 0)
    assert rows(query(spark, awkward)) == expected != []


def test_filtered_topic_is_decoded_once(spark, recording, monkeypatch):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(get_plan_text(df))
        return staged(df)

    monkeypatch.setattr("fleetgauge.operators.dashboard.staged", capture_plan_and_stage)
    plans.append(get_plan_text(dashboard.filter_metric_records(spark, recording)))
    assert [plan.count(DECODE_FUNCTION) for plan in plans] == [1, 0]


def test_history_decoding_preserves_input_parallelism(spark, recording):
    plan = get_plan_text(get_latest_records(Telemetry(spark, recording).records()))
    assert "TakeOrderedAndProject" in plan and "Coalesce" not in plan


def test_correlations_run_entirely_in_the_jvm(spark, recording):
    plan = get_plan_text(reports.type_latency_correlation(spark, recording))
    assert "partial_covar_pop" in plan and not re.search("Pandas|Arrow|Python", plan)


def test_close_times_scan_the_requests_once(spark, recording):
    result = compute_close_times(
        Telemetry(spark, recording).valid_requests(), {"at": F.col("event_ts")}
    )
    result.collect()
    final_plan = get_plan_text(result).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_skewed_sort_key_is_spread_across_partitions(spark):
    duplicates = spark.range(60_000, numPartitions=12).select(
        (F.col("id") * 0).alias("instant")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_sort_position(duplicates, ["instant"], staged)
    partition_sizes = [
        size for (size,) in rows(result.groupBy("slice_no").count(), "count")
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) <= 15_000


def test_peak_concurrency_shuffles_one_narrow_row_per_short_request(spark):
    result = hourly_peak_concurrency(make_short_requests(spark, 1000, apart_ms=100))
    assert get_shuffle_writes(spark, result) == [(1000, 4), (1000, 4), (20, 5), (2, 6)]


def test_peak_concurrency_aggregates_duplicates_before_any_shuffle(spark):
    result = hourly_peak_concurrency(make_short_requests(spark, 60_000, apart_ms=0))
    assert max(count for count, _ in get_shuffle_writes(spark, result)) <= 8
    assert rows(result, "started_count", "peak_in_flight") == [(30_000, 30_000)] * 2


def test_peak_concurrency_aggregates_millisecond_aligned_burst_by_timestamp(spark):
    burst = spark.range(10_000, numPartitions=4).select(
        F.lit(1).alias("type_id"),
        F.timestamp_millis(F.col("id") % 100 + 1000).alias("event_ts"),
        (F.col("id") / 100 + 1).cast("int").alias("latency_ms"),
    )
    sorted_row_count, _ = get_shuffle_writes(spark, hourly_peak_concurrency(burst))[1]
    assert sorted_row_count < 300


@pytest.mark.parametrize(
    "setting", ["shuffle.partitions", "adaptive.coalescePartitions.initialPartitionNum"]
)
def test_peak_concurrency_sort_uses_configured_partition_count(spark, setting):
    session = spark.newSession()
    session.conf.set(f"spark.sql.{setting}", "13")
    result = hourly_peak_concurrency(make_short_requests(session, 1000, apart_ms=100))
    assert get_plan_text(result).count(", 13), REPARTITION_BY_NUM") == 2
