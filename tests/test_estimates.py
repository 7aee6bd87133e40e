"""Tests for sketches and sampling against exact results and expected error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.sampling import stratified_sample
from fleetgauge.operators.summaries import RELATIVE_ERROR
from fleetgauge.plans import ingest, reports, streams
from fleetgauge.sources.stored import SnapshotTable
from tests.support import rows, run_sql


def query_exact_rows(data_dir, query):
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def value_at(sorted_values, rank):
    """Return the value at a one-based rank, clamping the rank to the valid range."""
    return sorted_values[min(max(rank, 1), len(sorted_values)) - 1]


def test_daily_percentiles_are_within_rank_error_bound(spark, dataset):
    latencies = {
        (date, type_id): values
        for date, type_id, values in query_exact_rows(
            dataset,
            """SELECT event_date, type_id, list_sort(list(latency_ms))
               FROM requests GROUP BY event_date, ROLLUP (type_id)""",
        )
    }
    estimates = rows(reports.approx_latency_percentiles(spark, dataset))
    assert len(estimates) == len(latencies)
    for date, type_id, count, *percentiles in estimates:
        values = latencies[date, type_id]
        assert count == len(values) and percentiles == sorted(percentiles)
        for fraction, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert estimate >= value_at(values, math.floor((fraction - 0.002) * count))
            assert estimate <= value_at(
                values, math.ceil((fraction + 0.002) * count) + 1
            )


def test_trailing_percentiles_are_within_relative_error_bound(spark, dataset, tmp_path):
    query = "SELECT hour_start, type_id, list(latency_ms) FROM requests GROUP BY ALL"
    latencies = {
        (hour, type_id): values
        for hour, type_id, values in query_exact_rows(dataset, query)
    }
    estimates = rows(
        reports.trailing_percentiles_from_summaries(spark, dataset, str(tmp_path))
    )
    assert (
        len(estimates)
        == len(latencies)
        == SnapshotTable(spark, str(tmp_path)).read().count()
    )
    for hour, type_id, count, *percentiles in estimates:
        window_hours = [hour - timedelta(hours=lag) for lag in range(24)]
        values = sorted(
            value
            for window_hour in window_hours
            for value in latencies.get((window_hour, type_id), [])
        )
        expected = [
            value_at(values, math.ceil(count * percent / 100)) for percent in (50, 95)
        ]
        assert count == len(values)
        assert percentiles == pytest.approx(expected, rel=RELATIVE_ERROR + 1e-9)


def test_distinct_payload_counts_are_within_five_percent(spark, dataset):
    hourly_payloads = query_exact_rows(
        dataset,
        """SELECT time_bucket(INTERVAL 1 HOUR, broker_ts), list(msg_value)
           FROM event_messages WHERE msg_value IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    seen = set()
    estimates = rows(ingest.approx_distinct_payloads(spark, dataset))
    for (hour, payloads), estimate in zip(hourly_payloads, estimates, strict=True):
        seen.update(payloads)
        assert estimate[:2] == (hour, len(payloads))
        assert estimate[2:] == pytest.approx(
            (len(set(payloads)), len(seen)), rel=0.05, abs=2
        )


def test_streaming_median_sketch_is_within_rank_error_bound(spark, dataset):
    windows = query_exact_rows(
        dataset,
        """SELECT window_start, type_id, type_name, event_count, avg_latency_ms,
                  list_sort(list(tool_calls_count))
           FROM event_minutes JOIN valid_events USING (window_start, type_id)
           WHERE window_start + INTERVAL 150 SECOND <= (SELECT max(event_ts) FROM valid_events)
           GROUP BY ALL ORDER BY 1, 2""",
    )
    estimates = rows(streams.stream_approx_median_metrics(spark, dataset))
    for (*expected, call_counts), (*actual, median) in zip(
        windows, estimates, strict=True
    ):
        assert actual == expected
        assert median >= value_at(call_counts, math.ceil(0.49 * len(call_counts)))
        assert median <= value_at(call_counts, math.floor(0.51 * len(call_counts)) + 1)


def test_sample_has_exact_sizes_and_weights(spark, dataset):
    strata = defaultdict(Counter)
    query = "SELECT event_date, type_id, event_ts, latency_ms, tool_calls_count FROM requests"
    for row in query_exact_rows(dataset, query):
        strata[row[:2]][row[2:]] += 1
    samples_by_stratum = defaultdict(list)
    for row in rows(reports.sample_requests_per_type(spark, dataset)):
        samples_by_stratum[row[:2]].append(row[2:])
    assert samples_by_stratum.keys() == strata.keys()
    for stratum, sample in samples_by_stratum.items():
        population = strata[stratum]
        sample_size = min(population.total(), 50)
        assert [row[:2] for row in sample] == [
            (index + 1, population.total() / sample_size)
            for index in range(sample_size)
        ]
        assert Counter(row[2:] for row in sample) <= population


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    # In each of 400 strata, rows 0 to 49 are distinct, and rows 50 to 99 are duplicates.
    population_df = spark.range(40_000).select(
        (F.col("id") % 400).alias("stratum"),
        F.least(F.expr("id div 400"), F.lit(50)).alias("row"),
    )
    counts = dict(
        rows(stratified_sample(population_df, ["stratum"], 10).groupBy("row").count())
    )
    assert counts.pop(50) == pytest.approx(2000, abs=120)
    assert list(counts.values()) == pytest.approx([40] * 50, abs=24)


def test_sample_depends_on_rows_and_seed_but_not_on_partitioning(spark):
    population_df = spark.range(3000).select(
        (F.col("id") % 3).alias("stratum"), F.col("id") % 700
    )
    population_df = population_df.toDF("stratum", "row")

    def collect_sample(df, seed):
        return rows(stratified_sample(df, ["stratum"], 20, seed))

    assert collect_sample(population_df, 0) == collect_sample(
        population_df.repartition(5), 0
    )
    assert collect_sample(population_df, 0) != collect_sample(population_df, 1)
