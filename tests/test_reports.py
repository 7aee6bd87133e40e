"""Tests for report edge cases, using inputs small enough to verify by hand or by brute force."""

import itertools
import random

import numpy as np
import pytest

from fleetgauge.operators import lateness, series
from fleetgauge.operators.concurrency import hourly_peak_concurrency
from fleetgauge.operators.correlation import pairwise_correlations, slowdown_groups
from fleetgauge.operators.topic_health import summarize_idle_periods
from fleetgauge.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from tests.support import at, make_df, make_request, rows

MINUTE_METRICS_SCHEMA = "window_start timestamp, type_id bigint, request_count bigint, mean_latency_ms double"


def make_hourly_medians(spark, values_by_type):
    medians = [
        (at(3600 * hour), type_id, value)
        for type_id, values in values_by_type.items()
        for hour, value in enumerate(values)
        if value is not None
    ]
    return make_df(
        spark, medians, "hour_start timestamp, type_id bigint, median_ms double"
    )


def test_request_is_late_only_after_its_window_closes(spark):
    requests = [
        make_request(1, 149.999999, received=1),
        make_request(1, 10, received=2),
        make_request(99, 150, received=3),
        make_request(1, 20, received=3),
        make_request(1, 30, received=3.000001),
        make_request(1, 200, received=4),
        make_request(1, 70, received=5),
    ]
    df = make_df(spark, requests, REQUEST_SCHEMA)
    late_requests = lateness.find_late_requests(df)
    assert rows(late_requests, "event_ts", "watermark_ts") == [(at(30), at(60))]
    assert rows(
        lateness.compute_on_time_metrics(df), "window_start", "event_count"
    ) == [(at(0), 2)]
    assert rows(lateness.compute_window_close_delays(df))[:2] == [
        (at(0), 3, at(3), -57.0, 1),
        (at(60), 1, None, None, 0),
    ]


def test_idle_period_summary_includes_longest_gap_for_busy_partitions(spark):
    arrivals = {0: [0], 1: [2, 2], 2: [0, 0.5, 4.5, 5.5], 3: [0, 5, 10.5, 30]}
    messages = [
        (partition, offset, at(second), None, None)
        for partition, seconds in arrivals.items()
        for offset, second in enumerate(seconds)
    ]
    assert rows(summarize_idle_periods(make_df(spark, messages, MESSAGE_SCHEMA))) == [
        (0, 0, 0.0, None),
        (1, 0, 0.0, 0.0),
        (2, 0, 0.0, 4.0),
        (3, 2, 15.0, 19.5),
    ]


def test_in_flight_intervals_span_hours_and_are_end_exclusive(spark):
    requests = [
        make_request(1, 100, latency=7_300_000),
        make_request(1, 20, latency=10_000),
        make_request(1, 30, latency=10_000),
    ]
    assert rows(hourly_peak_concurrency(make_df(spark, requests, REQUEST_SCHEMA))) == [
        (at(-7200), 1, 1, 1, at(-7200)),
        (at(0), 1, 2, 2, at(10)),
    ]


def test_peak_concurrency_matches_brute_force_with_ties_and_duplicates(spark):
    rng = random.Random(3)
    # Every second end time has a sub-millisecond component.
    time_offsets = itertools.product(
        range(0, 10_800, 3600), range(-15, 15), (0, 1 / 64)
    )
    end_times = list(map(sum, time_offsets))
    samples = [
        (
            rng.choice([1, 2]),
            rng.choice(end_times),
            rng.choice([1, 2, 5, 10, 11, 3600, 9000]),
        )
        for _ in range(600)
    ]
    samples += rng.choices(samples, k=200)
    starts_by_hour_and_type = {}
    for type_id, end, seconds in samples:
        start = end - seconds
        in_flight = sum(
            other_type_id == type_id and stop - duration <= start < stop
            for other_type_id, stop, duration in samples
        )
        starts_by_hour_and_type.setdefault(
            (at(start // 3600 * 3600), type_id), []
        ).append((-in_flight, at(start)))
    expected = [
        (*key, len(starts), -min(starts)[0], min(starts)[1])
        for key, starts in starts_by_hour_and_type.items()
    ]
    requests = [
        make_request(type_id, end, latency=1000 * seconds)
        for type_id, end, seconds in samples
    ]
    assert rows(
        hourly_peak_concurrency(make_df(spark, requests, REQUEST_SCHEMA))
    ) == sorted(expected)


@pytest.mark.parametrize("end", [5, 5.000123])
def test_peak_concurrency_handles_unvalidated_requests(spark, end):
    def compute_peaks(*requests):
        df = make_df(
            spark, requests, "type_id bigint, event_ts timestamp, latency_ms int"
        )
        return rows(hourly_peak_concurrency(df))

    assert compute_peaks() == []
    assert compute_peaks((None, at(end), 1000), (None, at(end), 1000)) == [
        (at(0), None, 2, 2, at(end - 1))
    ]
    assert compute_peaks((1, None, 1000), (1, None, None)) == [(None, 1, 2, 0, None)]
    assert compute_peaks((1, at(end), None), (1, at(end), 1000)) == [
        (None, 1, 1, 1, None),
        (at(0), 1, 1, 2, at(end - 1)),
    ]
    assert compute_peaks((1, at(end), 0)) == [(at(0), 1, 1, 0, at(end))]
    assert compute_peaks((1, at(end), -1000), (1, at(end), -20_000)) == [
        (at(0), 1, 2, 0, at(end + 20))
    ]


@pytest.mark.parametrize("alpha", [0.2, 0.9])
def test_ewma_matches_recurrence_across_many_blocks(spark, alpha):
    rng = random.Random(6)
    means = [rng.choice([1.0, 50.0, 900.5, 2.0**31]) for _ in range(2000)] + [
        1.0
    ] * 1500
    minute_means = make_df(
        spark,
        [(at(180 * i), 1, 1, mean) for i, mean in enumerate(means)],
        MINUTE_METRICS_SCHEMA,
    )
    expected = itertools.accumulate(
        means, lambda acc, mean: alpha * mean + (1 - alpha) * acc
    )
    smoothed = [row[-1] for row in rows(series.compute_ewma(minute_means, alpha))]
    assert smoothed == pytest.approx(list(expected), rel=1e-12)


def test_ten_minute_gap_is_both_interpolated_and_reported(spark):
    minute_means = make_df(
        spark,
        [(at(60 * m), 1, 1, float(m)) for m in (0, 10, 21, 33)],
        MINUTE_METRICS_SCHEMA,
    )
    assert rows(series.fill_gaps(minute_means), "mean_latency_ms") == [
        (m,) for m in (*range(22), 33)
    ]
    assert rows(series.find_inactivity_gaps(minute_means), "silent_minutes") == [
        (10,),
        (11,),
    ]


def test_level_shift_ties_resolve_to_earliest_hour(spark):
    medians = make_hourly_medians(
        spark, {1: [0.5] * 7 + [9.5] * 6 + [0.5] * 7, 2: [3.0] * 14, 3: [1.0] * 11}
    )
    shifts = rows(series.detect_level_shifts(medians), "type_id", "shift_hour")
    assert shifts == [(1, at(7 * 3600)), (2, at(6 * 3600))]


def test_correlations_cover_every_pair_across_tiles_once(spark):
    rng = random.Random(8)
    values = {
        2**53 + offset: [rng.choice([None, 1.5, 2.0, 7.0, 2.0**31]) for _ in range(10)]
        for offset in range(70)
    }
    values[1] = [2.0**31 - 0.5] * 10
    expected = []
    for a, b in itertools.combinations(sorted(values), 2):
        paired_values = np.array(
            [pair for pair in zip(values[a], values[b]) if None not in pair]
        )
        if len(paired_values) >= 6:
            has_variance = np.ptp(paired_values, axis=0).all()
            correlation = (
                pytest.approx(np.corrcoef(paired_values.T)[0, 1], abs=1e-12)
                if has_variance
                else None
            )
            expected.append((a, b, len(paired_values), correlation))
    assert rows(pairwise_correlations(make_hourly_medians(spark, values))) == expected


def test_non_overlapping_types_are_grouped_transitively(spark):
    sawtooth = [float(hour % 5) for hour in range(24)]
    missing = [None] * 24
    medians = make_hourly_medians(
        spark,
        {
            3: sawtooth + missing,
            9: sawtooth + sawtooth,
            5: missing + sawtooth,
            1: [4.0] * 48,
        },
    )
    assert rows(slowdown_groups(medians)) == [
        (1, 1, 1),
        (3, 3, 3),
        (5, 3, 3),
        (9, 3, 3),
    ]
