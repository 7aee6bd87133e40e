"""Tests that evaluate the models on held-out data and on small cases with known results."""

import math
import random

import numpy as np
import pytest

from fleetgauge.models import request_latency
from fleetgauge.models.incidents import detect_incidents
from fleetgauge.models.latency_modes import MIN_DEVIATION, fit_modes
from fleetgauge.models.traffic_forecast import forecast_day
from fleetgauge.models.type_suggestion import suggest_types
from fleetgauge.models.workload_classes import cluster_hours
from fleetgauge.plans import models
from fleetgauge.plans.inputs import NEW_DATA_FROM
from fleetgauge.schemas import AGENT_TYPES, REQUEST_SCHEMA
from tests.support import (
    assert_same_table,
    at,
    make_df,
    make_request,
    rows,
    run_sql,
    write_dataset,
)

HOUR, DAY = 3600, 86_400


def table(df):
    return df.toArrow().to_pandas()


def load_requests(data_dir):
    return run_sql(data_dir, "SELECT * FROM requests").to_pandas()


def test_latency_model_outperforms_per_type_median_baseline(spark, recording):
    predictions = table(models.predict_request_latency(spark, recording))
    requests = load_requests(recording)
    training = requests[requests.event_ts < NEW_DATA_FROM]
    medians = predictions.type_id.map(training.groupby("type_id").latency_ms.median())
    baseline = medians.fillna(training.latency_ms.median())

    def mean_absolute_log_error(estimate):
        return np.abs(np.log(estimate / predictions.latency_ms)).mean()

    assert len(predictions) == len(requests) - len(training)
    assert mean_absolute_log_error(predictions.predicted_ms) < mean_absolute_log_error(
        baseline
    )


def test_latency_model_recovers_a_power_law_despite_outliers(spark, tmp_path):
    inliers = [make_request(1, 0, 500 * (calls + 1), calls) for calls in range(8)] * 50
    cache_hits = [make_request(1, 0, 3, calls) for calls in range(8)] * 8
    request_latency.train(
        make_df(spark, inliers + cache_hits, REQUEST_SCHEMA), str(tmp_path)
    )
    model = request_latency.load(spark, str(tmp_path))
    scored = request_latency.predict(
        make_df(spark, [make_request(1, 0, calls=3)], REQUEST_SCHEMA), model
    )
    assert scored.first().predicted_ms == pytest.approx(2000, rel=0.1)


def test_latency_is_predicted_for_unseen_types_and_extreme_features(spark, tmp_path):
    training = [
        make_request(1, 0, 100 + calls, calls, tokens=None) for calls in range(5)
    ]
    edge_cases = [
        make_request(9, 0, tokens=None),
        make_request(1, 0, calls=2**31 - 1, tokens=2**31 - 1),
        make_request(1, 0, calls=-(2**31), tokens=-7),
    ]
    request_latency.train(make_df(spark, training, REQUEST_SCHEMA), str(tmp_path))
    model = request_latency.load(spark, str(tmp_path))
    scored = rows(
        request_latency.predict(make_df(spark, edge_cases, REQUEST_SCHEMA), model),
        "predicted_ms",
    )
    assert len(scored) == 3 and all(0 < value < math.inf for (value,) in scored)


@pytest.mark.parametrize(
    "query, given, estimate",
    [
        (
            models.predict_request_latency,
            """SELECT type_id, event_ts, tool_calls_count, output_tokens, latency_ms
               FROM requests WHERE event_date >= '2025-10-26'""",
            "predicted_ms",
        ),
        (
            models.predict_slow_windows,
            """SELECT window_start, type_id, mean_latency_ms > 12000 AS is_slow
               FROM minute_means WHERE window_start >= '2025-10-26'""",
            "slow_probability",
        ),
        (
            models.suggest_type_for_unknown_ids,
            """SELECT type_id, count(*) AS row_count, id IS NOT NULL AS is_registered
               FROM valid_requests LEFT JOIN agent_types ON id = type_id
               WHERE event_date >= '2025-10-26' GROUP BY ALL HAVING row_count >= 10""",
            "suggested_type_id",
        ),
        (
            models.forecast_hourly_traffic,
            """SELECT slot AS hour_start, type_id,
                      count(*) FILTER (date_trunc('hour', received_ts) = slot) AS actual_count
               FROM requests,
                    range(TIMESTAMPTZ '2025-10-26', '2025-10-27', INTERVAL 1 HOUR) AS day (slot)
               GROUP BY slot, type_id HAVING min(received_ts) < '2025-10-26'""",
            "forecast_count",
        ),
        (
            models.cluster_type_hours,
            """SELECT hour_start, type_id, avg(ln(latency_ms)) AS log_latency,
                      avg(tool_calls_count) AS mean_tool_calls
               FROM requests GROUP BY ALL""",
            "cluster_no",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_score_exactly_the_expected_rows(spark, awkward, query, given, estimate):
    scored = query(spark, awkward).toArrow()
    assert_same_table(scored.drop_columns(estimate), run_sql(awkward, given))
    assert scored.num_rows and all(
        0 <= value < math.inf for value in scored[estimate].to_pylist()
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, agent_types=[(1, "A")], agent_requests=[make_request(1, 0)] * 10
    )
    cutoff = at(-DAY)
    predictions = models.predict_request_latency(spark, data_dir, new_from=cutoff)
    assert rows(predictions, "predicted_ms") == [(None,)] * 10
    assert rows(models.suggest_type_for_unknown_ids(spark, data_dir, cutoff)) == [
        (1, 10, True, None)
    ]
    assert rows(models.predict_slow_windows(spark, data_dir, cutoff)) == [
        (at(0), 1, False, 0.5)
    ]
    assert rows(models.forecast_hourly_traffic(spark, data_dir, cutoff)) == []


def test_slow_window_classifier_meets_auc_threshold(spark, recording):
    scored = table(models.predict_slow_windows(spark, recording))
    n_positive = scored.is_slow.sum()
    n_negative = (~scored.is_slow).sum()
    rank_sum = scored.slow_probability.rank()[scored.is_slow].sum()
    assert scored.slow_probability.between(0, 1).all()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.8


def test_slow_probability_has_no_leakage_from_current_or_future_windows(
    spark, tmp_path_factory
):
    history = [
        make_request(1, 60 * minute, 20_000 if minute // 7 % 2 else 500)
        for minute in range(60)
    ]

    def predict_probability(future_requests):
        tmp_dir = tmp_path_factory.mktemp("future")
        data_dir = write_dataset(
            tmp_dir, agent_types=[(1, "A")], agent_requests=history + future_requests
        )
        scored = models.predict_slow_windows(spark, data_dir, new_from=at(50 * 60))
        return dict(rows(scored, "window_start", "slow_probability"))[at(HOUR)]

    score_if_fast = predict_probability([make_request(1, HOUR, 1)])
    score_if_slow = predict_probability(
        [make_request(1, HOUR, 59_000)] * 5 + [make_request(1, HOUR + 60, 59_000)]
    )
    assert score_if_fast == pytest.approx(score_if_slow)


def test_type_suggestions_meet_accuracy_threshold_on_registered_ids(spark, recording):
    suggestions = table(models.suggest_type_for_unknown_ids(spark, recording))
    registered = suggestions[suggestions.is_registered]
    assert (suggestions.row_count >= 10).all() and not suggestions.is_registered.all()
    assert (registered.type_id == registered.suggested_type_id).mean() >= 0.6


def test_type_suggestion_uses_request_features_not_type_id(spark):
    def make_fast_requests(type_id):
        return [
            make_request(type_id, 0, 90 + i, 0, tokens=20, cost=3) for i in range(12)
        ]

    def make_slow_requests(type_id):
        return [
            make_request(type_id, 0, 9000 + i, 7, tokens=None, cost=-1)
            for i in range(12)
        ]

    training = make_df(
        spark, make_fast_requests(1) + make_slow_requests(2**40), REQUEST_SCHEMA
    )
    observed = make_df(
        spark,
        make_slow_requests(1) + make_fast_requests(99) + make_fast_requests(5)[:9],
        REQUEST_SCHEMA,
    )
    assert rows(suggest_types(training, observed)) == [(1, 12, 2**40), (99, 12, 1)]


def test_forecast_outperforms_best_constant_baseline(spark, recording):
    forecast = table(models.forecast_hourly_traffic(spark, recording))
    hourly_totals = forecast.groupby("hour_start")[
        ["actual_count", "forecast_count"]
    ].sum()
    baseline_mae = (
        (hourly_totals.actual_count - hourly_totals.actual_count.median()).abs().mean()
    )
    assert len(forecast) == 24 * forecast.type_id.nunique()
    assert (forecast.forecast_count >= 0).all()
    assert (
        hourly_totals.actual_count - hourly_totals.forecast_count
    ).abs().mean() <= 0.7 * baseline_mae


def test_forecast_captures_daily_seasonality_without_target_day_leakage(spark):
    history = [
        make_request(1, day * DAY + hour * HOUR)
        for day in (-3, -2, -1)
        for hour in (0, 0, 0, 5)
    ]
    target_day_requests = [make_request(1, 5 * HOUR)] * 40 + [make_request(2, 0)]
    forecast = rows(
        forecast_day(
            make_df(spark, history + target_day_requests, REQUEST_SCHEMA), at(0)
        )
    )
    assert [row[:2] for row in forecast] == [(at(hour * HOUR), 1) for hour in range(24)]
    assert [row[2] for row in forecast] == [0] * 5 + [40] + [0] * 18
    assert [row[3] for row in forecast] == pytest.approx([3, 0, 0, 0, 0, 1] + [0] * 18)


def test_forecast_is_robust_to_a_single_traffic_spike(spark):
    history = [make_request(1, day * DAY) for day in (-3, -2, -1)] * 10
    spike = [make_request(1, -DAY)] * 5000
    first_hour = rows(
        forecast_day(make_df(spark, history + spike, REQUEST_SCHEMA), at(0))
    )[0]
    assert 10 <= first_hour[-1] <= 20


def test_forecast_uses_mean_rate_with_less_than_a_day_of_history(spark):
    history = [make_request(1, -2 * HOUR)] * 2 + [make_request(1, -HOUR)] * 4
    forecast = rows(forecast_day(make_df(spark, history, REQUEST_SCHEMA), at(0)))
    assert [row[3] for row in forecast] == pytest.approx([3] * 22 + [2, 4])


def test_clusters_have_converged_and_are_ordered(spark, dataset):
    clustered = table(models.cluster_type_hours(spark, dataset))
    features = clustered[["log_latency", "mean_tool_calls"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(clustered.cluster_no).mean()
    distances = ((standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.log_latency.is_monotonic_increasing
    assert (distances.argmin(axis=1) + 1 == clustered.cluster_no).mean() >= 0.99


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_form_separate_clusters(spark, distinct):
    requests = [
        make_request(1, hour * HOUR, 10 ** (1 + hour % distinct))
        for hour in range(12)
        for _ in range(hour + 1)
    ]
    clusters = rows(
        cluster_hours(make_df(spark, requests, REQUEST_SCHEMA)),
        "hour_start",
        "cluster_no",
    )
    assert clusters == [(at(hour * HOUR), 1 + hour % distinct) for hour in range(12)]


def mixture_component_log_densities(values, weights, means, stddevs):
    weights, means, stddevs = (
        np.array(param)[:, None] for param in (weights, means, stddevs)
    )
    return np.log(weights / stddevs) - ((values - means) / stddevs) ** 2 / 2


def reference_mixture_likelihood(values):
    """Return the mean log-likelihood, up to a constant, after 20 EM iterations on unbinned values."""
    responsibilities = np.array(
        [values <= values.mean(), values > values.mean()], dtype=float
    )
    for _ in range(21):
        sizes = responsibilities.sum(axis=1)
        means = responsibilities @ values / sizes
        variances = (responsibilities * (values - means[:, None]) ** 2).sum(
            axis=1
        ) / sizes
        stddevs = np.maximum(np.sqrt(variances), MIN_DEVIATION)
        log_densities = mixture_component_log_densities(
            values, sizes / len(values), means, stddevs
        )
        responsibilities = np.exp(log_densities - np.logaddexp(*log_densities))
    return np.logaddexp(*log_densities).mean()


def test_mixture_fits_as_well_as_unbinned_reference(spark, dataset):
    modes = table(models.latency_mixture_modes(spark, dataset)).set_index("type_id")
    latencies = load_requests(dataset).groupby("type_id").latency_ms
    assert set(modes.index) == {
        type_id for type_id, group in latencies if group.nunique() >= 50
    }
    for type_id, fit in modes.iterrows():
        values = np.log(latencies.get_group(type_id).to_numpy(float))
        log_densities = mixture_component_log_densities(
            values,
            (fit.fast_share, 1 - fit.fast_share),
            (fit.fast_mean, fit.slow_mean),
            (fit.fast_sd, fit.slow_sd),
        )
        assert fit.request_count == len(values) and fit.fast_mean <= fit.slow_mean
        assert (
            np.logaddexp(*log_densities).mean()
            >= reference_mixture_likelihood(values) - 0.01
        )


def test_mixture_handles_latencies_in_a_single_bin(spark):
    single_bin = [make_request(1, 0, 2**31 - 1 - i) for i in range(50)]
    too_few_distinct = [make_request(2, 0, 1 + i) for i in range(49)] * 3
    (fit,) = fit_modes(
        make_df(spark, single_bin + too_few_distinct, REQUEST_SCHEMA)
    ).collect()
    assert 0 < fit.fast_share < 1
    assert fit.fast_sd == fit.slow_sd == MIN_DEVIATION
    assert fit.fast_mean == pytest.approx(math.log(2**31))


def test_detects_injected_incidents_without_false_positives(spark):
    rng = random.Random(1)
    slowdown, tool_loop, outage = (
        range(start, start + HOUR) for start in (9000, 120_000, 210_000)
    )
    requests = [
        make_request(
            type_id,
            second,
            int(rng.lognormvariate(7, 0.3))
            * (6 if type_id < 3 and second in slowdown else 1),
            rng.randint(1, 3) * (10 if type_id == 3 and second in tool_loop else 1),
        )
        for second in range(0, 3 * DAY, 15)
        for type_id in (1, 2, 3)
        if second not in outage
    ]
    requests.append(make_request(1, 50_000, latency=2**31 - 1))
    agent_types = make_df(spark, [(1, "A"), (2, "B"), (3, "C")], AGENT_TYPES)
    incidents = detect_incidents(
        make_df(spark, requests, REQUEST_SCHEMA), agent_types
    ).drop("peak_score", "type_ids")
    assert rows(incidents) == [
        (at(slowdown.start), at(slowdown.stop), "latency", "high", False, ["A", "B"]),
        (at(tool_loop.start), at(tool_loop.stop), "tool_calls", "high", False, ["C"]),
        (at(outage.start), at(outage.stop), "traffic", "low", True, ["A", "B", "C"]),
    ]


@pytest.mark.parametrize(
    "hours, seconds_apart", [(0, 30), (1, 30), (4, 30), (6, 30), (12, 30), (1, 600)]
)
def test_detects_slowdowns_across_durations_and_request_rates(
    spark, hours, seconds_apart
):
    rng = random.Random(hours)
    slowdown = range(DAY, DAY + hours * HOUR)
    requests = [
        make_request(
            1,
            second,
            int(rng.lognormvariate(7, 0.3)) * (50 if second in slowdown else 1),
        )
        for second in range(0, 3 * DAY, seconds_apart)
    ]
    requests[10] = make_request(1, 10 * seconds_apart, latency=60_000)
    incidents = detect_incidents(
        make_df(spark, requests, REQUEST_SCHEMA),
        make_df(spark, [(1, "A")], AGENT_TYPES),
    )
    expected = (
        [(at(slowdown.start), at(slowdown.stop), "latency", [1])] if hours else []
    )
    assert (
        rows(incidents, "incident_start", "incident_end", "signal", "type_ids")
        == expected
    )


def test_monitored_week_has_long_incidents_and_few_short_ones(spark, recording):
    incidents = table(models.detect_watched_incidents(spark, recording))
    duration_hours = (
        incidents.incident_end - incidents.incident_start
    ).dt.total_seconds() / HOUR
    assert {"latency", "tool_calls"} <= set(incidents.signal[duration_hours > 5])
    assert (duration_hours > 0.2).mean() > 0.8


def test_incidents_with_same_signal_and_direction_do_not_overlap(spark, dataset):
    incidents = table(models.detect_fleet_incidents(spark, dataset, min_score=1.5))
    assert len(incidents) and (incidents.peak_score >= 1.5).all()
    for _, group in incidents.sort_values("incident_start").groupby(
        ["signal", "direction"]
    ):
        boundaries = group[["incident_start", "incident_end"]].stack()
        assert boundaries.is_monotonic_increasing and boundaries.is_unique
