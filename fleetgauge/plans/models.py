"""Machine learning queries over requests. Scoring uses holdout data from ``new_from`` onward."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.models import request_latency
from fleetgauge.models.incidents import detect_incidents
from fleetgauge.models.latency_modes import fit_modes
from fleetgauge.models.slow_windows import slow_probabilities
from fleetgauge.models.traffic_forecast import forecast_day
from fleetgauge.models.type_suggestion import suggest_types
from fleetgauge.models.workload_classes import cluster_hours
from fleetgauge.operators.series import compute_minute_means
from fleetgauge.operators.validation import (
    filter_registered,
    filter_valid,
    with_type_name,
)
from fleetgauge.plans.inputs import NEW_DATA_FROM, Telemetry
from fleetgauge.sources.workspace import new_work_folder


def predict_request_latency(
    spark: SparkSession,
    data_dir: str,
    output: str = "",
    new_from: datetime = NEW_DATA_FROM,
) -> DataFrame:
    """Train and save a request latency model, then use it to score the holdout requests."""
    requests = Telemetry(spark, data_dir).requests()
    requests = requests.select(
        "type_id", "event_ts", "tool_calls_count", "output_tokens", "latency_ms"
    )
    is_holdout = F.col("event_ts") >= F.lit(new_from)
    output = output or new_work_folder(spark, "latency-model")
    request_latency.train(requests.filter(~is_holdout), output)
    return request_latency.predict(
        requests.filter(is_holdout), request_latency.load(spark, output)
    )


def predict_slow_windows(
    spark: SparkSession, data_dir: str, new_from: datetime = NEW_DATA_FROM
) -> DataFrame:
    """Return the probability that a type's next active minute is slow, with the actual outcome."""
    minute_means = compute_minute_means(Telemetry(spark, data_dir).requests())
    return slow_probabilities(
        minute_means, is_training=F.col("window_start") < F.lit(new_from)
    )


def suggest_type_for_unknown_ids(
    spark: SparkSession, data_dir: str, new_from: datetime = NEW_DATA_FROM
) -> DataFrame:
    """Suggest the most similar registered type for each id. Registered ids should match themselves."""
    telemetry = Telemetry(spark, data_dir)
    is_holdout = F.col("event_ts") >= F.lit(new_from)
    suggestions = suggest_types(
        telemetry.requests().filter(~is_holdout),
        telemetry.valid_requests().filter(is_holdout),
    )
    is_registered = F.col("type_name").isNotNull().alias("is_registered")
    return with_type_name(suggestions, telemetry.types(), "left").select(
        "type_id", "row_count", is_registered, "suggested_type_id"
    )


def forecast_hourly_traffic(
    spark: SparkSession, data_dir: str, new_from: datetime = NEW_DATA_FROM
) -> DataFrame:
    """Return next-day forecast and actual requests per type and hour, for capacity planning."""
    return forecast_day(Telemetry(spark, data_dir).requests(), new_from)


def cluster_type_hours(
    spark: SparkSession, data_dir: str, classes: int = 5
) -> DataFrame:
    """Cluster (type, hour) pairs into workload classes by latency and tool use."""
    return cluster_hours(Telemetry(spark, data_dir).requests(), classes)


def latency_mixture_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model per type to separate fast responses, like cache hits, from normal ones."""
    return fit_modes(Telemetry(spark, data_dir).requests())


def detect_fleet_incidents(
    spark: SparkSession, data_dir: str, min_score: float = 3.5
) -> DataFrame:
    """Detect periods of anomalous traffic, latency or tool use, and the agent types involved."""
    telemetry = Telemetry(spark, data_dir)
    return detect_incidents(telemetry.requests(), telemetry.types(), min_score)


def detect_watched_incidents(
    spark: SparkSession, data_dir: str, min_score: float = 3.5
) -> DataFrame:
    """Detect incidents in ``watched_requests``, a separate recording of a monitored period."""
    telemetry = Telemetry(spark, data_dir)
    requests = filter_registered(
        filter_valid(telemetry.read("watched_requests")), telemetry.types()
    )
    return detect_incidents(requests, telemetry.types(), min_score)
