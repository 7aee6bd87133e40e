"""Queries that maintain the agent type dimension and report the impact of its changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import jobs
from fleetgauge.operators import type_changes
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.operators.metrics import compute_window_metrics
from fleetgauge.operators.reports import build_type_profiles
from fleetgauge.plans.inputs import Telemetry
from fleetgauge.schemas import METRIC_COLUMNS, WINDOW_KEY
from fleetgauge.sources.dimension import FileDimension
from fleetgauge.sources.workspace import staged, new_work_folder


def upsert_agent_types(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Apply the update log to the stored dimension and return each id's change status."""
    telemetry = Telemetry(spark, data_dir)
    dimension = FileDimension(spark, output or new_work_folder(spark, "agent-types"))
    jobs.update_dimension(
        dimension, telemetry.read("agent_type_updates"), initial=telemetry.types()
    )
    return type_changes.diff_dimension(telemetry.types(), dimension.read()).select(
        "id", "type_name", "status"
    )


def rejected_type_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that violate a dimension constraint, with the rejection reason."""
    return type_changes.get_rejected_updates(
        Telemetry(spark, data_dir).read("agent_type_updates")
    )


def replay_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute window metrics from the event topic for types the update log inserts or renames."""
    telemetry = Telemetry(spark, data_dir)
    latest_names = type_changes.get_latest_names(telemetry.read("agent_type_updates"))
    changed_types = staged(
        type_changes.diff_dimension(telemetry.types(), latest_names)
        .filter(F.col("status") != "unchanged")
        .select(
            F.col("id").alias("type_id"),
            "old_name",
            F.col("type_name").alias("new_name"),
        )
    )
    window_metrics = compute_window_metrics(
        skew_safe_join(telemetry.events(), changed_types, "type_id", "left_semi")
    )
    return skew_safe_join(window_metrics, changed_types, "type_id").select(
        *WINDOW_KEY, "old_name", "new_name", "event_count", *METRIC_COLUMNS
    )


def type_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's SCD Type 2 name history, with the request count per version."""
    telemetry = Telemetry(spark, data_dir)
    name_history = staged(
        type_changes.build_name_history(
            telemetry.types(), telemetry.read("agent_type_updates")
        )
    )
    return type_changes.with_request_counts(name_history, telemetry.valid_requests())


def agent_type_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile traffic and value ranges per registered type, including unused ids and shared names."""
    telemetry = Telemetry(spark, data_dir)
    return build_type_profiles(telemetry.valid_requests(), telemetry.types())
