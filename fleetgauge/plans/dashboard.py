"""Queries over the metrics topic: dashboard charts, tables and dated metric history."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators import dashboard, dated_records, shared_views
from fleetgauge.operators.dashboard import POINT_KEY, View
from fleetgauge.operators.scans import with_global_row_number
from fleetgauge.plans.inputs import Telemetry
from fleetgauge.schemas import HISTORY_SIZE, MESSAGE_KEY, METRIC_COLUMNS, RECENT_LABELS
from fleetgauge.sources.workspace import new_work_folder

# Default type names for the filter and export queries below.
SHOWN_NAMES = ("Ticket router", "Invoice checker", "Shift matcher", "Parcel tracer")
EXPORT_COLUMNS = {
    "Ticket router": "ticket_router",
    "Invoice checker": "invoice_checker",
    "Contract reader": "contract_reader",
    "Lease drafter v2.1": "lease_drafter",
}


def replay_metrics_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the full metrics topic, skipping malformed messages and keeping duplicates."""
    records = Telemetry(spark, data_dir).records()
    return records.select(
        *MESSAGE_KEY, "broker_ts", "time_label", "type_name", *METRIC_COLUMNS
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    history_size: int = HISTORY_SIZE,
    last_n: int = RECENT_LABELS,
    shown: Collection[str] | None = None,
    hidden: Collection[str] = ("Invoice checker",),
) -> DataFrame:
    """Compute the points for both charts, the latest values and the counts from one snapshot."""
    messages = Telemetry(spark, data_dir).read("metric_messages")
    history = dashboard.recent_history(messages, history_size)
    return dashboard.build_refresh(history, View(last_n, shown, hidden))


def filter_metric_records(
    spark: SparkSession,
    data_dir: str,
    last_n: int = 15,
    shown: Collection[str] | None = SHOWN_NAMES,
    hidden: Collection[str] = ("Parcel tracer",),
) -> DataFrame:
    """Filter the full topic to the last ``last_n`` time labels and the selected type names."""
    filtered = View(last_n, shown, hidden).apply_in_one_pass(
        Telemetry(spark, data_dir).records()
    )
    return filtered.select(*MESSAGE_KEY, "time_label", "type_name", *METRIC_COLUMNS)


def distinct_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct type names in the metrics topic, in the dashboard's filter bar order."""
    return dashboard.type_names(Telemetry(spark, data_dir).records())


def chart_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charts' time axis, with the number of types that have a point at each label."""
    return dashboard.time_axis(Telemetry(spark, data_dir).records())


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last record to arrive per type name and time label, with an overwrite count."""
    overwritten_count = (F.count("*") - 1).alias("overwritten")
    records = Telemetry(spark, data_dir).records()
    return dashboard.last_per_group(
        records, POINT_KEY, [*METRIC_COLUMNS, "broker_ts"], [overwritten_count]
    )


def latest_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each type name, numbered in dictionary order."""
    latest = dashboard.latest_values(Telemetry(spark, data_dir).records())
    ordered = with_global_row_number(latest, dashboard.dictionary_order())
    return ordered.select("type_name", "sort_no", "time_label", *METRIC_COLUMNS)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both charts' aligned series per type name over the full topic, with nulls for gaps."""
    return dashboard.chart_series(Telemetry(spark, data_dir).records())


def pivot_metrics_by_type(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = EXPORT_COLUMNS
) -> DataFrame:
    """Pivot both metrics on the selected names, one row per time label, for comparison and export."""
    return dashboard.pivot_by_name(Telemetry(spark, data_dir).records(), columns)


def shared_view_counts(
    spark: SparkSession, data_dir: str, history_size: int = HISTORY_SIZE
) -> DataFrame:
    """Compute counts over the recent history that matches each shared view's filters."""
    telemetry = Telemetry(spark, data_dir)
    history = dashboard.recent_history(telemetry.read("metric_messages"), history_size)
    return shared_views.compute_view_counts(telemetry.read("dashboard_views"), history)


def shared_view_latest_values(
    spark: SparkSession, data_dir: str, history_size: int = HISTORY_SIZE
) -> DataFrame:
    """Return the latest values for all shared views in one DataFrame."""
    telemetry = Telemetry(spark, data_dir)
    history = dashboard.recent_history(telemetry.read("metric_messages"), history_size)
    return shared_views.get_latest_view_values(
        telemetry.read("dashboard_views"), history
    )


def stale_view_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names in shared views that match no record and so silently show or hide nothing."""
    telemetry = Telemetry(spark, data_dir)
    return shared_views.find_stale_entries(
        telemetry.read("dashboard_views"), telemetry.records()
    )


def dated_recent_windows(
    spark: SparkSession, data_dir: str, count: int = RECENT_LABELS, zone: str = "UTC"
) -> DataFrame:
    """Return the latest windows by timestamp, since sorting labels as text fails after midnight."""
    messages = Telemetry(spark, data_dir).read("metric_messages")
    return dated_records.recent_windows(messages, count, zone)


def metric_replay_conflicts(
    spark: SparkSession, data_dir: str, zone: str = "UTC"
) -> DataFrame:
    """Find windows with conflicting values, caused by a restart or by two ids sharing a name."""
    messages = Telemetry(spark, data_dir).read("metric_messages")
    return dated_records.find_conflicts(
        dated_records.parse_dated_records(messages, zone)
    )


def metric_publishing_delays(
    spark: SparkSession, data_dir: str, window_minutes: int = 1, zone: str = "UTC"
) -> DataFrame:
    """Report, per hour, the windows' publishing delay and how long they kept being resent."""
    messages = Telemetry(spark, data_dir).read("metric_messages")
    records = dated_records.parse_dated_records(messages, zone)
    return dated_records.compute_publishing_delays(records, window_minutes)


def merge_metric_records(
    spark: SparkSession, data_dir: str, output: str = "", zone: str = "UTC"
) -> DataFrame:
    """Upsert the topic into a table of current dated metrics, one arrival date at a time."""
    table = dated_records.DatedMetricsTable(
        spark, output or new_work_folder(spark, "dated-metrics")
    )
    table.merge(Telemetry(spark, data_dir).read("metric_messages"), zone)
    return table.read()
