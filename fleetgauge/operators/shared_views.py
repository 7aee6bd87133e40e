"""Evaluate a table of saved dashboard filters against a shared record history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.dashboard import POINT_KEY, last_per_group
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.schemas import METRIC_COLUMNS, RECENT_LABELS
from fleetgauge.sources.workspace import checkpointed, staged


def compute_view_counts(views: DataFrame, history: DataFrame) -> DataFrame:
    """Count the visible records, type names and time labels per view, including empty views."""
    # There are at most 1,440 labels, and collecting them avoids a second distinct aggregation.
    counts = (
        _join_visible_points(views, history)
        .groupBy("view_id")
        .agg(
            F.sum("records").alias("shown_records"),
            F.count_distinct("type_name").alias("shown_types"),
            F.size(F.collect_set("time_label")).cast("bigint").alias("shown_labels"),
        )
    )
    total_records = history.agg(F.count("*")).scalar()
    all_views = views.select("view_id", total_records.alias("total_records"))
    return all_views.join(counts, "view_id", "left").fillna(0)


def get_latest_view_values(views: DataFrame, history: DataFrame) -> DataFrame:
    """Return the latest visible record, by arrival order, for each view and type name."""
    visible_points = _join_visible_points(views, history)
    return last_per_group(
        visible_points, ["view_id", "type_name"], ["time_label", *METRIC_COLUMNS]
    )


def find_stale_entries(views: DataFrame, records: DataFrame) -> DataFrame:
    """Find type names listed in views that match no record.

    Where possible, suggest a known name that differs only in case or surrounding spaces.
    """
    known_names = checkpointed(records.select("type_name").distinct())
    normalized_name = F.lower(F.trim("type_name")).alias("loose_name")
    suggestions = known_names.groupBy(normalized_name).agg(
        F.min("type_name").alias("similar_name")
    )
    name_lists = F.create_map(
        F.lit("shown"), _parse_show_list(), F.lit("hidden"), "hidden_names"
    )
    return (
        views.select("view_id", F.explode(name_lists).alias("listed_as", "names"))
        .select(
            "view_id",
            "listed_as",
            F.explode(F.array_distinct("names")).alias("type_name"),
        )
        .filter(F.col("type_name") != "")
        .join(known_names, "type_name", "left_anti")
        .withColumn("loose_name", normalized_name)
        .join(suggestions, "loose_name", "left")
        .select("view_id", "listed_as", "type_name", "similar_name")
    )


def _parse_show_list() -> Column:
    return F.transform(F.split("show_list", ","), lambda entry: F.trim(entry))


def _join_visible_points(views: DataFrame, history: DataFrame) -> DataFrame:
    """Join each view to its visible history points on the type names it allows.

    The history has a fixed size, which bounds the global label ranking and the collected name set.
    """
    label_age = F.dense_rank().over(Window.orderBy(F.desc("time_label")))
    points = staged(
        last_per_group(
            history,
            POINT_KEY,
            [*METRIC_COLUMNS, "arrival"],
            [F.count("*").alias("records")],
        ).withColumn("label_age", label_age)
    )
    allowed_names = F.coalesce(
        _parse_show_list(), points.agg(F.collect_set("type_name")).scalar()
    )
    view_types = views.select(
        "view_id",
        F.coalesce("last_n", F.lit(RECENT_LABELS)).alias("last_n"),
        F.array_except(allowed_names, F.coalesce("hidden_names", F.array())).alias(
            "names"
        ),
    ).select("view_id", "last_n", F.explode("names").alias("type_name"))
    last_n = F.col("last_n")
    return skew_safe_join(view_types, points, "type_name").filter(
        (last_n <= 0) | (F.col("label_age") <= last_n)
    )
