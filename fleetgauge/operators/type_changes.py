"""Upserts and name history for the agent type dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.schemas import MAX_NAME_LENGTH


def validate_dimension(types: DataFrame) -> DataFrame:
    """Return ``types`` unchanged, or raise ``ValueError`` if it violates a dimension constraint."""
    violation = (
        types.groupBy("id")
        .agg(F.count("*").alias("rows"), F.max(_rejection_reason("id")).alias("rule"))
        .select(
            "id",
            F.coalesce("rule", F.when(F.col("rows") > 1, "repeated_id")).alias("rule"),
        )
        .dropna(subset="rule")
        .first()
    )
    if violation:
        raise ValueError(
            f"agent type {violation['id']} is not allowed: {violation['rule']}"
        )
    return types


def get_accepted_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that satisfy the dimension's constraints."""
    return updates.filter(_rejection_reason("type_id").isNull())


def get_rejected_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates that violate a constraint, with the rejection ``reason``."""
    return (
        updates.withColumn("reason", _rejection_reason("type_id"))
        .dropna(subset="reason")
        .distinct()
    )


def get_latest_names(updates: DataFrame) -> DataFrame:
    """Return ``id`` and ``type_name`` from the latest accepted update for each id."""
    return (
        get_accepted_updates(updates)
        .groupBy(F.col("type_id").alias("id"))
        .agg(
            F.max_by("type_name", F.struct("applied_ts", "update_id")).alias(
                "type_name"
            )
        )
    )


def diff_dimension(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``after`` with each id's ``old_name`` and ``status``: inserted, renamed or unchanged."""
    status = (
        F.when(F.isnull("old_name"), "inserted")
        .when(F.col("old_name") != F.col("type_name"), "renamed")
        .otherwise("unchanged")
    )
    old_names = before.select("id", F.col("type_name").alias("old_name"))
    return after.join(old_names, "id", "left").withColumn("status", status)


def build_name_history(types: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 name history over ``[valid_from, valid_to)``; null means unbounded."""
    renames = (
        get_accepted_updates(updates)
        .groupBy("type_id", F.col("applied_ts").alias("valid_from"))
        .agg(F.max_by("type_name", "update_id").alias("type_name"))
    )
    initial_names = types.select(F.col("id").alias("type_id"), "type_name")
    version_window = Window.partitionBy("type_id").orderBy(
        F.asc_nulls_first("valid_from")
    )
    return (
        renames.unionByName(initial_names, allowMissingColumns=True)
        .withColumn("previous_name", F.lag("type_name").over(version_window))
        .filter(~F.equal_null("type_name", "previous_name"))
        .select(
            "type_id",
            F.row_number().over(version_window).alias("version_no"),
            "type_name",
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def join_name_as_of_event(events: DataFrame, name_history: DataFrame) -> DataFrame:
    """Join each event to the name version valid at its event time, dropping unmatched events."""
    event_ts = F.col("event_ts")
    return skew_safe_join(events, name_history, "type_id").filter(
        (F.isnull("valid_from") | (event_ts >= F.col("valid_from")))
        & (F.isnull("valid_to") | (event_ts < F.col("valid_to")))
    )


def with_request_counts(name_history: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the number of requests served while each name version was valid."""
    join_keys = ["type_id", "version_no"]
    counts = join_name_as_of_event(requests, name_history).groupBy(*join_keys).count()
    return name_history.join(counts, join_keys, "left").select(
        *name_history.columns, F.zeroifnull("count").alias("request_count")
    )


def _rejection_reason(id_column: str) -> Column:
    return (
        F.when(F.isnull(id_column), "null_id")
        .when(F.isnull("type_name"), "null_name")
        .when(F.length("type_name") > MAX_NAME_LENGTH, "name_too_long")
    )
