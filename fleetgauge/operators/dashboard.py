"""Dashboard views of metric records.

A record has ``time_label``, ``type_name``, both metrics and a sortable ``arrival``. Labels have no
date and are compared as strings, so there are at most 1,440 of them. Type names must match exactly.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import parse_qs, urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.instants import MINUTE, period_index
from fleetgauge.operators.decoding import parse_metric_records
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.operators.scans import with_global_row_number
from fleetgauge.schemas import HISTORY_SIZE, METRIC_COLUMNS, RECENT_LABELS
from fleetgauge.sources.workspace import checkpointed, staged

POINT_KEY = ("type_name", "time_label")


@dataclass(frozen=True)
class View:
    """Dashboard filters. ``last_n <= 0`` keeps all labels and ``shown=None`` allows all type names."""

    last_n: int = RECENT_LABELS
    shown: Collection[str] | None = None
    hidden: Collection[str] = ()

    @classmethod
    def from_link(cls, url: str) -> "View":
        """Parse a shared URL such as ``?window=15&show=Ticket%20router,Stock%20counter``."""
        query_params = parse_qs(urlsplit(url).query, keep_blank_values=True)
        window_match = re.match(r"\s*[+-]?[0-9]+", query_params.get("window", [""])[0])
        shown = None
        if "show" in query_params:
            shown = frozenset(
                name.strip(" ") for name in query_params["show"][0].split(",")
            )
        return cls(int(window_match.group()) if window_match else RECENT_LABELS, shown)

    def apply(self, records: DataFrame) -> DataFrame:
        """Return the visible records. The last labels are selected before filtering by type name.

        ``records`` is scanned twice, so this is best suited to a materialized history.
        """
        return filter_top_values(records, "time_label", self.last_n).filter(
            self._shows_name()
        )

    def apply_in_one_pass(self, records: DataFrame) -> DataFrame:
        """Like ``apply``, but scan an expensive input once. Hidden records stage only their label."""
        if self.last_n <= 0:
            return self.apply(records)
        visible_record = F.when(self._shows_name(), F.struct("*")).alias("shown")
        staged_records = staged(records.select("time_label", visible_record))
        recent = filter_top_values(staged_records, "time_label", self.last_n)
        return recent.dropna(subset="shown").select("shown.*")

    def _shows_name(self) -> Column:
        name = F.col("type_name")
        is_visible = ~name.isin(
            [hidden for hidden in self.hidden if hidden is not None]
        )
        return (
            is_visible
            if self.shown is None
            else is_visible & name.isin(list(self.shown))
        )


def filter_top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """Keep rows with one of the ``n`` largest distinct values of ``column``, or all rows if ``n <= 0``."""
    if n <= 0:
        return df
    top_values = df.select(column).distinct().orderBy(F.desc(column)).limit(n)
    return skew_safe_join(df, top_values, column, "left_semi")


def last_per_group(
    records: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = METRIC_COLUMNS,
    extra: Sequence[Column] = (),
    order: Column | str = "arrival",
) -> DataFrame:
    """Return ``columns`` from the latest record in each group, plus the ``extra`` aggregates.

    Map-side partial aggregation avoids shuffling all rows of a hot key to one task.
    """
    latest = F.max_by(F.struct(*columns), order).alias("last")
    grouped = records.groupBy(*keys).agg(latest, *extra)
    return grouped.select(
        ["last.*" if name == "last" else name for name in grouped.columns]
    )


def get_latest_records(records: DataFrame, limit: int = HISTORY_SIZE) -> DataFrame:
    """Return the latest ``limit`` records by arrival, merging the top N of each partition."""
    return records.orderBy(F.desc("arrival")).limit(limit)


def messages_per_minute(messages: DataFrame, num_minutes: int) -> DataFrame:
    """Return the ``minute`` index and message ``count`` of the last ``num_minutes`` non-empty minutes."""
    minute_counts = messages.groupBy(
        period_index("broker_ts", MINUTE).alias("minute")
    ).count()
    return minute_counts.orderBy(F.desc("minute")).limit(num_minutes)


def recent_history(messages: DataFrame, limit: int = HISTORY_SIZE) -> DataFrame:
    """Return a snapshot of the latest ``limit`` well-formed records of the metrics topic.

    Arrival counts locate a tail of at least twice that many messages without reading payloads. Only
    that tail is decoded, with a fallback to the whole topic if it has too few well-formed records.
    """
    min_tail_size = 2 * limit
    tail_minute = (
        messages_per_minute(messages, min_tail_size)
        .withColumn("covered", F.sum("count").over(Window.orderBy(F.desc("minute"))))
        .agg(F.max(F.when(F.col("covered") >= min_tail_size, F.col("minute"))))
        .first()[0]
    )
    if tail_minute is not None:
        tail_start = F.timestamp_seconds(F.lit(tail_minute * MINUTE))
        tail = messages.filter(F.col("broker_ts") >= tail_start)
        history = checkpointed(get_latest_records(parse_metric_records(tail), limit))
        if history.count() == limit:
            return history
    return checkpointed(get_latest_records(parse_metric_records(messages), limit))


def type_names(records: DataFrame) -> DataFrame:
    """Return record counts per type name, numbered in UTF-16 code unit order to match browser sorting."""
    name_counts = records.groupBy("type_name").agg(F.count("*").alias("record_count"))
    numbered = with_global_row_number(name_counts, [F.encode("type_name", "UTF-16BE")])
    return numbered.select("type_name", "sort_no", "record_count")


def time_axis(records: DataFrame) -> DataFrame:
    """Return record and distinct type counts per label, numbered in lexicographic order."""
    label_counts = records.groupBy("time_label").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("type_name").alias("type_count"),
    )
    sort_no = F.row_number().over(Window.orderBy("time_label"))
    return label_counts.select(
        "time_label", sort_no.alias("sort_no"), "record_count", "type_count"
    )


def latest_values(
    records: DataFrame, metrics: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Return the latest record by arrival for each type name, even if it replays an older window."""
    return last_per_group(records, ["type_name"], ["time_label", *metrics])


def dictionary_order() -> list[Column]:
    """Return the sort keys of the latest-values table: Unicode root collation, then code points."""
    return [F.collate("type_name", "UNICODE"), F.col("type_name")]


def align_points(points: DataFrame) -> DataFrame:
    """Build a ``points`` array per type name over all labels, filling missing values with nulls.

    The input must have one row per type name and label, and is scanned twice.
    """
    value_fields = [field for field in points.schema if field.name not in POINT_KEY]

    def make_null_point(label: Column) -> Column:
        nulls = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in value_fields
        )
        return F.struct(label.alias("time_label"), *nulls)

    all_labels = points.agg(F.collect_set("time_label")).scalar()
    observed_points = F.collect_list(
        F.struct("time_label", *(field.name for field in value_fields))
    )
    null_points = F.transform("missing_labels", make_null_point)
    return (
        points.groupBy("type_name")
        .agg(observed_points.alias("points"))
        .withColumn("missing_labels", F.array_except(all_labels, "points.time_label"))
        .select(
            "type_name", F.sort_array(F.concat("points", null_points)).alias("points")
        )
    )


def chart_series(records: DataFrame) -> DataFrame:
    """Return both metrics per type name as arrays aligned to the shared time axis."""
    return align_points(checkpointed(last_per_group(records, POINT_KEY))).select(
        "type_name",
        F.col("points.time_label").alias("time_labels"),
        F.col("points.avg_latency_ms").alias("latency_series"),
        F.col("points.median_tool_calls_count").alias("tool_calls_series"),
    )


def pivot_by_name(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per label and metric, with one column per ``{type name: column name}`` entry."""
    names = list(columns)
    return (
        last_per_group(View(last_n=0, shown=names).apply(records), POINT_KEY)
        .unpivot(list(POINT_KEY), list(METRIC_COLUMNS), "metric", "value")
        .groupBy("time_label", "metric")
        .pivot("type_name", names)
        .agg(F.first("value"))
        .toDF("time_label", "metric", *columns.values())
    )


def build_refresh(history: DataFrame, view: View) -> DataFrame:
    """Build the data for one dashboard refresh from a history snapshot.

    The result has one row per visible type name and label. ``is_latest`` flags the rows of the
    latest-values table, and every row includes the visible and total record counts.
    """
    visible_records = view.apply(history)
    last_arrival = F.max("arrival").over(Window.partitionBy("type_name"))
    points = checkpointed(
        last_per_group(
            visible_records,
            POINT_KEY,
            [*METRIC_COLUMNS, "arrival"],
            [F.count("*").alias("records")],
        )
        .withColumn("is_latest", F.col("arrival") == last_arrival)
        .drop("arrival")
    )
    return (
        align_points(points)
        .select("type_name", F.inline("points"))
        .select(
            *POINT_KEY,
            *METRIC_COLUMNS,
            F.coalesce("is_latest", F.lit(False)).alias("is_latest"),
            points.agg(F.sum("records")).scalar().alias("shown_records"),
            history.agg(F.count("*")).scalar().alias("total_records"),
        )
    )
