"""Batch analysis of watermark behavior on recorded traffic.

A streaming job closes a one-minute window once it sees an event time at least the watermark delay
past the window's end, and drops any later arrivals for that window. Reproducing this does not
require a global sort by arrival time: a window closes at the earliest arrival of any row that can
close it. That takes one aggregation to a row per minute, followed by a join.

All functions expect valid rows of every type, since unregistered types also advance the watermark.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.instants import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    period_index,
    seconds_between,
)
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.operators.metrics import compute_window_metrics, with_window
from fleetgauge.operators.quantiles import quantile, with_cumulative_counts
from fleetgauge.operators.scans import (
    MAX,
    MIN,
    with_running_aggregate,
    with_sort_position,
)
from fleetgauge.schemas import WATERMARK_DELAY_SECONDS, WINDOW_KEY
from fleetgauge.sources.workspace import Store, staged

# Upper bounds, in seconds, of the expected arrival delay bands.
DELAY_BANDS = (3, 20, 90)


def is_window_closed(
    watermark: Column, event_ts: Column | str, minutes: int = 1
) -> Column:
    """Return whether ``watermark`` is at or past the end of the window containing ``event_ts``."""
    return period_index(watermark, minutes * MINUTE) > period_index(
        event_ts, minutes * MINUTE
    )


def compute_close_times(
    requests: DataFrame, watermarks: Mapping[str, Column]
) -> DataFrame:
    """Compute the ``received_ts`` at which each watermark closes each non-empty minute window.

    ``watermarks`` maps output column names to per-row watermark expressions. The close time is null
    for windows that are still open.
    """
    watermark_minutes = {
        name: floor_time(watermark, MINUTE) for name, watermark in watermarks.items()
    }
    arrivals = (
        with_window(requests)
        .groupBy(
            "window_start",
            *(minute.alias(name) for name, minute in watermark_minutes.items()),
        )
        .agg(F.min("received_ts").alias("first_ts"))
    )
    # Each group of arrivals belongs to its own window and closes an earlier one per watermark.
    windows_by_role = F.map_from_arrays(
        F.lit(["member", *watermarks]),
        F.array("window_start", *(add_seconds(name, -MINUTE) for name in watermarks)),
    )
    role = F.col("role")
    timeline = (
        arrivals.select(
            F.explode(windows_by_role).alias("role", "window_start"), "first_ts"
        )
        .groupBy("window_start")
        .agg(
            F.bool_or(role == "member").alias("has_requests"),
            *(
                F.min(F.when(role == name, F.col("first_ts"))).alias(name)
                for name in watermarks
            ),
        )
    )
    # A watermark that closes a window also closes all earlier windows.
    close_times = with_running_aggregate(
        timeline,
        MIN,
        {name: name for name in watermarks},
        order=[F.desc("window_start")],
        block=-period_index("window_start", DAY),
    )
    return close_times.filter("has_requests").drop("has_requests")


def with_close_times(
    requests: DataFrame, watermarks: Mapping[str, Column]
) -> DataFrame:
    """Add ``window_start`` and its close times from :func:`compute_close_times` to each request."""
    return skew_safe_join(
        with_window(requests),
        staged(compute_close_times(requests, watermarks)),
        "window_start",
    )


def with_lateness(
    requests: DataFrame, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Add ``window_start``, the window's ``closed_ts`` and an ``is_late`` flag to each request."""
    annotated = with_close_times(
        requests, {"closed_ts": add_seconds("event_ts", -bound_seconds)}
    )
    return annotated.withColumn("is_late", _arrived_after("closed_ts"))


def compute_on_time_metrics(
    requests: DataFrame, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Compute the minute metrics a stream would emit: closed windows only, without late requests."""
    annotated = with_lateness(requests, bound_seconds)
    return compute_window_metrics(
        annotated.filter(F.col("received_ts") <= F.col("closed_ts"))
    )


def compute_window_close_delays(
    requests: DataFrame, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Compute each minute window's close time, delay from end to close, and late request count."""
    return (
        with_lateness(requests, bound_seconds)
        .groupBy("window_start", "closed_ts")
        .agg(
            F.count("*").alias("event_count"), F.count_if("is_late").alias("late_count")
        )
        .select(
            "window_start",
            "event_count",
            "closed_ts",
            seconds_between(add_seconds("window_start", MINUTE), "closed_ts").alias(
                "wait_seconds"
            ),
            "late_count",
        )
    )


def compute_late_data_impact(
    requests: DataFrame, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Compute metrics with and without late requests for each window that has any."""
    is_on_time = ~F.col("is_late")
    histogram = (
        with_lateness(requests, bound_seconds)
        .groupBy(*WINDOW_KEY, F.col("tool_calls_count").alias("value"))
        .agg(
            F.count("*").alias("n"),
            F.sum("latency_ms").alias("total"),
            F.count_if(is_on_time).alias("on_time"),
            F.sum(F.when(is_on_time, F.col("latency_ms"))).alias("on_time_total"),
        )
    )
    return (
        with_cumulative_counts(histogram, WINDOW_KEY, ("n", "on_time"))
        .filter(F.col("n_in_group") > F.col("on_time_in_group"))
        .groupBy(*WINDOW_KEY)
        .agg(
            (F.sum("n") - F.sum("on_time")).alias("late_count"),
            F.sum("on_time").alias("on_time_count"),
            (F.sum("total") / F.sum("n")).alias("full_mean_ms"),
            quantile(0.5).alias("full_median_calls"),
            F.try_divide(F.sum("on_time_total"), F.sum("on_time")).alias(
                "on_time_mean_ms"
            ),
            quantile(0.5, "on_time").alias("on_time_median_calls"),
        )
    )


def sweep_watermark_bounds(requests: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Count the requests each candidate watermark delay would drop, using two scans in total."""
    watermarks = {f"bound_{bound}": add_seconds("event_ts", -bound) for bound in bounds}
    window_counts = (
        with_close_times(requests, watermarks)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.count("*").alias("n"),
            *(F.count_if(_arrived_after(name)).alias(name) for name in watermarks),
        )
    )

    def summarize_bound(bound: int) -> Column:
        late_count = F.col(f"bound_{bound}")
        return F.struct(
            F.lit(bound).alias("bound_seconds"),
            F.zeroifnull(F.sum(late_count)).alias("late_count"),
            (F.sum(late_count) / F.sum("n")).alias("late_share"),
            F.count_if(late_count > 0).alias("affected_windows"),
        )

    outcomes = window_counts.agg(
        F.array(*map(summarize_bound, bounds)).alias("outcomes")
    )
    return outcomes.select(F.inline("outcomes"))


def count_clock_skew_drops(
    requests: DataFrame, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Count, per arrival hour, the drops that capping event time at arrival time would prevent."""
    watermarks = {
        "closed_ts": add_seconds("event_ts", -bound_seconds),
        "capped_closed_ts": add_seconds(
            F.least("event_ts", "received_ts"), -bound_seconds
        ),
    }
    is_late = _arrived_after("closed_ts")
    return (
        with_close_times(requests, watermarks)
        .groupBy(floor_time("received_ts", HOUR).alias("hour_start"))
        .agg(
            F.count_if(F.col("event_ts") > F.col("received_ts")).alias("ahead_count"),
            F.count_if(is_late).alias("late_count"),
            F.count_if(is_late & ~_arrived_after("capped_closed_ts")).alias(
                "avoidable_count"
            ),
        )
    )


def find_late_requests(
    requests: DataFrame, bound_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return late requests with the ``watermark_ts`` in effect when each one arrived.

    Rows with the same arrival time must not affect each other. Breaking ties by ascending event
    time ensures this, since an event can only be made late by a newer one.
    """
    return find_late_events_in_order(
        requests, ["received_ts", "event_ts"], bound_seconds
    )


def find_late_events_in_order(
    events: DataFrame,
    order: Sequence[str],
    bound_seconds: int = WATERMARK_DELAY_SECONDS,
    prior_max_event_ts: Column | None = None,
    materialize: Store = staged,
) -> DataFrame:
    """Return late events and their ``watermark_ts``, advancing the watermark after every event.

    ``order`` must start with the arrival time column. ``prior_max_event_ts`` is the maximum event
    time seen before any of ``events``. Most rows are never shuffled: a summary per arrival second
    identifies those that may be late, or may advance the watermark in a second with such rows.
    """
    arrivals = events.withColumn("second", F.unix_seconds(order[0]))
    per_second_stats = with_running_aggregate(
        materialize(
            arrivals.groupBy("second").agg(
                F.max("event_ts").alias("newest"), F.min("event_ts").alias("oldest")
            )
        ),
        MAX,
        {"before_second": "newest"},
        order=["second"],
        block=F.floor(F.col("second") / DAY),
        include_own_row=False,
    )
    if prior_max_event_ts is not None:
        per_second_stats = per_second_stats.withColumn(
            "before_second", F.greatest("before_second", prior_max_event_ts)
        )

    def compute_watermark(event_ts_col: str) -> Column:
        return add_seconds(F.greatest("before_second", event_ts_col), -bound_seconds)

    candidate_seconds = materialize(
        per_second_stats.filter(
            is_window_closed(compute_watermark("newest"), "oldest")
        ).drop("oldest")
    )
    may_be_late = is_window_closed(compute_watermark("newest"), "event_ts")
    may_advance_watermark = F.isnull("before_second") | (
        F.col("event_ts") > F.col("before_second")
    )
    candidates = skew_safe_join(arrivals, candidate_seconds, "second").filter(
        may_be_late | may_advance_watermark
    )
    running_max = with_running_aggregate(
        with_sort_position(
            candidates.select(*events.columns, "before_second"), order, materialize
        ),
        MAX,
        {"before_row": "event_ts"},
        order=["place"],
        block=F.col("slice_no"),
        include_own_row=False,
    )
    annotated = running_max.select(
        *events.columns, compute_watermark("before_row").alias("watermark_ts")
    )
    return annotated.filter(is_window_closed(F.col("watermark_ts"), "event_ts"))


def count_by_delay_band(
    requests: DataFrame, upper_bounds: Sequence[int] = DELAY_BANDS
) -> DataFrame:
    """Count requests per type and delay band, where delay is arrival time minus event time."""
    delay = seconds_between("event_ts", "received_ts")
    band = F.when(delay < 0, "ahead")
    for bound in upper_bounds:
        band = band.when(delay <= bound, f"within_{bound}s")
    request_count = F.col("request_count")
    return (
        requests.groupBy(
            "type_id", band.otherwise(f"over_{upper_bounds[-1]}s").alias("band")
        )
        .agg(
            F.count("*").alias("request_count"), F.max(delay).alias("max_delay_seconds")
        )
        .withColumn(
            "share",
            request_count / F.sum(request_count).over(Window.partitionBy("type_id")),
        )
        .select("type_id", "band", "request_count", "share", "max_delay_seconds")
    )


def _arrived_after(closed_ts_col: str) -> Column:
    return F.coalesce(F.col("received_ts") > F.col(closed_ts_col), F.lit(False))
