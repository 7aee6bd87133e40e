"""Input schemas and defaults shared by all jobs."""

from typing import NamedTuple


class MetricPair(NamedTuple):
    """The integer fields used for the average and the median. Averaged values must be positive."""

    averaged: str
    median: str

    @property
    def metrics(self) -> tuple[str, str]:
        """The output column names of the two metrics."""
        return f"avg_{self.averaged}", f"median_{self.median}"


LATENCY_AND_CALLS = MetricPair("latency_ms", "tool_calls_count")

MESSAGE_SCHEMA = "partition_no bigint, offset_no bigint, broker_ts timestamp, msg_key string, msg_value string"
DELIVERED_MESSAGE_SCHEMA = (
    f"{MESSAGE_SCHEMA}, delivery_no bigint, delivered_ts timestamp"
)
REQUEST_SCHEMA = (
    "type_id bigint, event_ts timestamp, latency_ms int, tool_calls_count int, "
    "output_tokens int, cost_milli int, received_ts timestamp"
)
AGENT_TYPES = "id bigint, type_name string"
TYPE_UPDATE_SCHEMA = (
    "update_id bigint, applied_ts timestamp, type_id bigint, type_name string"
)
DASHBOARD_VIEW_SCHEMA = (
    "view_id bigint, last_n int, show_list string, hidden_names array<string>"
)

# The unique key of a message within a topic, and the sort key for arrival order.
MESSAGE_KEY = ("partition_no", "offset_no")
ARRIVAL_ORDER = ("broker_ts", "partition_no", "offset_no")
ARRIVAL_FIELD = (
    "arrival struct<broker_ts: timestamp, partition_no: bigint, offset_no: bigint>"
)

EVENT_COLUMNS = ("type_id", "event_ts", *LATENCY_AND_CALLS)
METRIC_COLUMNS = LATENCY_AND_CALLS.metrics
WINDOW_KEY = ("window_start", "type_id")

WATERMARK_DELAY_SECONDS = 90
IDLE_SECONDS = 5
TOPIC_PARTITIONS = 24
HISTORY_SIZE = 5000
CONSOLE_ROWS = 10_000
RECENT_LABELS = 30
MAX_NAME_LENGTH = 100
SLOW_THRESHOLD_MS = 12_000
