"""Common inputs for the named queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from fleetgauge.operators.decoding import parse_metric_records
from fleetgauge.operators.validation import (
    filter_registered,
    filter_valid,
    parse_valid_events,
)
from fleetgauge.sources.dataset import Dataset

# Default cutoff between historical and new data, used for holdout scoring and incremental loads.
NEW_DATA_FROM = datetime(2025, 10, 26, tzinfo=UTC)


class Telemetry(Dataset):
    """A dataset with accessors for its parsed and validated tables."""

    def types(self) -> DataFrame:
        """Return the agent type dimension."""
        return self.read("agent_types")

    def valid_requests(self) -> DataFrame:
        """Return valid collected requests, including those of unregistered types."""
        return filter_valid(self.read("agent_requests"))

    def requests(self) -> DataFrame:
        """Return valid collected requests for registered types only."""
        return filter_registered(self.valid_requests(), self.types())

    def events(self) -> DataFrame:
        """Return valid events from the event topic, including those of unregistered types."""
        return parse_valid_events(self.read("event_messages"))

    def records(self) -> DataFrame:
        """Return parsed records from the metrics topic, skipping malformed messages."""
        return parse_metric_records(self.read("metric_messages"))
