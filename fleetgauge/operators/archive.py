"""Archive each message of the event topic exactly once, as a typed event or as a dead letter.

Both are stored in one table, partitioned by outcome and date. A batch is therefore written in one
pass, and a recovered dead letter becomes an event in a single commit.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.instants import utc_date
from fleetgauge.operators.joins import skew_safe_join
from fleetgauge.operators.validation import REJECTION_REASONS, validate_messages
from fleetgauge.schemas import MESSAGE_KEY, MESSAGE_SCHEMA
from fleetgauge.sources.stored import Delivery, RewritableTable
from fleetgauge.sources.workspace import staging_area

TARGET_FILE_BYTES = 128 * 1024 * 1024

_ARCHIVED = "archived"
_MESSAGE_COLUMNS = (*MESSAGE_KEY, "broker_ts", "msg_key", "msg_value")
_EVENT_COLUMNS = ("type_id", "type_name", "event_ts", "latency_ms", "tool_calls_count")
_SCHEMA = (
    f"{MESSAGE_SCHEMA}, type_id bigint, type_name string, event_ts timestamp, latency_ms int, "
    "tool_calls_count int, first_reason string, outcome string, event_date date, lot bigint"
)


class EventArchive:
    """Event table whose ``outcome`` is ``archived`` or the rejection reason. Dead letters use the arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = RewritableTable(
            spark, path, _SCHEMA, ["outcome", "event_date", "lot"]
        )

    def add(
        self,
        messages: DataFrame,
        types: DataFrame,
        batch: Delivery | None = None,
        lot: Column | int = 0,
    ) -> None:
        """Validate and append messages without a shuffle. Each ``lot`` is written to separate files."""
        validated = validate_messages(messages, types).withColumn(
            "first_reason", F.col("reason")
        )
        self.table.append(_to_archive_rows(validated, lot), batch)

    def events(self) -> DataFrame:
        """Return the typed events with their type names."""
        return self._archived().select(*MESSAGE_KEY, "event_date", *_EVENT_COLUMNS)

    def dead_letters(self) -> DataFrame:
        """Return the raw rejected messages with their rejection ``reason``."""
        return self._rejected().select(
            *_MESSAGE_COLUMNS, F.col("outcome").alias("reason")
        )

    def once_rejected(self) -> DataFrame:
        """Return initially rejected messages with their original ``reason`` and current ``status``."""
        status = F.when(F.col("outcome") == _ARCHIVED, "recovered").otherwise(
            "still_rejected"
        )
        status_columns = F.col("first_reason").alias("reason"), status.alias("status")
        initially_rejected = self.table.read().dropna(subset="first_reason")
        return initially_rejected.select(*MESSAGE_KEY, *status_columns, *_EVENT_COLUMNS)

    def inventory(self) -> DataFrame:
        """Return the total ``rows``, ``latency_sum_ms``, ``files`` and ``bytes`` per ``event_date``."""
        by_file = self._archived().groupBy(
            "event_date", "_metadata.file_path", "_metadata.file_size"
        )
        return (
            by_file.agg(
                F.count("*").alias("rows"), F.sum("latency_ms").alias("latency_sum_ms")
            )
            .groupBy("event_date")
            .agg(
                *(F.sum(name).alias(name) for name in ("rows", "latency_sum_ms")),
                F.count("*").alias("files"),
                F.sum("file_size").alias("bytes"),
            )
        )

    def redrive(self, types: DataFrame) -> None:
        """Revalidate the dead letters and archive those that pass. This is a no-op if none pass."""
        rejected = self._rejected().select(*_MESSAGE_COLUMNS, "first_reason")
        validated = validate_messages(rejected, types)
        if not validated.filter(F.isnull("reason")).isEmpty():
            self.table.rewrite(
                (f"outcome={reason}" for reason in REJECTION_REASONS),
                _to_archive_rows(validated),
            )

    def maintain(
        self, cutoff_date: date, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Expire events before ``cutoff_date`` and compact date partitions that have too many files.

        Both happen in one atomic commit, so an interrupted run changes nothing. Reruns are idempotent.
        """
        is_expired = F.col("event_date") < F.lit(cutoff_date)
        target_files = F.col("wanted")
        target_files_expr = F.when(is_expired, 0).otherwise(
            F.ceil(F.col("bytes") / target_bytes)
        )
        with staging_area(self.table.spark) as stage:
            plan = stage(
                self.inventory()
                .withColumn("wanted", target_files_expr)
                .filter(F.col("files") > target_files)
                .withColumn(
                    "first_file",
                    F.sum(target_files).over(Window.orderBy("event_date"))
                    - target_files,
                )
                .select("event_date", "wanted", "first_file")
            )
            if not (plan_rows := plan.collect()):
                return
            dates_to_compact = [row.event_date for row in plan_rows if row.wanted]
            events = skew_safe_join(
                self._archived().filter(F.col("event_date").isin(dates_to_compact)),
                plan,
                "event_date",
            )
            file_index = F.col("first_file") + F.pmod(
                F.xxhash64(*MESSAGE_KEY), target_files
            )
            self.table.rewrite(
                (
                    f"outcome={_ARCHIVED}/event_date={row.event_date}"
                    for row in plan_rows
                ),
                events.repartitionById(
                    max(sum(row.wanted for row in plan_rows), 1), file_index.cast("int")
                )
                .drop("wanted", "first_file")
                .withColumn("lot", F.lit(0).cast("bigint")),
            )

    def _archived(self) -> DataFrame:
        return self.table.read().filter(F.col("outcome") == _ARCHIVED)

    def _rejected(self) -> DataFrame:
        return self.table.read().filter(F.col("outcome") != _ARCHIVED)


def _to_archive_rows(validated: DataFrame, lot: Column | int = 0) -> DataFrame:
    """Project to the archive schema, nulling events' raw key and value and dead letters' parsed fields."""
    is_valid = F.isnull("reason")
    return validated.select(
        *MESSAGE_KEY,
        "broker_ts",
        *(
            F.when(~is_valid, F.col(name)).alias(name)
            for name in ("msg_key", "msg_value")
        ),
        *(F.when(is_valid, F.col(name)).alias(name) for name in _EVENT_COLUMNS),
        "first_reason",
        F.coalesce("reason", F.lit(_ARCHIVED)).alias("outcome"),
        utc_date(
            F.when(is_valid, F.col("event_ts")).otherwise(F.col("broker_ts"))
        ).alias("event_date"),
        F.lit(lot).cast("bigint").alias("lot"),
    )
