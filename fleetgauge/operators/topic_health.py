"""Data quality audits for the event topic: ingestion loss, producer issues and partition health."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions import event_format, strict_json
from fleetgauge.functions.instants import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    period_index,
    utc_date,
)
from fleetgauge.operators.decoding import parse_well_formed_events, with_event_fields
from fleetgauge.operators.joins import skew_safe_join, prefilter_by_keys
from fleetgauge.operators.metrics import with_window
from fleetgauge.operators.scans import ScanAggregate, with_running_aggregate
from fleetgauge.operators.validation import (
    is_malformed,
    validate_messages,
    filter_unregistered,
)
from fleetgauge.schemas import ARRIVAL_ORDER, IDLE_SECONDS
from fleetgauge.sources.workspace import staged

# 2^14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14
# A block spans 2^16 offsets. Offsets are unique within a partition, so this bounds its row count.
_BLOCK_BITS = 16


def compute_ingest_funnel(messages: DataFrame, types: DataFrame) -> DataFrame:
    """Count malformed, invalid, unknown-type and accepted messages per arrival hour."""
    reason = F.col("reason")
    return (
        validate_messages(messages, types)
        .groupBy(_arrival_hour())
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(reason == "malformed").alias("malformed_count"),
            F.count_if(reason.isin("invalid_type", "invalid_latency")).alias(
                "invalid_count"
            ),
            F.count_if(reason == "unknown_type").alias("unknown_count"),
            F.count_if(reason.isNull()).alias("kept_count"),
        )
    )


def summarize_unknown_types(events: DataFrame, types: DataFrame) -> DataFrame:
    """Return the event count, time range and number of lost minute windows per unregistered id."""
    return (
        with_window(filter_unregistered(events, types))
        .groupBy("type_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
            F.count_distinct("window_start").alias("lost_windows"),
        )
    )


def find_duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Return each well-formed duplicate payload with the partition and offset of its first copy.

    Counting 64-bit payload hashes narrows the input to a few candidates. Only those are compared
    by full text, and only confirmed duplicates are parsed.
    """
    hashed = messages.dropna(subset="msg_value").withColumn(
        "hash", F.xxhash64("msg_value")
    )
    duplicate_hashes = staged(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    duplicates = (
        prefilter_by_keys(hashed, duplicate_hashes)
        .groupBy("hash", "msg_value")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*ARRIVAL_ORDER)).alias("first"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .filter(F.col("copies") > 1)
    )
    return parse_well_formed_events(duplicates).select(
        "first.partition_no",
        "first.offset_no",
        "type_id",
        "copies",
        F.col("first.broker_ts").alias("first_broker_ts"),
        "last_broker_ts",
    )


def summarize_partition_health(messages: DataFrame) -> DataFrame:
    """Return each partition's share of messages, missing offset count and key statistics."""
    key, count = F.col("msg_key"), F.col("n")
    has_wrong_key = ~is_malformed() & (key != F.col("type_id").cast("string"))
    key_stats = (
        with_event_fields(messages)
        .groupBy("partition_no", "msg_key")
        .agg(
            F.count("*").alias("n"),
            F.count_if(has_wrong_key).alias("wrong"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
        )
    )
    offset_span = F.max("last_offset") - F.min("first_offset")
    partition_stats = key_stats.groupBy("partition_no").agg(
        F.sum(count).alias("message_count"),
        (offset_span - F.sum(count) + 1).alias("missing_offsets"),
        F.sum(F.when(key.isNull(), count).otherwise(0)).alias("null_keys"),
        F.sum("wrong").alias("wrong_keys"),
        F.min_by(key, F.when(key.isNotNull(), F.struct(-count, key))).alias("top_key"),
    )
    share = F.col("message_count") / messages.agg(F.count("*")).scalar()
    return partition_stats.select(
        "partition_no",
        "message_count",
        share.alias("share"),
        "missing_offsets",
        "null_keys",
        "wrong_keys",
        "top_key",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return missing offset ranges per partition, with the broker timestamps on either side.

    Offsets are compared within fixed blocks, so a hot partition is spread over many tasks. A second
    step finds gaps between blocks by comparing only their first and last messages.
    """
    block_window = Window.partitionBy("partition_no", "block").orderBy("offset_no")
    offsets = messages.select(
        *ARRIVAL_ORDER, F.shiftright("offset_no", _BLOCK_BITS).alias("block")
    )
    intra_block_pairs = offsets.select(
        "partition_no",
        F.lag("offset_no").over(block_window).alias("before_offset"),
        F.lag("broker_ts").over(block_window).alias("before_ts"),
        F.col("offset_no").alias("after_offset"),
        F.col("broker_ts").alias("after_ts"),
    )
    partition_window = Window.partitionBy("partition_no").orderBy("block")
    inter_block_pairs = (
        offsets.groupBy("partition_no", "block")
        .agg(
            F.lag(F.max("offset_no")).over(partition_window).alias("before_offset"),
            F.lag(F.max_by("broker_ts", "offset_no"))
            .over(partition_window)
            .alias("before_ts"),
            F.min("offset_no").alias("after_offset"),
            F.min_by("broker_ts", "offset_no").alias("after_ts"),
        )
        .drop("block")
    )
    before_offset = F.col("before_offset")
    after_offset = F.col("after_offset")
    return (
        intra_block_pairs.unionByName(inter_block_pairs)
        .filter(after_offset - before_offset > 1)
        .select(
            "partition_no",
            (before_offset + 1).alias("first_missing"),
            (after_offset - 1).alias("last_missing"),
            "before_ts",
            "after_ts",
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count payloads by day, top-level field name and JSON type."""
    payload = F.col("msg_value")
    standard_fields = F.array(
        *(
            F.struct(F.lit(name).alias("name"), F.lit(json_type).alias("kind"))
            for name, json_type in event_format.standard_fields().items()
        )
    )
    is_standard = F.col("standard")
    schema_counts = (
        messages.withColumn("standard", event_format.has_standard_layout(payload))
        .groupBy(
            utc_date("broker_ts").alias("broker_date"),
            is_standard,
            F.when(~is_standard, strict_json.member_kinds(payload)).alias("fields"),
        )
        .count()
    )
    fields = F.when(is_standard, standard_fields).otherwise(F.col("fields"))
    return (
        schema_counts.select(
            "broker_date", "count", F.inline(fields).alias("field_name", "json_kind")
        )
        .groupBy("broker_date", "field_name", "json_kind")
        .agg(F.sum("count").alias("message_count"))
    )


def estimate_distinct_payloads(messages: DataFrame) -> DataFrame:
    """Count messages per hour and estimate hourly and cumulative distinct payloads (HyperLogLog)."""
    hourly_sketches = (
        messages.dropna(subset="msg_value")
        .select(_arrival_hour(), F.xxhash64("msg_value").alias("hash"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_agg("hash", _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketches = with_running_aggregate(
        staged(hourly_sketches),
        ScanAggregate(F.hll_union_agg, F.hll_union),
        {"sketch_so_far": "sketch"},
        order=["hour_start"],
        block=period_index("hour_start", DAY),
    )
    return cumulative_sketches.select(
        "hour_start",
        "message_count",
        F.least(F.hll_sketch_estimate("sketch"), "message_count").alias(
            "distinct_payloads"
        ),
        F.hll_sketch_estimate("sketch_so_far").alias("distinct_so_far"),
    )


def summarize_idle_periods(
    messages: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Summarize each partition's idle periods (gaps over ``idle_seconds``) and its longest gap.

    Messages are bucketed into time slots of ``idle_seconds``. An idle period cannot fit in a slot,
    so only each slot's first and last timestamps are shuffled. Individual messages are rescanned
    only for partitions so busy that their longest gap may fall within a slot.
    """
    arrivals = messages.select(
        "partition_no",
        "broker_ts",
        period_index("broker_ts", idle_seconds).alias("slot"),
    )
    partition_window = Window.partitionBy("partition_no").orderBy("slot")
    excess_micros = F.col("gap") - idle_seconds * MICROS_PER_SECOND
    summary = staged(
        arrivals.groupBy("partition_no", "slot")
        .agg(F.min("broker_ts").alias("first_ts"), F.max("broker_ts").alias("last_ts"))
        .withColumn(
            "gap", micros_between(F.lag("last_ts").over(partition_window), "first_ts")
        )
        .groupBy("partition_no")
        .agg(
            F.count_if(excess_micros > 0).alias("idle_spells"),
            (F.sum(F.greatest(excess_micros, F.lit(0))) / MICROS_PER_SECOND).alias(
                "idle_seconds"
            ),
            F.max("gap").alias("longest_gap"),
            F.max(micros_between("first_ts", "last_ts")).alias("widest_slot"),
        )
    )
    longest_gap = F.col("longest_gap")
    busy_partitions = summary.filter(
        longest_gap.isNull() | (longest_gap < F.col("widest_slot"))
    )
    if not busy_partitions.isEmpty():
        intra_slot_gaps = _longest_gap_in_slots(
            skew_safe_join(arrivals, busy_partitions, "partition_no", "left_semi")
        )
        summary = summary.join(intra_slot_gaps, "partition_no", "left")
        longest_gap = F.greatest(longest_gap, "inner_gap")
    return summary.select(
        "partition_no",
        "idle_spells",
        "idle_seconds",
        (longest_gap / MICROS_PER_SECOND).alias("longest_gap_seconds"),
    )


def _longest_gap_in_slots(arrivals: DataFrame) -> DataFrame:
    slot_window = Window.partitionBy("partition_no", "slot").orderBy("broker_ts")
    gap_to_previous = micros_between(F.lag("broker_ts").over(slot_window), "broker_ts")
    duplicate_ts_gap = F.when(F.col("count") > 1, 0)
    return (
        arrivals.groupBy("partition_no", "slot", "broker_ts")
        .count()
        .withColumn("gap", F.coalesce(gap_to_previous, duplicate_ts_gap))
        .groupBy("partition_no")
        .agg(F.max("gap").alias("inner_gap"))
    )


def _arrival_hour() -> Column:
    return floor_time("broker_ts", HOUR).alias("hour_start")
