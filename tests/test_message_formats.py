"""Tests for message decoding and encoding. All corrupted payloads are synthetic."""

import json
import random
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.operators.decoding import parse_metric_records, parse_well_formed_events
from fleetgauge.operators.encoding import encode_request_messages, with_metric_message
from fleetgauge.operators.topic_health import profile_payload_fields
from fleetgauge.schemas import (
    EVENT_COLUMNS,
    MESSAGE_SCHEMA,
    METRIC_COLUMNS,
    REQUEST_SCHEMA,
)
from tests.support import (
    at,
    event_json,
    make_df,
    make_ordered_messages,
    metric_json,
    rows,
)

EVENT = event_json(7, 12.413, 2840, 3)
RECORD = metric_json("09:14", "Stock counter", 1712.4, 1.5)
TIME = '"2025-10-24T09:00:12.413Z"'

DEEPLY_NESTED_JSON = '[{"a":' * 600 + "1" + "}]" * 600
OVERSIZED_FIELDS = [
    f'"long": {"1" * 1001}',
    f'"deep": {DEEPLY_NESTED_JSON}',
    f'"{"k" * 60_000}": null',
]

VALID_INTEGERS = {
    "7." + "0" * 1001: 7,
    '"7"': 7,
    '" +007 "': 7,
    "7.9": 7,
    "-7.9": -7,
    "1e3": 1000,
    "-0": 0,
    "true": 1,
    "false": 0,
    "2147483647.9": 2**31 - 1,
    "-2147483648": -(2**31),
    '"\\u0037"': 7,
}
INVALID_INTEGERS = [
    *(
        "2147483648",
        "-2147483649",
        "1e400",
        "07",
        "+7",
        "7.",
        "NaN",
        "null",
        "[7]",
        '{"a": 7}',
    ),
    *(
        '"7.9"',
        '"1e3"',
        '"true"',
        '""',
        '"1_0"',
        '"\\t7"',
        '"7\\n"',
        '"٧"',
        '"2147483648"',
    ),
]
VALID_TIMESTAMPS = {
    '"2025-10-24T09:00:12.4Z"': at(12.4),
    '"2025-10-24t9:0:2.413999z"': at(2.413),
    '"2024-2-29T0:0:0.0Z"': datetime(2024, 2, 29, tzinfo=UTC),
    '"1969-12-31T23:59:59.9999Z"': datetime(
        1969, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC
    ),
    '"0001-01-01T00:00:00.000Z"': datetime(1, 1, 1, tzinfo=UTC),
    '"9999-12-31T23:59:59.999Z"': datetime(
        9999, 12, 31, 23, 59, 59, 999_000, tzinfo=UTC
    ),
}
INVALID_TIMESTAMPS = [
    '"2025-10-24T09:00:12Z"',
    '"2025-10-24T09:00:12.413+00:00"',
    '"2025-10-24T09:00:12.4139999Z"',
    '"2025-10-24 09:00:12.413Z"',
    '"2025-02-30T09:00:12.413Z"',
    '"2025-13-01T09:00:12.413Z"',
    '"2025-10-24T24:00:00.000Z"',
    '"2025-10-24T23:59:60.000Z"',
    '"0000-10-24T09:00:12.413Z"',
    '"2025-10-24T09:00:12.413Z\\n"',
    "1761296412413",
]


def decode_events(spark, payloads):
    """Return the decoded fields of each payload, or None if it is malformed."""
    events = parse_well_formed_events(
        make_df(spark, make_ordered_messages(payloads), MESSAGE_SCHEMA)
    )
    fields_by_offset = {
        row[0]: row[1:] for row in rows(events, "offset_no", *EVENT_COLUMNS)
    }
    return [fields_by_offset.get(offset) for offset in range(len(payloads))]


def decode_records(spark, payloads):
    records = parse_metric_records(
        make_df(spark, make_ordered_messages(payloads), MESSAGE_SCHEMA)
    )
    columns = ("offset_no", "time_label", "type_name", *METRIC_COLUMNS)
    fields_by_offset = {row[0]: row[1:] for row in rows(records, *columns)}
    return [fields_by_offset.get(offset) for offset in range(len(payloads))]


def make_malformed_payloads(text):
    return [
        *(None, "", "null", "42", "{}", text[:-1], f"[{text}]", "﻿" + text),
        *(
            text + suffix
            for suffix in (text, " ok", "}", "]", "] x", ',"x": 1', "," + text, "\v")
        ),
        *(
            text[:-1] + suffix
            for suffix in (",}", ', "x": NaN}', ', "x": "a\tb"}', ", x: 1}")
        ),
        *(text + suffix for suffix in (',"end":null}}', '}, "x": {"y": 1')),
        *(
            text[:-1] + f', "{"k" * 60_000}{invalid_chars}": 1}}'
            for invalid_chars in ("\\x", "\n")
        ),
        text.replace('"', "'"),
    ]


def make_equivalent_payloads(text):
    return [
        f" \t{text}\r\n",
        json.dumps(json.loads(text), indent=2, sort_keys=True),
        text.replace('"t', '"\\u0074'),
        text.replace(
            "{", '{"type_id": [], "time": null, "x": {"type_id": 1, "type_id": 2}, ', 1
        ),
        text[:-1] + ', "Type_ID": 1, "TIME": 2, "error": 3, "members": 4}',
        text[:-1] + ', "note": "' + '} \\"{\\\\' * 20_000 + '"}',
        *(f"{text[:-1]}, {field}}}" for field in OVERSIZED_FIELDS),
        text.replace(
            "{", f'{{"type_id": {DEEPLY_NESTED_JSON}, "time": {DEEPLY_NESTED_JSON}, ', 1
        ),
    ]


def test_integers_are_parsed_leniently(spark):
    payloads = [
        EVENT.replace("2840", literal)
        for literal in [*VALID_INTEGERS, *INVALID_INTEGERS]
    ]
    expected = [(7, at(12.413), value, 3) for value in VALID_INTEGERS.values()]
    assert decode_events(spark, payloads) == expected + [None] * len(INVALID_INTEGERS)


def test_timestamps_are_validated_and_truncated_to_milliseconds(spark):
    payloads = [
        EVENT.replace(TIME, literal)
        for literal in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
    ]
    expected = [(7, timestamp, 2840, 3) for timestamp in VALID_TIMESTAMPS.values()]
    assert decode_events(spark, payloads) == expected + [None] * len(INVALID_TIMESTAMPS)


@pytest.mark.parametrize(
    "decode, text", [(decode_events, EVENT), (decode_records, RECORD)]
)
def test_payload_must_be_a_single_strict_json_object(spark, decode, text):
    (expected,) = decode(spark, [text])
    assert expected is not None
    assert set(decode(spark, make_equivalent_payloads(text))) == {expected}
    assert set(decode(spark, make_malformed_payloads(text))) == {None}


def test_records_require_valid_time_label_string_name_and_numeric_metrics(spark):
    invalid_payloads = [
        *(
            metric_json(label, "A")
            for label in ("24:00", "9:14", "09:60", "09:14\n", 914, None)
        ),
        *(metric_json("09:14", name) for name in (None, 5, ["A"])),
        *(metric_json("09:14", "A", average) for average in ("1.5", None, True, [1.5])),
    ]
    valid_records = [("00:00", "", -1e-7, 7), ("23:59", "'null\"\\", 1.2e22, 0.5)]
    assert set(decode_records(spark, invalid_payloads)) == {None}
    assert (
        decode_records(spark, [metric_json(*record) for record in valid_records])
        == valid_records
    )
    assert decode_records(spark, [RECORD.replace("1712.4", "-1e400")])[0][2] == float(
        "-inf"
    )


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def plain_event(text):
    """Decode an event with the Python standard library, as a reference implementation."""

    def parse_int32(value):
        if isinstance(value, str) and not re.fullmatch(r" *[+-]?[0-9]+ *", value):
            raise ValueError(value)
        if not -(2**31) <= int(value) < 2**31:
            raise ValueError(value)
        return int(value)

    try:
        fields = strict_loads(text)
        pattern = r"(\d{4})-(\d\d?)-(\d\d?)[Tt](\d\d?):(\d\d?):(\d\d?)\.(\d{1,6})[Zz]"
        *parts, fraction = re.fullmatch(pattern, fields["event_time"]).groups()
        timestamp = datetime(
            *map(int, parts), int(fraction.ljust(3, "0")[:3]) * 1000, UTC
        )
        numbers = [
            parse_int32(fields[key])
            for key in ("type_id", "latency_ms", "tool_calls_count")
        ]
    except (ValueError, TypeError, KeyError, AttributeError, OverflowError):
        return None
    return (numbers[0], timestamp, *numbers[1:])


def plain_record(text):
    try:
        fields = strict_loads(text)
        record = tuple(fields[key] for key in ("time", "type_name", *METRIC_COLUMNS))
        label_match = re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d", record[0])
    except (ValueError, TypeError, KeyError):
        return None
    has_numeric_metrics = {type(value) for value in record[2:]} <= {int, float}
    return (
        record
        if label_match and isinstance(record[1], str) and has_numeric_metrics
        else None
    )


@pytest.mark.parametrize(
    "decode, plain, text",
    [(decode_events, plain_event, EVENT), (decode_records, plain_record, RECORD)],
)
def test_decoder_matches_python_reference_on_fuzzed_payloads(
    spark, decode, plain, text
):
    rng = random.Random(3)
    insertions = [*"0123456789" * 3, *"\"\\{}[],:.-+eEtTzZ' \t\n", "", "", "é"]
    mutation_positions = [
        position for position, char in enumerate(text) if not char.islower()
    ]

    def corrupt(payload):
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.choice(mutation_positions) + rng.randint(0, 1)
            suffix = payload[position + rng.randint(0, 1) :]
            payload = payload[:position] + rng.choice(insertions) + suffix
        return payload

    payloads = [corrupt(text) for _ in range(20_000)]
    expected = [plain(payload) for payload in payloads]
    assert 1000 < expected.count(None) < 19_000
    assert list(zip(payloads, decode(spark, payloads))) == list(zip(payloads, expected))


def test_field_profile_counts_the_last_value_of_each_top_level_key(spark):
    payloads = [
        '{"a": 1, "b": {"c": 1}, "\\u0061": "1", "": null}',
        '{"a": [], "b": true}',
        "[1]",
    ]
    profile = profile_payload_fields(
        make_df(spark, make_ordered_messages(payloads), MESSAGE_SCHEMA)
    )
    assert rows(profile, "field_name", "json_kind", "message_count") == [
        ("", "null", 1),
        ("a", "array", 1),
        ("a", "string", 1),
        ("b", "boolean", 1),
        ("b", "object", 1),
    ]


def test_field_profile_includes_oversized_fields(spark):
    profile = profile_payload_fields(
        make_df(
            spark,
            make_ordered_messages(f"{{{field}}}" for field in OVERSIZED_FIELDS),
            MESSAGE_SCHEMA,
        )
    )
    assert rows(profile, "field_name", "json_kind") == [
        ("deep", "array"),
        ("k" * 60_000, "null"),
        ("long", "number"),
    ]


int32 = st.integers(-(2**31), 2**31 - 1)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(int32, st.datetimes(timezones=st.just(UTC)), int32, int32),
        min_size=20,
    )
)
def test_requests_round_trip_through_encoding_and_decoding(spark, events):
    requests = make_df(
        spark, [(*event, None, None, at(0)) for event in events], REQUEST_SCHEMA
    )
    decoded = rows(
        parse_well_formed_events(encode_request_messages(requests)), *EVENT_COLUMNS
    )
    assert decoded == sorted(
        (
            type_id,
            timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000),
            *rest,
        )
        for type_id, timestamp, *rest in events
    )


def test_metric_messages_preserve_key_order_and_unescaped_unicode(spark):
    names = ["議事録係 \U0001f331", '[a "b"\\\n]', ""]
    schema = (
        "window_start timestamp, type_name string, "
        "avg_latency_ms double, median_tool_calls_count double"
    )
    windows = make_df(
        spark, [(at(0), name, 2147483647.1, 2.0) for name in names], schema
    )
    encoded = with_metric_message(windows, "Asia/Kathmandu")
    messages = dict(rows(encoded, "type_name", "msg_value"))
    assert names[0] in messages[names[0]]
    assert set(rows(encoded, "msg_key")) == {(None,)}
    for name, message in messages.items():
        assert list(json.loads(message).items()) == [
            ("time", "14:45"),
            ("type_name", name),
            ("avg_latency_ms", 2147483647.1),
            ("median_tool_calls_count", 2.0),
        ]
