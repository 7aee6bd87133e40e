"""A small synthetic dataset with many ties, boundary values and malformed messages."""

import random
from datetime import UTC, datetime, timedelta

from tests.support import START, event_json, metric_json

TYPE_NAMES = {
    -3: "Negative",
    0: "Unassigned",
    1: "Ticket router",
    2: "ticket router",
    3: "Invoice checker",
    4: "Invoice checker",
    5: 'A "quoted", back\\slashed name ',
    6: "Menu géant",
    7: "Menu géant",
    8: "\U0001f331 sorter",
    9: "Ａ wide",
    10: "",
    11: "Never used",
    2**33: "Beyond 32 bits",
}

_TYPE_IDS = [1] * 8 + [2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 0, -3, 77, 78, 2**33]
_LATENCIES = [1, 20, 1000, 1001, 12_000, 12_001, 30_000, 60_000, 60_000, 0, -5]
_DELAYS = [0, 0, 0, 1, 3, 3.000001, 20, 30, 60, 90, 90.001, 150, 151, 3660, 3700, -2]
_STEPS = [0, 0, 0, 0.001, 0.5, 1, 5, 5, 5.001, 10, 30, 30, 60, 60]
_BEGIN = datetime(2025, 10, 24, 20, tzinfo=UTC)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        "agent_types": list(TYPE_NAMES.items()),
        "agent_requests": _generate_requests(rng),
        "event_messages": _generate_event_messages(rng),
        "metric_messages": _generate_metric_messages(rng),
        "agent_type_updates": _generate_updates(rng),
        "dashboard_views": [
            (1, None, None, None),
            (2, 0, "", []),
            (3, -1, " Ticket router ,,ticket router,ticket router", [None]),
            (4, 2, None, ["Invoice checker", None, "Invoice checker"]),
            (5, 9999, "Nobody", None),
            (6, 1, "\tTicket router", None),
        ],
    }
    deliveries = _generate_deliveries(rng, tables["event_messages"])
    return tables | {
        "event_deliveries": deliveries,
        "watched_requests": tables["agent_requests"],
    }


def _generate_traffic(rng: random.Random):
    """Yield ``(type_id, event_time, latency, calls, arrival_time)`` in bursts over 40 hours."""
    for hour in range(40):
        arrival_time = _BEGIN + timedelta(hours=hour, minutes=-5)
        for _ in range(60):
            arrival_time += timedelta(seconds=rng.choice(_STEPS))
            if rng.random() < 0.1:
                arrival_time = arrival_time.replace(
                    second=0, microsecond=0
                ) + timedelta(minutes=1)
            event_time = arrival_time - timedelta(seconds=rng.choice(_DELAYS))
            if rng.random() < 0.01:
                event_time = _EPOCH + timedelta(seconds=rng.uniform(-200, 200))
            elif rng.random() < 0.005:
                event_time += timedelta(minutes=7)
            latency = 2**31 - 1 if rng.random() < 0.003 else rng.choice(_LATENCIES)
            yield rng.choice(_TYPE_IDS), event_time, latency, rng.randint(
                -1, 4
            ), arrival_time


def _generate_requests(rng: random.Random) -> list[tuple]:
    requests = []
    for *fields, arrival_time in _generate_traffic(rng):
        fields += [rng.randint(-2, 50), rng.choice([-1, 0, 3, 4, 2**31 - 1])]
        row = (
            *(None if rng.random() < 0.02 else value for value in fields),
            arrival_time,
        )
        requests += [row] * rng.choice([1] * 9 + [3])
    return requests


def _generate_event_messages(rng: random.Random) -> list[tuple]:
    records = []
    for type_id, event_time, latency, calls, arrival_time in _generate_traffic(rng):
        payload = event_json(
            type_id, (event_time - START).total_seconds(), latency, calls
        )
        key = rng.choice([str(type_id)] * 8 + [None, "01"])
        records.append((arrival_time, key, _mutate_payload(rng, payload)))
    return _to_topic_messages(rng, records)


def _generate_metric_messages(rng: random.Random) -> list[tuple]:
    records = []
    for _ in range(1500):
        window = _BEGIN + timedelta(
            days=rng.randint(0, 2), minutes=rng.randint(200, 260)
        )
        payload = metric_json(
            f"{window:%H:%M}",
            rng.choice(list(TYPE_NAMES.values())),
            rng.choice([1.5, 2.0, 2, 1e21]),
        )
        delay = timedelta(seconds=rng.choice([0, 150, 150, 150, 151, 7200, -1]))
        records.append((window + delay, None, _mutate_payload(rng, payload)))
    return _to_topic_messages(rng, records)


def _mutate_payload(rng: random.Random, payload: str) -> str | None:
    """Return the payload unchanged 85% of the time, otherwise an unusual or malformed variant."""
    if rng.random() < 0.85:
        return payload
    return rng.choice(
        [
            f" {payload}\r\n",
            payload.replace(": ", ":"),
            payload.replace(
                "{", '{"type_id": null, "time": 5, "x": {"a": [1, true], "a": 2}, ', 1
            ),
            payload[:-1] + ', "note": "} \\"{", "": false}',
            None,
            "",
            payload[: len(payload) // 2],
            payload + payload,
            f"[{payload}]",
            payload[:-1] + ",}",
            payload.replace('"', "'"),
        ]
    )


def _to_topic_messages(rng: random.Random, records: list[tuple]) -> list[tuple]:
    duplicates = [
        (time + timedelta(seconds=rng.choice([0, 9])), *rest) for time, *rest in records
    ]
    messages = sorted(
        records + rng.sample(duplicates, 80), key=lambda message: message[0]
    )
    return [
        (rng.choice([0, 0, 0, 1, 2]), 2**32 + 2 * index, *message)
        for index, message in enumerate(messages)
    ]


def _generate_deliveries(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    """Generate deliveries 1, 3, 5 and 7. Partition 2 starts late; partition 1 is idle in delivery 5."""
    rows = [
        (*message, 1 + 2 * (4 * index // len(messages)))
        for index, message in enumerate(messages)
    ]
    return [
        (
            *row,
            row[2]
            + timedelta(seconds=rng.choice([-0.25, 0.000001 * row[0], 7.5 * row[0]])),
        )
        for row in rows
        if (row[0], row[-1]) not in {(2, 1), (1, 5)}
    ]


def _generate_updates(rng: random.Random) -> list[tuple]:
    names = [
        "Ticket router",
        "Renamed",
        "Renamed ",
        "",
        None,
        "\U0001f331" * 100,
        "x" * 101,
    ]
    updates = [
        (
            update_id,
            _BEGIN
            + timedelta(hours=rng.randint(0, 12) * 3, seconds=rng.choice([0, 30])),
            rng.choice([1, 1, 1, 2, 3, 77, 500, None]),
            rng.choice(names),
        )
        for update_id in range(70)
    ]
    return updates + updates[:9]
