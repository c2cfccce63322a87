"""Edge-case test archive. All data is synthetic, including the misspelled names and invalid requests.

Timestamps cluster around run, day and job window boundaries, often one nanosecond apart. The data is skewed:
one signal holds a third of the scalar rows, and duplicates of a single row make up a third of the string rows.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

from signalloom.functions.instants import DAY, HOUR, MINUTE, SECOND, to_ns
from signalloom.plans.ring import DEVICE_FIELDS, MACHINE_SIGNALS
from tests.building import INF, NAN, signal_row

START = to_ns("2025-03-01")
TICK_OFFSET_NS = 417_331

RUNS = [
    (1, START, START + DAY),
    (2, START + DAY, START + DAY + 100 * HOUR),
    (3, START + 7 * DAY - 1, START + 7 * DAY + 7 * SECOND),
    (4, START + 7 * DAY, START + 14 * DAY + 1),
    (6, START + 14 * DAY, START + 14 * DAY),
    (7, START + 20 * DAY + HOUR, START + 20 * DAY),
    (8, START + 16 * DAY, START + 17 * DAY),
    (9, START + 20 * DAY + TICK_OFFSET_NS, START + 27 * DAY),
    (10, START + 21 * DAY, START + 27 * DAY),
    (11, START + 27 * DAY, None),
]
RUN_MODES = [
    (1, "RAMP", START + 1, START + 5 * MINUTE),
    (1, "STABLE", START + 5 * MINUTE, START + 6 * HOUR),
    (1, "STABLE", START + HOUR, START + DAY - SECOND),
    (1, "RAMPDOWN", START + DAY - SECOND, START + DAY),
    (2, "RAMPDOWN", START + DAY, START + DAY + MINUTE),
    (2, "RAMP", START + DAY + MINUTE, START + DAY + 2 * HOUR),
    (3, "SETUP", START + 7 * DAY - 1, START + 7 * DAY),
    (3, "STABLE", START + 7 * DAY, START + 7 * DAY + 7 * SECOND),
    (4, "RAMP", START + 7 * DAY, START + 7 * DAY + HOUR),
    (4, "RAMP", START + 7 * DAY + MINUTE, START + 7 * DAY + MINUTE),
    (4, "RAMPDOWN", START + 8 * DAY, START + 15 * DAY),
    (4, "RAMPDOWN", START + 9 * DAY, START + 14 * DAY),
    (8, "SETUP", START + 16 * DAY, START + 16 * DAY + HOUR),
    (8, "STABLE", START + 16 * DAY + HOUR, START + 16 * DAY),
    (9, "RAMP", START + 20 * DAY + TICK_OFFSET_NS, None),
    (9, "STABLE", START + 21 * DAY, None),
    (9, "RAMPDOWN", START + 27 * DAY, None),
    (10, "stable", START + 21 * DAY, START + 22 * DAY),
    (99, "STABLE", START + 7 * DAY, START + 7 * DAY + 3 * HOUR),
]
DEVICES = [
    ("CTRL", "MAG.S1.000001"),
    ("PLANT", "MAG.S1.000001"),
    ("CTRL", "A:B"),
    ("CTRL", ""),
    ("PLANT", "É.😀_%"),
]
EDGE_CASE_NAMES = [
    "TEMP",
    "MAG.S1.000001:temp",
    "MAG.S1.000001:MEASURED ",
    "X:DUTY_%",
    "LINE\nBREAK:MEASURED",
]
REQUESTS = [
    (None, ["%"], "2025-03-02 00:00:00", "2025-03-02T00:00:00.000000001Z"),
    ("CTRL", ["RING.DC:CHARGE\\__", "%_A", "%_A"], "0", "9223372036854775807"),
    (
        "CTRL",
        ["%:MEASURED", "_:_:%", "%DUTY\\_\\%"],
        "2025-03-07T18:30:00-05:30",
        "2025-03-08 01:05:00.5+01:00",
    ),
    ("PLANT", ["_._\\_\\%:%", " %", "mag.%"], str(START), str(START + DAY)),
    ("CTRL", ["", "TEMP", "%\n%"], "1969-12-31 23:59:59", "2025-03-15 00:00:00"),
    ("NOWHERE", ["%"], "1", "2"),
    ("CTRL", None, "1", "2"),
    ("CTRL", [], "1", "2"),
    ("CTRL", ["%", None], "1", "2"),
    ("CTRL", ["%"], "2025-02-30 00:00:00", None),
    ("CTRL", ["%"], " 1", "9223372036854775808"),
    ("CTRL", ["%"], "2025-03-02 00:00:00", "2025-03-02 01:00:00+01:00"),
]

_DAYS = [0, 1, 7, 14, 20, 21, 27, 28]
_OFFSETS_NS = [
    0,
    TICK_OFFSET_NS,
    1_000_000,
    SECOND,
    5 * SECOND // 2,
    5 * SECOND,
    30 * SECOND,
    MINUTE,
    5 * MINUTE,
    10 * MINUTE,
]
_TEXTS = ["FAULT", "FAULT", "ON", "STABLE", "fault", "ON ", "", "a/b=c", "é\n", None]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every archive table."""
    rng = random.Random(7)
    value_generators = {
        "scalar": lambda: _random_number(rng),
        "long": lambda: rng.choice([None, 0, 1, 2, 2, 4, 2**53 + rng.randrange(9)]),
        "string": lambda: rng.choice(_TEXTS),
        "vector": lambda: _random_vector(rng),
    }
    signals = _make_signals()
    tables = {
        f"signals_{value_type}": _make_readings(
            rng,
            [signal[:2] for signal in signals if signal[2] == value_type],
            value_generators[value_type],
            40,
        )
        for value_type in value_generators
    }
    scalar_rows = tables["signals_scalar"]
    string_rows = tables["signals_string"]
    scalar_rows += _make_readings(
        rng, [("CTRL", "RING.DET:RATE")], value_generators["scalar"], 200
    )
    scalar_rows += _make_readings(
        rng,
        [("CTRL", "RING.DC:CHARGE_A")],
        value_generators["scalar"],
        len(scalar_rows) // 2,
    )
    string_rows += [signal_row("MAG.S1.000001:STATUS", START + DAY, "FAULT")] * (
        len(string_rows) // 2
    )
    string_rows.append(signal_row("RUN:MODE", START + 3 * HOUR, "STABLE"))
    stable_timestamps = [START + 3 * HOUR + step * MINUTE for step in range(9)]
    tables["signals_vector"] += [
        signal_row("RING.SLOT:WIDTH_X", ts_ns, _random_vector(rng))
        for ts_ns in stable_timestamps
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return (
        tables
        | _make_lookup_tables(rng, signals)
        | {"entity_records": _make_entity_records(rng)}
    )


def _make_signals() -> list[tuple[str, str, str]]:
    signals = [
        (signal.system, signal.name, signal.value_type)
        for signal in MACHINE_SIGNALS.values()
    ]
    signals += [
        ("TEST", "RING.DC:CHARGE_A", "scalar"),
        ("TEST", "RUN:MODE", "string"),
        ("CTRL", "TEMP", "long"),
    ]
    signals += [("CTRL", name, "scalar") for name in EDGE_CASE_NAMES]
    for field in DEVICE_FIELDS.values():
        signals += [
            (system, f"{device}:{field.name}", field.value_type)
            for system, device in DEVICES
        ]
    return signals


def _random_timestamp(rng: random.Random) -> int:
    hours = rng.choice([0, 0, 0, 0, 1, 6])
    offset_ns = rng.choice(_OFFSETS_NS) * rng.choice([1, 1, -1]) + rng.choice(
        [0, 0, 0, 1, -1]
    )
    return START + rng.choice(_DAYS) * DAY + hours * HOUR + offset_ns


def _random_number(rng: random.Random) -> float | None:
    return (
        rng.choice([None, NAN, INF, -INF, 0.0, -0.0])
        if rng.random() < 0.2
        else rng.randint(-40, 600) / 4
    )


def _random_vector(rng: random.Random) -> dict | None:
    if rng.random() < 0.2:
        return rng.choice(
            [None, {"elements": None}, {"elements": []}, {"elements": [None]}]
        )
    return {"elements": [_random_number(rng) for _ in range(rng.choice([2, 5, 5, 6]))]}


def _make_readings(
    rng: random.Random,
    signals: Sequence[tuple[str, str]],
    generate_value: Callable,
    count: int,
) -> list[tuple]:
    """Generate rows with timestamps partly shared across signals, including exact and conflicting duplicates."""
    shared_timestamps = [_random_timestamp(rng) for _ in range(count // 2)]
    rows = []
    for system, name in signals:
        for _ in range(count):
            ts_ns = (
                rng.choice(shared_timestamps)
                if rng.random() < 0.6
                else _random_timestamp(rng)
            )
            arrival_us = (ts_ns + rng.randrange(-HOUR, 3 * DAY)) // 1000
            rows += [
                signal_row(name, ts_ns, generate_value(), arrival_us, system)
            ] * rng.choice([1, 1, 1, 1, 2])
    return rows


def _make_entity_records(rng: random.Random) -> list[tuple]:
    keys = [
        {"device": "RING.STEER", "property": "Angle"},
        {"property": "Angle", "channel": "é", "device": "RING.STEER"},
        {"device": "RING.STEER", "property": "angle"},
        {"device": "MAG.S1.000001", "property": "Setting", "channel": ""},
        {"device": "MAG.", "property": "Read:back"},
        {"device": "", "property": None},
        {"tag": "x"},
        {},
    ]
    systems = ["CTRL", "CTRL", "TEST"]
    records = [
        (
            _random_timestamp(rng),
            rng.choice(systems),
            rng.choice(keys),
            _random_number(rng),
            0,
        )
        for _ in range(300)
    ]
    return records + records[:30]


def _make_lookup_tables(
    rng: random.Random, signals: Sequence[tuple[str, str, str]]
) -> dict[str, list[tuple]]:
    catalog_types = {
        (system, name): value_type
        for system, name, value_type in signals
        if "RING" in name or rng.random() < 0.85
    }
    catalog_types[("CTRL", "SILENT:MEASURED")] = "scalar"
    names = [name for _, name, _ in signals]
    members = [(1, "selected", name) for name in names[:14] * 2]
    members += [
        (3, "selected", name) for name in names if name.endswith((":TEMP", ":DRIVE"))
    ]
    associations = ["selected", "selected", "hidden", "Selected"]
    members += [
        (rng.choice([2, 4, 9]), rng.choice(associations), name)
        for name in [*names, "UNKNOWN"]
    ]
    return {
        "signal_catalog": [
            (
                name,
                system,
                value_type,
                rng.choice([None, "", "A"]),
                rng.choice([None, "text"]),
            )
            for (system, name), value_type in catalog_types.items()
        ],
        "runs": RUNS,
        "run_modes": RUN_MODES,
        "signal_groups": [
            (1, "Ring overview", {"owner": "", "note": None}),
            (2, "Beam quality", None),
            (3, "Beam quality", {}),
            (4, "ring  overview", {"a": "b"}),
            (5, "Empty", None),
        ],
        "group_members": members,
        "extract_requests": [
            (request_id, *request) for request_id, request in enumerate(REQUESTS)
        ],
    }
