"""Synthetic test data. The invalid values and corrupted files are intentional."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

from fleetprint.learning.architecture import Architecture

DAY = date(2024, 3, 10)
HEADER = "plate,longitude,latitude,time,status"

# Covers timestamp ties, midnight, a status change, rows dropped mid-trajectory,
# and out-of-range coordinates.
EDGE_POINTS = [
    (1, 0, 114.0, 22.5, "2020-01-01 23:50:00", 0.0, DAY),
    (2, 0, 114.1, 22.6, "2020-01-01 23:58:20", 0.0, DAY),
    (3, 0, 114.0, 22.5, "2020-01-01 23:58:20", 0.0, DAY),
    (4, 0, 114.1, 22.6, "2020-01-02 00:00:00", 0.0, DAY),
    (5, 0, 114.0, 22.5, "2020-01-02 06:00:00", 1.0, DAY),
    (6, 0, 114.0, 0.0, "2020-01-02 06:00:10", 0.0, DAY),
    (7, 0, None, 22.5, "2020-01-02 06:00:20", 1.0, DAY),
    (8, 0, 114.0, 95.0, "2020-01-02 06:16:40", 1.0, DAY),
    (9, 1, 114.0, 22.5, "2020-01-01 12:00:00", 1.0, DAY),
    (10, 1, 200.0, 22.5, "2020-01-01 18:00:00", 1.0, DAY),
]

INVALID_TIMESTAMPS = [
    "",
    " 2024-03-10 10:00:00",
    "2024-03-10 10:00:00 ",
    "2024-03-10 10:00:0 ",
    "2024-03-10 10:00:00\n",
    "2024-03-10T10:00:00",
    "2024-03-10 10:00:0Z",
    "2024-03-10 10:00:00.5",
    "2024-3-10 10:00:00",
    "2024-03-10",
    "2023-02-29 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
    "0000-01-01 00:00:00",
    "２０２４-03-10 10:00:00",
]

# GPS fixes as (longitude, latitude, time, status). 02:30 on 2024-03-10 is in New York's DST gap.
EDGE_CASE_FIXES = [
    *((8.5, 47.4, time, 1.0) for time in INVALID_TIMESTAMPS),
    (8.5, 47.4, None, 1.0),
    (None, 47.4, "2024-03-10 01:00:00", 1.0),
    (nan, 47.4, "2024-03-10 01:00:00", 1.0),
    (8.5, nan, "2024-03-10 01:00:00", 1.0),
    (8.5, None, "not a time", 1.0),
    (8.5, 47.4, "2024-03-10 01:00:00", nan),
    (8.5, 47.4, "2024-03-10 01:00:00", None),
    (999.0, -0.0, "2024-03-10 01:00:00", 1.0),
    (179.999, 10.0, "2024-03-10 01:59:59", 1.0),
    (-179.999, 10.0, "2024-03-10 02:30:00", 1.0),
    (180.0, 90.0, "2024-03-10 03:00:00", 1.0),
    (-180.0, -90.0, "2024-03-10 03:00:01", 1.0),
    (0.0, -30.0, "2024-03-10 03:00:02", 1.0),
    (179.8, 29.9, "2024-03-10 03:00:02", 1.0),
    (inf, 47.4, "2024-03-10 03:01:00", 0.0),
    (181.0, 47.4, "2024-03-10 03:05:00", -0.0),
    (181.0, 47.4, "2024-03-10 03:08:00", 0.0),
    (8.5, -inf, "2024-03-10 03:13:00", 0.0),
    (20.5, 91.0, "2024-03-10 03:18:01", 0.0),
    (8.5, 47.4, "2024-03-10 23:59:59", 2.5),
    (8.5001, 47.4, "2024-03-11 00:00:00", 2.5),
    (8.5, 47.4, "1969-12-31 23:59:59", 1.0),
    (8.5, 47.4, "2099-01-01 12:00:00", 1.0),
]

_LINE = "3,8.5,47.4,2024-08-01 10:00:00,1.0"

EDGE_CASE_FILES = [
    ("plain.csv", f"{HEADER}\n{_LINE}\n{_LINE}\n3,8.6,47.4,2024-08-01 10:00:00,0.0\n"),
    ("windows.csv", f"\ufeff{HEADER}\r\n\r\n3,8.7,47.5,2024-08-01 10:01:00,1\r\n"),
    ("late header.csv", f"\n\r\n{HEADER}\n{_LINE}\n{HEADER}\n4,8.5,47"),
    (
        "swapped.csv",
        "time,x,plate,latitude,longitude,status\n2024-08-02 00:00:00,,4,47,8,0,9,9",
    ),
    ("twice.csv", f"{HEADER},plate\n{_LINE},77\n"),
    (
        "no_status.csv",
        "plate,longitude,latitude,time\n3,8.5,47.4,2024-08-01 10:00:00\n",
    ),
    ("no_header.csv", f"{_LINE}\n{HEADER}\n{_LINE}\n"),
    ("wrong_case.csv", f"Plate,longitude,latitude, time,status\n{_LINE}\n"),
    ("header_only.csv", HEADER),
    ("empty.csv", ""),
    ("blank.csv", "\ufeff\n\r\n"),
    (
        "junk.csv",
        "\n".join(
            [HEADER, " ", ",,,,", f"{_LINE}\r{_LINE}"]
            + [
                f"{plate},8.5,47.4,2024-08-01 11:00:00,1"
                for plate in ["3.0", "9" * 19, "\t3"]
            ]
            + [
                f" +5 ,{x},47.4,2024-08-01 11:00:00,1"
                for x in [" 8. ", ".5", "-1E2", "200", "190"]
            ]
            + [
                f"5,8.5,{y},2024-08-01 11:00:01,1"
                for y in ["NaN", "inf", "1d", "0x1", "0", "-0.0"]
            ]
            + [
                "5,8.5,47.4, 2024-08-01 11:00:00,1",
                '"5",8.5,47.4,2024-08-01 11:00:00,ERR',
            ]
        ),
    ),
    *(
        (name, f"{HEADER}\n{_LINE}\n")
        for name in ["_a.csv", ".csv", "a+b %20:ü[1]*.csv"]
    ),
    *(
        (name, f"{HEADER}\n{_LINE}\n")
        for name in ["a.CSV", "a.csv.bak", "old/a.csv", "../up.csv"]
    ),
]


def generate_trace(seed: int, start: datetime, n_fixes: int) -> list[tuple]:
    """Generate a random GPS trace with stops, gaps, duplicate timestamps and status changes."""
    rng = random.Random(seed)
    longitude = 8.5
    latitude = 47.4
    time = start
    status = 1.0
    fixes = []
    for _ in range(n_fixes):
        if rng.random() < 0.6:
            longitude += rng.uniform(-0.004, 0.004)
            latitude += rng.uniform(-0.004, 0.004)
        if rng.random() < 0.2:
            status = 1 - status
        time += timedelta(seconds=rng.choice([0, 1, 20, 20, 20, 100, 400]))
        fixes.append((longitude, latitude, str(time), status))
    return fixes


def make_edge_case_points() -> list[tuple]:
    """Build a skewed week of fleet data: a third of the rows share one timestamp for plate 0."""
    rng = random.Random(1)
    rows = [(plate, *fix, DAY) for plate in (-7, 2**62) for fix in EDGE_CASE_FIXES]
    for plate in range(7):
        for fix in generate_trace(plate, datetime(2024, 3, 8 + plate, 23), 60):
            days_late = rng.choice([0, 0, 0, 0, 0, 1, 2, 3])
            rows.append(
                (plate, *fix, date.fromisoformat(fix[2][:10]) + timedelta(days_late))
            )
    rows += [
        (0, 8.5 + k % 2 / 1e5, 47.4, "2024-03-10 12:00:00", 1.0, DAY)
        for k in range(250)
    ]
    rng.shuffle(rows)
    ids = [-(2**63), *range(-9, 3 * len(rows), 3)][: len(rows) - 1] + [2**63 - 1]
    return [(point_id, *row) for point_id, row in zip(ids, rows)]


def make_edge_case_requests() -> list[tuple]:
    midnight_trace = generate_trace(1, datetime(2024, 3, 9, 23, 59), 40)
    constant_status_trace = [(*fix[:3], 1.0) for fix in midnight_trace]
    traces = [
        None,
        [],
        [None],
        EDGE_CASE_FIXES[:20],
        EDGE_CASE_FIXES[:-2],
        midnight_trace[::-1],
        constant_status_trace,
        constant_status_trace[:1],
    ]
    traces += [
        [None, *generate_trace(seed, datetime(2024, 5, 1, seed), 25)]
        for seed in range(12)
    ]
    requests = list(enumerate(traces, -3))
    return requests + requests[:6] + requests[5:6]


def make_saved_model(
    name: str, cell: str, num_layers: int, length_cap: int, input_size: int = 9
) -> tuple:
    """Build a ``saved_models`` row and its ``model_weights`` rows, with a zero-width speed range."""
    architecture = Architecture(cell, input_size, 4, num_layers, 5, 0.2)
    tensors = architecture.tensors(4 * architecture.initial_weights(length_cap))
    ranges = [8.45, 47.35, 0.0, 3.0, 0.0, 0.0], [8.55, 47.45, 500.0, 3.0, 4000.0, 90.0]
    weights = [
        (name, key, list(t.shape), t.ravel().tolist()) for key, t in tensors.items()
    ]
    return (name, cell, input_size, 4, num_layers, 5, 0.2, length_cap, *ranges), weights


def make_invalid_models() -> tuple[list, list]:
    """Build invalid models, each named after its single defect."""
    invalid_cases = {
        "missing": [],
        "renamed": [("FC.bias", [5], [0.0] * 5)],
        "surplus": [("fc.bias", [5], [0.0] * 5), ("fc.scale", [1], [1.0])],
        "reshaped": [("fc.bias", [1, 5], [0.0] * 5)],
        "cut_short": [("fc.bias", [5], [0.0] * 4)],
        "with_null": [("fc.bias", [5], [0.0] * 4 + [None])],
        "with_nan": [("fc.bias", [5], [0.0] * 4 + [nan])],
        "with_inf": [("fc.bias", [5], [0.0] * 4 + [-inf])],
    }
    models, weights = [], []
    for name, replacement_tensors in invalid_cases.items():
        model, tensors = make_saved_model(name, "gru", 1, 5)
        models.append(model)
        weights += tensors[:-1] + [(name, *tensor) for tensor in replacement_tensors]
    return models, weights


def make_edge_case_tables() -> dict[str, list]:
    models, weights = make_invalid_models()
    weights.append(("unlisted", "fc.bias", [1], [1.0]))
    for name, *sizes in [
        ("gru_full", 3, 9),
        ("lstm_full", 3, 8),
        ("gru_small", 2, 7),
        ("lstm_small", 1, 6),
        ("gru_with 2 inputs/no cap", 1, 0, 2),
    ]:
        model, tensors = make_saved_model(name, name.split("_")[0], *sizes)
        models.append(model)
        weights += tensors
    return {
        "gps_points": make_edge_case_points(),
        "plate_labels": [
            (-7, 4),
            (0, 0),
            (1, 1),
            (2, 1),
            (3, 3),
            (4, None),
            (5, 5),
            (99, 2),
        ],
        "day_files": EDGE_CASE_FILES,
        "trace_requests": make_edge_case_requests(),
        "saved_models": models,
        "model_weights": weights,
    }
