"""A small market with every kind of fault in it. All names, numbers and files are made up for the tests."""

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import NAN, make_arrow_table, hour, make_unit

HOURS = range(-9 * 24, 7 * 24)
REGISTER_ROWS = [
    make_unit(1, "N1", "Alder", "B1"),
    make_unit(1, "N1", "Alder", "B1"),
    make_unit(1, "N1", "Alder", "B1", capacity=120.0),
    make_unit(2, "N2", "ALDER", "B1", fuel="WIND"),
    make_unit(3, "N3", "Birch, East", "B2", fuel="gas"),
    make_unit(4, "N4", "Birch, East", "B2", zone="Z2", fuel="coal"),
    make_unit(10, "N5", "Côte", "B2", zone="Z2", capacity=NAN, fuel="solar"),
    make_unit(9, "N5", "Côte", "B3", zone="Z2", fuel=None),
    make_unit(7, None, " Dale", None, zone=None, capacity=None, fuel=None),
    make_unit(None, "N6", "Elm", "B4", fuel="solar"),
    make_unit(8, "N7", None, "B5"),
    make_unit(11, "N8", "Fir", "B6", fuel="nuclear"),
    make_unit(12, "N1", "Gorse", "B7", capacity=0.0, fuel="battery"),
    make_unit(13, "N9", "Unmetered", "B8", zone="Z3"),
]
METER_TO_BID = dict(
    enumerate(
        ["B1", "B1", "B2", "B3", "B4", "B5", "B6", "B7", None, "b1", "UNKNOWN"], 100
    )
)
STUDY_ROWS = [
    (1, "alder", hour(-216), hour(72), hour(167), 1.0),
    (2, "ALDER", hour(-100.5), hour(26), hour(500), NAN),
    (3, "birch, east", hour(-216), None, hour(100), None),
    (4, "côte", hour(-216), hour(48), hour(167), 30.0),
    (5, "elm", hour(100), hour(50), hour(0), 0.0),
    (6, "Elm", hour(-20), hour(-10), hour(60), 0.5),
    (7, "fir", hour(-216), hour(90), hour(167), 0.0),
    (8, None, hour(-216), hour(0), hour(167), 0.0),
    (9, "Dale", hour(-216), hour(0), hour(167), 0.0),
    (10, "gorse", None, hour(0), hour(167), 2.0),
    (11, "gorse", hour(-216), hour(-216), hour(167), -1.0),
    (12, "unmetered", hour(0), hour(1), hour(2), 0.0),
]
EXCLUDE_PERIOD_ROWS = [
    ("alder", hour(-50), hour(-40)),
    ("alder", hour(-50), hour(-40)),
    ("Alder", hour(-48), hour(-47)),
    ("ALDER", hour(-40), hour(-30.5)),
    ("alder", hour(-30), hour(-30)),
    ("gorse", hour(20), hour(30)),
    ("côte", hour(10), hour(5)),
    ("côte", None, hour(5)),
    (None, hour(0), hour(100)),
    ("nowhere", hour(0), hour(100)),
]

WIDE_HEADER = "dispatch_date,settlement_point," + ",".join(map(str, range(24)))
REGISTER_HEADER = (
    "unit_id,ResourceNode,Substation,BidMapping,zone_id,capacity,fuel_type"
)
VOLTAGE_FILE = (
    '\ufeff\r\n\nvoltage,"Substation",remark,ts_hour_floor\r\n'
    '1.25E2,"Birch, East","said ""fine""",2024-03-10 02:59:59\r\n'
    '"NA", padded ,,"2024-03-10 03:00:00"\r\n\r\n'
    '-.5,"",x,null\n'
    "+7.,back\\slash,x,2024-03-10 04:00:00\n"
    "+7.,back\\slash,x,2024-03-10 04:00:00\n"
    "1,lone\rreturn,x,2024-03-10 04:00:00\n"
    '1,"open,x,2024-03-10 04:00:00\n'
    '1,"closed"early,x,2024-03-10 04:00:00\n'
    '1,in"side,x,2024-03-10 04:00:00\n'
    " 1,A,x,2024-03-10 04:00:00\n"
    "12d,A,x,2024-03-10 04:00:00\n"
    "Infinity,A,x,2024-03-10 04:00:00\n"
    "1,A,x,2024-02-30 04:00:00\n"
    "1,A,x,2024-03-10 24:00:00\n"
    "1,A,x,2024-03-10 04:60:00\n"
    "1,A,x,2024-03-10T04:00:00\n"
    "1,A,x\n"
    "1,A,x,2024-03-10 04:00:00,\n"
    " \n"
    'voltage,"Substation",remark,ts_hour_floor\n'
    "2,Côte,x,2024-03-10 05:00:00"
)


def make_wide_csv(*lines: tuple[str, str, str]) -> str:
    """Build a wide settlement CSV from (date, settlement point, value) tuples, repeating each value for all 24 hours."""
    return "\n".join(
        [
            WIDE_HEADER,
            *(",".join([day, point, *[value] * 24]) for day, point, value in lines),
        ]
    )


FEED_FILE_ROWS = [
    (1, "voltages", hour(5), VOLTAGE_FILE),
    (2, "voltages", hour(4), VOLTAGE_FILE),
    (3, "voltages", hour(4), ""),
    (4, "voltages", hour(4), "\n\r\n"),
    (5, "voltages", hour(4), "ts_hour_floor,Substation,voltage"),
    (
        6,
        "voltages",
        hour(4),
        "ts_hour_floor,substation,voltage\n2024-03-10 04:00:00,A,1\n",
    ),
    (
        7,
        "voltages",
        hour(4),
        "ts_hour_floor,Substation,voltage,voltage\n2024-03-10 04:00:00,A,1,1\n",
    ),
    (
        8,
        "voltages",
        hour(4),
        'ts_hour_floor,Substation,voltage,"x\n2024-03-10 04:00:00,A,1,1\n',
    ),
    (9, "weather / wind", hour(4), VOLTAGE_FILE),
    (
        -10,
        "node_lmps",
        hour(4),
        "lmp,ResourceNode,ts_hour_floor\n-3.5,N1,2024-03-10 02:30:00\n--,N1,\n",
    ),
    (
        11,
        "zonal_lmps",
        hour(4),
        "ts_hour_floor,zone_id,zonal_lmp\n2024-03-10 02:00:00,Z1,N/A\n,,\n",
    ),
    (
        12,
        "zonal_demand",
        hour(4),
        'ts_hour_floor,zone_id,zonal_demand\n,Z1,"1,204.5"\n,Z1,1204.5\n',
    ),
    (
        13,
        "renew_forecast",
        hour(4),
        "ts_hour_floor,unit_id,renew_forecast\n,007,1\n,1.0,1\n,9223372036854775808,1",
    ),
    (
        14,
        "actuals",
        hour(4),
        "dispatch_date,settlement_point,actual\n2024-03-10 02:10:00,B1,4\n2024-03-10,B1,4",
    ),
    (
        22,
        "actuals_wide",
        hour(1),
        make_wide_csv(
            ("3/10/2024", "B1", "1"), ("2024-03-18", "B1", "2"), ("", "B1", "3")
        ),
    ),
    (
        21,
        "actuals_wide",
        hour(2),
        make_wide_csv(("2024-03-10", "B1", "4"), ("2024-03-10", "B1", "NA")),
    ),
    (
        20,
        "actuals_wide",
        hour(2),
        make_wide_csv(("2024-03-10", "B1", "5"), ("2024-03-10", "b1", "6")),
    ),
    (
        23,
        "actuals_wide",
        hour(3),
        make_wide_csv(("2024-3-10", "B2", "7"), ("2024-03-09", "NULL", "8")),
    ),
    (
        31,
        "metadata",
        hour(2),
        f"{REGISTER_HEADER}\n1,N1,Alder,B1,Z1,130,wind\n1,N1,Alder,B1,Z1,130,wind\n,N,S,B,Z,1,x",
    ),
    (
        30,
        "metadata",
        hour(2),
        f"{REGISTER_HEADER}\n1,N1,Alder,B1,Z1,125,wind\n1,N1,Alder,B1,Z1,126,wind",
    ),
    (
        32,
        "metadata",
        hour(1),
        f"{REGISTER_HEADER}\n1,N1,Alder,B1,Z1,NaN,wind\n50,N1,New,B9,Z1,1,gas\nx,,,,,,",
    ),
]


def _corrupt_rows(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Randomly drop, duplicate or corrupt some (time, key, value, ...) rows and shuffle the result."""
    corrupted_rows = []
    for time, key, value, *rest in rows:
        faults = [
            [],
            [(None, key, value)],
            [(time, None, value)],
            [(time, key, None)],
            [(time, key, NAN)],
            [(time, key, 0.0)],
            [(time, key, value * 16)],
            [(time + timedelta(minutes=30), key, value)],
            [(time + timedelta(microseconds=1), key, value)],
            [(time, key, value), (time, key, value)],
            [(time, key, value), (time, key, value + 1)],
        ]
        variants = rng.choice(faults) if rng.random() < 0.08 else [(time, key, value)]
        corrupted_rows += [(*variant, *rest) for variant in variants]
    return rng.sample(corrupted_rows, len(corrupted_rows))


def _noisy_daily_cycle(offset: int, phase: float, rng: random.Random) -> float:
    """Sample a noisy daily sine wave, rounded to multiples of 1/8 so floating-point sums are exact in any order."""
    return (
        round(
            8 * (20 + 30 * math.sin((offset + phase) * math.pi / 12) + rng.gauss(0, 4))
        )
        / 8
    )


def _generate_actuals(rng: random.Random) -> list[tuple]:
    rows, clean_rows = [], []
    for meter, bid in METER_TO_BID.items():
        for offset in HOURS:
            if 24 * (meter % 5) <= offset < 24 * (meter % 5) + meter % 9 or (
                meter == 103 and offset > 150
            ):
                continue
            delay_hours = (
                rng.choice([1.1] * 40 + [-200, 48, 48.5, 90]) if offset < 70 else 1.1
            )
            if bid in ("B6", "B7"):
                value = (
                    500.0
                    if bid == "B6"
                    else 0.0 if 0 < offset < 120 else _noisy_daily_cycle(offset, 0, rng)
                )
                clean_rows.append((hour(offset), bid, value, meter, hour(offset + 1)))
                continue
            rows.append(
                (
                    hour(offset),
                    bid,
                    _noisy_daily_cycle(offset, meter, rng),
                    meter,
                    hour(offset + delay_hours),
                )
            )
            if rng.random() < 0.05:
                rows.append(
                    (
                        hour(offset),
                        bid,
                        rng.choice([rows[-1][2], 3.0]),
                        meter,
                        hour(offset + 2),
                    )
                )
    return _corrupt_rows(rows, rng) + clean_rows


def _generate_wide_rows(rng: random.Random) -> list[tuple]:
    days = [hour(offset) for offset in HOURS[::24]]
    dates = [
        rng.choice([f"{day:%Y-%m-%d}", f"{day.month}/{day.day}/{day.year}"])
        for day in days
    ]
    keys = [(date, point) for date in dates for point in ("B1", "B2", "B3", "B6")]
    keys += [
        (date, "B1")
        for date in (
            None,
            "",
            "2024-02-30",
            "13/3/2024",
            "2024-03",
            "2024-3-9",
            " 2024-03-09",
        )
    ]
    keys += [
        ("2024-03-10", point)
        for point in (None, "", "B1", " B1 ", "NA", 'say "B1", twice', "two\nlines")
    ]
    return [
        (
            *key,
            *(
                rng.choice([_noisy_daily_cycle(h, 0, rng)] * 20 + [None, NAN])
                for h in range(24)
            ),
        )
        for key in keys
    ]


def _generate_hourly_rows(
    keys: list, baseline: float, rng: random.Random
) -> list[tuple]:
    rows = [
        (hour(offset), key, baseline + _noisy_daily_cycle(offset, phase, rng) * 1.01)
        for phase, key in enumerate(keys)
        for offset in HOURS
    ]
    return _corrupt_rows(rows, rng)


def write_edge_case_market(folder: Path) -> str:
    """Write all market tables to the folder as Parquet and return its path."""
    rng = random.Random(1)
    forecasts = [
        (
            hour(offset),
            unit_id,
            abs(_noisy_daily_cycle(offset, 100, rng)),
            hour(offset - offset % 24 + issue_offset),
        )
        for unit_id in (1, 2, 10, None, 99)
        for offset in HOURS
        for issue_offset in (-14, *rng.sample([-14, -1, 0, 30], rng.randrange(2)))
    ]
    stuck_voltages = [
        (hour(offset), "Fir", 345.1)
        for offset in HOURS
        if offset not in (10, 16, *range(30, 36), *range(50, 57))
    ]
    tables = {
        "actuals": _generate_actuals(rng),
        "actuals_wide": _generate_wide_rows(rng),
        "unit_metadata": REGISTER_ROWS,
        "renew_forecast": _corrupt_rows(forecasts, rng),
        "voltages": _generate_hourly_rows(
            ["Alder", "ALDER", "Birch, East", "Côte", "Gorse", "Stray"], 230, rng
        )
        + stuck_voltages,
        "node_lmps": _generate_hourly_rows(
            ["N1", "N2", "N3", "N4", "N5", "N6", "N7", "HUB"], 0, rng
        ),
        "lmps": [
            (time, value)
            for time, _, value in _generate_hourly_rows(["market"], 5, rng)
        ]
        + [(hour(400), 1.0)] * 2,
        "zonal_demand": _generate_hourly_rows(["Z1", "Z2", "Z3"], 900, rng),
        "zonal_lmps": _generate_hourly_rows(["Z1", "Z2", "z1"], 3, rng),
        "studies": STUDY_ROWS,
        "exclude_periods": EXCLUDE_PERIOD_ROWS,
        "feed_files": FEED_FILE_ROWS,
        "monitored_hours": _corrupt_rows(
            [
                (hour(offset), study_id, 400.0, *[None] * 5)
                for study_id in (1, 7, 99)
                for offset in range(200, 400)
            ],
            rng,
        ),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
