"""Small synthetic test tables covering edge cases and malformed rows.

Each table is skewed: one hot key or one group of duplicates holds about a third of the rows.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tripflow.sources import schemas

TABLE_SCHEMAS = {
    "taxi_zones": schemas.ZONES_SCHEMA,
    "yellow_trips": schemas.build_trip_schema("yellow"),
    "green_trips": schemas.build_trip_schema("green"),
    "trip_csv_lines": schemas.TRIP_LINES_SCHEMA,
    "ledger_blocks": schemas.BLOCKS_SCHEMA,
    "ledger_transactions": schemas.TRANSACTIONS_SCHEMA,
    "access_lines": schemas.ACCESS_LINES_SCHEMA,
}

TRIP_HEADER = ",".join(schemas.get_fleet_column_mapping("yellow"))

# The borough pairs ('A to B', null) and ('A', 'B') produce the same route label.
ZONES = [
    (1, "Airfield", "Runway, East", "Airports"),
    (2, "North", 'The "Old" Mill', "Core"),
    (3, "North", " padded ", "Core"),
    (4, "north", "two\nlines", "Core"),
    (5, "A", "carriage\r\nreturn\r", None),
    (6, "B", "back\\slash\\", "N/A"),
    (7, "A to B", "#hash", "N/A"),
    (8, None, None, None),
    (9, "", "", ""),
    (10, "Østø", "\U0001f695 ～", "Outer"),
    (11, "Østø", '""', "Outer"),
    (0, "Unknown", "null", "Outer"),
    (-5, "Unknown", " ", "Outer"),
    (2**40, "Island", "Far", "Outer"),
    (2**40 + 1, "Island", "Farther", "Outer"),
    (77, "Deserted", "No trips", "Outer"),
]

EDGE_CASE_TIMESTAMPS = [
    *(
        "2023-02-01 00:00:00",
        "2023-02-06 23:59:59",
        "2023-02-07 00:00:00",
        "2023-03-12 02:30:00",
    ),
    *(
        "2023-11-05 01:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
    ),
    *(
        "9999-12-31 23:59:59",
        " 2023-02-03 10:00:00 ",
        "2023-02-30 10:00:00",
        "2023-02-03T10:00:00",
    ),
    *("2023-02-03 24:00:00", "2023-02-03 10:00:0Z", "2023-02-03", "N/A", "", None),
]
EDGE_CASE_AMOUNTS = [
    *(
        "0",
        "-0.0",
        "50",
        "50.01",
        "-3.5",
        " 60.25 ",
        "9999999999.99",
        "99999999999",
        "1.999",
    ),
    *("1e2", "12,50", "$7.00", "+5", "5.", ".5", "NaN", "٥", "7\t", "", None),
]
EDGE_CASE_NUMBERS = [
    "0",
    "00",
    " 2 ",
    "999999999",
    "1.0",
    "-1",
    "+1",
    "1\n",
    "-",
    "x",
    "",
    None,
]


def _maybe_inject_edge_case(rng, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else default


def _generate_trip_fields(rng):
    zone_ids = [zone[0] for zone in ZONES[:13]]
    pickup_index = rng.randrange(len(zone_ids))
    route = (
        zone_ids[pickup_index],
        zone_ids[min(max(pickup_index + rng.choice([-1, -1, 0, 1]), 0), 11)],
    )
    route = rng.choices([route, (2, 3), (2**40, 2**40 + 1)], [62, 35, 3])[0]
    day = rng.choice([rng.randrange(365), rng.randrange(30, 38)])
    pickup = datetime(2023, 1, 1) + timedelta(days=day, seconds=rng.randrange(86_400))
    duration = _maybe_inject_edge_case(
        rng, rng.randrange(9_000), [0, -60, 10_800, 10**5]
    )
    dropoff = pickup + timedelta(seconds=duration)
    fare = rng.choice([8.5, 9.25, 10.0, 11.5, 12.0, 12.5, 13.0, 75.5])
    return (
        _maybe_inject_edge_case(rng, str(pickup), EDGE_CASE_TIMESTAMPS),
        _maybe_inject_edge_case(rng, str(dropoff), EDGE_CASE_TIMESTAMPS),
        _maybe_inject_edge_case(rng, rng.choice("0112"), EDGE_CASE_NUMBERS),
        _maybe_inject_edge_case(
            rng, rng.choice(["0.5", "1", "1.5", "2.0"]), EDGE_CASE_AMOUNTS
        ),
        *(
            _maybe_inject_edge_case(rng, zone_id, [zone_id, zone_id, None, 999])
            for zone_id in route
        ),
        _maybe_inject_edge_case(rng, rng.choice("1124"), EDGE_CASE_NUMBERS),
        _maybe_inject_edge_case(rng, str(fare), EDGE_CASE_AMOUNTS),
        _maybe_inject_edge_case(
            rng, rng.choice(["0.0", "0.0", "0.1", "0.3", "2"]), EDGE_CASE_AMOUNTS
        ),
    )


def _trips(rng, fleet):
    files = [f"{fleet}_2023-{month:02d}.csv" for month in (1, 2, 2, 2, 7, 12)]
    files += [f"{fleet} 2023-13 (copy)+100%.csv", "in/out=1.csv", "_07", "07", "7", ""]
    trips = [_generate_trip_fields(rng) for _ in range(700)]
    trips += rng.sample(trips, 30)
    trips += [
        (*trip[:7], f"-{trip[7]}", f"-{trip[8]}") for trip in rng.sample(trips, 40)
    ]
    hot_trip = (
        "2023-02-02 23:50:00",
        "2023-02-03 00:00:00",
        "1",
        "0.2",
        2,
        3,
        "1",
        "12.0",
        "2.4",
    )
    trips += [hot_trip] * 350 + [(None,) * 9] * 2
    rng.shuffle(trips)
    return [
        (3 * index - 100, rng.choice(files), *trip) for index, trip in enumerate(trips)
    ]


def _generate_trip_lines(rng):
    def generate_line():
        values = [
            "" if field is None else str(field).strip("\n")
            for field in _generate_trip_fields(rng)
        ]
        return ",".join(
            f'"{value}"' if rng.random() < 0.1 else value for value in values
        )

    invalid_lines = [
        TRIP_HEADER,
        TRIP_HEADER.upper(),
        "",
        " ",
        "," * 8,
        "," * 9,
        "1,2",
        "x" * 50_000,
    ]
    deliveries = [
        ("2023-01", 1),
        *(("2023-02", n) for n in (1, 3, 2)),
        ("02", 0),
        ("", 1),
    ]
    lines = [
        (f"trips {month}_r{revision}_{part}.csv", month, revision, text)
        for month, revision in deliveries
        for part in range(2)
        for text in [
            *invalid_lines,
            generate_line() + "\r",
            *(generate_line() for _ in range(25)),
        ]
    ]
    lines += [
        ("full.csv", "2023/03", 1, "," * 8),
        ("bare.csv", "2023/03", 2, TRIP_HEADER),
    ]
    return [(index, *row) for index, row in enumerate(lines)]


def _generate_blocks(rng):
    def to_epoch_seconds(*date_parts):
        return int(datetime(*date_parts, tzinfo=UTC).timestamp())

    month_boundaries = [
        to_epoch_seconds(2015, month, 1) + offset
        for month in (9, 10, 11)
        for offset in (-1, 0)
    ]
    edge_case_times = [
        *map(str, month_boundaries),
        f" {month_boundaries[1]} ",
        "0",
        "9999999999",
        "14411520000",
        "-",
        None,
    ]
    blocks = [
        (
            f"b{number}",
            _maybe_inject_edge_case(rng, number, [None, 2**40, 7]),
            _maybe_inject_edge_case(
                rng,
                f"b{number - 1}",
                [None, "b3", "lost", f"b{number}", f"b{number + 1}"],
            ),
            _maybe_inject_edge_case(
                rng, rng.choice(["a1", "a1", "a2", "a3", "a4"]), [None, "", "A1"]
            ),
            _maybe_inject_edge_case(
                rng, str(rng.choice([999, 10_000, 540])), [*EDGE_CASE_NUMBERS, "9" * 17]
            ),
            _maybe_inject_edge_case(
                rng,
                str(to_epoch_seconds(2015, 9, 20) + number // 2 * 30_000),
                edge_case_times,
            ),
            _maybe_inject_edge_case(rng, str(rng.randrange(4)), EDGE_CASE_NUMBERS),
        )
        for number in range(1, 120)
    ]
    hot_block = (
        "b0",
        0,
        None,
        "a2",
        "10000",
        str(to_epoch_seconds(2015, 10, 2)),
        "200",
    )
    return [*blocks, *rng.sample(blocks, 10), *[hot_block] * 60]


def _generate_transactions(rng):
    def generate_row(tx_hash, block, sender, receiver):
        return (
            tx_hash,
            None if block is None else f"b{block}",
            (
                None
                if block is None
                else _maybe_inject_edge_case(rng, block, [None, -(2**63), 2**63 - 1, 7])
            ),
            _maybe_inject_edge_case(rng, rng.choice("0012"), EDGE_CASE_NUMBERS),
            sender,
            receiver,
            _maybe_inject_edge_case(
                rng, str(rng.randrange(10**20)), ["9" * 28, "9" * 29, "1e5", None]
            ),
            _maybe_inject_edge_case(rng, "21000", [*EDGE_CASE_NUMBERS, "9" * 12]),
            _maybe_inject_edge_case(
                rng, "50000000000001", [*EDGE_CASE_NUMBERS, "9" * 20, "9" * 21]
            ),
        )

    def generate_address():
        return _maybe_inject_edge_case(
            rng, f"a{max(0, rng.randrange(-15, 30))}", [None, "", "A1", "a1 ", "～"]
        )

    mined = [
        generate_row(
            f"t{n}",
            max(0, rng.randrange(-60, 125)),
            generate_address(),
            generate_address(),
        )
        for n in range(400)
    ]
    duplicate_hash_rows = [
        generate_row(f"again{n}", block, generate_address(), generate_address())
        for n in range(30)
        for block in rng.sample([None, 5, 9, 50, 130, 131], rng.randint(1, 3))
    ]
    relays = ["a1", *(f"relay{n}" for n in range(30))]
    chain = [generate_row(f"chain{n}", 4, relays[n + 1], relays[n]) for n in range(30)]
    disconnected = [
        generate_row("own", 4, "hermit", "hermit"),
        generate_row("pair", 4, "\U0001f695", "｟"),
    ]
    rows = [
        *mined,
        *duplicate_hash_rows,
        *chain,
        *disconnected,
        generate_row("orphan", 130, "ghost", "a1"),
    ]
    return [*rows, *rng.sample(rows, 20), *[mined[0]] * 250]


def _generate_access_log_lines(rng):
    # The log spans the hour skipped by daylight saving time in the session time zone.
    start = datetime(2023, 3, 12, 1, 30)

    def generate_record(index, received_at):
        event_time = int(received_at.replace(tzinfo=UTC).timestamp()) - rng.choice(
            [0, 0, 1, 3, 4, 900]
        )
        fields = [
            str(index),
            _maybe_inject_edge_case(
                rng, f"h{max(0, rng.randrange(-6, 12))}", ["", "H0", "hé", "h0\t"]
            ),
            _maybe_inject_edge_case(
                rng, str(event_time), ["", "-", "0", "99999999999", "1.5"]
            ),
            _maybe_inject_edge_case(rng, "GET", ["get", "POST", ""]),
            _maybe_inject_edge_case(
                rng,
                rng.choice(
                    ["/a.gif", "/a.gif", "/b.html", f"/page{rng.randrange(300)}"]
                ),
                [
                    "",
                    "/a.GIF",
                    "/gifts/",
                    "/x,y",
                    "/～",
                    "/\U0001f695",
                    "/" + "y" * 9_000,
                ],
            ),
            _maybe_inject_edge_case(
                rng,
                str(rng.choice([200, 200, 404, 500])),
                ["", "20", "2000", "5xx", "000"],
            ),
            _maybe_inject_edge_case(
                rng, str(rng.randrange(5_000)), ["-", "", "0", "1e3", str(2**40), "-1"]
            ),
        ]
        return ",".join(fields[: _maybe_inject_edge_case(rng, 7, range(7))])

    arrival_times = [
        start + timedelta(seconds=rng.uniform(0, 7_200)) for _ in range(100)
    ]
    arrival_times += [
        start + timedelta(seconds=rng.randrange(3_500, 3_800, 10)) for _ in range(100)
    ]
    arrival_times += [start + timedelta(hours=1)] * 100
    lines = [
        (
            received_at,
            " ".join(
                generate_record(index, received_at)
                for _ in range(rng.choice([0, 1, 1, 2, 5]))
            ),
        )
        for index, received_at in enumerate(arrival_times)
    ]
    lines += [(rng.choice(arrival_times), text) for _, text in rng.sample(lines, 20)]
    # Add one gap of exactly 30 minutes and one that is a microsecond longer.
    for offset in (
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
    ):
        lines.append((start + offset, "1,patient,1,GET,/,200,1"))
    # The last line advances the watermark exactly to the end of a window.
    lines += [(start + timedelta(hours=2, seconds=seconds), "") for seconds in (20, 33)]
    rng.shuffle(lines)
    return [(index, *line) for index, line in enumerate(lines)]


def write_tables(output_dir, **tables):
    """Write all seven tables to `output_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = make_arrow_table(schema, tables.get(name, []))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet", row_group_size=500)
    return str(output_dir)


def write_edge_case_tables(output_dir, seed=7):
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        taxi_zones=ZONES,
        yellow_trips=_trips(rng, "yellow"),
        green_trips=_trips(rng, "green"),
        trip_csv_lines=_generate_trip_lines(rng),
        ledger_blocks=_generate_blocks(rng),
        ledger_transactions=_generate_transactions(rng),
        access_lines=_generate_access_log_lines(rng),
    )
