"""Small edge-case tables. All content, including corrupt files and malformed text, is synthetic test data."""

import gzip
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tripdock.schema import (
    DROPOFF,
    MISSING_TOKENS,
    PICKUP,
    TRIP_COLUMNS,
    TRIP_CSV_SCHEMA,
)
from tripdock.tables import SCHEMAS

TIMES_HEADER = f"{PICKUP},{DROPOFF}"
TIMES = "2021-01-05 10:00:00,2021-01-05 10:20:00"

FLEETS = (
    "plain",
    "a b",
    "ü+%20",
    "[x]*{y}",
    "_hidden",
    ".dot",
    "key=value",
    "co:lon",
    "it's ${x}\\",
    "Plain",
    "𝄞",
    "ｚ",
)

VALID_VALUES = {
    "bigint": [
        "1",
        "2",
        "1.0",
        "3.",
        " +4 ",
        "-007",
        "9007199254740993",
        "-9223372036854775808",
        '"5"',
    ],
    "double": ["2.5", "0", "-0.0", ".5", "5.", " 1e2 ", "+1.25E-1", "1e-999", '"7.75"'],
    "timestamp_ntz": [
        "2021-03-14 02:30:00",
        "2021-11-07T01:30:00.5",
        " 2020-02-29 23:59:59.999999 ",
        '"1969-12-31 23:59:59.000001"',
        "9999-12-31 23:59:59",
    ],
    "string": [
        "N",
        "y ",
        " ",
        "none",
        "Null",
        '"a ""q"", c"',
        'say "hi"',
        "back\\",
        '""""',
        "é\u2028",
        "\t",
    ],
}
INVALID_VALUES = {
    "bigint": [
        "1.5",
        "9223372036854775808",
        "１２",
        "1e3",
        "\t1",
        "1 2",
        "+",
        " ",
        "1\u0085",
        " NA",
        ".0",
    ],
    "double": [
        "1d",
        "$12.50",
        "1e999",
        "inf",
        "Infinity",
        "0x1p3",
        '"1,5"',
        ".",
        "1e",
        "1f",
        "1_0",
    ],
    "timestamp_ntz": [
        "2021-02-30 10:00:00",
        "2021-01-01 24:00:00",
        "2021/01/01 10:00:00",
        "2021-01-01",
        "0000-01-01 00:00:00",
        "2021-01-01 10:00:60",
        "2021-01-01 10:00:00Z",
        "2021-01-01 10:00:00.1234567",
        "2021-1-1 10:00:00",
    ],
    "string": ['"open', '"closed"late', '"a""', "too,many"],
}
UNDECLARED_COLUMN_VALUES = {
    "whole": ["1", " -2", "9007199254740993"],
    "pointed": ["1", "2.0"],
    "huge": ["1", "9223372036854775808"],
    "truth": ["true", "FALSE", "True"],
    "letters": ["Y", "N"],
    "mixed": ["1", "true"],
    "index": ["7"],
    "File_Path": ["elsewhere"],
    "vendorid": ["1d"],
    "attempt": ["2021-01-01 00:00:00"],
    "a.b `c` ${d}'": ["x"],
    "": ["nameless"],
    "never": ["NA"],
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def monthly_file_path(fleet: str, period: str) -> str:
    return f"{fleet}/yellow_tripdata_{period}.csv.gz"


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS to the folder as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        random.Random(0).shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "trip_lines": _generate_trip_lines(rng),
        "trip_history": _generate_trip_history(rng),
        "trip_downloads": _generate_trip_downloads(rng),
        "zone_lines": list(enumerate(_ZONE_LINES)),
        "zone_lookup": _ZONE_LOOKUP,
        "daily_rides": [
            (1, 1, 4),
            (1, 1, 4),
            (1, 0, -1),
            (None, None, None),
            (2**62, 32, 2**53 + 1),
        ],
        "dir_entries": _DIR_ENTRIES,
    }


def make_trip(file_path: str, row_index: int, **values: object) -> tuple:
    """Build a trip_history row. Unspecified columns are null."""
    return (file_path, row_index, *(values.get(name) for name in TRIP_COLUMNS))


def _generate_csv_lines(rng: random.Random, error_rate: float) -> list[str]:
    optional_columns = [
        name for name in TRIP_CSV_SCHEMA.types if name not in TRIP_CSV_SCHEMA.required
    ]
    columns = [
        PICKUP,
        DROPOFF,
        *rng.sample(optional_columns, rng.randint(10, 16)),
        *rng.sample(list(UNDECLARED_COLUMN_VALUES), 3),
    ]
    rng.shuffle(columns)
    lines = [
        "",
        "  ",
        ",".join(
            f'"{name}"' if rng.random() < 0.2 else name
            for name in [*columns, columns[0]]
        ),
    ]
    for _ in range(rng.randint(3, 25)):
        fields = []
        for name in columns:
            data_type = TRIP_CSV_SCHEMA.types.get(name)
            draw = rng.random()
            choices = (
                UNDECLARED_COLUMN_VALUES[name]
                if data_type is None
                else (
                    INVALID_VALUES[data_type]
                    if draw < error_rate
                    else VALID_VALUES[data_type]
                )
            )
            fields.append(
                rng.choice([*MISSING_TOKENS, '""', '"NA"'] if draw > 0.85 else choices)
            )
        fields.append("ignored repeat")
        line = ",".join(
            fields[
                : rng.choice([len(fields), len(fields), rng.randint(1, len(fields))])
            ]
        )
        lines += rng.choice([[line], [line], [line, line], [line, "   "]])
    return lines


def _generate_trip_lines(rng: random.Random) -> list[tuple]:
    contents = {
        monthly_file_path(fleet, period): _generate_csv_lines(
            rng, rng.choice(error_rates)
        )
        for fleet in FLEETS
        for period, error_rates in {
            "2020-12": [0],
            "2021-01": [0, 0, 0.1],
            "2021-02": [0, 0.1],
        }.items()
    }
    contents |= {
        monthly_file_path("blank", "2021-01"): ["", " "],
        monthly_file_path("broken header", "2021-01"): [f'"{TIMES_HEADER}', TIMES],
        monthly_file_path("headless", "2021-01"): [TIMES, TIMES],
        monthly_file_path("header twice", "2021-01"): [
            TIMES_HEADER,
            TIMES,
            TIMES_HEADER,
        ],
        monthly_file_path("emptied", "2020-12"): [TIMES_HEADER],
        monthly_file_path("same", "2020-12"): [f"{TIMES_HEADER},extra", ",,0", ",,1.0"],
        monthly_file_path("edited", "2020-12"): [
            f"{TIMES_HEADER},extra",
            ",,0",
            ",,2",
            ",,",
        ],
        monthly_file_path("plain", "2021-03"): [TIMES_HEADER],
        monthly_file_path("plain", "2021-06"): ["  "],
        "yellow_tripdata_2021-01.csv.gz": _generate_csv_lines(rng, 0),
        "deep/er/yellow_tripdata_2021-01.csv.gz": _generate_csv_lines(rng, 0.1),
        monthly_file_path("plain", "2021-13"): _generate_csv_lines(rng, 0),
        monthly_file_path("plain", "2021-01") + ".bak": _generate_csv_lines(rng, 0.1),
    }
    rows, line_id = [], -500_000
    for line_index in range(max(map(len, contents.values()))):
        for path, lines in contents.items():
            if line_index < len(lines):
                line_id += (
                    rng.choice([1, 1, 1, 5000]) if rng.random() < 0.999 else 2**50
                )
                rows.append((line_id, path, lines[line_index]))
    return rows


def _generate_trip_history(rng: random.Random) -> list[tuple]:
    """Generate trips from low-cardinality values so that duplicates, refunds, ties and near-duplicates are common."""
    base_times = [
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 3, 8, 1, 59, 55),
        datetime(2020, 11, 1, 1, 30),
        datetime(2020, 11, 30, 23, 59, 50),
        datetime(2020, 12, 7, 23, 59, 50),
        datetime(2020, 12, 19, 12),
        datetime(1969, 12, 31, 23, 59, 45),
        datetime(1, 1, 2),
        datetime(9999, 12, 28),
    ]
    paths = [
        monthly_file_path(fleet, period)
        for fleet in FLEETS
        for period in ("2020-09", "2020-11", "2020-12")
    ] + ["stray.csv"]
    next_index = dict.fromkeys(paths, 0)
    rows = []

    def append_trip(values: dict) -> None:
        path = rng.choice(paths)
        next_index[path] += rng.choices([0, 1, 3, 2**40], [90, 4, 4, 2])[0]
        rows.extend(
            [make_trip(path, next_index[path], **values)]
            * rng.choices([1, 2, 3], [6, 3, 1])[0]
        )
        next_index[path] += 1

    for _ in range(260):
        pickup = rng.choice(base_times) + timedelta(
            seconds=rng.choice([0, 7, 20, 1800, 1820, 3620.000001])
        )
        values = {
            "vendorid": rng.choice([1, 2]),
            PICKUP: pickup,
            DROPOFF: pickup
            + timedelta(
                seconds=rng.choice([-5, -0.5, 0, 0.9, 1, 60, 61.5, 600, 3600, 90_000])
            ),
            "passenger_count": rng.choice([0, 1, 2**53, 2**53 + 1]),
            "trip_distance": rng.choice(
                [-1.0, 0.0, 1.0, 3.0, 7.0, 10.0, 10.5, 88_000.0]
            ),
            "ratecodeid": 1,
            "store_and_fwd_flag": rng.choice(["N", "n", "N ", "", "null"]),
            "pulocationid": rng.choice([1, 1, 1, 2, 3, -4, 2**62]),
            "dolocationid": rng.choice([1, 2, 2, 3, 999]),
            "payment_type": rng.choice([1, 1, 2, -7]),
            "fare_amount": rng.choice([10.0] * 12 + [10.5, 0.01, 500.0, -10.0, 0.0]),
            "extra": rng.choice([0.0, -0.0]),
            "tip_amount": rng.choice([0.0, 2.0, -1.0]),
            "total_amount": rng.choice([10.0, 12.0, 10.004, 0.0, -10.0]),
        }
        values = {name: value for name, value in values.items() if rng.random() > 0.06}
        append_trip(values)
        for _ in range(rng.choices([0, 1, 3, 20], [10, 5, 4, 1])[0]):
            mutation = rng.choice(["copy", "refund", "drift", "drift", "drift"])
            if mutation == "copy" and "extra" in values:
                values["extra"] = -values["extra"]
            if mutation == "refund" and "total_amount" in values:
                append_trip(values | {"total_amount": -values["total_amount"]})
            for name in (PICKUP, DROPOFF):
                if mutation == "drift" and name in values:
                    values[name] += timedelta(
                        seconds=rng.choice([-5, -3.5, 0, 1.25, 4, 4, 5, 5, 5.000001])
                    )
            append_trip(values)

    rows += [
        make_trip(monthly_file_path(fleet, "2020-12"), 0, extra=-0.0)
        for fleet in ("same", "edited", "emptied")
    ]
    rows += [
        make_trip(monthly_file_path(fleet, "2020-12"), 1, extra=1.0)
        for fleet in ("same", "edited", "edited")
    ]
    rows += [
        make_trip(monthly_file_path("header twice", "2021-01"), 0),
        make_trip("far.csv", 2**63 - 1),
        make_trip("far.csv", 2**63 - 1),
    ]
    return rows


def _generate_trip_downloads(rng: random.Random) -> list[tuple]:
    header = f"{TIMES_HEADER},store_and_fwd_flag"
    valid_csv = f"{header}\n{TIMES},N\n".encode()
    gzipped = gzip.compress(valid_csv, mtime=0)
    payloads = [
        valid_csv,
        valid_csv,
        header.encode(),
        b"\n \n",
        b"\xef\xbb\xbf" + valid_csv,
        b"\xef\xbb\xbf\xef\xbb\xbf" + valid_csv,
        f'\ufeff"{PICKUP}",{DROPOFF}\r\n\r\n  \r\n{TIMES}'.encode(),
        (
            f'{header},"two\nlines"\r\n{TIMES},"a\r\n\n""b"",c"\r\n'
            f'{TIMES},5" wide\n{TIMES},lone\rCR\n{TIMES},last\r'
        ).encode(),
        f'{header}\n{TIMES},"never closed\n{TIMES},N\n'.encode(),
        f"{header}\n{TIMES},N\n{TIMES},N,surplus\n".encode(),
        f"{header}\n{TIMES},N\nsoon,later,N".encode(),
        valid_csv.decode().encode("utf-16"),
        valid_csv + b"\xed\xa0\x80",
        b"<html>Service unavailable</html>",
        b"",
        *(
            "\n".join(_generate_csv_lines(rng, error_rate)).encode()
            for error_rate in (0, 0, 0, 0.02)
        ),
    ]
    invalid_gzips = [
        gzipped[:-3],
        gzipped[:12],
        gzipped[:-8] + bytes(8),
        gzipped + b"\0",
        gzipped + gzipped[:5],
        valid_csv,
        b"",
        None,
    ]
    bodies = [
        *((".csv", payload) for payload in [*payloads, gzipped, None]),
        *((".csv.gz", gzip.compress(payload, mtime=0)) for payload in payloads),
        *((".csv.gz", body) for body in invalid_gzips),
        (
            ".csv.gz",
            gzip.compress(valid_csv[:30])
            + gzip.compress(b"")
            + gzip.compress(valid_csv[30:]),
        ),
        (".csv.GZ", gzipped),
        (".csv.gz?v=1", valid_csv),
    ]
    base_urls = [
        "https://a.example/x/trips",
        "https://b.example/x/trips",
        "https://a.example/../ü " + "long" * 80,
    ]
    attempts = [
        (rng.choice(base_urls) + suffix, 200, body) for suffix, body in bodies * 2
    ]
    for _ in range(30):
        attempts.append(
            (
                rng.choice(base_urls) + ".csv",
                rng.choice([None, 404, 500]),
                rng.choice([None, valid_csv]),
            )
        )
    attempts += [
        ("https://down.example/", 503, None),
        ("https://down.example/", None, None),
    ]
    rng.shuffle(attempts)
    return [
        (3 * index - 10, url, datetime(2021, 3, 14, 2, rng.randrange(4)), status, body)
        for index, (url, status, body) in enumerate(attempts)
    ]


_ZONE_LINES = [
    " ",
    '"Zone",LocationID,"Borough",service_zone,Zone,zone',
    "Old Name,1,North,Ring",
    '"Quay, ""East""",1,North,Ring,ignored,3',
    "Same, 2 ,N/A,None",
    "Same, 2 ,N/A,None",
    "",
    "Cafe\u0301,3,South ",
    "Nowhere,,South,Ring",
    "Too,4,Many,Fields,In,This,Line",
    '"Unclosed,5,South,Ring',
    "New,9007199254740993,south,Ring",
]
_ZONE_LOOKUP = [
    (1, "North", "Old Name", "Ring"),
    (2, None, "Same", None),
    (3, "South ", "Café", None),
    (4, "South", "Retired", "Ring"),
    (-4, None, None, None),
]
_DIR_ENTRIES = [
    ("top.txt", True, b"a\r\nb\rc\n\r\r\n"),
    ("a", False, b"means nothing"),
    ("a/b", False, None),
    ("a/b/.hidden", True, b"\xef\xbb\xbfmarked"),
    ("a/b/_empty", True, b""),
    ("a/b/null", True, None),
    ("a/b/[x] %20*ü\\:", False, None),
    ("a/b/[x] %20*ü\\:/latin", True, b"caf\xe9"),
    ("a/b/[x] %20*ü\\:/notes.gz", True, gzip.compress(b"packed", mtime=0)),
    ("a/bc", False, None),
    ("a/line\nbreak", False, None),
    ("a/line\nbreak/surrogate", True, b"\xed\xa0\x80"),
    ("a/replacement", True, "\ufffd\0".encode()),
    ("a_", False, None),
    ("a_/large", True, b"x" * 300_000),
]
