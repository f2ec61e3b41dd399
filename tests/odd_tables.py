"""Small synthetic input tables that consist mostly of edge cases.

Each column is sampled from a small pool of values, so nulls, ties, boundary values, zero divisors,
duplicate rows and unmatched join keys all occur many times.
"""

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet

from skyledger import schemas
from skyledger.sources.datasets import INPUT_SCHEMAS, table_path
from tests.support import make_arrow_table, make_zip_archive

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

CODES = [
    "AAA",
    "AAA",
    "AAA",
    "BBB",
    "BBB",
    "CCC",
    "DDD",
    "aaa",
    "ÄÖÜ",
    "TOO-LONG-CODE",
    "",
]
DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-01-07",
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
]
DELAY_MINUTES = [None, -20, 0, 14.9, 15, 59, 60, 119, 120, 179, 180, 900]
DISTANCES_MILES = [None, -5, 0, 0.1, 299, 300, 499, 500, 600, 1000, 1500, 2499, 2500]
HHMM_TIMES = [
    None,
    -5,
    0,
    600,
    645,
    730,
    815,
    900,
    1000,
    1075,
    1200,
    1500,
    2359,
    2400,
    2575,
]
FLAGS = [False] * 8 + [True, None]
TAIL_NUMBERS = ["N1", "N1", "N1", "N2", "N3", "N4", "n1", "N9", None]

DATE_STRINGS = [
    *(
        "2024-01-07",
        "1/7/2024",
        "12/31/2024 12:00:00 AM",
        " 2024-02-29 ",
        "2024-03-01T08:30",
    ),
    *("2/30/2024", "2024-13-01", "2024", "0000-01-01", "soon", "", None),
]
NUMBER_STRINGS = [
    *(
        "0830",
        "830.0",
        "-5",
        "+15",
        "14.995",
        "14.95",
        "-0.005",
        ".5",
        "7.",
        " 2400 ",
        "32768",
    ),
    *(
        "2147483648",
        "99999999.995",
        "9" * 45,
        "1e3",
        "NaN",
        "08:30",
        "1,204",
        "-",
        "",
        None,
    ),
]
FLAG_STRINGS = ["0.00", "0", "1.00", "1", "2", "0.5", "-1", "yes", "", None]
CODE_STRINGS = [
    "AA",
    "AA",
    "DL",
    "aa",
    "\tAA",
    f"UA{NO_BREAK_SPACE}",
    'a,"b"\r\nc',
    "Ñ",
    " ",
    None,
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    rng = random.Random(7)

    def sample_rows(
        count: int, id_column: str | None = None, **pools: list
    ) -> list[dict]:
        rows = [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]
        rows += [dict(rows[0]) for _ in range(count // 3)] + [
            dict(row) for row in rows[:10]
        ]
        rng.shuffle(rows)
        return [
            row | ({id_column: 2 * index + 1} if id_column else {})
            for index, row in enumerate(rows)
        ]

    def get_string_pools(columns) -> dict[str, list]:
        pools = {
            schemas.DATE: DATE_STRINGS,
            schemas.BOOLEAN: FLAG_STRINGS,
            schemas.STRING: CODE_STRINGS,
        }
        return {
            header: pools.get(data_type, NUMBER_STRINGS)
            for header, _, data_type in columns
        }

    def make_csv(columns, format_header, exclude=()) -> str:
        pools = {
            name: pool
            for name, pool in get_string_pools(columns).items()
            if name not in exclude
        }
        header = rng.sample(sorted(pools), len(pools))
        records = [[row[name] for name in header] for row in sample_rows(30, **pools)]
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [map(format_header, header), *records, [], records[0][:9]]
        )
        return buffer.getvalue()

    flights = sample_rows(
        600,
        "flight_id",
        flight_date=[*DATES, None],
        carrier_code=["AA", "AA", "DL", "UA", "aa", "WN", None],
        tail_number=[*TAIL_NUMBERS, "N" * 21],
        origin_airport=[*CODES, None],
        destination_airport=[*CODES, None],
        scheduled_departure_time=HHMM_TIMES,
        scheduled_arrival_time=HHMM_TIMES,
        departure_delay=DELAY_MINUTES,
        arrival_delay=DELAY_MINUTES,
        cancelled=FLAGS,
        diverted=FLAGS,
        distance=DISTANCES_MILES,
    )
    ops_flights = sample_rows(
        300,
        "flight_id",
        flight_date=DATES,
        reporting_airline=["AA", "aa", "LONGER"],
        flight_number=["1", "01", None],
        tail_number=TAIL_NUMBERS,
        origin=CODES,
        dest=CODES,
        crs_dep_time=HHMM_TIMES,
        dep_delay_minutes=DELAY_MINUTES,
        arr_delay_minutes=DELAY_MINUTES,
        cancelled=FLAGS,
        cancellation_code=["A", "B", "C", "D", "a", "AB", None],
        diverted=FLAGS,
        distance=DISTANCES_MILES,
        air_time=[None, -10, 61.5],
    )
    staging_flights = [
        {header: flight.get(name) for header, name, _ in schemas.MONTHLY_COLUMNS}
        | {"cancelled": rng.choice([0, 0, 0, 1, 2, 0.5, None]), "diverted": 0}
        | rng.choice(
            [{}, {}, {}, {"origin": None}, {"flightdate": None}, {"crsdeptime": 1}]
        )
        for flight in rng.choices(ops_flights, k=150)
    ]
    extract_csv = make_csv(schemas.EXTRACT_COLUMNS, str.upper)
    monthly_csv = make_csv(schemas.MONTHLY_COLUMNS, str.title)
    archives = {
        "cut.zip": make_zip_archive({"a.csv": extract_csv})[:-40],
        "empty.zip": make_zip_archive({"a.csv": ""}),
        "header.zip": make_zip_archive({"a.csv": "FL_DATE,NOTE\n"}),
        "none.zip": make_zip_archive({"notes.txt": "nothing"}),
        "one.zip": make_zip_archive({"deep/a.csv": BYTE_ORDER_MARK + extract_csv}),
        "same.zip": make_zip_archive({"deep/a.csv": BYTE_ORDER_MARK + extract_csv}),
        "two.zip": make_zip_archive(
            {
                "z.csv": make_csv(schemas.EXTRACT_COLUMNS, str.upper, ["dest"]),
                "a.csv": extract_csv,
            }
        ),
        "upper.zip": make_zip_archive({"A.CSV": extract_csv}),
    }
    monthly_files = {
        "again.csv": monthly_csv,
        "empty.csv": "",
        "flagless.csv": make_csv(schemas.MONTHLY_COLUMNS, str.lower, ["diverted"]),
        "header.csv": "Cancelled,Diverted\n",
        "marked.csv": BYTE_ORDER_MARK + monthly_csv,
        "padded.csv": make_csv(schemas.MONTHLY_COLUMNS, " {} ".format, ["airtime"]),
    }
    return {
        "flight_archives": [
            {"archive_name": n, "content": c} for n, c in archives.items()
        ],
        "flight_extracts": sample_rows(
            400, **get_string_pools(schemas.EXTRACT_COLUMNS)
        ),
        "flights": flights,
        "flight_fare_sales": sample_rows(
            900,
            flight_id=[*range(1, 1600, 2), 2, 4],
            fare_class=[
                "Economy",
                "Economy",
                "Premium Economy",
                "Business",
                "economy",
                "x" * 31,
            ],
            seat_capacity=[-1, 0, 8, 200],
            passengers=[-1, 0, 1, 8, 9],
            average_fare=[-1, 0, 0.01, 200],
            ticket_revenue=[-0.01, 0, 0.01, 1.01, 30_000, 9_999_999.99],
        ),
        "monthly_files": [
            {"file_name": n, "content": c} for n, c in monthly_files.items()
        ],
        "staging_flights": staging_flights,
        "ops_flights": ops_flights,
        "airport_source": [
            {
                "code": "AAA",
                "name": "é" * 151,
                "country": "US",
                "lat": 1.0000005,
                "lon": -1e9,
            },
            {
                "code": "BBB",
                "name": "",
                "subd": "ABC",
                "country": "US",
                "lat": float("nan"),
            },
            {"code": "CCC", "name": "Lower", "country": "us", "lat": 1.0, "lon": 2.0},
            {"code": "DDD", "country": "US", "lat": float("inf"), "lon": -0.0000005},
            {"code": "EEE"},
        ],
        "aircraft": [
            {"tail_number": "N1", "model": "Big", "seat_capacity": 4},
            {"tail_number": "N2", "model": "big", "seat_capacity": 0},
            {"tail_number": "N3", "seat_capacity": -3},
            {"tail_number": "N4", "model": "m" * 51},
        ],
        "ticket_classes": [
            {"class_id": class_id, "class_name": name, "price_multiplier": 1}
            for class_id, name in enumerate(
                ["Economy", "Premium Economy", "Business"], start=1
            )
        ],
        "customers": sample_rows(
            40,
            "customer_id",
            first_name=["Ann", "ÉVA", ' O\'Neil, "Jr"', "", "x" * 51, None],
            last_name=["Lee", "Two\nLines", None],
            loyalty_tier=["Basic", "Gold", "Platinum", "gold", "Silver "],
        ),
        "bookings": sample_rows(
            1200,
            "booking_id",
            flight_id=[*range(1, 500, 2), 2],
            customer_id=[*range(1, 90, 2), 2],
            class_id=[1, 1, 2, 3, 9],
            ticket_price=[-100, 0, 0.01, 100, 250.55, 99_999.99],
            booking_date=["2023-01-01", "2023-12-24", "2023-12-25", *DATES],
        ),
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet; tables without rows are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = make_arrow_table(schema, rows_by_table.get(name, []))
        pyarrow.parquet.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)
