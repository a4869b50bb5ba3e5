"""Small input tables sampled from edge cases. All data, including the corrupted text, is synthetic."""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import parse_ts, make_line_rows
from tillcast.functions.dates import to_date_key
from tillcast.schemas import RECEIPTS

RECEIPT_HEADER = ",".join(RECEIPTS.names)
RECEIPT_LINE = (
    "1,2022-07-01 12:00:00,F1,Harbour Grill,R1,Norland,Port Ash,10.0,20.0,T1,20.0,0.1,2"
)

EDGE_CASE_TEXTS = [
    "Fish, Chips",
    'The "Inn"',
    '"',
    '""',
    'quote\\"',
    "back\\",
    "  padded ",
    " ",
    "#1 Deli",
    "two\nlines",
    "two\r\nlines",
    "two\rlines",
    "tab\tbed",
    "null",
    "nul, \0",
    "Café",
    "Cafe\u0301",
    "\uff21",
    "\U0001f964",
    "long " * 1200,
]

_RESTAURANTS = (
    ["R1"] * 8
    + ["R2"] * 4
    + ["r1", "R1 ", "É", "E\u0301", "\uff21", "\U0001f964", "", None]
)
_COORDINATES = [(10.0, 20.0)] * 6 + [
    (10.004, 19.996),
    (10.005, 20.005),
    (10.02, 20.02),
    (10.06, 20.06),
    (20.0, 10.0),
    (1.005, -0.125),
    (1.01, -0.13),
    (0.0, 0.0),
    (-0.001, 0.001),
    (5.0, 179.9999),
    (5.0, -179.9999),
    (89.99, 0.0),
    (89.99, 180.0),
    (95.0, 200.0),
    (None, 20.0),
    (10.0, None),
]
_DAYS = [
    start_date + timedelta(days=offset)
    for start_date in (
        date(2021, 12, 30),
        date(2022, 3, 12),
        date(2022, 5, 30),
        date(2022, 6, 29),
        date(2022, 7, 30),
    )
    for offset in (0, 1, 2, 3, 9, 10, 16)
] + [
    date(2022, 9, 30),
    date(2022, 10, 1),
    date(2022, 11, 6),
    date(2022, 12, 31),
    date(2023, 1, 1),
]
# Dates typical of faulty clocks, plus one in the Julian-to-Gregorian cutover gap.
_DAYS += [
    date(2000, 1, 1),
    date(1970, 1, 1),
    date(1, 1, 2),
    date(9999, 12, 30),
    date(1582, 10, 10),
]
# Includes times skipped or repeated by DST transitions, and gaps of exactly and just over 30 minutes.
_TIMES = [
    "00:00:00",
    "01:30:00",
    "02:30:00",
    "12:00:00",
    "12:30:00",
    "13:00:01",
    "13:20:00",
    "23:59:59.999999",
]
_TEMPERATURES = [
    None,
    -3.5,
    0.0,
    0.1,
    5.0,
    15.0,
    15.1,
    24.9,
    25.0,
    25.1,
    26.0,
    30.0,
    35.0,
    41.3,
]
_BAD_DATES = [None, 0, 2022, 202207, 20220230, 20221305, 20220700, 202207011, -20220701]
_WHITESPACE_CASES = ["", " ", "   ", "a", "a b a", " a", "a  b", "b a  ", "a\tb", "a b"]
_LINES = [*_WHITESPACE_CASES, "A a.", "é é", "Ａ \U0001f964"]
# One minute with a burst of a single word, and one with only a blank line.
_ISOLATED_LINES = [
    (300, parse_ts("2022-03-13 02:10"), None, "flash " * 40),
    (301, parse_ts("2022-03-14 09:00"), None, "  "),
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "receipts": _with_duplicates(rng, [_random_receipt(rng) for _ in range(900)]),
        "weather": _with_duplicates(rng, [_random_reading(rng) for _ in range(600)]),
        "receipt_corrections": _with_duplicates(
            rng, [_random_correction(rng, i) for i in range(200)]
        ),
        "weather_revisions": _with_duplicates(
            rng, [_random_revision(rng, i) for i in range(250)]
        ),
        "receipt_csv": make_line_rows(_build_receipt_files()),
        "weather_csv": make_line_rows(_build_weather_files()),
        "text_lines": [_random_text_line(rng, i) for i in range(300)] + _ISOLATED_LINES,
        "documents": list(
            enumerate(
                [
                    None,
                    "",
                    "\n",
                    "\r\n",
                    "\n\n",
                    "a\r\rb \r\n",
                    " \n a\n\r",
                    "a\u2028b",
                    *_LINES,
                ]
            )
        ),
    }


def _with_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.05 else value


def _random_receipt(rng: Random) -> dict:
    lat, lng = rng.choice(_COORDINATES)
    restaurant = rng.choice(_RESTAURANTS)
    use_default_location = restaurant == "R1" and rng.random() < 0.5
    receipt_ids = [f"T{rng.randrange(400)}"] * 10 + [
        f"K/{rng.randrange(30):03}",
        "x",
        "",
        None,
    ]
    return {
        "id": _maybe_null(rng, rng.randrange(700)),
        "date_time": _maybe_null(
            rng, parse_ts(f"{rng.choice(_DAYS)} {rng.choice(_TIMES)}")
        ),
        "franchise_id": rng.choice(["F1", "F1", "F2", "", None]),
        "franchise_name": rng.choice([*EDGE_CASE_TEXTS, "", None]),
        "restaurant_franchise_id": restaurant,
        "country": rng.choice(["Norland", "Norland", "Sudland", "", None]),
        "city": rng.choice(["Port Ash", "Port Ash", " Port Ash", None]),
        "lat": 10.0 if use_default_location else lat,
        "lng": 20.0 if use_default_location else lng,
        "receipt_id": rng.choice(receipt_ids),
        "total_cost": rng.choice([None, -12.5, 0.0, 0.001, 7.25, 19.99, 42.0, 4200.0]),
        "discount": rng.choice([None, -0.1, 0.0, 0.0, 0.15, 0.5, 1.0, 15.0]),
        "items_count": rng.choice([None, -1, 0, 1, 2, 3, 4, 10, 11]),
    }


def _random_reading(rng: Random) -> dict:
    lat, lng = rng.choice(_COORDINATES[4:])
    date_key = (
        rng.choice(_BAD_DATES)
        if rng.random() < 0.08
        else to_date_key(rng.choice(_DAYS))
    )
    return {
        "wthr_date": date_key,
        "lat": lat,
        "lng": lng,
        "avg_tmpr_c": rng.choice(_TEMPERATURES),
    }


def _random_change_time(rng: Random) -> datetime:
    return parse_ts("2023-02-01") + timedelta(hours=rng.randrange(3))


def _random_correction(rng: Random, change_id: int) -> dict:
    voided = rng.random() < 0.25
    change = {
        "change_id": change_id,
        "changed_at": _random_change_time(rng),
        "voided": voided,
    }
    return (
        change
        | ({} if voided else _random_receipt(rng))
        | {"id": _maybe_null(rng, rng.randrange(600, 730))}
    )


def _random_revision(rng: Random, revision_id: int) -> dict:
    return {
        "revision_id": revision_id,
        "issued_at": _random_change_time(rng),
    } | _random_reading(rng)


def _random_text_line(rng: Random, line_id: int) -> tuple:
    start = parse_ts(rng.choice(["2022-03-12 23:59:00", "2022-03-13 01:59:00"]))
    received_at = start + timedelta(
        milliseconds=rng.randrange(0, 150_000, 500) - rng.randrange(2)
    )
    delay = timedelta(milliseconds=rng.choice([-200, 0, 900, 10_000, 10_001, 600_000]))
    return (
        line_id,
        received_at,
        _maybe_null(rng, received_at - delay),
        rng.choice(_LINES),
    )


def _build_receipt_files() -> dict[str, list[str]]:
    def make_line(**overrides: str) -> str:
        return ",".join(
            (dict(zip(RECEIPTS.names, RECEIPT_LINE.split(","))) | overrides).values()
        )

    def reverse_fields(line: str) -> str:
        return ",".join(reversed(line.split(",")))

    names = [
        '"Fish, Chips"',
        '"The ""Inn"""',
        '""',
        '""""',
        " pad ",
        'in"side',
        '"open',
        '"shut"x',
        "a\\",
        '"a\\"',
    ]
    numbers = ["", '"7"', "-0", "007", "2.5", "2147483648", "9" * 19]
    numbers += ["+7", " 7", "7.", ".5", "1e3", "NaN", "n/a", "٧"]
    timestamps = [
        "",
        "2022-03-13 02:30:00",
        "2020-02-29 23:59:59",
        "2022-02-30 10:00:00",
        "2022-07-01 24:00:00",
        "2022-07-01 12:00:60",
        "2022-07-01T12:00:00",
        "2022-7-1 12:00:00",
        "2022-07-01 12:00:00 ",
        "2022-07-01",
    ]
    return {
        "names.csv": [
            RECEIPT_HEADER,
            *(make_line(franchise_name=name) for name in names),
        ],
        "numbers.csv": [
            RECEIPT_HEADER,
            *(
                make_line(id=text, total_cost=text, items_count=text)
                for text in numbers
            ),
        ],
        "times.csv": [
            RECEIPT_HEADER,
            *(make_line(date_time=text) for text in timestamps),
        ],
        "shapes.csv": [
            RECEIPT_HEADER,
            "",
            " ",
            RECEIPT_HEADER,
            make_line(),
            make_line(),
            make_line() + ",",
            "1,2",
            "," * 12,
            "",
        ],
        "widening.csv": [
            RECEIPT_HEADER,
            make_line(),
            make_line(id="2147483648", items_count="2.5", receipt_id=""),
        ],
        "Back Wards+%20.CSV": [
            reverse_fields(RECEIPT_HEADER).upper(),
            reverse_fields(make_line(id="2")),
        ],
        "north/extra.csv": [
            '"note",' + RECEIPT_HEADER + ",note",
            '"a,b",' + make_line(id="3") + ",",
            make_line(),
        ],
        "_missing.csv": [
            RECEIPT_HEADER.removesuffix(",items_count"),
            RECEIPT_LINE.removesuffix(",2"),
        ],
        ".doubled.csv": [RECEIPT_HEADER + ",LAT", RECEIPT_LINE + ",10.0"],
        "headless.csv": [RECEIPT_LINE, make_line(id="4"), RECEIPT_LINE],
        "broken header.csv": ['"' + RECEIPT_HEADER, RECEIPT_LINE],
        "empty header.csv": ["", RECEIPT_LINE],
        "only héader.csv": [RECEIPT_HEADER],
    }


def _build_weather_files() -> dict[str, list[str]]:
    return {
        "names.csv": [
            "wthr_date,lat,lng,avg_tmpr_c",
            "20220701,10.004,20,28.5",
            "20220313,10,20,4",
            "20220230,10,20,28",
            "202207,10,20,28",
            "2022-07-01,10,20,warm",
            "20220701,,20,-0.0",
            "20220701,10,20",
        ],
        "turned.csv": [
            "AVG_TMPR_C,lng,lat,wthr_date",
            "25,20,10,20220701",
            "0,20,10,020220701",
        ],
        "short.csv": ["wthr_date,lat,lat", "20220701,10,10"],
    }
