"""Tests for column functions, using plain Python as the reference where an equivalent exists."""

import csv
import itertools
import math
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, transform

from tests.support import parse_ts, evaluate, make_df
from tillcast.functions import csv_fields, dates, geo, orders, words
from tillcast.rules import Rules
from tillcast.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    SIZE_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)


def assert_maps(spark, column_fn, data_type, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate(spark, column_fn(col("value")), data_type, cases)))
        == cases
    )


@pytest.mark.parametrize("decimals", [-1, 0, 1, 2, 3, 4, 7])
def test_round_coordinate_matches_decimal_half_up(spark, decimals):
    rng = Random(decimals)
    midpoints = [
        float(f"{rng.randrange(-2_000_000, 2_000_000)}.5e{-decimals}")
        for _ in range(1500)
    ]
    adjacent_floats = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    values = [
        *midpoints,
        *adjacent_floats,
        *(rng.uniform(-180, 180) for _ in range(1500)),
        1.005,
        -0.125,
        1e15 + 0.5,
        -1e300,
    ]
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [
        float(context.quantize(Decimal(repr(value)), Decimal(1).scaleb(-decimals)))
        for value in values
    ]
    assert (
        evaluate(spark, geo.round_coordinate("value", decimals), DOUBLE, values)
        == expected
    )


def test_round_coordinate_normalizes_negative_zero(spark):
    rounded = evaluate(
        spark,
        geo.round_coordinate("value", 2),
        DOUBLE,
        [-0.001, -0.0, None, math.inf, math.nan],
    )
    assert list(map(str, rounded)) == ["0.0", "0.0", "None", "inf", "nan"]


def test_haversine_handles_antimeridian_and_antipode(spark):
    def distance_to(lng):
        return F.round(geo.haversine_m(lit(0.0), lit(179.5), lit(0.0), lng))

    assert_maps(
        spark, distance_to, DOUBLE, {179.5: 0, -179.5: 111_195, -0.5: 20_015_087}
    )


def test_unpack_date_accepts_only_valid_eight_digit_dates(spark):
    def parse_date_key(date_key):
        try:
            return date(date_key // 10_000, date_key // 100 % 100, date_key % 100)
        except ValueError:
            return None

    date_keys = [
        year * 10_000 + month_day
        for year in (1000, 1900, 2022, 2024, 9999)
        for month_day in (*range(1400), 9999)
    ]
    malformed_cases = dict.fromkeys(
        [None, 0, 202207, 9991231, 120220701, -20220701, 2**31 - 1, -(2**31)]
    )
    assert_maps(
        spark,
        dates.unpack_date,
        INT,
        {key: parse_date_key(key) for key in date_keys} | malformed_cases,
    )


def test_in_year_includes_first_and_last_timestamp(spark):
    cases = {
        parse_ts("2021-12-31 23:59:59.999999"): False,
        parse_ts("2022-01-01 00:00:00"): True,
        parse_ts("2022-12-31 23:59:59.999999"): True,
        parse_ts("2023-01-01 00:00:00"): False,
    }
    assert_maps(spark, lambda ts: dates.in_year(ts, 2022), TIMESTAMP_NTZ, cases)


def test_convert_date_requires_exact_format_match(spark):
    unparseable = [
        None,
        "",
        "x",
        "2022-14-01 00:00:00",
        "2022-02-30 10:00:00",
        "2022-07-01 25:00:00",
        "2022-07-01",
    ]
    padded = [" 2022-07-01 10:00:00", "2022-07-01 10:00:00\n", "2022-07-01 10:00:00Z"]
    cases = {"2022-03-13 02:30:00": "2022-03-13", "0001-01-01 00:00:00": "0001-01-01"}
    assert_maps(
        spark, dates.convert_date, STRING, cases | dict.fromkeys(unparseable + padded)
    )


def test_convert_date_supports_custom_input_and_output_formats(spark):
    cases = {
        "13.03.2022 02:30": "20220313 02h",
        "30.02.2022 10:00": None,
        "1.3.2022 10:00": None,
        "x": None,
    }
    assert_maps(
        spark,
        lambda text: dates.convert_date(text, "dd.MM.yyyy HH:mm", "yyyyMMdd HH'h'"),
        STRING,
        cases,
    )


@pytest.mark.parametrize(
    ("pattern", "readable", "unreadable"),
    [
        (
            "yyyy/MM/dd HH:mm:ss",
            ["2022/05/16 23:20:33"],
            ["+300000/01/01 00:00:00", "-0001/01/01 00:00:00"],
        ),
        (
            "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
            [
                "2022-05-16T23:20:33.000+05:00",
                "2022-05-16T23:20:33.000-11:30",
                "2022-05-16T23:20:33.000Z",
            ],
            [
                "2022-05-16T23:20:33.000",
                "2022-05-16T23:20:33.000+25:00",
                "2022-02-30T23:20:33.000Z",
            ],
        ),
        (
            "EEE, d MMM yyyy h:mm a z",
            ["Mon, 16 May 2022 11:20 PM GMT"],
            ["Tue, 16 May 2022 11:20 PM GMT", ""],
        ),
        (
            "yyyyMMddHHmm",
            ["202205162320"],
            ["202205162420", "20220516232", "000005162320", "9" * 30],
        ),
    ],
)
def test_convert_date_returns_null_for_invalid_text_and_preserves_local_time(
    spark, pattern, readable, unreadable
):
    cases = dict.fromkeys(readable, "2022-05-16 23:20") | dict.fromkeys(unreadable)
    assert_maps(
        spark,
        lambda text: dates.convert_date(text, pattern, "yyyy-MM-dd HH:mmXXX"),
        STRING,
        cases,
    )


def test_convert_date_accepts_timestamps_and_returns_null_for_unsupported_types(spark):
    assert_maps(
        spark,
        dates.convert_date,
        TIMESTAMP_NTZ,
        {parse_ts("2022-12-31 23:59:59"): "2022-12-31", None: None},
    )
    assert_maps(spark, dates.convert_date, INT, {20220701: None})


def test_format_time_truncates_fractional_seconds_and_ignores_dst(spark):
    dst_gap_ts = parse_ts("2022-03-13 02:30:59.999999")
    assert_maps(
        spark,
        dates.format_time,
        TIMESTAMP_NTZ,
        {dst_gap_ts: "2022-03-13 02:30:59", None: None},
    )
    assert_maps(
        spark,
        lambda ts: dates.format_time(ts, "HH:mm d/M/yy"),
        TIMESTAMP_NTZ,
        {dst_gap_ts: "02:30 13/3/22"},
    )


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    cases = {
        parse_ts("2022-03-13 02:30:19.999"): parse_ts("2022-03-13 02:30:10"),
        parse_ts("2022-03-13 02:30:20"): parse_ts("2022-03-13 02:30:20"),
        parse_ts("1969-12-31 23:59:59.500"): parse_ts("1969-12-31 23:59:50"),
    }
    assert_maps(spark, lambda ts: dates.floor_time(ts, 10), TIMESTAMP_NTZ, cases)


def test_order_size_boundaries(spark):
    sizes = evaluate(
        spark,
        orders.order_size(),
        INT,
        [None, -1, 0, 1, 2, 3, 4, 10, 11],
        "items_count",
    )
    assert sizes == ["Erroneous"] * 3 + [
        "Tiny",
        "Small",
        "Small",
        "Medium",
        "Medium",
        "Large",
    ]


def test_largest_size_sold_can_differ_from_most_frequent_size(spark):
    counts = [
        (0, 9, 0, 0, 1),
        (5, 1, 0, 0, 0),
        (0, 2, 2, 1, 0),
        (3, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
    stats_df = make_df(
        spark, build_schema(**dict.fromkeys(SIZE_COLUMNS.values(), LONG)), counts
    )
    assert stats_df.select(
        orders.largest_size_sold(), orders.most_frequent_size()
    ).collect() == [
        ("Large", "Tiny"),
        ("Tiny", "Erroneous"),
        ("Medium", "Small"),
        ("Erroneous", "Erroneous"),
        ("Erroneous", None),
    ]


def test_promo_applies_only_above_threshold(spark):
    temperatures = [None, 20.1, 25.0, 25.1]
    assert evaluate(spark, orders.promo_applies("value"), DOUBLE, temperatures) == [
        False,
        False,
        False,
        True,
    ]
    promo_above_20 = orders.promo_applies("value", Rules(promo_temperature=20))
    assert evaluate(spark, promo_above_20, DOUBLE, temperatures) == [
        False,
        True,
        True,
        True,
    ]


def test_split_words_splits_on_single_spaces_only(spark):
    cases = {
        "to be to": ["to", "be", "to"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb\u00a0c\t": ["a\tb\u00a0c\t"],
    }
    assert_maps(spark, words.split_words, STRING, cases)


def test_split_lines_splits_on_lf_cr_and_crlf(spark):
    cases = {
        None: [],
        "": [],
        "\n": [""],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\r": ["a", ""],
        "a\u2028": ["a\u2028"],
    }
    assert_maps(spark, words.split_lines, STRING, cases)


def test_split_fields_matches_rfc_4180_for_all_short_lines(spark):
    def parse_rfc_4180(line):
        """Parse a line, accepting it only if its fields round-trip, since csv.reader is more lenient than the RFC."""
        fields = next(csv.reader([line])) or [""]
        quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        valid_encodings = [
            {quoted, quoted if {",", '"'} & set(field) else field}
            for field, quoted in zip(fields, quoted_fields)
        ]
        return (
            fields
            if line in map(",".join, itertools.product(*valid_encodings))
            else None
        )

    def parse_fields(line):
        return transform(csv_fields.split_fields(line), csv_fields.field_text)

    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    assert_maps(
        spark, parse_fields, STRING, {line: parse_rfc_4180(line) for line in lines}
    )


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'x""' * 200_000 + '",b', '"a",' * 100_000]
    assert evaluate(
        spark, size(csv_fields.split_fields(col("value"))), STRING, lines
    ) == [2, 100_001]


@pytest.mark.parametrize(
    ("kind", "read", "refused"),
    [
        (
            INT,
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "2.5", "+1", " 1", "1\n", "-", "1L", "\u0667"],
        ),
        (LONG, {"2147483648": 2**31}, ["9223372036854775808"]),
        (
            DOUBLE,
            {"-1.50": -1.5, "3": 3.0},
            ["1.", ".5", "1e3", "1d", "NaN", "Infinity", "10%"],
        ),
    ],
)
def test_try_cast_strict_returns_null_for_invalid_values(spark, kind, read, refused):
    assert_maps(
        spark,
        lambda text: csv_fields.try_cast_strict(text, kind),
        STRING,
        read | dict.fromkeys(refused),
    )


def test_try_cast_strict_raises_for_unsupported_type(spark):
    with pytest.raises(ValueError, match="boolean"):
        csv_fields.try_cast_strict(col("value"), BOOLEAN)
