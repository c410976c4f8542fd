"""Unit tests for column expressions. All malformed values are synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, every, transform

from roadledger.functions import parsing
from roadledger.functions.csv_text import csv_fields, csv_records, is_well_formed
from roadledger.functions.geo import (
    EARTH_RADIUS_METRES,
    SearchGrid,
    metres_between,
    position,
)
from roadledger.functions.measures import percent
from roadledger.functions.text import tidy
from roadledger.session import create_small_dataframe
from tests.support.tables import day

CASES = {
    parsing.parse_text: {
        **dict.fromkeys(parsing.NULL_MARKERS),
        **{text: text for text in ("None", " NA", "na", " ")},
    },
    parsing.parse_date: {
        **dict.fromkeys(["9/1/2021", " 09/01/2021 ", "2021-09-01"], day("2021-09-01")),
        **dict.fromkeys(
            ["2020-02-29T23:59:59", "2020-02-29T00:00:00.000"], day("2020-02-29")
        ),
        **dict.fromkeys(
            ["13/01/2021", "2/29/2021", "1/1/21", "2021", "2021-9-1", "0000-01-01"]
        ),
        **dict.fromkeys(
            ["2021-09-01T24:00:00", "2021-09-01 00:00:00", "9/1/2021\n", "\t9/1/2021"]
        ),
    },
    parsing.parse_time: {
        "9:5": "09:05:00",
        "0:00": "00:00:00",
        "23:59": "23:59:00",
        **dict.fromkeys(["24:00", "9:60", " 9:05", "9:05\n", "9:05:00", "009:05", "9"]),
    },
    parsing.parse_whole: {
        **{
            "1.0": 1,
            "2.5": 2,
            "3.5": 4,
            "-0.5": 0,
            " +7 ": 7,
            "1e1": 10,
            "007": 7,
            "7.": 7,
        },
        **{"2147483647.4": 2**31 - 1, "-2147483648.5": -(2**31)},
        **dict.fromkeys(
            ["2147483647.5", "two", "1,000", "1d", "Infinity", "1e999", ".", "٣"]
        ),
    },
    parsing.parse_decimal: {
        **{"41.5": 41.5, " -.5": -0.5, "4E1": 40.0},
        **dict.fromkeys(["inf", "NAN", "1e999", "1f", "0x10", "4 1"]),
    },
    parsing.parse_id: {
        **{
            "9007199254740993": 2**53 + 1,
            "9007199254740993.0": 2**53 + 1,
            " 1e3 ": 1000,
        },
        **{
            "9223372036854775807": 2**63 - 1,
            "-12.5": -12,
            "1e-30": 0,
            "0" * 50 + "7": 7,
        },
        **dict.fromkeys(["9223372036854775808", "1e999", "id"]),
    },
    tidy: {
        "  MAIN   Street ": "main street",
        "ÆRØ": "ærø",
        "\tA\n": "\ta\n",
        "  ": None,
        "": None,
    },
    csv_fields: {
        "a,,c,": ["a", "", "c", ""],
        '"a ""q"", b",c\\,"",d"e': ['a "q", b', "c\\", "", 'd"e'],
        '"two\r\nlines"': ["two\r\nlines"],
    },
    csv_records: {
        '\N{BOM}a,b\r\n\r\n"c\n\nd",e\n \n': ["a,b", '"c\n\nd",e', " "],
        "\N{BOM}\n": [],
    },
    is_well_formed: {
        **dict.fromkeys(
            ['a,"b"', 'a,5" nail', '\N{BOM}"a\r",\r\n', '"a",b\n' * 50_000], True
        ),
        **dict.fromkeys(['a,"b', '"a","b"",c', '"a"b', "a\rb"], False),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values(spark, function):
    expected = {None: None, **CASES[function]}
    input_df = create_small_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    assert dict(input_df.select("text", function(col("text"))).collect()) == expected


def test_parses_very_long_quoted_value_as_single_field(spark):
    value = 'a "b",\n' * 100_000
    text = '"' + value.replace('"', '""') + '",end\n'
    records_col = transform(csv_records(col("text")), csv_fields)
    (parsed,) = (
        create_small_dataframe(spark, [(text,)], "text string")
        .select(records_col)
        .first()
    )
    assert parsed == [[value, "end"]]


def test_percentages_round_exact_halves_away_from_zero(spark):
    expected = {
        (1, 800): 0.13,
        (-1, 800): -0.13,
        (4, 3): 133.33,
        (201, 20_000): 1.01,
        (1, 0): None,
    }
    counts_df = create_small_dataframe(spark, expected, "part bigint, whole bigint")
    result = counts_df.withColumn(
        "percent", percent(col("part"), col("whole"))
    ).collect()
    assert {(row.part, row.whole): row.percent for row in result} == expected


def _compute_destination_point(latitude, longitude, metres, bearing):
    lat_rad = math.radians(latitude)
    angle = metres / EARTH_RADIUS_METRES
    north = math.sin(angle) * math.cos(bearing)
    east = math.sin(angle) * math.sin(bearing)
    z = math.sin(lat_rad) * math.cos(angle) + math.cos(lat_rad) * north
    x = math.cos(lat_rad) * math.cos(angle) - math.sin(lat_rad) * north
    dest_longitude = longitude + math.degrees(math.atan2(east, x))
    return (
        math.degrees(math.atan2(z, math.hypot(x, east))),
        (dest_longitude + 180) % 360 - 180,
    )


@pytest.mark.parametrize("metres", [3, 300])
def test_search_grid_finds_all_neighbours_at_any_coordinates(spark, metres):
    rng, pairs = random.Random(1), []
    for _ in range(20_000):
        offset = rng.random() * metres / 10_000
        latitude = rng.choice(
            [rng.uniform(-90, 90), 90 - offset, offset - 90, offset, 90.0]
        )
        longitude = rng.choice([rng.uniform(-180, 180), 180 - offset, -180.0, 180.0])
        destination = _compute_destination_point(
            latitude, longitude, metres, rng.uniform(0, math.tau)
        )
        pairs.append((latitude, longitude, *destination))
    grid = SearchGrid(metres)
    pairs_df = (
        create_small_dataframe(
            spark, pairs, "latitude double, longitude double, y double, x double"
        )
        .select(grid.nearby_cells().alias("nearby"), position().alias("here"), "y", "x")
        .withColumnsRenamed({"y": "latitude", "x": "longitude"})
    )
    all_found = every(array_contains("nearby", grid.home_cell()))
    max_error = F.max(F.abs(metres_between(col("here"), position()) - metres))
    assert tuple(pairs_df.agg(all_found, max_error).first()) == (
        True,
        pytest.approx(0, abs=1e-6),
    )
