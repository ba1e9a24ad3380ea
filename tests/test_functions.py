import csv
import io
import math
import random
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import brute, rows
from tripmill.functions import points, text, times
from tripmill.functions.geohash import CELL_HEIGHT, CELL_WIDTH, cell_midpoint
from tripmill.functions.sphere import metres_between


@pytest.fixture
def evaluate(spark):
    def apply_to_values(function, values, data_type="string"):
        df = rows.create_dataframe(
            spark, [{"value": value} for value in values], {"value": data_type}
        )
        return [row[0] for row in df.select(function(F.col("value"))).collect()]

    return apply_to_values


def test_strip_removes_exactly_unicode_white_space(evaluate):
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )
    stripped = "\N{ZERO WIDTH SPACE}a \N{EM DASH}"
    assert evaluate(
        text.strip, [f"{text.WHITE_SPACE}{stripped}{text.WHITE_SPACE}", "\t", None]
    ) == [stripped, "", None]


def test_csv_fields_round_trip(evaluate):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('ab ,"\t\\#\xe9', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 7))
        ]
        for _ in range(2000)
    ] + [[""] * 30_000, ['"' * 50_000]]
    buffer = io.StringIO()
    for record in records:
        csv.writer(
            buffer, quoting=rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL))
        ).writerow(record)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(lambda line: F.transform(text.split_csv(line), text.unquote), lines)
        == records
    )


def test_canonical_number_matches_shortest_round_trip_repr(evaluate):
    rng = random.Random(2)
    values = [
        0.0,
        -0.0,
        50.0,
        1e-3,
        5e-4,
        1e-4,
        5e-5,
        -1.25e-7,
        1e-100,
        *(2.0**-power for power in range(70)),
    ]
    values += [rng.choice((-1, 1)) * 10 ** rng.uniform(-20, 2.2) for _ in range(5000)]
    values += [round(rng.uniform(-0.002, 0.002), 7) for _ in range(2000)]
    assert evaluate(points.canonical_number, values, "double") == list(
        map(repr, values)
    )


def test_scientific_notation_is_expanded_preserving_digits(evaluate):
    cases = {
        "POINT (5e-05 -1.25e-07)": "POINT (0.00005 -0.000000125)",
        "POINT (14.50 1.50E-5)": "POINT (14.50 0.0000150)",
        "POINT (1.25e+01 9e1)": "POINT (12.5 90)",
        "POINT (14.50 50)": "POINT (14.50 50)",
        "nowhere": "nowhere",
    }
    assert evaluate(points.plain_decimal_point, cases) == list(cases.values())


def test_parse_trip_time_returns_wall_clock_time_or_null(evaluate):
    valid = {
        "2018-5-1 1:2:3": datetime(2018, 5, 1, 1, 2, 3),
        "2018-03-25\t\xa002:30:00": datetime(2018, 3, 25, 2, 30),
        "0001-01-01 00:00:00": datetime(1, 1, 1),
    }
    invalid = [
        "2018-02-30 01:02:03",
        "2018-02-03 24:00:00",
        "2018-02-03 23:59:60",
        "2018-02-03",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2018-02-03T01:02:03",
        "2018-02-03 01:02:03.5",
        "2018-02-03 01:02:03+01:00",
        "18-02-03 01:02:03",
        None,
    ]
    invalid.append("2018-02-0\N{ARABIC-INDIC DIGIT THREE} 01:02:03")
    assert evaluate(times.parse_trip_time, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_time_buckets_span_six_hours(evaluate):
    timestamps = [
        datetime(2018, 3, 25, *hms)
        for hour in (0, 6, 12, 18)
        for hms in ((hour, 0, 0), (hour + 5, 59, 59))
    ]
    expected = ["night"] * 2 + ["morning"] * 2 + ["afternoon"] * 2 + ["evening"] * 2
    assert evaluate(times.time_bucket, timestamps, "timestamp_ntz") == expected


def test_weeks_start_on_monday(evaluate):
    timestamps = [
        datetime(2018, 5, 6, 23, 59, 59),
        datetime(2018, 5, 7),
        datetime(2025, 1, 1),
        datetime(1970, 1, 1),
    ]
    expected = [
        date(2018, 4, 30),
        date(2018, 5, 7),
        date(2024, 12, 30),
        date(1969, 12, 29),
    ]
    assert evaluate(times.week_of, timestamps, "timestamp_ntz") == expected


def test_durations_ignore_daylight_saving(evaluate):
    start = F.lit("2025-03-30 01:00:00").cast("timestamp_ntz")
    ends = [datetime(2025, 3, 30, 4, 0, 0, 1), datetime(2025, 3, 30, 0, 59, 59)]
    assert evaluate(
        lambda end: times.micros_between(start, end), ends, "timestamp_ntz"
    ) == [10_800_000_001, -1_000_000]


def test_geohash_matches_bisection_at_cell_boundaries(spark):
    rng = random.Random(3)
    coords = [(10.40744, 57.64911), (0, 0), (-0.0, -1e-300), (180, 90), (-180, -90)]
    for _ in range(500):
        lon = rng.randint(-16383, 16383) * CELL_WIDTH
        lat = rng.randint(-16383, 16383) * CELL_HEIGHT
        coords += [(lon, lat), (math.nextafter(lon, -200), math.nextafter(lat, -200))]
    trips = rows.trips(
        spark, [rows.make_trip(i, coord) for i, coord in enumerate(coords)]
    )
    actual = trips.select("origin_geohash", *cell_midpoint("origin_geohash")).collect()
    assert [cell for cell, _, _ in actual[:5]] == [
        "u4pruy",
        "s00000",
        "kpbpbp",
        "zzzzzz",
        "000000",
    ]
    assert actual == [
        (cell := brute.geohash(*coord), *brute.cell_center(cell)) for coord in coords
    ]


def test_distances_are_correct_across_antimeridian_and_between_antipodes(spark):
    endpoints = [((179.999, 0), (-179.999, 0)), ((0, 90), (120, 90)), ((1, 2), (1, 2))]
    endpoints += [((10, lat / 7), (-170, -lat / 7)) for lat in range(200)]
    trips = rows.trips(
        spark,
        [
            *(rows.make_trip(0, *pair) for pair in endpoints),
            rows.make_trip(0, "nowhere"),
        ],
    )
    *distances, invalid_distance = (
        row[0]
        for row in trips.select(metres_between("origin", "destination")).collect()
    )
    assert distances == pytest.approx(
        [brute.metres(*pair) for pair in endpoints], rel=1e-7, abs=1e-6
    )
    assert invalid_distance is None
