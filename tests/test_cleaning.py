import hashlib

import pytest

from tests import rows
from tests.odd_tables import LONGEST_LABEL, EDGE_CASE_FIELDS
from tests.rows import fields
from tripmill.operators.cleaning import (
    validate_rows,
    clean_trips,
    failed_rows,
    filter_valid_trips,
)


def test_formatting_variants_of_same_trip_share_row_hash(spark):
    variants = [
        fields(),
        fields(region="\tVeldmarrow\N{EM SPACE}"),
        fields(origin_coord=" POINT (021.30 47.9000) "),
        fields(datetime="2025-3-4  12:0:0"),
    ]
    hash_input = (
        "Veldmarrow|POINT (21.3 47.9)|POINT (21.4 47.8)|2025-03-04 12:00:00|amber_cab"
    )
    raw_df = rows.raw(spark, a=[*variants, fields(region="veldmarrow")])
    hashes = [row.row_hash for row in clean_trips(raw_df).collect()]
    assert hashes[:4] == [hashlib.sha256(hash_input.encode()).hexdigest()] * 4
    assert hashes[4] != hashes[0]


def test_failed_row_reports_first_invalid_field(spark):
    # These invalid values are synthetic test data.
    cases = [
        (fields(region=" ", datetime="soon"), ("region", "missing", " ", 2)),
        (
            fields(origin_coord="POINT (1.2.3 4)"),
            ("origin_coord", "malformed", "POINT (1.2.3 4)", 1),
        ),
        (
            fields(origin_coord="POINT (1e1 2)"),
            ("origin_coord", "malformed", "POINT (1e1 2)", 1),
        ),
        (
            fields(destination_coord="POINT (0 90.01)"),
            ("destination_coord", "off_globe", "POINT (0 90.01)", 1),
        ),
        (fields(datetime=None), ("datetime", "missing", None, 1)),
        (
            fields(datasource=LONGEST_LABEL + "x"),
            ("datasource", "too_long", LONGEST_LABEL + "x", 1),
        ),
    ]
    raw_df = rows.raw(
        spark, a=[*(row for row, _ in cases), fields(datasource=f" {LONGEST_LABEL} ")]
    )
    failed_df = failed_rows(validate_rows(raw_df)).select(
        "failed_field", "reason", "raw_value", "failed_field_count"
    )
    assert failed_df.collect() == [expected for _, expected in cases]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_every_row_is_valid_or_rejected_with_raw_values_preserved(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    validated_df = validate_rows(rows.raw(session, a=EDGE_CASE_FIELDS))
    valid = filter_valid_trips(validated_df).collect()
    failed = failed_rows(validated_df).collect()
    assert sorted(row.row_no for row in valid + failed) == list(
        range(1, len(EDGE_CASE_FIELDS) + 1)
    )
    assert all(
        EDGE_CASE_FIELDS[row.row_no - 1].items() <= row.asDict().items()
        for row in failed
    )
    assert all(None not in row for row in valid)


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="datetime"):
        validate_rows(rows.raw(spark, a=[fields()]).drop("datetime"))
