import random

from pyspark.sql import functions as F

from tests import brute, rows
from tests.compare import assert_same_rows
from tripmill.operators.ordered import exact_percentiles, with_row_number
from tripmill.session import clone_session

SCHEMA = {"key": "string", "value": "bigint"}


def table(spark, groups):
    records = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    return rows.create_dataframe(spark, records, SCHEMA)


def test_percentiles_are_exact_over_multiple_passes(spark):
    rng = random.Random(4)
    groups = {
        "single": [5],
        "narrow": [10**15 + rng.randint(0, 400) for _ in range(700)],
        "mostly equal": [7] * 500 + [-3, 0, 2**62],
        "whole range": [
            -(2**63),
            2**63 - 1,
            *(rng.randint(-(2**63), 2**63 - 1) for _ in range(999)),
        ],
    }
    percents = (1, 50, 99, 100)
    actual = exact_percentiles(
        table(spark, groups), ["key"], "value", percents, max_sorted=10, bins=4
    )
    assert_same_rows(
        actual,
        [
            (key, len(v), *(brute.percentile(v, p) for p in percents))
            for key, v in groups.items()
        ],
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    groups = {"hot": range(1000, 1900), "cold": range(5)}
    expected = [
        (key, value, max(values) - value + 1)
        for key, values in groups.items()
        for value in values
    ]
    assert_same_rows(
        with_row_number(
            table(session, groups), [F.desc("value")], "place", keys=["key"]
        ),
        expected,
    )
    global_ranks = with_row_number(table(session, groups), ["value"], "place").orderBy(
        "value"
    )
    assert [row.place for row in global_ranks.collect()] == list(range(1, 906))
