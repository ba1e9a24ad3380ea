from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import rows
from tripmill.sources.folders import Folder
from tripmill.sources.versioned import BatchId, VersionedTable

SCHEMA = {"key": "string", "amount": "bigint", "day": "date"}


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path / "a [table] 100%", SCHEMA, "day")


@pytest.fixture
def entries(spark):
    def make_entries(day, **amounts):
        records = [
            {"key": key, "amount": amount, "day": date(2025, 1, day)}
            for key, amount in amounts.items()
        ]
        return rows.create_dataframe(spark, records, SCHEMA)

    return make_entries


def collect_amounts(df):
    return sorted((row.key, row.amount) for row in df.collect())


def test_each_write_creates_version_and_earlier_versions_stay_readable(table, entries):
    assert table.read().isEmpty()
    table.append(entries(1, a=1, b=2).union(entries(2, c=3)))
    first_version_df = table.read()
    table.upsert(entries(1, b=20, d=40), ["key"])
    assert collect_amounts(table.read()) == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]
    assert table.changed_partitions(1) == ["2025-01-01"]
    assert [Path(directory).name for directory in table.retired_folders()] == [
        "day=2025-01-01"
    ]

    table.replace(["2025-01-01"], entries(1))
    assert collect_amounts(table.read()) == [("c", 3)]
    table.overwrite(entries(3, e=5))
    assert collect_amounts(table.read()) == [("e", 5)]
    assert (
        collect_amounts(first_version_df)
        == collect_amounts(table.read(version=1))
        == [("a", 1), ("b", 2), ("c", 3)]
    )


def test_batch_replay_is_idempotent_and_returns_original_rows(table, entries):
    table.append(entries(1, a=1), BatchId("stream", 0))
    table.append(entries(1, b=2), BatchId("another stream", 0))
    assert collect_amounts(table.append(entries(1), BatchId("stream", 0))) == [("a", 1)]
    assert collect_amounts(table.read()) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(table, entries):
    table.append(entries(1, a=1))
    failing_df = (
        entries(1, b=2)
        .repartition(2)
        .withColumn("key", F.raise_error("lost an executor").cast("string"))
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert collect_amounts(table.read()) == [("a", 1)]


def test_two_writers_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark.sparkContext, tmp_path)
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"
