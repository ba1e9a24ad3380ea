"""Check physical plans for the properties needed to scale to large tables."""

import re
from datetime import date

import pytest

from tripmill.operators import averages, groups, regions
from tripmill.operators.filters import BoundingBox, TripFilter
from tripmill.plans import estimates, mobility, monitoring, questions
from tripmill.session import clone_session
from tripmill.sources.tables import read_trips
from tripmill.sources.warehouse import Warehouse


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def stored(spark, tiny_dir, tmp_path_factory):
    store = Warehouse(spark, tmp_path_factory.mktemp("store")).trips
    store.overwrite(read_trips(spark, tiny_dir))
    return store.read()


def test_filters_use_partition_pruning_and_predicate_pushdown(stored, explain):
    plan = explain(
        groups.list_weekly_groups(
            stored, TripFilter(region="Veldmarrow", start_date=date(2025, 1, 1))
        )
    )
    assert re.search(r"PartitionFilters: .*week_start#\d+ >= 2024-12-30", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(region,Veldmarrow\)", plan)
    assert "TakeOrderedAndProject" in plan and "origin_wkt" not in plan


def test_bounding_box_filter_is_pushed_down(stored, explain):
    plan = explain(averages.weekly_average(stored, box=BoundingBox(21, 47, 22, 48)))
    assert re.search(r"PushedFilters: .*Or\(.*origin_lon.*destination_lon", plan)


def test_latest_datasources_uses_single_scan_of_three_columns(stored, explain):
    scans = re.findall("ReadSchema: (.*)", explain(regions.latest_datasources(stored)))
    assert scans == ["struct<region:string,trip_ts:timestamp_ntz,datasource:string>"]


def test_pushdown_and_column_pruning_apply_to_table_without_derived_columns(
    spark, medium_dir, explain
):
    assert "EqualTo(region,Veldmarrow)" in explain(
        questions.similar_trip_groups(spark, medium_dir)
    )
    assert "origin_wkt" not in explain(
        questions.weekly_average_region(spark, medium_dir)
    )
    assert "origin_wkt" not in explain(
        questions.source_lineage_report(spark, medium_dir)
    )


@pytest.mark.parametrize(
    "plan",
    [
        questions.trip_groups_daily,
        questions.weekly_average_requests,
        questions.top_groups_per_week,
        monitoring.job_event_sequence_audit,
        mobility.cross_source_duplicates,
        mobility.nearest_similar_trip,
        estimates.approx_box_trip_counts,
    ],
)
def test_plans_avoid_nested_loop_joins_python_udfs_and_single_partitions(
    spark, tiny_dir, explain, plan
):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    df = plan(clone_session(spark, settings), tiny_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", explain(df))
    # The JVM does not JIT-compile methods above 8,000 bytes, which makes a stage several times slower.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))))
        < 8000
    )
