"""End-to-end CLI tests, from file ingestion to query results."""

import json

import pytest

from tests import rows
from tests.rows import HEADER, fields, line
from tripmill.cli import main
from tripmill.operators.uploads import HEADER_ERROR
from tripmill.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        return [
            json.loads(output_line)
            for output_line in capsys.readouterr().out.splitlines()
        ]

    return run_command


def get_job_outcome(job):
    return job["status"], job["rows_total"], job["rows_processed"], job["rows_failed"]


def test_generated_trips_are_ingested_idempotently_and_queryable(run, tmp_path):
    store_args = ("--store", tmp_path / "store")
    input_dir = tmp_path / "files"
    run("generate", "--rows", 100, "--output", input_dir)
    assert (
        sum(
            job["rows_processed"]
            for job in run("ingest", "--input", input_dir, *store_args)
        )
        == 100
    )
    rerun_jobs = run("ingest", "--input", input_dir, *store_args)
    assert (
        sum(job["rows_total"] for job in rerun_jobs),
        sum(job["rows_processed"] for job in rerun_jobs),
    ) == (100, 0)

    (by_region,) = run("weekly-average", *store_args, "--region", "Merrowgate")
    (by_box,) = run("weekly-average", *store_args, "--box", -1, 46, 1, 47)
    counts = [week["trip_count"] for week in by_region["weekly_trip_counts"]]
    assert (
        by_region["average_trips_per_week"]
        == by_box["average_trips_per_week"]
        == sum(counts) / len(counts)
    )
    assert len(run("extract", *store_args, "--region", "Merrowgate")) == sum(counts)
    groups = run(
        "groups",
        *store_args,
        "--region",
        "Veldmarrow",
        "--time-bucket",
        "morning",
        "--start-date",
        "2018-05-01",
    )
    assert {(group["region"], group["time_bucket"]) for group in groups} == {
        ("Veldmarrow", "morning")
    }
    assert len(run("latest-datasource", *store_args)) == 2
    assert [row["region"] for row in run("regions", *store_args, "kerb_hop")] == [
        "Merrowgate",
        "Ombalisse",
        "Veldmarrow",
    ]
    assert run(
        "sql", *store_args, "SELECT sum(trip_count) AS trips FROM trip_groups_daily"
    ) == [{"trips": 100}]

    copy_store_args = ("--store", tmp_path / "copy")
    run("export", *store_args, "--output", tmp_path / "export")
    run("watch", "--input", tmp_path / "export", *copy_store_args)
    hash_query = "SELECT row_hash FROM trips ORDER BY row_hash"
    assert run("sql", *copy_store_args, hash_query) == run(
        "sql", *store_args, hash_query
    )


def test_invalid_row_is_counted_and_invalid_file_fails_only_its_job(run, tmp_path):
    store_args = ("--store", tmp_path / "store")
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "mixed.csv").write_text(
        f"{HEADER}\n{line(0)}\n{line(1, origin_coord='INVALID')}\n"
    )
    (input_dir / "wrong.csv").write_text("not,these\n1,2\n")
    jobs = {
        job["source_name"]: job
        for job in run("ingest", "--input", input_dir, *store_args)
    }
    assert get_job_outcome(jobs["mixed"]) == ("completed", 2, 1, 1)
    assert (
        get_job_outcome(jobs["wrong"]) == ("failed", 0, 0, 0)
        and jobs["wrong"]["error_message"] == HEADER_ERROR
    )
    assert sorted(file.name for file in input_dir.iterdir()) == [
        "mixed.csv",
        "wrong.csv",
    ]

    failed_job_id = jobs["wrong"]["job_id"]
    assert run("job", *store_args, failed_job_id) == [jobs["wrong"]]
    assert [
        message["status"] for message in run("follow", *store_args, failed_job_id)
    ] == ["failed"]
    run("delete-failed", *store_args)
    run("job", *store_args, failed_job_id, status=2)
    (single_file_job,) = run(
        "ingest",
        "--input",
        input_dir / "mixed.csv",
        *store_args,
        "--source-name",
        "desk",
    )
    assert (single_file_job["source_name"], *get_job_outcome(single_file_job)) == (
        "desk",
        "completed",
        2,
        0,
        1,
    )


def test_invalid_requests_exit_with_error_status(spark, run, tmp_path):
    store_args = ("--store", tmp_path / "store")
    (tmp_path / "trips.txt").write_text(HEADER)
    run("ingest", "--input", tmp_path / "trips.txt", *store_args, status=2)
    run("ingest", "--input", tmp_path / "absent", *store_args, status=2)
    run("weekly-average", *store_args, "--region", "Veldmarrow", status=2)
    Warehouse(spark, tmp_path / "store").trips.overwrite(
        rows.trips(spark, [rows.make_trip(1)])
    )
    run("weekly-average", *store_args, "--region", "Veldmarrow")
    run("weekly-average", *store_args, status=2)
    run("weekly-average", *store_args, "--box", 2, 0, 1, 1, status=2)
