import hashlib
import math
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests import odd_tables, rows
from tests.compare import assert_same_rows
from tripmill.operators.cleaning import clean_trips
from tripmill.plans import files
from tripmill.sources import csv_files, synthetic
from tripmill.sources.landing import build_jobs_from_files, list_csv_files
from tripmill.sources.tables import read_table
from tripmill.sources.warehouse import Warehouse


def test_uploads_are_stored_byte_for_byte_and_queued_once(spark, odd_dir, tmp_path):
    files.register_uploads(spark, odd_dir, str(tmp_path))
    log = Warehouse(spark, tmp_path / "warehouse").log
    texts = {
        upload["job_id"]: upload["csv_text"] for upload in odd_tables.build()["uploads"]
    }
    paths = {
        job.job_id: Path(job.storage_path.removeprefix("file:"))
        for job in log.records().collect()
    }
    assert sorted(paths.values()) == sorted((tmp_path / "landing").iterdir())
    assert all(
        path.read_bytes() == texts[job_id].encode() for job_id, path in paths.items()
    )
    assert_same_rows(
        log.events().select("job_id", "event"), [(job_id, "queued") for job_id in paths]
    )


@pytest.mark.parametrize("small_file_bytes", [100, 10**6])
def test_scan_reads_all_rows_with_special_character_filenames_and_file_splits(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", small_file_bytes)
    monkeypatch.setitem(
        csv_files.SPLIT_SETTINGS, "spark.sql.files.maxPartitionBytes", "4096"
    )
    repeated_header = {name: name for name in rows.fields()}
    records = [
        rows.fields(minute) if minute % 30 else repeated_header for minute in range(200)
    ]
    text = odd_tables.BOM + odd_tables.csv_text(records, sorted(records[0]))
    filenames = ["a b+c%20.csv", "relev\xe9 [1]{2}*.CSV"]
    for name in (*filenames, "notes.txt", "_draft.csv"):
        (tmp_path / name).write_bytes(text.encode())

    jobs_df = csv_files.inspect_headers(
        build_jobs_from_files(list_csv_files(spark, tmp_path))
    )
    expected = [
        (name, name[:-4], hashlib.sha256(text.encode()).hexdigest())
        for name in (*filenames, "_draft.csv")
    ]
    assert_same_rows(
        jobs_df.select("original_filename", "source_name", "file_hash"), expected
    )
    for location in (str(tmp_path), [str(tmp_path / name) for name in filenames]):
        scanned_df = csv_files.scan_trips(jobs_df, location).select(*records[0])
        assert_same_rows(scanned_df, [row.values() for row in records] * 2)


@pytest.mark.parametrize("small_file_bytes", [300, 10**6])
def test_scan_by_file_path_matches_directory_scan(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(csv_files, "SMALL_FILE_BYTES", small_file_bytes)
    header = rows.HEADER.encode()
    trip = rows.line().encode()
    # Synthetic edge cases: mixed line endings, blank lines, a repeated header, and invalid UTF-8.
    contents = {
        "marked [1]%.csv": odd_tables.BOM.encode()
        + b"\r\n  \r"
        + header
        + b"\r"
        + trip
        + b"\r\n\t\n"
        + header,
        "broken.csv": header + b"\n\xff\x0b\xc2\x85" + trip + b"\n \n",
        "bare.csv": header,
        "wrong.csv": b"a,b\n" + trip,
        **{f"long {i}.csv": b"\n".join([header, *[trip] * 8000]) for i in range(3)},
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    jobs_df = csv_files.inspect_headers(
        build_jobs_from_files(list_csv_files(spark, tmp_path))
    )
    monkeypatch.setattr(csv_files, "spread", lambda df, *keys: df.coalesce(1))
    path_scan_df, dir_scan_df = (
        csv_files.scan_trips(jobs_df, location) for location in (None, str(tmp_path))
    )
    digests = [
        df.selectExpr("xxhash64(*) as digest").groupBy("digest").count()
        for df in (path_scan_df, dir_scan_df)
    ]
    assert_same_rows(*digests)
    assert path_scan_df.count() == 3 + 1 + 3 * 8000


def test_multi_line_option_allows_quoted_line_breaks(spark, tmp_path):
    records = [rows.fields(region='two\n"lines"'), rows.fields(1, datasource=None)]
    (tmp_path / "trips.csv").write_text(
        odd_tables.csv_text(records, sorted(records[0]), lineterminator="\n")
    )
    jobs_df = csv_files.inspect_headers(
        build_jobs_from_files(list_csv_files(spark, tmp_path))
    )
    scanned_df = csv_files.scan_trips(jobs_df, str(tmp_path), multi_line=True).select(
        *records[0]
    )
    assert_same_rows(scanned_df, [row.values() for row in records])


def test_every_exported_file_has_header(spark, tmp_path):
    csv_files.write_trips_csv(
        synthetic.generate_synthetic_trips(spark, 100),
        str(tmp_path / "out"),
        rows_per_file=5,
    )
    output_files = list((tmp_path / "out").glob("*.csv"))
    assert len(output_files) >= 20
    assert all(file.read_text().startswith(rows.HEADER + "\n") for file in output_files)


def test_load_test_trips_are_valid_and_uniform(spark, small_dir):
    generated_df = files.load_test_files(spark, small_dir)
    trips = generated_df.collect()
    assert (
        len(trips)
        == clean_trips(generated_df).count()
        == read_table(spark, small_dir, "trips").count()
    )
    for trip in trips:
        box = synthetic.REGIONS[trip.region]
        for point in (trip.origin_coord, trip.destination_coord):
            lon, lat = map(
                float,
                re.fullmatch(
                    r"POINT \((-?\d+\.\d{12}) (-?\d+\.\d{12})\)", point
                ).groups(),
            )
            assert (
                box.min_lon <= lon <= box.max_lon and box.min_lat <= lat <= box.max_lat
            )
        minutes = (
            datetime.fromisoformat(trip.datetime) - datetime(2018, 5, 1)
        ) / timedelta(minutes=1)
        assert minutes.is_integer() and 0 <= minutes <= 172_800
    region_source_counts = Counter((trip.region, trip.datasource) for trip in trips)
    assert len(region_source_counts) == 15
    assert all(
        abs(count - len(trips) / 15) < 5 * math.sqrt(len(trips) / 15)
        for count in region_source_counts.values()
    )


def test_synthetic_trips_depend_on_seed_but_not_parallelism(spark, monkeypatch):
    baseline = synthetic.generate_synthetic_trips(spark, 50, seed=1).collect()
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    assert synthetic.generate_synthetic_trips(spark, 50, seed=1).collect() == baseline
    assert not set(
        synthetic.generate_synthetic_trips(spark, 50, seed=2).collect()
    ) & set(baseline)
