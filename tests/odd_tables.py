"""Small input tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests import rows
from tests.rows import HEADER, NOON, event, fields, line, make_trip, make_upload
from tripmill.schemas import INPUT_TABLES, RAW_FIELDS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LONGEST_LABEL = "\N{TAXI}" * 255
DST_GAP_TIME = datetime(2025, 3, 30, 2, 30)

_CENTRES = {
    "Veldmarrow": (21.29, 47.9),
    "Dateline": (180, -17),
    "Null Island": (0, 0),
    "Pole": (10, 89.998),
}
_SOURCES = ("amber_cab", "kerb_hop", "Kerb_Hop", "")
_LABELS = (
    "",
    " ",
    "Veldmarrow\t",
    'Old "Tin", Ford',
    "NULL",
    "#hash",
    "back\\slash",
    LONGEST_LABEL,
    chr(0xFFFD),
)
_MALFORMED_POINTS = (
    "POINT(1 2)",
    "point (1 2)",
    "POINT (1.2.3 4)",
    "POINT (- -)",
    "POINT (NaN NaN)",
    "POINT (1 2 3)",
    "",
)
_OUT_OF_RANGE_POINTS = ("POINT (180.0001 0)", "POINT (0 -91)", f"POINT ({'9' * 400} 0)")
_EDGE_CASE_TIMES = (
    DST_GAP_TIME,
    datetime(1970, 1, 1),
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(9999, 12, 31, 23),
)

EDGE_CASE_FIELDS = [
    *(
        fields(region=label)
        for label in (*_LABELS, None, LONGEST_LABEL + "x", "\N{EM SPACE}Veldmarrow\xa0")
    ),
    *(
        fields(datasource=label)
        for label in (None, "\t", "x" * 256, "amber_cab\N{ZERO WIDTH SPACE}")
    ),
    *(
        fields(origin_coord=text)
        for text in (
            *_MALFORMED_POINTS,
            *_OUT_OF_RANGE_POINTS,
            None,
            "POINT (+1 2)",
            "POINT (1e1 2)",
        )
    ),
    *(
        fields(destination_coord=text)
        for text in (
            "POINT (21.40 047.8) ",
            "POINT (.5 5.)",
            "POINT (-0 0.0005)",
            "POINT (0.00005 -0.000000125)",
        )
    ),
    *(fields(datetime=str(time)) for time in _EDGE_CASE_TIMES),
    *(
        fields(datetime=text)
        for text in (
            "2025-3-4\xa0 12:0:0",
            "2025-02-30 01:02:03",
            "2025-03-04 24:00:00",
        )
    ),
    *(
        fields(datetime=text)
        for text in ("2025-03-04 23:59:60", "0000-01-01 00:00:00", "2025-03-04", None)
    ),
    fields(origin_coord="POINT (180 90)", destination_coord="POINT (-180 -90)"),
    dict.fromkeys(RAW_FIELDS),
]


def build() -> dict[str, list[dict]]:
    rng = random.Random(7)
    jobs = [
        rows.job(f"job-{n}", file_hash=str(n % 9), original_filename=f"{n % 2}.csv")
        for n in range(14)
    ]
    return {
        "trips": _trips(rng),
        "raw_trips": _raw_trips(),
        "uploads": _uploads(),
        "trip_messages": _messages(rng),
        "ingestion_jobs": jobs,
        "job_events": _events(rng),
        "average_requests": _average_requests(),
        "group_requests": _group_requests(),
    }


def write(output_dir, tables: dict[str, list[dict]]) -> str:
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            rows.arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def csv_text(records, fieldnames=RAW_FIELDS, **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, fieldnames, **dialect)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def _trips(rng):
    def sample_point(region):
        lon, lat = _CENTRES[region]
        lon += rng.gauss(0, 60 if region == "Pole" else 0.005)
        return round((lon + 180) % 360 - 180, 6), round(
            min(lat + rng.gauss(0, 0.003), 90), 6
        )

    trips = []
    for _ in range(1200):
        region = rng.choices(list(_CENTRES), (5, 2, 2, 1))[0]
        day = datetime(2024, 12, 15) + timedelta(
            weeks=rng.choices(range(8), (2, 2, 2, 2, 12, 2, 0, 2))[0]
        )
        trip_ts = day + timedelta(
            hours=rng.choice((9, 12, 24)), seconds=rng.randint(-1500, 1500)
        )
        job_id = f"job-{rng.randint(3, 16)}"
        loaded_at = trip_ts + timedelta(days=rng.expovariate(0.2))
        overrides = {
            "region": region,
            "ingestion_job_id": job_id,
            "created_at": loaded_at,
        }
        trips.append(
            make_trip(
                0,
                sample_point(region),
                sample_point(region),
                trip_ts,
                datasource=rng.choice(_SOURCES),
                **overrides,
            )
        )
    trips += [
        make_trip(0),
        make_trip(0, "POINT (21.30 47.900)"),
        make_trip(0, "POINT (21.300 47.9)", datasource="kerb_hop"),
    ]
    trips += [
        make_trip(0, region=label, datasource="kerb_hop")
        for label in (*_LABELS, "two\nlines", "cr\r\nlf\r")
    ]
    trips += [
        make_trip(0, origin=text)
        for text in (*_MALFORMED_POINTS, *_OUT_OF_RANGE_POINTS)
    ]
    trips += [make_trip(0, destination="nowhere"), make_trip(0, (180, 90), (-180, -90))]
    trips.append(make_trip(0, (5e-05, -1.25e-07), (-0.0, -1e-20)))
    trips += [
        make_trip(0, at=time, ingestion_job_id="job-1") for time in _EDGE_CASE_TIMES
    ]
    return [row | {"trip_id": 3 * i - 50} for i, row in enumerate(trips)]


def _raw_trips():
    large_job_rows = [
        fields(minute % 900, **({"region": ""} if minute % 7 == 0 else {}))
        for minute in range(1200)
    ]
    return [
        *rows.make_job_rows("job-1", EDGE_CASE_FIELDS),
        *rows.make_job_rows("job-0", EDGE_CASE_FIELDS[::-1] * 2),
        *rows.make_job_rows("job-2", large_job_rows, NOON - timedelta(hours=1)),
        *rows.make_job_rows(
            "job-3",
            [fields(minute) for minute in range(700, 1200)],
            NOON + timedelta(hours=1),
        ),
        *rows.make_job_rows("unannounced", [dict.fromkeys(RAW_FIELDS)]),
    ]


def _uploads():
    texts = [
        csv_text(EDGE_CASE_FIELDS),
        BOM
        + csv_text(
            EDGE_CASE_FIELDS,
            RAW_FIELDS[::-1],
            quoting=csv.QUOTE_ALL,
            lineterminator="\r",
        ),
        f"{BOM}\n  \n{HEADER}\n\n{line(1)},surplus\n{HEADER}\n,,,,\n \nshort\n{line(2)}{',' * 30_000}",
        *("", BOM, "\r\n \r\n", HEADER),
        *(
            f"{header}\n{line(3)}\n"
            for header in (
                HEADER + ",region",
                HEADER + ",",
                HEADER.upper(),
                '"a,b",region',
            )
        ),
        line(4) + "\n" + line(5),
        f"{HEADER}\n{BOM}{line(6)}\n\0{line(7)}\n\t\n{line(8, region='a\x1e\x1fb')}\n",
    ]
    uploads = [
        make_upload(f"upload-{i}", text, received_at=NOON + timedelta(seconds=i // 2))
        for i, text in enumerate(texts)
    ]
    forms = [
        *(
            {"filename": name}
            for name in (None, "trips.txt", "trips.csv ", ".csv", "a/b c/Trips.v2.CSV")
        ),
        *({"execution_mode": mode} for mode in ("", " ", " Spark\xa0", "fast")),
        *({"source_name": name} for name in ("", " desk ")),
    ]
    uploads += [
        make_upload(f"form-{i}", f"{HEADER}\n{line(10 + i)}", **form)
        for i, form in enumerate(forms)
    ]
    return [*uploads, make_upload("../Not A *Name*", f"{HEADER}\n{line(50)}")]


def _messages(rng):
    lines = [
        *csv_text(EDGE_CASE_FIELDS).split("\r\n"),
        None,
        " ",
        line(1) + ",surplus",
        *map(line, range(0, 20_000, 500)),
    ]
    messages = [
        rows.make_message(
            i, text, DST_GAP_TIME + timedelta(minutes=5 * rng.randint(-30, 30))
        )
        for i, text in enumerate(lines + lines[:20])
    ]
    return messages + rng.sample(messages, 20)


def _events(rng):
    events = [
        event(0, "job-0", "queued"),
        event(1, "job-1", "failed"),
        event(2, "job-2", "processing"),
    ]
    for event_no in range(100):
        status = rng.choices(
            ("queued", "processing", "completed", "failed"), (2, 12, 1, 1)
        )[0]
        job_id = f"job-{rng.randint(4, 16)}"
        offset_seconds = event_no * 1.25 + rng.randint(-30, 5)
        counters = {
            "rows_total": event_no + rng.randint(0, 20),
            "rows_processed": event_no,
        }
        event_type = rng.choice(("progress", status))
        events.append(
            event(
                100 + event_no * 9000,
                job_id,
                status,
                offset_seconds,
                event=event_type,
                **counters,
            )
        )
    valid_json = event(0, "job-3", "completed")["payload"]
    invalid_payloads = (
        None,
        "",
        "ping",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + valid_json,
        valid_json.replace('"', "'"),
    )
    events += [
        {"event_no": 10 + i, "payload": payload}
        for i, payload in enumerate(invalid_payloads)
    ]
    events += [
        event(30, 7, "completed"),
        event(31, None, "completed"),
        event(32, "job-3", "PAUSED"),
        event(33, "job-3", "completed", timestamp="2025-02-30T01:02:03+00:00"),
        event(34, "job-3", "completed", timestamp="2025-03-04T01:02:03+01:00"),
        event(
            35,
            "job-3",
            "queued",
            timestamp="2025-03-30 02:30:00.5+00",
            extra={"slot": [3]},
        ),
        event(
            36, "job-3", "processing", rows_total="7", rows_processed=2.5, rows_failed=3
        ),
        event(
            37,
            "job-3",
            "processing",
            rows_total={"n": [1]},
            rows_processed=10**30,
            rows_failed=True,
        ),
        event(
            38,
            "job-3",
            "failed",
            rows_total=[1],
            rows_failed=-2,
            error_message='d\xe9lai "x"\n',
        ),
    ]
    events += rng.sample(events, 20)
    rng.shuffle(events)
    return events


def _average_requests():
    boxes = [
        (-180, -90, 180, 90),
        (-math.inf, -math.inf, math.inf, math.inf),
        (21.3, 47.9, 21.3, 47.9),
        (21.28, 47.89, 21.29, 47.9),
        (179.999, -18, 180, -16),
        (-0.0, 0, 1, 1),
        (-5, -5, 30, 50),
        (200, 0, 300, 1),
        (2, 0, 1, 1),
        (0, 0, math.nan, 1),
        (0, 0, None, 1),
    ]
    requests = [
        dict(zip(("min_lon", "min_lat", "max_lon", "max_lat"), box, strict=True))
        for box in boxes
    ]
    requests += [
        {"region": region} | box
        for region in ("Veldmarrow", "", "unknown")
        for box in ({}, requests[0], requests[-1])
    ]
    return _with_date_ranges(requests)


def _group_requests():
    filters = [
        {},
        {"region": ""},
        {"region": "Dateline"},
        {"time_bucket": "night"},
        {"time_bucket": "Night"},
    ]
    filters.append({"region": "Veldmarrow", "time_bucket": "morning"})
    return _with_date_ranges(
        [
            criteria | {"row_limit": limit}
            for criteria in filters
            for limit in (None, -1, 0, 7, 2**31 - 1)
        ]
    )


def _with_date_ranges(requests):
    early = date(2024, 12, 23)
    late = date(2025, 1, 12)
    bounds = ((None, None), (early, None), (early, late), (late, early))
    date_ranges = [{"start_date": start, "end_date": end} for start, end in bounds]
    dated_requests = (
        request | date_range for request in requests for date_range in date_ranges
    )
    return [request | {"request_id": i} for i, request in enumerate(dated_requests)]
