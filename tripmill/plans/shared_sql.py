"""Shared common table expressions (CTEs) used to build each plan's DuckDB reference query.

They favour clarity over performance and share no code with the Spark implementation.
"""


def _strip_sql(expr: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def _fields(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _parse_coordinates_sql(wkt_col: str, number_pattern: str) -> str:
    well_formed = (
        rf"regexp_full_match({wkt_col}, 'POINT \({number_pattern} {number_pattern}\)')"
    )
    return (
        f"CASE WHEN {well_formed} THEN string_split({wkt_col}[8:-2], ' ') END::DOUBLE[]"
    )


def _geohash(endpoint: str) -> str:
    x = f"least(floor({endpoint}_lon * 4096 / 45)::BIGINT + 16384, 32767)"
    y = f"least(floor({endpoint}_lat * 8192 / 45)::BIGINT + 16384, 32767)"
    bits = (
        f"(({x} >> i) & 1) * (2::BIGINT << (2 * i)) + (({y} >> i) & 1) * (1 << (2 * i))"
    )
    morton_code = f"list_sum([{bits} FOR i IN range(15)])"
    base32_char = f"'0123456789bcdefghjkmnpqrstuvwxyz'[(({morton_code}::BIGINT >> (25 - 5 * k)) & 31) + 1]"
    return f"CASE WHEN {endpoint}_lon IS NOT NULL THEN array_to_string([{base32_char} FOR k IN range(6)], '') END"


def metres(a: str, b: str) -> str:
    """Build SQL for the haversine distance in metres between ``<a>_lon, <a>_lat`` and ``<b>_lon, <b>_lat``."""
    return f"""(2 * 6371008.8 * asin(least(1, sqrt(sin(radians({b}_lat - {a}_lat) / 2) ** 2
        + cos(radians({a}_lat)) * cos(radians({b}_lat)) * sin(radians({b}_lon - {a}_lon) / 2) ** 2))))"""


def percentile(expr: str, percent: int) -> str:
    """Build a nearest-rank percentile aggregate, which selects the value at rank ceil(percent * n / 100)."""
    return f"list_sort(list({expr}))[({percent} * count(*) + 99) // 100]"


def statement(query: str, *ctes: str) -> str:
    """Prefix ``query`` with a ``WITH RECURSIVE`` clause containing the given CTEs."""
    return f"WITH RECURSIVE {', '.join(ctes)} {query}"


_NUMBER_PATTERN = r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_STORED_NUMBER_PATTERN = rf"{_NUMBER_PATTERN}(?:[eE][-+]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d?-\d\d?[\t-\r\x{85}\p{Z}]+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
)

_DERIVED_COLUMNS = f"""
    {_geohash("origin")} AS origin_geohash, {_geohash("destination")} AS destination_geohash,
    CASE WHEN hour(trip_ts) < 6 THEN 'night' WHEN hour(trip_ts) < 12 THEN 'morning'
         WHEN hour(trip_ts) < 18 THEN 'afternoon' ELSE 'evening' END AS time_bucket,
    trip_ts::DATE AS day_date, trip_ts::DATE - (isodow(trip_ts) - 1)::INT AS week_start"""

CANONICAL_POINTS = """
    'POINT (' || origin_lon || ' ' || origin_lat || ')' AS origin_text,
    'POINT (' || destination_lon || ' ' || destination_lat || ')' AS destination_text"""

FINGERPRINT = f"""sha256({_strip_sql("region")} || '|' || origin_text || '|' || destination_text || '|'
    || trip_ts::VARCHAR || '|' || {_strip_sql("datasource")})"""

# `stored`: trips with derived columns. `placed`: trips with a valid origin and destination.
STORED_CTES = rf"""
stored_numbers AS (
    SELECT *, {_parse_coordinates_sql("origin_wkt", _STORED_NUMBER_PATTERN)} AS o, {_parse_coordinates_sql("destination_wkt", _STORED_NUMBER_PATTERN)} AS d
    FROM trips
),
stored_points AS (
    SELECT *, abs(o[1]) <= 180 AND abs(o[2]) <= 90 AS o_ok, abs(d[1]) <= 180 AND abs(d[2]) <= 90 AS d_ok,
        if(o_ok, o[1], NULL) AS origin_lon, if(o_ok, o[2], NULL) AS origin_lat,
        if(d_ok, d[1], NULL) AS destination_lon, if(d_ok, d[2], NULL) AS destination_lat
    FROM stored_numbers
),
stored AS (SELECT *, {_DERIVED_COLUMNS} FROM stored_points),
placed AS (SELECT * FROM stored WHERE o_ok AND d_ok)"""


def _label_fault_sql(expr: str) -> str:
    return f"CASE WHEN coalesce({expr}, '') = '' THEN 'missing' WHEN length({expr}) > 255 THEN 'too_long' END"


def _point_fault_sql(wkt_col: str, endpoint: str) -> str:
    return f"""CASE WHEN coalesce({wkt_col}, '') = '' THEN 'missing' WHEN {endpoint}_lon IS NULL THEN 'malformed'
        WHEN abs({endpoint}_lon) > 180 OR abs({endpoint}_lat) > 90 THEN 'off_globe' END"""


# Requires an `incoming` CTE. `judged`: all rows with validation results. `valid`: valid rows with typed columns.
# `fresh`: deduplicated trips that are not yet stored.
_CLEANING_CTES = rf"""
stripped AS (
    SELECT *, {_strip_sql("region")} AS r, {_strip_sql("origin_coord")} AS o_text, {_strip_sql("destination_coord")} AS d_text,
        {_strip_sql("datetime")} AS t_text, {_strip_sql("datasource")} AS s
    FROM incoming
),
numbers AS (
    SELECT *, {_parse_coordinates_sql("o_text", _NUMBER_PATTERN)} AS o, {_parse_coordinates_sql("d_text", _NUMBER_PATTERN)} AS d,
        CASE WHEN regexp_full_match(t_text, '{_TIMESTAMP_PATTERN}') THEN regexp_extract_all(t_text, '\d+') END::INT[] AS t
    FROM stripped
),
judged AS (
    SELECT *, o[1] AS origin_lon, o[2] AS origin_lat, d[1] AS destination_lon, d[2] AS destination_lat,
        try(make_timestamp(nullif(t[1], 0), t[2], t[3], t[4], t[5], t[6])) AS trip_ts,
        {_label_fault_sql("r")} AS region_fault,
        {_point_fault_sql("o_text", "origin")} AS origin_coord_fault,
        {_point_fault_sql("d_text", "destination")} AS destination_coord_fault,
        CASE WHEN coalesce(t_text, '') = '' THEN 'missing' WHEN trip_ts IS NULL THEN 'malformed' END AS datetime_fault,
        {_label_fault_sql("s")} AS datasource_fault,
        [region_fault, origin_coord_fault, destination_coord_fault, datetime_fault, datasource_fault] AS faults,
        list_count(faults) = 0 AS is_valid
    FROM numbers
),
spelled AS MATERIALIZED (SELECT *, {CANONICAL_POINTS}, {FINGERPRINT} AS row_hash FROM judged WHERE is_valid),
valid AS (
    SELECT job_id, row_no, received_at, r AS region, origin_lon, origin_lat, destination_lon, destination_lat,
        origin_text AS origin_wkt, destination_text AS destination_wkt, trip_ts, s AS datasource, row_hash, {_DERIVED_COLUMNS}
    FROM spelled
),
firsts AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY row_hash ORDER BY received_at, job_id, row_no) = 1
),
fresh AS (SELECT * FROM firsts WHERE row_hash NOT IN (SELECT row_hash FROM trips))"""

RAW_TRIPS_CTES = f"incoming AS (SELECT * FROM raw_trips), {_CLEANING_CTES}"

MESSAGES_CTES = f"""
incoming AS (
    SELECT '' AS job_id, message_id AS row_no, published_at AS received_at, {_fields("csv_line")} AS fields,
        fields[1] AS region, fields[2] AS origin_coord, fields[3] AS destination_coord,
        fields[4] AS datetime, fields[5] AS datasource
    FROM (SELECT DISTINCT * FROM trip_messages)
), {_CLEANING_CTES}"""

REQUIRED_COLUMNS = (
    "['datasource', 'datetime', 'destination_coord', 'origin_coord', 'region']"
)

# `screened`: all uploads with their rejection reason, if any. `files`: accepted uploads, split into lines.
# `incoming`: data rows from files with a valid header.
UPLOADS_CTES = rf"""
screened AS (
    SELECT *, lower({_strip_sql("coalesce(nullif(execution_mode, ''), 'local')")}) AS mode,
        CASE WHEN filename IS NULL OR NOT ends_with(lower(filename), '.csv') THEN 'not_csv'
             WHEN mode NOT IN ('local', 'spark') THEN 'bad_mode' END AS refusal
    FROM uploads
),
split AS (
    SELECT *, [l FOR l IN regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r\n|\r|\n')
        IF trim(l, ' ') != ''] AS lines
    FROM screened WHERE refusal IS NULL
),
files AS (
    SELECT *, coalesce({_fields("lines[1]")}, []) AS names, list_sort(names) = {REQUIRED_COLUMNS} AS header_ok FROM split
),
file_rows AS (
    SELECT *, {_fields("line")} AS fields
    FROM (SELECT job_id, received_at, names, unnest(lines[2:]) AS line FROM files WHERE header_ok)
),
incoming AS (
    SELECT job_id, 0 AS row_no, received_at,
        nullif(fields[list_position(names, 'region')], '') AS region,
        nullif(fields[list_position(names, 'origin_coord')], '') AS origin_coord,
        nullif(fields[list_position(names, 'destination_coord')], '') AS destination_coord,
        nullif(fields[list_position(names, 'datetime')], '') AS datetime,
        nullif(fields[list_position(names, 'datasource')], '') AS datasource
    FROM file_rows
), {_CLEANING_CTES}"""


def _build_counter_sql(name: str) -> str:
    is_integer = f"json_type(j, '{name}') IN ('BIGINT', 'UBIGINT')"
    return f"coalesce(CASE WHEN {is_integer} THEN try_cast(j ->> '{name}' AS BIGINT) END, 0) AS {name}"


_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"

# `reports`: valid, deduplicated events. `history`: events up to and including each job's first terminal event.
# `latest`: each job's last event in `history`.
EVENTS_CTES = rf"""
decoded AS (
    SELECT event_no, CASE WHEN json_valid(payload) THEN payload END::JSON AS j FROM (SELECT DISTINCT * FROM job_events)
),
reports AS (
    SELECT event_no, j ->> 'job_id' AS job_id, j ->> 'event' AS event, j ->> 'status' AS status,
        {_build_counter_sql("rows_total")}, {_build_counter_sql("rows_processed")}, {_build_counter_sql("rows_failed")},
        j ->> 'error_message' AS error_message, try_cast(split_part(j ->> 'timestamp', '+', 1) AS TIMESTAMP) AS event_ts
    FROM decoded
    WHERE json_type(j, 'job_id') = 'VARCHAR' AND status IN ('queued', 'processing', 'completed', 'failed')
        AND regexp_full_match(j ->> 'timestamp', '\d{{4}}-\d\d-\d\d(T{_TIME_PATTERN}\+00:00| {_TIME_PATTERN}\+00)')
        AND event_ts IS NOT NULL
),
history AS (
    SELECT * FROM reports e WHERE NOT EXISTS (
        FROM reports f WHERE f.job_id = e.job_id AND f.event_no < e.event_no AND f.status IN ('completed', 'failed'))
),
latest AS (SELECT * FROM history QUALIFY event_no = max(event_no) OVER (PARTITION BY job_id)),
snapshots AS (
    SELECT j.*, coalesce(status, 'queued') AS status, coalesce(rows_total, 0) AS rows_total,
        coalesce(rows_processed, 0) AS rows_processed, coalesce(rows_failed, 0) AS rows_failed, error_message,
        (SELECT arg_min(event_ts, event_no) FROM history h WHERE h.job_id = j.job_id AND h.status = 'processing')
            AS started_at,
        CASE WHEN status IN ('completed', 'failed') THEN event_ts END AS finished_at,
        coalesce(event_ts, created_at) AS updated_at
    FROM ingestion_jobs j LEFT JOIN latest USING (job_id)
)"""

# `asked`: weekly-average requests with their validation error and filter type.
AVERAGE_REQUESTS_CTES = """
asked AS (
    SELECT * EXCLUDE (region), nullif(region, '') AS asked_region,
        list_count([min_lon, min_lat, max_lon, max_lat]) = 4 AS has_box,
        CASE WHEN asked_region IS NULL AND NOT has_box THEN 'no_filter'
             WHEN asked_region IS NOT NULL AND has_box THEN 'both_filters'
             WHEN has_box AND (isnan(min_lon) OR isnan(min_lat) OR isnan(max_lon) OR isnan(max_lat)
                 OR min_lon > max_lon OR min_lat > max_lat) THEN 'bad_box' END AS error,
        CASE WHEN error IS NULL THEN if(has_box, 'bounding_box', 'region') END AS filter_type
    FROM average_requests
)"""

BBOX_PREDICATE = """(origin_lon BETWEEN min_lon AND max_lon AND origin_lat BETWEEN min_lat AND max_lat
    OR destination_lon BETWEEN min_lon AND max_lon AND destination_lat BETWEEN min_lat AND max_lat)"""
DATE_RANGE_PREDICATE = "(start_date IS NULL OR day_date >= start_date) AND (end_date IS NULL OR day_date <= end_date)"
GROUP = "region, origin_geohash, destination_geohash, time_bucket"
COORDINATE_COLUMNS_SQL = "origin_lon, origin_lat, destination_lon, destination_lat"
JOB_STATE_COLUMNS_SQL = "status, rows_total, rows_processed, rows_failed, error_message"
