"""Command-line interface. Results are printed as JSON lines or, with ``--to``, written to a new Parquet directory."""

import json
import sys
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.jobs import loading, maintenance, serving
from tripmill.jobs.following import follow_job
from tripmill.operators import averages, groups, regions
from tripmill.operators.audit import JobNotFoundError, find_job
from tripmill.operators.enrich import with_derived_columns
from tripmill.operators.filters import BoundingBox, TripFilter, extract_trips
from tripmill.plans.catalog import discover_plans
from tripmill.session import build_session, materialize
from tripmill.sources.catalog import register_views
from tripmill.sources.csv_files import to_raw_trips, write_trips_csv
from tripmill.sources.database import TripDatabase
from tripmill.sources.landing import build_jobs_from_files, list_csv_files
from tripmill.sources.synthetic import generate_synthetic_trips
from tripmill.sources.warehouse import Warehouse
from tripmill.streaming.ingest import FileIngest

Result = DataFrame | Iterable[dict]
Command = Callable[[SparkSession, Namespace], Result]

_OPTIONS = {
    "--store": {"required": True, "help": "the warehouse folder"},
    "--input": {"required": True, "help": "the file or folder to read"},
    "--output": {"required": True, "help": "a new folder to write"},
    "--source-name": {
        "help": "the feed that the files come from; by default each file's name"
    },
    "--multi-line": {
        "action": "store_true",
        "help": "allow line breaks in quoted fields; files are then not split",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '30 seconds'"
    },
    "--url": {"required": True, "help": "the JDBC address of the serving database"},
    "--rows": {"type": int, "default": 100_000, "help": "how many trips to make"},
    "--seed": {"type": int, "default": 0, "help": "the same seed gives the same trips"},
    "--region": {"help": "exactly this region"},
    "--datasource": {"help": "exactly this datasource"},
    "--time-bucket": {"help": "night, morning, afternoon or evening"},
    "--start-date": {"type": date.fromisoformat, "help": "the first day, YYYY-MM-DD"},
    "--end-date": {"type": date.fromisoformat, "help": "the last day, YYYY-MM-DD"},
    "--box": {
        "type": float,
        "nargs": 4,
        "metavar": ("MIN_LON", "MIN_LAT", "MAX_LON", "MAX_LAT"),
    },
    "--limit": {
        "type": int,
        "default": groups.DEFAULT_GROUP_LIMIT,
        "help": "how many groups to list",
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "plan": {
        "choices": discover_plans(),
        "metavar": "plan",
        "help": "one of the names that the command plans lists",
    },
    "job_id": {},
    "datasource": {},
    "statement": {},
}
_DATES = ("--start-date", "--end-date")
_FILTERS = ("--region", "--datasource", "--time-bucket", *_DATES, "--box")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = handler, options
        return handler

    return register


@_register_command("ingest", "--input", "--store", "--source-name", "--multi-line")
def _ingest(spark: SparkSession, args: Namespace) -> Result:
    """Load a CSV file or a directory of CSV files and show the outcome for each file."""
    warehouse = Warehouse(spark, args.store)
    jobs_df = _create_file_jobs(spark, args)
    loading.load_files(warehouse, jobs_df, args.input, multi_line=args.multi_line)
    return warehouse.log.records(jobs_df)


@_register_command("watch", "--input", "--store", "--every")
def _watch(spark: SparkSession, args: Namespace) -> Result:
    """Load the CSV files added to a directory since the last run."""
    job = FileIngest(Warehouse(spark, args.store), args.input)
    if args.every:
        job.watch(args.every)
    else:
        job.catch_up(job.arrivals())
    return []


@_register_command("bulk-load", "--input", "--store")
def _bulk_load(spark: SparkSession, args: Namespace) -> Result:
    """Load a Parquet table of raw rows with job_id, row_no, received_at and the five trip fields."""
    warehouse = Warehouse(spark, args.store)
    raw_df = spark.read.parquet(args.input)
    loading.load_rows(warehouse, raw_df)
    return warehouse.log.records(raw_df.select("job_id").distinct())


@_register_command("resume", "--input", "--store")
def _resume(spark: SparkSession, args: Namespace) -> Result:
    """Resume failed or stalled bulk loads from their Parquet table of raw rows."""
    warehouse = _open_existing_warehouse(spark, args)
    return loading.resume_loads(
        warehouse, spark.read.parquet(args.input), warehouse.log.records()
    )


@_register_command("deliver", "--input", "--url")
def _deliver(spark: SparkSession, args: Namespace) -> Result:
    """Merge a Parquet table of raw rows into the serving SQL database."""
    return serving.deliver_raw_rows(
        TripDatabase(spark, args.url), spark.read.parquet(args.input)
    )


@_register_command("deliver-jobs", "--input", "--url", "--store")
def _deliver_jobs(spark: SparkSession, args: Namespace) -> Result:
    """Merge a Parquet table of raw rows into the serving SQL database, then record and show each job's outcome."""
    job_log = Warehouse(spark, args.store).log
    raw_df = spark.read.parquet(args.input)
    serving.deliver_jobs(TripDatabase(spark, args.url), job_log, raw_df)
    return job_log.records(raw_df.select("job_id").distinct())


@_register_command("deliver-files", "--input", "--url", "--store", "--source-name")
def _deliver_files(spark: SparkSession, args: Namespace) -> Result:
    """Merge a CSV file or directory into the serving SQL database, then record and show each file's outcome."""
    job_log = Warehouse(spark, args.store).log
    jobs_df = _create_file_jobs(spark, args)
    serving.deliver_files(TripDatabase(spark, args.url), job_log, jobs_df, args.input)
    return job_log.records(jobs_df)


@_register_command("backfill", "--input", "--store")
def _backfill(spark: SparkSession, args: Namespace) -> Result:
    """Overwrite the trip store with a Parquet table of previously loaded trips."""
    written_df = Warehouse(spark, args.store).trips.overwrite(
        with_derived_columns(spark.read.parquet(args.input))
    )
    return [{"trips": written_df.count()}]


@_register_command("job", "--store", "job_id")
def _show_job(spark: SparkSession, args: Namespace) -> Result:
    """Show a job's status, counters and timestamps."""
    return [find_job(_open_existing_warehouse(spark, args).log.records(), args.job_id)]


@_register_command("follow", "--store", "job_id")
def _follow_job(spark: SparkSession, args: Namespace) -> Result:
    """Show a job's snapshot, then stream its events until the job finishes."""
    return follow_job(_open_existing_warehouse(spark, args).log, args.job_id)


@_register_command("groups", "--store", *_FILTERS, "--limit")
def _list_groups(spark: SparkSession, args: Namespace) -> Result:
    """List weekly groups of similar trips, ordered by week ascending, then trip count descending."""
    return groups.list_weekly_groups(
        _trips(spark, args), _build_trip_filter(args), args.limit
    )


@_register_command("weekly-average", "--store", "--region", "--box", *_DATES)
def _weekly_average(spark: SparkSession, args: Namespace) -> Result:
    """Compute the average number of trips per week for a region or bounding box."""
    box = BoundingBox(*args.box) if args.box else None
    return averages.weekly_average(
        _trips(spark, args), args.region, box, args.start_date, args.end_date
    )


@_register_command("extract", "--store", *_FILTERS)
def _extract(spark: SparkSession, args: Namespace) -> Result:
    """List the trips that match the given filters."""
    return extract_trips(_trips(spark, args), _build_trip_filter(args), key="row_hash")


@_register_command("latest-datasource", "--store")
def _latest_datasource(spark: SparkSession, args: Namespace) -> Result:
    """Show the datasource of the latest trip in each of the top two regions by trip count."""
    return regions.latest_datasources(_trips(spark, args))


@_register_command("regions", "--store", "datasource")
def _list_regions(spark: SparkSession, args: Namespace) -> Result:
    """List the regions in which a datasource appears."""
    return regions.regions_with_datasource(
        _trips(spark, args), args.datasource
    ).orderBy("row_rank")


@_register_command("sql", "--store", "statement")
def _sql(spark: SparkSession, args: Namespace) -> Result:
    """Run a SQL statement against the trips, trip_groups_daily and ingestion_jobs views."""
    warehouse = _open_existing_warehouse(spark, args)
    register_views(warehouse.trips.read(), warehouse.log.records())
    return spark.sql(args.statement)


@_register_command("export", "--store", "--output")
def _export(spark: SparkSession, args: Namespace) -> Result:
    """Export the stored trips as CSV files that can be re-ingested."""
    write_trips_csv(to_raw_trips(_trips(spark, args)), args.output)
    return []


@_register_command("generate", "--rows", "--seed", "--output")
def _generate(spark: SparkSession, args: Namespace) -> Result:
    """Generate CSV files of synthetic trips for load testing."""
    write_trips_csv(generate_synthetic_trips(spark, args.rows, args.seed), args.output)
    return []


@_register_command("refresh-groups", "--store")
def _refresh_groups(spark: SparkSession, args: Namespace) -> Result:
    """Refresh the daily groups table and list the recomputed weeks."""
    return [
        {"week_start": week}
        for week in maintenance.refresh_daily_groups(
            _open_existing_warehouse(spark, args)
        )
    ]


@_register_command("compact", "--store")
def _compact(spark: SparkSession, args: Namespace) -> Result:
    """Compact small files in the trip store and list the rewritten weekly partitions."""
    return [
        {"week_start": week}
        for week in maintenance.compact(_open_existing_warehouse(spark, args).trips)
    ]


@_register_command("canonicalize", "--store")
def _canonicalize(spark: SparkSession, args: Namespace) -> Result:
    """Convert stored trips to canonical form and deduplicate them."""
    trips_table = _open_existing_warehouse(spark, args).trips
    return maintenance.canonicalize(trips_table, trips_table.read())


@_register_command("delete-failed", "--store")
def _delete_failed(spark: SparkSession, args: Namespace) -> Result:
    """Delete failed jobs and the trips they loaded."""
    return maintenance.delete_failed_jobs(_open_existing_warehouse(spark, args))


@_register_command("size", "--store")
def _show_partition_sizes(spark: SparkSession, args: Namespace) -> Result:
    """Show row, byte and file counts for each weekly partition of the trip store."""
    return maintenance.partition_sizes(
        _open_existing_warehouse(spark, args).trips
    ).orderBy("week_start")


@_register_command("retired", "--store")
def _list_obsolete_dirs(spark: SparkSession, args: Namespace) -> Result:
    """List the directories referenced only by earlier table versions."""
    tables = _open_existing_warehouse(spark, args).tables()
    return [
        {"folder": directory}
        for table in tables
        for directory in table.retired_folders()
    ]


@_register_command("plans")
def _list_plans(spark: SparkSession, args: Namespace) -> Result:
    """List the built-in jobs and reports that run on a directory of input tables."""
    return [
        {"plan": name, "purpose": plan.__doc__.splitlines()[0]}
        for name, plan in discover_plans().items()
    ]


@_register_command("run", "--data", "plan")
def _run_plan(spark: SparkSession, args: Namespace) -> Result:
    """Run a built-in job or report on a directory of input tables."""
    return discover_plans()[args.plan](spark, args.data)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 2 for invalid input or a missing path or job."""
    args = _build_parser().parse_args(argv)
    try:
        _output_result(
            args.run(SparkSession.getActiveSession() or build_session(), args), args.to
        )
    except (ValueError, FileNotFoundError, JobNotFoundError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripmill", description="Load, audit and analyse origin-destination trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--to",
            help="write a resulting table to this new Parquet folder instead of printing it",
        )
        subparser.set_defaults(run=handler)
    return parser


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.store)
    if not any(table.exists() for table in warehouse.tables()):
        raise FileNotFoundError(f"There is no warehouse at {args.store}.")
    return warehouse


def _create_file_jobs(spark: SparkSession, args: Namespace) -> DataFrame:
    files_df = list_csv_files(spark, args.input)
    if files_df.isEmpty():
        raise ValueError(f"There is no file ending in .csv at {args.input}.")
    return materialize(
        build_jobs_from_files(files_df, args.source_name, run_id=uuid.uuid4().hex)
    )


def _trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_existing_warehouse(spark, args).trips.read()


def _build_trip_filter(args: Namespace) -> TripFilter:
    box = BoundingBox(*args.box) if args.box else None
    return TripFilter(
        args.region,
        args.datasource,
        args.time_bucket,
        args.start_date,
        args.end_date,
        box,
    )


def _output_result(result: Result, output_path: str | None) -> None:
    if isinstance(result, DataFrame):
        if output_path:
            result.write.parquet(output_path)
            return
        result = (row.asDict(recursive=True) for row in result.toLocalIterator())
    for row in result:
        print(json.dumps(row, default=str, ensure_ascii=False), flush=True)
