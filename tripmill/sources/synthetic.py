"""Synthetic raw trips for load tests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.points import format_point
from tripmill.operators.filters import BoundingBox
from tripmill.schemas import COORDINATE_COLUMNS, TRIP_ENDPOINTS

# Regions, datasources and time range of the standard load test.
REGIONS = {
    "Veldmarrow": BoundingBox(21, 47, 22, 48),
    "Merrowgate": BoundingBox(-1, 46, 1, 47),
    "Ombalisse": BoundingBox(24, -1, 25, 1),
}
DATASOURCES = ("amber_cab", "loop_scoot", "tram_tapper", "wayfinch_app", "kerb_hop")
START_TIMESTAMP = "2018-05-01 00:00:00"
TIME_RANGE_MINUTES = 120 * 24 * 60

_DECIMALS = 12
_UNITS_PER_DEGREE = 10**_DECIMALS
_ROWS_PER_TASK = 2_000_000


def generate_synthetic_trips(
    spark: SparkSession,
    num_rows: int,
    seed: int = 0,
    regions: Mapping[str, BoundingBox] = REGIONS,
    datasources: Sequence[str] = DATASOURCES,
) -> DataFrame:
    """Generate valid raw trips, sampling region, points, minute and datasource uniformly and independently.

    Every value is derived from a hash of the seed and the row number, so the output does not depend on partitioning.
    """

    def random_int(salt: str, upper_bound: int | Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), F.lit(salt), "id"), F.lit(upper_bound)
        )

    def lookup_by_region(values: list) -> Column:
        return F.get(F.lit(values), F.col("region_no"))

    def get_bbox_bound(bound: str) -> Column:
        return lookup_by_region(
            [int(getattr(box, bound) * _UNITS_PER_DEGREE) for box in regions.values()]
        ).cast("long")

    def sample_coordinate(coordinate: str) -> Column:
        axis = coordinate.rpartition("_")[2]
        low = get_bbox_bound(f"min_{axis}")
        high = get_bbox_bound(f"max_{axis}")
        return low + random_int(coordinate, high - low + 1)

    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    df = spark.range(num_rows, numPartitions=num_partitions).withColumn(
        "region_no", random_int("region", len(regions)).cast("int")
    )
    trip_ts = F.lit(START_TIMESTAMP).cast("timestamp_ntz") + F.make_dt_interval(
        mins=random_int("minute", TIME_RANGE_MINUTES + 1).cast("int")
    )
    return df.withColumns(
        {coordinate: sample_coordinate(coordinate) for coordinate in COORDINATE_COLUMNS}
    ).select(
        lookup_by_region(list(regions)).alias("region"),
        *(
            format_point(
                _format_degrees(f"{endpoint}_lon"), _format_degrees(f"{endpoint}_lat")
            ).alias(f"{endpoint}_coord")
            for endpoint in TRIP_ENDPOINTS
        ),
        trip_ts.cast("string").alias("datetime"),
        F.get(
            F.lit(list(datasources)),
            random_int("datasource", len(datasources)).cast("int"),
        ).alias("datasource"),
    )


def _format_degrees(units_col: str) -> Column:
    whole = f"abs({units_col}) div {_UNITS_PER_DEGREE}"
    fraction = f"pmod(abs({units_col}), {_UNITS_PER_DEGREE})"
    return F.expr(
        f"concat(if({units_col} < 0, '-', ''), {whole}, '.', lpad({fraction}, {_DECIMALS}, '0'))"
    )
