"""Region imputation: learn a cell-to-region mapping from stored trips to recover raw rows missing only a region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.geohash import parent_cell
from tripmill.operators.cleaning import validate_fields
from tripmill.operators.enrich import filter_located_trips, with_cells
from tripmill.operators.frames import first_per_key
from tripmill.operators.places import AREA_LENGTH
from tripmill.schemas import RAW_FIELDS
from tripmill.session import materialize


def fit_region_map(trips: DataFrame) -> DataFrame:
    """Return the most frequent region per origin ``cell``, at geohash lengths from four down to zero (global).

    Majority voting makes the mapping robust to occasional mislabelled trips.
    """
    by_area = (
        filter_located_trips(trips)
        .filter("region != ''")
        .groupBy(parent_cell("origin_geohash", AREA_LENGTH).alias("area"), "region")
    )
    votes = (
        _with_enclosing_cells(by_area.count())
        .groupBy("cell", "region")
        .agg(F.sum("count").alias("trips"))
    )
    return first_per_key(votes, ["cell"], [-F.col("trips"), "region"]).drop("trips")


def find_rows_missing_region(raw: DataFrame) -> DataFrame:
    """Return raw rows that are missing a region but otherwise valid, with their geohash cells added."""
    other_fault_columns = ", ".join(
        f"{field}_fault" for field in RAW_FIELDS if field != "region"
    )
    return with_cells(
        validate_fields(raw).filter(
            f"region_fault = 'missing' and coalesce({other_fault_columns}) is null"
        )
    )


def predict_regions(region_map: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_region`` by longest-prefix match of ``origin_geohash`` against the region map."""
    with_area = df.withColumn("area", parent_cell("origin_geohash", AREA_LENGTH))
    matches = _with_enclosing_cells(with_area.select("area").distinct()).join(
        region_map, "cell"
    )
    predictions = matches.groupBy("area").agg(
        F.max_by("region", F.length("cell")).alias("predicted_region")
    )
    return with_area.join(materialize(predictions), "area", "left").drop("area")


def _with_enclosing_cells(areas: DataFrame) -> DataFrame:
    exploded = areas.selectExpr(
        "*", f"explode(sequence(0, {AREA_LENGTH})) as cell_length"
    )
    return exploded.withColumn("cell", parent_cell("area", F.col("cell_length")))
