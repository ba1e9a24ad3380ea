"""Filters for trip queries."""

from dataclasses import astuple, dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.enrich import filter_located_trips
from tripmill.schemas import COORDINATE_COLUMNS


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees, with inclusive bounds. It does not wrap at the antimeridian."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def __post_init__(self):
        if None in astuple(self):
            raise ValueError("A bounding box needs all four bounds.")
        if not (self.min_lon <= self.max_lon and self.min_lat <= self.max_lat):
            raise ValueError(
                "The bounds of a box must be numbers, and no minimum may exceed its maximum."
            )

    def __str__(self) -> str:
        return ",".join(str(float(bound)) for bound in astuple(self))

    def holds(self, endpoint: str) -> Column:
        """Return whether the box contains the given trip endpoint, ``origin`` or ``destination``."""
        lon = F.col(f"{endpoint}_lon")
        lat = F.col(f"{endpoint}_lat")
        return lon.between(self.min_lon, self.max_lon) & lat.between(
            self.min_lat, self.max_lat
        )


@dataclass(frozen=True)
class TripFilter:
    """Trip filter conditions, combined with AND. Fields set to ``None`` are ignored.

    Labels must match exactly, both dates are inclusive, and a trip matches the box if either endpoint is inside it.
    """

    region: str | None = None
    datasource: str | None = None
    time_bucket: str | None = None
    start_date: date | None = None
    end_date: date | None = None
    box: BoundingBox | None = None

    def apply(self, trips: DataFrame) -> DataFrame:
        """Return the matching rows. On a trip store, every predicate is pushed down to the Parquet scan."""
        condition = F.lit(True)
        for name in ("region", "datasource", "time_bucket"):
            if getattr(self, name) is not None:
                condition &= F.col(name) == getattr(self, name)
        # The week bounds are implied by the day bounds, but stating them enables partition pruning.
        if self.start_date is not None:
            week_start = self.start_date - timedelta(days=self.start_date.weekday())
            condition &= F.expr(
                f"day_date >= date'{self.start_date}' and week_start >= date'{week_start}'"
            )
        if self.end_date is not None:
            condition &= F.expr(
                f"day_date <= date'{self.end_date}' and week_start <= date'{self.end_date}'"
            )
        if self.box is not None:
            condition &= self.box.holds("origin") | self.box.holds("destination")
            trips = filter_located_trips(trips)
        return trips.filter(condition)


def extract_trips(
    trips: DataFrame, trip_filter: TripFilter = TripFilter(), key: str = "trip_id"
) -> DataFrame:
    """Return matching trips with coordinates. ``matched_end`` names the endpoints in the box (null without a box)."""
    matched_end = F.lit(None).cast("string")
    if trip_filter.box is not None:
        origin_in_box = trip_filter.box.holds("origin")
        destination_in_box = trip_filter.box.holds("destination")
        matched_end = (
            F.when(origin_in_box & destination_in_box, "both")
            .when(origin_in_box, "origin")
            .otherwise("destination")
        )
    return trip_filter.apply(trips).select(
        key, "region", "trip_ts", *COORDINATE_COLUMNS, matched_end.alias("matched_end")
    )
