"""Output helpers for plans. Data is written under ``output``, or to a new scratch directory if it is not set."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.session import new_scratch_path
from tripmill.sources.tables import read_trips
from tripmill.sources.versioned import VersionedTable
from tripmill.sources.warehouse import Warehouse


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path for a named plan output."""
    return f"{output}/{name}" if output else new_scratch_path(spark, name)


def save_and_reload(df: DataFrame, output: str | None, table_name: str) -> DataFrame:
    """Overwrite the table ``table_name`` with ``df`` and read it back."""
    spark = df.sparkSession
    table = VersionedTable(
        spark, output_path(spark, output, table_name), dict(df.dtypes)
    )
    return table.overwrite(df, keep_layout=True)


def open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Open the plan's warehouse without seeding it."""
    return Warehouse(spark, output_path(spark, output, "warehouse"))


def open_seeded_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Open the plan's warehouse, seeding its trip store from the ``trips`` table if the store does not exist yet."""
    warehouse = open_warehouse(spark, output)
    if not warehouse.trips.exists():
        warehouse.trips.overwrite(read_trips(spark, data_dir))
    return warehouse
