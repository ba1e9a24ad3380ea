"""Execution strategy selection for each region's cell graph.

A region's graph is usually small regardless of its trip count, and one task per region is faster than dozens of
shuffles. That strategy is used only for regions whose link count is within the limit. All others use distributed joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.frames import spread
from tripmill.session import materialize

MAX_TASK_LINKS = 2_000_000


def split_by_size(
    links: DataFrame, max_task_links: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the links of regions that fit in one task, partitioned by region, and those of oversized regions (or None)."""
    oversized = links.groupBy("region").count().filter(F.col("count") > max_task_links)
    if oversized.isEmpty():
        return spread(links, "region"), None
    oversized = materialize(oversized)
    return spread(links.join(oversized, "region", "left_anti"), "region"), links.join(
        oversized, "region", "left_semi"
    )
