"""Running maxima inside groups that may be too large for one window.

Rows of a group are cut into ranges of time. A window finds the maximum inside
each range, and the maximum of all earlier ranges, a table of one row per
group and range, is added to it. With values that sort like the rows, the
running maximum is the latest earlier row, which serves as-of lookups,
previous-row comparisons and cutting rows into sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGE_SECONDS = 3600


def with_running_max(rows: DataFrame, keys: list[str], time: str, order: list[str], value: Column, name: str,
                     last: int = Window.currentRow, peers: bool = False, width: int = RANGE_SECONDS) -> DataFrame:
    """Add ``name``: the greatest non-NULL ``value`` among the group's rows up to ``last`` rows from this one.

    ``keys`` must not be NULL, and ``order`` must begin with ``time``, an
    integer that ``width`` cuts into ranges. With ``peers``, rows of equal
    ``time`` count as well, wherever they stand.
    """
    cut = rows.withColumn("_value", value).withColumn("_range", F.floor(F.col(time) / width))
    inside = Window.partitionBy(*keys, "_range").orderBy(*([time] if peers else order))
    frame = inside.rangeBetween if peers else inside.rowsBetween
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut.groupBy(*keys, "_range").agg(F.max("_value").alias("_top"))
               .select(*keys, "_range", F.max("_top").over(before).alias("_carried")))
    return (cut.withColumn("_inside", F.max("_value").over(frame(Window.unboundedPreceding, last)))
            .join(carried, [*keys, "_range"])
            .withColumn(name, F.coalesce("_inside", "_carried"))
            .drop("_value", "_range", "_inside", "_carried"))
