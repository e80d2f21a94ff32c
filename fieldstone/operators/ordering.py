"""Dense positions inside groups without a window over a whole group.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside
one task, which fails once a single group (a hot file, a large key range)
outgrows a task. Here the rows are range-partitioned on the full sort key
into many fine partitions and sorted inside each; a row's position inside its
partition comes from ``monotonically_increasing_id`` (partition index in the
high bits, position in the low bits). Row counts per (group, partition)
segment form a small table whose running sums give each segment's offset, so
only that small table is windowed per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldstone.session import checkpoint_root, shuffle_partitions


def positions_within(df: DataFrame, group: list[str], order: list[str], name: str = "position",
                     start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's 0-based (or ``start``-based) place in its group by ``order``.

    ``group + order`` must identify rows uniquely for the numbering to be
    deterministic. The tagged rows are checkpointed once (to the shared
    checkpoint folder) so both uses below see the same partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = group + order
    fine = partitions or shuffle_partitions(spark)
    tagged = (df.repartitionByRange(fine, *keys).sortWithinPartitions(*keys)
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_id", 33))
              .checkpoint(eager=True))
    segments = tagged.groupBy(*group, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(*group, "_part", "_first",
                              F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    # The offsets table has one row per (group, partition) segment. Its size is
    # only known at run time, so the join is left to adaptive execution, which
    # broadcasts it when the measured size is small (no extra counting pass).
    left, right = tagged.alias("_t"), offsets.alias("_o")
    on = [F.col(f"_t.{c}").eqNullSafe(F.col(f"_o.{c}")) for c in group + ["_part"]]
    position = F.col("_o._offset") + F.col("_t._id") - F.col("_o._first") + F.lit(start)
    return left.join(right, on).select("_t.*", position.alias(name)).drop("_id", "_part")
