"""Keyed import of a relational query result.

The query is read with Spark's JDBC source, split into parallel range reads
on a numeric column when bounds are given, keyed by the pipe-joined key
columns and turned into string cells of one family. The number of imported
rows is observed while the cells are written, without a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
               split: tuple[str, int, int, int] | None = None) -> DataFrame:
    """The result of ``query``; ``split = (column, lower, upper, partitions)`` reads it in ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) imported")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if split:
        column, lower, upper, partitions = split
        reader = (reader.option("partitionColumn", column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def keyed_cells(rows: DataFrame, key_cols: list[str], family: str, ts: int) -> DataFrame:
    """Cells keyed by the key columns joined with '|' (NULL as empty text): one string cell per non-NULL column.

    Rows whose keys read alike share one row of cells; a cell then keeps the
    smallest of their values, so that another import gives the same.
    """
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    value_cols = [c for c in rows.columns]
    texts = rows.select(key.alias("row_key"), *[F.col(c).cast("string").alias(c) for c in value_cols])
    return (texts.unpivot("row_key", value_cols, "qualifier", "value").where(F.col("value").isNotNull())
            .groupBy("row_key", "qualifier").agg(F.min("value").alias("value"))
            .select(F.col("row_key").cast("binary").alias("row_key"), F.lit(family).alias("family"), "qualifier",
                    F.lit(ts).cast("bigint").alias("ts"), "value"))


def import_jdbc(spark: SparkSession, url: str, query: str, key_cols: list[str], family: str, ts: int,
                target: str, properties: dict[str, str] | None = None,
                split: tuple[str, int, int, int] | None = None) -> int:
    """Write the query's rows as cells to ``target`` (replacing it); return the rows imported."""
    return import_rows(read_query(spark, url, query, properties, split), key_cols, family, ts, target)


def import_rows(rows: DataFrame, key_cols: list[str], family: str, ts: int, target: str) -> int:
    """Write ``rows`` as keyed cells to ``target`` (replacing it); return their number."""
    seen = Observation("imported")
    counted = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    keyed_cells(counted, key_cols, family, ts).write.mode("overwrite").parquet(target)
    return int(seen.get["rows"])
