"""Table and file sinks.

All writers replace their target (``mode('overwrite')``) so a rerun after a
failure leaves one consistent copy, never a mix of two attempts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, name: str, files: int | None = None) -> None:
    """Replace a catalog table's contents (by position), creating it if absent."""
    spark = df.sparkSession
    out = df.repartition(files) if files else df
    if spark.catalog.tableExists(name):
        out.write.insertInto(name, overwrite=True)
    else:
        out.write.mode("overwrite").format("parquet").saveAsTable(name)


def write_delimited(df: DataFrame, path: str, sep: str = "\t") -> None:
    """Replace ``path`` with delimited text, one line per row, NULL as empty text."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_pair_lines(df: DataFrame, key: str, count: str, path: str) -> None:
    """Replace ``path`` with ``(key,count)`` lines."""
    line = F.format_string("(%s,%d)", F.col(key), F.col(count))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def write_routed(df: DataFrame, route: str, path: str, sep: str = "\t") -> None:
    """Replace ``path`` with one folder per route value (``route=<n>``) of delimited lines."""
    cols = [c for c in df.columns if c != route]
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    (df.select(F.col(route), line.alias("value"))
     .write.mode("overwrite").partitionBy(route).text(path))
