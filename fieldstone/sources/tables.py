"""Table and text sources.

Every job reads its inputs through these helpers, so a table is one Parquet
dataset named ``<base>/<name>.parquet`` (or a catalog table) and a column list
prunes the scan at the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str | None, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table, optionally only some columns.

    With ``base`` set the table is the Parquet dataset ``<base>/<name>.parquet``;
    with ``base=None`` it is the catalog table ``name``.
    """
    df = spark.table(name) if base is None else spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_text(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per line (column ``value``) from one or more files or folders."""
    return spark.read.text(list(paths))
