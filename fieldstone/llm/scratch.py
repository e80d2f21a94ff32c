"""Intermediate tables of one job, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldstone.session import checkpoint_root


class Scratch:
    """A fresh folder under the shared checkpoint folder for one job's tables.

    A stored table cuts lineage, survives the loss of an executor, and gives
    the planner the real size of what it holds, so that joins are planned from
    measured sizes.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it as read from storage."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object stored and that nothing will read again."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
