"""Conditions and joins shared by the jobs."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def any_of(conditions: list[Column]) -> Column:
    """OR of the conditions (FALSE for none)."""
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def all_of(conditions: list[Column]) -> Column:
    """AND of the conditions (TRUE for none)."""
    return reduce(lambda a, b: a & b, conditions) if conditions else F.lit(True)


def subtract_by_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Every left row whose key is not on the right (NULL-safe); surviving duplicates stay."""
    keyed = right.select(*keys).distinct()
    condition = all_of([left[k].eqNullSafe(keyed[k]) for k in keys])
    return left.join(keyed, condition, "left_anti")


def listed_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows held on the driver as a table whose size Spark knows.

    Spark takes a table made from Python rows for a huge one, so it would
    shuffle whatever is joined to a list of a few rules. It broadcasts this
    one while it is below the session's limit, and shuffles it beyond that.
    """
    fields = StructType.fromDDL(schema)
    columns = {name: pa.array([row[i] for row in rows]) for i, name in enumerate(fields.names)}
    return spark.createDataFrame(pa.table(columns), fields)
