"""Token, group and distinct counts.

All counts are ``groupBy`` aggregations, so Spark combines partial counts
map-side before the shuffle (the combiner of a classic word count). Distinct
counts use Spark's staged distinct aggregation, which spills instead of
holding a set per key in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldstone.functions.text import literal_regex, split_dropping_trailing, strip_low

# The token the routed word count sends to its own output.
HOT_TOKENS = ("1101",)


def count_tokens(lines: DataFrame, col: str = "value", sep: str = ",", by: tuple[str, ...] = ()) -> DataFrame:
    """Token frequencies, overall or for each value of the columns ``by``: cut at ``sep``, drop empty pieces, then strip each piece.

    A piece of only spaces survives the empty check and counts as ``''``.
    """
    pieces = F.explode(F.split(F.col(col), sep)).alias("piece")
    return (lines.select(*by, pieces)
            .where(F.col("piece") != "")
            .select(*by, strip_low(F.col("piece")).alias("token"))
            .groupBy(*by, "token").agg(F.count(F.lit(1)).alias("occurrences")))


def route_tokens(counts: DataFrame, hot: tuple[str, ...] = HOT_TOKENS) -> DataFrame:
    """Add ``route``: 0 for the hot tokens, 1 for every other token."""
    return counts.withColumn("route", F.when(F.col("token").isin(*hot), 0).otherwise(1))


def count_raw_tokens(lines: DataFrame, col: str = "value", sep: str = ",") -> DataFrame:
    """Token frequencies of an untrimmed split that drops only trailing empty pieces."""
    tokens = F.explode(split_dropping_trailing(F.col(col), literal_regex(sep), sep if len(sep) == 1 else None)).alias("token")
    return lines.select(tokens).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def count_by(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Rows per key; NULL keys form one group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def distinct_count_by(df: DataFrame, key: str, value: str, name: str = "distinct") -> DataFrame:
    """Exact number of distinct non-NULL ``value`` per ``key``."""
    return df.groupBy(key).agg(F.count_distinct(value).alias(name))


def approx_distinct_count_by(df: DataFrame, key: str, value: str, name: str = "estimate",
                             rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct estimate per key (relative standard deviation ``rsd``).

    The sketch is a function of the set of values only, so row order and
    repeated rows do not change it; an all-NULL group estimates 0.
    """
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(name))


def running_distinct(df: DataFrame, order_key: str, value: str, name: str = "so_far") -> DataFrame:
    """Distinct values seen at or before each key, in ascending key order (NULL first).

    Each value is counted once, at the first key where it appears; the
    per-key "new values" counts are then summed cumulatively. Keys compare as
    UTF-8 bytes. The window runs over one row per distinct key, so its single
    partition holds only the key list, never the fact rows.
    """
    position = F.struct(F.col(order_key).isNotNull().alias("nn"), F.col(order_key).alias("k"))
    first_seen = (df.where(F.col(value).isNotNull())
                  .groupBy(value).agg(F.min(position).alias("first"))
                  .groupBy(F.col("first.k").alias("_k")).agg(F.count(F.lit(1)).alias("_new")))
    keys = df.select(order_key).distinct()
    joined = (keys.join(first_seen, keys[order_key].eqNullSafe(first_seen["_k"]), "left")
              .select(order_key, F.coalesce("_new", F.lit(0)).alias("_new")))
    ordered = Window.orderBy(F.col(order_key).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return joined.select(order_key, F.sum("_new").over(ordered).cast("bigint").alias(name))
