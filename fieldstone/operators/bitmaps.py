"""Exact distinct counts from stored bitmaps, for any subtotal without another pass over the facts.

Values get dense ids once, numbered in order over the cluster. A bitmap holds
the ids that occur in a group, 32,768 to a row. Bitmaps of several groups merge
into that of their union, so counts per region, per day or in total all come
from the same small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.operators.ordering import positions_within


def dense_ids(facts: DataFrame, value: str) -> DataFrame:
    """``value`` and ``id``: every value that occurs, numbered from 0 without gaps. NULL has no id."""
    known = facts.select(value).where(F.col(value).isNotNull()).distinct()
    return positions_within(known, [], [value], name="id").select(value, "id")


def value_bitmaps(facts: DataFrame, keys: dict[str, Column], value: str, ids: DataFrame | None = None) -> DataFrame:
    """One row per group of ``keys`` and block of ids: the ids of the group's values as a bitmap.

    ``ids`` may be a stored dictionary that covers all values; by default it
    is built from ``facts``. A group whose values are all NULL has an empty bitmap.
    """
    numbered = (facts.select(*[c.alias(k) for k, c in keys.items()], value).distinct()
                .join(ids if ids is not None else dense_ids(facts, value), value, "left"))
    return (numbered.groupBy(*keys, F.bitmap_bucket_number("id").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("bitmap")))


def distinct_from_bitmaps(bitmaps: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Exact number of different values for each group of ``keys``, any of the bitmaps' keys."""
    merged = bitmaps.groupBy(*keys, "block").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("n"))
    return merged.groupBy(*keys).agg(F.sum("n").alias(name))
