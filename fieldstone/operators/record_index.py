"""Keyed records stored for point lookups, with a bitmap index for searches by several attributes.

Records are numbered in key order and stored in that order with a Bloom filter
for the key, so that a lookup opens the one file range that can hold its key,
and none if the key is absent. The index has a bitmap of record numbers for
each value of the fields that many records share, 32,768 records to a row. A
search combines a few small bitmaps and then fetches the records found; counts
need no record at all. Fields whose values are nearly unique do not belong in
the index: their conditions are tested on the records that the others leave.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.operators.ordering import positions_within


def write_records(records: DataFrame, location: str, key: str = "row_key") -> DataFrame:
    """Replace ``location`` by the records in order of their unique ``key``, with their ``number`` from 1 on."""
    numbered = positions_within(records, [], [key], "number", start=1)
    (numbered.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite")
     .option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
     .option(f"parquet.enable.dictionary#{key}", "false").parquet(location))
    return records.sparkSession.read.parquet(location)


def with_keys(stored: DataFrame, keys: list[bytes], key: str = "row_key") -> DataFrame:
    """The stored records with one of a few given keys; each key is tested against the files' Bloom filters."""
    return stored.where(reduce(lambda a, b: a | b, [F.col(key) == F.lit(bytearray(k)) for k in keys], F.lit(False)))


def attribute_bitmaps(stored: DataFrame, fields: list[str], props: str = "props") -> DataFrame:
    """``field, value, block, bitmap``: which records have each value, for some fields of the map ``props``."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(props)[f].alias("value")) for f in fields])
    return (stored.select("number", F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("field", "value", F.bitmap_bucket_number("number").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")))


def write_index(bitmaps: DataFrame, location: str) -> DataFrame:
    """Replace ``location`` by the index, sorted so that a search reads only its own values."""
    order = ["field", "value", "block"]
    bitmaps.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").parquet(location)
    return bitmaps.sparkSession.read.parquet(location)


def matching_blocks(index: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``block, found``: the records that have all the given (field, value) pairs, as bitmaps."""
    wanted = set(pairs)
    either = reduce(lambda a, b: a | b, [(F.col("field") == f) & (F.col("value") == v) for f, v in wanted])
    return (index.where(either).groupBy("block").agg(F.bitmap_and_agg("bitmap").alias("found"), F.count(F.lit(1)).alias("n"))
            .where((F.col("n") == len(wanted)) & (F.bitmap_count("found") > 0)).drop("n"))


def _bit(bitmap: str, position: Column) -> Column:
    """The bit of a bitmap at a position from 0 on."""
    byte = F.conv(F.hex(F.substring(F.col(bitmap), F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int"))


def search(stored: DataFrame, index: DataFrame, fields: list[str], pairs: list[tuple[str, str]], props: str = "props") -> DataFrame:
    """Stored records whose fields have all the given texts; pairs on the indexed ``fields`` are settled by bitmaps."""
    quick = [p for p in pairs if p[0] in fields]
    for f, v in set(pairs) - set(quick):
        stored = stored.where(F.col(props)[f] == v)
    if not quick:
        return stored
    placed = stored.withColumn("block", F.bitmap_bucket_number("number"))
    return (placed.join(matching_blocks(index, quick), "block").where(_bit("found", F.bitmap_bit_position("number")) == 1)
            .select(*stored.columns))


def value_counts(index: DataFrame, pairs: list[tuple[str, str]] = ()) -> DataFrame:
    """``field, value, records``: how many records with all the given pairs have each indexed value, from the index alone."""
    if pairs:
        both = index.join(matching_blocks(index, pairs), "block")
        index = (both.select("field", "value", "block", F.explode(F.array("bitmap", "found")).alias("bitmap"))
                 .groupBy("field", "value", "block").agg(F.bitmap_and_agg("bitmap").alias("bitmap")))
    counts = index.groupBy("field", "value").agg(F.sum(F.bitmap_count("bitmap")).alias("records"))
    return counts.where(F.col("records") > 0)
