"""Keyed loading of the charge fact table into a wide cell table.

A charge is keyed by its serial number: a 2-byte salt (``id mod 10``) then
the 4-byte id, so sequential ids spread over ten key prefixes. The salt is a
function of the id, which keeps reloads idempotent and keys computable.

Range work (split keys, total order) runs on key ranges chosen from the data
by distributed quantiles; no step collects more than one row per range.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldstone.functions.keys import int_to_bytes
from fieldstone.functions.text import parse_int32
from fieldstone.functions.times import format_in_zone
from fieldstone.operators.bitmaps import value_bitmaps
from fieldstone.operators.ordering import positions_within
from fieldstone.session import shuffle_partitions

SALT_BUCKETS = 10
CELL_FAMILY = "cf"


class InvalidRowsError(ValueError):
    """Input rows that fail validation when the caller asked to fail."""


def with_salted_key(df: DataFrame, id_text: str = "serial_no", buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add ``id``, ``salt`` and ``row_key`` (2-byte salt + 4-byte id, big-endian).

    Rows whose ``id_text`` is not an optional sign and digits within the
    32-bit range get NULL id, salt and key.
    """
    ident = parse_int32(F.col(id_text))
    salt = F.pmod(ident, F.lit(buckets)).cast("smallint")
    return (df.withColumn("id", ident)
            .withColumn("salt", salt)
            .withColumn("row_key", F.concat(int_to_bytes(F.col("salt"), 2), int_to_bytes(F.col("id"), 4))))


def split_valid(keyed: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(rows with a key, rows without). ``on_error='fail'`` raises if any row lacks a key."""
    good = keyed.where(F.col("id").isNotNull())
    bad = keyed.where(F.col("id").isNull())
    if on_error == "fail":
        sample = bad.limit(5).collect()
        if sample:
            raise InvalidRowsError(f"rows with an invalid key, e.g. {[r.asDict() for r in sample]}")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    return good, bad


def salted_keys(charges: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Valid charges with trans_id, serial_no, id, salt and row_key (repeats kept)."""
    good, _ = split_valid(with_salted_key(charges), on_error)
    return good.select("trans_id", "serial_no", "id", "salt", "row_key")


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.simpleString()
    col = F.col(name)
    if dtype.startswith("timestamp"):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def _cell_texts(keyed: DataFrame, value_columns: list[str]) -> DataFrame:
    texts = keyed.select("row_key", *[_as_text(keyed, c).alias(c) for c in value_columns])
    return texts.unpivot("row_key", value_columns, "qualifier", "value").where(F.col("value").isNotNull())


def to_cells(keyed: DataFrame, value_columns: list[str], ts: int, family: str = CELL_FAMILY) -> DataFrame:
    """One string cell per non-NULL column of each keyed row.

    Cells are unique per (row_key, qualifier): exact repeats collapse, and if
    two different rows share a key the greatest text wins (deterministic).
    """
    cells = _cell_texts(keyed, value_columns)
    return (cells.groupBy("row_key", "qualifier").agg(F.max("value").alias("value"))
            .select("row_key", F.lit(family).alias("family"), "qualifier", F.lit(ts).cast("bigint").alias("ts"),
                    "value"))


def charge_cells(charges: DataFrame, ts: int, on_error: str = "quarantine") -> DataFrame:
    """Cells of every column of every valid charge row (family ``cf``, load time ``ts``)."""
    good, _ = split_valid(with_salted_key(charges), on_error)
    return to_cells(good, charges.columns, ts)


# ----------------------------------------------------------------- key ranges

def _key_number(key: Column) -> Column:
    """Unsigned value of a key of at most 7 bytes; equal widths order like the bytes."""
    return F.conv(F.hex(key), 16, 10).cast("bigint")


def choose_split_keys(keys: DataFrame, n: int, key: str = "row_key",
                      relative_error: float = 1e-3) -> list[bytes]:
    """Up to ``n - 1`` split keys cutting ``keys`` into ranges of about equal size.

    Fixed-width keys of at most 7 bytes are mapped to their unsigned value and
    cut with Spark's distributed Greenwald-Khanna quantiles, whose rank error
    is ``relative_error * K``. Other keys fall back to the boundaries Spark's
    own range partitioner samples. Only the split keys reach the driver.
    """
    if n <= 1:
        return []
    widths = keys.agg(F.min(F.octet_length(key)).alias("lo"), F.max(F.octet_length(key)).alias("hi"),
                      F.min(key).alias("first")).first()
    if widths["lo"] is None:
        return []
    if widths["lo"] == widths["hi"] and widths["hi"] <= 7:
        width = int(widths["hi"])
        numbers = keys.select(_key_number(F.col(key)).alias("_n"))
        cuts = numbers.approxQuantile("_n", [i / n for i in range(1, n)], relative_error)
        splits = sorted({int(c).to_bytes(width, "big") for c in cuts})
    else:
        ranged = keys.repartitionByRange(n, key).select(F.spark_partition_id().alias("_p"), key)
        firsts = ranged.groupBy("_p").agg(F.min(key).alias("start")).orderBy("_p").collect()
        splits = sorted({bytes(r["start"]) for r in firsts[1:]})
    return [s for s in splits if s > bytes(widths["first"])]


def range_id_of(key: Column, splits: list[bytes]) -> Column:
    """Index of the half-open range ``[split[i-1], split[i])`` holding ``key``."""
    if not splits:
        return F.lit(0)
    arr = F.array(*[F.lit(bytearray(s)) for s in splits])
    return F.size(F.filter(arr, lambda s: s <= key)).cast("int")


def ranges_table(spark, splits: list[bytes]) -> DataFrame:
    """``(range_id, start_key, end_key)`` rows; NULL marks an open end."""
    bounds = [None] + list(splits) + [None]
    rows = [(i, None if bounds[i] is None else bytearray(bounds[i]),
             None if bounds[i + 1] is None else bytearray(bounds[i + 1])) for i in range(len(splits) + 1)]
    return spark.createDataFrame(rows, "range_id int, start_key binary, end_key binary")


def key_range_splits(keys: DataFrame, n: int, key: str = "row_key") -> DataFrame:
    """``n`` ranges over the distinct keys with exact key counts per range."""
    distinct = keys.select(key).distinct()
    splits = choose_split_keys(distinct, n, key)
    if len(splits) < n - 1:
        # Too few distinct keys to cut n ways: the remaining ranges start above
        # every key (each bound extends the previous one, so they still increase).
        top = distinct.agg(F.max(key)).first()[0]
        bound = (splits[-1] if splits else bytes(top or b"")) + b"\x00"
        while len(splits) < n - 1:
            if top is not None and bound <= bytes(top):
                bound = bytes(top) + b"\x00"
            splits.append(bound)
            bound = bound + b"\x00"
    counts = distinct.groupBy(range_id_of(F.col(key), splits).alias("range_id")).agg(
        F.count(F.lit(1)).alias("keys"))
    return (ranges_table(keys.sparkSession, splits)
            .join(counts, "range_id", "left")
            .select("range_id", "start_key", "end_key", F.coalesce("keys", F.lit(0)).alias("keys")))


def bulk_load_rows(keyed: DataFrame, value_columns: list[str], ts: int, splits: list[bytes],
                   family: str = CELL_FAMILY, partitions: int | None = None) -> DataFrame:
    """Keyed rows as loadable cells: range-partitioned, de-duplicated and sorted with one shuffle of rows.

    Rows are range-partitioned on their key, and rows that share one are merged
    in place: of each column the greatest text stays. Only then does a row
    become its cells, in qualifier order, so rows sorted by key give sorted
    cells. Each cell carries the ``range_id`` of the given split keys.
    """
    parts = partitions or max(len(splits) + 1, shuffle_partitions(keyed.sparkSession))
    rows = (keyed.select("row_key", *[_as_text(keyed, c).alias(c) for c in value_columns])
            .repartitionByRange(parts, "row_key")
            .groupBy("row_key").agg(*[F.max(c).alias(c) for c in value_columns])
            .sortWithinPartitions("row_key"))
    cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), F.col(c).alias("value")) for c in sorted(value_columns)])
    return rows.select("row_key", F.inline(F.filter(cells, lambda cell: cell.value.isNotNull()))).select(
        range_id_of(F.col("row_key"), splits).alias("range_id"), "row_key",
        F.lit(family).alias("family"), "qualifier", F.lit(ts).cast("bigint").alias("ts"), "value")


def write_bulk_load(loaded: DataFrame, path: str) -> None:
    """Replace ``path`` with one sorted file set per key range (``range_id=<i>``).

    The writer needs each task's rows by range. Sorting by range and key here
    keeps it from sorting by range alone, which would lose the order of keys
    once that sort spills.
    """
    loaded.sortWithinPartitions("range_id", "row_key", "qualifier").write.mode("overwrite").partitionBy("range_id").parquet(path)


def sort_within_ranges(cells: DataFrame, n: int) -> DataFrame:
    """Every cell with its range (0..n-1) and 1-based rank inside the range.

    Ranges come from distributed quantiles of the keys; ranks come from
    :func:`fieldstone.operators.ordering.positions_within`, so no window ever
    spans a whole range and a range may be larger than a task.
    """
    ordered = ["row_key", "family", "qualifier"]
    splits = choose_split_keys(cells.select("row_key"), n)
    ranged = cells.select(*ordered).withColumn("range_id", range_id_of(F.col("row_key"), splits))
    ranked = positions_within(ranged, ["range_id"], ordered, name="rank", start=1)
    return ranked.select("range_id", "rank", *ordered)


def charge_cube(charges: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Charges, amount and distinct sellers per currency for each region and local day, with all subtotals.

    Charges are first added up per seller, region and day; only these sums are
    copied into the four levels of totals. ``all_regions`` and ``all_days``
    tell a total from a group whose region is NULL.
    """
    day = format_in_zone(F.unix_seconds("charged_at"), zone, "yyyyMMdd").cast("int")
    per_seller = (charges.groupBy("currency", "ops_region", day.alias("day"), "seller_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    currency, region, date = F.col("currency"), F.col("ops_region"), F.col("day")
    levels = [[currency, region, date], [currency, region], [currency, date], [currency]]
    return (per_seller.groupingSets(levels, currency, region, date)
            .agg((F.grouping("ops_region") == 1).alias("all_regions"), (F.grouping("day") == 1).alias("all_days"),
                 F.sum("n").alias("charges"), F.sum("total").cast("decimal(22,2)").alias("amount"),
                 F.count_distinct("seller_id").alias("sellers")))


def seller_totals(charges: DataFrame) -> DataFrame:
    """Number and total amount of charges per region and seller; NULLs form groups."""
    return charges.groupBy("ops_region", "seller_id").agg(F.count(F.lit(1)).alias("charges"), F.sum("amount").alias("total"))


def seller_turnover(charges: DataFrame, days: int = 7, zone: str = "Asia/Shanghai") -> DataFrame:
    """Active sellers per region and calendar day, and how many of them joined or dropped out since the day before.

    A seller is active from a charge on for ``days`` days. Only the days on
    which a seller's activity begins or ends are counted; active sellers are
    their running sum over the calendar.
    """
    day = F.to_date(format_in_zone(F.unix_seconds("charged_at"), zone, "yyyy-MM-dd"))
    seen = charges.select("ops_region", "seller_id", day.alias("day")).distinct()
    by_day = Window.partitionBy("ops_region", "seller_id").orderBy("day")
    near = lambda other: F.coalesce(F.abs(F.datediff(other, "day")) <= days, F.lit(False))
    spells = (seen.where(F.col("seller_id").isNotNull())
              .withColumn("begins", ~near(F.lag("day").over(by_day))).withColumn("ends", ~near(F.lead("day").over(by_day))))
    first, last = seen.agg(F.min("day"), F.max("day")).first()
    calendar = seen.select("ops_region").distinct().select("ops_region", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    changes = [calendar.select("ops_region", "day", F.lit(0).alias("gained"), F.lit(0).alias("lost")),
               spells.where("begins").select("ops_region", "day", F.lit(1).alias("gained"), F.lit(0).alias("lost")),
               spells.where("ends").select("ops_region", F.date_add("day", days).alias("day"), F.lit(0).alias("gained"), F.lit(1).alias("lost"))]
    daily = (reduce(DataFrame.unionByName, changes).where(F.col("day") <= F.lit(last))
             .groupBy("ops_region", "day").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost")))
    upto = Window.partitionBy("ops_region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("ops_region", "day", F.sum(F.col("gained") - F.col("lost")).over(upto).alias("active"), "gained", "lost")


def seller_bitmaps(charges: DataFrame, zone: str = "Asia/Shanghai") -> DataFrame:
    """Each region's and local day's sellers as bitmaps, from which any subtotal can be counted exactly."""
    day = format_in_zone(F.unix_seconds("charged_at"), zone, "yyyyMMdd").cast("int")
    return value_bitmaps(charges, {"ops_region": F.col("ops_region"), "day": day}, "seller_id")
