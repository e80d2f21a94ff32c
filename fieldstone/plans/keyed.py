"""Jobs over the wide cell table, the charge facts and their counts.

Each ``(spark, base)`` function reads the tables under ``base`` and returns
one result; the ``run_*`` functions add the side effects a production run
needs (creating tables, writing outputs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.operators import cells as C
from fieldstone.operators import charges as G
from fieldstone.operators import counts as K
from fieldstone.operators.bitmaps import distinct_from_bitmaps
from fieldstone.sources.jdbc import import_rows, keyed_cells
from fieldstone.sources.tables import read_table

# Load time stamped on cells when a run does not give one (2026-04-01T00:00:00Z, epoch ms).
DEFAULT_LOAD_TS = 1775001600000
RANGE_COUNT = 10


# --------------------------------------------------------------- cell table

def _mutations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cell_mutations")


def apply_cell_mutations(spark: SparkSession, base: str) -> DataFrame:
    """Live cells after replaying the whole put/delete log."""
    return C.apply_mutations(_mutations(spark, base))


def run_apply_cell_mutations(spark: SparkSession, base: str, table: str, location: str) -> DataFrame:
    """Create the cell table (families C1, C2) if absent and write the new state to ``location``."""
    C.ensure_table(spark, table, ["C1", "C2"])
    state = C.apply_mutations(_mutations(spark, base))
    state.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


SINCE = 1773619200000  # 2026-03-16T00:00:00Z, epoch ms


def cell_changes_since(spark: SparkSession, base: str, since: int = SINCE) -> DataFrame:
    """What changed in the table since ``since``, cell by cell."""
    log = _mutations(spark, base)
    return C.cell_changes(C.apply_mutations(log.where(F.col("ts") < since)), C.apply_mutations(log))


def run_cell_changes_since(spark: SparkSession, base: str, copy: str, since: int = SINCE) -> DataFrame:
    """Apply these changes to the stored copy of the table in the folder ``copy``; returns the copy's cells."""
    C.update_copy(spark, copy, cell_changes_since(spark, base, since))
    return C.read_copy(spark, copy)


def upsert_cells(spark: SparkSession, base: str) -> DataFrame:
    """All puts merged into an empty table: per cell the newest (ts, seq) wins."""
    puts = _mutations(spark, base).where(F.col("op") == "put")
    empty = puts.select(*C.CELL_COLUMNS).limit(0)
    return C.upsert_cells(empty, puts)


def delete_rows(spark: SparkSession, base: str) -> DataFrame:
    """The merged puts without the rows named by whole-row deletes."""
    log = _mutations(spark, base)
    keys = log.where((F.col("op") == "delete") & F.col("family").isNull()).select("row_key")
    return C.delete_rows(upsert_cells(spark, base), keys)


def row_count(spark: SparkSession, base: str) -> DataFrame:
    """Exact rows of the table after the log."""
    return C.count_rows(apply_cell_mutations(spark, base))


def row_count_by_range(spark: SparkSession, base: str, key: bytes | None = None,
                       span: tuple[bytes | None, bytes | None] | None = None) -> DataFrame:
    """Live rows per key range (all ranges by default, or those a key or span selects)."""
    return C.count_rows_by_range(apply_cell_mutations(spark, base), C.DEFAULT_SPLITS, key, span)


# ------------------------------------------------------------------ charges

def _charges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "charge_records")


def rows_per_region(spark: SparkSession, base: str) -> DataFrame:
    """Charge rows per operating region (exact text, NULL as one group)."""
    return K.count_by(_charges(spark, base), "ops_region", "rows")


def distinct_sellers_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct sellers per operating region."""
    return K.distinct_count_by(_charges(spark, base), "ops_region", "seller_id", "sellers")


def running_distinct_sellers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sellers over all regions up to each region in byte order (NULL first)."""
    return K.running_distinct(_charges(spark, base), "ops_region", "seller_id", "sellers_so_far")


def approx_distinct_sellers_by_region(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog estimate of distinct sellers per region (about 2% standard error)."""
    return K.approx_distinct_count_by(_charges(spark, base), "ops_region", "seller_id", "sellers_estimate")


def salted_charge_keys(spark: SparkSession, base: str) -> DataFrame:
    """Valid charges with their id, salt and 6-byte salted row key."""
    return G.salted_keys(_charges(spark, base))


def charge_cells(spark: SparkSession, base: str, ts: int = DEFAULT_LOAD_TS) -> DataFrame:
    """Charges as wide-table cells: one text cell per non-NULL column."""
    return G.charge_cells(_charges(spark, base), ts)


def charge_key_range_splits(spark: SparkSession, base: str, n: int = RANGE_COUNT) -> DataFrame:
    """``n`` key ranges of about equal size over the salted charge keys, with exact counts."""
    return G.key_range_splits(G.salted_keys(_charges(spark, base)).select("row_key"), n)


def charge_bulk_load(spark: SparkSession, base: str, ts: int = DEFAULT_LOAD_TS, n: int = RANGE_COUNT,
                     splits: list[bytes] | None = None) -> DataFrame:
    """Salted charge cells with their range, range-partitioned and sorted for loading."""
    charges = _charges(spark, base)
    good, _ = G.split_valid(G.with_salted_key(charges))
    if splits is None:
        splits = G.choose_split_keys(good.select("row_key").distinct(), n)
    return G.bulk_load_rows(good, charges.columns, ts, splits)


def run_charge_bulk_load(spark: SparkSession, base: str, path: str, quarantine_path: str | None = None,
                         ts: int = DEFAULT_LOAD_TS, n: int = RANGE_COUNT) -> DataFrame:
    """Write one sorted file set per key range under ``path`` (replacing it)."""
    charges = _charges(spark, base)
    keyed = G.with_salted_key(charges)
    good, bad = G.split_valid(keyed)
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
    splits = G.choose_split_keys(good.select("row_key").distinct(), n)
    G.write_bulk_load(G.bulk_load_rows(good, charges.columns, ts, splits), path)
    return spark.read.parquet(path)


def sort_cells_within_ranges(spark: SparkSession, base: str, n: int = RANGE_COUNT) -> DataFrame:
    """Charge cells cut into ``n`` key ranges, each ranked by (row, family, qualifier)."""
    return G.sort_within_ranges(G.charge_cells(_charges(spark, base), DEFAULT_LOAD_TS), n)


def charge_cube(spark: SparkSession, base: str) -> DataFrame:
    """Charge totals and distinct sellers per region and day with all subtotals."""
    return G.charge_cube(_charges(spark, base))


def seller_turnover(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Active, new and lost sellers per region and calendar day."""
    return G.seller_turnover(_charges(spark, base), days)


def sellers_per_region_from_bitmaps(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct sellers per region over all days, merged from the bitmaps of each day."""
    return distinct_from_bitmaps(G.seller_bitmaps(_charges(spark, base)), ["ops_region"], "sellers")


SELLER_KEY = ["ops_region", "seller_id"]


def keyed_query_import(spark: SparkSession, base: str) -> DataFrame:
    """The totals per region and seller as cells keyed by ``region|seller``."""
    return keyed_cells(G.seller_totals(_charges(spark, base)), SELLER_KEY, "cf", DEFAULT_LOAD_TS).drop("ts")


def run_keyed_query_import(spark: SparkSession, base: str, target: str, ts: int = DEFAULT_LOAD_TS) -> int:
    """Write these cells to ``target`` (replacing it); return the number of rows imported."""
    return import_rows(G.seller_totals(_charges(spark, base)), SELLER_KEY, "cf", ts, target)
