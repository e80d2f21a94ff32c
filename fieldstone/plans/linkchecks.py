"""Jobs over the exported link-check lines.

The stored table keeps one document per composite key (the last line in
table order, where table order is file path then row position inside the
file). Searches read typed columns of that table. Default search values that
the caller does not give are taken from the data itself (for example the
site code with the most stored records), so the reports run on any export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.operators import documents as D
from fieldstone.operators import linkchecks as L
from fieldstone.operators import record_index as RI
from fieldstone.operators.cells import ensure_table
from fieldstone.session import checkpoint_root, fresh_location
from fieldstone.sources.tables import table_path

# Load time stamped on stored cells when a run does not give one (epoch ms).
DEFAULT_LOAD_TS = 1775001600000
#: Fields that many records share; searches by them use the bitmap index.
INDEXED_FIELDS = ["sitecode", *L.INT_KEY_FIELDS]
DEFAULT_SEARCH = [("sdate", ">=", 20260315), ("code", "<", 502), ("queue", "<", 1)]


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines with their table position (file path, row index inside the file)."""
    return (spark.read.parquet(table_path(base, "link_checks"))
            .select("value", F.col("_metadata.file_path").alias("_file"),
                    F.col("_metadata.row_index").alias("_row")))


def _position() -> Column:
    return F.struct(F.col("_file"), F.col("_row"))


def stored(spark: SparkSession, base: str, conditions: list[tuple[str, str, object]] = ()) -> DataFrame:
    """The stored table, or its records that meet the conditions: one per composite key, the last line in table order."""
    return L.scan_where(L.ingest(read_lines(spark, base), _position(), conditions=conditions), conditions)


def stored_once(spark: SparkSession, base: str) -> DataFrame:
    """The stored table written to the shared checkpoint folder, for searches that read it several times."""
    checkpoint_root(spark)
    return stored(spark, base).checkpoint()


def cells(spark: SparkSession, base: str, ts: int = DEFAULT_LOAD_TS) -> DataFrame:
    """The stored records as cells of family ``property`` plus a ``json`` cell."""
    return L.stored_cells(stored(spark, base), ts)


def link_check_json_map(spark: SparkSession, base: str) -> DataFrame:
    """Usable lines as a map of top-level field text plus the raw line."""
    good, _ = L.json_map(read_lines(spark, base))
    return good


def register_json_view(spark: SparkSession, base: str, view: str = "link_check_json",
                       on_error: str = "quarantine") -> DataFrame:
    """Expose the parsed lines as a temporary view; return the quarantined lines."""
    good, bad = L.json_map(read_lines(spark, base), on_error=on_error)
    good.createOrReplaceTempView(view)
    return bad


def link_check_composite_key(spark: SparkSession, base: str) -> DataFrame:
    """Every good line's 40-byte composite key next to its ten typed key fields."""
    return L.composite_keys(read_lines(spark, base))


def link_check_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The stored records: key fields, the winning line and its number of fields."""
    return stored(spark, base).drop("props")


def run_link_check_ingest(spark: SparkSession, base: str, table_location: str, quarantine_location: str,
                          ts: int = DEFAULT_LOAD_TS, table: str | None = None,
                          records_location: str | None = None) -> DataFrame:
    """Write the stored cells (family ``property``) and the quarantined lines with their reason.

    With ``records_location`` the documents are also written with their typed
    key fields, sorted by check date within each file, for ``search_records``.

    With ``table`` the keyed cell table is created if absent (family
    ``property``) and its contents are replaced by the same cells.
    """
    lines = read_lines(spark, base)
    records = L.ingest(lines, _position())
    if records_location:
        records.sortWithinPartitions("sdate").write.mode("overwrite").parquet(records_location)
        records = spark.read.parquet(records_location)
    L.stored_cells(records, ts).write.mode("overwrite").parquet(table_location)
    L.quarantined_lines(lines).write.mode("overwrite").parquet(quarantine_location)
    written = spark.read.parquet(table_location)
    if table:
        ensure_table(spark, table, [L.FAMILY])
        (written.select("row_key", "family", "qualifier", "ts", F.lit(None).cast("bigint").alias("seq"), "value")
         .write.insertInto(table, overwrite=True))
    return written


def search_records(spark: SparkSession, records_location: str, conditions: list | None = None) -> DataFrame:
    """The search of ``link_check_search`` on the written records; its conditions reach the Parquet scan."""
    chosen = DEFAULT_SEARCH if conditions is None else conditions
    return L.scan_where(spark.read.parquet(records_location), chosen).select("row_key", "sdate", "code", "json")


def link_check_field_match(spark: SparkSession, base: str, **equals) -> DataFrame:
    """Stored records equal on the given key fields (default: the busiest site code)."""
    if equals:
        return stored(spark, base, [(f, "=", v) for f, v in equals.items()]).select("row_key", "json")
    table = stored_once(spark, base)
    return L.match_fields(table, sitecode=_busiest_site(table)).select("row_key", "json")


def link_check_range_filter(spark: SparkSession, base: str, field: str = "code", op: str = ">=",
                            value: int = 400) -> DataFrame:
    """Stored records whose integer key field compares to a constant (default code >= 400)."""
    return stored(spark, base, [(field, op, value)]).select("row_key", F.col(field).alias("field_value"), "json")


def link_check_search(spark: SparkSession, base: str, conditions: list | None = None) -> DataFrame:
    """Stored records meeting every condition (default: from 20260315 on, code below 502, not queued)."""
    return stored(spark, base, DEFAULT_SEARCH if conditions is None else conditions).select("row_key", "sdate", "code", "json")


def link_check_keys_by_cell(spark: SparkSession, base: str, family: str = L.FAMILY, qualifier: str = "sitecode",
                            value: str | None = None) -> DataFrame:
    """Row keys owning a cell with exactly this family, qualifier and value."""
    table = stored_once(spark, base) if value is None else stored(spark, base)
    if value is None:
        value = _busiest_site(table)
    return L.keys_by_cell(L.stored_cells(table, DEFAULT_LOAD_TS), family, qualifier, value)


def link_check_multi_attribute_search(spark: SparkSession, base: str,
                                      pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Intersect the key sets of several cell matches, then fetch the documents."""
    table = stored_once(spark, base)
    all_cells = L.stored_cells(table, DEFAULT_LOAD_TS)
    if pairs is None:
        first = table.orderBy("row_key").select("sitecode", "sdate", "md5url").first()
        pairs = [] if first is None else [("sitecode", first["sitecode"]), ("sdate", str(first["sdate"])),
                                          ("md5url", first["md5url"])]
    keys = L.intersect_keys([L.keys_by_cell(all_cells, L.FAMILY, q, v) for q, v in pairs])
    return table.join(keys, "row_key", "left_semi").select("row_key", "json")


def link_check_lookup_rows(spark: SparkSession, base: str, column: str = "json") -> DataFrame:
    """One column of the stored record for every known key and its last-byte complement."""
    lines = read_lines(spark, base)
    table = L.ingest(lines, _position())
    known = L.composite_keys(lines).select("row_key").distinct()
    keys = known.unionByName(known.select(L.flip_last_byte(F.col("row_key")).alias("row_key"))).distinct()
    return L.lookup_rows(L.stored_cells(table, DEFAULT_LOAD_TS), keys, column)


def link_check_get_row(spark: SparkSession, base: str, row_key: bytes | None = None,
                       qualifier: str | None = None) -> DataFrame:
    """All cells of one stored record (default: the smallest key), or one column of it."""
    table = stored_once(spark, base) if row_key is None else stored(spark, base)
    if row_key is None:
        first = table.agg(F.min("row_key")).first()[0]
        row_key = b"" if first is None else bytes(first)
    return L.get_row(L.stored_cells(table, DEFAULT_LOAD_TS), row_key, qualifier)


def link_check_cell_listing(spark: SparkSession, base: str, ts: int = DEFAULT_LOAD_TS) -> DataFrame:
    """Every stored cell with its key length, key, family, qualifier, time and value."""
    return L.cell_listing(cells(spark, base, ts))


def link_check_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty lines that cannot be stored, with the reason."""
    return L.quarantined_lines(read_lines(spark, base))


def link_check_counts_by_site_day(spark: SparkSession, base: str) -> DataFrame:
    """Checks, distinct URLs and failing codes per site, check date and status."""
    return L.counts_by_site_day(read_lines(spark, base))


def _busiest_site(table: DataFrame) -> str:
    row = (table.groupBy("sitecode").count()
           .orderBy(F.col("count").desc(), F.col("sitecode")).first())
    return "" if row is None else row["sitecode"]


def link_outages(spark: SparkSession, base: str) -> DataFrame:
    """When each URL's runs of failing checks began and ended."""
    return L.outages(read_lines(spark, base))


def run_link_check_index(spark: SparkSession, base: str, records_location: str, index_location: str) -> tuple[DataFrame, DataFrame]:
    """Write the stored records for lookups by key and their attribute index; both are replaced."""
    records = RI.write_records(stored(spark, base), records_location)
    return records, RI.write_index(RI.attribute_bitmaps(records, INDEXED_FIELDS), index_location)


def lookup_records(spark: SparkSession, records_location: str, keys: list[bytes]) -> DataFrame:
    """The written records with the given keys; absent keys give no row and read no records."""
    return RI.with_keys(spark.read.parquet(records_location), keys).select("row_key", "json")


def search_by_attributes(spark: SparkSession, records_location: str, index_location: str, pairs: list[tuple[str, str]]) -> DataFrame:
    """The search of ``link_check_multi_attribute_search`` on the written records and their index."""
    records, index = spark.read.parquet(records_location), spark.read.parquet(index_location)
    return RI.search(records, index, INDEXED_FIELDS, pairs).select("row_key", "json")


def link_check_value_counts(spark: SparkSession, base: str, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """How many stored records with the given attributes have each value of each indexed field (default: of the busiest site)."""
    records, index = run_link_check_index(spark, base, fresh_location(spark, "link-records"), fresh_location(spark, "link-index"))
    return RI.value_counts(index, [("sitecode", _busiest_site(records))] if pairs is None else pairs)


def run_link_check_documents(spark: SparkSession, base: str, location: str, quarantine_location: str) -> DataFrame:
    """Write every usable line as a document whose nested fields can be searched by path, and the other lines to quarantine."""
    docs, bad = D.parse_documents(read_lines(spark, base))
    docs.write.mode("overwrite").parquet(location)
    bad.write.mode("overwrite").parquet(quarantine_location)
    return spark.read.parquet(location)


def link_check_intake_delays(spark: SparkSession, base: str) -> DataFrame:
    """Per site, how long checks took from the scan until they were taken in (ms)."""
    docs, _ = D.parse_documents(read_lines(spark, base))
    return D.delays(docs, "$.sitecode", "$.stime", D.path_of("intime", "$date")).toDF(
        "sitecode", "checks", "timed", "mean_ms", "p95_ms", "longest_ms")
