"""Cell table, charge keys and counts on small invented rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldstone.functions.keys import int_to_bytes, java_string_hash
from fieldstone.functions.times import format_in_zone
from fieldstone.operators import charges as G
from fieldstone.operators import counts as K
from fieldstone.operators.bitmaps import distinct_from_bitmaps
from fieldstone.plans import keyed
from tests.compare import spark_rows

MUTATIONS = "seq bigint, op string, row_key binary, family string, qualifier string, ts bigint, value string"


def _log(spark, rows):
    return spark.createDataFrame(
        [(s, op, None if k is None else bytearray(k.encode()), f, q, ts, v) for s, op, k, f, q, ts, v in rows],
        MUTATIONS)


def test_key_vectors(spark):
    df = spark.createDataFrame([("",), ("Aa",), ("BB",), ("1509250008",)], "s string")
    hashes = [r[0] for r in df.select(java_string_hash(F.col("s"))).collect()]
    assert hashes == [0, 2112, 2112, 235468344]
    packed = spark.range(1).select(F.hex(int_to_bytes(F.lit(-1))), F.hex(int_to_bytes(F.lit(404)))).first()
    assert tuple(packed) == ("FFFFFFFF", "00000194")


def test_salted_keys_and_invalid_serials(spark):
    charges = spark.createDataFrame(
        [("12", 1), ("-7", 2), ("N/A", 3), (" 12", 4), ("2147483648", 5), ("+3", 6)], "serial_no string, trans_id long")
    rows = {r["trans_id"]: (r["id"], r["salt"], bytes(r["row_key"]).hex()) for r in G.salted_keys(charges).collect()}
    assert rows == {1: (12, 2, "00020000000c"), 2: (-7, 3, "0003fffffff9"), 6: (3, 3, "000300000003")}
    with pytest.raises(G.InvalidRowsError):
        G.salted_keys(charges, on_error="fail")


def test_sales_counts(spark):
    sales = spark.createDataFrame([("A", 1), ("A", 1), ("A", 2), ("B", 2), ("B", 3), ("C", 1)],
                                  "ops_region string, seller_id long")
    assert {tuple(r) for r in K.count_by(sales, "ops_region").collect()} == {("A", 3), ("B", 2), ("C", 1)}
    assert {tuple(r) for r in K.distinct_count_by(sales, "ops_region", "seller_id").collect()} == {
        ("A", 2), ("B", 2), ("C", 1)}
    assert [tuple(r) for r in K.running_distinct(sales, "ops_region", "seller_id").collect()] == [
        ("A", 2), ("B", 3), ("C", 3)]


def test_running_distinct_null_region_first(spark):
    sales = spark.createDataFrame([(None, 9), ("A", 1), ("A", None), ("B", 9)], "ops_region string, seller_id long")
    assert [tuple(r) for r in K.running_distinct(sales, "ops_region", "seller_id").collect()] == [
        (None, 1), ("A", 2), ("B", 2)]


def test_approx_distinct_within_bound(spark, sf001):
    exact = {r[0]: r[1] for r in keyed.distinct_sellers_by_region(spark, sf001).collect()}
    approx = {r[0]: r[1] for r in keyed.approx_distinct_sellers_by_region(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.1 * n


def test_splits_are_balanced_and_ranks_total(spark, sf001):
    splits = keyed.charge_key_range_splits(spark, sf001).orderBy("range_id").collect()
    total = sum(r["keys"] for r in splits)
    assert [r["range_id"] for r in splits] == list(range(10))
    assert splits[0]["start_key"] is None and splits[-1]["end_key"] is None
    for a, b in zip(splits, splits[1:]):
        assert a["end_key"] == b["start_key"]
    if total >= 1000:
        assert all(0.5 * total / 10 <= r["keys"] <= 1.5 * total / 10 for r in splits)
    ranked = keyed.sort_cells_within_ranges(spark, sf001)
    cells = keyed.charge_cells(spark, sf001)
    assert ranked.count() == cells.count()
    rows = ranked.collect()
    by_range = {}
    for r in rows:
        by_range.setdefault(r["range_id"], []).append(r)
    previous_max = None
    for range_id in sorted(by_range):
        members = sorted(by_range[range_id], key=lambda r: r["rank"])
        assert [r["rank"] for r in members] == list(range(1, len(members) + 1))
        keys = [(bytes(r["row_key"]), r["family"], r["qualifier"]) for r in members]
        assert keys == sorted(keys)
        if previous_max is not None:
            assert keys[0][0] >= previous_max
        previous_max = keys[-1][0]


def test_bulk_load_writes_sorted_ranges(spark, sf001, scratch):
    out = f"{scratch}/load"
    loaded = keyed.run_charge_bulk_load(spark, sf001, out, f"{scratch}/bad")
    cells = keyed.charge_cells(spark, sf001)
    assert loaded.count() == cells.count()
    assert {r["range_id"] for r in loaded.select("range_id").distinct().collect()} <= set(range(10))
    assert spark.read.parquet(f"{scratch}/bad").count() > 0


def test_subtract_by_key_keeps_duplicates_and_nulls(spark):
    from fieldstone.operators.joins import subtract_by_key
    left = spark.createDataFrame([("a", 1, 10), ("a", 1, 11), ("b", 2, 12), (None, 3, 13)], "k string, d int, x int")
    right = spark.createDataFrame([("b", 2), (None, 3), ("z", 9)], "k string, d int")
    got = sorted(r["x"] for r in subtract_by_key(left, right, ["k", "d"]).collect())
    assert got == [10, 11]


def test_split_keys_for_long_keys_use_sampled_ranges(spark, sf001):
    from fieldstone.plans import linkchecks
    keys = linkchecks.link_check_composite_key(spark, sf001).select("row_key").distinct()
    splits = G.choose_split_keys(keys, 4)
    assert 1 <= len(splits) <= 3 and splits == sorted(splits)
    counts = G.key_range_splits(keys, 4).orderBy("range_id").collect()
    assert sum(r["keys"] for r in counts) == keys.count()


def test_bulk_load_equals_cells_with_one_shuffle(spark, sf001):
    loaded = keyed.charge_bulk_load(spark, sf001)
    cells = keyed.charge_cells(spark, sf001)
    assert sorted(map(tuple, loaded.drop("range_id").collect())) == sorted(map(tuple, cells.collect()))
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plan
    assert plan.index("Generate inline") < plan.index("Exchange rangepartitioning")  # rows are shuffled, not cells
    placed = loaded.select(F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at"), "row_key", "qualifier")
    keys = [(bytes(r.row_key), r.qualifier) for r in placed.orderBy("task", "at").collect()]
    assert keys == sorted(keys)


@pytest.mark.parametrize("keys", [["ops_region", "day"], ["ops_region"], ["day"], []])
def test_every_subtotal_of_distinct_sellers_comes_from_stored_bitmaps(spark, sf001, scratch, keys):
    charges = spark.read.parquet(f"{sf001}/charge_records.parquet")
    G.seller_bitmaps(charges).write.parquet(f"{scratch}/bitmaps")
    stored = spark.read.parquet(f"{scratch}/bitmaps")
    day = format_in_zone(F.unix_seconds("charged_at"), "Asia/Shanghai", "yyyyMMdd").cast("int")
    expected = charges.withColumn("day", day).groupBy(*keys).agg(F.count_distinct("seller_id").alias("sellers"))
    assert spark_rows(distinct_from_bitmaps(stored, keys, "sellers")) == spark_rows(expected)
