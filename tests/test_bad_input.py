"""Odd input that once gave wrong rows or stopped a job. All values are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from fieldstone.functions.text import is_json_object, parse_int32, split_dropping_trailing
from fieldstone.operators import charges, logs, telemetry
from fieldstone.sources.jdbc import keyed_cells


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t"))).first()[0]


@pytest.mark.parametrize("text, good", [
    ('{"a":1}', True), (' {"a":{"b":[1]}} ', True), ("{}", True), ('{"a":1} tail', False), ("{'a':1}", False), ('{"a":1},{"b":2}', False),
    ('{"a":1', False), ("[1]", False), ("1", False), ("", False), (None, False)])
def test_only_whole_json_objects_count(spark, text, good):
    assert one(spark, text, is_json_object) is good


def test_line_ends_are_not_overlooked(spark):
    assert one(spark, "12\n", parse_int32) is None
    assert one(spark, "a,b,\r", lambda c: split_dropping_trailing(c, ",", ",")) == ["a", "b", "\r"]
    assert one(spark, "a,b,,", lambda c: split_dropping_trailing(c, ",", ",")) == ["a", "b"]


@pytest.mark.parametrize("stamp", [1772323200000, 99999999999999999, -5])
def test_alarm_times_outside_the_calendar_do_not_stop_the_job(spark, stamp):
    alarm = json.dumps({"ProcessKey": "p", "Alarm": {"TimeStamp": stamp}, "StateList": None})
    rows = spark.createDataFrame([(bytearray(alarm.encode()), telemetry.ALARM_TOPIC, 0, 1)], "value binary, topic string, partition int, offset long")
    assert len(telemetry.flatten_alarms(rows, "now").first()["line"].split("\t")) == 40


def test_log_channel_is_the_name_before_the_extension(spark):
    row = spark.createDataFrame([(0, 1, "s", "i", "/a/x.log.1", "f", 0, 5, "b")],
                                "partition int, offset long, system string, ip string, log_path string, file_id string, line_index long, epoch_s long, body string")
    assert "/a/x.log|" in logs.wrap_records(row).first()["value"]


def test_a_new_charge_column_becomes_a_cell(spark):
    rows = spark.createDataFrame([("7", 1, "red")], "serial_no string, trans_id long, colour string")
    assert {r.qualifier for r in charges.charge_cells(rows, 1).collect()} == {"serial_no", "trans_id", "colour"}


def test_key_parts_keep_their_place_when_null(spark):
    rows = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    assert {bytes(r.row_key) for r in keyed_cells(rows, ["x", "y", "z"], "cf", 1).collect()} == {b"a||b", b"a|b|"}


def test_bulk_load_files_are_sorted(spark, scratch):
    rows = spark.range(5000).selectExpr("string(id * 7919 % 5000) serial_no", "id trans_id", "'x' memo")
    keyed = charges.with_salted_key(rows)
    splits = charges.choose_split_keys(keyed.select("row_key"), 4)
    charges.write_bulk_load(charges.bulk_load_rows(keyed, rows.columns, 1, splits), f"{scratch}/load")
    import pyarrow.parquet as pq
    from pathlib import Path
    files = list(Path(f"{scratch}/load").rglob("*.parquet"))
    assert len({f.parent for f in files}) == 4
    for f in files:
        cells = [(r["row_key"], r["qualifier"]) for r in pq.ParquetFile(f).read().to_pylist()]
        assert cells == sorted(cells)
