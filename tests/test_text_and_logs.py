"""Token counts, line filing, log envelopes, masking and change batches on invented rows."""

import json

from pyspark.sql import functions as F

from fieldstone.operators import changes as CH
from fieldstone.operators import counts as K
from fieldstone.operators import lines as LN
from fieldstone.operators import logs as LG
from fieldstone.plans import lines as PL
from fieldstone.plans import services


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_trimmed_tokens(spark):
    got = {r["token"]: r["occurrences"] for r in K.count_tokens(_lines(spark, ["a, b,,a,", ",a, ,b", ",,", "",
                                                                               "\tc\x01"])).collect()}
    assert got == {"a": 3, "b": 2, "": 1, "c": 1}


def test_routed_tokens(spark):
    got = {r["token"]: r["route"] for r in K.route_tokens(K.count_tokens(_lines(spark, ["1101,x", "1102"]))).collect()}
    assert got == {"1101": 0, "x": 1, "1102": 1}


def test_raw_tokens(spark):
    got = {r["token"]: r["occurrences"] for r in K.count_raw_tokens(_lines(spark, ["a, b,,a,", ",a, ,b", ",,",
                                                                                   ""])).collect()}
    assert got == {"a": 3, " b": 1, "": 3, " ": 1, "b": 1}


def test_split_lines_by_key(spark):
    # Invented lines for the test, including malformed ones.
    good, bad = LN.split_by_key(_lines(spark, ["1101,x", " 1101,y", "1102,z", "", "abc,x", " ", "99999999999,q"]))
    assert sorted(map(tuple, good.collect())) == [(1101, " 1101,y"), (1101, "1101,x"), (1102, "1102,z")]
    assert sorted(r["line"] for r in bad.collect()) == [" ", "99999999999,q", "abc,x"]


def test_split_lines_written_by_code(spark, sf001, scratch):
    good = PL.run_split_lines_by_key(spark, sf001, f"{scratch}/out", f"{scratch}/bad")
    by_code = spark.read.text(f"{scratch}/out/by_code")
    assert by_code.count() == good.count() == spark.read.text(f"{scratch}/out/all").count()
    codes = {r["code"] for r in by_code.select("code").distinct().collect()}
    assert codes == {r["code"] for r in good.select("code").distinct().collect()}


def test_token_outputs(spark, sf001, scratch):
    PL.run_token_count_routed(spark, sf001, f"{scratch}/routed")
    hot = spark.read.text(f"{scratch}/routed/route=0").collect()
    assert all(r["value"].startswith("1101\t") for r in hot)
    PL.run_raw_token_count(spark, sf001, f"{scratch}/raw")
    assert all(r["value"].startswith("(") and r["value"].endswith(")")
               for r in spark.read.text(f"{scratch}/raw").collect())


def test_word_splits(spark):
    df = spark.createDataFrame([(" a\tb  c ",), ("",), ("x y\tz",)], "value string")
    ws = [r[0] for r in df.select(LN.words_by_whitespace()).collect()]
    sp = [r[0] for r in df.select(LN.words_by_space()).collect()]
    assert ws == [["", "a", "b", "c"], [""], ["x", "y", "z"]]
    assert sp == [["", "a\tb", "", "c"], [""], ["x", "y\tz"]]


def test_window_counts(spark):
    rows = [("a b", "2026-03-01 00:00:01"), ("a", "2026-03-01 00:00:04"), ("b", "2026-03-01 00:00:06")]
    df = spark.createDataFrame(rows, "value string, t string").select(
        "value", F.to_timestamp("t").alias("arrived_at"))
    tumbling = {(str(r["window_start"]), r["word"]): r["occurrences"] for r in LN.tumbling_word_counts(df).collect()}
    assert tumbling == {("2026-03-01 00:00:00", "a"): 2, ("2026-03-01 00:00:00", "b"): 1,
                        ("2026-03-01 00:00:05", "b"): 1}
    sliding = LN.sliding_word_counts(df).collect()
    assert sum(r["occurrences"] for r in sliding) == 4 * 5


def test_masking_examples(spark):
    # Made-up numbers for the test, not real people.
    cases = {"id 11010119900101123X": "id {", "tel 13800000000": "tel {", "tel 16600000000": "tel 16600000000",
             "110101199001101234": "110101{4"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", LG.mask_personal_data(F.col("t"))).collect()}
    assert got == cases


def _messages(spark, topic, values):
    rows = [(None if v is None else bytearray(v.encode()), topic, 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")


def test_log_parse_wrap_round_trip(spark):
    sep = LG.SEPARATOR
    # Invented log records for the test.
    values = [sep.join(["sys", "10.0.0.1", "/logs/app/Portal.log", "f1", "7", "100", "body a"]),
              sep.join(["sys", "10.0.0.1", "/logs/app/portal.log", "f1", "3", "90", f"b{sep}with\nnewline"]),
              sep.join(["sys", "10.0.0.2", "/logs/x/p6spy.log", "f2", "x", "90", "bad line number"]),
              "cut|@#&|short", None]
    good, bad = LG.parse_records(_messages(spark, LG.LOG_TOPIC, values))
    assert good.count() == 2 and bad.count() == 2
    numbered = LG.number_lines(good)
    assert sorted((r["offset"], r["line_index"]) for r in numbered.collect()) == [(0, 1), (1, 0)]
    wrapped = LG.wrap_records(numbered)
    back, _ = LG.parse_records(_messages(spark, LG.LOG_TOPIC, [r["value"] for r in wrapped.orderBy("offset").collect()]))
    again = sorted((r["body"], r["line_no"], r["log_path"]) for r in back.collect())
    assert again == sorted([("b|@#&|with\nnewline", 0, "/logs/app/portal.log"), ("body a", 1, "/logs/app/portal.log")])


def test_masked_shipping_has_no_mobiles(spark, sf001):
    shipped = services.masked_log_shipping(spark, sf001)
    assert shipped.where(F.col("value").rlike(LG.MOBILE_PATTERN)).count() == 0
    assert shipped.count() == services.parse_log_records(spark, sf001).count()


def _batch(batch_id, types):
    entries = [{"entry_type": t, "header": {"schemaName": "s", "tableName": "t", "eventType": "INSERT"},
                "body": "{}"} for t in types]
    return json.dumps({"id": batch_id, "entries": entries})


def test_change_batches(spark):
    # Invented change batches for the test.
    values = [_batch(-1, ["ROWDATA"]), _batch(2, []), _batch(3, ["TRANSACTIONBEGIN", "ROWDATA", "TRANSACTIONEND"]),
              _batch(4, ["TRANSACTIONBEGIN", "ROWDATA", "ROWDATA"]), '{"id": 5, "entries": [', _batch(6, ["HEARTBEAT"])]
    batches, bad = CH.parse_batches(_messages(spark, CH.CHANGE_TOPIC, values))
    assert bad.count() == 1
    flat = CH.flatten_changes(batches).collect()
    assert sorted((r["batch_id"], r["entry_index"], r["kind"]) for r in flat) == [
        (3, 0, "transaction_begin"), (3, 1, "row_change"), (3, 2, "transaction_end"),
        (4, 0, "transaction_begin"), (4, 1, "row_change"), (4, 2, "row_change"), (6, 0, "other")]
    open_batches = [(r["batch_id"], r["row_changes"]) for r in CH.unterminated(batches).collect()]
    assert open_batches == [(4, 2)]
    counts = CH.change_counts(CH.flatten_changes(batches)).collect()
    assert [(r["changes"], r["batches"]) for r in counts] == [(3, 2)]
