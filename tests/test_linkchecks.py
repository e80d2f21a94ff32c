"""Link-check records: maps, composite keys, stored table and searches on invented lines."""

import json
from collections import Counter

from pyspark.sql import functions as F
from fieldstone.plans import linkchecks as PL


def _line(md5, site, status=0, code=200, sdate=20260301, **extra):
    doc = {"_id": {"$oid": "0"}, "url": "http://a.example.test/", "md5url": md5, "status": status, "code": code,
           "sdate": sdate, "sitecode": site, "type": 1, "free": 0, "close": 0, "queue": 0, "scantype": 0}
    doc.update(extra)
    return json.dumps(doc)


def _lines(spark, values):
    rows = [(v, "f", i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value string, _file string, _row long")


def _position():
    return F.struct("_file", "_row")


def test_counts_by_site_day(spark, sf001):
    counts = PL.link_check_counts_by_site_day(spark, sf001)
    keys = PL.link_check_composite_key(spark, sf001)
    assert counts.agg(F.sum("checks")).first()[0] == keys.count()


def test_search_of_written_records(spark, sf001, scratch):
    PL.run_link_check_ingest(spark, sf001, f"{scratch}/cells", f"{scratch}/bad", records_location=f"{scratch}/records")
    found = PL.search_records(spark, f"{scratch}/records")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, PL.link_check_search(spark, sf001).collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(sdate,20260315)" in plan and "props" not in plan


def rows_scanned(df):
    """Rows that the Parquet scans of a query hand on, once it has run."""
    df._jdf.collectToPython()
    plan, total = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            node = node.executedPlan()
        if node.nodeName().startswith("Scan parquet"):
            total += node.metrics().get("numOutputRows").get().value()
        plan += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_lookups_of_absent_keys_read_no_records(spark, sf001, scratch):
    records, _ = PL.run_link_check_index(spark, sf001, f"{scratch}/records", f"{scratch}/index")
    known = [bytes(r.row_key) for r in records.select("row_key").orderBy("row_key").collect()]
    absent = [k[:-1] + bytes([255 - k[-1]]) for k in known[10:13]]
    assert rows_scanned(PL.lookup_records(spark, f"{scratch}/records", absent)) == 0
    found = PL.lookup_records(spark, f"{scratch}/records", [known[5], known[-1], absent[0]])
    assert sorted(bytes(r.row_key) for r in found.collect()) == [known[5], known[-1]]
    assert PL.lookup_records(spark, f"{scratch}/records", []).count() == 0


def test_attribute_searches_by_bitmaps(spark, sf001, odd, scratch):
    for name, base in (("plain", sf001), ("odd", odd)):
        places = f"{scratch}/{name}-records", f"{scratch}/{name}-index"
        records, index = PL.run_link_check_index(spark, base, *places)
        rows = records.select("row_key", "props", "json").collect()
        some = rows[len(rows) // 2].props
        for fields in (["sitecode"], ["sitecode", "sdate"], ["status", "type", "free"], ["sitecode", "md5url"], ["md5url"]):
            pairs = [(f, some[f]) for f in fields]
            kept = [r for r in rows if all(r.props.get(f) == v for f, v in pairs)]
            found = PL.search_by_attributes(spark, *places, pairs)
            assert sorted((bytes(r.row_key), r.json) for r in found.collect()) == sorted((bytes(r.row_key), r.json) for r in kept)
        assert PL.search_by_attributes(spark, *places, [("status", "0"), ("status", "1")]).count() == 0
        pairs = [("sitecode", some["sitecode"]), ("status", some["status"])]
        expected = Counter((f, r.props[f]) for r in rows if all(r.props[k] == v for k, v in pairs) for f in PL.INDEXED_FIELDS)
        assert {(r.field, r.value): r.records for r in PL.link_check_value_counts(spark, base, pairs).collect()} == expected
