"""Documents of different shapes in one table, searched by the path of nested fields."""

from fieldstone.operators import documents as D
from fieldstone.plans import linkchecks

# Made-up documents: nested fields, other types, missing fields, a repeated name, and lines that are no objects.
LINES = ['{"site": "a", "t": 5, "in": {"$at": 9, "by": {"who": "x"}}}', '{"site": "a", "t": 5, "in": {"$at": 25}}',
         '{"site": "b", "t": 5, "in": "never"}', '{"site": null, "tags": [1, {"k": true}]}', '{"site": "c", "site": "d"}', "[1]", "no", "", None]


def test_nested_fields_of_stored_documents(spark, scratch):
    docs, bad = D.parse_documents(spark.createDataFrame([(v,) for v in LINES], "value string"))
    assert sorted(r.line for r in bad.collect()) == sorted(LINES[4:7])
    docs.write.parquet(f"{scratch}/docs")
    stored = spark.read.parquet(f"{scratch}/docs")
    at = D.path_of("in", "$at")
    count = lambda *conditions: D.where_fields(stored, list(conditions)).count()
    assert (count(), count((at, ">", 9)), count((at, ">=", 9), ("$.site", "=", "a")), count((at, "<", 9))) == (4, 1, 2, 0)
    assert (count((D.path_of("in", "by", "who"), "=", "x")), count(("$.tags[1].k", "=", True)), count(("$.in", "=", "never"))) == (1, 1, 1)
    got = {r.group: tuple(r)[1:] for r in D.delays(stored, "$.site", "$.t", at).collect()}
    assert got == {"a": (2, 2, 12.0, 20, 20), "b": (1, 0, None, None, None), None: (1, 0, None, None, None)}


def test_intake_delays_cover_every_usable_line(spark, odd):
    delays = linkchecks.link_check_intake_delays(spark, odd).collect()
    usable = linkchecks.link_check_json_map(spark, odd)
    assert sum(r.checks for r in delays) == usable.count()
    assert 0 < sum(r.timed for r in delays) and all(r.longest_ms >= r.mean_ms for r in delays if r.timed)
