"""Production job steps (tables, exports, quarantines) and the shape of key plans."""

import os

from pyspark.sql import functions as F
from fieldstone.plans import cohort, keyed, linkchecks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_job_replaces_table_and_exports(spark, sf001, scratch):
    export = f"{scratch}/cohorts"
    funnel = cohort.run_cohort_job(spark, sf001, table_name="cohort_out", export_path=export)
    expected = cohort.cohort_classification(spark, sf001)
    assert spark.table("cohort_out").count() == expected.count() == funnel["after_code_rules"]
    cohort.run_cohort_job(spark, sf001, table_name="cohort_out", export_path=export)
    assert spark.table("cohort_out").count() == expected.count()
    lines = spark.read.text(export)
    assert lines.count() == expected.count()
    assert all(len(r["value"].split("\t")) == 3 for r in lines.limit(50).collect())


def test_cell_table_created_and_state_written(spark, sf001, scratch):
    state = keyed.run_apply_cell_mutations(spark, sf001, "cells_c1_c2", f"{scratch}/state")
    assert "cells_c1_c2" in [t.name for t in spark.catalog.listTables()]
    assert state.count() == keyed.apply_cell_mutations(spark, sf001).count()


def test_link_check_ingest_job_and_view(spark, sf001, scratch):
    table = linkchecks.run_link_check_ingest(spark, sf001, f"{scratch}/table", f"{scratch}/bad",
                                             table="link_check_cells")
    assert spark.table("link_check_cells").count() == table.count()
    stored = linkchecks.link_check_ingest(spark, sf001)
    assert table.select("row_key").distinct().count() == stored.count()
    assert table.where("qualifier = 'json'").count() == stored.count()
    bad = linkchecks.register_json_view(spark, sf001, "lc_json")
    assert spark.sql("select count(*) from lc_json").first()[0] == linkchecks.link_check_json_map(spark, sf001).count()
    lines = spark.read.parquet(f"{sf001}/link_checks.parquet").where("value <> ''").count()
    assert bad.count() == lines - spark.table("lc_json").count()


def test_cohort_plan_broadcasts_rules_and_runs_in_jvm(spark, sf001):
    df = cohort.cohort_classification(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "EvalPython" not in plan
    candidates = _plan(cohort.cohort_age_candidates(spark, sf001))
    assert "EvalPython" not in candidates
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
    assert "BroadcastHashJoin" in candidates


def test_bulk_load_folders_per_range(spark, sf001, scratch):
    out = f"{scratch}/load"
    keyed.run_charge_bulk_load(spark, sf001, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("range_id="))
    assert folders and len(folders) <= 10
    ranges = spark.read.parquet(out).groupBy("range_id").agg(F.min("row_key").alias("lo"), F.max("row_key").alias("hi"))
    rows = sorted(ranges.collect(), key=lambda r: r["range_id"])
    for a, b in zip(rows, rows[1:]):
        assert bytes(a["hi"]) < bytes(b["lo"])
