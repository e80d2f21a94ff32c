"""Cohort classification on small invented stays with the rows each stage must reject."""

import re

import pytest

from fieldstone.operators import rule_index
from fieldstone.operators.cohorts import (CohortPlan, CohortTables, CustomRule, InvalidRuleError, age_candidate_keys,
                                          custom_rule_rejections)
from fieldstone.operators.rule_impact import custom_blockers, one_rule_away, rule_impact
from fieldstone.plans import cohort
from tests.compare import spark_rows

VISITS = "visit_number string, patient_age float, discharge_date int, los_days int, dept_name string"
DIAG = ("visit_number string, dx_category string, sequence_no string, statistics_code string, "
        "statistics_name string, dx_code string, dx_description string, dxcode_level2 string, "
        "dxname_level2 string, dx_icd string")
PROC = "visit_number string, sequence_no string, procedure_icd9 string, procedure_code string, procedure_name string"
RULES = ("disease_id int, disease_name string, category_code string, category_name string, "
         "second_category_code string, second_category_name string, diag_selector int, proc_selector int, "
         "is_need_icd10_rules int, is_need_cm3_rules int, age_start int, age_end int, los_start int, "
         "los_end int, enabled int")
CUSTOM = "disease_id int, disease_name string, rule_type int, rule_expression string"
CODES = ("disease_id int, rule_set string, exclude_0_include_1 int, match_dxcategory string, "
         "match_sequenceno string, match_code_0_or_name_1 int, match_value string")


def _rule(i, lo, hi, dsel, psel, icd, cm3, enabled):
    return (i, f"d{i}", "C", "c", "C.1", "c1", dsel, psel, icd, cm3, lo, hi, 0, 30, enabled)


def worked_example(spark, custom_rows=None):
    visits = [("v1", 18.0, 20180101, 1, "a"), ("v2", 80.0, 20180102, 1, "a"), ("v3", 81.0, 20180103, 1, "a"),
              ("v4", 70.0, 20180104, 1, "a"), ("v5", 10.0, 20180105, 1, "a"), ("v6", 17.0, 20180106, 1, "a"),
              ("v7", None, 20180107, 1, "a"), ("v8", 65.0, 20180108, 1, "a"), ("v9", 5.0, 20180109, 1, "a")]
    diag = [("v1", " A ", "1", None, None, "I21.0", None, None, None, None),
            ("v2", "A", "1", None, None, "I21.9", None, None, None, None),
            ("v2", "A", "2", None, None, "C34.1", None, None, None, None),
            ("v4", "B", "1", None, None, "I21.0", None, None, None, None)]
    proc = [("v5", "1", "47.01", None, "keyhole appendectomy"), ("v6", "1", "47.09", None, "open appendectomy")]
    rules = [_rule(1, 18, 80, 1, 0, 1, 0, 1), _rule(2, 0, 17, 1, 0, 1, 1, 0), _rule(3, 60, 80, 1, 0, 0, 0, 1)]
    custom = custom_rows if custom_rows is not None else [
        (3, "d3", 1, "dx_code like 'I%'"), (-1, "x", 0, "patient_age < 0")]
    codes = [(1, "icd10", 1, "A", "1", 0, "I21%"), (1, "icd10", 1, None, "1", 0, "%"),
             (1, "icd10", 0, "A", "2", 0, "C%"), (2, "cm3", 1, None, "1", 0, "47.0_"),
             (2, "cm3", 0, None, "1", 1, "open%")]
    return CohortTables(
        visits=spark.createDataFrame(visits, VISITS), diagnoses=spark.createDataFrame(diag, DIAG),
        procedures=spark.createDataFrame(proc, PROC), rules=spark.createDataFrame(rules, RULES),
        custom_rules=spark.createDataFrame(custom, CUSTOM), code_rules=spark.createDataFrame(codes, CODES))


def test_worked_example(spark):
    plan = CohortPlan(worked_example(spark))
    got = sorted(tuple(r) for r in plan.classification().collect())
    assert got == [("v1", 1, 20180101), ("v4", 3, 20180104), ("v5", 2, 20180105), ("v8", 3, 20180108)]
    funnel = {r["stage"]: r["rows"] for r in plan.funnel().collect()}
    assert funnel == {"candidates": 10, "after_custom_rules": 9, "after_code_rules": 4}
    audit = {(r["visit_number"], r["disease_id"]): r["rejected_by"] for r in plan.audit().collect()}
    assert audit[("v2", 3)] == "custom_rule"
    assert audit[("v4", 1)] == "missing_required_diagnosis"
    assert audit[("v2", 1)] == "excluded_diagnosis"
    assert audit[("v9", 2)] == "missing_required_procedure"
    assert audit[("v6", 2)] == "excluded_procedure"
    assert audit[("v1", 1)] is None


def test_code_matches_name_the_rule_kinds_that_a_stay_meets(spark):
    matches = CohortPlan(worked_example(spark)).code_matches()
    assert sorted(tuple(r) for r in matches.collect()) == [
        ("v1", 1, "icd10", 1), ("v2", 1, "icd10", 0), ("v2", 1, "icd10", 1),
        ("v5", 2, "cm3", 1), ("v6", 2, "cm3", 0), ("v6", 2, "cm3", 1)]


def test_stay_without_child_rows_fails_not_null_rule(spark):
    # v8 has no diagnoses: a comparison passes on the all-NULL row, "is not null" fails.
    passing = CohortPlan(worked_example(spark, [(3, "d3", 1, "dx_code like 'I%'")]))
    assert ("v8", 3) in {(r[0], r[1]) for r in passing.classification().collect()}
    failing = CohortPlan(worked_example(spark, [(3, "d3", 1, "dx_code is not null")]))
    assert ("v8", 3) not in {(r[0], r[1]) for r in failing.classification().collect()}


def test_bad_rule_is_named(spark):
    with pytest.raises(InvalidRuleError, match="disease 3"):
        CohortPlan(worked_example(spark, [(3, "d3", 1, "no_such_column > 1")]))


def test_adding_a_rule_never_adds_rows(spark):
    base = {tuple(r) for r in CohortPlan(worked_example(spark)).classification().collect()}
    more = {tuple(r) for r in CohortPlan(worked_example(
        spark, [(3, "d3", 1, "dx_code like 'I%'"), (1, "d1", 0, "patient_age < 50")])).classification().collect()}
    assert more <= base


def code_rule_rejections(spark, rule, gate=(1, 1), selectors=(0, 0), diagnosis=(), procedure=()):
    """Rejecting stages of one stay with one diagnosis and one procedure, in a cohort with one code rule."""
    row = dict(zip([c.split()[0] for c in DIAG.split(", ")], ["v1", "main", "1"] + [None] * 7)) | dict(diagnosis)
    act = dict(zip([c.split()[0] for c in PROC.split(", ")], ["v1", "1", None, None, None])) | dict(procedure)
    tables = worked_example(spark, [])
    tables.visits = spark.createDataFrame([("v1", 40.0, 20260301, 1, "a")], VISITS)
    tables.diagnoses = spark.createDataFrame([tuple(row.values())], DIAG)
    tables.procedures = spark.createDataFrame([tuple(act.values())], PROC)
    tables.rules = spark.createDataFrame([_rule(7, 0, 99, *selectors, *gate, 1)], RULES)
    tables.code_rules = spark.createDataFrame([(7, *rule)], CODES)
    return [name for name, pairs in CohortPlan(tables).rejections().items() if pairs.count()]


@pytest.mark.parametrize("selector, column", [(0, "statistics_code"), (1, "dx_code"), (2, "dxcode_level2"), (3, "dx_icd"),
                                              (9, "statistics_code"), (None, "statistics_code")])
def test_diagnosis_selector_chooses_the_code_column(spark, selector, column):
    wanted, barred = ("icd10", 1, "main", "1", 0, "K35%"), ("icd10", 0, "main", "1", 0, "K35%")
    hit, miss = {column: "K35.8"}, {column: "J10"}
    assert code_rule_rejections(spark, wanted, selectors=(selector, 0), diagnosis=hit) == []
    assert code_rule_rejections(spark, wanted, selectors=(selector, 0), diagnosis=miss) == ["missing_required_diagnosis"]
    assert code_rule_rejections(spark, barred, selectors=(selector, 0), diagnosis=hit) == ["excluded_diagnosis"]


@pytest.mark.parametrize("selector, column", [(0, "procedure_icd9"), (1, "procedure_code"), (None, "procedure_code")])
def test_procedure_selector_chooses_the_code_column(spark, selector, column):
    wanted, barred = ("cm3", 1, None, "1", 0, "47.0_"), ("cm3", 0, None, "1", 0, "47.0_")
    hit, miss = {column: "47.01"}, {column: "47.1"}
    assert code_rule_rejections(spark, wanted, selectors=(0, selector), procedure=hit) == []
    assert code_rule_rejections(spark, wanted, selectors=(0, selector), procedure=miss) == ["missing_required_procedure"]
    assert code_rule_rejections(spark, barred, selectors=(0, selector), procedure=hit) == ["excluded_procedure"]


def test_closed_gates_switch_code_rules_off(spark):
    assert code_rule_rejections(spark, ("icd10", 1, "main", "1", 0, "K%"), gate=(0, 1)) == []
    assert code_rule_rejections(spark, ("cm3", 1, None, "1", 0, "4%"), gate=(1, 0)) == []


def test_rule_of_the_last_of_many_cohorts_still_rejects(spark):
    tables = worked_example(spark, [(12_000, "last", 0, "patient_age < 30")])
    many = spark.range(3, 12_001).selectExpr("int(id) i")
    first = tables.rules.where("disease_id = 3").drop("disease_id")
    tables.rules = many.crossJoin(first).withColumnRenamed("i", "disease_id").select(*tables.rules.columns)
    assert CohortPlan(tables).custom_rules == [CustomRule(12_000, 0, "patient_age < 30")]


PREDICATES = ["patient_age >= 18", "PATIENT_AGE<30", "patient_age <> 80", "los_days = 1", "discharge_date is null", "dept_name is not null",
              "dx_code like 'I21%'", "dx_code not like 'C__.1'", "dx_code > 'I21.0'", "sequence_no <= '1'", "dx_icd is not null", "dx_icd is null",
              "sequence_no != '2'", "procedure_icd9 = '47.01'", "procedure_name not  like 'open%'", "procedure_code is null"]


def test_rules_kept_as_rows_reject_what_their_expressions_reject(spark):
    tables = worked_example(spark, [])
    tables.visits = tables.visits.unionByName(spark.createDataFrame([("v1", float("nan"), None, None, None)], VISITS))
    sources = tables.sources()
    types = [next(t for t, source in sources.items() if p.lower().split()[0].split("<")[0] in source.columns) for p in PREDICATES]
    rules = [CustomRule(i, t, p) for i, (t, p) in enumerate(zip(types, PREDICATES))]
    pairs = tables.visits.select("visit_number").distinct().join(spark.range(len(rules)).selectExpr("int(id) disease_id"), how="cross")
    rows = [rule_index.rule_row(r.disease_id, r.rule_type, r.expression, sources[r.rule_type]) for r in rules]
    assert None not in rows
    got = spark_rows(rule_index.rejections(pairs, sources, rows))
    assert got == spark_rows(custom_rule_rejections(pairs, sources, rules)) and len({disease for _, disease in got}) > 12


def test_rules_kept_as_rows_shuffle_only_by_stay(spark):
    tables = worked_example(spark, [])
    sources = tables.sources()
    rows = [rule_index.rule_row(i, t, p, sources[t]) for i, (t, p) in enumerate([(0, "los_days > 0"), (1, "dx_code like 'I%'"), (1, "sequence_no = '1'")])]
    pairs = tables.visits.selectExpr("visit_number", "1 disease_id").distinct()
    plan = rule_index.rejections(pairs, sources, rows)._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert shuffles and all(keys.startswith("visit_number") for keys in shuffles)


def test_rules_kept_as_rows_on_missing_and_repeated_stays(spark):
    tables = worked_example(spark, [])
    sources = tables.sources()
    sources[1] = sources[1].unionByName(sources[1]).unionByName(spark.createDataFrame([(None, "A", "9", *[None] * 7)], DIAG))
    rules = ["dx_category is not null", "sequence_no <> '9'", "sequence_no = '1'", "dx_icd is null"]
    rows = [rule_index.rule_row(i, 1, p, sources[1]) for i, p in enumerate(rules)]
    pairs = spark.createDataFrame([(v, i) for v in ("v2", "v9", None) for i in range(4)] + [("v2", None)], "visit_number string, disease_id int")
    assert spark_rows(rule_index.rejections(pairs, sources, rows)) == spark_rows(
        spark.createDataFrame([("v9", 0), (None, 0), ("v2", 2)], pairs.schema))


def test_other_predicates_are_compiled(spark):
    sources = worked_example(spark).sources()
    for predicate in ["patient_age < 1.5", "dept_name = 5", "dept_name = 'it''s'", "dept_name in ('a')", "los_days like '1'", "no_column = 1",
                      "los_days = 1 or los_days = 2", "not dept_name is null"]:
        assert rule_index.rule_row(1, 0, predicate, sources[0]) is None


def test_plan_does_not_grow_with_simple_rules(spark):
    few = CohortPlan(worked_example(spark, [(3, "d3", 0, "patient_age < 70")]))
    many = CohortPlan(worked_example(spark, [(3, "d3", 0, f"patient_age < {n}") for n in range(70, 370)]))
    size = [len(plan.custom._jdf.queryExecution().optimizedPlan().toString()) for plan in (few, many)]
    assert size[1] < size[0] + 100


def test_rule_may_name_candidate_columns(spark):
    plan = CohortPlan(worked_example(spark, [(3, "d3", 1, "patient_age < 80 or dx_code not like 'I%'")]))
    assert [tuple(r) for r in plan.rejections()["custom_rule"].collect()] == [("v2", 3)]


def test_custom_rejections_are_distinct_pairs(spark, sf001):
    rejected = cohort.cohort_custom_rule_rejections(spark, sf001)
    assert rejected.count() == rejected.distinct().count()
    audit = cohort.cohort_rejection_audit(spark, sf001)
    assert audit.count() == audit.select("visit_number", "disease_id").distinct().count()
    kept = {(r[0], r[1]) for r in audit.where("rejected_by is null").collect()}
    classified = {(r[0], r[1]) for r in cohort.cohort_classification(spark, sf001).collect()}
    assert kept == classified


def test_funnel_and_sizes_agree_with_classification(spark, sf001):
    funnel = {r["stage"]: r["rows"] for r in cohort.cohort_funnel(spark, sf001).collect()}
    classified = cohort.cohort_classification(spark, sf001)
    assert funnel["candidates"] >= funnel["after_custom_rules"] >= funnel["after_code_rules"]
    assert funnel["after_code_rules"] == classified.count()
    assert funnel["candidates"] == cohort.cohort_age_candidates(spark, sf001).count()
    sizes = cohort.cohort_sizes(spark, sf001)
    assert sizes.agg({"rows": "sum"}).first()[0] == classified.count()


def test_age_join_keeps_exact_bounds(spark):
    ages = [-5.0, -1.0, 0.0, 17.0, 17.5, 18.0, 149.5, 400.0, float("nan"), None]
    bounds = [(0, 17), (17, 18), (18, 18), (-9, -1), (150, 500), (30, 20), (None, 40), (0, None), (-2_000_000_000, 2_000_000_000)]
    visits = spark.createDataFrame([(f"v{i}", age, 20180101, 1, "a") for i, age in enumerate(ages)], VISITS)
    rules = spark.createDataFrame([_rule(i, lo, hi, 0, 0, 0, 0, 1) for i, (lo, hi) in enumerate(bounds)], RULES)
    got = {(r.visit_number, r.disease_id) for r in age_candidate_keys(visits, rules).collect()}
    assert got == {(f"v{i}", j) for i, age in enumerate(ages) for j, (lo, hi) in enumerate(bounds)
                   if None not in (age, lo, hi) and lo <= age <= hi}


def test_classification_equals_candidates_minus_rejections_on_repeated_cohorts(spark):
    tables = worked_example(spark)
    # Cohort 1 again, with other ages and its code rules switched off.
    tables.rules = tables.rules.unionByName(spark.createDataFrame([_rule(1, 0, 30, 1, 0, 0, 0, 1)], RULES))
    plan = CohortPlan(tables)
    kept = plan.keys
    for rejected in plan.rejections().values():
        kept = kept.join(rejected, ["visit_number", "disease_id"], "left_anti")
    expected = kept.select("visit_number", "disease_id", "discharge_date")
    assert expected.count() and spark_rows(plan.classification()) == spark_rows(expected)


def test_rule_impact(spark):
    tables = worked_example(spark, [(3, "d3", 1, "dx_code like 'I%'"), (3, "d3", 0, "patient_age < 70"), (1, "d1", 0, "patient_age + 0 < 80"),
                                    (3, "d3", 0, "patient_age < 70"), (2, "d2", 0, "disease_id = 2 and age_end > 16"), (9, "x", 0, "no rule")])
    # Made-up code rules: three ways to meet one need, a lone include rule, exclusions, a repeated rule, a closed gate, an unknown cohort.
    codes = [(1, "icd10", 1, "A", "1", 0, "I20%"), (1, "icd10", 1, "A", "1", 0, "I21%"), (1, "icd10", 1, "A", "1", 0, "%.9"),
             (1, "icd10", 0, "A", "2", 0, "C%"), (1, "icd10", 0, "A", "2", 0, "C%"), (2, "cm3", 1, None, "1", 0, "47.01"),
             (2, "cm3", 0, None, "1", 1, "keyhole%"), (3, "icd10", 1, None, None, 0, "%"), (8, "cm3", 1, None, "1", 0, "%")]
    tables.code_rules = spark.createDataFrame(codes, CODES)
    rows = rule_impact(CohortPlan(tables)).collect()
    got = {(r.disease_id, r.rule_expression or r.match_value): (r.gained, r.lost) for r in rows}
    assert len(rows) == len(got) == 11
    assert {rule: effect for rule, effect in got.items() if any(effect)} == {
        (1, "I21%"): (0, 1),  # v1 meets the need by this rule alone
        (2, "47.01"): (2, 0),  # without it nothing is required, so v6 and v9 come in; v5 stays excluded
        (2, "keyhole%"): (1, 0),  # v5
        (3, "patient_age < 70"): (1, 0)}  # v4; v2 also breaks the other rule


def test_rule_impact_pairs_only_stays_that_one_rule_could_admit(spark):
    tables = worked_example(spark, [])
    codes = [(1, "icd10", 1, "A", "1", 0, "I20%"), (1, "icd10", 1, "A", "1", 0, "I21%"), (2, "cm3", 1, None, "1", 0, "47.01")]  # made up
    tables.code_rules = spark.createDataFrame(codes, CODES)
    plan = CohortPlan(tables)
    gates = plan.stage_cohorts.join(spark.createDataFrame([(1, 2, 0), (2, 0, 1)], "disease_id int, n_0 int, n_2 int"), "disease_id")
    assert {(r.disease_id, r.visit_number) for r in one_rule_away(plan, gates).collect()} == {
        (1, "v1"), (1, "v2"),  # v4 and v8 lack a code that either rule could supply
        (2, "v5"), (2, "v6"), (2, "v9"), (3, "v2"), (3, "v4"), (3, "v8")}


def test_custom_blockers_are_counted_for_each_pair(spark):
    plan = CohortPlan(worked_example(spark, [(3, "d3", 1, "dx_code like 'C%'"), (3, "d3", 0, "patient_age < 70"), (3, "d3", 0, "patient_age + 0 < 80")]))
    _, blockers = custom_blockers(plan, plan.keys)
    assert {(r.visit_number, r.disease_id, r.n) for r in blockers.collect()} == {("v2", 3, 3), ("v4", 3, 2)}


def test_rule_impact_counts_a_stay_without_a_number(spark):
    tables = worked_example(spark, [(3, "d3", 1, "dx_code is not null")])
    tables.visits = tables.visits.unionByName(spark.createDataFrame([(None, 65.0, 20180108, 1, "a")], VISITS))
    effects = {(r.disease_id, r.rule_expression): (r.gained, r.lost) for r in rule_impact(CohortPlan(tables)).where("kind = 'custom'").collect()}
    assert effects == {(3, "dx_code is not null"): (2, 0)}  # v8 and the stay without a number
