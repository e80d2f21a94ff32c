"""What each cohort rule does alone: the stays that its cohort would gain or lose without it.

A stay is kept out of a cohort by one or more blockers: a custom rule that is
false, an excluded code, or a required code that is missing. Taking a rule away
admits the stays that it alone blocks. A missing code is one rule's doing only
if the cohort has no other include rule of that kind. A member is lost with the
only include rule that it matches, unless nothing is required after that.

Most stays lack a code that several rules of a cohort could supply. No single
rule keeps them out, so they are never paired with that cohort.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.operators import rule_index
from fieldstone.operators.cohorts import (CODE_STAGES, PAIR, CohortPlan, age_candidate_keys, candidate_rule_rejections,
                                          code_rule_hits, code_rule_outcomes, custom_rule_rejections, keys_of_pairs, reads_only,
                                          with_cohort_columns)
from fieldstone.operators.joins import any_of, listed_rows

CODE_COLUMNS = ["rule_set", "exclude_0_include_1", "match_dxcategory", "match_sequenceno", "match_code_0_or_name_1", "match_value"]
RULE = ("struct<kind:string, rule_type:int, rule_expression:string, rule_set:string, exclude_0_include_1:int, match_dxcategory:string, "
        "match_sequenceno:string, match_code_0_or_name_1:int, match_value:string>")


def _code_rule() -> Column:
    return F.struct(F.lit("code"), F.lit(None), F.lit(None), *CODE_COLUMNS).cast(RULE).alias("rule")


REQUIRED = [(i, name) for i, (name, *_, on_match) in enumerate(CODE_STAGES) if not on_match]


def one_rule_away(plan: CohortPlan, gates: DataFrame) -> DataFrame:
    """Candidate keys without the stays that lack a code which several rules of the cohort could supply.

    ``gates`` has the number of include rules (``n_<i>``) and the open stages (``_on_<i>``) of each cohort.
    Stays of cohorts with such a requirement come from the matches; the others take every stay of a fitting age.
    """
    t = plan.tables
    several = {i: F.col(f"_on_{i}") & (F.col(f"n_{i}") > 1) for i, _ in REQUIRED}
    strict = gates.where(any_of(list(several.values())))
    lacks = any_of([needed & ~F.coalesce(f"_hit_{i}", F.lit(False)) for i, needed in several.items()])
    matched = code_rule_hits(plan.matches).join(strict, "disease_id").where(~lacks)
    others = t.rules.join(strict, "disease_id", "left_anti")
    return plan.stored(age_candidate_keys(t.visits, others).unionByName(keys_of_pairs(matched, t.visits, t.rules)))


def custom_blockers(plan: CohortPlan, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(custom rules as ``disease_id, rule``, pairs among ``keys`` with the number ``n`` of custom rules that reject them and one of these).

    Each rule stands as a cohort of its own while the rules are evaluated, so
    that a rejection tells which rule it comes from.
    """
    sources = plan.tables.sources()
    rows = [(r.disease_id, i, r.rule_type, r.expression) for i, r in enumerate(plan.custom_rules)]
    rule = F.struct(F.lit("custom"), "rule_type", "rule_expression", *[F.lit(None)] * len(CODE_COLUMNS)).cast(RULE).alias("rule")
    rules = listed_rows(keys.sparkSession, rows, "disease_id int, number int, rule_type int, rule_expression string").select("disease_id", "number", rule)
    pairs = keys.select(*PAIR).distinct().join(rules, "disease_id").select("visit_number", F.col("number").alias("disease_id"))
    own, mixed, simple = [], [], []
    for i, rule in enumerate(plan.custom_rules):
        row = rule_index.rule_row(i, rule.rule_type, rule.expression, sources[rule.rule_type])
        if row:
            simple.append(row)
        elif reads_only(sources[rule.rule_type], rule):
            own.append(replace(rule, disease_id=i))
        else:
            mixed.append((i, rule))
    parts = [custom_rule_rejections(pairs, sources, own)] + [rule_index.rejections(pairs, sources, simple)] * bool(simple)
    candidates = with_cohort_columns(keys, plan.tables.rules) if mixed else None
    parts += [candidate_rule_rejections(candidates, sources, [r]).select("visit_number", F.lit(i).alias("disease_id")) for i, r in mixed]
    rejected = reduce(DataFrame.unionByName, parts).withColumnRenamed("disease_id", "number")
    counted = (rejected.join(rules.select("disease_id", "number"), "number")
               .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"), F.max("number").alias("number")))
    return rules.select("disease_id", "rule"), counted.join(rules.select("number", "rule"), "number").select(*PAIR, "n", "rule")


def rule_impact(plan: CohortPlan) -> DataFrame:
    """One row per distinct rule of a known cohort: ``gained`` and ``lost`` stays if only this rule is taken away."""
    t = plan.tables
    known = t.code_rules.where("disease_id <> -1").join(t.rules.select("disease_id"), "disease_id", "left_semi")
    codes = known.select("disease_id", *CODE_COLUMNS).distinct()
    matches = plan.matched_rules(CODE_COLUMNS[2:]).where("disease_id <> -1")

    of_stage = lambda i: (F.col("rule_set") == CODE_STAGES[i][1]) & (F.col("exclude_0_include_1") == CODE_STAGES[i][2])
    includes = codes.groupBy("disease_id").agg(*[F.count_if(of_stage(i)).alias(f"n_{i}") for i, _ in REQUIRED],
                                               *[F.max(F.when(of_stage(i), _code_rule())).alias(f"rule_{i}") for i, _ in REQUIRED])
    gates = includes.join(plan.stage_cohorts, "disease_id")

    keys = one_rule_away(plan, gates)
    pairs = keys.select(*PAIR).distinct()
    outcomes = code_rule_outcomes(pairs, code_rule_hits(plan.matches), plan.stage_cohorts)
    customs, by_custom = custom_blockers(plan, keys)
    excludes = [i for i, (*_, on_match) in enumerate(CODE_STAGES) if on_match]
    excluded = any_of([F.col(f"_on_{i}") & of_stage(i) for i in excludes])
    excluding = (matches.join(plan.stage_cohorts, "disease_id").where(excluded)
                 .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_excluding"), F.max(_code_rule()).alias("excluding")))
    lacking = [F.struct(F.col(name).cast("bigint").alias("n"), F.when(F.col(f"n_{i}") == 1, F.col(f"rule_{i}")).alias("rule")) for i, name in REQUIRED]
    found = F.array(*lacking, F.struct(F.col("n_excluding").alias("n"), F.col("excluding").alias("rule")))
    by_code = outcomes.join(excluding, PAIR, "left").join(includes, "disease_id").select(*PAIR, F.inline(found)).where("n > 0")
    gained = (by_custom.unionByName(by_code).groupBy(*PAIR).agg(F.sum("n").alias("n"), F.max("rule").alias("rule"))
              .where((F.col("n") == 1) & F.col("rule").isNotNull()).select("disease_id", "rule", F.lit(1).alias("gained"), F.lit(0).alias("lost")))

    needed = any_of([F.col(f"_on_{i}") & of_stage(i) & (F.col(f"n_{i}") > 1) for i, _ in REQUIRED])
    lost = (matches.join(gates, "disease_id").where(needed)
            .groupBy(*PAIR, "rule_set").agg(F.count(F.lit(1)).alias("n"), F.max(_code_rule()).alias("rule")).where("n = 1")
            .join(plan.classification().select(*PAIR), PAIR, "left_semi")
            .select("disease_id", "rule", F.lit(0).alias("gained"), F.lit(1).alias("lost")))

    every = customs.unionByName(codes.select("disease_id", _code_rule())).select("*", F.lit(0).alias("gained"), F.lit(0).alias("lost"))
    return (every.unionByName(gained).unionByName(lost).groupBy("disease_id", "rule")
            .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost")).select("disease_id", "rule.*", "gained", "lost"))
