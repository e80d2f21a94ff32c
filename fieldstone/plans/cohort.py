"""Cohort jobs over the hospital tables.

Each function takes a session and the folder holding the tables and returns
one report of the cohort job as a DataFrame. ``run_cohort_job`` is the
production entry point: it validates the rules, replaces the cohort table,
exports it as tab-separated text and returns the funnel counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstone.operators.cohorts import CohortPlan, CohortTables, rule_sets
from fieldstone.operators.readmissions import readmission_rates
from fieldstone.operators.rule_impact import rule_impact
from fieldstone.sinks.files import overwrite_table, write_delimited
from fieldstone.sources.tables import read_table


def load_cohort_tables(spark: SparkSession, base: str | None) -> CohortTables:
    """The six hospital tables under ``base`` (or catalog tables when ``base`` is None)."""
    return CohortTables(
        visits=read_table(spark, base, "mr_visits"),
        diagnoses=read_table(spark, base, "mr_diagnoses"),
        procedures=read_table(spark, base, "mr_procedures"),
        rules=read_table(spark, base, "disease_rules"),
        custom_rules=read_table(spark, base, "disease_custom_rules"),
        code_rules=read_table(spark, base, "disease_code_rules"),
    )


def cohort_plan(spark: SparkSession, base: str | None) -> CohortPlan:
    """The shared relations of one cohort run (rules checked, candidates checkpointed)."""
    return CohortPlan(load_cohort_tables(spark, base))


def cohort_classification(spark: SparkSession, base: str) -> DataFrame:
    """Stays assigned to cohorts: (visit_number, disease_id, discharge_date)."""
    return cohort_plan(spark, base).classification()


def cohort_age_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stay rows paired with each cohort whose age bounds contain them."""
    return cohort_plan(spark, base).candidates


def cohort_custom_rule_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Candidate pairs some stored custom predicate rejects."""
    return cohort_plan(spark, base).rejections()["custom_rule"]


def cohort_code_matches(spark: SparkSession, base: str) -> DataFrame:
    """Code-rule matches of candidate pairs, one row per (pair, rule set, include flag)."""
    return cohort_plan(spark, base).code_matches()


def cohort_missing_required_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose cohort requires a matching diagnosis that the stay lacks."""
    return cohort_plan(spark, base).rejections()["missing_required_diagnosis"]


def cohort_excluded_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Pairs with a diagnosis matching an exclude rule of the cohort."""
    return cohort_plan(spark, base).rejections()["excluded_diagnosis"]


def cohort_missing_required_procedure(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose cohort requires a matching procedure that the stay lacks."""
    return cohort_plan(spark, base).rejections()["missing_required_procedure"]


def cohort_excluded_procedure(spark: SparkSession, base: str) -> DataFrame:
    """Pairs with a procedure matching an exclude rule of the cohort."""
    return cohort_plan(spark, base).rejections()["excluded_procedure"]


def cohort_rule_sets(spark: SparkSession, base: str) -> DataFrame:
    """Per cohort, the sources and negated predicates its custom rules evaluate."""
    return rule_sets(read_table(spark, base, "disease_rules"), read_table(spark, base, "disease_custom_rules"))


def cohort_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Candidate row counts at the job's three stages."""
    return cohort_plan(spark, base).funnel()


def cohort_rejection_audit(spark: SparkSession, base: str) -> DataFrame:
    """First rejecting stage (or NULL) and rejection count for every candidate pair."""
    return cohort_plan(spark, base).audit()


def cohort_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stays and rows per cohort and discharge month."""
    return cohort_plan(spark, base).sizes()


def run_cohort_job(spark: SparkSession, base: str | None, table_name: str | None = None,
                   export_path: str | None = None, files: int | None = None) -> dict[str, int]:
    """Classify, replace the cohort table, export TSV, and return the funnel counts.

    Rules are validated before anything is written, so a bad stored predicate
    fails the job with its cohort id and leaves the previous output in place.
    """
    plan = cohort_plan(spark, base)
    result = plan.classification()
    if table_name:
        overwrite_table(result, table_name, files)
    if export_path:
        write_delimited(result, export_path)
    return {r["stage"]: r["rows"] for r in plan.funnel().collect()}


def cohort_readmissions(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Share of each cohort's discharged stays whose patient is admitted again within ``days`` days."""
    plan = cohort_plan(spark, base)
    return readmission_rates(plan.tables.visits, plan.classification(), plan.tables.rules, days)


def cohort_rule_impact(spark: SparkSession, base: str) -> DataFrame:
    """For each stored rule, how many stays its cohort would gain and lose without it."""
    return rule_impact(cohort_plan(spark, base))
