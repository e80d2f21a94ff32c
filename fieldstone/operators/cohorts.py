"""Rule-driven hospital cohort classification.

A stay (one ``mr_visits`` row) belongs to a disease cohort when

1. the patient's age lies inside the cohort's inclusive age bounds,
2. none of the cohort's stored custom predicates is FALSE on any row of the
   source it reads (the stay itself, its diagnoses or its procedures), and
3. its diagnoses and procedures satisfy the cohort's include / exclude code
   rules (LIKE patterns on a column the cohort selects).

Everything is expressed as equi-joins over whole tables, so Spark broadcasts
the rule tables while they are small and shuffles them once they are not. Only
the custom predicates (SQL text) are read on the driver, to turn them into
expressions. Rejections are sets of ``(visit_number, disease_id)`` pairs, so
their order never matters.

Most cohorts require a matching code. The classification finds their stays
from the matches and checks ages afterwards; only cohorts without such a rule
are paired with every stay of a fitting age. Reports on rejected pairs need
all of those pairs and build them on demand.

Custom predicates that compare one column with a constant stay rows and are
evaluated by a join (``rule_index``); only the others are compiled.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fieldstone.operators import rule_index
from fieldstone.operators.joins import any_of, listed_rows, subtract_by_key
from fieldstone.session import checkpoint_root

PAIR = ["visit_number", "disease_id"]

# Columns of a candidate row, in output order.
CANDIDATE_COLUMNS = [
    "visit_number", "disease_id", "discharge_date", "patient_age", "disease_name",
    "category_code", "category_name", "second_category_code", "second_category_name",
    "diag_selector", "proc_selector", "is_need_icd10_rules", "is_need_cm3_rules",
    "age_start", "age_end", "los_start", "los_end", "enabled",
]
VISIT_COLUMNS = ["visit_number", "discharge_date", "patient_age"]
RULE_COLUMNS = [c for c in CANDIDATE_COLUMNS if c not in VISIT_COLUMNS]

# Source table read by each custom rule type.
RULE_SOURCES = {0: "mr_visits", 1: "mr_diagnoses", 2: "mr_procedures"}

# Rejection stages in the order the job applies them.
REJECTION_STAGES = [
    "custom_rule",
    "missing_required_diagnosis",
    "excluded_diagnosis",
    "missing_required_procedure",
    "excluded_procedure",
]


class InvalidRuleError(ValueError):
    """A stored custom predicate that cannot be evaluated."""


@dataclass(frozen=True)
class CustomRule:
    disease_id: int
    rule_type: int
    expression: str


# ---------------------------------------------------------------- candidates

KEY_COLUMNS = ["visit_number", "disease_id", "discharge_date", "patient_age"]

# Ages outside these years share the first or the last bin of the age join.
FIRST_YEAR, LAST_YEAR = -1, 150


def distinct_stays(visits: DataFrame) -> DataFrame:
    """Stay rows without exact repeats, as the three columns that a candidate takes from them."""
    return visits.select(*VISIT_COLUMNS).distinct()


def _in_bounds() -> Column:
    return (F.col("patient_age") >= F.col("age_start")) & (F.col("patient_age") <= F.col("age_end"))


def _year(age: str) -> Column:
    in_range = F.least(F.greatest(F.col(age).cast("double"), F.lit(float(FIRST_YEAR))), F.lit(float(LAST_YEAR)))
    return F.floor(in_range).cast("int")


def age_candidate_keys(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct stay rows paired with every cohort whose age bounds hold them, as four key columns.

    Both bounds are inclusive and a NULL age or bound matches nothing. Each
    cohort is listed under the whole years that it covers and meets the stays
    of those years in an equi-join; the exact bounds are a filter after it.
    """
    bounds = (rules.select("disease_id", "age_start", "age_end").distinct()
              .where(F.col("age_start") <= F.col("age_end"))
              .withColumn("_year", F.explode(F.sequence(_year("age_start"), _year("age_end")))))
    stays = distinct_stays(visits).withColumn("_year", _year("patient_age"))
    return stays.join(bounds, "_year").where(_in_bounds()).select(*KEY_COLUMNS)


def with_cohort_columns(keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Candidate keys with every cohort column attached (a join on the cohort id)."""
    return keys.join(rules.select(*RULE_COLUMNS).distinct(), "disease_id").select(*CANDIDATE_COLUMNS)


def age_candidates(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct stay rows paired with every cohort whose age bounds hold them (all 18 columns)."""
    return with_cohort_columns(age_candidate_keys(visits, rules), rules)


# -------------------------------------------------------------- custom rules

def collect_custom_rules(rules: DataFrame, custom_rules: DataFrame) -> list[CustomRule]:
    """The custom rules of known cohorts, read to the driver to compile them.

    Rules are SQL text that people write, one or a few for a cohort. Rules of
    disease -1 or of an unknown cohort are dropped, repeats act once.
    """
    rows = (custom_rules.where("disease_id <> -1").join(rules.select("disease_id"), "disease_id", "left_semi")
            .select("disease_id", "rule_type", "rule_expression").distinct().collect())
    found = sorted({CustomRule(*r) for r in rows},
                   key=lambda r: (r.rule_type, r.disease_id, r.expression))
    for rule in found:
        if rule.rule_type not in RULE_SOURCES:
            raise InvalidRuleError(
                f"custom rule of disease {rule.disease_id} has unknown rule_type {rule.rule_type}: "
                f"{rule.expression!r}")
    return found


def rule_sets(rules: DataFrame, custom_rules: DataFrame) -> DataFrame:
    """Per cohort: sorted sources, sorted negated predicates and the rule count."""
    eligible = (custom_rules.where(F.col("disease_id") != -1)
                .select("disease_id", "rule_type", "rule_expression")
                .join(rules.select("disease_id", "disease_name"), "disease_id"))
    source = F.create_map(*[x for t, name in RULE_SOURCES.items() for x in (F.lit(t), F.lit(name))])
    return (eligible
            .groupBy("disease_id", "disease_name")
            .agg(F.sort_array(F.collect_set(source[F.col("rule_type")])).alias("sources"),
                 F.sort_array(F.collect_set(F.concat(F.lit("not ("), "rule_expression", F.lit(")"))))
                 .alias("negated_rules"),
                 F.count_distinct("rule_type", "rule_expression").alias("rule_count")))


def _null_row(source: DataFrame) -> DataFrame:
    """One row of the source's columns, all NULL (what a left join yields for a stay without rows)."""
    return source.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in source.schema.fields])


def _check_rule(source: DataFrame, rule: CustomRule) -> None:
    try:
        dtype = source.select(F.expr(rule.expression).alias("ok")).schema["ok"].dataType
    except Exception as exc:
        raise InvalidRuleError(
            f"custom rule of disease {rule.disease_id} ({RULE_SOURCES[rule.rule_type]}) "
            f"cannot be evaluated: {rule.expression!r}: {str(exc).splitlines()[0]}") from exc
    if not isinstance(dtype, BooleanType):
        raise InvalidRuleError(f"custom rule of disease {rule.disease_id} is not a boolean: {rule.expression!r}")


def validate_custom_rules(sources: dict[int, DataFrame], custom: list[CustomRule]) -> None:
    """Analyse every predicate against its source's columns; fail naming the first bad one.

    All predicates of one source are analysed together; only when that fails
    are they analysed one by one, to name the culprit.
    """
    for rule_type in sorted({r.rule_type for r in custom}):
        of_type = [r for r in custom if r.rule_type == rule_type]
        source = sources[rule_type]
        try:
            schema = source.select(*[F.expr(r.expression).alias(f"r{i}") for i, r in enumerate(of_type)]).schema
            if all(isinstance(field.dataType, BooleanType) for field in schema.fields):
                continue
        except Exception:
            pass
        for rule in of_type:
            _check_rule(source, rule)


def _null_row_outcomes(sources: dict[int, DataFrame], custom: list[CustomRule]) -> dict[tuple[int, str], bool]:
    """Whether each predicate fails on its source's all-NULL row, for every source in one job."""
    parts = []
    for rule_type in sorted({r.rule_type for r in custom}):
        expressions = sorted({r.expression for r in custom if r.rule_type == rule_type})
        outcomes = F.array(*[F.struct(F.lit(e).alias("e"), _fails(e).alias("v")) for e in expressions])
        parts.append(_null_row(sources[rule_type]).select(F.lit(rule_type).alias("t"), F.inline(outcomes)))
    if not parts:
        return {}
    return {(r["t"], r["e"]): bool(r["v"]) for r in reduce(DataFrame.unionByName, parts).collect()}


def _fails(expression: str) -> Column:
    """TRUE only when the predicate is FALSE (NULL passes)."""
    return F.coalesce(~F.expr(expression), F.lit(False))


def custom_rule_rejections(pairs: DataFrame, sources: dict[int, DataFrame],
                           custom: list[CustomRule]) -> DataFrame:
    """The different ``pairs`` for which some custom predicate of their cohort is FALSE on some source row.

    Each source row is tested once against every distinct predicate of its
    source. Only the failures go on, once for each stay and predicate, and
    candidate pairs meet those of their cohort's predicates. A stay without
    source rows counts as one all-NULL row, whose failures are computed once.
    """
    spark = pairs.sparkSession
    parts = []
    on_null = _null_row_outcomes(sources, custom)
    for rule_type in sorted({r.rule_type for r in custom}):
        of_type, source = [r for r in custom if r.rule_type == rule_type], sources[rule_type]
        expressions = sorted({r.expression for r in of_type})
        number = {e: i for i, e in enumerate(expressions)}
        listed = pairs.join(listed_rows(spark, [(r.disease_id, number[r.expression]) for r in of_type], "disease_id int, _rule int"), "disease_id")
        failing = F.array_compact(F.array(*[F.when(_fails(e), F.lit(i)) for i, e in enumerate(expressions)]))
        failed = source.select("visit_number", F.explode(failing).alias("_rule")).distinct()
        parts.append(listed.join(failed, ["visit_number", "_rule"], "left_semi"))
        missed = [i for i, e in enumerate(expressions) if on_null[(rule_type, e)]]
        if missed:
            parts.append(listed.where(F.col("_rule").isin(missed)).join(source.select("visit_number"), "visit_number", "left_anti"))
    return reduce(DataFrame.unionByName, [p.select(*PAIR) for p in parts]).distinct() if parts else pairs.select(*PAIR).limit(0)


def with_candidate_columns(source: DataFrame, tables: CohortTables) -> DataFrame:
    """``source`` with a NULL column for each candidate column that it lacks, to analyse rules that name them."""
    fields = tables.visits.select(*VISIT_COLUMNS).schema.fields + tables.rules.select(*RULE_COLUMNS).schema.fields
    return source.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields if f.name not in source.columns])


def reads_only(source: DataFrame, rule: CustomRule) -> bool:
    """Whether a rule can be evaluated on its source's columns alone."""
    try:
        return bool(source.select(F.expr(rule.expression).alias("ok")).schema)
    except AnalysisException:
        return False


def candidate_rule_rejections(candidates: DataFrame, sources: dict[int, DataFrame],
                              custom: list[CustomRule]) -> DataFrame:
    """Rejections by rules that also name candidate columns, tested on each pair's joined source rows.

    Where both sides have a column of one name, the rule reads the source's.
    """
    parts = []
    for rule_type in sorted({r.rule_type for r in custom}):
        source = sources[rule_type]
        own = [c for c in candidates.columns if c in PAIR or c not in source.columns]
        rows = candidates.select(*own).join(source.drop("disease_id"), "visit_number", "left")
        broken = any_of([(F.col("disease_id") == r.disease_id) & _fails(r.expression) for r in custom if r.rule_type == rule_type])
        parts.append(rows.where(broken).select(*PAIR))
    return reduce(DataFrame.unionByName, parts).distinct()


# ---------------------------------------------------------------- code rules

def _pick(selector: Column, columns: dict[int, str], default: str) -> Column:
    expr = None
    for value, name in columns.items():
        expr = F.when(selector == value, F.col(name)) if expr is None else expr.when(selector == value, F.col(name))
    return F.col(default) if expr is None else expr.otherwise(F.col(default))


# Diagnosis and procedure columns chosen by the cohort's selector.
DIAGNOSIS_CODE_COLUMNS = {0: "statistics_code", 1: "dx_code", 2: "dxcode_level2", 3: "dx_icd"}
DIAGNOSIS_NAME_COLUMNS = {0: "statistics_name", 1: "dx_description", 2: "dxname_level2", 3: "dx_icd"}
PROCEDURE_CODE_COLUMNS = {0: "procedure_icd9", 1: "procedure_code"}


def _matched(selected_code: Column, selected_name: Column) -> Column:
    by = F.col("match_code_0_or_name_1")
    code_hit = (by == 0) & F.like(selected_code, F.col("match_value"))
    name_hit = (by == 1) & F.like(selected_name, F.col("match_value"))
    return F.coalesce(code_hit, F.lit(False)) | F.coalesce(name_hit, F.lit(False))


def code_rule_matches(diagnoses: DataFrame, procedures: DataFrame, rules: DataFrame,
                      code_rules: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(stay, cohort, rule set, include flag) for every fact row that matches a code rule, repeats included.

    ``keep`` names further columns of the code rules to return.

    The qualifier test ``coalesce(rule, '') = trim(coalesce(fact, ''))`` is an
    equality, so facts meet the code rules in an equi-join on the qualifiers;
    only the LIKE test is a filter after it. The result is not yet restricted
    to candidate pairs.
    """
    settings = rules.select("disease_id", "diag_selector", "proc_selector").distinct()
    coded = (code_rules.withColumn("_cat", F.coalesce("match_dxcategory", F.lit("")))
             .withColumn("_seq", F.coalesce("match_sequenceno", F.lit(""))))

    dx = (diagnoses
          .withColumn("_cat", F.trim(F.coalesce("dx_category", F.lit(""))))
          .withColumn("_seq", F.trim(F.coalesce("sequence_no", F.lit("")))))
    dx_hits = (dx.join(coded.where("rule_set = 'icd10'"), ["_cat", "_seq"]).join(settings, "disease_id")
               .where(_matched(_pick(F.col("diag_selector"), DIAGNOSIS_CODE_COLUMNS, "statistics_code"),
                               _pick(F.col("diag_selector"), DIAGNOSIS_NAME_COLUMNS, "statistics_name"))))

    sp = procedures.withColumn("_seq", F.trim(F.coalesce("sequence_no", F.lit(""))))
    sp_hits = (sp.join(coded.where("rule_set = 'cm3'"), "_seq").join(settings, "disease_id")
               .where(_matched(_pick(F.col("proc_selector"), PROCEDURE_CODE_COLUMNS, "procedure_code"),
                               F.col("procedure_name"))))
    found = [*PAIR, "rule_set", "exclude_0_include_1", *keep]
    return dx_hits.select(*found).unionByName(sp_hits.select(*found))


def candidate_code_matches(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Code-rule matches of candidate pairs only."""
    return matches.join(candidates.select(*PAIR).distinct(), PAIR, "left_semi")


# Code-rule rejection stages: (name, rule set, include flag, gate column, rejects when a match exists).
CODE_STAGES = [
    ("missing_required_diagnosis", "icd10", 1, "is_need_icd10_rules", False),
    ("excluded_diagnosis", "icd10", 0, "is_need_icd10_rules", True),
    ("missing_required_procedure", "cm3", 1, "is_need_cm3_rules", False),
    ("excluded_procedure", "cm3", 0, "is_need_cm3_rules", True),
]


def _kind(rule_set: str, include: int) -> Column:
    return (F.col("rule_set") == rule_set) & (F.col("exclude_0_include_1") == include)


def code_rule_hits(matches: DataFrame) -> DataFrame:
    """One row per matched pair: ``_hit_<i>`` tells whether a rule of code stage ``i`` matched."""
    return matches.groupBy(*PAIR).agg(*[F.max(_kind(rule_set, include)).alias(f"_hit_{i}")
                                        for i, (_, rule_set, include, _, _) in enumerate(CODE_STAGES)])


def code_stage_cohorts(rules: DataFrame, code_rules: DataFrame) -> DataFrame:
    """One row per cohort: ``_on_<i>`` tells whether its gate of code stage ``i`` is open and it has such rules."""
    stages = list(enumerate(CODE_STAGES))
    gates = rules.select("disease_id", *[(F.col(gate) == 1).alias(f"_gate_{i}") for i, (_, _, _, gate, _) in stages],
                         *[F.lit(False).alias(f"_has_{i}") for i, _ in stages])
    kinds = code_rules.select("disease_id", *[F.lit(False).alias(f"_gate_{i}") for i, _ in stages],
                              *[_kind(rule_set, include).alias(f"_has_{i}") for i, (_, rule_set, include, _, _) in stages])
    return gates.unionByName(kinds).groupBy("disease_id").agg(
        *[F.coalesce(F.max(f"_gate_{i}") & F.max(f"_has_{i}"), F.lit(False)).alias(f"_on_{i}") for i, _ in stages])


def _rejected_by_code() -> list[Column]:
    """For each code stage, whether it rejects a pair with that stage's ``_on_`` and (possibly NULL) ``_hit_``."""
    hits = [F.coalesce(F.col(f"_hit_{i}"), F.lit(False)) for i in range(len(CODE_STAGES))]
    return [F.col(f"_on_{i}") & (hit if on_match else ~hit)
            for i, ((*_, on_match), hit) in enumerate(zip(CODE_STAGES, hits))]


def code_rule_outcomes(pairs: DataFrame, hits: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per candidate pair with a boolean column per code-rule stage.

    * missing_required_*: gate on, the cohort has include rules of the set,
      and no include rule matched;
    * excluded_*: gate on and some exclude rule matched.
    """
    return (pairs.join(hits, PAIR, "left").join(cohorts, "disease_id")
            .select(*PAIR, *[c.alias(name) for c, (name, *_) in zip(_rejected_by_code(), CODE_STAGES)]))


def keys_of_pairs(pairs: DataFrame, visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Candidate keys of those pairs of stay and cohort whose age fits."""
    bounds = rules.select("disease_id", "age_start", "age_end").distinct()
    return (pairs.select(*PAIR).join(distinct_stays(visits), "visit_number")
            .join(bounds, "disease_id").where(_in_bounds()).select(*KEY_COLUMNS))


def code_rule_survivors(visits: DataFrame, rules: DataFrame, hits: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Candidate keys that no code rule rejects, without listing the candidates that lack a required match.

    Stays of cohorts that require a match come from the matches, and their age
    is checked afterwards. The other cohorts take every stay of a fitting age
    but those with an excluded code.
    """
    requires = any_of([F.col(f"_on_{i}") for i, (*_, on_match) in enumerate(CODE_STAGES) if not on_match])
    judged = hits.join(cohorts, "disease_id").select(*PAIR, requires.alias("_requires"), any_of(_rejected_by_code()).alias("_rejected"))
    matched = keys_of_pairs(judged.where("_requires and not _rejected"), visits, rules)
    free = rules.join(cohorts.where(requires), "disease_id", "left_anti")
    unmatched = subtract_by_key(age_candidate_keys(visits, free), judged.where("not _requires and _rejected"), PAIR)
    return matched.unionByName(unmatched)


# ------------------------------------------------------------------- the job

@dataclass
class CohortTables:
    visits: DataFrame
    diagnoses: DataFrame
    procedures: DataFrame
    rules: DataFrame
    custom_rules: DataFrame
    code_rules: DataFrame

    def sources(self) -> dict[int, DataFrame]:
        return {0: self.visits, 1: self.diagnoses, 2: self.procedures}


class CohortPlan:
    """The cohort job's relations, built once and shared by every report."""

    def __init__(self, tables: CohortTables, validate: bool = True, materialize: bool = True):
        self.tables = tables
        # Rules are checked before any data is touched, so a bad stored
        # predicate fails the job at once, naming its cohort.
        self.custom_rules = collect_custom_rules(tables.rules, tables.custom_rules)
        as_rows = {r: rule_index.rule_row(r.disease_id, r.rule_type, r.expression, tables.sources()[r.rule_type]) for r in self.custom_rules}
        self._rule_rows = [row for row in as_rows.values() if row]
        self._compiled = [r for r, row in as_rows.items() if row is None]
        if validate:
            validate_custom_rules({k: with_candidate_columns(s, tables) for k, s in tables.sources().items()}, self._compiled)
        self._materialize = materialize

    def stored(self, keys: DataFrame) -> DataFrame:
        """``keys`` written once to the shared checkpoint folder, for the steps that each read them."""
        if not self._materialize:
            return keys
        checkpoint_root(keys.sparkSession)
        return keys.checkpoint(eager=True)

    @functools.cached_property
    def keys(self) -> DataFrame:
        """Every stay with every cohort of a fitting age, for reports on what was rejected."""
        return self.stored(age_candidate_keys(self.tables.visits, self.tables.rules))

    @functools.cached_property
    def candidates(self) -> DataFrame:
        return with_cohort_columns(self.keys, self.tables.rules)

    @functools.cached_property
    def matches(self) -> DataFrame:
        t = self.tables
        return code_rule_matches(t.diagnoses, t.procedures, t.rules, t.code_rules)

    def matched_rules(self, columns: Sequence[str]) -> DataFrame:
        """Stays with every different code rule that they match, told by ``columns`` of the rule.

        Matching compares all diagnoses and procedures with the rules, so the
        result is written once and serves this plan's later steps too.
        """
        t = self.tables
        found = self.stored(code_rule_matches(t.diagnoses, t.procedures, t.rules, t.code_rules, columns).distinct())
        self.matches = found.drop(*columns)
        return found

    @functools.cached_property
    def stage_cohorts(self) -> DataFrame:
        return code_stage_cohorts(self.tables.rules, self.tables.code_rules)

    def code_matches(self) -> DataFrame:
        return candidate_code_matches(self.keys, self.matches.distinct())

    def rejections(self) -> dict[str, DataFrame]:
        return self._rejections

    def rejected_by_custom_rules(self, keys: DataFrame) -> DataFrame:
        """The pairs among ``keys`` that a stored predicate rejects."""
        sources = self.tables.sources()
        own = [r for r in self._compiled if reads_only(sources[r.rule_type], r)]
        mixed = [r for r in self._compiled if r not in own]
        pairs = keys.select(*PAIR).distinct()
        rejected = custom_rule_rejections(pairs, sources, own)
        if self._rule_rows:
            rejected = rejected.unionByName(rule_index.rejections(pairs, sources, self._rule_rows)).distinct()
        if not mixed:
            return rejected
        candidates = with_cohort_columns(keys, self.tables.rules)
        return rejected.unionByName(candidate_rule_rejections(candidates, sources, mixed)).distinct()

    @functools.cached_property
    def custom(self) -> DataFrame:
        return self.rejected_by_custom_rules(self.keys)

    def custom_rejections(self) -> DataFrame:
        return self.custom

    @functools.cached_property
    def outcomes(self) -> DataFrame:
        return code_rule_outcomes(self.keys.select(*PAIR).distinct(), code_rule_hits(self.matches), self.stage_cohorts)

    def code_outcomes(self) -> DataFrame:
        return self.outcomes

    @functools.cached_property
    def _rejections(self) -> dict[str, DataFrame]:
        outcomes = self.code_outcomes()
        out = {"custom_rule": self.custom_rejections()}
        for name, *_ in CODE_STAGES:
            out[name] = outcomes.where(F.col(name)).select(*PAIR)
        return out

    def tagged_rejections(self) -> DataFrame:
        """All rejections as ``(visit_number, disease_id, stage_index)``, each stage at most once for a pair."""
        outcomes = self.code_outcomes()
        stages = F.array(*[F.when(F.col(name), F.lit(REJECTION_STAGES.index(name))) for name, *_ in CODE_STAGES])
        code = outcomes.select(*PAIR, F.explode(F.filter(stages, lambda x: x.isNotNull())).alias("stage_index"))
        return self.custom_rejections().withColumn("stage_index", F.lit(0)).unionByName(code)

    def classification(self) -> DataFrame:
        """Stays that pass every rule of a cohort, projected to three columns."""
        t = self.tables
        passed = self.stored(code_rule_survivors(t.visits, t.rules, code_rule_hits(self.matches), self.stage_cohorts))
        return (subtract_by_key(passed, self.rejected_by_custom_rules(passed), PAIR)
                .select("visit_number", "disease_id", "discharge_date"))

    def audit(self) -> DataFrame:
        """For every candidate pair, the first rejecting stage and how many stages reject it."""
        per_pair = (self.tagged_rejections()
                    .groupBy(*PAIR)
                    .agg(F.min("stage_index").alias("first"), F.count("stage_index").alias("n")))
        names = F.array(*[F.lit(s) for s in REJECTION_STAGES])
        return (self.keys.select(*PAIR).distinct()
                .join(per_pair, PAIR, "left")
                .select(*PAIR,
                        F.when(F.col("first").isNotNull(), names[F.col("first")]).alias("rejected_by"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("rejections")))

    def funnel(self) -> DataFrame:
        """Candidate rows at the start, after custom rules and after code rules."""
        per_pair = (self.tagged_rejections()
                    .groupBy(*PAIR)
                    .agg(F.max(F.col("stage_index") == 0).alias("by_custom")))
        counted = (self.keys.select(*PAIR).join(per_pair, PAIR, "left")
                   .agg(F.count(F.lit(1)).alias("candidates"),
                        F.count_if(F.coalesce(~F.col("by_custom"), F.lit(True))).alias("after_custom_rules"),
                        F.count_if(F.col("by_custom").isNull()).alias("after_code_rules")))
        return counted.select(F.inline(F.array(
            F.struct(F.lit("candidates").alias("stage"), F.col("candidates").alias("rows")),
            F.struct(F.lit("after_custom_rules").alias("stage"), F.col("after_custom_rules").alias("rows")),
            F.struct(F.lit("after_code_rules").alias("stage"), F.col("after_code_rules").alias("rows")),
        )))

    def sizes(self) -> DataFrame:
        """Distinct stays and rows per cohort and discharge month (yyyyMM)."""
        names = self.tables.rules.select("disease_id", "disease_name")
        return (self.classification()
                .withColumn("discharge_month", F.expr("discharge_date div 100").cast("int"))
                .groupBy("disease_id", "discharge_month")
                .agg(F.count_distinct("visit_number").alias("stays"), F.count(F.lit(1)).alias("rows"))
                .join(names, "disease_id", "left")
                .select("disease_id", "disease_name", "discharge_month", "stays", "rows"))
