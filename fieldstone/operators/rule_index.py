"""Stored predicates of the form "column, test, constant", kept as rows and evaluated by a join.

A rule table may hold many thousand predicates, and most compare one column
with a constant. As expressions, each would add to the plan and be evaluated on
every row. As rows they meet only the stays that their cohort could take, and
the plan is the same for any number of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from fieldstone.operators.joins import listed_rows

#: One column, a comparison with a short integer or a plain text, or a test for NULL.
SIMPLE = re.compile(r"\s*(\w+)\s*(?:(<=|>=|<>|!=|=|<|>|\s(?:not\s+)?like\s)\s*('[^'\\]*'|-?\d{1,7})|\s(is\s+(?:not\s+)?null))\s*", re.I)
LESS, EQUAL, GREATER, LIKE, UNLIKE, MISSING, PRESENT = range(7)
#: The outcomes on which each test is FALSE.
FAILS_ON = {"=": [LESS, GREATER], "<>": [EQUAL], "!=": [EQUAL], "<": [EQUAL, GREATER], "<=": [GREATER], ">": [LESS, EQUAL], ">=": [LESS],
            "like": [UNLIKE], "not like": [LIKE], "is null": [PRESENT], "is not null": [MISSING]}
RULE_ROW = "disease_id int, rule_type int, column string, kind string, text string, number double, fails_on array<int>"


def rule_row(disease_id: int, rule_type: int, expression: str, source: DataFrame) -> tuple | None:
    """The predicate as a row of ``RULE_ROW``, or None if it has another form or compares unlike types."""
    match = SIMPLE.fullmatch(expression)
    types = {f.name.lower(): f.dataType for f in source.schema.fields}
    if not match or match[1].lower() not in types:
        return None
    column, test, constant = match[1].lower(), " ".join((match[2] or match[4]).lower().split()), match[3]
    if constant is None:
        kind = "null"
    elif constant[0] == "'":
        kind = ("like" if "like" in test else "text") if isinstance(types[column], StringType) else None
    else:
        kind = "number" if isinstance(types[column], NumericType) and "like" not in test else None
    if kind is None:
        return None
    text, number = (constant[1:-1], None) if kind in ("like", "text") else (None, float(constant) if constant else None)
    return disease_id, rule_type, column, kind, text, number, FAILS_ON[test]


def _tested_rows(source: DataFrame, rule_type: int, columns: Iterable[str]) -> DataFrame:
    """The rows of one source with the tested ``columns``, numbers as doubles and all else as text."""
    types = {f.name.lower(): f.dataType for f in source.schema.fields}
    return source.select("visit_number", F.lit(rule_type).alias("rule_type"),
                         *[F.col(c).cast("double" if isinstance(types[c], NumericType) else "string").alias(_name(rule_type, c)) for c in columns])


def _name(rule_type: int, column: str) -> str:
    return f"_{rule_type}_{column}"


def _compared(value: str, constant: str) -> Column:
    return F.when(F.col(value) < F.col(constant), LESS).when(F.col(value) == F.col(constant), EQUAL).when(F.col(value) > F.col(constant), GREATER)


def _outcome(value: str, is_number: bool) -> Column:
    """How a rule's test of the column ``value`` ends; NULL if a comparison meets a NULL."""
    presence = F.when(F.col("kind") == "null", F.when(F.col(value).isNull(), MISSING).otherwise(PRESENT))
    if is_number:
        return presence.otherwise(_compared(value, "number"))
    like = F.when(F.like(value, F.col("text")), LIKE).when(F.col(value).isNotNull(), UNLIKE)
    return presence.when(F.col("kind") == "like", like).otherwise(_compared(value, "text"))


def rejections(pairs: DataFrame, sources: dict[int, DataFrame], rows: list[tuple]) -> DataFrame:
    """Pairs of stay and cohort for which some rule of the cohort is FALSE on some row of the stay.

    NULL passes every comparison. A stay without rows in a source counts as one row of NULLs there.

    Source rows are shuffled once and whole, however many of their columns are
    tested. They stream past the few cohorts of their stay, so a stay with very
    many rows can be split between tasks.
    """
    spark = pairs.sparkSession
    rules = listed_rows(spark, rows, RULE_ROW)
    used = sorted({(rule_type, column) for _, rule_type, column, *_ in rows})  # at most the sources' columns
    tested = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [_tested_rows(sources[t], t, [c for u, c in used if u == t]) for t in sorted({t for t, _ in used})])
    types = dict(tested.dtypes)
    outcome = F.coalesce(*[F.when((F.col("rule_type") == t) & (F.col("column") == c), _outcome(_name(t, c), types[_name(t, c)] == "double"))
                           for t, c in used])
    readers = listed_rows(spark, sorted({(disease_id, rule_type) for disease_id, rule_type, *_ in rows}), "disease_id int, rule_type int")
    failed = (tested.join(pairs.join(readers, "disease_id"), ["visit_number", "rule_type"]).join(rules, ["disease_id", "rule_type"])
              .where(F.array_contains("fails_on", outcome)))
    needing = sorted({(disease_id, rule_type) for disease_id, rule_type, *_, fails_on in rows if MISSING in fails_on})
    absent = (pairs.join(listed_rows(spark, needing, "disease_id int, rule_type int"), "disease_id")
              .join(tested.select("visit_number", "rule_type"), ["visit_number", "rule_type"], "left_anti"))
    return failed.select(*pairs.columns).unionByName(absent.select(*pairs.columns)).distinct()
