"""JSON lines stored as documents in a VARIANT column, whose nested fields are read by path.

A line is parsed once, when it is stored. Later searches name a path such as
``$.intime.at`` and a type; they need no schema of the whole document and do
not parse its text again. A field that is absent or does not fit the type reads
as NULL, so documents of different shapes can share a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.functions.text import is_json_object

TYPES = {bool: "boolean", int: "bigint", float: "double", str: "string"}
TESTS = {"=": Column.__eq__, "<>": Column.__ne__, "<": Column.__lt__, "<=": Column.__le__, ">": Column.__gt__, ">=": Column.__ge__}


def path_of(*names: str) -> str:
    """The path to a nested field; names may hold any characters but double quotes."""
    return "$" + "".join(f'["{name}"]' for name in names)


def parse_documents(lines: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(``doc`` for each line that is a JSON object, other non-empty lines as ``line``); an object that repeats a name is refused."""
    parsed = lines.where(F.col(col) != "").select(col, F.when(is_json_object(F.col(col)), F.try_parse_json(col)).alias("doc"))
    return parsed.where("doc is not null").select("doc"), parsed.where("doc is null").select(F.col(col).alias("line"))


def field(path: str, kind: str, doc: str = "doc") -> Column:
    """A nested field as a value of type ``kind``; NULL if it is absent or of another nature."""
    return F.try_variant_get(F.col(doc), path, kind)


def where_fields(docs: DataFrame, conditions: list[tuple[str, str, object]]) -> DataFrame:
    """Documents that meet every ``(path, test, value)``; fields are compared as the value's type."""
    return docs.where(reduce(lambda a, b: a & b, [TESTS[test](field(path, TYPES[type(value)]), value) for path, test, value in conditions], F.lit(True)))


def delays(docs: DataFrame, by: str, begun: str, done: str) -> DataFrame:
    """Per value of the field ``by``: documents, those with both times, and the mean, 95th percentile and maximum of ``done - begun``."""
    delay = field(done, "bigint") - field(begun, "bigint")
    return (docs.select(field(by, "string").alias("group"), delay.alias("delay")).groupBy("group")
            .agg(F.count(F.lit(1)).alias("documents"), F.count("delay").alias("timed"), F.avg("delay").alias("mean"),
                 F.percentile_approx("delay", 0.95, 10_000).alias("p95"), F.max("delay").alias("longest")))
