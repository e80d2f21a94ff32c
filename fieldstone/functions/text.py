"""Text expressions with the exact semantics the jobs need.

Spark's ``trim`` strips only spaces and ``split`` keeps trailing empty
pieces; the jobs here need the classic "strip every character up to U+0020"
trim and a split that drops trailing empty pieces. Both are plain column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters U+0000..U+0020 (controls and space), the set a classic trim strips.
_LOW = "\\x00-\\x20"
INTEGER = r"^[+-]?[0-9]+\z"


def strip_low(col: Column) -> Column:
    """Remove leading and trailing characters U+0000..U+0020."""
    return F.regexp_replace(col, f"^[{_LOW}]+|[{_LOW}]+\\z", "")


def split_dropping_trailing(col: Column, sep_regex: str, characters: str | None = None) -> Column:
    """Split on a regex and drop trailing empty pieces.

    Where any run of ``characters`` is a run of separators, naming them strips
    the end of a text in one pass, however long the run.

    An empty string gives one empty piece; a string made only of separators
    gives no pieces; leading and inner empty pieces are kept.
    """
    trimmed = F.rtrim(col, F.lit(characters)) if characters else F.regexp_replace(col, f"(?:{sep_regex})+\\z", "")
    return (F.when(col == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, sep_regex)))


def literal_regex(text: str) -> str:
    """A Java regex matching ``text`` literally."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", text)


def parse_int32(col: Column) -> Column:
    """An optional sign and ASCII digits within the 32-bit range, else NULL.

    Spark's own cast would also accept surrounding spaces; these do not count.
    """
    return F.when(col.rlike(INTEGER), col.try_cast("int"))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object, with nothing before or after it; FALSE for NULL.

    Spark's JSON functions stop at the end of the first value and accept single
    quotes. Inside brackets a second value or a stray word makes the text either
    invalid or a longer array.
    """
    listed = F.concat(F.lit("["), text, F.lit("]"))
    kind = F.schema_of_variant(F.try_parse_json(listed))
    return F.coalesce(kind.startswith("ARRAY<OBJECT") & (F.json_array_length(listed) == 1), F.lit(False))


# One JSON number and what comes before it since the last one: strings as a whole, then anything but digits and quotes.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Marks a number kept as text: a code point that Unicode never assigns to a character.
_MARK = "\ufdd0"


def json_fields(text: Column) -> Column:
    """The top-level fields of a JSON object as a string map, with numbers exactly as written.

    Spark's JSON functions print numbers anew (1.50 as 1.5). Here each number
    is read as a marked string, and the marks are removed from the result.
    """
    marked = F.regexp_replace(text, _NUMBER, f'$1"{_MARK}$2"')
    fields = F.from_json(marked, "map<string,string>")
    return F.transform_values(fields, lambda _, v: F.regexp_replace(
        F.regexp_replace(v, f'"{_MARK}([^"]*)"', "$1"), f"^{_MARK}", ""))


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated once per row.

    Filters on fields of a parsed value would otherwise be pushed below the
    projection with the parse inlined into every field reference (one JSON
    parse per reference). Producing the value from a one-element ``inline``
    makes it a generator output, which predicates cannot be pushed through.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))
