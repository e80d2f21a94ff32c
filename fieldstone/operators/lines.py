"""Comma-separated text lines: filing by key and windowed word counts.

The word-count transforms take any DataFrame with a text column and an
arrival-time column, so the same code runs on a table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstone.functions.text import parse_int32, split_dropping_trailing, strip_low

# Whitespace a classic regex "\s" matches: space, tab, newline, CR, FF, VT.
WHITESPACE = " \t\n\r\f\x0B"
WHITESPACE_RUN = f"[{WHITESPACE}]+"


def keyed_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Non-empty lines with ``code``: the first comma field of the stripped line as a 32-bit int.

    ``code`` is NULL for a bad line (non-numeric or out of range first field).
    """
    first = F.substring_index(strip_low(F.col(col)), ",", 1)
    return lines.where(F.col(col) != "").select(parse_int32(first).alias("code"), F.col(col).alias("line"))


def split_by_key(lines: DataFrame, col: str = "value", on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """(good lines with their code, bad lines). ``on_error='fail'`` raises on a bad line."""
    keyed = keyed_lines(lines, col)
    good = keyed.where(F.col("code").isNotNull())
    bad = keyed.where(F.col("code").isNull()).select("line")
    if on_error == "fail":
        sample = bad.limit(3).collect()
        if sample:
            raise ValueError(f"lines without an integer code, e.g. {[r['line'][:100] for r in sample]}")
    return good, bad


def write_split_by_key(good: DataFrame, path: str) -> None:
    """Replace ``path``: each line under ``by_code/code=<n>/`` and once more under ``all/``.

    Only codes that occur get a folder, so no empty output files are made.
    Lines of a code are brought together first, so that tasks do not write a
    file for every code each; a code with very many lines is spread again.
    """
    good.select("code", F.col("line").alias("value")).hint("rebalance", F.col("code")).write.mode("overwrite").partitionBy("code").text(
        f"{path.rstrip('/')}/by_code")
    good.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{path.rstrip('/')}/all")


def preview(df: DataFrame, n: int = 10, order: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows for a quick look: any rows, or the first ``n`` by ``order``."""
    return df.orderBy(*order).limit(n) if order else df.limit(n)


def preview_stream(stream: DataFrame, n: int = 10):
    """Print up to ``n`` rows of each micro-batch to the console; returns the started query."""
    return stream.writeStream.format("console").option("numRows", n).option("truncate", False).start()


def words_by_whitespace(col: str = "value"):
    """Words split at whitespace runs; a leading empty word kept, trailing ones dropped."""
    return split_dropping_trailing(F.col(col), WHITESPACE_RUN, WHITESPACE)


def words_by_space(col: str = "value"):
    """Words split at every single space; leading and inner empty words kept, trailing ones dropped."""
    return split_dropping_trailing(F.col(col), " ", " ")


def sliding_word_counts(lines: DataFrame, time_col: str = "arrived_at", col: str = "value",
                        size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """Word counts per sliding arrival-time window (whitespace-run split)."""
    words = lines.select(F.col(time_col).alias("_t"), F.explode(words_by_whitespace(col)).alias("word"))
    return (words.groupBy(F.window("_t", size, slide).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word",
                    "occurrences"))


def tumbling_word_counts(lines: DataFrame, time_col: str = "arrived_at", col: str = "value",
                         size: str = "5 seconds") -> DataFrame:
    """Word counts per tumbling arrival-time window (single-space split)."""
    words = lines.select(F.col(time_col).alias("_t"), F.explode(words_by_space(col)).alias("word"))
    return (words.groupBy(F.window("_t", size).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.col("w.start").alias("window_start"), "word", "occurrences"))
