"""Jobs over the comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.operators import counts as K
from fieldstone.operators import lines as LN
from fieldstone.sinks.files import write_pair_lines, write_routed
from fieldstone.sources.tables import read_table, read_text


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def token_count_routed(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed comma-token counts with the hot code routed to its own output (route 0)."""
    return K.route_tokens(K.count_tokens(_lines(spark, base)))


def run_token_count_routed(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Replace ``path`` with ``route=0`` and ``route=1`` folders of ``token<TAB>count`` lines."""
    counts = token_count_routed(spark, base)
    write_routed(counts.select("token", "occurrences", "route"), "route", path)
    return counts


def raw_token_count(spark: SparkSession, base: str) -> DataFrame:
    """Untrimmed comma-token counts (trailing empty tokens dropped)."""
    return K.count_raw_tokens(_lines(spark, base))


def run_raw_token_count(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Replace ``path`` with ``(token,count)`` lines."""
    counts = raw_token_count(spark, base)
    write_pair_lines(counts, "token", "occurrences", path)
    return counts


def split_lines_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty lines with the integer code of their first field (bad lines left out)."""
    good, _ = LN.split_by_key(_lines(spark, base))
    return good


def run_split_lines_by_key(spark: SparkSession, base: str, path: str, quarantine_path: str,
                           on_error: str = "quarantine") -> DataFrame:
    """File lines under their code and into one combined output; bad lines to quarantine."""
    good, bad = LN.split_by_key(_lines(spark, base), on_error=on_error)
    LN.write_split_by_key(good, path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return good


def text_line_preview(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """Up to ``n`` lines, unordered, for a quick look."""
    return LN.preview(_lines(spark, base), n)


def sliding_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table result of the sliding window word count (all windows complete)."""
    return LN.sliding_word_counts(_lines(spark, base))


def tumbling_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Whole-table result of the tumbling window word count."""
    return LN.tumbling_word_counts(_lines(spark, base))


def folder_token_counts(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Comma-token counts of all text files in each of some folders; ``day`` is the folder's name."""
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return K.count_tokens(read_text(spark, *folders).select("value", name.alias("day")), by=("day",))
