"""Shipped application logs: the seven-field envelope and personal-data masking.

A shipped record is ``system|@#&|ip|@#&|log_path|@#&|file_id|@#&|line_no|@#&|
epoch_s|@#&|body``. Parsing splits at the first six separators only, so the
body keeps any later separators and newlines; wrapping joins the fields back,
so parsing a wrapped record returns its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.functions.text import INTEGER, literal_regex, with_parsed
from fieldstone.operators.ordering import positions_within

SEPARATOR = "|@#&|"
FIELDS = ["system", "ip", "log_path", "file_id", "line_no", "epoch_s", "body"]
LOG_TOPIC = "svc.applog"

# Mainland resident ID numbers (region prefix, birth date, sequence, check digit)
# and mobile numbers, masked in this order. The ID pattern does not cover
# birth days 10 and 20, and neither pattern requires digit boundaries.
ID_NUMBER_PATTERN = (
    "(?:1[1-5]|2[1-3]|3[1-7]|4[1-6]|5[0-4]|6[1-5]|71|81|82|91)"
    "[0-9]{4}(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:[012][1-9]|30|31)[0-9]{3}[0-9xX]"
)
MOBILE_PATTERN = "1[354789][0-9]{9}"
MASK = "{"


def mask_personal_data(text: Column, id_pattern: str = ID_NUMBER_PATTERN, mobile_pattern: str = MOBILE_PATTERN,
                       replacement: str = MASK) -> Column:
    """ID numbers first, then mobile numbers in the result, each match replaced by ``replacement``.

    This hides the two number shapes only; it is not full anonymisation.
    """
    quoted = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(F.regexp_replace(text, id_pattern, quoted), mobile_pattern, quoted)


def log_messages(messages: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    """Messages of the log topic with non-NULL value, as text with their position."""
    return (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
            .select("partition", "offset", F.col("value").cast("string").alias("text")))


def split_records(texts: DataFrame, col: str = "text") -> DataFrame:
    """Add the seven fields and ``reason`` (NULL for a good record)."""
    parts = F.split(F.col(col), literal_regex(SEPARATOR), len(FIELDS))
    out = with_parsed(texts, "_parts", parts)
    for i, name in enumerate(FIELDS):
        out = out.withColumn(name, F.col("_parts")[i] if name not in ("line_no", "epoch_s") else
                             F.when(F.col("_parts")[i].rlike(INTEGER), F.col("_parts")[i].try_cast("bigint")))
    reason = (F.when(F.size("_parts") < len(FIELDS), F.lit("too_few_fields"))
              .when(F.col("line_no").isNull(), F.lit("bad_line_no"))
              .when(F.col("epoch_s").isNull(), F.lit("bad_epoch_s")))
    return out.withColumn("reason", reason).drop("_parts")


def parse_records(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good records with position and fields, bad records with position, text and reason)."""
    split = split_records(log_messages(messages))
    good = split.where(F.col("reason").isNull()).select("partition", "offset", *FIELDS)
    bad = split.where(F.col("reason").isNotNull()).select("partition", "offset", "text", "reason")
    return good, bad


def number_lines(records: DataFrame) -> DataFrame:
    """``line_index``: each file's records numbered 0, 1, 2... by (line_no, epoch_s, partition, offset)."""
    return positions_within(records, ["file_id"], ["line_no", "epoch_s", "partition", "offset"], "line_index")


def wrap(fields: list[Column]) -> Column:
    """Join seven field columns with the separator; NULL fields become empty text."""
    return F.concat_ws(SEPARATOR, *[F.coalesce(c.cast("string"), F.lit("")) for c in fields])


def wrap_records(numbered: DataFrame, system: str | None = None, channel: str | None = None) -> DataFrame:
    """Envelope per event: log path rebuilt from its folder and the (lower-case) channel."""
    folder = F.regexp_extract("log_path", "^(.*/)", 1)
    own_channel = F.regexp_extract("log_path", r"([^/]*?)\.log[^/]*\z", 1)
    chosen = F.lit(channel) if channel is not None else own_channel
    path = F.concat(folder, F.lower(chosen), F.lit(".log"))
    sys = F.lit(system) if system is not None else F.col("system")
    value = wrap([sys, F.col("ip"), path, F.col("file_id"), F.col("line_index"), F.col("epoch_s"), F.col("body")])
    return numbered.select("partition", "offset", value.alias("value"))


def masked_envelopes(records: DataFrame) -> DataFrame:
    """Records re-wrapped with the body masked; the other six fields unchanged."""
    fields = [F.col(f) for f in FIELDS[:-1]] + [mask_personal_data(F.col("body"))]
    return records.select("partition", "offset", wrap(fields).alias("value"))
