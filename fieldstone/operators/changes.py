"""Database change batches: unpacking, counting and completeness checks.

A batch is JSON ``{id, entries: [{entry_type, header: {...}, body}]}``. Each
entry becomes one row (``posexplode``); header fields are map lookups, so
missing ones read NULL. Changes are listed, counted, replayed into the rows
that a copy of each table holds, or kept as every version a row has had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.functions.text import INTEGER, is_json_object, with_parsed
from fieldstone.operators.ordering import positions_within

CHANGE_TOPIC = "svc.binlog"
BATCH_SCHEMA = "id bigint, entries array<struct<entry_type: string, header: map<string,string>, body: string>>"
EXECUTED = "executeTime"
ROW = ["schema_name", "table_name", "row_id"]
KINDS = {"ROWDATA": "row_change", "TRANSACTIONBEGIN": "transaction_begin", "TRANSACTIONEND": "transaction_end"}


def parse_batches(messages: DataFrame, topic: str = CHANGE_TOPIC) -> tuple[DataFrame, DataFrame]:
    """(parsed batches ``b`` with position, unparseable messages with position and text)."""
    texts = (messages.where((F.col("topic") == topic) & F.col("value").isNotNull())
             .select("partition", "offset", F.col("value").cast("string").alias("text")))
    ok = F.is_valid_utf8("text") & is_json_object(F.col("text"))
    good = with_parsed(texts.where(ok), "b", F.from_json("text", BATCH_SCHEMA)).select("partition", "offset", "b")
    bad = texts.where(~ok).select("partition", "offset", "text", F.lit("malformed").alias("reason"))
    return good, bad


def live_batches(batches: DataFrame) -> DataFrame:
    """Batches that carry entries and a real id (id -1 marks an empty poll)."""
    return batches.where(F.coalesce(F.col("b.id") != -1, F.lit(True)) & (F.coalesce(F.size("b.entries"), F.lit(0)) > 0))


def flatten_changes(batches: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry with header fields and its kind; ``more`` names further header fields to keep as text."""
    kind = F.coalesce(F.create_map(*[x for k, v in KINDS.items() for x in (F.lit(k), F.lit(v))])[F.col("e.entry_type")],
                      F.lit("other"))
    h = F.col("e.header")
    return (live_batches(batches)
            .select("partition", "offset", F.col("b.id").alias("batch_id"), F.posexplode("b.entries").alias("i", "e"))
            .select("partition", "offset", "batch_id", F.col("i").cast("int").alias("entry_index"),
                    F.col("e.entry_type").alias("entry_type"), kind.alias("kind"),
                    h["schemaName"].alias("schema_name"), h["tableName"].alias("table_name"),
                    h["eventType"].alias("event_type"), h["logfileName"].alias("logfile_name"),
                    h["logfileOffset"].alias("logfile_offset"), F.col("e.body").alias("body"), *[h[m].alias(m) for m in more]))


def change_counts(entries: DataFrame) -> DataFrame:
    """Row-change entries and distinct batches per (schema, table, event type); NULLs group together."""
    return (entries.where(F.col("kind") == "row_change")
            .groupBy("schema_name", "table_name", "event_type")
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("batch_id").alias("batches")))


def _left_open() -> Column:
    """Whether the batch begins a transaction and never ends it."""
    types = F.transform("b.entries", lambda e: e["entry_type"])
    return (F.coalesce(F.exists(types, lambda t: t == "TRANSACTIONBEGIN"), F.lit(False))
            & ~F.coalesce(F.exists(types, lambda t: t == "TRANSACTIONEND"), F.lit(False)))


def unterminated(batches: DataFrame) -> DataFrame:
    """Messages whose batch begins a transaction and never ends it; per-message array tests, no shuffle."""
    types = F.transform("b.entries", lambda e: e["entry_type"])
    return (live_batches(batches).where(_left_open())
            .select("partition", "offset", F.col("b.id").alias("batch_id"),
                    F.size(F.filter(types, lambda t: t == "ROWDATA")).cast("int").alias("row_changes")))


def row_changes(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable row changes of complete transactions with their images ``c``, bad ones with a reason).

    A change is bad when its body is not a JSON object, its log offset is not
    an integer, or an inserted or updated row has no id.
    """
    entries = flatten_changes(live_batches(batches).where(~_left_open()), (EXECUTED,)).where(F.col("kind") == "row_change")
    images = F.from_json("body", "before map<string,string>, after map<string,string>")
    stores = F.coalesce(F.col("event_type").isin("INSERT", "UPDATE"), F.lit(False))
    parsed = with_parsed(entries, "c", images).withColumn(
        "reason", F.when(~is_json_object(F.col("body")), "malformed_body")
        .when(~F.coalesce(F.col("logfile_offset").rlike(INTEGER), F.lit(False)), "bad_log_offset")
        .when(stores & F.col("c.after")["id"].isNull(), "missing_id"))
    bad = parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "entry_index", "body", "reason")
    return parsed.where(F.col("reason").isNull()).drop("reason"), bad


def number_order(text: Column) -> Column:
    """Sorts integers written as text by their value, however many digits they have."""
    digits = F.regexp_replace(text, "^[+-]?0*", "")
    below_zero = text.startswith("-")
    return F.struct(F.when(below_zero, -F.length(digits)).otherwise(F.length(digits)).alias("size"),
                    F.when(below_zero, F.translate(digits, "0123456789", "9876543210")).otherwise(digits).alias("digits"))


def _steps(changes: DataFrame) -> DataFrame:
    """What each change does to single ids, with its place in log order; ``fields`` is NULL where the row goes.

    An update removes the row of its old id, then stores the new one.
    """
    place = ["logfile_name", number_order(F.col("logfile_offset")).alias("at"), "partition", "offset", "entry_index"]
    step = lambda image, number, keeps: F.struct(image["id"].alias("row_id"), F.struct(*place, F.lit(number).alias("step")).alias("order"),
                                                 F.when(F.lit(keeps), image).alias("fields"))
    kind, before, after = F.col("event_type"), F.col("c.before"), F.col("c.after")
    steps = F.array(F.when(kind.isin("UPDATE", "DELETE"), step(before, 0, False)),
                    F.when(kind.isin("INSERT", "UPDATE"), step(after, 1, True)))
    return (changes.select("schema_name", "table_name", "logfile_name", "logfile_offset", EXECUTED, F.explode(steps).alias("s"))
            .select("*", "s.*").drop("s").where(F.col("row_id").isNotNull()))


def replay(changes: DataFrame) -> DataFrame:
    """The rows each table holds after all changes, in log order.

    The last step on an id decides, which takes one aggregation and no
    ordered replay.
    """
    kept = F.struct("fields", "logfile_name", "logfile_offset")
    return (_steps(changes).groupBy(*ROW).agg(F.max_by(kept, F.col("order")).alias("last"))
            .where(F.col("last.fields").isNotNull())
            .select(*ROW, "last.*"))


def row_history(changes: DataFrame) -> DataFrame:
    """Every version of every row with the time it was valid, so that tables can be seen as they were at any moment.

    A version lasts from the change that stored it to the next change that
    removes or replaces the row. Times are those at which changes ran on the
    source (epoch ms), NULL where the log gives none. Of repeated entries only
    the last counts. The rows of one id are numbered across tasks, so an id may
    have any number of changes.
    """
    same = ["schema_name", "table_name", "event_type", "logfile_name", "logfile_offset", "body"]
    rest = F.struct("partition", "offset", "entry_index", "c", EXECUTED)
    once = (changes.groupBy(*same).agg(F.max_by(rest, F.struct("partition", "offset", "entry_index")).alias("last"))
            .select(*same, "last.*"))
    time = F.when(F.col(EXECUTED).rlike(INTEGER), F.col(EXECUTED).try_cast("bigint"))
    steps = positions_within(_steps(once).select(*ROW, "order", "fields", time.alias("time")), ROW, ["order"], "place")
    stored = positions_within(steps.where(F.col("fields").isNotNull()), ROW, ["order"], "version", start=1)
    begun, ended = stored.alias("b"), steps.select(*ROW, (F.col("place") - 1).alias("place"), "time").alias("e")
    same_row = [F.col(f"b.{c}").eqNullSafe(F.col(f"e.{c}")) for c in ROW]
    return (begun.join(ended, [*same_row, F.col("b.place") == F.col("e.place")], "left")
            .select(*[f"b.{c}" for c in ROW], "version", "fields", F.col("b.time").alias("valid_from"),
                    F.col("e.time").alias("valid_to"), F.col("e.place").isNull().alias("current")))


def rows_as_of(history: DataFrame, time: int) -> DataFrame:
    """The rows that the tables held at a moment (epoch ms), from a stored history.

    Versions without a begin time are left out, as are ended ones without an end time.
    """
    there = (F.col("valid_from") <= time) & (F.col("current") | (F.col("valid_to") > time))
    return history.where(there).select(*ROW, "version", "fields")
