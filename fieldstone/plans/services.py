"""Jobs over the service topic table: shipped logs and change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstone.operators import changes as CH
from fieldstone.operators import logs as LG
from fieldstone.sinks.topics import write_topic
from fieldstone.sources.tables import read_table


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "service_messages")


def mask_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Log text with ID numbers, then mobile numbers, replaced by a marker."""
    texts = LG.log_messages(_messages(spark, base))
    return texts.select("partition", "offset", LG.mask_personal_data(F.col("text")).alias("masked"))


def parse_log_records(spark: SparkSession, base: str) -> DataFrame:
    """Good shipped log records split into their seven fields."""
    good, _ = LG.parse_records(_messages(spark, base))
    return good


def log_record_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Shipped log records set aside as cut or malformed, with the reason."""
    _, bad = LG.parse_records(_messages(spark, base))
    return bad


def number_log_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each log file's records numbered densely from 0."""
    good, _ = LG.parse_records(_messages(spark, base))
    return LG.number_lines(good).select("partition", "offset", "file_id", "line_index")


def wrap_log_records(spark: SparkSession, base: str, system: str | None = None,
                     channel: str | None = None) -> DataFrame:
    """Records re-wrapped in the seven-field envelope with dense line numbers."""
    good, _ = LG.parse_records(_messages(spark, base))
    return LG.wrap_records(LG.number_lines(good), system, channel)


def masked_log_shipping(spark: SparkSession, base: str) -> DataFrame:
    """Good records re-wrapped with the body masked, ready to publish."""
    good, _ = LG.parse_records(_messages(spark, base))
    return LG.masked_envelopes(good)


def run_masked_log_shipping(spark: SparkSession, base: str, brokers: str, topic: str,
                            quarantine_path: str) -> None:
    """Publish masked records as keyless messages (all replicas acknowledge); set bad ones aside."""
    good, bad = LG.parse_records(_messages(spark, base))
    bad.write.mode("overwrite").parquet(quarantine_path)
    write_topic(LG.masked_envelopes(good).select("value"), brokers, topic)


def flatten_change_batches(spark: SparkSession, base: str) -> DataFrame:
    """One row per entry of every change batch that carries entries."""
    batches, _ = CH.parse_batches(_messages(spark, base))
    return CH.flatten_changes(batches)


def change_batch_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Change-batch messages that do not parse as a JSON object."""
    _, bad = CH.parse_batches(_messages(spark, base))
    return bad


def change_counts_by_table(spark: SparkSession, base: str) -> DataFrame:
    """Row changes and batches per database table and change type."""
    batches, _ = CH.parse_batches(_messages(spark, base))
    return CH.change_counts(CH.flatten_changes(batches))


def unterminated_change_batches(spark: SparkSession, base: str) -> DataFrame:
    """Batches that begin a transaction and never end it, with their row changes."""
    batches, _ = CH.parse_batches(_messages(spark, base))
    return CH.unterminated(batches)


def replicate_changed_tables(spark: SparkSession, base: str) -> DataFrame:
    """The rows of every source table after all complete transactions."""
    batches, _ = CH.parse_batches(_messages(spark, base))
    changes, _ = CH.row_changes(batches)
    return CH.replay(changes)


def run_replicate_changed_tables(spark: SparkSession, base: str, path: str, quarantine_path: str) -> DataFrame:
    """Write these rows under ``path``, a folder for each table, and the bad changes to quarantine."""
    batches, _ = CH.parse_batches(_messages(spark, base))
    changes, bad = CH.row_changes(batches)
    CH.replay(changes).write.mode("overwrite").partitionBy("schema_name", "table_name").parquet(path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(path)


def changed_row_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every row of the source tables, with the time it was valid."""
    batches, _ = CH.parse_batches(_messages(spark, base))
    changes, _ = CH.row_changes(batches)
    return CH.row_history(changes)


def run_changed_row_history(spark: SparkSession, base: str, path: str, quarantine_path: str) -> DataFrame:
    """Write the history under ``path``, a folder for each table, and the bad changes to quarantine."""
    batches, _ = CH.parse_batches(_messages(spark, base))
    changes, bad = CH.row_changes(batches)
    CH.row_history(changes).write.mode("overwrite").partitionBy("schema_name", "table_name").parquet(path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(path)
