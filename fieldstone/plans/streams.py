"""Streaming jobs run over a topic export until it is drained.

Each function streams the table's files (``availableNow``: every file
present at start, in micro-batches, then stop) into a fresh folder under the
shared checkpoint folder, and returns what the job wrote. Against a live
topic the same jobs run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstone.operators import cells as C
from fieldstone.plans.telemetry import DEFAULT_NOW
from fieldstone.session import fresh_location
from fieldstone.sources.tables import read_table, table_path
from fieldstone.streaming import archives as A
from fieldstone.streaming import row_counts as R
from fieldstone.streaming.sources import read_file_stream

DRAIN = {"availableNow": True}


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def alarm_hourly_archive(spark: SparkSession, base: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Stream the alarm topic into the hourly text archive; return the archived lines."""
    root = fresh_location(spark, "alarm-archive")
    stream = read_file_stream(spark, table_path(base, "vehicle_messages"))
    _drain(A.archive_alarms(stream, root, f"{root}/_checkpoint", now, trigger=DRAIN))
    return A.read_index(spark, root).select("partition", "offset", "event_hour", "line")


def gps_hourly_archive(spark: SparkSession, base: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Stream the GPS topic into the hourly text archive; return the archived lines."""
    root = fresh_location(spark, "gps-archive")
    stream = read_file_stream(spark, table_path(base, "vehicle_messages"))
    _drain(A.archive_gps(stream, root, f"{root}/_checkpoint", now, trigger=DRAIN))
    return A.read_index(spark, root).select("partition", "offset", "line")


def gps_hourly_parquet_archive(spark: SparkSession, base: str) -> DataFrame:
    """Stream typed GPS rows into the hourly Parquet archive; return them."""
    root = fresh_location(spark, "gps-parquet-archive")
    stream = read_file_stream(spark, table_path(base, "vehicle_messages"))
    _drain(A.archive_gps_parquet(stream, root, f"{root}/_checkpoint", trigger=DRAIN))
    cols = ["partition", "offset", "process_key", "dev_id", "vehicle_itnl_id", "event_time", "mileage", "speed",
            "lat", "lon", "gps_valid", "address", "bucket"]
    return A.read_parquet_archive(spark, root).select(*cols)


def maintained_row_counts(spark: SparkSession, base: str, snapshot: DataFrame | None = None) -> DataFrame:
    """Stream the mutation log through the per-range counters; return the final counters."""
    root = fresh_location(spark, "row-counts")
    stream = read_file_stream(spark, table_path(base, "cell_mutations"))
    cells = read_table(spark, base, "cell_mutations").count() + (snapshot.count() if snapshot is not None else 0)
    _drain(R.maintain_row_counts(stream, f"{root}/state", f"{root}/_checkpoint", C.DEFAULT_SPLITS, snapshot,
                                 trigger=DRAIN, pages=R.pages_for(cells)))
    return R.latest_counts(spark, f"{root}/state").select("range_id", "net_mutations", "live_rows")
