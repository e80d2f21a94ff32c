"""Batch jobs over the vehicle topic table.

The same column transforms run inside the streaming archive jobs
(``fieldstone.streaming.archives``); here they read the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstone.operators import telemetry as T
from fieldstone.operators import trips
from fieldstone.sources.tables import read_table

# Load time written into warehouse lines when a run does not give one.
DEFAULT_NOW = "2026-04-01 00:00:00.000"


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "vehicle_messages")


def parse_gps_messages(spark: SparkSession, base: str) -> DataFrame:
    """Usable GPS messages as typed rows with defaults."""
    return T.parse_gps(_messages(spark, base))


def flatten_gps_rows(spark: SparkSession, base: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The 32-field warehouse line of every usable GPS message."""
    return T.flatten_gps(_messages(spark, base), now)


def parse_alarm_messages(spark: SparkSession, base: str) -> DataFrame:
    """Usable alarm messages as typed rows with defaults."""
    return T.parse_alarms(_messages(spark, base))


def flatten_alarm_rows(spark: SparkSession, base: str, now: str = DEFAULT_NOW) -> DataFrame:
    """The 40-field warehouse line and event hour of every usable alarm."""
    return T.flatten_alarms(_messages(spark, base), now)


def filter_alarm_types(spark: SparkSession, base: str, ids=T.DEFAULT_ALARM_TYPES) -> DataFrame:
    """Parsed alarms of the chosen alert types."""
    return T.filter_alarm_types(T.parse_alarms(_messages(spark, base)), ids)


def vehicle_message_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Vehicle messages that cannot be decoded, with the reason and the text."""
    return T.quarantine(_messages(spark, base))


def vehicle_message_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct message: its first delivery and the number of copies."""
    return T.dedup_messages(_messages(spark, base))


def alarm_first_per_sliding_window(spark: SparkSession, base: str) -> DataFrame:
    """First on-time alarm and count per vehicle and 20 s window sliding by 5 s."""
    return T.alarm_first_per_sliding_window(_messages(spark, base))


def gps_thinning_per_window(spark: SparkSession, base: str) -> DataFrame:
    """First GPS point per vehicle and 20 s tumbling window."""
    return T.gps_thinning(_messages(spark, base))


def repeated_alarm_pairs(spark: SparkSession, base: str, type_id: int = 2, within: int = 20) -> DataFrame:
    """Successive alarms of one type per vehicle less than ``within`` seconds apart."""
    return T.repeated_alarm_pairs(_messages(spark, base), type_id, within)


def late_alarm_report(spark: SparkSession, base: str) -> DataFrame:
    """Alarms that arrive more than 1200 s behind the stream's event time."""
    return T.late_alarms(_messages(spark, base))


def alarm_counts_by_hour_type(spark: SparkSession, base: str) -> DataFrame:
    """Alarms and vehicles per local event hour and alert type."""
    return T.alarm_counts_by_hour_type(_messages(spark, base))


def gps_daily_vehicle_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily GPS points, first and last time and top speed per vehicle."""
    return T.gps_daily_vehicle_summary(_messages(spark, base))


def alarm_position_fill(spark: SparkSession, base: str) -> DataFrame:
    """Every alarm with its own position or the vehicle's latest valid GPS point before it."""
    return trips.fill_alarm_positions(_messages(spark, base))


def vehicle_trips(spark: SparkSession, base: str, pause: int = trips.PAUSE_SECONDS) -> DataFrame:
    """Duration, distance and top speed of each vehicle's trips, cut at pauses over 30 minutes."""
    return trips.vehicle_trips(_messages(spark, base), pause)


def trip_alarms(spark: SparkSession, base: str, pause: int = trips.PAUSE_SECONDS) -> DataFrame:
    """Alarms during each trip, by type and per 100 km."""
    return trips.trip_alarms(_messages(spark, base), pause)
