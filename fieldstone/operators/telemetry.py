"""Vehicle GPS and alarm messages: decoding, warehouse lines and reports.

Messages arrive in the columns a topic reader yields (``key``, ``value``
bytes, ``topic``, ``partition``, ``offset``, ``timestamp``). Decoding is
``from_json`` with a fixed schema plus ``coalesce`` defaults, so every
transform here is a column expression that serves batch and streaming
alike. Unusable messages (NULL, invalid UTF-8, not a JSON object) are
quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldstone.functions.text import is_json_object, with_parsed
from fieldstone.functions.times import format_in_zone
from fieldstone.session import checkpoint_root, shuffle_partitions

GPS_TOPIC = "veh.gps"
ALARM_TOPIC = "veh.alarm"
LOCAL_ZONE = "Asia/Shanghai"
DEFAULT_ALARM_TYPES = (2, 18, 22, 11, 12, 13, 14)
LATENESS_SECONDS = 1200

# GPS message fields and types, as sent.
GPS_SCHEMA = (
    "processKey string, devId string, devItnlID int, vehicleItnlID int, driverItnlID int, simNo string, "
    "plateNo string, depId int, timezone string, time bigint, mileage int, tireTemp string, "
    "tirePressure string, brake int, acc int, gsmSig int, speed float, vuarSpeed float, oriGPSSpeed float, "
    "gsensorSpeed float, address string, province string, city string, gpsValid boolean, stars int, "
    "lat float, lon float, alt float, angle float"
)

_POSITION = ("struct<Address:string, Province:string, City:string, GPSValid:boolean, Stars:int, Lat:float, "
             "Lon:float, Alt:float, Angle:float, ACC:int, GSMSig:int>")
# Alarm message fields used downstream (unknown fields are ignored by the parser).
ALARM_SCHEMA = (
    "ProcessKey string, DevID string, DevItnlID bigint, VehicleItnlID bigint, DriverItnlID bigint, "
    "SimNo string, PlateNo string, DepID bigint, TimeZone string, MediaPath string, "
    f"Alarm struct<AlertType:string, AlertTypeID:int, Level:int, TimeStamp:bigint, "
    f"Speed:float, VuarSpeed:float, OriGPSSpeed:float, GsensorSpeed:float, Position:{_POSITION}>, "
    "StateList array<struct<TimeStamp:bigint>>"
)

POSITION = ["partition", "offset"]
NO_HOUR = "0000000000"  # the hour of a time that no calendar holds


# ------------------------------------------------------------------ decoding

def _text(value: Column) -> Column:
    return value.cast("string")


def usability(messages: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for usable messages, else 'null_value' or 'malformed'."""
    text = _text(F.col("value"))
    valid = F.is_valid_utf8(text) & is_json_object(text)
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.coalesce(valid, F.lit(False)), F.lit("malformed")))
    return messages.withColumn("reason", reason)


def quarantine(messages: DataFrame) -> DataFrame:
    """Every unusable message with its reason and its text (invalid bytes replaced)."""
    return (usability(messages).where(F.col("reason").isNotNull())
            .select("topic", *POSITION, "reason", F.make_valid_utf8(_text(F.col("value"))).alias("raw")))


class UnusableMessagesError(ValueError):
    """Messages that cannot be decoded, when the caller asked to fail instead of quarantining."""


def check_usable(messages: DataFrame, topic: str, on_error: str = "quarantine") -> None:
    """With ``on_error='fail'``, raise if any message of ``topic`` is unusable."""
    if on_error == "quarantine":
        return
    if on_error != "fail":
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    bad = quarantine(messages.where(F.col("topic") == topic)).limit(3).collect()
    if bad:
        raise UnusableMessagesError(
            f"unusable {topic} messages, e.g. {[(r['partition'], r['offset'], r['reason']) for r in bad]}")


def _decoded(messages: DataFrame, topic: str, schema: str) -> DataFrame:
    usable = usability(messages.where(F.col("topic") == topic)).where(F.col("reason").isNull())
    return with_parsed(usable, "m", F.from_json(_text(F.col("value")), schema))


def _num(c: Column, dtype: str) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def gps_points(messages: DataFrame) -> DataFrame:
    """Decoded GPS messages (column ``m``) with position and broker time."""
    return _decoded(messages, GPS_TOPIC, GPS_SCHEMA)


def parse_gps(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed GPS rows: missing numbers read 0, booleans false, strings stay NULL."""
    check_usable(messages, GPS_TOPIC, on_error)
    m = F.col("m")
    return gps_points(messages).select(
        *POSITION,
        m.processKey.alias("process_key"), m.devId.alias("dev_id"),
        _num(m.vehicleItnlID, "int").alias("vehicle_itnl_id"), _num(m.time, "bigint").alias("event_time"),
        _num(m.mileage, "int").alias("mileage"), _num(m.speed, "float").alias("speed"),
        _num(m.lat, "float").alias("lat"), _num(m.lon, "float").alias("lon"),
        F.coalesce(m.gpsValid, F.lit(False)).alias("gps_valid"), m.address.alias("address"))


def _f(c: Column) -> Column:
    """Six-decimal text of a 32-bit float (missing as 0)."""
    return F.format_string("%f", F.coalesce(c.cast("float"), F.lit(0.0).cast("float")))


def _i(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("string")


def _s(c: Column, missing: str) -> Column:
    return F.coalesce(c, F.lit(missing))


def gps_line(now: str) -> Column:
    """The 32-field tab-separated warehouse line of a decoded GPS message ``m``."""
    m = F.col("m")
    fields = [
        _s(m.processKey, "null"), _s(m.devId, "null"), _i(m.devItnlID), _i(m.vehicleItnlID), _i(m.driverItnlID),
        _s(m.simNo, "null"), _s(m.plateNo, "null"), _i(m.depId), _s(m.timezone, "null"),
        _f(m.mileage), _s(m.tireTemp, "null"), _s(m.tirePressure, "null"), _i(m.brake), _i(m.acc), _i(m.gsmSig),
        _f(m.speed), _f(m.vuarSpeed), _f(m.oriGPSSpeed), _f(m.gsensorSpeed), _s(m.address, "null"),
        F.when(F.coalesce(m.gpsValid, F.lit(False)), "1").otherwise("0"), F.lit("0"),
        _f(m.lat), _f(m.lon), _f(m.alt), F.lit("0"), F.lit("0.000000"), F.lit("0.000000"),
        F.lit(now), F.lit(now), F.lit("AI"), _i(m.time),
    ]
    return F.concat_ws("\t", *fields)


def flatten_gps(messages: DataFrame, now: str) -> DataFrame:
    """The 32-field warehouse line of every usable GPS message, with its position."""
    return gps_points(messages).select(*POSITION, gps_line(now).alias("line"))


def alarm_events(messages: DataFrame) -> DataFrame:
    """Decoded alarm messages (column ``m``) with position and broker time."""
    return _decoded(messages, ALARM_TOPIC, ALARM_SCHEMA)


def parse_alarms(messages: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed alarm rows; missing values read 0, '' or false even under a missing parent."""
    check_usable(messages, ALARM_TOPIC, on_error)
    m = F.col("m")
    a, p = m.Alarm, m.Alarm.Position
    return alarm_events(messages).select(
        *POSITION,
        _s(m.ProcessKey, "").alias("process_key"), _num(a.AlertTypeID, "int").alias("alert_type_id"),
        _s(a.AlertType, "").alias("alert_type"), _num(a.Level, "int").alias("level"),
        _num(a.TimeStamp, "bigint").alias("event_time"), _num(a.Speed, "float").alias("speed"),
        _num(p.Lat, "float").alias("lat"), _num(p.Lon, "float").alias("lon"),
        F.coalesce(p.GPSValid, F.lit(False)).alias("gps_valid"),
        F.coalesce(F.array_size(m.StateList), F.lit(0)).cast("int").alias("state_count"))


def local_hour(epoch_seconds: Column, zone: str = LOCAL_ZONE, pattern: str = "yyyyMMddHH") -> Column:
    """Epoch seconds rendered in ``zone``, whatever the session time zone."""
    return format_in_zone(epoch_seconds, zone, pattern)


def alarm_line(now: str, zone: str = LOCAL_ZONE) -> Column:
    """The 40-field tab-separated warehouse line of a decoded alarm ``m``."""
    m = F.col("m")
    a, p = m.Alarm, m.Alarm.Position
    ts = _num(a.TimeStamp, "bigint")
    fields = [
        _s(m.ProcessKey, ""), _s(m.DevID, ""), _i(m.DevItnlID), _i(m.VehicleItnlID), _i(m.DriverItnlID),
        _i(m.DepID), _s(m.TimeZone, ""), _s(m.MediaPath, ""),
        F.lit("0"), _i(a.AlertTypeID), _i(a.Level), F.lit(now), F.lit(now),
        _f(a.Speed), _f(a.VuarSpeed), _f(a.OriGPSSpeed), _f(a.GsensorSpeed),
        _s(p.Address, ""), F.when(F.coalesce(p.GPSValid, F.lit(False)), "true").otherwise("false"),
        _i(p.Stars), _i(p.ACC), _i(p.GSMSig), _f(p.Lat), _f(p.Lon), _f(p.Angle),
        ts.cast("string"), _s(local_hour(ts, zone), NO_HOUR),
        F.lit("0"), F.lit("0"), F.lit("0"), F.lit("0"), F.lit("0"), F.lit(""), F.lit("-1"), F.lit("0"),
        F.lit(""), F.lit("0"), F.lit("0"), F.lit("AI"), _s(a.AlertType, ""),
    ]
    return F.concat_ws("\t", *fields)


def flatten_alarms(messages: DataFrame, now: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """The 40-field warehouse line and event hour of every usable alarm message."""
    events = alarm_events(messages)
    ts = _num(F.col("m").Alarm.TimeStamp, "bigint")
    return events.select(*POSITION, _s(local_hour(ts, zone), NO_HOUR).alias("event_hour"), alarm_line(now, zone).alias("line"))


def filter_alarm_types(alarms: DataFrame, ids=DEFAULT_ALARM_TYPES) -> DataFrame:
    """Parsed alarms of the chosen alert types only."""
    return alarms.where(F.col("alert_type_id").isin(*ids))


# ---------------------------------------------------------------- duplicates

def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct (topic, value bytes): the first delivery and the copy count.

    Copies are grouped by topic, value length and SHA-256 of the value, so the
    shuffle carries digests rather than payloads.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (messages.where(F.col("value").isNotNull())
            .groupBy("topic", F.octet_length("value").alias("_len"), F.sha2(F.col("value"), 256).alias("_digest"))
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("topic", F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                    "copies"))


# ------------------------------------------------------------------ lateness

def arrival_buckets(events: DataFrame, broker_time: str = "timestamp", buckets: int | None = None) -> DataFrame:
    """Add ``_t`` (arrival time in microseconds) and ``_bucket``: quantile-balanced arrival ranges.

    Bucket bounds are distributed approximate quantiles of the arrival time,
    so a burst of arrivals is spread over several buckets; equal arrival
    times always share a bucket. Only the bounds reach the driver.
    """
    spark = events.sparkSession
    n = buckets or shuffle_partitions(spark)
    tagged = events.withColumn("_t", F.unix_micros(F.col(broker_time)).cast("double"))
    cuts = tagged.approxQuantile("_t", [i / n for i in range(1, n)], 1e-3) if n > 1 else []
    splits = sorted({float("-inf"), float("inf"), *cuts})
    if len(splits) < 3:
        splits = sorted({*splits, 0.0})
    return Bucketizer(splits=splits, inputCol="_t", outputCol="_bucket").transform(tagged)


def with_lateness(events: DataFrame, event_time: str = "event_time", broker_time: str = "timestamp",
                  buckets: int | None = None) -> DataFrame:
    """Add ``behind``: (highest event time of strictly earlier arrivals) - own event time.

    The running maximum over arrival order is computed in two levels so no
    window spans the whole stream: arrivals are cut into balanced buckets
    (:func:`arrival_buckets`), each bucket's maximum is carried forward over
    the list of buckets (one row per bucket), and a window inside each bucket
    adds the arrivals earlier in that bucket. NULL when nothing arrived
    earlier.
    """
    tagged = arrival_buckets(events, broker_time, buckets)
    per_bucket = tagged.groupBy("_bucket").agg(F.max(event_time).alias("_bmax"))
    carried = per_bucket.select(
        "_bucket",
        F.max("_bmax").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.greatest(F.col("_before"), F.max(event_time).over(within))
    # ``carried`` has one row per arrival bucket, at most ``buckets`` rows by
    # construction, so it is broadcast without counting it (a count would
    # cost another pass over the messages).
    return (tagged.join(F.broadcast(carried), "_bucket")
            .withColumn("behind", earlier - F.col(event_time))
            .drop("_bucket", "_before", "_t"))


def on_time(events: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Events at most ``lateness`` seconds behind the highest event time of earlier arrivals."""
    with_b = with_lateness(events)
    return with_b.where(F.col("behind").isNull() | (F.col("behind") <= lateness)).drop("behind")


def alarm_rows_with_time(messages: DataFrame) -> DataFrame:
    """The short columns of each alarm that lateness, windows and pairs read, plus the broker timestamp."""
    m = F.col("m")
    return alarm_events(messages).select(
        *POSITION, "timestamp", _s(m.ProcessKey, "").alias("process_key"),
        _num(m.Alarm.AlertTypeID, "int").alias("alert_type_id"), _num(m.Alarm.TimeStamp, "bigint").alias("event_time"))


def stored_alarm_rows(messages: DataFrame) -> DataFrame:
    """:func:`alarm_rows_with_time`, decoded once and kept in the shared checkpoint folder for jobs that read it several times."""
    checkpoint_root(messages.sparkSession)
    return alarm_rows_with_time(messages).checkpoint(eager=True)


def late_alarms(messages: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Alarms more than ``lateness`` seconds behind earlier arrivals, with how far behind."""
    return (with_lateness(stored_alarm_rows(messages))
            .where(F.col("behind") > lateness)
            .select(*POSITION, "process_key", "event_time", F.col("timestamp").alias("broker_time"),
                    F.col("behind").cast("bigint").alias("behind")))


# ------------------------------------------------------------------- windows

def first_per_window(events: DataFrame, key: str, size: str, slide: str | None = None,
                     payload: list[str] | None = None) -> DataFrame:
    """Per key and event-time window: the earliest event by (event_time, partition, offset) and the count."""
    ts = F.timestamp_seconds("event_time")
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    order = F.struct("event_time", "partition", "offset")
    carried = F.struct(*POSITION, *(payload or []))
    return (events.groupBy(key, win.alias("w"))
            .agg(F.min_by(carried, order).alias("_first"), F.count(F.lit(1)).alias("n")))


def alarm_first_per_sliding_window(messages: DataFrame, size: str = "20 seconds", slide: str = "5 seconds",
                                   lateness: int = LATENESS_SECONDS) -> DataFrame:
    """First on-time alarm and alarm count per vehicle and sliding event-time window."""
    alarms = on_time(stored_alarm_rows(messages), lateness)
    firsts = first_per_window(alarms, "process_key", size, slide)
    return firsts.select("process_key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.col("_first.partition").alias("first_partition"),
                         F.col("_first.offset").alias("first_offset"), F.col("n").alias("alarms"))


def gps_thinning(messages: DataFrame, size: str = "20 seconds") -> DataFrame:
    """First GPS point and point count per vehicle and tumbling event-time window."""
    points = parse_gps(messages)
    firsts = first_per_window(points, "process_key", size, None, ["lat", "lon", "speed"])
    return firsts.select("process_key", F.col("w.start").alias("window_start"),
                         F.col("_first.partition").alias("partition"), F.col("_first.offset").alias("offset"),
                         F.col("_first.lat").alias("lat"), F.col("_first.lon").alias("lon"),
                         F.col("_first.speed").alias("speed"), F.col("n").alias("points"))


def repeated_alarm_pairs(messages: DataFrame, type_id: int = 2, within: int = 20,
                         lateness: int = LATENESS_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Successive alarms of one type per vehicle less than ``within`` seconds apart.

    Alarms are ordered per vehicle by (event_time, partition, offset). The
    ordering window is partitioned by vehicle and hour of event time, so a
    busy vehicle is split over hours; the first alarm of each hour finds its
    predecessor among the per-(vehicle, hour) last alarms, a table of one row
    per vehicle-hour.
    """
    alarms = (on_time(stored_alarm_rows(messages), lateness)
              .where(F.col("alert_type_id") == type_id))
    alarms = alarms.withColumn("_day", F.floor(F.col("event_time") / bucket_seconds).cast("bigint"))
    order = ["event_time", "partition", "offset"]
    in_day = Window.partitionBy("process_key", "_day").orderBy(*order)
    point = F.struct(*order)
    with_prev = alarms.withColumn("_prev", F.lag(point).over(in_day))
    last_of_day = alarms.groupBy("process_key", "_day").agg(F.max(point).alias("_last"))
    carried = last_of_day.select(
        "process_key", "_day",
        F.lag("_last").over(Window.partitionBy("process_key").orderBy("_day")).alias("_carry"))
    joined = (with_prev.join(carried, ["process_key", "_day"], "left")
              .withColumn("_prev", F.coalesce("_prev", "_carry")))
    pairs = joined.where(F.col("_prev").isNotNull() & (F.col("event_time") - F.col("_prev.event_time") < within))
    return pairs.select("process_key", F.col("_prev.partition").alias("first_partition"),
                        F.col("_prev.offset").alias("first_offset"), F.col("_prev.event_time").alias("first_time"),
                        F.col("partition").alias("second_partition"), F.col("offset").alias("second_offset"),
                        F.col("event_time").alias("second_time"))


# ------------------------------------------------------------------- reports

def alarm_counts_by_hour_type(messages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Alarms and distinct vehicles per local event hour and alert type."""
    alarms = parse_alarms(messages)
    return (alarms.groupBy(local_hour(F.col("event_time"), zone).alias("event_hour"), "alert_type_id")
            .agg(F.count(F.lit(1)).alias("alarms"), F.count_distinct("process_key").alias("vehicles")))


def gps_daily_vehicle_summary(messages: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Points, first and last event time and top speed per vehicle and local day."""
    points = parse_gps(messages)
    day = local_hour(F.col("event_time"), zone, "yyyyMMdd").cast("int")
    return (points.groupBy("process_key", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("points"), F.min("event_time").alias("first_time"),
                 F.max("event_time").alias("last_time"), F.max("speed").alias("max_speed")))
