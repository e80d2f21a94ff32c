"""Vehicle positions over time: alarms put on the map, and GPS points cut into trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstone.operators import telemetry as T
from fieldstone.operators.running import with_running_max
from fieldstone.session import checkpoint_root

EARTH_RADIUS_KM = 6371.0
PAUSE_SECONDS = 1800
ORDER = ["event_time", "partition", "offset"]


def fill_alarm_positions(messages: DataFrame) -> DataFrame:
    """Every alarm with a position: its own if valid, else the vehicle's latest valid GPS point up to its time.

    ``age_s`` is the age of the position. Alarms without any earlier point keep
    NULLs. Only event times decide, not when messages arrived.
    """
    alarms = T.parse_alarms(messages).select(*ORDER, "process_key", "lat", "lon", F.col("gps_valid").alias("own"),
                                             F.lit(True).alias("alarm"))
    points = (T.parse_gps(messages).where(F.col("gps_valid") & F.col("process_key").isNotNull())
              .select(*ORDER, "process_key", "lat", "lon", F.lit(False).alias("own"), F.lit(False).alias("alarm")))
    checkpoint_root(messages.sparkSession)
    events = alarms.unionByName(points).checkpoint()  # messages are decoded once, the few columns read twice
    point = F.when(~F.col("alarm"), F.struct(*ORDER, "lat", "lon"))
    seen = with_running_max(events, ["process_key"], "event_time", ORDER, point, "point", peers=True).where("alarm")
    own, found = F.col("own"), F.col("point").isNotNull()
    return seen.select(
        "partition", "offset", "process_key", "event_time",
        F.when(own, F.col("lat")).otherwise(F.col("point.lat")).alias("lat"),
        F.when(own, F.col("lon")).otherwise(F.col("point.lon")).alias("lon"),
        F.when(own, F.lit("alarm")).when(found, F.lit("gps")).alias("position_from"),
        F.when(own, F.lit(0).cast("long")).otherwise(F.col("event_time") - F.col("point.event_time")).alias("age_s"))


def distance_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Great-circle distance between two points in degrees (haversine)."""
    lat_1, lon_1, lat_2, lon_2 = (F.radians(c.cast("double")) for c in (lat_1, lon_1, lat_2, lon_2))
    h = F.pow(F.sin((lat_2 - lat_1) / 2), 2) + F.cos(lat_1) * F.cos(lat_2) * F.pow(F.sin((lon_2 - lon_1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """Valid GPS points, one for each distinct message: its first delivery."""
    m = F.col("m")
    points = T.gps_points(messages).where(m.gpsValid)
    number = lambda c, kind: F.coalesce(c, F.lit(0).cast(kind))
    row = F.struct(number(m.time, "long").alias("event_time"), "partition", "offset", m.processKey.alias("process_key"),
                   number(m.lat, "float").alias("lat"), number(m.lon, "float").alias("lon"),
                   number(m.speed, "float").alias("speed"))
    return (points.groupBy(F.octet_length("value"), F.sha2("value", 256))
            .agg(F.min_by(row, F.struct("timestamp", "partition", "offset")).alias("p")).select("p.*"))


def vehicle_trips(messages: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Each vehicle's trips: runs of GPS points without a gap of more than ``pause`` seconds.

    Points without a vehicle key form a group of their own.
    """
    vehicle = ["_unnamed", "_vehicle"]
    checkpoint_root(messages.sparkSession)
    points = (first_deliveries(messages).withColumn("_unnamed", F.col("process_key").isNull())
              .withColumn("_vehicle", F.coalesce("process_key", F.lit(""))).checkpoint())
    linked = with_running_max(points, vehicle, "event_time", ORDER, F.struct(*ORDER, "lat", "lon"), "last", last=-1)
    starts = F.col("last").isNull() | (F.col("event_time") - F.col("last.event_time") > pause)
    step = F.when(~starts, distance_km(F.col("last.lat"), F.col("last.lon"), F.col("lat"), F.col("lon"))).otherwise(0.0)
    stepped = linked.withColumn("step", step).withColumn("starts", starts)
    trips = with_running_max(stepped, vehicle, "event_time", ORDER, F.when(F.col("starts"), F.col("event_time")), "start_time")
    return (trips.groupBy("process_key", "start_time")
            .agg(F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("points"), F.max("speed").alias("max_speed"),
                 F.sum("step").alias("distance_km")))


def trip_alarms(messages: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """The alarms that each vehicle raised during each of its trips: their number, number by type, and rate per 100 km.

    Trips of a vehicle never overlap, so an alarm can only belong to the latest
    trip that began by its time. Alarms are counted by type before they meet
    the trips' distances.
    """
    checkpoint_root(messages.sparkSession)
    trips = vehicle_trips(messages, pause).checkpoint()
    first = messages.join(T.dedup_messages(messages).select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_semi")
    named = F.col("process_key").isNotNull()
    raised = T.parse_alarms(first).where(named).dropDuplicates(["partition", "offset"]).select("process_key", "event_time", F.lit(1).alias("alarm"), "alert_type_id",
                                                       F.lit(None).cast("long").alias("ends"))
    begun = trips.where(named).select("process_key", F.col("start_time").alias("event_time"), F.lit(0).alias("alarm"),
                                      F.lit(None).cast("int").alias("alert_type_id"), F.col("end_time").alias("ends"))
    events = raised.unionByName(begun).checkpoint()
    trip = F.when(F.col("alarm") == 0, F.struct(F.col("event_time").alias("start_time"), "ends"))
    placed = with_running_max(events, ["process_key"], "event_time", ["event_time"], trip, "trip", peers=True)
    by_type = (placed.where((F.col("alarm") == 1) & (F.col("event_time") <= F.col("trip.ends")))
               .groupBy("process_key", F.col("trip.start_time").alias("start_time"), "alert_type_id").agg(F.count(F.lit(1)).alias("n")))
    counted = by_type.groupBy("process_key", "start_time").agg(
        F.sum("n").alias("alarms"), F.map_from_entries(F.collect_list(F.struct("alert_type_id", "n"))).alias("alarm_types"))
    alarms = F.coalesce("alarms", F.lit(0).cast("long"))
    return trips.join(counted, ["process_key", "start_time"], "left").select(
        "process_key", "start_time", "end_time", alarms.alias("alarms"),
        F.coalesce("alarm_types", F.create_map().cast("map<int,bigint>")).alias("alarm_types"),
        F.when(F.col("distance_km") >= 1, 100 * alarms / F.col("distance_km")).alias("per_100km"))
