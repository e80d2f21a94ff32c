"""Topic-to-archive streaming jobs.

Each micro-batch is written by ``foreachBatch`` into folders that carry the
batch id (``bucket=<hour>/batch=<id>``), with dynamic partition overwrite. A
batch replayed after a failure rewrites exactly its own folders, so the
archive holds every message once: the checkpoint gives the source positions,
the batch id makes the write idempotent. The bucketing time of a batch is
recorded under ``_batch_times`` on its first attempt and reused on a replay.

Next to the text archive, an index (Parquet) keeps each line with its
message position, and unusable messages go to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fieldstone.functions.times import format_in_zone
from fieldstone.operators import telemetry as T

HOUR_FOLDER = "yyyyMMddHH"
PARQUET_HOUR_FOLDER = "yyyy-MM-dd--HH"


def _batch_time(spark: SparkSession, root: str, batch_id: int):
    """Ingest time of a batch, fixed on its first attempt."""
    where = f"{root}/_batch_times/batch={batch_id}"
    try:
        return spark.read.parquet(where).first()["t"]
    except AnalysisException:
        spark.range(1).select(F.current_timestamp().alias("t")).write.mode("overwrite").parquet(where)
        return spark.read.parquet(where).first()["t"]


def _bucket(time_value, zone: str, pattern: str):
    """Folder name of a batch's bucketing time (an instant) in ``zone``."""
    return format_in_zone(F.lit(time_value.timestamp()), zone, pattern)


def _overwrite(df: DataFrame):
    return df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict, name: str | None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start()


def archive_alarms(messages: DataFrame, path: str, checkpoint: str, now: str, zone: str = T.LOCAL_ZONE,
                   bucket_by: str = "ingest", trigger: dict | None = None, max_records_per_file: int = 500_000):
    """Alarm topic -> 40-field lines appended to hourly folders ``<path>/archive/bucket=yyyyMMddHH``.

    ``bucket_by='ingest'`` buckets by the batch's ingest time, ``'event'`` by
    the alarm's own event hour. The default trigger checkpoints every 60 s;
    files roll at ``max_records_per_file`` lines or per trigger.
    """
    root = path.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        when = _batch_time(spark, root, batch_id)
        rows = T.flatten_alarms(batch, now, zone).withColumn("batch", F.lit(batch_id))
        bucket = F.col("event_hour") if bucket_by == "event" else _bucket(when, zone, HOUR_FOLDER)
        rows = rows.withColumn("bucket", bucket).persist()
        (_overwrite(rows.select("bucket", "batch", F.col("line").alias("value")))
         .option("maxRecordsPerFile", max_records_per_file).partitionBy("bucket", "batch").text(f"{root}/archive"))
        _overwrite(rows.select("partition", "offset", "event_hour", "line", "bucket", "batch")).partitionBy(
            "batch").parquet(f"{root}/index")
        _overwrite(T.quarantine(batch).where(F.col("topic") == T.ALARM_TOPIC).withColumn("batch", F.lit(batch_id))
                   ).partitionBy("batch").parquet(f"{root}/quarantine")
        rows.unpersist()

    alarms = messages.where(F.col("topic") == T.ALARM_TOPIC)
    return _start(alarms, handle, checkpoint, trigger or {"processingTime": "60 seconds"}, None)


def archive_gps(messages: DataFrame, path: str, checkpoint: str, now: str, zone: str = T.LOCAL_ZONE,
                trigger: dict | None = None, max_records_per_file: int = 500_000):
    """GPS topic -> 32-field lines appended to hourly folders of the ingest time."""
    root = path.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        when = _batch_time(spark, root, batch_id)
        rows = (T.flatten_gps(batch, now).withColumn("batch", F.lit(batch_id))
                .withColumn("bucket", _bucket(when, zone, HOUR_FOLDER)).persist())
        (_overwrite(rows.select("bucket", "batch", F.col("line").alias("value")))
         .option("maxRecordsPerFile", max_records_per_file).partitionBy("bucket", "batch").text(f"{root}/archive"))
        _overwrite(rows.select("partition", "offset", "line", "bucket", "batch")).partitionBy("batch").parquet(
            f"{root}/index")
        _overwrite(T.quarantine(batch).where(F.col("topic") == T.GPS_TOPIC).withColumn("batch", F.lit(batch_id))
                   ).partitionBy("batch").parquet(f"{root}/quarantine")
        rows.unpersist()

    points = messages.where(F.col("topic") == T.GPS_TOPIC)
    return _start(points, handle, checkpoint, trigger or {"processingTime": "60 seconds"}, None)


def archive_gps_parquet(messages: DataFrame, path: str, checkpoint: str, zone: str = T.LOCAL_ZONE,
                        trigger: dict | None = None):
    """Typed GPS rows as Parquet under ``<path>/archive/bucket=yyyy-MM-dd--HH`` of the ingest time."""
    root = path.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        when = _batch_time(spark, root, batch_id)
        rows = (T.parse_gps(batch).withColumn("bucket", _bucket(when, zone, PARQUET_HOUR_FOLDER))
                .withColumn("batch", F.lit(batch_id)))
        _overwrite(rows).partitionBy("bucket", "batch").parquet(f"{root}/archive")
        _overwrite(T.quarantine(batch).where(F.col("topic") == T.GPS_TOPIC).withColumn("batch", F.lit(batch_id))
                   ).partitionBy("batch").parquet(f"{root}/quarantine")

    points = messages.where(F.col("topic") == T.GPS_TOPIC)
    return _start(points, handle, checkpoint, trigger or {"processingTime": "60 seconds"}, None)


def read_archive_text(spark: SparkSession, path: str) -> DataFrame:
    """The archived lines with their hour folder."""
    return spark.read.text(f"{path.rstrip('/')}/archive").drop("batch")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The archived lines with their message positions (the archive's index)."""
    return spark.read.parquet(f"{path.rstrip('/')}/index").drop("batch")


def read_parquet_archive(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a Parquet archive with their hour folder."""
    return spark.read.parquet(f"{path.rstrip('/')}/archive").drop("batch")
