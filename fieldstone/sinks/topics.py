"""Message-topic sinks.

These use Spark's Kafka data source, which must be on the classpath
(``spark-sql-kafka``); this library does not bundle it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_topic(df: DataFrame, brokers: str, topic: str) -> None:
    """Publish the ``value`` column as keyless messages, waiting for all replicas."""
    (df.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers)
     .option("kafka.acks", "all")
     .option("topic", topic)
     .save())


def write_topic_stream(df: DataFrame, brokers: str, topic: str, checkpoint: str):
    """Streaming variant of :func:`write_topic`; returns the started query."""
    return (df.select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("kafka.acks", "all")
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
