"""The mall log topic on Kafka, read as a stream from the earliest offsets.

Only the message value is kept, as text, with its partition, offset and append
time; decoding is left to :mod:`loadstar.operators.mall_log`. The Kafka
connector package must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, group_id: str | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Stream ``topic`` as ``log_partition, log_offset, log_ts, log_key, value``."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return log_records(reader.load())


def log_records(messages: DataFrame) -> DataFrame:
    """Kafka message rows (``partition, offset, timestamp, key, value``) as log
    records; key and value bytes are read as UTF-8 text."""
    return messages.select(
        F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_ts"), F.col("key").cast("string").alias("log_key"),
        F.col("value").cast("string").alias("value"))
