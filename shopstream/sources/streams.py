"""Streaming readers for the same inputs the batch jobs read.

In production the app logs and order messages arrive on Kafka topics; the
captured change log and the warehouse table arrive as files.  Every reader
returns a streaming DataFrame with the same columns as the batch table, so
the batch operators apply unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files dropped into ``path`` (one micro-batch per new file set)."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def kafka_position(partition: Column, offset: Column) -> Column:
    """One position for a message of a topic; offsets alone repeat across partitions."""
    return F.shiftleft(partition.cast("long"), 48).bitwiseOR(offset)


def kafka_posts(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """App-log posts from a Kafka topic as (post_id, received_at, body).

    The delivery position is made of the partition (upper 16 bits) and the
    offset in it, and the broker timestamp is the receive time.  Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        kafka_position(F.col("partition"), F.col("offset")).alias("post_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("body"),
    )


def kafka_topic_records(
    spark: SparkSession, bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest"
) -> DataFrame:
    """Order and order-line messages from Kafka in the topic_records shape."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )
