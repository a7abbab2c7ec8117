"""Batch readers for the input tables.

Every table lives as Parquet under one folder (``<tables_dir>/<name>.parquet``).
Readers return lazy DataFrames: filters and projections applied later reach the
Parquet scan (``PushedFilters`` / ``ReadSchema``).

Input tables may repeat rows (a re-delivered post, a replayed change entry);
the key that identifies copies is listed in ``COPY_KEYS``.  Callers drop copies
after filtering and projecting, so the de-duplication shuffle moves as few
bytes as possible, and skip it entirely where the result cannot change
(distinct counts, minima, set unions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_POSTS = "log_posts"
LOG_DELIVERIES = "log_deliveries"
CHANGE_ENTRIES = "change_entries"
TOPIC_RECORDS = "topic_records"
ORDER_MESSAGES = "order_messages"
SALE_DETAIL_DAILY = "sale_detail_daily"
SKUS = "skus"
PROVINCES = "provinces"

# Columns that identify exact copies of a row in each input table.
COPY_KEYS = {
    LOG_POSTS: ["post_id"],
    LOG_DELIVERIES: ["post_id"],
    CHANGE_ENTRIES: ["sequence"],
    TOPIC_RECORDS: ["topic", "kafka_partition", "msg_offset"],
    ORDER_MESSAGES: ["message_id"],
    SALE_DETAIL_DAILY: ["dt", "user_id", "sku_id"],
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table under a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table as a lazy DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_if_few_splits(df: DataFrame) -> DataFrame:
    """Spread rows over every core when the scan yields far fewer splits than cores.

    JSON parsing is the main per-row cost.  A large table arrives in many more
    splits than cores and is left alone; a table stored as a few unsplittable
    files (at most a quarter as many splits as cores) would otherwise be
    parsed by a few tasks, so its raw rows are redistributed (round robin)
    before any parsing.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without a local context (Spark Connect) plan the scan remotely.
        return df
    if splits * 4 <= cores:
        return df.repartition(cores)
    return df


def drop_copies(df: DataFrame, table: str) -> DataFrame:
    """Keep one row per copy key of ``table``.

    Rows equal in the copy key are identical, so ``distinct()`` over the
    projected columns gives the same rows; it plans as a hash aggregate
    instead of a sort-based one.  Map columns cannot be grouped on, so a
    projection holding one falls back to de-duplicating by the key.
    """
    if any(f.dataType.typeName() == "map" for f in df.schema.fields):
        return df.dropDuplicates(COPY_KEYS[table])
    return df.distinct()


def log_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App-log posts: post_id, received_at, body."""
    return spread_if_few_splits(read_table(spark, tables_dir, LOG_POSTS))


def log_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each post reached the log topic: post_id, delivered_at."""
    return read_table(spark, tables_dir, LOG_DELIVERIES)


def change_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured database change log, one row per log entry."""
    return spread_if_few_splits(read_table(spark, tables_dir, CHANGE_ENTRIES))


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages captured from the order and order-line topics."""
    return spread_if_few_splits(read_table(spark, tables_dir, TOPIC_RECORDS))


def order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order states on a topic that is read late and out of order."""
    return read_table(spark, tables_dir, ORDER_MESSAGES)


def sale_detail_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse day table of sale detail, all columns as stored."""
    return read_table(spark, tables_dir, SALE_DETAIL_DAILY)


def skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension."""
    return read_table(spark, tables_dir, SKUS)


def provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery regions."""
    return read_table(spark, tables_dir, PROVINCES)
