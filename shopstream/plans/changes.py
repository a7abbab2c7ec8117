"""Change-capture jobs over the captured database change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import money
from shopstream.functions.times import is_local_datetime, local_date
from shopstream.operators import changes, order_history, orders
from shopstream.operators.warehouse import sale_daily_rollup
from shopstream.sources.day_tables import written_once
from shopstream.sources.tables import change_entries, skus, topic_records


def cdc_row_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change entries carrying row data, with their row counts."""
    return changes.cdc_row_entries(change_entries(spark, tables_dir))


def change_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per changed row with its table, change type and column map."""
    return changes.change_log_rows(change_entries(spark, tables_dir))


def camel_case_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column name in the change log with the lowerCamel key it is published under."""
    return changes.camel_case_names(change_entries(spark, tables_dir))


def change_capture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed rows routed to the order, order-line and user topics as camelCase JSON."""
    return changes.routed_changes(change_entries(spark, tables_dir), changes.CHANGE_ROUTES)


def cdc_route_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted orders routed to the order topic (the one-rule handler)."""
    routed = changes.routed_changes(change_entries(spark, tables_dir), changes.ORDER_INSERT_ROUTES)
    return routed.select("sequence", "row_index", "value")


def user_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row of each user; the latest insert or update wins."""
    return changes.current_users(change_entries(spark, tables_dir))


def orders_current_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current order table merged from inserts, updates and deletes."""
    return changes.current_orders(change_entries(spark, tables_dir))


def _valid_inserted_orders(spark: SparkSession, tables_dir: str, fields: list[str]) -> DataFrame:
    rows = changes.inserted_orders(change_entries(spark, tables_dir), fields)
    rows = rows.where(is_local_datetime(F.col("create_time")))
    return changes.latest_by_id(rows, fields)


def order_ingest_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order inserts from the change log as masked, dated order rows keyed by id."""
    latest = _valid_inserted_orders(spark, tables_dir, changes.ORDER_INFO_FIELDS)
    prepared = orders.prepare_orders(latest.drop("sequence"))
    return prepared.select(
        "id",
        "province_id",
        "consignee",
        "consignee_tel",
        "order_status",
        "user_id",
        "total_amount",
        "delivery_address",
        "create_time",
        "create_date",
        "create_hour",
    )


def change_to_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order count and revenue straight from captured order inserts."""
    fields = ["id", "total_amount", "create_time"]
    rows = changes.inserted_orders(change_entries(spark, tables_dir), fields)
    # A row without a valid creation time never replaces an order.
    latest = changes.latest_by_id(rows.where(is_local_datetime(F.col("create_time"))), fields)
    per_day = latest.groupBy(local_date(F.col("create_time")).alias("create_date")).agg(
        F.count("*").alias("orders"),
        F.sum(F.coalesce(money(F.col("total_amount")), F.lit(0).cast("decimal(18,2)")))
        .cast("decimal(18,2)")
        .alias("order_amount"),
    )
    return per_day


def sale_daily_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sale-detail rows built from captured orders, lines, users and skus."""
    return sale_daily_rollup(change_entries(spark, tables_dir), skus(spark, tables_dir))


def sale_lines_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined order lines enriched with the buyer's current gender and level."""
    o, line = orders.order_lines_and_orders(topic_records(spark, tables_dir))
    pairs = orders.join_lines_to_orders(o, line)
    users = changes.current_users(change_entries(spark, tables_dir)).select(
        F.col("user_id").alias("uid_key"), F.col("gender").alias("user_gender"), "user_level"
    )
    joined = pairs.join(users, pairs["user_id"] == users["uid_key"], "left")
    return joined.select("order_id", "line_id", "user_id", "sku_id", "user_gender", "user_level")


def order_buyer_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its buyer's level and gender as they were when it was placed, from a stored table of user versions."""
    entries = change_entries(spark, tables_dir)
    versions = written_once(order_history.user_versions(entries), "user-versions")
    return order_history.orders_with_buyers(entries, versions)


def order_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's amount against the sums of its lines and of its payments."""
    return order_history.order_reconciliation(change_entries(spark, tables_dir))
