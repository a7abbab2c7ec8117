"""shopstream: storefront activity and order analytics on Spark.

Batch and streaming jobs over app-log posts, captured database changes,
order-topic messages and the daily sale-detail table, written with the
DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
