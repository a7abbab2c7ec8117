"""Dashboard reports: total cards, hourly comparison and nested search responses.

Each report is a small DataFrame built from aggregates of the typed inputs.
One-row pieces are combined through scalar subqueries or unions, never
through cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.text import share_text
from shopstream.functions.times import as_date, previous_day, received_between
from shopstream.operators.activity import first_days, first_startups, hour_frame
from shopstream.operators.logs import non_empty
from shopstream.operators.sales import (
    AGE_BANDS,
    GENDER_OPTIONS,
    hit_summary,
    keyword_hits,
    terms_facet,
    top_hits,
    typed_hit_columns,
)

HOURLY_IDS = ("dau", "order_amount")

# Card ids and the names the dashboard shows for them.
TOTAL_CARDS = [("dau", "新增日活"), ("new_mid", "新增用户"), ("order_amount", "新增交易额度")]

GENDER_TITLE = "男女比例数据分析"
AGE_TITLE = "年龄分布"


def report_totals(
    starts: DataFrame, orders: DataFrame, day: str, device_first_days: DataFrame | None = None
) -> DataFrame:
    """Three cards for ``day``: active accounts, new devices and order amount.

    ``device_first_days`` (mid, first_day), when given, replaces the scan of
    all startups ever received.
    """
    d = as_date(day)
    names = dict(TOTAL_CARDS)
    on_day = starts.where(received_between(F.col("received_at"), d, d))
    dau = on_day.agg(F.count_distinct(F.when(non_empty(F.col("uid")), F.col("uid"))).alias("v")).select(
        F.lit("dau").alias("id"), F.lit(names["dau"]).alias("name"), F.col("v").cast("decimal(18,2)").alias("value")
    )
    firsts = device_first_days if device_first_days is not None else first_days(starts, "mid")
    new_mid = (
        firsts.agg(F.count_if(F.col("first_day") == F.lit(d)).alias("v"))
        .select(
            F.lit("new_mid").alias("id"),
            F.lit(names["new_mid"]).alias("name"),
            F.col("v").cast("decimal(18,2)").alias("value"),
        )
    )
    amount = (
        orders.where(F.col("create_date") == F.lit(d))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).alias("v"))
        .select(
            F.lit("order_amount").alias("id"),
            F.lit(names["order_amount"]).alias("name"),
            F.col("v").cast("decimal(18,2)").alias("value"),
        )
    )
    return dau.unionByName(new_mid).unionByName(amount)


def check_hourly_id(series_id: str) -> None:
    if series_id not in HOURLY_IDS:
        raise ValueError(f"unknown hourly series id {series_id!r}; expected one of {HOURLY_IDS}")


def hourly_values(starts: DataFrame, orders: DataFrame, series_id: str, day: str) -> DataFrame:
    """Per hour with activity on ``day`` or the day before: hour, today, yesterday (NULL if none)."""
    check_hourly_id(series_id)
    today = as_date(day)
    yesterday = previous_day(day)
    if series_id == "dau":
        two_days = starts.where(received_between(F.col("received_at"), yesterday, today))
        first = first_startups(two_days)
        per = first.groupBy(F.col("first_hour").alias("hour")).agg(
            F.sum(F.when(F.col("log_date") == F.lit(today), 1)).alias("today"),
            F.sum(F.when(F.col("log_date") == F.lit(yesterday), 1)).alias("yesterday"),
        )
    else:
        two_days = orders.where(F.col("create_date").isin(today, yesterday))
        per = two_days.groupBy(F.col("create_hour").alias("hour")).agg(
            F.sum(F.when(F.col("create_date") == F.lit(today), F.col("total_amount"))).alias("today"),
            F.sum(F.when(F.col("create_date") == F.lit(yesterday), F.col("total_amount"))).alias("yesterday"),
        )
    return per.select(
        "hour",
        F.col("today").cast("decimal(18,2)").alias("today"),
        F.col("yesterday").cast("decimal(18,2)").alias("yesterday"),
    )


def hourly_dense(spark: SparkSession, hourly: DataFrame) -> DataFrame:
    """The hourly comparison filled to all 24 hours, 0 where there was no activity."""
    hours = hour_frame(spark).withColumnRenamed("log_hour", "hour")
    # At most 24 rows on the right side.
    filled = hours.join(F.broadcast(hourly), "hour", "left")
    zero = F.lit(0).cast("decimal(18,2)")
    return filled.select(
        "hour",
        F.coalesce(F.col("today"), zero).alias("today"),
        F.coalesce(F.col("yesterday"), zero).alias("yesterday"),
    )


def sale_detail_response(spark: SparkSession, rows: DataFrame, keyword: str, page: int, size: int) -> DataFrame:
    """One nested row: total hits, gender and age pie options, and one page of hits.

    Total, gender and age counts come from one pass over the hits; the page
    is a distributed top-k.
    """
    summary = hit_summary(keyword_hits(rows, keyword)).select(
        F.struct(*[F.col(c) for c in ["total", *[f"g_{g}" for g, _ in GENDER_OPTIONS], *[f"b{i}" for i in range(len(AGE_BANDS))]]])
    ).scalar()
    page_rows = top_hits(rows, keyword, page, size).select("rank", *typed_hit_columns())
    detail = page_rows.select(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rank").alias("k"), F.struct(*typed_hit_columns()).alias("v")))),
            lambda x: x["v"],
        )
    ).scalar()
    # Subqueries are projected first; the option arrays below only read columns.
    base = spark.range(1).select(summary.alias("s"), detail.alias("detail"))
    s = F.col("s")
    total = s["total"]
    gender_opts = F.array(
        *[F.struct(F.lit(name).alias("name"), share_text(s[f"g_{g}"], total).alias("value")) for g, name in GENDER_OPTIONS]
    )
    bands = F.array(
        *[
            F.struct(F.lit(n).alias("name"), share_text(s[f"b{i}"], total).alias("value"), s[f"b{i}"].alias("n"))
            for i, n in enumerate(AGE_BANDS)
        ]
    )
    age_opts = F.transform(
        F.filter(bands, lambda o: o["n"] > 0), lambda o: F.struct(o["name"].alias("name"), o["value"].alias("value"))
    )
    stats = F.array(
        F.struct(F.lit(GENDER_TITLE).alias("title"), gender_opts.alias("options")),
        F.struct(F.lit(AGE_TITLE).alias("title"), age_opts.alias("options")),
    )
    return base.select(total.cast("int").alias("total"), stats.alias("stats"), "detail")


def sale_search_response(
    spark: SparkSession, rows: DataFrame, keyword: str, page: int, size: int, field: str, agg_size: int
) -> DataFrame:
    """One nested row: total hits, one relevance-ordered page, and one facet."""
    hits = keyword_hits(rows, keyword)
    total = hits.select(F.count("*").cast("long")).scalar()
    page_rows = top_hits(rows, keyword, page, size)
    page_arr = page_rows.select(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.col("rank").alias("k"),
                        F.struct("rank", "user_id", "sku_id", "sku_name").alias("v"),
                    )
                )
            ),
            lambda x: x["v"],
        )
    ).scalar()
    facet_rows = terms_facet(hits, field, agg_size)
    facet_arr = facet_rows.select(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rank").alias("k"), F.struct("value", "count").alias("v")))),
            lambda x: x["v"],
        )
    ).scalar()
    return spark.range(1).select(total.alias("total"), page_arr.alias("page"), facet_arr.alias("facet"))
