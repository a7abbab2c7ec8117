"""Every named job, for the command-line runner."""

from __future__ import annotations

from shopstream.plans import activity, alerts, changes, logs, orders, reports, sales

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (logs, ["parse_startup_logs", "parse_event_logs", "log_rejects", "log_intake"]),
        (
            activity,
            [
                "dau_total",
                "dau_by_hour",
                "dau_daily_series",
                "dau_hour_map",
                "new_devices",
                "new_accounts",
                "activity_cards",
                "hourly_active_cumulative",
                "dau_unseen_users",
                "dau_first_arrival",
                "dau_job",
                "account_retention_job",
                "app_session_job",
                "coupon_conversion_job",
                "approx_dau_daily",
                "approx_hourly_actives",
            ],
        ),
        (
            alerts,
            [
                "alert_device_windows",
                "alert_windows",
                "coupon_alert_job",
                "alert_arrival_time_windows",
                "coupon_abuse_accounts_job",
                "alert_revision_job",
            ],
        ),
        (
            changes,
            [
                "cdc_row_entries",
                "change_log_rows",
                "camel_case_names",
                "change_capture_job",
                "cdc_route_orders",
                "user_dimension_job",
                "orders_current_from_changes",
                "order_ingest_from_changes",
                "change_to_revenue",
                "sale_daily_rollup_job",
                "sale_lines_with_users",
                "order_buyer_history_job",
                "order_reconciliation_job",
            ],
        ),
        (
            orders,
            [
                "order_ingest_job",
                "order_rejects",
                "order_amount_total",
                "order_amount_by_hour",
                "order_amount_daily_series",
                "order_hour_map",
                "order_ingest_stream_lateness",
                "sales_by_province",
                "order_line_join_job",
            ],
        ),
        (reports, ["report_totals", "report_hourly", "report_hourly_dense", "dashboard_store_job", "quarantine_report_job"]),
        (
            sales,
            [
                "sale_detail_export_job",
                "sku_name_tokens",
                "sale_keyword_match",
                "sale_hit_count",
                "sale_relevance_rank",
                "sale_page",
                "sale_search_deep_pages",
                "sale_terms_facet",
                "sale_gender_share",
                "sale_age_share",
                "sale_search",
                "report_sale_detail",
                "sale_index_search_job",
                "realtime_sale_detail_job",
                "related_skus_job",
            ],
        ),
    ]
    for name in names
}
