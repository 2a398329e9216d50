"""SQL statements (DuckDB dialect) of what each job returns, where SQL can state it.

They run over views named after the stored tables (``order_feed``, ``feed_headers``,
``warehouse_orders``, ``load_history``) and serve as independent checks of the Spark jobs.
Jobs that decide batch by batch (loading with refusals), write streams or estimate have none.
"""

from __future__ import annotations

from dabba.operators import cleaning_sql, profiling_sql, quality_sql, recommend_sql
from dabba.plans import extract_sql, reports_sql, warehouse_sql
from dabba.sources import feed_sql


def all_specs() -> dict[str, str]:
    return {
        "scan_feed": feed_sql.SCAN_FEED_SQL,
        "latest_batch_scan": feed_sql.LATEST_BATCH_SCAN_SQL,
        "schema_check": quality_sql.SCHEMA_CHECK_SQL,
        "route_records": quality_sql.ROUTE_RECORDS_SQL,
        "quarantine_reasons": quality_sql.QUARANTINE_REASONS_SQL,
        "quarantine_summary": quality_sql.QUARANTINE_SUMMARY_SQL,
        "ingest_batches": quality_sql.INGEST_BATCHES_SQL,
        "stream_dirty_rate": quality_sql.STREAM_DIRTY_RATE_SQL,
        "dedup_orders": cleaning_sql.DEDUP_ORDERS_SQL,
        "standardise_text": cleaning_sql.STANDARDISE_TEXT_SQL,
        "mask_pii": cleaning_sql.MASK_PII_SQL,
        "derive_time_features": cleaning_sql.DERIVE_TIME_FEATURES_SQL,
        "price_bucket": cleaning_sql.PRICE_BUCKET_SQL,
        "impute_rating": cleaning_sql.IMPUTE_RATING_SQL,
        "transform_batches": cleaning_sql.TRANSFORM_BATCHES_SQL,
        "duplicate_deliveries": profiling_sql.DUPLICATE_DELIVERIES_SQL,
        "late_arrivals": profiling_sql.LATE_ARRIVALS_SQL,
        "feed_null_profile": profiling_sql.FEED_NULL_PROFILE_SQL,
        "city_spelling_variants": profiling_sql.CITY_SPELLING_VARIANTS_SQL,
        "restaurant_name_variants": profiling_sql.RESTAURANT_NAME_VARIANTS_SQL,
        "repeat_customers": profiling_sql.REPEAT_CUSTOMERS_SQL,
        "status_changes": profiling_sql.STATUS_CHANGES_SQL,
        "load_history_summary": profiling_sql.LOAD_HISTORY_SUMMARY_SQL,
        "top_restaurants": reports_sql.TOP_RESTAURANTS_SQL,
        "status_distribution": reports_sql.STATUS_DISTRIBUTION_SQL,
        "peak_hours": reports_sql.PEAK_HOURS_SQL,
        "weekend_vs_weekday": reports_sql.WEEKEND_VS_WEEKDAY_SQL,
        "price_bucket_volume": reports_sql.PRICE_BUCKET_VOLUME_SQL,
        "cancellation_rate": reports_sql.CANCELLATION_RATE_SQL,
        "city_revenue": reports_sql.CITY_REVENUE_SQL,
        "load_audit": reports_sql.LOAD_AUDIT_SQL,
        "daily_report": reports_sql.DAILY_REPORT_SQL,
        "report_suite": reports_sql.REPORT_SUITE_SQL,
        "restaurant_recommendations": recommend_sql.RESTAURANT_RECOMMENDATIONS_SQL,
        "anonymous_extract": extract_sql.ANONYMOUS_EXTRACT_SQL,
        "key_conflicts": warehouse_sql.KEY_CONFLICTS_SQL,
        "replay_skip_load": warehouse_sql.REPLAY_SKIP_LOAD_SQL,
        "upsert_orders": warehouse_sql.UPSERT_ORDERS_SQL,
        "partitioned_layout": warehouse_sql.PARTITIONED_LAYOUT_SQL,
        "revenue_rollup": warehouse_sql.REVENUE_ROLLUP_SQL,
    }
