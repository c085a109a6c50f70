"""Compare each deterministic query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from orderloom.queries import (
    analysis,
    analysis_sql,
    audits,
    audits_sql,
    catalog,
    catalog_sql,
    live,
    live_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    upkeep,
    upkeep_sql,
)
from tests.helpers import assert_matches_sql

REFERENCE_SQL = {
    reports.hourly_sales_report: reports_sql.MORNING_REPORT_FROM_CSV,
    reports.topic_to_hourly_report: reports_sql.EVENING_REPORT_FROM_TOPIC,
    reports.hourly_report_from_totals: reports_sql.EVENING_REPORT_FROM_TOPIC,
    reports.hourly_report_in_database: reports_sql.EVENING_REPORT,
    reports.screen_database_timestamps: reports_sql.UNPARSEABLE_ITEMS,
    reports.hourly_report_scheduled_runs: reports_sql.REPORT_PER_RUN,
    reports.hourly_report_errors: reports_sql.REPORTED_AGAINST_ACTUAL,
    reports.latest_order_items: reports_sql.ITEMS_OF_PREVIOUS_HOUR,
    reports.category_revenue: reports_sql.CATEGORY_REVENUE,
    reports.hourly_sales_pivot: reports_sql.REPORT_FOR_EVERY_HOUR,
    reports.order_items_with_products: reports_sql.ITEM_DETAILS,
    reports.previous_hour_report: reports_sql.REPORTED_CLOCK_HOURS,
    reports.backfill_hourly_sales: reports_sql.ALL_CLOCK_HOURS,
    reports.catch_up_missed_hours: reports_sql.MISSED_CLOCK_HOURS,
    reports.upsert_late_hourly_revenue: reports_sql.MERGED_HOURLY_REVENUE,
    reports.restate_report_after_repairs: reports_sql.RESTATED_HOURS,
    upkeep.normalize_order_timestamps: upkeep_sql.TIMESTAMP_REPAIRS,
    upkeep.extract_new_order_items: upkeep_sql.EXTRACTED_ITEMS,
    upkeep.archive_order_items_by_date: upkeep_sql.ARCHIVE_SUMMARY,
    upkeep.recover_lost_order_items: upkeep_sql.MISSING_ITEMS,
    catalog.load_product_catalog: catalog_sql.LOADED_PRODUCTS,
    catalog.export_product_catalog: catalog_sql.UNCHANGED_PRODUCTS,
    catalog.infer_product_csv_types: catalog_sql.INFERRED_COLUMN_TYPES,
    catalog.product_csv_rejects: catalog_sql.REJECTED_RECORDS,
    catalog.catalog_refresh_diff: catalog_sql.REFRESH_DIFFERENCES,
    catalog.upsert_product_catalog: catalog_sql.KEYED_CATALOG,
    catalog.product_version_history: catalog_sql.PRODUCT_VERSIONS,
    catalog.category_revenue_as_sold: catalog_sql.REVENUE_AS_SOLD,
    catalog.audit_charged_prices: catalog_sql.MISPRICED_SALES,
    catalog.fill_missing_prices: catalog_sql.IMPUTED_UNPRICED_ITEMS,
    catalog.price_change_impact: catalog_sql.PRICE_CHANGE_IMPACT,
    catalog.product_launch_cohorts: catalog_sql.LAUNCH_COHORTS,
    audits.message_schema_drift: audits_sql.FIELDS_PER_DAY,
    audits.topic_offset_gaps: audits_sql.OFFSET_GAPS,
    audits.message_arrival_delays: audits_sql.ARRIVAL_DELAYS,
    audits.allowed_lateness_costs: audits_sql.LATENESS_COSTS,
    audits.reconcile_topic_with_table: audits_sql.DAILY_RECONCILIATION,
    audits.order_items_quality_checks: audits_sql.FAILED_CHECKS,
    audits.repeated_order_items: audits_sql.DUPLICATE_SALES,
    audits.unknown_product_sales: audits_sql.UNLISTED_SALES,
    audits.report_revenue_leakage: audits_sql.ITEM_OUTCOMES,
    audits.sales_outages: audits_sql.OUTAGES,
    audits.duplicate_product_ids: audits_sql.DUPLICATE_LISTINGS,
    audits.suggest_category_labels: audits_sql.LABEL_SUGGESTIONS,
    analysis.revenue_rollup: analysis_sql.REVENUE_ROLLUP,
    analysis.category_daily_trend: analysis_sql.DAILY_TREND,
    analysis.weekday_hour_profile: analysis_sql.WEEKLY_PROFILE,
    analysis.price_volume_variance: analysis_sql.REVENUE_BRIDGE,
    analysis.hourly_revenue_anomalies: analysis_sql.ANOMALOUS_HOURS,
    analysis.top_products_by_category: analysis_sql.WEEKLY_TOP_PRODUCTS,
    analysis.product_abc_classes: analysis_sql.ABC_CLASSES,
    analysis.dormant_products: analysis_sql.IDLE_PRODUCTS,
    analysis.product_peak_demand: analysis_sql.PEAK_DEMAND,
    live.stream_hourly_category_revenue: live_sql.HOURLY_REVENUE,
    live.stream_closed_hour_report: live_sql.CLOSED_HOURS,
    live.stream_product_totals: live_sql.PRODUCT_TOTALS,
    live.stream_trending_products: live_sql.TRENDING_PRODUCTS,
    live.stream_selling_bursts: live_sql.SALES_SESSIONS,
    live.stream_price_changes: live_sql.PRICE_CHANGES,
    live.stream_flag_resent_messages: live_sql.RESENT_MESSAGES,
    live.stream_topic_health: live_sql.PARTITION_HEALTH,
    models.smooth_category_revenue: models_sql.SMOOTHED_REVENUE,
    models.fit_hourly_demand_baseline: models_sql.DEMAND_BASELINE,
    models.clip_price_outliers: models_sql.SIGMA_CLIPPED_PRICES,
    models.category_price_elasticity: models_sql.PRICE_ELASTICITY,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample, awkward, empty):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    cases = {
        "sample": (spark, sample.folder),
        "awkward_without_broadcasts": (no_broadcast_session, awkward.folder),
        "empty": (spark, empty.folder),
    }

    def compare(query, case: str) -> None:
        session, data_dir = cases[case]
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    # A session's first stream starts the callback server, so concurrent streams would race to do it.
    ensure_callback_server_started(spark.sparkContext._gateway)
    tests = (item for item in request.session.items if item.module is request.module)
    selected_params = [
        (test.callspec.params["query"], test.callspec.params["case"]) for test in tests
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {params: pool.submit(compare, *params) for params in selected_params}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("case", ["sample", "awkward_without_broadcasts", "empty"])
def test_query_matches_reference_sql(comparisons, query, case):
    comparisons[query, case].result()
