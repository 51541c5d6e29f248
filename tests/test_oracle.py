"""Every job with an SQL statement of its result, compared with DuckDB on the smallest tables and the odd copy."""

import pytest

from compare import assert_same_rows
from fretewise.ml import jobs as ml
from fretewise.plans import checks, etl, expected_sql as sql, incremental, reports, routes
from fretewise.sources import feeds
from fretewise.streaming import jobs as streams

CASES = [
    (etl.star_schema_etl, sql.STAR_SCHEMA_FACT_SQL),
    (checks.etl_audit, sql.ETL_AUDIT_SQL),
    (feeds.feed_ingest_oms, sql.FEED_INGEST_OMS_SQL),
    (feeds.feed_ingest_tms, sql.FEED_INGEST_TMS_SQL),
    (checks.feed_quality_checks, sql.FEED_QUALITY_CHECKS_SQL),
    (etl.reconciled_orders, sql.RECONCILED_ORDERS_SQL),
    (etl.tms_latest_report_per_order, sql.TMS_LATEST_REPORT_PER_ORDER_SQL),
    (etl.oms_without_test_records, sql.OMS_WITHOUT_TEST_RECORDS_SQL),
    (checks.orders_missing_delivery_date, sql.ORDERS_MISSING_DELIVERY_DATE_SQL),
    (reports.order_delivery_metrics, sql.ORDER_DELIVERY_METRICS_SQL),
    (checks.state_region_check, sql.STATE_REGION_CHECK_SQL),
    (checks.order_key_format_check, sql.ORDER_KEY_FORMAT_CHECK_SQL),
    (reports.late_order_list, sql.LATE_ORDER_LIST_SQL),
    (etl.customer_dimension_query, sql.CUSTOMER_DIMENSION_SQL),
    (etl.carrier_dimension_query, sql.CARRIER_DIMENSION_SQL),
    (etl.reporting_base, sql.REPORTING_BASE_SQL),
    (checks.seeded_order_shuffle, sql.SEEDED_ORDER_SHUFFLE_SQL),
    (reports.headline_kpis, sql.HEADLINE_KPIS_SQL),
    (reports.delivery_status_counts, sql.DELIVERY_STATUS_COUNTS_SQL),
    (reports.late_orders_by_carrier, sql.LATE_ORDERS_BY_CARRIER_SQL),
    (reports.monthly_breach_rate, sql.MONTHLY_BREACH_RATE_SQL),
    (reports.monthly_breach_rate_by_year, sql.MONTHLY_BREACH_RATE_BY_YEAR_SQL),
    (reports.lead_time_matrix, sql.LEAD_TIME_MATRIX_SQL),
    (reports.lead_time_matrix_dense, sql.LEAD_TIME_MATRIX_DENSE_SQL),
    (reports.carrier_region_breach_hotspots, sql.CARRIER_REGION_BREACH_HOTSPOTS_SQL),
    (reports.daily_queue_by_carrier, sql.DAILY_QUEUE_BY_CARRIER_SQL),
    (reports.freight_gap_by_carrier, sql.FREIGHT_GAP_BY_CARRIER_SQL),
    (reports.kpi_slices_carrier_region, sql.KPI_SLICES_CARRIER_REGION_SQL),
    (reports.kpi_target_check, sql.KPI_TARGET_CHECK_SQL),
    (reports.carrier_scorecard, sql.CARRIER_SCORECARD_SQL),
    (reports.carrier_scorecard_by_name, sql.CARRIER_SCORECARD_BY_NAME_SQL),
    (reports.carrier_sla_trend_weekly, sql.CARRIER_SLA_TREND_WEEKLY_SQL),
    (reports.region_route_matrix, sql.REGION_ROUTE_MATRIX_SQL),
    (reports.carrier_cost_trend_monthly, sql.CARRIER_COST_TREND_MONTHLY_SQL),
    (reports.late_report_share_by_day, sql.LATE_REPORT_SHARE_BY_DAY_SQL),
    (reports.monthly_breach_restatement, sql.MONTHLY_BREACH_RESTATEMENT_SQL),
    (reports.customer_late_streaks, sql.CUSTOMER_LATE_STREAKS_SQL),
    (routes.lead_time_drivers, sql.LEAD_TIME_DRIVERS_SQL),
    (routes.route_action_plan, sql.ROUTE_ACTION_PLAN_SQL),
    (reports.customer_region_mismatch, sql.CUSTOMER_REGION_MISMATCH_SQL),
    (reports.weekday_breach_profile, sql.WEEKDAY_BREACH_PROFILE_SQL),
    (reports.late_class_distribution, sql.LATE_CLASS_DISTRIBUTION_SQL),
    (reports.queue_band_breach_rate, sql.QUEUE_BAND_BREACH_RATE_SQL),
    (reports.imputation_impact, sql.IMPUTATION_IMPACT_SQL),
    (ml.delay_feature_vectors, sql.DELAY_FEATURE_VECTORS_SQL),
    (ml.stratified_train_test_split, sql.STRATIFIED_TRAIN_TEST_SPLIT_SQL),
    (ml.split_summary, sql.SPLIT_SUMMARY_SQL),
    (checks.inject_null_purchase_dates, sql.INJECT_NULL_PURCHASE_DATES_SQL),
    (checks.orphan_delivery_reports, sql.ORPHAN_DELIVERY_REPORTS_SQL),
    (checks.conflicting_delivery_reports, sql.CONFLICTING_DELIVERY_REPORTS_SQL),
    (checks.customer_address_history, sql.CUSTOMER_ADDRESS_HISTORY_SQL),
    (checks.carrier_name_variants, sql.CARRIER_NAME_VARIANTS_SQL),
    (checks.report_arrival_latency, sql.REPORT_ARRIVAL_LATENCY_SQL),
    (checks.repeated_order_rows, sql.REPEATED_ORDER_ROWS_SQL),
    (incremental.order_state_upsert, sql.ORDER_STATE_UPSERT_SQL),
    (streams.streaming_latest_report, sql.TMS_LATEST_REPORT_PER_ORDER_SQL),
    (streams.stream_report_counts_hourly, sql.STREAM_REPORT_COUNTS_HOURLY_SQL),
    (streams.stream_late_report_quarantine, sql.STREAM_LATE_REPORT_QUARANTINE_SQL),
    (streams.stream_daily_breach_rate, sql.STREAM_DAILY_BREACH_RATE_SQL),
    (streams.stream_unreported_orders, sql.STREAM_UNREPORTED_ORDERS_SQL),
]


@pytest.mark.parametrize("job, statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_smallest_tables(spark, sf001, job, statement):
    assert_same_rows(job(spark, sf001), sf001, statement)


ODD_CASES = [c for c in CASES if c[0] in (
    etl.star_schema_etl, checks.etl_audit, feeds.feed_ingest_oms, feeds.feed_ingest_tms, checks.feed_quality_checks,
    etl.reconciled_orders, etl.tms_latest_report_per_order, etl.customer_dimension_query, etl.reporting_base,
    reports.headline_kpis, reports.lead_time_matrix_dense, reports.kpi_slices_carrier_region,
    checks.customer_address_history, checks.repeated_order_rows, checks.order_key_format_check,
    reports.monthly_breach_restatement, reports.customer_late_streaks, reports.carrier_cost_trend_monthly, reports.late_report_share_by_day,
    routes.lead_time_drivers, routes.route_action_plan,
    checks.conflicting_delivery_reports, checks.state_region_check, ml.stratified_train_test_split,
)]


@pytest.mark.parametrize("job, statement", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, statement):
    assert_same_rows(job(spark, odd), odd, statement)


def test_star_schema_through_the_hot_key_path(spark, sf001, monkeypatch):
    """Force dimension lookups past the broadcast limit so the hot customer is split out."""
    from fretewise.operators import joins

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    pipeline = etl.DeliveryPipeline(spark, sf001)
    orders = pipeline.reconciled
    assert joins.hot_keys(orders, "id_cliente", joins.HOT_SHARE, 1)
    assert_same_rows(pipeline.facts, sf001, sql.STAR_SCHEMA_FACT_SQL)
    assert_same_rows(pipeline.base, sf001, sql.REPORTING_BASE_SQL)
