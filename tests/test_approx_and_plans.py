"""Approximate aggregates against exact answers, and plan properties of the main jobs."""

import math

from compare import duckdb_rows
from fretewise.plans import checks, etl, expected_sql as sql, reports


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    slack = max(1, math.floor(tol * n))
    window = values[max(0, exact - 1 - slack): min(n, exact + slack)]
    return got in window


def test_lead_time_quantiles_within_one_percent_of_rank(spark, sf01):
    _, rows = duckdb_rows(sf01, sql.STAR_SCHEMA_CTES + """
        SELECT razao_social, regiao_nome, list(lead_time_dias) FROM base
        WHERE razao_social IS NOT NULL AND regiao_nome IS NOT NULL AND lead_time_dias IS NOT NULL GROUP BY 1, 2""")
    exact = {(r[0], r[1]): r[2] for r in rows}
    got = reports.approx_lead_time_quantiles(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.razao_social, r.regiao_nome)]
        assert r.orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.95, r.p95)):
            assert _rank_ok(values, q, v)


def test_median_transit_within_one_percent_of_rank(spark, sf01):
    _, rows = duckdb_rows(sf01, sql.STAR_SCHEMA_CTES + """
        SELECT id_transportadora, list(lead_time_dias) FROM rec
        WHERE imputado = 0 AND lead_time_dias IS NOT NULL GROUP BY 1""")
    exact = dict(rows)
    for r in reports.median_transit_by_carrier(spark, sf01).collect():
        assert r.orders == len(exact[r.id_transportadora]) and _rank_ok(exact[r.id_transportadora], 0.5, r.median_days)


def test_distinct_customers_within_five_percent(spark, sf01):
    _, rows = duckdb_rows(sf01, sql.STAR_SCHEMA_CTES + """
        SELECT regiao_destino, month(dt_compra), count(*), count(DISTINCT id_cliente) FROM rec
        WHERE dt_compra IS NOT NULL GROUP BY 1, 2""")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    got = reports.approx_distinct_customers_by_region(spark, sf01).collect()
    assert len(got) == len(exact)
    for r in got:
        orders, customers = exact[(r.regiao_destino, r.month)]
        assert r.orders == orders and abs(r.customers - customers) <= 0.05 * customers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_main_jobs_run_without_python_evaluation(spark, sf001):
    jobs = [etl.reconciled_orders, etl.tms_latest_report_per_order, reports.headline_kpis,
            reports.kpi_slices_carrier_region, checks.customer_address_history, checks.feed_quality_checks]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_test_record_filter_reaches_the_scan(spark, sf001):
    plan = etl.pipeline(spark, sf001).reconciled_lazy()._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [Not(EqualNullSafe(id_pedido_oms,PED-TESTE))" in plan


def test_reconciling_reads_the_sales_feed_once(spark, sf001):
    plan = etl.pipeline(spark, sf001).reconciled_lazy()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ingested_at#") and plan.count("Relation [") == 2


def test_orders_without_a_key_match_no_report(spark):
    orders = spark.createDataFrame([(7, None), (8, "7"), (9, "PED-1")], "src_seq long, id_pedido_oms string").selectExpr(
        "*", "date'2024-01-01' AS dt_compra", "timestamp'2024-01-02' AS ingested_at")
    reports = spark.createDataFrame([("7", "A"), ("9", "B")], "cod_pedido_entrega string, razao_social string").selectExpr(
        "*", "date'2024-01-03' AS dt_entrega_efetiva", "'2024-01-03' AS delivered_text", "1.0 AS vlr_custo_frete_real")
    found = {r.src_seq: r.razao_social for r in etl.reconcile(orders, reports).collect()}
    assert found == {7: None, 8: "A", 9: None}


def test_larger_feeds_are_cut_into_more_tasks(spark, sf001, monkeypatch):
    names = ("spark.sql.shuffle.partitions", "spark.sql.files.minPartitionNum")
    before = [spark.conf.get(name, None) for name in names]
    monkeypatch.setattr(etl, "FEED_BYTES_PER_TASK", 1000)
    run, seen = etl.DeliveryPipeline(spark, sf001), []
    run.stage_once("settings", lambda: seen.extend(int(spark.conf.get(name)) for name in names) or spark.range(1))
    assert run.tasks > 40 and seen == [run.tasks] * 2
    assert [spark.conf.get(name, None) for name in names] == before
