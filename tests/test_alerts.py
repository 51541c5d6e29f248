"""Alerts for open orders by a saved forest, and the quarterly test of such forests."""

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from fretewise.ml import alerts
from fretewise.plans.expected_sql import STAR_SCHEMA_CTES
from fretewise.plans.etl import pipeline


def test_open_orders_are_scored_by_the_saved_model_without_fitting(spark, sf001, scratch_dir, monkeypatch):
    alerts.save_alert_model(spark, sf001, scratch_dir)
    monkeypatch.setattr(alerts, "fit_forest", lambda rows: pytest.fail("scoring must not fit"))
    rows = alerts.open_order_alerts(spark, sf001, scratch_dir)
    found = {r.src_seq: r for r in rows.collect()}
    expected = duckdb_rows(sf001, STAR_SCHEMA_CTES + "SELECT src_seq FROM rec WHERE cod_pedido_entrega IS NULL")[1]
    assert sorted(found) == sorted(r[0] for r in expected) and found
    assert all(0 <= r.risk <= 1 and r.alert == int(r.risk > 0.5) for r in found.values())
    assert {r.src_seq: r.risk for r in alerts.open_order_alerts(spark, sf001, scratch_dir).collect()} == {k: r.risk for k, r in found.items()}
    route = ["id_transportadora", "regiao_destino"]
    learned = spark.read.parquet(f"{scratch_dir}/learned_from").where("orders >= 30")
    near = rows.groupBy(*route).agg(F.avg("risk").alias("risk"), F.count("*").alias("n")).where("n >= 30").join(learned, route)
    assert near.where(F.abs(F.col("risk") - F.col("late") / F.col("orders")) > 0.2).isEmpty()


def test_each_quarter_is_judged_by_what_was_delivered_before_it(spark, sf001):
    found = sorted(alerts.delay_model_backtest(spark, sf001).collect())
    counts = duckdb_rows(sf001, STAR_SCHEMA_CTES + """
      , known AS (SELECT *, date_trunc('quarter', dt_compra) AS start FROM rec WHERE imputado = 0 AND dt_compra IS NOT NULL)
      SELECT year(q.start), quarter(q.start), (SELECT count(*) FROM known k WHERE k.dt_compra < q.start AND k.dt_entrega_efetiva < q.start) AS n,
             count(*), count(*) FILTER (WHERE flg_atraso = 1)
      FROM known q GROUP BY q.start HAVING n > 0 ORDER BY q.start""")[1]
    assert [tuple(r)[:5] for r in found] == counts and len(counts) > 1
    for r in found:
        assert all(0 <= x <= 1 for x in (r.accuracy, r.late_precision, r.late_recall, r.late_f1))
        assert abs(r.late_recall * r.test_late - round(r.late_recall * r.test_late)) < 1e-9
        both = r.late_precision + r.late_recall
        assert abs(r.late_f1 - (2 * r.late_precision * r.late_recall / both if both else 0)) < 1e-12


def test_a_forest_that_saw_one_class_gives_risk_zero(spark, sf001):
    on_time = pipeline(spark, sf001).reconciled.where("flg_atraso = 0").limit(50)
    risks = alerts.score(alerts.fit_forest(on_time), on_time).select("p_late").distinct().collect()
    assert [r.p_late for r in risks] == [0.0]
