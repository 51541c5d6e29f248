"""Model split, metrics and forest invariants."""

import hashlib

from pyspark.sql import functions as F

from fretewise.ml import jobs as ml
from fretewise.ml.delay_model import class_quotas, confusion_of, fit_forest, report_of, score, stratified_split, weighted_rows
from fretewise.plans import etl


def test_class_quotas_are_exact_and_give_spare_rows_to_the_lower_label():
    assert class_quotas({0: 13065, 1: 1905}) == {0: 3920, 1: 571}
    assert class_quotas({0: 13065, 1: 1906}) == {0: 3920, 1: 572}
    assert sum(class_quotas({0: 7, 1: 3}).values()) == 3


def test_split_takes_the_first_hashes_of_each_class_and_moves_no_row(spark):
    rows = [(i, f"PED-{i % 900:05}", None if i % 50 == 0 else int(i % 7 == 0)) for i in range(1000)]
    facts = spark.createDataFrame(rows, "sk_pedido long, id_pedido_oms string, flg_atraso int")
    split = stratified_split(facts)
    first = set()
    for label in (0, 1):
        ranked = sorted((hashlib.md5(f"42:{key}".encode()).hexdigest(), i) for i, key, late in rows if late == label)
        quota = class_quotas({c: sum(r[2] == c for r in rows) for c in (0, 1)})[label]
        first |= {i for _, i in ranked[:quota]}
    assert {r.sk_pedido for r in split.where("split = 'test'").collect()} == first and split.count() == 1000
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()


def _predictions(spark, pairs):
    return spark.createDataFrame([(float(a), float(p)) for a, p in pairs], "label double, prediction double")


def test_report_from_known_confusion_counts(spark):
    pairs = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    rep = {r.row_name: r for r in report_of(confusion_of(_predictions(spark, pairs))).collect()}
    assert round(rep["1"].precision, 6) == 0.666667 and rep["1"].recall == 0.5 and round(rep["1"].f1, 6) == 0.571429
    assert round(rep["0"].precision, 6) == 0.714286 and round(rep["0"].f1, 6) == 0.769231 and rep["0"].support == 6
    assert round(rep["macro avg"].f1, 6) == 0.67033 and round(rep["weighted avg"].precision, 6) == 0.695238
    assert rep["accuracy"].f1 == 0.7 and rep["accuracy"].precision is None and rep["accuracy"].support == 10


def test_all_zero_predictions_give_zero_late_metrics(spark):
    rep = {r.row_name: r for r in report_of(confusion_of(_predictions(spark, [(0, 0), (1, 0), (1, 0)]))).collect()}
    assert (rep["1"].precision, rep["1"].recall, rep["1"].f1) == (0.0, 0.0, 0.0)
    cells = {r.cell: r["count"] for r in confusion_of(_predictions(spark, [(0, 0)])).collect()}
    assert cells == {"TN": 1, "FP": 0, "FN": 0, "TP": 0}


def test_alike_rows_are_joined_and_keep_their_weight(spark):
    rows = spark.range(3000).selectExpr("id % 3 AS a", "if(id % 3 = 2, null, id % 2) AS b", "double(id % 3 = 1) AS _label")
    rows = rows.union(spark.createDataFrame([(7, 7, 1.0)], rows.schema))
    joined = weighted_rows(rows, ["a", "b"], parts=4)
    assert joined.count() == 5 * 4 + 1
    found = {(r.a, r.b, r._label): r.w for r in joined.groupBy("a", "b", "_label").agg(F.sum("_weight").alias("w")).collect()}
    assert found == {(0, 0, 0): 500, (0, 1, 0): 500, (1, 0, 1): 500, (1, 1, 1): 500, (2, None, 0): 1000, (7, 7, 1): 1}
    scored = score(fit_forest(rows.where("b IS NOT NULL"), ["a", "b"], trees=5, max_depth=5), rows)
    assert scored.count() == 3001 and scored.where("a < 2 AND prediction != _label").isEmpty()


def test_forest_invariants(spark, sf001):
    trees = ml.train_delay_forest(spark, sf001).collect()
    assert len(trees) == 100 and all(1 <= t.depth <= 30 and t.node_count % 2 == 1 for t in trees)
    imp = ml.delay_feature_importances(spark, sf001).collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9 and [r.position for r in imp] == [1, 2, 3]
    split = ml.stratified_train_test_split(spark, sf001)
    preds = ml.predict_late_orders(spark, sf001)
    assert preds.count() == split.where("split = 'test'").count()
    assert preds.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0
    assert preds.where((F.col("prediction") == 1) & (F.col("p_late") < 0.5)).count() == 0
    cm = ml.delay_confusion_matrix(spark, sf001).collect()
    assert sum(r["count"] for r in cm) == preds.count()
    acc = ml.delay_model_accuracy(spark, sf001).first()
    share0 = preds.where("label = 0").count() / preds.count()
    assert acc.accuracy >= share0 - 0.03
    risk = ml.delay_risk_scores(spark, sf001)
    n = risk.count()
    assert sorted(r["rank"] for r in risk.select("rank").collect()) == list(range(1, n + 1))
    by_carrier = ml.delay_risk_by_carrier_region(spark, sf001).groupBy("id_transportadora").agg(
        (F.sum(F.col("mean_risk") * F.col("orders")) / F.sum("orders")).alias("r")).orderBy(F.desc("r")).first()
    assert by_carrier.id_transportadora == 2
    top = ml.top_risk_orders(spark, sf001).collect()
    assert len(top) == min(100, n) and min(r.risk for r in top) >= risk.where("rank > 100").agg(F.max("risk")).first()[0]


def test_region_feature_reaches_the_business_goal(spark, sf001):
    row = ml.delay_model_with_region(spark, sf001).first()
    assert row.late_f1 >= 0.80


def test_saved_model_scores_as_the_fitted_one(spark, sf001):
    fitted = {r.sk_pedido: r.risk for r in ml.delay_risk_scores(spark, sf001).collect()}
    loaded = {r.sk_pedido: r.risk for r in ml.score_with_saved_model(spark, sf001).collect()}
    assert loaded == fitted


def test_ranking_reads_stored_risks(spark, sf001):
    assert "UDF" not in ml.delay_risk_scores(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()


def test_top_orders_are_the_head_of_the_full_ranking(spark, sf001):
    ranked = ml.delay_risk_scores(spark, sf001)
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, ranked.count() + 1))
    head = {tuple(r) for r in ranked.where("rank <= 100").collect()}
    assert {tuple(r) for r in ml.top_risk_orders(spark, sf001).select(ranked.columns).collect()} == head


def test_model_figures_reach_goals_and_dashboard(spark, sf001):
    goals = {r.kpi: r for r in ml.goal_check_with_model(spark, sf001).collect()}
    assert goals["late_class_f1"].value is not None and goals["late_class_f1"].met is not None
    document = ml.dashboard_with_model(spark, sf001).first()
    assert document.kpis.f1Score == round(goals["late_class_f1"].value, 2)
    values = [f.value for f in document.features]
    assert {f.label for f in document.features} == {"Transportadora", "Regiao destino", "Fila estoque", "Dia faturamento"}
    assert values == sorted(values, reverse=True) and 98 <= sum(values) <= 102


def test_etl_run_stores_its_audit(spark, sf001, tmp_path):
    etl.star_schema_etl(spark, sf001, str(tmp_path))
    stored = {r.metric: r.value for r in spark.read.parquet(f"{tmp_path}/etl_audit").collect()}
    assert stored["facts"] == spark.read.parquet(f"{tmp_path}/fato_pedidos").count()
