"""Prediction jobs over a folder of feed tables.

The forest is fitted once per input and session and shared by every job
that needs it (training report, predictions, metrics, risk scores).  The
split is written to the shared checkpoint folder before fitting, so the
training and scoring stages read one fixed table, and the fitted model is
saved beside the published star schema for later scoring.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fretewise.config import FEATURE_LABELS, MODEL_FEATURES, MODEL_TARGET
from fretewise.functions.columns import decode_labels
from fretewise.ml.delay_model import (
    DelayModel,
    accuracy_of,
    confusion_of,
    feature_vectors,
    fit_delay_model,
    importances_of,
    order_risks,
    report_of,
    risk_scores,
    score,
    stratified_split,
    tree_shapes,
)
from fretewise.operators.joins import lookup
from fretewise.plans.dashboard import payload_of, write_json_document
from fretewise.plans.etl import pipeline
from fretewise.plans.reports import check_targets, kpi_values_of
from fretewise.session import dataset_folder
from fretewise.sources.feeds import read_table

REGION_FEATURE = "regiao_pedido"

def delay_model(spark: SparkSession, data_dir: str, with_region: bool = False) -> DelayModel:
    """The fitted late-delivery forest for the tables of ``data_dir``.

    Fitted once per input version and application: the model is kept with
    the pipeline that materialised its facts, and saved for later scoring.
    """
    p = pipeline(spark, data_dir)
    with p.lock:
        if with_region not in p.models:
            p.models[with_region] = _fit(spark, data_dir, p, with_region)
        return p.models[with_region]


def _fit(spark: SparkSession, data_dir: str, p, with_region: bool) -> DelayModel:
    features = MODEL_FEATURES + ((REGION_FEATURE,) if with_region else ())
    name = "delay_model_region" if with_region else "delay_model"
    needed = ["sk_pedido", "id_pedido_oms", *MODEL_FEATURES, REGION_FEATURE, MODEL_TARGET]
    split = p.stage_once("split", lambda: stratified_split(p.fact_detail.select(*needed)).drop("id_pedido_oms"))
    model = fit_delay_model(split, features)
    folder = dataset_folder(spark, data_dir, name)
    model.model.write().overwrite().save(f"{folder}/forest")
    p.carriers.select("id_transportadora", "sk_transportadora").write.mode("overwrite").parquet(f"{folder}/carriers")
    model.predictions = p.stage_once(f"{name}_predictions", lambda: model.predictions)
    return model


def delay_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input per fact: carrier key, billing weekday and queue as doubles, and the late label."""
    return feature_vectors(pipeline(spark, data_dir).facts)


def stratified_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 70/30 class-preserving split of the facts, repeatable by seed."""
    facts = pipeline(spark, data_dir).facts
    return stratified_split(facts).select("sk_pedido", "flg_atraso", "split")


def split_summary_of(split: DataFrame, label: str = MODEL_TARGET) -> DataFrame:
    late = F.col(label) == 1
    agg = split.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("split") == "train").alias("tr"), F.count_if(F.col("split") == "test").alias("te"),
        F.count_if((F.col("split") == "train") & late).alias("trl"), F.count_if((F.col("split") == "test") & late).alias("tel"),
    )
    return agg.selectExpr(
        "stack(2, 'train', tr, try_divide(tr, n), try_divide(trl, tr), 'test', te, try_divide(te, n), try_divide(tel, te))"
        " AS (split, rows, share, late_rate)"
    ).select("split", F.col("rows").cast("long"), F.col("share").cast("double"), F.col("late_rate").cast("double"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and late rate of the train and test sets."""
    facts = pipeline(spark, data_dir).facts
    return split_summary_of(stratified_split(facts))


def train_delay_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forest on the training rows; one row per tree (index, nodes, depth)."""
    return tree_shapes(spark, delay_model(spark, data_dir))


def predict_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class and late probability of every held-out fact."""
    return delay_model(spark, data_dir).predictions


def delay_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out facts predicted correctly."""
    return accuracy_of(delay_model(spark, data_dir).predictions)


def delay_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual by predicted class counts of the held-out facts."""
    return confusion_of(delay_model(spark, data_dir).predictions)


def delay_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and means."""
    return report_of(confusion_of(delay_model(spark, data_dir).predictions))


def delay_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each model feature, most important first."""
    return importances_of(spark, delay_model(spark, data_dir))


def _summary(spark: SparkSession, model: DelayModel) -> DataFrame:
    counts = split_summary_of(model.split)
    sizes = counts.groupBy().pivot("split", ["train", "test"]).agg(F.first("rows"))
    acc = accuracy_of(model.predictions).select("accuracy")
    report = report_of(confusion_of(model.predictions)).where(F.col("row_name") == "1").select(F.col("f1").alias("late_f1"))
    top = importances_of(spark, model).where(F.col("position") == 1).select(
        F.col("feature").alias("top_feature"), F.col("importance").alias("top_weight")
    )
    parts = [sizes.select(F.col("train").alias("train_rows"), F.col("test").alias("test_rows")), acc, report, top]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    names = ["train_rows", "test_rows", "accuracy", "late_f1", "top_feature", "top_weight"]
    folded = stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return folded.select(
        F.lit(model.trees).cast("int").alias("trees"), F.lit(len(model.features)).cast("int").alias("features"),
        F.lit(model.label).alias("target"), *names,
    )


def delay_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: trees, features, target, split sizes, accuracy and the strongest feature."""
    return _summary(spark, delay_model(spark, data_dir)).drop("late_f1")


def delay_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole prediction job: split, fit, score the held-out facts and report the evaluation."""
    return _summary(spark, delay_model(spark, data_dir)).select(
        "trees", "features", "target", "train_rows", "test_rows", "accuracy",
        F.coalesce(F.col("late_f1"), F.lit(0.0)).alias("late_f1"), "top_feature", "top_weight",
    )


def delay_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late probability of every fact, ranked riskiest first."""
    p, model = pipeline(spark, data_dir), delay_model(spark, data_dir)
    return risk_scores(model, p.facts, stage=lambda risks: p.stage_once("order_risks", lambda: risks))


def top_risk_orders(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k facts most likely to breach the SLA; only these k are ranked."""
    risks = order_risks(delay_model(spark, data_dir).model, pipeline(spark, data_dir).facts)
    order = [F.desc_nulls_last("risk"), F.col("sk_pedido")]
    top = risks.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def late_f1_of(model: DelayModel) -> float | None:
    """F1 of the late class on the held-out facts."""
    row = report_of(confusion_of(model.predictions)).where(F.col("row_name") == "1").select("f1").first()
    return row and row.f1


def goal_check_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI goals, the late-class F1 being that of the forest with the order's region."""
    f1 = late_f1_of(delay_model(spark, data_dir, with_region=True))
    return check_targets(kpi_values_of(pipeline(spark, data_dir).facts, f1), read_table(spark, data_dir, "kpi_goals"))


def dashboard_with_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard document with F1 and labelled feature weights of the forest with the order's region.

    Written as JSON to ``document`` under ``out_dir``, next to the check of the
    business goals with the same F1 (``kpi_target_check``).
    """
    p, model = pipeline(spark, data_dir), delay_model(spark, data_dir, with_region=True)
    out_dir = (out_dir or dataset_folder(spark, data_dir, "dashboard_with_model")).rstrip("/")
    f1 = late_f1_of(model)
    weights = importances_of(spark, model).withColumn("feature", decode_labels("feature", FEATURE_LABELS))
    payload = p.stage_once("dashboard_with_model", lambda: payload_of(p.facts, p.base, None if f1 is None else round(f1, 2), weights))
    write_json_document(payload, f"{out_dir}/document")
    goal_check_with_model(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/kpi_target_check")
    return payload


def score_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Late probability of every order of ``data_dir`` by a forest saved earlier.

    ``model_dir`` is the folder that training wrote, by default the one of
    the same tables (trained first if need be).  Carriers get the keys they
    had in training, so a carrier that is new since then shifts no other;
    it has key 0 itself.
    """
    if model_dir is None:
        delay_model(spark, data_dir)
        model_dir = dataset_folder(spark, data_dir, "delay_model")
    orders = pipeline(spark, data_dir).fact_detail.drop("sk_transportadora")
    keyed = lookup(orders, spark.read.parquet(f"{model_dir}/carriers"), "id_transportadora", ["sk_transportadora"])
    scored = order_risks(PipelineModel.load(f"{model_dir}/forest"), keyed.fillna(0, ["sk_transportadora"]))
    return scored.select("sk_pedido", "id_pedido_oms", "risk")


def delay_risk_by_carrier_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted risk per carrier code and the order's own destination region."""
    model = delay_model(spark, data_dir)
    scored = score(model.model, pipeline(spark, data_dir).fact_detail)
    return scored.groupBy("id_transportadora", F.col("regiao_pedido").alias("regiao_destino")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("flg_atraso") == 1).alias("actual_late"),
        F.avg("p_late").alias("mean_risk"),
    )


def delay_model_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest with the order's own region as a fourth feature, on the same held-out split."""
    model = delay_model(spark, data_dir, with_region=True)
    report = report_of(confusion_of(model.predictions)).where(F.col("row_name") == "1")
    sizes = split_summary_of(model.split).groupBy().pivot("split", ["train", "test"]).agg(F.first("rows"))
    acc = accuracy_of(model.predictions)
    parts = [
        sizes.select(F.col("train").alias("train_rows"), F.col("test").alias("test_rows")),
        acc.select("accuracy"),
        report.select(F.col("precision").alias("late_precision"), F.col("recall").alias("late_recall"),
                      F.col("f1").alias("late_f1")),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    names = ["train_rows", "test_rows", "accuracy", "late_precision", "late_recall", "late_f1"]
    return stacked.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
