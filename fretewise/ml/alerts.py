"""Late-delivery forests for orders still on their way, and how well such forests would have done.

Unlike the model of the star schema, these use the carriers' own codes, so a
new carrier shifts no other, and learn from reported deliveries only.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.config import MODEL_TARGET
from fretewise.ml import delay_model
from fretewise.ml.delay_model import score
from fretewise.plans.etl import input_fingerprint, pipeline
from fretewise.session import dataset_folder

FEATURES = ("id_transportadora", "regiao_destino", "dia_semana_faturamento", "volume_fila_estoque")
#: Tells the forest that there are two classes, even where the training rows have only one.
TWO_CLASSES = {"ml_attr": {"type": "nominal", "vals": ["0", "1"]}}
FITS_AT_ONCE = 4


def fit_forest(delivered: DataFrame) -> PipelineModel:
    """A forest of the usual settings, fitted on all rows of ``delivered``."""
    label = F.col(MODEL_TARGET).cast("double").alias("_label", metadata=TWO_CLASSES)
    return delay_model.fit_forest(delivered.select(*FEATURES, label), FEATURES)


def save_alert_model(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Fit on every order with a reported delivery and save the forest under ``folder``.

    The late orders by route that it learned from are written last, so their
    table is whole only beside a whole model.
    """
    delivered = pipeline(spark, data_dir).reconciled.where(F.col("imputado") == 0)
    if delivered.isEmpty():
        raise ValueError("no order has a reported delivery, so there is nothing to learn from")
    fit_forest(delivered).write().overwrite().save(f"{folder}/forest")
    delivered.groupBy("id_transportadora", "regiao_destino").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col(MODEL_TARGET) == 1).alias("late")
    ).write.mode("overwrite").parquet(f"{folder}/learned_from")


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` has a whole model."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/learned_from/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def open_order_alerts(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Orders without any carrier report, with the saved forest's probability that they will be late.

    ``model_dir`` is a folder that :func:`save_alert_model` wrote; nothing is
    fitted then.  By default it is the one of these tables in their present
    state, which the first run fits and later runs only load.
    """
    if model_dir is None:
        version = hashlib.sha1(repr(input_fingerprint(spark, data_dir)).encode()).hexdigest()[:12]
        model_dir = dataset_folder(spark, data_dir, f"alert_model/{version}")
        if not is_saved(spark, model_dir):
            save_alert_model(spark, data_dir, model_dir)
    unreported = pipeline(spark, data_dir).reconciled.where(F.col("cod_pedido_entrega").isNull())
    scored = score(PipelineModel.load(f"{model_dir}/forest"), unreported)
    return scored.select("src_seq", "id_pedido_oms", "id_cliente", "id_transportadora", "regiao_destino", "dt_compra",
                         F.col("p_late").alias("risk"), (F.col("p_late") > 0.5).cast("int").alias("alert"))


def judged_quarter(delivered: DataFrame, start: dt.date) -> DataFrame:
    """One row: a forest fitted on what was delivered before ``start``, judged on the orders of the quarter from then."""
    end = F.add_months(F.lit(start), 3)
    known = delivered.where((F.col("dt_compra") < F.lit(start)) & (F.col("dt_entrega_efetiva") < F.lit(start)))
    predicted = score(fit_forest(known), delivered.where((F.col("dt_compra") >= F.lit(start)) & (F.col("dt_compra") < end)))
    late, called = F.col(MODEL_TARGET) == 1, F.col("prediction") == 1
    counts = predicted.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(late).alias("test_late"), F.count_if(called).alias("called"),
                           F.count_if(late & called).alias("hits"), F.count_if(late == called).alias("right"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    return counts.select(
        F.lit(start.year).alias("year"), F.lit((start.month + 2) // 3).alias("quarter"), F.lit(known.count()).cast("long").alias("train_rows"),
        "test_rows", "test_late", ratio(F.col("right"), F.col("test_rows")).alias("accuracy"),
        ratio(F.col("hits"), F.col("called")).alias("late_precision"), ratio(F.col("hits"), F.col("test_late")).alias("late_recall"),
        ratio(2 * F.col("hits"), F.col("called") + F.col("test_late")).alias("late_f1"))


BACKTEST_COLUMNS = ("year int, quarter int, train_rows bigint, test_rows bigint, test_late bigint, accuracy double, "
                    "late_precision double, late_recall double, late_f1 double")


def delay_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quarter, how a forest fitted on the deliveries known before it would have done on its orders.

    Quarters without orders, or without any delivery before them, have no row.
    Some forests are fitted at the same time, as one alone leaves most of a cluster idle.
    """
    p = pipeline(spark, data_dir)
    delivered = p.reconciled.where((F.col("imputado") == 0) & F.col("dt_compra").isNotNull()).select(
        *FEATURES, "dt_compra", "dt_entrega_efetiva", MODEL_TARGET)
    known_from = F.greatest("dt_compra", "dt_entrega_efetiva")
    starts = delivered.groupBy(F.trunc("dt_compra", "quarter").alias("start")).agg(F.min(known_from).alias("known")).orderBy("start").collect()
    judged, first_known = [], None
    for row in starts:
        if first_known is not None and first_known < row.start:
            judged.append(row.start)
        first_known = min(filter(None, (first_known, row.known)))
    if not judged:
        return spark.createDataFrame([], BACKTEST_COLUMNS)

    def all_quarters() -> DataFrame:
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            return reduce(DataFrame.union, pool.map(lambda start: judged_quarter(delivered, start), judged))

    return p.stage_once("backtest", all_quarters)
