"""Late-delivery classifier: stratified split, random forest, scoring and evaluation.

The split is exact and repeatable: class sizes come from one small
aggregate, and the test rows of a class are its first by a seeded MD5, up to
a last one that is found by counting, so no step depends on partitioning or
gathers a class into one task.  The forest is MLlib's,
trained on the training rows only; metrics are aggregates over the scored
held-out rows.

Orders have few different features, so rows that are alike are joined before
fitting, with weights, and each set of features is scored once.  The time of
both then follows the number of different features, not of orders.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.config import MAX_BINS, MAX_DEPTH, MODEL_FEATURES, MODEL_TARGET, SEED, TEST_SHARE, TREES
from fretewise.functions.columns import seeded_md5
from fretewise.operators.joins import fits_broadcast
from fretewise.operators.keys import default_buckets, hex_bucket, range_bucket, surrogate_key

#: Rows that are alike are joined into so many parts of equal weight, so that each tree still draws its own sample of them.
PARTS = 8
#: Ranges of hashes that the split counts; only one of them is ranked for each class.
SPLIT_RANGES = 4096


def feature_vectors(facts: DataFrame, features=MODEL_FEATURES, label: str = MODEL_TARGET) -> DataFrame:
    """Model input rows: the features as plain unscaled doubles, in order, and the label."""
    return facts.select(
        "sk_pedido",
        F.array(*[F.col(f).cast("double") for f in features]).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def class_quotas(counts: dict, test_share: float = TEST_SHARE) -> dict:
    """Test rows per class: floor of each class's share, the rest by largest remainder (ties to the lower label).

    The total is ceil(test_share x N), computed on exact fractions.
    """
    share = Fraction(str(test_share))
    total = sum(counts.values())
    target = math.ceil(share * total)
    exact = {c: share * n for c, n in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    spare = target - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:spare]:
        quotas[c] += 1
    return quotas


def stratified_split(facts: DataFrame, label: str = MODEL_TARGET, key: str = "id_pedido_oms",
                     tiebreak: str = "sk_pedido", test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``split`` ('train' / 'test'): exact-size, class-preserving, repeatable by seed.

    Within a class, test rows are the first by MD5 of ``seed:key``, ties by ``tiebreak``.
    The last test row of each class is found by counting rows per range of
    hashes and ranking only the range that it is in, so no other row moves.
    """
    tie_type = facts.schema[tiebreak].dataType
    places = facts.where(F.col(label).isNotNull()).select(
        F.col(label).alias("_class"), seeded_md5(seed, key).alias("_h"), F.col(tiebreak).alias("_tie"))
    places = places.withColumn("_range", hex_bucket("_h", SPLIT_RANGES))
    sizes: dict = {}
    for c, part, n in places.groupBy("_class", "_range").count().orderBy("_range").collect():
        sizes.setdefault(c, []).append((part, n))
    is_test = F.lit(False)
    for c, quota in class_quotas({c: sum(n for _, n in parts) for c, parts in sizes.items()}, test_share).items():
        if quota == 0:
            continue
        for part, n in sizes[c]:
            if quota <= n:
                break
            quota -= n
        around = places.where((F.col("_class") == F.lit(c)) & (F.col("_range") == part)).select("_h", "_tie")
        last = around.orderBy("_h", "_tie").offset(quota - 1).first()
        upto = F.struct(F.lit(last[0]), F.lit(last[1]).cast(tie_type))
        is_test |= (F.col(label) == F.lit(c)) & (F.struct(seeded_md5(seed, key), F.col(tiebreak)) <= upto)
    return facts.withColumn("split", F.when(is_test, "test").otherwise("train"))


def build_forest(features=MODEL_FEATURES, trees: int = TREES, max_depth: int = MAX_DEPTH,
                 max_bins: int = MAX_BINS, seed: int = SEED) -> Pipeline:
    """Assembler plus random forest: Gini, bootstrap, square-root feature subsets, no class weights."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", numTrees=trees, maxDepth=max_depth, maxBins=max_bins,
        impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, seed=seed,
        minInstancesPerNode=1, cacheNodeIds=True, maxMemoryInMB=1024, weightCol="_weight",
    )
    return Pipeline(stages=[assembler, forest])


def weighted_rows(rows: DataFrame, features=MODEL_FEATURES, parts: int = PARTS) -> DataFrame:
    """``features``, ``_label`` and ``_weight``: rows that are alike joined into at most ``parts`` rows.

    The weights of all parts add up to the number of rows.  Places and order
    are fixed, as the bootstrap draws by both.
    """
    alike = [*features, "_label"]
    held = F.least(F.col("_n"), F.lit(parts))
    joined = rows.groupBy(*alike).agg(F.count(F.lit(1)).alias("_n")).select(
        *alike, (F.col("_n") / held).alias("_weight"), F.explode(F.sequence(F.lit(1), held.cast("int"))).alias("_part"))
    slots = rows.sparkSession.sparkContext.defaultParallelism
    return joined.repartition(slots, *alike, "_part").sortWithinPartitions(*alike, "_part").drop("_part")


def fit_forest(rows: DataFrame, features=MODEL_FEATURES, **settings) -> PipelineModel:
    """The forest of :func:`build_forest`, fitted on the ``features`` and ``_label`` of all ``rows``."""
    train = weighted_rows(rows, features).persist()
    try:
        return build_forest(features, **settings).fit(train)
    finally:
        train.unpersist()


@dataclass
class DelayModel:
    """A fitted forest with its input, split and held-out predictions."""

    features: tuple
    label: str
    split: DataFrame
    model: PipelineModel
    predictions: DataFrame
    trees: int
    extras: dict = field(default_factory=dict)

    @property
    def forest(self):
        return self.model.stages[-1]


def fit_delay_model(split: DataFrame, features=MODEL_FEATURES, label: str = MODEL_TARGET, trees: int = TREES,
                    max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS, seed: int = SEED) -> DelayModel:
    """Fit on the 'train' rows of ``split`` only and score its 'test' rows.

    ``split`` is the output of :func:`stratified_split` (facts plus any extra
    feature columns and the ``split`` column).
    """
    split = split.withColumn("_label", F.col(label).cast("double"))
    train = split.where(F.col("split") == "train")
    model = fit_forest(train, features, trees=trees, max_depth=max_depth, max_bins=max_bins, seed=seed)
    test = split.where(F.col("split") == "test")
    predictions = score(model, test).select("sk_pedido", F.col("_label").alias("label"), "prediction", "p_late")
    return DelayModel(tuple(features), label, split, model, predictions, trees)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Class (0.0 / 1.0) and probability of class 1 for each row.

    Each set of features is scored once and looked up, unless there are too
    many different ones to send to every task.
    """
    features = model.stages[0].getInputCols()
    different = rows.select(*features).distinct()
    if not fits_broadcast(different):
        return scored(model, rows)
    own = [f"_of_{f}" for f in features]
    found = scored(model, different).select(*[F.col(f).alias(o) for f, o in zip(features, own)], "prediction", "p_late")
    return rows.join(F.broadcast(found), [F.col(f).eqNullSafe(F.col(o)) for f, o in zip(features, own)]).drop(*own)


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p_late", vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "probability"
    )


def confusion_of(predictions: DataFrame) -> DataFrame:
    """Four rows (actual, predicted, cell, count), empty cells as 0."""
    a, p = F.col("label"), F.col("prediction")
    counts = predictions.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"), F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 1) & (p == 1)).alias("tp"),
    )
    return counts.selectExpr(
        "stack(4, 0, 0, 'TN', tn, 0, 1, 'FP', fp, 1, 0, 'FN', fn, 1, 1, 'TP', tp) AS (actual, predicted, cell, count)"
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), "cell", F.col("count").cast("long"))


def _div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def report_of(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class plus accuracy, macro and weighted means; 0/0 gives 0."""
    wide = confusion.groupBy().pivot("cell", ["TN", "FP", "FN", "TP"]).agg(F.first("count")).na.fill(0)
    tn, fp, fn, tp = F.col("TN"), F.col("FP"), F.col("FN"), F.col("TP")
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    m = wide.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"),
        (tn + fp).alias("s0"), (tp + fn).alias("s1"), (tn + fp + fn + tp).alias("n"), (tn + tp).alias("ok"),
    )
    m = m.withColumn("f0", _div(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")))
    m = m.withColumn("f1", _div(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")))
    m = m.withColumn("acc", _div(F.col("ok"), F.col("n")))
    w0, w1 = _div(F.col("s0"), F.col("n")), _div(F.col("s1"), F.col("n"))
    m = m.select("*", w0.alias("w0"), w1.alias("w1"))
    return m.selectExpr(
        "stack(5, '0', p0, r0, f0, s0, '1', p1, r1, f1, s1, 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n,"
        " 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n,"
        " 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n)"
        " AS (row_name, precision, recall, f1, support)"
    ).select("row_name", "precision", "recall", "f1", F.col("support").cast("long"))


def accuracy_of(predictions: DataFrame) -> DataFrame:
    """test_rows, correct and accuracy of the held-out predictions."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    )
    return agg.withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("test_rows").cast("double")))


def importances_of(spark: SparkSession, model: DelayModel) -> DataFrame:
    """Impurity importance per feature (sums to 1), most important first, with whole percentages."""
    weights = model.forest.featureImportances.toArray().tolist()
    pairs = sorted(zip(model.features, weights), key=lambda fw: (-fw[1], fw[0]))
    rows = [(i + 1, f, float(w), int(round(100 * w))) for i, (f, w) in enumerate(pairs)]
    return spark.createDataFrame(rows, "position int, feature string, importance double, percent bigint")


def tree_shapes(spark: SparkSession, model: DelayModel) -> DataFrame:
    """One row per fitted tree: index, node count and depth."""
    rows = [(i, t.numNodes, t.depth) for i, t in enumerate(model.forest.trees)]
    return spark.createDataFrame(rows, "tree int, node_count int, depth int")


def order_risks(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """Each fact's keys and its probability of lateness as ``risk``."""
    return score(model, facts).select("sk_pedido", "id_pedido_oms", "sk_transportadora", F.col("p_late").alias("risk"))


def risk_scores(model: DelayModel, facts: DataFrame, stage=None) -> DataFrame:
    """Probability of lateness for every fact, ranked 1..N by risk descending, ties by key ascending.

    Many facts share one risk value (equal features give equal risk), so the
    numbering buckets are (exact risk, range of ``sk_pedido``): a heavily
    repeated risk value is spread over many tasks.  ``stage`` may materialise
    the risks, which the numbering reads several times.
    """
    risks = order_risks(model.model, facts)
    if stage is not None:
        risks = stage(risks)
    bounds = facts.agg(F.min("sk_pedido"), F.max("sk_pedido")).first()
    lo, hi = (bounds[0] or 0), (bounds[1] or 0)
    bucket = [-F.coalesce(F.col("risk"), F.lit(-1.0)), range_bucket("sk_pedido", lo, hi, default_buckets(facts))]
    return surrogate_key(risks, "rank", [F.desc_nulls_last("risk"), F.col("sk_pedido")], bucket).select(
        "sk_pedido", "id_pedido_oms", "sk_transportadora", "risk", "rank"
    )
