"""Laws of the variation split and of the route figures, on small rows made up for the tests."""

from pyspark.sql import functions as F

from fretewise.plans.routes import explained_variation, route_figures

FACTORS = {"a": ("a",), "b": ("b",), "both": ("a", "b")}


def _split(rows):
    return {r.factor: r for r in explained_variation(rows, "days", FACTORS).collect()}


def test_a_factor_that_decides_the_value_explains_all_and_a_shift_changes_nothing(spark):
    rows = spark.createDataFrame([(a, b, 3 * a) for a in range(4) for b in range(5)], "a int, b int, days int")
    found = _split(rows)
    assert (found["a"].explained, found["b"].explained, found["both"].explained) == (1.0, 0.0, 1.0)
    assert (found["a"].groups, found["b"].groups, found["both"].groups) == (4, 5, 20)
    assert (found["a"].lowest_mean, found["a"].highest_mean) == (0.0, 9.0)
    uneven = rows.withColumn("days", F.col("days") + F.col("b") * F.col("b"))
    shifted = _split(uneven.withColumn("days", F.col("days") + 1_000_000))
    assert {k: r.explained for k, r in _split(uneven).items()} == {k: r.explained for k, r in shifted.items()}


def test_equal_values_and_empty_tables_explain_nothing(spark):
    same = spark.createDataFrame([(1, None, 5), (2, 1, 5), (2, 1, None)], "a int, b int, days int")
    assert {k: (r.groups, r.explained) for k, r in _split(same).items()} == {"a": (2, None), "b": (2, None), "both": (2, None)}
    assert {k: (r.groups, r.explained) for k, r in _split(same.limit(0)).items()} == {"a": (0, None), "b": (0, None), "both": (0, None)}


def test_the_limit_a_route_can_keep_is_exceeded_by_less_than_a_tenth(spark):
    def limit(days):
        rows = spark.createDataFrame([(1, 2, d, int(d > 5), None) for d in days],
                                     "id_transportadora int, regiao_destino int, lead_time_dias int, flg_atraso int, vlr_custo_frete_real decimal(12,2)")
        return route_figures(rows).first().keepable_days

    assert limit([3] * 9 + [8]) == 8  # exactly a tenth exceeds three days
    assert limit([3] * 10 + [8]) == 3
    assert limit([-2] * 10 + [-1]) == 0
