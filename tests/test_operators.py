"""Keys, dedup, lookups and change segments against brute-force answers on made-up rows."""

import random

from pyspark.sql import functions as F

from fretewise.operators.faults import append_rows, inject_duplicates, inject_nulls
from fretewise.operators.joins import lookup
from fretewise.operators.keys import hex_bucket, range_bucket, surrogate_key
from fretewise.operators.quality import exclude_test_records, keep_first, keep_last
from fretewise.operators.sequences import change_segments


def test_surrogate_key_is_gap_free_and_ignores_partitioning(spark):
    rng = random.Random(7)
    values = rng.sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    expected = {v: i + 1 for i, v in enumerate(sorted(values))}
    for parts in (1, 3, 17):
        shuffled = df.repartition(parts)
        keyed = surrogate_key(shuffled, "k", [F.col("v")], range_bucket("v", 1, 9_999, 13))
        assert {r.v: r.k for r in keyed.collect()} == expected


def test_surrogate_key_per_group_with_hex_buckets(spark):
    rows = [(g, f"{h:032x}") for g in (0, 1) for h in random.Random(g).sample(range(16 ** 6), 200)]
    df = spark.createDataFrame(rows, "g int, h string")
    keyed = surrogate_key(df.repartition(5), "k", [F.col("h")], hex_bucket("h", 8), partition_by=["g"])
    for g in (0, 1):
        got = sorted((r.h, r.k) for r in keyed.where(F.col("g") == g).collect())
        assert [k for _, k in got] == list(range(1, 201))


def test_keep_last_takes_whole_latest_row_nulls_losing(spark):
    # made-up reports: key, arrival, name, cost
    rows = [("A", 1, "x", 1.0), ("A", 3, None, 2.0), ("A", 3, "b", None), ("B", None, "z", 5.0), ("B", 2, "a", 4.0),
            (None, 1, "n", 1.0), (None, 2, "m", 2.0)]
    df = spark.createDataFrame(rows, "k string, t int, name string, cost double")
    got = {r.k: tuple(r) for r in keep_last(df, ["k"], ["t", "name", "cost"], "n").collect()}
    assert got["A"] == ("A", 3, "b", None, 3)
    assert got["B"] == ("B", 2, "a", 4.0, 2)
    assert got[None] == (None, 2, "m", 2.0, 2)
    first = {r.k: r.t for r in keep_first(df.where(F.col("t").isNotNull()), ["k"], ["t"]).collect()}
    assert first == {"A": 1, "B": 2, None: 1}


def test_exclude_test_records_is_exact_and_keeps_null_keys(spark):
    df = spark.createDataFrame([("PED-TESTE",), ("ped-teste",), ("PED-TESTE ",), (None,), ("PED-00001",)], "k string")
    assert sorted(r.k or "" for r in exclude_test_records(df, "k").collect()) == ["", "PED-00001", "PED-TESTE ", "ped-teste"]


def test_lookup_with_hot_key_split_matches_plain_join(spark):
    facts = [("hot",)] * 300 + [(f"c{i}",) for i in range(50)] + [(None,)] * 3 + [("missing",)]
    df = spark.createDataFrame(facts, "k string").withColumn("row", F.monotonically_increasing_id())
    dim = spark.createDataFrame([("hot", 1)] + [(f"c{i}", i + 2) for i in range(50)] + [(None, 99)], "k string, sk int")
    split = lookup(df, dim, "k", ["sk"], max_broadcast_rows=0, hot_share=0.1, min_hot_rows=10)
    plain = lookup(df, dim, "k", ["sk"])
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert split.where(F.col("k") == "hot").where(F.col("sk") == 1).count() == 300
    assert split.where(F.col("k").isNull()).where(F.col("sk") == 99).count() == 3


def _segments_brute(rows):
    out = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        runs = []
        for r in seq:
            if runs and runs[-1]["vals"] == r[2:]:
                runs[-1]["last"] = r[1]
                runs[-1]["n"] += 1
            else:
                runs.append({"vals": r[2:], "first": r[1], "last": r[1], "n": 1})
        for i, run in enumerate(runs):
            out[(key, i + 1)] = (*run["vals"], run["first"], run["last"], run["n"], i == len(runs) - 1)
    return out


def test_change_segments_match_brute_force_across_chunks(spark):
    rng = random.Random(3)
    cities = ["Vila Aurora", "Nova Clara", None]
    rows = []
    for seq in range(1, 601):
        key = "hot" if seq % 3 else f"c{rng.randrange(20)}"
        rows.append((key, seq, rng.choice(cities), rng.choice(["RS", "rs", None]), rng.choice([0, 1])))
    df = spark.createDataFrame(rows, "k string, seq bigint, city string, st string, reg int").repartition(4)
    for chunks in (1, 7, 64):
        got = change_segments(df, "k", "seq", ["city", "st", "reg"], range_bucket("seq", 1, 600, chunks))
        found = {(r.k, r.version): (r.city, r.st, r.reg, r.first_seq, r.last_seq, r.orders, r.is_current)
                 for r in got.collect()}
        assert found == _segments_brute(rows)


def test_fault_injection_is_seeded_and_exact(spark):
    df = spark.createDataFrame([(i, f"v{i % 7}") for i in range(100)], "id bigint, v string")
    hit = inject_nulls(df, "id", "v", n=5, seed=42)
    assert hit.where("hit").count() == 5 and hit.where("hit AND v IS NOT NULL").count() == 0
    assert sorted(r.id for r in hit.where("hit").collect()) == sorted(r.id for r in inject_nulls(df.repartition(3), "id", "v", 5, 42).where("hit").collect())
    dup = inject_duplicates(df.unionByName(df.limit(3)), n=10, seed=42)
    assert dup.where("copy_no = 2").count() == 10
    assert dup.where("copy_no = 1").count() == 103
    both = append_rows(df, df.select("v"))
    assert both.count() == 200 and both.where(F.col("id").isNull()).count() == 100


def test_ordering_helpers(spark):
    import pytest

    from fretewise.operators.ordering import preview_rows, project_columns, sort_rows, top_by_value

    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None), ("d", 1.0)], "k string, v double")
    assert [r.k for r in sort_rows(df, "v", ascending=False, tiebreak=["k"]).collect()] == ["a", "b", "d", "c"]
    assert [r.k for r in preview_rows(df, ["k"], 2).collect()] == ["a", "b"]
    assert tuple(top_by_value(df, "k", "v").first()) == ("a", 2.0)
    assert project_columns(df, ["v", "k"]).columns == ["v", "k"]
    with pytest.raises(ValueError):
        project_columns(df, ["nope"])


def test_lookup_treats_a_frequent_null_key_as_hot(spark):
    facts = [(None,)] * 200 + [(f"c{i}",) for i in range(40)]
    df = spark.createDataFrame(facts, "k string")
    dim = spark.createDataFrame([(None, 0)] + [(f"c{i}", i + 1) for i in range(40)], "k string, sk int")
    got = lookup(df, dim, "k", ["sk"], max_broadcast_rows=0, hot_share=0.1, min_hot_rows=10)
    assert got.count() == 240 and got.where(F.col("k").isNull() & (F.col("sk") == 0)).count() == 200
    assert got.where(F.col("k") == "c7").first().sk == 8


def test_quantile_buckets_stay_balanced_with_outliers(spark):
    from fretewise.operators.keys import with_quantile_bucket

    values = list(range(1, 2001)) + [10 ** 12, 10 ** 15]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint")
    tagged = with_quantile_bucket(df, "v", "b", buckets=8)
    sizes = [r["count"] for r in tagged.where("b >= 0").groupBy("b").count().collect()]
    assert max(sizes) <= 2 * (len(values) / 8)
    assert tagged.where("v IS NULL").first().b == -1
    keyed = surrogate_key(tagged.where("v IS NOT NULL"), "k", [F.col("v")], F.col("b"))
    assert [r.k for r in keyed.orderBy("v").collect()] == list(range(1, len(values) + 1))
