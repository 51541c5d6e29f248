"""Near-duplicate components against a comparison of all pairs."""

import random
import re

from fretewise.llm.components import connected_components
from fretewise.llm.jaccard_join import near_duplicate_components, near_duplicate_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(5, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def brute_force(rows):
    """Sets and components by comparing every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for i in sorted(sets):
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    for i in sorted(sets):
        for j in {j for s in sets[i] for j in holders[s] if j < i}:
            both = len(sets[i] & sets[j])
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(s), top(i)) for i, s in sets.items()}


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200, 202: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_equal_brute_force_on_edited_copies(spark):
    rnd = random.Random(5)
    rows = []
    for family in range(12):
        base = [rnd.choice("abcdefghijklmnop") * rnd.randrange(1, 4) for _ in range(rnd.choice([3, 6, 30, 200]))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rnd.randrange(6)):
                copy[rnd.randrange(len(copy))] = rnd.choice("xyz") * rnd.randrange(1, 9)
            rows.append((" " if rnd.random() < 0.5 else "\n").join(copy))
    rows = list(enumerate(rows)) + [(900, ""), (901, "  "), (902, "one"), (903, "ONE"), (904, "x " * 4000), (905, "x x x x x x")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows] + [(906, None, 0), (None, "one", 0), (902, "one", 0)], "doc_id long, text string, component_id int")
    got = near_duplicate_components(docs).collect()
    assert len(got) == len(rows) + 3
    expected = brute_force(rows) | {906: (0, 906), None: (1, None)}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_each_text_of_an_id_has_its_own_links(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (5, a + " end"), (5, b), (7, b + " end"), (5, c), (3, c + " end"), (8, c + " end of")]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (3, 3), (5, 1), (5, 3), (5, 5), (7, 5), (8, 3)]


def test_job_equals_brute_force_on_a_table(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_documents(spark, sf01).collect()}
    assert got == brute_force(rows)
