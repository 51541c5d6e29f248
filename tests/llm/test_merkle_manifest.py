"""The manifest against a tree built in plain Python.  All records are made up for the test."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from fretewise.llm import merkle_manifest as mm


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The top node and, for each one, the others of its runs up to there."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            beside[i] += [n for j, n in enumerate(nodes[first:first + 3], first) if j != place]
            at[i] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    parts = defaultdict(list)
    for key, part, text in rows:
        parts[part].append((key is not None, key or 0, leaf(key, part, text)))
    inner = {part: tree([r[2] for r in sorted(found)]) for part, found in parts.items()}
    order = sorted(inner, key=lambda p: (p is not None, (p or "").encode()))
    root, upper = tree([inner[p][0] for p in order])
    return sorted((r[2], inner[p][0], root, digest(*beside, *upper[order.index(p)]))
                  for p in order for r, beside in zip(sorted(parts[p]), inner[p][1]))


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_equals_a_plain_tree_whatever_the_block(spark, levels):
    sizes = {"hot": 100, "é": 28, "b": 9, "a": 10, None: 4, "one": 1, "": 3, "c": 2}
    rows = [(i * 7 % 1009 + 10_000 * n, part, f"text\n{i % 5}") for n, (part, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(5, "b", None), (5, "b", None), (5, "b", "x"), (None, "b", "")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, source string, text string, place string")
    got = mm.with_proofs(table.withColumn("leaf", mm.record_digest("doc_id", "source", "text")), levels=levels).select(
        "*", mm.proof_digest("proof").alias("all"), mm.folded("leaf", "proof").alias("again"), mm.folded(mm.record_digest("text"), "proof").alias("other")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.all) for r in got) == expected(rows)
    assert all(r.again == r.root != r.other and r.place == "extra" for r in got)


def test_one_record_and_none(spark):
    table = spark.createDataFrame([(1, None, "x")], "doc_id long, source string, leaf string")
    (only,) = mm.with_proofs(table).collect()
    assert (only.subroot, only.root, only.proof) == ("x", "x", [])
    assert mm.with_proofs(table.limit(0)).count() == 0
