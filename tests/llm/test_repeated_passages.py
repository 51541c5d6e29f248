"""Removed passages against a dictionary of all strings."""

import hashlib
import random

import numpy as np

from fretewise.llm.packed import token_codes
from fretewise.llm.repeated_passages import FINER, anchor_runs, documents_without_repeats, shared_stretches, without_repeats


def brute_force(rows, length):
    """Removed marks of each row, from the smallest id of every string of ``length`` bytes."""
    least = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1) if i is not None else ():
            part = data[at:at + length]
            least[part] = min(i, least.get(part, i))
    found = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1) if i is not None else ():
            if least[data[at:at + length]] < i:
                gone[at:at + length] = b"\x01" * length
        left = bytes(b for b, g in zip(data, gone) if not g)
        found.append((i, len(data), sum(gone), len([1 for s in bytes(gone).split(b"\0") if s]), left))
    return found


def test_removal_equals_brute_force(spark):
    rnd = random.Random(3)
    passages = ["".join(rnd.choice("abé d") for _ in range(n)) for n in (49, 50, 51, 60, 90, 200, 400)]
    rows = [(None, passages[5]), (0, None), (1, ""), (2, "short"), (3, "a" * 500), (4, "a" * 70 + "b"), (5, passages[6]), (5, passages[6])]
    for i in range(6, 80):
        rows.append((i, "".join(rnd.choice([rnd.choice(passages), rnd.choice(passages)[7:70], str(rnd.random())]) for _ in range(rnd.randrange(1, 8)))))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    got = without_repeats(docs).collect()
    assert sorted(((r.doc_id, *r.kept[:3], bytes(r.kept.data)) for r in got), key=str) == sorted(brute_force(rows, 50), key=str)
    assert without_repeats(docs.limit(0)).count() == 0


def test_job_equals_brute_force_on_a_table(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = {tuple(r) for r in documents_without_repeats(spark, sf001).collect()}
    assert got == {(i, n, gone, spans, hashlib.sha256(left).hexdigest()) for i, n, gone, spans, left in brute_force(rows, 50)}


def test_stretches_are_dealt_evenly():
    data = random.Random(5).randbytes(200_000)
    everything = token_codes(anchor_runs(data, 50)[0], 40)
    sizes = np.bincount([bucket // FINER for bucket, _, _ in shared_stretches(data, everything, 50, 40)], minlength=40)
    assert sizes.min() > 0 and sizes.max() < 2 * sizes.mean()
