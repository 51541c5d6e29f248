"""Fingerprints against exact shingle sets and a plain loop over the documents."""

import hashlib
import random
import re

from fretewise.llm.fingerprints import (SIZE, containment, containment_of, distinct, distinct_shingles_of, document_fingerprints,
                                        fingerprint, from_text, likeness, merge, merged_fingerprints, sketch, to_text, with_next)
from fretewise.llm.shingles import shingle_hashes


def exact(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def words(seed, n):
    rnd = random.Random(seed)
    return [rnd.choice("abcdefgh") * rnd.randrange(1, 9) for _ in range(n)]


def test_shingles_are_the_distinct_word_runs():
    for text in [None, "", " \t\n", "a", "a b\x0bc", "A a A a A a A", "é\xa0x É  y", "x " * 3000, " ".join(words(1, 4000)), "\x1c a\x85 b"]:
        assert len(shingle_hashes(text)) == len(exact(text)), text
    assert (shingle_hashes("The  CAT\nsat") == shingle_hashes(" the cat sat ")).all()


def test_estimates_are_close_and_parts_merge():
    a, b = words(2, 3000), words(3, 3000)
    for share in (0, 0.3, 0.8, 1):
        cut = int(3000 * share)
        x, y = " ".join(a), " ".join(a[:cut] + b[cut:])
        p, q = exact(x), exact(y)
        assert abs(likeness(sketch(x), sketch(y)) - len(p & q) / len(p | q)) < 0.1
        assert abs(containment(sketch(x), sketch(y)) - len(p & q) / len(p)) < 0.15
        assert abs(distinct(sketch(x)) / len(p) - 1) < 0.25
    left, right = " ".join(a[:1500]), " ".join(a[1496:])
    assert (merge(sketch(left), sketch(right)) == sketch(" ".join(a))).all()
    assert (from_text(to_text(sketch(left))) == sketch(left)).all() and len(sketch(left)) == SIZE


def test_columns_and_group_merge(spark):
    rows = [(1, "a b c d e f", "x"), (1, None, "x"), (2, "", "x"), (None, "a b c d e", "x"), (1, "b c d e f g", "x")]
    docs = spark.createDataFrame(rows, "k long, text string, fingerprint string").withColumn("fingerprint", fingerprint("text"))
    got = {r.k: r.fingerprint for r in merged_fingerprints(docs, "k").collect()}
    assert len(from_text(got[1])) == 3 and got[2] == "" and len(from_text(got[None])) == 1
    few = docs.select(distinct_shingles_of("fingerprint").alias("n"), containment_of("fingerprint", "fingerprint").alias("c")).collect()
    assert sorted(r.n for r in few) == [0, 0, 1, 2, 2] and {r.c for r in few} == {1.0}


def test_next_row_across_parts(spark):
    rows = [(i * 7 % 501 if i % 50 else None, f"t{i:04}") for i in range(500)] + [(3, "again"), (3, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = {(a, b[1]) for a, b in zip(order, order[1:] + order[:1])}
    got = with_next(docs, "doc_id", "text", "next").collect()
    assert len(got) == len(rows) and {((r.doc_id, r.text), r.next) for r in got} == expected
    assert with_next(docs.limit(0), "doc_id", "text", "next").count() == 0
    assert with_next(docs.where("text = 't'"), "doc_id", "text", "next").first().next == "t"


def test_job_equals_a_loop_over_a_table(spark, sf001):
    texts = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf001}/documents.parquet").collect())
    got = {r.doc_id: r for r in document_fingerprints(spark, sf001).collect()}
    assert len(got) == len(texts)
    for (i, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        p, q = exact(text), exact(edited)
        assert abs(r.near_edited - len(p & q) / max(1, len(p | q))) < 0.15
        assert r.fingerprint == to_text(sketch(text))
