"""Benchmark passages against a search that tries every window at every word."""

import re

from fretewise.llm.contamination import benchmark_passages, contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(text, items, window):
    words = WORD.findall(lower(text))
    hit, found = set(), set()
    for item, other in items:
        own = WORD.findall(lower(other))
        for s in range(max(1, len(own) - window + 1) if own else 0):
            part = own[s:s + window]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(item)
    return len(words), len(hit), sorted(found - {None})


def test_passages_equal_brute_force_on_odd_rows(spark):
    items = [("q1", "The quick, brown FOX jumps"), ("q2", "ça va — ok?"), ("q3", "fox jumps over it"), ("q4", None),
             ("q5", "..."), ("q6", "x"), (None, "no id here now"), ("q1", "the quick brown fox jumps"), ("q3", "fox jumps over it")]
    texts = [None, "", "...", "A the QUICK brown--fox jumps over it x", "quick brown fox", "é ça\nva ok x x x",
             "brown fox jumps brown fox jumps over", "xx no id here now", "x " * 5000, "ça va ok" * 3]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, passages string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for r in benchmark_passages(docs, benchmark, 3).collect():
        expected = brute_force(r.text, [(i, t) for i, t in items], 3)
        assert (r.passages.n_words, r.passages.n_hit, r.passages["items"]) == expected, r.text
        cut = " ".join(r.text[s.start:s.end] for s in r.passages.spans)
        assert len(WORD.findall(lower(cut))) == r.passages.n_hit
    assert benchmark_passages(docs, benchmark.limit(0), 3).where("passages.n_hit > 0").count() == 0
    assert benchmark_passages(docs.limit(0), benchmark, 3).count() == 0


def test_job_equals_brute_force_on_a_table(spark, sf001):
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = contaminated_documents(spark, sf001).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in sorted(rows, key=lambda r: -r.n_hit)[:15] + rows[:15]:
        n_words, n_hit, found = brute_force(texts[r.doc_id], items, 10)
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(found))
