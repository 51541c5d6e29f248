"""The corpus pipeline on a table with planted rows.  Texts and credentials are made up for the test."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, one_of_near_copies, run
from fretewise.llm.bpe import read_vocabulary, vocabulary_of
from fretewise.llm.byte_bpe import decode_stream
from fretewise.llm.repeated_passages import without_repeats
from fretewise.llm.tables import tokenizer_file


def test_stages_take_effect_and_keep_clean_documents(spark, sf001, scratch_dir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    passage = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    clean = " ".join(f"the word{chr(97 + i % 26)} of that number{chr(97 + i // 26)} was here" for i in range(60))
    rows = [(9001, clean, "en", "s", 1), (9002, clean + " end", "en", "s", 1), (9001, clean, "en", "s", 1), (9003, "123 456", "en", "s", 1),
            (9004, "so it was with " + passage + " and that", None, "s", 1), (9005, "the key was password=abcdef123 for that", "en", "s", 1),
            (9006, None, "en", "s", 1), (9007, "", None, None, None)]
    docs.union(spark.createDataFrame(rows, docs.schema)).write.parquet(f"{scratch_dir}/documents.parquet")
    os.symlink(f"{sf001}/benchmark.parquet", f"{scratch_dir}/benchmark.parquet")
    assert [name for name, _ in STAGES] == ["language", "near_copies", "benchmarks", "secrets", "encoding"]
    got = run(spark, scratch_dir).where("doc_id > 9000").collect()
    tokens = vocabulary_of(read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))).tokens
    texts = {r.doc_id: "".join(decode_stream(r.token_ids, tokens)) for r in got}
    assert len(got) == 2 and texts == {9001: clean, 9005: "the key was [secret] for that"}


def test_a_copy_does_not_take_another_text_of_its_id_along(spark, sf001):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    docs = spark.createDataFrame([(1, a), (2, a + " end"), (2, b), (2, b + " end"), (2, b), (3, b), (None, a)], "doc_id long, text string")
    kept = [(r.doc_id, r.text[0]) for r in one_of_near_copies(spark, docs, sf001).collect()]
    assert sorted(kept, key=str) == [(1, "a"), (2, "b"), (None, "a")]


def test_every_stage_takes_an_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_columns_named_like_the_stages_own_stay_as_they_are(spark, sf001):
    extra = ("_key", "_kinds", "_own", "_spans", "_Language", "_text", "_passages", "_secrets", "key", "id", "size", "n", "codes", "spans", "tokens")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("text is not null").limit(40)
    marked = docs.select("*", *[F.lit(name).alias(name) for name in extra])
    for name, stage in STAGES[:-1]:
        rows = stage(spark, marked, sf001)
        assert rows.columns == marked.columns, name
        assert all(r[c] == c for r in rows.collect() for c in extra), name
    kept = without_repeats(marked).collect()
    assert len(kept) == 40 and all(r[c] == c for r in kept for c in extra)
