"""Language identification: sums over segmentations by hand, odd rows, and accuracy on held-out documents."""

import itertools

import numpy as np

from fretewise.llm.language_id import STRAY, LanguageModel, document_languages, learn_languages, with_language
from fretewise.llm.tables import tokenizer_file


def test_forward_sums_every_segmentation():
    pieces = ("a", "ab", "b", "ba", "▁", "▁a")
    model = LanguageModel(("x", "y"), pieces, np.random.default_rng(1).random((6, 2)))
    word = "▁abcab"
    total = np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
        chance = np.ones(2)
        for start, end in zip([0] + ends, ends):
            piece = word[start:end]
            chance = chance * (np.array(model.rows.get(piece, (0, 0))) + (STRAY if len(piece) == 1 else 0))
        total += chance
    assert np.allclose(model.forward(word)[-1], total)
    expected = model.only("x").expected("▁ab")
    assert np.isclose(sum(n * len(p) for p, n in expected.items()), 3, atol=1e-5)


def test_odd_rows(spark):
    texts = [None, "", "123 !?", "½ ²", "the cat", "x" * 100_000, "漢字", "der Hund " * 3000]
    rows = [(i, t, None, "z") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("le chat", None)], "text string, lang string")
    path = tokenizer_file("piece_bpe_32k.model")
    got = {r.doc_id: r.language for r in with_language(docs, learn_languages(known, path)).collect()}
    assert [got[i].lang for i in range(4)] == ["und"] * 4 and (got[4].lang, got[7].lang) == ("en", "de")
    assert all(0 <= r.score <= 1 for r in got.values())
    none = with_language(docs, learn_languages(known.limit(0), path)).collect()
    assert {r.language.lang for r in none} == {"und"}


def test_rare_languages_are_learned_from_a_large_table(spark):
    many = spark.range(3000).selectExpr("concat('the cat and the dog ', id) text", "'en' lang")
    alike = spark.range(500).selectExpr("'le chat et le chien' text", "'fr' lang")
    rare = spark.createDataFrame([("der Hund und die Katze", "de")], "text string, lang string")
    model = learn_languages(many.union(alike).union(rare), tokenizer_file("piece_bpe_32k.model"), max_documents=10, least_documents=5)
    assert model.languages == ("de", "en", "fr") and model.predict("die Katze und der Hund")[0] == "de"


def test_long_words_are_learned_to_their_end(spark):
    known = spark.createDataFrame([("a" * 39 + "katze" * 30, "de"), ("a" * 39 + "chien" * 30, "fr")], "text string, lang string")
    model = learn_languages(known, tokenizer_file("piece_bpe_32k.model"))
    assert model.predict("katze")[0] == "de" and model.predict("chien")[0] == "fr"


def test_held_out_accuracy(spark, sf01):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = document_languages(spark, sf01).collect()
    assert len(rows) == len(labels)
    held = [r for r in rows if r.held_out and labels[r.doc_id]]
    assert len(held) > 250 and sum(r.lang_pred == labels[r.doc_id] for r in held) / len(held) > 0.98
