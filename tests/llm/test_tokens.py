"""Byte-pair encoding, decoding and token counts against the public tokenizer libraries."""

import os

import pytest
import tiktoken
from tokenizers import Tokenizer

from fretewise.llm.bpe import read_vocabulary, vocabulary_of
from fretewise.llm.byte_bpe import Utf8Stream, bpe_decoder, decode_stream, encode_texts, encoded_documents, encoder_of
from fretewise.llm.token_counts import characters_within, counter_of, document_token_counts, token_prefix_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "byte_bpe_50k.json")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    "", " ", "a", "  two  spaces ", "\n\nx  \n y", " " * 300, "a" * 3000, "\x1c\x1d a\x85b\xa0c", "it's they'll 'lx ''s",
    "ÀÉ çé 漢字 🎉👩‍👩‍👧", "a <|endoftext|>  <|endoftext|>b", "x <|endof \n\n\nwe", " \t\t\n ", "½²³ 12345", "== -- ==\n" * 40,
]


@pytest.fixture(scope="module")
def library():
    ranks = vocabulary_of(read_vocabulary(RANKS)).ranks
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def model():
    return Tokenizer.from_file(MODEL)


def test_ids_equal_the_library(library):
    encoder = encoder_of(read_vocabulary(RANKS))
    for text in TEXTS:
        assert list(encoder.encode(text)) == library.encode_ordinary(text), text


def test_streaming_decode_gives_only_whole_characters(library):
    tokens = vocabulary_of(read_vocabulary(RANKS)).tokens
    for text in TEXTS:
        for step in (1, 3):
            pieces = list(decode_stream(library.encode_ordinary(text), tokens, step))
            assert "".join(pieces) == text and "�" not in "".join(pieces)


def test_utf8_stream_replaces_broken_bytes():
    stream = Utf8Stream()
    assert stream.feed(b"a\xe2\x82") == "a"
    assert stream.feed(b"\xac\xff") == "€�"
    assert stream.feed(b"\xf0\x9f") + stream.close() == "�"


def test_encode_column_handles_nulls_and_clashing_names(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "of the", None), (3, "of the", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    content = read_vocabulary(RANKS)
    got = encode_texts(docs, content).withColumn("back", bpe_decoder(content)("token_ids")).orderBy("doc_id").collect()
    assert [(r.token_ids, r.back) for r in got[:2]] == [([], ""), ([], "")]
    assert [(len(r.token_ids), r.back) for r in got[2:]] == [(2, "of the")] * 2
    assert encode_texts(docs.limit(0), content).count() == 0


def test_counts_equal_the_library_at_every_prefix(model):
    counter = counter_of(read_vocabulary(MODEL))
    for text in TEXTS:
        expected = len(model.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == expected, text
        if len(text) < 100:
            cuts = [len(model.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
            assert list(counter.at_prefixes(text)) == cuts, text


def test_truncation_reads_the_prefix_counts(spark, model):
    content = read_vocabulary(MODEL)
    docs = spark.createDataFrame([(1, "the cat sat on the mat"), (2, None)], "doc_id long, text string")
    got = docs.select(characters_within(content, 3)("text").alias("n"), token_prefix_counts(content)("text").alias("c"))
    first, second = got.orderBy(docs.doc_id).collect()
    assert first.n == len("the cat sat") and first.c[-1] == 6 and (second.n, second.c) == (0, [0])


def test_jobs_agree_with_the_libraries_on_a_table(spark, sf001, library, model):
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in encoded_documents(spark, sf001).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    for r in document_token_counts(spark, sf001).collect():
        text = texts[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text, add_special_tokens=False).ids))
        assert r.over_limit == (r.n_tokens > 512)
