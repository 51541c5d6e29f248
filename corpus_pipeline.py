"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes all that the one before it kept.  Its result is written to
the shared folder and read back, so a failed stage starts again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.bpe import read_vocabulary
from fretewise.llm.byte_bpe import encode_texts
from fretewise.llm.contamination import benchmark_passages
from fretewise.llm.jaccard_join import near_duplicate_rows
from fretewise.llm.language_id import UNKNOWN, learn_languages, with_language
from fretewise.llm.secrets import find_secrets, without_secrets
from fretewise.llm.tables import free_name, read_corpus_table, staged, tokenizer_file

#: Share of the probability that the most probable language must have.
LEAST_SURE = 0.5


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language; texts without letters go."""
    model = learn_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    if not model.languages:
        return docs
    found = with_language(docs, model, out=(own := free_name(docs, "_language")))
    return found.where((F.col(own)["lang"] != UNKNOWN) & (F.col(own)["score"] >= LEAST_SURE)).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; a repeated row stays once."""
    code = free_name(docs, "_text")
    copies = near_duplicate_rows(docs).where("is_copy").select("doc_id", F.col("text_hash").alias(code)).distinct()
    kept = docs.withColumn(code, F.xxhash64("text")).join(copies, ["doc_id", code], "left_anti")
    return kept.dropDuplicates(["doc_id", code]).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none and stay."""
    found = benchmark_passages(docs, read_corpus_table(spark, sf_dir, "benchmark"), out=(own := free_name(docs, "_passages")))
    return found.where(F.col(own)["n_hit"] == 0).select(docs.columns)


def secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mask and ``n_chars`` brought in line; null and empty texts stay as they are."""
    found = find_secrets(docs, out=(own := free_name(docs, "_secrets"))).withColumn("text", without_secrets(F.col("text"), F.col(own)))
    changed = F.size(own) > 0
    return found.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; smaller memos than by default, as the stages before have grown the executors."""
    vocabulary = read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken"))
    return encode_texts(docs, vocabulary, states=30_000, pieces=300_000).select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", identified_language),
    ("near_copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", secrets_masked),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
