"""Exact token counts at every prefix of a text, by dynamic programming.

``last[i]`` is the token that ends the encoding of the first ``i`` bytes and
``count[i]`` its number of tokens: the one token ending at ``i`` that may
follow ``last`` at its own start.  One pass over a pre-token therefore gives
the count of all its prefixes, and sums over pre-tokens give those of the
whole text.  Truncation and budget questions read the stored counts; nothing
is encoded again.

Null and empty texts have no tokens.  Special strings inside a text are one
token each, as the tokenizer's file declares them.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.bpe import SPLIT, Vocabulary, read_vocabulary, vocabulary_of
from fretewise.llm.memo import Memo, using
from fretewise.llm.tables import read_corpus_table, tokenizer_file

#: Memoised pre-tokens in a Python worker; beyond these they are forgotten and counted again.
PIECES = 200_000


def prefix_counts(piece: bytes, vocabulary: Vocabulary) -> list[int]:
    """Tokens in the encoding of each prefix of one pre-token, by its length in bytes (0 first)."""
    child, token_at, fits = vocabulary.child, vocabulary.token_at, vocabulary.fits
    size = len(piece)
    count, last = [0] * (size + 1), [-1] * (size + 1)
    for start in range(size):
        node, before, more = 0, last[start], count[start] + 1
        for end in range(start, size):
            node = child.get(node * 256 + piece[end])
            if node is None:
                break
            token = token_at.get(node)
            if token is not None and not count[end + 1] and (before < 0 or fits(before, token)):
                count[end + 1], last[end + 1] = more, token
    return count


class TokenCounter:
    """Counts of whole texts and of all their prefixes."""

    def __init__(self, content: bytes):
        self.vocabulary = vocabulary_of(content)
        special = [t["content"] for t in json.loads(content).get("added_tokens", ())] if content.lstrip()[:1] == b"{" else []
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: Memo[str, int] = Memo(PIECES)

    def forget(self) -> None:
        self.known = Memo(PIECES)
        counter_of.cache_clear()
        vocabulary_of.cache_clear()

    def parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """``text`` cut at special strings, each part with whether it is one."""
        at = 0
        for match in self.special.finditer(text) if self.special else ():
            yield text[at:match.start()], False
            yield match[0], True
            at = match.end()
        yield text[at:], False

    def count(self, text: str) -> int:
        """Tokens of the whole text: the last entry of its prefix counts."""
        total, known = 0, self.known
        for part, special in self.parts(text):
            if special:
                total += 1
                continue
            for piece in SPLIT.findall(part):
                n = known.young.get(piece) or known.find(piece)
                if n is None:
                    n = prefix_counts(piece.encode(), self.vocabulary)[-1]
                    if len(piece) < 64:
                        known.put(piece, n)
                total += n
        return total

    def at_prefixes(self, text: str) -> np.ndarray:
        """``n + 1`` counts: entry ``i`` is the token count of the first ``i`` characters.

        A cut can change how the text before it splits in three places, which
        are counted as the cut leaves them: inside white space (one run up
        to the cut), inside a contraction, and inside a special string.
        """
        counts, total, before, plain = [0], 0, 0, ""
        for part, special in self.parts(text):
            if special:  # cut short, it reads on from the plain text before it
                counts += [before + self.count(plain + part[:i]) for i in range(1, len(part))]
                total += 1
                counts.append(total)
                continue
            at, before, plain = 0, total, part
            while at < len(part):
                space = regex.match(r"\p{White_Space}*", part, pos=at).end()
                inside = self.by_character(part[at:space])
                counts += [total + n for n in inside[1:]]
                if space == len(part):
                    total += inside[-1]
                    break
                lead = space - 1 if space > at and part[space - 1] == " " else space
                pieces = SPLIT.findall(part[at:lead] + "x")[:-1] if lead == space else [part[at:lead]] if lead > at else []
                total += sum(self.by_character(p)[-1] for p in pieces)
                match = SPLIT.match(part, lead)
                word = match[0]
                if word[0] == "'" and len(word) > 1:
                    inside = [self.count(word[:i]) for i in range(len(word) + 1)]
                else:
                    inside = self.by_character(word)
                counts += [total + n for n in inside[1 + space - lead:]]
                total += inside[-1]
                at = match.end()
        return np.array(counts, np.int32)

    def by_character(self, piece: str) -> list[int]:
        """Prefix counts of one pre-token at its character boundaries."""
        counts, ends = prefix_counts(piece.encode(), self.vocabulary), [0]
        for c in piece:
            ends.append(ends[-1] + len(c.encode()))
        return [counts[e] for e in ends]

    def fitting(self, text: str, budget: int) -> int:
        """Characters of the longest prefix that takes at most ``budget`` tokens."""
        return int(np.flatnonzero(self.at_prefixes(text) <= budget)[-1])


@lru_cache(maxsize=2)
def counter_of(content: bytes) -> TokenCounter:
    return TokenCounter(content)


def over_texts(vocabulary: bytes, kind: str, of: Callable[[TokenCounter, str], object]) -> Callable[[Column | str], Column]:
    """A column function that applies ``of`` to each text; null counts as empty."""

    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_of(vocabulary)
        result = pa.list_(pa.int32()) if kind == "array<int>" else pa.int64()
        return using(counter, (pa.array([of(counter, t.as_py() or "") for t in texts], result) for texts in batches))

    return run


def token_count(vocabulary: bytes) -> Callable[[Column | str], Column]:
    """Text to its number of tokens."""
    return over_texts(vocabulary, "long", lambda counter, text: counter.count(text))


def token_prefix_counts(vocabulary: bytes) -> Callable[[Column | str], Column]:
    """Text to the array of token counts at every character, the empty prefix first."""
    return over_texts(vocabulary, "array<int>", lambda counter, text: counter.at_prefixes(text))


def characters_within(vocabulary: bytes, budget: int) -> Callable[[Column | str], Column]:
    """Text to the length of its longest prefix within ``budget`` tokens."""
    return over_texts(vocabulary, "long", lambda counter, text: counter.fitting(text, budget))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    vocabulary = read_vocabulary(vocabulary_path or tokenizer_file("byte_bpe_50k.json"))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.withColumn("n_tokens", token_count(vocabulary)("text")).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
