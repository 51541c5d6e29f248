"""Benchmark passages inside training documents, found by one Aho-Corasick automaton.

Texts are compared as words: ASCII letters lower-cased, everything but
letters, digits and non-ASCII characters a separator.  Each run of
``window`` words of a benchmark item is one pattern (a shorter item is one
pattern as a whole).  A document is scanned once against all patterns, and
every match is mapped back to its words and to its place in the original text.

Null and empty texts have no words, so they contain nothing and are found
nowhere.  Items without an id still mark words, but aren't listed.
"""

from __future__ import annotations

import bisect
from functools import lru_cache
from typing import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.memo import take_over
from fretewise.llm.tables import read_corpus_table

#: A to Z become lower case, the other separators a space; bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
#: Words that one automaton holds at most, about 1 GB for every ten million; more items take more scans.
MAX_PATTERN_WORDS = 1_000_000
FOUND = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: int, end: int>>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def spaced(words: list[bytes]) -> str:
    """Words between single spaces, one character for each byte, as the automaton reads them."""
    return f" {b' '.join(words).decode('latin-1')} "


class PassageFinder:
    """The automaton over all windows of all items; each window knows its length and its items."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        holders: dict[str, tuple[int, set[str | None]]] = {}
        for item, text in items:
            words = words_of(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                part = words[start:start + window]
                holders.setdefault(spaced(part), (len(part), set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for pattern, value in holders.items():
            self.automaton.add_word(pattern, value)
        if holders:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> dict:
        """Words, hit words, items found, and the hit stretches of the original text in characters."""
        words = words_of(text)
        found = {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
        if not words or not self.automaton:
            return found
        starts: list[int] = []
        stretches: list[list[int]] = []  # of hit words, end exclusive, in order and apart
        items: set[str | None] = set()
        for at, (length, holders) in self.automaton.iter(spaced(words)):
            if not starts:
                place = 1
                for word in words:
                    starts.append(place)
                    place += len(word) + 1
            end = bisect.bisect_left(starts, at)
            start = end - length
            items |= holders
            while stretches and start <= stretches[-1][0]:
                stretches.pop()
            if stretches and start <= stretches[-1][1]:
                stretches[-1][1] = max(end, stretches[-1][1])
            else:
                stretches.append([start, end])
        if stretches:
            found |= {"n_hit": sum(b - a for a, b in stretches), "items": sorted(items - {None})}
            found["spans"] = self.original(text, stretches)
        return found

    @staticmethod
    def original(text: str, stretches: list[list[int]]) -> list[dict[str, int]]:
        """Stretches of words as stretches of the text's characters."""
        data = text.encode()
        marks, place = [], 0
        clean = data.translate(WORD_BYTES)
        for word in clean.split():
            place = clean.index(word, place)
            marks.append((place, place + len(word)))
            place += len(word)
        spans, seen, chars = [], 0, 0
        for a, b in stretches:
            ends = []
            for byte in (marks[a][0], marks[b - 1][1]):
                chars += len(data[seen:byte].decode())
                seen = byte
                ends.append(chars)
            spans.append({"start": ends[0], "end": ends[1]})
        return spans


@lru_cache(maxsize=2)
def finder_of(items: tuple[tuple[str | None, str], ...], window: int) -> PassageFinder:
    return PassageFinder(items, window)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                       out: str = "passages") -> DataFrame:
    """``docs`` with a struct ``out``: ``n_words``, ``n_hit``, ``items`` and ``spans`` of benchmark passages.

    The benchmark (``item_id``, ``text``) travels to the tasks, so its size
    is checked first: beyond ``MAX_PATTERN_WORDS`` it must be scanned for in
    several calls, each over a part of the items.
    """
    sized = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > 8 * MAX_PATTERN_WORDS:
        raise ValueError(f"the benchmark has {size} bytes; scan for it in parts of at most {8 * MAX_PATTERN_WORDS}")
    items = tuple(sorted(((r.item_id, r.text) for r in sized.collect()), key=lambda x: (x[0] or "", x[1])))

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        take_over()
        finder = finder_of(items, window)
        kind = pa.struct([
            ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ])
        for texts in batches:
            yield pa.array([finder.find(t.as_py()) for t in texts], kind)

    return docs.withColumn(out, find(F.col(text)))


def contaminated_documents(spark: SparkSession, data_dir: str, window: int = 10) -> DataFrame:
    """For every document: how many of its words lie in benchmark passages, and of which items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read_corpus_table(spark, data_dir, "benchmark"), window)
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"),
        "passages.spans",
    )
