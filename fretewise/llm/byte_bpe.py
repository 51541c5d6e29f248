"""Byte-level byte-pair encoding as a finite-state transducer, and streaming decoding.

The merges are compiled into a non-deterministic transducer whose states say
which token ended last and which vocabulary prefix has been read since.  It is
made deterministic lazily: a set of such hypotheses becomes one state when a
text first reaches it, and its arcs are memoised.  A token leaves the
transducer as soon as all hypotheses agree on it, at most one longest token
after its last byte, so no text is held back or read twice.

Nulls encode to an empty list.  An empty list decodes to an empty text.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import batched
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.bpe import SPLIT, Vocabulary, read_vocabulary, vocabulary_of
from fretewise.llm.memo import Memo, using
from fretewise.llm.slices import slices
from fretewise.llm.tables import read_corpus_table, tokenizer_file

#: Memoised states and pre-tokens in a Python worker; beyond these they are forgotten and computed again.
STATES, PIECES = 120_000, 400_000
#: Marks of arcs met once, a byte each (a prime number spreads them).  Where two arcs share one, the second is made at once.
MARKS = 4_194_301

#: Bytes at the end of a pre-token that are read without making arcs.
SHORT = 64
#: Characters from which on a text's pre-tokens are taken one by one instead of as a list.
LONG = 1_000_000


def agreed(pending: list[tuple[int, ...]]) -> tuple[int, ...]:
    """The tokens with which all of ``pending`` begin."""
    low, high = min(pending), max(pending)
    n = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    return low[:n]


class Transducer:
    """Bytes of one pre-token in, token ids out.

    A state is ``(last emitted token, hypotheses)``; a hypothesis is the
    tokens it would still emit and its trie node, 0 where a token has just
    ended.  Exactly one hypothesis of a state stands at node 0: the encoding
    of what has been read.
    """

    def __init__(self, vocabulary: Vocabulary, most_states: int = STATES):
        self.most_states = most_states
        self.tables = vocabulary.child, vocabulary.token_at, vocabulary.inner, vocabulary.fits
        self.reset()

    def reset(self) -> None:
        self.states = [(-1, (((), 0),))]
        self.number = {self.states[0]: 0}
        self.arcs: dict[int, tuple[tuple[int, ...], int]] = {}
        self.pairs: dict[int, bool] = {}
        self.met = bytearray(MARKS)

    def read(self, last: int, hypotheses: Iterable[tuple], data: Iterable[int]) -> Iterable[tuple]:
        """What more bytes leave of the hypotheses and add to them."""
        child, token_at, inner, fits = self.tables
        node_after, token_of, pairs = child.get, token_at.get, self.pairs
        for byte in data:
            reached = []
            for pending, node in hypotheses:
                node = node_after(node * 256 + byte)
                if node is None:
                    continue
                if node in inner:
                    reached.append((pending, node))
                token = token_of(node)
                if token is not None:
                    before = pending[-1] if pending else last
                    if before >= 0:
                        pair = before << 20 | token
                        right = pairs.get(pair)
                        if right is None:
                            right = pairs[pair] = fits(before, token)
                        if not right:
                            continue
                    reached.append(((*pending, token), 0))
            hypotheses = reached
        return hypotheses

    def arc(self, state: int, byte: int) -> tuple[tuple[int, ...], int]:
        """Determinise one arc: the tokens it emits and the state it reaches."""
        last, hypotheses = self.states[state]
        reached = self.read(last, hypotheses, (byte,))
        emitted = agreed([pending for pending, _ in reached])
        if emitted:
            last, reached = emitted[-1], [(pending[len(emitted):], node) for pending, node in reached]
        key = (last, tuple(reached))
        to = self.number.setdefault(key, len(self.states))
        if to == len(self.states):
            self.states.append(key)
        self.arcs[state * 256 + byte] = found = (emitted, to)
        return found

    def encode(self, piece: bytes) -> list[int]:
        """Follow the known arcs; where they end, make the next one if it is met again.

        Else the few bytes left are read with the hypotheses themselves: most
        rare words come once, and their arcs would never be used.
        """
        if len(self.states) > self.most_states or len(self.pairs) > 4 * self.most_states:
            self.reset()
        ids: list[int] = []
        state, known = 0, self.arcs.get
        for at, byte in enumerate(piece):
            found = known(state * 256 + byte)
            if found is None:
                mark = (state * 256 + byte) % MARKS
                if len(piece) - at <= SHORT and not self.met[mark]:
                    self.met[mark] = 1
                    reached = self.read(*self.states[state], piece[at:])
                    return [*ids, *next(pending for pending, node in reached if node == 0)]
                found = self.arc(state, byte)
            emitted, state = found
            if emitted:
                ids += emitted
        return ids + list(next(pending for pending, node in self.states[state][1] if node == 0))


class Encoder:
    """Whole texts to ids: every match of the split pattern goes through the transducer, repeated ones once."""

    def __init__(self, vocabulary: Vocabulary, states: int = STATES, pieces: int = PIECES):
        self.transducer = Transducer(vocabulary, states)
        self.known: Memo[str, bytes] = Memo(pieces)

    def encode(self, text: str) -> np.ndarray:
        young = self.known.young.get
        pieces = SPLIT.findall(text) if len(text) < LONG else (match[0] for match in SPLIT.finditer(text))
        return np.frombuffer(b"".join([young(piece) or self.piece(piece) for piece in pieces]), np.int32)

    def forget(self) -> None:
        self.transducer.reset()
        self.known = Memo(self.known.size)
        encoder_of.cache_clear()
        vocabulary_of.cache_clear()

    def piece(self, piece: str) -> bytes:
        ids = self.known.find(piece)
        if ids is None:
            ids = array("i", self.transducer.encode(piece.encode())).tobytes()
            if len(piece) < 64:
                self.known.put(piece, ids)
        return ids


class Utf8Stream:
    """Incremental UTF-8 state machine: bytes in any cut, complete characters out.

    The state is the unfinished character at the end of what was fed, at
    most three bytes.  Bytes that can't be part of a character become U+FFFD.
    """

    def __init__(self) -> None:
        self.open = b""

    def feed(self, data: bytes) -> str:
        data = self.open + data
        cut = len(data)
        for back in range(1, min(3, cut) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a lead byte: is its character complete?
                if byte < 0xF5 and back < 2 + (byte >= 0xE0) + (byte >= 0xF0):
                    cut -= back
                break
            if byte < 0x80:
                break
        self.open = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def close(self) -> str:
        rest, self.open = self.open, b""
        return rest.decode("utf-8", "replace")


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], step: int = 4096) -> Iterator[str]:
    """The text of a stream of ids, given out in pieces of about ``step`` tokens."""
    stream = Utf8Stream()
    for part in batched(ids, step):
        yield stream.feed(b"".join(map(tokens.__getitem__, part)))
    yield stream.close()


@lru_cache(maxsize=2)
def encoder_of(content: bytes, states: int = STATES, pieces: int = PIECES) -> Encoder:
    return Encoder(vocabulary_of(content), states, pieces)


def id_lists(lists: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *lists])))


def by_slice(convert: Callable[[pa.Array], pa.Array], batches: Iterator[pa.Array], rows: int = 256) -> Iterator[pa.Array]:
    """``convert`` over short slices, so that a worker holds the results of a few texts only."""
    for batch in batches:
        parts = slices(batch) if pa.types.is_string(batch.type) else ((i, rows) for i in range(0, max(1, len(batch)), rows))
        for start, count in parts:
            yield convert(batch.slice(start, count))


def bpe_encoder(vocabulary: bytes, states: int = STATES, pieces: int = PIECES) -> Callable[[Column | str], Column]:
    """A column function: text to ``array<int>`` of token ids, special tokens read as plain text.

    ``states`` and ``pieces`` bound what a Python worker memoises.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(vocabulary, states, pieces)
        return using(encoder, by_slice(lambda texts: id_lists([encoder.encode(t.as_py() or "") for t in texts]), batches))

    return encode


def decoded(lists: pa.Array, tokens: dict[int, bytes]) -> pa.Array:
    return pa.array(["".join(decode_stream(x.values.to_numpy().tolist() if x.is_valid else (), tokens)) for x in lists], pa.string())


def bpe_decoder(vocabulary: bytes) -> Callable[[Column | str], Column]:
    """A column function: ``array<int>`` of token ids back to text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary_of(vocabulary).tokens
        return by_slice(lambda lists: decoded(lists, tokens), batches)

    return decode


def bpe_round_trip(vocabulary: bytes) -> Callable[[Column | str], Column]:
    """A column function: text to its token ids and the text decoded from them, both in one Python worker."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, tokens = encoder_of(vocabulary), vocabulary_of(vocabulary).tokens

        def convert(texts: pa.Array) -> pa.Array:
            ids = id_lists([encoder.encode(t.as_py() or "") for t in texts])
            return pa.StructArray.from_arrays([ids, decoded(ids, tokens)], ["ids", "text"])

        return using(encoder, by_slice(convert, batches))

    return there_and_back


def encode_texts(docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "token_ids",
                 states: int = STATES, pieces: int = PIECES) -> DataFrame:
    """``docs`` with the token ids of ``text``; a column of the name ``ids`` is replaced."""
    return docs.withColumn(ids, bpe_encoder(vocabulary, states, pieces)(F.col(text)))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of both directions.

    ``ids_sha256`` covers the decimal ids joined by a space, ``decoded_sha256``
    the decoded text's bytes, so two runs or two encoders can be compared
    without keeping the ids.
    """
    vocabulary = read_vocabulary(vocabulary_path or tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", bpe_round_trip(vocabulary)("text").alias("trip"))
    return docs.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("trip.ids", " "), 256).alias("ids_sha256"),
        F.sha2("trip.text", 256).alias("decoded_sha256"),
    )
