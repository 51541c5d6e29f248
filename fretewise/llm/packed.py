"""Which tokens of a document also occur in another one, asked for very many tokens at once.

A row for each token would cost several times its 8 bytes.  Here the tokens
of a pack of documents travel together, dealt to buckets by value: 4 bytes
each, next to one key for each document and bucket.  A token is then told by
its bucket and 32 more bits, so about one in a thousand is taken for shared
though it isn't.  Use the answer to rule out, not to decide.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fretewise.llm.memo import take_over
from fretewise.llm.slices import slices

#: Tokens that a bucket holds on average, 4 bytes each.
BUCKET = 8_000_000
#: Tokens of the documents whose answers are joined at once, 8 bytes for each that is shared.
PART = 2_000_000
#: Tokens of a bucket that are compared at once.
RANGE = 250_000
NAMES, PACKED = ["bucket", "keys", "sizes", "tokens", "common", "settled"], \
    "bucket long, keys binary, sizes binary, tokens binary, common binary, settled boolean"


def token_codes(tokens: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and lower half of each 64-bit token, as one number."""
    bucket = (tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return (bucket << np.uint64(32)) | (tokens & np.uint64(0xFFFFFFFF))


def packed_rows(keys: np.ndarray, sets: list[np.ndarray], buckets: int) -> Iterator[tuple]:
    """The messages of one pack.

    A token that several of its documents have is settled here: they are told
    so directly, and it travels once, without a document, as ``common``.  So a
    very frequent token isn't sent for each document that has it.
    """
    codes = token_codes(np.concatenate(sets), buckets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    bucket = codes >> np.uint64(32)
    again = codes[1:] == codes[:-1]
    repeated = np.concatenate([again, [False]]) | np.concatenate([[False], again])
    first = ~np.concatenate([[False], again])

    def message(at: np.ndarray, number: int, settled: bool) -> tuple:
        at = at[np.argsort(owner[at], kind="stable")]
        owners, sizes = np.unique(owner[at], return_counts=True)
        sent = codes[at] if settled else codes[at].astype(np.uint32)
        return number, keys[owners].tobytes(), sizes.astype(np.int32).tobytes(), sent.tobytes(), b"", settled

    if repeated.any():
        yield message(np.flatnonzero(repeated), int(keys[0] % buckets), True)
    for part, common in ((~repeated, False), (repeated & first, True)):
        place = np.flatnonzero(part)
        cuts = np.searchsorted(bucket[place], np.arange(buckets + 1, dtype=np.uint64))
        for b in np.flatnonzero(np.diff(cuts)):
            at = place[cuts[b]:cuts[b + 1]]
            yield (int(b), b"", b"", b"", codes[at].astype(np.uint32).tobytes(), False) if common else message(at, int(b), False)


def shared_tokens(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and codes of one bucket's tokens that another document has, a range of values at a time."""
    for settled in (True, False):
        part = table.filter(pc.equal(table.column("settled"), settled))
        keys, sizes, tokens, common = (np.frombuffer(b"".join(part.column(n).to_pylist()), t) for n, t in (
            ("keys", np.int64), ("sizes", np.int32), ("tokens", np.uint64 if settled else np.uint32), ("common", np.uint32)))
        if settled:
            yield np.repeat(keys, sizes), tokens
            continue
        bucket = np.uint64(table.column("bucket")[0].as_py() << 32)
        owner = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)
        edges = np.linspace(0, 1 << 32, 2 + len(tokens) // RANGE).astype(np.uint64)
        for low, high in zip(edges, edges[1:]):
            at = np.flatnonzero((tokens >= low) & (tokens < high))
            key, code = keys[owner[at]], tokens[at]
            order = np.lexsort((key, code))
            code, key = code[order], key[order]
            start = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[:len(code)])
            end = np.append(start[1:], len(code)).astype(int)[:len(start)]
            several = (key[start] != key[end - 1]) | np.isin(code[start], common[(common >= low) & (common < high)])
            held = np.repeat(several, end - start)
            yield key[held], code[held].astype(np.uint64) | bucket


def shared_of_bucket(table: pa.Table) -> pa.Table:
    """The answers of one bucket: each document's tokens that another one has."""
    take_over()
    keys, codes = zip(*shared_tokens(table))
    answers = codes_by_key(np.concatenate(keys), np.concatenate(codes))
    take_over()  # a long bucket outlasts the wait for an idle worker, which starts anew here
    return answers


def counts_of_bucket(table: pa.Table) -> pa.Table:
    """:func:`shared_of_bucket` without the tokens themselves."""
    take_over()
    keys, counts = zip(*(np.unique(key, return_counts=True) for key, _ in shared_tokens(table)))
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    answers = pa.table({"key": pa.array(found, pa.int64()), "count": pa.array(np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64))})
    take_over()
    return answers


def codes_by_key(key: np.ndarray, code: np.ndarray) -> pa.Table:
    """One row for each key, with all of its codes."""
    order = np.argsort(key, kind="stable")
    owners, sizes = np.unique(key, return_counts=True)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    code = code[order]
    parts = [code[a:b].tobytes() for a, b in zip(ends, ends[1:])]
    return pa.table({"key": pa.array(owners, pa.int64()), "count": pa.array(sizes, pa.int64()), "codes": pa.array(parts, pa.binary())})


def buckets_for(df: DataFrame, tokens: int) -> int:
    """So many buckets that none is large for the ``tokens`` of all documents, and one for each shuffle partition at least."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), tokens // BUCKET)


def dealt_counts(table: pa.Table, parts: int) -> pa.Table:
    """Answers as counts only, a few rows for all documents of a bucket, dealt by key."""
    keys, counts = table.column("key").to_numpy(), table.column("count").to_numpy()
    order = np.argsort(keys % parts, kind="stable")
    cuts = np.searchsorted(keys[order] % parts, np.arange(parts + 1))
    rows = [(int(p), keys[at].tobytes(), counts[at].tobytes()) for p in np.flatnonzero(np.diff(cuts)) for at in [order[cuts[p]:cuts[p + 1]]]]
    columns = list(zip(*rows)) or [(), (), ()]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("part", "keys", "counts"), columns, (pa.int64(), pa.binary(), pa.binary()))})


def summed_counts(table: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.int64)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)
    found, place = np.unique(keys, return_inverse=True)
    return pa.table({"key": pa.array(found), "shared": pa.array(np.bincount(place, counts, len(found)).astype(np.int64))})


def counts_elsewhere(docs: DataFrame, tokens_of: Callable[..., dict[int, np.ndarray]], buckets: int) -> DataFrame:
    """(``key``, ``shared``): how many of a key's tokens occur under another key, too; keys without any are left out."""
    counted = packed_tokens(docs, tokens_of, buckets).groupBy("bucket").applyInArrow(
        lambda table: dealt_counts(counts_of_bucket(table), buckets), "part long, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(summed_counts, "key long, shared long")


def dealt_codes(table: pa.Table, parts: int) -> pa.Table:
    """Answers of one bucket, a row for all documents of a part, dealt by key."""
    keys, counts, codes = table.column("key").to_numpy(), table.column("count").to_numpy(), table.column("codes").to_pylist()
    order = np.argsort(keys % parts, kind="stable")
    cuts = np.searchsorted(keys[order] % parts, np.arange(parts + 1))
    rows = [(int(p), keys[at].tobytes(), counts[at].tobytes(), b"".join(codes[i] for i in at))
            for p in np.flatnonzero(np.diff(cuts)) for at in [order[cuts[p]:cuts[p + 1]]]]
    columns = list(zip(*rows)) or [(), (), (), ()]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("part", "keys", "counts", "codes"), columns, (pa.int64(), *[pa.binary()] * 3))})


def joined_codes(table: pa.Table) -> pa.Table:
    """The answers of all buckets for the documents of one part."""
    take_over()
    keys, counts, codes = (np.frombuffer(b"".join(table.column(n).to_pylist()), t)
                           for n, t in (("keys", np.int64), ("counts", np.int64), ("codes", np.uint64)))
    return codes_by_key(np.repeat(keys, counts), codes)


def tokens_elsewhere(docs: DataFrame, tokens_of: Callable[..., dict[int, np.ndarray]], buckets: int, tokens: int) -> DataFrame:
    """(``key``, ``count``, ``codes``): tokens that occur under another key, too; keys without any are left out.

    ``codes`` holds their :func:`token_codes`.  A bucket answers many documents
    in one row: a row for each of them would make more rows the more buckets
    there are.  ``tokens`` is about how many tokens all documents have.
    """
    parts = 1 + tokens // PART
    dealt = packed_tokens(docs, tokens_of, buckets).groupBy("bucket").applyInArrow(
        lambda table: dealt_codes(shared_of_bucket(table), parts), "part long, keys binary, counts binary, codes binary")
    return dealt.groupBy("part").applyInArrow(joined_codes, "key long, count long, codes binary")


def packed_tokens(docs: DataFrame, tokens_of: Callable[..., dict[int, np.ndarray]], buckets: int) -> DataFrame:
    """The messages of all packs.

    ``tokens_of`` gets the columns of ``docs`` as arrays, the text last, and
    returns distinct 64-bit tokens by key.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take_over()
        for batch in batches:
            for start, count in slices(batch.columns[-1]):
                found = {k: t for k, t in tokens_of(*batch.slice(start, count).columns).items() if len(t)}
                if found:
                    rows = zip(*packed_rows(np.array(list(found), np.int64), list(found.values()), buckets))
                    kinds = [pa.int64(), *[pa.binary()] * 4, pa.bool_()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)], NAMES)

    return docs.mapInArrow(pack, PACKED)
