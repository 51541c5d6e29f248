"""Removal of passages that an earlier document has, too, to the byte.

Every byte is removed that lies in a string of ``length`` bytes which also
starts somewhere in a document with a smaller id.  All strings of all documents
are judged on the input; nothing is compared across two documents' border.

Texts that an earlier document repeats as a whole are settled first.  Then:

1. Of each string, the smallest hash among its ``ANCHOR`` byte parts is its
   anchor.  Equal strings have equal anchors, and neighbours mostly share one,
   so a document has one anchor for some twenty bytes.
2. Documents learn which of their anchors others have, too.
3. Only the stretches around those anchors travel, to where all stretches of
   the same anchor meet.  There each string finds the smallest id that has it.

Null and empty texts have nothing to remove.  Rows with a null id are kept
whole and don't count as earlier; rows that share an id don't count as earlier
than each other.  Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.memo import take_over
from fretewise.llm.packed import buckets_for, token_codes, tokens_elsewhere
from fretewise.llm.shingles import BACKWARD, BYTE_VALUES, FORWARD, mixed
from fretewise.llm.slices import slices
from fretewise.llm.tables import free_name, read_corpus_table, staged
from fretewise.operators.joins import fits_broadcast

ANCHOR = 26
#: Stretches are compared in so many times more parts than a shuffle has, since each becomes a row for every place.
FINER = 16
#: Rows of one number that are sent to every task at most; more are joined by a shuffle.
MAX_BROADCAST = 1_000_000
STRETCHES = ["bucket", "key", "id", "start", "size", "data"]


def part_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` bytes."""
    count = max(0, len(codes) - size + 1)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[codes] * FORWARD.up_to(len(codes)))])
        return mixed((sums[size:size + count] - sums[:count]) * BACKWARD.up_to(count))


def anchors_of(data: bytes, length: int) -> np.ndarray:
    """The anchor of the string of ``length`` bytes at each place."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    low, width, window = part_hashes(np.frombuffer(data, np.uint8), ANCHOR), 1, length - ANCHOR + 1
    count = len(low) - window + 1
    while width * 2 <= window:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:count], low[window - width:window - width + count])


def runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def anchor_runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of each run of strings that have one anchor in common.

    The smallest of many hashes is a small number, so anchors are mixed once
    more: buckets are ranges of values, and the first would get most of them.
    """
    anchors = anchors_of(data, length)
    begin = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)])
    return mixed(anchors[begin]), begin, np.append(begin[1:], len(anchors))


def shared_stretches(data: bytes, shared: np.ndarray, length: int, buckets: int) -> Iterator[tuple[int, int, bytes]]:
    """(``bucket``, ``start``, bytes) around each run of strings whose common anchor is in ``shared``."""
    anchors, begin, end = anchor_runs(data, length)
    codes = token_codes(anchors, buckets)
    for i in np.flatnonzero(np.isin(codes, shared)):
        yield int(codes[i] >> np.uint64(32)) * FINER + int(codes[i]) % FINER, int(begin[i]), data[begin[i]:end[i] + length - 1]


def seen_before(table: pa.Table, length: int) -> pa.Table:
    """The answers of one bucket: for each stretch, the runs of its strings that a smaller id has."""
    keys, ids, starts = (table.column(n).to_numpy() for n in ("key", "id", "start"))
    pieces = table.column("data").to_pylist()
    sizes = np.array([len(p) for p in pieces])
    hashes = part_hashes(np.frombuffer(b"".join(pieces), np.uint8), length)
    offsets = np.concatenate([[0], np.cumsum(sizes)])[:-1]
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    values = hashes[offsets[owner] + place]
    order = np.lexsort((ids[owner], values))
    ranked = values[order]
    first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    smallest = ids[owner[order]][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    late = np.zeros(len(order), bool)
    late[order] = ids[owner[order]] > smallest
    edge = np.concatenate([[True], owner[1:] != owner[:-1]])  # a run ends with its stretch
    begin = np.flatnonzero(late & (edge | ~np.concatenate([[False], late[:-1]])))
    end = np.flatnonzero(late & (np.append(edge[1:], True) | ~np.append(late[1:], False)))
    return pa.table({
        "key": pa.array(keys[owner[begin]], pa.int64()),
        "start": pa.array(starts[owner[begin]] + place[begin], pa.int64()),
        "end": pa.array(starts[owner[end]] + place[end] + length, pa.int64()),
    })


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50, out: str = "kept") -> DataFrame:
    """``docs`` with a struct ``out``: ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``data``, the bytes left."""
    row_key = F.xxhash64(key, text).alias("key")
    rows = docs.where(F.col(key).isNotNull() & (F.octet_length(text) >= length)).select(row_key, F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    digests = staged(rows.select("key", "id", F.octet_length("text").cast("long").alias("end"), F.md5("text").alias("digest")), "text-digests")
    size = digests.agg(F.sum("end")).first()[0] or 0
    tokens = size // (length - ANCHOR)
    buckets = buckets_for(docs, tokens)
    least = digests.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    copies = staged(digests.join(least, "digest").where("id > least").select("key", F.lit(0).cast("long").alias("start"), "end").distinct(), "copied-texts")
    known = copies.select("key")
    rows = rows.join(F.broadcast(known) if fits_broadcast(known, MAX_BROADCAST) else known, "key", "left_anti")

    def anchors(keys: pa.Array, texts: pa.Array) -> dict[int, np.ndarray]:
        return {k.as_py(): np.unique(anchor_runs(t.as_py().encode(), length)[0]) for k, t in zip(keys, texts)}

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, count in slices(batch.column(2)):
                least: dict[bytes, int] = {}
                rows: list[tuple] = []
                part = batch.slice(at, count)
                order = np.argsort(part.column(1).to_numpy(), kind="stable")
                for i in order:
                    k, doc, text, codes = (c[int(i)].as_py() for c in part.columns)
                    shared = np.frombuffer(codes, np.uint64)
                    for bucket, start, data in shared_stretches(text.encode(), shared, length, buckets):
                        if least.setdefault(data, doc) < doc:  # an earlier document of this pack has all of it
                            rows.append((k % buckets, k, doc, start, len(data), b""))
                        else:
                            rows.append((bucket, k, doc, start, 0, data))
                if rows:
                    kinds = [*[pa.int64()] * 5, pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], STRETCHES)

    def answers(table: pa.Table) -> pa.Table:
        take_over()
        done = table.filter(pc.greater(table.column("size"), 0))
        told = pa.table({"key": done.column("key"), "start": done.column("start"), "end": pc.add(done.column("start"), done.column("size"))})
        rest = table.filter(pc.equal(table.column("size"), 0))
        return pa.concat_tables([told, seen_before(rest, length)]) if len(rest) else told

    found = tokens_elsewhere(rows.select("key", "text"), anchors, buckets, tokens)
    shared = staged(found.select("key", "codes"), "shared-anchors")
    sent = rows.join(shared, "key")
    runs_found = sent.select("key", "id", "text", "codes").mapInArrow(
        stretches, "bucket long, key long, id long, start long, size long, data binary").groupBy("bucket").applyInArrow(
        answers, "key long, start long, end long")
    spans = staged(runs_found.union(copies).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")

    @F.arrow_udf("struct<n_bytes: long, n_removed: long, n_spans: long, data: binary>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        take_over()
        kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("data", pa.binary())])
        for texts, lists in batches:
            for at, count in slices(texts):
                yield pa.array([kept(t.as_py(), s.as_py()) for t, s in zip(texts.slice(at, count), lists.slice(at, count))], kind)

    of, own, removed = (free_name(docs, name) for name in ("_key", "_own", "_spans"))
    joined = docs.drop(out).withColumn(of, F.xxhash64(key, text)).join(
        spans.select(F.col("key").alias(own), F.col("spans").alias(removed)), F.col(of) == F.col(own), "left")
    return joined.withColumn(out, cut(F.col(text), F.col(removed))).drop(of, own, removed)


def kept(text: str | None, spans: list[dict] | None) -> dict:
    """What is left of a text without ``spans``, which may overlap."""
    data = (text or "").encode()
    left, at, removed, count = [], 0, 0, 0
    last = -1
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > last:
            count += 1
        left.append(data[at:max(at, start)])
        removed += max(0, end - max(at, start))
        at = last = max(at, end)
    left.append(data[at:])
    return {"n_bytes": len(data), "n_removed": removed, "n_spans": count, "data": b"".join(left)}


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: bytes, bytes removed as repeats of earlier documents, and a digest of what is left."""
    docs = without_repeats(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.data", 256).alias("kept_sha256"))
