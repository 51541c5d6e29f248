"""A Merkle manifest of a dataset: one digest for all records, and a proof for each.

Records are leaves, in order within their part (a source, say).  While a part
has several nodes, every ``RUN`` consecutive ones become their joint digest;
what remains stands for the part, and the parts are joined the same way.  A
proof holds, level by level up to the root, the digests beside a node.  Who has
a record, its proof and the root can tell whether the record has changed.

The tree is built by time-forward processing.  Nodes are labelled so that
children come before their parents.  A queue ordered by label hands each digest
to the parent when its turn comes; a sweep in reversed order then hands the
proofs down to the leaves.  A task holds the queue of one block of leaves at a
time; between blocks, Spark's sorted shuffle is the external part of the queue.
So a part may hold any share of all records.

Nulls have a mark of their own in a record's digest, and a null part is a part
like others, before all others.  Rows that repeat a key are leaves of their own,
ordered by digest.  An empty table has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fretewise.llm.memo import take_over
from fretewise.llm.tables import staged
from fretewise.operators.joins import lookup
from fretewise.operators.keys import hex_bucket, surrogate_key, with_quantile_bucket

RUN = 3
#: Levels that a task builds at once: 6,561 nodes are below them.
LEVELS = 8
PROOF = "array<struct<before: string, after: string>>"


def joint_digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record_digest(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 of a record: each value with its length in bytes, a null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def block_tree(digests: list[str], height: int) -> tuple[str, list[tuple[tuple[str, str], ...]]]:
    """The node ``height`` levels above one block, and what each node of the block needs to get there."""
    queue = [(0, i, digest) for i, digest in enumerate(digests)]
    joined = []
    while queue[0][0] < height:
        level, first, digest = heappop(queue)
        run = [digest]
        while queue and queue[0][0] == level and queue[0][1] // RUN == first // RUN:
            run.append(heappop(queue)[2])
        joined.append((level, first, run))
        heappush(queue, (level + 1, first // RUN, joint_digest(run)))
    ahead = {(height, 0): ()}
    for level, first, run in reversed(joined):
        rest = ahead.pop((level + 1, first // RUN))
        for i in range(len(run)):
            ahead[level, first + i] = (("".join(run[:i]), "".join(run[i + 1:])), *rest)
    return queue[0][2], [ahead[0, i] for i in range(len(digests))]


def proof_array(proofs: list[tuple[tuple[str, str], ...]]) -> pa.Array:
    ends = [0]
    for p in proofs:
        ends.append(ends[-1] + len(p))
    steps = [step for p in proofs for step in p]
    fields = [pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["before", "after"]))


def block_trees(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Trees of all blocks of a task, whose nodes come in order.

    A block that is a whole part ends at a single node; others are raised by
    all ``levels``, also the last, shorter one.
    """
    take_over()
    held: list[tuple] = []
    block = RUN**levels

    def closed() -> pa.RecordBatch:
        parts, places, _, digests = map(list, zip(*held))
        height = levels if held[0][2] > block else next(h for h in range(levels + 1) if RUN**h >= len(held))
        top, proofs = block_tree(digests, height)
        columns = [pa.array(parts, pa.string()), pa.array(places, pa.int64()), pa.array([top] * len(held)), proof_array(proofs)]
        return pa.RecordBatch.from_arrays(columns, ["part", "place", "top", "proof"])

    for batch in batches:
        for node in zip(*(c.to_pylist() for c in batch.columns)):
            if held and (node[0] != held[0][0] or node[1] // block != held[0][1] // block):
                yield closed()
                held = []
            held.append(node)
    if held:
        yield closed()


def raised(nodes: DataFrame, levels: int) -> DataFrame:
    """(``part``, ``place``, ``top``, ``proof``) of ``nodes`` (``part``, ``place`` from 0, ``nodes`` of the part, ``digest``)."""
    dealt = nodes.select("part", "place", "nodes", "digest").repartition("part", F.floor(F.col("place") / RUN**levels))
    return dealt.sortWithinPartitions("part", "place").mapInArrow(
        lambda batches: block_trees(batches, levels), f"part string, place long, top string, proof {PROOF}")


def joined_above(low: DataFrame, high: DataFrame, block: int) -> DataFrame:
    """Hand the proofs of a level's nodes down to the blocks below them."""
    above = high.select(F.col("part").alias("_part"), F.col("place").alias("_place"), F.col("top").alias("_top"), F.col("proof").alias("_proof"))
    same = low["part"].eqNullSafe(above["_part"]) & (F.floor(low["place"] / block) == above["_place"])
    return low.join(above, same).select("part", "place", F.col("_top").alias("top"), F.concat("proof", "_proof").alias("proof"))


def part_trees(nodes: DataFrame, name: str, levels: int) -> DataFrame:
    """``raised`` up to the single node of each part."""
    block = RUN**levels
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    trees = [staged(raised(nodes, levels), name)]
    while most > block:
        tops = trees[-1].where(F.col("place") % block == 0).join(
            nodes.groupBy("part").agg(F.max("nodes").alias("nodes")).select(F.col("part").alias("_part"), "nodes"),
            F.col("part").eqNullSafe(F.col("_part")))
        nodes = tops.where(F.col("nodes") > block).select(
            "part", F.floor(F.col("place") / block).alias("place"), F.ceil(F.col("nodes") / block).alias("nodes"), F.col("top").alias("digest"))
        nodes, most = staged(nodes, name), -(-most // block)
        trees.append(staged(raised(nodes, levels), name))
    done = trees.pop()
    for low in reversed(trees):
        inside = low.join(done.select(F.col("part").alias("_part")).distinct(), F.col("part").eqNullSafe(F.col("_part")), "left_anti")
        done = joined_above(low, done, block).unionByName(inside)
    return done


def with_proofs(records: DataFrame, digest: str = "leaf", part: str = "source", key: str = "doc_id", levels: int = LEVELS) -> DataFrame:
    """``records`` with ``subroot`` (of their part), ``root`` and ``proof``.

    ``part`` is text and ``key`` a number; within a part, records ascend by ``key``.
    The other columns of ``records`` travel along, so pass only what is needed.
    """
    rows = staged(records.select(F.struct("*").alias("row"), F.col(part).alias("part"), F.col(key).alias("key"), F.col(digest).alias("digest")), "manifest-leaves")
    tagged = with_quantile_bucket(rows, "key", "near")
    order = [F.asc_nulls_first("key"), F.col("digest"), F.xxhash64("row")]
    placed = surrogate_key(tagged, "place", order, F.col("near"), ["part"]).withColumn("place", F.col("place") - 1).drop("near")
    sizes = staged(rows.groupBy("part").agg(F.count("*").alias("nodes")), "manifest-parts")
    leaves = staged(lookup(placed, sizes, "part", ["nodes"]), "manifest-places")
    inner = part_trees(leaves, "manifest-nodes", levels)

    tops = inner.where("place = 0").select("part", F.col("top").alias("digest"), F.lit(sizes.count()).cast("long").alias("nodes"))
    ordered = surrogate_key(tops, "place", [F.asc_nulls_first("part")], F.coalesce(hex_bucket(F.lower(F.hex("part")), 256), F.lit(-1)))
    named = staged(ordered.withColumn("place", F.col("place") - 1), "manifest-subroots")
    outer = part_trees(named.select(F.lit("all").alias("part"), "place", "nodes", "digest"), "manifest-roots", levels)
    whole = staged(named.select("part", "place", F.col("digest").alias("subroot")).join(
        outer.select("place", F.col("top").alias("root"), F.col("proof").alias("upper")), "place").drop("place"), "manifest-upper")

    found = inner.select(F.col("part").alias("_part"), F.col("place").alias("_place"), "proof")
    proved = leaves.join(found, leaves["part"].eqNullSafe(found["_part"]) & (leaves["place"] == found["_place"]))
    named_root = lookup(proved.select("row", "part", "proof"), whole, "part", ["subroot", "root", "upper"])
    return named_root.select("row.*", "subroot", "root", F.concat("proof", "upper").alias("proof"))


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that a record's digest leads to by ``proof``."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """One digest of all digests in a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
