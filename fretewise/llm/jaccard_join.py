"""Near-duplicate documents: an exact Jaccard join of shingle sets by a token-group matrix.

Two documents link when they share at least ``share`` of their combined
shingles; components of links are groups of near copies.  The join goes from
cheap tests on all documents to exact ones on few:

1. A document can only link if that share of its shingles occurs in other
   documents, too.  Shingles are dealt by value, packed, and counted.
2. What remains is partitioned into groups that hold similar documents
   together.  The token-group matrix lists, for each shingle, the groups
   whose union has it.
3. A linked document shares at least one of any ``n - share * n + 1`` of its
   shingles.  Its rarest ones, looked up in the matrix, name the groups that
   it may belong to.
4. In such a group, the overlap with the union bounds that with every member;
   only if it suffices are the members compared, exactly.

Equal sets are one set from the start, so copies cost nothing.  Inside a group
only the links that connect something new are kept.  No link between
different texts is lost, and no list of all pairs is ever made.

Texts without words have no shingles and link with nothing.  Rows with a null
id keep their number of shingles and have no component; rows that repeat an
id are all kept, and each text of an id has its own links.  Sets are compared by
64-bit hashes of their shingles.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.components import connected_components
from fretewise.llm.memo import take_over
from fretewise.llm.packed import buckets_for, counts_elsewhere
from fretewise.llm.shingles import mixed, shingle_hashes
from fretewise.llm.slices import slices
from fretewise.llm.tables import read_corpus_table, staged
from fretewise.operators.joins import fits_broadcast, lookup

#: Documents in a group of the matrix, and queries that one task compares with a group.
GROUP_SIZE, QUERIES = 2_048, 10_000

#: Rows of three numbers that are sent to every task at most; more are joined by a shuffle.
MAX_BROADCAST = 1_000_000


def set_key(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else 0


def shared_shingles(docs: DataFrame, text: str, size: int, buckets: int) -> DataFrame:
    """(``key``, ``shared``): for each set, how many of its shingles also occur in another; sets without any are left out."""
    def sets(texts: pa.Array) -> dict[int, np.ndarray]:
        return {set_key(s): s for t in texts if len(s := shingle_hashes(t.as_py(), size))}

    return counts_elsewhere(docs.select(text), sets, buckets)


def open_group(table: pa.Table, share: int) -> pa.Table:
    """Compare the queries sent to one group with its members; links that connect something new, as (``a``, ``b``)."""
    take_over()
    member = table.column("member").to_numpy()
    ids, lists = table.column("id").to_numpy(), table.column("tokens").combine_chunks()
    values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
    sizes = np.diff(ends)
    inside = np.flatnonzero(member)
    if not len(inside):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    tokens = np.concatenate([values[ends[i]:ends[i + 1]] for i in inside])
    owner = np.repeat(np.arange(len(inside)), sizes[inside])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    union, first = np.unique(tokens, return_index=True)
    last = np.append(first[1:], len(tokens))
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for q in np.flatnonzero(~member):
        own = values[ends[q]:ends[q + 1]]
        at = np.minimum(np.searchsorted(union, own), len(union) - 1)
        at = at[union[at] == own]
        if 100 * len(at) < share * len(own):  # the union bounds every member
            continue
        common = np.bincount(np.concatenate([owner[first[i]:last[i]] for i in at]), minlength=len(inside))
        for m in np.flatnonzero((100 * common >= share * (len(own) + sizes[inside] - common)) & (common > 0)):
            x, y = top(int(ids[q])), top(int(ids[inside[m]]))
            if x != y:
                root[x] = y
                links.append((x, y))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def linked_sets(sets: DataFrame, share: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the ``id`` values of ``sets`` (``id``, ``tokens``, ``least``: the smallest token)."""
    count = sets.count()
    spread = max(1, count * 2 // GROUP_SIZE)
    rough = sets.withColumn("rough", F.pmod(F.xxhash64("least"), F.lit(spread)))
    parts = rough.groupBy("rough").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("parts"))
    grouped = staged(rough.join(parts, "rough").withColumn("grp", F.xxhash64("rough", F.pmod(F.xxhash64("id"), "parts"))).select(
        "id", "grp", "tokens"), "shingle-groups")

    every = grouped.select("id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    matrix = grouped.select("grp", F.explode("tokens").alias("token")).distinct().groupBy("token").agg(F.collect_list("grp").alias("groups"))
    wide = staged(matrix.where("size(groups) > 1"), "token-groups")
    rare = F.sort_array(F.collect_list(F.struct(F.col("spread"), F.col("token"))))
    shared = every.join(wide.select("token", F.size("groups").alias("spread")), "token").groupBy("id", "n").agg(rare.alias("rare"))
    needed = F.col("n") - F.ceil(F.col("n") * share / 100) + 1  # so many shingles can't all be missing in a linked set
    probes = F.slice("rare", 1, F.greatest(F.lit(0), needed - (F.col("n") - F.size("rare"))).cast("int"))  # those in one group only come first
    asked = shared.select("id", F.explode(probes).alias("p")).select("id", "p.token").join(wide, "token")
    named = asked.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_set("groups"))).alias("groups"))
    ask = named.select("id", F.explode("groups").alias("grp")).union(grouped.select("id", "grp")).distinct()

    loads = ask.groupBy("grp").agg(F.ceil(F.count("*") / QUERIES).alias("tasks"))
    ask = staged(ask.join(loads, "grp"), "group-queries")
    queries = ask.join(grouped.select("id", "tokens"), "id").select(
        "grp", F.pmod(F.xxhash64("id"), "tasks").alias("task"), F.lit(False).alias("member"), "id", "tokens")
    members = grouped.join(ask.select("grp", "tasks").distinct(), "grp").select(
        "grp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task"), F.lit(True).alias("member"), "id", "tokens")
    return queries.union(members).groupBy("grp", "task").applyInArrow(lambda table: open_group(table, share), "a long, b long")


def near_duplicate_rows(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, share: int = 80) -> DataFrame:
    """For every row of ``docs``: ``key``, ``text_hash``, ``n_shingles``, ``component_id`` and ``is_copy``.

    The first row of a component has the smallest key, and of that the text
    with the smallest hash; all rows unlike it are copies.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    @F.arrow_udf("struct<set_key: long, n: long, least: long, tokens: array<long>>")
    def sets_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (batch.slice(*part) for batch in batches for part in slices(batch)):
            sets = [shingle_hashes(t.as_py(), size) for t in texts]
            ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
            yield pa.StructArray.from_arrays([
                pa.array(map(set_key, sets), pa.int64()), pa.array(map(len, sets), pa.int64()),
                pa.array([int(mixed(s).min().view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64))),
            ], ["set_key", "n", "least", "tokens"])

    @F.arrow_udf("struct<set_key: long, n: long>")
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        take_over()
        for texts in (batch.slice(*part) for batch in batches for part in slices(batch)):
            sets = [(set_key(s), len(s)) for s in (shingle_hashes(t.as_py(), size) for t in texts)]
            yield pa.StructArray.from_arrays([pa.array([k for k, _ in sets], pa.int64()), pa.array([n for _, n in sets], pa.int64())], ["set_key", "n"])

    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    known = staged(rows.select("id", "text_hash", signature("text").alias("s")).select("id", "text_hash", "s.*"), "shingle-sets")
    buckets = buckets_for(docs, known.agg(F.sum("n")).first()[0] or 0)
    firsts = known.where("n > 0 and id is not null").groupBy("set_key", "n").agg(F.min(F.struct("id", "text_hash")).alias("eldest"))

    shared = firsts.join(shared_shingles(rows, "text", size, buckets), F.col("set_key") == F.col("key"))
    linkable = staged(shared.where(F.col("shared") * 100 >= F.col("n") * share).select("key", "eldest.*"), "linkable-sets")
    if fits_broadcast(linkable, MAX_BROADCAST):
        linkable = F.broadcast(linkable)  # no shuffle of all texts for the few that can link
    found = rows.join(linkable, ["id", "text_hash"]).select("key", sets_of("text").alias("s"))
    sets = staged(found.where("key = s.set_key").select(F.col("key").alias("id"), "s.least", "s.tokens").dropDuplicates(["id"]), "linkable-shingles")
    components = connected_components(linked_sets(sets, share))

    leaders = staged(firsts.join(components, F.col("set_key") == F.col("node")).groupBy("component").agg(F.min("eldest").alias("leader")), "component-leaders")
    if fits_broadcast(leaders, MAX_BROADCAST):
        leaders = F.broadcast(leaders)  # no shuffle by component, of which one may be very large
    led = components.join(leaders, "component").select("node", "leader")
    named = firsts.join(led, F.col("set_key") == F.col("node"), "left").select("set_key", F.coalesce("leader", "eldest").alias("leader"))
    columns = [F.col("id").alias(key), "text_hash", F.col("n").alias("n_shingles")]
    alone = known.where("n = 0 or id is null").select(*columns, F.col("id").alias("component_id"), F.lit(False).alias("is_copy"))
    # Copies of one text share a key that may be very frequent.
    joined = lookup(known.where("n > 0 and id is not null"), staged(named, "set-leaders"), "set_key", ["leader"], max_broadcast_rows=0, min_hot_rows=1_000).select(
        *columns, F.col("leader.id").alias("component_id"), (F.struct("id", "text_hash") != F.col("leader")).alias("is_copy"))
    return joined.union(alone)


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, share: int = 80) -> DataFrame:
    """For every row of ``docs``: ``key``, ``n_shingles``, and ``component_id``, the smallest key reachable by links."""
    return near_duplicate_rows(docs, key, text, size, share).select(key, "n_shingles", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: five-word shingles, four fifths in common."""
    return near_duplicate_components(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
