"""URL rules answered by cascades of Bloom filters.

The keys of a URL are its host and parent domains, each with the beginnings
of its path.  A cascade holds the listed keys exactly for a known universe, the
keys of all URLs at hand: its first filter encodes the listed keys, the second
the unlisted ones that the first lets through by mistake, the third the listed
ones that the second lets through, and so on until none is left.  A key is
listed if the number of filters that hold it in a row is odd.  Judging a URL
thus needs no join, only a few bit tests on small constants.

URLs that are null or have no ``://`` have an empty host and path and meet no
rule.  Repeated and clashing rules: of one key the last action counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.tables import read_corpus_table, staged

#: Action, host and path; a rule also fits the host's subdomains and all that its path begins.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
#: Listed keys for which the filters' bits travel as constants of the plan (about 4 bytes a key).
MAX_LISTED = 1_000_000


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def keys_of(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """Every host and parent domain with the path's beginnings of the given ``lengths``, the longest key first.

    Of keys of one length, the longer domain comes first.
    """
    labels = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    begins = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(begins, lambda n: F.struct(
        (-F.length(d) - n).alias("size"), (-F.length(d)).alias("domain"), F.concat(d, F.substr(path, F.lit(1), n)).alias("key")))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.transform(F.array_sort(keys), lambda k: k["key"]))


@dataclass(frozen=True)
class Filter:
    """One Bloom filter: 32-bit words of its bits, and the number of bits set for each key."""

    level: int
    words: tuple[int, ...]
    hashes: int

    def positions(self, key: Column) -> Column:
        return bit_positions(key, self.level, len(self.words), self.hashes)

    def holds(self, key: Column) -> Column:
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # folded into one constant
        return F.forall(self.positions(key), lambda p: F.getbit(F.get(bits, F.floor(p / 32).cast("int")), (p % 32).cast("int")) == 1)


def bit_positions(key: Column, level: int, words: int, hashes: int) -> Column:
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(32 * words).cast("long")) for i in range(hashes)])


def bloom_filter(keys: DataFrame, level: int, count: int, wrong: float) -> Filter:
    """The filter of ``count`` keys that lets through a share ``wrong`` of others; only its set words reach the driver."""
    hashes = max(1, round(math.log2(1 / wrong)))
    words = max(2, math.ceil(count * hashes / math.log(2) / 32))
    place = keys.select(F.explode(bit_positions(F.col("key"), level, words, hashes)).alias("p"))
    one = F.expr("shiftleft(1L, cast(p % 32 as int))")
    found = place.groupBy(F.floor(F.col("p") / 32).alias("word")).agg(F.bit_or(one).alias("bits")).collect()
    bits = {r.word: r.bits for r in found}
    return Filter(level, tuple(bits.get(i, 0) for i in range(words)), hashes)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Filter]:
    """Filters that tell the ``key`` values of ``listed`` from all others of ``universe``.

    The first filter is as sharp as the universe is large, so each later
    level encodes about as many keys as are listed, or half of them.
    """
    n_listed = listed.count()
    if n_listed > MAX_LISTED:
        raise ValueError(f"{n_listed} listed keys; split the list by host into parts of at most {MAX_LISTED}")
    if not n_listed:
        return []
    others = universe.join(F.broadcast(listed), "key", "left_anti")
    filters: list[Filter] = []
    inside, outside, count = listed, others, n_listed
    wrong = min(0.5, n_listed / (math.sqrt(2) * max(1, others.count())))
    while count:
        filters.append(bloom_filter(inside, len(filters), count, wrong))
        inside, outside = outside.where(filters[-1].holds(F.col("key"))), inside
        count, wrong = inside.count(), 0.5
    return filters


def is_listed(key: Column, cascade: Sequence[Filter]) -> Column:
    """Whether ``key``, one of the universe, is listed: the first filter without it has an odd place."""
    answer = F.lit(len(cascade) % 2 == 1)
    for depth in reversed(range(len(cascade))):
        answer = F.when(cascade[depth].holds(key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the longest that fits, else null) and ``verdict``.

    URLs that no rule fits get ``default``.
    """
    spark = pages.sparkSession
    actions = {host + path: action for action, host, path in rules}
    lengths = sorted({len(path) for _, _, path in rules})
    split = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    keys = keys_of(F.col("host"), F.col("path"), lengths) if rules else F.array().cast("array<string>")
    universe = staged(split.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    cascades = {
        action: build_cascade(spark.createDataFrame([(k,) for k, a in actions.items() if a == action], "key string"), universe)
        for action in ("allow", "block")
    }
    kept = split.withColumn("_keys", keys)
    found = F.filter(F.transform("_keys", lambda k: F.struct(
        k.alias("key"), is_listed(k, cascades["allow"]).alias("allow"), is_listed(k, cascades["block"]).alias("block"))),
        lambda k: k["allow"] | k["block"])
    first = F.get(found, F.lit(0))
    verdict = F.when(first["allow"], "allow").when(first["block"], "block").otherwise(default)
    return kept.withColumns({"rule": first["key"], "verdict": verdict}).drop("_keys")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
