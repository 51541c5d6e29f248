"""Secrets in documents, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over the
trigrams that any match must contain.  An inverted index lists, for each such
trigram, the texts that hold it; intersecting its postings leaves the few
texts on which the expression itself has to run.  A rule without mandatory
trigrams runs on every text.

All steps are DataFrame expressions.  Null and empty texts hold no secrets;
repeated texts are indexed once.  Positions count characters, end exclusive.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as parser  # the standard library's own syntax tree of an expression

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.tables import free_name, read_corpus_table, staged


@dataclass(frozen=True)
class Rule:
    """``pattern`` must mean the same to Python and Java; ``group`` needs ``least`` characters to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Assignments, cloud access keys and long hexadecimal strings, then formats that name their issuer.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)
BASE = ("assign", "access", "hex")

#: A query: all clauses must hold; a clause holds if a text has all trigrams of one of its alternatives.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` contains; empty if none is mandatory."""
    clauses: Query = []

    def close(run: list[str]) -> list[str]:
        if all(len(text) >= 3 for text in run):
            clauses.append([frozenset(text[i:i + 3] for i in range(len(text) - 2)) for text in run])
        return [""]

    def literal(items) -> list[str] | None:
        """All texts that ``items`` can match, if they are few and plain."""
        run = [""]
        for kind, value in items:
            if kind is kinds.LITERAL:
                more = [chr(value).lower()]
            elif kind is kinds.SUBPATTERN:
                more = literal(value[-1])
            elif kind is kinds.BRANCH:
                parts = [literal(branch) for branch in value[1]]
                more = None if None in parts else [text for part in parts for text in part]
            elif kind is kinds.MAX_REPEAT and value[1] <= 1:
                more = literal(value[2])
                more = more and ["", *more]
            else:
                more = None
            if more is None or len(run) * len(more) > 64:
                return None
            run = [a + b for a in run for b in more]
        return run

    run = [""]
    for item in parser.parse(pattern):
        more = literal([item])
        if more is None or len(run) * len(more) > 64:
            run = close(run)
        else:
            run = [a + b for a in run for b in more]
    close(run)
    return clauses


def trigram_index(docs: DataFrame, trigrams: Sequence[str], text: str = "text") -> DataFrame:
    """Postings (``trigram``, ``text_key``): the distinct texts that hold each of ``trigrams``, letters in either case."""
    lowered = docs.select(F.xxhash64(text).alias("text_key"), F.lower(text).alias("lowered")).where("lowered is not null")
    held = F.array_compact(F.array(*[F.when(F.col("lowered").contains(t), F.lit(t)) for t in trigrams]))
    return lowered.select("text_key", F.explode(held).alias("trigram")).distinct()


def candidate_texts(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """(``text_key``, ``kinds``): the rules whose trigram query a text meets, by intersecting the postings."""
    bits = {t: i for i, t in enumerate(sorted({t for q in queries.values() for clause in q for part in clause for t in part}))}
    words = [f"w{i}" for i in range(len(bits) // 62 + 1)]

    def mask(trigrams: Iterable[str], word: int) -> Column:
        return F.lit(sum(1 << bits[t] % 62 for t in trigrams if bits[t] // 62 == word)).cast("long")

    marks = []
    for i, word in enumerate(words):
        of = F.create_map(*[x for t in bits if bits[t] // 62 == i for x in (F.lit(t), mask([t], i))])
        marks.append(F.bit_or(F.coalesce(of[F.col("trigram")], mask([], i))).alias(word))

    def holds(part: frozenset[str]) -> Column:
        return reduce(Column.__and__, [F.col(word).bitwiseAND(mask(part, i)) == mask(part, i) for i, word in enumerate(words)])

    met = [
        F.when(reduce(Column.__and__, [reduce(Column.__or__, map(holds, clause)) for clause in query]), F.lit(kind))
        for kind, query in queries.items()
    ]
    return index.groupBy("text_key").agg(*marks).select("text_key", F.array_compact(F.array(*met)).alias("kinds")).where("size(kinds) > 0")


def running_sums(steps: Column) -> Column:
    """Sums of the first 1, 2, ... entries of an array of longs, in blocks so that long arrays stay cheap."""
    zero = F.lit(0).cast("long")

    def extend(total: Column, entries: Column, kind: str, add) -> Column:
        start = F.struct(total.alias("total"), F.array().cast(kind).alias("sums"))
        return F.aggregate(entries, start, add)

    def one(acc: Column, step: Column) -> Column:
        total = acc["total"] + step
        return F.struct(total.alias("total"), F.concat(acc["sums"], F.array(total)).alias("sums"))

    def block(acc: Column, first: Column) -> Column:
        inner = extend(acc["total"], F.slice(steps, first, 256), "array<bigint>", one)
        return F.struct(inner["total"].alias("total"), F.concat(acc["sums"], F.array(inner["sums"])).alias("sums"))

    firsts = F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps), F.lit(256))).otherwise(F.array().cast("array<int>"))
    return F.flatten(extend(zero, firsts, "array<array<bigint>>", block)["sums"])


def spans_of(rule: Rule, rank: int, text: Column) -> Column:
    """Spans of one rule, from the lengths of its matches and of what lies between them."""
    matches, between = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.split(text, rule.pattern, -1)
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    lengths = F.zip_with(matches, values, lambda m, v: F.struct(F.length(m).cast("long").alias("match"), F.length(v).alias("value")))
    ends = running_sums(F.zip_with(F.slice(between, 1, F.size(matches)), lengths, lambda gap, m: F.length(gap) + m["match"]))
    spans = F.zip_with(ends, lengths, lambda end, m: F.struct(
        (end - m["match"]).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"), m["value"].alias("value")))
    return F.filter(spans, lambda s: s["value"] >= rule.least)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with ``out``: an array of (``kind``, ``start``, ``end``), by start, then in the order of ``rules``."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in indexed.values() for clause in query for part in clause for t in part})
    key, kinds = free_name(docs, "_key"), free_name(docs, "_kinds")
    candidates = staged(candidate_texts(trigram_index(docs, trigrams, text), indexed), "secret-candidates").select(F.col("text_key").alias(key), F.col("kinds").alias(kinds))
    content, nothing = F.col(text), "array<struct<start: bigint, rank: int, end: bigint, kind: string, value: int>>"
    found = []
    for rank, rule in enumerate(rules):
        opened = content.rlike(rule.pattern)
        if rule.kind in indexed:
            opened = F.array_contains(kinds, rule.kind) & opened
        found.append(F.when(opened, spans_of(rule, rank, content)).otherwise(F.array().cast(nothing)))
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    joined = docs.join(candidates, F.xxhash64(content) == F.col(key), "left")
    return joined.withColumn(out, spans).select(*[docs[c] for c in docs.columns if c != out], out)


def without_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``secrets`` replaced by ``mask``; spans that overlap share one mask."""
    def hide(acc: Column, s: Column) -> Column:
        kept = F.when(s["start"] >= acc["at"], F.concat(F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], kept).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    hidden = F.aggregate(secrets, start, hide, lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)))
    return F.when(F.size(secrets) > 0, hidden).otherwise(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, all spans, and a digest of the basic ones."""
    found = find_secrets(read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
