"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint keeps the ``SIZE`` smallest 48-bit shingle hashes in order.
Fingerprints of parts merge into that of the whole, and any two estimate how
much their texts resemble or contain each other and how many distinct
shingles there are.  Texts of up to ``SIZE`` shingles are kept completely, so
their estimates are exact; beyond that the error of a likeness is about
at most ``0.5 / sqrt(SIZE)``, one standard deviation.

Null and empty texts have the empty fingerprint; two of these are alike (1),
one and any other are not (0).
"""

from __future__ import annotations

import base64
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fretewise.llm.shingles import shingle_hashes
from fretewise.llm.tables import read_corpus_table
from fretewise.operators.keys import with_quantile_bucket

SIZE = 256


def to_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str | None) -> np.ndarray:
    parts = np.frombuffer(base64.b64decode(fingerprint or ""), np.uint8).reshape(-1, 6)
    return np.pad(parts, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def sketch(text: str | None) -> np.ndarray:
    return np.unique(shingle_hashes(text)[:SIZE + 8] >> np.uint64(16))[:SIZE]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.union1d(a, b)[:SIZE]


def shared_and_seen(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Of the smallest hashes of both together: how many both have, and how many there are."""
    both = merge(a, b)
    return int(np.isin(both, a).dot(np.isin(both, b).astype(int))), len(both)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both texts."""
    shared, seen = shared_and_seen(a, b)
    return shared / seen if seen else 1.0


def distinct(a: np.ndarray) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / (float(a[-1]) + 1) * 2.0**48


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has, too."""
    return min(1.0, likeness(a, b) * distinct(merge(a, b)) / distinct(a)) if len(a) else 1.0


@F.arrow_udf(StringType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Text to fingerprint."""
    for texts in batches:
        yield pa.array([to_text(sketch(t.as_py())) for t in texts], pa.string())


def of_two(estimate):
    @F.arrow_udf(DoubleType())
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            yield pa.array([estimate(from_text(a.as_py()), from_text(b.as_py())) for a, b in zip(left, right)], pa.float64())

    return run


resemblance_of = of_two(likeness)
containment_of = of_two(containment)


@F.arrow_udf(DoubleType())
def distinct_shingles_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for values in batches:
        yield pa.array([distinct(from_text(v.as_py())) for v in values], pa.float64())


COMPARED = StructType([
    StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
    StructField("near_edited", DoubleType()), StructField("near_next", DoubleType()),
])


@F.arrow_udf(COMPARED)
def compared(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Fingerprints of a text and its edited version, and the text's likeness to that and to the next text.

    Rows come sorted, so the next text's sketch is mostly the one that the
    following row needs for its own.
    """
    held: tuple[str | None, np.ndarray] = (None, np.empty(0, np.uint64))
    for batch in batches:
        rows = []
        for text, edited, after in zip(*batch):
            text, after = text.as_py(), after.as_py()
            own = held[1] if text == held[0] else sketch(text)
            other, held = sketch(edited.as_py()), (after, sketch(after))
            rows.append((to_text(own), to_text(other), likeness(own, other), likeness(own, held[1])))
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], COMPARED.names)


def merged_fingerprints(parts: DataFrame, by: str, column: str = "fingerprint", spread: int = 64) -> DataFrame:
    """One fingerprint for each ``by``; a group's parts merge in ``spread`` shares first, however large it is."""
    def union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held[key] = merge(held.get(key, np.empty(0, np.uint64)), from_text(value))
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.keys(), kind), pa.array([to_text(v) for v in held.values()], pa.string())], [by, column])

    kind = to_arrow_type(parts.schema[by].dataType)
    rows = parts.select(by, column)
    shares = rows.repartition(spread, F.xxhash64(column)).mapInArrow(union, rows.schema)
    return shares.repartition(by).mapInArrow(union, rows.schema)


def with_next(docs: DataFrame, key: str, column: str, out: str) -> DataFrame:
    """``docs`` with ``out``: the ``column`` of the row with the next ``key``; after the last row comes the first.

    Rows are dealt to parts by ranges of the key.  The first row of a part is
    also sent to the part before it, so that each part is sorted by itself
    and no row looks beyond its own.  Rows of equal keys follow each other by
    ``column``; null keys come first.
    """
    parts = with_quantile_bucket(docs, key, "_part")
    firsts = sorted(parts.groupBy("_part").agg(F.min(key).alias("first")).collect(), key=lambda r: r["_part"])  # a row for each part
    if not firsts:
        return docs.withColumn(out, F.col(column))
    before = [(r["_part"], r["first"], firsts[i - 1]["_part"], i == 0) for i, r in enumerate(firsts)]
    kind = docs.schema[key].dataType.simpleString()
    borders = docs.sparkSession.createDataFrame(before, f"_part int, _first {kind}, _before int, _around boolean")
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("copy"), F.lit(False).alias("around"))
    copy = F.struct(F.col("_before").alias("part"), F.lit(True).alias("copy"), F.col("_around").alias("around"))
    to = F.when(F.col(key).eqNullSafe(F.col("_first")), F.array(own, copy)).otherwise(F.array(own))
    dealt = parts.join(F.broadcast(borders), "_part").withColumn("_to", F.explode(to))
    order = Window.partitionBy("_to.part").orderBy("_to.around", "_to.copy", key, column)
    found = dealt.withColumn(out, F.lead(column).over(order)).where(~F.col("_to.copy"))
    return found.select(*docs.columns, out)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, with their likeness.

    The edited text ends in the beginning of the next document instead of its
    own second half; both likenesses show how the fingerprint follows an edit
    and how it tells neighbours apart.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    marked = with_next(docs, "doc_id", "text", "next_text").withColumn("edited", edited).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        compared("text", "edited", "next_text").alias("found"),
    )
    return marked.select("doc_id", "n_chars", "edited_sha256", "found.*")
