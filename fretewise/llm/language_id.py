"""Language identification by unigrams summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, each
the product of its pieces' probabilities; a forward pass over the word's
letters adds them up.  Training starts from equal probabilities and repeats the
expected piece counts over the words of labelled texts.

Texts that are null or have no letter are ``und`` with score 0, and so is
every text if there was nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fretewise.llm.memo import Memo, take_over, using
from fretewise.llm.tables import read_corpus_table, staged, tokenizer_file

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"
#: Longer words are scored in stretches of so many letters, which keeps probabilities above zero.
STRETCH = 40
#: Probability of a letter that no piece covers: the same in every language, so it speaks for none.
STRAY = 1e-7
WORDS = 300_000
#: Texts are dealt over so many places by their hash; a sample takes the first ones.
PLACES = 1 << 48


def stretches(word: str) -> list[str]:
    """A word with its start marked, in parts of at most ``STRETCH`` characters."""
    marked = "▁" + word
    return [marked[i:i + STRETCH] for i in range(0, len(marked), STRETCH)]


@lru_cache(maxsize=2)
def pieces_of(path: str) -> tuple[str, ...]:
    """The pieces made of letters in a sentencepiece model, with ``▁`` for the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return tuple(sorted(p for p in every if regex.fullmatch(r"▁?\p{L}*", p)))


@dataclass
class LanguageModel:
    """``chances[i, k]`` is the probability of piece ``i`` in language ``k``."""

    languages: tuple[str, ...]
    pieces: tuple[str, ...]
    chances: np.ndarray
    known: Memo[str, bytes] = field(default_factory=lambda: Memo(WORDS), repr=False)

    def __post_init__(self) -> None:
        self.rows = dict(zip(self.pieces, self.chances.tolist()))
        self.longest = max(map(len, self.pieces), default=1)

    def __reduce__(self):
        return LanguageModel, (self.languages, self.pieces, self.chances)

    def forget(self) -> None:
        self.known = Memo(WORDS)

    def forward(self, word: str) -> list[list[float]]:
        """Row ``i``: the summed probability of all segmentations of the first ``i`` characters, in each language."""
        sums = [[1.0] * len(self.languages)]
        find, longest = self.rows.get, self.longest
        for end in range(1, len(word) + 1):
            total = [s * STRAY for s in sums[-1]]
            for start in range(max(0, end - longest), end):
                chance = find(word[start:end])
                if chance is not None:
                    total = [t + s * c for t, s, c in zip(total, sums[start], chance)]
            sums.append(total)
        return sums

    def only(self, language: str) -> LanguageModel:
        """The model of one language alone."""
        at = self.languages.index(language)
        return LanguageModel((language,), self.pieces, self.chances[:, at:at + 1])

    def word_score(self, word: str) -> bytes:
        """Log probabilities of a word in every language, as the bytes of an array."""
        found = self.known.young.get(word) or self.known.find(word)
        if found is None:
            found = sum(np.log(self.forward(part)[-1]) for part in stretches(word)).tobytes()
            if len(word) <= STRETCH:
                self.known.put(word, found)
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most probable language and its share among all; of equals the first by name."""
        words = LETTERS.findall((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0
        scores = np.frombuffer(b"".join(map(self.word_score, words))).reshape(len(words), -1).sum(0)
        best = int(scores.argmax())
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())

    def expected(self, word: str) -> dict[str, float]:
        """How often each piece occurs in ``word`` on average over its segmentations in the first language."""
        ahead = [row[0] for row in self.forward(word)]
        size, behind, found = len(word), [0.0] * len(word) + [1.0], {}
        for start in range(size - 1, -1, -1):
            behind[start] = behind[start + 1] * STRAY
            for end in range(start + 1, min(size, start + self.longest) + 1):
                chance = self.rows.get(word[start:end])
                if chance is not None:
                    here = chance[0] * behind[end]
                    behind[start] += here
                    piece = word[start:end]
                    found[piece] = found.get(piece, 0) + ahead[start] * here / ahead[size]
        return found


def learn_languages(labelled: DataFrame, model_path: str, text: str = "text", lang: str = "lang",
                    max_documents: int = 4_000, rounds: int = 2, least_documents: int = 200) -> LanguageModel:
    """Fit piece probabilities for every value of ``lang``.

    About ``max_documents`` documents, drawn by a hash of their text, are read
    for it, and more of rare languages: about ``least_documents`` of each, or all
    that it has.  The result that reaches the driver has one number for each
    piece and language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    rows = rows.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(PLACES)))
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("first")).collect()
    total = sum(r.n for r in sizes)
    # The first place counts in any case: texts that are all alike share one, which may lie beyond the others' bound.
    bounds = [(r.lang, max(r.first, int(PLACES * min(1.0, max(max_documents / total, least_documents / r.n))))) for r in sizes]
    drawn = rows.join(F.broadcast(labelled.sparkSession.createDataFrame(bounds, "lang string, bound long")), "lang").where("place <= bound")
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = staged(drawn.select("lang", words.alias("word")).groupBy("lang", "word").count(), "language-words")
    languages = tuple(sorted(r.lang for r in counts.select("lang").distinct().collect()))
    pieces = pieces_of(model_path)
    model = LanguageModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    for _ in range(rounds if languages else 0):
        model = reestimated(model, counts)
    return model


def reestimated(model: LanguageModel, counts: DataFrame) -> LanguageModel:
    """One round: expected piece counts over all words, then smoothed towards their mean over the languages."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        take_over()
        sums: dict[tuple[str, str], float] = {}
        alone = {lang: model.only(lang) for lang in model.languages}
        for batch in batches:
            for lang, word, count in zip(*(c.to_pylist() for c in batch.columns)):
                for part in stretches(word):
                    for piece, n in alone[lang].expected(part).items():
                        sums[lang, piece] = sums.get((lang, piece), 0) + n * count
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.string()), pa.array(sums.values(), pa.float64())],
            ["lang", "piece", "n"])

    found = counts.mapInArrow(expect, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    table = np.zeros(model.chances.shape)
    place = {piece: i for i, piece in enumerate(model.pieces)}
    for r in found.collect():
        table[place[r.piece], model.languages.index(r.lang)] = r.n
    shares = table / np.maximum(table.sum(0), 1e-9)
    mean = (shares.mean(1, keepdims=True) + 1 / len(place)) / 2
    return LanguageModel(model.languages, model.pieces, 0.99 * shares + 0.01 * mean)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with a struct ``out``: ``lang`` and ``score`` (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value

        def answers(texts: pa.Array) -> pa.Array:
            found = [known.predict(t.as_py()) for t in texts]
            return pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

        return using(known, map(answers, batches))

    return docs.withColumn(out, predict(F.col(text)))


def fold(key: Column, folds: int = 3) -> Column:
    """A document's fold by the checksum of its id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str, model_path: str | None = None, held_out: Sequence[int] = (1,)) -> DataFrame:
    """The language of every document, learned from those outside the ``held_out`` folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    out = fold(F.col("doc_id")).isin(*held_out)
    model = learn_languages(docs.where(~out), model_path or tokenizer_file("piece_bpe_32k.model"))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
