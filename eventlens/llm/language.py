"""Language identification: known words first, then shorter and shorter character n-grams.

A word that the model knows is scored by its log frequency in each language. An
unseen word is scored by the longest character n-grams of it that the model
knows. The language with the highest sum wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import held_out, stored, unit_hash, utf8

#: Labelled documents learned from for each language, as an expected number. The model is a bounded sample's.
TRAINING_DOCUMENTS = 1500
#: Most frequent words and n-grams of each length kept for each language.
KEPT_UNITS = 20_000
LONGEST_NGRAM = 5
#: Distinct tokens remembered by one Python worker before it starts afresh.
WORDS_REMEMBERED = 300_000

_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    """Runs of letters, without the number signs that the pattern takes for letters, such as "²" and "½"."""
    found = (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in _LETTERS.findall(text))
    return [word for word in found if word]


def ngrams(word: str, n: int) -> list[str]:
    """The n-grams of a word with a space on either side; for n = 1, its letters."""
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


def training_sample(docs: DataFrame) -> DataFrame:
    """``lang`` and ``text`` of a hash-drawn sample of labelled documents that are not held out."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = stored(labelled.groupBy("lang").agg(F.count("*").alias("documents")), "language-counts")
    drawn = unit_hash(F.lit("language"), F.col("doc_id")) * F.col("documents") < TRAINING_DOCUMENTS
    return labelled.select("doc_id", "lang", "text").join(counts, "lang").filter(drawn).select("lang", "text")


def count_units(sample: DataFrame) -> DataFrame:
    """``lang``, ``size`` (0 for whole words, else n), ``unit`` and ``n``: the most frequent units of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words[lang].update(letter_words((text or "").lower()))
        for lang, counts in words.items():
            for size in range(LONGEST_NGRAM + 1):
                units: Counter = Counter()
                for word, n in counts.items():
                    for unit in ngrams(word, size) if size else (word,):
                        units[unit] += n
                columns = [[lang] * len(units), [size] * len(units), list(units), list(units.values())]
                kinds = (pa.string(), pa.int32(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=["lang", "size", "unit", "n"])

    counts = sample.mapInArrow(count, "lang string, size int, unit string, n long").groupBy("lang", "size", "unit").agg(F.sum("n").alias("n"))
    frequent = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "unit")
    return counts.withColumn("place", F.row_number().over(frequent)).filter(F.col("place") <= KEPT_UNITS).drop("place")


class LanguageModel:
    """Log frequencies of words and n-grams; small, as each language keeps a bounded number of them."""

    def __init__(self, rows: list[tuple[str, int, str, int]]):
        self.languages = sorted({lang for lang, *_ in rows})
        at = {lang: i for i, lang in enumerate(self.languages)}
        totals = np.ones((LONGEST_NGRAM + 1, len(at)))
        for lang, size, _, n in rows:
            totals[size, at[lang]] += n
        self.units: list[dict[str, np.ndarray]] = [{} for _ in totals]
        for lang, size, unit, n in rows:
            counts = self.units[size].setdefault(unit, np.full(len(at), 0.5))
            counts[at[lang]] += n
        for size, units in enumerate(self.units):
            for unit, counts in units.items():
                units[unit] = np.log(counts / totals[size])

    def score(self, token: str) -> tuple[np.ndarray, int]:
        """Summed log frequencies of the words in a token for each language, and their number."""
        words = letter_words(token.lower())
        total = np.zeros(len(self.languages))
        for word in words:
            total += self._word(word)
        return total, len(words)

    def _word(self, word: str) -> np.ndarray | float:
        known = self.units[0].get(word)
        if known is not None:
            return known
        for size in range(LONGEST_NGRAM, 0, -1):
            units = self.units[size]
            found = [units[gram] for gram in ngrams(word, size) if gram in units]
            if found:
                return sum(found) / len(found)
        return 0.0


class Identifier:
    """Applies a model to texts in one Python worker and remembers the scores of tokens."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages) + 1))

    def identify(self, text: str) -> tuple[str, float]:
        """Language and its probability; ``und`` and 0 for a text without letters."""
        if len(self.places) > WORDS_REMEMBERED:
            self.forget()
        tokens = text.split()
        for token in set(tokens):
            if token in self.places:
                continue
            place = len(self.places)
            if place == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            total, n_words = self.model.score(token)
            self.scores[place, :-1], self.scores[place, -1] = total, n_words
            self.places[token] = place
        places = np.fromiter(map(self.places.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        *totals, n_words = self.scores[places].sum(axis=0)
        if not n_words or not totals:
            return "und", 0.0
        # Words of one text depend on each other, so their evidence grows with the root of their number.
        evidence = np.array(totals) / math.sqrt(n_words)
        chances = np.exp(evidence - evidence.max())
        best = int(chances.argmax())
        return self.model.languages[best], float(chances[best] / chances.sum())


def train(docs: DataFrame) -> list[tuple[str, int, str, int]]:
    """Learn from ``text`` and ``lang`` of a bounded sample of the documents that are not held out."""
    return sorted(map(tuple, count_units(training_sample(docs)).collect()))


def identify_languages(docs: DataFrame, model: list[tuple[str, int, str, int]]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``, from its text alone.

    Texts that are null or have no letter, and all texts under an empty model,
    get ``und`` with score 0. Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = Identifier(LanguageModel(shared.value))
        for texts in columns:
            found = [identifier.identify(t.decode(errors="replace")) for t in utf8(texts)]
            yield pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], type=pa.string()), pa.array([f[1] for f in found], type=pa.float64())],
                names=["lang_pred", "score"],
            )

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")
