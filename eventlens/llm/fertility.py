"""Quality rules from tokeniser fertility.

A public vocabulary was fitted to ordinary text, so ordinary text needs few
tokens. Text full of symbols, broken words or markup needs more tokens per
character, falls back to single bytes, or draws its tokens from a narrower set.
These three measures are compared with what is usual for documents of the same
language (or script, where the language is unknown) and similar length, learned
from the whole corpus. Where these are too few, the closest larger group stands
in for them.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import stored, utf8

#: A document is rejected when its deviations, each in units of its tolerance, add up to more than this.
MOST_DEVIATION = 3.0
#: Tolerance for characters per token, as a share of the usual value.
FERTILITY_TOLERANCE = 0.05
#: Tolerance for token entropy, in bits below the usual value.
ENTROPY_TOLERANCE = 0.25
#: Largest share of tokens that are single bytes.
MOST_BYTE_SHARE = 0.2
#: A group with fewer documents has no usual values of its own and borrows those of a larger one.
LEAST_GROUP = 20
#: Words remembered by one Python worker before it starts afresh.
WORDS_REMEMBERED = 400_000

#: Lead bytes of UTF-8 letters by script.
SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD5)],
    "hebrew": [0xD6, 0xD7],
    "arabic": [*range(0xD8, 0xDC)],
    "indic": [0xE0],
    "cjk": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
}
_SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
_SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", dtype=np.uint8)
_CONTINUATION = np.arange(0x80, 0xC0)

_MEASURES = pa.struct(
    [
        *((name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_chars", "n_tokens")),
        ("byte_share", pa.float64()),
        ("token_entropy", pa.float64()),
        ("script", pa.string()),
    ]
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


class Gauge:
    """Measures texts with a SentencePiece vocabulary in one Python worker."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.vocab_size())])
        self.words: dict[bytes, bytes] = {}

    def tokens(self, words: list[bytes]) -> np.ndarray:
        """Token ids of words, each taken as the start of a new word."""
        new = [w for w in set(words) if w not in self.words]
        if new:
            found = self.pieces.encode([w.decode(errors="replace") for w in new], num_threads=1)
            self.words.update((w, np.array(ids, dtype=np.int32).tobytes()) for w, ids in zip(new, found))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32)

    def measure(self, text: bytes) -> tuple:
        if len(self.words) > WORDS_REMEMBERED:
            self.words.clear()
        words = text.split()
        per_byte = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
        n_chars = len(text) - int(per_byte[_CONTINUATION].sum())
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        ids = self.tokens(words)
        entropy = 0.0
        if len(ids):
            counts = np.bincount(ids)
            share = counts[counts > 0] / len(ids)
            entropy = float(-(share * np.log2(share)).sum())
        letters = {name: int(per_byte[lead].sum()) for name, lead in SCRIPTS.items()}
        script = max(letters, key=letters.__getitem__)
        return (
            len(words),
            n_chars - int(per_byte[_SPACES].sum()),
            int(per_byte[_SYMBOLS].sum()),
            len(lines) - len(set(lines)),
            repeated_words(words),
            n_chars,
            len(ids),
            float(self.is_byte[ids].mean()) if len(ids) else 0.0,
            entropy,
            script if letters[script] else "none",
        )


@lru_cache(maxsize=1)
def _gauge(model: bytes) -> Gauge:
    return Gauge(model)


def measure(docs: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """``doc_id``, ``lang`` and the measures of every document's whole text.

    A null text counts as empty. ``lang`` is null where ``docs`` has no such column.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    @F.arrow_udf(
        "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "n_chars:bigint,n_tokens:bigint,byte_share:double,token_entropy:double,script:string>"
    )
    def measures(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gauge = _gauge(model.value)
        for texts in columns:
            found = zip(*map(gauge.measure, utf8(texts)))
            arrays = [pa.array(values, type=field.type) for values, field in zip(found, _MEASURES)]
            yield pa.StructArray.from_arrays(arrays, fields=list(_MEASURES)) if arrays else pa.array([], type=_MEASURES)

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", lang.alias("lang"), measures("text").alias("m")).select("doc_id", "lang", "m.*")


def _usual(measure: str) -> Column:
    """The median in steps of 0.001.

    The steps bound what the exact median has to remember, and the result does
    not depend on the order in which partial results are merged.
    """
    return F.percentile(F.round(F.least(measure, F.lit(100.0)), 3), F.lit(0.5))


def _groups() -> Column:
    """The groups that a document can be compared with, the best first.

    Its language at its length, its language at any length, its script and the
    whole corpus at its length, and the whole corpus. ``size`` is null where
    the length does not matter.
    """
    language, size = F.col("band_group"), F.col("band_size")
    groups = [(language, size), (language, None), (F.col("script"), size), (F.lit("all"), size), (F.lit("all"), None)]
    return F.array(
        *(
            F.struct(F.lit(level).alias("level"), name.alias("name"), F.lit(length).cast("long").alias("size"))
            for level, (name, length) in enumerate(groups)
        )
    )


def usual_values(rows: DataFrame) -> DataFrame:
    """The usual values for each ``band_group``, ``script`` and ``band_size`` that occurs.

    They come from the first of the document's groups with enough documents
    at the nearest length. ``borrowed`` tells whether that is another group than
    its own, whose documents have the usual ``usual_brevity``.
    """
    keys = ["band_group", "script", "band_size"]
    values = (
        rows.withColumn("group", F.explode(_groups()))
        .filter((F.col("group.level") == 0) | ~F.col("base_failed"))
        .groupBy("group")
        .agg(
            F.count("*").alias("band_docs"),
            _usual("chars_per_token").alias("usual_chars"),
            _usual("token_entropy").alias("usual_entropy"),
            _usual("brevity").alias("usual_brevity"),
        )
        .filter((F.col("band_docs") >= LEAST_GROUP) | ((F.col("group.name") == "all") & F.col("group.size").isNull()))
        .select("group.*", "usual_chars", "usual_entropy", "usual_brevity")
    )
    wanted = rows.select(*keys).distinct().withColumn("group", F.explode(_groups())).select(*keys, "group.level", "group.name")
    distance = F.coalesce(F.abs(F.col("size") - F.col("band_size")), F.lit(0))
    order = F.struct("level", distance, "size")
    borrowed = (F.col("level") > 0) | (distance > 0)
    found = F.struct("usual_chars", "usual_entropy", "usual_brevity", borrowed.alias("borrowed"))
    nearest = wanted.join(values, ["level", "name"]).groupBy(*keys).agg(F.min_by(found, order).alias("usual"))
    return nearest.select(*keys, "usual.*")


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    ``base_failed``: fewer than 50 words, or over half of the words repeated.
    The rest is kept unless its fertility lies outside the usual band. Longer
    texts draw on more tokens, so a usual entropy borrowed from documents of
    another length is moved along the trend of the corpus.
    """
    group = F.coalesce("lang", "script")
    size = F.floor(F.log2(F.greatest("n_words", F.lit(1))))  # noise adds tokens, but few words
    rows = measured.withColumns(
        {
            "band_group": group,
            "band_size": size,
            "chars_per_token": F.col("n_chars") / F.greatest("n_tokens", F.lit(1)),
            "brevity": 1 / F.sqrt(F.greatest("n_words", F.lit(1))),
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        }
    )
    usual = stored(usual_values(rows), "fertility-bands")
    slope = rows.filter("not base_failed").agg(F.round(F.regr_slope("token_entropy", "brevity"), 2)).first()[0]
    trend = F.when(F.col("borrowed"), min(slope or 0.0, 0.0) * (F.col("brevity") - F.col("usual_brevity"))).otherwise(0.0)
    deviation = F.coalesce(
        (1 - F.col("chars_per_token") / F.col("usual_chars")) / FERTILITY_TOLERANCE
        + (F.col("usual_entropy") + trend - F.col("token_entropy")) / ENTROPY_TOLERANCE,
        F.lit(0.0),
    )
    return (
        rows.join(usual, ["band_group", "script", "band_size"], "left")
        .withColumn("deviation", deviation)
        .withColumn("kept", ~F.col("base_failed") & (F.col("deviation") <= MOST_DEVIATION) & (F.col("byte_share") <= MOST_BYTE_SHARE))
        .select(*measured.columns, "chars_per_token", "base_failed", "deviation", "kept")
    )


def fertility_verdicts(docs: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Measures and verdict of every document, one row per input row.

    Repeated rows are judged alike; empty and null texts fail the base rules.
    """
    return judge(stored(measure(docs, model_path), "fertility"))
