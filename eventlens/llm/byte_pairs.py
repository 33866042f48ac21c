"""Byte-level BPE encoding and decoding with a public vocabulary.

The ``tokenizers`` library does the merging. Its byte-level models spell every
byte as one printable character, so the vocabulary (token bytes with ranks) is
first rewritten in that alphabet and the merge list is recovered from the
ranks. Texts arrive in Arrow batches. No piece of the split pattern runs from a
visible character into white space, so a text can be cut before any space that
follows a visible character; each distinct word is encoded once and remembered.

Token ids are stored as little-endian unsigned 32-bit integers in one binary
value, the usual form of packed training data.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: How the public rank files expect text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by one Python worker before it starts afresh.
WORDS_REMEMBERED = 100_000
#: Text that is split into words at a time; one longer text counts as a portion of its own.
PORTION_BYTES = 1 << 20

_SPACE_RUN = re.compile(r"\s ")
_WORD_START = re.compile(r"(?<=\S)(?= )")


def read_ranks(path: str | os.PathLike) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level models."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that merging by rank joins last when it builds ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = joined.index(min(joined))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A byte-level BPE tokenizer that gives the ids of merging by ``ranks``."""
    alphabet = byte_alphabet()

    def spelled(token: bytes) -> str:
        return "".join(alphabet[b] for b in token)

    by_rank = sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__)
    merges = [tuple(map(spelled, _last_merge(t, ranks))) for t in by_rank]
    tokenizer = Tokenizer(models.BPE(vocab={spelled(t): r for t, r in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


@dataclass(frozen=True)
class Vocabulary:
    """What the executors need to encode and decode."""

    definition: str
    """The tokenizer in the JSON form of the ``tokenizers`` library."""
    tokens: list[bytes]
    """The bytes of each token id."""


class Encoder:
    """Encodes texts in one Python worker."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed token ids of each text."""
        cut = []
        for text in texts:
            if _SPACE_RUN.search(text):
                first, *rest = _WORD_START.split(text)
                rest = [word[1:] for word in rest]
            else:
                first, *rest = text.split(" ")
            cut.append((first, rest))
        if len(self.words) > WORDS_REMEMBERED:
            self.words.clear()
        self._learn([word for word in set().union(*(rest for _, rest in cut)) if word not in self.words])
        starts = self.tokenizer.encode_batch_fast([first for first, _ in cut], add_special_tokens=False)
        known = self.words.__getitem__
        return [_packed(start.ids) + b"".join(map(known, rest)) for start, (_, rest) in zip(starts, cut)]

    def _learn(self, new: list[str]) -> None:
        """Encode words that follow a space."""
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            found = self.tokenizer.encode_batch_fast([" " + w for w in part], add_special_tokens=False)
            self.words.update((w, _packed(e.ids)) for w, e in zip(part, found))


def token_bytes(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def token_ranges(text: bytes, ids: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token, and the one after its last, from the byte length of every token id.

    A character whose bytes are split between tokens belongs to each of them.
    """
    ends = np.cumsum(lengths[np.frombuffer(ids, dtype="<u4")])
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    character = np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1] + 1


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def share_tokenizer(spark: SparkSession, ranks_path: str | os.PathLike) -> Broadcast:
    """Read a rank file on the driver and send its vocabulary (3 to 4 MB) to the executors."""
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return spark.sparkContext.broadcast(Vocabulary(build_tokenizer(ranks).to_str(), tokens))


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about :data:`PORTION_BYTES`."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    portion = (np.cumsum(sizes) - sizes) // PORTION_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield [t or "" for t in texts.slice(start, end - start).to_pylist()]


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Packed token ids of a text column; a null text has none."""

    @F.arrow_udf("binary")
    def packed_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value.definition)
        for texts in columns:
            yield pa.array([ids for part in _portions(texts) for ids in encoder.encode(part)], type=pa.binary())

    return packed_ids(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The bytes behind packed token ids.

    The result is binary: a list of ids that was cut inside a character does
    not decode to valid text. ``decode_text`` replaces such remains.
    """

    @F.arrow_udf("binary")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary.value.tokens
        for packed in columns:
            yield pa.array([token_bytes(p.as_py() or b"", tokens) for p in packed], type=pa.binary())

    return decoded(ids)


def decode_text(ids: Column, vocabulary: Broadcast) -> Column:
    """The text behind packed token ids; bytes of split characters become U+FFFD."""

    @F.arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = vocabulary.value.tokens
        for packed in columns:
            yield pa.array([token_bytes(p.as_py() or b"", tokens).decode(errors="replace") for p in packed], type=pa.string())

    return decoded(ids)


def token_offsets(text: Column, ids: Column, vocabulary: Broadcast) -> Column:
    """Character range of every token: an array of (start, end), the end excluded."""

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def ranges(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        lengths = np.array([len(t) for t in vocabulary.value.tokens], dtype=np.int64)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for texts, packed in columns:
            rows = []
            for text, ids in zip(texts.to_pylist(), packed.to_pylist()):
                if not ids:
                    rows.append([])
                    continue
                starts, ends = token_ranges((text or "").encode(), ids, lengths)
                rows.append([{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())])
            yield pa.array(rows, type=kind)

    return ranges(text, ids)


def encode_documents(docs: DataFrame, ranks_path: str | os.PathLike) -> DataFrame:
    """Add ``token_ids`` (packed) and ``n_tokens`` to every document.

    Null and empty texts get an empty ``token_ids``. Columns of ``docs`` with
    these names are replaced; all others, and repeated rows, stay as they are.
    """
    encoded = docs.withColumn("token_ids", encode(F.col("text"), share_tokenizer(docs.sparkSession, ranks_path)))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
