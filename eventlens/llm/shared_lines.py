"""Removal of lines that many documents share.

Lines are compared by a 128-bit hash of their trimmed, lower-cased text. The
hashes of shared lines are spread over shards; each shard holds a minimal
perfect hash over its keys, which points into compact arrays of fingerprints
and of the document that keeps the line. The documents' own line hashes are
sent to the shards to probe these arrays, so no line text is ever joined.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.common import columns, stored, utf8

#: Keys in one shard of the index, about 5 MB.
SHARD_KEYS = 200_000
#: Tasks over which the probes of one shard are dealt, so that a line found in most documents does not go to one task.
PROBE_SPREAD = 32

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = (keys ^ np.uint64(level + 1)) * _STEP
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PerfectHash:
    """A minimal perfect hash over distinct 64-bit keys.

    Each level is a bit array. A key sets the bit its hash names if no other
    key wants that bit, else it moves on to the next, smaller level. A key's
    number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(level.sum()) for level in levels)])
        self.ranks = [np.cumsum(level) - level for level in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = np.uint64(2 * len(keys) + 1)
            slots = (_mixed(keys, len(levels)) % size).astype(np.int64)
            alone = np.bincount(slots, minlength=int(size)) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; some number or -1 for keys that are not in the set."""
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            slots = (_mixed(keys[open_], i) % np.uint64(len(level))).astype(np.int64)
            hit = level[slots]
            found[open_[hit]] = self.before[i] + self.ranks[i][slots[hit]]
            open_ = open_[~hit]
        return found


class LineIndex:
    """Which document keeps each shared line of one shard."""

    def __init__(
        self, numbers: PerfectHash, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray, repeated: np.ndarray
    ):
        self.numbers, self.fingerprints, self.counts, self.keepers = numbers, fingerprints, counts, keepers
        #: Rows (key, fingerprint, keeper) of the few lines whose key is another line's too.
        self.repeated = repeated

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineIndex:
        _, group, size = np.unique(keys, return_inverse=True, return_counts=True)
        alone = size[group] == 1  # a perfect hash cannot tell equal keys apart
        repeated = np.stack([keys.view(np.int64), fingerprints, keepers], axis=1)[~alone]
        keys, fingerprints, counts, keepers = keys[alone], fingerprints[alone], counts[alone], keepers[alone]
        numbers = PerfectHash.build(keys)
        order = np.argsort(numbers.lookup(keys))
        return cls(numbers, fingerprints[order], counts[order], keepers[order], repeated)

    def keeper_of(self, keys: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each line is in the index, and the document that keeps it."""
        at = self.numbers.lookup(keys)
        known = at >= 0
        known[known] = self.fingerprints[at[known]] == fingerprints[known]
        keepers = self.keepers[np.where(known, at, 0)] if len(self.keepers) else at
        for key, fingerprint, keeper in self.repeated:
            same = (keys.view(np.int64) == key) & (fingerprints == fingerprint)
            known, keepers = known | same, np.where(same, keeper, keepers)
        return known, keepers

    def dump(self) -> bytes:
        out = io.BytesIO()
        bits = {f"level{i}": np.packbits(level) for i, level in enumerate(self.numbers.levels)}
        sizes = np.array([len(level) for level in self.numbers.levels])
        np.savez(out, sizes=sizes, fingerprints=self.fingerprints, counts=self.counts, keepers=self.keepers, repeated=self.repeated, **bits)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> LineIndex:
        with np.load(io.BytesIO(data)) as saved:
            levels = [np.unpackbits(saved[f"level{i}"], count=int(n)).astype(bool) for i, n in enumerate(saved["sizes"])]
            return cls(PerfectHash(levels), saved["fingerprints"], saved["counts"], saved["keepers"], saved["repeated"])


def line_hashes(text: bytes, min_chars: int) -> tuple[list[bytes], np.ndarray]:
    """The lines of a text, and a row (key, fingerprint) for each; lines under ``min_chars`` have zeros."""
    lines = text.split(b"\n")
    hashes = []
    for line in lines:
        line = line.strip()
        enough = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode(errors="replace")) >= min_chars)
        hashes.append(xxhash.xxh3_128_digest(line.lower()) if enough else bytes(16))
    return lines, np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row (``doc_id``, ``key``, ``fingerprint``) for each line that is long enough."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_hashes(t, min_chars)[1] for t in utf8(batch["text"])]
            sizes = [len(f) for f in found]
            rows = np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), sizes)
            used = rows.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[used], type=pa.int64()), pa.array(rows[used, 0]), pa.array(rows[used, 1])],
                names=["doc_id", "key", "fingerprint"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    return texts.mapInArrow(hashes, "doc_id long, key long, fingerprint long")


def build_index(shared: DataFrame) -> DataFrame:
    """Shards of the index (``shard``, ``content``) over shared lines."""
    shards = shared.count() // SHARD_KEYS + 1

    def build(group: pa.Table) -> pa.Table:
        index = LineIndex.build(
            group["key"].to_numpy().view(np.uint64),
            group["fingerprint"].to_numpy(),
            group["documents"].to_numpy().astype(np.uint32),
            group["keeper"].to_numpy(),
        )
        return pa.table({"shard": group["shard"][:1], "content": [index.dump()]})

    shard = F.pmod(F.shiftrightunsigned("key", 7), F.lit(shards)).cast("int")
    return shared.withColumn("shard", shard).groupBy("shard").applyInArrow(build, "shard int, content binary")


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by shard, its index first; gives the lines that their document loses."""
    shard, index = None, None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        cuts = np.flatnonzero(np.diff(shards)) + 1
        is_index = batch["content"].is_valid().to_numpy(zero_copy_only=False)
        cuts = np.unique(np.concatenate([[0], cuts, np.flatnonzero(is_index), np.flatnonzero(is_index) + 1, [len(shards)]]))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if is_index[start]:
                shard, index = shards[start], LineIndex.load(batch["content"][start].as_py())
            elif index is not None and shards[start] == shard:
                part = batch.slice(start, end - start)
                doc_ids, keys = part["doc_id"].to_numpy(), part["key"].to_numpy()
                known, keepers = index.keeper_of(keys.view(np.uint64), part["fingerprint"].to_numpy())
                lost = known & (keepers != doc_ids)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids[lost]), pa.array(keys[lost])], names=["doc_id", "key"])


def lost_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """For each document that loses lines, their keys: (``doc_id``, ``lost``)."""
    shared = (
        lines.distinct()
        .groupBy("key", "fingerprint")
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("documents") >= min_documents)
    )
    shared = stored(shared, "shared-lines")
    index = stored(build_index(shared), "line-index")
    shards = max(1, shared.count() // SHARD_KEYS + 1)
    spread = F.explode(F.sequence(F.lit(0), F.lit(PROBE_SPREAD - 1)))
    rows = index.select(
        "shard", spread.alias("part"), "content", *(F.lit(None).cast("long").alias(c) for c in ("doc_id", "key", "fingerprint"))
    ).unionByName(
        lines.select(
            F.pmod(F.shiftrightunsigned("key", 7), F.lit(shards)).cast("int").alias("shard"),
            F.pmod(F.xxhash64("doc_id"), F.lit(PROBE_SPREAD)).cast("int").alias("part"),
            F.lit(None).cast("binary").alias("content"),
            "doc_id",
            "key",
            "fingerprint",
        )
    )
    probed = (
        rows.repartition("shard", "part")
        .sortWithinPartitions("shard", "part", F.col("content").isNull())
        .mapInArrow(_probe, "doc_id long, key long")
    )
    return probed.distinct().groupBy("doc_id").agg(F.collect_list("key").alias("lost"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Keep each line that many documents share only in the document with the largest id.

    A line counts as shared if its trimmed text, letters A-Z lower-cased, has at
    least ``min_chars`` characters and stands in at least ``min_documents``
    documents. ``text`` is replaced; ``n_lines`` (before) and ``n_dropped`` are
    added, in place of columns of that name. A null or empty text is one empty
    line. Rows with the same id are one document and lose the same lines; rows
    without an id lose none.
    """
    lost = stored(lost_lines(stored(hashed_lines(docs, min_chars), "line-hashes"), min_documents), "lost-lines")

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def without(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in columns:
            kept, n_lines, n_dropped = [], [], []
            for text, drop in zip(utf8(texts), keys):
                lines = text.count(b"\n") + 1
                n_lines.append(lines)
                if drop.is_valid:
                    parts, hashes = line_hashes(text, min_chars)
                    stays = ~(np.isin(hashes[:, 0], drop.values.to_numpy()) & hashes.any(axis=1))
                    text = b"\n".join(part for part, stay in zip(parts, stays.tolist()) if stay)
                    lines = int(stays.sum())
                kept.append(text)
                n_dropped.append(n_lines[-1] - lines)
            yield pa.StructArray.from_arrays(
                [pa.array(kept, type=pa.binary()).cast(pa.string()), pa.array(n_lines, type=pa.int64()), pa.array(n_dropped, type=pa.int64())],
                names=["text", "n_lines", "n_dropped"],
            )

    whole = docs.select(F.struct(*columns(docs.columns)).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"))
    found = whole.join(lost.hint("shuffle_hash"), "doc_id", "left").select("doc", without("doc.text", "lost").alias("new"))
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return found.select(*others, "new.text", "new.n_lines", "new.n_dropped")
