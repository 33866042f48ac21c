"""Groups of near-duplicate documents.

Documents are sets of word shingles. Tensored banding finds candidates: two
small collections of bands are minhashed, and every pair (one band of each)
forms the key of one table, so ``BANDS`` squared tables cost only twice
``BANDS`` bands of minhashes. Within a bucket the documents are compared with
one centre instead of with each other. The centre is the document whose bands
are the most common in the corpus, which in a group of copies is the original
or the one closest to it. Each candidate is confirmed on the full sets, and
confirmed links are joined to components. Buckets that then still hold several
components get further centres, drawn anew in each table, as two documents that
are unlike the first centre can be alike.

What banding misses is found exactly. A document with too many shingles that no
other component has cannot be linked with one, and a part of its shingles is
usually enough to tell. The others are compared wherever they share one of their
rarest shingles, of which linked documents always have one in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.common import columns, stored, utf8
from eventlens.llm.components import components

#: Bands in each of the two collections.
BANDS = 8
#: Minhashes in a band.
BAND_SIZE = 3
#: Further centres drawn for each bucket that holds several components.
DRAWN_CENTRES = 3
#: Shingles looked at first for links that banding missed, as a multiple of those in which linked documents may differ.
LOOKED_AT = 1.75
#: Tasks over which the candidates of one centre are dealt.
CENTRE_SPREAD = 16

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(1, 2**63, 2 * BANDS * BAND_SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, 2 * BANDS * BAND_SIZE, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def shingle_set(text: bytes, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles.

    Words are split at ASCII white space, letters A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(words_each, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        total = _scrambled(total + hashes[i : len(words) - width + 1 + i])
    return np.unique(total)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of both collections."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        block = shingles[None, at : at + 4096] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    band = np.zeros(2 * BANDS, dtype=np.uint64)
    for part in least.reshape(2 * BANDS, BAND_SIZE).T:
        band = _scrambled(band + part)
    return band


def signatures(docs: DataFrame, words_each: int, share: float) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set, ``bands`` and ``shingles``, for every row.

    ``shingles`` are those of a fixed ``share`` of all possible shingles.
    """
    last = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, words_each) for t in utf8(batch["text"])]
            first = np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            second = np.array([_scrambled(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
            bands = np.concatenate([band_hashes(s) for s in sets]) if sets else np.empty(0, dtype=np.uint64)
            some = [s[: np.searchsorted(s, last, side="right")] for s in sets]
            ends = np.cumsum([0, *map(len, some)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], type=pa.int64()),
                    pa.array(first.view(np.int64)),
                    pa.array(second.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * 2 * BANDS, bands.view(np.int64)),
                    pa.LargeListArray.from_arrays(ends, np.concatenate([bands[:0], *some]).view(np.int64)).cast(pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "shingles"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, shingles array<long>")


def table_rows(sets: DataFrame) -> DataFrame:
    """The table keys of each different set that shares a band with another one, and how common its bands are."""
    bands = sets.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "hash"))
    common = bands.groupBy("band", "hash").agg(F.count("*").alias("documents")).filter("documents > 1")
    side = F.struct("band", "hash")
    found = (
        bands.join(common, ["band", "hash"])
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sum("documents").alias("weight"),
            F.collect_list(F.when(F.col("band") < BANDS, side)).alias("left"),
            F.collect_list(F.when(F.col("band") >= BANDS, side)).alias("right"),
        )
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .select("doc_id", "n_shingles", "weight", F.xxhash64("left.band", "left.hash", "right.band", "right.hash").alias("table_key"))
    )
    return found


def candidates(found: DataFrame, order: Column, threshold: float) -> DataFrame:
    """Pairs (``doc_id``, ``centre``) of different components worth comparing.

    ``found`` has the rows of the tables with the ``component`` of each document.
    The centre of a bucket is its document with the largest ``order``.
    """
    centre = F.max(F.struct(order.alias("order"), (-F.col("doc_id")).alias("minus_id"), "n_shingles", "component"))
    centres = (
        found.groupBy("table_key")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"), centre.alias("centre"))
        .filter("least != most")
        .select(
            "table_key",
            (-F.col("centre.minus_id")).alias("centre"),
            F.col("centre.n_shingles").alias("centre_size"),
            F.col("centre.component").alias("centre_component"),
        )
    )
    small, large = F.least("n_shingles", "centre_size"), F.greatest("n_shingles", "centre_size")
    pairs = found.join(centres, "table_key").filter(
        (F.col("component") != F.col("centre_component")) & (100 * small >= round(100 * threshold) * large)
    )
    return pairs.select("doc_id", "centre").distinct()


def confirmed(docs: DataFrame, pairs: DataFrame, words_each: int, threshold: float) -> DataFrame:
    """The candidate pairs whose full shingle sets are similar enough.

    A centre's text is sent ahead of the texts to compare it with, which are
    dealt over several tasks and streamed past it.
    """
    percent = round(100 * threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, centre_sets = None, []
        for batch in batches:
            linked = []
            rows = zip(batch["centre"].to_pylist(), batch["doc_id"].to_pylist(), utf8(batch["text"]))
            for at, doc_id, text in rows:
                shingles = shingle_set(text, words_each)
                if at == doc_id:
                    centre_sets = [*centre_sets, shingles] if at == centre else [shingles]
                    centre = at
                elif at == centre:
                    for other in centre_sets:
                        both = len(np.intersect1d(shingles, other, assume_unique=True))
                        if both and 100 * both >= percent * (len(shingles) + len(other) - both):
                            linked.append((doc_id, at))
                            break
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in linked], type=pa.int64()) for i in (0, 1)], names=["doc_id", "centre"]
            )

    part = F.pmod(F.xxhash64("doc_id"), F.lit(CENTRE_SPREAD)).cast("int").alias("part")
    members = pairs.select("doc_id", "centre", part)
    wanted = members.union(members.select(F.col("centre").alias("doc_id"), "centre", "part").distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (
        texts.join(wanted.hint("shuffle_hash"), "doc_id")
        .repartition("centre", "part")
        .sortWithinPartitions("centre", "part", F.col("doc_id") != F.col("centre"))
        .select("centre", "doc_id", "text")
        .mapInArrow(compare, "doc_id long, centre long")
    )


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose ``shingle`` several components have, with the number of ``documents`` that have it."""
    common = (
        rows.groupBy("shingle")
        .agg(F.count("*").alias("documents"), F.min("component").alias("least"), F.max("component").alias("most"))
        .filter("least != most")
        .select("shingle", "documents")
    )
    return rows.join(stored(common, "near-duplicate-shingles"), "shingle")


def undecided(signed: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` of the documents that may be linked with another component.

    ``component`` has the component of each document to look at. A document is
    decided if more of its ``shingles`` are its component's own than linked
    documents may differ in.
    """
    spare = F.expr(f"n_shingles * {100 - percent} div 100")
    sets = signed.select("doc_id", "shingles", (F.size("shingles") - spare).alias("needed")).join(component, "doc_id")
    met = _shared(sets.select("doc_id", "component", "needed", F.explode("shingles").alias("shingle")))
    enough = met.groupBy("doc_id", "needed").agg(F.count("*").alias("met")).filter("met >= needed")
    return sets.filter("needed <= 0").select("doc_id").union(enough.select("doc_id")).distinct()


def missed_candidates(signed: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs (``doc_id``, ``centre``) that hold every link between different components.

    ``signed`` has all ``shingles`` of each document. With the shingles of all
    documents in one order, two linked documents share one of their first few,
    and behind it enough are left for the link. Rare shingles come first, so
    few documents meet. In a bucket, the largest component is not compared with
    itself.
    """
    spare = F.expr(f"n_shingles * {100 - percent} div 100")
    sets = signed.dropDuplicates(["doc_id", "n_shingles", "set_a", "set_b"]).join(component, "doc_id")
    sets = stored(sets.select("doc_id", "n_shingles", "set_a", "component", "shingles"), "near-duplicate-undecided")
    met = _shared(sets.withColumn("shingle", F.explode("shingles")).drop("shingles"))
    whole = Window.partitionBy("doc_id", "n_shingles", "set_a")
    place = F.col("n_shingles") - F.count("*").over(whole) + F.row_number().over(whole.orderBy("documents", "shingle"))
    first = met.withColumn("place", place).filter(F.col("place") <= spare + 1)
    first = stored(first.select("shingle", "doc_id", "component", "n_shingles", "place"), "near-duplicate-rare-shingles")
    largest = (
        first.groupBy("shingle", "component")
        .agg(F.count("*").alias("documents"))
        .groupBy("shingle")
        .agg(F.max(F.struct("documents", "component")).alias("largest"), F.count("*").alias("components"))
        .filter("components > 1")
        .select("shingle", F.col("largest.component").alias("largest"))
    )
    first = first.join(largest, "shingle")
    centres = first.filter("component != largest").select(
        "shingle",
        F.col("doc_id").alias("centre"),
        F.col("component").alias("centre_component"),
        F.col("n_shingles").alias("centre_size"),
        F.col("place").alias("centre_place"),
    )
    both = 1 + F.least(F.col("n_shingles") - F.col("place"), F.col("centre_size") - F.col("centre_place"))
    pairs = first.join(centres, "shingle").filter(
        (F.col("component") != F.col("centre_component"))
        & ((F.col("component") == F.col("largest")) | (F.col("doc_id") < F.col("centre")))
        & ((100 + percent) * both >= percent * (F.col("n_shingles") + F.col("centre_size")))
    )
    return pairs.select("doc_id", "centre").distinct()


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    at least ``threshold``. ``component_id`` is the smallest id that links lead
    to, and ``kept`` marks the document with that id. Texts that are null or
    have no words are linked with nothing. Rows with the same id are one
    document, so repeated rows are kept or not kept together; a row without an
    id is kept and has no component.
    """
    percent = round(100 * threshold)
    signed = stored(signatures(docs, words_each, LOOKED_AT * (1 - percent / 100)), "near-duplicate-signatures")
    content = ["set_a", "set_b", "n_shingles"]
    sets = (
        signed.filter("n_shingles > 0 and doc_id is not null")
        .groupBy(*content)
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    )
    sets = stored(sets, "near-duplicate-sets")
    found = stored(table_rows(sets).withColumn("component", F.col("doc_id")), "near-duplicate-tables")
    pairs = stored(candidates(found, F.col("weight"), threshold), "near-duplicate-candidates")
    groups = components(confirmed(docs, pairs, words_each, threshold))
    # Documents that are both unlike the usual centre can still be alike: compare what is not connected yet.
    root = groups.select(F.col("node").alias("doc_id"), "root")
    found = found.join(root, "doc_id", "left").withColumn("component", F.coalesce("root", "doc_id"))
    drawn = [candidates(found, F.xxhash64("table_key", "doc_id", F.lit(draw)), threshold) for draw in range(DRAWN_CENTRES)]
    pairs = stored(reduce(DataFrame.union, drawn).distinct(), "near-duplicate-candidates")
    groups = components(groups.union(confirmed(docs, pairs, words_each, threshold)))
    # Banding can miss a link: look for those left between different components.
    component = sets.select("doc_id").distinct().join(groups, F.col("doc_id") == F.col("node"), "left")
    component = stored(component.select("doc_id", F.coalesce("root", "doc_id").alias("component")), "near-duplicate-components")
    rest = stored(undecided(signed, component, percent), "near-duplicate-undecided")
    whole = signatures(docs.join(rest.hint("shuffle_hash"), "doc_id", "left_semi"), words_each, 1)
    pairs = stored(missed_candidates(whole, component, percent), "near-duplicate-candidates")
    links = stored(confirmed(docs, pairs, words_each, threshold), "near-duplicate-links")
    if not links.isEmpty():
        groups = components(groups.union(links))
    roots = stored(
        sets.join(groups, sets["doc_id"] == groups["node"], "left").select(*content, F.coalesce("root", "doc_id").alias("first_id")),
        "near-duplicate-roots",
    )
    component = F.coalesce("first_id", "doc_id")
    return (
        signed.select("doc_id", *content)
        .join(roots, content, "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, words_each: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each group of near duplicates."""
    groups = near_duplicate_groups(docs, words_each, threshold)
    removed = stored(groups.filter("not kept").select("doc_id").distinct(), "near-duplicates-removed")
    return docs.join(removed.hint("shuffle_hash"), "doc_id", "left_anti").select(*columns(docs.columns))
