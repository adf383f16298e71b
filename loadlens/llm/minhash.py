"""Near copies by b-bit MinHash.

Each set of word n-grams gets ``HASHES`` minima. Two sets share a minimum with a chance equal to their Jaccard similarity.

1. *bands*: ``ROWS`` minima in a row make a band. Sets that share a band are candidates. At 80 % similarity, two sets share none of the
   bands with a chance of about 5 in 100 million.
2. *signatures*: of each minimum only ``BITS`` low bits are kept. Two different minima agree in them by chance once in 2**BITS times. The estimate of the
   similarity, from the number of agreeing places, is corrected for that. Candidates go on unless the estimate is five standard deviations below the threshold.
3. Candidates are confirmed on their full sets.

Sets that are equal are one from the start, and a band with many sets passes on a spanning tree of its candidates, not all pairs.
NULL and empty texts have no n-grams and no links. A text with fewer words than an n-gram has its word sequence as its only one.
Rows without an id take part, but name a component only where no member has an id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import larger_batches, small_batches, whole_groups
from loadlens.llm.families import edge_batch, in_blocks, set_key, shingles, similar_groups, spanning_forest
from loadlens.llm.storage import staged
from loadlens.llm.words import combine, mix, split_texts

HASHES = 128
ROWS = 4
BITS = 2
TILE_ROWS = 20_000
BATCH_ROWS = 20_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(32)) | np.uint64(1)


def minima(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The ``HASHES`` minima of each run of hashes found[bounds[i]:bounds[i + 1]]; no run is empty."""
    return np.stack([np.minimum.reduceat(found * factor, bounds[:-1]) for factor in _FACTORS], 1)


def bands(least: np.ndarray) -> np.ndarray:
    """One hash for each ``ROWS`` minima in a row, different from band to band."""
    groups = least.reshape(len(least), -1, ROWS)
    number = np.broadcast_to(np.arange(groups.shape[1], dtype=np.uint64), groups.shape[:2])
    return combine([number.ravel(), *(groups[:, :, k].ravel() for k in range(ROWS))]).reshape(groups.shape[:2])


def signatures(least: np.ndarray) -> np.ndarray:
    """The low bits of all minima: ``BITS`` bitmaps in a row, each with one bit of every minimum."""
    low = mix(least)
    return np.concatenate([np.packbits((low >> np.uint64(k) & np.uint64(1)).astype(bool), axis=1) for k in range(BITS)], 1)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets by their signatures, as 64-bit words in the last axis; without the agreement due to chance."""
    planes = (a ^ b).reshape(*np.broadcast_shapes(a.shape, b.shape)[:-1], BITS, HASHES // 64)
    agree = 1 - np.bitwise_count(np.bitwise_or.reduce(planes, -2)).sum(-1, dtype=np.int64) / HASHES
    chance = 0.5**BITS
    return (agree - chance) / (1 - chance)


def least_estimate(percent: int) -> float:
    """Five standard deviations below the estimate of sets with ``percent`` similarity."""
    chance = 0.5**BITS
    agree = chance + (1 - chance) * percent / 100
    return percent / 100 - 5 * math.sqrt(agree * (1 - agree) / HASHES) / (1 - chance)


def _describe(width: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in split_texts(batch.column(1), lower=True):
                found, owner = shingles(t, width)
                order = np.lexsort((found, owner))
                found, owner = found[order], owner[order]
                once = np.ones(len(found), bool)
                once[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
                found, owner = found[once], owner[once]
                bounds = np.searchsorted(owner, np.arange(t.n + 1))
                full = np.flatnonzero(np.diff(bounds))
                least = minima(found, np.append(bounds[full], len(found))) if len(full) else np.zeros((0, HASHES), np.uint64)
                keys = [set_key(found[bounds[d] : bounds[d + 1]]) for d in range(t.n)]
                row = np.full(t.n, -1)
                row[full] = np.arange(len(full))
                maps = [x.tobytes() for x in signatures(least)]
                places = np.zeros(t.n + 1, np.int32)
                places[1:] = np.cumsum(row >= 0) * (HASHES // ROWS)
                here = slice(t.first, t.first + t.n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[here], batch.column(2)[here], pa.array(keys, pa.int64()), pa.array(np.diff(bounds)),
                     pa.array([maps[i] if i >= 0 else None for i in row.tolist()], pa.binary()), pa.ListArray.from_arrays(pa.array(places), pa.array(bands(least).ravel().view(np.int64)))],
                    ["doc_id", "text_key", "set_id", "n_shingles", "signature", "bands"])

    return run


def _candidates(percent: int) -> Callable:
    """A spanning forest of the sets of each tile that may be similar by their sizes and signatures."""
    lowest = least_estimate(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(larger_batches(batches, BATCH_ROWS)):
            ids, sizes = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            maps = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(len(ids), -1)

            def alike(i: np.ndarray | int, others: np.ndarray) -> np.ndarray:
                near = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
                return near & (estimated_similarity(maps[i], maps[others]) >= lowest)

            # Most tiles are pairs: all of those at once.
            pairs = cuts[:-1][np.diff(cuts) == 2]
            pairs = pairs[alike(pairs, pairs + 1)]
            found = [np.stack((pairs, pairs + 1), 1)]
            for start, n in zip(cuts[:-1].tolist(), np.diff(cuts).tolist()):
                if n > 2:
                    linked = list(spanning_forest(n, lambda i, others: alike(start + i, start + others)))
                    found.append(start + np.array(linked, np.int64).reshape(-1, 2))
            yield edge_batch(ids[np.concatenate(found)])

    return run


def minhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the smallest id reachable by links of ``percent`` similarity or more), and kept.

    ``kept`` is true for the one document of each group that names it.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.xxhash64(F.col(text).cast("string")).alias("text_key"))
    rows = staged(texts.mapInArrow(_describe(width), "doc_id long, text_key long, set_id long, n_shingles long, signature binary, bands array<long>"), "signatures")
    once = rows.where("n_shingles > 0").dropDuplicates(["set_id"])
    banded = once.select("set_id", F.explode("bands").alias("band"))
    # Near copies share many bands; bands with the same members are one tile.
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members")).where("n > 1")
    tiles = banded.join(shared, "band").select("members", "set_id", "n").distinct()
    tiles = in_blocks(tiles, "members", F.ceil(F.col("n") / TILE_ROWS), "set_id")
    tiles = tiles.join(once.select("set_id", "n_shingles", "signature"), "set_id").select("task", "set_id", "n_shingles", "signature")
    likely = tiles.repartition("task").sortWithinPartitions("task").mapInArrow(_candidates(percent), "a long, b long")
    groups = similar_groups(texts, rows, likely, width, percent)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_minhash_groups(spark, folder: str) -> DataFrame:
    """Near copies among the table ``documents``: texts that are 80 % alike in word pairs."""
    return minhash_groups(spark.read.parquet(f"{folder}/documents.parquet"), width=2)
