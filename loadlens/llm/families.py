"""Groups of similar texts, confirmed on their whole sets of word n-grams (*shingles*).

Searches for near copies first find pairs of sets that may be similar. Those pairs form families. Each family meets once with its
sorted shingles, and similar sets are linked by exact intersection. Only a spanning tree of the links is kept, so a group of n copies makes n - 1 links.
Families too large for one task are split into blocks, and every pair of blocks meets in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import whole_groups
from loadlens.llm.components import connected_components
from loadlens.llm.storage import broadcast_if_small, staged
from loadlens.llm.words import Texts, combine, mix, split_texts

FAMILY_SHINGLES = 1_000_000


def shingles(t: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, and the text that each belongs to."""
    grams, places = t.grams(width)
    parts, owners = [grams], [np.searchsorted(t.bounds, places, "right") - 1]
    for n in range(1, width):
        short = np.flatnonzero(t.counts == n)
        parts.append(combine([t.hashes[t.bounds[short] + j] for j in range(n)]))
        owners.append(short)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(parts)[order], owner[order]


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, int]]:
    """The sorted distinct shingles of each text of a column, and its number of words."""
    for t in split_texts(column, lower=True):
        found, owner = shingles(t, width)
        bounds = np.searchsorted(owner, np.arange(t.n + 1))
        counts = t.counts.tolist()
        for d in range(t.n):
            yield np.unique(found[bounds[d] : bounds[d + 1]]), counts[d]


def set_key(own: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(np.add.reduce(mix(own + np.uint64(len(own)))).view(np.int64))


def spanning_forest(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """A spanning forest of the graph on 0..n-1 whose edges ``alike(node, others)`` tells."""
    left = np.arange(n)
    while len(left) > 1:
        todo, left = [int(left[0])], left[1:]
        while todo and len(left):
            node = todo.pop()
            linked = alike(node, left)
            yield from ((node, int(x)) for x in left[linked])
            todo.extend(left[linked].tolist())
            left = left[~linked]


def edge_batch(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _links(column: pa.Array, width: int, percent: int) -> np.ndarray:
    """A spanning forest, as pairs of rows, of the similar texts among those of a column."""
    sets = [own for own, _ in shingle_sets(column, width)]
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(codes.astype(np.int32), np.cumsum(sizes)[:-1])
    seen = np.zeros(codes.max(initial=0) + 1, bool)

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        seen[sets[i]] = True
        starts = np.concatenate(([0], np.cumsum(sizes[others])[:-1]))
        both = np.add.reduceat(seen[np.concatenate([sets[j] for j in others])], starts, dtype=np.int64)
        seen[sets[i]] = False
        return 100 * both >= percent * (sizes[i] + sizes[others] - both)

    return np.array(list(spanning_forest(len(sets), alike)), np.int64).reshape(-1, 2)


def _are_similar(width: int, percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches):
            ids = batch.column(1).to_numpy()
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                yield edge_batch(ids[start + _links(batch.column(2).slice(start, end - start), width, percent)])

    return run


def in_blocks(df: DataFrame, key: str, blocks: F.Column, member: str) -> DataFrame:
    """``df`` with ``task``: the group ``key`` itself, or one value for each pair of its ``blocks`` blocks."""
    mine = F.pmod(F.xxhash64(member), F.col("__blocks"))
    split = df.withColumn("__blocks", F.greatest(blocks, F.lit(1)).cast("long"))
    split = split.withColumn("__mine", mine).withColumn("__other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__blocks") - 1)))
    return split.withColumn("task", F.xxhash64(key, F.least("__mine", "__other"), F.greatest("__mine", "__other"))).drop("__blocks", "__mine", "__other")


def similar_groups(texts: DataFrame, rows: DataFrame, likely: DataFrame, width: int, percent: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row of ``rows``: doc_id, n_shingles, component_id, the smallest id reachable by links of ``percent`` similarity or more, and the columns ``keep``.

    ``texts`` has doc_id, text_key and text; ``rows`` has doc_id, text_key, set_id (NULL-free; equal sets share it) and n_shingles of the same rows.
    ``likely`` holds the pairs ``a, b`` of sets that may be similar, or chains of such pairs.
    """
    sets = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    families = connected_components(likely)
    # One row stands for each set; its text is read again, as all shingles of all texts would take more room.
    members = rows.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("row"), F.min("n_shingles").alias("n_shingles"))
    members = members.join(families, F.col("set_id") == F.col("node"))
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    members = in_blocks(members.join(sizes, "component"), "component", F.ceil(F.col("total") / FAMILY_SHINGLES), "set_id")
    members = staged(members.select(F.col("row.doc_id").alias("id"), F.col("row.text_key").alias("key"), "task", "set_id"), "families")
    members = broadcast_if_small(members)
    same_row = texts["doc_id"].eqNullSafe(members["id"]) & (texts["text_key"] == members["key"])
    gathered = texts.join(members, same_row).select("task", "set_id", "text")
    links = gathered.repartition("task").sortWithinPartitions("task").mapInArrow(_are_similar(width, percent), "a long, b long")

    linked = connected_components(links)
    groups = linked.join(sets, F.col("node") == F.col("set_id")).select("set_id", "component", "first_id")
    groups = groups.join(groups.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("set_id", "component_id")
    named = sets.join(groups, "set_id", "left").select("set_id", F.coalesce("component_id", "first_id").alias("component_id"))
    result = rows.select("doc_id", "n_shingles", "set_id", *keep).join(named, "set_id", "left")
    return result.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), *keep)
