"""Passages that occur in more than one document, also with edits.

1. *Seeds*: of every ``WINDOW`` successive runs of ``SEED_WORDS`` words, the one with the smallest hash.
   A passage of 60 words with one word in 12 replaced still has about five of them.
2. *Join*: the places of a seed that occurs up to ``FEW`` times are all matched with each other. Seeds that occur more often are phrases
   in common use. Two of them at one distance make a longer seed, and its places are matched in the same way. Where even those
   occur more than ``FEW`` times, they are sorted by the common phrases that go on from there, and each is matched with its neighbours: no other
   text goes on alike for longer. So matches grow with the number of places, not with its square, and no document is left without its partner.
3. *Chains*: matches at one distance are joined into pieces, and the pieces of two documents are chained in the order of
   both texts. Every skipped word costs, and so the best chain up to a piece is a maximum over all earlier pieces, kept in a Fenwick tree.
4. *Alignment*: the words around and between the seeds of a chain are compared, by one byte of each word's hash. For this,
   texts are cut into blocks of ``BLOCK`` words, and each document gets the blocks of the others that its pieces lie in.
   A passage is a stretch of words in which equal words outweigh the others.

Words are compared without the case of A-Z. A passage has ``least_words`` or more words in common with one other document, and a share
of more than ``least_equal`` of its words. Passages of one document that overlap or touch are one. NULL and empty texts have none. Rows
with the same id count as one document, which should have one text, and rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import larger_batches, small_batches, whole_groups
from loadlens.llm.storage import staged
from loadlens.llm.words import mix, split_texts

SEED_WORDS = 6
WINDOW = 8
FEW = 8
BLOCK = 64
WORD_COST = 0.1
PASSAGES = "doc_id long, start long, end long, n_matched long, other_doc_id long"
MATCHES = "doc_id long, other long, place int, there int"
PIECES = "doc_id long, other long, place int, there int, words int"


def _smallest_of_window(hashes: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """Which runs have the smallest hash of a window; windows stay inside one text. Texts with fewer runs have one window."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    # Runs of one text have successive places; a text's last runs leave a gap to the next text.
    first = np.flatnonzero(np.concatenate(([True], np.diff(places) != 1)))
    sizes = np.diff(np.append(first, len(hashes)))
    left = np.repeat(first + sizes, sizes) - np.arange(len(hashes))
    best = np.arange(len(hashes))
    width = 1
    while width < window:
        step = min(width, window - width)
        other = np.append(best[step:], best[-step:])[: len(best)]
        best = np.where((left > step) & (hashes[other] < hashes[best]), other, best)
        width += step
    whole = (left >= window) | (np.arange(len(hashes)) == np.repeat(first, sizes))
    return np.unique(best[whole])


def _own_number(seeds: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A number for each row that no other row has, so that rows which need no partner are spread over all tasks."""
    return mix(seeds ^ mix(docs.astype(np.uint64) + mix(places.astype(np.uint64))))


def _table(names: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds with their places. Of a seed that is common in this batch alone, ``FEW`` + 1 places tell the others so; the rest have it as ``common``."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        found = [(np.zeros(0, np.uint64), ids[:0], np.zeros(0, np.int64))]
        for t in split_texts(batch.column(1), lower=True):
            grams, places = t.grams(SEED_WORDS)
            chosen = _smallest_of_window(grams, places, WINDOW)
            owner = np.searchsorted(t.bounds, places[chosen], "right") - 1
            found.append((grams[chosen], ids[t.first + owner], places[chosen] - t.bounds[owner]))
        seeds, docs, places = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((places, docs, seeds))
        seeds, docs, places = seeds[order], docs[order], places[order]
        first, last = _ends(np.concatenate(([True], seeds[1:] != seeds[:-1]))[: len(seeds)])
        rows = np.arange(len(seeds))
        common = (rows - first >= FEW) & (rows != last)
        group = np.where(common, _own_number(seeds, docs, places), seeds)
        yield _table("seed doc_id place common", group.view(np.int64), docs, places.astype(np.int32), pa.array(seeds.view(np.int64), mask=~common))


def _ends(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row of each row's group, given the rows that begin one."""
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(new)))
    return np.repeat(first, sizes), np.repeat(first + sizes - 1, sizes)


def _pairs(first: np.ndarray, last: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows, both ways, of the groups with up to ``FEW`` rows; both are of different documents."""
    rows = np.flatnonzero((last > first) & (last - first < FEW))
    pairs = [(rows[:0], rows[:0])]
    for k in range(1, FEW):
        one = rows[rows + k <= last[rows]]
        one = one[docs[one] != docs[one + k]]
        pairs += [(one, one + k), (one + k, one)]
    return tuple(np.concatenate(c) for c in zip(*pairs))


def _match_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of seeds that occur a few times, and the places of all common ones, which have a ``seed`` but no partner yet."""
    for batch, cuts in whole_groups(larger_batches(batches, 50_000)):
        seeds, docs, places = (batch.column(i).to_numpy() for i in range(3))
        first, last = _ends(np.isin(np.arange(len(docs)), cuts))
        one, two = _pairs(first, last, docs)
        yield _table("doc_id other place there seed", docs[one], docs[two], places[one], places[two], pa.nulls(len(one), pa.int64()))
        known = batch.column(3).is_valid().to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(known | ((last - first >= FEW) & (docs[first] != docs[last])))
        names = np.where(known, batch.column(3).fill_null(0).to_numpy(), seeds)
        yield _table("doc_id other place there seed", docs[rows], pa.nulls(len(rows), pa.int64()), places[rows], pa.nulls(len(rows), pa.int32()), names[rows])


def _longer_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each common seed of a document with the next one and with the one after that.

    ``context`` has 5 bits for each of up to 12 common seeds that follow (or come before), nearest first; 50 words hold about 11 seeds. Places with equal context are alike: each batch
    matches them itself and passes on two of them.
    """
    for batch, _ in whole_groups(larger_batches(batches, 50_000)):
        docs, places, seeds = (batch.column(i).to_numpy() for i in range(3))
        new = np.concatenate(([True], (np.diff(docs) != 0) | (np.diff(places) != 0)))
        docs, places, seeds = docs[new], places[new].astype(np.int64), seeds[new].view(np.uint64)
        found = []
        for step in (1, 2):
            one = np.flatnonzero((docs[step:] == docs[:-step]) & (places[step:] - places[:-step] <= BLOCK))
            key = mix(seeds[one] ^ mix(seeds[one + step] + mix((places[one + step] - places[one]).astype(np.uint64))))
            way, at = (1, one + 1) if step == 1 else (-1, one)
            context, goes_on = np.zeros(len(one), np.uint64), np.ones(len(one), bool)
            for _ in range(12):
                beyond = np.clip(at + way, 0, len(docs) - 1)
                gap = np.abs(places[beyond] - places[at])
                goes_on &= (beyond != at) & (docs[beyond] == docs[at]) & (gap <= BLOCK)
                sign = np.maximum(mix(seeds[beyond] + mix(gap.astype(np.uint64))) >> np.uint64(59), 1)
                context, at = context << np.uint64(5) | np.where(goes_on, sign, 0).astype(np.uint64), beyond
            found.append((key, context, docs[one], places[one]))
        key, context, docs, places = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((places, docs, context, key))
        key, context, docs, places = key[order], context[order], docs[order], places[order]
        first, last = _ends(np.concatenate(([True], (key[1:] != key[:-1]) | (context[1:] != context[:-1])))[: len(key)])
        rows = np.arange(len(key))
        settled = (last - first >= FEW) & (docs[first] != docs[last]) & (rows != first) & (rows != last)
        partner = np.where(docs == docs[first], last, first)
        group = np.where(settled, _own_number(key, docs, places), key)
        yield _table("seed context doc_id place other there", group.view(np.int64), context.view(np.int64), docs, places.astype(np.int32),
                     pa.array(docs[partner], mask=~settled), pa.array(places[partner].astype(np.int32), mask=~settled))


def _match_longer_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of places with the same longer seed: all of them if they are few, otherwise those next to each other by context."""
    for batch, cuts in whole_groups(larger_batches(batches, 50_000)):
        docs, places = batch.column(2).to_numpy(), batch.column(3).to_numpy()
        rows = np.arange(len(docs))
        starts = np.isin(rows, cuts)
        first, last = _ends(starts)
        # Several places of one document in a row have the same neighbours.
        before, after = _ends(starts | np.concatenate(([True], docs[1:] != docs[:-1])))
        many = last - first >= FEW
        up, down = np.flatnonzero(many & (before > first)), np.flatnonzero(many & (after < last))
        one, two = (np.concatenate(c) for c in zip(_pairs(first, last, docs), (up, before[up] - 1), (down, after[down] + 1)))
        yield _table("doc_id other place there", docs[one], docs[two], places[one], places[two])
        settled = batch.filter(batch.column(4).is_valid())
        yield _table("doc_id other place there", *(settled.column(i) for i in (2, 4, 3, 5)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as blocks of words, each word as one byte that isn't 0."""
    for batch in batches:
        ids = batch.column(0)
        for t in split_texts(batch.column(1), lower=True):
            signs = np.maximum(t.hashes >> np.uint64(56), 1).astype(np.uint8)
            place = np.arange(len(signs)) - np.repeat(t.bounds[:-1], t.counts)
            starts = np.flatnonzero(place % BLOCK == 0)
            offsets = np.append(starts, len(signs)).astype(np.int32)
            blocks = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(signs)])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(t.first + t.owner()[starts])), pa.array((place[starts] // BLOCK).astype(np.int32)), blocks],
                                             ["doc_id", "block", "signs"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join matches of two documents that lie at one distance and less than a block apart."""
    for batch, _ in whole_groups(batches):
        docs, others, place, there = (batch.column(i).to_numpy() for i in range(4))
        new = np.ones(len(docs), bool)
        new[1:] = (np.diff(docs) != 0) | (np.diff(others) != 0) | (np.diff(place - there) != 0) | (np.diff(place) > BLOCK)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(docs)) - 1
        columns = [docs[first], others[first], place[first], there[first], place[last] - place[first] + np.int32(SEED_WORDS)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "other", "place", "there", "words"])


def chain(here: np.ndarray, there: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Chains of pieces that begin ever later in both texts, best first; each piece is in one chain at most.

    A chain's score is the number of its words, less ``WORD_COST`` for each word from the last seed of a piece to the next piece.
    """
    if len(here) == 1:
        return [np.zeros(1, np.int64)]
    order = np.lexsort((there, here))
    x, y, size_of = here[order].tolist(), there[order].tolist(), words[order].tolist()
    ranks = np.unique(there[order], return_inverse=True)[1].tolist()
    size = max(ranks, default=0) + 1
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    start = 0
    for i in range(len(x)):
        # Pieces at one place here don't follow each other, so they enter the tree together.
        if x[i] != x[start]:
            for j in range(start, i):
                value, r = (score[j] + WORD_COST * (x[j] + y[j] + 2 * (size_of[j] - SEED_WORDS)), j), ranks[j] + 1
                while r <= size:
                    tree[r] = max(tree[r], value)
                    r += r & -r
            start = i
        best, r = (float("-inf"), -1), ranks[i]
        while r:
            best = max(best, tree[r])
            r -= r & -r
        gain = best[0] - WORD_COST * (x[i] + y[i])
        score[i], before[i] = size_of[i] + max(gain, 0), best[1] if gain > 0 else -1
    used, chains = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(i)
            i = before[i]
        if path:
            chains.append(order[path[::-1]])
    return chains


def stretches(equal: np.ndarray, cost: float) -> list[tuple[int, int]]:
    """The stretches whose score can't be raised by making them longer or shorter: 1 for each equal word, less ``cost`` for each other one.

    They are found in one pass: a new run of equal words is joined to the nearest stretch that begins at a lower total, if that raises its score.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False])).astype(np.int8))).tolist()
    found: list[tuple[float, float, int, int, int]] = []
    total, end = 0.0, 0
    for start, stop in zip(edges[::2], edges[1::2]):
        low = total - cost * (start - end)
        total, end = low + stop - start, stop
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= total:
                found.append((low, total, start, stop, j))
                break
            low, start = found[j][0], found[j][2]
            del found[j:]
    return [(f[2], f[3]) for f in found]


def _reach(same: np.ndarray, room: np.ndarray, cost: float) -> np.ndarray:
    """How far each piece goes on, given which of the next words are equal (a row per piece) and how many there are."""
    score = np.cumsum(np.where(same, 1.0, -cost), 1)
    score[np.arange(same.shape[1]) >= room[:, None]] = -np.inf
    best = score.argmax(1)
    return np.where(score[np.arange(len(best)), best] > 0, best + 1, 0)


def _extents(cuts: np.ndarray, docs: np.ndarray, others: np.ndarray, place: np.ndarray, there: np.ndarray, words: np.ndarray, offsets: np.ndarray,
             data: np.ndarray, cost: float) -> tuple[np.ndarray, np.ndarray]:
    """For each row with a piece: where the other text has it in ``data``, how far it goes on to the left and to the right (-1 where another
    text has the same id). For each row: the most words that its two documents can have in common."""
    extents = np.full((len(docs), 3), -1)
    pair = np.cumsum(np.concatenate(([False], (np.diff(docs) != 0) | (np.diff(others) != 0))))
    pieces, blocks, own = np.flatnonzero(words > 0), np.flatnonzero(words == 0), np.flatnonzero(others == docs)
    if not len(pieces):
        return extents, np.zeros(len(docs))
    group = np.searchsorted(cuts, pieces, "right")
    own_start, own_end = offsets[own[np.searchsorted(own, cuts[group - 1])]], offsets[own[np.searchsorted(own, cuts[group]) - 1] + 1]
    key, n, y = pair[blocks] << 32 | place[blocks], words[pieces], there[pieces]
    low = np.maximum(0, y - BLOCK) // BLOCK
    low_at = np.minimum(np.searchsorted(key, pair[pieces] << 32 | low), len(blocks) - 1)
    high_at = np.searchsorted(key, pair[pieces] << 32 | (y + n + BLOCK) // BLOCK, "right") - 1
    at, end = offsets[blocks[low_at]] + y - low * BLOCK, offsets[blocks[high_at] + 1]
    here, away = own_start + place[pieces], np.arange(1, BLOCK + 1)
    left, right = np.minimum(place[pieces], y - low * BLOCK), np.minimum(own_end - here, end - at) - n
    equal = n.astype(np.int64)
    for a in range(0, len(pieces), 10_000):
        part = slice(a, a + 10_000)
        extents[pieces[part], 0] = at[part]
        for side, mine, theirs, room, way in ((1, here, at, left, -away), (2, here + n - 1, at + n - 1, right, away)):
            same = data.take(mine[part, None] + way, mode="clip") == data.take(theirs[part, None] + way, mode="clip")
            reach = _reach(same, room[part], cost)
            equal[part] += np.count_nonzero(same & (away <= reach[:, None]), 1)
            extents[pieces[part], side] = np.where(right[part] < 0, -1, reach)
    return extents, np.bincount(pair[pieces], equal, pair[-1] + 1)[pair]


def _passages(least_words: int, least_equal: float) -> Callable:
    cost = least_equal / (1 - least_equal)

    def of_document(doc: int, likely: np.ndarray, extents: np.ndarray, others: np.ndarray, place: np.ndarray, there: np.ndarray, words: np.ndarray,
                    offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, ...]]:
        cuts = [0, *(1 + np.flatnonzero(np.diff(others))).tolist(), len(others)]
        mine = next(i for i, a in enumerate(cuts[:-1]) if others[a] == doc)
        own = data[offsets[cuts[mine]] : offsets[cuts[mine + 1]]]
        if len(own) < least_words:
            return
        found, common = [], np.zeros(len(own), bool)
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if i == mine or not likely[a]:
                continue
            first = a + int(np.count_nonzero(words[a:b] == 0))
            for pieces in chain(place[first:b], there[first:b], words[first:b]):
                equal = np.zeros(len(own), bool)
                at = first + pieces
                for x, n, (y, before, after) in zip(place[at].tolist(), words[at].tolist(), extents[at].tolist()):
                    if after >= 0:
                        start, end = x - before, x + n + after
                        equal[start:end] |= own[start:end] == data[y - before : y + n + after]
                if np.count_nonzero(equal) < least_words:
                    continue
                for start, end in stretches(equal, cost):
                    n = int(np.count_nonzero(equal[start:end]))
                    if n >= least_words:
                        common[start:end] |= equal[start:end]
                        found.append((start, end, n, int(others[a])))
        joined: list[list[int]] = []
        for start, end, n, other in sorted(found):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(end, joined[-1][1])
                joined[-1][2:] = max(joined[-1][2:], [n, other])
            else:
                joined.append([start, end, n, other])
        for start, end, _, other in joined:
            yield doc, start, end, int(np.count_nonzero(common[start:end])), other

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, cuts in whole_groups(batches):
            docs, others, place, there, words = (batch.column(i).to_numpy() for i in range(5))
            signs = batch.column(5)
            offsets = np.frombuffer(signs.buffers()[1], np.int32)[signs.offset : signs.offset + len(signs) + 1]
            data = np.frombuffer(signs.buffers()[2], np.uint8)
            # Most pairs share no more than a phrase; those are told by one comparison for all of them.
            extents, most = _extents(cuts, docs, others, place, there, words, offsets, data, cost)
            likely = most >= least_words
            matched = np.add.reduceat(likely, cuts[:-1]) > 0
            found = []
            for a, b in zip(cuts[:-1][matched].tolist(), cuts[1:][matched].tolist()):
                found += of_document(int(docs[a]), likely[a:b], extents[a:b], others[a:b], place[a:b], there[a:b], words[a:b], offsets[a : b + 1], data)
            columns = np.array(found, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "end", "n_matched", "other_doc_id"])

    return run


def _matched_pieces(texts: DataFrame) -> DataFrame:
    """Where two documents have the same seeds at one distance."""
    seeds = texts.mapInArrow(_seeds, "seed long, doc_id long, place int, common long").repartition("seed").sortWithinPartitions("seed", "doc_id")
    found = staged(seeds.mapInArrow(_match_seeds, f"{MATCHES}, seed long"), "seeds")
    common = found.where("other IS NULL").select("doc_id", "place", "seed").repartition("doc_id").sortWithinPartitions("doc_id", "place")
    longer = common.mapInArrow(_longer_seeds, "seed long, context long, doc_id long, place int, other long, there int")
    longer = longer.repartition("seed").sortWithinPartitions("seed", "context", "doc_id", "place").mapInArrow(_match_longer_seeds, MATCHES)
    matches = found.where("other IS NOT NULL").drop("seed").unionByName(longer)
    return matches.repartition("doc_id").sortWithinPartitions("doc_id", "other", F.col("place") - F.col("there"), "place").mapInArrow(_pieces, PIECES)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = 50, least_equal: float = 2 / 3) -> DataFrame:
    """A row per passage: its document, first word and last word + 1, how many words matched, and the document that has most of it."""
    small_batches(docs.sparkSession)
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    pieces = staged(_matched_pieces(texts), "pieces")
    blocks = texts.mapInArrow(_blocks, "doc_id long, block int, signs binary").groupBy("doc_id", "block").agg(F.min("signs").alias("signs"))
    none = F.lit(0).alias("there"), F.lit(0).alias("words")
    near = F.explode(F.expr(f"sequence(int(greatest(0, there - {BLOCK}) div {BLOCK}), int((there + words + {BLOCK}) div {BLOCK}))"))
    needed = pieces.select("doc_id", "other", near.alias("block")).distinct()
    theirs = needed.join(blocks.withColumnRenamed("doc_id", "other"), ["other", "block"]).select("doc_id", "other", F.col("block").alias("place"), *none, "signs")
    own = blocks.select("doc_id", F.col("doc_id").alias("other"), F.col("block").alias("place"), *none, "signs")
    rows = own.unionByName(theirs).unionByName(pieces.withColumn("signs", F.lit(None).cast("binary")))
    rows = rows.repartition("doc_id").sortWithinPartitions("doc_id", "other", F.col("words") > 0, "place")
    return rows.mapInArrow(_passages(least_words, least_equal), PASSAGES)


def document_passages(spark, folder: str) -> DataFrame:
    """Repeated passages of the table ``documents``."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
