"""Group spelling variants: words that differ from a much more frequent word by one letter.

Two words are *near* if one inserted, deleted or replaced letter turns one into the other. With the longer one's length m,
that is so exactly if the lengths of their common prefix and common suffix add up to m - 1 or more.

1. *tiles*: near words share their first i and last j letters for some cut (i, j) that leaves out only a few letters. Words
   that share both meet in a tile, once for each of the few cuts of their length.
2. *dense comparison*: the words of many tiles are laid out as matrices of letters, padded to one width, once from the front and once
   from the back. The matrices are compared with themselves shifted by 1, 2, 3, ... rows, which gives common prefixes and suffixes of all pairs.
3. Each near pair counts in the tile of its first fitting cut only, and each tile reports one row per word.

A word's *form* is its most frequent near word, if that is at least ``RATIO`` times as frequent. Following forms from word
to word ends at its *root*. Counts grow tenfold with each step, so few steps are left to follow.

Words consist of the letters A-Z, a-z and U+00C0 to U+00FF; the case of A-Z is ignored. Shorter and rarer words than asked for take no part.
NULL and empty texts have no words. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import larger_batches, small_batches, whole_groups
from loadlens.llm.storage import staged
from loadlens.llm.words import LOWER, combine, find_words, runs, split_texts

RATIO = 10
SLACK = 2  # letters that a tile leaves open besides the edited one, in words of up to 17 letters
BATCH_ROWS = 50_000

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]] = True


def one_byte_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 texts with one byte for each character up to U+00FF; the bytes of all others become spaces."""
    after = np.zeros(len(data), bool)
    after[1:] = data[:-1] == 0xC3  # the first byte of U+00C0 to U+00FF
    codes = np.where(after, data + np.uint8(0x40), np.where(data < 0x80, data, np.uint8(0x20)))
    kept = data != 0xC3
    return codes[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _crc_step(state: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return _CRC[(state ^ byte) & np.uint32(255)] ^ state >> np.uint32(8)


def word_crcs(prefixes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each word's prefix and then its UTF-8 bytes; ``prefixes`` are the CRC-32 values of the prefixes."""
    order = np.argsort(starts - ends, kind="stable")
    at, sizes = starts[order], (ends - starts)[order]
    state = prefixes[order] ^ np.uint32(0xFFFFFFFF)
    for k in range(int(sizes[0]) if len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -k))  # words with more than k letters
        letter = LOWER[data[at[:n] + k]].astype(np.uint32)
        wide = letter >= 0x80
        if wide.any():
            state[:n][wide] = _crc_step(state[:n][wide], np.uint32(0xC3))
            letter[wide] -= np.uint32(0x40)
        state[:n] = _crc_step(state[:n], letter)
    found = np.empty_like(state)
    found[order] = state ^ np.uint32(0xFFFFFFFF)
    return found


def _count_words(least_length: int, drop_letter: int | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column(0).fill_null(0).to_numpy().astype(np.uint32)
            for t in split_texts(batch.column(1), letters=np.zeros(256, bool), chunk_bytes=4 << 20):
                data, offsets = one_byte_letters(t.data, t.offsets)
                if drop_letter:
                    starts, ends = runs(data, offsets, _LETTERS)
                    owner = np.searchsorted(offsets, starts, "right") - 1
                    crc = word_crcs(prefixes[t.first + owner], data, starts, ends)
                    hit = np.flatnonzero(crc % np.uint32(drop_letter) == 0)
                    kept = np.ones(len(data), bool)
                    kept[starts[hit] + crc[hit] % (ends - starts)[hit]] = False
                    data, offsets = data[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]
                words = find_words(t.first, data, offsets, True, _LETTERS)
                long = np.flatnonzero(words.ends - words.starts >= least_length)
                _, first, n = np.unique(words.hashes[long], return_index=True, return_counts=True)
                at, text = long[first], LOWER[data].tobytes().decode("latin-1")
                found = [text[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n)], ["word", "n"])

    return run


def word_counts(docs: DataFrame, least_length: int = 7, least: int = 2, drop_letter: int | None = None, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``word, n`` of the words with ``least_length`` letters that occur ``least`` times.

    ``drop_letter`` adds spelling errors, to measure how many are found: an occurrence loses a letter if the CRC-32 of
    ``<doc_id>:<word>`` is a multiple of it; the rest modulo the word's length tells which.
    """
    small_batches(docs.sparkSession)
    prefix = F.crc32(F.concat(F.col(doc_id).cast("string"), F.lit(":")).cast("binary"))
    rows = docs.select(prefix.alias("prefix"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(_count_words(least_length, drop_letter), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def cuts(m: int) -> list[int]:
    """Numbers of first letters to share, for words whose longer one has m letters; of every run of slack + 1 possible numbers one is there."""
    slack = max(SLACK, m // 6)
    last = max(0, m - 1 - slack)
    return [*range(0, last, slack + 1), last]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per word and tile. The words of a tile have m or m - 1 letters."""
    for batch in larger_batches(batches, BATCH_ROWS):
        words = batch.column(0).to_pylist()
        sizes = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        ends = np.cumsum(sizes)
        t = find_words(0, data, np.concatenate(([0], ends)), False, _LETTERS)
        for size in np.unique(sizes).tolist():
            rows = np.flatnonzero(sizes == size)
            starts, stops = ends[rows] - size, ends[rows]
            for m in (size, size + 1):
                last = cuts(m)[-1]
                for cut in cuts(m):
                    key = combine([t.range_hashes(starts, starts + cut), t.range_hashes(stops - (last - cut), stops), np.full(len(rows), m * 1_000_003 + cut, np.uint64)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.view(np.int64)), pa.array(np.full(len(rows), m, np.int32)), pa.array(np.full(len(rows), cut, np.int32)),
                         batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows))], ["tile", "m", "cut", "word", "n"])


def _matrices(words: list[str], m: int) -> tuple[np.ndarray, np.ndarray]:
    """The letters of each word from the front and from the back, padded to m."""
    front = np.frombuffer("".join(w.ljust(m, "\0") for w in words).encode("latin-1"), np.uint8).reshape(-1, m)
    back = np.frombuffer("".join(w[::-1].ljust(m, "\1") for w in words).encode("latin-1"), np.uint8).reshape(-1, m)
    return front, back


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading letters the rows of two matrices share."""
    differ = a != b
    return np.where(differ.any(1), differ.argmax(1), a.shape[1])


def near_pairs(tile: np.ndarray, words: list[str], m: int, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all near words among the words of each tile, tiles being in a row. Each pair has a word of m letters and is found at its first fitting cut only."""
    front, back = _matrices(words, m)
    sizes = np.array([len(w) for w in words])
    allowed = np.array(cuts(m))
    left, right, shift, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1, np.arange(len(words))
    while True:
        rows = rows[rows + shift < len(words)]
        rows = rows[tile[rows] == tile[rows + shift]]
        if not len(rows):
            return np.concatenate(left), np.concatenate(right)
        a, b = rows, rows + shift
        prefix, suffix = _common(front[a], front[b]), _common(back[a], back[b])
        near = (prefix + suffix >= m - 1) & (np.maximum(sizes[a], sizes[b]) == m)
        a, b, suffix = a[near], b[near], suffix[near]
        first = allowed[np.searchsorted(allowed, np.maximum(allowed[-1] - suffix, 0))]
        left.append(a[first == cut[a]])
        right.append(b[first == cut[a]])
        shift += 1


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word and tile with a near word: how many there are, and the most frequent one."""
    for batch, bounds in whole_groups(larger_batches(batches, BATCH_ROWS)):
        groups = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        lengths, cut, n = (batch.column(k).to_numpy() for k in (1, 2, 4))
        shared = np.diff(bounds)[groups] > 1
        for m in np.unique(lengths[shared]).tolist():
            rows = np.flatnonzero(shared & (lengths == m))
            words = batch.column(3).take(pa.array(rows)).to_pylist()
            a, b = near_pairs(groups[rows], words, m, cut[rows])
            if not len(a):
                continue
            a, b = np.concatenate((a, b)), np.concatenate((b, a))
            alphabetical = np.empty(len(words), np.int64)
            alphabetical[np.array(sorted(range(len(words)), key=words.__getitem__))] = np.arange(len(words))
            order = np.lexsort((alphabetical[b], -n[rows[b]], a))
            own, first, count = np.unique(a[order], return_index=True, return_counts=True)
            best = b[order][first]
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[i] for i in own.tolist()], pa.string()), pa.array([words[i] for i in best.tolist()], pa.string()), pa.array(n[rows[best]]), pa.array(count)],
                ["word", "near", "near_n", "n_near"])


def spelling_forms(counts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of each row of ``counts`` (``word, n``; each word once)."""
    counts = staged(counts, "word-counts")
    tiles = counts.mapInArrow(_tiles, "tile long, m int, cut int, word string, n long")
    near = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(_near_words, "word string, near string, near_n long, n_near long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    found = counts.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    has_form = F.col("form_n") >= RATIO * F.col("n")
    found = staged(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
                                F.when(has_form, F.col("form_n")).alias("form_n")), "word-forms")
    most = found.agg(F.max("form_n")).first()[0] or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each pass doubles the number of steps that are followed.
    for _ in range(math.ceil(math.log2(1 + math.log(most, RATIO)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark, folder: str) -> DataFrame:
    """Spelling variants among the words of the table ``documents``, in which one occurrence in 31 loses a letter."""
    return spelling_forms(word_counts(spark.read.parquet(f"{folder}/documents.parquet"), drop_letter=31))
