"""Mine phrases whose words occur together far more often than their parts suggest.

All phrases of up to ``LONGEST`` words are counted through a weighted de Bruijn graph. Its edges are the phrases of
``LONGEST`` words; each leads from the node of its first words to the node of its last ones.

1. *edges*: only edges and the ends of pieces are counted over the texts.
2. *flow*: a shorter phrase occurs as often as phrases that continue it by one word, plus the times it ends a piece. So the
   counts of each length follow from those one word longer.
3. *compaction*: a phrase whose whole flow runs through one longer phrase lies on an unbranched path. The longer phrase stands for it.

Most word pairs are rare, and no frequent phrase holds a rare pair. Pairs are therefore counted first, and pieces are cut
between the words of rare ones. Which pairs are frequent is kept in a bitmap of fixed size. Two pairs may share a bit; that
leaves a piece uncut but changes no count.

Counts are kept apart for each value of the language column (NULL counts as ``und``). Pieces end at punctuation and line breaks;
words are parted by spaces and tabs, and the case of A-Z is ignored. NULL and empty texts have no words. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.arrow import small_batches
from loadlens.llm.storage import staged
from loadlens.llm.words import Texts, combine, joined_words, split_texts

LONGEST = 5
PAIR_BITS = 1 << 26
BITS_A_ROW = 1 << 15  # of Spark's bitmap functions
SALTS = 64

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


def _pairs(t: Texts, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the next one and the language, and whether both are in one piece."""
    language = languages[t.first + t.owner()]
    breaks = np.concatenate(([0], np.cumsum(_BREAK[t.data])))[t.starts]
    together = np.zeros(len(t.hashes), bool)
    together[:-1] = breaks[1:] == breaks[:-1]
    together[t.bounds[1:][t.counts > 0] - 1] = False
    return combine([language, t.hashes, np.append(t.hashes[1:], np.uint64(0))]), together


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(1).to_numpy().view(np.uint64)
        found = [np.zeros(0, np.uint64)]
        for t in split_texts(batch.column(2), lower=True, letters=_WORD):
            pairs, together = _pairs(t, languages)
            found.append(pairs[together])
        pairs, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])


def _frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """A bitmap with the bit of every pair that occurs ``least`` times; it has ``PAIR_BITS`` bits at any size of the input."""
    pairs = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.col("pair").bitwiseAND(PAIR_BITS - 1)
    rows = pairs.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(BITS_A_ROW - 1)).alias("bits")).collect()
    bits = np.zeros((PAIR_BITS // BITS_A_ROW, BITS_A_ROW // 8), np.uint8)
    for r in rows:
        bits[r.part] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel()


def _edges(frequent: np.ndarray) -> Callable:
    """Counts the edges of each batch, and the last words of each piece: up to ``LONGEST`` - 1 of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(1).to_numpy().view(np.uint64)
            for t in split_texts(batch.column(2), lower=True, letters=_WORD, chunk_bytes=1 << 20):
                if not len(t.hashes):
                    continue
                pairs, linked = _pairs(t, languages)
                bit = (pairs & np.uint64(PAIR_BITS - 1)).astype(np.int64)
                linked &= (frequent[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                last = np.flatnonzero(~linked)
                sizes = np.diff(last, prepend=-1)
                left = np.repeat(last, sizes) - np.arange(len(linked)) + 1
                owner = t.owner()
                tails = np.minimum(sizes, LONGEST - 1)
                for size in range(1, LONGEST + 1):
                    starts = np.flatnonzero(left >= LONGEST) if size == LONGEST else last[tails == size] - size + 1
                    if not len(starts):
                        continue
                    keys = combine([languages[t.first + owner[starts]], *(t.hashes[starts + k] for k in range(size))])
                    _, first, n = np.unique(keys, return_index=True, return_counts=True)
                    rows = pa.array(t.first + owner[starts[first]])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(rows), joined_words(t, starts[first], size), pa.array(np.full(len(n), size, np.int32)), pa.array(n)],
                        ["lang", "phrase", "size", "n"])

    return run


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of up to ``LONGEST`` words that occur ``least`` times, and ``total``: all words of the language."""
    small_batches(docs.sparkSession)
    language = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = docs.select(language.alias("lang"), F.xxhash64(language).alias("lang_key"), F.col(text).cast("string").alias("text"))
    graph = texts.mapInArrow(_edges(_frequent_pairs(texts, least)), "lang string, phrase string, size int, n long")
    graph = staged(graph.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")), "phrase-graph")
    flow = graph.where(F.col("size") == LONGEST).select("lang", "phrase", "n")
    levels = [flow]
    for size in range(LONGEST - 1, 0, -1):
        ends = graph.where(F.col("size").between(size, LONGEST - 1)).select("lang", F.substring_index("phrase", " ", -size).alias("phrase"), "n")
        flow = flow.select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "n").unionAll(ends)
        flow = staged(flow.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-flow")
        levels.append(flow)
    totals = flow.groupBy("lang").agg(F.sum("n").alias("total"))
    found = [level.where(F.col("n") >= least).withColumn("size", F.lit(LONGEST - k)) for k, level in enumerate(levels)]
    counts = found[0]
    for level in found[1:]:
        counts = counts.unionAll(level)
    return counts.join(totals, "lang").select("lang", "phrase", "size", "n", "total")


def _weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Per phrase, the cut in two with the lowest score; the one after fewer words in a tie."""
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("head", F.call_function("substring_index", "phrase", F.lit(" "), F.col("k")))
    cuts = cuts.withColumn("rest", F.call_function("substring_index", "phrase", F.lit(" "), F.col("k") - F.col("size")))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    # Products of three counts exceed 64 bits; whole decimals hold them exactly.
    score = F.expr("(cast(1000 as decimal(4, 0)) * cast(n as decimal(17, 0)) * cast(total as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("n").alias("a"), F.first("total").alias("n"))
    return best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by score: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times, at least ``least``. Cut in two, its parts occur ``l`` and ``r`` times, and the score is
    1000 * a * n / (l * r), with n words in the language; the cut with the lowest score counts. Ties go to the more frequent phrase, then by bytes.
    """
    counts = staged(phrase_counts(docs, least, text, lang), "phrase-counts")
    longer = counts.where("size > 2")
    covered = [longer.select("lang", F.call_function("substring_index", "phrase", F.lit(" "), side * (F.col("size") - 1)).alias("phrase"), "n") for side in (1, -1)]
    phrases = counts.where("size > 1").join(covered[0].unionAll(covered[1]), ["lang", "phrase", "n"], "left_anti")
    scored = _weakest_cut(phrases, counts)
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task orders all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    scored = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The strongest phrases of each language of the table ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
