"""Quality rules: text statistics, and lines that many documents of one host repeat.

A line is compared by its words, ignoring the case of A-Z and the amount of
white space. It is *common* on a host when at least ``min_documents`` documents
there hold it and they are more than ``max_share`` of the host's documents.
Copies of one article must not make its lines common, so documents with the same words in the same order
count as one. Documents that only share lines all count, however few words of their own they have.

A document is rejected when

* it has fewer than ``MIN_WORDS`` words, or more than half of its words lie in 3-word runs found twice or more in it;
* less than ``min_left`` of its words remain once common lines are removed.

NULL and empty texts have no words and are rejected. NULL hosts form one host.
Repeated rows get equal results. Result columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import add_columns, text_column
from loadlens.llm.storage import staged
from loadlens.llm.words import Texts, mix, split_texts

MIN_WORDS = 50
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_WORD_CHAR = (np.arange(256) & 0xC0) != 0x80
_WORD_CHAR[[0x20, *range(0x09, 0x0E)]] = False
_ODD = np.uint64(0x9E3779B97F4A7C15)
RESULT = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
 base_failed boolean, n_common_words long, kept boolean, cleaned_text string"""


def _sum_per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _lines(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte, and first and last word + 1, of each line that has a word."""
    breaks = np.flatnonzero(t.data == 10)
    starts = np.unique(np.concatenate((t.offsets[:-1], breaks + 1)))
    ends = np.append(starts[1:], len(t.data))
    words = np.searchsorted(t.starts, np.append(starts, len(t.data)))
    full = words[1:] > words[:-1]
    ends = ends - ((ends > 0) & (t.data[np.maximum(ends, 1) - 1] == 10) if len(t.data) else 0)
    return starts[full], ends[full], words[:-1][full], words[1:][full]


def _line_keys(t: Texts, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of the words of each line."""
    place = np.arange(len(t.hashes)) - np.repeat(first, last - first)
    spread = mix(t.hashes + place.astype(np.uint64) * _ODD)
    return np.add.reduceat(spread, first) if len(first) else spread[:0]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    often[order[1:][same]] = True
    often[order[:-1][same]] = True
    return often, later


def _lines_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for t in split_texts(batch.column(1), lower=True):
            _, _, first, last = _lines(t)
            owner = np.searchsorted(t.bounds, first, "right") - 1
            # One row with the line 0 stands for the document itself.
            there = np.flatnonzero(t.counts)
            article = np.zeros(t.n, np.uint64)
            article[there] = _line_keys(t, t.bounds[there], t.bounds[there + 1])
            line = np.concatenate((np.zeros(len(there), np.uint64), _line_keys(t, first, last)))
            owner = np.concatenate((there, owner))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(t.first + owner)), pa.array(line.view(np.int64)), pa.array(article[owner].view(np.int64))],
                ["host", "line", "article"])


def common_lines(docs: DataFrame, text: str = "text", host: str = "source", min_documents: int = 10,
                 max_share: float = 0.01) -> DataFrame:
    """One row per host with common lines: ``host`` and the hashes ``common``.

    A host has at most (its lines per document / max_share) of them, whatever its size.
    """
    pairs = docs.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.col(text).cast("string").alias("text"))
    seen = pairs.mapInArrow(_lines_of_batches, "host string, line long, article long").distinct()
    counts = staged(seen.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_documents), "line-counts")
    totals = counts.where("line = 0").select("host", F.col("n").alias("total"))
    common = counts.where("line <> 0").join(totals, "host").where(F.col("n") > max_share * F.col("total"))
    return common.groupBy("host").agg(F.sort_array(F.collect_list("line")).alias("common"))


def _judge(batch: pa.RecordBatch, text: str, min_left: float, clean: bool) -> dict[str, pa.Array]:
    column = batch.column(batch.schema.get_field_index(text))
    lists = batch.column(batch.schema.get_field_index("__common"))
    stats = np.zeros((6, len(column)), np.int64)
    changed, texts = np.zeros(len(column), bool), []
    listed = lists.is_valid().to_numpy(zero_copy_only=False)
    for t, low in zip(split_texts(column), split_texts(column, lower=True)):
        here = slice(t.first, t.first + t.n)
        starts, ends, first, last = _lines(t)
        grams, places = t.grams(3)
        who = np.searchsorted(t.bounds, places, "right") - 1
        often, _ = _repeats(mix(grams + who.astype(np.uint64) * _ODD))
        inside = np.zeros(len(t.hashes) + 3, bool)
        for j in range(3):
            inside[places[often] + j] = True
        line_owner = np.searchsorted(t.bounds, first, "right") - 1
        _, again = _repeats(mix(t.range_hashes(starts, ends) + line_owner.astype(np.uint64) * _ODD))
        stats[0, here] = t.counts
        stats[1, here] = _sum_per_text(_WORD_CHAR[t.data], t.offsets)
        stats[2, here] = _sum_per_text(_SYMBOLS[t.data], t.offsets)
        stats[3, here] = np.bincount(line_owner[again], minlength=t.n)
        stats[4, here] = _sum_per_text(inside[: len(t.hashes)], t.bounds)
        keys = _line_keys(low, first, last).view(np.int64)
        line_bounds = np.searchsorted(line_owner, np.arange(t.n + 1))
        for d in np.flatnonzero(listed[here]):
            mine = slice(line_bounds[d], line_bounds[d + 1])
            gone = np.isin(keys[mine], lists[int(t.first + d)].values.to_numpy())
            if gone.any():
                stats[5, t.first + d] = (last[mine] - first[mine])[gone].sum()
                if clean:
                    changed[t.first + d] = True
                    texts.append(_cut(t.data[: t.offsets[d + 1]], int(t.offsets[d]), starts[mine][gone], ends[mine][gone]))
    words, _, _, _, repeated, common = stats
    failed = (words < MIN_WORDS) | (100 * repeated > 50 * words)
    cleaned = pc.replace_with_mask(column, pa.array(changed), pa.array(texts, column.type)) if clean else pa.nulls(len(column), pa.string())
    return {**{n: pa.array(x) for n, x in zip(("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_common_words"), stats)},
            "base_failed": pa.array(failed), "kept": pa.array(~failed & (words - common >= min_left * words)), "cleaned_text": cleaned}


def _cut(data: np.ndarray, at: int, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text from byte ``at`` on without the lines starts:ends and the line breaks after them."""
    parts = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        parts.append(data[at:start].tobytes())
        at = min(end + 1, len(data))
    return b"".join([*parts, data[at:].tobytes()]).decode()


def quality_rules(docs: DataFrame, text: str = "text", host: str = "source", min_documents: int = 10,
                  max_share: float = 0.01, min_left: float = 0.5, clean: bool = True) -> DataFrame:
    """All rows of ``docs`` with their statistics, ``kept``, and ``cleaned_text`` without common lines (NULL unless ``clean``)."""
    # Written out first: its real size then decides how Spark joins it.
    common = staged(common_lines(docs, text, host, min_documents, max_share), "common-lines")
    common = common.select(F.col("host").alias("__host"), F.col("common").alias("__common"))
    joined = text_column(docs, text).join(common, F.coalesce(F.col(host).cast("string"), F.lit("")) == F.col("__host"), "left").drop("__host")
    return add_columns(joined, lambda b: _judge(b, text, min_left, clean), RESULT, drop=("__common",))


def document_quality(spark, folder: str) -> DataFrame:
    """Statistics and verdict for every document of the table ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    judged = quality_rules(docs, clean=False)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_common_words")
