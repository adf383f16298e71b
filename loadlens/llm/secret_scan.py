"""Secrets in texts: known shapes, and strings too random to be language.

Known shapes are assignments to names such as ``password``, access key ids and long hexadecimal runs.

Every other run of 20 or more key characters (A-Z, a-z, 0-9, ``+/_=-``) takes a battery of randomness tests in the
encoding it seems to have (hexadecimal, base32 or base64): a chi-squared test of
an even use of the alphabet, a runs test, and a test of serial correlation. The smallest p-value counts, each divided by the test's
weight, as three tests have three chances to fail. Evenness has the largest weight, as it tells names from keys best.

The length matters: short names can look random. So for each band of lengths, all plain text of the table, without these runs,
is written as names (``LikeThis``, the form that looks most random) and cut into strings of the band's least length, which take the same tests.
The share of them that look as random as a run is the run's p-value against plain text. A step-up rule over all runs of the band
(Benjamini and Hochberg) then sets the threshold, so that at most about ``false_share`` of the reported runs are plain text. Runs that fail the
tests at 1 in 1,000 are never reported.

NULL and empty texts have no secrets. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import add_columns, text_column
from loadlens.llm.words import CHUNK_BYTES, runs, text_buffers

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "random")
SHORTEST = 20
BANDS = (20, 24, 28, 32, 48)
WEIGHTS = (0.8, 0.1, 0.1)  # of evenness, runs and serial correlation
LEVELS = 30  # p-values over 0.001
SECRETS = "secrets array<struct<kind: string, start: long, end: long>>"
_KEY = np.array([chr(b).isalnum() and b < 128 or chr(b) in "+/_=-" for b in range(256)])


def _values(alphabet: str) -> np.ndarray:
    table = np.full(256, -1)
    table[np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
    return table


_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BASE64 = _values(_LETTERS + _LETTERS.lower() + "0123456789+/")
_BASE64[[ord("-"), ord("_"), ord("=")]] = 62, 63, 0
# Each encoding with the number of its symbols; the first that has all characters of a string is taken.
ENCODINGS = [(_values("0123456789abcdef"), 16), (_values("0123456789ABCDEF"), 16), (_values(_LETTERS + "234567"), 32), (_BASE64, 64)]
_erfc = np.vectorize(math.erfc, otypes=[float])


def randomness(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """p-value of each string data[start:start + length] under the hypothesis that it is random."""
    out = np.ones(len(starts))
    if not len(starts):
        return out
    first = np.cumsum(lengths) - lengths
    text = data[np.repeat(starts - first, lengths) + np.arange(lengths.sum())]
    left = np.ones(len(starts), bool)
    for table, size in ENCODINGS:
        fits = left & (np.minimum.reduceat(table[text], first) >= 0)
        left &= ~fits
        if fits.any():
            n = lengths[fits].astype(float)
            out[fits] = _battery(table[text[np.repeat(fits, lengths)]], lengths[fits], n, size)
    return out


def _battery(x: np.ndarray, lengths: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    first, owner = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(lengths)), lengths)
    # Even use of the alphabet, in five parts, so that each is expected a few times.
    share = np.bincount(np.arange(size) * 5 // size) / size
    seen = np.bincount(owner * 5 + x * 5 // size, minlength=5 * len(n)).reshape(-1, 5)
    chi = ((seen - n[:, None] * share) ** 2 / (n[:, None] * share)).sum(1)
    even = np.exp(-chi / 2) * (1 + chi / 2)
    # Runs of symbols from one half of the alphabet.
    high = x >= size // 2
    inner = np.ones(len(x), bool)
    inner[first] = False
    before = np.concatenate((high[:1], high[:-1]))
    changes = np.add.reduceat((inner & (high != before)).astype(float), first)
    runs_p = _erfc(np.abs(changes - (n - 1) / 2) / np.sqrt((n - 1) / 4) / math.sqrt(2))
    # Correlation of neighbours.
    centred = x - (size - 1) / 2
    follow = np.add.reduceat(np.where(inner, centred * np.concatenate((centred[:1], centred[:-1])), 0.0), first)
    serial = _erfc(np.abs(follow) / (np.sqrt(n - 1) * (size**2 - 1) / 12) / math.sqrt(2))
    return np.minimum(1, np.min([p / weight for p, weight in zip((even, runs_p, serial), WEIGHTS)], 0))


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For chunks of a column: first row, bytes, where each text begins, and start and length of each long run of key characters."""
    at, data = text_buffers(column)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + CHUNK_BYTES, "right")) - 1)
        part, offsets = data[at[first] : at[last]], at[first : last + 1] - at[first]
        starts, ends = runs(part, offsets, _KEY)
        long = ends - starts >= SHORTEST
        yield first, part, offsets, starts[long], (ends - starts)[long]
        first = last


def _candidates(column: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """For chunks of a column: row, start byte in its text, length, and p-value of each long run of key characters."""
    for first, part, offsets, starts, lengths in _chunks(column):
        row = np.searchsorted(offsets, starts, "right") - 1
        yield first + row, starts - offsets[row], lengths, randomness(part, starts, lengths)


def _level(p: np.ndarray) -> np.ndarray:
    """Steps of a tenth of a power of ten; 0 is the most random, and ``LEVELS`` stands for all that aren't random."""
    return np.minimum(-10 * np.log10(np.maximum(p, 1e-300)), LEVELS).astype(np.int64)


def _as_names(part: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """``part`` with a capital at the start of each run of plain characters."""
    first = plain & ~np.concatenate(([False], plain))[:-1]
    return np.where(first & (part >= 97) & (part <= 122), part - 32, part).astype(np.uint8)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many strings of each band have each level: the runs themselves (``plain`` is 0), and plain text written as names (1)."""
    for batch in batches:
        total = np.zeros((2, len(BANDS), LEVELS + 1), np.int64)
        for _, part, offsets, starts, lengths in _chunks(batch.column(0)):
            np.add.at(total[0], (np.searchsorted(BANDS, lengths, "right") - 1, _level(randomness(part, starts, lengths))), 1)
            plain = _KEY[part]
            plain[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = False
            letters, bounds = _as_names(part, plain)[plain], np.concatenate(([0], np.cumsum(plain)))[offsets]
            for band, length in enumerate(BANDS):
                # Strings stay inside one text, so that the counts don't depend on how the table is divided.
                each = np.diff(bounds) // length
                begin = np.repeat(bounds[:-1] - length * (np.cumsum(each) - each), each) + length * np.arange(each.sum())
                total[1, band] += np.bincount(_level(randomness(letters, begin, np.full(len(begin), length))), minlength=LEVELS + 1)
        plain, band, level = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (plain, band, level, total[plain, band, level])], ["plain", "band", "level", "n"])


def step_up(found: np.ndarray, plain: np.ndarray, false_share: float) -> int:
    """How many levels count as random, given the runs and the strings of plain text of each level.

    It is the largest number for which the plain text expected among all runs is at most ``false_share`` of the runs reported.
    """
    share = np.cumsum(plain)[:LEVELS] / max(plain.sum(), 1)
    fits = np.flatnonzero(found.sum() * share <= false_share * np.cumsum(found)[:LEVELS])
    return int(fits[-1]) + 1 if len(fits) else 0


def random_levels(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> list[int]:
    """For each band of lengths, the number of levels that count as random."""
    texts = docs.select(F.col(text).cast("string").alias("text"))
    rows = texts.mapInArrow(_counts, "plain long, band long, level long, n long").groupBy("plain", "band", "level").agg(F.sum("n")).collect()
    total = np.zeros((2, len(BANDS), LEVELS + 1), np.int64)
    for plain, band, level, n in rows:
        total[plain, band, level] = n
    return [step_up(total[0, band], total[1, band], false_share) for band in range(len(BANDS))]


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (as a place in ``KINDS``) and end of each secret of a known shape."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found)


def _scan(text: str, levels: list[int]) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    allowed = np.array(levels)

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(batch.schema.get_field_index(text)).fill_null("")
        # Arrow's search finds the few texts worth a closer look.
        look = pc.or_(pc.match_substring_regex(column, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]""", ignore_case=True),
                      pc.or_(pc.match_substring(column, "AKIA"), pc.match_substring_regex(column, "[0-9a-f]{24}")))
        found = {i: known_secrets(column[i].as_py()) for i in np.flatnonzero(look.to_numpy(zero_copy_only=False)).tolist()}
        for row, start, length, p in _candidates(column):
            random = _level(p) < allowed[np.searchsorted(BANDS, length, "right") - 1]
            for i, a, n in zip(row[random].tolist(), start[random].tolist(), length[random].tolist()):
                a = len(column[i].as_py().encode()[:a].decode())
                if all(e <= a or s >= a + n for s, _, e in found.get(i, ())):
                    found.setdefault(i, []).append((a, 3, a + n))
        lists = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(found.get(i, ()))] for i in range(len(column))]
        return {"secrets": pa.array(lists, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))}

    return run


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> DataFrame:
    """All rows of ``docs`` with ``secrets``, sorted by start and kind."""
    return add_columns(text_column(docs, text), _scan(text, random_levels(docs, text, false_share)), SECRETS)


def _masked(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts.to_pylist(), secrets.to_pylist()):
        at, parts = 0, []
        for span in spans or ():
            if span["end"] > at:
                parts += [text[at : max(at, span["start"])], f"[{span['kind']}]" if span["start"] >= at else ""]
                at = span["end"]
        out.append("".join([*parts, text[at:]]) if parts else text)
    return pa.array(out, pa.string())


def mask_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> DataFrame:
    """``docs`` with each secret in its text replaced by the name of its kind in brackets."""
    found = find_secrets(docs, text, false_share)
    names = found.columns
    masked = add_columns(found, lambda b: {text: _masked(b.column(b.schema.get_field_index(text)), b.column(b.schema.get_field_index("secrets")))},
                         f"`{text}` string", drop=("secrets",))
    return masked.select(*[c for c in names if c != "secrets"])


def document_secrets(spark, folder: str) -> DataFrame:
    """Counts and positions of secrets in every document of the table ``documents``."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = listed(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(known, 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
