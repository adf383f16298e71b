"""Pack documents into training sequences of a fixed length, keeping similar content apart.

Each document goes to the fullest sequence (*bin*) that still has room for it and no
conflict: a bin takes at most ``per_source`` documents of one source, and one of each group of copies. Bins carry both
as bitmaps. Bins are kept by their room left; the search starts at the tightest fit and goes on to the next larger room
until a bin without conflict is found, or opens a new one.

Texts longer than a bin are cut into pieces: all but the last fill bins of their own. Documents are dealt out at random
into groups of about ``GROUP_TOKENS`` tokens that are packed side by side, so a source or a group
of copies that holds much of the table is spread over all of them.

A document's size is its number of words. Documents without words get a row with a NULL bin.
NULL sources and NULL copy groups conflict with nothing. Repeated rows are packed one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.near_copies import near_copy_groups
from loadlens.llm.storage import staged

GROUP_TOKENS = 4_000_000
OFTEN = 16
PLACED = "doc_id long, bin long, position int, start long, n_tokens long"


class Bins:
    """Open bins of one group, by room left.

    ``often`` holds the sources and groups of copies with many documents. Bins with the same room and the same conflicts with those are
    interchangeable and searched as one, so a source that has filled thousands of bins is passed over at once.
    """

    def __init__(self, capacity: int, per_source: int, often: set):
        self.capacity, self.per_source = capacity, per_source
        self.often = {key: 1 << k for k, key in enumerate(sorted(often, key=str))}
        self.by_room: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.rooms = 0  # bit r is set if a bin with room r exists
        self.sources: list[int] = []
        self.copies: list[int] = []
        self.closed: list[int] = []  # which of ``often`` each bin takes no more
        self.source_bits: dict = {}
        self.copy_bits: dict = {}

    def place(self, size: int, source, copy) -> int:
        """The bin for one document."""
        shift = self.source_bits.setdefault(source, self.per_source * len(self.source_bits)) if source is not None else None
        mask = ((1 << self.per_source) - 1) << shift if source is not None else 0
        bit = 1 << self.copy_bits.setdefault(copy, len(self.copy_bits)) if copy is not None else 0
        in_source, in_copies = self.often.get(("source", source), 0), self.often.get(("copies", copy), 0)
        chosen, room = self._tightest(size, mask, bit, in_source | in_copies)
        if chosen is None:
            chosen, room = len(self.copies), self.capacity
            self.sources.append(0)
            self.copies.append(0)
            self.closed.append(0)
        free = mask & ~self.sources[chosen]
        self.sources[chosen] |= free & -free
        self.copies[chosen] |= bit
        self.closed[chosen] |= in_copies | (in_source if not free & (free - 1) else 0)
        if room > size:
            self.by_room[room - size][self.closed[chosen]].append(chosen)
            self.rooms |= 1 << room - size
        return chosen

    def _tightest(self, size: int, mask: int, bit: int, often: int) -> tuple[int | None, int]:
        """Take out the fullest bin with room for ``size`` and no conflict."""
        room = size
        while rest := self.rooms >> room:
            room += (rest & -rest).bit_length() - 1
            alike = self.by_room[room]
            for closed, there in alike.items():
                if closed & often:
                    continue
                for at in range(len(there) - 1, -1, -1):
                    chosen = there[at]
                    if not self.copies[chosen] & bit and (not mask or self.sources[chosen] & mask != mask):
                        there[at] = there[-1]
                        there.pop()
                        if not there:
                            del alike[closed]
                            if not alike:
                                self.rooms &= ~(1 << room)
                        return chosen, room
            room += 1
        return None, 0


def pack(items: list[tuple], capacity: int, per_source: int) -> Iterator[tuple[int, int, int, int, int]]:
    """For documents (id, size, source, copy group): id, bin, position in the bin, first token and number of tokens of each piece."""
    members = Counter(("source", source) for _, _, source, _ in items)
    members.update(("copies", copy) for *_, copy in items)
    often = {key for key, n in members.items() if n >= OFTEN and key[1] is not None}
    bins, filled, pieces = Bins(capacity, per_source, often), defaultdict(int), []
    for doc, size, source, copy in items:
        copy = copy if members["copies", copy] > 1 else None
        whole = max(0, size - 1) // capacity
        pieces += [(capacity, None, None, doc, k * capacity) for k in range(whole)]
        pieces.append((size - whole * capacity, source, copy, doc, whole * capacity))
    pieces.sort(key=lambda p: (-p[0], p[2] is None, p[2] or 0, str(p[1]), p[3] is None, p[3] or 0, p[4]))
    for size, source, copy, doc, start in pieces:
        chosen = bins.place(size, source, copy)
        yield doc, chosen, filled[chosen], start, size
        filled[chosen] += 1


def _pack_groups(capacity: int, per_source: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = zip(*(table.column(c).to_pylist() for c in ("doc_id", "n_tokens", "source", "copies")))
        placed = list(zip(*pack(list(rows), capacity, per_source)))
        group = key[0].as_py() << 32
        columns = [placed[0], [group + b for b in placed[1]], *placed[2:]]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "bin", "position", "start", "n_tokens"])

    return run


def pack_sizes(sized: DataFrame, capacity: int = 2048, per_source: int = 2) -> DataFrame:
    """A row per piece of a document, ``doc_id, bin, position, start, n_tokens``, from ``doc_id, source, n_tokens, copies``."""
    sized = staged(sized, "document-sizes")
    groups = max(1, -(-(sized.agg(F.sum("n_tokens")).first()[0] or 0) // GROUP_TOKENS))
    dealt = sized.where("n_tokens > 0").withColumn("group", F.pmod(F.xxhash64("doc_id", "copies"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInArrow(_pack_groups(capacity, per_source), PLACED)
    empty = sized.where("n_tokens = 0").select("doc_id", F.lit(None).cast("long").alias("bin"), F.lit(None).cast("int").alias("position"),
                                               F.lit(0).cast("long").alias("start"), "n_tokens")
    return packed.unionAll(empty)


def pack_documents(docs: DataFrame, capacity: int = 2048, per_source: int = 2, doc_id: str = "doc_id", text: str = "text",
                   source: str = "source", copies: str | None = None) -> DataFrame:
    """A row per piece of a document: ``doc_id, bin, position, start, n_tokens``.

    ``copies`` names a column with the group of copies; by default texts that differ only in case and white space are copies.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
                        (F.col(copies) if copies else F.lit(None)).alias("copies"),
                        F.trim(F.regexp_replace(F.lower(F.col(text).cast("string")), r"[\x20\x09-\x0D]+", " ")).alias("words"))
    n_words = F.when(F.length("words") > 0, F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1).otherwise(0)
    key = F.when(F.col("copies").isNotNull(), F.xxhash64("copies")) if copies else F.xxhash64("words")
    return pack_sizes(named.select("doc_id", "source", n_words.cast("long").alias("n_tokens"), key.alias("copies")), capacity, per_source)


def packed_documents(spark, folder: str) -> DataFrame:
    """The training sequence and place of every document of the table ``documents``; near copies are kept apart.

    Near copies are texts that are 80 % alike in 5-word runs. Rows without an id are told apart by their text.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text", F.xxhash64("text").alias("text_hash"))
    groups = near_copy_groups(docs, width=5, percent=80, keep=("source", "text_hash"))
    return pack_sizes(groups.select("doc_id", "source", F.col("n_words").alias("n_tokens"), F.coalesce("component_id", "text_hash").alias("copies")))
