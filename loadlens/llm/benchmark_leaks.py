"""Find benchmark items in training documents: BM25 retrieval, then a check of question and answer.

The test items are the indexed texts and every passage of every document is a
query. Scores are divided by the score an item gives itself, so one
threshold suits all items. Retrieval is exact: each item above the threshold is found.

* Terms so common that they can't lift any item over 70 % of the threshold together are
  set aside. A passage is skipped if its other terms leave every item too far below.
* The remaining passages run a WAND search: the highest impact of each term,
  and of each block of its postings, tell which items can be skipped unscored.

A retrieved item counts as leaked when enough of the 3-word runs of both its question and its answer are in the passage.
Words are runs of letters and digits, ignoring case. Passages
overlap by the length of the longest item, so no item is cut. NULL and empty texts and items match nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import add_columns, text_column
from loadlens.llm.words import ALPHANUMERIC, Texts, combine, split_texts

K1, B = 1.2, 0.75
BLOCK = 16
# Part of the threshold that an item may reach by its common terms alone.
SET_ASIDE = 0.7
ITEMS_PER_INDEX = 100_000
LEAKS = "leaks array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def split_item(text: str | None) -> tuple[str, str]:
    """Question and answer of an item kept as one text: the answer is its last sentence, or its last third if it has only one."""
    text = (text or "").strip()
    cut = max((m.end() for m in re.finditer(r"[.?!:]\s+|\n", text[:-1])), default=0)
    if not cut:
        words = text.split(" ")
        cut = len(" ".join(words[: len(words) - len(words) // 3]))
    return text[:cut], text[cut:]


def _chunks(column: pa.Array) -> Iterator[Texts]:
    return split_texts(pc.utf8_lower(column), letters=ALPHANUMERIC)


def _words(texts: list[str]) -> list[np.ndarray]:
    return [words for t in _chunks(pa.array(texts, pa.string())) for words in np.split(t.hashes, t.bounds[1:-1])]


def _phrases(words: np.ndarray, n: int = 3) -> np.ndarray:
    """Hashes of the runs of n words, or of all words if there are fewer."""
    n = max(1, min(n, len(words)))
    return np.unique(combine([words[j : len(words) - n + 1 + j] for j in range(n)]))


class ItemIndex:
    """Postings of the test items with BM25 impacts relative to each item's score for its own text."""

    def __init__(self, items: list[tuple[int, str, str]], threshold: float):
        self.ids = [i for i, _, _ in items]
        questions, answers = _words([q for _, q, _ in items]), _words([a for _, _, a in items])
        self.parts = [[(len(w), _phrases(w)) for w in pair] for pair in zip(questions, answers)]
        texts = [np.concatenate(pair) for pair in zip(questions, answers)]
        self.longest = max(map(len, texts), default=1)
        self.threshold = threshold
        mean = max(1.0, float(np.mean([len(t) for t in texts]))) if texts else 1.0
        found: dict[int, list[tuple[int, float]]] = {}
        for item, words in enumerate(texts):
            terms, counts = np.unique(words, return_counts=True)
            weights = counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(words) / mean))
            for term, weight in zip(terms.tolist(), weights.tolist()):
                found.setdefault(term, []).append((item, weight))
        own = np.zeros(len(texts))
        for term, postings in found.items():
            idf = np.log(1 + (len(texts) - len(postings) + 0.5) / (len(postings) + 0.5))
            found[term] = [(item, weight * idf) for item, weight in postings]
            own[[item for item, _ in postings]] += [weight for _, weight in found[term]]
        self.postings = {t: ([i for i, _ in p], [w / own[i] for i, w in p]) for t, p in found.items()}
        self.best = {t: max(w) for t, (_, w) in self.postings.items()}
        self.blocks = {t: [max(w[k : k + BLOCK]) for k in range(0, len(w), BLOCK)] for t, (_, w) in self.postings.items()}
        # The most common terms, then the shortest, as long as they lift no item over SET_ASIDE of the threshold together.
        length = {h: n for t in _chunks(pa.array([q + a for _, q, a in items], pa.string())) for h, n in zip(t.hashes.tolist(), (t.ends - t.starts).tolist())}
        self.reached, telling = np.zeros(len(texts)), []
        for term in sorted(found, key=lambda t: (-min(len(found[t]), 3), length.get(t, 0), t)):
            items_, weights_ = self.postings[term]
            if (self.reached[items_] + weights_ < SET_ASIDE * threshold).all():
                self.reached[items_] += weights_
            else:
                telling.append(term)
        telling.sort()
        self.telling = np.array(telling, np.uint64)
        self.first = np.cumsum([0, *(len(self.postings[t][0]) for t in telling)])
        self.items = np.array([i for t in telling for i in self.postings[t][0]], np.int64)
        self.weights = np.array([w for t in telling for w in self.postings[t][1]])
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.telling & np.uint64((1 << 20) - 1)] = True
        self.terms = np.sort(np.array(list(self.best), np.uint64))
        self.highest = np.array([self.best[t] for t in self.terms.tolist()])
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.telling & np.uint64((1 << 20) - 1)] = True

    def promising(self, words: np.ndarray, passages: np.ndarray) -> np.ndarray:
        """The passages in which an item could reach the threshold, if it had all of its set-aside terms.

        Word i is in the passages ``passages[:, i]``.
        """
        at = np.flatnonzero(self.filter[words & np.uint64((1 << 20) - 1)])
        at = at[np.isin(words[at], self.telling)]
        term = np.searchsorted(self.telling, words[at])
        many = self.first[term + 1] - self.first[term]
        posting = np.repeat(self.first[term] - np.cumsum(many) + many, many) + np.arange(many.sum())
        where = np.repeat(passages[:, at], many, axis=1)
        # First by the weights of all items together, which needs no sorting.
        total = np.bincount(where.ravel(), np.tile(self.weights[posting], 2), 1)
        heavy = total[where] >= self.threshold - self.reached.max(initial=0) - 1e-9
        where, posting = where[heavy], np.broadcast_to(posting, where.shape)[heavy]
        seen = np.unique(where * (len(self.items) + 1) + posting)
        where, posting = np.divmod(seen, len(self.items) + 1)
        pairs, back = np.unique(where * (len(self.ids) + 1) + self.items[posting], return_inverse=True)
        most = np.bincount(back, self.weights[posting], len(pairs)) + self.reached[pairs % (len(self.ids) + 1)] if len(pairs) else np.zeros(0)
        return np.unique(pairs[most >= self.threshold - 1e-9] // (len(self.ids) + 1))

    def search(self, words: np.ndarray) -> list[tuple[int, float]]:
        """All items that score the threshold or more for a passage, with their scores."""
        limit, found = self.threshold - 1e-9, []
        words = np.unique(words)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[at] == words
        if self.highest[at[known]].sum() < limit:
            return found
        lists = [[0, t] for t in words[known].tolist()]
        while lists:
            lists.sort(key=lambda c: self.postings[c[1]][0][c[0]])
            most, pivot = 0.0, None
            for k, (_, term) in enumerate(lists):
                most += self.best[term]
                if most >= limit:
                    pivot = k
                    break
            if pivot is None:
                break
            item = self.postings[lists[pivot][1]][0][lists[pivot][0]]
            while pivot + 1 < len(lists) and self.postings[lists[pivot + 1][1]][0][lists[pivot + 1][0]] == item:
                pivot += 1
            ahead = lists[: pivot + 1]
            for c in ahead:
                while c[0] < len(self.postings[c[1]][0]) and self.postings[c[1]][0][c[0]] < item:
                    c[0] += 1
            there = [c for c in ahead if c[0] < len(self.postings[c[1]][0])]
            there = [c for c in there if self.postings[c[1]][0][c[0]] == item]
            if sum(self.blocks[t][k // BLOCK] for k, t in there) >= limit:
                score = sum(self.postings[t][1][k] for k, t in there)
                if score >= limit:
                    found.append((item, score))
            for c in there:
                c[0] += 1
            lists = [c for c in lists if c[0] < len(self.postings[c[1]][0])]
        return found

    def overlaps(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and of the answer's 3-word runs that the passage holds; 1 for an empty part."""
        shares = []
        for n, phrases in self.parts[item]:
            have = _phrases(words) if n >= 3 else (combine([words[j : len(words) - n + 1 + j] for j in range(n)]) if n else phrases)
            shares.append(float(np.isin(phrases, have).mean()) if n else 1.0)
        return shares[0], shares[1]


def _find(index: ItemIndex, text: str, least_overlap: float) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    step = index.longest

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(batch.schema.get_field_index(text))
        leaks: dict[int, list[dict]] = {}
        for t in _chunks(column):
            # Passage k of text d has its words from k * step to (k + 2) * step, and the number d * most + k.
            owner = t.owner()
            place = (np.arange(len(owner)) - t.bounds[owner]) // step
            most = int(place.max(initial=0)) + 1
            number = owner * most + place
            passages = index.promising(t.hashes, np.stack((number, number - (place > 0))))
            best: dict[tuple[int, int], dict] = {}
            for d, k in zip((passages // most).tolist(), (passages % most).tolist()):
                begin = t.bounds[d] + k * step
                words = t.hashes[begin : min(begin + 2 * step, t.bounds[d + 1])]
                for item, score in index.search(words):
                    question, answer = index.overlaps(item, words)
                    if min(question, answer) >= least_overlap and score > best.get((d, item), {"score": 0})["score"]:
                        best[d, item] = {"item_id": index.ids[item], "score": score, "question_overlap": question, "answer_overlap": answer}
            for (d, _), leak in best.items():
                leaks.setdefault(t.first + d, []).append(leak)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
        return {"leaks": pa.array([leaks.get(i, []) for i in range(len(column))], kind)}

    return run


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", threshold: float = 0.5, least_overlap: float = 0.5) -> DataFrame:
    """All rows of ``docs`` with ``leaks``, the items found in their text.

    ``items`` has ``item_id``, ``question`` and ``answer``. Each index holds ``ITEMS_PER_INDEX`` of them; more take further scans.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("question", F.lit("")).alias("question"),
                         F.coalesce("answer", F.lit("")).alias("answer")).where("length(concat(question, answer)) > 0")
    parts = max(1, -(-items.count() // ITEMS_PER_INDEX))
    found = text_column(docs, text)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).collect()
        index = ItemIndex([(r.item_id, r.question, r.answer) for r in rows], threshold)
        if part:
            found = found.withColumnRenamed("leaks", "__leaks")
        found = add_columns(found, _find(index, text, least_overlap), LEAKS)
        if part:
            found = found.withColumn("leaks", F.concat("__leaks", "leaks")).drop("__leaks")
    return found


def benchmark_items(spark, folder: str) -> DataFrame:
    """The table ``benchmark`` with each text split into question and answer."""
    split = F.udf(split_item, "question string, answer string")
    rows = spark.read.parquet(f"{folder}/benchmark.parquet").withColumn("parts", split("text"))
    return rows.select("item_id", "parts.question", "parts.answer")


def leaked_documents(spark, folder: str) -> DataFrame:
    """A row for each document of the table ``documents`` and benchmark item that it holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, benchmark_items(spark, folder)).where(F.size("leaks") > 0)
    return found.select("doc_id", F.inline("leaks"))
