"""Toxicity scores from a convolutional text classifier, trained with numpy.

A word is the sum of hashed embeddings of itself, of its first bytes (4 and 6 of
them) and of its last 4, so unseen forms of a known stem still carry its meaning. Filters of several widths
slide over all words of a text, each keeps its highest response, and a logistic layer turns those into a score.

Thresholds differ between languages, so the score of each language is shifted to put its best threshold at 0.5. The
language is read off the text by its most frequent short words; no column but the text takes part in a score.

Training uses the whole texts of all labelled rows. Up to ``FEW_LABELLED`` of them train one network in one place. If there are more, parts of the rows
train copies of the network side by side: in each of ``PASSES`` passes over all rows, every copy starts from the same weights, and the changes that
they make are averaged. NULL and empty texts get the score of a text in which no filter responds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.arrow import add_columns, larger_batches, small_batches, text_column
from loadlens.llm.storage import staged
from loadlens.llm.words import ALPHANUMERIC, Texts, split_texts

FEW_LABELLED = 8_000
MOST_LEARNERS = 64
PASSES = 4
PART = 4096
BUCKETS = 1 << 15
SIZE = 12
FILTERS = 12
WIDTHS = (1, 2, 3)
COMMON_WORDS = {
    "en": "the of and to in that is for with this",
    "fr": "le la les et des du que qui dans pour",
    "de": "der die und das den von zu mit ist nicht",
    "es": "el los las y por con para una del como",
}


def _hash_words(words: str) -> np.ndarray:
    return next(split_texts(pa.array([words]), letters=ALPHANUMERIC)).hashes


_LANGUAGES = [_hash_words(w) for w in COMMON_WORDS.values()]


def _chunks(column: pa.Array):
    return split_texts(pc.utf8_lower(column), letters=ALPHANUMERIC)


def features(t: Texts) -> np.ndarray:
    """Four embedding rows for each word."""
    ends = t.ends
    forms = [t.hashes, *(t.range_hashes(t.starts, np.minimum(t.starts + n, ends)) + np.uint64(n) for n in (4, 6)),
             t.range_hashes(np.maximum(ends - 4, t.starts), ends) + np.uint64(1)]
    return np.stack([f & np.uint64(BUCKETS - 1) for f in forms], 1).astype(np.int64)


def languages(t: Texts) -> np.ndarray:
    """The place in ``COMMON_WORDS`` of the language with the most common words in each text; one more if there are none."""
    sums = [np.concatenate(([0], np.cumsum(np.isin(t.hashes, known))))[t.bounds] for known in _LANGUAGES]
    found = np.stack([np.diff(s) for s in sums])
    return np.where(found.max(0) > 0, found.argmax(0), len(_LANGUAGES))


class TextNetwork:
    """Embeddings, filters of each width, and a logistic layer over their highest responses."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        self.p = {"e": r.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32), "b": np.zeros(FILTERS * len(WIDTHS), np.float32),
                  "o": r.normal(0, 0.1, FILTERS * len(WIDTHS)).astype(np.float32), "c": np.full(1, -2, np.float32)}
        for w in WIDTHS:
            self.p[f"w{w}"] = r.normal(0, 0.3, (w * SIZE, FILTERS)).astype(np.float32)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0
        self.shift = np.zeros(len(_LANGUAGES) + 1)

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def set_weights(self, flat: np.ndarray) -> None:
        for k, x in zip(self.p, np.split(flat, np.cumsum([v.size for v in self.p.values()])[:-1])):
            self.p[k] = x.reshape(self.p[k].shape).copy()

    def _responses(self, words: np.ndarray) -> np.ndarray:
        """Embedded words, with room for the widest filter after the text."""
        x = np.zeros((len(words) + max(WIDTHS) - 1, SIZE), np.float32)
        for k in range(words.shape[1]):
            x[: len(words)] += self.p["e"][words[:, k]]
        return x

    def pooled(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Highest response of each filter in each text (0 if none is positive)."""
        out = np.zeros((len(bounds) - 1, FILTERS * len(WIDTHS)), np.float32)
        full = np.flatnonzero(np.diff(bounds))
        if not len(full):
            return out
        x = self._responses(words)
        # The place of a word counted from the end of its text tells which windows fit.
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(words))
        for k, w in enumerate(WIDTHS):
            y = sum((x[j : j + len(words)] * (left > j)[:, None]) @ self.p[f"w{w}"][j * SIZE : (j + 1) * SIZE] for j in range(w))
            y += self.p["b"][k * FILTERS : (k + 1) * FILTERS]
            out[full, k * FILTERS : (k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(y, bounds[full], axis=0), 0)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return pooled @ self.p["o"] + self.p["c"][0]

    def learn(self, texts: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adam) on a few texts."""
        grads = {k: np.zeros_like(v) for k, v in self.p.items() if k != "e"}
        rows, steps = [], []
        for words, label in zip(texts, labels):
            x, pooled, best = self._responses(words), np.zeros(len(self.p["o"]), np.float32), []
            for k, w in enumerate(WIDTHS):
                windows = np.concatenate([x[j : j + len(words)] for j in range(w)], 1)
                y = windows @ self.p[f"w{w}"] + self.p["b"][k * FILTERS : (k + 1) * FILTERS]
                at = y.argmax(0)
                pooled[k * FILTERS : (k + 1) * FILTERS] = y[at, np.arange(FILTERS)]
                best.append((at, windows[at]))
            active = pooled > 0
            pooled *= active
            error = (1 / (1 + np.exp(-self.logits(pooled))) - label) / len(texts)
            grads["o"] += error * pooled
            grads["c"] += error
            down = error * self.p["o"] * active
            grads["b"] += down
            for k, w in enumerate(WIDTHS):
                d, (at, windows) = down[k * FILTERS : (k + 1) * FILTERS], best[k]
                grads[f"w{w}"] += (windows * d[:, None]).T
                back = self.p[f"w{w}"].T * d[:, None]
                for j in range(w):
                    ok = at + j < len(words)
                    rows.append(words[at[ok] + j].ravel())
                    steps.append(np.repeat(back[ok, j * SIZE : (j + 1) * SIZE], words.shape[1], 0))
        self.steps += 1
        used, where = np.unique(np.concatenate(rows), return_inverse=True)
        grad = np.zeros((len(used), SIZE), np.float32)
        np.add.at(grad, where, np.concatenate(steps))
        for k, g in [*grads.items(), ("e", grad)]:
            at = used if k == "e" else slice(None)
            m, v = self.moments[k]
            m[at] = 0.9 * m[at] + 0.1 * g
            v[at] = 0.99 * v[at] + 0.01 * g * g
            self.p[k][at] -= rate * (m[at] / (1 - 0.9**self.steps)) / (np.sqrt(v[at] / (1 - 0.99**self.steps)) + 1e-7)

    def learn_all(self, words: list[np.ndarray], labels: np.ndarray, fit: np.ndarray, rate: float, batch: int, r: np.random.Generator) -> None:
        """One pass over the texts ``fit`` in random order."""
        order = r.permutation(fit)
        for start in range(0, len(order), batch):
            some = order[start : start + batch]
            self.learn([words[i] for i in some], labels[some], rate)

    def set_thresholds(self, z: np.ndarray, language: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> None:
        """Fit the shifts to ``n`` texts of each logit and language, of which ``toxic`` have label 1."""
        for k in (None, *range(len(self.shift))):
            # Languages with few texts of either label keep the threshold of all languages.
            mine = np.full(len(z), True) if k is None else language == k
            if min(toxic[mine].sum(), (n - toxic)[mine].sum()) >= 10:
                self.shift[slice(None) if k is None else k] = _best_threshold(z[mine], toxic[mine], n[mine])

    def score(self, t: Texts) -> np.ndarray:
        """Scores from 0 to 1 of some whole texts."""
        z = self.logits(self.pooled(features(t), t.bounds)) - self.shift[languages(t)]
        return 1 / (1 + np.exp(-np.clip(z.astype(float), -500, 500)))


def train(texts: list[str], labels: np.ndarray, rounds: int = 8, batch: int = 16, seed: int = 7) -> TextNetwork:
    """Fit the network on five sixths of the texts, and the thresholds on the others."""
    net, r = TextNetwork(seed), np.random.default_rng(seed)
    chunks = list(_chunks(pa.array(texts, pa.string())))
    words = _words(chunks)
    kept_out = np.arange(len(words)) % 6 == 5
    fit = np.flatnonzero(np.array([len(w) > 0 for w in words], bool) & ~kept_out)
    for k in range(rounds):
        net.learn_all(words, labels, fit, 0.01 * (1 - k / rounds), batch, r)
    z = np.concatenate([net.logits(net.pooled(features(t), t.bounds)) for t in chunks] or [np.zeros(0)])
    language = np.concatenate([languages(t) for t in chunks] or [np.zeros(0, int)])
    net.set_thresholds(z[kept_out], language[kept_out], labels[kept_out], np.ones(kept_out.sum()))
    return net


def _words(chunks: list[Texts]) -> list[np.ndarray]:
    """The embedding rows of each text's words."""
    return [w for t in chunks for w in np.split(features(t).astype(np.int32), t.bounds[1:-1])]


def _best_threshold(z: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> float:
    """The cut with the best F1 score, midway between neighbouring values."""
    order = np.argsort(-z)
    z, hits = z[order], np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.cumsum(n[order]) + toxic.sum())))
    return float((z[best] + z[min(best + 1, len(z) - 1)]) / 2)


def _learner(weights: np.ndarray, number: int, batch: int = 16) -> Callable:
    """Trains a copy of the network on the rows of a task and returns how its weights changed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, r = TextNetwork(), np.random.default_rng(number)
        net.set_weights(weights)
        for rows in larger_batches(batches, 1_000):
            words = _words(list(_chunks(rows.column(0))))
            fit = np.flatnonzero([len(w) > 0 for w in words])
            net.learn_all(words, rows.column(1).to_numpy(), fit, 0.01 * (1 - number / PASSES), batch, r)
        change = net.weights() - weights
        parts = [(k, change[k * PART : (k + 1) * PART]) for k in range(math.ceil(len(change) / PART))]
        parts = [(k, x.tobytes()) for k, x in parts if x.any()]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int64()), pa.array([x for _, x in parts], pa.binary())], ["part", "change"])

    return run


def _average(changes: pa.Table) -> pa.Table:
    """The mean change of each weight over the learners that changed it; most have not seen a rare word."""
    total, n = 0, 0
    for x in changes.column("change"):
        x = np.frombuffer(x.as_py(), np.float32)
        total, n = total + x, n + (x != 0)
    return pa.table([changes.column("part")[:1], pa.array([(total / np.maximum(n, 1)).astype(np.float32).tobytes()], pa.binary())], ["part", "change"])


def _logits(net: TextNetwork) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            chunks = list(_chunks(rows.column(0)))
            z = np.concatenate([np.zeros(0), *(net.logits(net.pooled(features(t), t.bounds)) for t in chunks)])
            language = np.concatenate([np.zeros(0, int), *(languages(t) for t in chunks)])
            yield pa.RecordBatch.from_arrays([pa.array(np.round(z, 2)), pa.array(language), rows.column(1)], ["z", "language", "label"])

    return run


@contextmanager
def _skipping_unlabelled(spark: SparkSession, labelled: int) -> Iterator[None]:
    """Let Spark drop most texts without a label before it shuffles them for a join, by a Bloom filter of about ``labelled`` ids."""
    bloom = {"enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1TB", "expectedNumItems": str(labelled), "numBits": str(10 * labelled)}
    # Spark builds no filter for a join that it could do by broadcast.
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1"} | {f"spark.sql.optimizer.runtime.bloomFilter.{k}": v for k, v in bloom.items()}
    before = {k: spark.conf.get(k) for k in wanted}
    try:
        for k, value in wanted.items():
            spark.conf.set(k, value)
        yield
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)


def train_side_by_side(rows: DataFrame, labelled: int) -> TextNetwork:
    """Fit the network on five sixths of ``text`` and ``label`` of all ``rows``, and the thresholds on the others, without bringing texts together.

    ``rows`` must come in parts that don't depend on their labels, as a join on ids leaves them; about ``labelled`` ids have a label.
    """
    small_batches(rows.sparkSession)
    kept_out = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(6)) == 5
    with _skipping_unlabelled(rows.sparkSession, labelled):
        rows = staged(rows.withColumn("kept_out", kept_out).sortWithinPartitions("id", "text", "label"), "labelled-texts")
    learners = min(MOST_LEARNERS, math.ceil(labelled / FEW_LABELLED))
    net, fit = TextNetwork(), rows.where("NOT kept_out").select("text", "label").coalesce(learners)
    weights = net.weights()
    for k in range(PASSES):
        changes = fit.mapInArrow(_learner(weights, k), "part long, change binary").groupBy("part").applyInArrow(_average, "part long, change binary")
        for part in changes.collect():
            weights[part.part * PART : (part.part + 1) * PART] += np.frombuffer(part.change, np.float32)
    net.set_weights(weights)
    logits = rows.where("kept_out").select("text", "label").mapInArrow(_logits(net), "z double, language long, label double")
    counts = logits.groupBy("z", "language").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).orderBy("z", "language").toPandas()
    net.set_thresholds(*(counts[c].to_numpy() for c in ("z", "language", "toxic", "n")))
    return net


def _scores(net: TextNetwork, text: str) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [net.score(t) for t in _chunks(batch.column(batch.schema.get_field_index(text)))]
        return {"score": pa.array(np.concatenate([np.zeros(0), *found]))}

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", doc_id: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` with ``score``, learned from those whose ids have a label (0 or 1) in ``labels``."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(doc_id, F.col(label).cast("double").alias("__label"))
    n = known.count()
    few = n <= FEW_LABELLED
    # Many labels are joined by a shuffle at any size, as they may not fit in one place.
    rows = docs.where(F.col(text).isNotNull()).join(known.hint("broadcast" if few else "merge"), doc_id)
    rows = rows.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col("__label").alias("label"))
    if few:
        found = rows.toPandas().sort_values(["id", "text", "label"])
        net = train(found["text"].tolist(), found["label"].to_numpy())
    else:
        net = train_side_by_side(rows, n)
    return add_columns(text_column(docs, text), _scores(net, text), "score double")


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity of every document of the table ``documents``; a fifth of the ids is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
