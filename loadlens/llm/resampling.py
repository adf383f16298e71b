"""Choose documents that look like a target text: importance resampling on hashed n-grams.

Two bag-of-n-grams models over ``BUCKETS`` hashed words and word pairs are counted, one from
the target texts and one from all documents. A document's weight is the
logarithm of the ratio of its probabilities under both. Adding Gumbel noise to the weights and taking the k largest
draws k documents without replacement, in proportion to those ratios.

The noise comes from a hash of the id and a seed, so a rerun draws the same documents. NULL and
empty texts have the weight 0. Equal rows are drawn one by one; ties go by id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import add_columns, text_column
from loadlens.llm.storage import about, staged
from loadlens.llm.words import Texts, split_texts
from loadlens.operators.ordering import with_position

BUCKETS = 10_000
MOST_TARGETS = 50_000


def _ngrams(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word pairs of some texts, and the text of each."""
    pairs, places = t.grams(2)
    found = np.concatenate((t.hashes, pairs)) % np.uint64(BUCKETS)
    return found.astype(np.int64), np.concatenate((t.owner(), np.searchsorted(t.bounds, places, "right") - 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for t in split_texts(batch.column(0), lower=True):
            total += np.bincount(_ngrams(t)[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])


def ngram_model(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of each bucket, with one added to every count."""
    rows = texts.select(F.col(text).cast("string")).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.ones(BUCKETS)
    counts[[r.bucket for r in rows]] += [r.n for r in rows]
    return np.log(counts / counts.sum())


def _weigh(ratios: np.ndarray, text: str) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        out = []
        for t in split_texts(batch.column(batch.schema.get_field_index(text)), lower=True):
            buckets, owner = _ngrams(t)
            out.append(np.bincount(owner, ratios[buckets], t.n))
        return {"log_weight": pa.array(np.concatenate([np.zeros(0), *out]))}

    return run


def resample(docs: DataFrame, target: DataFrame, share: float, text: str = "text", doc_id: str = "doc_id", seed: int = 1) -> DataFrame:
    """Draw ``share`` of the rows of ``docs``: their ids, ``log_weight`` and ``position`` in the draw."""
    ratios = ngram_model(target, text) - ngram_model(docs, text)
    weighed = staged(add_columns(text_column(docs.select(doc_id, text), text), _weigh(ratios, text), "log_weight double", drop=(text,)), "weights")
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform)))
    k = round(share * weighed.count())
    return with_position(drawn, [F.col("key").desc(), F.col(doc_id).asc()], kind="long").where(F.col("position") <= k).drop("key")


def resampled_documents(spark, folder: str) -> DataFrame:
    """Four fifths of the table ``documents``, drawn by their likeness to texts labelled as good; about ``MOST_TARGETS`` of those at most."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")
    return resample(docs, docs.join(F.broadcast(about(good, MOST_TARGETS)), "doc_id", "left_semi"), share=0.8)
