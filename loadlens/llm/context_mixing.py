"""Score texts with a language model that mixes the predictions of several contexts bit by bit.

A token is a word (ignoring the case of A-Z), or the end of a text. As in compressors that first replace words by codes of a dictionary, each frequent word
has a binary code, and one more code stands for all other words. Every bit of a code is predicted:

1. Tables count zeros and ones, over all training texts, after the last word, after the last two words, and in texts of the kind that the words so far suggest.
   Kinds are the frequent values of a column of the training texts, such as their language; the kind of a scored text isn't used.
2. A logistic mixer joins these predictions. Its weights are learned online from every bit of the training texts, one set for each place in a code;
   a bit doesn't count towards its own prediction. Parts of the corpus learn side by side, and their weights are averaged.
3. The mixed prediction is refined by how often it came true before, in steps of its own value.

Words without a code are predicted by their counts, and by their spelling, which has a mixer of its own: its contexts are the last 1, 2, 3 and 5 bytes of
the word. Spellings get the share of probability that words seen once had (Good-Turing).
In each text, words that it used before gain probability in proportion to how often it did, which adapts the model to the text's subject.

The vocabulary with its counts grows with the corpus and stays distributed: texts are cut into blocks, each
distinct word of a block is looked up once by a join, and the answers return to their block. Only the codes, of which there are ``WORDS`` at most, and the
tables of the contexts and mixers, whose size is fixed, reach the driver. NULL and empty texts consist of one end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.arrow import larger_batches, small_batches
from loadlens.llm.storage import staged
from loadlens.llm.word_codes import GATES, PAST, Codes, pieces
from loadlens.llm.word_codes import SLOTS as PAST_SLOTS
from loadlens.llm.words import mix, split_texts

ORDERS = (1, 2, 3, 5)
SLOTS = 1 << 18
BLOCK_BYTES = 8_000_000
BLOCKS_PER_FILE = 2
PLACES = 4
STEPS = 24
RECENT = 0.3
WORDS = 1 << 16  # the most words that have a code of their own
LEAST = 4  # and how often these were seen at least
UNIT = np.float32(0.001)  # of the log odds in the tables of codes
KINDS = 8  # kinds of text whose words are counted apart; the last one takes all rare kinds
SEEN = [f"seen_{k}" for k in range(KINDS)]
END = 0  # hash of the end of a text
BLOCKS = """block long, doc_id array<long>, held_out array<boolean>, n_bytes array<long>, sizes array<int>, low binary, high binary,
 spelling array<binary>, seen array<array<long>>"""
TABLE = "part long, counts binary"
LEARNED = "place long, value double"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, n_bytes long, base_sum double, score double"


def _block(number: int, parts: list[tuple]) -> pa.RecordBatch:
    """Some whole texts as numbers of their distinct words, most frequent first."""
    ids, held, kinds, lengths, sizes, hashes, distinct, spellings = (np.concatenate(p) for p in zip(*parts))
    words, back, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    _, first = np.unique(distinct, return_index=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    seen = np.bincount(back * KINDS + np.repeat(kinds, sizes), np.repeat(~held, sizes), len(words) * KINDS).astype(np.int64).reshape(-1, KINDS)
    numbers = rank[back]

    def one(x: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, kind.value_type))

    counts_of_words = pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * KINDS, pa.int32()), pa.array(seen[order].ravel()))

    return pa.RecordBatch.from_arrays(
        [pa.array([number]), one(ids, pa.list_(pa.int64())), one(held, pa.list_(pa.bool_())), one(lengths, pa.list_(pa.int64())),
         one(sizes, pa.list_(pa.int32())), pa.array([(numbers & 0xFFFF).astype(np.uint16).tobytes()]), pa.array([(numbers >> 16).astype(np.uint16).tobytes()]),
         one(spellings[first[order]], pa.list_(pa.binary())), one(counts_of_words, pa.list_(pa.list_(pa.int64())))],
        ["block", "doc_id", "held_out", "n_bytes", "sizes", "low", "high", "spelling", "seen"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        out = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        kinds = batch.column(2).to_numpy()
        for t in split_texts(batch.column(3), lower=True):
            here = slice(t.first, t.first + t.n)
            ends = t.bounds[1:]
            # Each distinct word of a chunk is spelled once.
            words, first = np.unique(t.hashes, return_index=True)
            data = t.data.tobytes()
            spelled = np.array([b"", *(data[a:b].lower() for a, b in zip(t.starts[first].tolist(), t.ends[first].tolist()))], object)
            held.append((ids[here], out[here], kinds[here], np.diff(t.offsets), t.counts + 1, np.insert(t.hashes, t.bounds[1:], END), np.insert(words, 0, END), spelled))
            size += len(t.data)
        if size >= BLOCK_BYTES:
            yield _block(number, held)
            number, held, size = number + 1, [], 0
    if held:
        yield _block(number, held)


class _Bits:
    """The bits of some spellings, each followed by a zero byte, and their contexts."""

    def __init__(self, spellings: pa.Array):
        words = spellings.to_pylist()
        self.sizes = np.array([len(w) + 1 for w in words], np.int64)
        self.bytes = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
        place = np.arange(len(self.bytes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        self.gate = np.minimum(place, PLACES - 1)
        self.contexts, past = [], np.zeros(len(self.bytes), np.uint64)
        for back in range(1, max(ORDERS) + 1):
            before = np.zeros(len(self.bytes), np.uint64)
            before[back:] = self.bytes[:-back] + 1
            past = past * np.uint64(257) + np.where(place >= back, before, 0).astype(np.uint64)
            if back in ORDERS:
                self.contexts.append(mix(past + np.uint64(back)))

    def __iter__(self) -> Iterator[tuple]:
        """For each of the 8 bits of a byte: its value, the bits before it, the gate, and the slot in each table."""
        for k in range(8):
            node = (1 << k) | (self.bytes >> (8 - k))
            spread = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            slots = [((c + spread) * np.uint64(0xD1B54A32D192ED03) >> np.uint64(46)).astype(np.int64) for c in self.contexts]
            yield self.bytes >> (7 - k) & 1, node, self.gate * 8 + k, slots


def _table_parts(total: np.ndarray) -> pa.RecordBatch:
    """The parts of a table that aren't zero. First bytes of all numbers stand together, then second ones and so on, which compresses better."""
    flat = total.astype(np.float32).reshape(-1, 4096)
    used = np.flatnonzero(flat.any(1))
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array([pa.compress(flat[i].view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) for i in used], pa.binary())], ["part", "counts"])


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(ORDERS), 2, SLOTS))
    for batch in larger_batches(batches, 50_000):
        bits = _Bits(batch.column(0))
        weight = np.repeat(np.log2(1 + batch.column(1).to_numpy()), bits.sizes)
        for bit, _, _, slots in bits:
            for o, slot in enumerate(slots):
                total[o] += [np.bincount(slot, weight * (bit == v), SLOTS) for v in (0, 1)]
    yield _table_parts(total)


def _add_counts(table: pa.Table) -> pa.Table:
    parts = (pa.decompress(x, 4 * 4096, "zstd", asbytes=True) for x in table.column("counts").to_pylist())
    total = sum(np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view(np.float32).ravel() for x in parts)
    return pa.table([table.column("part")[:1], pa.array([total.tobytes()], pa.binary())], ["part", "counts"])


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of the tables that each task counted."""
    counts = np.zeros((size // 4096, 4096), np.float32)
    for r in parts.groupBy("part").applyInArrow(_add_counts, TABLE).collect():
        counts[r.part] = np.frombuffer(r.counts, np.float32)
    return counts.ravel()


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


def _step(x: np.ndarray, place: np.ndarray) -> np.ndarray:
    return place * STEPS + np.clip((x + 6) * (STEPS / 12), 0, STEPS - 1).astype(np.int64)


class _Mixer:
    """Joins what several contexts predict for a bit, and learns from the bit's value.

    It has a set of weights for each gate, and counts how often its predictions came true for each place.
    Bits without a ``weight`` share one gate.
    """

    def __init__(self, inputs: int, gates: int, places: int):
        self.weights = np.full((inputs, gates), 0.3, np.float32)
        self.true = np.zeros((2, places * STEPS))

    def mixed(self, inputs: list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        return sum(w[gate] * x for w, x in zip(self.weights, inputs))

    def learn(self, inputs: list[np.ndarray], gate: np.ndarray | int, place: np.ndarray | int, bit: np.ndarray, weight: np.ndarray | None = None) -> None:
        mixed = self.mixed(inputs, gate)
        error = bit.astype(np.float32) - _logistic(mixed)
        if weight is None:
            self.weights[:, gate] += [0.8 * (error @ x) / len(x) for x in inputs]
        else:
            gates = self.weights.shape[1]
            share = np.maximum(np.bincount(gate, weight, gates), 1)
            for w, x in zip(self.weights, inputs):
                w += 0.3 * np.bincount(gate, weight * error * x, gates) / share
        self.true += np.bincount(_step(mixed, place) * 2 + bit, weight, self.true.size).reshape(-1, 2).T

    def probability(self, inputs: list[np.ndarray], gate: np.ndarray, place: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Of the value ``bit``, once the mixer was refined."""
        mixed = self.mixed(inputs, gate)
        p = (_logistic(mixed) + self.refined[_step(mixed, place)]) / 2
        return np.where(bit == 1, p, 1 - p)

    def learned(self) -> pa.RecordBatch:
        flat = np.concatenate((self.weights.ravel(), self.true.ravel()))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    def average(self, learned: DataFrame) -> _Mixer:
        """Take over the average of what mixers learned side by side."""
        rows = learned.groupBy("place").agg(F.avg("value").alias("value")).collect()
        flat = np.concatenate((self.weights.ravel(), self.true.ravel()))
        flat[[r.place for r in rows]] = [r.value for r in rows]
        self.weights = flat[: self.weights.size].reshape(self.weights.shape).astype(np.float32)
        zeros, ones = flat[self.weights.size :].reshape(2, -1)
        middle = _logistic(np.tile((np.arange(STEPS) + 0.5) * 12 / STEPS - 6, len(zeros) // STEPS))
        self.refined = ((ones + 8 * middle) / (zeros + ones + 8)).astype(np.float32)
        return self


def _learn(tables: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = _Mixer(len(ORDERS), PLACES * 8, 256)
        for batch in larger_batches(batches, 4_000):
            bits = _Bits(batch.column(0))
            weight = np.repeat(np.log2(1 + batch.column(1).to_numpy()), bits.sizes)
            for bit, node, gate, slots in bits:
                mixer.learn([t[s] for t, s in zip(tables, slots)], gate, node, bit, weight)
        yield mixer.learned()

    return run


def _spelling(tables: np.ndarray, mixer: _Mixer, spellings: pa.Array) -> np.ndarray:
    """Log10 probability of each spelling."""
    bits = _Bits(spellings)
    total = np.zeros(len(bits.bytes))
    for bit, node, gate, slots in bits:
        total += np.log10(mixer.probability([t[s] for t, s in zip(tables, slots)], gate, node, bit))
    return np.add.reduceat(total, np.cumsum(bits.sizes) - bits.sizes) if len(total) else total


def train_spelling(vocabulary: DataFrame) -> tuple[np.ndarray, _Mixer]:
    """Tables of the contexts within a word and their mixer, from ``spelling`` and ``n`` of all training words."""
    known = vocabulary.where("n > 0").select("spelling", "n")
    counts = _summed(known.mapInArrow(_count_bits, TABLE), len(ORDERS) * 2 * SLOTS)
    zeros, ones = np.moveaxis(counts.reshape(len(ORDERS), 2, SLOTS), 1, 0)
    tables = np.log((ones + 0.2) / (zeros + 0.2)).astype(np.float32)
    return tables, _Mixer(len(ORDERS), PLACES * 8, 256).average(known.mapInArrow(_learn(tables), LEARNED))


def _tokens(low: bytes, high: bytes) -> np.ndarray:
    return np.frombuffer(low, np.uint16).astype(np.int64) | np.frombuffer(high, np.uint16).astype(np.int64) << 16


def _training_words(codes: Codes, batches: Iterator[pa.RecordBatch], most: int, kinds: bool = True) -> Iterator[tuple]:
    """Up to ``most`` words of the training texts at a time, as numbers of their codes, and their contexts."""
    for batch in batches:
        for i in range(batch.num_rows):
            held_out, sizes, low, high, spelling = (c[i] for c in batch.columns)
            sizes = sizes.values.to_numpy().astype(np.int64)
            learned = ~held_out.values.to_numpy(zero_copy_only=False).astype(bool)
            code, tokens = codes.find(spelling.values), _tokens(low.as_py(), high.as_py())
            for texts, words in pieces(sizes):
                numbers = code[tokens[words]][np.repeat(learned[texts], sizes[texts])]
                if not len(numbers):
                    continue
                contexts = codes.contexts(numbers, sizes[texts][learned[texts]], kinds)
                for start in range(0, len(numbers), most):
                    yield numbers[start : start + most], [c[start : start + most] for c in contexts]


def _count_codes(codes: Codes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((PAST, 2 * PAST_SLOTS), np.float32)
        for numbers, contexts in _training_words(codes, batches, 30_000, kinds=False):
            for _, _, _, (_, *slots) in codes.bits(numbers, contexts):
                for table, slot in zip(total, slots):
                    np.add.at(table, slot, np.float32(1))
        yield _table_parts(total)

    return run


def _code_odds(counts: np.ndarray, without_own: bool = False) -> np.ndarray:
    """Log odds of a one, for each value of the bit that is to be predicted; ``without_own``: as if that bit had not been counted."""
    zeros, ones = counts.reshape(-1, 2).T
    own = int(without_own)
    odds = [np.log((ones + 0.2) / (np.maximum(zeros - own, 0) + 0.2)), np.log((np.maximum(ones - own, 0) + 0.2) / (zeros + 0.2))]
    return (np.stack(odds, 1).ravel() / UNIT).astype(np.int16)


def _learn_codes(codes: Codes, odds: list[np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = _Mixer(len(odds), GATES, GATES)
        for numbers, contexts in _training_words(codes, batches, 16_000):
            for gate, _, bit, slots in codes.bits(numbers, contexts):
                mixer.learn([t.take(s) * UNIT for t, s in zip(odds, slots)], gate, gate, bit)
        yield mixer.learned()

    return run


def train(blocks: DataFrame, codes: Codes) -> tuple[list[np.ndarray], _Mixer]:
    """Tables of the contexts before a word and their mixer, from every word of the training texts."""
    texts = blocks.select("held_out", "sizes", "low", "high", "spelling")
    past = _summed(texts.mapInArrow(_count_codes(codes), TABLE), PAST * 2 * PAST_SLOTS).reshape(PAST, -1)
    counts = [codes.by_kind, *past]
    learned = texts.mapInArrow(_learn_codes(codes, [_code_odds(c, without_own=True) for c in counts]), LEARNED)
    return [_code_odds(c) for c in counts], _Mixer(len(counts), GATES, GATES).average(learned)


def _spell(model: tuple, codes: Codes, rare: int, once: int) -> Callable:
    """Replaces the spelling of each word by the number of its code, and its log10 probability among the words that have none.

    ``rare`` training words have no code, and ``once`` words were seen once.
    """
    unseen = (once + 1) / (rare + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in larger_batches(batches, 10_000):
            code, n = codes.find(batch.column(0)), batch.column(2).to_numpy()
            p = np.zeros(len(code), np.float32)
            spelled = code == len(codes.words)
            p[spelled] = np.log10((1 - unseen) * n[spelled] / max(rare, 1) + unseen * 10 ** np.maximum(_spelling(*model, batch.column(0).filter(pa.array(spelled))), -300))
            yield pa.RecordBatch.from_arrays([pa.array(code.astype(np.int32)), pa.array(p), *batch.columns[1:]], ["code", "p", *batch.schema.names[1:]])

    return run


def _text_scores(tokens: np.ndarray, sizes: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, from the probability ``p`` of each of its words.

    A share ``RECENT`` of the probability of a token goes to the words before it in its text.
    """
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(tokens)) - np.repeat(first, sizes)
    key = np.repeat(np.arange(len(sizes)), sizes) * (tokens.max() + 1) + tokens
    order = np.argsort(key, kind="stable")
    run = np.flatnonzero(np.concatenate(([True], np.diff(key[order]) != 0)))
    earlier = np.empty(len(tokens), np.int64)
    earlier[order] = np.arange(len(tokens)) - np.repeat(run, np.diff(np.append(run, len(tokens))))
    share = RECENT * place / (place + 10)
    return np.add.reduceat(np.log10((1 - share) * p + share * earlier / np.maximum(place, 1)), first)


def _scorer(codes: Codes, odds: list[np.ndarray], mixer: _Mixer) -> Callable:
    """Scores the texts of a block."""

    def probabilities(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        contexts, p = codes.contexts(numbers, sizes), np.empty(len(numbers))
        for start in range(0, len(numbers), 30_000):
            part = slice(start, start + 30_000)
            product, places = np.ones(len(numbers[part])), None
            for gate, word, bit, slots in codes.bits(numbers[part], [c[part] for c in contexts]):
                places = word if places is None else places  # every code has a first bit
                product[: len(word)] *= mixer.probability([t.take(s) * UNIT for t, s in zip(odds, slots)], gate, gate, bit)
            p[part][places] = product
        return p

    def run(blocks: pa.Table, words: pa.Table) -> pa.Table:
        order = np.argsort(words.column("place").to_numpy())
        n, code, rare = (words.column(c).to_numpy()[order] for c in ("n", "code", "p"))
        out = []
        for row in blocks.to_batches():
            for i in range(row.num_rows):
                lists = {c: row.column(row.schema.get_field_index(c))[i].values for c in ("doc_id", "held_out", "n_bytes", "sizes")}
                tokens = _tokens(*(row.column(row.schema.get_field_index(c))[i].as_py() for c in ("low", "high")))
                sizes = lists["sizes"].to_numpy().astype(np.int64)
                known, base = (np.add.reduceat(x[tokens], np.cumsum(sizes) - sizes) for x in ((n > 0).astype(np.int64), np.log10(n + 1.0)))
                scores = [_text_scores(tokens[words], sizes[texts], probabilities(code[tokens[words]].astype(np.int64), sizes[texts]) * 10 ** rare[tokens[words]].astype(float))
                          for texts, words in pieces(sizes)]
                out.append(pa.table([lists["doc_id"], lists["held_out"], pa.array(sizes), pa.array(known), lists["n_bytes"], pa.array(base),
                                     pa.array(np.concatenate(scores))],
                                    ["doc_id", "held_out", "n_tokens", "n_known", "n_bytes", "base_sum", "score"]))
        return pa.concat_tables(out) if out else pa.table([pa.array([], t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())],
                                                         ["doc_id", "held_out", "n_tokens", "n_known", "n_bytes", "base_sum", "score"])

    return run


def _kind_number(docs: DataFrame, kind: str | None):
    """Number of each text's kind: the most frequent values of ``kind`` have their own, NULL and all others share the last."""
    if kind is None:
        return F.lit(0)
    names = docs.groupBy(F.col(kind).cast("string").alias("name")).count().where("name IS NOT NULL").orderBy(F.desc("count"), "name").limit(KINDS - 1).collect()
    number = F.lit(KINDS - 1)
    for k, row in enumerate(names):
        number = F.when(F.col(kind).cast("string") == row["name"], k).otherwise(number)
    return number


def _frequent_words(vocabulary: DataFrame) -> tuple[Codes, int]:
    """Codes of the most frequent training words, and how many training words have none."""
    end = F.octet_length("spelling") == 0
    words = vocabulary.where(end | (F.col("n") >= LEAST)).orderBy(end.desc(), F.desc("n"), "spelling").limit(WORDS).select("spelling", *SEEN).toArrow()
    seen = np.stack([words.column(c).to_numpy() for c in SEEN], 1)
    if not len(seen):
        words, seen = pa.table({"spelling": pa.array([b""])}), np.zeros((1, KINDS), np.int64)
    all_words = vocabulary.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in SEEN)).first()
    others = np.array(all_words) - seen.sum(0)
    return Codes(words.column("spelling").combine_chunks(), np.vstack((seen, others))), int(others.sum())


def score_texts(docs: DataFrame, held_out, doc_id: str = "doc_id", text: str = "text", kind: str | None = None) -> DataFrame:
    """A row per text: its log10 probability ``score`` and ``bits_per_byte``, and the same by counts of single words alone (``base_score``).

    Texts for which the column expression ``held_out`` is true are scored but not learned from.
    ``kind`` names the column, such as a language, by whose values training words are counted apart.
    """
    small_batches(docs.sparkSession)
    # Stored blocks are large rows, so few of them should reach a worker at once.
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BLOCK_BYTES)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       _kind_number(docs, kind).cast("long").alias("kind"), F.col(text).cast("string").alias("text"))
    blocks = staged(rows.mapInArrow(_blocks, BLOCKS), "text-blocks", BLOCKS_PER_FILE)
    words = blocks.select(F.explode(F.arrays_zip("spelling", "seen")).alias("w")).select("w.spelling", *(F.col("w.seen")[k].alias(c) for k, c in enumerate(SEEN)))
    counted = words.groupBy("spelling").agg(*(F.sum(c).alias(c) for c in SEEN))
    vocabulary = staged(counted.withColumn("n", sum(F.col(c) for c in SEEN)), "vocabulary")
    total, distinct, once = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()
    codes, rare = _frequent_words(vocabulary)
    spell = _spell(train_spelling(vocabulary), codes, rare, once)
    scored = vocabulary.select("spelling", F.xxhash64("spelling").alias("word"), "n").mapInArrow(spell, "code int, p float, word long, n long")
    # A word's place in its block is the number that the texts use for it.
    asked = blocks.select(F.col("block").alias("home"), F.posexplode("spelling").alias("place", "spelling"))
    answers = asked.select("home", "place", F.xxhash64("spelling").alias("word")).join(scored, "word").drop("word")
    found = blocks.drop("spelling", "seen").groupBy("block").cogroup(answers.groupBy("home")).applyInArrow(_scorer(codes, *train(blocks, codes)), SCORED)
    base = F.col("base_sum") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
                        F.when(F.col("n_bytes") > 0, -F.col("score") * F.log2(F.lit(10.0)) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores(spark, folder: str) -> DataFrame:
    """Language-model scores of the table ``documents``; a seventh of the ids is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, kind="lang")
