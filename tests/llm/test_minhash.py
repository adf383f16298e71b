"""Near copies by MinHash against all pairs of sets, on texts made up for this test."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np

from loadlens.llm import families, minhash

SCHEMA = "doc_id long, text string, KEPT int"


def pairs_of_words(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 2]) for k in range(len(w) - 1)} if len(w) > 1 else ({tuple(w)} if w else set())


def expected(rows):
    sets = {i: pairs_of_words(text) for i, text, _ in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(s), group[i], i == group[i]) for i, s in sets.items()}


def test_groups_equal_all_pairs(spark, monkeypatch):
    r = random.Random(8)

    def word():
        return "".join(r.choices("abcdefgh", k=r.randint(1, 4)))

    texts = [" ".join(word() for _ in range(r.choice([3, 6, 11, 40, 200]))) for _ in range(50)]
    for base in texts[:40]:
        for edits in (0, 1, 1, 2, 5, 9, 14, 20):
            w = base.split(" ")
            for _ in range(edits):
                w[r.randrange(len(w))] = word()
            texts.append(" ".join(w))
    texts += [None, "", " \n\t", "word", "WORD", "two words", "Übung ß é", texts[0].upper(), " ".join(word() for _ in range(20_000))]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    df, want = spark.createDataFrame(rows, SCHEMA).repartition(3), expected(rows)
    assert len({g for _, g, _ in want.values()}) < len(want) - 40

    def found():
        return {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in minhash.minhash_groups(df, width=2).collect()}

    assert found() == want
    monkeypatch.setattr(minhash, "TILE_ROWS", 3)
    monkeypatch.setattr(families, "FAMILY_SHINGLES", 200)
    assert found() == want


def test_estimates_are_free_of_chance_agreement():
    r = np.random.default_rng(2)
    for share in (0.0, 0.5, 0.8, 1.0):
        estimates = []
        for _ in range(60):
            both, a, b = (r.integers(0, 2**63, n, dtype=np.int64).view(np.uint64) for n in (int(300 * share), 300 - int(300 * share), 300 - int(300 * share)))
            signs = [minhash.signatures(minhash.minima(np.concatenate((both, own)), np.array([0, 300]))).view(np.uint64)[0] for own in (a, b)]
            estimates.append(minhash.estimated_similarity(*signs))
        assert abs(np.mean(estimates) - len(both) / (600 - len(both))) < 0.03


def test_no_texts_give_no_groups(spark):
    assert minhash.minhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
