"""Spelling variants against a comparison of all pairs of words, on texts made up for this test."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from loadlens.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows, drop):
    counts = Counter()
    for doc, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            h = zlib.crc32(f"{doc}:{word}".encode())
            if h % drop == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    found, forms = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[x], x) for x in counts if near(w, x))
        good = bool(others) and -others[0][0] >= 10 * n
        forms[w] = others[0][1] if good else None
        found[w] = (n, len(others), -others[0][0] if good else None)
    out = []
    for w, (n, count, form_n) in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, n, count, form_n))
    return sorted(out, key=repr)


def test_variants_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(11)
    stems = ["".join(r.choices("abcdeé", k=r.randint(6, 12))) for _ in range(25)] + ["straße×÷lÿ", "x" * 300, "Überraschung", "aaaaaaa", "aaaaaaaa"]
    words = []
    for k, stem in enumerate(stems):
        words += [stem] * r.choice([2, 5, 30, 400])
        for _ in range(12):
            i, letter = r.randrange(len(stem)), r.choice("abcdeéZ")
            words += [r.choice([stem[:i] + stem[i + 1 :], stem[:i] + letter + stem[i:], stem[:i] + letter + stem[i + 1 :]])] * r.choice([1, 2, 3, 40])
    r.shuffle(words)
    rows = [(i, " ".join(w.upper() if r.random() < 0.1 and w.isascii() else w for w in words[i * 50 : i * 50 + 50])) for i in range(len(words) // 50 + 1)]
    rows += [(-5, None), (10_001, ""), (10_002, "Āabcdefg1hijklmnop_abcdefg一abcdefg"), (10_003, " ".join(words)), (10_004, "ÃÃÃÃÃÃÃ " * 3)]
    df = spark.createDataFrame([(*row, "w") for row in rows], "doc_id long, text string, WORD string").repartition(3)
    for drop in (31, 3):
        found = spelling.spelling_forms(spelling.word_counts(df, drop_letter=drop))
        assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        assert sorted((tuple(x) for x in found.collect()), key=repr) == expected(rows, drop)


def test_chains_of_forms_end_at_one_root(spark):
    word, rows = "abcdefghijkl", []
    for k in range(6):
        rows.append((word, 2 * 10**k))
        word = word[:k] + "z" + word[k + 1 :]
    found = {x.word: x.root for x in spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert set(found.values()) == {rows[-1][0]}


def test_no_texts_give_no_words(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_forms(spelling.word_counts(empty, drop_letter=31)).count() == 0
