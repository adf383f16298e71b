"""Phrases against a plain count of all word runs, on texts made up for this test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from loadlens.llm import collocations


def expected(rows, least, top):
    """The same definition, by counting every phrase directly."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        inside = {(p[i:j], n) for p, n in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        ranked = []
        for p, a in frequent.items():
            if (p, a) in inside:
                continue
            cuts = [(1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    r = random.Random(3)
    vocabulary = ["New", "york", "city", "the", "of", "é", "Ünder", "a b", "-", "x"]
    rows = [("".join(r.choice(vocabulary) + r.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ", "]) for _ in range(r.randint(1, 60))), r.choice(["en", "de", None, "und"]))
            for _ in range(300)]
    rows += [("one long passage of words that many texts share in full", "en")] * 40 + [(None, "en"), ("", None), (" \t.\n", "xx"), ("word", "yy")]
    rows.append((" ".join(r.choices(vocabulary, k=30_000)), "en"))
    df = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, text string, lang string, N int").repartition(3)
    for least, top in ((12, 10_000), (30, 7)):
        found = collocations.collocations(df, least=least, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(tuple(x) for x in found.collect()) == expected(rows, least, top)


def test_products_beyond_64_bits_are_exact(spark):
    n = 9_000_000_000_001
    counts = spark.createDataFrame([("en", "a b", 2, n // 3, 3 * n), ("en", "a", 1, n // 2, 3 * n), ("en", "b", 1, n - 1, 3 * n)],
                                   "lang string, phrase string, size int, n long, total long")
    found = collocations._weakest_cut(counts.where("size = 2"), counts).first()
    assert found.score == 1000 * (n // 3) * 3 * n // ((n // 2) * (n - 1))


def test_no_texts_give_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
