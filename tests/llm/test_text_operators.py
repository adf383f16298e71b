"""Text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import itertools
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadlens.llm import (benchmark_leaks, components, context_mixing, packing, quality, repeated_passages, resampling, secret_scan, storage, surrogates,
                          toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def prose(r, n):
    return " ".join("".join(r.choice(["ka", "lo", "mi", "ter", "son", "ba"]) for _ in range(r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, edited copies, ties, a hot source, and odd rows: NULL, empty, blank, one word, very long."""
    r = random.Random(5)
    texts = [prose(r, r.randint(20, 200)) for _ in range(60)]
    for base in texts[:8]:
        for edits in (0, 1, 2, 6):
            w = base.split(" ")
            for _ in range(edits):
                w[r.randrange(len(w))] = "edited"
            texts.append(" ".join(w))
    texts += [None, "", " \n\t", "word", "WORD", "two words", "Übung ß é", prose(r, 20_000), texts[0].upper()]
    return [(i, t, None if i % 9 == 0 else "en", None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_quality_statistics_equal_brute_force(docs, rows):
    found = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        w, inside = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        for k in range(len(w) - 2):
            if runs[tuple(w[k : k + 3])] > 1:
                inside |= {k, k + 1, k + 2}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))
        assert r.base_failed == (len(w) < 50 or 100 * len(inside) > 50 * len(w))


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    r = random.Random(1)
    footer = prose(r, 30)
    texts = [f"{prose(r, 60)}\n{footer}" for _ in range(30)] + [f"{prose(r, 25)}\n{footer}" for _ in range(3)]
    df = spark.createDataFrame([(i, t, "host", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, N_WORDS int")
    found = {x.doc_id: x for x in quality.quality_rules(df).collect()}
    assert {i for i, x in found.items() if not x.kept} == {30, 31, 32}
    assert found[0].cleaned_text == texts[0].split("\n")[0] + "\n"


def test_documents_made_mostly_of_shared_lines_are_rejected_and_copies_are_not(spark):
    r = random.Random(14)
    shared, article = "\n".join(prose(r, 20) for _ in range(10)), prose(r, 80)
    texts = [f"{shared}\n{prose(r, 20)}" for _ in range(50)] + [article, article.upper(), article.replace(" ", "  ")] * 10
    found = quality.quality_rules(spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")).collect()
    assert {x.doc_id for x in found if x.kept} == set(range(50, 80))


def test_leaks_are_found_in_any_case_and_clean_texts_are_not(spark, docs, rows):
    r = random.Random(9)
    items = [(k, *benchmark_leaks.split_item(" ".join("".join(r.choices("bdfgklmnprst" + "aeiou" * 2, k=6)) for _ in range(n)) + ".")) for k, n in enumerate((15, 30, 60))]
    table = spark.createDataFrame([*items, (9, None, None), (10, "", "")], "item_id long, question string, answer string")
    leaked = [(1000 + k, f"{prose(r, 70)} {(q + a).upper()} {prose(r, 90)}", None, None, 0) for k, q, a in items]
    found = benchmark_leaks.find_leaks(docs.unionAll(spark.createDataFrame(leaked, SCHEMA)), table).where("size(leaks) > 0").collect()
    assert {x.doc_id: [y.item_id for y in x.leaks] for x in found} == {1000: [0], 1001: [1], 1002: [2]}


def test_search_finds_what_scoring_every_item_finds():
    r = random.Random(3)
    items = [(k, prose(r, 20), prose(r, 5)) for k in range(80)]
    index = benchmark_leaks.ItemIndex(items, 0.4)
    for _ in range(30):
        passage = benchmark_leaks._words([prose(r, 60) + " " + items[r.randrange(80)][1]])[0]
        want = {}
        for term in set(passage.tolist()) & set(index.postings):
            for item, weight in zip(*index.postings[term]):
                want[item] = want.get(item, 0) + weight
        assert {i: pytest.approx(s) for i, s in want.items() if s >= 0.4} == dict(index.search(passage))


def test_secrets(spark, docs):
    r = random.Random(2)
    # Made-up credentials.
    key = "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=40))
    texts = [f"é Password: 'abc123x' and token=ab and AKIA{'Q7' * 9} {'0123456789abcdef' * 2}", *(f"{prose(r, 30)} {key[k:] + key[:k]} end" for k in range(40) for _ in range(4))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.doc_id: [(s.kind, texts[x.doc_id][s.start : s.end]) for s in x.secrets] for x in secret_scan.find_secrets(df, false_share=0.05).collect()}
    assert found[0] == [("assign", "Password: 'abc123x"), ("access", "AKIA" + "Q7" * 9), ("hex", "0123456789abcdef" * 2)]
    assert sum(bool(v) for i, v in found.items() if i) >= 120
    assert secret_scan.find_secrets(docs).where("size(secrets) > 0").count() == 0
    masked = {x.doc_id: x.text for x in secret_scan.mask_secrets(df, false_share=0.05).collect()}
    assert masked[0] == "é [assign]' and token=ab and [access] [hex]"


def test_names_are_not_random_and_keys_are(spark):
    """Names made of plain words in three forms, next to made-up credentials; once with a vocabulary of 30 words only."""
    r = random.Random(13)
    for vocabulary in (sorted({prose(r, 1) for _ in range(900)}), sorted({prose(r, 1) for _ in range(40)})[:30]):
        texts, kinds = [" ".join(r.choices(vocabulary, k=200)) for _ in range(300)], ["plain"] * 300
        for i in range(1200):
            name = r.choices(vocabulary, k=8)
            kind = ("camel", "slug", "path", "key")[i % 4]
            key = "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=r.randint(24, 64)))
            texts.append(" ".join([*r.choices(vocabulary, k=5), {"camel": "".join(map(str.capitalize, name)), "slug": "-".join(name), "path": "/".join(name), "key": key}[kind]]))
            kinds.append(kind)
        found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("size(secrets) > 0").collect()
        flagged = {k: sum(kinds[x.doc_id] == k for x in found) for k in set(kinds)}
        assert flagged["key"] >= 0.95 * 300 and max(flagged[k] for k in ("plain", "camel", "slug", "path")) <= 3, flagged


def test_step_up_rule_equals_its_definition():
    r = np.random.default_rng(3)
    for _ in range(50):
        found, plain = r.integers(0, 9, secret_scan.LEVELS + 1), r.integers(0, 40, secret_scan.LEVELS + 1) ** 2
        plain[: r.integers(0, 12)] //= 400
        want = 0
        for levels in range(1, secret_scan.LEVELS + 1):
            if found.sum() * plain[:levels].sum() / plain.sum() <= 0.1 * found[:levels].sum():
                want = levels
        assert secret_scan.step_up(found, plain, 0.1) == want


def test_few_and_many_random_strings_are_found(spark):
    r = random.Random(12)

    def key(n):
        """A made-up credential."""
        return "".join(r.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=n))

    plain = [prose(r, 200) for _ in range(60)]
    for keys in ([key(n) for n in (24, 40, 60, 90)], [key(40) for _ in range(400)]):
        texts = [*plain, f"{prose(r, 20)} {' '.join(keys)} {prose(r, 20)}"]
        found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("size(secrets) > 0").collect()
        assert [x.doc_id for x in found] == [60] and len(found[0].secrets) >= 0.9 * len(keys)


def test_packing_keeps_every_word_and_all_rules(docs, rows):
    placed = packing.pack_documents(docs, capacity=256, per_source=2).collect()
    info = {i: (text, source) for i, text, _, source, _ in rows}
    bins, sizes = {}, Counter()
    for p in placed:
        sizes[p.doc_id] += p.n_tokens
        bins.setdefault(p.bin, []).append(p)
    assert sizes == {i: len(words(t)) for i, (t, _) in info.items()}
    assert all(p.n_tokens == 0 for p in bins.pop(None))
    for pieces in bins.values():
        assert sum(p.n_tokens for p in pieces) <= 256
        sources = Counter(info[p.doc_id][1] for p in pieces if info[p.doc_id][1])
        assert max(sources.values(), default=0) <= 2
        assert max(Counter(" ".join(words(info[p.doc_id][0])) for p in pieces).values()) == 1


def test_copies_from_another_source_use_the_room_that_is_left():
    # Three bins with room for 4 take no more of "hot", but do take copies from another source.
    items = [(i, 6, "hot", None) for i in range(3)] + [(10 + i, 4, "hot", 7) for i in range(3)] + [(20 + i, 4, "new", 7) for i in range(3)]
    placed = {doc: chosen for doc, chosen, *_ in packing.pack(items, 10, 1)}
    assert sorted(placed[20 + i] for i in range(3)) == sorted(placed[i] for i in range(3))


def tightest(bins, size, source, copy, per_source):
    """The least room among all bins that take the document, by looking at each."""
    fit = [b["room"] for b in bins if b["room"] >= size and copy not in b["copies"] and b["sources"].count(source) < per_source]
    return min(fit, default=None)


def test_every_document_goes_to_the_tightest_compatible_bin(monkeypatch):
    monkeypatch.setattr(packing, "OFTEN", 5)
    r = random.Random(4)
    for per_source in (1, 2):
        items = [(i, r.randint(1, 30), r.choice(["hot", "hot", f"s{i % 9}"]), r.choice([7, i % 20, 100 + i])) for i in range(400)]
        info, bins = {i: item for i, *item in items}, {}
        for doc, chosen, *_ in packing.pack(items, 40, per_source):
            size, source, copy = info[doc]
            best = tightest(bins.values(), size, source, copy, per_source)
            assert best == (bins[chosen]["room"] if chosen in bins else None)
            b = bins.setdefault(chosen, {"room": 40, "copies": set(), "sources": []})
            b["room"] -= size
            b["copies"].add(copy)
            b["sources"].append(source)


def test_one_large_source_is_packed_in_seconds():
    r = random.Random(4)
    began = time.process_time()
    items = [(i, r.randint(1, 200), "hot" if i % 3 else f"s{i % 50}", 1 if i % 5 == 0 else i) for i in range(40_000)]
    assert len(list(packing.pack(items, 2048, 2))) == 40_000
    assert time.process_time() - began < 20


def test_near_copies_are_packed_apart(spark, tmp_path):
    r = random.Random(15)
    base = prose(r, 100)
    texts = [f"{base} {prose(r, 2)}" for _ in range(6)] + [prose(r, 100) for _ in range(6)]
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)] + [(None, "no id", None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = packing.packed_documents(spark, str(tmp_path)).collect()
    assert len(placed) == 13 and len({x.bin for x in placed if x.doc_id is not None and x.doc_id < 6}) == 6


def test_surrogates_are_one_to_one_and_of_the_same_form():
    key = b"test"
    # Made-up addresses and numbers.
    mails = {surrogates.surrogate("email", f"{a}{b}.{n}@mail.example.com", key) for a in "abc" for b in "xyz" for n in range(50)}
    assert len(mails) == 450 and all(re.fullmatch(r"[a-z]{2}\.\d+@[a-z]{4}\.[a-z]{7}\.com", m) for m in mails)
    text, n = surrogates.replace_entities("Mrs Mary Löw, +1 (017) 555-7713 or +1 017 555 7713, 10.0.0.1, 4111 1111 1111 1111, 4 plain words", key)
    assert n == 5 and text.endswith(", 4 plain words")
    a, b = re.findall(r"\+1 [^,o]+\d", text)
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) != "10175557713"
    assert text.split()[1] in surrogates.GIVEN_NAMES[1].split()


def test_no_surrogate_equals_its_original():
    # Made-up names and numbers.
    short = {"name": ["Mr Li", "Ms Bo", "Dr Ng"], "phone": ["+45 12 34 56 78"], "ip": ["10.0.0.1"], "email": ["a@b.com"], "card": ["4111 1111 1111 1111"]}
    given = [f"Dr {n}" for names in surrogates.GIVEN_NAMES for n in names.split()]
    for k in range(150):
        key = str(k).encode()
        assert all(surrogates.surrogate(kind, v, key) != v for kind, values in short.items() for v in values)
        new = [surrogates.surrogate("name", v, key) for v in given]
        assert sorted(new) == sorted(given) and all(a != b for a, b in zip(new, given))
    pairs = list(itertools.product(range(5), range(3)))
    assert sorted(tuple(surrogates.permute(list(p), [5, 3], b"k", "")) for p in pairs) == pairs


def test_names_without_title_and_later_mentions(spark):
    # Made-up people and numbers.
    texts = ["Mary Smith met Mrs Anna O'Brien-Löw. Smith's car was SMITH red; Löw and Mary left.", "Call +45 12 34 56 78 now", "Juan de la Cruz", "Mark my words, Smith", None]
    rows = surrogates.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), b"k").orderBy("doc_id").collect()
    new = [x.text for x in rows]
    assert [x.n_replaced for x in rows] == [6, 1, 1, 0, 0] and new[3:] == texts[3:]
    assert not re.search("Mary|Smith|SMITH|Anna|Brien|Löw", new[0]) and "12 34 56 78" not in new[1] and not re.search("Juan|Cruz", new[2])
    given, surname, _, _, _, other, again, _, _, capitals, _, last, _, first, _ = new[0].split(" ")
    assert (again, capitals, first) == (f"{surname}'s", surname.upper(), given) and other.endswith(f"-{last}.")


@pytest.mark.parametrize("text, names", [
    # Made-up people.
    ("Yesterday Wei Zhang came. Wei left early.", "Wei Zhang"), ("a letter to Priya Patel", "Priya Patel"), ("Olivia Brown", "Olivia Brown"),
    ("The report by Tuomas Nguyen is late", "Tuomas Nguyen"), ("Hello, my name is Olena Kravets.", "Olena Kravets"), ("Regards,\nTuomas Virtanen", "Tuomas Virtanen"),
    ("Then Oksana Melnyk said no", "Oksana Melnyk"), ("Dear Bogdan Melnyk, thanks", "Bogdan Melnyk"),
])
def test_names_by_shape_and_context(text, names):
    new, n = surrogates.replace_entities(text, b"k")
    assert n and not any(re.search(rf"\b{w}\b", new) for w in names.split())
    kept = re.split("|".join(names.split()), text)
    assert re.fullmatch(r"\w+".join(map(re.escape, kept)), new)
    given, surname = names.split()
    again = surrogates.replace_entities(f"Mr {given} {surname}", b"k")[0].split(" ", 1)[1]
    assert again in new


@pytest.mark.parametrize("text", [
    "under the Apache License or the GNU General Public License", "The White House said so", "New York and United States", "Dear Customer Service", "The Smith family",
    "Machine Learning works", "Contact Sales", "", "name is", "Regards, "])
def test_other_capitalised_words_stay(text):
    assert surrogates.replace_entities(text, b"k") == (text, 0)


def test_phone_numbers_are_the_same_however_they_are_spaced():
    # Made-up numbers.
    for forms in (["+4512345678", "+45 12345678", "+45 12 34 56 78"], ["+1 212 555 0147", "+1 (212) 555-0147", "+12125550147"], ["+358 40 1234567", "+358401234567"]):
        new = [surrogates.replace_entities(f"call {x} now", b"k") for x in forms]
        assert all(n == 1 for _, n in new) and len({re.sub(r"\D", "", t) for t, _ in new}) == 1
    full, short = (re.sub(r"\D", "", surrogates.replace_entities(x, b"k")[0]) for x in ("+1 212 555 0147", "(212) 555-0147"))
    assert full == "1" + short


def test_resampling_prefers_texts_like_the_target(spark):
    r = random.Random(4)
    rows = [(i, prose(r, 40) if i % 2 else " ".join(r.choice(["junk", "###", "buy"]) for _ in range(40))) for i in range(200)] + [(200, None), (201, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    drawn = resampling.resample(df, df.where("doc_id % 2 = 1 and doc_id < 60"), share=0.4).collect()
    assert len(drawn) == round(0.4 * 202) and all(x.doc_id % 2 or x.doc_id >= 200 for x in drawn)


def test_scores_of_single_words_and_better_than_chance(spark, docs, rows):
    from pyspark.sql import functions as F

    found = {x.doc_id: x for x in context_mixing.score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
    seen = Counter(w for i, t, *_ in rows if i % 7 != 2 for w in [*words(t), None])
    total = sum(seen.values()) + len(seen) + 1
    for i, t, *_ in rows:
        tokens = [*words(t), None]
        assert (found[i].n_tokens, found[i].n_known) == (len(tokens), sum(seen[w] > 0 for w in tokens))
        assert found[i].base_score == pytest.approx(sum(math.log10((seen[w] + 1) / total) for w in tokens))
        assert found[i].score < 0
        if len(tokens) > 50:
            assert found[i].bits_per_byte < 5


def test_words_counted_per_language_predict_better(spark):
    from pyspark.sql import functions as F

    r = random.Random(8)
    words_of = {"a": ["ka", "lo", "mi", "ter"], "b": ["son", "ba", "ru", "vel"], None: ["xi", "yo"]}
    rows = [(i, " ".join(r.choices(words_of[lang], k=60)), lang) for i, lang in enumerate(["a", "b", "a", "b", None] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held_out = F.col("doc_id") % 7 == 2

    def total(column="score", **kind):
        return context_mixing.score_texts(docs, held_out, **kind).where("held_out").agg(F.sum(column)).first()[0]

    # The words before a word tell its language too, so both beat counts of single words by far.
    with_languages, without = total(kind="lang"), total()
    assert with_languages > without > total("base_score") + 200


def test_words_before_a_word_predict_it(spark):
    r = random.Random(9)
    after = {w: r.sample("ka lo mi ter son ba ru vel".split(), 2) for w in "ka lo mi ter son ba ru vel".split()}

    def text(follow):
        found = ["ka"]
        while len(found) < 80:
            found.append(r.choice(after[found[-1]] if follow else list(after)))
        return " ".join(found)

    rows = [(i, text(i < 70)) for i in range(80)]
    scored = context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 60)
    followed, shuffled = (scored.where(f"held_out and doc_id {x} 70").agg(F.avg("score")).first()[0] for x in ("<", ">="))
    # One of two words follows each word: 24 digits for 80 words, but 72 for one of eight.
    assert followed > -40 and followed > shuffled + 30


def test_passages_shared_with_edits(spark, empty):
    r = random.Random(6)

    def fresh(n):
        return " ".join("".join(r.choices("abcdefghijklmnop", k=7)) for _ in range(n))

    shared = fresh(80)
    edited = shared.split(" ")
    edited[40] = "other"
    rows = [(1, f"{fresh(100)} {shared} {fresh(30)}"), (2, f"{fresh(10)} {' '.join(edited)} {fresh(30)}"), (3, fresh(300)), (4, None), (5, ""), (None, shared)]
    found = {x.doc_id: (x.start, x.end) for x in repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (100, 180), 2: (10, 90)}
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_chain_is_the_best_of_all_chains():
    r = random.Random(8)
    for _ in range(40):
        x, y, size = (np.array([r.randint(low, high) for _ in range(7)]) for low, high in ((0, 15), (0, 15), (6, 9)))

        def score(c):
            skipped = sum(x[b] - x[a] + y[b] - y[a] - 2 * (size[a] - repeated_passages.SEED_WORDS) for a, b in zip(c, c[1:]))
            return sum(size[i] for i in c) - repeated_passages.WORD_COST * skipped

        order = np.lexsort((y, x)).tolist()
        rising = [c for n in range(1, 8) for c in itertools.combinations(order, n) if all(x[b] > x[a] and y[b] > y[a] for a, b in zip(c, c[1:]))]
        assert score(repeated_passages.chain(x, y, size)[0]) == pytest.approx(max(map(score, rising)))


def test_stretches_are_the_best_ones_taken_one_after_another():
    r, cost = random.Random(9), 1.37

    def best_first(equal, start, end):
        """The best stretch of equal[start:end], then those to its left and right."""
        total = np.concatenate(([0.0], np.cumsum(np.where(equal, 1.0, -cost))))
        pairs = [(total[b] - total[a], a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        if not pairs or max(pairs)[0] <= 0:
            return []
        top = max(p[0] for p in pairs)
        _, a, b = max((p for p in pairs if p[0] > top - 1e-9), key=lambda p: p[1])
        return [*best_first(equal, start, a), (a, b), *best_first(equal, b, end)]

    for _ in range(60):
        equal = np.array([r.random() < 0.6 for _ in range(r.randint(0, 24))], bool)
        assert repeated_passages.stretches(equal, cost) == best_first(equal, 0, len(equal))


def test_edited_passages_of_all_lengths_are_found(spark):
    """Each passage stands in two texts, once with some of its words replaced. Common phrases stand in many texts."""
    r = random.Random(10)
    vocabulary = ["".join(r.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    phrases = [r.choices(vocabulary, k=8) for _ in range(20)]

    def filler():
        return [w for _ in range(4) for w in [*r.choices(vocabulary, k=r.randint(5, 30)), *r.choice(phrases)]]

    rows, planted = [], {}
    for kind in ((55, 0), (60, 20), (60, 12), (80, 12), (120, 12), (120, 20)):
        for _ in range(40):
            passage = r.choices(vocabulary, k=kind[0])
            edited = list(passage)
            for i in r.sample(range(kind[0]), kind[0] // kind[1] if kind[1] else 0):
                edited[i] = "replaced"
            for words in (passage, edited):
                before = filler()
                planted[len(rows)] = kind, len(before), len(before) + kind[0]
                rows.append((len(rows), " ".join([*before, *words, *filler()])))
    clean = len(rows)
    rows += [(clean + i, " ".join([*filler(), *filler()])) for i in range(100)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    caught = {}
    for x in found:
        assert x.doc_id < clean and x.other_doc_id == x.doc_id ^ 1 and x.n_matched >= 50
        kind, start, end = planted[x.doc_id]
        caught[kind] = caught.get(kind, 0) + (min(end, x.end) - max(start, x.start) >= 0.8 * (end - start))
    assert len(caught) == 6 and min(caught.values()) >= 0.9 * 80, caught


@pytest.mark.parametrize("others", [1, 3, 30])
def test_partners_are_found_among_many_documents_with_parts_of_the_passage(spark, others):
    """Two texts share 60 words. All others have every phrase of 24 words of these, but never 50 words in a row."""
    r = random.Random(11)

    def fresh(n):
        return ["".join(r.choices("abcdefghijklmnop", k=7)) for _ in range(n)]

    passage = fresh(60)
    parts = [[*fresh(70), *passage[20:], *fresh(70), *passage[10:50], *fresh(70), *passage[:40], *fresh(70)] for _ in range(2 * others)]
    whole = [[*fresh(20), *passage, *fresh(20)] for _ in range(2)]
    texts = [*parts[:others], *whole, *parts[others:]]
    found = repeated_passages.repeated_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((x.doc_id, x.other_doc_id) for x in found) == [(others, others + 1), (others + 1, others)]
    # By chance a word next to the passage may look equal, as words are compared by one byte.
    assert all(18 <= x.start <= 20 and 80 <= x.end <= 82 for x in found)


def test_toxicity_on_held_out_texts():
    r = random.Random(7)
    texts = [prose(r, 60) + (f" {r.choice(['nasty', 'rude'])}{r.choice(['', 'ly', 'ness'])} " if i % 3 == 0 else " ") + prose(r, 20) for i in range(900)]
    labels = np.array([i % 3 == 0 for i in range(900)], float)
    net = toxicity.train(texts[:600], labels[:600])
    import pyarrow as pa

    scores = np.concatenate([net.score(t) for t in toxicity._chunks(pa.array([*texts[600:], "", None]))])
    assert ((scores[:300] >= 0.5) == labels[600:]).mean() > 0.95 and np.isfinite(scores).all()


def test_toxicity_is_learned_from_all_labelled_texts(spark, monkeypatch):
    """Each of 40 made-up insults stands in few texts, so that a part of the labelled texts doesn't show them all."""
    monkeypatch.setattr(toxicity, "FEW_LABELLED", 500)
    r = random.Random(8)
    insults = ["".join(r.choices("bcdfghjk", k=9)) for _ in range(40)]
    rows = [(i, f"{prose(r, 30)} {insults[i // 3 % 40] if i % 3 == 0 else ''} {prose(r, 20)}", int(i % 3 == 0)) for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {x.doc_id: x.score for x in toxicity.score_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 2000").select("doc_id", "toxic")).collect()}
    assert len(scores) == 2400
    assert np.mean([(scores[i] >= 0.5) == bool(label) for i, _, label in rows[2000:]]) > 0.95


def test_texts_without_a_label_are_not_shuffled_for_training(spark, monkeypatch, tmp_path):
    """One text in 20 has a label. What is shuffled and sorted for training must leave out nearly all others, and move each text once."""
    monkeypatch.setattr(toxicity, "FEW_LABELLED", 50)
    plans, real = [], toxicity.staged

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return real(df, *args)

    monkeypatch.setattr(toxicity, "staged", watched)
    r = random.Random(9)
    spark.createDataFrame([(i, prose(r, 20), i % 40 == 0) for i in range(2000)], "doc_id long, text string, toxic boolean").write.parquet(f"{tmp_path}/texts")
    docs = spark.read.parquet(f"{tmp_path}/texts")
    labels = docs.where("doc_id % 20 = 0").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    setting = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
    before = spark.conf.get(setting)
    assert toxicity.score_toxicity(docs.select("doc_id", "text"), labels).count() == 2000
    assert len(plans) == 1 and "might_contain" in plans[0] and "REPARTITION" not in plans[0]
    assert spark.conf.get(setting) == before


def test_toxicity_of_odd_rows_and_without_labels(spark, docs, rows, empty):
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None), (99_999, 1)], "doc_id long, toxic int")
    for found in (toxicity.score_toxicity(docs, labels), toxicity.score_toxicity(docs, labels.limit(0))):
        scores = {r.doc_id: r.score for r in found.collect()}
        assert len(scores) == len(rows) and all(0 <= x <= 1 for x in scores.values())
    assert toxicity.score_toxicity(empty, labels).count() == 0


def test_large_rows_are_stored_a_few_to_a_file(spark):
    stored = storage.staged(spark.range(5).coalesce(1), "test", 2)
    assert len(stored.inputFiles()) == 3 and stored.count() == 5
