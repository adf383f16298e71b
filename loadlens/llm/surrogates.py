"""Replace personal data by surrogates of the same form.

Email addresses, phone numbers, IP addresses, card numbers and names are found. Names are capitalised words in a row that
hold a common given name or surname, follow a title, or stand where people are named ("my name is ...", "... said"), and every other mention of
these words in the same text. Each is replaced through a keyed permutation of all strings of its form: letters stay letters of their
script and case, vowels stay vowels, digits stay digits, punctuation stays. A known given name becomes another one of its gender.

Being a permutation, it gives one person's data the same surrogate in every document and
different data different ones, with no table of replacements. Phone numbers are the same if their digits are, however they are spaced. Surrogates of one form can't be taken by another. After each
replacement a check repeats the permutation while the result is not of the same kind (a
card number with or without a valid check digit). The permutation runs through all strings of a form in one
cycle, so none is its own surrogate.

NULL texts stay NULL; texts without personal data stay as they are.
"""

from __future__ import annotations

import hashlib
import hmac
import math
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadlens.llm.arrow import add_columns, text_column

# Common given names of men, of women, and of both; a name is replaced by another of its list.
GIVEN_NAMES = (
    """James John Robert Michael William David Thomas Daniel Paul Mark Peter Hans Jean Pierre Carlos Juan Luis Miguel Ivan Ahmed Oliver Noah Liam Lucas Ethan Andrew Joseph
    Matthew Kevin Brian George Richard Mohammed Omar Ali Hassan Raj Arjun Rahul Amit Hiroshi Kenji Takashi Dmitri Sergei Pavel Piotr Marco Giovanni Lars Erik Kwame""",
    """Mary Patricia Linda Barbara Elizabeth Susan Sarah Anna Maria Laura Emma Julia Claire Sophie Carmen Ana Lucia Elena Olga Fatima Olivia Isabella Amelia Emily Jennifer
    Jessica Karen Nancy Lisa Margaret Helen Rachel Rebecca Hannah Priya Anjali Deepa Aisha Zainab Mei Yuki Natalia Svetlana Katarzyna Giulia Chiara Ingrid Astrid Ngozi Chloe""",
    "Wei Alex Sam Jamie Casey Sasha Yan Noor",
)
# Common surnames that aren't words of their own.
SURNAMES = """Smith Johnson Williams Jones Miller Davis Wilson Anderson Garcia Martinez Rodriguez Lopez Gonzalez Hernandez Perez Sanchez Müller Schmidt Schneider Fischer Weber
Hoffmann Dubois Durand Lefebvre Moreau Rossi Ferrari Russo Bianchi Ivanov Ivanova Petrov Petrova Kowalski Nowak Jensen Nielsen Hansen Andersson Johansson Silva Santos Oliveira
Pereira Kumar Singh Sharma Patel Gupta Khan Hussain Zhang Wang Liu Chen Yang Huang Nguyen Tran Tanaka Suzuki Sato Watanabe Kim Lee Okafor Mensah""".split()
_NAMES = [n.split() for n in GIVEN_NAMES]
# Alphabets whose letters replace each other.
ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñß", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
_CLASS = {c: (a, a.index(c)) for a in ALPHABETS for c in a}

TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora".split()
# What comes right before or after a person's name.
BEFORE = "name is|named|[Cc]ontact|[Ss]igned|[Ww]ritten by|Author|Dear|Hi|Hello|Regards|Sincerely"
AFTER = "said|says|wrote|writes|asked|replied|told|explained|was born|lives in|works at|works for"
_KEPT = {*TITLES, *re.findall(r"[A-Z]\w+", BEFORE), "Contact", "Signed", "Written"}
# Capitalised words that are no part of a name: they begin sentences, or end the names of places and organisations.
OTHER_WORDS = """The An In On At Of And Or But If When While After Before For From With By To As Is Was He She They We You It This That Here There Where Why How What Who
Did Do Does Has Had Have Can Will Not No Our Your Their His Her My Its Call Ask Tell Meet See Both Sir Madam Customer Team Service Support Sales
House Company Corporation Inc Ltd University Institute College School Bank Department Ministry Court Council Committee Street Road City County State States Times Post""".split()
_UPPER = "".join(c for c in map(chr, range(0x530)) if c.isupper())
# The rest of a name after its first letter, and further names, with initials and particles between them.
_REST = rf"(?:\w+|['’][{_UPPER}]\w+)(?:['’-][{_UPPER}]\w+)*"
_BETWEEN = rf"(?:(?:[{_UPPER}]\.|de|la|del|di|da|van|von|der|den) )*"
_NEXT = rf" {_BETWEEN}[{_UPPER}]{_REST}"
_ANY = rf"(?!{'|'.join(rf'{w}\b' for w in [*OTHER_WORDS, *TITLES])})[{_UPPER}]{_REST}"
_FULL = rf"{_ANY} {_BETWEEN}{_ANY}"

NAMES = [
    rf"\b(?:{'|'.join(TITLES)})\.? {_BETWEEN}(?![a-z\d_])\w{_REST}(?:{_NEXT}){{0,2}}",
    rf"\b(?:{'|'.join(n for names in _NAMES for n in names)})(?:{_NEXT}){{1,2}}",
    rf"\b{_ANY} {_BETWEEN}(?:{'|'.join(SURNAMES)})\b",
    rf"\b(?:{BEFORE})[,:]?\s{_FULL}",
    rf"\b{_FULL} (?:{AFTER})\b",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<!\d)\d{3}-\d{3}-\d{4}(?!\d)",
    "card": r"(?<![\d.])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)",
    "name": "|".join(NAMES),
}
# Country codes have one digit (1 and 7), two or three.
COUNTRY_CODE = re.compile("1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|.{1,3}")
# Only the digits 0-9 count: others have no surrogates.
ENTITY = re.compile("|".join((f"(?P<{k}>{v})" if k == "name" else f"(?P<{k}>(?a:{v}))").replace(r"\1", r"(?P=gap)").replace("([ -]?)", "(?P<gap>[ -]?)") for k, v in PATTERNS.items()))


def _looser(pattern: str) -> str:
    """A pattern for Arrow's search, which has no look-around and no back references, that finds all that ``pattern`` finds."""
    pattern = re.sub(r"\(\?<?[!=][^()]*\)|\\b", "", pattern).replace(r"\1", "[ -]?")
    return pattern.replace(r"\w", r"[^\s]").replace(f"[{_UPPER}]", r"[^\sa-z]")


# One by one, as the search is much slower for all of them together.
_WORTH_A_LOOK = [_looser(p) for p in [*(v for k, v in PATTERNS.items() if k != "name"), *NAMES]]


def _worth_a_look(column: pa.Array) -> np.ndarray:
    """Which texts may have personal data."""
    found = np.zeros(len(column), bool)
    for pattern in _WORTH_A_LOOK:
        found |= pc.match_substring_regex(column, pattern).fill_null(False).to_numpy(zero_copy_only=False)
    return found


def _network(values: list[int], sizes: list[int], key: bytes, form: str, sign: int = 1) -> list[int]:
    """Mix lists with 0 <= values[i] < sizes[i] one-to-one (an unbalanced Feistel network); the sign -1 undoes it."""
    values = list(values)
    for turn in range(8)[::sign]:
        fixed = ",".join(str(v) for v in values[(turn + 1) % 2 :: 2])
        stream = hashlib.shake_128(hmac.digest(key, f"{form}|{turn}|{fixed}".encode(), "sha256")).digest(4 * len(values))
        for i in range(turn % 2, len(values), 2):
            values[i] = (values[i] + sign * int.from_bytes(stream[4 * i : 4 * i + 4])) % sizes[i]
    return values


def permute(values: list[int], sizes: list[int], key: bytes, form: str) -> list[int]:
    """A keyed permutation of all lists with 0 <= values[i] < sizes[i] that has one cycle, so no list stays the same."""
    total, number = math.prod(sizes), 0
    for v, n in zip(_network(values, sizes, key, form), sizes):
        number = number * n + v
    # A step that shares no factor with the number of lists visits all of them.
    step = 1 + int.from_bytes(hmac.digest(key, f"{form}|step".encode(), "sha256")) % max(1, total - 1)
    while math.gcd(step, total) != 1:
        step += 1
    number, moved = (number + step) % total, []
    for n in reversed(sizes):
        number, v = divmod(number, n)
        moved.append(v)
    return _network(moved[::-1], sizes, key, form, -1)


def _permute_text(text: str, key: bytes, kind: str) -> str:
    """Permute the letters and digits of a text, ignoring case, and give the result the case of the original."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    at = [i for i, c in enumerate(low) if c in _CLASS]
    form = kind + "".join(str(ALPHABETS.index(_CLASS[c][0])) if c in _CLASS else c for c in low)
    new = permute([_CLASS[low[i]][1] for i in at], [len(_CLASS[low[i]][0]) for i in at], key, form)
    out = list(text)
    for i, v in zip(at, new):
        c = _CLASS[low[i]][0][v]
        out[i] = c.upper() if text[i] != low[i] and len(c.upper()) == 1 else c
    return "".join(out)


def _valid_card(digits: str) -> bool:
    """The check digit of card numbers: every second digit from the right counts twice."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _checked(value: str, step: Callable[[str], str], alike: Callable[[str], bool] = lambda s: True) -> str:
    """Repeat a permutation until its result is of the same kind as ``value``; it is ``value`` itself only if no other string is."""
    new = step(value)
    while not alike(new):
        new = step(new)
    return new


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def surrogate(kind: str, value: str, key: bytes) -> str:
    """The replacement for one piece of personal data."""
    digits = re.sub(r"\D", "", value)
    if kind == "ip":
        return ".".join(map(str, permute([int(x) for x in value.split(".")], [256] * 4, key, kind)))
    if kind == "card":
        valid = _valid_card(digits)
        return _refill(value, _checked(digits, lambda d: _permute_text(d, key, kind), lambda d: _valid_card(d) == valid))
    if kind == "phone":
        country = COUNTRY_CODE.match(digits)[0] if value.startswith("+") else ""
        # The forms without a country code are North American.
        return _refill(value, country + _permute_text(digits[len(country) :], key, kind + (country or "1")))
    if kind == "email":
        name, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{_permute_text(f'{name}@{host}', key, kind)}.{top}"
    return re.sub(r"\S+", lambda w: w[0] if w[0].rstrip(".,:") in _KEPT or w[0].islower() else _new_words(w[0], key), value)


def _new_words(name: str, key: bytes) -> str:
    """Each part of a name such as Smith-Jones by itself, so that it has the same surrogate where it stands alone."""
    return re.sub(r"[^\W\d_]+", lambda m: _new_name(m[0], key), name)


def _new_name(name: str, key: bytes) -> str:
    if len(name) > 1 and name.isupper():
        return _new_name(name.capitalize(), key).upper()
    for gender, names in enumerate(_NAMES):
        if name in names:
            return names[permute([names.index(name)], [len(names)], key, f"given{gender}")[0]]
    known = {n for names in _NAMES for n in names}
    return _checked(name, lambda n: _permute_text(n, key, "name"), lambda n: n not in known)


def _mentions(names: list[str]) -> re.Pattern | None:
    """Finds the words of names, also in capitals, wherever they stand alone."""
    found = {w for name in names for w in re.findall(r"[^\W\d_]{2,}", name) if w not in _KEPT and not w.islower()}
    found |= {w.upper() for w in found}
    return re.compile(rf"(?<!\w)(?:{'|'.join(sorted(found))})(?!\w)") if found else None


def replace_entities(text: str, key: bytes) -> tuple[str, int]:
    """The text with surrogates, and how many there are."""
    found = list(ENTITY.finditer(text))
    mentions = _mentions([m[0] for m in found if m.lastgroup == "name"])
    parts, at, n = [], 0, len(found)
    for m in [*found, None]:
        between = text[at : m.start() if m else len(text)]
        if mentions:
            between, more = mentions.subn(lambda w: _new_name(w[0], key), between)
            n += more
        parts.append(between)
        if m:
            parts.append(surrogate(m.lastgroup if m.lastgroup != "gap" else "card", m[0], key))
            at = m.end()
    return "".join(parts), n


def _replace(key: bytes, text: str) -> Callable[[pa.RecordBatch], dict[str, pa.Array]]:
    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(batch.schema.get_field_index(text))
        look = _worth_a_look(column)
        found = [replace_entities(column[i].as_py(), key) for i in np.flatnonzero(look).tolist()]
        counts = np.zeros(len(column), np.int64)
        counts[look] = [n for _, n in found]
        return {text: pc.replace_with_mask(column, pa.array(look), pa.array([t for t, _ in found], column.type)), "n_replaced": pa.array(counts)}

    return run


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """All rows of ``docs`` with surrogates in their text, and ``n_replaced``. Keep ``key`` secret: it undoes the replacement."""
    return add_columns(text_column(docs, text), _replace(key, text), f"`{text}` string, n_replaced long")


def pseudonymised_documents(spark, folder: str) -> DataFrame:
    """Every document of the table ``documents`` with surrogates for personal data.

    The key comes from the setting ``loadlens.surrogate.key``; without it, surrogates can be undone by anyone who knows this code.
    """
    key = spark.conf.get("loadlens.surrogate.key", "not secret")
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), key.encode())
