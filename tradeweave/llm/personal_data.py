"""Personal data in texts: strict patterns, widened by a conditional random field.

The patterns find data in its usual written form. The field is trained on a small
table of marked-up lines and looks at the shapes of words and of their neighbours,
which adds forms that no pattern states, such as a phone number without a country
code. What a pattern has found always stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.chains import ChainModel, bucket, pad, train, viterbi
from tradeweave.llm.tables import read
from tradeweave.llm.texts import as_strings, map_texts

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of one with a digit or an @ that the field looks at.
CONTEXT_WORDS = 4
#: Words labelled at a time, and words beyond either end that are read along with
#: them, so that a datum at the end of such a piece is labelled as if it were inside.
PIECE_WORDS = 256
MARGIN_WORDS = 32

#: Lines made up for training; data stands as {kind|text}. No real person's.
MARKED_LINES = """
Call me on {phone|(415) 555-0134} after six.
My number is {phone|415-555-0188}, leave a message.
Phone {phone|020 7946 0321} or write to {email|jo.doe@example.org} today.
Tel. {phone|030 1234567} in the office.
Reach Ann at {phone|555-0147} any day.
Fax {phone|(212) 555-0119} or phone {phone|212.555.0170} for help.
Please ring {phone|0044 20 7946 0555} before noon.
Her mobile is {phone|07700 900461} and his is {phone|07700 900982} now.
Contact: {phone|+1 (202) 555-0110} or {phone|(202) 555-0175} on weekdays.
Write to {email|mary.major@example.com} about the order.
Mail {email|sales@shop.example.net} or {email|info@example.org} for a copy.
Her address is {email|k.lee+news@mail.example.com} since May.
Send it to {email|root@localhost} at once.
Ask {email|admin@intranet} for access.
The server {ip|192.0.2.17} went down at night.
Ping {ip|198.51.100.4} and {ip|203.0.113.250} from the shell.
Login from {ip|203.0.113.9} was refused twice.
Card {card|4111 1111 1111 1111} expires in May.
Paid with {card|5500-0000-0000-0004} last week.
Charge {card|4000056655665556} for the trip.
The card number {card|3782 822463 10005} was declined.
In 1998 the town had 12000 people and 3 schools.
The meeting is on 2024-03-05 at 12:30 in room 204.
Version 3.2.1 was released on 5 May 2021 with 14 fixes.
It costs $19.99 or 25.00 euros for 2 persons.
See page 117, section 4.2 and table 3-1 for more.
Order 100482 has 3 items and weighs 2.5 kg.
The key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" was revoked.
Commit 2c26b46b68ffc68ff99b453c1d304134 fixed 12 bugs.
He ran 10 km in 42:17 and came 3rd of 250.
From 1914-1918 and 1939-1945 the plant was closed.
About 60% of 1,200,000 votes were counted by 9 pm.
ISBN 978-3-16-148410-0 was printed in 2009.
The part 7700-12-884 fits models 300 and 500.
Serial 8839201745 and 5512094 were recalled in 2016.
General Public License, version 2 or 3.
Follow @newsdesk and @weather for updates.
Invoice 20240117-33 is due in 30 days.
Item 4952935900253051 of the list is out of stock.
The id 7086638319846193 has no owner.
Call {phone|(415) 555-0162}, {phone|(415) 555-0163} or {phone|(415) 555-0164} today.
Lines: {phone|(212) 555-0111} {phone|(212) 555-0112} {phone|(646) 555-0113} are open.
Offices: {phone|020 7946 0401}, {phone|020 7946 0402}, {phone|0161 496 0403} by day.
Phones {phone|555-0121}, {phone|555-0122}, {phone|555-0123} and {phone|555-0124} ring at once.
Numbers: {phone|415-555-0131}, {phone|415-555-0132}; {phone|212.555.0133}, {phone|212.555.0134} for help.
Tel. {phone|030 1234568}, {phone|030 1234569} in the office.
Dial {phone|415 555 0151}, {phone|415 555 0152} or {phone|212 555 0153} {phone|212 555 0154} {phone|212 555 0155} for help.
Mobiles {phone|07700 900461}, {phone|07700 900462}, {phone|07700 900463} are on call.
Ring {phone|+1 (202) 555-0141}, {phone|+1 (202) 555-0142} or {phone|0044 20 7946 0556}, {phone|0044 20 7946 0557} now.
Cards {card|4111 1111 1111 1111}, {card|5500 0000 0000 0004}, {card|3782 822463 10005} were stolen.
Hosts {ip|192.0.2.18}, {ip|192.0.2.19} {ip|198.51.100.5} and users {email|root@localhost}, {email|admin@intranet} are known.
The years 1998, 1999, 2000, 2001 and pages 12, 14, 117, 230 are listed.
""".strip().splitlines()

_SIGNS = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_WORD = re.compile(r"\S+")
_OUTSIDE = "\"'`.,;:!?*#$%&|<>=[]{}«»“”„"
Span = tuple[int, int, str]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Check digit test of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, found from each @ outwards so that long texts take linear time."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at)
        if domain and start < at:
            last = domain.end()
            yield start, last, "email"
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of data in its usual written form, in order."""
    found = list(emails(text))
    if _SIGNS.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14 and 14 <= len(number := digits(m[0])) <= 19 and luhn(number):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def words_of(text: str) -> list[tuple[int, int]]:
    """Words between white space, without punctuation around them."""
    out = []
    for m in _WORD.finditer(text):
        word = m[0]
        start = m.start() + len(word) - len(word.lstrip(_OUTSIDE))
        end = m.end() - len(word) + len(word.rstrip(_OUTSIDE))
        if start < end:
            out.append((start, end))
    return out


def shape(word: str) -> str:
    """Digits as 0, letters as a; runs of letters and very long runs are shortened."""
    return re.sub("0{9,}", "0+", re.sub("a+", "a", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "0", word[:80]))))


def features(text: str, places: list[tuple[int, int]]) -> np.ndarray:
    """Weight buckets of each word: its shape, its neighbours', the cue and the punctuation before it."""
    words = [text[a:b] for a, b in places]
    shapes = ["<", *map(shape, words), ">"]
    rows = []
    for i, word in enumerate(words):
        before, own, after = shapes[i : i + 3]
        signs = ("@" in word) + 2 * any(c.isdigit() for c in word)
        names = ("*", f"s{own}", f"k{signs}", f"n{min(20, len(digits(word)))}", f"b{before}|{own}", f"a{own}|{after}", f"c{words[i - 1].lower() if i else ''}|{signs}", f"p{i > 0 and places[i][0] - places[i - 1][1] > 1}|{signs}")
        rows.append([bucket(n) for n in names])
    return np.array(rows)


def learn(lines: list[str] = MARKED_LINES) -> ChainModel:
    """Train on marked-up lines.

    Label 0 is no data. Each of ``KINDS`` has two labels, an odd one for the first
    word of a datum and the even one after it for the others, so that neighbouring
    data of one kind stay apart.
    """
    chains, labels = [], []
    for line in lines:
        text, marks, at = "", [], 0
        for m in re.finditer(r"\{(\w+)\|([^}]*)\}", line):
            text += line[at : m.start()]
            marks.append((len(text), len(text) + len(m[2]), 2 * KINDS.index(m[1]) + 1))
            text, at = text + m[2], m.end()
        text += line[at:]
        places = words_of(text)
        chains.append(features(text, places))
        labels.append(np.array([next((k + (a > s) for s, e, k in marks if a < e and b > s), 0) for a, b in places]))
    return train(chains, labels, 2 * len(KINDS) + 1, rounds=150)


def stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Words around those with a digit or an @; no other word can hold such data."""
    places = words_of(text)
    near = np.zeros(len(places) + 1, dtype=np.int64)
    signs = np.array([bool(_SIGNS.search(text, a, b)) for a, b in places], dtype=bool)
    at = np.flatnonzero(signs)
    np.add.at(near, np.maximum(at - CONTEXT_WORDS, 0), 1)
    np.add.at(near, np.minimum(at + CONTEXT_WORDS + 1, len(places)), -1)
    edge = np.diff(np.concatenate(([0], np.cumsum(near[:-1]) > 0, [0])).astype(np.int8))
    for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        yield places[a:b]


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged span has what every datum of its kind has."""
    n = len(digits(text))
    return {"email": "@" in text.strip("@"), "ip": n >= 4 and text.count(".") == 3, "card": 14 <= n <= 19 and luhn(digits(text)), "phone": 7 <= n <= 15}[kind]


def tagged_spans(texts: list[str], model: ChainModel) -> list[list[Span]]:
    """Spans that the field tags in each text."""
    found: list[list[Span]] = [[] for _ in texts]
    whole = [(i, places, np.zeros(len(places), dtype=np.int8)) for i, t in enumerate(texts) if _SIGNS.search(t) for places in stretches(t)]
    pieces = [(*stretch, at) for stretch in whole for at in range(0, len(stretch[1]), PIECE_WORDS)]
    for first in range(0, len(pieces), 800):
        part = pieces[first : first + 800]
        coded, real = pad([features(texts[i], places[max(0, at - MARGIN_WORDS) : at + PIECE_WORDS + MARGIN_WORDS]) for i, places, _, at in part])
        for (_, _, labels, at), tagged in zip(part, viterbi(model.emissions(coded), real, model.moves)):
            own = labels[at : at + PIECE_WORDS]
            own[:] = tagged[min(at, MARGIN_WORDS) :][: len(own)]
    for i, places, labels in whole:
        kinds = (labels + 1) // 2
        starts = np.flatnonzero((labels % 2 == 1) | (np.diff(kinds, prepend=0) != 0))
        for start, stop in zip(starts, [*starts[1:], len(places)]):
            if kinds[start]:
                a, b, kind = places[start][0], places[stop - 1][1], KINDS[kinds[start] - 1]
                if plausible(kind, texts[i][a:b]):
                    found[i].append((a, b, kind))
    return found


def find(texts: list[str], model: ChainModel) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans of each text, and all spans: those plus tagged ones beside them."""
    base = [pattern_spans(t) for t in texts]
    every = []
    for own, more in zip(base, tagged_spans(texts, model)):
        added = [s for s in more if not any(s[0] < b and a < s[1] for a, b, _ in own)]
        every.append(sorted([*own, *added], key=lambda s: (s[0], KINDS.index(s[2]))))
    return base, every


def listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def find_personal_data(rows: DataFrame, text: str, model: ChainModel, keep: list[str] | None = None, mask: bool = False) -> DataFrame:
    """Struct ``row`` and struct ``found`` (base, spans, masked) for each text.

    Both list ``kind:start:end`` by start, comma-joined, in code points with the end
    exclusive. ``base`` has what patterns find, ``spans`` everything. ``masked`` is
    the text with every span replaced by its kind if ``mask`` asks for it, else
    null. A null text holds nothing.
    """

    def work(column: pa.Array) -> list[list[str]]:
        texts = as_strings(column)
        base, every = find(texts, model)
        hidden = [masked(t, s) if mask else None for t, s in zip(texts, every)]
        return [list(map(listed, base)), list(map(listed, every)), hidden]

    return map_texts(rows, text, work, "base string, spans string, masked string", keep)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    found = find_personal_data(read(spark, tables_dir, "documents"), "text", learn(), ["doc_id"])
    counts = [F.regexp_count("found.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("row.doc_id", *counts, F.sha2(F.col("found.base").cast("binary"), 256).alias("base_sha256"), "found.spans")
