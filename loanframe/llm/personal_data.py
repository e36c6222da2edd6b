"""Personal data in whole texts: fixed patterns, and a character tagger for other spellings.

Patterns find well-formed e-mail and IP addresses, card numbers and phone numbers. A tagger
trained on labelled spans finds what they miss, such as ``jo (at) host (dot) org`` or a
phone number without country code. All of its kinds contain a digit or an at sign, so it
reads the stretches around those. Long stretches are read in overlapping windows, whose
scores are averaged before one path is decoded through the whole stretch. What it proposes
is kept if it passes the kind's own test and overlaps no pattern match.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.llm.tagger import Tagger, codes
from loanframe.llm.text_rows import documents, hashed_sample, map_texts

KINDS = ("email", "ip", "card", "phone")
# Documents whose text surrounds the labelled spans in training, and the number of training windows.
SAMPLE_ROWS, TRAINING_WINDOWS = 1_500, 5_000
WINDOW, STRIDE, MARGIN = 96, 64, 24
# Most characters of one document that go to the driver as surroundings.
PIECE = 20_000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A number is matched from its first digit on: a start inside a run of digits could only match the same tail.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_AT = re.compile(r"[(\[] ?at ?[)\]]", re.I)


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append((start, end := found.end()))
        at = text.find("@", at + 1)
    return out


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all well-formed personal data, in order."""
    out = [(s, 0, e) for s, e in _emails(text)]
    if _TRIGGER.search(text):
        out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                out.append((m.start(), 2, m.end()))
        out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def _plausible(kind: int, value: str) -> bool:
    """The test that a proposed span must pass to be reported as its kind."""
    digits = "".join(c for c in value if "0" <= c <= "9")
    if kind == 0:
        return bool(re.fullmatch(r"[\w.%+-]+\s?(?:@|[(\[] ?at ?[)\]])\s?[\w-]+(?:\s?(?:\.|[(\[] ?dot ?[)\]])\s?[\w-]+)+", value, re.I | re.A))
    if kind == 1:
        parts = re.findall("[0-9]+", value)
        return len(parts) == 4 and all(len(p) < 4 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return len(digits) == 10 and len(re.findall("[0-9]+", value)) >= 3


def _example(rnd: random.Random) -> tuple[str, int | None]:
    """A made-up value with its kind, in a regular or an unusual spelling; or a harmless number (None)."""
    digits = lambda n: "".join(rnd.choice("0123456789") for _ in range(n))
    letters = lambda a, b: "".join(rnd.choice("abcdefghijklmnoprstuvw") for _ in range(rnd.randint(a, b)))
    kind = rnd.choice([0, 1, 2, 3, None, None])
    if kind == 0:
        at, dot = rnd.choice([("@", "."), (" (at) ", "."), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" @ ", ".")])
        return letters(2, 8) + rnd.choice(["", "." + digits(2), "_" + letters(2, 5)]) + at + letters(3, 8) + dot + rnd.choice(["com", "org", "net", "example" + dot + "com"]), 0
    if kind == 1:
        return rnd.choice([".", ".", "[.]", " . "]).join(str(rnd.randrange(256)) for _ in range(4)), 1
    if kind == 2:
        number = digits(15)
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return rnd.choice(["", " ", "-", ".", "_"]).join(number[i : i + 4] for i in range(0, 16, 4)), 2
    if kind == 3:
        a, b, c = digits(3), digits(3), digits(4)
        return rnd.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}"]), 3
    return rnd.choice([
        digits(rnd.randint(1, 9)), f"20{digits(2)}-0{rnd.randint(1, 9)}-{rnd.randint(10, 28)}", f"{rnd.randint(1, 20)}.{rnd.randint(0, 20)}", f"{digits(2)}:{digits(2)}",
        "%0*x" % (rnd.randint(16, 40), rnd.getrandbits(100)), f"{digits(2)},{digits(3)}.{digits(2)}", "@" + letters(3, 9), letters(2, 5).upper() + digits(6), f"v{rnd.randint(1, 9)}.{rnd.randint(0, 9)}.{rnd.randint(0, 9)}",
    ]), None


def training_windows(contexts: list[str], n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of n windows: made-up values, labelled, inside pieces of real text."""
    rnd = random.Random(seed)
    c, y = np.full((n, WINDOW), 96), np.zeros((n, WINDOW), np.int64)
    for i in range(n):
        text = rnd.choice(contexts) if contexts else ""
        at = rnd.randrange(max(1, len(text) - WINDOW))
        text, tags = _TRIGGER.sub("", text[at : at + rnd.randint(0, 50)]), []
        tags = [0] * len(text)
        for _ in range(rnd.randint(1, 2)):
            value, kind = _example(rnd)
            gap = rnd.choice([" ", " ", ": ", ", ", "\n"])
            after = rnd.choice([" ", " ", ". ", ", ", ")", "\n"]) + (text[:20] if text else "")
            text += gap + value + after
            tags += [0] * len(gap) + ([0] * len(value) if kind is None else [2 * kind + 1] + [2 * kind + 2] * (len(value) - 1)) + [0] * len(after)
        cut = codes(text)[:WINDOW]
        c[i, : len(cut)], y[i, : len(cut)] = cut, tags[:WINDOW]
    return c, y


def fit_tagger(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS, windows: int = TRAINING_WINDOWS, passes: int = 3) -> Tagger:
    """Train on labelled spans set into the text of at most about ``rows`` documents, chosen by a hash of their id."""
    start = 1 + F.pmod(F.xxhash64(id_col, F.lit(1)), F.greatest(F.length(text_col) - PIECE, F.lit(0)) + 1).cast("int")
    # Surroundings only: a piece from anywhere in the text.
    pieces = hashed_sample(df, id_col, rows).where(F.length(text_col) > 0).select(F.substring(text_col, start, F.lit(PIECE)).alias("piece"))
    contexts = sorted(r.piece for r in pieces.collect())
    tags = 2 * len(KINDS) + 1
    allowed = np.array([[b == 0 or b % 2 == 1 or a in (b, b - 1) for b in range(tags)] for a in range(tags)])
    return Tagger(allowed).fit(*training_windows(contexts, windows), passes=passes)


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of a text within reach of a digit or an at sign."""
    hits = [m.start() for m in _TRIGGER.finditer(text)]
    if spelled := [m.start() for m in _AT.finditer(text)]:
        hits = sorted(hits + spelled)
    out: list[list[int]] = []
    for at in hits:
        if out and at - MARGIN <= out[-1][1]:
            out[-1][1] = min(len(text), at + MARGIN)
        else:
            out.append([max(0, at - MARGIN), min(len(text), at + MARGIN)])
    return [(a, b) for a, b in out]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans proposed by the tagger in each text."""
    stretches = [(i, a, b) for i, text in enumerate(texts) for a, b in _stretches(text)]
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for at in range(0, len(stretches), 512):
        part = stretches[at : at + 512]
        places = [(k, s) for k, (_, a, b) in enumerate(part) for s in range(0, max(1, b - a - WINDOW + STRIDE), STRIDE)]
        read = [codes(texts[i][a:b]) for i, a, b in part]
        sums = [np.zeros((len(r), len(tagger.p["bias"])), np.float32) for r in read]
        for first in range(0, len(places), 2048):
            some = places[first : first + 2048]
            c = np.full((len(some), WINDOW), 96)
            for row, (k, s) in enumerate(some):
                piece = read[k][s : s + WINDOW]
                c[row, : len(piece)] = piece
            for (k, s), scores in zip(some, tagger.scores(c)):
                sums[k][s : s + WINDOW] += scores[: len(read[k]) - s]
        for (i, a, _), total in zip(part, sums):
            shared = np.ones(len(total), np.float32)
            for s in range(STRIDE, max(1, len(total) - WINDOW + STRIDE), STRIDE):
                shared[s : s + WINDOW - STRIDE] = 2
            tags = tagger.best_path(total / shared[:, None])
            for s in np.flatnonzero(tags % 2):
                e = s + 1
                while e < len(tags) and tags[e] == tags[s] + 1:
                    e += 1
                out[i].append((a + int(s), int(tags[s]) // 2, a + int(e)))
    return out


def all_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list, list]]:
    """(pattern spans, all spans) of each text."""
    base = [pattern_spans(t) for t in texts]
    found = tagged_spans(tagger, texts) if tagger else [[] for _ in texts]
    out = []
    for text, own, more in zip(texts, base, found):
        starts, reach = [s for s, _, _ in own], [0, *accumulate((e for _, _, e in own), max)]
        # A pattern match overlaps if one of those that begin before the new span's end reaches past its start.
        new = [x for x in more if _plausible(x[1], text[x[0] : x[2]]) and reach[bisect_left(starts, x[2])] <= x[0]]
        out.append((own, sorted(own + new)))
    return out


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_personal_data(df: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, count per kind and digest of the pattern spans, all spans) for every row.

    Spans read ``kind:start:end`` in code points, end exclusive, joined by commas. A null or
    empty text has none; repeated rows are read each on its own; other columns are ignored;
    an empty table gives no rows. Without a tagger only the patterns apply.
    """
    shared = df.sparkSession.sparkContext.broadcast(tagger)
    fields = {f"n_{k}": "long" for k in KINDS} | {"base_sha256": "string", "spans": "string"}

    def make():
        def find(texts):
            found = all_spans(shared.value, texts)
            counts = [[sum(s[1] == k for s in base) for base, _ in found] for k in range(len(KINDS))]
            return [*counts, [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], [_listed(every) for _, every in found]]

        return find

    return map_texts(df, [id_col], text_col, fields, make)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = documents(spark, data_dir)
    return find_personal_data(docs, fit_tagger(docs))
