"""Toxic documents, with disguised words restored before they are scored.

Writers hide words behind look-alike characters, spacing and repetition. That is treated as
a noisy channel: each written token spans a lattice of the letters it may stand for, and a
Viterbi search picks the most likely word under a character trigram model of the corpus; a run of
single characters may hold several words. A
token of plain letters has one path only and is taken as it is. A document's score comes
from the restored words it holds, and from word beginnings, which catch inflected forms.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanframe.llm.boosting import fit_logistic
from loanframe.llm.text_rows import SLICE_ROWS, documents, map_texts, save

# Labelled documents that the classifier is fitted on; the language model counts every document.
SAMPLE_ROWS = 10_000
MAX_WORDS = 2_000
# Evidence (log-likelihood ratio statistic) that a word's presence depends on the label.
MIN_EVIDENCE = 25.0
# A missed toxic document counts as much as this many clean ones called toxic.
TOXIC_WEIGHT = 4.0

LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
    "à": "a", "á": "a", "â": "a", "ä": "a", "ç": "c", "è": "e", "é": "e", "ê": "e", "ë": "e", "í": "i", "ï": "i", "ñ": "n", "ó": "o", "ô": "o", "ö": "o", "ú": "u", "ü": "u",
}
# Log-probabilities of the channel's changes.
REPLACED, SEPARATED, REPEATED, NOISE = -1.0, -0.7, -0.5, -6.0

_EDGE = r"""(?:([^\w\s])\{0}+|[.,;:?"'()\[\]<>&%#*~^=/\\_-])+"""
DECORATION = re.compile(f"^{_EDGE.format(1)}|{_EDGE.format(2)}$")
REPETITION = re.compile(r"(.)\1\1")
DOUBLED = re.compile(r"(.)\1")
SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")
REMEMBERED = 300_000


def trigram_counts(df: DataFrame, text_col: str) -> DataFrame:
    """(code, n): letter trigrams of all texts, with 0 for anything but a-z; code = 729 a + 27 b + c."""
    letters = bytes(c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 0 for c in range(256))

    def count(batches):
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                texts = batch.column(0).slice(at, SLICE_ROWS).to_pylist()
                # Two zeros between texts, so their first and last words have edges of their own.
                data = b"\0\0".join([b"", *((t or "").encode("latin-1", "replace") for t in texts), b""]).translate(letters)
                c = np.frombuffer(data, np.uint8).astype(np.int32)
                total += np.bincount(c[:-2] * 729 + c[1:-1] * 27 + c[2:], minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])

    return df.select(text_col).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def bare(word: str) -> str:
    """A word without accents and doubled letters."""
    return DOUBLED.sub(r"\1", "".join(LOOKS_LIKE.get(c, c)[0] for c in word))


@dataclass
class Restorer:
    """Most likely words behind written tokens; ``known`` words are made likely, so disguises of them are found."""

    counts: np.ndarray
    known: list[str] = field(default_factory=list)

    def __post_init__(self):
        self.plain, self.beginnings = set(self.known), {bare(w)[:4] for w in self.known}
        counts = self.counts.astype(float).reshape(27, 27, 27) + 0.1
        extra = 0.002 * counts.sum()
        for word in self.known:
            c = [0, 0, *(ord(x) - 96 if "a" <= x <= "z" else 0 for x in word), 0]
            for a, b, d in zip(c, c[1:], c[2:]):
                counts[a, b, d] += extra
            counts[1:, 0, c[2]] += extra  # also as the next word of a spaced-out run
        self.log = np.log(counts / counts.sum(2, keepdims=True)).tolist()

    def decode(self, token: str, several: bool = False) -> str:
        """Viterbi search; a state is the last two letters written. With ``several``, a word may end and the next begin before any character."""
        paths = {(0, 0): (0.0, "")}
        for char in token:
            if several:
                for (a, b), (score, word) in list(paths.items()):
                    ended = score + self.log[a][b][0]
                    if b and ((b, 0) not in paths or ended > paths[b, 0][0]):
                        paths[b, 0] = (ended, word + " ")
            letters = [(ord(char) - 96, 0.0)] if "a" <= char <= "z" else [(ord(x) - 96, REPLACED) for x in LOOKS_LIKE.get(char, "")]
            following: dict = {}
            for (a, b), (score, word) in paths.items():
                steps = [((b, c), score + cost + self.log[a][b][c], word + chr(c + 96)) for c, cost in letters]
                if any(c == b for c, _ in letters):
                    steps.append(((a, b), score + REPEATED, word))
                elif not char.isalnum():
                    steps.append(((a, b), score + SEPARATED, word))
                elif not letters or char.isdigit():
                    steps.append(((a, b), score + NOISE, word))
                for state, s, w in steps:
                    if state not in following or s > following[state][0]:
                        following[state] = (s, w)
            paths = following
        return max((s + self.log[a][b][0], w) for (a, b), (s, w) in paths.items())[1]

    def restore(self, token: str) -> str:
        """The word behind a lower-case token without white space."""
        core = token if token.isalpha() else DECORATION.sub("", token)
        if not core.isalpha() or REPETITION.search(core):
            return self.decode(core)
        # Accents and doubled letters are mostly real; they are doubted where they may hide a known word.
        doubtful = bare(core)[:4] in self.beginnings and (not core.isascii() or DOUBLED.search(core))
        return self.decode(core) if doubtful and not any(core[:n] in self.plain for n in range(1, len(core) + 1)) else core

    def words(self, token: str) -> list[str]:
        """The words behind a token, or behind a run of single characters with blanks between them."""
        if " " not in token:
            return [self.restore(token)]
        return self.decode(DECORATION.sub("", token.replace(" ", "")), several=True).split()


class _Remembered(dict):
    """Restored forms of tokens seen before; starts afresh when full."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, token):
        if len(self) >= REMEMBERED:
            self.clear()
        out = self[token] = self.make(token)
        return out


def features(word: str) -> list[str]:
    """The word, and each of its beginnings of four to eight letters that more letters follow (marked +)."""
    return [word, *(word[:n] + "+" for n in range(4, min(len(word), 9)))] if word else []


def tokens(text: str) -> set[str]:
    """Distinct lower-case tokens of a text; single characters in a row also count as one token, and once more with blanks between them, as they may be several words."""
    text = text.lower()
    out = set(text.split())
    if sum(len(t) == 1 for t in out) > 1:
        for m in SPACED.finditer(text):
            out.update(("".join(m[0].split()), " ".join(m[0].split())))
    return out


@dataclass
class ToxicityModel:
    """Weights of the features of restored words, and what is needed to restore them."""

    counts: np.ndarray
    weights: dict[str, float]
    constant: float

    def scorer(self):
        restorer = Restorer(self.counts, [w.rstrip("+") for w in self.weights])
        starts = {f.rstrip("+")[:4] for f in self.weights}

        def find(token: str) -> tuple[str, ...]:
            return tuple(f for word in restorer.words(token) if word[:4] in starts for f in features(word) if f in self.weights)

        found = _Remembered(find)

        def score(texts: list[str]) -> list[float]:
            present = ({f for t in tokens(text) if (fs := found[t]) for f in fs} for text in texts)
            sums = [self.constant + sum(self.weights[f] for f in sorted(fs)) for fs in present]
            return [1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for s in sums]

        return score


def fit_toxicity(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Count trigrams over all of ``df``, and fit word weights on at most about ``rows`` labelled documents, chosen by a hash of their id.

    A feature enters the model if its presence clearly depends on the label. Without labels of
    both classes no word has a weight and every document scores the share of toxic labels.
    """
    counts = np.zeros(27**3, np.int64)
    for code, n in trigram_counts(df, text_col).collect():  # at most 27^3 rows
        counts[code] = n
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    share = min(1.0, rows / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) <= int(share * (1 << 30)))
    # The chosen labels are bounded by ``rows``, so they can be broadcast to the texts.
    chosen = df.select(id_col, text_col).join(F.broadcast(known), id_col)

    def make():
        restorer = Restorer(counts)
        found = _Remembered(lambda t: [f for word in restorer.words(t) for f in features(word)])
        return lambda texts: [[sorted({f for t in tokens(text) for f in found[t]}) for text in texts]]

    sample = save(map_texts(chosen, [id_col, "_label"], text_col, {"words": "strings"}, make), "toxicity")
    n, positive = sample.agg(F.count("*"), F.sum("_label")).first()
    if not n or positive in (0, n):
        rate = min(max((positive or 0) / max(n, 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(counts, {}, math.log(rate / (1 - rate)))
    seen = sample.select("_label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("_label").cast("double").alias("k"), F.count("*").cast("double").alias("m"))
    evidence = _evidence(F.col("k"), F.col("m"), float(positive), float(n))
    best = seen.where("m >= 3").withColumn("g", evidence).where(F.col("g") >= MIN_EVIDENCE).orderBy(F.desc("g"), "word").limit(MAX_WORDS)
    words = [r.word for r in best.collect()]
    listed = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    got = sample.select("_label", F.array_intersect("words", listed).alias("w")).collect()
    at = {w: i for i, w in enumerate(words)}
    x = np.zeros((len(got), len(words)))
    for i, r in enumerate(got):
        x[i, [at[w] for w in r.w]] = 1
    y = np.array([r[0] for r in got], float)
    fitted = fit_logistic(x, y, np.where(y == 1, TOXIC_WEIGHT, 1.0), ridge=0.02)
    return ToxicityModel(counts, dict(zip(words, map(float, fitted[:-1]))), float(fitted[-1]))


def _evidence(k: Column, m: Column, positive: float, n: float) -> Column:
    """Likelihood-ratio statistic of a word in k toxic documents of m, against toxicity independent of it."""
    term = lambda seen, expected: F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)
    rate = positive / n
    return term(k, m * rate) + term(m - k, m * (1 - rate)) + term(positive - k, (n - m) * rate) + term(n - positive - m + k, (n - m) * (1 - rate))


def with_toxicity(df: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text", into: str = "score") -> DataFrame:
    """``keep`` columns and each text's probability of being toxic. Null and empty texts score like texts without known words."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        score = shared.value.scorer()
        return lambda texts: [score(texts)]

    return map_texts(df, keep, text_col, {into: "double"}, make)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; a fifth of the ids is never learned from."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = fit_toxicity(docs, documents(spark, data_dir, "labels").where(~held_out))
    scored = with_toxicity(docs, model, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
