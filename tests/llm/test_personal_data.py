import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanframe.llm.personal_data import KINDS, _stretches, all_spans, find_personal_data, fit_tagger, passes_luhn, pattern_spans, training_windows
from loanframe.llm.tagger import Tagger
from loanframe.llm.text_rows import documents, hashed_sample

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def spans_by_plain_patterns(text):
    out = []
    for k, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, k == 1 and all(int(p) <= 255 for p in m[0].split(".")), 12 <= len(digits) <= 19 and passes_luhn(digits), 9 <= len(digits) <= 15][k]
            out += [(m.start(), k, m.end())] if good else []
    return sorted(out)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")))


def test_patterns_equal_plain_regular_expressions():
    rnd = random.Random(8)
    # Made-up fragments that form valid and broken addresses and numbers.
    bits = ["a", "jo.x", "@", "@", ".", "com", "-", "_", " ", "+", "+4", "1", "12.", "255", "256", "4111111111111111", "4111 1111 ", "(0)", "é", "0000", "\n"]
    for _ in range(6000):
        text = "".join(rnd.choice(bits) for _ in range(rnd.randint(1, 14)))
        assert pattern_spans(text) == spans_by_plain_patterns(text), repr(text)


def test_gradients_match_differences():
    tagger = Tagger(np.array([[1, 1, 0], [1, 1, 1], [1, 1, 1]]), seed=1)
    tagger.p = {k: v.astype(float) for k, v in tagger.p.items()}
    rnd = np.random.default_rng(0)
    c, y = rnd.integers(0, 97, (6, 2)), np.array([[0, 1], [1, 2], [2, 0], [0, 0], [1, 1], [2, 1]])

    def loss():
        scores, move = tagger.scores(c.T).astype(float), tagger.p["move"] + tagger.forbidden
        total = 0.0
        for row, tags in zip(scores, y.T):
            path = row[0] + tagger.forbidden[0]
            for t in range(1, 6):
                path = np.log(np.exp(path[:, None] + move).sum(0)) + row[t]
            own = row[np.arange(6), tags].sum() + tagger.forbidden[0, tags[0]] + move[tags[:-1], tags[1:]].sum()
            total += np.log(np.exp(path).sum()) - own
        return total / 2

    g = tagger._gradients(c, y)
    for name, at in (("fh", (3, 20)), ("bh", (5, 50)), ("out", (20, 1)), ("bias", (2,)), ("move", (1, 2)), ("fx", (c[2, 0], 8)), ("bx", (c[2, 0], 60))):
        keep = tagger.p[name][at]
        tagger.p[name][at] = keep + 1e-2
        up = loss()
        tagger.p[name][at] = keep - 1e-2
        down = loss()
        tagger.p[name][at] = keep
        assert g[name][at] == pytest.approx((up - down) / 2e-2, abs=2e-3), name


def test_tagger_on_held_out_spans(tagger):
    c, y = training_windows(["some words of plain text that come before and after a value " * 5], 400, seed=99)
    found = np.stack([tagger.best_path(s) for s in tagger.scores(c)])
    assert (found == y)[y > 0].mean() > 0.93
    assert (found == y)[y == 0].mean() > 0.97


def test_unusual_spellings_and_odd_rows(spark, tagger):
    # All addresses and numbers are made up.
    text = "write to jo.lee (at) mailhost (dot) org or call (212) 555-0143 today, version 2.0 of 2024-05-17"
    own, every = all_spans(tagger, [text])[0]
    assert own == [] and [(KINDS[k], text[s:e]) for s, k, e in every] == [("email", "jo.lee (at) mailhost (dot) org"), ("phone", "(212) 555-0143")]
    rows = [(1, None), (1, None), (2, ""), (None, "a@b.co"), (3, "7" * 100_000 + " word" * 50_000 + " 1.2.3.4")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    got = sorted((r.doc_id or 0, r.n_email, r.n_ip, r.spans) for r in find_personal_data(df, tagger).collect())
    assert got == [(0, 1, 0, "email:0:6"), (1, 0, 0, ""), (1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 1, "ip:350001:350008")]
    assert find_personal_data(df.limit(0), None).count() == 0


def test_spelled_out_addresses_are_read():
    # A made-up address.
    text = "Write to jo ( at ) host (dot) org soon, " + "more words " * 30
    assert any(a <= text.index("( at )") < b for a, b in _stretches(text))


def test_samples_leave_out_rows_without_id(spark):
    df = spark.range(4000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id"))
    chosen = hashed_sample(df, "doc_id", 100)
    assert 50 < chosen.count() < 200 and chosen.where("doc_id IS NULL").count() == 0
