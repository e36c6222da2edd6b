import hashlib
import random
import re
import time

import pytest

from loanframe.llm.secret_scan import find_secrets, fit_markov_ratio, identifier_samples, log_ratio, redact_secrets

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    """The pattern spans of a text by plain regular expressions."""
    out = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(out))


@pytest.fixture(scope="module")
def ratios(spark):
    return fit_markov_ratio(identifier_samples(spark))


# All credentials in this file are made up for the tests.
PIECES = [
    "token=", "Password: ", "api_key", '"', "'", " ", "=", ":", "abcdefabcdef0123", "AKIA", "ABCDEFGH123456", "SHORT", "secret", "é", "😀", "\n",
    "0123456789abcdef0", "value_of_things", "passwd='", ".", "the end",
]


def test_pattern_spans_equal_plain_regular_expressions(spark, ratios):
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 30))) for _ in range(400)] + [None, "", "x" * 300_000 + " token=abcdefghijklmnop"]
    df = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, secrets string")
    for r in find_secrets(df, ratios).collect():
        want = base_spans(texts[r.doc_id] or "")
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (texts[r.doc_id], want, r.spans)
        assert set(want.split(",")) - {""} <= set(r.spans.split(","))
        assert r.n_assign == want.count("assign:")
    assert find_secrets(df.limit(0), ratios).count() == 0


def test_markov_models_tell_held_out_strings_apart(spark, ratios):
    held_out = identifier_samples(spark, 24_000).subtract(identifier_samples(spark, 20_000))
    scored = held_out.select("is_random", (log_ratio(held_out.text, ratios) > 0).alias("said")).groupBy("is_random", "said").count().collect()
    right = sum(r["count"] for r in scored if r.is_random == r.said)
    assert right / sum(r["count"] for r in scored) > 0.98


def test_random_strings_are_added_and_redacted(spark, ratios):
    # A made-up key that no pattern covers, beside an ordinary long name.
    key = "Zq8Xv2LrT0pWs7YhNk4BfGd9"
    df = spark.createDataFrame([(1, f"é {key} user_account_total_2024 token=abcdefghijkl."), (2, None), (3, "plain")], "doc_id long, text string")
    rows = {r.doc_id: r for r in find_secrets(df, ratios).collect()}
    assert rows[1].spans == "random:2:26,assign:51:70"
    texts = {r.doc_id: r.text for r in redact_secrets(df, ratios).collect()}
    assert texts == {1: "é [SECRET] user_account_total_2024 [SECRET]", 2: None, 3: "plain"}


def test_time_grows_with_the_matches_not_their_square(spark):
    # Made-up digests, many in one text.
    text = lambda n: " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(n))
    took = []
    for n in (500, 3_000, 12_000):
        df = spark.createDataFrame([(1, text(n))], "doc_id long, text string")
        began = time.perf_counter()
        row = find_secrets(df, [0.0] * 128 * 128).first()
        took.append(time.perf_counter() - began)
        assert row.n_hex == n and row.spans.endswith(f"hex:{33 * (n - 1)}:{33 * n - 1}")
    assert took[2] < 8 * took[1]
