import os

import numpy as np
import pytest

from loanframe.llm.text_rows import documents
from loanframe.llm.toxicity import Restorer, document_toxicity, fit_toxicity, tokens, trigram_counts, with_toxicity


@pytest.fixture(scope="module")
def model(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return fit_toxicity(documents(spark, folder), documents(spark, folder, "labels").where("doc_id % 5 != 0"))


def test_trigrams_cover_all_texts(spark):
    df = spark.createDataFrame([("Ab, a",), (None,), ("",), ("é",), ("x" * 200_000,)], "text string")
    got = {r.code: r.n for r in trigram_counts(df, "text").collect()}
    assert got[24 * 729 + 24 * 27 + 24] == 199_998
    assert got[1] == 2  # an "a" after two blanks: the first word, and the one after the comma


def test_disguised_words_are_restored():
    restorer = Restorer(np.ones(27**3), ["rascal", "villain"])  # stand-ins for the words of a fitted model
    for written in ("r4sc4l", "ra$cal", "r.a.s.c.a.l", "raaaascal", "r-a-s-c-a-l!", "v1ll@in", "v!lla1n???", "***villain***"):
        assert restorer.restore(written) in ("rascal", "villain"), written
    assert restorer.restore("plain,") == "plain"
    assert restorer.restore("...") == ""
    assert "rascal." in tokens("you r a s c a l .")


def test_spaced_out_words_after_short_words(spark, model):
    restorer = Restorer(np.ones(27**3), ["rascal", "villain"])
    for first in "aiyo":
        assert restorer.words(f"{first} r a s c a l") == [first, "rascal"]
    assert restorer.words("r a s c a l v 1 l l a i n !") == ["rascal", "villain"]
    word = max((w for w in model.weights if w.isascii() and w.isalpha()), key=model.weights.get)
    texts = [f"you are {first} {' '.join(word)} my friend" for first in ("a", "i", "y", "o", "so")]  # made up for this test
    df = spark.createDataFrame(list(enumerate([*texts, "you are a b c my friend"])), "doc_id long, text string")
    got = {r.doc_id: r.score for r in with_toxicity(df, model, ["doc_id"]).collect()}
    assert min(got[i] for i in range(5)) > 0.5 > got[5]


def test_held_out_toxicity(spark, model):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = with_toxicity(documents(spark, folder), model, ["doc_id"]).join(documents(spark, folder, "labels").where("doc_id % 5 = 0"), "doc_id").toPandas()
    said = got.score >= 0.5
    assert said[got.toxic == 1].mean() > 0.93
    assert said[got.toxic == 0].mean() < 0.01


def test_toxicity_of_odd_rows(spark, model):
    word = max((w for w in model.weights if w.isascii() and w.isalpha()), key=model.weights.get)
    disguised = word.replace("o", "0").replace("i", "1").replace("a", "4")
    rows = [(1, None), (1, None), (None, ""), (2, "calm words " * 30_000 + f" {disguised} {disguised} {word}"), (3, "calm words")]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    got = sorted((r.doc_id or 0, r.score) for r in with_toxicity(df, model, ["doc_id"]).collect())
    assert len(got) == 5 and got[3][1] > 0.5 > got[4][1] and got[0][1] == got[1][1] == got[4][1]
    assert fit_toxicity(df.drop("score"), documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "labels").limit(0)).weights == {}
    assert with_toxicity(df.limit(0), model, ["doc_id"]).count() == 0
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert document_toxicity(spark, odd).count() == documents(spark, odd).count()


def test_accents_and_doubled_letters_are_seen_through():
    counts = np.ones(27**3)
    restorer = Restorer(counts, ["rascal"])
    # Made-up disguises of a known word; ordinary words keep their doubled letters.
    assert [restorer.restore(t) for t in ("ràscal", "raascal", "rasccal", "letter", "über")] == ["rascal", "rascal", "rascal", "letter", "über"]
