import hashlib
import random

import pytest
from pyspark.sql import functions as F

from loanframe.llm.paragraph_hash import EXACT_PLACES, as_text, fingerprint, likeness, minus, plus


def fingerprints_of(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r.fp for r in df.select("i", fingerprint("text").alias("fp")).orderBy("i").collect()]


def test_order_of_paragraphs_does_not_matter(spark):
    rnd = random.Random(1)
    lines = [f"Line {i} has words. And {rnd.random()} more!" for i in range(500)] + ["Again."] * 3
    mixed = rnd.sample(lines, len(lines))
    a, b, c, d = fingerprints_of(spark, ["\n".join(lines), "\n\r\n".join(mixed), "\n".join(lines[:-1]), "\n".join([*lines[:-1], "again."])])
    assert a == b
    assert len({tuple(x) for x in (a, c, d)}) == 3
    digests = [hashlib.sha256(line.encode()).hexdigest() for line in lines]
    assert a[:EXACT_PLACES] == [sum(int(h[8 * i : 8 * i + 8], 16) for h in digests) % 2**32 for i in range(EXACT_PLACES)]


def test_paragraphs_are_added_and_taken_out(spark):
    parts = ["One. Two is longer\nThree", "Four!\nFive? Six", "Three"]
    df = spark.createDataFrame([(parts[0], parts[1], "\n".join(parts[:2]))], "a string, b string, whole string")
    fps = df.select(*(fingerprint(c).alias(c) for c in df.columns))
    row = fps.select(plus(F.col("a"), F.col("b")).alias("sum"), minus(F.col("whole"), F.col("b")).alias("rest"), "a", "whole").first()
    assert (row["sum"], row["rest"]) == (row["whole"], row["a"])


@pytest.mark.parametrize("shared", [0.0, 0.5, 0.9])
def test_likeness_is_near_the_shared_part(spark, shared):
    n = 200
    ours = [f"Sentence {i}." for i in range(n)]
    theirs = ours[: int(shared * n)] + [f"Other {i}." for i in range(n - int(shared * n))]
    df = spark.createDataFrame([(" ".join(ours), " ".join(theirs))], "a string, b string")
    assert df.select(likeness(fingerprint("a"), fingerprint("b"))).first()[0] == pytest.approx(shared, abs=0.25)


def test_odd_texts(spark):
    texts = [None, "", " \n\t\n", "x", "word " * 200_000, "a.\n" * 100_000, "你好。再见"]
    fps = fingerprints_of(spark, texts)
    assert fps[0] == fps[1] == fps[2] == [0] * len(fps[0]) and len({tuple(x) for x in fps}) == len(texts) - 2
    df = spark.createDataFrame([(None, ""), ("", "x"), ("x", "x"), ("x", "y")], "a string, b string")
    assert [r[0] for r in df.select(likeness(fingerprint("a"), fingerprint("b"))).collect()][:3] == [1.0, 0.0, 1.0]
    assert df.select(as_text(fingerprint("a"))).first()[0] == "0" * 576
    assert df.limit(0).select(fingerprint("a")).count() == 0
