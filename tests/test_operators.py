"""Operators without SQL twins, checked against brute-force Python on rows built here.

The rows are small but include the awkward cases: null and NaN scores, ties, a group that
holds a third of all rows, a null group, texts that share long prefixes, and repeated keys.
"""

import csv
import glob
import math
import random

import pytest
from pyspark.sql import functions as F

from loanframe.operators.aggregate import latest_per_key
from loanframe.operators.ranking import row_numbers, running_totals
from loanframe.operators.splits import contiguous_folds, hashed_fold, holdout_flag
from loanframe.plans.features import apply_text_codes, fit_text_codes
from loanframe.session import fresh_dir
from loanframe.plans.features import detail_profile
from loanframe.sources.sinks import read_keyed, upsert_latest, write_scores


def _brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def _scored_rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # group "big" holds a third of the rows; None is a group of its own
        g = "big" if i % 3 == 0 else rnd.choice(["a", "b", None])
        y = rnd.random() < 0.3
        s = round(rnd.gauss(0.6 if y else 0.4, 0.2), 2)  # rounding makes ties
        if i % 97 == 0:
            s = None
        elif i % 89 == 0:
            s = float("nan")
        rows.append((g, int(y), s))
    rows.append(("only_pos", 1, 0.5))
    rows.append(("only_pos", 1, 0.7))
    return rows


def test_row_numbers_in_groups_with_skew_and_null_group(spark):
    rnd = random.Random(11)
    keys = rnd.sample(range(-10_000, 10_000), 900)
    rows = [("hot" if i % 3 == 0 else rnd.choice(["x", "y", None]), k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "g string, k int")
    got = {(r["g"], r["k"]): r["rn"] for r in row_numbers(df, "k", "rn", groups=["g"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for pos, k in enumerate(sorted(k for gg, k in rows if gg == g), start=1):
            want[(g, k)] = pos
    assert got == want


def test_row_numbers_text_order_is_code_point_order(spark):
    # long shared prefixes, empty text, non-ASCII letters
    words = ["organization", "organizationA", "organizationB", "organisation", "", "Zeta", "zeta", "Ärger",
             "über", "business entity type 1", "business entity type 2", "business entity type 10"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["rn"] for r in row_numbers(df, "w", "rn", text=True).collect()}
    assert got == {w: i for i, w in enumerate(sorted(words), start=1)}


def test_running_totals_descending(spark):
    rows = [(i, (i * 7) % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r["k"]: r["acc"] for r in running_totals(df, "k", {"acc": "v"}, descending=True).collect()}
    assert got == {k: sum(v for kk, v in rows if kk >= k) for k, _ in rows}


def test_contiguous_folds_are_consecutive_and_balanced(spark):
    keys = random.Random(5).sample(range(100_000), 103)
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = {r["k"]: r["fold"] for r in contiguous_folds(df, "k", 5).collect()}
    ordered = sorted(keys)
    sizes = [21, 21, 21, 20, 20]
    want, start = {}, 0
    for f, size in enumerate(sizes):
        for k in ordered[start:start + size]:
            want[k] = f
        start += size
    assert got == want


def test_hashed_splits_are_stable_under_repartitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = df.select("k", hashed_fold("k", 5, 99).alias("f"), holdout_flag("k", 0.1, 99).alias("h"))
    b = df.repartition(13).select("k", hashed_fold("k", 5, 99).alias("f"), holdout_flag("k", 0.1, 99).alias("h"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("h").count() / 5000
    assert 0.07 < share < 0.13
    counts = [r["count"] for r in a.groupBy("f").count().collect()]
    assert len(counts) == 5 and min(counts) > 850


def test_every_category_keeps_its_share(spark):
    rows = [(i % 5, i, f"v{i % 5000}", None if i % 2 else "even") for i in range(10_000)]
    profile = detail_profile(spark.createDataFrame(rows, "sk_id_curr long, id long, kind string, half string"), "d_", ("sk_id_curr", "id")).collect()
    shares = {r["sk_id_curr"]: r["d_shares"] for r in profile}
    assert len({k for s in shares.values() for k in s if k.startswith("kind=")}) == 5000
    for s in shares.values():
        assert sum(v for k, v in s.items() if k.startswith("kind=")) == pytest.approx(1.0)
        assert s["half=even"] == pytest.approx(0.5)


@pytest.mark.parametrize("kind", ["first_seen", "sorted"])
def test_text_codes_literal_and_join_paths_agree(spark, kind):
    train = spark.createDataFrame(
        [(5, "b", "u"), (1, "c", None), (3, "a", "u"), (2, "c", "v"), (4, None, "w")], "sk_id_curr int, p string, q string"
    )
    other = spark.createDataFrame([(9, "zz", "v"), (8, None, None), (7, "a", "w")], "sk_id_curr int, p string, q string")
    codes = fit_text_codes(train, ["p", "q"], kind)
    both = train.unionByName(other)
    literal = sorted(map(tuple, apply_text_codes(both, codes, ["p", "q"], kind).collect()))
    joined = sorted(map(tuple, apply_text_codes(both, codes, ["p", "q"], kind, max_literal=0).collect()))
    assert literal == joined
    got = {r[0]: (r[1], r[2]) for r in literal}
    if kind == "first_seen":
        # codes follow the smallest key at which a value first appears; unseen and null are -1
        assert got[1] == (0, -1) and got[2] == (0, 0) and got[3] == (1, 1) and got[5] == (2, 1)
        assert got[9] == (-1, 0) and got[8] == (-1, -1)
    else:
        # code-point order with null as the class 'nan'; unseen values are -1
        assert got[3] == (0, 1) and got[4] == (3, 3) and got[8] == (3, 0) and got[9] == (-1, 2)


def test_latest_per_key_keeps_largest_order(spark):
    rows = [(1, 10, "old"), (1, 20, "new"), (2, 5, "only"), (1, 20, "new"), (3, None, "nullord"), (3, 1, "one")]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = {r["k"]: (r["t"], r["v"]) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {1: (20, "new"), 2: (5, "only"), 3: (1, "one")}


def test_upsert_is_idempotent_and_never_goes_back(spark):
    target = fresh_dir(spark, "test-upsert")
    first = spark.createDataFrame([(1, 1, 10.0), (2, 1, 20.0), (3, 2, 30.0)], "k int, t int, v double")
    upsert_latest(spark, first, target, ["k"], ["t"])
    later = spark.createDataFrame([(1, 3, 11.0), (2, 0, -1.0), (4, 1, 40.0), (4, 1, 40.0)], "k int, t int, v double")
    upsert_latest(spark, later, target, ["k"], ["t"])
    upsert_latest(spark, later, target, ["k"], ["t"])
    got = sorted(map(tuple, read_keyed(spark, target).select("k", "t", "v").collect()))
    assert got == [(1, 3, 11.0), (2, 1, 20.0), (3, 2, 30.0), (4, 1, 40.0)]


def test_half_written_snapshot_is_ignored(spark):
    target = fresh_dir(spark, "test-upsert-stop")
    rows = spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k int, t int, v string")
    upsert_latest(spark, rows, target, ["k"], ["t"])
    # a writer that stopped before its commit: files, but no completion marker
    newer = spark.createDataFrame([(1, 2, "lost")], "k int, t int, v string")
    newer.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/snapshot=1")
    before = read_keyed(spark, target)
    assert sorted(map(tuple, before.collect())) == [(1, 1, "a"), (2, 1, "b")]
    upsert_latest(spark, spark.createDataFrame([(1, 2, "new")], "k int, t int, v string"), target, ["k"], ["t"])
    assert sorted(map(tuple, read_keyed(spark, target).collect())) == [(1, 2, "new"), (2, 1, "b")]
    # whoever began to read the older snapshot can go on
    assert sorted(map(tuple, before.collect())) == [(1, 1, "a"), (2, 1, "b")]


def test_score_file_round_trip(spark):
    path = fresh_dir(spark, "test-scores")
    rows = [(i, i / 7.0) for i in range(50, 0, -1)]
    df = spark.createDataFrame(rows, "sk_id_curr int, target double")
    write_scores(df.withColumn("target", F.format_string("%.8f", "target")), path)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        read = list(csv.reader(fh))
    assert read[0] == ["sk_id_curr", "target"]
    assert [(int(a), float(b)) for a, b in read[1:]] == [(i, round(i / 7.0, 8)) for i in range(1, 51)]
