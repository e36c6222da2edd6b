import random

from loanframe.llm.decontamination import WINDOW, WindowIndex, band_edits, edit_budget, plain, with_leaks

WORDS = "the of and river stone quickly under light seven houses were built near old mountain road before winter came again with bread".split()


def fewest_edits(pattern, text):
    """Edits between a pattern and the nearest part of a text, over the whole table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern):
        new = [i + 1]
        for j, t in enumerate(text):
            new.append(min(row[j] + (p != t), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def windows(text):
    """Half overlapping parts of a text; a short one is one part."""
    if len(text) <= WINDOW:
        return [text]
    return [text[s : s + WINDOW] for s in [*range(0, len(text) - WINDOW, WINDOW // 2), len(text) - WINDOW]]


def sentence(rnd, n):
    return " ".join(rnd.choice(WORDS) for _ in range(n))


def edited(rnd, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rnd.randrange(len(chars))
        chars[at : at + 1] = rnd.choice([[], ["q"], [chars[at], "z"]])
    return "".join(chars)


def test_index_finds_exactly_the_windows_within_budget():
    rnd = random.Random(4)
    items = [sentence(rnd, n) for n in (3, 6, 12, 16, 40)]
    for group in ([0, 1], [2, 3, 4]):
        parts = [(i, w) for i in group for w in windows(plain(items[i]))]
        texts = [plain(sentence(rnd, 10) + " " + edited(rnd, rnd.choice(items), rnd.randint(0, 14)) + " " + sentence(rnd, rnd.randint(0, 10))) for _ in range(60)] + [b"", b"a"]
        want = [{i for i, w in parts if fewest_edits(w, t) <= edit_budget(len(w))} for t in texts]
        assert WindowIndex(parts).matches(texts) == want
        assert any(want) and not all(want)


def test_a_copied_part_is_found_wherever_it_begins():
    rnd = random.Random(5)
    item = plain(sentence(rnd, 80))
    index = WindowIndex([(7, item), (8, plain(sentence(rnd, 60)))])
    around = plain(sentence(rnd, 12))
    starts = range(0, len(item) - WINDOW + 1, 3)
    texts = [around + b" qqq " + item[s : s + WINDOW] + b" qqq " + around for s in starts]
    assert index.matches(texts) == [{7}] * len(texts)
    changed = [t.replace(item[s + 20 : s + 80], item[s + 20 : s + 40] + b"zzz" + item[s + 43 : s + 60] + b"zz" + item[s + 60 : s + 80]) for s, t in zip(starts, texts)]
    assert index.matches(changed) == [{7}] * len(texts)
    assert index.matches([around + b" qqq " + item[s : s + 80] + b" qqqqqqqqqqqqqqqqqqqq" for s in starts]) == [set()] * len(texts)


def test_band_edits_at_the_edges():
    assert band_edits(b"abcdef", b"abcdef", -2, 2) == 0
    assert band_edits(b"abcdef", b"cdef", -4, 2) == 2
    assert band_edits(b"abcdef", b"", -1, 1) == 6


def test_leaks_of_odd_rows(spark):
    rnd = random.Random(9)
    items = [(i, sentence(rnd, 25)) for i in range(6)] + [(6, None), (7, "short"), (None, "no id " * 9)]
    copied = items[2][1].upper().replace(" ", ",\n ")
    rows = [(1, copied), (1, copied), (2, None), (3, ""), (4, "word " * 50_000 + edited(rnd, items[3][1], 5)), (None, items[0][1] + items[1][1]), (5, sentence(rnd, 300)), (6, items[4][1][: 2 * WINDOW][20:])]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [(-1, [0, 1]), (1, [2]), (1, [2]), (2, []), (3, []), (4, [3]), (5, []), (6, [4])]
    for block_chars in (10**6, 150):
        got = with_leaks(df, benchmark, block_chars=block_chars).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaked_items) for r in got) == want
    assert with_leaks(df.limit(0), benchmark).count() == 0
    assert with_leaks(df, benchmark.limit(0)).where("size(leaked_items) > 0").count() == 0


def test_typographic_marks_do_not_hide_a_copy(spark):
    text = "“Don’t wait,” she said—“the ‘old’ harbour closes at nine…” Nobody in the whole town had ever seen it open any later than that."
    plainly = text.translate(str.maketrans({"“": '"', "”": '"', "’": "'", "‘": "'", "—": " - ", "…": "..."}))
    item = spark.createDataFrame([(1, text), (2, "".join(chr(0x4E00 + 37 * i % 9000) for i in range(400)))], "item_id long, text string")
    shared = item.collect()[1].text
    docs = spark.createDataFrame([(1, "Before. " + plainly), (2, "开头" + shared[50:84] + "结束"), (3, "开头" + shared[50:170])], "doc_id long, text string")
    assert {r.doc_id: r.leaked_items for r in with_leaks(docs, item).collect()} == {1: [1], 2: [], 3: [2]}
