import os
import time

import numpy as np

from loanframe.llm.html_tree import parse
from loanframe.llm.main_text import choose, extract, extract_main_text, fit_extractor
from loanframe.llm.page_layouts import MARK, Writer
from loanframe.llm.text_rows import documents


def texts(page):
    return [n.text for n in parse(page) if n.text]


def test_runs_of_broken_markup():
    assert texts("<p><b>one<br>two &amp; 3<p>four</b> five") == ["one two & 3", "four five"]
    assert texts("<ul><li>a<li>b<ul><li>c</ul>d</ul>e") == ["a", "b", "c", "d", "e"]
    assert texts("<script>var t='</p>';</script>x<!-- <p>no --> y<style>z") == ["x y"]
    assert texts("a<b>b</b>&nbsp;c &am") == ["ab c &am"]
    assert texts('<p title="a>b">t</p></div></p') == ["t"]
    assert texts("<p title='never closed>lost</p><p>kept") == ["lost", "kept"]
    assert texts("1 < 2 <table><tr><td>x<td>y<tr><td>z</table>") == ["1 < 2", "x", "y", "z"]
    assert texts("") == []


def test_skipped_elements_without_end_tag():
    assert texts("<head><title>x</title><body><article>kept</article>") == ["kept"]
    assert texts("<head><meta charset=a><style>b</style><p>kept") == ["kept"]
    assert texts("<head><noscript><link></head><body><p>kept") == ["kept"]
    for name in ("button", "select", "object", "noscript", "video"):
        assert texts(f"<div>a<{name}>b</div><p>kept</p>") == ["a", "kept"], name
        assert texts(f"<ul><li>a<{name}>b<li>kept</ul>") == ["a", "kept"], name
        assert texts(f"<p>a<{name}>b<p>kept</p><p>too") == ["a", "kept", "too"], name
        assert texts(f"<p>a<{name}><div>b</div></{name}>c") == ["ac"], name
        assert texts(f"<div>a <{name}><div>b</div><script>'</{name}>'</script></{name}>c</div>") == ["a c"], name
    assert texts("<div><svg><svg></svg>a</svg>b</div>") == ["b"]


def test_a_dropped_node_keeps_nothing_below():
    nodes = parse("<nav><p>link</p></nav><div><p>text text</p><p>ad</p></div>")
    odds = np.array([0, -3, 2, 2, -0.5, 3, 3, -1, -1.0])
    assert choose(nodes, odds) == ["text text"]


def test_main_text_of_unseen_pages():
    writer = Writer(seed=12345)
    pages = [writer.page() for _ in range(300)]
    want = ["\n".join(t.replace(MARK, "") for t in texts(p) if MARK in t) for p in pages]
    got = extract(fit_extractor(), [p.replace(MARK, "") for p in pages])
    assert np.mean([a == b for a, b in zip(got, want)]) > 0.85


def test_links_of_the_article_stay_and_unknown_adverts_go():
    story = "<p>" + "It rained for most of the week, so the town closed two bridges. " * 3 + "</p>"
    around = "<nav><a>Home</a></nav><article><h1>Floods</h1>{}</article><footer>c 2020</footer>"
    cases = {
        story + "<h2>Sources</h2><ul><li><a href=x>River report</a></li><li><a href=y>Town minutes</a></li></ul>": ["Sources", "River report", "Town minutes"],
        story + "<p><a href=z>Read the full report</a></p>": ["Read the full report"],
        f'<div class="teaser">Subscribe today and read everything for one euro.</div>{story}': [],
        f'{story}<div class="teaser"><p>Subscribe today and read everything for one euro.</p></div>{story}': texts(story),
        f'<p class="lead">Two bridges are closed.</p>{story}': ["Two bridges are closed."],
    }
    for inside, more in cases.items():
        got = extract(fit_extractor(), [around.format(inside)])[0].split("\n")
        assert sorted(got) == sorted(["Floods", *texts(story), *more]), inside


def test_time_grows_with_the_page_however_deep_it_is():
    def seconds(page):
        start = time.process_time()
        parse(page)
        return time.process_time() - start

    for part in ("<div>", "<div><button></button>", "<ul><li>"):
        assert seconds(part * 40_000) < 5, part


def test_given_pages_and_odd_rows(spark):
    pages = documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "pages")
    rows = extract_main_text(pages, ["page_id", "html"]).collect()
    for r in rows:
        body = r.html.split("<article>")[1].split("</article>")[0]
        assert r.text == "\n".join(texts(body)), r.page_id
    page = "<nav><a>Home</a></nav><article><p>" + "word " * 100_000 + "</p></article>"
    df = spark.createDataFrame([(1, None, "u"), (1, None, "u"), (None, "", "u"), (2, page, "u")], "page_id long, html string, text string")
    got = extract_main_text(df, ["page_id"]).collect()
    assert [(r.page_id, r.n_chars) for r in got] == [(1, 0), (1, 0), (None, 0), (2, 499_999)]
    assert extract_main_text(df.limit(0), ["page_id"]).count() == 0
