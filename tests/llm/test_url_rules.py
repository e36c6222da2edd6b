import random

from loanframe.llm.url_rules import RULES, RuleTrie, judge_urls, split_url


def longest_by_search(rules, host, path):
    fits = [
        r for r in rules
        if (host == r[1].split("/")[0] or host.endswith("." + r[1].split("/")[0])) and path.startswith("/" + r[1].partition("/")[2])
    ]
    return max((len(r[1]), len(r[1].split("/")[0]), r[0]) for r in fits) if fits and path else None


def test_split_url():
    assert split_url("HTTPS://WWW.Example.COM/En/a?b#c/d") == ("www.example.com", "/En/a")
    assert split_url("x://host?q=/p") == ("host", "")
    assert split_url("x://É.com#/p://y") == ("É.com", "")
    assert split_url("no scheme/path") == ("", "")


def test_match_equals_a_search_over_all_rules():
    rnd = random.Random(1)
    host = lambda: ".".join(rnd.choice(["a", "b", "com"]) for _ in range(rnd.randint(1, 4)))
    path = lambda: "/".join(rnd.choice(["x", "xy", "y", ""]) for _ in range(rnd.randint(1, 4)))
    rules = [(rnd.choice(["allow", "block"]), f"{host()}/{path()}") for _ in range(150)]
    trie = RuleTrie(rules)
    for _ in range(3000):
        h, p = host(), rnd.choice(["", "/" + path()])
        want, got = longest_by_search(rules, h, p), trie.match(h, p)
        assert (want is None) == (got is None)
        if want:
            assert (len(got[1]), len(got[1].split("/")[0]), got[0]) == want


def test_verdicts_of_odd_rows(spark):
    urls = [
        ("http://www.example.com/en/1", "www.example.com/en/", "allow"), ("http://m.example.com/en/1", "example.com/en/", "block"),
        ("http://m.example.com/en", "com/", "allow"), ("http://a.net/es/", "net/es/", "block"), ("http://a.net/de/", None, "allow"),
        ("http://com", None, "allow"), (None, None, "allow"), ("", None, "allow"), ("http://a.net/es/", "net/es/", "block"),
        ("http://net/fr/" + "x" * 100_000, "net/fr/", "block"),
    ]
    df = spark.createDataFrame([(i, u[0], "z") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = judge_urls(df, RULES).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [u[1:] for u in urls]
    assert (got[6].host, got[6].path) == ("", "")
    assert judge_urls(df.limit(0), RULES).count() == 0
