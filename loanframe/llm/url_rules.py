"""Allowing and blocking pages by rules on their host and path.

Rules are held in a trie over reversed host labels (``com``, ``example``, ``www``); each
host node has a trie over path segments. One walk down the trie finds every rule that fits
a url, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loanframe.llm.text_rows import documents, map_texts

# More rules than this would make the broadcast trie too large for an executor's workers.
MAX_RULES = 1_000_000

# The production rules: (verdict, host and path prefix).
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    _, found, rest = url.partition("://")
    if not found:
        return "", ""
    for mark in "#?":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


class RuleTrie:
    """Longest-match lookup. A rule fits its host and all subdomains if the url's path starts with the rule's.

    The longest rule text wins; of two equally long ones the longer host; of an allow and a
    block entry with the same text, the block.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.root: dict = {}
        for verdict, rule in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"unknown verdict {verdict!r}")
            host, _, path = rule.partition("/")
            node = self.root
            for label in reversed(host.translate(_ASCII_LOWER).split(".")):
                node = node.setdefault(("host", label), {})
            *whole, last = path.split("/")
            for segment in whole:
                node = node.setdefault(("path", segment), {})
            ends = node.setdefault("ends", {})
            if ends.get(last, ("",))[0] != "block":
                ends[last] = (verdict, rule)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(verdict, rule) of the longest rule that fits, or None."""
        if not host or not path:
            return None
        best, segments, node = None, path[1:].split("/"), self.root
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            at = node
            for i, segment in enumerate(segments):
                # The last piece of a rule may be any beginning of the segment that follows.
                for last, found in at.get("ends", {}).items():
                    if segment.startswith(last) and (best is None or len(found[1]) >= len(best[1])):
                        best = found
                at = at.get(("path", segment)) if i + 1 < len(segments) else None
                if at is None:
                    break
        return best


def judge_urls(
    df: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """(id, host, path, rule, verdict) per row; a url that no rule fits gets the verdict ``otherwise`` and a null rule.

    A null url, or one without ``://``, has an empty host and path and fits no rule. Repeated
    rows are judged each on its own; other columns are ignored; an empty table gives no rows.
    """
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules exceed the {MAX_RULES} that may be broadcast")
    shared = df.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def make():
        trie = shared.value

        def judge(urls):
            parts = [split_url(u) for u in urls]
            found = [trie.match(*p) or (otherwise, None) for p in parts]
            return [p[0] for p in parts], [p[1] for p in parts], [f[1] for f in found], [f[0] for f in found]

        return judge

    return map_texts(df, [id_col], url_col, {"host": "string", "path": "string", "rule": "string", "verdict": "string"}, make)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(documents(spark, data_dir, "pages"), RULES)
