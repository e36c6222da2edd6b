"""Main text of web pages: boosted trees judge every node of the page tree, then one consistent choice is made.

A node's features are its tag and attribute names, those of its ancestors, the density of
text and links in its subtree, its depth, and its siblings. Choosing node by node could keep
a paragraph inside a dropped menu. So nodes are decided together: dropping a node drops
everything below it, and the best choice for the page is found bottom-up.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from math import log

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loanframe.llm.boosting import BoostedTrees, fit_trees
from loanframe.llm.html_tree import Node, parse
from loanframe.llm.page_layouts import MARK, Writer
from loanframe.llm.text_rows import documents, map_texts

TRAINING_PAGES = 2_000
TAGS = ["article main", "nav menu", "header", "footer", "aside", "form fieldset", "p", "li ul ol dl dt dd", "h1 h2 h3 h4 h5 h6", "table tbody tr td th", "div section", ""]
_TAG_NO = {tag: i for i, group in enumerate(TAGS) for tag in (group.split() or [""])}
_SPLIT = re.compile(r"[^a-z]+")
SEEN_NODES = 10


def _tokens(names: str) -> set[str]:
    return {part for part in _SPLIT.split(names) if part}


def fit_names(pages: list[tuple[list[Node], np.ndarray]]) -> dict[str, float]:
    """For every word of the class and id attributes on at least ``SEEN_NODES`` nodes, how much it speaks for main text (log-odds)."""
    seen, kept = Counter(), Counter()
    for nodes, wanted in pages:
        for node, good in zip(nodes, wanted):
            for token in _tokens(node.names):
                seen[token] += 1
                kept[token] += int(good)
    return {t: log((kept[t] + 0.5) / (n - kept[t] + 0.5)) for t, n in seen.items() if n >= SEEN_NODES}


def node_features(nodes: list[Node], weights: dict[str, float]) -> np.ndarray:
    """One row of numbers per node; ``weights`` are those of attribute words."""
    n = len(nodes)
    chars, linked, stops, runs, below = ([0] * n for _ in range(5))
    for i in range(n - 1, -1, -1):
        node = nodes[i]
        if not node.tag:
            chars[i], linked[i], runs[i] = len(node.text), node.linked, 1
            stops[i] = node.text.count(".") + node.text.count(",")
        if i:
            p = node.parent
            chars[p] += chars[i]
            linked[p] += linked[i]
            stops[p] += stops[i]
            runs[p] += runs[i]
            below[p] += below[i] + 1
    alike = Counter((node.parent, node.tag, node.names) for node in nodes)
    plain = Counter(node.parent for node in nodes if node.tag in ("", "p", "div") and not node.names)
    rows, above = [], [()] * n
    for i, node in enumerate(nodes):
        depth, good, bad, tags, parent_tag = above[node.parent] if i else (0, 0, 0, 0, -1)
        known = [weights[t] for t in _tokens(node.names) if t in weights] if node.names else []
        for_it, against = max([0, *known]), min([0, *known])
        tag = _TAG_NO.get(node.tag, 10)
        siblings = nodes[node.parent].children if i else [0]
        size = chars[i] + 1
        around = (chars[node.parent] if i else chars[0]) + 1
        rows.append((
            tag, parent_tag, depth, good, bad, for_it, against, tags & 1, tags >> 1 & 1, tags >> 2 & 1, tags >> 3 & 1, tags >> 4 & 1, tags >> 5 & 1,
            size, linked[i] / size, stops[i] / size, size / (runs[i] + 1), size / (below[i] + 1), size / around, len(siblings), size / (chars[0] + 1), i / n,
            bool(node.names) - bool(known), alike[node.parent, node.tag, node.names] / len(siblings), plain[node.parent] / len(siblings),
        ))
        above[i] = (depth + 1, good + for_it, bad + against, tags | (1 << tag if tag < 6 else 0), tag)
    return np.array(rows, float)


def choose(nodes: list[Node], log_odds: np.ndarray) -> list[str]:
    """Texts of the kept runs, for the choice of greatest total in which a dropped node keeps nothing below it.

    A node's own judgement weighs as much as all that is worth keeping below it, each child by
    its share of the text, so many short links can't outvote the judgement of their menu.
    An element and the text or plain paragraph that is all it holds are judged as one, by the element.
    """
    log_odds = list(log_odds)
    for i, node in enumerate(nodes):
        if node.parent >= 0 and node.tag in ("", "p") and not node.names and len(nodes[node.parent].children) == 1:
            log_odds[i] = log_odds[node.parent]
    chars = [len(node.text) for node in nodes]
    gain = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        gain[i] = (log_odds[i] + gain[i] / max(1, chars[i])) / 2 if nodes[i].tag else log_odds[i]
        chars[nodes[i].parent] += chars[i]
        gain[nodes[i].parent] += max(0.0, gain[i]) * chars[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and gain[i] > 0
    return [node.text for i, node in enumerate(nodes) if kept[i] and not node.tag]


@dataclass
class Extractor:
    """Trees over node features, and the weights of attribute words that are among them."""

    trees: BoostedTrees
    weights: dict[str, float]


def labelled_page(page: str) -> tuple[list[Node], np.ndarray]:
    """Nodes of a marked page, and which of them are wanted: those with any main text in or below them."""
    nodes = parse(page)
    wanted = np.zeros(len(nodes), bool)
    for i in range(len(nodes) - 1, 0, -1):
        if MARK in nodes[i].text:
            wanted[i] = True
            nodes[i].linked -= nodes[i].text.count(MARK) if nodes[i].linked else 0
            nodes[i].text = nodes[i].text.replace(MARK, "")
        wanted[nodes[i].parent] |= wanted[i]
    return nodes, wanted


@lru_cache(maxsize=2)
def fit_extractor(pages: int = TRAINING_PAGES, seed: int = 0) -> Extractor:
    """Train on labelled pages of many layouts. The first third gives the weights of attribute words, the others the trees."""
    writer = Writer(seed)
    known = [labelled_page(writer.page()) for _ in range(pages)]
    weights = fit_names(known[: pages // 3])
    rest = known[pages // 3 :]
    x, y = [node_features(nodes, weights) for nodes, _ in rest], [wanted for _, wanted in rest]
    return Extractor(fit_trees(np.concatenate(x), np.concatenate(y), trees=150, depth=5, rate=0.3), weights)


def extract(model: Extractor, pages: list[str]) -> list[str]:
    """Main text of each page: its blocks in page order, one per line."""
    trees = [parse(p) for p in pages]
    log_odds = model.trees.log_odds(np.concatenate([node_features(t, model.weights) for t in trees])) if trees else []
    ends = np.cumsum([len(t) for t in trees])
    return ["\n".join(choose(t, log_odds[end - len(t) : end])) for t, end in zip(trees, ends)]


def extract_main_text(df: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """``keep`` columns, the main text and its length in code points for every row.

    A null or empty page has an empty text, and so has one without main text; repeated rows
    are read each on its own; other columns are ignored; an empty table gives no rows.
    """
    shared = df.sparkSession.sparkContext.broadcast(fit_extractor())

    def make():
        def run(pages):
            texts = extract(shared.value, pages)
            return [texts, [len(t) for t in texts]]

        return run

    return map_texts(df, keep, html_col, {"text": "string", "n_chars": "long"}, make)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(documents(spark, data_dir, "pages"), ["page_id", "url"])
