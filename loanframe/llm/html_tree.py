"""Blocks and text runs of an HTML page, tolerant of missing and misplaced tags."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Their content is no text of the page. Raw ones hold no tags, and without an end tag they take the rest of the page.
RAW = frozenset("script style title textarea xmp".split())
SKIPPED = RAW | frozenset("template iframe noscript noembed noframes svg math select button object audio video canvas".split())
VOID = frozenset("hr br img input meta link wbr".split())
# A start tag of the first kind ends open elements of the second, up to the nearest one of the third.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}), "tbody": ({"tbody", "thead"}, {"table"}), "tfoot": ({"tbody", "thead"}, {"table"}),
}
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Node:
    """A block element, or (without tag) a run of text between block boundaries."""

    parent: int
    tag: str = ""
    names: str = ""
    text: str = ""
    linked: int = 0  # characters inside links
    children: list[int] = field(default_factory=list)


class OpenTags:
    """Names of the open elements, innermost last. Looking one up takes the same time at any depth."""

    def __init__(self):
        self.tags: list[str] = []
        self.counts: Counter[str] = Counter()

    def __contains__(self, tag: str) -> bool:
        return self.counts[tag] > 0

    def open(self, tag: str) -> None:
        self.tags.append(tag)
        self.counts[tag] += 1

    def close(self, tag: str) -> None:
        """End the innermost ``tag``, which is open, and all inside it."""
        while True:
            last = self.tags.pop()
            self.counts[last] -= 1
            if last == tag:
                return

    def ended_by(self, ended: set[str], within: set[str]) -> str | None:
        """The innermost open tag of ``ended``, unless one of ``within`` is around the place first."""
        if any(tag in self for tag in ended):
            for tag in reversed(self.tags):
                if tag in within:
                    return None
                if tag in ended:
                    return tag
        return None


def _raw_end(page: str, at: int, name: str) -> int:
    end = re.compile(f"</{name}[\\s/>]", re.I).search(page, at)
    close = page.find(">", end.start()) if end else -1
    return close + 1 if close >= 0 else len(page)


def _skipped_end(page: str, at: int, name: str, around: OpenTags) -> int:
    """Where the content of a skipped element ends that starts at ``at`` inside the open blocks ``around``.

    That is after its end tag or, if that is missing, where the block around it ends or the next paragraph, item or cell begins.
    """
    inside = OpenTags()
    depth, paragraph = 1, -1
    while mark := MARKUP.search(page, at):
        at = mark.end()
        tag, closing = (mark[2] or mark[5] or "").lower(), bool(mark[1] or mark[4])
        missing = mark.start() if paragraph < 0 else paragraph
        if tag == name:
            if closing:
                depth -= 1
                if not depth:
                    return at
            elif not mark[0].endswith("/>"):
                if paragraph >= 0 or name in ("button", "select"):  # these can't hold one another
                    return missing
                depth += 1
        elif tag in RAW and not closing:
            at = at if mark[0].endswith("/>") else _raw_end(page, at, tag)
        elif tag in ("head", "body", "html"):
            if name != "noframes" or tag != "body":
                return missing
        elif tag in BLOCKS and closing:
            if tag in inside:
                inside.close(tag)
            elif tag in around:
                return missing
        elif tag in BLOCKS and tag not in VOID:
            if not inside.tags and tag in ENDS and any(t in around for t in ENDS[tag][0]):
                return missing
            if not inside.tags and paragraph < 0 and around.tags[-1:] == ["p"]:
                paragraph = mark.start()
            inside.open(tag)
    return len(page) if paragraph < 0 else paragraph


def parse(page: str) -> list[Node]:
    """Nodes in page order, parents first; node 0 is the page. White space in a run is one space; runs without text are left out."""
    nodes = [Node(-1, "body")]
    stack, opened, run, linked, in_link, at = [0], OpenTags(), [], 0, False, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            nodes[stack[-1]].children.append(len(nodes))
            nodes.append(Node(stack[-1], text=text, linked=min(linked, len(text))))
        run.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw)
            run.append(text)
            linked += len(text) if in_link else 0

    while True:
        mark = MARKUP.search(page, at)
        add(page[at : mark.start()] if mark else page[at:])
        if not mark:
            break
        at = mark.end()
        name, closing = (mark[2] or mark[5] or "").lower(), bool(mark[1] or mark[4])
        if name in SKIPPED:
            if not closing and not mark[0].endswith("/>"):
                at = _raw_end(page, at, name) if name in RAW else _skipped_end(page, at, name, opened)
        elif name == "br":
            run.append(" ")
        elif name == "a":
            in_link = not closing
        elif name in BLOCKS:
            finish()
            in_link = False
            ended = name if closing and name in opened else None
            if not closing and name not in ("html", "body"):
                ended = opened.ended_by(*ENDS.get(name, ({"p"}, {"table", "td", "th"})))
            if ended:
                opened.close(ended)
                del stack[len(opened.tags) + 1 :]
            if not closing and name not in VOID and name not in ("html", "body"):
                names = " ".join(a or b or c for a, b, c in NAMES.findall(mark[3] or "")).lower()
                nodes[stack[-1]].children.append(len(nodes))
                nodes.append(Node(stack[-1], name, names))
                stack.append(len(nodes) - 1)
                opened.open(name)
    finish()
    return nodes
