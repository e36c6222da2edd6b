"""Made-up pages in many layouts, with the main text marked: training data for main-text extraction."""

from __future__ import annotations

import random

# Put before every piece of main text; removed before features are taken.
MARK = "\ue000"

# Names that sites give to their boxes.
BOXES = {
    "nav": "nav menu navbar main-nav site-navigation breadcrumb breadcrumbs toc pagination topbar",
    "header": "header site-header masthead page-header top branding",
    "footer": "footer site-footer bottom copyright colophon legal",
    "aside": "sidebar side aside widget related recommended popular rail",
    "ad": "ad ads advert advertisement banner sponsored promo ad-slot google-ad",
    "notice": "cookie cookie-notice notice consent gdpr alert popup modal newsletter subscribe",
    "form": "login search search-form signup contact-form subscribe-form",
    "comments": "comments comment-list comment respond disqus replies reader-comments discussion",
    "share": "share social share-buttons tags author-box byline-links",
}
MAIN = "content post-content entry-content article article-body story main-content post text body-text page-content".split()


class Writer:
    """Random pages; every method returns HTML."""

    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def word(self) -> str:
        return "".join(self.r.choice("aeiounrstlmd") for _ in range(self.r.randint(1, 10)))

    def words(self, low: int, high: int) -> str:
        out = [self.word() + self.r.choice(["", "", "", "", "", ",", "."]) for _ in range(self.r.randint(low, high))]
        return " ".join(out).capitalize() + self.r.choice([".", ".", "", "?"])

    def links(self, n: int) -> str:
        items = [f'<a href="/x">{self.words(1, 3)}</a>' for _ in range(n)]
        return self.r.choice(["<ul><li>" + "</li><li>".join(items) + "</li></ul>", " ".join(items), " | ".join(items), "<p>" + "</p><p>".join(items) + "</p>"])

    def sentences(self) -> str:
        parts = [self.words(2, 40) for _ in range(self.r.randint(1, 3))]
        return self.r.choice([" ".join(parts), "<p>" + "</p><p>".join(parts) + "</p>", "<div>" + "</div><div>".join(parts) + "</div>"])

    def box(self, kind: str) -> str:
        tag = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}.get(kind, "div")
        named = self.r.random() < 0.6 or tag == "div"
        if named and self.r.random() < 0.5:
            tag = self.r.choice(["div", "section", tag])
        own = self.word() if self.r.random() < 0.55 else self.r.choice(BOXES[kind].split())  # some sites use names that no one else does
        name = f' {self.r.choice(["class", "class", "id"])}="{own}"' if named or tag in ("div", "section") else ""
        inside = {
            "nav": lambda: self.links(self.r.randint(2, 9)), "header": lambda: f"<h1>{self.words(1, 4)}</h1>" + self.r.choice(["", self.links(4)]),
            "footer": lambda: self.r.choice(["&copy; " + self.words(2, 20), self.links(4) + self.words(3, 20)]), "aside": lambda: self.r.choice([self.links(5), self.sentences()]),
            "form": lambda: f"<label>{self.words(1, 3)}</label><input><p>{self.words(1, 12)}</p>", "share": lambda: self.links(3),
        }.get(kind, self.sentences)
        return f"<{tag}{name}>{inside()}</{tag}>"

    def sources(self) -> str:
        """Links that belong to the article: a list of sources, or a paragraph that is one link."""
        items = [f'<a href="/z">{MARK}{self.words(1, 12)}</a>' for _ in range(self.r.randint(1, 6))]
        title = f"<h2>{MARK}{self.words(1, 3)}</h2>" if self.r.random() < 0.5 else ""
        return self.r.choice([f"{title}<ul><li>{'</li><li>'.join(items)}</li></ul>", f"{title}<ol><li>{'<li>'.join(items)}</ol>", f"<p>{items[0]}</p>"])

    def article(self) -> str:
        out = [f"<h1>{MARK}{self.words(1, 10)}</h1>"] if self.r.random() < 0.8 else []
        row = self.word() if self.r.random() < 0.2 else ""  # some sites put every paragraph into a box of the same name
        for _ in range(self.r.choice([1, 1, 2, 3, 5, 8, 12])):
            text = MARK + self.words(1, self.r.choice([3, 10, 60, 120]))
            if self.r.random() < 0.15:
                text += f' <a href="/y">{self.words(1, 4)}</a>'
            out.append(f'<div class="{row}">{text}</div>' if row else self.r.choice([
                *[f"<p>{text}</p>"] * 6, f'<p class="{self.word()}">{text}</p>', f"<p><b>{text}<br>", f"<p>{text}", f"<h2>{text[:40]}</h2>", f"<blockquote>{text}</blockquote>", f"<div>{text}</div>",
                f"<ul><li>{text}</li><li>{MARK}{self.words(1, 8)}</li></ul>", f"<pre>{text}</pre>", f"<table><tr><td>{text}<td>{MARK}{self.words(1, 3)}</table>",
            ]))
            if self.r.random() < 0.06:
                out.append(self.sources())
            if self.r.random() < 0.15:
                out.append(self.box(self.r.choice(["ad", "ad", "share", "notice", "aside"])))
        if self.r.random() < 0.15:
            out.append(self.box(self.r.choice(["comments", "share", "form"])))
        name = f' class="{self.word() if self.r.random() < 0.15 else self.r.choice(MAIN)}"'
        tag, name = self.r.choice([("article", ""), ("article", ""), ("article", name), ("main", ""), ("div", name), ("div", name), ("section", name), ("div", "")])
        return f"<{tag}{name}>{''.join(out)}</{tag}>"

    def page(self) -> str:
        share = self.r.choice([0, 0.3, 0.5, 0.5, 0.5])
        some = lambda *kinds: "".join(self.box(k) for k in kinds if self.r.random() < share)
        inner = some("ad", "aside") + self.article() + some("aside", "comments", "share")
        if self.r.random() < 0.4:
            inner = f'<div class="{self.r.choice(["wrapper", "container", "page", "row"])}">{inner}</div>'
        return some("notice", "header", "nav", "ad", "form") + inner + some("comments", "form", "ad", "footer", "notice", "footer")
