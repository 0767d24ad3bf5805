"""Invented pages with known main text, from which the extractor learns.

Pages are put together at random from parts that sites commonly have, with the
names that site builders commonly give them.  The attributes ``data-main`` and
``data-other`` tell which elements hold main text and which don't belong to it.
"""

from __future__ import annotations

import random

_SYLLABLES = "an be co da el fi go hu in jo ka lo me no or pa ra si to un ve wa".split()
#: Elements and names of the part that holds the article.
ARTICLE = [
    "article", "main", 'div class="content"', 'div class="post-body"', 'div class="entry-content"', 'div id="article"', 'section class="story"',
    'div itemprop="articleBody"', 'div class="text"', "div", "section",
]
#: Elements and names of parts around and inside an article that aren't part of it, and what they hold.
OTHER = {
    "links": [
        "nav", 'div class="menu"', 'ul class="navigation"', 'div id="sidebar"', "aside", 'div class="related-posts"', 'div class="breadcrumbs"',
        'div class="share social"', 'div class="tags"', 'div class="pagination"', 'div class="recommended"',
    ],
    "text": [
        'div class="ad"', 'div class="ads banner"', 'div class="advert"', 'div class="sponsored promo"', 'div class="cookie-notice"', 'div role="alert"',
        'div class="notice"', 'div class="newsletter subscribe"', "header", "footer", 'div class="footer copyright"', 'div id="header"', 'aside class="widget"',
        'div class="disclaimer"', 'div class="popup modal"',
    ],
    "comments": ['div id="comments"', 'section class="comments"', 'div class="comment-list"', 'ol class="replies discussion"'],
    "form": ["form", 'form class="search"', 'form id="login"'],
}


class _Writer:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        out = ["".join(r.choices(_SYLLABLES, k=r.randint(1, 4))) for _ in range(r.randint(low, high))]
        stops = r.choice([0.0, 0.1, 0.2])
        return " ".join(w + r.choice(".,") if r.random() < stops else w for w in out)

    def wrap(self, opening: str, inner: str, mark: str = "") -> str:
        return f"<{opening}{mark}>{inner}</{opening.split()[0]}>"

    def links(self) -> str:
        r = self.random
        items = [f'<a href="/{i}">{self.words(1, 4)}</a>' for i in range(r.randint(2, 12))]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if r.random() < 0.6 else " ".join(items)

    def other(self, kind: str | None = None) -> str:
        r = self.random
        kind = kind or r.choices(list(OTHER), [5, 6, 1, 1])[0]
        if kind == "links":
            inner = self.links()
        elif kind == "form":
            inner = f"<label>{self.words(1, 5)}</label><input><button>{self.words(1, 2)}</button>"
        elif kind == "comments":
            inner = "".join(f'<div class="comment"><b>{self.words(1, 2)}</b><p>{self.words(3, 60)}</p></div>' for _ in range(r.randint(1, 6)))
        else:
            text = self.words(2, 40)
            inner = text if r.random() < 0.6 else f"<p>{text}</p>"
        return self.wrap(r.choice(OTHER[kind]), inner, " data-other")

    def block(self) -> str:
        r = self.random
        kind = r.random()
        if kind < 0.72:
            text = self.words(1, r.choice([4, 15, 60, 150]))
            if r.random() < 0.15:
                text += f' <a href="/x">{self.words(1, 5)}</a> ' + self.words(1, 20)
            if r.random() < 0.15:
                text = f"<b>{text}" + r.choice(["</b>", "<br>"])
            return f"<p>{text}" + ("</p>" if r.random() < 0.9 else "")
        if kind < 0.82:
            return f"<h2>{self.words(1, 8)}</h2>"
        if kind < 0.9:
            return "<ul>" + "".join(f"<li>{self.words(1, 20)}</li>" for _ in range(r.randint(1, 6))) + "</ul>"
        if kind < 0.95:
            return f"<blockquote>{self.words(4, 40)}</blockquote>"
        return "<table>" + "".join(f"<tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr>" for _ in range(r.randint(1, 5))) + "</table>"

    def page(self) -> str:
        r = self.random
        blocks = [self.block() for _ in range(r.choice([0, 1, 1, 2, 4, 8, 15]))]
        if not blocks or r.random() < 0.8:
            blocks.insert(0, f"<h1>{self.words(1, 12)}</h1>")
        for _ in range(r.choice([0, 0, 0, 1, 2])):  # something foreign between the paragraphs
            blocks.insert(r.randint(1, len(blocks)), self.other())
        article = self.wrap(r.choice(ARTICLE), "".join(blocks), " data-main")
        around = [self.other() for _ in range(r.randint(1, 5))]
        at = r.randint(0, len(around))
        body = "".join(around[:at]) + article + "".join(around[at:])
        if r.random() < 0.4:
            body = self.wrap(r.choice(["div", 'div class="wrapper"', 'div id="page"', 'div class="container"']), body)
        return f"<html><head><title>{self.words(1, 8)}</title></head><body>{body}</body></html>"


def sample_pages(number: int, seed: int = 1) -> list[str]:
    """``number`` pages; equal seeds give equal pages."""
    writer = _Writer(seed)
    return [writer.page() for _ in range(number)]

