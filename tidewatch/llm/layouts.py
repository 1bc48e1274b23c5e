"""Page layouts with known main text, to train the block labeller on.

Layouts combine containers and class names that are common on the web, in
many orders and depths, around given texts. Each part is (opening tags,
texts, closing tags) with the label of its blocks.
"""

from __future__ import annotations

import html
import random

MAIN = ["article", "main", 'div class="content"', 'div class="post-body"', 'div id="main-content"', 'div class="entry-content"',
        'section class="article-body"', 'div class="story"', 'div itemprop="articleBody"', 'div class="text"']
# Opening tag, tag of each item, range of the number of items, range of words in an item.
AROUND = [
    ("nav", "li", (3, 9), (1, 3)), ('ul class="menu"', "li", (3, 9), (1, 3)), ('div class="navbar"', "a", (3, 8), (1, 2)),
    ("header", "div", (1, 3), (1, 6)), ('div id="header"', "p", (1, 2), (2, 8)), ('div class="breadcrumb"', "span", (2, 4), (1, 2)),
    ("footer", "p", (1, 3), (3, 15)), ('div class="footer"', "li", (2, 8), (1, 4)), ('div id="footer"', "p", (1, 2), (4, 15)),
    ("aside", "p", (1, 4), (3, 25)), ('div class="sidebar"', "li", (3, 8), (2, 8)), ('div id="sidebar"', "p", (1, 4), (5, 25)),
    ('div class="ad"', "", (1, 1), (3, 18)), ('div class="advert"', "p", (1, 2), (3, 20)), ('div class="banner sponsored"', "p", (1, 2), (3, 15)),
    ('div class="cookie-notice"', "p", (1, 2), (6, 25)), ('div class="notice"', "p", (1, 2), (5, 25)), ('div role="alert"', "p", (1, 1), (5, 20)),
    ('div class="gdpr consent"', "p", (1, 2), (8, 25)), ('div class="popup newsletter"', "p", (1, 2), (5, 20)),
    ("form", "label", (1, 4), (1, 4)), ('form class="search"', "button", (1, 2), (1, 2)),
    ('div class="comments"', "p", (1, 8), (3, 60)), ('section id="comments"', "div", (1, 8), (3, 60)), ('ol class="comment-list"', "li", (1, 8), (3, 60)),
    ('div class="related"', "li", (2, 6), (4, 10)), ('div class="share social"', "a", (2, 5), (1, 2)), ('div class="author-bio"', "p", (1, 1), (8, 25)),
]
INSIDE = {"ad", "advert", "share", "notice", "banner", "related", "form", "aside", "popup"}


def words(source: list[str], rng: random.Random, low: int, high: int) -> str:
    """Words of a text, from a random place on."""
    own = rng.choice(source).split() or ["text"]
    start = rng.randrange(len(own))
    return " ".join((own[start:] + own)[:rng.randint(low, high)])


def around(source: list[str], rng: random.Random, kind: tuple) -> list[tuple[str, bool]]:
    opening, item, count, length = kind
    parts = [(f"<{opening}>", False)]
    for _ in range(rng.randint(*count)):
        text = html.escape(words(source, rng, *length))
        text = f'<a href="/x">{text}</a>' if item == "li" and rng.random() < 0.7 else text
        parts.append((f"<{item}>{text}</{item}>" if item else text, False))
    return [*parts, (f"</{opening.split()[0]}>", False)]


def page(source: list[str], rng: random.Random) -> list[tuple[str, bool]]:
    """Pieces of markup in page order; those that are main text are marked."""
    main = rng.choice(MAIN)
    inner: list[tuple[str, bool]] = [(f"<{main}>", False)]
    if rng.random() < 0.85:
        title = html.escape(words(source, rng, 1, 14))
        level = rng.choice(["h1", "h1", "h2"])
        inner.append((f"<{level}>{title}</{level}>", True))
    for _ in range(rng.choice([0, 1, 1, 2, 4, 8, 14, 25])):
        text = html.escape(words(source, rng, 1, rng.choice([2, 5, 30, 80, 150])))
        style = rng.random()
        if style < 0.1:
            inner.append((f"<p><b>{text}<br>", True))
        elif style < 0.17:
            inner.append((f"<h3>{text}</h3>", True))
        elif style < 0.22:
            inner += [("<ul>", False), *[(f"<li>{html.escape(words(source, rng, 1, 20))}</li>", True) for _ in range(3)], ("</ul>", False)]
        elif style < 0.26:
            inner.append((f"<blockquote>{text}</blockquote>", True))
        elif style < 0.31:
            inner += around(source, rng, rng.choice([k for k in AROUND if any(w in k[0] for w in INSIDE)]))
        else:
            inner.append((f"<p>{text}</p>", True))
    inner.append((f"</{main.split()[0]}>", False))
    before = [x for k in rng.sample(AROUND[:22], rng.randint(0, 4)) for x in around(source, rng, k)]
    after = [x for k in rng.sample(AROUND[6:], rng.randint(0, 5)) for x in around(source, rng, k)]
    wrap = rng.choice(["", "", "div", 'div class="wrapper"', 'div id="page"'])
    whole = before + inner + after
    return [(f"<{wrap}>", False), *whole, (f"</{wrap.split()[0]}>", False)] if wrap else whole
