"""Labelled web pages to train main-text extraction.

The pages are invented.  Each is put together from parts as sites write them: a
part has a role, a tag and the attributes seen on such parts; the attribute
``data-label`` says whether its text is main text (1) or not (0).
"""

from __future__ import annotations

import random

MAIN = [*["article"] * 8, 'article class="post"', "main", 'div class="article-body"', 'div class="post-content"', 'div class="entry-content"', 'div id="content"',
        'section class="story"', 'div class="main-text"', 'div role="main"', 'div itemprop="articleBody"', 'div class="post"']
ASIDE_TOP = ["nav", "header", 'div class="menu"', 'ul class="navigation"', 'div class="breadcrumb"', 'div id="header"', 'div class="topbar"',
             'div class="nav-bar"', 'div role="navigation"', 'div class="masthead"', 'div class="skip-links"', "nav"]
NOTICE = ['div class="cookie-notice"', 'div class="ad"', 'div class="advert"', 'div id="ad-banner"', 'div class="consent"', 'div class="popup"',
          'aside class="promo"', 'div class="sponsored"', 'div class="notice"', 'div class="newsletter"', 'div role="dialog"', 'div role="alert"',
          'div class="cookie-banner"', 'div class="ads"', 'div class="advertisement"', 'div class="subscribe-box"', 'div class="gdpr"']
FORM = ["form", 'form class="search"', 'form class="login"', 'form id="subscribe"', "fieldset", 'div class="search-form"']
SIDE = ["aside", 'div class="sidebar"', 'div class="widget"', 'div class="related"', 'section class="recommended"', 'div id="sidebar"',
        'div class="share-buttons"', 'div class="social"', 'div class="tags"', 'ul class="most-read"', 'div role="complementary"', 'div class="related-posts"']
COMMENTS = ['section class="comments"', 'div id="comments"', 'div class="comment-list"', 'ol class="comments"', 'div class="replies"',
            'div id="disqus_thread"', 'section id="reader-comments"', 'div class="discussion"', 'div class="user-comments"']
END = ["footer", 'div class="footer"', 'div id="footer"', 'div class="copyright"', 'div role="contentinfo"', 'div class="legal"', "footer"]
PLAIN = ["div", 'div class="wrapper"', 'div class="container"', 'div id="page"', 'div class="row"', 'div class="layout"']


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    """HTML of ``count`` labelled pages, always the same for a seed."""
    draw = random.Random(seed)

    def text(least: int, most: int) -> str:
        words = ["".join(draw.choices("aeinorstlumdc", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
        return " ".join(w + draw.choice([".", ",", "", "", "", "", ""]) for w in words).capitalize() + "."

    def element(kind: str, label: int, inner: str) -> str:
        return f'<{kind} data-label="{label}">{inner}</{kind.split()[0]}>'

    def links(n: int) -> str:
        items = "".join(element("li", 0, f'<a href="#">{text(1, 3)}</a>') for _ in range(n))
        return element("ul", 0, items) if draw.random() < 0.7 else items

    def paragraphs(n: int, label: int, longest: int = 60) -> str:
        return "".join(element("p", label, text(1, longest)) for _ in range(n))

    def beside(kinds: list[str]) -> str:
        inner = draw.choice([links(draw.randint(2, 6)), paragraphs(draw.randint(1, 3), 0, 25), text(2, 20),
                             element("h3", 0, text(1, 4)) + links(3), element("div", 0, text(3, 25))])
        return element(draw.choice(kinds), 0, inner)

    def comments() -> str:
        one = ['div class="comment"', "li", "article", 'div class="reply"', "div"]
        return element(draw.choice(COMMENTS), 0, element("h2", 0, text(1, 3)) + "".join(
            element(draw.choice(one), 0, paragraphs(draw.randint(1, 2), 0, 50)) for _ in range(draw.randint(1, 5))))

    def article() -> str:
        parts = [element("h1", 1, text(2, 10))] if draw.random() < 0.8 else []
        plain = draw.random() < 0.5
        for _ in range(draw.choice([0, 1, 2, 3, 5, 10, 25, 60]) if parts else 3):
            parts.append(paragraphs(1, 1, 90) if plain else draw.choice([
                paragraphs(1, 1, 90), paragraphs(1, 1, 90), paragraphs(1, 1, 5), element("h2", 1, text(1, 6)),
                element("ul", 1, "".join(element("li", 1, text(2, 12)) for _ in range(3))), element("blockquote", 1, text(5, 30)),
                element("div", 1, text(5, 50)), element("pre", 1, text(4, 20)),
                element("table", 1, element("tr", 1, element("td", 1, text(1, 4)) + element("td", 1, text(1, 4)))),
                element("section", 1, element("h2", 1, text(1, 5)) + paragraphs(2, 1)),
                element("figure", 1, element("figcaption", 1, text(3, 12))),
            ]))
        if draw.random() < 0.35:
            parts.insert(draw.randint(1, len(parts)), beside(draw.choice([NOTICE, SIDE, FORM])))
        if draw.random() < 0.2:
            parts.append(comments())
        kind = draw.choice(MAIN)
        inner = "".join(parts)
        if draw.random() < 0.25:
            inner = element(draw.choice(["div", 'div class="text"', 'div class="body"']), 1, inner)
        return element(kind, 1, inner)

    pages = []
    for number in range(count):
        if number % 20 == 0:  # nothing but text, in paragraphs or without any markup
            inner = element("h1", 1, text(1, 8)) * draw.randint(0, 1) + paragraphs(draw.randint(1, 4), 1)
            pages.append(draw.choice([text(1, 60), inner, f'<html><body data-label="1">{inner}</body></html>', f'<body data-label="1">{text(2, 60)}</body>']))
            continue
        parts = [beside(ASIDE_TOP) for _ in range(draw.randint(1, 2))] + [beside(NOTICE) for _ in range(draw.randint(0, 2))]
        parts += [article()] + [beside(SIDE) for _ in range(draw.randint(0, 2))]
        parts += [comments()] * (draw.random() < 0.35) + [beside(FORM)] * (draw.random() < 0.3) + [beside(END)] * (draw.random() < 0.9)
        body = "".join(parts)
        if draw.random() < 0.4:
            body = element(draw.choice(PLAIN), 0, body)
        pages.append(f'<html><head><title>{text(2, 6)}</title></head><body data-label="0">{body}</body></html>')
    return pages
