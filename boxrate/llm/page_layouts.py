"""Labelled web pages of many layouts, to train the extraction of main texts.

Pages are put together from parts as sites have them: menus, notices, adverts, forms,
comments and an article. Names of classes, elements, order and length vary. Elements
with main text carry the attribute ``data-main``.
"""

from __future__ import annotations

from random import Random

#: Class names of an article's container, and of each kind of part that isn't main text.
ARTICLE = ["article", "article-body", "content", "main-content", "post", "post-content", "entry-content", "entry", "story", "story-body", "text", "body-text", "main", "page-content"]
OTHERS = {
    "menu": ["nav", "menu", "navbar", "main-nav", "navigation", "site-menu", "breadcrumb", "breadcrumbs", "pagination", "toc"],
    "header": ["header", "site-header", "masthead", "top", "topbar", "logo", "branding", "banner"],
    "footer": ["footer", "site-footer", "copyright", "legal", "bottom", "colophon", "imprint"],
    "sidebar": ["sidebar", "side", "widget", "widget-area", "related", "recommended", "popular", "more-stories", "tags", "archive"],
    "notice": ["notice", "cookie", "cookie-notice", "cookie-banner", "consent", "gdpr", "alert", "message", "popup", "modal", "disclaimer"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner-ad", "adsense"],
    "form": ["form", "search", "search-form", "newsletter", "subscribe", "signup", "login", "contact-form"],
    "comments": ["comments", "comment", "comment-list", "discussion", "replies", "reader-comments", "responses", "disqus"],
    "share": ["share", "social", "share-buttons", "follow", "byline-tools"],
}
#: Elements that such parts often have in place of div.
ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section", "notice": "aside"}
BEFORE = ["menu", "header", "notice", "advert", "form", "share", "sidebar"]
WITHIN = ["advert", "share", "form", "sidebar", "notice"]
AFTER = ["footer", "comments", "sidebar", "advert", "notice", "share", "menu", "form"]


def labelled_pages(count: int, seed: int) -> list[str]:
    """HTML of ``count`` pages; the same for the same seed."""
    return [_page(Random(f"{seed} {i}")) for i in range(count)]


def _words(random: Random, low: int, high: int) -> str:
    """A sentence or more of invented words."""
    words = ["".join(random.choices("aeinrstlodumhé", k=random.randint(1, 11))) for _ in range(random.randint(low, high))]
    ends = random.choice([".", ".", ".", "", ",", " &amp;", "%"])
    return " ".join(w + (ends if random.random() < 0.1 else "") for w in words).capitalize() + ends


def _length(random: Random) -> tuple[int, int]:
    """Paragraphs are of any length, down to a word."""
    return random.choice([(1, 2), (1, 12), (10, 60), (40, 150)])


def _element(random: Random, name: str, names: list[str], inside: str, plain: bool) -> str:
    if plain:
        return f"<{name}>{inside}</{name}>"
    attribute = random.choice(["class", "class", "id"])
    return f'<{name} {attribute}="{random.choice(names)}">{inside}</{name}>'


def _links(random: Random, count: int) -> str:
    return "".join(f'<li><a href="/{i}">{_words(random, 1, 4)}</a></li>' for i in range(count))


def _other(random: Random, kind: str, plain: bool) -> str:
    """A part of the given kind, which isn't main text."""
    if kind == "menu" or (kind == "sidebar" and random.random() < 0.5):
        inside = f"<ul>{_links(random, random.randint(2, 12))}</ul>"
    elif kind == "comments":
        inside = "".join(f'<div class="{random.choice(OTHERS[kind])}"><p>{_words(random, *_length(random))}</p></div>' for _ in range(random.randint(1, 6)))
    elif kind == "form":
        inside = f"<label>{_words(random, 1, 5)}</label><input><button>{_words(random, 1, 2)}</button>"
    else:
        text = _words(random, 1, random.choice([6, 25, 60]))
        inside = random.choice([text, text, f"<p>{text}</p>", f'{text} <a href="#">{_words(random, 1, 3)}</a>', f"&copy; {text}"])
    usual = ELEMENTS.get(kind, "div")
    # Without names only the elements' own kinds and the text can tell.
    name = usual if plain or random.random() < 0.5 else "div"
    return _element(random, name, OTHERS[kind], inside, (plain or random.random() < 0.4) and name != "div")


def _article(random: Random, plain: bool) -> str:
    parts = []
    if random.random() < 0.8:
        parts.append(f"<h1 data-main>{_words(random, 1, 12)}</h1>")
    for _ in range(random.choice([1, 2, 5, 12, 30])):
        text = _words(random, *_length(random))
        draw = random.random()
        if draw < 0.78:
            parts.append(f"<p data-main>{text}</p>")
        elif draw < 0.83:
            parts.append(f"<h2 data-main>{_words(random, 1, 8)}</h2>")
        elif draw < 0.88:
            parts.append("<ul>" + "".join(f"<li data-main>{_words(random, 1, 20)}</li>" for _ in range(random.randint(1, 6))) + "</ul>")
        elif draw < 0.91:
            parts.append(f"<blockquote data-main>{text}</blockquote>")
        elif draw < 0.94:
            parts.append(f'<p data-main>{text} <a href="/x">{_words(random, 1, 5)}</a> {_words(random, 1, 9)}</p>')
        elif draw < 0.96:
            parts.append(f"<table><tr><td data-main>{_words(random, 1, 5)}</td><td data-main>{_words(random, 1, 5)}</td></tr></table>")
        else:
            parts.append(_other(random, random.choice(WITHIN), False))
    name = random.choice(["article", "article", "main", "section", "div", "div"])
    inside = "".join(parts)
    if random.random() < 0.3:
        inside = _element(random, "div", ARTICLE, inside, random.random() < 0.3)
    return _element(random, name, ARTICLE, inside, plain or (name in ("article", "main") and random.random() < 0.6))


def _page(random: Random) -> str:
    plain = random.random() < 0.1
    before = [_other(random, kind, plain) for kind in random.sample(BEFORE, random.randint(0, 4))]
    after = [_other(random, kind, plain) for kind in random.sample(AFTER, random.randint(0, 4))]
    main = [_article(random, plain)] if random.random() < 0.97 else []
    body = "".join([*before, *main, *after])
    for _ in range(random.choice([0, 0, 1, 2])):
        body = _element(random, "div", ["page", "wrapper", "container", "site", "row", "col"], body, random.random() < 0.3)
    return f"<html><head><title>{_words(random, 1, 9)}</title></head><body>{body}</body></html>"
