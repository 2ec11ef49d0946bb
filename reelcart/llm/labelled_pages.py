"""Labelled example pages, from which the main-text model learns.

The pages are put together at random from common parts of web sites. Which
part is main text is known by construction. Their words mean nothing. Some
sites name their parts, others use names that say nothing, or none, and some
use no elements with a meaning, so that the model also learns from layout.
"""

from __future__ import annotations

import random
from typing import NamedTuple

#: Words that sites use in class, id and role attributes for each kind of part.
NAMES = {
    "main": "article content post entry story main body text prose markdown single blog news page".split(),
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs toc tabs pagination pager toolbar links skip".split(),
    "header": "header masthead topbar banner branding logo tagline hero byline meta".split(),
    "footer": "footer copyright legal colophon contentinfo imprint bottom credits disclaimer".split(),
    "sidebar": "sidebar aside widget related rail complementary trending popular recommended more tags archive teaser".split(),
    "notice": "notice cookie cookies consent gdpr alert popup modal newsletter subscribe paywall message warning overlay privacy".split(),
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense dfp commercial".split(),
    "form": "form search login signup register contact feedback poll survey".split(),
    "comments": "comment comments discussion replies reply responses disqus reader readers reviews thread respond commentlist".split(),
    "share": "share sharing social follow facebook twitter buttons".split(),
}
#: Elements that hold each kind of part, besides div and section.
ELEMENTS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "notice": "dialog", "advert": "aside", "form": "form"}
#: Names that say nothing about the part.
NEUTRAL = "row col box block inner outer wrap left right flex grid item px py mt text sm lg section unit cell area".split()


class Site(NamedTuple):
    """How a site marks up its pages."""

    draw: random.Random
    names: str
    plain: bool
    paragraph: str

    def attribute(self, kind: str, keys: tuple[str, ...] = ("class",)) -> str:
        """A class, id or role attribute for a kind of part, or nothing on sites without names."""
        if self.names == "none":
            return ""
        known = NAMES[kind] if self.names == "telling" else NEUTRAL
        names = self.draw.choice(["-", " ", "_"]).join(self.draw.sample(known, self.draw.choice([1, 1, 2])))
        return f' {self.draw.choice(keys)}="{names}"'


def _words(draw: random.Random, low: int, high: int) -> str:
    return " ".join("".join(draw.choices("aeiounrstl", k=draw.randint(2, 8))) for _ in range(draw.randint(low, high)))


def _sentences(draw: random.Random, low: int, high: int) -> str:
    """Sentences; some texts lack punctuation or are very short, so that layout has to count for more than style."""
    if draw.random() < 0.3:
        return _words(draw, 1, 25)
    return " ".join(_words(draw, 1, 16).capitalize() + draw.choice("...?!") for _ in range(draw.randint(low, high)))


def _box(site: Site, kind: str, inner: str) -> str:
    draw, own = site.draw, ELEMENTS.get(kind)
    if own and not site.plain and draw.random() < 0.5:
        return f"<{own}{draw.choice(['', site.attribute(kind)])}>{inner}</{own}>"
    tag = "div" if site.plain else draw.choice(["div", "div", "section", "ul" if kind in ("menu", "share") else "div"])
    return f"<{tag}{site.attribute(kind, ('class', 'id', 'class', 'role'))}>{inner}</{tag}>"


def _links(site: Site, kind: str) -> str:
    draw = site.draw
    links = [f"<a href='#'>{_words(draw, 1, 3)}{draw.choice(['', '', '.', ','])}</a>" for _ in range(draw.randint(2, 7))]
    if draw.random() < 0.25:
        return _box(site, kind, draw.choice([" ", " | ", "<br>"]).join(links))
    return _box(site, kind, "".join(f"<li>{link}</li>" for link in links))


def _boilerplate(site: Site, kind: str) -> str:
    draw = site.draw
    if kind in ("menu", "share"):
        return _links(site, kind)
    if kind == "sidebar":
        link = lambda: f"<p><a href='#'>{_words(draw, 3, 12)}</a></p>"
        inner = draw.choice([link, lambda: f"<p>{_sentences(draw, 1, 3)}</p>"])
        return _box(site, kind, f"<h3>{_words(draw, 1, 3)}</h3>" + "".join(inner() for _ in range(draw.randint(1, 4))))
    if kind == "comments":
        tag, name = draw.choice(["div", "li", "div" if site.plain else "article", "p"]), site.attribute(kind)
        one = lambda: f"<{tag}{name}><b>{_words(draw, 1, 2)}</b><p>{_sentences(draw, 1, 5)}</p></{tag}>"
        return _box(site, kind, f"<h2>{_words(draw, 1, 2)}</h2>" * draw.randint(0, 1) + "".join(one() for _ in range(draw.randint(1, 5))))
    if kind == "form":
        return _box(site, kind, f"<label>{_words(draw, 1, 3)}</label><input><p>{_sentences(draw, 0, 1)}</p><button>{_words(draw, 1, 2)}</button>")
    if kind == "header":
        return _box(site, kind, f"<{draw.choice(['p', 'h1', 'h2', 'div'])}>{_words(draw, 1, 6)}")
    text = _sentences(draw, 1, 3) if draw.random() < 0.7 else _words(draw, 1, 8)
    if kind == "footer" and draw.random() < 0.5:
        text = f"© {text}"
    return _box(site, kind, draw.choice([text, f"<p>{text}</p>", f"<p>{text} <a href='#'>{_words(draw, 1, 2)}</a></p>"]))


def _main_part(site: Site) -> str:
    draw, kind = site.draw, site.draw.random()
    if kind < 0.7:
        text = _sentences(draw, 1, 7)
        return f"{text}<br><br>" if site.paragraph == "br" else f"<{site.paragraph}>{text}</{site.paragraph}>"
    if kind < 0.8:
        return f"<p>{_words(draw, 1, 4).capitalize()}{draw.choice('.. *')}</p>"
    if kind < 0.86:
        return f"<h2>{_words(draw, 1, 6)}</h2>"
    if kind < 0.92:
        return "<ul>" + "".join(f"<li>{_words(draw, 2, 12)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>"
    if kind < 0.96:
        return f"<blockquote>{_sentences(draw, 1, 3)}</blockquote>"
    return f"<table><tr><td>{_words(draw, 1, 4)}</td><td>{_words(draw, 1, 4)}</td></tr></table>"


def labelled_page(draw: random.Random) -> list[tuple[str, bool]]:
    """A page as pieces of HTML, each with whether its text is main text."""
    names = draw.choices(["telling", "neutral", "none"], [8, 2, 2])[0]
    site = Site(draw, names, names != "telling" and draw.random() < 0.7, draw.choice(["p"] * 8 + ["div", "br"]))
    pick = lambda kinds, low, high: [(_boilerplate(site, k), False) for k in draw.choices(kinds, k=draw.randint(low, high))]
    top = pick(["menu", "header", "notice", "advert", "form"], 1, 5)
    bottom = pick(["footer", "sidebar", "comments", "share", "notice", "advert", "menu", "form"], 1, 6)
    heading = [(f"<h1>{_words(draw, 2, 9)}</h1>", True)] if draw.random() < 0.8 else []
    body = heading + [(_main_part(site), True) for _ in range(draw.choice([1, 1, 2, 3, 4, 6, 8, 12]))]
    for piece in pick(["advert", "share", "sidebar", "notice", "form", "header", "menu"], 0, 3 if names == "telling" else 0):
        body.insert(draw.randint(0, len(body)), piece)
    body += pick(["comments", "share", "sidebar", "footer"], 0, 2)
    tag = draw.choice(["div", "div", "td"] if site.plain else ["article", "article", "main", "div", "section"])
    name = site.attribute("main") if tag in ("div", "section") or draw.random() < 0.4 else ""
    if draw.random() < 0.1:
        name = ""
    start, end = ("<table><tr><td>", "</td></tr></table>") if tag == "td" else (f"<{tag}{name}>", f"</{tag}>")
    wrap = draw.choice(["", '<div class="wrapper container">', '<div id="page">', "<div>" if site.plain else "<main>"])
    return [(f"<title>{_words(draw, 2, 8)}</title><body>{wrap}", False), *top, (start, False), *body, (end, False), *bottom]
