"""Made-up web pages whose main text is known, to train the block labeller on."""

from __future__ import annotations

import html
import random

#: Containers of main text and of everything else: element, and words for its class or id.
MAIN = [("article", ""), ("article", "post"), ("main", ""), ("main", "content"), ("div", "content"), ("div", "article-body"), ("div", "post-content"),
        ("div", "entry-content"), ("section", "story"), ("div", "text"), ("div", "main"), ("section", "article"), ("div", "body"), ("div", "page-content")]
OTHER = {
    "menu": [("nav", ""), ("nav", "menu"), ("ul", "menu"), ("div", "nav"), ("div", "navigation"), ("div", "navbar"), ("div", "breadcrumb"),
             ("ul", "breadcrumbs"), ("div", "menu"), ("div", "toolbar"), ("nav", "pagination"), ("div", "pager"), ("div", "tags")],
    "header": [("header", ""), ("header", "site-header"), ("div", "header"), ("div", "masthead"), ("div", "banner"), ("div", "logo"), ("div", "topbar")],
    "footer": [("footer", ""), ("footer", "site-footer"), ("div", "footer"), ("div", "copyright"), ("div", "legal"), ("div", "bottom")],
    "sidebar": [("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "related"), ("div", "widget"), ("section", "recommended"),
                ("div", "popular"), ("div", "trending"), ("div", "share"), ("div", "social"), ("div", "author-bio"), ("div", "more")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"), ("div", "sponsored"), ("aside", "promo"), ("div", "sponsor"),
               ("section", "promotion"), ("div", "ad-banner")],
    "notice": [("div", "cookie-notice"), ("div", "cookie-banner"), ("div", "notice"), ("div", "consent"), ("div", "gdpr"), ("div", "popup"), ("div", "modal"),
               ("dialog", ""), ("div", "alert"), ("div", "newsletter"), ("div", "subscribe"), ("div", "paywall")],
    "form": [("form", ""), ("form", "search"), ("form", "login"), ("form", "signup"), ("form", "contact"), ("div", "search-form")],
    "comments": [("section", "comments"), ("div", "comments"), ("div", "comment-list"), ("ol", "commentlist"), ("div", "replies"), ("div", "responses"),
                 ("section", "discussion"), ("div", "disqus-thread")],
}
PHRASES = {
    "menu": ["Home", "About", "Contact", "Next", "Previous", "Inicio", "Accueil", "Startseite"], "header": ["Welcome", "Log in"],
    "footer": ["©", "© 2024 All rights reserved", "Privacy policy", "Terms of use", "Impressum", "Mentions légales"],
    "sidebar": ["Related", "Most read", "Share", "Follow us"], "advert": ["Advertisement", "Sponsored", "Buy now", "Anzeige", "Publicité"],
    "notice": ["This site uses cookies", "Accept all", "Subscribe to our newsletter"], "form": ["Search", "E-mail", "Password", "Send"],
    "comments": ["Reply", "Comments", "says:", "Great post!"],
}


PLAIN_SHARE = 0.15         # pages whose elements have no telling names


class Layout:
    """One random page; ``main`` collects the blocks of its main text.

    Where ``plain`` is set, containers are nameless or have names that say nothing, so only the text, its links and
    its place on the page tell what it is. Such a page has an article of whole sentences, and around it only what a reader could tell apart, too.
    """

    def __init__(self, rng: random.Random) -> None:
        self.rng, self.main, self.plain = rng, [], rng.random() < PLAIN_SHARE

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        sizes = [rng.randrange(1, 5) for _ in range(rng.randrange(low, high))]
        text = " ".join("".join(rng.choice("bcdfglmnprstvz") + rng.choice("aeiouéä") for _ in range(n)) for n in sizes)
        return text.capitalize() + rng.choice([".", ".", ".", "", "!", "?"])

    def element(self, tag: str, name: str, inside: str) -> str:
        if self.plain:
            tag = tag if tag in ("ul", "ol") else self.rng.choice(["div", "div", "section"])
            name = "".join(self.rng.choices("bcdfghjkmnpqrtvwxz", k=self.rng.randrange(1, 6))) if self.rng.random() < 0.5 else ""
        attribute = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inside}</{tag}>"

    def other(self, kind: str) -> str:
        rng = self.rng
        tag, name = rng.choice(OTHER[kind])
        lines = [rng.choice(PHRASES[kind]) if rng.random() < 0.4 else self.words(1, 6 if kind in ("menu", "form", "header") else 40)
                 for _ in range(rng.randrange(1, 7))]
        linked = rng.random() < (0.9 if kind == "menu" else 0.3)
        if self.plain:
            linked = kind == "menu"
            lines = [self.words(1, 4).rstrip(".!?") if linked and rng.random() < 0.6 else rng.choice(PHRASES[kind]) for _ in lines]
        lines = [f'<a href="/{i}">{html.escape(x)}</a>' if linked else html.escape(x) for i, x in enumerate(lines)]
        style = rng.choice(["li", "li", "p", "div", "span"]) if kind == "menu" else rng.choice(["p", "div", "li", "plain", "h3"])
        if tag in ("ul", "ol") or style == "li":
            inside = "".join(f"<li>{x}</li>" for x in lines)
            return self.element(tag, name, inside if tag in ("ul", "ol") else f"<ul>{inside}</ul>")
        return self.element(tag, name, " ".join(lines) if style in ("plain", "span") else "".join(f"<{style}>{x}</{style}>" for x in lines))

    def block(self, tag: str, low: int, high: int) -> str:
        text = self.words(low, high)
        self.main.append(text)
        if self.rng.random() < 0.2:
            first, _, rest = text.partition(" ")
            return f"<{tag}><b>{html.escape(first)}</b> {html.escape(rest)}</{tag}>"
        return f"<{tag}>{html.escape(text)}</{tag}>"

    def article(self) -> str:
        rng = self.rng
        parts = [self.block("h1", 2, 12)] if rng.random() < 0.8 else []
        for _ in range(rng.choice([1, 2, 3, 4, 8] if self.plain else [0, 1, 1, 2, 4, 8, 14])):
            kind = rng.random()
            if kind < 0.75:
                parts.append(self.block(rng.choice(["p", "p", "div"]) if self.plain else "p", 8 if self.plain else 1, 60))
            elif kind < 0.85:
                parts.append(self.block(rng.choice(["h2", "h3", "blockquote", "pre"]), 1, 25))
            elif kind < 0.93:
                parts.append("<ul>" + "".join(self.block("li", 1, 15) for _ in range(rng.randrange(1, 5))) + "</ul>")
            else:
                parts.append("<table><tr>" + "".join(self.block("td", 1, 5) for _ in range(3)) + "</tr></table>")
        for kind in ("advert", "sidebar", "form", "notice", "comments"):
            if rng.random() < 0.12 and not self.plain:
                parts.insert(rng.randrange(len(parts) + 1) if kind != "comments" else len(parts), self.other(kind))
        tag, name = rng.choice(MAIN)
        return self.element(tag, name, "".join(parts) or self.block("p", 3, 9))

    def page(self) -> str:
        rng = self.rng
        before = [k for k in (("header", "menu") if self.plain else ("notice", "header", "menu", "advert", "form")) if rng.random() < 0.5]
        after = [k for k in (("menu", "footer") if self.plain else ("sidebar", "advert", "comments", "menu", "form", "footer", "notice"))
                 if rng.random() < 0.4]
        body = "".join(self.other(k) for k in before) + self.article() + "".join(self.other(k) for k in after)
        for _ in range(rng.randrange(3)):
            body = self.element("div", rng.choice(["", "page", "wrapper", "container", "row", "site", "layout"]), body)
        return f"<html><head><title>x</title></head><body>{body}</body></html>"


def pages(number: int, seed: int) -> list[tuple[str, set[str]]]:
    """Random pages, each with the set of its main text's blocks."""
    rng = random.Random(seed)
    layouts = [Layout(rng) for _ in range(number)]
    return [(x.page(), {" ".join(t.split()) for t in x.main}) for x in layouts]
