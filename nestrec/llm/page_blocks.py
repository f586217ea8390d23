"""Web pages as sequences of text blocks, each with the path of elements it lies in."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np

#: Elements that start and end a block of text; all others run on within a line.
BLOCK = frozenset("""address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol optgroup option p pre section select summary table tbody td
    tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose start ends an open element of the second group.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
#: What follows an element's name up to the end of its tag. Quotes only count as such at the start of a value.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)|[^>])*+"""
#: Comments, elements whose content is not page text, and tags. Names end at white space, a slash or the end of the tag,
#: so ``<title-card>`` is no title. Without an end tag, scripts and styles run to the end of the page, other such elements to its body at most.
TOKEN = re.compile(
    rf"""<!--(?:.*?-->|.*)|<svg(?=[\s/>]){ATTRIBUTES}(?<=/)>"""
    rf"""|<(?P<code>script|style)(?=[\s/>])(?:.*?</(?P=code)(?=[\s/>])[^>]*+(?:>|\Z)|.*)"""
    rf"""|<(?P<raw>template|noscript|textarea|title|svg|iframe)(?=[\s/>]){ATTRIBUTES}(?:>|\Z)"""
    rf"""(?P<inside>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|(?=</head[\s>]|<body[\s>])|\Z)"""
    rf"""|<(?P<end>/)?(?P<name>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 384, 64, 5
VECTOR_SIZE = PATH_SIZE + WORD_SIZE + SHAPE_SIZE


@lru_cache(maxsize=1 << 14)
def _names(tag: str, attributes: str) -> tuple[str, ...]:
    """An element's name and the words of its class, id and role."""
    words = PARTS.findall(" ".join("".join(m) for m in NAMES.findall(attributes))) if "=" in attributes else []
    return (tag, *(f".{w.lower()}" for w in words))


def pieces(page: str) -> Iterator[tuple[str, re.Match | None]]:
    """The page's text between its tags, as written, each piece with the match of ``TOKEN`` that follows it; None at the end."""
    at = 0
    for token in TOKEN.finditer(page):
        yield page[at:token.start()], token
        at = token.end()
    yield page[at:], None


def blocks(page: str | None) -> list[tuple[str, tuple, float]]:
    """Blocks in page order: text, path of open elements, and the share of its characters in links.

    Character references are decoded, white space is made single spaces and trimmed, and blocks
    without text are left out. Unclosed and stray tags are tolerated.
    """
    found, path, text, linked, in_link = [], [], [], 0, 0

    def settle() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split()) if text else ""
        if line:
            found.append((line, tuple(names for _, names in path), min(1.0, linked / len(line))))
        text.clear()
        linked = 0
    for piece, token in pieces(page or ""):
        if piece:
            text.append(piece)
            linked += len(piece) * (in_link > 0)
        if not token or not token["name"]:
            continue
        name = token["name"].lower()
        if name == "br":
            text.append(" ")
        elif name == "a":
            in_link = 0 if token["end"] else 1
        if name not in BLOCK:
            continue
        settle()
        if token["end"]:
            if any(tag == name for tag, _ in path):
                while path.pop()[0] != name:
                    pass
        elif name not in VOID:
            while path and path[-1][0] in CLOSES.get(name, {"p"}):
                path.pop()
            path.append((name, _names(name, token["attributes"])))
    settle()
    return found


@lru_cache(maxsize=1 << 14)
def _path_slots(path: tuple) -> np.ndarray:
    """Slots of the names along a path; the innermost elements count again by their distance."""
    names = {n for element in path for n in element}
    names |= {f"{i} {n}" for i, element in enumerate(path[:-4:-1]) for n in element}
    return np.unique([crc32(n.encode()) % PATH_SIZE for n in names]).astype(np.int64)


def vectors(page: list[tuple[str, tuple, float]]) -> np.ndarray:
    """One row per block: its hashed path, its hashed words, and its shape."""
    out = np.zeros((len(page), VECTOR_SIZE), np.float32)
    for row, (text, path, linked) in zip(out, page, strict=True):
        row[_path_slots(path)] = 1
        words = [crc32(w.encode()) % WORD_SIZE for w in text.lower().split()]
        counts = np.bincount(words, minlength=WORD_SIZE)
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] = counts / np.linalg.norm(counts) / 2
        row[-SHAPE_SIZE:] = (np.log1p(len(words)) / 4, linked, text[-1] in ".!?", "©" in text, 1)
    return out
