"""Text blocks of an HTML page, each with the elements that hold it.

Made for crawled pages: tags may be unclosed, stray or cut off. An element's path is
its ancestors' names and classes, digits left out, as a 64-bit hash.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*+>", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Classes that tell what a wrapper holds or lacks, such as ``with-sidebar``.
_ABOUT = re.compile(r"\b(?:has|with|no|without)-[\w-]+")

#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Blocks whose end tag may be missing; they end the text before them and hold nothing open.
OPEN_ENDED = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6 hr thead tbody tfoot caption option optgroup meta link base area col embed source track param input".split())
#: Elements whose content is no markup, up to their own end tag.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that never hold an article's text.
OUTSIDE = frozenset("head nav footer aside form noscript template svg math canvas object audio video button select dialog menu".split())
#: Elements that hold the article where a page has them.
ARTICLE = frozenset(("article", "main"))
#: Words of a class, id or role that mark an element as no part of the article.
OUTSIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer login masthead menu modal "
    "nav navbar navigation newsletter notice notices popup promo promotion related replies search share sharing sidebar social sponsor sponsored subscribe toolbar topbar".split()
)


class Block(NamedTuple):
    """A run of text between block tags; white space is single, references are decoded."""

    text: str
    #: Hashes of the elements around it, the outermost first.
    path: tuple[int, ...]
    #: In an ``article`` or ``main`` element.
    in_article: bool
    #: In an element that by its name is no part of an article.
    outside: bool
    #: Characters inside links.
    linked: int


class _Element(NamedTuple):
    tag: str
    path: tuple[int, ...]
    in_article: bool
    outside: bool


def _opened(parent: _Element, tag: str, attributes: str) -> _Element:
    names = " ".join(" ".join(m) for m in _NAMES.findall(attributes)).lower() if attributes and tag not in ("html", "body") else ""
    names = _ABOUT.sub("", names)
    words = _WORD.findall(names)
    digest = xxhash.xxh64_intdigest(" ".join([str(parent.path[-1]) if parent.path else "", tag, *words])) >> 1
    in_article = parent.in_article or tag in ARTICLE or "main" in names.split()
    # A header inside an article holds its title; elsewhere it is the page's.
    header = (tag == "header" or "header" in words) and not in_article
    outside = parent.outside or tag in OUTSIDE or header or not OUTSIDE_WORDS.isdisjoint(words)
    # Beyond 64 levels, elements share the path of the last one, so that deep nesting stays linear.
    path = parent.path + (digest,) if len(parent.path) < 64 else parent.path
    return _Element(tag, path, in_article, outside)


def blocks(html: str) -> list[Block]:
    """All blocks that hold text, in page order; scripts, styles and comments are left out."""
    found: list[Block] = []
    root = _Element("", (), False, False)
    stack, pieces = [root], []
    linked = links = at = 0
    open_tags: dict[str, int] = {}

    def close_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                top = stack[-1]
                found.append(Block(text, top.path, top.in_article, top.outside, min(linked, len(text))))
            pieces.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(unescape(text) if "&" in text else text)
            if links:
                linked += len(pieces[-1])

    while mark := _MARKUP.search(html, at):
        take(html[at:mark.start()])
        at = mark.end()
        if mark[2] is None:
            continue
        closing, tag = mark[1], mark[2].lower()
        if tag in RAW and not closing:
            close_block()
            end = re.compile(rf"</{tag}\b[^>]*+>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                pieces.append(" ")
        elif tag in OPEN_ENDED or tag in RAW:
            close_block()
        elif closing:
            close_block()
            if open_tags.get(tag):
                while stack[-1].tag != tag:
                    open_tags[stack.pop().tag] -= 1
                stack.pop()
                open_tags[tag] -= 1
        else:
            close_block()
            if tag == "body":  # ends a head that was left open
                stack, open_tags = [root], {}
            stack.append(_opened(stack[-1], tag, mark[3]))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    take(html[at:])
    close_block()
    return found
