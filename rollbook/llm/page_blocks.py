"""Parse an HTML page into leaf text blocks, each with flags inherited from its ancestor elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Flags that classify an element by its tag or by a keyword in its class, id or role.
TAG_FLAGS = {
    "article": "article",
    "main": "main",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset",
    "control": "button label legend option select",
    "list": "ul ol dl",
    "table": "table",
    "quote": "blockquote",
    "figure": "figure",
}
NAME_FLAGS = {
    "named_content": "article body content entry main post prose story text",
    "named_menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip tabs toolbar",
    "named_header": "banner hdr header logo masthead topbar",
    "named_footer": "colophon contentinfo copyright foot footer ftr legal",
    "named_sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "named_notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay popup",
    "named_advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "named_form": "login newsletter search share sharing signup social subscribe",
    "named_byline": "author byline meta tags",
    "named_comment": "comment commentlist comments discussion disqus replies reply respond responses",
}

# Flags are stored as a bitmask.
FLAG_BITS = {
    name: 1 << bit for bit, name in enumerate([*TAG_FLAGS, *NAME_FLAGS, "hidden"])
}

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline tags do not end a block, void tags end one but have no content, and non-rendered tags hide their content.
_INLINE_TAGS = frozenset(
    """a abbr acronym area b base bdi bdo big body cite code col data del dfn em embed font head html i img input ins
    kbd link mark meta nobr param picture q rp rt ruby s samp small source span strike strong sub sup time track tt u
    var wbr""".split()
)
_VOID_TAGS = frozenset(["hr", "frame"])
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist object svg template video".split()
)

# Elements that each start tag implicitly closes, in addition to an open paragraph.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|is|no|with|tag|category)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_FLAG_BY_TAG = {
    tag: FLAG_BITS[flag] for flag, tags in TAG_FLAGS.items() for tag in tags.split()
}
_FLAG_BY_TAG |= dict.fromkeys(_NON_RENDERED_TAGS, FLAG_BITS["hidden"])
_FLAG_BY_NAME = {
    word: FLAG_BITS[flag]
    for flag, words in NAME_FLAGS.items()
    for word in words.split()
}


@dataclass(eq=False)
class Element:
    """A block-level element spanning ``blocks[first:end]``. ``marks`` is a bitmask of its own and inherited flags."""

    tag: str
    marks: int
    parent: Element | None
    first: int
    end: int = 0


class Block(NamedTuple):
    """Text between block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page: its ``title``, visible ``blocks`` and ``elements`` in document order. Tolerates malformed HTML."""

    def __init__(self, html: str) -> None:
        self.title = ""
        self.blocks: list[Block] = []
        self.elements = [Element("", 0, None, 0)]
        self._open = list(self.elements)
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0

        position = 0
        for match in _MARKUP.finditer(html):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            raw_tag, raw_text, closing_slash, tag, attributes = match.groups()
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
            elif raw_tag and raw_tag.lower() == "title" and not self.title:
                self.title = " ".join(_decode_entities(raw_text).split())
        self._add_text(html[position:])
        self._end_block()
        while self._open:
            self._close()

    def _add_text(self, raw_text: str) -> None:
        self._pieces.append(text := _decode_entities(raw_text))
        if self._link_depth:
            self._link_chars += len(text.strip())

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in _INLINE_TAGS:
            if tag == "a":
                self._link_depth = (
                    len(self._open) if "href" in attributes.lower() else 0
                )
        elif tag == "br":
            self._pieces.append(" ")
        elif is_closing:
            if self._open_tags[tag] or tag == "p":
                self._end_block()
            while self._open_tags[tag] and self._close().tag != tag:
                pass
        else:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[-1].tag in _CLOSED_BY.get(
                tag, ()
            ):
                self._close()
            if tag not in _VOID_TAGS and not attributes.endswith("/"):
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        parent = self._open[-1]
        # Ancestors of <main> are just layout wrappers, so it inherits only the hidden flag.
        inherited_flags = (
            parent.marks & FLAG_BITS["hidden"] if tag == "main" else parent.marks
        )
        flags = (
            inherited_flags
            | _FLAG_BY_TAG.get(tag, 0)
            | (_parse_attribute_flags(attributes) if attributes else 0)
        )
        self.elements.append(element := Element(tag, flags, parent, len(self.blocks)))
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self) -> Element:
        if len(self._open) == self._link_depth:
            self._link_depth = 0
        element = self._open.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text and not self._open[-1].marks & FLAG_BITS["hidden"]:
                self.blocks.append(Block(text, self._link_chars, self._open[-1]))
            self._pieces, self._link_chars = [], 0


def _decode_entities(text: str) -> str:
    """Decode character references. Numeric references too long for Python to parse are treated as out of range."""
    return unescape(
        re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        if "&#" in text
        else text
    )


def _parse_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD.findall(_STATE_CLASS_PATTERN.sub("", value)):
                flags |= _FLAG_BY_NAME.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            flags |= FLAG_BITS["hidden"]
    return flags
