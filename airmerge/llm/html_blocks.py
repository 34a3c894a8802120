"""Cutting a web page into the leaf blocks of its element tree, as a browser would show them."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?
    | ([^<]++|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")

# HTML's elements without content, those that start a new block of text, and the pictures and
# controls, whose content is no running text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)

# The open elements that a start tag closes, besides a paragraph.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"td", "th", "tr"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("dd", "dt"), {"dd", "dt"}) | dict.fromkeys(
    ("td", "th"), {"td", "th"}
)


class Element(NamedTuple):
    """A block element. ``parent`` is a position in the page's list, whose first is the page."""

    tag: str
    attributes: dict[str, str]
    parent: int


class Block(NamedTuple):
    """A run of text in an ``element``, and how many of its characters are ``linked``."""

    element: int
    text: str
    linked: int


def _parse_attributes(source: str) -> dict[str, str]:
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


def _is_visible(tag: str, attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    # A page that hides all of itself is waiting for a script.
    return tag not in _NON_TEXT_TAGS and (not is_hidden or tag in ("html", "body"))


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """List the block elements and the blocks of visible text. Only block tags end a block."""
    elements, blocks, stack, is_open, pieces = (
        [Element("", {}, 0)],
        [],
        [],
        Counter(),
        [],
    )
    holder, shown, linked = 0, True, 0

    def end_block() -> None:
        nonlocal linked
        if pieces and (text := " ".join("".join(pieces).split())):
            blocks.append(Block(holder, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        nonlocal holder, shown
        closed = None
        while is_open[tag] and closed != tag:
            closed, outer, shown = stack.pop()
            is_open[closed] -= 1
            if outer != holder:
                end_block()
                holder = outer

    for _, slash, tag, source, text in _TOKEN.findall(html):
        if text and shown:
            pieces.append(
                unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text
            )
            linked += len(pieces[-1]) if is_open["a"] else 0
        elif tag := tag.lower():
            is_block = tag in _BLOCK_TAGS and (
                shown or not any(is_open[one] for one in _NON_TEXT_TAGS)
            )
            if is_block:
                end_block()
            if slash:
                close(tag)
            elif tag not in _VOID_TAGS and not source.endswith("/"):
                ended = {"p", *_IMPLIED_END_TAGS.get(tag, ())} if is_block else ()
                while elements[holder].tag in ended:
                    close(elements[holder].tag)
                stack.append((tag, holder, shown))
                is_open[tag] += 1
                attributes = _parse_attributes(source)
                shown = shown and _is_visible(tag, attributes)
                if is_block:
                    elements.append(Element(tag, attributes, holder))
                    holder = len(elements) - 1
    end_block()
    return elements, blocks
