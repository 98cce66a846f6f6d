"""Split HTML pages into text blocks, each with its place in the page's tree."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't begin a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var".split()
)
#: Elements whose content is never page text.
UNSEEN = frozenset("script style noscript template svg math iframe object canvas audio video select textarea head title button fieldset dialog".split())
#: Elements whose content runs to their end tag, whatever it looks like.
RAW = frozenset("script style textarea title iframe noscript".split())
#: Elements and roles around a page's own text.
SURROUNDINGS = frozenset("nav footer aside menu navigation banner contentinfo complementary search".split())
#: Words in an element's class or id that name such parts.
SURROUNDING_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead "
    "topbar cookie cookies consent gdpr notice popup modal overlay comment comments disqus replies respond share sharing social related recommended newsletter "
    "subscribe signup login searchbox widget toolbar pagination pager copyright".split()
)
#: Words that turn a name into a statement about the page, as in "no-sidebar" or "comments-open".
STATES = frozenset("no not has with without open opened closed on off enabled disabled layout page".split())
#: Elements that hold the page's main text.
MAIN = frozenset(["article", "main"])

# A quote opens a value only behind an equals sign, as in browsers; a stray one is part of the tag.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_UNDISPLAYED = re.compile(r"display\s*:\s*none", re.I)
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Node:
    """An open element: its tag, the hash of its path from the root, and what is known of its content.

    ``noise`` elements aren't page text.  Those that only their names call so are
    ``doubtful``: a main part inside them is page text after all.
    """

    tag: str
    path: int
    noise: bool = False
    doubtful: bool = False
    main: bool = False
    children: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Block:
    """A run of text, white space collapsed; where it stands, and whether that place is named as main text."""

    path: int
    parent: int
    main: bool
    text: str


def name_hash(name: str) -> int:
    """A signed 64-bit hash of a name."""
    value = xxh3_64_intdigest(name.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def _names_surroundings(names: str) -> bool:
    """Whether one of an element's class names or its id names a part around the main text."""
    words = [set(_WORDS.findall(name)) for name in names.split()]
    return any(own & SURROUNDING_NAMES and not own & STATES for own in words)


def _opened(parent: Node, tag: str, attributes: str, main_seen: bool) -> Node:
    values = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
    hidden = "hidden" in values or values.get("aria-hidden", "").lower() == "true" or bool(_UNDISPLAYED.search(values.get("style", "")))
    sure = (parent.noise and not parent.doubtful) or hidden or tag in UNSEEN
    if tag in INLINE:  # part of a sentence, whatever its name
        return Node(tag, parent.path, parent.noise or sure, parent.doubtful and not sure, parent.main, parent.children)
    style, role = values.get("class", "").lower(), values.get("role", "").lower()
    named = _names_surroundings(f"{style} {values.get('id', '').lower()}")
    main = tag in MAIN or role == "main"
    sure = sure or tag in SURROUNDINGS or role in SURROUNDINGS or (tag == "header" and not parent.main)
    if tag in ("html", "body"):
        doubtful = False
    elif main:
        # A reader's comment may be an article too, but not the page's first, and it is named as one.
        doubtful = parent.doubtful if main_seen else parent.doubtful and named
        doubtful = doubtful or (named and parent.main)
    else:
        doubtful = parent.doubtful or named or ("header" in style.split() and not parent.main) or (tag == "form" and parent.tag != "body")
    label = f"{tag}.{style}{' role=main' if role == 'main' else ''}"
    parent.children.append(label)
    return Node(tag, name_hash(f"{parent.path}>{label}"), sure or doubtful, doubtful and not sure, parent.main or main)


def page_blocks(html: str | None) -> tuple[list[Block], dict[int, int]]:
    """The visible text blocks of a page outside its named surroundings, and the style of every element.

    A style is the hash of the sequence of an element's children.  Pages may be
    cut off or badly nested; a null page has no blocks.
    """
    html = html or ""
    stack = [Node("", 0)]
    blocks: list[Block] = []
    styles: dict[int, int] = {}
    pieces: list[str] = []
    main_seen = False

    def finish_block() -> None:
        node = next(n for n in reversed(stack) if n.tag not in INLINE)
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            above = [n for n in stack if n.tag not in INLINE]
            blocks.append(Block(node.path, above[-2].path if len(above) > 1 else 0, node.main, text))

    def close(count: int) -> None:
        if any(n.tag not in INLINE for n in stack[count:]):
            finish_block()
        while len(stack) > count:
            node = stack.pop()
            if node.tag not in INLINE and not node.noise:
                styles[node.path] = name_hash(" ".join(node.children))

    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        if not stack[-1].noise:
            pieces.append(unescape(html[at : found.start() if found else len(html)]))
        if not found:
            break
        at = found.end()
        ending, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if ending:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if place:
                close(place)
        elif tag in VOID:
            pieces.append(" ")
            if tag == "hr":
                finish_block()
        else:
            if tag not in INLINE:
                same = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}.get(tag, ("p",))
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in same:
                        close(i)
                        break
                    if stack[i].tag not in INLINE:
                        break
                finish_block()
            node = _opened(stack[-1], tag, attributes, main_seen)
            main_seen = main_seen or (node.main and not node.noise)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif not attributes.endswith("/") or tag not in UNSEEN:
                stack.append(node)
    close(1)
    finish_block()
    return blocks, styles
