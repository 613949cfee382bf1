"""A forgiving reader of HTML into trees, and the text blocks of a tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
# Elements that hold no article text, and words in class, id or role that mark others of the kind.
ASIDE_TAGS = frozenset("head script style template noscript iframe object svg canvas nav menu footer header aside form button select textarea dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs header footer "
    "sidebar aside widget related notice cookie cookies consent newsletter subscribe signup share social comment comments respond replies "
    "complementary contentinfo search popup modal".split())

# A class such as "no-sidebar" or "has-comments" tells what stands elsewhere on the page, not what the element is.
ELSEWHERE = frozenset("no not has with without".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("html body table ul ol dl div article section main td th".split())


@dataclass
class Node:
    """An element: its tag, whether it stands beside the article, and its elements and texts in order."""

    tag: str
    beside: bool = False
    children: list = field(default_factory=list)


def parse(page: str) -> Node:
    """Read a page; missing and stray end tags are mended the way browsers mostly do."""
    root = Node("")
    open_, at = [root], 0
    while at < len(page):
        found = _TAG.search(page, at)
        if not found:
            open_[-1].children.append(page[at:])
            break
        if found.start() > at:
            open_[-1].children.append(page[at:found.start()])
        at = found.end()
        end, tag, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if end:
            _close(open_, {tag}, () if tag in BLOCKS else BLOCKS)
            continue
        if tag in BLOCKS and tag != "html" and tag != "body":
            _close(open_, {"p"}, _SCOPES)
        if tag in _CLOSED_BY:
            _close(open_, _CLOSED_BY[tag], _SCOPES - {"td", "th", "tr"} if tag == "tr" else _SCOPES - _CLOSED_BY[tag])
        marks = _marks(rest) if "=" in rest else ()
        node = Node(tag, tag in ASIDE_TAGS or tag not in ("html", "body", "article", "main") and not ASIDE_WORDS.isdisjoint(marks))
        open_[-1].children.append(node)
        if tag in RAW:
            stop = re.compile(rf"</{tag}\s*>?", re.I).search(page, at)
            node.children.append(page[at:stop.start() if stop else len(page)])
            at = stop.end() if stop else len(page)
        elif tag not in VOID and not rest.endswith("/"):
            open_.append(node)
    return root


def _marks(attributes: str) -> set[str]:
    """The words of an element's class, id and role that say what it is."""
    names = [re.split("[_-]+", name) for found in _MARKS.findall(attributes) for name in "".join(found).lower().split()]
    return {word for words in names if words[0] not in ELSEWHERE for word in words}


def _close(open_: list[Node], tags: set[str], stops) -> None:
    """Close the innermost open element of ``tags``, unless an element of ``stops`` is nearer."""
    for k in range(len(open_) - 1, 0, -1):
        if open_[k].tag in tags:
            del open_[k:]
            return
        if open_[k].tag in stops:
            return


def texts(node: Node) -> Iterator[str]:
    """The article's blocks of text under a node, white space made single, character references decoded."""
    parts: list[str] = []

    def block() -> Iterator[str]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield text

    todo: list = [node]
    while todo:
        item = todo.pop()
        if item is None:
            yield from block()
        elif isinstance(item, str):
            parts.append(item)
        elif item.beside and item is not node:
            continue
        else:
            if item.tag in ("br", "td", "th"):
                parts.append(" ")
            if item.tag in BLOCKS:
                yield from block()
                todo.append(None)
            todo.extend(reversed(item.children))
    yield from block()
