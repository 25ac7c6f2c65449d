"""The block elements of one web page, and which of them belong to its main text."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

#: Elements that start a text block of their own; all others run on within a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
PROSE = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that never hold main text.
ASIDE = frozenset("aside dialog footer menu nav option search".split())
#: Elements that hold none either, unless they are wrapped around the page.
FORMS = frozenset("fieldset form".split())
#: Words in class, id or role that mark a part as something other than the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
    " disqus footer login menu modal nav navbar navigation newsletter notice notices overlay pagination popup promo promoted recommended related replies"
    " search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
HEADER_WORDS = frozenset("header masthead".split())
#: After these a word tells what stands beside a part (has-sidebar), not what the part is.
BESIDE = frozenset("has no with without".split())
#: A start tag that ends an open element of these kinds, up to the nearest element that may hold it.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

#: Elements whose content is no markup; without a closing tag they run to the end of the page.
RAW = frozenset("script style title textarea".split())
#: Other elements that hold no text of the page; without a closing tag only the start tag is skipped.
SKIPPED = frozenset("noscript template svg iframe object annotation annotation-xml select button audio video canvas".split())

_ATTRIBUTES = r"((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)"
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*){_ATTRIBUTES}>|<[!?/][^>]*>", re.S | re.I)
_RAW_ENDS = {tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>|\Z", re.I) for tag in RAW}
_SKIPPED_TAGS = re.compile(rf"<(/?)({'|'.join(sorted(SKIPPED))})(?=[\s/>]){_ATTRIBUTES}>", re.I)
#: The end of an attribute value without quotes; a slash there belongs to the value.
_BARE_VALUE = re.compile(r"=\s*[^\s\"']*/\Z")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """A block element; ``parts`` holds what its subtree's hash is made of.

    ``aside`` follows from the tag and is certain; ``marked`` follows from names and
    styles, which also stand on wrappers. ``chars`` leaves out what is certainly aside.
    """

    tag: str
    parent: Element | None
    aside: bool = False
    marked: bool = False
    header: bool = False
    holds_article: bool = False
    chars: int = 0
    parts: list[str] = field(default_factory=list)
    subtree: int = 0

    def up(self):
        """The element and everything around it, from the inside out."""
        element = self
        while element is not None:
            yield element
            element = element.parent


def _self_closed(attributes: str) -> bool:
    return attributes.endswith("/") and not _BARE_VALUE.search(attributes)


def _skipped_ends(source: str) -> dict[int, int]:
    """Where each skipped element ends, by where it starts; only those that have a closing tag of their own."""
    ends, opened = {}, {tag: [] for tag in SKIPPED}
    for found in _SKIPPED_TAGS.finditer(source):
        starts = opened[found[2].lower()]
        if not found[1]:
            if not _self_closed(found[3]):
                starts.append(found.start())
        elif starts:
            ends[starts.pop()] = found.end()
    return ends


def read_page(source: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All block elements and the text blocks, each with the element that holds it, in page order."""
    root = Element("", None)
    elements, blocks, words = [root], [], []
    here, at, skipped_ends = root, 0, None
    open_tags = Counter()

    def end_block() -> None:
        text = " ".join(html.unescape("".join(words)).split()) if words else ""
        words.clear()
        if text:
            blocks.append((here, text))
            here.parts.append(text)
            here.chars += len(text)

    def close(element: Element) -> None:
        nonlocal here
        while here is not element.parent:
            here.subtree = xxhash.xxh3_64_intdigest("\x00".join([here.tag, *here.parts]).encode("utf-8", "replace")) >> 1
            here.parent.parts.append(f"\x01{here.subtree}")
            if here.holds_article or not here.aside:
                here.parent.chars += here.chars
            open_tags[here.tag] -= 1
            here = here.parent

    while found := _MARKUP.search(source, at):
        if found.start() > at:
            words.append(source[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if tag == "br":
            words.append(" ")
        if tag not in BLOCKS:
            if tag in RAW and not found[1] and not _self_closed(found[3]):
                at = _RAW_ENDS[tag].search(source, at).end()
            elif tag in SKIPPED and not found[1]:
                skipped_ends = _skipped_ends(source) if skipped_ends is None else skipped_ends
                at = skipped_ends.get(found.start(), at)
            continue
        end_block()
        if found[1]:
            if open_tags[tag]:
                close(next(x for x in here.up() if x.tag == tag))
            continue
        if here.tag == "p":
            close(here)
        if tag in ENDS:
            ended, within = ENDS[tag]
            for element in here.up() if any(open_tags[x] for x in ended) else ():
                if element.tag in within:
                    break
                if element.tag in ended:
                    close(element)
                    break
        if tag == "hr":
            continue
        names = [word.lower() for names in _NAMES.findall(found[3]) for word in _WORD.findall(names)] if found[3] else []
        named = {word for before, word in zip(["", *names], names, strict=False) if before not in BESIDE}
        marked = tag in FORMS or (tag not in ("html", "body", "main") and bool(named & ASIDE_WORDS)) or bool(found[3] and _HIDDEN.search(found[3]))
        here = Element(tag, here, tag in ASIDE, marked, tag == "header" or (tag not in ("html", "body") and bool(named & HEADER_WORDS)))
        elements.append(here)
        open_tags[tag] += 1
        if tag in ("article", "main"):
            for element in here.parent.up():
                if element.holds_article:
                    break
                element.holds_article = True
    if at < len(source):
        words.append(source[at:])
    end_block()
    if here is not root:
        close(next(x for x in here.up() if x.parent is root))
    return elements, blocks


def main_blocks(elements: list[Element], blocks: list[tuple[Element, str]]) -> tuple[Element, list[tuple[Element, str]]]:
    """The element that holds the article, and those text blocks in it that are not marked as something else.

    It is the longest article that is not inside another one (those are comments),
    else the main element, else the whole page. A mark on an element that holds more
    than half of the text around it does not count: that is a wrapper.
    """
    def small(element: Element, whole: Element) -> bool:
        return 2 * element.chars <= whole.chars

    def aside(element: Element) -> bool:
        return not element.holds_article and (element.aside or (element.marked and small(element, top)))

    nested = {id(elements[0]): False}  # whether an element lies in an article; elements follow those around them
    for x in elements[1:]:
        nested[id(x)] = nested[id(x.parent)] or x.parent.tag == "article"
    articles = [x for x in elements if x.tag == "article" and not nested[id(x)] and not (x.marked and small(x, elements[0]))]
    mains = [x for x in elements if x.tag == "main"]
    top = max(articles or mains or elements[:1], key=lambda x: x.chars)
    found = top.tag != ""
    # Whether text in an element stays, without and with a heading around it further in.
    stays = {}
    for x in elements:
        if x is top:
            stays[id(x)] = (True, True)
            continue
        around = stays[id(x.parent)] if x.parent else (False, False)
        gone = aside(x) or x.tag == "article"
        header = x.header and not x.holds_article and (x.tag == "header" or small(x, top))
        headings = [within or x.tag in HEADINGS for within in (False, True)]
        stays[id(x)] = tuple(around[heading] and not gone and not (header and not (found and heading)) for heading in headings)
    return top, [(element, text) for element, text in blocks if stays[id(element)][0]]


def template_candidates(top: Element, blocks: list[tuple[Element, str]]) -> dict[int, Element]:
    """Subtrees that would be site furniture if they recur: containers, and prose that stands outside any container.

    A paragraph that recurs beside others of the article is a repeated passage of the
    text, and what holds most of the page's text is the article itself.
    """
    total = sum(len(text) for _, text in blocks)
    found, seen = {}, set()
    for element, _ in blocks:
        for x in element.up():
            if x is top or id(x) in seen:
                break
            seen.add(id(x))
            alone = x.parent.tag in ("", "html", "body")
            if (x.tag not in PROSE or alone) and x.tag not in ("html", "body") and 2 * x.chars <= total:
                found[x.subtree] = x
    return found
