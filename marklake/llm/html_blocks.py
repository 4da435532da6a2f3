"""Segment an HTML page into text blocks annotated with markup features.

The parser runs in linear time and tolerates unclosed, doubly closed and truncated tags.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from html import unescape
from itertools import accumulate
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose elements and layout containers.
PROSE_TAGS = HEADINGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_LAYOUT_TAGS = frozenset("article center div form main td".split())
_BLOCK_TAGS = (PROSE_TAGS | _LAYOUT_TAGS).union(
    "address aside body details dialog dl fieldset figure footer header hgroup menu nav ol "
    "section summary table tr ul".split()
)
# Tags that do not affect text classification: void elements and inline formatting.
_IGNORED_TAGS = frozenset(
    "area b base big col em embed font head html i img input link meta param s small source "
    "strong sub sup track u wbr".split()
)
# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object select svg "
    "template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus foot footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that mark a header as article content, e.g. "post-header".
_CONTENT_WORDS = frozenset("article entry post story".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|textarea|title)(?=[\s/>])(?:[^<]++|<(?!/\1[\s/>]))*+[^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as "has-sidebar" and "tag-social" describe the content, not the element.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)-\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{20,};?")

# _SUSPECT elements are treated as boilerplate based on their name, unless they wrap the content.
_PLAIN, _ARTICLE, _MAIN, _HEADER, _SUSPECT, _FURNITURE = range(6)


class Block(NamedTuple):
    """A text segment between block boundaries, with its innermost enclosing block element."""

    text: str
    chars: int
    tag: str
    classes: str
    is_link: bool
    is_furniture: bool


class Page(NamedTuple):
    """A parsed page: its text blocks and half-open ranges [first, end) of block indices.

    ``containers`` holds the ranges of layout elements. ``article`` and ``main`` are set only when
    the markup declares them.
    """

    blocks: list[Block]
    containers: list[tuple[int, int]]
    article: tuple[int, int] | None
    main: tuple[int, int] | None


class _Element(NamedTuple):
    tag: str
    classes: str
    role: int
    first: int
    end: int = 0


def parse_page(html: str) -> Page:
    """Parse a page into non-empty blocks, decoding HTML entities and collapsing whitespace."""
    scanner = _BlockScanner()
    parts = _MARKUP.split(html)
    scanner.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
            if tag in ("br", "hr"):
                scanner.end_block()
            elif slash:
                scanner.close(tag)
            else:
                scanner.open(tag, attributes)
        if text:
            scanner.add_text(text)
    scanner.finish()
    return _build_page(scanner.blocks, scanner.elements)


class _BlockScanner:
    """Build text blocks from a stream of tags and text, tracking each block element's range."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.elements: list[_Element] = []
        self._open: list[_Element] = []
        self._open_blocks = [_Element("body", "", _PLAIN, 0)]
        self._open_tags: Counter[str] = Counter()
        self._muted = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
        self._pieces.append(text)
        if self._open_tags["a"]:
            self._link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                tag, classes, *_ = self._open_blocks[-1]
                is_link = 3 * self._link_chars >= 2 * len(text)
                self.blocks.append(Block(text, len(text), tag, classes, is_link, False))
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                inner_tag := self._open_blocks[-1].tag
            ) == "p" or inner_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self.close(inner_tag)
        elif attributes.endswith("/") and tag != "a":
            return
        classes, role = _classify_element(tag, attributes)
        if role == _SUSPECT and (self._open_tags["pre"] or self._open_tags["code"]):
            role = _PLAIN
        element = _Element(tag, classes, role, len(self.blocks))
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._open_blocks.append(element)
        elif role >= _SUSPECT:
            self._muted += 1

    def close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self.end_block()

    def finish(self) -> None:
        self.end_block()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        tag, classes, role, first, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._open_blocks.pop()
            if (role or tag in _LAYOUT_TAGS) and first < len(self.blocks):
                self.elements.append(
                    _Element(tag, classes, role, first, len(self.blocks))
                )
        elif role >= _SUSPECT:
            self._muted -= 1
        return tag


def _classify_element(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's CSS classes and inferred role."""
    parsed_attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = parsed_attrs.get("class", "")
    role = parsed_attrs.get("role", tag)
    if (
        tag in _BOILERPLATE_TAGS
        or parsed_attrs.get("role") in _BOILERPLATE_ROLES
        or _is_hidden(parsed_attrs)
    ):
        return classes, _FURNITURE
    if role == "main":
        return classes, _MAIN
    names = (
        ""
        if tag == "body" or tag in HEADINGS
        else f"{classes} {parsed_attrs.get('id', '')}"
    )
    words = {
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    }
    if tag == "form" or not words.isdisjoint(_BOILERPLATE_WORDS):
        return classes, _SUSPECT
    if role == "article" or parsed_attrs.get("itemprop") == "articleBody":
        return classes, _ARTICLE
    is_header = (tag == "header" or "header" in words) and words.isdisjoint(
        _CONTENT_WORDS
    )
    return classes, _HEADER if is_header else _PLAIN


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))


def _build_page(blocks: list[Block], elements: list[_Element]) -> Page:
    """Flag boilerplate blocks and select the primary article declared in the markup."""
    count_chars = _make_range_sum(block.chars for block in blocks)
    count_h1 = _make_range_sum(block.tag == "h1" for block in blocks)
    main = max(
        (elem for elem in elements if elem.role == _MAIN), key=count_chars, default=None
    )
    titled_articles = (
        elem for elem in elements if elem.tag == "article" and count_h1(elem)
    )
    content_elements = list(
        filter(None, [main, max(titled_articles, key=count_chars, default=None)])
    )
    page_chars = sum(block.chars for block in blocks)

    def wraps_content(container: _Element) -> bool:
        if any(
            container.first <= elem.first and elem.end <= container.end
            for elem in content_elements
        ):
            return True
        return count_h1(container) > 0 and 2 * count_chars(container) > page_chars

    def nesting_depths(*roles: int) -> list[int]:
        deltas = [0] * (len(blocks) + 1)
        for elem in elements:
            if elem.role in roles and not (
                elem.role in (_HEADER, _SUSPECT) and wraps_content(elem)
            ):
                deltas[elem.first] += 1
                deltas[elem.end] -= 1
        return list(accumulate(deltas))

    # Keep the headings of a header nested in the content, since they are the article's title.
    in_content = nesting_depths(_ARTICLE, _MAIN)
    in_header = nesting_depths(_HEADER)
    for i, (block, in_boilerplate) in enumerate(
        zip(blocks, nesting_depths(_SUSPECT, _FURNITURE))
    ):
        if in_boilerplate or (
            in_header[i] and not (in_content[i] and block.tag in HEADINGS)
        ):
            blocks[i] = block._replace(is_furniture=True)

    count_content_chars = _make_range_sum(
        0 if block.is_furniture else block.chars for block in blocks
    )
    page_content_chars = count_content_chars(_Element("", "", _PLAIN, 0, len(blocks)))
    # Skip short articles without an <h1>, which are teasers for other pages.
    articles = [
        elem
        for elem in elements
        if elem.role == _ARTICLE
        and count_content_chars(elem)
        and (count_h1(elem) or 3 * count_content_chars(elem) >= page_content_chars)
    ]
    article = max(
        articles,
        key=lambda elem: (count_h1(elem) > 0, count_content_chars(elem)),
        default=None,
    )
    return Page(
        blocks=blocks,
        containers=sorted(
            {(elem.first, elem.end) for elem in elements if elem.tag in _LAYOUT_TAGS}
        ),
        article=article and (article.first, article.end),
        main=main and (main.first, main.end),
    )


def _make_range_sum(block_values: Iterable[int]) -> Callable[[_Element], int]:
    """Return a function that sums ``block_values`` over an element's range in constant time."""
    prefix_sums = list(accumulate(block_values, initial=0))
    return lambda element: prefix_sums[element.end] - prefix_sums[element.first]
