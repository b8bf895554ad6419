"""Split HTML into text blocks and label each with the page region indicated by its markup.

The scanner runs in linear time and tolerates unclosed tags and duplicate end tags.
"""

import functools
import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple


class Region(IntEnum):
    """Page region, where ``FURNITURE`` is boilerplate. A block inherits the highest value among its ancestors."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    FURNITURE = 3


class Line(NamedTuple):
    """A text block with its element's ``tag``, its region, and whether it contains only links."""

    text: str
    tag: str
    region: Region
    is_link: bool


# Block-level elements, void elements (no end tag), and raw text elements (content is not markup).
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open blocks that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr", "td", "th"),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar signup social sponsor sponsored subscribe
    widget""".split()
)
_MAIN_CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the page rather than the element's role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Truncate to eight digits, already beyond the Unicode range; thousands would exceed Python's int parsing limit.
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@functools.lru_cache(maxsize=4096)
def _classify_region(tag: str, attributes: str) -> Region:
    attribute_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in ("html", "body"):
        return Region.UNMARKED
    if (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attribute_values
        or _HIDDEN_STYLE_PATTERN.search(attribute_values.get("style", ""))
    ):
        return Region.FURNITURE
    tokens = " ".join(
        attribute_values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    tokens = " ".join(
        token for token in tokens if not token.startswith(_MODIFIER_PREFIXES)
    )
    keywords = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", tokens)}
    if keywords & _BOILERPLATE_KEYWORDS and tag != "main":
        return Region.FURNITURE
    if tag == "article":
        return Region.ARTICLE
    return (
        Region.MAIN
        if tag == "main" or tag in _BLOCK_TAGS and keywords & _MAIN_CONTENT_KEYWORDS
        else Region.UNMARKED
    )


class _HtmlScanner:
    def __init__(self, unwraps: bool):
        self.lines: list[Line] = []
        self._unwraps = unwraps
        # Stack of open elements, as (tag, region, nearest block tag).
        self._open = [("", Region.UNMARKED, "body")]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._is_link = True
        self._home = self._open[0]

    def text(self, data: str) -> None:
        if self._open[-1][1] == self._home[1]:
            self._parts.append(
                html.unescape(
                    _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", data)
                    if "&#" in data
                    else data
                )
            )
            self._is_link &= self._depths["a"] > 0 or not any(
                map(str.isalnum, self._parts[-1])
            )

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(
                Line(
                    text,
                    self._home[2],
                    self._home[1],
                    self._is_link and any(map(str.isalnum, text)),
                )
            )
        self._parts, self._is_link, self._home = [], True, self._open[-1]

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while (
                block_tag := self._open[-1][2]
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(block_tag)
        if tag == "br":
            self._parts.append(" ")
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            _, parent_region, block_tag = self._open[-1]
            is_page_header = tag == "header" and parent_region == Region.UNMARKED
            declared_region = _classify_region(tag, attributes)
            region = (
                Region.FURNITURE
                if is_page_header
                else max(parent_region, declared_region)
            )
            if self._unwraps and (tag == "article" or declared_region == Region.MAIN):
                if not any(
                    self._depths[name] for name in ("aside", "footer", "header", "nav")
                ):
                    region, self._unwraps = min(declared_region, Region.ARTICLE), False
            self._open.append((tag, region, tag if tag in _BLOCK_TAGS else block_tag))
            self._depths[tag] += 1
        if tag in _BLOCK_TAGS:
            self.end_block()

    def end(self, tag: str) -> None:
        closes_block = tag in _BLOCK_TAGS
        while self._depths[tag]:
            closed_tag = self._open.pop()[0]
            self._depths[closed_tag] -= 1
            closes_block |= closed_tag in _BLOCK_TAGS
            if closed_tag == tag:
                break
        if closes_block:
            self.end_block()


def _scan(page: str, unwraps: bool) -> list[Line]:
    scanner = _HtmlScanner(unwraps)
    pos = int(page.startswith("\N{BYTE ORDER MARK}"))
    while markup := _MARKUP_PATTERN.search(page, pos):
        if markup.start() > pos:
            scanner.text(page[pos : markup.start()])
        pos, tag = markup.end(), (markup[2] or "").lower()
        if markup[1]:
            scanner.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if markup[3].endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(page, pos).start()
            )
        elif tag:
            scanner.start(tag, markup[3])
    scanner.text(page[pos:])
    scanner.end_block()
    return scanner.lines


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's text blocks in order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and the title are skipped. A page classified entirely as boilerplate may
    just be wrapped in a form or an element with a sidebar class, so it is rescanned with its first
    article or main element treated as content.
    """
    lines = _scan(page, unwraps=False)
    return (
        _scan(page, unwraps=True)
        if all(line.region == Region.FURNITURE for line in lines)
        else lines
    )
