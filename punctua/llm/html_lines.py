"""Parse HTML into lines: the text of each block element, with its surrounding tag count.

Lines are built from the events of the standard library's streaming parser. Splitting the source on
newlines would not work, since most pages are served as a single line.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote li dt dd td th caption figcaption".split()
)
CONTAINER_TAGS = frozenset("html body main article section div center form td".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | frozenset(
        "address aside details dialog dl fieldset figure footer header hgroup hr legend menu nav ol "
        "summary table tbody tfoot thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising aside banner breadcrumb "
    "breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer foot "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Matches invalid numeric character references that are too long for Python to parse as an int.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{600,};?")
_FEED_CHARS = 1 << 16


@dataclass(eq=False)
class Element:
    """An HTML element, its inherited state, and the range of lines it spans."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    main: "Element | None" = None
    # Nearest ancestor (or self) flagged as possible boilerplate by its class/id or for being a form.
    suspect: "Element | None" = None
    is_furniture: bool = False
    is_muted: bool = False
    is_link: bool = False
    is_heading_only: bool = False
    holds_landmark: bool = False
    first_line: int = 0
    end_line: int = 0


@dataclass
class Line:
    """The text of a block element, with the number of tags since the previous line."""

    text: str
    block: Element
    n_tags: int
    n_links: int
    link_chars: int


def extract_visible_lines(html: str) -> list[Line]:
    """Return a page's visible lines in document order, tolerating malformed HTML."""
    parser = _LineParser()
    html = _OVERSIZED_CHAR_REF.sub("\ufffd", html)
    for start in range(0, len(html), _FEED_CHARS):
        parser.feed(html[start : start + _FEED_CHARS])
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html")
        root.block = root
        self.lines: list[Line] = []
        self._open, self._n_open = [root], Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_links = self._link_chars = 0
        self._is_after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].tag not in _NON_TEXT_TAGS:
            self._end_line()
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        self._n_tags += 1
        if tag == "br":
            # A single <br> is whitespace; two in a row start a new paragraph.
            if self._is_after_break:
                self._end_line()
            self._parts.append(" ")
            self._is_after_break = True
        elif tag not in _VOID_TAGS:
            self._open.append(self._opened(tag, dict(attrs)))
            self._n_open[tag] += 1
            self._n_links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_muted:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if element.is_link else 0
            self._is_after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._open[0].end_line = len(self.lines)

    def _opened(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        classes = attributes.get("class") or ""
        role = attributes.get("role")
        is_main = tag == "main" or role == "main"
        class_and_id = (
            ""
            if is_main or tag in ("html", "body")
            else f"{classes} {attributes.get('id')}"
        )
        tokens = {
            token.lower()
            for token in _NAME_WORD.findall(
                classes if tag in HEADING_TAGS else class_and_id
            )
        }
        is_header = tag == "header" or "header" in tokens
        is_content_header = is_header and bool(parent.article or parent.main)
        is_suspect = tag == "form" or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )

        element = Element(tag, classes, parent, first_line=len(self.lines))
        skip_text = tag in _NON_TEXT_TAGS or (is_suspect and tag not in _BLOCK_TAGS)
        element.is_muted = bool(parent.is_muted or is_hidden or skip_text)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = parent.article or (element if tag == "article" else None)
        element.main = parent.main or (element if is_main else None)
        element.suspect = (
            element if is_suspect or is_header > is_content_header else parent.suspect
        )
        element.is_furniture = (
            parent.is_furniture
            or role in _BOILERPLATE_ROLES
            or (tag in _BOILERPLATE_TAGS) > is_content_header
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element.is_heading_only = parent.is_heading_only or is_content_header
        element.holds_landmark = is_main or tag == "h1"
        return element

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].is_muted:
                self._end_line()
            element = self._open.pop()
            element.end_line = len(self.lines)
            element.parent.holds_landmark |= element.holds_landmark
            closed_tag = element.tag
            self._n_open[closed_tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            block = self._open[-1].block
            self.lines.append(
                Line(text, block, self._n_tags, self._n_links, self._link_chars)
            )
            self._n_tags = 0
        self._parts.clear()
        self._n_links = self._link_chars = 0
