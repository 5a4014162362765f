"""Extract the visible text of an HTML page as lines, classified by their markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Line kinds inferred from the markup: boilerplate, unclassified text, prose, or article text.
FURNITURE, LOOSE, PROSE, ARTICLE = range(4)

# HTML tags grouped by layout and content type.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "canvas iframe noscript object script select style svg template textarea title video".split()
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
_WRAPPER_TAGS = {"article", "div", "form"}
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "address article body center details div dl fieldset figure hgroup html main ol section summary"
        " table tbody tfoot thead tr ul".split()
    )
)
# Open elements that a start tag implicitly closes, innermost first. Every block tag also closes <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class names, ids and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog footer header login masthead"
    " menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Class name prefixes that describe a state or a topic, as in "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = {"category", "has", "is", "no", "tag", "with", "without"}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Eight significant digits decode the same as more, which could exceed Python's int conversion limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MENU_LINK_DENSITY = 0.8


class Line(NamedTuple):
    """A line of visible text. Lines in the same enclosing element share a ``container`` ID."""

    text: str
    kind: int
    container: int


def page_lines(html: str) -> list[Line]:
    """Return one line per block or line break, with entities decoded and whitespace collapsed.

    Unclosed and unmatched tags are tolerated. If the page has an article or, failing that, a main
    element, every line outside it is boilerplate. Some sites wrap the whole page in a form, or in
    an element named after its sidebar. If that makes every line boilerplate, the page is reparsed,
    ignoring boilerplate markers on the wrappers around the article title.
    """
    parser = _LineParser().read(html)
    if parser.around_title and all(line.kind == FURNITURE for line, _ in parser.lines):
        parser = _LineParser(wrappers=parser.around_title).read(html)
    content_scope = max(
        (scope for line, scope in parser.lines if line.kind != FURNITURE), default=0
    )
    return [
        line if scope == content_scope else line._replace(kind=FURNITURE)
        for line, scope in parser.lines
    ]


_IN_BODY, _IN_MAIN, _IN_ARTICLE = range(3)


class _Element(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    number: int = 0
    block: str = ""
    unseen: bool = False
    furniture: bool = False
    prose: bool = False
    link: bool = False
    scope: int = _IN_BODY
    container: int = 0


class _LineParser(HTMLParser):
    """Split HTML into classified lines, numbering elements in start tag order.

    ``wrappers`` holds the numbers of elements that may wrap the whole page.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[Line, int]] = []
        self.around_title: frozenset[int] = frozenset()
        self._wrappers = wrappers
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._started = 0
        self._pieces: list[str] = []
        self._link_pieces: list[str] = []
        self._place = self._open[0]

    def read(self, html: str) -> _LineParser:
        self.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
        self.close()
        self._end_line()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].block == implied_tag:
                    self.handle_endtag(implied_tag)
        if (
            tag == "h1"
            and self._open[-1].scope == _IN_ARTICLE
            and not self.around_title
        ):
            self.around_title = frozenset(element.number for element in self._open)
        self._started += 1
        self._open.append(self._enter(self._open[-1], tag, dict(attrs)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        # An inline end tag does not close blocks opened inside the element.
        closes_blocks = tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1].tag not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.unseen or (not self._pieces and data.isspace()):
            return
        if not self._pieces:
            self._place = element
        self._pieces.append(data)
        if element.link:
            self._link_pieces.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start)

    def _enter(
        self, parent: _Element, tag: str, attributes: dict[str, str | None]
    ) -> _Element:
        is_main = tag == "main" or attributes.get("role") == "main"
        is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
        is_wrapper = self._started in self._wrappers and tag in _WRAPPER_TAGS
        markers = set() if is_wrapper else _get_boilerplate_markers(tag, attributes)
        if parent.scope == _IN_ARTICLE:
            # An article's header contains its title, so it is not boilerplate.
            markers.discard("header")
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style") or ""
        )
        is_block = tag in _BLOCK_TAGS
        is_container = is_block and tag not in _PROSE_TAGS
        # Drop inline boilerplate from its line, except in prose, where these markers are only styling.
        is_inline_boilerplate = markers and not is_block and not parent.prose
        return _Element(
            tag=tag,
            number=self._started,
            block=tag if is_block else parent.block,
            unseen=parent.unseen
            or tag in _NON_TEXT_TAGS
            or bool(is_hidden or is_inline_boilerplate),
            furniture=not is_main and (parent.furniture or bool(markers and is_block)),
            prose=parent.prose or tag in _PROSE_TAGS,
            link=parent.link or (tag == "a" and "href" in attributes),
            scope=max(parent.scope, _IN_ARTICLE * is_article, _IN_MAIN * is_main),
            container=self._started if is_container else parent.container,
        )

    def _end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        element = self._place
        if text:
            self.lines.append(
                (
                    Line(text, self._kind(text, element), element.container),
                    element.scope,
                )
            )
        self._pieces, self._link_pieces = [], []

    def _kind(self, text: str, element: _Element) -> int:
        if element.furniture:
            return FURNITURE
        if element.scope == _IN_ARTICLE and (
            element.prose or element.block == "article"
        ):
            return ARTICLE
        if self._link_pieces and element.block != "h1":
            link_chars = sum(map(str.isalnum, "".join(self._link_pieces)))
            if link_chars >= _MENU_LINK_DENSITY * sum(map(str.isalnum, text)):
                return FURNITURE
        return PROSE if element.prose else LOOSE


def _get_boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role")
        ).split():
            words = [word.lower() for word in _NAME_WORDS.findall(name)]
            if words and words[0] not in _MODIFIER_WORDS:
                markers |= {words[0], words[-1]} & _BOILERPLATE_KEYWORDS
    return markers
