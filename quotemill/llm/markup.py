"""Extract the visible text of an HTML page as one line per block, and classify each line by its markup."""

import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

# Zones inferred from the markup: boilerplate, unclassified, article body and article headline.
FURNITURE, UNMARKED, BODY, HEADLINE = range(4)

# HTML elements, grouped by how they affect text extraction.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | {"blockquote", "dd", "li", "p", "pre", "td"}
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in tags, roles, classes and ids that identify a page section.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer form masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(category|has|is|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Python rejects integer strings with thousands of digits, so truncate numeric character references. Eight significant
# digits are already outside the Unicode range, so the decoded result is the same.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Line:
    """The text of one block.

    ``slot`` is a hash of the enclosing tags and classes, shared by the paragraphs and headings of the same text.
    """

    text: str
    tag: str
    slot: int
    is_links: bool
    zone: int = UNMARKED


@dataclass
class _Element:
    """An HTML element spanning the lines from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str = ""
    words: set[str] = field(default_factory=set)
    slot: int = 0
    is_unseen: bool = False
    start: int = 0
    stop: int = 0


class _PageParser(HTMLParser):
    """Collects lines and page sections, approximating how browsers handle unclosed elements."""

    def __init__(self) -> None:
        super().__init__()
        self.title, self.lines, self.named = "", [], []
        self._open, self._open_count = [_Element()], {}
        self._runs = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not parent.is_unseen:
                self._break_line(ends_block=self._after_break or tag == "hr")
            return
        self._in_link |= tag == "a" and "href" in attr_map
        names = _STATE_CLASS.sub(
            "",
            " ".join(
                attr_map.get(name, "") for name in ("class", "id", "itemprop", "role")
            ),
        )
        words = (
            {word.lower() for word in _WORD.findall(f"{tag} {names}")}
            if tag not in ("body", "html")
            else set()
        )
        is_hidden = "hidden" in attr_map or bool(
            _HIDDEN_STYLE.search(attr_map.get("style", ""))
        )
        is_invisible = tag in _NON_TEXT_TAGS or is_hidden
        if tag in _INLINE_TAGS and not (is_invisible or parent.is_unseen):
            if parent.tag in _PROSE_TAGS or not (
                words & _BOILERPLATE_WORDS or self._open_count.get(tag)
            ):
                return
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        while is_block and (
            parent.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(parent.tag, ())
        ):
            self.handle_endtag(parent.tag)
            parent = self._open[-1]
        is_invisible |= parent.is_unseen
        if not is_invisible:
            self._end_line()
        path_hash = zlib.crc32(
            f"{'prose' if tag in _PROSE_TAGS else tag}.{attr_map.get('class', '')}".encode(),
            parent.slot,
        )
        self._open.append(
            _Element(tag, words, path_hash, is_invisible, start=len(self.lines))
        )
        self._open_count[tag] = self._open_count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag in _INLINE_TAGS and tag != "a"
        while self._open_count.get(tag):
            if self._close_innermost().tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title":
            self.title = self.title or data
        elif not self._open[-1].is_unseen:
            self._runs.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def finish(self) -> None:
        """Flush pending text and close all open elements. A truncated trailing tag or comment is discarded."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_line()

    def _break_line(self, ends_block: bool) -> None:
        self._runs.append(" ")
        if ends_block:
            self._end_line()
        self._after_break = True

    def _close_innermost(self) -> _Element:
        element = self._open[-1]
        if not element.is_unseen:
            self._end_line()
            element.stop = len(self.lines)
            if (
                element.words & _BOILERPLATE_WORDS
                or element.words & _ARTICLE_WORDS
                or "header" in element.words
            ):
                self.named.append(element)
        self._open_count[element.tag] -= 1
        return self._open.pop()

    def _end_line(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            self.lines.append(
                Line(
                    text,
                    self._open[-1].tag,
                    self._open[-1].slot,
                    2 * self._link_chars > len(text),
                )
            )
        self._runs, self._link_chars = [], 0


def _count_enclosing_elements(elements: list[_Element], lines: list[Line]) -> list[int]:
    """Count how many of ``elements`` enclose each line."""
    deltas = [0] * (len(lines) + 1)
    for element in elements:
        deltas[element.start] += 1
        deltas[element.stop] -= 1
    return list(accumulate(deltas[:-1]))


def _mark_zones(lines: list[Line], sections: list[_Element]) -> None:
    cum_chars = list(accumulate((len(line.text) for line in lines), initial=0))
    cum_headlines = list(accumulate((line.tag == "h1" for line in lines), initial=0))

    def has_headline(element: _Element) -> bool:
        return cum_headlines[element.stop] > cum_headlines[element.start]

    def contains_article(element: _Element) -> bool:
        """Check whether the element wraps the article, even if it is named like boilerplate.

        Layout wrappers have names like "sidebar-right", and some sites put the whole page in a form.
        """
        has_most_text = (
            2 * (cum_chars[element.stop] - cum_chars[element.start]) > cum_chars[-1]
        )
        is_wrapper = has_most_text and element.tag not in (
            "aside",
            "footer",
            "header",
            "nav",
        )
        return has_headline(element) and (
            is_wrapper or element.tag in ("article", "main")
        )

    candidates = [element for element in sections if not contains_article(element)]
    boilerplate_depths = _count_enclosing_elements(
        [element for element in candidates if element.words & _BOILERPLATE_WORDS], lines
    )
    header_depths = _count_enclosing_elements(
        [element for element in candidates if "header" in element.words], lines
    )
    article_depths = _count_enclosing_elements(
        [element for element in sections if element.words & _ARTICLE_WORDS], lines
    )
    for line, in_boilerplate, in_header, in_article in zip(
        lines, boilerplate_depths, header_depths, article_depths, strict=True
    ):
        if in_article and not in_boilerplate and line.tag in _HEADING_TAGS:
            line.zone = HEADLINE if line.tag == "h1" else BODY
        elif (
            in_boilerplate
            or in_header
            or (line.is_links and not in_article and line.tag != "h1")
        ):
            line.zone = FURNITURE
        elif in_article:
            line.zone = BODY

    # If an <article> or <main> contains the headline plus other lines, or most of the text, treat everything outside
    # it as boilerplate, except for a headline that it lacks.
    cum_content = list(
        accumulate(
            (len(line.text) * (line.zone != FURNITURE) for line in lines), initial=0
        )
    )

    def is_main_content(element: _Element) -> bool:
        has_most_text = (
            2 * (cum_content[element.stop] - cum_content[element.start])
            > cum_content[-1]
        )
        return (
            has_headline(element) and element.stop - element.start > 1
        ) or has_most_text

    for tag in ("article", "main"):
        containers = [element for element in sections if element.tag == tag]
        if any(map(is_main_content, containers)):
            with_headline = list(filter(has_headline, containers))
            for line, is_inside in zip(
                lines,
                _count_enclosing_elements(with_headline or containers, lines),
                strict=True,
            ):
                if not is_inside and (with_headline or line.tag != "h1"):
                    line.zone = FURNITURE
            break


def parse_page(html: str | None) -> tuple[str, list[Line]]:
    """Return a page's title and headlines as one string, along with its lines in document order.

    Character references are decoded and whitespace in lines is collapsed. A single ``<br>`` counts as whitespace;
    two in a row end the line.
    """
    parser = _PageParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            r"&#\1", (html or "").removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    parser.finish()
    _mark_zones(parser.lines, parser.named)
    return (
        " ".join(
            [parser.title, *(line.text for line in parser.lines if line.tag == "h1")]
        ).strip(),
        parser.lines,
    )
