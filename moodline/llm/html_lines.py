"""Split HTML into lines of text using the standard library's streaming parser.

Pages are often minified, so source line breaks are ignored. A line here is a block of text as a
browser would render it, together with its tag count.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "p pre blockquote li dt dd td th caption figcaption summary"
)
CONTAINER_TAGS = _name_set("html body main article section div center form td")
_BOILERPLATE_TAGS = _name_set("nav menu header footer aside form dialog address")
_GROUPING_TAGS = _name_set(
    "ul ol dl table thead tbody tfoot tr figure hgroup details fieldset hr"
)
_BLOCK_TAGS = PROSE_TAGS | CONTAINER_TAGS | _BOILERPLATE_TAGS | _GROUPING_TAGS
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _name_set(
    "title script style noscript template svg canvas iframe object audio video "
    "button select textarea"
)

# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= {
    tag: tags for tags in ({"dt", "dd"}, {"td", "th"}, HEADING_TAGS) for tag in tags
}

# Words in a class, id or role that mark an element as boilerplate rather than article content.
_BOILERPLATE_WORDS = _name_set(
    "nav navbar navigation topnav menu menubar toolbar topbar breadcrumb breadcrumbs crumbs "
    "pagination pager header masthead banner footer foot contentinfo copyright legal sidebar side "
    "aside rail complementary widget related recommended popular trending teaser tags cookie "
    "cookies consent gdpr notice alert popup modal overlay dialog alertdialog paywall disclaimer "
    "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo "
    "promotion newsletter subscribe signup login search share sharing social byline meta "
    "comment comments commentlist reply replies respond discussion disqus"
)
_STATE_WORDS = _name_set("has with without no is tag category")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF = re.compile("&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines `first` (inclusive) to `end` (exclusive).

    Attributes:
        style: The tag and its classes, shared by elements generated from the same template.
        is_furniture: Whether it is marked up as boilerplate, such as a menu, ad or comment.
        in_story: Whether it is, or is nested in, an `<article>` or `<main>` element.
        is_link: Whether its text counts as link text.
    """

    tag: str
    style: str
    parent: "Element | None"
    first: int
    end: int = 0
    block: "Element | None" = None
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False
    in_story: bool = False


@dataclass(slots=True)
class Line:
    """A block's whitespace-normalized text. `n_tags` counts start tags since the previous line."""

    text: str
    n_link_chars: int
    n_tags: int
    block: Element

    @property
    def link_share(self) -> float:
        """The link density: the fraction of characters that are inside links."""
        return min(self.n_link_chars / len(self.text), 1)


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and block elements, both in document order."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Element("html", "html", None, 0)
        root.block = root
        self.lines: list[Line] = []
        self.blocks = [root]
        self._open = [root]
        self._n_open: Counter[str] = Counter()
        self._texts: list[str] = []
        self._n_link_chars = self._n_tags = 0
        self._follows_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self._open[-1].is_unseen:
            if tag in _BLOCK_TAGS:
                self._end_line()
                while (
                    open_tag := self._open[-1].block.tag
                ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                    self.handle_endtag(open_tag)
            elif tag == "br":
                self._break()
            self._n_tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._leave().tag != tag:
                pass
        elif tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unseen:
            self._texts.append(data)
            self._follows_break &= data.isspace()
            if element.is_link:
                self._n_link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip `<![...>` as browsers do. The inherited method fails on unknown sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.feed("""'"-->""")
        super().close()
        while self._open:
            self._leave()

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self._open[-1]
        style = f"{tag} {attributes.get('class') or ''}".strip()
        element = Element(tag, style, parent.block, len(self.lines), block=parent.block)
        element.is_unseen = (
            parent.is_unseen or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        )
        element.in_story = parent.in_story or tag in ("article", "main")
        markers = _boilerplate_markers(tag, attributes) - (
            {"header"} if parent.in_story else set()
        )
        if tag in _BLOCK_TAGS and not element.is_unseen:
            element.block, element.is_furniture = element, bool(markers)
            element.is_link = parent.is_link
            self.blocks.append(element)
        else:
            is_inline_boilerplate = bool(markers) and parent.block.tag != "pre"
            element.is_link = (
                parent.is_link or "href" in attributes or is_inline_boilerplate
            )
        self._open.append(element)
        self._n_open[tag] += 1

    def _leave(self) -> Element:
        element = self._open[-1]
        if element.block is element:
            self._end_line()
        element.end = len(self.lines)
        self._n_open[element.tag] -= 1
        return self._open.pop()

    def _break(self) -> None:
        """Treat a single `<br>` as whitespace, and end the line on a second consecutive one."""
        if self._follows_break:
            self._end_line()
        self._texts.append(" ")
        self._follows_break = True

    def _end_line(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.lines.append(
                Line(text, self._n_link_chars, self._n_tags, self._open[-1].block)
            )
            self._n_tags = 0
        self._texts.clear()
        self._n_link_chars = 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE.search(attributes.get("style") or "")
    )


def _boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return an element's boilerplate markers, ignoring state names such as `has-sidebar`."""
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main"):
        keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
        for name in " ".join(attributes.get(key) or "" for key in keys).split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            if not words & _STATE_WORDS:
                markers |= words & _BOILERPLATE_WORDS
            if words & {"article", "entry", "post", "story"}:
                markers.discard("header")
    return markers
