"""Parse a web page into visible text fragments and the hashed elements that span them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_hexdigest

# HTML element categories: void, not rendered as text, and block-level.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_BLOCK_TAGS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a role, class or id, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu nav navbar
    navigation newsletter notice popup promo related share sidebar social sponsor
    sponsored""".split()
)
# Positional or structural qualifiers allowed alongside a boilerplate keyword. A name containing
# any other word, such as "has-sidebar" or "related-work", does not indicate boilerplate.
_NEUTRAL_WORDS = set(
    """area articles bar block body bottom box buttons container content global header icons inline
    item left link links list main media page post posts primary reader right secondary section
    signup site slot text thread top unit user widget wrap wrapper""".split()
)
# Names on these tags reflect page layout or their own text, as highlighted code's reflect syntax.
_NAME_CHECK_EXEMPT_TAGS = set("body h1 h2 h3 h4 h5 h6 html main".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_BREAK_MARKER = "\0"


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text fragments `Page.pieces[start:end]`.

    `is_chrome` is set if its tag, role, class or id marks it as boilerplate. A form or an element
    flagged by name may still wrap the article, but an `is_aside` element and its descendants can
    never be the article.
    """

    tag: str
    start: int
    is_unseen: bool = False
    is_chrome: bool = False
    is_aside: bool = False
    is_content: bool = False
    in_chrome: bool = False
    in_content: bool = False
    in_article: bool = False
    has_headline: bool = False
    has_content: bool = False
    has_own_paragraph: bool = False
    end: int = 0
    n_chars: int = 0
    digest: int = 0
    children: list[str] = field(default_factory=list)

    def covers(self, other: Element) -> bool:
        """Return whether this element's span contains or equals that of `other`."""
        return self.start <= other.start and other.end <= self.end


class Page(HTMLParser):
    """A parsed HTML page. Unclosed tags are closed where a browser would close them.

    An element's `digest` hashes the tags and text of its subtree. Attributes are excluded because
    a template's links and highlighting vary from page to page.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self.whole = Element("", 0)
        self._open = [self.whole]
        self._open_blocks = [""]
        self._n_open: Counter[str] = Counter()
        self._open_articles: list[Element] = []
        html = html.replace(_BREAK_MARKER, "").removeprefix("\N{BYTE ORDER MARK}")
        # Truncate to avoid Python's int parsing limit; eight digits already exceed the Unicode range.
        self.feed(
            _LONG_CHAR_REF_PATTERN.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}", html
            )
        )
        self.close()
        while len(self._open) > 1:
            self._end_innermost()
        self.whole.end = len(self.pieces)

    def blocks(self) -> list[Element]:
        """Return the block-level elements that contain text."""
        return [element for element in self.elements if element.tag in _BLOCK_TAGS]

    def piece_lengths(self) -> list[int]:
        """Return the visible length of each text fragment, excluding surrounding whitespace."""
        return [
            0 if fragment == _BREAK_MARKER else len(fragment.strip())
            for fragment in self.pieces
        ]

    def text(self, root: Element, excluded: list[Element]) -> str:
        """Return the text under `root` without `excluded` subtrees, one trimmed line per block."""
        fragments, pos = [], root.start
        for element in sorted(excluded, key=lambda element: element.start):
            if element.end > pos and element.start < root.end:
                fragments += self.pieces[pos : element.start]
                fragments.append(_BREAK_MARKER if element.tag in _BLOCK_TAGS else "")
                pos = element.end
        fragments += self.pieces[pos : root.end]
        lines = (
            " ".join(block.split()) for block in "".join(fragments).split(_BREAK_MARKER)
        )
        return "\n".join(filter(None, lines))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._open_blocks[-1] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._end_innermost()
        if tag in _BLOCK_TAGS or tag == "br":
            self._add_break()
        if tag not in _VOID_TAGS and tag != "head":
            self._open.append(self._classify(tag, dict(attrs)))
            self._n_open[tag] += 1
            if tag == "article":
                self._open_articles.append(self._open[-1])
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if n_open := self._n_open[tag]:
            while self._n_open[tag] == n_open:
                self._end_innermost()
        elif tag == "p":
            self._add_break()

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.is_unseen:
            self.pieces.append(data)
            if collapsed_text := " ".join(data.split()):
                parent.children.append(collapsed_text)
                parent.n_chars += len(collapsed_text)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse unknown marked sections as comments, as browsers do; Python's parser would fail."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i, report)

    def _add_break(self) -> None:
        if not self._open[-1].is_unseen:
            self.pieces.append(_BREAK_MARKER)

    def _classify(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        element = Element(tag, len(self.pieces), has_headline=tag == "h1")
        element.in_content = parent.in_content or parent.is_content
        element.in_article = parent.in_article or tag == "article"
        element.is_unseen = (
            parent.is_unseen or tag in _NON_TEXT_TAGS or "hidden" in attributes
        )
        element.is_content = (
            tag in ("article", "main") or attributes.get("role") == "main"
        )
        element.has_content = element.is_content
        skip_name_check = (
            tag in _NAME_CHECK_EXEMPT_TAGS
            or self._n_open["pre"]
            or self._n_open["code"]
        )
        boilerplate_words = (
            set() if skip_name_check else _find_boilerplate_words(attributes)
        )
        # A header inside the content holds its headline. A nested article is treated as a reply,
        # unless the enclosing article has no body paragraph yet.
        follows_body = parent.in_article and self._open_articles[-1].has_own_paragraph
        is_aside = (
            tag in _BOILERPLATE_TAGS
            or (tag == "header" and not element.in_content)
            or (tag == "article" and follows_body)
            or not boilerplate_words.isdisjoint(("comment", "comments"))
        )
        element.is_aside = is_aside or parent.is_aside
        element.is_chrome = is_aside or tag == "form" or bool(boilerplate_words)
        element.in_chrome = (
            element.is_chrome or parent.in_chrome and not element.is_content
        )
        return element

    def _end_innermost(self) -> None:
        element = self._open.pop()
        element.end = len(self.pieces)
        self._n_open[element.tag] -= 1
        if element.tag in _BLOCK_TAGS:
            self._open_blocks.pop()
            self._add_break()
        if element.tag == "article":
            self._open_articles.pop()
        elif element.tag == "p" and element.n_chars and element.in_article:
            is_body = not (element.in_chrome or self._n_open["header"])
            self._open_articles[-1].has_own_paragraph |= is_body
        if element.n_chars:
            digest = xxh3_64_hexdigest(
                _BREAK_MARKER.join([element.tag, *element.children]).encode()
            )
            element.digest = int(digest, 16) >> 1
            element.children.clear()
            self.elements.append(element)
            parent = self._open[-1]
            parent.children.append(digest)
            parent.n_chars += element.n_chars
            parent.has_headline |= element.has_headline
            parent.has_content |= element.has_content and not element.is_aside


def _find_boilerplate_words(attributes: dict[str, str | None]) -> set[str]:
    """Return the boilerplate keywords from roles, classes and ids whose other words are neutral."""
    boilerplate_words = set()
    for key in attributes.keys() & {"role", "class", "id"}:
        for name in (attributes[key] or "").split():
            words = (
                set(map(str.lower, _NAME_WORD_PATTERN.findall(name))) - _NEUTRAL_WORDS
            )
            if words <= _BOILERPLATE_WORDS:
                boilerplate_words |= words
    return boilerplate_words
