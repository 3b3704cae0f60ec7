"""Strip the markup from an HTML page, producing text lines separated by blank lines.

The scan runs in linear time on any input and tolerates unmatched opening and closing tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import takewhile
from operator import attrgetter

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s>])
        (?:[^<>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)(?:>|\Z)
      | <[!?][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects integers with thousands of digits; eight digits already exceed any code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_NON_WORD_CHARS = re.compile(r"\W+")
_SENTENCE_ENDS = tuple(".!?…。！？")
_CLOSING_MARKS = "\"')]»”’"
_MAX_LINK_DENSITY = 0.7
_LONGEST_SIGNATURE, _LONGEST_LABEL = 40, 60

# HTML tags, grouped by their role in the page layout.
_ROOT_TAGS = {"html", "body"}
_PAGE_CHROME_TAGS = {"nav", "header", "footer"}
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_BYLINE_TAGS = {"a", "b", "cite", "strong", "time"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPHS = set(
    """address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr
    li ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_CONTAINERS = set(
    """article aside body center dialog div fieldset footer form header html main menu nav section
    td""".split()
)
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog fieldset footer form label menu nav object select svg
    template video""".split()
)
# ARIA roles and class/id tokens that sites use for the boilerplate around an article.
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search""".split()
)
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion
    disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
# A class such as "has-sidebar" or "tag-cookies" describes the page or its topic, not the element.
_MODIFIER_PREFIXES = {"category", "has", "no", "tag", "with", "without"}


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element, whose ``path`` is a hash of the tags and classes from the root down to it.

    ``article`` identifies the element whose tag, class or id marks this one as main content, and
    is 0 if there is none. ``in_article`` distinguishes an article from the wider ``main`` element.
    ``is_page`` is set for the body and for wrappers that also contain a menu or a footer.
    """

    tag: str
    first_line: int = 0
    path: int = 0
    article: int = 0
    in_article: bool = False
    is_page: bool = False
    dropped_by: str | None = None
    end_line: int = 0
    cells: int = 0

    def holds(self, other: Element) -> bool:
        return self.first_line <= other.first_line and other.end_line <= self.end_line


@dataclass(slots=True)
class Line:
    """A block of text. ``is_signed`` is set if it starts with a byline (a linked or bold name).

    ``box`` is the nearest container, and ``home`` is the nearest one delimited by blank lines.
    """

    text: str
    is_link: bool
    is_signed: bool
    tag: str | None
    box: Element
    home: Element
    blanks_before: int = 0

    @property
    def is_headline(self) -> bool:
        return self.tag == "h1"

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADINGS

    @property
    def is_label(self) -> bool:
        """Whether the line is short and not a sentence, such as a name, a date or a caption."""
        ends_sentence = self.text.rstrip(_CLOSING_MARKS).endswith(_SENTENCE_ENDS)
        return len(self.text) <= _LONGEST_LABEL and not ends_sentence


def extract_text_lines(page: str, gap_lines: int) -> tuple[list[Line], list[Element]]:
    """Return a page's text blocks and containers, without scripts, styles or marked boilerplate.

    Paragraphs have no blank lines between them. Each article, and each multi-block container
    outside an article, is padded with ``gap_lines`` blank lines on both sides.
    """
    scanner, position = _PageScanner(gap_lines), 0
    for markup in _MARKUP.finditer(page):
        scanner.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            scanner.close(markup["tag"].lower())
        elif markup["tag"]:
            scanner.open(markup["tag"].lower(), markup["attributes"])
    scanner.add_text(page[position:])
    return scanner.finish()


class _PageScanner:
    def __init__(self, gap_lines: int) -> None:
        self._gap = gap_lines
        self._stack = [Element("", is_page=True)]
        self._containers = self._stack.copy()
        self._filled: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._lines: list[Line] = []
        self._homeless: list[int] = []
        self._parts: list[str] = []
        self._is_signed: bool | None = None
        self._linked = self._blanks = self._articles = 0

    def add_text(self, text: str) -> None:
        dropped_by = self._stack[-1].dropped_by
        in_title = self._open_tags["h1"] or self._open_tags["h2"]
        if text and (not dropped_by or (dropped_by == "heading" and in_title)):
            decoded = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
            self._parts.append(decoded)
            if self._open_tags["a"]:
                self._linked += _content_length(decoded)
            if self._is_signed is None and not decoded.isspace():
                in_byline_tag = self._stack[-1].tag in _BYLINE_TAGS
                self._is_signed = (
                    in_byline_tag and len(decoded.strip()) <= _LONGEST_SIGNATURE
                )

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag == "a" or (
            tag in ("li", "dd", "dt", "td") and self._stack[-1].tag == tag
        ):
            self.close(tag)
        elif tag == "tr" and self._stack[-1].tag in ("td", "th"):
            self.close("tr")
        if tag in _PARAGRAPHS or tag in _CONTAINERS:
            self._end_line()
            if tag != "br":
                self.close("p")
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            return
        if tag in _PAGE_CHROME_TAGS and not self._containers[-1].article:
            self._containers[-1].is_page = True
        element = self._element(tag, raw_attrs)
        self._stack.append(element)
        self._open_tags[tag] += 1
        if tag in _CONTAINERS:
            self._containers.append(element)

    def close(self, tag: str) -> None:
        if tag in _PARAGRAPHS or tag in _CONTAINERS:
            self._end_line()
        while self._open_tags[tag] and self._pop() != tag:
            pass

    def finish(self) -> tuple[list[Line], list[Element]]:
        self._end_line()
        while len(self._stack) > 1:
            self._pop()
        self._stack[0].end_line = len(self._lines)
        return self._lines, self._filled

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            line = Line(
                text,
                is_link=self._linked > 0
                and self._linked > _MAX_LINK_DENSITY * _content_length(text),
                is_signed=bool(self._is_signed),
                tag=next(filter(self._open_tags.get, (*_HEADINGS, "li", "p")), None),
                box=self._containers[-1],
                home=self._stack[0],
                blanks_before=self._blanks,
            )
            self._homeless.append(len(self._lines))
            self._lines.append(line)
            self._blanks = 0
        self._parts, self._linked, self._is_signed = [], 0, None

    def _pop(self) -> str:
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        element.end_line = len(self._lines)
        if element is self._containers[-1]:
            self._containers.pop()
            if element.end_line > element.first_line:
                self._settle(element)
        return element.tag

    def _settle(self, element: Element) -> None:
        first = self._lines[element.first_line]
        element.is_page |= element.tag in _ROOT_TAGS or (
            first.is_link and not element.article
        )
        self._filled.append(element)
        if self._stands_apart(element):
            first.blanks_before = self._blanks = self._gap
            while self._homeless and self._homeless[-1] >= element.first_line:
                self._lines[self._homeless.pop()].home = element

    def _stands_apart(self, element: Element) -> bool:
        if element.article != self._containers[-1].article:
            return True
        is_article_part = element.in_article or (
            element.article and element.tag in ("header", "section")
        )
        return element.end_line - element.first_line > 1 and not is_article_part

    def _element(self, tag: str, raw_attrs: str) -> Element:
        attrs = {
            name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(raw_attrs)
        }
        tokens = _class_and_id_tokens(tag, attrs)
        container = self._containers[-1]
        path = hash((container.path, tag, attrs.get("class", attrs.get("id"))))
        if tag == "td":
            # Each column of a layout table serves a different purpose, so it gets its own path.
            self._stack[-1].cells += 1
            path = hash((path, self._stack[-1].cells))
        element = Element(
            tag, len(self._lines), path, container.article, container.in_article
        )

        is_main = tag == "main" or attrs.get("role") == "main"
        if is_main or tag == "article":
            self._articles += 1
            element.article, element.in_article = self._articles, not is_main
        elif not (
            container.in_article
            or tag in _ROOT_TAGS
            or _ARTICLE_NAMES.isdisjoint(tokens)
        ):
            element.article, element.in_article = path, True

        if is_main or self._is_wrapped_content(tag):
            for wrapper in takewhile(attrgetter("dropped_by"), reversed(self._stack)):
                wrapper.dropped_by = None
        element.dropped_by = self._stack[-1].dropped_by
        if not (element.dropped_by or is_main or tag in _ROOT_TAGS):
            element.dropped_by = _boilerplate_reason(
                tag, attrs, tokens, is_content=element.article != 0
            )
        return element

    def _is_wrapped_content(self, tag: str) -> bool:
        """Check whether the tag marks main content inside a wrapper flagged as boilerplate.

        Some sites wrap a whole page in a form, or in an element named after its sidebar.
        """
        dropped_by = self._stack[-1].dropped_by
        if dropped_by == "form":
            return tag in ("article", "h1")
        return dropped_by == "name" and tag == "h1" and self._open_tags["article"] == 1


def _content_length(text: str) -> int:
    """Count word characters, ignoring menu separators; fall back to the trimmed length if none."""
    return len(_NON_WORD_CHARS.sub("", text)) or len(text.strip())


def _class_and_id_tokens(tag: str, attrs: dict[str, str]) -> set[str]:
    """Split an element's classes and id into lowercase tokens."""
    # Ignore a heading's id, which is usually a slug of its text.
    element_id = "" if re.fullmatch(r"h\d", tag) else attrs.get("id", "")
    tokens = set()
    for name in f"{attrs.get('class', '')} {element_id}".split():
        parts = [part.lower() for part in _NAME_PART.findall(name)]
        if _MODIFIER_PREFIXES.isdisjoint(parts[:-1]):
            tokens.update(parts)
    return tokens


def _boilerplate_reason(
    tag: str, attrs: dict[str, str], tokens: set[str], is_content: bool
) -> str | None:
    """Return the reason to drop an element's text, or None. ``heading`` keeps only the title."""
    if tag in _BOILERPLATE_TAGS:
        return tag
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or attrs.get("role") in _BOILERPLATE_ROLES
        or _INVISIBLE_STYLE.search(attrs.get("style", ""))
    ):
        return "attribute"
    if not _BOILERPLATE_NAMES.isdisjoint(tokens):
        return "name"
    if tag == "header" or "header" in tokens:
        return "heading" if is_content else "header"
    return None
