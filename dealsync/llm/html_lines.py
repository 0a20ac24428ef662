"""Parse an HTML page into lines: blocks of text with their tag counts."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Block elements that hold body text, as opposed to layout containers.
TEXT_BLOCK_TAGS = HEADING_TAGS | {
    "address",
    "blockquote",
    "caption",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "summary",
    "ul",
}

# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "header", "menu", "nav"})
_BOILERPLATE_ROLES = frozenset(
    {
        "alert",
        "alertdialog",
        "banner",
        "complementary",
        "contentinfo",
        "dialog",
        "menu",
        "menubar",
        "navigation",
        "search",
    }
)
_ADVERT_WORDS = frozenset(
    {
        "ad",
        "ads",
        "advert",
        "advertisement",
        "advertising",
        "adverts",
        "promo",
        "sponsor",
        "sponsored",
    }
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | {
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "consent",
    "cookie",
    "cookies",
    "copyright",
    "footer",
    "header",
    "masthead",
    "menu",
    "modal",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "related",
    "replies",
    "reply",
    "share",
    "sidebar",
    "social",
    "subscribe",
    "widget",
}

# Words that only describe an element's position or structure, as in ad-slot and social-links.
_LAYOUT_WORDS = frozenset(
    {
        "area",
        "articles",
        "bar",
        "block",
        "body",
        "bottom",
        "box",
        "buttons",
        "container",
        "content",
        "form",
        "icons",
        "inner",
        "item",
        "left",
        "links",
        "list",
        "main",
        "media",
        "panel",
        "posts",
        "primary",
        "right",
        "secondary",
        "section",
        "signup",
        "site",
        "slot",
        "text",
        "thread",
        "top",
        "unit",
        "wrap",
        "wrapper",
    }
)

# Boilerplate keywords that some sites also use for whole-page wrappers.
_WRAPPER_WORDS = frozenset({"modal", "widget"})

_BLOCK_TAGS = (
    TEXT_BLOCK_TAGS
    | _BOILERPLATE_TAGS
    | {
        "article",
        "body",
        "center",
        "details",
        "div",
        "fieldset",
        "form",
        "hr",
        "html",
        "main",
        "section",
        "table",
        "tbody",
        "td",
        "tfoot",
        "th",
        "thead",
        "tr",
    }
)

# Elements whose content is not rendered as readable text.
_SKIPPED_TAGS = frozenset(
    {
        "audio",
        "button",
        "canvas",
        "iframe",
        "label",
        "noscript",
        "object",
        "script",
        "select",
        "style",
        "svg",
        "template",
        "textarea",
        "title",
        "video",
    }
)

# Elements that only group list items or table cells.
_STRUCTURAL_TAGS = frozenset(
    {"dl", "ol", "table", "tbody", "tfoot", "thead", "tr", "ul"}
)

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    {
        "area",
        "base",
        "br",
        "col",
        "embed",
        "hr",
        "img",
        "input",
        "link",
        "meta",
        "param",
        "source",
        "track",
        "wbr",
    }
)

# The open blocks that each start tag implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Content class names that contain a boilerplate keyword, such as has-sidebar and post-header.
_CONTENT_CLASS_RE = re.compile(
    r"(?<!\S)(?:(?:has|no|with|category|tag)[-_]\S+|(?:article|entry|post)[-_]+header)"
)

_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MARKUP_START_RE = re.compile("<[A-Za-z/!?]")

# Numeric character references with too many digits for Python to convert to an int.
_OVERLONG_CHARREF_RE = re.compile("&#[0-9]{1000,};?")


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive).

    ``frame`` marks known boilerplate. ``suspect`` marks an element whose name only suggests
    boilerplate, and ``may_wrap`` is set if that name is also used for whole-page wrappers.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    first: int = 0
    end: int = 0
    frame: bool = False
    suspect: bool = False
    may_wrap: bool = False
    unread: bool = False
    in_link: bool = False
    block: "Element | None" = None
    box: "Element | None" = None
    article: "Element | None" = None


@dataclass
class Line:
    """A block's text, the number of tags since the previous line, and its enclosing element."""

    text: str
    n_tags: int
    n_links: int
    link_chars: int
    block: Element


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and block elements in document order. Accepts malformed markup."""
    parser = _LineParser()
    parser.feed(
        _OVERLONG_CHARREF_RE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\ufeff")
        )
    )
    parser.close()
    return parser.lines, parser.blocks


def _find_boilerplate_words(classes: str, element_id: str) -> set[str]:
    """Return the keywords in an element's classes and id that mark it as boilerplate.

    A class matches if it ends in a boilerplate keyword or contains an advertising keyword. Ids are
    often generated from headings (e.g. social-impact), so an id matches only if it consists
    entirely of boilerplate and layout keywords.
    """
    matches = set()
    for name in _CONTENT_CLASS_RE.sub("", f"{classes} {element_id}").split():
        tokens = map(str.lower, _NAME_TOKEN_RE.findall(name))
        words = [word for word in tokens if word not in _LAYOUT_WORDS]
        indicator_words = _BOILERPLATE_WORDS.intersection(
            words[-1:]
        ) | _ADVERT_WORDS.intersection(words)
        if _BOILERPLATE_WORDS.issuperset(words) or (
            indicator_words and name != element_id
        ):
            matches |= _BOILERPLATE_WORDS.intersection(words)
    return matches


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("")
        root.block = root.box = root
        self.lines: list[Line] = []
        self.blocks = [root]
        self._current = root
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_tags = self._n_links = self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A block nested in a skipped inline element, such as a button, doesn't end the line.
        if tag in _BLOCK_TAGS and self._current.unread == self._current.block.unread:
            self._end_line()
            while (
                block := self._current.block
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave(block.tag)
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        # Tags inside <pre> are only syntax highlighting, so they are not counted.
        self._n_tags += not (
            tag in _STRUCTURAL_TAGS or self._current.unread or self._open["pre"]
        )
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if self._current.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Drop unterminated markup as browsers do. The inherited method takes quadratic time on it.
        if not _MARKUP_START_RE.match(self.rawdata):
            super().close()
        self._end_line()
        while self._current:
            self._current.end = len(self.lines)
            self._current = self._current.parent

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._current
        element = Element(tag, attrs.get("class") or "", parent, len(self.lines))
        # A <header> inside the content belongs to that content and is not the site header.
        is_content_header = tag == "header" and any(
            map(self._open.get, ("article", "main", "section"))
        )
        element.frame = (
            tag in _BOILERPLATE_TAGS and not is_content_header
        ) or attrs.get("role") in _BOILERPLATE_ROLES
        element.suspect = element.may_wrap = tag == "form"
        element.unread = parent.unread or tag in _SKIPPED_TAGS
        is_link = tag == "a" and ("href" in attrs or not attrs.keys() & {"name", "id"})
        element.in_link = parent.in_link or is_link
        self._n_links += is_link
        if attrs and tag not in ("html", "body", "main"):
            keywords = _find_boilerplate_words(element.classes, attrs.get("id") or "")
            is_hidden = "hidden" in attrs or _HIDDEN_STYLE_RE.search(
                attrs.get("style") or ""
            )
            element.suspect |= bool(keywords)
            element.may_wrap |= bool(keywords) and keywords <= _WRAPPER_WORDS
            element.unread |= bool(
                is_hidden or (tag not in _BLOCK_TAGS and keywords & _ADVERT_WORDS)
            )
        is_block = tag in _BLOCK_TAGS and not parent.unread
        element.block = element if is_block else parent.block
        element.box = element if is_block and tag not in TEXT_BLOCK_TAGS else parent.box
        element.article = element if is_block and tag == "article" else parent.article
        if is_block:
            self.blocks.append(element)
        self._open[tag] += 1
        self._current = element

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        while True:
            element = self._current
            if element.block is element:
                self._end_line()
            element.end = len(self.lines)
            self._open[element.tag] -= 1
            self._current = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            counts = self._n_tags, self._n_links, min(self._link_chars, len(text))
            self.lines.append(Line(text, *counts, self._current.block))
            self._n_tags = 0
        self._parts.clear()
        self._n_links = self._link_chars = 0
