"""Strip HTML markup from a page, producing one line per block of text.

Lines are split on block tags rather than newlines, so minified pages are parsed the same way.
Scripts, styles and elements that the page labels as boilerplate are removed along with the markup.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# HTML tag names, grouped by their role in text extraction.
_CONTAINER_TAGS = frozenset(
    "html body main article section div center td th header footer nav aside form dialog".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS
_BLOCK_TAGS |= {
    *"p pre blockquote address ul ol menu li dl dt dd figure figcaption".split()
}
_BLOCK_TAGS |= {
    *"table caption thead tbody tfoot tr details summary fieldset hgroup hr".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu footer aside form dialog button select svg template".split()
)
# Open elements that a start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)

# Keywords in a class, id or role that identify boilerplate, user comments, a header or the article.
_BOILERPLATE_LABELS = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination masthead topbar footer contentinfo copyright
    sidebar aside complementary related recommended share social cookie cookies consent gdpr notice
    newsletter subscribe signup login popup modal dialog
    """.split())
_COMMENT_LABELS = frozenset("comment comments reply replies disqus".split())
_ARTICLE_LABELS = frozenset("article post entry story".split())
_MAIN_LABELS = frozenset("main content".split())
UNMARKED, MAIN, ARTICLE = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-cookies" are modifiers and don't identify an element's role.
_QUALIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block of text.

    `gap` is the distance from the previous line, in blank lines. `mark` is the content level
    (`UNMARKED`, `MAIN` or `ARTICLE`), and `owner` identifies the element that set that level.
    """

    text: str
    link_length: int
    gap: int
    mark: int
    owner: int


class _Element(NamedTuple):
    name: str = ""
    block: int = 0
    depth: int = 0
    hidden_by: str = ""
    linked: bool = False
    mark: int = UNMARKED
    owner: int = 0


class _LineExtractor:
    """Collects lines while tracking open elements, tolerating missing or mismatched end tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [_Element()]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_length = 0
        self._last_block = self._stack[0]
        self._shallowest = 0

    def add_text(self, raw: str) -> None:
        element = self._stack[-1]
        if raw and not element.hidden_by:
            self._pieces.append(_decode_entities(raw))
            if element.linked and not self._places["h1"]:
                self._link_length += len(self._pieces[-1].strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            block = self._stack[self._stack[-1].block]
            prev_block = self._last_block
            # Count one blank line per container exited or entered, plus one for a nested paragraph.
            gap = block.depth + prev_block.depth - 2 * self._shallowest
            gap += gap > 0 and not {block.name, prev_block.name} <= _CONTAINER_TAGS
            self.lines.append(
                Line(text, self._link_length, gap, block.mark, block.owner)
            )
            self._last_block, self._shallowest = block, block.depth
        self._pieces, self._link_length = [], 0

    def open(self, name: str, attributes: str, position: int) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
            while self._stack[self._stack[-1].block].name in _IMPLIED_END_TAGS.get(
                name, ()
            ):
                self._close_from(self._stack[-1].block)
        if name in _BLOCK_TAGS or name == "br":
            self.end_line()
        if name in _VOID_TAGS or (
            attributes.endswith("/") and name not in _BLOCK_TAGS and name != "a"
        ):
            return
        parent = self._stack[-1]
        stack_index = len(self._stack)
        labels = self._labels(name, attributes) if attributes else set()
        content_level = max(parent.mark, _classify_content(name, labels))
        self._places[name].append(stack_index)
        self._stack.append(
            _Element(
                name,
                block=stack_index if name in _BLOCK_TAGS else parent.block,
                depth=parent.depth + (name in _CONTAINER_TAGS),
                hidden_by=_find_boilerplate_tag(name, labels, parent),
                linked=parent.linked or (name == "a" and "href" in attributes.lower()),
                mark=content_level,
                owner=position if content_level > parent.mark else parent.owner,
            )
        )

    def close(self, name: str) -> None:
        stack_indices = self._places[name]
        if stack_indices and (
            name in _BLOCK_TAGS or stack_indices[-1] > self._stack[-1].block
        ):
            self._close_from(stack_indices[-1])

    def _close_from(self, stack_index: int) -> None:
        if stack_index <= self._stack[-1].block:
            self.end_line()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().name].pop()
        self._shallowest = min(self._shallowest, self._stack[-1].depth)

    def _labels(self, name: str, attributes: str) -> set[str]:
        values = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if name in ("html", "body") or self._places["pre"] or self._places["code"]:
            return set()
        if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
            return {"<invisible>"}
        # Ignore heading ids because they repeat the heading text.
        keys = (
            ("class", "role")
            if name in _HEADING_TAGS
            else ("class", "role", "id", "itemprop")
        )
        label_text = _QUALIFIER_PATTERN.sub(
            "", " ".join(values.get(key, "") for key in keys)
        )
        return {word.lower() for word in _LABEL_WORD_PATTERN.findall(label_text)}


def _decode_entities(raw: str) -> str:
    # Python refuses to parse integers with thousands of digits, and no code point is that large.
    return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", raw)) if "&" in raw else raw


def _classify_content(name: str, labels: set[str]) -> int:
    if name not in _CONTAINER_TAGS:
        return UNMARKED
    if name == "article" or labels & _ARTICLE_LABELS:
        return ARTICLE
    return MAIN if name == "main" or labels & _MAIN_LABELS else UNMARKED


def _find_boilerplate_tag(name: str, labels: set[str], parent: _Element) -> str:
    """Return the name of the tag that makes this element boilerplate, or an empty string."""
    if "<invisible>" in labels or labels & _COMMENT_LABELS:
        return name
    # Some pages wrap all their content in a form, or in a layout named after its sidebar.
    if name == "main" or (name == "article" and parent.hidden_by in ("", "form")):
        return ""
    # Keep the article's own header because it contains the headline.
    is_page_header = parent.mark < ARTICLE and not labels & _ARTICLE_LABELS
    is_page_header &= name == "header" or "header" in labels
    is_boilerplate = (
        name in _BOILERPLATE_TAGS or is_page_header or labels & _BOILERPLATE_LABELS
    )
    return name if is_boilerplate else parent.hidden_by


def extract_lines(html: str) -> list[Line]:
    """Return a page's lines in order, with HTML entities decoded and whitespace collapsed."""
    extractor, position = _LineExtractor(), 0
    for tag in _MARKUP_PATTERN.finditer(html):
        extractor.add_text(html[position : tag.start()])
        position = tag.end()
        if tag["closing"]:
            extractor.close(tag["name"].lower())
        elif tag["name"]:
            extractor.open(tag["name"].lower(), tag["attributes"], position)
    extractor.add_text(html[position:])
    extractor.end_line()
    return extractor.lines
