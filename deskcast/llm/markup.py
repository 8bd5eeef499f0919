"""Parse an HTML page into a tree of block elements and their text blocks.

Like a browser, the parser tolerates missing and unmatched end tags, and markup inside scripts and
attribute values. It also records what each element's markup indicates about its role.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Tags grouped by their role in the HTML standard.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "p li dt dd tr pre blockquote caption figcaption summary".split()
)
_CONTAINER_TAGS = set(
    """address article aside center details dialog div dl fieldset figure footer form header hgroup
    main menu nav ol search section table tbody td tfoot th thead ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAG_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _CONTAINER_TAGS | _TEXT_BLOCK_TAGS),
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav", "search"}
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment comments consent cookie cookies copyright disqus footer gdpr masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A class with one of these words describes the content or the layout, as "has-sidebar" does.
_MODIFIER_KEYWORDS = {"category", "has", "no", "tag", "with", "without"}

# Browsers also flatten nesting deeper than a few hundred elements.
_MAX_DEPTH = 256

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``label`` identifies it among siblings and is stable across similar pages."""

    tag: str
    label: str
    parent: "Element | None"
    is_furniture: bool = False
    is_suspect: bool = False
    has_title: bool = False
    plain_chars: int = 0
    children: list[str] = field(default_factory=list)
    namesakes: dict[str, int] = field(default_factory=dict)


class TextBlock(NamedTuple):
    """Text between two block boundaries, with HTML entities decoded and whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


class ParsedPage:
    """A page's ``elements`` (parents first), ``blocks`` (in document order) and ``main`` element.

    ``is_furniture`` flags boilerplate: elements marked up as such or outside the main element.
    """

    def __init__(self, source: str) -> None:
        root = Element("body", "body", None)
        self.elements, self.blocks = [root], []
        # Stack of open tags, as (tag, block element, is_hidden, is_link).
        self._open = [("", root, False, False)]
        self._open_counts = Counter()
        self._pending, self._pending_link_chars = [], 0
        self._read(source.removeprefix("\N{BYTE ORDER MARK}"))
        self.main = self._classify()

    def _read(self, source: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            slash, tag, attributes = match.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag == "br":
                self._add_text(" ")
            elif slash:
                self._end(tag)
            elif tag not in _RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    source, position
                )
                position = end_match.start() if end_match else len(source)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, raw_text: str) -> None:
        _, _, is_hidden, is_link = self._open[-1]
        if not is_hidden:
            self._pending.append(
                text := _unescape(raw_text) if "&" in raw_text else raw_text
            )
            if is_link:
                self._pending_link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                element = self._open[-1][1]
                # Titles often link to their own page or section, so don't count them as link text.
                is_title = element.tag in (
                    _HEADING_TAGS if self._open_counts["article"] else {"h1"}
                )
                link_chars = 0 if is_title else min(self._pending_link_chars, len(text))
                element.plain_chars += len(text) - link_chars
                self.blocks.append(TextBlock(element, text, link_chars))
            self._pending, self._pending_link_chars = [], 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if tag in _IMPLIED_END_TAG_RULES:
            self._end_implied(*_IMPLIED_END_TAG_RULES[tag])
        if (is_block or tag == "hr") and (
            not self._open[-1][2] or self._open[-1][0] == "p"
        ):
            self._end("p")
        if tag in _VOID_TAGS or len(self._open) > _MAX_DEPTH:
            return
        if raw_attributes.endswith("/") and tag in _NON_TEXT_TAGS:
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        _, element, is_hidden, is_link = self._open[-1]
        is_hidden = (
            is_hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if is_block and not is_hidden:
            element = self._add_element(tag, attributes, element)
        self._open.append(
            (tag, element, is_hidden, is_link or tag == "a" and "href" in attributes)
        )
        self._open_counts[tag] += 1

    def _add_element(
        self, tag: str, attributes: dict[str, str], parent: Element
    ) -> Element:
        names = f"{attributes.get('id', '')} {attributes.get('class', '')}".split()
        name_tokens = [
            [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)]
            for name in names
        ]
        role = attributes.get("role", "").lower()
        label = ".".join([tag, *map("-".join, name_tokens)])
        if tag in _CONTAINER_TAGS:
            parent.namesakes[label] = sibling_index = parent.namesakes.get(label, 0) + 1
            label = f"{label}[{sibling_index}]"
        element = Element(role if role in ("main", "article") else tag, label, parent)
        element.has_title = tag == "h1"
        element.is_furniture = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        is_header = (
            tag == "header"
            or ["header"] in name_tokens
            or ["site", "header"] in name_tokens
        )
        element.is_suspect = (
            tag == "form"
            or (
                is_header
                and not (self._open_counts["article"] or self._open_counts["main"])
            )
            or any(
                _BOILERPLATE_KEYWORDS & {*tokens} and not _MODIFIER_KEYWORDS & {*tokens}
                for tokens in name_tokens
            )
        )
        parent.children.append(label)
        self.elements.append(element)
        return element

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        for tag, *_ in reversed(self._open):
            if tag in tags_to_close:
                self._end(tag)
            if tag in tags_to_close or tag in scope_tags:
                return

    def _end(self, tag: str) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block and not self._open[-1][2]:
            self._end_block()
        if tag in _HEADING_TAGS and self._open[-1][1].tag in _HEADING_TAGS:
            tag = self._open[-1][1].tag
        if not self._open_counts[tag]:
            return
        depth = len(self._open) - 1
        while self._open[depth][0] != tag:
            depth -= 1
        if self._open[depth - 1][1] is not self._open[-1][1]:
            self._end_block()
        while len(self._open) > depth:
            self._open_counts[self._open.pop()[0]] -= 1

    def _classify(self) -> Element:
        root, *descendants = self.elements
        direct_char_counts = [element.plain_chars for element in self.elements]
        self._add_up()
        for element in descendants:
            # A form or a class such as "sidebar-layout" may wrap the whole page.
            is_wrapper = (
                element.has_title and 2 * element.plain_chars > root.plain_chars
            )
            is_wrapper &= element.tag != "header"
            element.is_furniture |= (
                element.parent.is_furniture or element.is_suspect > is_wrapper
            )
        for element, char_count in zip(self.elements, direct_char_counts):
            element.plain_chars, element.has_title = char_count, element.tag == "h1"
        self._add_up()

        main = _find_main_element(
            root, [e for e in descendants if e.plain_chars and not e.is_furniture]
        )
        main_subtree = {main}
        for element in descendants:
            if element.parent in main_subtree:
                main_subtree.add(element)
        for element in self.elements:
            element.is_furniture |= element not in main_subtree
        return main

    def _add_up(self) -> None:
        for element in self.elements[:0:-1]:
            if not element.is_furniture:
                element.parent.plain_chars += element.plain_chars
                element.parent.has_title |= element.has_title


def _find_main_element(root: Element, candidates: list[Element]) -> Element:
    """Return the article or main element, else the container with the title and most of the text."""

    def find_best_candidate(tag: str) -> Element | None:
        matches = (element for element in candidates if element.tag == tag)
        return max(matches, key=lambda e: (e.has_title, e.plain_chars), default=None)

    article = find_best_candidate("article")
    main = find_best_candidate("main")
    if article and (
        article.has_title or 2 * article.plain_chars > (main or root).plain_chars
    ):
        return main if main and main.has_title > article.has_title else article
    title_containers = (
        element
        for element in reversed(candidates)
        if element.tag in ("div", "td")
        and element.has_title
        and len(element.children) > 1
        if 3 * element.plain_chars >= 2 * root.plain_chars
    )
    return main or next(title_containers, root)


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or has_hidden_style
    )


def _unescape(raw_text: str) -> str:
    # Replace oversized numeric entities first: they are invalid and can exceed Python's int digit limit.
    return html.unescape(re.sub(r"&#\d{64,};?", "\N{REPLACEMENT CHARACTER}", raw_text))
