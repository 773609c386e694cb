"""A lenient HTML parser that splits a page into blocks of visible text and tags each with its page zone."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Page zones: the marked-up article, boilerplate such as menus and adverts (FURNITURE), or neither.
ARTICLE = "article"
FURNITURE = "furniture"
PLAIN = "plain"

# HTML element categories.
PAGE_TAGS = ("html", "body")
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup "
        "hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# The open elements that each start tag implicitly closes. Other block tags only close a paragraph.
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies search share sidebar social "
    "sponsor sponsored subscribe widget".split()
)
# An element that looks like boilerplate may wrap the whole page. A wrapper needs at least this much non-link text.
MIN_WRAPPED_CHARS = 200
MAX_NESTED_WRAPPERS = 4

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
TOKEN_PATTERN = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}>(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Names such as has-sidebar or tag-cookies describe an element's surroundings or topic, not the element.
MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
# Letters between digits, as in the generated id 4ad9, do not count as a token.
NAME_TOKEN_PATTERN = re.compile(r"(?<![a-z0-9])([a-z]++)[0-9]?(?![a-z0-9])")
OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#(?:0*+[0-9]{8,}+;?|(0{8,}+))")


class Block(NamedTuple):
    """A run of text between block-level tags, with the number of its characters that are inside links."""

    text: str
    link_chars: int
    zone: str
    is_heading: bool


class Page(NamedTuple):
    """A parsed page: its title, plus its visible text blocks and link targets in document order."""

    title: str | None
    blocks: list[Block]
    links: list[str]


class _Element(NamedTuple):
    tag: str
    zone: str = PLAIN
    in_heading: bool = False
    in_link: bool = False
    is_hidden: bool = False
    block_tag: str = ""


class _ElementPosition(NamedTuple):
    tag: str
    first_block: int
    depth: int


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, decoding character references and collapsing whitespace within blocks.

    A single ``<br>`` counts as whitespace, and two in a row end a block. A form, or an element named like
    boilerplate, is not treated as boilerplate if it contains every ``<h1>`` and most of the text, because
    some sites wrap the whole page in one.
    """
    tokens = TOKEN_PATTERN.split(html)
    wrappers = set()
    parser = _parse_tokens(tokens, wrappers)
    while len(wrappers) < MAX_NESTED_WRAPPERS and (
        wrapper := parser.mistaken_wrapper()
    ):
        wrappers.add(wrapper)
        parser = _parse_tokens(tokens, wrappers)
    return Page(parser.title, parser.blocks, parser.links)


def _parse_tokens(
    tokens: list[str | None], wrappers: set[_ElementPosition]
) -> _PageParser:
    parser = _PageParser(wrappers)
    parser.add_text(tokens[0])
    for raw_tag, raw_text, slash, tag, attributes, text in zip(
        *[iter(tokens[1:])] * (TOKEN_PATTERN.groups + 1)
    ):
        if slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        elif raw_tag and parser.title is None and raw_tag.lower() == "title":
            parser.title = " ".join(_unescape_html(raw_text).split())
        if text:
            parser.add_text(text)
    parser.end_block()
    return parser


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Rewrite oversized numeric references first, as Python raises on integers with thousands of digits.
    return unescape(
        OVERSIZED_CHAR_REF_PATTERN.sub(
            lambda match: "&#0" if match[1] else "\ufffd", text
        )
    )


class _PageParser:
    def __init__(self, wrappers: set[_ElementPosition]):
        self.title, self.blocks, self.links = None, [], []
        # Track the outermost boilerplate elements and the indices of those with an h1 (None for an h1 outside them).
        self._wrappers = wrappers
        self._furniture = []
        self._headline_holders = set()
        self._stack = [_Element("")]
        self._n_open = defaultdict(int)
        self._bare_children: dict[tuple[_Element, str], _Element] = {}
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            self._pieces.append(_unescape_html(text))
            self._after_break = self._after_break and text.isspace()
            if element.in_link:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._stack[-1]
                self.blocks.append(
                    Block(text, self._link_chars, element.zone, element.in_heading)
                )
            self._pieces, self._link_chars, self._after_break = [], 0, False

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._stack[-1].block_tag in IMPLIED_END_TAGS.get(tag, ("p",)):
                self.close(self._stack[-1].block_tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            self.close(tag)
        if tag in VOID_TAGS or (tag == "svg" and raw_attributes.endswith("/")):
            return

        parent = self._stack[-1]
        if raw_attributes:
            attributes = {
                name.lower(): a or b or c
                for name, a, b, c in ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            element = _create_child_element(parent, tag, attributes)
            if tag == "a" and "href" in attributes:
                self.links.append(_unescape_html(attributes["href"]).strip())
        elif not (element := self._bare_children.get((parent, tag))):
            element = self._bare_children[parent, tag] = _create_child_element(
                parent, tag, {}
            )
        if element.zone == FURNITURE != parent.zone:
            element = self._enter_furniture(element, parent)
        if tag == "h1":
            self._headline_holders.add(
                len(self._furniture) - 1 if element.zone == FURNITURE else None
            )
        self._n_open[tag] += 1
        self._stack.append(element)

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._n_open[tag]:
            while (inner_tag := self._stack[-1].tag) != tag:
                self.close(inner_tag)
            self._n_open[self._stack.pop().tag] -= 1

    def mistaken_wrapper(self) -> _ElementPosition | None:
        """Return the position of a page wrapper that was misclassified as boilerplate, if any."""
        if len(self._headline_holders) != 1 or None in self._headline_holders:
            return None
        candidate, *following = self._furniture[min(self._headline_holders) :]
        if candidate.tag in BOILERPLATE_TAGS - {"form"}:
            return None
        candidate_blocks = self.blocks[
            candidate.first_block : following[0].first_block if following else None
        ]
        n_chars = _count_non_link_chars(
            [block for block in candidate_blocks if block.zone == FURNITURE]
        )
        return (
            candidate
            if n_chars >= max(MIN_WRAPPED_CHARS, _count_non_link_chars(self.blocks) / 2)
            else None
        )

    def _enter_furniture(self, element: _Element, parent: _Element) -> _Element:
        position = _ElementPosition(element.tag, len(self.blocks), len(self._stack))
        if position in self._wrappers:
            return element._replace(
                zone=ARTICLE if element.tag == "article" else parent.zone
            )
        self._furniture.append(position)
        return element


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str]
) -> _Element:
    is_block = tag in BLOCK_TAGS
    return _Element(
        tag,
        _classify_zone(tag, attributes, parent.zone) if is_block else parent.zone,
        parent.in_heading or tag in HEADING_TAGS,
        parent.in_link or (tag == "a" and "href" in attributes),
        parent.is_hidden
        or tag in HIDDEN_TAGS
        or (tag not in PAGE_TAGS and _is_hidden(attributes)),
        tag if is_block else parent.block_tag,
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and HIDDEN_STYLE_PATTERN.search(style))


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: str) -> str:
    if tag == "main" or attributes.get("role") == "main":
        return ARTICLE
    if parent_zone == FURNITURE or tag in PAGE_TAGS:
        return parent_zone
    name_tokens = set()
    if attributes:
        # Ignore a heading's id, which is an anchor generated from the heading text.
        element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
        names = CAMEL_CASE_BOUNDARY_PATTERN.sub(
            "-",
            f"{attributes.get('class', '')} {element_id} {attributes.get('role', '')}",
        )
        name_tokens = set(
            NAME_TOKEN_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names.lower()))
        )
    # A header inside an article contains its title. Any other header is site boilerplate.
    if (
        tag in BOILERPLATE_TAGS and tag != "header"
    ) or name_tokens & BOILERPLATE_KEYWORDS:
        return FURNITURE
    if parent_zone != ARTICLE and (tag == "header" or "header" in name_tokens):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_zone
