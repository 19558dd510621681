"""A lenient HTML parser that preserves a page's block structure and visible text."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from sparedock.llm.markup_hints import (
    BOILERPLATE_ROLES,
    BOILERPLATE_TAGS,
    NAME_WORD_PATTERN,
    find_boilerplate_words,
)

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Body text elements, which can repeat any number of times on a page.
FLOW_TAGS = HEADING_TAGS | {TEXT_TAG, *"blockquote dd dt figure li p pre".split()}

_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("body head html tbody tfoot thead".split())

# Start tag -> (siblings, scopes). The tag implicitly closes an open sibling unless a scope element lies between them.
_AUTO_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<raw>script|style|textarea|title|iframe)(?=[\s/>]) (?:[^<]++|<(?!/(?P=raw)[\s/>]))*+ (?:<[^>]*+>?)?
        | (?P<slash>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | !--(?:-?>|.*?(?:-->|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    r"(?:class|id|role|style)\s*=|hidden", re.IGNORECASE
)
# Truncate to eight digits: that already exceeds the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Node:
    """An element with ``children``, or a run of inline content with its ``text``.

    ``label`` is the key that nodes are matched on: the tag plus the words in its class or id.
    ``furniture`` marks boilerplate that is never main text, and ``suspect`` marks nodes whose name only suggests
    boilerplate. A ``header`` is also suspect, but may belong to the article.
    """

    def __init__(
        self,
        tag: str,
        label: str,
        *,
        furniture: bool = False,
        suspect: bool = False,
        header: bool = False,
    ):
        self.tag = tag
        self.label = label
        self.furniture = furniture
        self.suspect = suspect or header
        self.header = header
        self.children: list[Node] = []
        self.text = ""
        self.link_chars = 0


def parse(html: str) -> Node:
    """Parse a page into a tree. Unclosed elements end with their parent, and unmatched end tags are ignored."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        start, end = match.span()
        if start > position:
            builder.add_text(html[position:start])
        position = end
        _, slash, tag, attributes = match.groups()
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.open_nodes[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open_nodes = [Node("body", "body")]
        # For each open node, its source tag and the number of inline elements with the same tag open inside it.
        self._tags, self._nested = ["body"], [0]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._in_code = False

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._run.append(text)
        if self._in_link:
            self._link_chars += len(text.strip())

    def end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                leaf = Node(TEXT_TAG, TEXT_TAG)
                leaf.text, leaf.link_chars = text, min(self._link_chars, len(text))
                self.open_nodes[-1].children.append(leaf)
            self._run, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            if tag in ("br", "hr"):
                self._run.append(" ")
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        self._in_code |= tag == "code"
        node = _create_element(
            tag, attributes, is_code=self._in_code or bool(self._depths["pre"])
        )
        if tag in _BLOCK_TAGS:
            self.end_run()
            if self._tags[-1] == "p":
                self._pop_to(len(self._tags) - 1)
            if tag in _AUTO_CLOSE_RULES:
                self._end_sibling(*_AUTO_CLOSE_RULES[tag])
        elif not (node.furniture or node.suspect) or attributes.endswith("/"):
            self._nested[-1] += tag == self._tags[-1]
            return
        self.end_run()
        self.open_nodes[-1].children.append(node)
        self._depths[tag].append(len(self._tags))
        self.open_nodes.append(node)
        self._tags.append(tag)
        self._nested.append(0)

    def close(self, tag: str) -> None:
        if (
            tag == "a"
            or tag in _BLOCK_TAGS
            and tag not in ("p", "h1", "h2", "h3", "h4")
        ):
            self._in_link = False
        self._in_code &= tag != "code" and tag not in _BLOCK_TAGS
        if tag == self._tags[-1] and self._nested[-1]:
            self._nested[-1] -= 1
        elif depths := self._depths[tag]:
            self.end_run()
            self._pop_to(depths[-1])
        elif tag in _BLOCK_TAGS:
            self.end_run()

    def _end_sibling(self, siblings: set[str], scopes: set[str]) -> None:
        if (depth := self._innermost(siblings)) > self._innermost(scopes):
            self._pop_to(depth)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (depth for tag in tags for depth in self._depths[tag][-1:]), default=0
        )

    def _pop_to(self, depth: int) -> None:
        for tag in self._tags[depth:]:
            self._depths[tag].pop()
        del self.open_nodes[depth:], self._tags[depth:], self._nested[depth:]


def _create_element(tag: str, attributes: str, *, is_code: bool) -> Node:
    """Create an element node. Inside code, classes and ids are syntax highlighting, not boilerplate hints."""
    if not attributes or not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        return Node(
            tag,
            tag,
            furniture=tag in BOILERPLATE_TAGS,
            suspect=tag == "form",
            header=tag == "header",
        )
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    classes = attrs.get("class", "").split()
    element_id = attrs.get("id", "")
    boilerplate_words = (
        set()
        if is_code
        else find_boilerplate_words(classes, "" if tag in HEADING_TAGS else element_id)
    )
    style = attrs.get("style", "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in style
    )
    # Numbers, additional classes and section anchors vary between pages, so they are excluded from the label.
    label_source = (
        classes[0]
        if classes
        else "" if tag in FLOW_TAGS or tag == "section" else element_id
    )
    return Node(
        role if role in ("main", "article") else tag,
        ".".join((tag, *NAME_WORD_PATTERN.findall(label_source))),
        furniture=is_hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES,
        suspect=tag == "form" or bool(boilerplate_words),
        header=tag == "header" or boilerplate_words == {"header"},
    )
