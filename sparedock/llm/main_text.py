"""Main text extraction: applies a host's wrapper to a page, drops the template and finds the article in the varying slots.

Each node is weighted by the average amount of varying text in its slot across the host's pages, and the article is
where that weight is concentrated. A container with no varying text is template. Headings, table cells and similar
elements are kept or dropped with their container, so "Ingredients" is kept even if it appears in every recipe.
No rule depends on a host's page count, other than whether it exceeds one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

from sparedock.llm.html_tree import FLOW_TAGS, HEADING_TAGS, TEXT_TAG, Node, parse
from sparedock.llm.markup_hints import COMMENTS_TITLE_PATTERN, COPYRIGHT_SIGN
from sparedock.llm.wrappers import Slot, align_trees

# A container is treated as a menu if its link density across all pages exceeds this threshold.
_MENU_LINK_DENSITY = 0.7
_NON_MENU_TAGS = FLOW_TAGS | {"article", "body", "main"}

# Minimum fraction of the varying text for a node to be the article, with and without a landmark tag or headline.
_LANDMARK_RATIO = 0.25
_DOMINANT_RATIO = 0.6

# Elements that can hold most of an article's text without being the article container.
_ARTICLE_CONTENT_TAGS = FLOW_TAGS | {"dl", "ol", "ul"}

# Elements that structure content. They count as template only if their container does.
_STRUCTURAL_TAGS = FLOW_TAGS - {"p", TEXT_TAG} | {
    "caption",
    "figcaption",
    "td",
    "th",
    "tr",
}

# Text outside a paragraph up to this length may be just a caption, such as a date or page number.
_CAPTION_CHARS = 80

# Subtree content flags: a varying headline, a paragraph, mostly non-link text, and such text in a headline or paragraph.
_HEADLINE = 1
_PARAGRAPH = 2
_PLAIN_TEXT = 4
_PROSE = 8


def page_wrapper(html: str) -> Slot:
    """Build the wrapper of a single page, including its full tree."""
    return Slot.of_page(parse(html))


def main_text(html: str, wrapper: Slot | None) -> str:
    """Return the article's text blocks in document order, joined by spaces. Without a wrapper, all nodes count as varying."""
    page_slot = page_wrapper(html)
    # If all of a host's pages are duplicates, every node is constant, so fall back to the page's own wrapper.
    return (wrapper and _Page(page_slot, wrapper).text()) or _Page(
        page_slot, page_slot
    ).text()


class _Page:
    """A page's nodes, each weighted by the average amount of varying text in its slot across the host's pages."""

    def __init__(self, own: Slot, wrapper: Slot):
        self._root = own.nodes[0]
        self._slots = list(own.walk())
        self._known = (
            {}
            if wrapper is own
            else {
                page_slot: host_slot
                for host_slot, page_slot, _ in align_trees(wrapper, own)
            }
        )
        self._dropped, self._prose = _classify_by_markup(self._root)
        self._weights: dict[Node, float] = {}
        self._holds: dict[Node, int] = {}
        self._varies: set[Node] = set()
        self._set_phrases: set[Node] = set()
        for slot in reversed(self._slots):
            for child in slot.children:
                if child.label == TEXT_TAG:
                    self._weigh_texts(child, slot.nodes[0].tag)
            if slot.label != TEXT_TAG:
                self._weigh_elements(slot)

    def text(self) -> str:
        if self._root not in self._varies:
            return ""
        article = Node("article", "article")
        article.children = self._article()
        blocks = [leaf.text for leaf in self._kept(article, TEXT_TAG)]
        if blocks and not any(self._kept(article, "h1")):
            blocks = self._headline_before(article.children[0]) + blocks
        return " ".join(blocks)

    def _weigh_texts(self, own: Slot, parent_tag: str) -> None:
        host_slot = self._known.get(own, own)
        is_structural = parent_tag in _STRUCTURAL_TAGS
        # A text is a notice if all of its slot's variants recur and it appears on more pages than this article does.
        is_recurring = (
            not is_structural
            and host_slot.pages_with(own) > 1
            and min(host_slot.variants.values()) > 1
        )
        is_notice = is_recurring and host_slot.pages_with(own) > self._copies
        weight = (
            (host_slot.chars - host_slot.link_chars) / host_slot.pages / len(own.nodes)
        )
        for node in own.nodes:
            self._holds[node] = _PLAIN_TEXT * (
                node.link_chars <= _MENU_LINK_DENSITY * len(node.text)
            )
            self._weights[node] = 0
            if host_slot.opens_alike(node) or (
                host_slot.pages == 1 and node.text.startswith(COPYRIGHT_SIGN)
            ):
                self._set_phrases.add(node)
            if not (is_notice or host_slot.is_constant(node)):
                self._weights[node] = weight
                self._varies.add(node)
            elif not is_structural and node not in self._prose:
                self._dropped.add(node)

    def _weigh_elements(self, own: Slot) -> None:
        host_slot = self._known.get(own, own)
        is_link_dense = host_slot.link_chars > _MENU_LINK_DENSITY * host_slot.chars
        for node in own.nodes:
            weight, flags, is_varying = 0, 0, False
            for child in node.children:
                if child not in self._dropped:
                    weight += self._weights[child]
                    flags |= self._holds[child]
                    is_varying = is_varying or child in self._varies
            if node.tag in ("p", "h1"):
                flags |= (
                    _PARAGRAPH if node.tag == "p" else _HEADLINE * is_varying
                ) | _PROSE * bool(flags & _PLAIN_TEXT)
            self._weights[node], self._holds[node] = weight, flags
            is_content = node in self._prose and node.tag in _STRUCTURAL_TAGS
            if is_link_dense and not (
                flags & _PROSE or node.tag in _NON_MENU_TAGS or is_content
            ):
                self._dropped.add(node)
            elif is_varying:
                self._varies.add(node)
            elif node.tag not in _STRUCTURAL_TAGS and node not in self._prose:
                self._dropped.add(node)

    @cached_property
    def _copies(self) -> int:
        """The number of pages known to share this page's headline, which is its highest-level non-constant heading."""
        candidates = []
        for heading in (
            slot for slot in self._slots if slot.nodes[0].tag in ("h1", "h2", "h3")
        ):
            for text_slot in (
                child for child in heading.children if child.label == TEXT_TAG
            ):
                host_slot = self._known.get(text_slot, text_slot)
                if not all(map(host_slot.is_constant, text_slot.nodes)):
                    candidates.append(
                        (heading.nodes[0].tag, host_slot.pages_with(text_slot))
                    )
        return min(candidates)[1] if candidates else 0

    def _article(self) -> list[Node]:
        """Return the node marked as the article, or else the innermost one with most varying text plus related parts."""
        node = self._root
        get_weight = self._weights.__getitem__
        for tag in ("main", "article"):
            landmark = max(self._kept(node, tag), key=get_weight, default=None)
            if landmark and (
                get_weight(landmark) >= _LANDMARK_RATIO * get_weight(node)
                or any(self._kept(landmark, "h1"))
            ):
                node = landmark
        parts = [node]
        while node.tag != "article" and (main_child := self._holder(node)):
            index = parts.index(node)
            parts[index : index + 1] = self._parts(node, main_child)
            node = main_child
        return parts

    def _holder(self, node: Node) -> Node | None:
        """Return the main content child, if any: the one with the headline and enough text, or else with most text."""
        get_weight = self._weights.__getitem__
        children = self._varying(node)
        containers = [
            child for child in children if child.tag not in _ARTICLE_CONTENT_TAGS
        ]
        with_headline = list(filter(self._is_headed, containers))
        for candidates, min_ratio in (
            (with_headline, _LANDMARK_RATIO),
            (containers, _DOMINANT_RATIO),
        ):
            best = max(candidates, key=get_weight, default=None)
            if best and get_weight(best) >= min_ratio * get_weight(node):
                return (
                    None
                    if any(
                        child is not best and self._continues(child, best)
                        for child in children
                    )
                    else best
                )
        # No container dominates if the body is split evenly, but then the parts cover all but a caption's worth of text.
        if (
            with_headline
            and get_weight(node)
            - sum(map(get_weight, parts := self._parts(node, with_headline[0])))
            <= _CAPTION_CHARS
        ):
            return with_headline[0] if len(parts) > 1 else None
        return None

    def _parts(self, node: Node, main_child: Node) -> list[Node]:
        """Return the children that the article spans: the headline container, ``main_child`` and any further body text."""
        children = self._varying(node)
        intro = next(
            filter(self._is_headed, children[children.index(main_child) :: -1]), None
        )
        if not intro:
            return [main_child]
        next_siblings = children[children.index(intro) + 1 :]
        return [
            intro,
            *(
                child
                for child in next_siblings
                if child is main_child or self._is_body(child, intro)
            ),
        ]

    def _is_body(self, sibling: Node, intro: Node) -> bool:
        """Return whether a sibling after the headline container holds body text rather than captions or comments.

        Comments each have their own nested container. Several such containers still count as the body if the
        intro has only a lead paragraph.
        """
        max_caption_chars = min(_CAPTION_CHARS, self._weights[intro])
        text_containers = []
        stack = [(sibling, sibling, False)]
        while stack:
            node, container, in_flow = stack.pop()
            if node.tag != TEXT_TAG:
                container = (
                    container
                    if node.tag in _ARTICLE_CONTENT_TAGS or node.tag == "section"
                    else node
                )
                stack.extend(
                    (child, container, node.tag in FLOW_TAGS)
                    for child in self._varying(node)
                )
            elif in_flow or (
                self._weights[node] > max_caption_chars
                and node not in self._set_phrases
            ):
                text_containers.append(container)
        if sibling in text_containers or len(set(text_containers)) < len(
            text_containers
        ):
            return True
        return len(text_containers) > 1 and len(list(self._kept(intro, "p"))) == 1

    def _is_headed(self, container: Node) -> bool:
        return bool(
            self._holds[container] & _HEADLINE and self._holds[container] & _PARAGRAPH
        )

    def _varying(self, node: Node) -> list[Node]:
        return [
            child
            for child in node.children
            if child not in self._dropped and self._weights[child]
        ]

    @staticmethod
    def _continues(sibling: Node, main_child: Node) -> bool:
        """Return whether a sibling continues the article, as body text or as a section labelled like ``main_child``."""
        is_generic = sibling.label in ("div", "table", "td", "tr")
        return sibling.label in ("p", "h2", "h3") or (
            sibling.label == main_child.label and not is_generic
        )

    def _headline_before(self, article: Node) -> list[str]:
        headline, stack = [], [self._root]
        while (node := stack.pop()) is not article:
            if node.tag == "h1" and node in self._varies and node not in self._dropped:
                headline = [
                    leaf.text for leaf in self._kept(node, TEXT_TAG)
                ] or headline
            if node not in self._dropped:
                stack.extend(reversed(node.children))
        return headline

    def _kept(self, node: Node, tag: str) -> Iterator[Node]:
        return _find_descendants(node, tag, self._dropped)


def _find_descendants(
    node: Node, tag: str, excluded: set[Node] = frozenset()
) -> Iterator[Node]:
    """Yield the outermost descendants with the given tag in document order, skipping ``excluded`` subtrees."""
    stack = node.children[::-1]
    while stack:
        if (node := stack.pop()) not in excluded:
            if node.tag == tag:
                yield node
            else:
                stack.extend(reversed(node.children))


def _classify_by_markup(root: Node) -> tuple[set[Node], set[Node]]:
    """Return the nodes that the page's markup identifies as boilerplate and those it identifies as article prose."""
    boilerplate = set()
    prose = set()
    stack = [(root, False)]
    stats = _SubtreeStats(root)
    while stack:
        node, in_article = stack.pop()
        for child in node.children:
            is_article_header = child.header and in_article
            if child.furniture or (
                child.suspect
                and not is_article_header
                and not stats.holds_article(child)
            ):
                boilerplate.add(child)
                continue
            is_content = (
                child.tag in _STRUCTURAL_TAGS
                or child.label in _ARTICLE_CONTENT_TAGS
                or child.label in ("section", "table")
            )
            if child.tag == "article" or (
                node in prose and (is_content or is_article_header)
            ):
                prose.add(child)
            if len(child.children) > 1 and _is_comment_section(child):
                boilerplate.add(child)
            elif child.children:
                stack.append((child, in_article or child.tag in ("article", "main")))
    return boilerplate, prose


def _is_comment_section(container: Node) -> bool:
    """Return whether a container is titled with a comment count, or has a comments heading followed only by containers."""
    title, *entries = container.children
    text = (
        title.children[0].text if title.children and title.tag != "h1" else title.text
    )
    if container.tag in ("article", "main", "tr") or not (
        match := COMMENTS_TITLE_PATTERN.fullmatch(text)
    ):
        return False
    if any(_find_descendants(container, "h1")):
        return False
    return any(match.groups()) or (
        title.tag in HEADING_TAGS
        and all(entry.tag not in FLOW_TAGS for entry in entries)
    )


class _SubtreeStats:
    """Lazily computed character counts and article-related tags for each subtree of a page."""

    def __init__(self, root: Node):
        self._root = root

    def holds_article(self, node: Node) -> bool:
        """Return whether suspected boilerplate contains the article, such as a page-wide form or "sidebar-layout" container."""
        if node.tag != "main" and all(child.tag == TEXT_TAG for child in node.children):
            return False
        (chars, tags), (page_chars, _) = self._below[node], self._below[self._root]
        return "main" in tags or (
            "h1" in tags
            and ("article" in tags or (2 * chars > page_chars and not node.header))
        )

    @cached_property
    def _below(self) -> dict[Node, tuple[int, set[str]]]:
        nodes, stats = [self._root], {}
        for node in nodes:
            nodes += node.children
        for node in reversed(nodes):
            parts = [
                (len(node.text), {node.tag} & {"article", "h1", "main"}),
                *map(stats.get, node.children),
            ]
            stats[node] = sum(chars for chars, _ in parts), set().union(
                *(tags for _, tags in parts)
            )
        return stats
