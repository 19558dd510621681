"""Wrapper induction: merge the full DOM trees of a host's pages into one tree with content statistics per slot.

Trees are aligned by simple tree matching (Yang, 1991). Single-page and multi-page wrappers have the same
structure, so partial wrappers from different tasks merge the same way as pages do. Slots are never pruned,
and all traversals are iterative, so trees may have any depth.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from xxhash import xxh3_64_intdigest

from sparedock.llm.html_tree import FLOW_TAGS, TEXT_TAG, Node

# Siblings with the same label each get their own slot, unless they are flow text or their count exceeds this limit.
_MAX_ALIGNMENT_OFFSET = 6

# A slot with more distinct texts than this is not template text, even on a multilingual site.
_MAX_VARIANTS = 8


class Slot:
    """A position in the aligned DOM trees of a host's pages.

    ``variants`` maps each hash of the slot's text to its page count, and is None once there are too many variants.
    ``shared`` holds the hashes of the text blocks and text prefixes that all pages have in this slot. ``nodes``
    holds the DOM nodes of a single page.
    """

    def __init__(
        self,
        label: str,
        pages: int = 1,
        chars: int = 0,
        link_chars: int = 0,
        nodes: Sequence[Node] = (),
    ):
        self.label = label
        self.pages = pages
        self.chars = chars
        self.link_chars = link_chars
        self.nodes = nodes
        self.children: list[Slot] = []
        self.variants: dict[int, int] | None = None
        self.shared: set[int] = set()

    @classmethod
    def of_page(cls, root: Node) -> Slot:
        slots = [cls(root.label, nodes=[root])]
        for slot in slots:
            if slot.label != TEXT_TAG:
                groups = _group_siblings(
                    [child for node in slot.nodes for child in node.children]
                )
                slot.children = [cls(nodes[0].label, nodes=nodes) for nodes in groups]
                slots += slot.children
        for slot in reversed(slots):
            for child in slot.children:
                slot.chars += child.chars
                slot.link_chars += child.link_chars
            if slot.label == TEXT_TAG:
                digests = list(map(digest, slot.nodes))
                slot.chars = sum(len(node.text) for node in slot.nodes)
                slot.link_chars = sum(node.link_chars for node in slot.nodes)
                slot.variants, slot.shared = {sum(digests) & (1 << 64) - 1: 1}, {
                    *digests,
                    _hash_text_prefix(slot.nodes[0]),
                }
        return slots[0]

    @classmethod
    def of_json(cls, rows: list[list]) -> Slot:
        stack = []
        for *init_args, variants, shared, num_children in reversed(rows):
            slot = cls(*init_args)
            slot.variants, slot.shared = variants and dict(variants), set(shared)
            slot.children = [stack.pop() for _ in range(num_children)]
            stack.append(slot)
        return stack[0]

    def as_json(self) -> list[list]:
        """Serialize the tree as a flat list of slots in preorder, each with its child count."""
        slot_digests = (
            (slot, slot.variants and sorted(slot.variants.items()), sorted(slot.shared))
            for slot in self.walk()
        )
        return [
            [s.label, s.pages, s.chars, s.link_chars, *digests, len(s.children)]
            for s, *digests in slot_digests
        ]

    def is_constant(self, node: Node) -> bool:
        """Return whether this slot occurs in multiple pages and contains the node's text in all of them."""
        return self.pages > 1 and bool(self.shared) and digest(node) in self.shared

    def opens_alike(self, node: Node) -> bool:
        """Return whether this slot occurs in multiple pages and always starts with the node's first two words.

        This is typical of a template line that contains a variable field.
        """
        return (
            self.pages > 1
            and bool(self.shared)
            and _hash_text_prefix(node) in self.shared
        )

    def pages_with(self, page_slot: Slot) -> int:
        """Return the number of pages known to have the same text in this slot as the single-page ``page_slot``."""
        return (
            self.variants.get(next(iter(page_slot.variants)), 0) if self.variants else 0
        )

    def absorb(self, other: Slot) -> None:
        """Merge another wrapper into this one in place. The slots of ``other`` must not be used afterwards."""
        for target, source, pairs in list(align_trees(self, other)):
            target._count_in(source)
            children, target_next, source_next = [], 0, 0
            for target_idx, source_idx in pairs:
                children += (
                    source.children[source_next:source_idx]
                    + target.children[target_next : target_idx + 1]
                )
                target_next = target_idx + 1
                source_next = source_idx + 1
            target.children = (
                children + target.children[target_next:] + source.children[source_next:]
            )

    def walk(self) -> Iterator[Slot]:
        stack = [self]
        while stack:
            yield (slot := stack.pop())
            stack += reversed(slot.children)

    def _count_in(self, other: Slot) -> None:
        self.pages += other.pages
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.shared &= other.shared
        if (
            self.variants
            and other.variants
            and len(self.variants.keys() | other.variants.keys()) <= _MAX_VARIANTS
        ):
            for text_hash, page_count in other.variants.items():
                self.variants[text_hash] = self.variants.get(text_hash, 0) + page_count
        else:
            self.variants = None


# The indices of matched children, and a cache of the alignment weight and indices for each pair of subtrees.
IndexPairs = list[tuple[int, int]]
_AlignmentCache = dict[tuple[Slot, Slot], tuple[int, IndexPairs]]


def digest(node: Node) -> int:
    return xxh3_64_intdigest(node.text.encode(errors="replace"))


def _hash_text_prefix(node: Node) -> int:
    return xxh3_64_intdigest(
        " ".join(node.text.split(" ", 2)[:2]).encode(errors="replace"), seed=1
    )


def pair_weight(left: Slot, right: Slot) -> int:
    """Return the weight of a matched pair: 2 if the slots share a text variant, otherwise 1."""
    return 1 + bool(
        left.variants
        and right.variants
        and not left.variants.keys().isdisjoint(right.variants)
    )


def align_trees(left: Slot, right: Slot) -> Iterator[tuple[Slot, Slot, IndexPairs]]:
    """Find the maximum-weight matching of two trees that pairs equal labels and preserves ancestry and sibling order.

    Yields the matched slot pairs top-down, each with the index pairs of its matched children.
    """
    slot_pairs, child_candidates = [(left, right)], []
    for left_slot, right_slot in slot_pairs:
        indices_by_label = {}
        for j, child in enumerate(right_slot.children):
            indices_by_label.setdefault(child.label, []).append(j)
        child_candidates.append(
            [
                (i, j)
                for i, child in enumerate(left_slot.children)
                for j in indices_by_label.get(child.label, ())
            ]
        )
        slot_pairs += [
            (left_slot.children[i], right_slot.children[j])
            for i, j in child_candidates[-1]
        ]
    cache: _AlignmentCache = {}
    for (left_slot, right_slot), pairs in zip(
        reversed(slot_pairs), reversed(child_candidates)
    ):
        weights = {
            (i, j): cache[left_slot.children[i], right_slot.children[j]][0]
            for i, j in pairs
        }
        # Skip the dynamic programming table if the pairs strictly increase on both sides, since all can be matched.
        if len(pairs) > 1 and not all(
            a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:])
        ):
            pairs = _max_weight_alignment(weights)
        cache[left_slot, right_slot] = (
            pair_weight(left_slot, right_slot) + sum(map(weights.get, pairs)),
            pairs,
        )
    matched = [(left, right)]
    for left_slot, right_slot in matched:
        matched += [
            (left_slot.children[i], right_slot.children[j])
            for i, j in cache[left_slot, right_slot][1]
        ]
        yield left_slot, right_slot, cache[left_slot, right_slot][1]


def _max_weight_alignment(weights: dict[tuple[int, int], int]) -> IndexPairs:
    left_indices, right_indices = (sorted(set(side)) for side in zip(*weights))
    scores = [[0] * (len(right_indices) + 1)]
    for left_idx in left_indices:
        prev_row, row = scores[-1], [0]
        for j, right_idx in enumerate(right_indices):
            row.append(
                max(
                    prev_row[j + 1],
                    row[j],
                    prev_row[j] + weights.get((left_idx, right_idx), 0),
                )
            )
        scores.append(row)
    pairs = []
    i = len(left_indices)
    j = len(right_indices)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((left_indices[i], right_indices[j]))
    return pairs[::-1]


def _group_siblings(siblings: Sequence[Node]) -> list[list[Node]]:
    label_counts = (
        Counter(node.label for node in siblings)
        if len(siblings) > _MAX_ALIGNMENT_OFFSET
        else {}
    )
    groups = {}
    for idx, node in enumerate(siblings):
        group_by_label = (
            node.tag in FLOW_TAGS
            or label_counts.get(node.label, 0) > _MAX_ALIGNMENT_OFFSET
        )
        groups.setdefault(node.label if group_by_label else idx, []).append(node)
    return list(groups.values())
