"""Signature trees over sets of hashes, with dual-tree traversal for Jaccard similarity joins.

Each leaf represents one set. Each node stores the bitwise OR of its descendants' bitmaps and the
range of their set sizes. These give an upper bound on the overlap between any two sets from two
subtrees (Deppisch, "S-tree", SIGIR 1986). Node pairs whose bound is below the threshold are pruned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np

BITS_PER_TOKEN = 4


class TokenSet(NamedTuple):
    """A sorted set of 64-bit ``tokens``. Sets with the same ``label`` are known to be connected."""

    label: int
    tokens: np.ndarray
    is_probe: bool = False


@dataclass(slots=True)
class Node:
    bitmap: int
    smallest: int
    largest: int
    # Maximum number of tokens that any set in this subtree loses to bitmap collisions.
    hidden: int
    first: TokenSet
    children: tuple = ()
    connected: bool = True


class UnionFind:
    """Disjoint sets of labels, each represented by its smallest label."""

    def __init__(self):
        self.parents = {}

    def root(self, label: int) -> int:
        while (parent := self.parents.get(label, label)) != label:
            self.parents[label] = self.parents.get(parent, parent)
            label = self.parents[label]
        return label

    def join(self, label_a: int, label_b: int) -> None:
        low, high = sorted((self.root(label_a), self.root(label_b)))
        if low != high:
            self.parents[high] = low

    def label_of(self, node: Node) -> int | None:
        """Return the root label shared by all sets in the subtree, or None if they differ."""
        if not node.connected:
            left, right = node.children
            label = self.label_of(left)
            if label is None or label != self.label_of(right):
                return None
            node.connected = True
        return self.root(node.first.label)


def build_tree(members: Sequence[TokenSet], width: int) -> Node:
    """Build a binary tree with ``width``-bit bitmaps by pairing adjacent members bottom-up."""
    level = [_make_leaf(member, width) for member in members]
    while len(level) > 1:
        level = [
            _make_parent(*pair) if len(pair) == 2 else pair[0]
            for pair in batched(level, 2)
        ]
    return level[0]


def may_be_similar(node_a: Node, node_b: Node, percent: int) -> bool:
    """Return whether any pair of sets from the two subtrees could meet the Jaccard threshold."""
    max_overlap = min(node_a.largest, node_b.largest)
    if 100 * max_overlap < percent * max(node_a.smallest, node_b.smallest):
        return False
    bitmap_bound = (node_a.bitmap & node_b.bitmap).bit_count() + min(
        node_a.hidden, node_b.hidden
    )
    return _meets_jaccard_threshold(
        min(bitmap_bound, max_overlap), node_a.smallest + node_b.smallest, percent
    )


def find_similar_pairs(
    node_a: Node, node_b: Node, percent: int, forest: UnionFind | None
) -> Iterator[tuple]:
    """Yield both labels, intersection size and union size for similar sets in the two subtrees.

    If ``forest`` is given, matches are merged into it and node pairs already in the same component
    are skipped, so a cluster of near duplicates costs about one comparison per member.
    """
    stack = [(node_a, node_b)]
    while stack:
        node_a, node_b = stack.pop()
        if node_a is node_b:
            if node_a.children:
                left, right = node_a.children
                stack += [(left, right), (right, right), (left, left)]
            continue
        if forest and (label := forest.label_of(node_a)) is not None:
            if label == forest.label_of(node_b):
                continue
        if not may_be_similar(node_a, node_b, percent):
            continue
        if node_a.children or node_b.children:
            stack += [
                (a, b)
                for a in node_a.children or [node_a]
                for b in node_b.children or [node_b]
            ]
            continue
        overlap = _intersection_size(node_a.first.tokens, node_b.first.tokens)
        size_sum = node_a.largest + node_b.largest
        if _meets_jaccard_threshold(overlap, size_sum, percent):
            if forest:
                forest.join(node_a.first.label, node_b.first.label)
            yield node_a.first.label, node_b.first.label, overlap, size_sum - overlap


def links_among(
    members: Sequence[TokenSet], percent: int, forest: UnionFind | None
) -> Iterator[tuple]:
    """Yield similar pairs among all members (a self-join)."""
    for group, width in _partition_by_size(members, percent):
        tree = build_tree(group, width)
        yield from find_similar_pairs(tree, tree, percent, forest)


def links_across(
    members: Sequence[TokenSet], percent: int, forest: UnionFind | None
) -> Iterator[tuple]:
    """Yield similar pairs between probe and non-probe members."""
    for group, width in _partition_by_size(members, percent):
        probes = [member for member in group if member.is_probe]
        non_probes = [member for member in group if not member.is_probe]
        if probes and non_probes:
            trees = build_tree(probes, width), build_tree(non_probes, width)
            yield from find_similar_pairs(*trees, percent, forest)


def _partition_by_size(
    members: Sequence[TokenSet], percent: int
) -> Iterator[tuple[list, int]]:
    """Partition members at size gaps too large for any pair to meet the threshold.

    Yields each group of two or more members with a bitmap width suited to its set sizes.
    """
    sorted_members = sorted(
        members, key=lambda member: (len(member.tokens), member.label)
    )
    start = 0
    for end, member in enumerate(sorted_members, 1):
        size = len(member.tokens)
        if end == len(sorted_members) or 100 * size < percent * len(
            sorted_members[end].tokens
        ):
            if end - start > 1:
                yield sorted_members[start:end], 1 << max(
                    6, (BITS_PER_TOKEN * size).bit_length()
                )
            start = end


def _make_leaf(member: TokenSet, width: int) -> Node:
    bits = np.zeros(width, bool)
    bits[member.tokens & (width - 1)] = True
    bitmap = int.from_bytes(np.packbits(bits).tobytes())
    size = len(member.tokens)
    return Node(bitmap, size, size, size - bitmap.bit_count(), member)


def _make_parent(left: Node, right: Node) -> Node:
    return Node(
        bitmap=left.bitmap | right.bitmap,
        smallest=min(left.smallest, right.smallest),
        largest=max(left.largest, right.largest),
        hidden=max(left.hidden, right.hidden),
        first=left.first,
        children=(left, right),
        connected=False,
    )


def _meets_jaccard_threshold(overlap: int, size_sum: int, percent: int) -> bool:
    return 100 * overlap >= percent * (size_sum - overlap)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
