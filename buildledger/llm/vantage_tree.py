"""Vantage-point trees over 64-bit fingerprints, to find all pairs within a small Hamming distance.

A node splits its fingerprints by their distance to a vantage point: those within the radius go left, the
others right.  By the triangle inequality two fingerprints at most ``t`` bits apart lie on different sides
only if the left one is at most ``t`` short of the radius, so just the left ones near the boundary visit the
right side.  Leaves compare what they hold with each other and with their visitors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def distances(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


@dataclass
class Node:
    vantage: np.uint64
    radius: int
    left: "Node | int"
    right: "Node | int"


def _split(own: np.ndarray) -> tuple[np.uint64, int] | None:
    """The vantage point, of a few, that sees its neighbours at the most varied distances, and their median.

    None if no candidate tells any of them apart.
    """
    candidates = own[np.linspace(0, len(own) - 1, 8).astype(int)]
    seen = own[:: max(1, len(own) // 512)]
    for k in np.argsort([-distances(seen, c).std() for c in candidates], kind="stable"):
        away = np.sort(distances(own, candidates[k]))
        radius = int(away[len(own) // 2])
        if radius == away[-1]:
            radius = int(away[np.searchsorted(away, radius) - 1]) if away[0] < radius else -1
        if away[0] <= radius < away[-1]:
            return candidates[k], radius
    return None


def build_tree(sample: np.ndarray, leaves: int) -> Node | int:
    """A tree with about ``leaves`` leaves, numbered from 0, from a sample of distinct fingerprints."""
    counter = iter(range(1 << 30))

    def grow(own: np.ndarray, wanted: int) -> Node | int:
        split = _split(own) if wanted > 1 and len(own) > 8 else None
        if split is None:
            return next(counter)
        near = distances(own, split[0]) <= split[1]
        return Node(*split, grow(own[near], wanted - wanted // 2), grow(own[~near], wanted // 2))

    return grow(np.unique(sample), leaves)


def _part(node: Node, members: np.ndarray, visitors: np.ndarray, t: int):
    """Members and visitors of the left side, then of the right side."""
    away, came = distances(members, node.vantage), distances(visitors, node.vantage)
    near = away <= node.radius
    yield node.left, members[near], visitors[came <= node.radius + t]
    yield node.right, members[~near], np.concatenate([members[near & (away > node.radius - t)], visitors[came > node.radius - t]])


def route(tree: Node | int, fingerprints: np.ndarray, t: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leaves that each fingerprint belongs to or visits: fingerprints, leaf numbers, whether members."""
    found, todo = [], [(tree, fingerprints, fingerprints[:0])]
    while todo:
        node, members, visitors = todo.pop()
        if not len(members) and not len(visitors):
            continue
        if isinstance(node, Node):
            todo += _part(node, members, visitors, t)
        else:
            found += [(members, node, True), (visitors, node, False)]
    if not found:
        return fingerprints, np.zeros(0, np.int32), np.zeros(0, bool)
    return (np.concatenate([f for f, _, _ in found]), np.concatenate([np.full(len(f), n, np.int32) for f, n, _ in found]),
            np.concatenate([np.full(len(f), m) for f, _, m in found]))


class Groups:
    """Connected groups of indices, kept as a pointer to a smaller member; pairs are merged in bulk."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.label[a], self.label[b]
            differ = x != y
            if not differ.any():
                return
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(step := self.label[self.label], self.label):
                self.label = step


def linked(members: np.ndarray, visitors: np.ndarray, t: int, leaf: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever is within ``t`` bits, among distinct members and between them and visitors.

    At most one link for each fingerprint: a group of near copies is tied to its first member instead of
    listing its pairs.
    """
    everything = np.unique(np.concatenate([members, visitors]))
    groups = Groups(len(everything))
    todo = [(np.unique(members), np.unique(visitors))]
    while todo:
        own, others = todo.pop()
        if not len(own) or len(own) + len(others) < 2:
            continue
        split = _split(own) if len(own) > leaf else None
        if split is not None:
            todo += [(m, v) for _, m, v in _part(Node(*split, 0, 0), own, others, t)]
            continue
        place, both = np.searchsorted(everything, own), np.concatenate([own, others])
        rows = max(1, (1 << 21) // len(own))
        for start in range(0, len(both), rows):
            block = both[start:start + rows]
            a, b = np.nonzero(np.bitwise_count(block[:, None] ^ own[None, :]) <= t)
            groups.merge(np.searchsorted(everything, block)[a], place[b])
    moved = groups.label != np.arange(len(everything))
    return everything[moved], everything[groups.label[moved]]
