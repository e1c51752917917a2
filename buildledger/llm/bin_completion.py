"""Bin completion: pack sizes into as few bins as possible, working on how often each size occurs.

A bin is filled around the largest size left.  Of the fillings that complete it, those that another one
dominates (no more waste, larger parts) needn't be tried.  The bins of a filling are repeated while its
sizes last, so the work depends on the number of different sizes, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import numpy as np

# Decisions that the branching search may take for one packing.
NODES = 5_000

# A packing: (sizes in a bin, number of such bins).
Packing = list[tuple[tuple[int, ...], int]]


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Bins that any packing needs: the total by capacity, or more where large items can't share a bin."""
    sizes = np.arange(len(counts))
    best = -(-int((sizes * counts).sum()) // capacity)
    for small in range(1, capacity // 2 + 1):
        # Items over capacity - small are alone among items of at least ``small``; halves fit only in pairs.
        alone = int(counts[capacity - small + 1:capacity + 1].sum())
        middle = slice(capacity // 2 + 1, capacity - small + 1)
        room = int(((capacity - sizes[middle]) * counts[middle]).sum())
        filler = int((sizes[small:capacity // 2 + 1] * counts[small:capacity // 2 + 1]).sum())
        best = max(best, alone + int(counts[middle].sum()) + max(0, -(-(filler - room) // capacity)))
    return best


def best_fit(counts: np.ndarray, capacity: int) -> Packing:
    """Best-fit decreasing on counted sizes: each bin takes the largest size that still fits, again and again."""
    return _complete(counts, capacity, lambda room, left, present: iter([_largest_first(room, left, present)]), None)[0]


def _largest_first(room: int, left: list[int], present: list[int]) -> tuple[int, ...]:
    chosen: list[int] = []
    at = bisect_right(present, room) - 1
    while at >= 0 and room:
        size = present[at]
        n = min(left[size] - chosen.count(size), room // size)
        chosen += [size] * n
        room -= size * n
        at = min(at - 1, bisect_right(present, room) - 1)
    return tuple(chosen)


def _fillings(room: int, left: list[int], present: list[int], steps: int):
    """Undominated fillings of ``room``, those with larger parts first; exact ones end the search.

    A filling that leaves room for another available size is dominated by the one that adds it, and one with
    waste by any that has less and no smaller parts.
    """
    best_waste, budget = room + 1, [steps]
    stack = [(room, bisect_right(present, room) - 1, ())]
    while stack and budget[0] > 0:
        rest, at, chosen = stack.pop()
        budget[0] -= 1
        if at < 0 or present[0] > rest:
            if rest < best_waste:
                best_waste = rest
                yield chosen
                if not rest:
                    return
            continue
        size = present[at]
        stack.append((rest, at - 1, chosen))
        if size <= rest and chosen.count(size) < left[size]:
            smaller = min(at, bisect_right(present, rest - size) - 1)
            stack.append((rest - size, smaller, (*chosen, size)))


def _complete(counts: np.ndarray, capacity: int, fillings, limit: int | None) -> tuple[Packing, int]:
    """Fill bins around the largest size left, taking the last (least wasteful) filling offered for each.

    Gives up once waste shows that the packing needs more than ``limit`` bins.
    """
    left, present = [int(c) for c in counts], [int(s) for s in np.flatnonzero(counts) if s]
    spare = None if limit is None else limit * capacity - sum(s * left[s] for s in present)
    packing, bins = [], 0
    while present:
        top = present[-1]
        left[top] -= 1
        filling = ()
        for filling in fillings(capacity - top, left, present if left[top] else present[:-1]):
            pass
        left[top] += 1
        own = (top, *filling)
        times = min(left[size] // own.count(size) for size in set(own))
        waste = capacity - sum(own)
        if spare is not None and waste:
            if spare < waste:
                return [], bins
            times = min(times, spare // waste)
            spare -= waste * times
        packing.append((own, times))
        bins += times
        for size in set(own):
            left[size] -= own.count(size) * times
            if not left[size]:
                present.remove(size)
    return packing, bins


def _choices(top: int, capacity: int, left: list[int], present: list[int], spare: int, steps: int) -> list[tuple[int, tuple[int, ...]]]:
    """Ways to complete a bin around its largest size, as (waste, sizes), the least wasteful first.

    Only fillings that leave no room for another size are listed: adding it would dominate them.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    stack = [(capacity - top, len(present) - 1, (top,))]
    while stack and steps > 0:
        rest, at, own = stack.pop()
        steps -= 1
        at = min(at, bisect_right(present, rest) - 1)
        while at >= 0 and own.count(present[at]) >= left[present[at]]:
            at -= 1
        if at < 0:
            # A size passed over may still fit; such a filling is dominated.
            if rest <= spare and not any(own.count(s) < left[s] for s in present[:bisect_right(present, rest)]):
                found.append((rest, own))
            continue
        stack.append((rest, at - 1, own))
        stack.append((rest - present[at], at, (*own, present[at])))
    return sorted(found, key=lambda f: (f[0], [-s for s in f[1]]))


def branch(counts: np.ndarray, capacity: int, limit: int, nodes: int = NODES, steps: int = 400) -> Packing:
    """A packing of at most ``limit`` bins, or none if ``nodes`` decisions don't lead to one.

    Depth first: each bin takes its best filling, and the search returns to the others while the waste still
    allows ``limit`` bins.  Packings that leave the best fillings less often are tried first.
    """
    for detours in range(nodes):
        left, present = [int(c) for c in counts], [int(s) for s in np.flatnonzero(counts) if s]
        spare = limit * capacity - sum(s * left[s] for s in present)
        trail: list[list] = []  # fillings of a bin, the next one to try, detours left, what was taken and how often
        free, cut = detours, False
        while spare >= 0:
            if not present:
                return [(own, times) for _, _, _, (_, own, times) in trail]
            nodes -= 1
            if nodes < 0:
                return []
            trail.append([_choices(present[-1], capacity, left, present, spare, steps), 0, free, None])
            while trail:
                node = trail[-1]
                choices, k, free, taken = node
                if taken:
                    waste, own, times = taken
                    spare += waste * times
                    for size in set(own):
                        if not left[size]:
                            insort(present, size)
                        left[size] += own.count(size) * times
                if k < len(choices) and k <= free:
                    waste, own = choices[k]
                    times = min(left[size] // own.count(size) for size in set(own))
                    times = min(times, spare // waste) if waste else times
                    spare -= waste * times
                    for size in set(own):
                        left[size] -= own.count(size) * times
                        if not left[size]:
                            present.remove(size)
                    node[1:] = [k + 1, free, (waste, own, times)]
                    free -= k
                    break
                cut |= k < len(choices)
                trail.pop()
            else:
                break
        if not cut:
            return []
    return []


def pack_counts(counts: np.ndarray, capacity: int, steps: tuple[int, ...] = (200, 2_000, 20_000, 200_000)) -> Packing:
    """The best packing found for ``counts[size]`` items of each size up to ``capacity``.

    Best-fit decreasing is the first incumbent.  Completions are then searched with growing effort, each cut
    off by its waste once it can't beat the incumbent, until the lower bound is met or ``steps`` are used up.
    At last the search branches: it returns to other fillings of earlier bins, for one bin less at a time.
    Every packing returned holds all items.
    """
    best = best_fit(counts, capacity)
    bins, bound = sum(n for _, n in best), lower_bound(counts, capacity)
    for effort in steps:
        if bins <= bound:
            break
        found, total = _complete(counts, capacity, lambda room, left, present: _fillings(room, left, present, effort), bins - 1)
        if found and total < bins:
            best, bins = found, total
    while bins > bound and (found := branch(counts, capacity, bins - 1)):
        best, bins = found, sum(n for _, n in found)
    return best
