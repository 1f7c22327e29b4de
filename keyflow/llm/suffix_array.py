"""A suffix array in linear time by grouping, without recursion.

Suffixes are grouped by their Lyndon prefix.  Groups are taken from the largest
down: each suffix's previous smaller suffix is found by following the pointers
of those already done, and the suffixes pointed at move to a new group just above
their own.  Walking the finished groups from the smallest suffix then puts every
suffix in its place.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Sequence

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def suffix_array(data: Sequence) -> list[int]:
    """The starts of all suffixes of ``data`` in ascending order; letters may be any values that sort."""
    n = len(data) + 1
    letters = sorted(set(data))
    group_of_letter = {c: i + 1 for i, c in enumerate(letters)}
    group = [group_of_letter[c] for c in data] + [0]
    members: list[list[int]] = [[] for _ in range(len(letters) + 1)]
    for at, g in enumerate(group):
        members[g].append(at)
    size = [len(m) for m in members]
    below = list(range(-1, len(letters)))
    above = [*range(1, len(letters) + 1), -1]
    smaller, done = [-1] * n, [False] * n

    def move_up(suffixes: list[int], old: int) -> None:
        """Put suffixes of one group into a new one just above; a whole group can stay."""
        if len(suffixes) == size[old]:
            return
        new, after = len(members), above[old]
        members.append(suffixes)
        size.append(len(suffixes))
        size[old] -= len(suffixes)
        below.append(old)
        above.append(after)
        above[old] = new
        if after >= 0:
            below[after] = new
        for at in suffixes:
            group[at] = new

    current = len(letters)
    while current >= 0:
        own = members[current]
        if len(own) > 1:
            own = sorted(s for s in own if group[s] == current)
        for s in own:
            before = s - 1
            while before >= 0 and done[before]:
                before = smaller[before]
            smaller[s] = before
            done[s] = True
        if len(own) == 1:
            if before >= 0:
                move_up([before], group[before])
        else:
            pointed = Counter(smaller[s] for s in own)
            pointed.pop(-1, None)
            moves: dict[tuple[int, int], list[int]] = {}
            for at, times in pointed.items():
                moves.setdefault((times, group[at]), []).append(at)
            for times, old in sorted(moves, reverse=True):
                move_up(moves[times, old], old)
        current = below[current]

    start, place, g = [0] * len(members), 0, 0
    while g >= 0:
        start[g] = place
        place += size[g]
        g = above[g]
    order, placed = [-1] * n, [False] * n
    order[0], placed[n - 1] = n - 1, True
    for i in range(n):
        s = order[i] - 1
        while s >= 0 and not placed[s]:
            order[start[group[s]]] = s
            start[group[s]] += 1
            placed[s] = True
            s = smaller[s]
    return order[1:]
