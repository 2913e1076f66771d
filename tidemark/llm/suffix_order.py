"""Suffix order of a text in linear grouping passes, without recursive renaming.

The longest Lyndon word that starts a suffix decides most of its order. A suffix's word is its
first character followed by the words of its children: the suffixes whose previous smaller
suffix it is. Groups of equal words are therefore built from the greatest down: each group in
turn is appended to the words of its members' parents, which moves these parents behind the
rest of their own group. Within a group, suffixes are ordered by what follows their word, and
that falls into place by walking the final order once from its start.
"""

from __future__ import annotations


def previous_smaller(text: bytes) -> list[int]:
    """For each suffix, the nearest earlier one that is smaller, or -1."""
    out, stack = [], []
    for i in range(len(text)):
        own = text[i:]
        while stack and text[stack[-1] :] > own:
            stack.pop()
        out.append(stack[-1] if stack else -1)
        stack.append(i)
    return out


def word_groups(text: bytes, parent: list[int]) -> list[list[int]]:
    """Suffixes grouped by their longest Lyndon prefix, groups in ascending order."""
    letters = sorted(set(text))
    number = {c: g for g, c in enumerate(letters)}
    group = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(letters) - 1))
    above = [*range(1, len(letters)), -1]
    current, found = len(letters) - 1, []
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        if own:
            found.append(own)
            times: dict[int, int] = {}
            for i in own:
                if parent[i] >= 0:
                    times[parent[i]] = times.get(parent[i], 0) + 1
            moved: dict[tuple[int, int], list[int]] = {}
            for i, n in times.items():
                moved.setdefault((group[i], n), []).append(i)
            # A parent that holds the word more often is greater: it is inserted last, nearest above.
            last: dict[int, int] = {}
            for (old, _), parents in sorted(moved.items()):
                at, new = last.get(old, old), len(members)
                members.append(parents)
                for i in parents:
                    group[i] = new
                after = above[at]
                above[at] = new
                above.append(after)
                below.append(at)
                if after >= 0:
                    below[after] = new
                last[old] = new
        current = below[current]
    return found[::-1]


def suffix_array(text: bytes) -> list[int]:
    """Starts of the suffixes of ``text`` in ascending order."""
    parent = previous_smaller(text)
    place, size = [0] * len(text), 0
    next_free = []
    for g, own in enumerate(word_groups(text, parent)):
        for i in own:
            place[i] = g
        next_free.append(size)
        size += len(own)
    order = [0] * len(text)

    def follow(i: int, stop: int) -> None:
        while i != stop:  # all of these words end where the current suffix starts
            order[next_free[place[i]]] = i
            next_free[place[i]] += 1
            i = parent[i]

    follow(len(text) - 1, -1)
    for at in range(len(text)):
        start = order[at]
        if start:
            follow(start - 1, parent[start])
    return order
