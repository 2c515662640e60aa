"""Deep-shallow sorting of suffixes by their first bytes.

Suffixes are first sorted by multikey quicksort, eight bytes at a time and all
groups side by side: a group is split by its pivot into smaller, equal and
larger suffixes, and the equal ones go on to their next eight bytes.  That
stops at a shallow depth.  What is still together shares a long prefix, where
comparing from the front would waste time; each such group is ordered by a
blind trie, which looks at the few bytes that tell its members apart and
compares in full only once per suffix.
"""

from __future__ import annotations

import numpy as np

#: Eight-byte keys that multikey quicksort looks at.
SHALLOW_KEYS = 3


def multikey_quicksort(text: np.ndarray, starts: np.ndarray, keys: int = SHALLOW_KEYS) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``8 * keys`` bytes, and the group of each in that order.

    Suffixes with the same group agree on all these bytes.  ``text`` must go on
    that long after every start.
    """
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)  # place of the group's first member
    depth = np.zeros(len(starts), np.int64)
    live = order.copy()  # places that are not settled
    while len(live):
        # places of one group are consecutive; the pivot is its middle member
        at = starts[order[live]] + 8 * depth[live]
        value = np.zeros(len(live), np.uint64)
        for j in range(8):
            value = (value << np.uint64(8)) | text[at + j]
        first = np.flatnonzero(np.diff(group[live], prepend=-1))
        size = np.diff(np.append(first, len(live)))
        pivot = np.repeat(value[first + size // 2], size)
        side = (value > pivot).astype(np.int64) - (value < pivot)
        moved = np.argsort(np.repeat(np.arange(len(first)), size) * 3 + side + 1, kind="stable")
        order[live], depth[live] = order[live[moved]], depth[live[moved]] + (side[moved] == 0)
        side, old = side[moved], group[live]
        new = np.ones(len(live), bool)
        new[1:] = (old[1:] != old[:-1]) | (side[1:] != side[:-1])
        group[live] = live[np.maximum.accumulate(np.where(new, np.arange(len(live)), 0))]
        count = np.diff(np.append(np.flatnonzero(new), len(live)))
        live = live[(np.repeat(count, count) > 1) & (depth[live] < keys)]
    return order, group


class BlindTrie:
    """Trie over byte strings of one length that keeps only the places where they differ."""

    def __init__(self):
        self.root = None

    def insert(self, text: bytes, member: int) -> None:
        """A leaf is ``[text, members]``; an inner node is ``(place, children by byte)``."""
        if self.root is None:
            self.root = [text, [member]]
            return
        node = self.root
        while type(node) is tuple:  # blind: only the branching bytes are looked at
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        if node[0] == text:
            node[1].append(member)
            return
        other = node[0]
        differ = int.from_bytes(text) ^ int.from_bytes(other)
        place = len(text) - (differ.bit_length() + 7) // 8
        parent, node = None, self.root
        while type(node) is tuple and node[0] < place:
            parent, node = node, node[1][text[node[0]]]
        leaf = [text, [member]]
        if type(node) is tuple and node[0] == place:
            node[1][text[place]] = leaf
            return
        branch = (place, {other[place]: node, text[place]: leaf})
        if parent is None:
            self.root = branch
        else:
            parent[1][text[parent[0]]] = branch

    def ordered(self) -> list[list[int]]:
        """Members of equal strings, in ascending order of the strings."""
        out, todo = [], [self.root] if self.root else []
        while todo:
            node = todo.pop()
            if type(node) is tuple:
                todo += [node[1][b] for b in sorted(node[1], reverse=True)]
            else:
                out.append(node[1])
        return out


def sort_suffixes(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes by their first ``length`` bytes, and a number shared by equal ones, in that order."""
    text = np.concatenate([text, np.zeros(8 * SHALLOW_KEYS, np.uint8)])
    order, group = multikey_quicksort(text, starts, min(SHALLOW_KEYS, length // 8))
    first = np.flatnonzero(np.diff(group, prepend=-1))
    size = np.diff(np.append(first, len(group)))
    raw, equal = text.tobytes(), np.arange(len(group))
    for a, n in zip(first[size > 1].tolist(), size[size > 1].tolist()):
        trie, members = BlindTrie(), order[a:a + n].tolist()
        for m, s in zip(members, starts[order[a:a + n]].tolist()):
            trie.insert(raw[s:s + length], m)
        at = a
        for same in trie.ordered():
            order[at:at + len(same)] = same
            equal[at:at + len(same)] = at
            at += len(same)
    return order, equal
