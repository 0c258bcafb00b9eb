"""Ordering suffixes by deep-shallow sorting.

Most suffixes of a text differ within a few bytes, some agree for hundreds.
Sorting by one eight-byte word after another, for all groups of equal ones at once, orders the
former down to a shallow depth; groups that still agree there go into blind tries, which look
only at the bytes where their suffixes part and so touch each long common prefix once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes sorted by words, a multiple of eight.
SHALLOW = 32


def _first_difference(a: bytes, b: bytes) -> int:
    """Where two strings of equal length part; their length if they don't."""
    differ = int.from_bytes(a) ^ int.from_bytes(b)
    return len(a) - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Strings of one length, branching at the bytes where they differ.

    An inner node is ``[depth, {byte: node}]``, a leaf ``(string, members)``.
    """

    def __init__(self) -> None:
        self.root: list | tuple | None = None

    def add(self, string: bytes, member: int) -> None:
        if self.root is None:
            self.root = (string, [member])
            return
        path, node = [], self.root
        while isinstance(node, list):
            path.append(node)
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        depth = _first_difference(string, node[0])
        if depth == len(string):
            node[1].append(member)
            return
        above = None
        for step in path:
            if step[0] > depth:
                break
            above = step
        leaf = (string, [member])
        if above is not None and above[0] == depth:
            above[1][string[depth]] = leaf
            return
        below = self.root if above is None else above[1][string[above[0]]]
        branch = [depth, {node[0][depth]: below, string[depth]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch

    def groups(self) -> Iterator[list[int]]:
        """The members of each distinct string, strings in order."""
        waiting = [self.root] if self.root else []
        while waiting:
            node = waiting.pop()
            if isinstance(node, tuple):
                yield node[1]
            else:
                waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]


def _word_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as a number that sorts like them."""
    word = np.zeros(len(at), dtype=np.uint64)
    for k in range(8):
        word = word << np.uint64(8) | data[at + k]
    return word


def order_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of their first ``length`` bytes, and the number of the distinct prefix each has.

    Returns places in ``starts`` and, for each of them, the rank of its prefix.
    Every suffix must have ``length`` bytes, and ``length`` must be at least ``SHALLOW``.
    """
    order, is_new = np.arange(len(starts)), np.zeros(len(starts), dtype=bool)
    is_new[:1] = True
    waiting = np.arange(len(starts))
    for depth in range(0, SHALLOW, 8):
        members = order[waiting]
        word = _word_at(data, starts[members] + depth)
        by_word = np.lexsort((word, np.cumsum(is_new)[waiting]))
        order[waiting], word = members[by_word], word[by_word]
        is_new[waiting[1:]] |= word[1:] != word[:-1]
        alone = is_new & np.append(is_new[1:], True)
        waiting = waiting[~alone[waiting]]
    heads = np.flatnonzero(is_new[waiting]).tolist()
    for lo, hi in zip(heads, [*heads[1:], len(waiting)]):
        trie = BlindTrie()
        at = waiting[lo]
        for i in order[at : at + hi - lo].tolist():
            trie.add(data[starts[i] : starts[i] + length].tobytes(), i)
        for group in trie.groups():
            order[at : at + len(group)] = group
            is_new[at] = True
            at += len(group)
    return order, np.cumsum(is_new) - 1
