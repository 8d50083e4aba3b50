"""A minimal acyclic transducer from words to token ids, in one array that workers memory-map.

Words that share an ending share its states. Every arc carries how many words sort before those that
go through it, so the sum along a word's path is the word's number, which leads to its ids.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np


def shared_states(words: list[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States of the minimal automaton of sorted distinct words: (ends a word, arcs of (byte, state)); the root is last."""
    states: dict[tuple, int] = {}
    path, last = [(False, [])], b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = states.setdefault((ends, tuple(arcs)), len(states))
            path[-1][1].append((last[len(path) - 1], state))

    for word in words:
        shared = len(commonprefix((last, word)))
        close(shared)
        path += [(i == len(word), []) for i in range(shared + 1, len(word) + 1)]
        last = word
    close(0)
    return [*states, (False, tuple(path[0][1]))]


class Lexicon:
    """Looks up many words at once in the array that `build` returns."""

    def __init__(self, data: np.ndarray):
        sizes = data[:3].tolist()
        arcs, states, words = sizes
        cuts = np.cumsum([3, arcs, arcs, arcs, states, words + 1])
        self.keys, self.targets, self.before, self.ends, self.starts = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids, self.root = data[cuts[-1]:], states - 1

    @staticmethod
    def build(entries: dict[bytes, bytes]) -> np.ndarray:
        """The array for non-empty words and their ids, given as little-endian 32-bit integers."""
        words = sorted(entries)
        states = shared_states(words)
        count, arcs = [], []
        for state, (ends, out) in enumerate(states):
            before = int(ends)
            for byte, target in out:
                arcs.append((state << 8 | byte, target, before))
                before += count[target]
            count.append(before)
        columns = np.array(arcs, np.int32).reshape(-1, 3).T
        starts = np.cumsum([0] + [len(entries[w]) // 4 for w in words])
        ids = np.frombuffer(b"".join(entries[w] for w in words), "<i4")
        return np.concatenate([[len(arcs), len(states), len(words)], *columns, [ends for ends, _ in states], starts, ids]).astype(np.int32)

    def find(self, words: list[bytes]) -> np.ndarray:
        """Number of each word, -1 for those that the lexicon lacks."""
        text = np.frombuffer(b"".join(words), np.uint8)
        length = np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(length) - length
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        going, depth = np.flatnonzero(length), 0
        while len(going) and len(self.keys):
            key = state[going] << 8 | text[first[going] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[arc] == key
            state[going[~found]] = -1
            going, arc = going[found], arc[found]
            state[going] = self.targets[arc]
            number[going] += self.before[arc]
            depth += 1
            going = going[length[going] > depth]
        return np.where((state >= 0) & (self.ends[state] == 1), number, -1)

    def tokens(self, numbers: np.ndarray) -> list[bytes]:
        """Ids of each word by its number, as they were given; nothing for -1."""
        ids, known = memoryview(self.ids).cast("B"), numbers >= 0
        starts, ends = (np.where(known, 4 * self.starts[numbers + i], 0).tolist() for i in (0, 1))
        return [bytes(ids[a:b]) for a, b in zip(starts, ends)]
