"""A double-array trie of word sequences that numpy walks for many positions at once.

A word is three symbols of eight bits, so a state has 256 followers at most.
State ``s`` goes to ``base[s] + symbol`` if that slot's ``check`` is ``s``.
"""

from __future__ import annotations

import numpy as np

_WORD = (16, 8, 0)
_TRIES = 8


def _slots(parents: np.ndarray, symbols: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """``base`` of each node such that no two edges (sorted by parent) share a slot, and the number of slots."""
    rng = np.random.default_rng(1)
    first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
    sizes, owner = np.diff(np.append(first, len(parents))), parents[first]
    base, size = np.zeros(nodes, np.int32), 256 + len(parents)
    taken = np.zeros(size + 256, bool)
    taken[:256] = True  # so that no base is negative
    # Nodes with several followers try a few places at random, those with the most first; a node that finds none gets new slots.
    left = np.flatnonzero(sizes > 1)
    left = left[np.argsort(-sizes[left], kind="stable")]
    for low in (64, 16, 4, 1):
        own, left = left[sizes[left] > low], left[sizes[left] <= low]
        for _ in range(_TRIES):
            if not len(own):
                break
            start = rng.integers(256, size, len(own))
            edges = np.repeat(first[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]) + np.arange(sizes[own].sum())
            node = np.repeat(np.arange(len(own)), sizes[own])
            wanted = start[node] + symbols[edges]
            claim = np.full(len(taken), -1, np.int32)
            claim[wanted] = node
            free = np.bincount(node, taken[wanted] | (claim[wanted] != node), len(own)) == 0
            taken[wanted[free[node]]] = True
            base[owner[own[free]]] = start[free]
            own = own[~free]
        if len(own):
            start = len(taken) + 256 * np.arange(len(own))
            taken = np.append(taken, np.zeros(256 * len(own), bool))
            for node, at in zip(own.tolist(), start.tolist(), strict=True):
                taken[at + symbols[first[node]:first[node] + sizes[node]]] = True
            base[owner[own]] = start
    single = np.flatnonzero(sizes == 1)
    free = np.flatnonzero(~taken)
    if len(free) < len(single):
        free = np.append(free, len(taken) + np.arange(len(single) - len(free)))
    base[owner[single]] = free[:len(single)] - symbols[first[single]]
    return base, int(max(len(taken), free.max(initial=0) + 1)) + 256


class Trie:
    """Counts how often each of a set of word sequences follows a root.

    ``roots`` and ``words`` name, for each sequence, its root and its words by
    64-bit hashes (a row each, 0 after the last word); ``keys`` identify them.
    """

    def __init__(self, roots: np.ndarray, words: np.ndarray, keys: np.ndarray):
        self.roots, node = np.unique(roots, return_inverse=True)
        # Frequent words get the lowest codes, so that their followers share their upper bits.
        known, uses = np.unique(words[words != 0], return_counts=True)
        codes = np.empty(len(known), np.int32)
        codes[np.argsort(-uses, kind="stable")] = np.arange(len(known))
        self.known, self.codes = known, codes
        count, node = len(self.roots), node.astype(np.int64)
        edges, last = [], node.copy()
        for column in words.T:
            on = np.flatnonzero(column)
            code = codes[np.searchsorted(known, column[on])]
            for shift in _WORD:
                edge, follower = np.unique(last[on] << 8 | code >> shift & 255, return_inverse=True)
                edges.append(np.stack([edge >> 8, edge & 255, count + np.arange(len(edge))]).astype(np.int32))
                last[on] = count + follower
                count += len(edge)
        parents, symbols, followers = np.concatenate(edges, 1) if edges else np.zeros((3, 0), np.int32)
        del edges
        base, size = _slots(parents, symbols, count) if len(parents) else (np.zeros(count, np.int64), 256)
        # Roots have the first slots, which no edge leads to.
        place = np.arange(count, dtype=np.int32)
        place[followers] = base[parents] + symbols + len(self.roots)
        size += len(self.roots)
        self.base, self.check, self.sequence = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.base[place] = base + len(self.roots)
        self.check[place[followers]] = place[parents]
        self.sequence[place[last]] = np.arange(len(keys))
        self.keys = keys

    def advance(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after one more word each, and which of ``states`` had that follower; a code below 0 is an unknown word."""
        on = np.flatnonzero(codes >= 0)
        states, codes = states[on], codes[on]
        for shift in _WORD:
            following = self.base[states] + (codes >> shift & 255)
            good = self.check[following] == states
            states, codes, on = following[good], codes[good], on[good]
        return states, on

    def code(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of words; -1 for those in no sequence."""
        if not len(self.known):
            return np.full(len(hashes), -1, np.int32)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.codes[at], -1)

    def sequences(self, roots: np.ndarray, hashes: np.ndarray, pieces: np.ndarray, longest: int) -> np.ndarray:
        """The numbers of the sequences met when each word of a text begins one, level by level.

        ``roots`` are the words' root hashes; sequences don't go on into another of ``pieces``.
        """
        if not len(self.roots):
            return np.zeros(0, np.int32)
        codes = self.code(hashes)
        at = np.minimum(np.searchsorted(self.roots, roots), len(self.roots) - 1)
        place = np.flatnonzero(self.roots[at] == roots)
        states, met = at[place].astype(np.int32), []
        for level in range(longest):
            ahead = place + level
            inside = ahead < len(codes)
            inside[inside] = pieces[ahead[inside]] == pieces[place[inside]]
            states, place = states[inside], place[inside]
            states, on = self.advance(states, codes[place + level])
            place = place[on]
            found = self.sequence[states]
            met.append(found[found >= 0])
        return np.concatenate(met)

    def begun(self, roots: np.ndarray, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each sequence begins a row of ``words``, which stands ``counts`` times; 0 fills rows up."""
        total = np.zeros(len(self.keys), np.int64)
        if not len(self.roots):
            return total
        codes = self.code(words)
        at = np.minimum(np.searchsorted(self.roots, roots), len(self.roots) - 1)
        place = np.flatnonzero(self.roots[at] == roots)
        states = at[place].astype(np.int32)
        for level in range(words.shape[1]):
            states, on = self.advance(states, codes[place, level])
            place = place[on]
            found = self.sequence[states]
            np.add.at(total, found[found >= 0], counts[place[found >= 0]])
        return total
