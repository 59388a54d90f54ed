"""Encoding the repeated pieces of many texts once each."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from martpulse.llm.text import gather

#: Distinct pieces remembered in a task before it starts afresh; bounds its memory.
MOST_PIECES = 1_000_000


class SpanCodes:
    """Token ids of spans of text, remembered by the span's 64-bit hash.

    ``encode`` turns distinct byte strings into their numbers of ids and all
    ids, one after another.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = MOST_PIECES):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        self._rows: dict[int, int] = {}
        self._starts, self._sizes, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._used = 0

    def _add(self, hashes: list[int], pieces: list[bytes]) -> None:
        sizes, ids = self._encode(pieces)
        first, used = len(self._rows), self._used
        while len(self._starts) < first + len(pieces):
            self._starts, self._sizes = (np.concatenate([a, np.zeros(max(65536, len(a)), np.int64)]) for a in (self._starts, self._sizes))
        while len(self._ids) < used + len(ids):
            self._ids = np.concatenate([self._ids, np.zeros(max(262144, len(self._ids)), np.int32)])
        self._starts[first:first + len(pieces)] = used + np.cumsum(sizes) - sizes
        self._sizes[first:first + len(pieces)] = sizes
        self._ids[used:used + len(ids)] = ids
        self._used = used + len(ids)
        self._rows.update(zip(hashes, range(first, first + len(pieces)), strict=True))

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each span, and the ids of all spans in order."""
        coded = pa.array(hashes).dictionary_encode()
        back, distinct = np.asarray(coded.indices), np.asarray(coded.dictionary)
        keys = distinct.tolist()
        if len(self._rows) + len(keys) > self._most:
            self._clear()
        rows = np.fromiter((self._rows.get(k, -1) for k in keys), np.int64, len(keys))
        new = np.flatnonzero(rows < 0)
        if len(new):
            at = np.zeros(len(keys), np.int64)
            at[back[::-1]] = np.arange(len(back))[::-1]  # where each was met first
            whole, first, last = data.tobytes(), starts[at[new]].tolist(), ends[at[new]].tolist()
            known = len(self._rows)
            self._add([keys[k] for k in new.tolist()], [whole[a:b] for a, b in zip(first, last, strict=True)])
            rows[new] = np.arange(known, known + len(new))
        rows = rows[back]
        sizes = self._sizes[rows]
        return sizes, self._ids[gather(self._starts[rows], sizes)]
