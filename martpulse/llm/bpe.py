"""Byte-level BPE with numpy: many pieces of text merge their pairs side by side.

Distinct pieces lie in matrices of similar length, a row each. In every round
each row merges its leftmost pair of lowest rank, found in a hash table of
pairs, and closes the gap; finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martpulse.llm import text as tx
from martpulse.llm.spancodes import SpanCodes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(np.iinfo(np.int32).max)
_SHIFT = np.int64(32)
#: Pieces of more bytes are merged one by one, all places of a pair at once.
LONGEST_ROW = 128
_CELLS = 1 << 20

#: White space outside ASCII, as UTF-8.
_WIDE_SPACE = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_wide_codes = np.sort(np.array([int.from_bytes(s.ljust(3, b"\0"), "big") for s in _WIDE_SPACE]))
_wide_first = np.isin(np.arange(256), [s[0] for s in _WIDE_SPACE])


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PairTable:
    """Pairs of ids and what they merge to, in a hash table of twice their number at least."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = max(4, int(len(keys) * 4 - 1).bit_length())
        self._keys, self._values = np.full(1 << self._bits, -1, np.int64), np.full(1 << self._bits, _NONE, np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = self._keys[slot] < 0
            self._keys[slot[free]] = keys[free]
            placed = self._keys[slot] == keys
            self._values[slot[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slot = (slot[~placed] + 1) & (len(self._keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, which is also its rank; ``_NONE`` without one. Negative ids have none."""
        keys = (left.astype(np.int64) << _SHIFT) | (right.astype(np.int64) & 0xFFFFFFFF)
        keys[(left < 0) | (right < 0)] = -2
        slot = self._slot(keys)
        met = self._keys[slot]
        found = np.where(met == keys, self._values[slot], _NONE)
        on = np.flatnonzero((met != keys) & (met >= 0) & (keys >= 0))
        while len(on):
            slot[on] = (slot[on] + 1) & (len(self._keys) - 1)
            met = self._keys[slot[on]]
            hit = met == keys[on]
            found[on[hit]] = self._values[slot[on[hit]]]
            on = on[~hit & (met >= 0)]
        return found


class ByteBPE:
    """Encodes and decodes texts by the ranks of byte strings, as the ``tiktoken`` library does without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self._ranks, self._pattern = ranks, regex.compile(pattern)
        pairs = [(ranks[t[:k]] << 32 | ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self._pairs = PairTable(*(np.array(c, t) for c, t in zip(zip(*pairs, strict=True), (np.int64, np.int32), strict=True))) if pairs else PairTable(np.zeros(0, np.int64), np.zeros(0, np.int32))
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = sorted(ranks, key=ranks.get)
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self._sizes, self._starts, self._text = sizes, np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        self._codes = SpanCodes(self._encode_chunks)

    def _merge_rows(self, tokens: np.ndarray) -> list[np.ndarray]:
        """The merged ids of each row of a matrix of ids padded with -1."""
        done: list = [None] * len(tokens)
        rows = np.arange(len(tokens))
        ranks = self._pairs(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), -1)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            ended = best == _NONE
            for row, own in zip(rows[ended].tolist(), tokens[ended], strict=True):
                done[row] = own[own >= 0]
            rows, tokens, ranks, at, best = (a[~ended] for a in (rows, tokens, ranks, at, best))
            if not len(rows):
                break
            own = np.arange(len(rows))
            tokens[own, at] = best
            kept = np.arange(tokens.shape[1] - 1)
            tokens = np.take_along_axis(tokens, kept + (kept > at[:, None]), 1)  # without the pair's second id
            ranks = np.take_along_axis(ranks, kept[:-1] + (kept[:-1] >= at[:, None]), 1)
            inner = at < ranks.shape[1]
            ranks[own[inner], at[inner]] = self._pairs(best[inner], tokens[own[inner], at[inner] + 1])
            inner = at > 0
            ranks[own[inner], at[inner] - 1] = self._pairs(tokens[own[inner], at[inner] - 1], best[inner])
        return done

    def _merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """The merged ids of one long piece.

        All places of the lowest pair merge in one round, unless a merge makes
        a still lower pair beside it; then only the leftmost does.
        """
        while len(tokens) > 1:
            ranks = self._pairs(tokens[:-1], tokens[1:])
            best = ranks.min()
            if best == _NONE:
                break
            at = np.flatnonzero(ranks == best)
            if len(at) > 1:
                new = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # of touching places every other one
                at = at[(np.arange(len(at)) - np.repeat(new, np.diff(np.append(new, len(at))))) % 2 == 0]
                merged = np.full(len(at), best, np.int32)
                after = self._pairs(merged, np.append(tokens, -1)[at + 2])
                left = np.where(np.isin(at - 2, at), best, np.append(tokens, -1)[at - 1])
                if min(after.min(), self._pairs(left.astype(np.int32), merged)[at > 0].min(initial=_NONE)) < best:
                    at = at[:1]
            tokens = tokens.copy()
            tokens[at] = best
            tokens = np.delete(tokens, at + 1)
        return tokens

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece of text; a piece that is a token is that token."""
        found: list = [None] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            whole = self._ranks.get(piece)
            if whole is not None:
                found[k] = np.array([whole], np.int32)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(k)
        for bits, rows in buckets.items():
            width = 1 << bits
            if width > LONGEST_ROW:
                for k in rows:
                    found[k] = self._merge_long(self._bytes[np.frombuffer(pieces[k], np.uint8)])
                continue
            for first in range(0, len(rows), _CELLS // width):
                some = rows[first:first + _CELLS // width]
                sizes = np.array([len(pieces[k]) for k in some])
                tokens = np.full((len(some), width), -1, np.int32)
                tokens[np.arange(width) < sizes[:, None]] = self._bytes[np.frombuffer(b"".join(pieces[k] for k in some), np.uint8)]
                for k, ids in zip(some, self._merge_rows(tokens), strict=True):
                    found[k] = ids
        return found

    def _encode_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        number: dict[str, int] = {}
        parts = [[number.setdefault(p, len(number)) for p in self._pattern.findall(c.decode())] for c in chunks]
        merged = self.merge([p.encode() for p in number])
        sizes = np.fromiter((sum(len(merged[k]) for k in own) for own in parts), np.int64, len(parts))
        return sizes, np.concatenate([merged[k] for own in parts for k in own] or [np.zeros(0, np.int32)])

    def _chunks(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spans between which the split pattern always cuts: words with a blank before them, and what white space is left."""
        space = tx.SPACE[data]
        starts, ends = tx.spans(~space, bounds)
        gaps, stops = tx.spans(space, bounds)
        inner = ~np.isin(stops, bounds)  # a word follows
        blank = data[stops - 1] == 0x20
        starts[np.searchsorted(starts, stops[inner & blank])] -= 1
        last = stops[inner & ~blank]  # white space of which the last is no blank: that one stands alone
        stops = stops - inner
        full = stops > gaps
        starts, ends = np.concatenate([starts, gaps[full], last - 1]), np.concatenate([ends, stops[full], last])
        at = np.flatnonzero(_wide_first[data])
        if len(at):
            tail = np.append(data, np.zeros(2, np.uint8)).astype(np.int64)
            code = tail[at] << 16 | tail[at + 1] << 8 | np.where(tail[at] == 0xC2, 0, tail[at + 2])
            odd = np.unique(np.searchsorted(bounds, at[np.isin(code, _wide_codes)], "right") - 1)
            for k in odd.tolist():  # white space outside ASCII may join what the cuts above part: these texts are split as a whole
                first, end = int(bounds[k]), int(bounds[k + 1])
                own = np.cumsum([first, *(len(p.encode()) for p in self._pattern.findall(data[first:end].tobytes().decode()))])
                other = (starts < first) | (starts >= end)
                starts, ends = np.concatenate([starts[other], own[:-1]]), np.concatenate([ends[other], own[1:]])
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and all ids."""
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for _, data, bounds in tx.runs(texts):
            starts, ends = self._chunks(data, bounds)
            sizes, own = self._codes(data, starts, ends, tx.SpanHash(data)(starts, ends))
            counts.append(tx.sums(sizes, np.searchsorted(starts, bounds)))
            ids.append(own)
        return np.concatenate(counts), np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ids stand for."""
        return self._text[tx.gather(self._starts[ids], self._sizes[ids])]

    def decoded_sizes(self, ids: np.ndarray) -> np.ndarray:
        return self._sizes[ids]


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """The token ids of each text: ``row`` (the ``keep`` columns) and ``found``: ``ids``, and ``exact`` if they decode to the text.

    A null or empty text has none; equal texts have equal ids.
    """
    sent = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file
    made: list[ByteBPE] = []

    def ids(texts: pa.Array) -> dict[str, pa.Array]:
        if not made:
            made.append(ByteBPE(sent.value))
        counts, found, exact = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, bool)]
        for first, data, bounds in tx.runs(texts):
            sizes, own = made[0].encode(texts.slice(first, len(bounds) - 1))
            back = made[0].decode(own)
            ends = np.append(0, np.cumsum(made[0].decoded_sizes(own)))[np.append(0, np.cumsum(sizes))]
            same = np.full(len(sizes), np.array_equal(back, data) and np.array_equal(ends, bounds))
            if not same.all():
                same = np.array([np.array_equal(back[ends[k]:ends[k + 1]], data[bounds[k]:bounds[k + 1]]) for k in range(len(sizes))])
            counts.append(sizes)
            found.append(own)
            exact.append(same)
        cuts = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(found))), "exact": np.concatenate(exact)}

    return tx.per_text(docs, ids, "ids array<int>, exact boolean", keep)


def decode(rows: DataFrame, ranks: dict[bytes, int], keep: list[str], ids: str = "ids") -> DataFrame:
    """The text that the ids of each row stand for: ``row`` (the ``keep`` columns) and ``text``; '' for null or no ids."""
    sent = rows.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file
    taken = rows.select(F.struct(*(rows[c] for c in keep)).alias("row"), rows[ids].cast("array<int>").alias("ids"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ByteBPE(sent.value)
        for batch in batches:
            lists = batch.column(1)
            sizes = np.asarray(lists.value_lengths().fill_null(0)).astype(np.int64)
            found = np.asarray(lists.flatten())
            cuts = np.append(0, np.cumsum(own.decoded_sizes(found)))[np.append(0, np.cumsum(sizes))]
            text = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(own.decode(found))])
            yield pa.RecordBatch.from_arrays([batch.column(0), text.cast(pa.string())], ["row", "text"])

    return taken.mapInArrow(texts, StructType().add("row", taken.schema["row"].dataType).add("text", "string"))


def round_trip(docs: DataFrame, ranks: dict[bytes, int], keep: list[str]) -> DataFrame:
    """Encode each text and decode it again: ``found`` has n_tokens and SHA-256 digests of the ids and of the decoded bytes."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file
    made: list[ByteBPE] = []

    def digests(texts: pa.Array) -> dict[str, pa.Array]:
        if not made:
            made.append(ByteBPE(sent.value))
        counts, ids_sha, text_sha = [np.zeros(0, np.int64)], [], []
        for first, _, bounds in tx.runs(texts):
            count, ids = made[0].encode(texts.slice(first, len(bounds) - 1))
            cuts = np.append(0, np.cumsum(count))
            raw, text = memoryview(ids.astype("<u4")).cast("B"), memoryview(made[0].decode(ids))
            back = np.append(0, np.cumsum(made[0].decoded_sizes(ids)))[cuts]
            counts.append(count)
            ids_sha += [hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            text_sha += [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(back[:-1].tolist(), back[1:].tolist(), strict=True)]
        return {"n_tokens": np.concatenate(counts), "ids_sha256": pa.array(ids_sha, pa.string()), "decoded_sha256": pa.array(text_sha, pa.string())}

    return tx.per_text(docs, digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", keep)
