"""Phrases whose words stand together more often than their parts suggest.

A phrase can only be frequent if every shorter phrase within it is. So phrases
are looked for by length: hashed counts, which are never too low, leave the
candidates, and longer phrases are considered only where both of their parts
are among them. One more pass over the texts sums up the stretches of words that
may begin with candidates, and deals them by their first two words. The candidates
dealt alike form a double-array trie of bounded size, which is walked from the start
of all their stretches at once; the accepting states count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm import text as tx
from martpulse.llm.trie import Trie

#: Words of the longest phrases.
LONGEST = 3
#: Occurrences that a phrase needs.
LEAST = 10
#: A phrase is dropped if a longer one that holds it has so many hundredths of its occurrences.
INSIDE = 50
#: Phrases listed for each language.
TOP = 2000
#: Phrases in a trie; more of them are dealt to more tries. Bounds a task's memory.
TRIE_PHRASES = 600_000
#: Bits of the table that tells which phrases may be frequent, also sent to the tasks.
FILTER_BITS = 27
#: Texts fall into ``2 ** PART_BITS`` parts by a hash of their own. Each frequent phrase is read from the texts of one part.
PART_BITS = 12
#: Bits of a phrase's hash by which it is counted when candidates are looked for. Phrases that share them count as one, so none is missed.
KEY_BITS = 48
#: Text whose phrases one range of hashes takes; a task adds up one range at a time.
RANGE_BYTES = 8 << 20
#: Hashes that a task counts before it passes them on.
_HELD = 3 << 20
#: Hashes that are sorted at once and then added to those.
_SORTED = 1 << 20
#: Stretches of words that a task counts before it passes them on; they take more room.
_STRETCHES = 1 << 20

_BYTES = np.arange(256)
_STOPS = np.isin(_BYTES, np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_INSIDE = ~_STOPS & ~np.isin(_BYTES, [0x20, 0x09])


class _Words:
    """The words of a run of texts: their hashes, their language's key, their text's part, and the piece of text they stand in."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, langs: np.ndarray, parts: np.ndarray):
        self.data = data
        self.starts, self.ends = tx.spans(_INSIDE[data], bounds)
        text = np.searchsorted(bounds, self.starts, "right") - 1
        self.pieces = np.cumsum(_STOPS[data])[self.starts] + text  # grows with each stop and each text
        self.hashes = tx.SpanHash(data, tx.LOWER)(self.starts, self.ends)
        self.langs, self.parts = langs[text].view(np.uint64), parts[text].view(np.uint64)

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the phrases of ``size`` words from each word on, and whether they stay within a piece."""
        count = max(0, len(self.hashes) - size + 1)
        keys = tx.mix(tx.window_hash(self.hashes, size) + self.langs[:count] * np.uint64(2 * size + 1))
        return keys, self.pieces[:count] == self.pieces[size - 1:]

    def texts(self, at: np.ndarray, size: int) -> pa.Array:
        """Phrases as text, lower-cased, one space between words."""
        words = (at[:, None] + np.arange(size)).ravel()
        lengths = self.ends[words] - self.starts[words]
        letters = tx.LOWER[self.data[tx.gather(self.starts[words], lengths)]]
        ends = np.cumsum(lengths)
        letters = np.insert(letters, ends[np.arange(len(words)) % size < size - 1], 0x20)
        cuts = np.append(0, ends[size - 1::size] + (size - 1) * np.arange(1, len(at) + 1)).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(cuts), pa.py_buffer(letters)])


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[_Words]:
    for batch in batches:
        langs, parts = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        for first, data, bounds in tx.runs(batch.column(2)):
            rows = slice(first, first + len(bounds) - 1)
            yield _Words(data, bounds, langs[rows], parts[rows])


def _summed(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct keys, the sums of their counts, and for each one the rest of some row."""
    keys, counts, *rest = (np.concatenate(c) for c in zip(*found, strict=True))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts, *(column[order[first]] for column in rest)


def _merged(found: Iterator[tuple[np.ndarray, ...]], most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``_summed`` of many rows, as far as ``most`` of them fit in memory at once."""
    held, size = [], 0
    for rows in found:
        held.append(rows)
        size += len(rows[0])
        if size >= most:
            held = [_summed(held)]
            size = len(held[0][0])
            if size >= most // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield _summed(held)


def _tallied(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Distinct keys of many in order, with their counts and a part each, as soon as there are ``_HELD`` of them.

    Few are sorted at once, so that a task needs little more memory than the distinct ones take.
    """
    def empty() -> list[np.ndarray]:
        return [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint16)]

    def add() -> None:
        rows = np.concatenate(waiting)
        waiting.clear()
        rows.sort()
        keys = rows >> np.uint64(PART_BITS)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts, parts = keys[first], np.diff(first, append=len(rows)), (rows[first] & np.uint64((1 << PART_BITS) - 1)).astype(np.uint16)
        at = np.searchsorted(held[0], keys)
        new = at == len(held[0])
        new[~new] = held[0][at[~new]] != keys[~new]
        held[1][at[~new]] += counts[~new]
        for k, column in enumerate((keys, counts, parts)):
            held[k] = np.insert(held[k], at[new], column[new])

    held, waiting, size = empty(), [], 0
    for keys, parts in found:
        if len(keys):
            waiting.append(keys << np.uint64(PART_BITS) | parts)
            size += len(keys)
        if size >= _SORTED:
            add()
            size = 0
        if len(held[0]) >= _HELD:
            yield tuple(held)
            held = empty()
    if waiting:
        add()
    if len(held[0]):
        yield tuple(held)


def _counted(found: Iterator[tuple[np.ndarray, np.ndarray]], ranges: int) -> Iterator[pa.RecordBatch]:
    """``_tallied`` keys, packed, a row for each range of hashes that has some."""
    edges = np.array([(k << KEY_BITS) // ranges for k in range(1, ranges)], np.uint64)

    def packed(keys: np.ndarray, counts: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        some = np.flatnonzero(np.diff(cuts))
        blocks = lambda values: pa.array([tx.pack(values(slice(cuts[k], cuts[k + 1]))) for k in some], pa.binary())
        return pa.RecordBatch.from_arrays([
            pa.array(some, pa.int32()), blocks(lambda own: np.diff(keys[own], prepend=np.uint64(0))), blocks(lambda own: counts[own]),
            blocks(lambda own: parts[own])], ["range", "keys", "counts", "parts"])

    for tallied in _tallied(found):
        yield packed(*tallied)


def _often(blocks: pa.Table, least: int) -> pa.Table:
    """``key`` and ``part`` of the keys of one range that were counted ``least`` times in all tasks."""
    column = lambda name: map(tx.unpack, blocks.column(name).to_pylist())
    keys, counts, parts = _summed([
        (np.cumsum(k, dtype=np.uint64), c.astype(np.int64), p) for k, c, p in zip(column("keys"), column("counts"), column("parts"), strict=True)])
    often = counts >= least
    return pa.table({"key": pa.array(keys[often].view(np.int64)), "part": pa.array(parts[often].astype(np.int64))})


#: A key's second bit in the filter comes from its bits above these.
_SECOND = KEY_BITS - FILTER_BITS


def _may(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the filter has both of each key's bits."""
    def has(values: np.ndarray) -> np.ndarray:
        bit = values & np.uint64((1 << FILTER_BITS) - 1)
        return (table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    found = has(keys)
    found[found] = has(keys[found] >> np.uint64(_SECOND))
    return found


def _filter(keys: DataFrame, key: Column) -> np.ndarray:
    """A Bloom filter: a table of ``2 ** FILTER_BITS`` bits with two set for each key."""
    both = keys.select(F.explode(F.array(*(k.bitwiseAND((1 << FILTER_BITS) - 1) for k in (key, F.shiftright(key, _SECOND))))).alias("bit"))
    pages = both.groupBy(F.shiftright("bit", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(32767)).alias("bits")).toArrow()
    table = np.zeros((1 << (FILTER_BITS - 15), 4096), np.uint8)
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"].to_pylist(), strict=True):
        table[page] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def _frequent(rows: DataFrame, size: int, shorter: Callable[[], np.ndarray] | None, least: int, ranges: int) -> DataFrame:
    """``key`` (``KEY_BITS`` bits) of the phrases of ``size`` words that occur ``least`` times, and a ``part`` whose texts have it.

    Both shorter phrases in them must be frequent.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for words in _each(batches):
            found, inside = words.phrases(size)
            if shorter:
                part = _may(shorter(), words.phrases(size - 1)[0])
                inside &= part[:-1][:len(found)] & part[1:][:len(found)]
            yield found[inside] & np.uint64((1 << KEY_BITS) - 1), words.parts[:len(found)][inside]

    counts = rows.mapInArrow(lambda batches: _counted(keys(batches), ranges), "range int, keys binary, counts binary, parts binary")
    return counts.groupBy("range").applyInArrow(lambda blocks: _often(blocks, least), "key bigint, part bigint")


_CANDIDATE = "key bigint, lang_key bigint, phrase string, words array<bigint>, first array<bigint>, rest array<bigint>"


#: Where a phrase is read from, as a key of its own for the filter.
_PART_SHIFT = FILTER_BITS - PART_BITS


def _candidates(batches: Iterator[pa.RecordBatch], chosen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each phrase that may be frequent, from the texts of its part, and its words; with the keys of both sides of each cut."""
    seen = [np.zeros(0, np.uint64) for _ in range(LONGEST)]
    for words in _each(batches):
        keys = [words.phrases(size)[0] for size in range(1, LONGEST + 1)]
        used = np.zeros(len(words.hashes), bool)
        for size in range(LONGEST, 0, -1):
            own, inside = keys[size - 1], words.phrases(size)[1]
            at = np.flatnonzero(used if size == 1 else inside & _may(chosen, own ^ (words.parts[:len(own)] << np.uint64(_PART_SHIFT))))
            for k in range(size):
                used[at + k] = True
            new, first = np.unique(own[at], return_index=True)
            fresh = ~np.isin(new, seen[size - 1], assume_unique=True)
            seen[size - 1] = np.union1d(seen[size - 1], new[fresh]) if len(seen[size - 1]) < _HELD else new
            at = at[first[fresh]]
            many = lambda columns, each: pa.ListArray.from_arrays(
                (np.arange(len(at) + 1) * each).astype(np.int32), pa.array(np.stack([np.zeros(len(at), np.uint64), *columns], 1)[:, 1:].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([
                pa.array(new[fresh].view(np.int64)), pa.array(words.langs[at].view(np.int64)), words.texts(at, size),
                many([words.hashes[at + k] for k in range(size)], size),
                many([keys[k - 1][at] for k in range(1, size)], size - 1),
                many([keys[size - k - 1][at + k] for k in range(1, size)], size - 1)],
                ["key", "lang_key", "phrase", "words", "first", "rest"])


def _dealt(keys: np.ndarray, tries: int) -> np.ndarray:
    return ((keys & np.uint64((1 << 63) - 1)) % np.uint64(tries)).astype(np.int32)


def _stretches(batches: Iterator[pa.RecordBatch], chosen: np.ndarray, tries: int) -> Iterator[pa.RecordBatch]:
    """The longest stretch from each word on that may be a candidate, and the word itself if it may be one.

    They come counted and packed, a row for each trie that has some. A stretch is its root and its words, 0 after the last one.
    """
    def found() -> Iterator[tuple[np.ndarray, ...]]:
        for words in _each(batches):
            keys, left = [words.phrases(size)[0] for size in range(1, LONGEST + 1)], np.ones(len(words.hashes), bool)
            for size in range(LONGEST, 0, -1):
                own, inside = keys[size - 1], words.phrases(size)[1]
                at = np.flatnonzero(inside & (left[:len(own)] if size > 1 else True))
                at = at[_may(chosen, own[at])]
                left[at] = False
                new, first, counts = np.unique(own[at], return_index=True, return_counts=True)
                at = at[first]
                root = words.langs[at] if size > 1 else ~words.langs[at]
                stretch = np.stack([root, *(words.hashes[at + k] if k < size else np.zeros(len(at), np.uint64) for k in range(LONGEST))], 1)
                yield new, counts, _dealt(keys[min(size, 2) - 1][at], tries), stretch

    for _, counts, trie, stretch in _merged(found(), _STRETCHES):
        order = np.argsort(trie, kind="stable")
        cuts = np.searchsorted(trie[order], np.arange(tries + 1))
        rows = []
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[k]:cuts[k + 1]]
            known, codes = np.unique(stretch[own].T.ravel(), return_inverse=True)
            rows.append((k, tx.pack(np.diff(known, prepend=np.uint64(0))), tx.pack(codes), tx.pack(counts[own])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 3))], ["trie", "known", "codes", "counts"])


def _walked(phrases: pa.Table, blocks: pa.Table) -> pa.Table:
    """Occurrences of the phrases of one trie in the stretches dealt to it."""
    column = lambda name: phrases.column(name).to_numpy()
    trie = Trie(column("root").view(np.uint64), np.stack([column(f"w{i}") for i in range(LONGEST)], 1).view(np.uint64), column("key"))
    total = np.zeros(len(trie.keys), np.int64)
    for known, codes, counts in zip(*(blocks.column(name) for name in ("known", "codes", "counts")), strict=True):
        known, codes = np.cumsum(tx.unpack(known.as_py()), dtype=np.uint64), tx.unpack(codes.as_py()).astype(np.int64)
        root, *words = known[codes].reshape(1 + LONGEST, -1)
        total += trie.begun(root, np.stack(words, 1), tx.unpack(counts.as_py()).astype(np.int64))
    some = np.flatnonzero(total)
    return pa.table({"key": pa.array(trie.keys[some], pa.int64()), "a": pa.array(total[some])})


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of each text, by language."""
    for batch in batches:
        for first, data, bounds in tx.runs(batch.column(1)):
            words = np.diff(np.searchsorted(tx.spans(_INSIDE[data], bounds)[0], bounds))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(words)), pa.array(words, pa.int64())], ["lang_key", "n"])


def phrase_counts(docs: DataFrame, least: int = LEAST, trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """Candidates with their exact counts ``a``, and the number of words ``n`` of each ``lang_key``.

    Candidates are all phrases of up to ``LONGEST`` words with ``least``
    occurrences, the single words in them, and perhaps a few rarer ones.
    """
    context = docs.sparkSession.sparkContext
    text = docs["text"].cast("string")
    rows = docs.select(F.xxhash64(F.coalesce(docs["lang"].cast("string"), F.lit("und"))).alias("lang_key"),
                       F.xxhash64(text).bitwiseAND((1 << PART_BITS) - 1).alias("part"), text.alias("text"))
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (rows.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) // RANGE_BYTES)
    frequent, shorter = [], None
    for size in range(2, LONGEST + 1):
        if frequent:
            shorter = context.broadcast(_filter(frequent[-1], F.col("key")))  # 2 ** FILTER_BITS bits
        frequent.append(tx.stored(_frequent(rows, size, shorter and (lambda sent=shorter: sent.value), least, ranges)))
    sure = frequent[0]
    for more in frequent[1:]:
        sure = sure.unionByName(more)
    if shorter:
        shorter.destroy()
    chosen = context.broadcast(_filter(sure, F.col("key").bitwiseXOR(F.shiftleft("part", _PART_SHIFT))))  # as large
    found = tx.stored(rows.mapInArrow(lambda batches: _candidates(batches, chosen.value), _CANDIDATE).dropDuplicates(["key"]))
    chosen.destroy()
    longer = found.where(F.size("words") > 1).join(
        sure.select(F.col("key").alias("frequent")), F.col("key").bitwiseAND((1 << KEY_BITS) - 1) == F.col("frequent"), "left_semi")
    found = tx.stored(longer.unionByName(found.where(F.size("words") == 1)))

    tries = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-found.count() // trie_phrases))
    # Single words have a root of their own, so that they aren't met again in the stretches that they begin.
    root = F.when(F.size("words") > 1, F.col("lang_key")).otherwise(F.bitwise_not("lang_key"))
    trie = (F.coalesce(F.get("first", F.lit(1)), F.col("key")).bitwiseAND((1 << 63) - 1) % tries).cast("int")
    phrases = found.select(trie.alias("trie"), "key", root.alias("root"), *(F.coalesce(F.get("words", F.lit(i)), F.lit(0)).alias(f"w{i}") for i in range(LONGEST)))
    known = context.broadcast(_filter(found, F.col("key")))  # as large
    stretches = rows.mapInArrow(lambda batches: _stretches(batches, known.value, tries), "trie int, known binary, codes binary, counts binary")
    counts = tx.stored(phrases.groupBy("trie").cogroup(stretches.groupBy("trie")).applyInArrow(_walked, "key bigint, a bigint"))
    known.destroy()
    words = rows.select("lang_key", "text").mapInArrow(_lengths, "lang_key bigint, n bigint").groupBy("lang_key").agg(F.sum("n").alias("n"))
    return found.join(counts, "key"), words


def collocations(docs: DataFrame, least: int = LEAST, inside: int = INSIDE, top: int = TOP,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words lie between blanks and tabs, A-Z lower-cased, and phrases don't
    cross punctuation or line ends. ``a`` counts a phrase, ``l`` and ``r`` its
    two parts, ``n`` all words of the language. The score is a² / (l·r) in
    millionths, rounded down, for the cut that gives the lowest one. A null
    ``lang`` counts as 'und'. Repeated rows count as often as they occur.
    """
    counted, words = phrase_counts(docs, least, trie_phrases)
    counted = tx.stored(counted)
    phrases = counted.where((F.size("words") > 1) & (F.col("a") >= least))
    parts = counted.select("key", F.col("a").alias("count"))
    cuts = phrases.select("key", "a", F.posexplode(F.arrays_zip("first", "rest")).alias("cut", "part")).select("key", "a", "cut", "part.*")
    side = lambda df, part, name: df.join(parts.select(F.col("key").alias(part), F.col("count").alias(name)), part)
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    above, below = (wide("a") * wide("a")).cast("decimal(31,0)") * 1_000_000, wide("l") * wide("r")
    scored = side(side(cuts, "first", "l"), "rest", "r").withColumn("score", ((above - above % below) / below).cast("bigint"))
    lowest = scored.groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r")).alias("c")).select("key", "c.*")
    # A phrase of two words lies in one of three as what is left or right of a cut.
    longer = phrases.where(F.size("words") > 2).select("a", F.explode(F.array(F.element_at("first", -1), F.element_at("rest", 1))).alias("key"))
    held = longer.groupBy("key").agg(F.max("a").alias("longer"))
    kept = phrases.join(held, "key", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * inside, F.lit(True)))
    named = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang")).distinct().withColumn("lang_key", F.xxhash64("lang"))
    order = Window.partitionBy("lang_key").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.join(lowest, "key").withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    return best.join(words, "lang_key").join(named, "lang_key").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
