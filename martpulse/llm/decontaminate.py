"""Finding benchmark passages in training documents with suffix arrays.

Every Arrow batch of documents is a shard. Its suffix array holds the word
positions that can start a benchmark passage, ordered by the words that
follow. All suffixes of the benchmark items are looked up in it by binary
search, word by word, which gives every verbatim occurrence and its place.
Occurrences that follow each other in document and item alike are one longest
match. Documents never move between tasks; the benchmark is read in blocks of
bounded size, one at a time, and each block passes over the documents once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.llm import text as tx

#: Consecutive words that count as a copied passage.
WINDOW = 10
#: Bytes of benchmark text that one pass over the documents looks for; bounds what is sent to the tasks.
BLOCK_BYTES = 8 << 20
#: A document position is indexed if its next so many words begin some benchmark passage.
SEED = 4
_SEED_BITS = 22


class Passages:
    """The distinct passages of a block of benchmark items, as rows of word hashes padded with 0, in order.

    Passage ``k`` stands in the items ``names[i]`` for ``i`` in ``owners[cuts[k]:cuts[k + 1]]``, from the words ``places`` on.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.names = window, [name for name, _ in items]
        passages, owners, places = [np.zeros((0, window), np.uint64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
        for item, words in enumerate(_item_words([text for _, text in items])):
            if 0 < len(words) < window:
                words = np.append(words, np.zeros(window - len(words), np.uint64))
            if len(words):
                passages.append(np.lib.stride_tricks.sliding_window_view(words, window))
                owners.append(np.full(len(passages[-1]), item, np.int32))
                places.append(np.arange(len(passages[-1]), dtype=np.int32))
        words, self.owners, self.places = np.concatenate(passages), np.concatenate(owners), np.concatenate(places)
        order = np.lexsort(words.T[::-1])
        words, self.owners, self.places = words[order], self.owners[order], self.places[order]
        first = np.ones(len(words), bool)
        first[1:] = (words[1:] != words[:-1]).any(1)
        self.words, self.cuts = words[first], np.append(np.flatnonzero(first), len(words))
        self.sizes = np.count_nonzero(self.words, axis=1)
        self.seeds = {}
        for size in {min(SEED, n) for n in self.sizes.tolist()}:
            own = self.words[np.minimum(self.sizes, SEED) == size]
            table = np.zeros(1 << _SEED_BITS, bool)
            table[_slots(_prefix(own, size))] = True
            self.seeds[size] = table

    def items(self, passages: set[int]) -> list[str]:
        """The sorted ids of the items that have any of ``passages``."""
        return sorted({self.names[i] for k in passages for i in self.owners[self.cuts[k]:self.cuts[k + 1]].tolist()})

    def matches(self, hits: list[tuple[int, int]]) -> list[dict]:
        """The longest verbatim matches of a text whose word ``place`` begins ``passage``, for each (place, passage) of ``hits``.

        From each word on the longest match with an item counts, unless the one from the word before reaches as far.
        """
        reach: dict[int, dict[int, tuple[int, int]]] = {}  # by item and place: where the match ends, and minus its place in the item
        ends: dict[int, tuple[int, dict[int, int], dict[int, int]]] = {}  # by item: the last place, ends of matches from the next place, and from it
        for place, passage in sorted(hits, reverse=True):
            own = slice(self.cuts[passage], self.cuts[passage + 1])
            for item, at in zip(self.owners[own].tolist(), self.places[own].tolist(), strict=True):
                before, following, here = ends.get(item, (-1, {}, {}))
                if before != place:
                    following, here = here if before == place + 1 else {}, {}
                    ends[item] = place, following, here
                here[at] = following.get(at + 1, place + int(self.sizes[passage]))
                found = reach.setdefault(item, {})
                found[place] = max(found.get(place, (0, 0)), (here[at], -at))
        return [{"start": place, "end": end, "item": self.names[item], "item_start": -at} for item, found in reach.items()
                for place, (end, at) in found.items() if found.get(place - 1, (0, 0))[0] < end]


def _prefix(words: np.ndarray, size: int) -> np.ndarray:
    return tx.window_hash(words[:, :size].reshape(-1), size)[::size] if len(words) else np.zeros(0, np.uint64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SEED_BITS)).astype(np.int64)


def _item_words(texts: list[str]) -> Iterator[np.ndarray]:
    for _, data, bounds in tx.runs(pa.array(texts, pa.string())):
        starts, ends = tx.spans(tx.ALNUM[data], bounds)
        hashes = tx.SpanHash(data, tx.LOWER)(starts, ends)
        cuts = np.searchsorted(starts, bounds)
        yield from (hashes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def blocks(benchmark: DataFrame, id_column: str, text_column: str, most: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of at most ``most`` bytes of text (one item at least); a null id counts as ''."""
    rows = benchmark.select(
        F.coalesce(benchmark[id_column].cast("string"), F.lit("")), benchmark[text_column].cast("string"),
    ).where(benchmark[text_column].isNotNull())
    block, size = [], 0
    for item, words in rows.toLocalIterator():
        if block and size + len(words.encode()) > most:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words.encode())
    yield block


def _suffixes(texts: pa.Array, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and of each position that can start a passage: text, word number, following words."""
    counts, rows, places, words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, passages.window), np.uint64)]
    for first, data, bounds in tx.runs(texts):
        starts, ends = tx.spans(tx.ALNUM[data], bounds)
        hashes = tx.SpanHash(data, tx.LOWER)(starts, ends)
        cuts = np.searchsorted(starts, bounds)
        counts.append(np.diff(cuts))
        candidate = np.zeros(len(hashes), bool)
        for size, table in passages.seeds.items():
            prefixes = tx.window_hash(hashes, size)
            candidate[:len(prefixes)] |= table[_slots(prefixes)]
        at = np.flatnonzero(candidate)
        text = np.searchsorted(cuts, at, "right") - 1
        reach = at[:, None] + np.arange(passages.window)
        following = np.append(hashes, np.uint64(0))[np.minimum(reach, len(hashes))]
        following[reach >= cuts[text + 1][:, None]] = 0
        rows.append(first + text)
        places.append(at - cuts[text])
        words.append(following)
    return np.concatenate(counts), np.concatenate(rows), np.concatenate(places), np.concatenate(words)


def _bisect(column: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, right: bool) -> np.ndarray:
    """``np.searchsorted`` within a range of its own for each wanted value."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        value = column[np.minimum(middle, len(column) - 1)]
        up = open_ & ((value <= wanted) if right else (value < wanted))
        low = np.where(up, middle + 1, low)
        high = np.where(open_ & ~up, middle, high)
    return low


def find(texts: pa.Array, passages: Passages) -> dict[str, pa.Array]:
    """Words of each text, the stretches of words that lie in benchmark passages, the items these come from, and the longest matches."""
    counts, rows, places, words = _suffixes(texts, passages)
    order = np.lexsort(words.T[::-1])  # the shard's suffix array
    rows, places, words = rows[order], places[order], words[order]
    query = np.arange(len(passages.sizes))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(order))
    done = []
    for depth in range(passages.window if len(order) else 0):
        wanted = passages.words[query, depth]
        column = np.ascontiguousarray(words[:, depth])
        low, high = _bisect(column, low, high, wanted, False), _bisect(column, low, high, wanted, True)
        whole = (high > low) & (passages.sizes[query] == depth + 1)
        done.append((query[whole], low[whole], high[whole]))
        on = (high > low) & ~whole
        query, low, high = query[on], low[on], high[on]
    hits: dict[int, tuple[list, set]] = {}
    for query, low, high in done:
        places_of = tx.gather(low, high - low)
        for row, place, q in zip(rows[places_of].tolist(), places[places_of].tolist(), np.repeat(query, high - low).tolist(), strict=True):
            own = hits.setdefault(row, ([], set()))
            own[0].append((place, place + int(passages.sizes[q])))
            own[1].add((place, q))
    stretches: list[list[dict]] = [[] for _ in range(len(texts))]
    items: list[list[str]] = [[] for _ in range(len(texts))]
    matches: list[list[dict]] = [[] for _ in range(len(texts))]
    for row, (found, queries) in hits.items():
        items[row] = passages.items({q for _, q in queries})
        matches[row] = sorted(passages.matches(queries), key=lambda m: tuple(m.values()))
        for start, end in sorted(found):
            if stretches[row] and start <= stretches[row][-1]["end"]:
                stretches[row][-1]["end"] = max(end, stretches[row][-1]["end"])
            else:
                stretches[row].append({"start": start, "end": end})
    return {
        "words": pa.array(counts, pa.int64()),
        "stretches": pa.array(stretches, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        "items": pa.array(items, pa.list_(pa.string())),
        "matches": pa.array(matches, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())]))),
    }


#: Stretches found so far and new ones, those that touch joined.
_JOINED = """aggregate(
    array_sort(concat(row.before.found.stretches, found.stretches)),
    cast(array() as array<struct<start: bigint, end: bigint>>),
    (done, next) -> if(size(done) > 0 and next.start <= element_at(done, -1).end,
        concat(slice(done, 1, size(done) - 1), array(named_struct(
            'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, next.end)))),
        concat(done, array(next))))"""


def contamination(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], *, window: int = WINDOW, text_column: str = "text",
    item_column: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find passages of ``window`` consecutive words of ``benchmark`` in ``docs``.

    A word is a run of ASCII letters and digits and non-ASCII characters, A-Z
    lower-cased. An item with fewer words is one passage; an item or text
    without words matches nothing, and neither does a null. Repeated rows are
    each judged alike. Returns ``row`` (the ``keep`` columns) and ``found``:
    ``words``, ``n_hit`` (words within an occurrence of a passage),
    ``stretches`` (longest runs of such words, end exclusive; runs that touch
    are joined), ``items`` (sorted ids whose passages occur) and ``matches``:
    every longest verbatim match with an item, as ``start``, ``end``, ``item``
    and ``item_start``, all counted in words.
    """
    schema = ("words bigint, stretches array<struct<start: bigint, end: bigint>>, items array<string>, "
              "matches array<struct<start: bigint, end: bigint, item: string, item_start: bigint>>")
    context = docs.sparkSession.sparkContext
    parts = blocks(benchmark, item_column, item_text, block_bytes)
    block, following = next(parts), next(parts, None)
    carried = keep if following is None or text_column in keep else [*keep, text_column]
    result = None
    while block is not None:
        if result is not None:  # so that only one block is held at a time
            result = tx.stored(result)
            sent.destroy()
        sent = context.broadcast(Passages(block, window))  # at most block_bytes of text
        search = lambda texts, sent=sent: find(texts, sent.value)
        if result is None:
            result = tx.per_text(docs, search, schema, carried, text_column)
        else:
            again = tx.per_text(result.select(F.struct("row", "found").alias("before")), search, schema, ["before"], F.col(f"before.row.{text_column}"))
            old, new = F.col("row.before.found"), F.col("found")
            result = again.select(F.col("row.before.row").alias("row"), F.struct(
                old["words"].alias("words"), F.expr(_JOINED).alias("stretches"),
                F.array_sort(F.array_union(old["items"], new["items"])).alias("items"),
                F.array_sort(F.concat(old["matches"], new["matches"])).alias("matches"),
            ).alias("found"))
        block, following = following, next(parts, None)
    total = F.aggregate("found.stretches", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return result.withColumn("found", F.col("found").withField("n_hit", total))


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any benchmark passage, all their columns unchanged."""
    return contamination(docs, benchmark, docs.columns, **options).where("found.n_hit = 0").select("row.*")
