"""How the sources of a corpus differ in their words, from one pass over the texts.

Each task indexes its texts in memory: for every word, the sources that use it
and how often. When a block of text is full, its postings leave as a run
sorted by word. Spark's sort merges the runs of each hash shard, and one look
at the sorted stream adds up the frequencies and drops rare words.

Two sources differ by the sum over all words of the difference of their
shares. Most words are missing from most sources, so that sum starts as if all
were, and each posting corrects it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm import text as tx

#: Documents of a language that must hold a word.
LEAST_DOCUMENTS = 30
#: Words listed for each source.
TOP_TERMS = 50
#: Added to each count, so that no share is zero.
SMOOTHING = 5
#: Shares count in billionths.
SCALE = 1_000_000_000
#: Bytes of text indexed in memory before its postings leave the task.
BLOCK_BYTES = 16 << 20
#: Cells of the table of shares that a task fills at once.
_CELLS = 1 << 21

_BYTES = np.arange(256)
_LETTERS = (_BYTES >= 0x80) | ((tx.LOWER >= 0x61) & (tx.LOWER <= 0x7A))
_POSTINGS = "term_key bigint, lang_key bigint, term string, docs bigint, sources array<bigint>, counts array<bigint>"


def _starts(keys: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted ``keys`` (or in any of ``more``)."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    for other in more:
        new[1:] |= other[1:] != other[:-1]
    return np.flatnonzero(new)


class _Block:
    """Postings of the texts read since the last run."""

    def __init__(self):
        self.size, self.texts, self.parts = 0, [], []

    def add(self, data: np.ndarray, bounds: np.ndarray, langs: np.ndarray, sources: np.ndarray) -> None:
        starts, ends = tx.spans(_LETTERS[data], bounds)
        text = np.searchsorted(bounds, starts, "right") - 1
        term = tx.mix(tx.SpanHash(data, tx.LOWER)(starts, ends) + tx.mix(langs[text].view(np.uint64)))
        # Words of one text first, so that it counts once for each.
        order = np.argsort(tx.mix(term + text.astype(np.uint64)), kind="stable")
        first = _starts(term[order], text[order])
        at = order[first]
        self.parts.append((term[at], sources[text[at]], langs[text[at]], np.diff(np.append(first, len(order))), self.size + starts[at], ends[at] - starts[at]))
        self.texts.append(tx.LOWER[data])
        self.size += len(data)

    def run(self) -> Iterator[pa.RecordBatch]:
        """The postings by term, as ``_POSTINGS``."""
        term, source, lang, count, place, size = (np.concatenate(c) for c in zip(*self.parts, strict=True))
        data = np.concatenate(self.texts)
        self.__init__()
        order = np.lexsort((source, term))
        term, source = term[order], source[order]
        posting = _starts(term, source)
        counts = np.add.reduceat(count[order], posting) if len(order) else count
        first = _starts(term)
        docs, cuts = np.diff(np.append(first, len(term))), np.searchsorted(posting, np.append(first, len(term)))
        for a in range(0, len(first), 50_000):
            own, cut = order[first[a:a + 50_000]], cuts[a:a + 50_001]
            sizes, lists = size[own], (cut - cut[0]).astype(np.int32)
            letters = data[tx.gather(place[own], sizes)]
            words = pa.Array.from_buffers(pa.string(), len(own), [None, pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([
                pa.array(term[first[a:a + 50_000]].view(np.int64)), pa.array(lang[own]), words, pa.array(docs[a:a + 50_000]),
                pa.ListArray.from_arrays(lists, pa.array(source[posting[cut[0]:cut[-1]]])),
                pa.ListArray.from_arrays(lists, pa.array(counts[cut[0]:cut[-1]]))],
                ["term_key", "lang_key", "term", "docs", "sources", "counts"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of postings of documents (lang_key, source_key, text)."""
    block = _Block()
    for batch in batches:
        langs, sources = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        for first, data, bounds in tx.runs(batch.column(2)):
            rows = slice(first, first + len(bounds) - 1)
            block.add(data, bounds, langs[rows], sources[rows])
            if block.size >= BLOCK_BYTES:
                yield from block.run()
    if block.parts:
        yield from block.run()


def _merged(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sorted postings with those of one term added up."""
    keys = np.asarray(rows.column(0))
    first = _starts(keys)
    sizes = np.diff(np.asarray(rows.column(4).offsets))
    term = np.repeat(np.searchsorted(first, np.arange(len(keys)), "right") - 1, sizes)
    source, count = np.asarray(rows.column(4).flatten()), np.asarray(rows.column(5).flatten())
    order = np.lexsort((source, term))
    posting = _starts(term[order], source[order])
    cuts = np.searchsorted(term[order][posting], np.arange(len(first) + 1)).astype(np.int32)
    heads = rows.take(pa.array(first))
    return pa.RecordBatch.from_arrays([
        *heads.columns[:3], pa.array(np.add.reduceat(np.asarray(rows.column(3)), first)),
        pa.ListArray.from_arrays(cuts, pa.array(source[order][posting])),
        pa.ListArray.from_arrays(cuts, pa.array(np.add.reduceat(count[order], posting)))], rows.schema.names)


def _merge(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Frequencies of the terms with at least ``least`` documents; the runs come merged by term."""
    often = lambda rows: rows.filter(pa.array(np.asarray(rows.column(3)) >= least))
    open_ = None  # the last term, which may go on
    for batch in batches:
        if not batch.num_rows:
            continue
        if open_ is not None:
            batch = pa.Table.from_batches([open_, batch.cast(open_.schema)]).combine_chunks().to_batches()[0]
        done = _merged(batch)
        open_ = done.slice(done.num_rows - 1)
        yield often(done.slice(0, done.num_rows - 1))
    if open_ is not None:
        yield often(open_)


def term_frequencies(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """The words that ``least`` documents of a language hold: ``lang_key, term, sources, counts`` (their occurrences in each source).

    A word is a run of ASCII letters and non-ASCII characters, A-Z lower-cased.
    Keys are hashes of ``lang`` and ``source``, where null counts as ''.
    """
    rows = tx.plain(docs, "lang", "source", "text").select(_key("lang"), _key("source"), "text")
    shards = rows.mapInArrow(_index, _POSTINGS).repartition("term_key").sortWithinPartitions("term_key")
    return shards.mapInArrow(lambda batches: _merge(batches, least), _POSTINGS).select("lang_key", "term", "sources", "counts")


def _known(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _key(column: str) -> Column:
    return F.xxhash64(_known(column)).alias(f"{column}_key")


def _share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """The smoothed share of a word in ``SCALE``ths, rounded down, plus 1; null if no word is kept."""
    wide = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    above, below = (wide(count) + SMOOTHING) * SCALE, wide(total) + wide(terms) * SMOOTHING
    whole = (above - above % F.when(below > 0, below)) / below  # exact, since the remainder is gone
    return F.when(F.col("terms") > 0, whole.cast("bigint") + 1)


def _shares(counts: np.ndarray, below: np.ndarray) -> np.ndarray:
    """``_share`` of many words, by long division in steps of a thousand, which stays within 64 bits."""
    whole, rest = np.divmod(counts + SMOOTHING, below)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digit
    return whole + 1


def _corrections(batches: Iterator[pa.RecordBatch], groups: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Twice what the words of these rows add to the distances of all pairs of sources, beyond that of a word which neither has.

    A word that only one of the two uses counts twice for that one; a word of both counts once for each.
    """
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        langs = np.asarray(batch.column(0))
        for lang in np.unique(langs).tolist():
            keys, below = groups[lang]
            none = _shares(np.zeros(len(keys), np.int64), below)
            apart = np.abs(none[:, None] - none)
            total = totals.setdefault(lang, np.zeros((len(keys), len(keys)), np.int64))
            own, step = batch.filter(pa.array(langs == lang)), max(1, _CELLS // len(keys))
            for at in range(0, own.num_rows, step):
                rows = own.slice(at, step)
                term = np.repeat(np.arange(rows.num_rows), np.diff(np.asarray(rows.column(1).offsets)))
                source = np.searchsorted(keys, np.asarray(rows.column(1).flatten()))
                share = np.tile(none, (rows.num_rows, 1))
                share[term, source] = _shares(np.asarray(rows.column(2).flatten()), below[source])
                held = np.full(share.shape, 2, np.int64)
                held[term, source] = 1
                for k in np.unique(source).tolist():
                    has = term[source == k]
                    total[k] += ((np.abs(share[has] - share[has, k][:, None]) - apart[k]) * held[has]).sum(0)
    for lang, total in totals.items():
        keys = groups[lang][0]
        for k, row in enumerate(total):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(keys), lang)), pa.array(np.full(len(keys), keys[k])), pa.array(keys), pa.array(row)],
                ["lang_key", "source_key", "other_key", "more"])


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word shares of all sources within each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has a row for each other source, with the sum of all
    differences; part ``term`` the ``top`` words that the source uses more than
    its language does. Both rank from the highest value. Nulls count as ''. An
    empty table gives no rows; repeated rows count as often as they occur.

    The result holds a row for each pair of sources, and each task a number.
    """
    found = tx.stored(term_frequencies(docs, least))
    everywhere = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("everywhere")
    held = found.select("lang_key", "term", everywhere, F.explode(F.arrays_zip("sources", "counts")).alias("s")).select(
        "lang_key", "term", "everywhere", F.col("s.sources").alias("source_key"), F.col("s.counts").alias("count"))
    kept = found.groupBy("lang_key").agg(F.count(F.lit(1)).alias("terms"))
    named = tx.plain(docs, "lang", "source").select(_known("lang").alias("lang"), _known("source").alias("source")).distinct()
    groups = tx.stored(
        named.select("*", _key("lang"), _key("source"))
        .join(held.groupBy("lang_key", "source_key").agg(F.sum("count").alias("total")), ["lang_key", "source_key"], "left")
        .join(kept, "lang_key", "left").fillna(0, ["total", "terms"]))

    rows = groups.where("terms > 0").select("lang_key", "source_key", (F.col("total") + F.col("terms") * SMOOTHING).alias("below")).toPandas()
    sent = {lang: (g["source_key"].to_numpy(), g["below"].to_numpy()) for lang, g in rows.sort_values("source_key").groupby("lang_key")}
    shared = docs.sparkSession.sparkContext.broadcast(sent)  # two numbers for each source of a language
    more = found.select("lang_key", "sources", "counts").mapInArrow(
        lambda batches: _corrections(batches, shared.value), "lang_key bigint, source_key bigint, other_key bigint, more bigint")
    both = more.select("lang_key", F.least("source_key", "other_key").alias("low"), F.greatest("source_key", "other_key").alias("high"), "more")
    both = both.groupBy("lang_key", "low", "high").agg(F.sum("more").alias("more"))
    one = groups.withColumn("none", _share(F.lit(0), "total", "terms"))
    other = one.select("lang_key", F.col("source_key").alias("other_key"), F.col("source").alias("item"), F.col("none").alias("other_none"))
    pairs = one.join(other, "lang_key").where("source_key <> other_key").join(
        both, (both["lang_key"] == one["lang_key"]) & (both["low"] == F.least("source_key", "other_key")) & (both["high"] == F.greatest("source_key", "other_key")), "left")
    value = F.coalesce(F.col("terms") * F.abs(F.col("none") - F.col("other_none")), F.lit(0)) + F.coalesce(F.expr("more div 2"), F.lit(0))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.cast("bigint").alias("value"))

    every = groups.groupBy("lang_key").agg(F.sum("total").alias("all"))
    used = held.join(groups, ["lang_key", "source_key"]).join(every, "lang_key")
    gain = _share("count", "total", "terms") - _share("everywhere", "all", "terms")
    terms = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gain.alias("value")).where("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top))
