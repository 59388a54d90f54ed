"""Scoring texts with an n-gram language model of the whole corpus.

The model has as many n-grams as the corpus, so no task can hold it. Documents
are dealt into chunks. Each chunk asks for the counts of just the n-grams that
occur in it: their hashes go, sorted and packed, to the tasks that add up each
range of hashes over all chunks, and the totals come back in the same order.
An n-gram of three or more words is asked for in a later turn, and only if other
chunks have both its first and its last words too: else all of it is in the chunk.

From them the chunk builds its part of a backoff automaton. A state is a
context seen in training. It has an arc for each word seen after it, with the
smoothed probability, and a failure arc to the context without its first word.
Going through a text from left to right, the state after a word stands for the
longest seen n-gram that ends there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martpulse.llm import text as tx

#: Words of the longest n-grams.
ORDER = 3
#: Weight of the shorter context's probability, in counts of the longer context.
SMOOTHING = 100.0
#: Text that a chunk holds on average at most; a task needs at least twenty times as much memory.
CHUNK_BYTES = 64 << 20
#: Chunks' worth of text whose n-grams one range of hashes takes; each n-gram comes once from a chunk.
RANGE_CHUNKS = 4
_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)


class _Grams:
    """The n-grams of a chunk: of every size the sorted distinct hashes, and each token's place among them."""

    def __init__(self, texts: pa.Array, longest: int):
        tokens, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, data, bounds in tx.runs(texts):
            starts, ends = tx.spans(~tx.SPACE[data], bounds)
            cuts = np.searchsorted(starts, bounds)
            tokens.append(np.insert(tx.SpanHash(data, tx.LOWER)(starts, ends), cuts[1:], _END))
            counts.append(np.diff(cuts) + 1)
        self.tokens, self.counts = np.concatenate(tokens), np.concatenate(counts)
        self.bounds = np.append(0, np.cumsum(self.counts))
        self.distinct, self.places = [], []
        padded = np.insert(self.tokens, np.repeat(self.bounds[:-1], longest - 1), _START)
        at = np.arange(len(self.tokens)) + np.repeat(np.arange(1, len(self.counts) + 1) * (longest - 1), self.counts)
        for size in range(1, longest + 1):
            hashes = padded[at] if size == 1 else tx.window_hash(padded, size)[at - size + 1]
            distinct, places = np.unique(hashes, return_inverse=True)
            self.distinct.append(distinct)
            self.places.append(places.astype(np.int32))


def _compressed(texts: pa.Array) -> pa.Array:
    """Each text after its size, compressed: chunks of text make up much of what tasks exchange."""
    codec = pa.Codec("zstd")
    return pa.array([len(t).to_bytes(8, "little") + codec.compress(t, asbytes=True) if t else t for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _texts(table: pa.Table) -> pa.Array:
    codec = pa.Codec("zstd")
    read = lambda raw: codec.decompress(raw[8:], int.from_bytes(raw[:8], "little"), asbytes=True) if raw else raw
    return pa.array(map(read, table.column("text").to_pylist()), pa.large_binary()).cast(pa.large_string())


def _edges(buckets: int) -> np.ndarray:
    return np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)


@dataclass
class _Totals:
    """What a chunk got back: counts of its distinct n-grams by size, and of training texts, tokens and distinct tokens."""

    grams: list[np.ndarray]
    texts: int
    tokens: int
    distinct: int


def _asked(grams: _Grams, size: int, shared: np.ndarray | None) -> np.ndarray:
    """Which n-grams of a size the chunk asks for; ``shared`` marks those one word shorter that other chunks have too."""
    if size <= 2:
        return np.ones(len(grams.distinct[size - 1]), bool)
    last = shared[grams.places[size - 2]]
    first = np.append(True, last[:-1])
    first[grams.bounds[:-1]] = True  # the start of a text
    asked = np.zeros(len(grams.distinct[size - 1]), bool)
    asked[grams.places[size - 1][first & last]] = True
    return asked


def _own(grams: _Grams, size: int, learned: np.ndarray) -> np.ndarray:
    """How often the chunk's training texts have each of its n-grams of a size."""
    return np.bincount(grams.places[size - 1][learned], minlength=len(grams.distinct[size - 1]))


def _answered(grams: _Grams, learned: np.ndarray, parts: list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray | None]:
    """Counts over all chunks by size, from the answers of each range, and which of the longest n-grams other chunks have too."""
    counts, shared = [], None
    for size in range(1, len(parts[0]) + 1):
        asked, own = _asked(grams, size, shared), _own(grams, size, learned)
        answer = np.concatenate([tx.unpack(p[size - 1]) for p in parts]).astype(np.int64)
        shared = np.zeros(len(own), bool)
        own[asked], shared[asked] = answer >> 1, answer & 1
        counts.append(own)
    return counts, shared


def _ask(table: pa.Table, answers: pa.Table | None, order: int, buckets: int) -> pa.Table:
    """A row for each range of hashes: the chunk's n-grams there, and how often its training texts have them.

    The first turn asks for single words and pairs, each later one for n-grams a
    word longer. Earlier answers go along and come back with the new ones.
    """
    earlier, distinct, shared = [[]] * buckets, [0] * buckets, None
    if answers:
        answers = answers.sort_by("bucket")
        earlier, distinct = answers.column("totals").to_pylist(), answers.column("distinct").to_pylist()
    sizes = [len(earlier[0]) + 1] if answers else range(1, min(order, 2) + 1)
    grams, train = _Grams(_texts(table), sizes[-1]), np.asarray(table.column("train").combine_chunks()).astype(bool)
    learned = np.repeat(train, grams.counts)
    if answers:
        shared = _answered(grams, learned, earlier)[1]
    keys, counts = [], []
    for size in sizes:
        asked = _asked(grams, size, shared)
        own, hashes = _own(grams, size, learned)[asked], grams.distinct[size - 1][asked]
        cuts = [0, *np.searchsorted(hashes, _edges(buckets)).tolist(), len(hashes)]
        keys.append([tx.pack(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        counts.append([tx.pack(own[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
    same = lambda value, kind: pa.array(np.full(buckets, value), kind)
    packed = pa.list_(pa.binary())
    return pa.table({
        "bucket": pa.array(range(buckets), pa.int32()), "chunk": same(table.column("chunk")[0].as_py(), pa.int32()),
        "texts": same(int(train.sum()), pa.int64()), "tokens": same(int(learned.sum()), pa.int64()), "distinct": pa.array(distinct, pa.int64()),
        "earlier": pa.array(earlier, packed), "keys": pa.array(list(zip(*keys, strict=True)), packed), "counts": pa.array(list(zip(*counts, strict=True)), packed),
    })


def _answer(table: pa.Table) -> pa.Table:
    """Add up a range of hashes over all chunks; each chunk gets the totals of the n-grams it asked for, in its order.

    An answer is twice the total, and one more if other chunks asked for the n-gram too.
    """
    keys, counts, answers = (table.column(name).to_pylist() for name in ("keys", "counts", "earlier"))
    distinct = table.column("distinct")
    for size in range(len(keys[0])):
        own = [np.cumsum(tx.unpack(k[size]), dtype=np.uint64) for k in keys]
        known, places = np.unique(np.concatenate(own), return_inverse=True)
        totals = np.bincount(places, np.concatenate([tx.unpack(c[size]) for c in counts]), len(known)).astype(np.int64)
        if not answers[0]:
            distinct = pa.array(np.full(len(keys), np.count_nonzero(totals)), pa.int64())
        totals = 2 * totals + (np.bincount(places, minlength=len(known)) > 1)
        cuts = np.append(0, np.cumsum([len(k) for k in own])).tolist()
        answers = [[*answer, tx.pack(totals[places[a:b]])] for answer, a, b in zip(answers, cuts[:-1], cuts[1:], strict=True)]
    total = lambda name: pa.array(np.full(len(keys), sum(table.column(name).to_pylist())), pa.int64())
    return pa.table({
        "chunk": table.column("chunk"), "bucket": table.column("bucket"), "texts": total("texts"), "tokens": total("tokens"),
        "distinct": distinct, "totals": pa.array(answers, pa.list_(pa.binary())),
    })


def _log_probability(grams: _Grams, totals: _Totals, smoothing: float) -> np.ndarray:
    """log10 probability of each text: the automaton's weights along its way through the text."""
    order, base = len(totals.grams), totals.tokens + totals.distinct + 1.0
    counts = [t[p].astype(float) for t, p in zip(totals.grams, grams.places, strict=True)]  # by token, of the n-gram that ends there
    begins = np.zeros(len(grams.tokens), bool)
    begins[grams.bounds[:-1]] = True
    arcs, fails = [(counts[0] + 1) / base], [np.ones(len(begins))]
    for size in range(1, order):
        context = np.where(begins, totals.texts, np.append(0.0, counts[size - 1][:-1]))
        arcs.append((counts[size] + smoothing * arcs[-1]) / (context + smoothing))
        fails.append(smoothing / (context + smoothing))
    longest = sum((c > 0).astype(np.int64) for c in counts[:order - 1]) if order > 1 else np.zeros(len(begins), np.int64)
    state = np.where(begins, order - 1 if totals.texts else 0, np.append(0, longest[:-1]))
    weight = np.ones(len(begins))
    for size in range(order - 1, 0, -1):
        failed = (state == size) & (counts[size] == 0)
        weight[failed] *= fails[size][failed]
        state = state - failed
    return tx.sums(np.log10(weight * np.stack(arcs)[state, np.arange(len(state))]), grams.bounds)


def _score(docs: pa.Table, answers: pa.Table, order: int, smoothing: float) -> pa.Table:
    answers = answers.sort_by("bucket")
    grams = _Grams(_texts(docs), order)
    learned = np.repeat(np.asarray(docs.column("train").combine_chunks()).astype(bool), grams.counts)
    totals = _Totals(
        _answered(grams, learned, answers.column("totals").to_pylist())[0],
        answers.column("texts")[0].as_py(), answers.column("tokens")[0].as_py(), sum(answers.column("distinct").to_pylist()))
    count = totals.grams[0][grams.places[0]]
    base = np.log10((count + 1.0) / (totals.tokens + totals.distinct + 1.0))
    return pa.table({
        "row": docs.column("row"), "n_tokens": pa.array(grams.counts), "n_known": pa.array(tx.sums((count > 0).astype(np.int8), grams.bounds)),
        "train_tokens": pa.array(np.full(len(grams.counts), totals.tokens)), "base_score": pa.array(tx.sums(base, grams.bounds)),
        "score": pa.array(_log_probability(grams, totals, smoothing)),
    })


def score(docs: DataFrame, train: Column, keep: list[str], *, order: int = ORDER, smoothing: float = SMOOTHING,
          chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Score each text of ``docs`` by a model of those where ``train`` is true.

    Tokens are words with A-Z lower-cased, then one end. Returns ``row`` (the
    ``keep`` columns), n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by single tokens, each counted
    once more than seen) and score (log10 probability by the automaton). A null
    text is empty and has the end alone. Equal texts get equal scores.
    """
    text = docs["text"].cast("string")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text).cast("bigint"))).first()[0] or 0
    chunks = max(2 * partitions, -(-size // chunk_bytes))
    buckets = max(partitions, -(-size // (RANGE_CHUNKS * chunk_bytes)))
    row = F.struct(*(docs[c] for c in keep)).alias("row")
    dealt = docs.select(
        F.pmod(F.xxhash64(*(docs[c] for c in keep), text), F.lit(chunks)).cast("int").alias("chunk"), row, F.arrow_udf(_compressed, "binary")(text).alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"))
    asks = "bucket int, chunk int, texts bigint, tokens bigint, distinct bigint, earlier array<binary>, keys array<binary>, counts array<binary>"
    reply = lambda asked: asked.groupBy("bucket").applyInArrow(
        _answer, "chunk int, bucket int, texts bigint, tokens bigint, distinct bigint, totals array<binary>")
    answers = reply(dealt.groupBy("chunk").applyInArrow(lambda table: _ask(table, None, order, buckets), asks))
    for _ in range(2, order):
        answers = reply(dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
            lambda left, right: _ask(left, right, order, buckets), asks))
    fields = StructType().add("row", dealt.schema["row"].dataType)
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")):
        fields = fields.add(name, kind)
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(lambda left, right: _score(left, right, order, smoothing), fields)
