"""Language identification with bit-sliced Bloom filters of byte n-grams.

One table of bit masks holds a Bloom filter for every language: bit ``l`` of a
slot belongs to language ``l``. Combining an n-gram's slots with AND gives all
languages that contain it at once. A text's hits are counted per language,
corrected for the false positives expected from each filter's fill.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martpulse.llm import text as tx

SIZE = 4
#: An n-gram enters a filter if it makes up this share of the language's n-grams, so a filter holds 1 / LEAST at most,
LEAST = 1e-5
#: and if it is at least this often as frequent there as in the language where it is most frequent.
RATIO = 0.3
SLOT_BITS = 21
#: Odd multipliers, one for each slot of an n-gram.
MULTIPLIERS = (1140071481, 1779033703, 1013904243)
UNKNOWN = "und"

_letter = (np.arange(256) >= 0x80) | ((tx.LOWER >= 0x61) & (tx.LOWER <= 0x7A))
_FOLDED = np.where(_letter, tx.LOWER, 0x20).astype(np.uint32)


def _padded(text: Column) -> Column:
    return F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" "))


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams with at most one white space, as numbers, and where each text's begin."""
    folded = _FOLDED[data]
    count = max(0, len(folded) - SIZE + 1)
    code, gaps = np.zeros(count, np.uint32), np.zeros(count, np.uint8)
    for k in range(SIZE):
        part = folded[k:k + count]
        code = (code << np.uint32(8)) | part
        gaps += part == 0x20
    good = gaps <= 1
    good[tx.gather(np.maximum(bounds[1:-1] - SIZE + 1, 0), np.minimum(bounds[1:-1], SIZE - 1))] = False
    at = np.flatnonzero(good)
    return code[at].astype(np.int64), np.searchsorted(at, bounds)


@dataclass
class LanguageFilters:
    """``masks[slot]``: bit l is set if language l has an n-gram there. The first language is the most frequent."""

    languages: list[str]
    masks: np.ndarray

    def false_positives(self) -> np.ndarray:
        fill = [np.count_nonzero(self.masks[:, k // 63] >> np.int64(k % 63) & 1) / len(self.masks) for k in range(len(self.languages))]
        return np.array(fill) ** len(MULTIPLIERS)


def train(docs: DataFrame) -> LanguageFilters:
    """Learn the languages of ``docs`` (text, lang); rows with a null in either teach nothing."""
    known = docs.where(docs["lang"].isNotNull() & docs["text"].isNotNull())
    languages = [r[0] for r in known.groupBy(F.col("lang").cast("string").alias("lang")).count().orderBy(F.desc("count"), "lang").collect()]
    number = {name: k for k, name in enumerate(languages)}

    def count(batches):
        for batch in batches:
            own = np.array([number[x] for x in batch.column(0).to_pylist()], np.int64)
            keys, totals = [], []
            for first, data, bounds in tx.runs(batch.column(1)):
                code, cuts = _grams(data, bounds)
                lang = np.repeat(own[first:first + len(bounds) - 1], np.diff(cuts))
                found = pc.value_counts(pa.array(lang << 32 | code))
                keys.append(np.asarray(found.field(0)))
                totals.append(np.asarray(found.field(1)))
            keys, back = np.unique(np.concatenate(keys or [np.zeros(0, np.int64)]), return_inverse=True)
            totals = np.bincount(back, np.concatenate(totals or [np.zeros(0)]), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys & 0xFFFFFFFF), pa.array((keys >> 32).astype(np.int32)), pa.array(totals)], ["gram", "lang", "n"])

    counts = known.select(F.col("lang").cast("string"), _padded(known["text"]).alias("text")).mapInArrow(
        count, "gram bigint, lang int, n bigint").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counts = tx.stored(counts)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))  # a row for each language
    shares = counts.join(F.broadcast(totals), "lang").select("gram", "lang", (F.col("n") / F.col("total")).alias("share")).where(F.col("share") >= LEAST)
    by_gram = shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("lang", "share")).alias("langs"))
    slots = F.array(*(F.shiftright((F.col("gram") * m).bitwiseAND((1 << 40) - 1), 40 - SLOT_BITS) for m in MULTIPLIERS))
    filled = (
        by_gram.select("gram", "most", F.explode("langs").alias("l")).where(F.col("l.share") >= RATIO * F.col("most"))
        .select(F.explode(slots).alias("slot"), (F.col("l.lang") / 63).cast("int").alias("part"), F.expr("shiftleft(1L, l.lang % 63)").alias("bit"))
        .groupBy("slot", "part").agg(F.bit_or("bit").alias("mask")).toPandas()  # 2 ** SLOT_BITS rows for 63 languages at most
    )
    masks = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 63))), np.int64)
    masks[filled["slot"].to_numpy(np.int64), filled["part"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64)
    return LanguageFilters(languages, masks)


def _hits(texts: pa.Array, filters: LanguageFilters, wrong: np.ndarray) -> dict[str, pa.Array]:
    names, scores = [], []
    for _, data, bounds in tx.runs(texts):
        code, cuts = _grams(data, bounds)
        slots = [((code * m) & ((1 << 40) - 1)) >> (40 - SLOT_BITS) for m in MULTIPLIERS]
        hits = np.zeros((len(bounds) - 1, len(filters.languages)))
        for part in range(filters.masks.shape[1]):
            column = filters.masks[:, part]
            mask = column[slots[0]] & column[slots[1]] & column[slots[2]]
            for k in range(part * 63, min(len(filters.languages), part * 63 + 63)):
                hits[:, k] = tx.sums(((mask >> np.int64(k % 63)) & 1).astype(np.int8), cuts)
        true = np.maximum((hits - np.diff(cuts)[:, None] * wrong) / (1 - np.minimum(wrong, 0.99)), 0)
        best = true.argmax(1)
        names += [filters.languages[k] for k in best]
        scores.append(true[np.arange(len(best)), best] / np.maximum(true.sum(1), 1e-9))
    return {"lang": pa.array(names, pa.string()), "score": np.concatenate(scores or [np.zeros(0)])}


def predict(docs: DataFrame, filters: LanguageFilters, keep: list[str]) -> DataFrame:
    """The language of each text: ``row`` (the ``keep`` columns) and ``found`` (lang, score from 0 to 1).

    The score is the language's share of all corrected hits. A null text, one
    without letters, and any text where no language was learned get ``und``
    and 0. Ties and texts of unknown n-grams go to the language that was more
    frequent when learning.
    """
    letters = F.coalesce(docs["text"].cast("string").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(filters.languages))
    source = docs.select(F.struct(*(docs[c] for c in keep)).alias("own"), letters.alias("letters"), _padded(docs["text"]).alias("text"))
    if not filters.languages:
        return source.select(F.col("own").alias("row"), F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")).alias("found"))
    sent = docs.sparkSession.sparkContext.broadcast((filters, filters.false_positives()))  # 2 ** SLOT_BITS masks for 63 languages
    found = tx.per_text(source, lambda texts: _hits(texts, *sent.value), "lang string, score double", ["own", "letters"])
    return found.select(F.col("row.own").alias("row"), F.struct(
        F.when(F.col("row.letters"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang"),
        F.when(F.col("row.letters"), F.col("found.score")).otherwise(0.0).alias("score"),
    ).alias("found"))
