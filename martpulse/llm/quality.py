"""Quality of texts by how far they stray from the statistics of their language.

For each language the corpus gives two reference histograms: kinds of
characters, and its most common words. A text is compared with every language
by Jensen-Shannon distance, and judged by the nearest. Short texts have too few
words for a histogram and are not judged by it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm import text as tx

#: Common words of each language that are compared.
COMMON = 64
#: Texts with fewer words are not compared.
LEAST_WORDS = 40
#: Largest distance of a text that is kept, for characters and for common words: a limit for very long texts, and what is
#: added to it over the root of the number of words, as chance moves the histograms of short texts further.
MAX_CHARACTERS, MAX_WORDS = (0.15, 1.0), (0.2, 2.0)

WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CLASSES = 7
_class = np.full(256, 5, np.int64)  # symbols
for _k, _members in enumerate([range(0x61, 0x7B), range(0x41, 0x5B), range(0x30, 0x3A), [0x20, *range(9, 14)], b".,;:!?'\"()-"]):
    _class[list(_members)] = _k
_class[0x80:] = 6


@dataclass
class References:
    """Histograms of each language: of character classes, and of ``words`` with the share of all others last."""

    languages: list[str]
    characters: np.ndarray
    words: np.ndarray
    shares: np.ndarray


def _by_text(values: np.ndarray, bounds: np.ndarray, kinds: int) -> np.ndarray:
    texts = len(bounds) - 1
    return np.bincount(np.repeat(np.arange(texts) * kinds, np.diff(bounds)) + values, minlength=texts * kinds).reshape(texts, kinds)


def learn(docs: DataFrame) -> References:
    """References from all ``docs`` (text, lang) whose language is known."""
    known = docs.where(docs["lang"].isNotNull() & docs["text"].isNotNull()).select(docs["lang"].cast("string").alias("lang"), docs["text"].cast("string").alias("text"))

    def count(batches):
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            lang, names = np.asarray(coded.indices), coded.dictionary.to_pylist()
            characters, words, owners = np.zeros((len(names), _CLASSES), np.int64), [], []
            for first, data, bounds in tx.runs(batch.column(1)):
                own = lang[first:first + len(bounds) - 1]
                np.add.at(characters, own, _by_text(_class[data], bounds, _CLASSES))
                starts, ends = tx.spans(tx.ALNUM[data], bounds)
                words.append(tx.SpanHash(data, tx.LOWER)(starts, ends).view(np.int64))
                owners.append(np.repeat(own, np.diff(np.searchsorted(starts, bounds))))
            words, owners = np.concatenate(words), np.concatenate(owners)
            for k, name in enumerate(names):
                found = pa.array(words[owners == k]).value_counts()
                word, n = np.asarray(found.field(0)), np.asarray(found.field(1))
                kinds = np.concatenate([np.full(_CLASSES + 1, 0), np.ones(len(word), np.int64)])
                keys = np.concatenate([np.arange(_CLASSES + 1), word])
                counts = np.concatenate([characters[k], [n.sum()], n])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(kinds), pa.array(keys), pa.array(counts)], ["lang", "kind", "key", "n"])

    counts = known.mapInArrow(count, "lang string, kind bigint, key bigint, n bigint").groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key"))
    rows = counts.withColumn("place", place).where(F.col("place") <= COMMON).collect()  # COMMON + 8 rows for each language
    languages = sorted({r["lang"] for r in rows})
    words = np.array(sorted({r["key"] for r in rows if r["kind"]}), np.int64)
    characters, shares = np.zeros((len(languages), _CLASSES)), np.zeros((len(languages), len(words) + 1))
    totals = {r["lang"]: r["n"] for r in rows if not r["kind"] and r["key"] == _CLASSES}
    for r in rows:
        k = languages.index(r["lang"])
        if r["kind"]:
            shares[k, np.searchsorted(words, r["key"])] = r["n"] / totals[r["lang"]]
        elif r["key"] < _CLASSES:
            characters[k, r["key"]] = r["n"]
    shares[:, -1] = np.maximum(0, 1 - shares.sum(1))
    return References(languages, characters / np.maximum(characters.sum(1, keepdims=True), 1), words, shares)


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of histograms along the last axis."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.sqrt(np.clip(parts.sum(-1) / 2, 0, 1))


def _repeated(words: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Words of each text in windows of ``WINDOW`` words that occur twice or more in it."""
    windows = tx.window_hash(words, WINDOW)
    text = np.searchsorted(cuts, np.arange(len(windows)), "right") - 1
    inside = np.arange(len(windows)) + WINDOW <= cuts[text + 1]
    at = np.flatnonzero(inside)
    coded = pa.array(windows[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).dictionary_encode()
    back = np.asarray(coded.indices)
    again = at[np.bincount(back, minlength=1)[back] > 1] if len(back) else at
    edges = np.zeros(len(words) + WINDOW + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return tx.sums((np.cumsum(edges)[:len(words)] > 0).astype(np.int8), cuts)


def _measure(texts: pa.Array, references: References) -> dict[str, np.ndarray]:
    found: dict[str, list] = {k: [] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "words")}
    for _, data, bounds in tx.runs(texts):
        space, hashed = tx.SPACE[data], tx.SpanHash(data)
        starts, ends = tx.spans(~space, bounds)
        cuts = np.searchsorted(starts, bounds)
        found["n_words"].append(np.diff(cuts))
        found["word_chars"].append(tx.sums((~space & ((data & 0xC0) != 0x80)).astype(np.int8), bounds))
        found["n_symbols"].append(tx.sums(_SYMBOLS[data].astype(np.int8), bounds))
        found["n_repeat_words"].append(_repeated(hashed(starts, ends), cuts))
        first, last = tx.spans(data != 0x0A, bounds)
        worded = np.searchsorted(starts, last) > np.searchsorted(starts, first)
        first, last = first[worded], last[worded]
        text = np.searchsorted(bounds, first, "right") - 1
        distinct = np.unique(np.stack([text.astype(np.uint64), hashed(first, last)], 1), axis=0)[:, 0].astype(np.int64)
        texts_here = len(bounds) - 1
        found["n_dup_lines"].append(np.bincount(text, minlength=texts_here) - np.bincount(distinct, minlength=texts_here))

        characters = _by_text(_class[data], bounds, _CLASSES)
        starts, ends = tx.spans(tx.ALNUM[data], bounds)
        words = tx.SpanHash(data, tx.LOWER)(starts, ends).view(np.int64)
        place = np.minimum(np.searchsorted(references.words, words), max(len(references.words) - 1, 0))
        place = np.where(references.words[place] == words, place, len(references.words)) if len(references.words) else place * 0
        common = _by_text(place, np.searchsorted(starts, bounds), len(references.words) + 1)
        if references.languages:
            a = js_distance((characters / np.maximum(characters.sum(1, keepdims=True), 1))[:, None], references.characters)
            b = np.stack([js_distance(common / np.maximum(common.sum(1, keepdims=True), 1), own) for own in references.shares], 1)
            near = (a + b).argmin(1)
            a, b = a[np.arange(len(near)), near], b[np.arange(len(near)), near]
        else:
            a = b = np.zeros(texts_here)
        found["characters"].append(a)
        found["words"].append(b)
    return {k: np.concatenate(v) if v else np.zeros(0) for k, v in found.items()}


def measure(docs: DataFrame, references: References, keep: list[str]) -> DataFrame:
    """Counts and distances of each text, and whether to keep it: ``row`` (the ``keep`` columns) and ``found``.

    ``characters`` and ``words`` are the distances from the nearest language.
    ``base_failed`` marks texts of under 20 words or with over 30 % of them in
    repeated windows. A null or empty text has no words and fails. Without
    references no text is judged by distance.
    """
    sent = docs.sparkSession.sparkContext.broadcast(references)  # COMMON words for each language
    counts = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    found = tx.per_text(docs, lambda texts: _measure(texts, sent.value), f"{counts}, characters double, words double", keep)
    f = F.col("found")
    failed = (f["n_words"] < 20) | (100 * f["n_repeat_words"] > 30 * f["n_words"])
    limit = lambda least, chance: least + chance / F.sqrt(f["n_words"])
    near = (f["n_words"] < LEAST_WORDS) | ((f["characters"] <= limit(*MAX_CHARACTERS)) & (f["words"] <= limit(*MAX_WORDS)))
    return found.withColumn("found", f.withField("base_failed", failed).withField("kept", ~failed & near))
