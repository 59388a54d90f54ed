"""Toxic passages as maximum-scoring segments of word log-odds.

A word scores its log-odds of standing in a toxic rather than a clean text,
smoothed by a Dirichlet prior that follows its overall frequency. It counts once
for each pair of neighbours, so copies of a text add nothing. A linear
scan finds every maximal segment of positive sum; the tail of the segment
scores of clean texts, an extreme-value law, says how surprising each one is
in a text of its length. A text's evidence is the sum over its segments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martpulse.llm import text as tx

#: Labelled texts to learn from at most, chosen by a hash of their id; also bounds the broadcast of labels.
TRAIN_TEXTS = 50_000
#: Words are counted in so many hash buckets, which bounds the table of scores.
BUCKETS = 1 << 22
#: Weight of the Dirichlet prior, as a share of all counted words.
PRIOR = 0.1
#: Log-odds move towards 0 by so many standard deviations and ``MARGIN``, which topics and languages that are only somewhat
#: more frequent in one kind of text don't reach. Any word not above 0 then costs ``STEP`` besides its own log-odds.
DEVIATIONS = 2.5
MARGIN = 0.5
STEP = 0.2


def _buckets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word, and where each text's words begin."""
    starts, ends = tx.spans(tx.ALNUM[data], bounds)
    hashes = tx.SpanHash(data, tx.LOWER)(starts, ends)
    return (hashes >> np.uint64(42)).astype(np.int64), np.searchsorted(starts, bounds)


def maximal_segments(places: list[int], scores: list[float], gaps: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, end, score) of a text, in linear time.

    ``places`` and ``scores`` are its positive words, and ``gaps`` what the
    words between each one and the one before it cost. A candidate keeps the
    sum before it and the sum at its end; a new one is joined with the last
    candidate that starts lower and ends lower.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for place, score, gap in zip(places, scores, gaps, strict=True):
        low = total - gap
        total = low + score
        start, left, right = place, low, total
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
            j -= 1
        found.append((start, place + 1, left, right, j))
    return [(start, end, right - left) for start, end, left, right, _ in found]


def _segments(texts: pa.Array, buckets: np.ndarray, weights: np.ndarray) -> dict[str, pa.Array]:
    table = np.zeros(BUCKETS, np.float32)
    table[buckets] = weights
    counts, found = [np.zeros(0, np.int64)], [[] for _ in range(len(texts))]
    for first, data, bounds in tx.runs(texts):
        words, cuts = _buckets(data, bounds)
        counts.append(np.diff(cuts))
        scores = table[words]
        positive = np.flatnonzero(scores > 0)
        cost = np.append(0, np.cumsum(np.where(scores > 0, 0, STEP - scores).astype(np.float64)))
        gaps = np.diff(cost[positive], prepend=0)  # the first one of a text begins anew, see below
        edges = np.searchsorted(positive, cuts)
        for k in np.flatnonzero(np.diff(edges)).tolist():
            own = positive[edges[k]:edges[k + 1]]
            found[first + k] = [
                {"start": a, "end": b, "score": s}
                for a, b, s in maximal_segments((own - cuts[k]).tolist(), scores[own].tolist(), [0.0, *gaps[edges[k] + 1:edges[k + 1]].tolist()])
            ]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
    return {"words": np.concatenate(counts), "segments": pa.array(found, kind)}


_SEGMENTS = "words bigint, segments array<struct<start: bigint, end: bigint, score: double>>"


@dataclass
class ToxicityModel:
    """Scores of word buckets, the tail of clean segment scores, and the curve from evidence to probability."""

    buckets: np.ndarray
    weights: np.ndarray
    rate: float = 1.0
    level: float = 1.0
    intercept: float = -3.0
    slope: float = 1.0

    def evidence(self, found):
        """Sum over a text's segments of -ln(expected number of such segments in a clean text of its length)."""
        return F.aggregate(found["segments"], F.lit(0.0), lambda total, s: total + F.greatest(
            F.lit(0.0), F.lit(self.rate) * s["score"] - F.log(F.lit(self.level) * F.greatest(found["words"], F.lit(1)))))


def _training_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts with a label 0.0 or 1.0; an id labelled both ways takes the more frequent label."""
    known = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.round(F.avg(F.col("toxic").cast("double"))).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    return docs.join(F.broadcast(known), "doc_id")  # at most ``most`` pairs of numbers


def train(docs: DataFrame, labels: DataFrame, *, most: int = TRAIN_TEXTS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) that have a row in ``labels`` (doc_id, toxic).

    Texts without a label, labels without a text and nulls are ignored. With no
    texts of one of the two kinds every text gets the share of toxic labels.
    """
    sample = _training_texts(tx.plain(docs, "doc_id", "text"), tx.plain(labels, "doc_id", "toxic"), most)

    def count(batches):
        for batch in batches:
            toxic = np.asarray(batch.column(0)).astype(np.int64)
            seen = [np.zeros(0, np.int64)]
            for first, data, bounds in tx.runs(batch.column(1)):
                words, cuts = _buckets(data, bounds)
                label = np.repeat(toxic[first:first + len(bounds) - 1], np.diff(cuts))
                beside = np.zeros(len(words) + 2, np.uint64)
                beside[1:-1] = words + 1
                context = tx.mix(beside[:-2] * np.uint64(BUCKETS) + beside[2:]) >> np.uint64(23)
                seen.append(np.unique(words << 42 | context.astype(np.int64) << 1 | label))
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(seen)))], ["use"])

    counts = tx.stored(
        sample.select("toxic", "text").mapInArrow(count, "use bigint").distinct()
        .groupBy(F.shiftrightunsigned("use", 42).alias("bucket"))
        .agg(F.sum(F.col("use").bitwiseAND(1)).alias("toxic"), F.sum(1 - F.col("use").bitwiseAND(1)).alias("clean")))
    n1, n0 = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not n1 or not n0:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0, np.float32), intercept=_logit(share))
    prior, mass = PRIOR * (F.col("toxic") + F.col("clean")), PRIOR * (n1 + n0)
    odds = lambda y, n: F.log((F.col(y) + prior) / (n + mass - F.col(y) - prior))
    spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    own, slack = odds("toxic", n1) - odds("clean", n0), DEVIATIONS * spread + MARGIN
    weight = F.signum(own) * F.greatest(F.abs(own) - slack, F.lit(0.0))
    weighed = counts.select("bucket", weight.alias("weight")).where("weight <> 0").toPandas()  # a row for each bucket at most
    model = ToxicityModel(weighed["bucket"].to_numpy(np.int64), weighed["weight"].to_numpy(np.float32))

    judged = tx.stored(segments(sample, model, ["toxic"]).select("row.toxic", "found"))
    one = judged.where("toxic = 0").select("found.words", F.explode_outer("found.segments").alias("s"))
    texts, pieces, mean = one.agg(F.sum(F.lit(1)), F.count("s"), F.avg("s.score")).first()
    length = judged.where("toxic = 0").agg(F.sum("found.words")).first()[0] or 1
    model.rate = 1 / mean if mean else 1.0  # exponential tail of the scores above 0, whose maxima follow Gumbel's law
    model.level = (pieces + 1) / (length + 1)
    bins = judged.groupBy(F.least(F.floor(model.evidence(F.col("found"))), F.lit(200)).alias("evidence"), "toxic").count().collect()
    model.intercept, model.slope = _logistic([(r["evidence"] + 0.5, r["toxic"], r["count"]) for r in bins])
    return model


def _logit(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return math.log(share / (1 - share))


def _logistic(points: list[tuple[float, float, int]]) -> tuple[float, float]:
    """Intercept and slope of a logistic curve through (x, label, count), with a weak pull of the slope towards 0."""
    x, y, n = (np.array(c, float) for c in zip(*points, strict=True))
    x = np.log1p(x)
    a, b = _logit(float((y * n).sum() / n.sum())), 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        w = n * p * (1 - p)
        gradient = np.array([(n * (y - p)).sum(), (n * (y - p) * x).sum() - 0.1 * b])
        curve = np.array([[w.sum() + 1e-6, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.1]])
        step = np.clip(np.linalg.solve(curve, gradient), -2, 2)
        a, b = a + step[0], b + step[1]
    return float(a), float(b)


def segments(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """The maximal toxic segments of each text (word numbers, end exclusive), with its number of words."""
    sent = docs.sparkSession.sparkContext.broadcast((model.buckets, model.weights))  # BUCKETS pairs at most
    return tx.per_text(docs, lambda texts: _segments(texts, *sent.value), _SEGMENTS, keep, "text")


def score(docs: DataFrame, model: ToxicityModel, keep: list[str]) -> DataFrame:
    """Score each text of ``docs``: ``row`` (the ``keep`` columns), ``found`` (words, segments) and ``score`` (0 to 1).

    Null and empty texts have no segments and get the lowest score. Equal texts get equal scores.
    """
    evidence = F.log1p(F.floor(model.evidence(F.col("found"))) + 0.5)
    return segments(docs, model, keep).withColumn("score", 1 / (1 + F.exp(-(model.intercept + model.slope * evidence))))


def reject_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, all their columns unchanged."""
    return score(docs, model, docs.columns).where(F.col("score") < threshold).select("row.*")
