"""Near-duplicate documents by the Hamming distance of 64-bit SimHash fingerprints.

Fingerprints are cut into so few segments that two of them within the
permitted distance differ by one bit at most in some segment. Each segment is
indexed once for every bit, with that bit deleted: two segments that differ by
one bit or none share such a variant. An equality join on the variants so
brings all candidate pairs together, and their full distance is checked.

Equal fingerprints are one node of the graph. Within a variant only as many
links are kept as connect what is within the distance, so a crowd of similar
texts never becomes a list of all its pairs. A variant with very many
fingerprints is split the same way once more, by its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm import text as tx

SHINGLE = 3
DISTANCE = 3
#: Fingerprints of one variant that are compared in one task; more of them are split.
CROWD = 4096
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LANES = np.uint64(0x0001000100010001)
_LANE_ROWS = 65535


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; plain ASCII text takes the faster function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _votes(hashes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """For each text, how many of its hashes have each of the 64 bits (four bits are counted in one number)."""
    sizes = np.diff(cuts)
    edges = np.unique(np.concatenate([cuts[:-1][sizes > 0], *(np.arange(cuts[k], cuts[k + 1], _LANE_ROWS) for k in np.flatnonzero(sizes > _LANE_ROWS))]))
    votes = np.zeros((len(sizes), 64), np.int64)
    if len(edges):
        text = np.searchsorted(cuts, edges, "right") - 1
        for bit in range(16):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, edges)
            for lane in range(4):
                np.add.at(votes[:, bit + 16 * lane], text, ((lanes >> np.uint64(16 * lane)) & np.uint64(0xFFFF)).astype(np.int64))
    return votes


def _fingerprint(hashes: pa.Array) -> dict[str, np.ndarray]:
    cuts = np.asarray(hashes.offsets).astype(np.int64)
    values = np.asarray(hashes.values).view(np.uint64)[cuts[0]:cuts[-1]] if len(cuts) else np.zeros(0, np.uint64)
    cuts = cuts - cuts[0] if len(cuts) else np.zeros(1, np.int64)
    majority = _votes(values, cuts) * 2 > np.diff(cuts)[:, None]
    return {"fingerprint": np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()}


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, text_key (a hash of the text, which tells rows of one id apart) and fingerprint of each text.

    Shingles are ``shingle`` consecutive words, A-Z lower-cased; a text with
    fewer words is one shingle, and one without words (or null) has
    fingerprint 0. A bit is set if more than half of the shingles' hashes have it.
    """
    words = F.filter(F.split(ascii_lower(F.col("text")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    rows = tx.plain(docs, "doc_id", "text").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(words, F.array().cast("array<string>")).alias("words"))
    hashes = F.when(F.size("words") >= shingle, F.transform(
        F.sequence(F.lit(1), F.size("words") - (shingle - 1)),
        lambda k: F.xxhash64(F.concat_ws(" ", *(F.element_at("words", k + j) for j in range(shingle)))),
    )).when(F.size("words") > 0, F.array(F.xxhash64(F.concat_ws(" ", "words")))).otherwise(F.array().cast("array<bigint>"))
    rows = rows.select("doc_id", "text_key", hashes.alias("hashes"))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _fingerprint(batch.column(2))["fingerprint"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found)], ["doc_id", "text_key", "fingerprint"])

    return rows.mapInArrow(reduce, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key bigint, fingerprint bigint")


def _connect(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (lowest of its component, member) over distinct fingerprints; each reached one leaves the search."""
    links, left = [], np.sort(members)
    while len(left):
        first, left = left[0], left[1:]
        front = np.array([first])
        while len(front) and len(left):
            some, front = front[:256], front[256:]
            near = (np.bitwise_count(some.view(np.uint64)[:, None] ^ left.view(np.uint64)) <= distance).any(0)
            links += [(int(first), int(x)) for x in left[near]]
            front, left = np.concatenate([front, left[near]]), left[~near]
    return links


def _variant_links(batches: Iterator[pa.RecordBatch], distance: int, crowd: int | None) -> Iterator[pa.RecordBatch]:
    """Links (low, high) within each variant; the rows come sorted by variant.

    Fingerprints of a variant with over ``crowd`` of them come back as they are, with their ``variant``.
    """
    def rows(low: np.ndarray, high: np.ndarray, variant: int | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array([variant] * len(low), pa.int64())], ["low", "high", "variant"])

    def links(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        two = starts[sizes == 2]
        a, b = values[two], values[two + 1]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
        found = [np.stack([np.minimum(a, b), np.maximum(a, b)], 1)[near]]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            own = values[start:start + size]
            if crowd and size > crowd:
                yield rows(own, own, int(keys[start]))
            else:
                found.append(np.array(_connect(own, distance), np.int64).reshape(-1, 2))
        both = np.unique(np.concatenate(found), axis=0)
        yield rows(both[:, 0], both[:, 1])

    keys, values, crowded = [], [], None  # of a variant that may go on in the next batch
    for batch in batches:
        key, value = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        if crowded is not None:  # its other fingerprints pass through without being held
            more = int(np.searchsorted(key, crowded, "right"))
            yield rows(value[:more], value[:more], crowded)
            key, value = key[more:], value[more:]
        if not len(key):
            continue
        crowded = None
        done = int(np.searchsorted(key, key[-1]))
        if done or (keys and keys[0][0] != key[0]):
            yield from links(np.concatenate([*keys, key[:done]]), np.concatenate([*values, value[:done]]))
            keys, values = [], []
        keys.append(key[done:])
        values.append(value[done:])
        if crowd and sum(map(len, keys)) > crowd:
            crowded = int(key[-1])
            yield from links(np.concatenate(keys), np.concatenate(values))
            keys, values = [], []
    if keys:
        yield from links(np.concatenate(keys), np.concatenate(values))


def _width(bits: int, distance: int) -> int:
    """Bits of a segment if ``bits`` are cut so that one segment of two near fingerprints differs by one bit at most."""
    return -(-bits // (distance // 2 + 1))


def _split(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Variants of the bits outside the segment that a crowded variant (variant, fingerprint) shares."""
    width = _width(64, distance)
    for batch in batches:
        variant, prints = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        for segment in np.unique(variant & 63).tolist():
            own = variant & 63 == segment
            value, low, high = prints[own].view(np.uint64), segment * width, min(64, segment * width + width)
            upper = value >> np.uint64(high) if high < 64 else np.zeros_like(value)
            rest = upper << np.uint64(low) | value & np.uint64((1 << low) - 1)
            part = _width(64 - high + low, distance)
            for bit in range(64 - high + low):
                kept = rest >> np.uint64(bit // part * part) & np.uint64((1 << part) - 1 & ~(1 << bit % part))
                key = tx.mix(tx.mix(kept + variant[own].view(np.uint64)) + np.uint64(bit))
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(prints[own])], ["variant", "fingerprint"])


def links(nodes: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Pairs (low, high) of distinct fingerprints that connect all those within ``distance`` bits."""
    width = _width(64, distance)
    bit = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    number = (F.col("bit") / width).cast("int")
    part = F.expr(f"shiftrightunsigned(fingerprint, cast(bit / {width} as int) * {width})")
    if width < 64:
        part = part.bitwiseAND((1 << width) - 1)
    deleted = F.expr(f"shiftleft(1L, bit % {width})")
    # The lowest bits name the segment.
    variant = F.xxhash64(F.col("bit"), part.bitwiseAND(F.bitwise_not(deleted))).bitwiseAND(-64).bitwiseOR(number)
    variants = nodes.select("fingerprint", bit).select(variant.alias("variant"), "fingerprint")

    def compare(rows: DataFrame, crowd: int | None) -> DataFrame:
        return rows.repartition("variant").sortWithinPartitions("variant").mapInArrow(
            lambda batches: _variant_links(batches, distance, crowd), "low bigint, high bigint, variant bigint")

    found = tx.stored(compare(variants, crowd))
    crowded = found.where("variant is not null").select("variant", F.col("low").alias("fingerprint"))
    again = crowded.mapInArrow(lambda batches: _split(batches, distance), "variant bigint, fingerprint bigint")
    return found.where("variant is null").unionByName(compare(again, None)).select("low", "high").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of the graph of ``pairs`` (low, high): ``node`` and the lowest node it reaches, ``root``.

    Alternates two steps until nothing changes: every node links its higher
    neighbours to its lowest one, then itself and its lower neighbours to the
    lowest. No step lists more links than there were.
    """
    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()

    def step(from_: DataFrame, lower: bool) -> DataFrame:
        near = from_.select(F.col("high").alias("node"), F.col("low").alias("other"))
        if not lower:
            near = near.unionByName(from_.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        met = near.join(least, "node")
        if lower:
            out = met.select(F.col("least").alias("low"), F.col("other").alias("high")).unionByName(
                least.select(F.col("least").alias("low"), F.col("node").alias("high")))
        else:
            out = met.where("other > node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        return out.where("low < high").distinct()

    pairs = tx.stored(pairs)
    before = state(pairs)
    while before[0]:
        pairs = tx.stored(step(tx.stored(step(pairs, False)), True))
        now = state(pairs)
        if now == before:
            break
        before = now
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``distance`` bits at most.

    Returns a row for each row of ``docs``: doc_id, text_key, fingerprint, root
    (a fingerprint that names the group) and component_id (the group's lowest
    id). Equal texts always share a group, also those without words. A null id
    counts for ``component_id`` only if its group has no other.
    """
    prints = tx.stored(fingerprints(docs, shingle))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(nodes.select("fingerprint"), distance))
    labelled = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    labelled = tx.stored(labelled)
    lowest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = tx.stored(labelled.join(lowest, "root").select("fingerprint", "root", "component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def keep_one(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of near duplicates, the one with the lowest id; its columns are unchanged.

    Of rows that repeat both id and text one stays.
    """
    stay = near_duplicates(docs, shingle, distance).groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("stay")).select("stay.*")
    rows = docs.select(F.struct(*docs.columns).alias("row"), docs["doc_id"].alias("own_id"), F.xxhash64(docs["text"]).alias("own_key"))
    kept = rows.join(stay, rows["own_id"].eqNullSafe(stay["doc_id"]) & (rows["own_key"] == stay["text_key"]), "left_semi")
    first = F.row_number().over(Window.partitionBy("own_id", "own_key").orderBy("own_key"))
    return kept.withColumn("copy", first).where("copy = 1").select("row.*")
