"""Token ids of a corpus as ORC files in the order of document ids.

ORC packs each stripe's ids with run-length and bit encoding, keeps minimum,
maximum and a Bloom filter of the document ids for every row group, and lets
tasks read stripes independently. So a reader of a few documents skips almost
everything, and a reader of all of them is as parallel as the files are large.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martpulse.llm import text as tx
from martpulse.llm.spancodes import SpanCodes

#: The id that ends every document.
END = 1
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
    "orc.row.index.stride": "1000", "orc.stripe.size": str(32 << 20), "compression": "zstd",
}

_kind = np.zeros(256, np.uint8)
_kind[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_kind[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) != "'"]] = 2


#: Byte-level tokenizers write printable bytes as themselves and the others, in order, as the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SHOWN = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that drops white space, applied to each distinct piece of text once.

    Words are also cut between Latin-1 letters and ASCII punctuation (but for the
    apostrophe of contractions), where such a tokenizer cuts in any case.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._codes = SpanCodes(self._encode)

    def _encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Single words of Latin-1 letters go straight to the merges, in the form that they get there; others take every step."""
        sizes, ids, order, rest, merges = [], [], [], [], self._model.tokenize
        for k, piece in enumerate(pieces):
            word = piece.decode()
            if word.isalpha() and ((plain := word.isascii()) or max(word) < "\u0100"):
                word = word.lower()
                tokens = merges(word if plain else word.encode().decode("latin-1").translate(_SHOWN))
                sizes.append(len(tokens))
                ids += [t.id for t in tokens]
                order.append(k)
            else:
                rest.append(word)
                order.append(-1 - k)
        for found in self._tokenizer.encode_batch(rest, add_special_tokens=False):
            sizes.append(len(found))
            ids += found.ids
        order = np.array(order, np.int64)
        sizes, place = np.array(sizes, np.int64), np.empty(len(pieces), np.int64)
        place[np.append(order[order >= 0], -1 - order[order < 0])] = np.arange(len(pieces))  # of each piece among the encoded
        return sizes[place], np.array(ids, np.int32)[tx.gather((np.cumsum(sizes) - sizes)[place], sizes[place])]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text with its end id, and all ids."""
        counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for _, data, bounds in tx.runs(texts):
            word = ~tx.SPACE[data]
            kind = _kind[data]
            latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))  # the letters from À to ÿ
            kind[latin] = kind[latin + 1] = 1
            starts, ends = tx.spans(word, bounds)
            cut = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1  # a letter beside punctuation
            cut = cut[~np.isin(cut, bounds)]
            starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
            sizes, own = self._codes(data, starts, ends, tx.SpanHash(data, tx.LOWER)(starts, ends))
            per_text = tx.sums(sizes, np.searchsorted(starts, bounds))
            counts.append(per_text + 1)
            ids.append(np.insert(own, np.cumsum(per_text), END))
        return np.concatenate(counts), np.concatenate(ids)


def write_tokens(docs: DataFrame, definition: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids to ``path`` in ascending order of doc_id.

    ``definition`` is the tokenizer's JSON text. A null text is empty and has
    the end id alone; null ids come first; rows of one id are ordered by text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file

    def encode(batches):
        tokenizer, part, written = WordTokenizer(sent.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            counts, ids = tokenizer(batch.column(1))
            ends = np.cumsum(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(counts), part, np.int32)), pa.array(written + ends - counts), lists],
                ["doc_id", "part", "start", "ids"])
            written += int(ends[-1]) if len(ends) else 0

    tx.plain(docs, "doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, start bigint, ids array<int>",
    ).write.options(**ORC_OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by ``write_tokens``: doc_id, ids, and the part with its count of ids before the document.

    A filter on doc_id skips the stripes and row groups that can't hold it.
    """
    return spark.read.orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Place and checksum of every document in the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    def digest(batches):
        for batch in batches:
            lists = batch.column(3)
            offsets = np.asarray(lists.offsets)
            raw = memoryview(np.ascontiguousarray(np.asarray(lists.values), "<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    rows = read_tokens(spark, path).select("doc_id", "part", "start", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(digest, f"doc_id {kind}, part int, start bigint, n_tokens bigint, ids_crc32 bigint")
    sizes = rows.groupBy("part").agg(F.max(F.col("start") + F.size("ids")).alias("size")).orderBy("part").collect()  # a row for each file
    before, offsets = 0, []
    for row in sizes:
        offsets.append((row["part"], before))
        before += row["size"]
    places = spark.createDataFrame(offsets, "part int, before bigint")
    return found.join(F.broadcast(places), "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
