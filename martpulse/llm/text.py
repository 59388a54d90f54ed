"""Finding and hashing the words of many texts at once.

Tasks receive texts as Arrow batches. The functions here work on the UTF-8
bytes of a run of texts with numpy, so no Python code runs per word. All
delimiters are ASCII, which never occurs inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martpulse.session import materialize

#: Bytes of text handled at once; a longer text is a run of its own.
RUN_BYTES = 1 << 20

_BYTES = np.arange(256)
#: ASCII white space; words are what lies between.
SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: ASCII digits and letters, and every byte of a non-ASCII character.
ALNUM = (_BYTES >= 0x80) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
#: Lower-cases A-Z only.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C17
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def id_fold(doc_id: Column | str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``: a fixed split into folds; a null id counts as ''."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def plain(docs: DataFrame, *columns: str) -> DataFrame:
    """Only the named columns, so that extra ones can't clash with an operator's own."""
    return docs.select(*(docs[c] for c in columns))


def runs(texts: pa.Array, most: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of about ``most`` bytes.

    Yields the first row of the run, its bytes, and the offset of each text in
    them (one more than there are texts). A null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    count = len(texts)
    if not count:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, count + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true flags; a stretch never crosses a text's bounds."""
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = bounds[bounds < len(inside)]
    before[edges] = False
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def _power(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least ``count`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, RUN_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 8 * RUN_BYTES:
            _powers[base] = known
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of ``data``, each a difference of two running sums."""

    def __init__(self, data: np.ndarray, letters: np.ndarray | None = None):
        codes = _CODES if letters is None else _CODES[letters]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes[data] * _power(_BASE, len(data) + 1)[:len(data)], out=self._sums[1:])
        self._back = _power(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def hash_word(word: str) -> int:
    """The hash that ``SpanHash`` gives to a word that stands alone, A-Z lower-cased."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(SpanHash(data, LOWER)(np.array([0]), np.array([len(data)]))[0])


def window_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all ``size`` consecutive values (``len(hashes) - size + 1`` of them)."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mix(total)


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all elements of the slices ``starts[i] : starts[i] + sizes[i]``, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``bounds``; 0 where they are equal."""
    if values.dtype.kind == "f":  # each on its own, so that equal stretches have equal sums
        total, some = np.zeros(len(bounds) - 1), bounds[1:] > bounds[:-1]
        if some.any():
            total[some] = np.add.reduceat(values[:bounds[-1]], bounds[:-1][some])
        return total
    running = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=running[1:])
    return running[bounds[1:]] - running[bounds[:-1]]


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes: the lowest byte of all, then the next, and so on, as the high ones compress well."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(len(values), 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(raw: bytes) -> np.ndarray:
    count = int.from_bytes(raw[:8], "little")
    planes = np.frombuffer(pa.decompress(raw[8:], 8 * count, codec="zstd", asbytes=True) if count else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<u8").reshape(count)


def per_text(
    docs: DataFrame,
    function: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    schema: str,
    keep: Sequence[str],
    text: Column | str = "text",
) -> DataFrame:
    """Apply ``function`` to the texts of each Arrow batch; returns the ``keep`` columns as ``row`` and its results as ``found``.

    Both are structs, so columns of ``docs`` never clash with the results.
    """
    source = docs[text] if isinstance(text, str) else text
    place = list(keep).index(text) if isinstance(text, str) and text in keep else None
    row = F.struct(*(docs[c] for c in keep)).alias("row")
    taken = docs.select(row) if place is not None else docs.select(row, source.cast("string").alias("text"))
    fields = StructType.fromDDL(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(fields)
        for batch in batches:
            rows = batch.column(0)
            found = function(batch.column(1) if place is None else rows.field(place))
            columns = [pa.array(found[f.name], f.type) if isinstance(found[f.name], np.ndarray) else found[f.name].cast(f.type) for f in kinds]
            yield pa.RecordBatch.from_arrays([rows, pa.StructArray.from_arrays(columns, fields=list(kinds))], ["row", "found"])

    return taken.mapInArrow(apply, StructType().add("row", taken.schema["row"].dataType).add("found", fields))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so a lost executor costs no earlier work."""
    return materialize(df)
