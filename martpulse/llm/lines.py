"""Removing lines that many documents share, in DataFrame functions alone.

Lines go by their key: the line without white space at both ends, A-Z
lower-cased. The keys' hashes are cut into ranges of even size, sorted by
document within a hash, so that the first document met is the one that keeps
its lines; a line that very many documents share spreads over several ranges.
What comes back is a bitmap of each document's lines, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martpulse.llm import text as tx
from martpulse.llm.simhash import ascii_lower

#: A key shorter than this many characters is never dropped.
SHORTEST = 20
#: Documents that must hold a key before it is dropped from all but one of them.
DOCUMENTS = 3
_SPACE = " \t\n\x0b\x0c\r"


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def _repeats(docs: DataFrame, shortest: int, documents: int) -> DataFrame:
    """``doc_id, text_key, line`` of each line to drop."""
    lines = tx.plain(docs, "doc_id", "text").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(split_lines(F.col("text"))).alias("line", "words"))
    keyed = lines.select("doc_id", "text_key", "line", F.btrim("words", F.lit(_SPACE)).alias("key")).where(F.char_length("key") >= shortest)
    hashed = keyed.select(F.xxhash64(ascii_lower(F.col("key"))).alias("key"), "doc_id", "text_key", "line")
    # Rows of one key and document share a range, so they are gathered where they lie.
    held = hashed.repartitionByRange("key", F.desc("doc_id")).groupBy("key", "doc_id").agg(F.collect_set(F.struct("text_key", "line")).alias("places"))
    ranges = tx.stored(held.withColumn("range", F.spark_partition_id()))
    # Keys that end one range and begin the next are counted over all ranges: one key for each border at most.
    edges = ranges.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    border = edges.select("last", F.lead("first").over(Window.orderBy("range")).alias("next")).where("last = next").select(F.col("last").alias("key")).distinct()
    spread = ranges.join(F.broadcast(border), "key").groupBy("key").agg(F.count(F.lit(1)).alias("all"), F.max("doc_id").alias("top"))
    own = Window.partitionBy("range", "key")
    counted = ranges.repartition("range").select(
        "key", "doc_id", "places", F.count(F.lit(1)).over(own).alias("here"), F.max("doc_id").over(own).alias("first"))
    judged = counted.join(F.broadcast(spread), "key", "left").where(
        (F.coalesce("all", "here") >= documents) & ~F.col("doc_id").eqNullSafe(F.coalesce("top", "first")))
    return judged.select("doc_id", F.explode("places").alias("place")).select("doc_id", "place.*")


def repeated_lines(docs: DataFrame, shortest: int = SHORTEST, documents: int = DOCUMENTS) -> DataFrame:
    """Bitmaps of the lines to keep: ``doc_id, text_key, dropped, keep``, for documents that lose some line.

    A key of at least ``shortest`` characters that ``documents`` different ids
    hold loses its lines in all of them but the largest. ``keep`` lists the
    64-line words that lack a line, as ``word`` and ``bits`` (a set bit keeps
    its line); lines of words not listed stay. ``text_key`` is the text's
    hash and tells rows of one id apart. Rows that repeat id and text have one
    bitmap; a null id is less than any other.
    """
    lines = _repeats(docs, shortest, documents).repartition("doc_id", "text_key")
    words = lines.groupBy("doc_id", "text_key", F.shiftright("line", 6).alias("word")).agg(
        F.count(F.lit(1)).alias("lines"), F.bit_or(F.expr("shiftleft(1L, line & 63)")).alias("gone"))
    return words.groupBy("doc_id", "text_key").agg(
        F.sum("lines").alias("dropped"),
        F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("gone").alias("bits")))).alias("keep"))


def drop_repeated_lines(docs: DataFrame, shortest: int = SHORTEST, documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, as ``row`` (all columns, ``text`` shortened), ``lines`` and ``dropped``.

    ``lines`` counts them before dropping. A null text stays null.
    """
    found = repeated_lines(docs, shortest, documents)
    # One number for each word up to the last one listed; those between lack no line.
    before = lambda k: F.when(k > 0, F.get("keep", k - 1)["word"]).otherwise(-1)
    dense = F.flatten(F.transform("keep", lambda w, k: F.concat(
        F.array_repeat(F.lit(-1).cast("bigint"), w["word"] - before(k) - 1), F.array(w["bits"]))))
    marks = found.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "dropped", dense.alias("bits"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(docs["text"]).alias("key"))
    met = rows.join(marks, F.col("row.doc_id").eqNullSafe(F.col("own_id")) & (F.col("key") == F.col("own_key")), "left")
    stays = lambda line, k: F.coalesce(F.getbit(F.get("bits", F.shiftright(k, 6)), k.bitwiseAND(63)), F.lit(1)) == 1
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(F.filter(split_lines(F.col("row.text")), stays), "\n"))
    return met.select(
        F.struct(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)).alias("row"),
        F.size(split_lines(F.col("row.text"))).cast("bigint").alias("lines"), F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"))
