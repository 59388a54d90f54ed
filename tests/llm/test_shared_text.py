"""Collocations, differences between sources and repeated lines against plain counting, on texts made up for these tests."""

import collections
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from martpulse.llm import collocations, divergence, lines
from martpulse.llm import text as tx
from martpulse.llm.trie import Trie

SCHEMA = "doc_id bigint, text string, lang string, source string, row string, key int, words int, term int"
LINES = ["All rights reserved by the river.", "  all RIGHTS reserved by the river.\t", "É" * 20, "short line", "", "x" * 19, "Été comme hiver, la même phrase", "-" * 40]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = "the of river New York city été  , . \t stone a b c d \x0b light über old-time".split(" ")
    prose = lambda: " ".join(rng.choice(words) for _ in range(rng.randrange(1, 60)))
    texts = [None, "", " \n ", "new  york\tcity " * 3000, *("\n".join(rng.choice([rng.choice(LINES), prose()]) for _ in range(rng.randrange(1, 90))) for _ in range(80))]
    found = [(k, t, rng.choice(["en", "en", "de", None]), rng.choice(["a", "a", "b", "ü", None]), "r", 1, 2, 3) for k, t in enumerate(texts)]
    return [*found, (None, *found[9][1:]), found[7], found[7], (11, *found[12][1:]), (12, None, "xx", "lone", "r", 1, 2, 3)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.mark.parametrize("trie_phrases", [collocations.TRIE_PHRASES, 30])
def test_collocations_equal_plain_counting(docs, rows, trie_phrases):
    """With a trie for each partition, and with many."""
    counts, total, ranked = collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    often = {p: n for p, n in counts.items() if len(p) > 2 and n >= 10}
    inner = {(p[0], *q) for p, n in often.items() if len(p) == 4 for q in (p[1:3], p[2:]) if 100 * n >= 50 * counts[p[0], *q]}
    for (lang, *words), a in often.items():
        if (lang, *words) not in inner:
            score, cut = min((10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), counts[lang, *words[:cut]], counts[lang, *words[cut:]]))
    expected = {(lang, k + 1, p.decode(), -a, l, r, total[lang], -s) for lang, own in ranked.items() for k, (s, a, p, l, r) in enumerate(sorted(own)[:25])}
    assert len(expected) > 50
    assert {tuple(r) for r in collocations.collocations(docs, top=25, trie_phrases=trie_phrases).collect()} == expected


def test_more_phrases_read_the_texts_no_more_often(spark, docs):
    reads = []
    for trie_phrases in (collocations.TRIE_PHRASES, 5):
        read = spark.sparkContext.accumulator(0)

        def noted(text, read=read):
            read.add(1)
            return text

        collocations.phrase_counts(docs.withColumn("text", F.udf(noted)("text")), trie_phrases=trie_phrases)
        reads.append(read.value)
    assert reads[0] == reads[1] > 0


def test_counting_hashes_takes_little_more_memory_than_the_distinct_ones():
    rng, seen = np.random.default_rng(3), np.zeros(1 << 20, np.int64)

    def found():
        for _ in range(40):
            keys = rng.integers(0, len(seen), 1 << 17, dtype=np.uint64)
            np.add.at(seen, keys, 1)
            yield keys << np.uint64(20), (keys & np.uint64(4095)).astype(np.uint64)

    total = np.zeros_like(seen)
    tracemalloc.start()
    for batch in collocations._counted(found(), 7):
        for keys, counts, parts in zip(*(map(tx.unpack, batch[name].to_pylist()) for name in ("keys", "counts", "parts")), strict=True):
            keys = np.cumsum(keys) >> 20
            total[keys] += counts.astype(np.int64)
            assert (parts == keys & 4095).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (total == seen).all()
    assert peak < 100 << 20


def test_trie_counts_sequences_of_any_branching():
    """A root with very many followers, others with one."""
    rng = np.random.default_rng(2)
    words = rng.integers(1, 1 << 63, 3000, dtype=np.uint64)
    rows = {(1, int(words[0]), int(w), 0) for w in words} | {(int(a), int(b), int(c), int(d)) for a, (b, c, d) in zip(rng.integers(1, 3, 5000), rng.choice(words, (5000, 3)), strict=True)}
    table = np.array(sorted(rows), np.uint64)
    trie = Trie(table[:, 0], table[:, 1:], np.arange(len(table)))
    for k in range(0, len(table), 7):
        own = table[k, 1:][table[k, 1:] != 0]
        met = trie.sequences(np.repeat(table[k, :1], len(own)), own, np.zeros(len(own), int), 3)
        assert k in met
        parts = {(int(table[k, 0]), *map(int, own[a:b])) for a in range(len(own)) for b in range(a + 1, len(own) + 1)}
        assert len(met) == sum((*p, *[0] * (4 - len(p))) in rows for p in parts)


def test_divergence_equals_plain_counting(docs, rows):
    counts, held, groups = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        groups[lang or ""].add(source or "")
        counts.update((lang or "", source or "", w) for w in words)
        held.update((lang or "", w) for w in set(words))
    expected = []
    for lang, sources in groups.items():
        terms = [w for (l, w), n in held.items() if l == lang and n >= 12]
        share = lambda own: {w: 1 + 10**9 * (sum(counts[lang, s, w] for s in own) + 5) // (sum(counts[lang, s, v] for s in own for v in terms) + 5 * len(terms)) for w in terms}
        every = share(sources)
        for source in sources:
            own = share([source])
            pairs = [(-sum(abs(own[w] - other[w]) for w in terms), s.encode()) for s in sources - {source} for other in [share([s])]]
            more = [(every[w] - own[w], w.encode()) for w in terms if counts[lang, source, w] and own[w] > every[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:3])):
                expected += [(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(found)]
    assert sorted(map(tuple, divergence.source_divergence(docs, least=12, top=3).collect())) == sorted(expected)


def test_shares_stay_exact_for_huge_counts():
    counts, below = [0, 10**12, 3 * 10**15 + 1], 7 * 10**15 + 3
    found = divergence._shares(np.array(counts), np.array([below] * 3))
    assert found.tolist() == [1 + 10**9 * (c + 5) // below for c in counts]


def test_repeated_lines_equal_plain_rules(docs, rows):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    order = lambda doc: -1 if doc is None else doc
    held = collections.defaultdict(set)
    for doc, text, *_ in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(order(doc))
    expected = []
    for doc, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < 20 or len(held[key(x)]) < 3 or order(doc) == max(held[key(x)])]
        expected.append((order(doc), None if text is None else "\n".join(kept), len(own), len(own) - len(kept)))
    found = lines.drop_repeated_lines(docs)
    assert found.selectExpr("row.*").columns == docs.columns
    result = [(order(r["row"]["doc_id"]), r["row"]["text"], r["lines"], r["dropped"]) for r in found.collect()]
    assert sorted(map(repr, result)) == sorted(map(repr, expected))
    assert sum(r[3] for r in expected) > 200


def test_a_line_of_all_documents_spreads_over_ranges(spark):
    """Made-up text: one line in every document and one of its own."""
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the same licence line everywhere\nand line number "), "id").alias("text"))
    found = lines.drop_repeated_lines(docs)
    assert found.where("dropped = 1").count() == 1999
    assert found.where("dropped = 0").select("row.doc_id").collect() == [(1999,)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert collocations.collocations(none).count() == 0
    assert divergence.source_divergence(none).count() == 0
    assert lines.drop_repeated_lines(none).count() == 0
    blank = spark.createDataFrame([(1, None, None, None)], "doc_id bigint, text string, lang string, source string")
    assert collocations.collocations(blank).count() == divergence.source_divergence(blank).count() == 0
