"""Token ids equal those of the tokenizers' own libraries, text by text."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from martpulse.llm import bpe, token_files

FOLDER = os.environ["TOKENIZER_DIR"]

# Made up to hit odd cuts: white space of all kinds, contractions, digits, scripts, long runs, control characters.
TEXTS = [
    None, "", " ", "  ", "\n", "a", "The  the   THE\n\nthe \n the\t\tthe ", " it's they'll 'tis ''s '' 's'S", "x y  z     w  v",
    "naïve Été é ßö 你好，世界 \U0001f600\U0001f600!", "12345 3.14 v2.0 ½ ٤", "a" * 3000, "ab" * 700 + "c", "abcdefghij" * 100,
    "<|endoftext|> <|startoftext|>", "###the!!! (the) [the] the... …the…", "\x1c\x1f a\x0b\x0cb \x85c", "\r\n\r\n  x\r\n", "ΣΣ İstanbul ẞ", "a'b it'S don't#'s #'s",
    " ".join("thereupon" + "tion" * (k % 5) for k in range(500)),
]


def test_byte_bpe_equals_the_library():
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = bpe.ByteBPE(ranks)
    rng = np.random.default_rng(7)
    letters = list("etaoinshrdlu  \n,.'éü 1")
    texts = TEXTS + ["".join(rng.choice(letters, size)) for size in rng.integers(1, 400, 200)] + ["".join(rng.choice(list("etaoin"), 2000))]
    counts, ids = own.encode(pa.array(texts))
    ends = np.cumsum(counts)
    for text, end, count in zip(texts, ends, counts, strict=True):
        found = ids[end - count:end]
        assert found.tolist() == library.encode_ordinary(text or ""), text
        assert own.decode(found).tobytes() == (text or "").encode()


def test_word_tokenizer_equals_the_library():
    definition = open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8").read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    counts, ids = token_files.WordTokenizer(definition)(pa.array(TEXTS))
    ends = np.cumsum(counts)
    for text, end, count in zip(TEXTS, ends, counts, strict=True):
        assert ids[end - count:end].tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1], text


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(len(TEXTS) - k, t, "x") for k, t in enumerate(TEXTS)], "doc_id bigint, text string, start string")


def test_token_files_round_trip(spark, docs, tmp_path):
    definition = open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8").read()
    path = str(tmp_path / "ids")
    token_files.write_tokens(docs, definition, path)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    tokenizer, before = token_files.WordTokenizer(definition), 0
    index = {r["doc_id"]: r for r in token_files.token_index(spark, path).collect()}
    assert len(index) == len(texts)
    for doc_id in sorted(texts):
        _, ids = tokenizer(pa.array([texts[doc_id]], pa.string()))
        row = index[doc_id]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (before, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
        before += len(ids)
    assert [r["doc_id"] for r in token_files.read_tokens(spark, path).where("doc_id = 5").collect()] == [5]


def test_token_files_of_no_documents(spark, docs, tmp_path):
    definition = open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8").read()
    path = str(tmp_path / "none")
    token_files.write_tokens(docs.limit(0), definition, path)
    assert token_files.token_index(spark, path).collect() == []


def test_round_trip_digests(docs):
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in bpe.round_trip(docs, ranks, ["doc_id", "start"]).collect():
        assert row["row"]["start"] == "x"
        assert row["found"]["decoded_sha256"] == hashlib.sha256((texts[row["row"]["doc_id"]] or "").encode()).hexdigest()
    ids = {r["row"]["doc_id"]: r["found"]["ids"] for r in bpe.encode(docs, ranks, ["doc_id"]).collect()}
    assert ids[[k for k, t in texts.items() if t is None][0]] == []


def test_stored_ids_decode_to_their_texts(spark):
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate([*TEXTS, TEXTS[5]])], "doc_id int, text string, ids int")
    encoded = bpe.encode(docs, ranks, ["doc_id"]).select("row.doc_id", "found.ids", "found.exact")
    assert encoded.where("exact").count() == len(TEXTS) + 1
    found = {r["row"]["doc_id"]: r["text"] for r in bpe.decode(encoded, ranks, ["doc_id"]).collect()}
    assert found == {k: t or "" for k, t in enumerate([*TEXTS, TEXTS[5]])}
    assert bpe.decode(encoded.limit(0), ranks, ["doc_id"]).count() == 0
