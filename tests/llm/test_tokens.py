"""Token counts and ids equal those of the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from cardiowatch.llm.byte_bpe import decode_texts, encode_texts, encoded_documents
from cardiowatch.llm.texts import read_bytes, tokenizer_path
from cardiowatch.llm.token_counts import PRE_TOKEN, count_tokens, document_token_counts

PARTS = ["'s", "'re", "'", "ll", "t", "m", "don't", " ", "  ", "\n", "\t", "\r\n", "A", "é", "ß", "1", "٣", "²", "!", "$$",
         "　", "\x85", "\x1c", "\0", "𝔘", "👍", "中文", "<|endoftext|>", "​", "ing", " the"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    made = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(3000)]
    return made + [None, "", "a" * 50000, " " * 50000, "'" * 2000, "the end " * 30000]


@pytest.fixture(scope="module")
def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as n_tokens", "1 as ids")


def test_counts_equal_library(table, texts):
    path = tokenizer_path("byte_bpe_50k.json")
    want = [len(e) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.n_tokens for r in count_tokens(table, path).orderBy("doc_id").collect()] == want


def test_ids_equal_library_and_decode(table, texts):
    path = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_bytes(path).splitlines())}
    library = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(table, path, offsets="ends")
    rows = decode_texts(encoded, path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        raw = (text or "").encode()
        assert row.token_ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == raw
        assert not raw and row.ends == [] or row.ends[-1] == len(raw)


def test_documents_tables(spark, odd_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    counted = document_token_counts(spark, odd_dir).collect()
    assert {r.doc_id: r.n_bytes for r in counted} == {d: len(t.encode()) for d, t in docs.items()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in counted)
    assert {r.doc_id: r.decoded_sha256 for r in encoded_documents(spark, odd_dir).collect()} == {
        d: hashlib.sha256(t.encode()).hexdigest() for d, t in docs.items()}
