"""The alignment is compared with encoding whole texts and linking tokens byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cardiowatch.llm import token_alignment as T

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_of_letter():
    """Byte-level tokenizers write printable bytes as themselves and the others as letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def plain(texts):
    """Links found by giving every byte its token of both sides."""
    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=B)
    letters = byte_of_letter()
    rows = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes.fromhex(p[3:5]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        owner_a = [n for n, x in enumerate(bytes_a) for _ in x]
        owner_b = [n for n, x in enumerate(bytes_b) for _ in x]
        links = [(ids_a[i], ids_b[j]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
        groups, start = [], 0
        for at in range(len(owner_a)):
            if at + 1 == len(owner_a) or owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1]:
                sides = [[ids[n] for n in dict.fromkeys(owner[start:at + 1])] for ids, owner in ((ids_a, owner_a), (ids_b, owner_b))]
                groups.append("|".join(",".join(map(str, s)) for s in sides))
                start = at + 1
        rows.append((ids_a, ids_b, groups, links))
    counts = Counter(p for r in rows for p in set(r[3]))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(len(r[0]), len(r[1]), len(r[2]), len(r[3]), sum(counts[p] == best[p[0]] for p in r[3]), sum(counts[p] for p in r[3]),
             hashlib.sha256(";".join(r[2]).encode()).hexdigest() if r[3] else "") for r in rows]


ODD = [None, "", " ", "  ", "a", " a", "a ", " a  b \n c", "tab\tand  two", "\n", "x \n", "été aaaa aaaaaaa", "日本語のテキスト", "▁ mark", "a▁b",
       "<|endoftext|> <s> </s> <unk>", "\x00 null \x1c y", "don't  we'll I'm", "12345678 3.1415", "a\xa0b   c", "🙂🙂 👩‍👩‍👧",
       "word" * 100, "no-space" * 5000, "many words here " * 5000, "́a ́", "é é", "...!!! ???\r\n\r\n- x"]


@pytest.fixture(scope="module")
def texts(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    return [*ODD, "a", *(r.text for r in docs.select("text").collect())]


def test_equals_whole_texts_linked_byte_by_byte(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("row", T.F.lit("clashing"))
    got = {r[0]: tuple(r[i] for i in (1, 2, 3, 4, 5, 6, 7)) for r in T.align_tokens(df.repartition(5), RANKS, B).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_repeated_and_null_ids_stay_rows(spark):
    df = spark.createDataFrame([("x", "one two"), ("x", "one two"), (None, "two"), (None, None)], "doc_id string, text string")
    rows = T.align_tokens(df, RANKS, B).collect()
    assert sorted((r.doc_id or "", r.n_a, r.count_sum) for r in rows) == [("", 0, 0), ("", 1, 3), ("x", 2, 5), ("x", 2, 5)]


def test_empty_table(spark):
    assert T.align_tokens(spark.createDataFrame([], "doc_id long, text string"), RANKS, B).count() == 0
