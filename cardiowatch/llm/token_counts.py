"""Token counts of whole texts by a two-tier lookup of pre-token lengths.

A tokenizer encodes every pre-token (a word with its leading space, a number, a
run of punctuation) on its own, so a text's token count is the sum over its
pre-tokens.  The first tier is a compact table, broadcast once, that holds the
pre-tokens a tokenizer meets most: the entries of its own vocabulary.  Whatever
it lacks is encoded once per worker and remembered in a bounded cache.  Texts
never leave their task: there is no shuffle of texts or pre-tokens.
"""

from __future__ import annotations

import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardiowatch.llm.texts import RecentCache, documents, kept_in_worker, read_bytes, text_udf, tokenizer_path

#: How byte-level tokenizers split text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries a worker keeps before its cache starts anew.
CACHE_ENTRIES = 300_000
TOKEN_LIMIT = 1024


def vocabulary_lengths(tokenizer_json: str) -> dict[str, int]:
    """Token counts of the vocabulary entries that are text by themselves."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    specials = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    entries = [tokenizer.decoder.decode([t]) for t in tokenizer.get_vocab() if t not in specials]
    split = regex.compile(PRE_TOKEN)
    entries = [e for e in entries if "�" not in e and split.fullmatch(e)]
    return {e: len(x) for e, x in zip(entries, tokenizer.encode_batch(entries, add_special_tokens=False))}


def special_strings(tokenizer_json: str) -> list[str]:
    """The strings that the tokenizer takes out of a text as single tokens.

    Only a byte-level tokenizer without normalizer or prefix space encodes
    pre-tokens independently of their surroundings; others are refused.
    """
    config = json.loads(tokenizer_json)
    pre = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added)
    if config["normalizer"] or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not plain:
        raise ValueError("token counts need a byte-level tokenizer without normalizer or prefix space")
    return [t["content"] for t in added]


class TokenCounter:
    """Token counts of texts; a worker keeps one, so its cache serves every batch."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.frequent = frequent
        self.lengths = RecentCache(self.length, CACHE_ENTRIES)
        self.pieces = regex.compile(PRE_TOKEN).findall
        self.specials = special_strings(tokenizer_json)
        self.special = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) or "(?!)")

    def length(self, piece: str) -> int:
        """For pre-tokens that the worker has not met lately."""
        return self.frequent.get(piece) or len(self.tokenizer.encode(piece, add_special_tokens=False))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if any(s in text for s in self.specials) else [text]
        return len(parts) - 1 + sum(sum(map(self.lengths.__getitem__, self.pieces(part))) for part in parts)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the token count of every whole text as column ``into`` (long).

    Counts equal those of the tokenizers library without begin or end tokens;
    special strings inside a text count as one token.  Null and empty texts
    have 0 tokens.  All rows and other columns stay; a column that is already
    named ``into`` is replaced.
    """
    tokenizer_json = read_bytes(tokenizer_file).decode()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, vocabulary_lengths(tokenizer_json)))

    def convert(texts: list[str | None]) -> pa.Array:
        counter = kept_in_worker(("token counts", hash(shared.value[0])), lambda: TokenCounter(*shared.value))
        return pa.array(map(counter.count, texts), pa.int64())

    return docs.withColumn(into, text_udf(convert, "long")(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one context of 1024 tokens."""
    counted = count_tokens(documents(spark, tables_dir, "doc_id", "text"),
                           tokenizer_file or tokenizer_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
