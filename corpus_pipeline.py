"""Clean a corpus of documents and encode it for training.

Each stage takes what the one before has kept.  The stages are functions of
``(spark, docs, tables_dir)``; ``run`` writes each result as Parquet and reads it
again, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch.llm.byte_bpe import encode_texts
from cardiowatch.llm.decontamination import contamination, words
from cardiowatch.llm.language_id import UNKNOWN, identify_languages, language_profiles
from cardiowatch.llm.line_dedup import keep_bitmaps, keep_lines
from cardiowatch.llm.near_dedup import near_duplicate_classes
from cardiowatch.llm.texts import documents, tokenizer_path
from cardiowatch.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: A text less like every language than this is no prose in any of them.
LEAST_LIKENESS = 0.1
#: Words in a row that a document shares with a benchmark item only by copying it.
TELLING_WORDS = 10


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those unlike all labelled languages; fill in missing labels.

    If no document has a label there is nothing to compare with, and all with letters stay.
    """
    profiles = language_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    found = identify_languages(docs, profiles, into="_language")
    kept = found.where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= LEAST_LIKENESS))
    return kept.withColumn("lang", F.coalesce("lang", "_language.lang")).select(COLUMNS)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep lines that ten or more documents share only where they occur first; drop documents left without any line."""
    cut = keep_lines(docs, keep_bitmaps(docs), counts="_lines")
    return cut.where("_lines.any_left").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicate_classes(docs).where("first_copy").select(COLUMNS)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words or more of a benchmark item; shorter items are no evidence and do not count."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet").where(F.size(words("text")) >= TELLING_WORDS)
    return contamination(docs, benchmark, into="_found").where("_found.n_hit = 0").select(COLUMNS)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document that is left, ready for training."""
    return encode_texts(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, tables_dir, *COLUMNS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
