"""Deduplication of lines that returns bitmaps instead of text.

Line hashes are range-partitioned together with their document, so a line that a
third of all documents carry is spread over many tasks, and sorted by hash,
document and position.  One pass over the sorted rows finds where each line
occurs first and in how many documents.  What a document loses comes back as one
small compressed bitmap, which is applied where the text is.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch.llm.texts import documents, text_udf
from cardiowatch.session import materialize

#: ASCII white space, which is ignored at both ends of a line.
BLANKS = " \t\n\x0b\f\r"
MIN_DOCUMENTS = 10
RUN_SCHEMA = "h long, g int, documents long, doc long, text_hash long, position int"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def line_keys(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """One row per line that may repeat: its hash (96 bits in ``h`` and ``g``), document and position."""
    def key(line: Column) -> Column:
        clean = F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
        return F.when(F.length(clean) >= min_chars, F.struct(F.xxhash64(clean).alias("h"), F.hash(clean).alias("g")))

    return (docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("doc"),
                        F.xxhash64(text).alias("text_hash"),
                        F.posexplode_outer(F.transform(_lines(text), key)).alias("position", "key"))
            .where("key is not null").select("key.h", "key.g", "doc", "text_hash", "position"))


def stream_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count documents per run of equal lines in sorted rows, with the first occurrence.

    Lines met in one document only are left out, unless the run touches an end
    of its batch and may go on in another; sums over the output are exact.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy() for c in batch.columns]
        h, g, doc, text_hash, _ = columns
        changed = lambda *x: np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in x])])
        starts = np.flatnonzero(changed(h, g))
        new_document = changed(h, g, doc, text_hash)
        new_document[0] = last != (h[0], g[0], doc[0], text_hash[0])
        last = (h[-1], g[-1], doc[-1], text_hash[-1])
        counts = np.add.reduceat(new_document, starts, dtype=np.int64)
        keep = counts > 1
        keep[[0, -1]] = True
        at = starts[keep]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (h[at], g[at], counts[keep], *(c[at] for c in columns[2:]))],
            names=["h", "g", "documents", "doc", "text_hash", "position"])


def _bitmaps(rows: list[list[int]]) -> pa.Array:
    out = []
    for dropped in rows:
        keep = np.ones(-(-(max(dropped) + 1) // 8) * 8, bool)
        keep[dropped] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


def _apply(rows: list[dict | None]) -> pa.Array:
    out = []
    for row in rows:
        if row["keep"] is None:
            out.append(None)
            continue
        lines = (row["text"] or "").split("\n")
        keep = np.ones(len(lines), np.uint8)
        bits = np.unpackbits(np.frombuffer(zlib.decompress(row["keep"]), np.uint8))[:len(lines)]
        keep[:len(bits)] = bits
        out.append({"text": "\n".join(x for x, k in zip(lines, keep.tolist()) if k), "dropped": int(len(lines) - keep.sum()),
                    "any": bool(keep.any())})
    return pa.array(out, pa.struct([("text", pa.string()), ("dropped", pa.int64()), ("any", pa.bool_())]))


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 1,
                 min_documents: int = MIN_DOCUMENTS, keep_first: bool = True) -> DataFrame:
    """Bitmaps of the lines that stay, for every document that loses some.

    A line is dropped if its text, without blanks at the ends and with A-Z in
    lower case, has at least ``min_chars`` characters and occurs in at least
    ``min_documents`` documents.  With ``keep_first`` the first occurrence, by
    document id and position, stays.  Returns ``doc`` (the id; the smallest long
    for null), ``text_hash`` and ``keep``: zlib-compressed bits, first line
    first, 1 for a line that stays; lines beyond the last bit stay.  Rows equal in id and text count as one
    document and lose the same lines.
    """
    keys = materialize(line_keys(docs, doc_id, text, min_chars), "line-keys")  # read three times
    order = ["h", "g", "doc", "text_hash"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(parts, *order).sortWithinPartitions(*order, "position")
    repeated = (ranged.mapInArrow(stream_runs, RUN_SCHEMA).groupBy("h", "g")
                .agg(F.sum("documents").alias("documents"), F.min(F.struct("doc", "text_hash", "position")).alias("first"))
                .where(F.col("documents") >= min_documents).select("h", "g", "first"))
    dropped = keys.join(materialize(repeated, "repeated-lines"), ["h", "g"])
    if keep_first:
        dropped = dropped.where(F.struct("doc", "text_hash", "position") != F.col("first"))
    dropped = dropped.groupBy("doc", "text_hash").agg(F.collect_set("position").alias("dropped"))
    return dropped.select("doc", "text_hash", text_udf(_bitmaps, "binary")(F.col("dropped")).alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text",
               counts: str = "lines") -> DataFrame:
    """Cut the dropped lines from the texts; add a struct ``counts`` of ``n_lines``, ``n_dropped`` and ``any_left``.

    The other lines stay as they are, joined by line breaks.  Null counts as one
    empty line and stays null unless lines were dropped from it.
    """
    own = ["_doc", "_text_hash", "_keep"]
    keyed = (docs.withColumn("_doc", F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)))
             .withColumn("_text_hash", F.xxhash64(text)).join(bitmaps.toDF(*own), own[:2], "left"))
    cut = text_udf(_apply, "text string, dropped long, any boolean")(
        F.struct(F.when(F.col("_keep").isNotNull(), F.col(text)).alias("text"), F.col("_keep").alias("keep")))
    return (keyed.withColumn("_cut", cut)
            .withColumn(counts, F.struct(F.size(_lines(text)).cast("long").alias("n_lines"),
                                         F.coalesce("_cut.dropped", F.lit(0).cast("long")).alias("n_dropped"),
                                         F.coalesce("_cut.any", F.lit(True)).alias("any_left")))
            .withColumn(text, F.when(F.col("_cut").isNotNull(), F.col("_cut.text")).otherwise(F.col(text)))
            .drop(*own, "_cut"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that ten or more documents share and return digests of what stays."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    kept = keep_lines(docs, keep_bitmaps(docs, keep_first=False))
    return kept.select("doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
