"""Information-theoretic sanitisation of personal data.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found by
their form.  Other words can give the same person away: how strongly follows from
the corpus.  If a word mostly occurs in texts that hold an identifier of some kind,
such as a name that goes with one address after another, then reading the word
reveals almost all that the identifier's presence tells.  A word's disclosure is its
pointwise mutual information with that kind of identifier as a share of the kind's own
information; words beyond one threshold are generalised to what kind of word they
are, and beyond a higher one removed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiowatch.llm.texts import documents, sized, text_identity, text_udf
from cardiowatch.session import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
#: Disclosure from which a word is replaced by what kind of word it is, and from which it is taken out.
GENERALISE, REMOVE = 0.9, 0.97


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def direct_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every identifier, by kind and then by place."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def kinds_found(texts: list[str | None]) -> pa.Array:
    """For each text the kinds of identifiers in it, one bit each."""
    return pa.array([sum({1 << KINDS.index(kind) for kind, _, _ in direct_identifiers(t or "")}) for t in texts], pa.int32())


def disclosures(texts: DataFrame) -> DataFrame:
    """How strongly each word of ``texts`` (text_id, text, words) gives an identifier away, as (word, disclosure).

    With p(k) the share of texts that hold an identifier of kind k, and p(k|w) that
    share among texts with word w, the disclosure of w is log(p(k|w) / p(k)) / -log p(k)
    for the kind where it is highest.

    Copies of a text are no further evidence: p(k|w) is no higher than a share of
    different texts, to which one text of average kind is added so that a word seen
    once or twice proves little.

    Words are counted with partial sums, so only one row a word leaves each task.
    Their uses in further copies are then taken off, for which one copy of each
    repeated text is moved.
    """
    marked = texts.withColumn("kinds", text_udf(kinds_found, "int")("text"))
    has = {kind: F.col("kinds").bitwiseAND(1 << i) != 0 for i, kind in enumerate(KINDS)}
    different = materialize(marked.groupBy("text_id", "kinds").agg(F.count("*").alias("copies")), "different-texts")
    seen = different.agg(F.count("*").alias("all"), *[F.count(F.when(has[kind], 1)).alias(kind) for kind in KINDS]).first()
    repeated = (texts.select("text_id", "words").join(sized(different.where("copies > 1")), "text_id").groupBy("text_id", "kinds", "copies")
                .agg(F.first("words").alias("words")))
    uses = marked.select(F.explode("words").alias("word"), "kinds", F.lit(1).alias("n"), F.lit(1).alias("texts")).unionByName(
        repeated.select(F.explode("words").alias("word"), "kinds", F.lit(0).alias("n"), (1 - F.col("copies")).alias("texts")))
    counts = materialize(uses.groupBy("word", "kinds").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "word-counts")
    if counts.isEmpty():
        return counts.select("word", F.lit(0.0).alias("disclosure"))

    scores = []
    sums = {"n": F.sum("n"), "texts": F.sum("texts")}
    for kind in KINDS:
        share = max(seen[kind], 1) / (seen["all"] + 1)
        for count in ("n", "texts"):
            sums[f"{kind}_{count}"] = F.sum(F.when(has[kind], F.col(count)).otherwise(0))
        given = F.least(F.col(f"{kind}_n") / F.col("n"), (F.col(f"{kind}_texts") + share) / (F.col("texts") + 1))
        scores.append((F.log(given) - math.log(share)) / -math.log(share))
    return counts.groupBy("word").agg(*[c.alias(name) for name, c in sums.items()]).select("word", F.greatest(*scores).alias("disclosure"))


def revealing_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """The revealing words of each text, as ``text_id`` and a map from word to disclosure."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}"), F.lit(0)))
    texts = docs.where(F.col(text).isNotNull()).select(text_identity(text).alias("text_id"), F.col(text).alias("text"), words.alias("words"))
    revealing = sized(materialize(disclosures(texts).where(F.col("disclosure") >= GENERALISE), "revealing"))
    uses = texts.select("text_id", F.explode("words").alias("word")).join(revealing, "word")
    return uses.groupBy("text_id").agg(F.map_from_entries(F.collect_set(F.struct("word", "disclosure"))).alias("revealing"))


def sanitise(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Add a struct of ``spans`` and ``clean`` text to every document.

    ``spans`` lists (kind, start, end) in code points, end exclusive: direct
    identifiers by kind and place, then revealing words of kind ``general`` or
    ``reveals`` outside them.  In ``clean`` identifiers become their kind in
    brackets, ``general`` words become [word] or [name] (if capitalised), and
    ``reveals`` words are taken out.  A null text has no spans and stays null.
    All rows and other columns stay; a column already named ``into`` is replaced.
    """
    revealing = sized(materialize(revealing_words(docs, text), "revealing-words")).withColumnRenamed("revealing", "_revealing")
    keyed = docs.withColumn("_text_id", text_identity(text)).join(revealing.withColumnRenamed("text_id", "_text_id"), "_text_id", "left")

    def convert(rows: list[dict]) -> pa.Array:
        return pa.array([sanitised(r["text"], dict(r["words"] or ())) for r in rows], pa.struct([
            ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
            ("clean", pa.string())]))

    found = text_udf(convert, "spans array<struct<kind: string, start: int, end: int>>, clean string")(
        F.struct(F.col(text).alias("text"), F.col("_revealing").alias("words")))
    return keyed.withColumn(into, found).drop("_text_id", "_revealing")


def sanitised(text: str | None, revealing: dict[str, float]) -> dict:
    """The spans and the clean version of one text."""
    spans = direct_identifiers(text or "")
    if revealing:
        covered = sorted((a, b) for _, a, b in spans)
        at, words = 0, []
        for word in WORD.finditer(text):
            while at < len(covered) and covered[at][1] <= word.start():
                at += 1
            if (score := revealing.get(word[0].lower())) and not (at < len(covered) and covered[at][0] < word.end()):
                words.append(("reveals" if score >= REMOVE else "general", *word.span()))
        spans += sorted(words)
    pieces, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            general = "[name]" if text[start].isupper() else "[word]"
            pieces += [text[end:start], {"general": general, "reveals": ""}.get(kind, f"[{kind}]")]
        end = max(end, stop)
    clean = None if text is None else "".join([*pieces, text[end:]])
    return {"spans": [{"kind": k, "start": a, "end": b} for k, a, b in spans], "clean": clean}


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and places of identifiers and of words that reveal them."""
    found = sanitise(documents(spark, tables_dir, "doc_id", "text")).select("doc_id", "personal.spans")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind.isin(*KINDS))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
