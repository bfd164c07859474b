"""Identifiers are compared with the plain patterns that define them.  All personal data here is made up for the test."""

from __future__ import annotations

import random
import re

from cardiowatch.llm.sanitisation import direct_identifiers, personal_data, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        folded = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(folded) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def by_pattern(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def test_identifiers_match_patterns():
    rng = random.Random(6)
    parts = ["a", "b_c", "@", "x.y", ".", "-", "+", "1", "25", "255", "256", "007", " ", "(", ")", "4111 1111 1111 1111",
             "4736962573099581", "é", "+1 (017) 555-7713", "10.0.0.1", "joe@mail.example.com", "%", "\n"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert direct_identifiers(text) == by_pattern(text), text
    for text in ("a" * 200000, "1" * 200000, "+" + "1 " * 100000, "a@" * 50000, "1." * 50000):
        direct_identifiers(text)


def test_revealing_words(spark):
    # made-up person and address
    rng = random.Random(3)
    filler = lambda: " ".join(rng.choices(["the", "report", "was", "sent", "today", "again", "soon", "later"], k=12))
    docs = [(i, f"{filler()} ask Quillfeather at q.feather@mail.example.com {filler()} {i}") for i in range(8)]
    docs += [(i, f"{filler()} {i}") for i in range(100, 400)] + [(500, f"Quillfeather {filler()}"), (501, None), (502, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as word", "2 as text_id")
    rows = {r.doc_id: r.personal for r in sanitise(df).collect()}
    assert [s.kind for s in rows[0].spans][:1] == ["email"]
    assert "Quillfeather" not in rows[0].clean and "[email]" in rows[0].clean and "example" not in rows[0].clean
    assert "Quillfeather" not in rows[500].clean and "report" in " ".join(rows[i].clean for i in range(8))
    assert all(rows[i].clean == t and not rows[i].spans for i, t in docs[8:308])
    assert rows[501].clean is None and rows[501].spans == [] and rows[502].clean == ""
    assert sanitise(df.limit(0)).count() == 0


def test_names_beside_one_off_addresses(spark):
    # made-up name and addresses, each address in one text only and far from the name
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choices(["the", "report", "was", "sent", "today", "again", "soon", "later"], k=n))
    docs = [(i, f"Dear Brindlewick {filler(60)} u{i}x@host{i}.example.com") for i in range(4)]
    docs += [(10 + i, f"one text copied often, with Onlyonce at only{i // 50}@once.example.com") for i in range(50)]
    docs += [(100 + i, f"{filler(20)} {i}") for i in range(300)]
    rows = {r.doc_id: r.personal for r in sanitise(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all("Brindlewick" not in rows[i].clean and "report" in rows[i].clean for i in range(4))
    assert all([s.kind for s in rows[10 + i].spans] == ["email"] for i in range(50))  # copies prove no more than one text
    assert not any(rows[100 + i].spans for i in range(300))


def test_words_of_many_texts(spark):
    # made-up name and addresses: 600 different texts with both, and 40 with the name alone
    docs = [(i, f"letter {i} from Marrowby at u{i}x@mail.example.com") for i in range(600)]
    docs += [(1000 + i, f"letter {i} from Marrowby") for i in range(40)] + [(2000 + i, f"letter {i} from town") for i in range(1400)]
    rows = {r.doc_id: r.personal for r in sanitise(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all("Marrowby" not in rows[i].clean and "letter" in rows[i].clean for i in [*range(600), *range(1000, 1040)])
    assert not any(rows[2000 + i].spans for i in range(1400))


def test_documents_table(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = personal_data(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = by_pattern(texts[r.doc_id])
        assert r.spans.startswith(",".join(f"{k}:{a}:{b}" for k, a, b in want))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in want) for kind in PATTERNS]
