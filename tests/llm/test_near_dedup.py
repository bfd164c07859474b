"""Near-duplicate classes are compared with classes from all pairwise similarities."""

from __future__ import annotations

import random
import tracemalloc
import uuid

import pyarrow as pa

from cardiowatch.llm.near_dedup import (
    WeightedSets,
    can_be_similar,
    candidate_links,
    near_duplicate_classes,
    near_duplicate_documents,
    profile,
    word_rarity,
)


def plain_classes(docs, rarity):
    """Connected classes over every pair of texts that reaches the similarity."""
    sets = WeightedSets(rarity)
    texts = [(d, t, sets.shingles(t)) for d, t in docs]
    label = list(range(len(docs)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, (_, a, x) in enumerate(texts):
        for j, (_, b, y) in enumerate(texts[:i]):
            if a == b or len(x[0]) and len(y[0]) and sets.similarity(x, y) >= 0.8:
                label[root(i)] = root(j)
    members = {}
    for i, (d, _) in enumerate(docs):
        members.setdefault(root(i), set()).add(d)
    return sorted(map(sorted, members.values()))


def test_matches_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    base = [[word() for _ in range(rng.randint(60, 200))] for _ in range(12)]
    docs = []
    for i in range(120):  # a third of all texts are edits of the first one
        w = list(base[0] if i % 3 == 0 else rng.choice(base))
        for _ in range(rng.randint(0, 5)):
            w[rng.randrange(len(w))] = word()
        docs.append((i, " ".join(w)))
    docs += [(200, None), (201, None), (202, ""), (203, "?"), (204, "one"), (205, "One!"), (206, " ".join(base[0] * 300))]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as class_id", "1 as node", "2 as bucket")
    rows = near_duplicate_classes(df).collect()
    classes = {}
    for r in rows:
        classes.setdefault(r.class_id, []).append(r.doc_id)
    assert sorted(map(sorted, classes.values())) == plain_classes(docs, word_rarity(df, "text"))
    assert sorted(r.doc_id for r in rows if r.first_copy) == sorted(classes) == sorted(min(c) for c in classes.values())


def test_links_through_others_than_the_leader(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=5))

    def edited(words, times):
        words = list(words)
        for at in rng.sample(range(len(words)), times):
            words[at] = word()
        return words

    base = [word() for _ in range(300)]
    texts = [edited(base, 1) for _ in range(150)]
    for _ in range(60):  # the second of each pair is like the first, and mostly unlike all others
        texts.append(edited(base, 3))
        texts.append(edited(texts[-1], 5))
    docs = [(i, " ".join(w)) for i, w in enumerate(texts)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    classes = {}
    for r in near_duplicate_classes(df).collect():
        classes.setdefault(r.class_id, []).append(r.doc_id)
    assert sorted(map(sorted, classes.values())) == plain_classes(docs, word_rarity(df, "text"))


def test_no_link_inside_a_bucket_is_lost(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    group = [word() for _ in range(100)]
    texts = [" ".join([*group, str(i)]) for i in range(60)]
    for _ in range(20):  # pairs that are only like each other and share just this bucket
        other = [word() for _ in range(100)]
        texts += [" ".join([*other, "one"]), " ".join([*other, "two"])]
    sets = WeightedSets({})
    rows = [(1, bytes([i]), sets.draws(t)[1], profile(*sets.shingles(t)), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "bucket long, node binary, sketch array<long>, profile binary, text string")
    links = candidate_links(df.drop("text"), lambda pairs: df.select("node", "text"), spark.sparkContext.broadcast((uuid.uuid4().hex, {})))
    found = {frozenset((r.node[0], r.leader[0])) for r in links.collect()}
    assert all(frozenset((i, i + 1)) in found for i in range(60, 100, 2))
    assert {i for link in found for i in link} == set(range(100))


def test_few_texts_of_a_bucket_are_compared_pair_by_pair(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    base = [word() for _ in range(200)]
    texts = []
    for _ in range(120):  # any two share some 60 % of their shingles
        words = list(base)
        for part in range(6):
            words[part * 33 + rng.randrange(5, 28)] = word()
        texts.append(" ".join(words))
    texts.append(texts[50] + " end")
    other = " ".join(word() for _ in range(100))
    texts += [f"{other} {i}" for i in range(30)]  # alike, in a bucket of their own
    sets = WeightedSets({})
    rows = [(int(i > 120), bytes([i]), sets.draws(t)[1], profile(*sets.shingles(t)), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "bucket long, node binary, sketch array<long>, profile binary, text string")
    compared = []

    def texts_of(pairs):
        compared.append(pairs.where("node != leader").count())
        return df.select("node", "text")

    links = candidate_links(df.drop("text"), texts_of, spark.sparkContext.broadcast((uuid.uuid4().hex, {})))
    found = {frozenset((r.node[0], r.leader[0])) for r in links.collect()}
    assert {link for link in found if min(link) <= 120} == {frozenset((50, 120))}
    assert {i for link in found for i in link} == {50, *range(120, 151)}
    assert sum(compared) < 2 * len(texts)


def test_profiles_rule_out_no_similar_texts():
    rng = random.Random(2)
    sets = WeightedSets({"w1": 1.0})
    ruled_out = 0
    for n in [5, 50, 300, 3000] * 50:
        a = [f"w{rng.randrange(400)}" for _ in range(n)]
        b = [w if rng.random() > 0.06 * rng.random() else "new" for w in a]
        x, y = sets.shingles(" ".join(a)), sets.shingles(" ".join(b))
        possible = can_be_similar(pa.array([profile(*x)]), pa.array([profile(*y)]))[0].as_py()
        assert possible or sets.similarity(x, y) < 0.8
        ruled_out += not possible
    assert ruled_out
    endless = profile(*sets.shingles("w1 " * 100_000))
    assert can_be_similar(pa.array([endless]), pa.array([endless]))[0].as_py()


def test_draws_agree_as_often_as_texts_are_similar():
    rng = random.Random(1)
    sets = WeightedSets({"w1": 1.0})
    agree, drawn, likeness = [], [], []
    for _ in range(60):
        a = [f"w{rng.randrange(400)}" for _ in range(200)]
        b = a[:150] + [f"w{rng.randrange(400)}" for _ in range(15)] + a[165:]
        (x, p), (y, q) = sets.draws(" ".join(a)), sets.draws(" ".join(b))
        agree.append(sum(map(int.__eq__, x, y)) / len(x))
        drawn.append(1 - sum(((a ^ b) & (1 << 64) - 1).bit_count() for a, b in zip(p, q)) / 4 / 100)
        likeness.append(sets.similarity(sets.shingles(" ".join(a)), sets.shingles(" ".join(b))))
    assert abs(sum(agree) - sum(s ** 5 for s in likeness)) / 60 < 0.03
    assert abs(sum(drawn) - sum(likeness)) / 60 < 0.03


def test_memory_does_not_grow_with_different_words():
    sets = WeightedSets({"w1": 1.0})
    assert sets.shingles("W1 w1 w1 w1 w1 w1")[1].tolist() == [2.0]
    tracemalloc.start()
    for i in range(100):
        sets.shingles(" ".join(f"w{i}x{j}" for j in range(300)))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 1_000_000


def test_odd_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = near_duplicate_documents(spark, odd_dir).collect()
    assert len(rows) == docs.count()
    assert near_duplicate_classes(docs.limit(0)).count() == 0
