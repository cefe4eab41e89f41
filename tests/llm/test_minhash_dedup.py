"""Near duplicates against exact similarities of all pairs, on invented texts."""

import random

import pytest
from pyspark.sql import functions as F

from wattpanel.llm.hot_keys import join_hot
from wattpanel.llm.minhash_dedup import BATCH, _may_reach, find_near_duplicates, least_matches, sign_documents


def shingles(text, size=2):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts: dict, percent: int) -> dict:
    """Least id of each document's component."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in texts}


def test_groups_match_all_pairs(spark):
    rng, texts = random.Random(3), {}
    words = [f"w{i}" for i in range(300)]
    for group in range(30):
        text = rng.choices(words, k=rng.choice([1, 2, 12, 60, 400]))
        for _ in range(rng.choice([1, 3, 12])):
            texts[len(texts)] = " ".join(text)
            for _ in range(len(text) // 40 + (len(text) == 12) * rng.randint(0, 1)):  # copies drift, so groups are chains
                text[rng.randrange(len(text))] = rng.choice(words).upper()
    passage = " ".join(rng.choices(words, k=80))  # shared by texts that are not near copies
    for _ in range(25):
        texts[len(texts)] = passage + " " + " ".join(rng.choices(words, k=40))
    texts |= {1000: None, 1001: "", 1002: " \t"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, row string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_duplicates(docs).collect()}
    assert got == expected(texts, 80)
    assert len({r[1] for r in got.values()}) < len(got)


def test_missing_and_repeated_ids(spark):
    text, other = "one two three four five", "six seven eight"
    docs = spark.createDataFrame([(5, text), (5, text), (None, text), (None, other), (None, other), (None, None)], "doc_id long, text string")
    got = sorted(find_near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in got if r.component_id == 5] == [(5, 4, 5, True), (5, 4, 5, True), (None, 4, 5, False)]
    assert sorted(r.kept for r in got if r.n_shingles == 2) == [False, True]
    assert find_near_duplicates(docs.limit(0)).collect() == []


def test_bounds_keep_similar_pairs():
    least = least_matches(80, 1e-7)
    assert all(0.6 * BATCH * (k + 1) < m < 0.9 * BATCH * (k + 1) for k, m in enumerate(least))
    assert least == pytest.approx(sorted(least))


def test_hot_keys_join_once_with_each_row(spark):
    left = spark.range(5000).select("id", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("k"))
    right = spark.range(4000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    got = sorted(tuple(r) for r in join_hot(left, right, "k").select("id", "k", "v").collect())
    assert got == sorted(tuple(r) for r in left.join(right, "k").select("id", "k", "v").collect()) and len(got) > 4000


def test_sketches_rule_out_short_texts_below_the_bound(spark):
    words = [f"w{i}" for i in range(121)]
    texts = [words] + [[f"new{c}-{i}" if i % 12 == c % 12 and i else w for i, w in enumerate(words)] for c in range(40)]  # 0.70 or so
    texts += [[f"new{c}-{i}" if i in range(c, 120, 24) and i else w for i, w in enumerate(words)] for c in range(1, 20)]  # 0.84
    docs = spark.createDataFrame([(i, i, " ".join(t)) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    signed = sign_documents(docs, "text", 2).drop("bands", "doc_id", "set_key")
    first = signed.where("row = 0").select(*[F.col(c).alias(f"{c}_2") for c in signed.columns])
    kept = {r.row for r in signed.where("row > 0").join(first).where(_may_reach(80, 1e-7)).collect()}
    sets = [shingles(" ".join(t)) for t in texts]
    assert kept == {i for i, s in enumerate(sets) if i and len(s & sets[0]) >= 0.8 * len(s | sets[0])}
    assert len(kept) == 19
