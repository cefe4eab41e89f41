"""Ranked search against scores worked out term by term for all documents, on invented texts."""

import math
import random
import re
from collections import Counter

from wattpanel.llm import lexical_search
from wattpanel.llm.lexical_search import rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall((text or "").encode().lower().decode())


def expected(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    total, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * total // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i is None, i, item))
        out += [(item, rank, i, -s) for rank, (s, _, i, _) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k], 1)]
    return sorted(out, key=str)


def test_ranks_match_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 7)
    rng = random.Random(2)
    words = [*(f"w{i}" for i in range(120)), "Étude", "ÉTUDE", "x-y", "it's"]
    often = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, often, k=rng.choice([1, 5, 30, 200])))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(None, docs[5][1]), (2000, None), (2001, ""), (2002, " .,-"), (2003, "w1 " * 30_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 8, 40])))) for i in range(20)]
    items += [(50, docs[5][1]), (51, None), (52, "unknown"), (None, "W3 w4")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int").repartition(3)
    got = rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), 20).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(docs, items, 20)
    assert len(got) > 300


def test_empty_tables_and_repeated_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a"), ("q", "a")], "item_id string, text string")
    assert rank_documents(docs, items.limit(0)).collect() == [] == rank_documents(docs.limit(0), items).collect()
    got = rank_documents(docs, items).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id) for r in got) == [("q", 1, 1)] * 2 + [("q", 2, 1)] * 2
