"""Similarity groups against a brute-force version. All texts are made up for the tests."""

import random
import re

from wattpanel.llm.ngram_join import group_similar_documents


def brute_force(rows, size=5, percent=75):
    sets, group = {}, {i: i for i, _ in rows}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") + str(rng.randint(0, 20))
    passage = [word() for _ in range(40)]
    rows = []
    for _ in range(14):
        base = [word() for _ in range(rng.randint(3, 90))] + (passage if rng.random() < 0.5 else [])
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            rows.append("\n".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    rows += ["", None, " \t", "one two", "One  two", "one two three", "é É", "É É", "long " * 30_000, "Long " * 6] + ["same words again and again here"] * 40
    rng.shuffle(rows)
    rows = [(k * 3 + 5, t) for k, t in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    want = brute_force(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar_documents(docs, chunk_bytes=5000).collect()}
    assert got == want
    assert len({c for _, c in want.values()}) < 0.8 * len(want)


def test_odd_tables(spark):
    schema = "root string, doc_id long, text string, n int"
    assert group_similar_documents(spark.createDataFrame([], schema)).count() == 0
    rows = [("x", None, "a b c d e f", 1), ("x", 4, "a b c d e f", 1), ("x", 4, "a b c d e f", 1), ("x", None, "other", 1)]
    got = sorted(group_similar_documents(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert [r.component_id for r in got if r.n_shingles == 2] == [4, 4, 4] and len(got) == 4
