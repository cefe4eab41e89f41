"""Passage removal against a brute-force version. All texts are made up for the tests."""

import random
import re

import pytest

from wattpanel.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, window):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    least = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            least[key] = min(least.get(key, i), i)
    out = {}
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if least[tuple(w[k : k + window])] < i:
                gone |= set(range(k, k + window))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("chunk_bytes,slot_words", [(1 << 20, 10**6), (600, 50)])
def test_matches_brute_force(spark, chunk_bytes, slot_words):
    rng = random.Random(7)
    passages = [" ".join(rng.choice("abcdefgh") + str(rng.randint(0, 3)) for _ in range(rng.randint(4, 30))) for _ in range(12)]
    rows = [(k * 7 - 20, "\n ".join(rng.choice(passages) for _ in range(rng.randint(0, 5))) + rng.choice(["", " é ß", "\t"])) for k in range(120)]
    rows += [(10_000, None), (10_001, ""), (10_002, passages[0] + " " + "long " * 20_000), (10_003, "long " * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = remove_repeated_passages(docs, window=6, chunk_bytes=chunk_bytes, slot_words=slot_words).collect()
    want = brute_force(rows, 6)
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        n, gone, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed) == (n, gone)
        assert r.text == (kept if gone else texts[r.doc_id])


def test_odd_tables(spark):
    """No rows, rows without an id, repeated ids, and input columns named like results."""
    schema = "n_words string, doc_id long, text string, slot int"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{k}" for k in range(20))
    rows = [("x", 1, text, 1), ("x", 1, text, 2), ("x", None, text, 3), ("x", 2, text + " more", 4)]
    got = {r.slot: r for r in remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()}
    assert [got[k].n_removed for k in (1, 2, 3, 4)] == [0, 0, 20, 20]
    assert got[4].text == "more" and got[3].text == "" and got[1].n_words == 20
