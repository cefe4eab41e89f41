"""Benchmark passages planted in made-up documents, with words replaced."""

import random
from itertools import combinations

from wattpanel.llm.decontamination import find_benchmark_passages


def test_finds_planted_passages_only(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else "".join(rng.choices("abcdefgh", k=4))
    items = [(k, " ".join(word() for _ in range(rng.randint(12, 50)))) for k in range(30)]
    rows, want = [], set()
    for k in range(300):
        words = [word() for _ in range(rng.randint(0, 200))]
        if k % 3 == 0:
            item, text = rng.choice(items)
            passage = text.upper().split(" ")
            for at in range(rng.randint(3, 8), len(passage), 8):
                passage[at] = "changed,"
            at = rng.randint(0, len(words))
            words[at:at] = passage
            want.add((k, item))
        rows.append((k, " ".join(words), "x"))
    rows += [(1000, None, "x"), (1001, "", "x"), (None, items[0][1], "x"), (1002, items[1][1], "x"), (1002, items[1][1], "x"), (1003, "the of " * 20_000, "x")]
    want.add((1002, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    bench = spark.createDataFrame([*items, (98, None), (99, "not in any text")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, bench).collect()}
    assert got == want


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m n")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).count() == 0
    assert find_benchmark_passages(docs.limit(0), none).count() == 0


def test_finds_every_passage_with_a_quarter_replaced(spark):
    """Made-up items of 8 to 13 words with each choice of up to a quarter replaced, and a long one without every fourth word."""
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in (*range(8, 14), 60)}
    spoilt = [(n, at) for n in range(8, 14) for many in range(n // 4 + 1) for at in combinations(range(n), many)]
    spoilt += [(60, range(first, 60, 4)) for first in range(4)]
    rows = [(k, "Before " + " ".join("other" if j in at else w for j, w in enumerate(items[n])) + " after.") for k, (n, at) in enumerate(spoilt)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(words) + ".") for n, words in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.matched, r.item_words) for r in find_benchmark_passages(docs, bench).collect()}
    assert got == {(k, n, n - len(at), n) for k, (n, at) in enumerate(spoilt)}


def test_items_of_a_few_words_must_stand_word_for_word(spark):
    """Made-up items of one to seven words, whole and with the last word replaced."""
    items = {n: [f"w{n}x{k}" for k in range(n)] for n in range(1, 8)}
    rows = [(n, "Before, " + " ".join(words).upper() + "!") for n, words in items.items()]
    rows += [(10 + n, " ".join([*words[:-1], "other"])) for n, words in items.items()] + [(30, "w1x0"), (31, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*((str(n), " ".join(words)) for n, words in items.items()), ("none", " .")], "item_id string, text string")
    got = {tuple(r) for r in find_benchmark_passages(docs, bench).collect()}
    assert got == {(n, str(n), n, n) for n in items} | {(30, "1", 1, 1)}
