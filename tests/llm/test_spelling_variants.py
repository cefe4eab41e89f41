"""Spelling variants against a search over all pairs of words, on random invented words."""

import random

from wattpanel.llm.spelling_variants import count_words, group_variants


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, out = {}, {}
    for w, n in counts.items():
        close = [x for x in counts if near(w, x)]
        best = min(close, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        out[w] = (len(close),)
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, *out[w], counts.get(forms[w]))
    return out


def test_words_match_a_search_over_all_pairs(spark):
    rng = random.Random(5)
    # few letters, many doubled ones, and letters of two bytes
    counts = {"".join(rng.choices("aabé", k=rng.randint(1, 7))): rng.randint(1, 40) for _ in range(400)}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    got = {r.word: tuple(r)[1:] for r in group_variants(words).collect()}
    assert got == expected(counts)


def test_chains_of_forms_lead_to_one_root(spark):
    chain = {"abcde": 100, "abcd": 50, "abc": 25, "ab": 12, "a": 6, "zzzz": 1}
    got = {r.word: r.root for r in group_variants(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()}
    assert got == {w: "zzzz" if w == "zzzz" else "abcde" for w in chain}


def test_counts_cover_whole_texts_and_odd_rows(spark):
    long = "Straße Étude straße " * 3000
    rows = [(1, "Hello hello, HELLO world"), (1, "Hello hello, HELLO world"), (2, None), (3, ""), (None, "hello wōrld"), (4, long)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n string")
    assert {tuple(r) for r in count_words(docs).collect()} == {("hello", 7), ("straße", 6000), ("Étude", 3000)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_variants(count_words(docs)).collect() == []
