"""Language identification by held-out accuracy. The words are made up for the test."""

import random

from wattpanel.llm.language_id import identify_language, train_language_model

PARTS = {"aa": ["the", "ing", "ou", "er"], "bb": ["ció", "que", "ll", "os"], "cc": ["sch", "ung", "ä", "ei"]}


def _rows(rng, n):
    out = []
    for k in range(n):
        lang = rng.choice(list(PARTS))
        out.append((k, " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60))), lang))
    return out


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    schema = "doc_id long, text string, lang string"
    model = train_language_model(spark.createDataFrame([*_rows(rng, 600), (1, None, "aa"), (2, "text", None)], schema))
    new = _rows(rng, 300)
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !? 3", "aa"), (1003, "é", "bb"), (1004, "the " * 200_000, "aa")]
    docs = spark.createDataFrame([(*r, "x") for r in new + odd], schema + ", score string")
    got = {r.doc_id: r for r in identify_language(docs, model).collect()}
    right = [got[i].lang_pred == lang and got[i].accepted for i, _, lang in new]
    assert sum(right) >= 0.98 * len(right)
    assert all(got[k].lang_pred == "und" and not got[k].accepted and got[k].score == 0 for k in (1000, 1001, 1002))
    assert got[1003].lang_pred in PARTS and got[1004].lang_pred == "aa" and got[1004].score > 0.9


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_language(empty, train_language_model(empty)).count() == 0


def test_copies_of_one_text_count_once(spark):
    """Made-up labels, each with 40 copies of a single text."""
    rows = [(k, f"text number {label} of its own", label) for label in "abcdefghijkl" for k in range(40)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows_per_language=10)
    assert model.languages == list("abcdefghijkl")
