"""Packing as an exact round trip against the plain tokenizer. Texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wattpanel.llm.packing import pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_round_trip(spark, path):
    rng = random.Random(5)
    odd = ["don't", "it's!", "'s", "A.B", "x'll.", "é.", "naïve", "42nd", "!!", "éa", "ΣΑΣ", "a_b", "İ", " ", "hello,world", "日本語", "…", "\"we'RE\"", ".'sam"]
    texts = [" ".join(rng.choice(odd) + rng.choice(["", ".", "a", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "\t", "word " * 3000, "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = pack_documents(docs, path, length=256, windows=4, slack=2).collect()
    plain = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted((r for r in got if r.doc_id == k), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == want, text
        assert all(r.doc_tokens == len(want) and r.length == len(r.ids) // 4 for r in own)
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256 and sum(n < 254 for n in sequences.values()) <= 1


def test_odd_tables(spark, path):
    schema = "ids string, doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), path).count() == 0
    rows = [("x", None, "same"), ("x", 1, "same"), ("x", 1, "same")]
    got = pack_documents(spark.createDataFrame(rows, schema), path).collect()
    assert sorted((r.doc_id or 0, r.length) for r in got) == [(0, 2), (1, 2), (1, 2)]
