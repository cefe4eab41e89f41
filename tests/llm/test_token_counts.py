"""Section token counts add up to the whole text's tokens. Texts are made up for the tests."""

import os

import numpy as np
import pytest

from wattpanel.llm.token_counts import _allocate, _encoding, count_section_tokens


@pytest.mark.parametrize("rule", ["first", "largest"])
def test_counts_add_up(spark, rule):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["one two\n\n\nthree é\n", "no line feed", "", None, "\n\n\n\n", "日本\n語 ", "word\n" * 5000, "<|endoftext|>"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, tokens int")
    got = count_section_tokens(docs, path, rule=rule).collect()
    for k, text in enumerate(texts):
        own = sorted((r for r in got if r.doc_id == k), key=lambda r: r.section)
        assert "".join((text or "")[r.start : r.start + r.length] for r in own) == (text or "")
        assert sum(r.tokens for r in own) == len(_encoding(path)[0].encode_ordinary(text or ""))


def test_rules_for_tokens_across_borders():
    ends, borders = np.array([2, 7, 8]), np.array([3, 8])  # the second token has one byte before the border and four after
    assert _allocate(ends, borders, "first").tolist() == [2, 1]
    assert _allocate(ends, borders, "largest").tolist() == [1, 2]
