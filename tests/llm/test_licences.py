"""Licence notices in made-up texts, against Dice coefficients worked out in Python."""

import re
import textwrap

from wattpanel.llm.licences import TEMPLATES, find_licences


def _bigrams(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return set(zip(words, words[1:]))


def test_matches_brute_force(spark):
    lines = [t for _, t in TEMPLATES] + [
        "licensed under the APACHE license version 2.0", "Released under the MIT", "Released under a licence", "Licensed under CC BY NC 4.0 today",
        "this work is licensed under the GNU general public license version 4", "word", "", "the the the the", "a b " * 50_000]
    docs = spark.createDataFrame([(1, "some text\n" + "\n".join(lines)), (2, None), (3, ""), (None, lines[0]), (4, lines[0]), (4, lines[0])], "doc_id long, text string")
    got = find_licences(docs).collect()
    found = {r.line - 1: (r.licence, round(r.dice, 9)) for r in got if r.doc_id == 1}
    want = {}
    for k, line in enumerate(lines):
        ours = _bigrams(line)
        scores = [(-2 * len(ours & _bigrams(t)) / (len(ours) + len(_bigrams(t))), name) for name, t in TEMPLATES]
        if ours and min(scores)[0] <= -0.8:
            want[k] = (min(scores)[1], round(-min(scores)[0], 9))
    assert found == want
    assert [r.doc_id for r in got if r.doc_id != 1].count(4) == 2 and any(r.doc_id is None for r in got)


def test_notices_over_several_lines_and_within_one(spark):
    """Made-up files: every long notice wrapped as in a comment, and short ones amid other words."""
    wrapped = [(name, "\n".join(f"# {part}" for part in textwrap.wrap(t, 76))) for name, t in TEMPLATES if len(t) > 120]
    within = "Copyright 2024 Example Authors. Released under the MIT License. See the LICENSE file for details."
    both = "One part is licensed under CC BY-SA 4.0, and the other part, which is much longer, is released under the MIT License, as said."
    rows = [(k, f"import this\n\n{t}\n\nrun the program in the end") for k, (_, t) in enumerate(wrapped)] + [(100, within), (101, both), (102, "of the Software and under the terms of the License " * 50)]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id, r.line, r.licence, r.notice) for r in got)
    want = [(k, 2, name, t.removeprefix("# ").rstrip(".:")) for k, (name, t) in enumerate(wrapped)]
    assert found == want + [
        (100, 0, "MIT", "Released under the MIT License"), (101, 0, "CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"), (101, 0, "MIT", "released under the MIT License")]
    assert {r.dice for r in got} == {1.0}
