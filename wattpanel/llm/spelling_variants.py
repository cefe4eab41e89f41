"""Group the spelling variants of words: forms that differ by one inserted, deleted or replaced letter.

Every word gets an end mark and is turned round to each of its places (permuterm rotations). The
rotation that puts a letter last starts with all the others, so words that differ only in that letter
share a prefix, and a word without it is that prefix. Rotations are sorted by the prefix; each run of
equal prefixes is a group of neighbours. A prefix leaves one letter open, so a group has no more rows
than the alphabet has letters, however many words there are.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.sources.store import materialize

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: A task hands on its counts when it holds this many distinct words.
HELD_WORDS = 500_000
END = "$"


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """`word` and `n` of all words of `min_length` letters and `min_count` occurrences in the whole corpus.

    Words are runs of Latin letters with A-Z as a-z. Null texts have no words; equal rows count each."""

    def count(batches):
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                # bytes.lower changes A-Z alone
                held.update(WORD.findall((text or "").encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield _counts(held)
                    held.clear()
        yield _counts(held)

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return rows.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counts(held: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})


def _rotations(words: DataFrame) -> DataFrame:
    """Each word's rotations without their last letter (`open`), and each rotation that is whole.

    `twin`: the letter equals the one before it. Leaving out either gives the same shorter word, so only
    the first of such letters counts there."""
    marked = words.withColumn("length", F.char_length("word"))
    at = F.explode(F.sequence(F.lit(1), F.col("length") + 1)).alias("at")
    before, after = F.expr("substr(word, 1, at - 1)"), F.expr("substr(word, at + 1)")
    places = marked.select("word", "n", "length", at)
    opened = places.where("at <= length").select(
        F.concat(after, F.lit(END), before).alias("prefix"), F.lit(True).alias("open"),
        F.expr("at > 1 and substr(word, at, 1) = substr(word, at - 1, 1)").alias("twin"), "word", "n")
    whole = places.select(
        F.concat(F.expr("substr(word, at)"), F.lit(END), before).alias("prefix"), F.lit(False).alias("open"), F.lit(False).alias("twin"), "word", "n")
    return opened.unionByName(whole)


def nearest_forms(words: DataFrame) -> DataFrame:
    """Per word that has any: `n_near`, the number of words one edit away, and `near`, the commonest of them
    (its count negated, then the word; the first in code-point order among equals)."""
    me = F.struct((-F.col("n")).alias("minus"), "word")
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.col("open").desc(), (-F.col("n")), "word")
    all_rows = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    opened, shorter = F.when(F.col("open"), me), F.when(~F.col("open"), me)
    rows = _rotations(words).select(
        "*", F.row_number().over(ranked).alias("place"), F.count("*").over(group).alias("size"),
        F.count(opened).over(group).alias("n_open"), F.count(F.when(~F.col("twin"), opened)).over(group).alias("n_longer"),
        F.first(opened).over(all_rows).alias("best"), F.nth_value(opened, 2).over(all_rows).alias("second"),
        F.min(shorter).over(group).alias("shorter"), F.min(F.when(~F.col("twin"), opened)).over(group).alias("longer"))
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("best"))
    below = F.when(~F.col("twin"), F.col("shorter"))
    near = F.when(F.col("open"), F.least(other, below)).otherwise(F.col("longer"))
    count = F.when(F.col("open"), F.col("n_open") - 1 + F.when(below.isNotNull(), 1).otherwise(0)).otherwise(F.col("n_longer"))
    found = rows.where("size > 1").select("word", near.alias("near"), count.alias("count")).where("near is not null")
    return found.groupBy("word").agg(F.sum("count").alias("n_near"), F.min("near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """`word` and `root`, the end of its chain of forms. A form is at least twice as common as its word, so
    chains have no cycles and halve their length each time that every word skips to its form's form."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        steps = materialize(steps, "word-roots")
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Every word with its `form`, `root`, `n`, `n_near` and `form_n`.

    `form` is the commonest word one edit away if it is `ratio` times as common at least, else null;
    `root` is the last word when forms are followed on, the word itself without a form. `words` has
    distinct non-empty words and their counts `n`; other columns are ignored. The end mark isn't a letter."""
    words = materialize(words.select("word", "n"), "words")
    near = nearest_forms(words).withColumn("near_n", -F.col("near.minus"))
    found = words.join(near, "word", "left").withColumn("chosen", F.col("near_n") >= ratio * F.col("n"))
    found = materialize(found.select(
        "word", F.when(F.col("chosen"), F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("chosen"), F.col("near_n")).alias("form_n")), "word-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
