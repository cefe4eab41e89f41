"""Find documents that hold benchmark passages, also with some words replaced.

Spaced seeds: a mask reads some of eight neighbouring words and ignores the others, so a replaced word
spoils only the seeds that read it there. Equal hashes of a benchmark item and a document give a place
where one may lie in the other; there the two are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattpanel.sources.store import materialize

#: Which of eight words each mask reads. Whichever quarter of 13 words is replaced, one mask reads none of it somewhere.
MASKS = ((0, 1, 2, 4, 7), (0, 2, 3, 5, 6), (1, 5, 6, 7))
FULL = 13
#: Passages of 8 to 12 words have fewer places for a mask, so they need these as well.
SHORT_MASKS = ((0, 1, 2, 3), (0, 2, 4, 5), (1, 3, 4, 5), (3, 4, 6, 7))
SPAN = 8
#: A side of a join is broadcast up to this many bytes.
BROADCAST_BYTES = 8 << 20


def _words(text: str) -> Column:
    """The words of a text; marks before the first or after the last leave no empty word."""
    return F.array_remove(F.split(F.lower(F.col(text)), "[^\\p{L}\\p{N}]+"), "")


def _seeds(rows: DataFrame, words: str, masks: tuple[tuple[int, ...], ...], span: int = SPAN) -> DataFrame:
    """The other columns of `rows` with `place` and `seed`: the hash of each mask at every place of the word
    array that has `span` words from there on.

    Each word is hashed once; the masks then read hashes in compiled code, a place at a time."""
    others = [c for c in rows.columns if c != words]
    hashed = rows.select(*others, F.transform(words, lambda w: F.xxhash64(w)).alias("_hashes"))
    places = F.expr(f"if(size(_hashes) >= {span}, sequence(0, size(_hashes) - {span}), array())")
    seeds = [F.xxhash64(F.lit(sum(1 << o for o in mask)), *(F.col("_hashes")[F.col("place") + o] for o in mask)) for mask in masks]
    return hashed.select(*others, "_hashes", F.explode(places).alias("place")).select(*others, "place", F.explode(F.array(*seeds)).alias("seed"))


def _small(df: DataFrame, row_bytes: str = "40") -> DataFrame:
    """Broadcast a stored table if its rows are small together, else leave the join to Spark."""
    return F.broadcast(df) if (df.agg(F.sum(F.expr(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES else df


def _whole_items(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Where items of fewer words than a mask spans stand in a text, word for word."""
    lengths = [r[0] for r in items.where(F.size("item").between(1, SPAN - 1)).select(F.size("item")).distinct().collect()]
    found = texts.sparkSession.createDataFrame([], "doc_id string, item_id string, shift int")
    found = found.select(F.col("doc_id").cast(texts.schema["doc_id"].dataType), F.col("item_id").cast(items.schema["item_id"].dataType), "shift")
    for n in sorted(lengths):
        every = (tuple(range(n)),)
        wanted = materialize(_seeds(items.where(F.size("item") == n), "item", every, n).select("item_id", "seed"), "short-items")
        found = found.union(_seeds(texts, "words", every, n).join(_small(wanted), "seed").select("doc_id", "item_id", "place"))
    return found


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 13, percent: int = 75,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of: `doc_id`, `item_id`,
    `matched` (most equal words in place) and `item_words`.

    A passage is `window` neighbouring words of the item, or all of a shorter one, of which at least
    `percent` in a hundred stand in the document at the same distances. Case and punctuation don't
    count. With a `percent` of 75 or more, every such pair is found. An item of under eight words must stand
    there word for word. Rows with a null id or text, and items without words, are never found. Rows with
    one id count as one document."""
    items = materialize(benchmark.select(F.col(item_col).alias("item_id"), _words(item_text_col).alias("item")).where("item_id is not null and item is not null").distinct(), "items")
    short = items.where(F.least(F.size("item"), F.lit(window)) < FULL)
    wanted, masks = _seeds(items, "item", MASKS), MASKS
    if not short.isEmpty():
        wanted, masks = wanted.union(_seeds(short, "item", SHORT_MASKS)), MASKS + SHORT_MASKS
    wanted = materialize(wanted.withColumnRenamed("place", "item_place").distinct(), "seeds")

    texts = docs.select(F.col(id_col).alias("doc_id"), _words(text_col).alias("words")).where("doc_id is not null and words is not null")
    hits = _seeds(texts, "words", masks).join(_small(wanted), "seed")
    hits = hits.select("doc_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).union(_whole_items(texts, items))
    hits = materialize(hits.distinct(), "hits")

    text_bytes = "aggregate(item, 40L, (sum, word) -> sum + 16 + octet_length(word))"
    found = texts.join(_small(hits), "doc_id").join(_small(items, text_bytes), "item_id")
    equal = F.expr("transform(item, (w, j) -> if(get(words, j + shift) = w, 1, 0))")
    width = f"least({window}, size(item))"
    passage = F.expr(f"exists(sequence(1, size(item) - {width} + 1), s -> aggregate(slice(equal, s, {width}), 0, (a, x) -> a + coalesce(x, 0)) * 100 >= {percent} * {width})")
    found = found.withColumn("equal", equal).where(passage)
    matched = F.expr("aggregate(equal, 0, (a, x) -> a + coalesce(x, 0))")
    return found.groupBy("doc_id", "item_id").agg(F.max(matched).alias("matched"), F.max(F.size("item")).alias("item_words"))
