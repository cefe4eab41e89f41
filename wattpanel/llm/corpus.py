"""Look up something about every item of every document in the whole corpus, with bounded tasks.

Documents are dealt into chunks of bounded text, by ranges of their id. Each chunk asks about its
distinct keys once; questions are grouped into slots of bounded size, which answer with one
byte a key; each chunk gets its answers beside its documents. So the text moves once, keys move
once, and no task, and never the driver, holds more than a chunk or a slot.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattpanel.llm.memory import then_release

#: Bytes of text in a chunk, and of text behind the keys of a slot.
CHUNK_BYTES = 4 << 20
SLOT_BYTES = 6 << 20
_QUANTILES = 4096
CHUNK = "_corpus_chunk"


def text_size(docs: DataFrame, text: str) -> int:
    """Bytes of text in the whole table."""
    return docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0


def with_chunks(docs: DataFrame, id_col: str, size: int, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add the chunk number: it never falls as the id grows, and equal ids share one.

    At most 4,096 quantiles of the id are taken; within two of them chunks are dealt evenly.
    Rows without an id come last."""
    from pyspark.ml.feature import Bucketizer  # here, as workers import this module and need their memory

    count = size // chunk_bytes + 1
    intervals = min(count, _QUANTILES)
    if count == 1:
        return docs.withColumn(CHUNK, F.lit(0).cast("long"))
    probabilities = [k / intervals for k in range(intervals + 1)]
    ids = docs.select(F.col(id_col).cast("double").alias("id")).where("id is not null")
    cuts = sorted(set(ids.approxQuantile("id", probabilities, 0.2 / intervals)))
    if len(cuts) < 2:
        return docs.withColumn(CHUNK, F.lit(0).cast("long"))
    parts = -(-count // (len(cuts) - 1))
    splits = [-float("inf"), *cuts[1:-1], float("inf")]
    found = Bucketizer(splits=splits, inputCol="_corpus_id", outputCol=CHUNK, handleInvalid="keep").transform(
        docs.withColumn("_corpus_id", F.col(id_col).cast("double")))
    if parts == 1:
        number = F.col(CHUNK).cast("long")
    else:
        low = F.element_at(F.lit(cuts), F.least(F.col(CHUNK) + 1, F.lit(len(cuts) - 1)).cast("int"))
        high = F.element_at(F.lit(cuts), F.least(F.col(CHUNK) + 2, F.lit(len(cuts))).cast("int"))
        within = F.floor((F.col("_corpus_id") - low) / (high - low) * parts)
        number = F.col(CHUNK).cast("long") * parts + F.coalesce(F.greatest(F.lit(0), F.least(within, F.lit(parts - 1))), F.lit(0))
    return found.withColumn(CHUNK, number.cast("long")).drop("_corpus_id")


def ask_corpus(
    chunks: DataFrame,
    ask: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    answer: Callable[[np.ndarray], np.ndarray],
    finish: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str | StructType,
    key: type = np.uint64,
) -> DataFrame:
    """Let every chunk of documents ask about its keys in the whole corpus.

    `ask` gives a chunk's keys and their slots, slot by slot, the same in any row order. `answer`
    gets a slot's keys, those of earlier chunks first, and gives a byte for each. `finish` gets the
    chunk again, with the answers in the order of `ask`, and gives the result."""

    def asked(table: pa.Table) -> pa.Table:
        keys, slots = ask(table)
        cuts = np.flatnonzero(np.diff(slots)) + 1 if len(slots) else []
        parts = np.split(keys, cuts) if len(keys) else []
        number = table.column(CHUNK)[0].as_py()
        return pa.table({
            "slot": pa.array([int(slots[k]) for k in [0, *cuts]] if parts else [], pa.int64()),
            "chunk": pa.array([number] * len(parts), pa.int64()),
            "keys": pa.array([x.tobytes() for x in parts], pa.binary()),
        })

    def answered(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        blobs = table.column("keys").to_pylist()
        sizes = np.array([len(x) // np.dtype(key).itemsize for x in blobs])
        found = answer(np.frombuffer(b"".join(blobs), key)).astype(np.uint8)
        ends = np.cumsum(sizes)
        return pa.table({
            "slot": table.column("slot"), "chunk": table.column("chunk"),
            "found": pa.array([found[b - n : b].tobytes() for b, n in zip(ends, sizes, strict=True)], pa.binary()),
        })

    def finished(left: pa.Table, right: pa.Table) -> pa.Table:
        told = b"".join(right.sort_by("slot").column("found").to_pylist())
        return finish(left, np.frombuffer(told, np.uint8))

    questions = chunks.groupBy(CHUNK).applyInArrow(lambda table: then_release(asked, table), "slot long, chunk long, keys binary")
    answers = questions.groupBy("slot").applyInArrow(lambda table: then_release(answered, table), "slot long, chunk long, found binary")
    return chunks.groupBy(CHUNK).cogroup(answers.groupBy("chunk")).applyInArrow(lambda left, right: then_release(finished, left, right), schema)
