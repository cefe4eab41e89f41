"""Pack tokenized documents into sequences of one length, with little padding.

Each partition packs its documents as they come. It keeps a fixed number of open windows, puts a
document's tokens into the one that they fill best, and gives out the fullest when none has room. What
is open at the end is merged: first within the partition, then across partitions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.llm.memory import released
from wattpanel.llm.word_encoder import word_encoder
from wattpanel.llm.words import slices, text_bytes
from wattpanel.sources.store import materialize

_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Windows:
    """The open windows of one partition. A piece is (row, start, ids), a window its pieces and free room."""

    def __init__(self, length: int, count: int, slack: int, first_id: int):
        self.length, self.count, self.slack, self.next_id = length, count, slack, first_id
        self.open: list[list] = []
        self.closed: list[tuple] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc, start, total, ids in pieces:
            self.closed.append((doc, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.length:
            self._close([(doc, start, total, ids[start : start + self.length])])
            start += self.length
        if start == total:
            return
        size = total - start
        fits = [w for w in self.open if w[0] >= size]
        if fits:
            best = min(fits, key=lambda w: w[0])
        elif len(self.open) < self.count:
            self.open.append(best := [self.length, []])
        else:
            best = min(self.open, key=lambda w: w[0])
            if best[0] > self.slack:  # more padding than a cut is worth: fill it up first
                best[1].append((doc, start, total, ids[start : start + best[0]]))
                start += best[0]
            self._close(best[1])
            best[:] = [self.length, []]
        best[1].append((doc, start, total, ids[start:]))
        best[0] -= total - start
        if not best[0]:
            self._close(best[1])
            self.open = [w for w in self.open if w is not best]

    def merge(self) -> list:
        """Join the open windows, close those that get full, and return the pieces of the last."""
        rest, free = [], self.length
        for room, pieces in sorted(self.open, key=lambda w: w[0]):
            if room <= self.slack:
                self._close(pieces)
                continue
            for doc, start, total, ids in pieces:
                while len(ids) >= free:
                    self._close([*rest, (doc, start, total, ids[:free])])
                    ids, start, rest, free = ids[free:], start + free, [], self.length
                if len(ids):
                    rest.append((doc, start, total, ids))
                    free -= len(ids)
        self.open = []
        return rest


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
    length: int = 4096, end_id: int = 2, windows: int = 64, slack: int = 16,
) -> DataFrame:
    """Pieces of documents in sequences of at most `length` tokens.

    `tokenizer` is the path of a word-level BPE file that every worker can read. A document is its ids
    and `end_id`; a null or empty text is `end_id` alone. Returns a row for each piece: `doc_id`,
    `start` (the document's ids before it), `length`, `doc_tokens`, `sequence_id`, its `offset` there,
    and `ids` as little-endian 32-bit numbers. Every row of the table is a document of its own, also
    with a null or repeated id. Sequences lack at most `slack` tokens, except one at the end."""

    def pack(batches):
        encoder, task = word_encoder(tokenizer), TaskContext.get().partitionId()
        state = _Windows(length, windows, slack, (task + 1) << 32)

        def table(rows: list) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 7
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                              ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            names = batch.column(0).to_pylist()
            data, offsets = text_bytes(batch.column(1))
            for a, b in slices(offsets):
                ids, cuts = encoder.encode(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                for k in range(a, b):
                    state.add(names[k], np.append(ids[cuts[k - a] : cuts[k - a + 1]], np.uint32(end_id)))
                yield table(state.closed)
                state.closed = []
        rest, offset = [], 0
        for doc, start, total, ids in state.merge():
            rest.append((doc, start, len(ids), total, -1 - task, offset, ids.tobytes()))
            offset += len(ids)
        yield table(state.closed + rest)

    pieces = materialize(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(released(pack), _PIECES), "pieces", "zstd")

    # One open window is left of each partition. They are laid end to end and cut anew; the running
    # sum is over one small row a partition.
    rest = pieces.where("sequence_id < 0")
    before = Window.orderBy(F.desc("sequence_id")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = rest.groupBy("sequence_id").agg(F.sum("length").alias("size"))
    begins = sizes.select("sequence_id", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    laid = rest.join(begins, "sequence_id").withColumn("begin", F.col("begin") + F.col("offset"))
    parts = laid.withColumn("part", F.explode(F.expr(f"sequence(begin div {length}, (begin + length - 1) div {length})")))
    parts = parts.withColumn("skip", F.greatest(F.lit(0), F.col("part") * length - F.col("begin")))
    parts = parts.withColumn("take", F.least(F.col("length") - F.col("skip"), (F.col("part") + 1) * length - F.col("begin") - F.col("skip")))
    merged = parts.select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("take").alias("length"), "doc_tokens",
        F.col("part").alias("sequence_id"), (F.col("begin") + F.col("skip") - F.col("part") * length).alias("offset"),
        F.expr("substring(ids, cast(skip * 4 + 1 as int), cast(take * 4 as int))").alias("ids"))
    return pieces.where("sequence_id >= 0").unionByName(merged)
