"""Remove passages that an earlier document already holds, word for word.

A suffix is a document's words from one position on; only its first `window` words matter here, and
equal hashes of them tell equal suffixes, so no suffix tree is needed. Suffixes are
split into groups by a prefix of their words, and the prefix is longer where a short one would gather
too many suffixes: one word, then three, then the whole window. A group fits in
memory. Its equal suffixes from several documents are the repeats, and neighbouring repeats join to
maximal ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wattpanel.llm import corpus
from wattpanel.llm.memory import released
from wattpanel.llm.words import find_words, mix, slices, text_bytes, window_hashes, word_hashes

_CELLS = (1024, 4096)
_PREFIXES = (1, 3)


def _suffixes(data: np.ndarray, offsets: np.ndarray, window: int):
    """Words of some texts, and the hashes of all suffixes that have `window` words, by prefix length."""
    starts, ends, first = find_words(data, offsets)
    hashes = word_hashes(data, starts, ends)
    full = window_hashes(hashes, window)
    place = np.ones(len(full), bool)
    for stop in first[1:-1]:
        place[max(0, stop - window + 1) : stop] = False
    at = np.flatnonzero(place)
    cells = [(mix(window_hashes(hashes, k)[at]) % np.uint64(n)).astype(np.int64) for k, n in zip(_PREFIXES, _CELLS, strict=True)]
    return starts, ends, first, at, full[at], cells


def _count_prefixes(docs: DataFrame, text: str, window: int) -> list[np.ndarray]:
    """How many suffixes of the corpus fall into each cell of one-word and three-word prefixes."""

    def count(batches):
        sums = [np.zeros(n, np.int64) for n in _CELLS]
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in slices(offsets):
                *_, cells = _suffixes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], window)
                for total, cell in zip(sums, cells, strict=True):
                    total += np.bincount(cell, minlength=len(total))
        cell = np.concatenate([np.arange(len(s)) + 10_000 * k for k, s in enumerate(sums)])
        yield pa.RecordBatch.from_pydict({"cell": cell, "n": np.concatenate(sums)})

    rows = docs.select(text).mapInArrow(released(count), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    sums = [np.zeros(n, np.int64) for n in _CELLS]
    for cell, n in rows:
        sums[cell // 10_000][cell % 10_000] = n
    return sums


def _group_prefixes(sums: list[np.ndarray], limit: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Each cell's group, -1 where its prefix must be longer, and how many groups share a full cell."""
    groups, start = [], 0
    for total in sums:
        light = total <= limit
        group = np.where(light, start + np.cumsum(np.where(light, total, 0)) // limit, -1)
        groups.append(group)
        start = int(group.max(initial=start - 1)) + 1
    parts = np.where(groups[-1] < 0, -(-sums[-1] // limit), 0)
    groups.append(start + np.cumsum(parts) - parts)
    return groups, parts


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13,
    chunk_bytes: int = corpus.CHUNK_BYTES, slot_words: int = 1_000_000,
) -> DataFrame:
    """Remove every word in a run of `window` words that also starts in a document with a smaller id.

    All runs are judged on the input. Returns the table with the kept text, and `n_words` and
    `n_removed`. A text that loses words is its kept words joined by one space; other texts stay as
    they are, null too. Rows with equal ids never count as earlier than each other, and rows without
    an id come after all others. Input columns named `n_words` or `n_removed` are replaced."""
    docs = docs.drop("n_words", "n_removed")
    sums = _count_prefixes(docs, text_col, window)
    groups, parts = _group_prefixes(sums, slot_words)
    chunks = corpus.with_chunks(docs, id_col, corpus.text_size(docs, text_col), chunk_bytes)

    def read(table: pa.Table):
        """The chunk in order of ids, each row's rank among them, and its suffixes with their document and slot."""
        table = table.take(pc.array_sort_indices(table.column(id_col).combine_chunks(), null_placement="at_end"))
        codes = table.column(id_col).combine_chunks().dictionary_encode()
        rank = np.asarray(codes.indices.fill_null(len(codes.dictionary)))
        data, offsets = text_bytes(table.column(text_col))
        keys, owners, slots = [], [], []
        for a, b in slices(offsets):
            _, _, first, at, full, cells = _suffixes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], window)
            slot = groups[0][cells[0]]
            longer = np.flatnonzero(slot < 0)
            slot[longer] = groups[1][cells[1][longer]]
            longer = longer[slot[longer] < 0]
            cell = cells[1][longer]
            slot[longer] = groups[2][cell] + (full[longer] >> np.uint64(20)).astype(np.int64) % parts[cell]
            keys.append(full)
            slots.append(slot.astype(np.int32))
            owners.append((np.searchsorted(first, at, "right") - 1 + a).astype(np.int32))
        return table, rank, data, offsets, *(np.concatenate(x) if x else np.zeros(0, t) for x, t in ((keys, np.uint64), (owners, np.int32), (slots, np.int32)))

    def nodes(keys: np.ndarray, slots: np.ndarray):
        """Distinct suffixes slot by slot, with the first place of each and the node of every suffix."""
        found, first, node = np.unique(keys, return_index=True, return_inverse=True)
        order = np.argsort(slots[first], kind="stable")
        return found, first, node, order

    def ask(table: pa.Table):
        *_, keys, _, slots = read(table)
        found, first, _, order = nodes(keys, slots)
        return found[order], slots[first][order]

    def answer(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")  # leaves of one node stand together, the earliest chunk first
        same = np.zeros(len(keys), bool)
        same[1:] = keys[order][1:] == keys[order][:-1]
        out = np.zeros(len(keys), bool)
        out[order] = same
        return out

    def finish(table: pa.Table, told: np.ndarray) -> pa.Table:
        if not table.num_rows:
            return out_schema.empty_table()
        table, rank, data, offsets, keys, owners, slots = read(table)
        _, first, node, order = nodes(keys, slots)
        earlier = np.zeros(len(first), bool)
        earlier[order] = told.astype(bool)
        repeated = earlier[node] | (rank[owners[first]][node] < rank[owners])
        del keys, slots, node, first
        texts, words, removed = [], np.zeros(table.num_rows, np.int64), np.zeros(table.num_rows, np.int64)
        done = 0
        for a, b in slices(offsets):
            part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
            starts, ends, first = find_words(part, cuts)
            words[a:b] = np.diff(first)
            n = np.maximum(0, words[a:b] - window + 1)
            here = repeated[done : done + n.sum()]
            done += len(here)
            at = np.flatnonzero(here)
            at += np.repeat(first[:-1] - (np.cumsum(n) - n), n)[at]  # from the suffix's number to its word's
            cover = np.zeros(len(starts) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + window, -1)
            gone = np.cumsum(cover)[:-1] > 0
            removed[a:b] = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
            texts += _kept_texts(part, cuts, starts, ends, first, gone, removed[a:b])
        old = table.column(text_col).to_pylist() if any(t is None for t in texts) else texts
        text = pa.array([o if t is None else t for t, o in zip(texts, old, strict=True)], pa.string())
        out = table.drop_columns([corpus.CHUNK]).set_column(table.column_names.index(text_col), text_col, text)
        return out.append_column("n_words", pa.array(words)).append_column("n_removed", pa.array(removed))

    fields = [StructField(text_col, StringType()) if f.name == text_col else f for f in docs.schema.fields]
    schema = StructType([*fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    out_schema = to_arrow_schema(schema)
    return corpus.ask_corpus(chunks, ask, answer, finish, schema)


def _kept_texts(data, offsets, starts, ends, first, gone, removed) -> list[str | None]:
    """For each text that lost words, the others joined by one space; None where nothing went."""
    out: list[str | None] = [None] * (len(offsets) - 1)
    for k in np.flatnonzero(removed):
        keep = np.flatnonzero(~gone[first[k] : first[k + 1]]) + first[k]
        if not len(keep):
            out[k] = ""
            continue
        mark = np.zeros(offsets[k + 1] - offsets[k] + 2, np.int8)
        mark[starts[keep] - offsets[k]] += 1
        mark[ends[keep] - offsets[k] + 1] -= 1  # one byte of white space after each word stays
        inside = np.cumsum(mark, dtype=np.int8)[: offsets[k + 1] - offsets[k]] > 0
        text = data[offsets[k] : offsets[k + 1]].copy()
        last = ends[keep[-1]] - offsets[k]
        text[ends[keep[:-1]] - offsets[k]] = 0x20
        out[k] = text[:last][inside[:last]].tobytes().decode()
    return out
