"""Rank all documents for each search text, by branch and bound over trees of term vectors.

Only terms of the search texts matter, so each document shrinks to a vector of them, the most frequent
first. Sorted vectors of a block of documents form a tree (an FP-tree): documents below a node share
the node's path. The largest count of each term below a node, and the least length factor, bound every
score there from above. A depth-first walk leaves out whatever can't enter an item's best documents
any more; small branches are scored exactly, all items at once.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.llm.words import find_words, slices, text_bytes, word_hashes
from wattpanel.sources.store import materialize

#: Search texts are taken in blocks of about so many texts and bytes; each block reads the documents once.
BLOCK_ITEMS, BLOCK_BYTES = 256, 256 << 10
#: Documents in a tree, and in a branch that is scored at once.
TREE_DOCUMENTS, BRANCH_DOCUMENTS = 4096, 16
#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_NO_ID = np.iinfo(np.int64).max


def _terms(column):
    """Per slice of texts: all terms' hashes, with A-Z as a-z, and each text's first term."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, first = find_words(part, offsets[a : b + 1] - offsets[a], BETWEEN_TERMS)
        yield word_hashes(part, starts, ends, lower=True), first


def _term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which terms of the sorted vocabulary it holds, how often."""

    def vectors(batches):
        for batch in batches:
            sizes, ends, terms, counts = [], [np.zeros(1, np.int64)], [], []
            for hashes, first in _terms(batch.column(1)):
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                document = np.repeat(np.arange(len(first) - 1), np.diff(first))
                known = vocabulary[at] == hashes
                pair, count = np.unique(document[known] * len(vocabulary) + at[known], return_counts=True)
                sizes.append(np.diff(first))
                ends.append(ends[-1][-1] + np.searchsorted(pair, np.arange(1, len(first)) * len(vocabulary)))
                terms.append(pair % len(vocabulary))
                counts.append(count)
            if sizes:
                cuts = pa.array(np.concatenate(ends), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0), "n": np.concatenate(sizes),
                    "terms": pa.ListArray.from_arrays(cuts, np.concatenate(terms).astype(np.int32)),
                    "counts": pa.ListArray.from_arrays(cuts, np.concatenate(counts).astype(np.int32)),
                })

    return docs.mapInArrow(vectors, "doc_id long, n long, terms array<int>, counts array<int>")


def _document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def count(batches):
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten(), minlength=size)
        yield pa.RecordBatch.from_pydict({"term": np.arange(size), "documents": held})

    out = np.zeros(size, np.int64)
    for term, n in vectors.select("terms").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        out[term] = n
    return out


class BestDocuments:
    """The `k` best documents seen so far for each item, and the search of a tree for better ones.

    `weights` has a row for each term, the most frequent first, and a column for each item."""

    def __init__(self, weights: np.ndarray, k: int):
        self.weights, self.k = weights, k
        self.scores = np.zeros((weights.shape[1], k), weights.dtype)  # of each item, the least first
        self.found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def search(self, ids: np.ndarray, factors: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Score a block of documents: ids, length factors, and term ranks in order with their counts."""
        order = sorted(range(len(ids)), key=lambda d: vectors[d][0].astype(">i4").tobytes())
        self.ids, self.factors = ids[order], factors[order]
        terms = [vectors[d][0] for d in order]
        self.cuts = np.cumsum([0, *map(len, terms)])
        self.terms, self.counts = np.concatenate(terms), np.concatenate([vectors[d][1] for d in order])
        shared = np.array([_shared(a, b) for a, b in zip(terms[:-1], terms[1:], strict=True)], np.int64)
        branches = [(0, len(order), np.arange(self.weights.shape[1]))]
        while branches:
            low, high, items = branches.pop()
            if high - low <= BRANCH_DOCUMENTS:
                self._score(low, high, items)
                continue
            items = items[self._bounds(low, high, items) >= np.maximum(self.scores[items, 0], 1)]
            if len(items):
                fork = shared[low : high - 1]
                children = [low, *(low + 1 + np.flatnonzero(fork == fork.min())).tolist(), high]
                if len(children) == high - low + 1:  # no two documents share more
                    children = [*range(low, high, BRANCH_DOCUMENTS), high]
                branches += [(a, b, items) for a, b in zip(children[-2::-1], children[:0:-1], strict=True)]
        self._keep_best()

    def _bounds(self, low: int, high: int, items: np.ndarray) -> np.ndarray:
        """The most that any document of the branch can score for each item."""
        part = slice(self.cuts[low], self.cuts[high])
        most = np.zeros(len(self.weights), np.int64)
        np.maximum.at(most, self.terms[part], self.counts[part])
        held = np.flatnonzero(most)
        return _saturated(most[held], self.factors[low:high].min()).astype(self.weights.dtype) @ self.weights[np.ix_(held, items)]

    def _score(self, low: int, high: int, items: np.ndarray) -> None:
        part = slice(self.cuts[low], self.cuts[high])
        held, at = np.unique(self.terms[part], return_inverse=True)
        row = np.repeat(np.arange(high - low), np.diff(self.cuts[low : high + 1]))
        parts = np.zeros((high - low, len(held)), self.weights.dtype)
        parts[row, at] = _saturated(self.counts[part], self.factors[low:high][row])
        scores = parts @ self.weights[np.ix_(held, items)]
        least = np.maximum(self.scores[items, 0], 1)
        better = np.flatnonzero((scores >= least).any(axis=0))
        if len(better):
            items, scores = items[better], scores[:, better]
            row, column = np.nonzero(scores >= least[better])
            self.found.append((items[column], self.ids[low + row], scores[row, column]))
            both = np.concatenate([self.scores[items], scores.T], axis=1)
            self.scores[items] = np.sort(both, axis=1)[:, -self.k :]

    def _keep_best(self) -> None:
        if self.found:
            item, doc, score = (np.concatenate(x) for x in zip(*self.found, strict=True))
            order = np.lexsort((doc, -score, item))
            place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
            best = order[place < self.k]
            self.found = [(item[best], doc[best], score[best])]

    def rows(self) -> pa.RecordBatch:
        item, doc, score = self.found[0] if self.found else (np.zeros(0, np.int64),) * 3
        return pa.RecordBatch.from_pydict({
            "item": item, "doc_id": pa.array(doc, pa.int64(), mask=doc == _NO_ID), "score": score.astype(np.int64)})


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _saturated(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """A term's share of its weight, in billionths times 1000: it grows with the count, less in long documents."""
    return (1_000_000_000 * count.astype(np.int64)) // (1000 * count + 12 * factor)


def _rank_block(vectors_of, items: list, k: int) -> DataFrame:
    """The best documents for a block of (number, text) items; `vectors_of` gives all documents' vectors."""
    hashes, owner = [], []
    texts = pa.array([text for _, text in items], pa.string())
    first_text = 0
    for found, first in _terms(texts):
        hashes.append(found)
        owner.append(first_text + np.repeat(np.arange(len(first) - 1), np.diff(first)))
        first_text += len(first) - 1
    vocabulary, term = np.unique(np.concatenate(hashes), return_inverse=True)
    owner = np.concatenate(owner)
    vectors = vectors_of(vocabulary if len(vocabulary) else np.zeros(1, np.uint64))
    documents = _document_counts(vectors, max(1, len(vocabulary)))
    total, terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in documents.tolist()])
    place = np.empty(len(documents), np.int64)
    place[np.argsort(-documents, kind="stable")] = np.arange(len(documents))
    cells, times = np.unique(np.stack([place[term], owner]), axis=1, return_counts=True)
    values = times * weight[np.argsort(place)][cells[0]]
    # sums of whole numbers below 2^53 are exact in doubles, which multiply much faster
    exact = np.bincount(cells[1], np.abs(values), minlength=1).max(initial=0) < 2**53 / 1_000_000
    size, numbers = (len(documents), len(items)), np.array([n for n, _ in items])

    def search(batches):
        weights = np.zeros(size, np.float64 if exact else np.int64)
        weights[cells[0], cells[1]] = values
        best = BestDocuments(weights, k)
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(start, TREE_DOCUMENTS)
                ids = part.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                factors = 75 + (25 * total * part.column(1).to_numpy()) // max(1, terms)
                cuts = np.cumsum([0, *part.column(2).value_lengths().to_pylist()])
                ranks, counts = place[part.column(2).flatten()], part.column(3).flatten().to_numpy()
                vectors = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    order = np.argsort(ranks[a:b])
                    vectors.append((ranks[a:b][order], counts[a:b][order]))
                best.search(ids, factors, vectors)
        rows = best.rows()
        yield rows.set_column(0, "item", pa.array(numbers[rows.column(0).to_numpy()], pa.int64()))

    return vectors.mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The `k` documents that fit each item's text best: item id, `rank` from 1, `doc_id` and `score`.

    A document scores for every term that it shares with the item, more for rare terms and short
    documents; without such a term it isn't listed. Equal scores go by id, null ids last. Null texts
    have no terms. Every row of `items` is an item of its own, also one that repeats another.
    Terms are told apart by 64-bit hashes."""
    docs = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    items = materialize(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"), F.col(text_col).cast("string").alias("text")), "items")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-count // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).select("item", "text").collect()
        if rows:
            found.append(_rank_block(lambda v: materialize(_term_vectors(docs, v), "term-vectors"), [tuple(r) for r in rows], k))
    if not found:
        return items.selectExpr("item_id", "0 rank", "item doc_id", "item score").limit(0)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(items.select("item", "item_id"), "item").select(F.col("item_id").alias(item_col), "rank", "doc_id", "score")
