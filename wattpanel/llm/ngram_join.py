"""Group documents whose word n-grams overlap, by an exact Jaccard join with adaptive prefixes.

Every document's n-grams are put into one order, rare ones first, by how many documents of the whole
corpus hold them. Two documents that overlap enough must share an n-gram within their first few (the
prefix); if both prefixes are longer by l - 1, they must share l of them. A document lengthens its
prefix as long as the postings that it then reads cost less than the candidates that it saves.
N-grams of one document alone come first in the order and match nothing, so most documents have no
posting at all.

Large groups of near copies don't give all their pairs. Equal sets count once. Then each set is
compared with the best one among those it shares prefix n-grams with, which joins most of a group, and
only pairs across the groups found so far are looked up, counted and compared. Each set carries a
parity bitmap of its n-grams: bits that differ between two sets bound their overlap from above, so
most pairs that only share a common passage never leave the lookup.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.llm import corpus
from wattpanel.llm.components import connected_components
from wattpanel.llm.memory import released
from wattpanel.llm.words import find_words, slices, text_bytes, window_hashes, word_hashes
from wattpanel.sources.store import drop_layer, materialize

#: Reading a posting costs 1, comparing a candidate this much.
COMPARE_COST = 4
_BITMAP = [f"bits{k}" for k in range(8)]
_COUNTS = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 1024, 4096, 16384])


def _sets(column, size: int) -> list[np.ndarray]:
    """Each text's distinct n-gram hashes in order; a text of fewer words has its whole sequence."""
    data, offsets = text_bytes(column)
    out = []
    for a, b in slices(offsets):
        part, cuts = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts, ends, first = find_words(part, cuts)
        words = word_hashes(part, starts, ends, lower=True)
        grams = window_hashes(words, size)
        for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            out.append(np.unique(grams[i : j - size + 1]) if j - i >= size else window_hashes(words[i:j], j - i) if j > i else words[:0])
    return out


def _ranked_sets(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int, chunk_bytes: int) -> DataFrame:
    """Per document its set size, and where it can match any other: a digest of the set and its shared
    n-grams, rare ones first, with a class that grows with the logarithm of their document count."""
    total = corpus.text_size(docs, text_col)
    slots = np.uint64(total // corpus.SLOT_BYTES + 1)
    chunks = corpus.with_chunks(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "doc_id", total, chunk_bytes)

    def ask(table: pa.Table):
        found, counts = np.unique(np.concatenate(_sets(table.column("text"), size)), return_counts=True)
        slot = ((found >> np.uint64(32)) * slots >> np.uint64(32)).astype(np.int64)
        kind = np.searchsorted(_COUNTS, counts, "right") - 1
        return (found.astype(np.uint32) & np.uint32(0xFFFFFFF0)) | kind.astype(np.uint32), slot

    def answer(keys: np.ndarray) -> np.ndarray:
        _, gram = np.unique(keys >> np.uint32(4), return_inverse=True)
        documents = np.bincount(gram, weights=_COUNTS[keys & np.uint32(15)])
        return np.minimum(255, np.where(documents > 1, 1 + 4 * np.log2(documents), 0))[gram]

    def finish(table: pa.Table, told: np.ndarray) -> pa.Table:
        sets = _sets(table.column("text"), size) if table.num_rows else []
        found = np.unique(np.concatenate(sets)) if sets else None
        digests, grams, classes = [], [], []
        for own in sets:
            kind = told[np.searchsorted(found, own)]
            shared = np.flatnonzero(kind)
            if not len(own) or 100 * len(shared) < percent * len(own):
                digests.append(None), grams.append(None), classes.append(None)
                continue
            order = shared[np.argsort(kind[shared], kind="stable")]
            digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            grams.append(own[order].tobytes())
            classes.append(kind[order].tobytes())
        return pa.table({
            "doc_id": table.column("doc_id").cast(pa.int64()), "n": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array(digests, pa.binary()), "grams": pa.array(grams, pa.binary()), "classes": pa.array(classes, pa.binary()),
        })

    schema = "doc_id long, n long, set_key binary, grams binary, classes binary"
    return corpus.ask_corpus(chunks, ask, answer, finish, schema, np.uint32)


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each shared n-gram in a set's prefix, with the number of matches that the prefix calls for."""

    def post(batches):
        for batch in batches:
            out = {k: [] for k in ("gram", "row", "matches")}
            bitmaps = np.zeros((batch.num_rows, len(_BITMAP)), np.int64)
            for row, (n, grams, classes) in enumerate(zip(*(batch.column(k).to_pylist() for k in ("n", "grams", "classes")), strict=True)):
                grams, documents = np.frombuffer(grams, np.int64), 2 ** ((np.frombuffer(classes, np.uint8) - 1.0) / 4)
                parity = (np.bincount(grams & (64 * len(_BITMAP) - 1), minlength=64 * len(_BITMAP)) & 1).astype(np.uint8)
                bitmaps[row] = np.packbits(parity).view(np.int64)
                least = -(-percent * n // 100)
                matches = np.arange(1, least + 1)
                read = np.cumsum(documents)[len(grams) - least + matches - 1]
                best = int(np.argmin(read * (1 + COMPARE_COST / matches)))
                prefix = grams[: len(grams) - least + best + 1]
                out["gram"].append(prefix)
                out["row"].append(np.full(len(prefix), row))
                out["matches"].append(np.full(len(prefix), best + 1))
            if out["row"]:
                row = pa.array(np.concatenate(out["row"]))
                own = {k: batch.column(k).take(row) for k in ("set_key", "n", "shared")}
                own |= {k: bitmaps[row, i] for i, k in enumerate(_BITMAP)}
                yield pa.RecordBatch.from_pydict({"gram": np.concatenate(out["gram"]), **own, "matches": np.concatenate(out["matches"])})

    rows = sets.select("set_key", "n", F.expr("cast(octet_length(grams) div 8 as long)").alias("shared"), "grams", "classes")
    bits = ", ".join(f"{k} long" for k in _BITMAP)
    return rows.mapInArrow(released(post), f"gram long, set_key binary, n long, shared long, {bits}, matches long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose Jaccard similarity is at least `percent`."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y, n, m in zip(*(batch.column(k).to_pylist() for k in ("x", "y", "n", "m")), strict=True):
                common = len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True))
                keep.append(100 * common >= percent * (n + m - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), F.col("grams").alias("x"), "n")
    right = sets.select(F.col("set_key").alias("b"), F.col("grams").alias("y"), F.col("n").alias("m"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", "n", "m").mapInArrow(released(compare), "a binary, b binary")


def group_similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75,
    chunk_bytes: int = corpus.CHUNK_BYTES,
) -> DataFrame:
    """Per document: `doc_id`, `n_shingles` and `component_id`, the least id reachable by links.

    A-Z count as a-z, and a set is the document's distinct runs of `size` words; a shorter text counts
    as one run. Two documents are linked if their sets' Jaccard similarity is at least `percent` in a
    hundred. A null or blank text has no runs and no links. Rows with equal ids are separate
    documents; a null id is never the least one of a group that has others."""
    documents = materialize(_ranked_sets(docs, id_col, text_col, size, percent, chunk_bytes), "shingles")
    known = documents.where("set_key is not null")
    sets = materialize(known.groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("grams").alias("grams"), F.first("classes").alias("classes")), "sets")
    postings = materialize(_postings(sets, percent), "postings")

    # each set against the best of those that it shares most prefix n-grams with
    rank = F.struct((F.col("shared") / F.col("n")).alias("share"), "set_key")
    best = postings.groupBy("gram").agg(F.max(rank).alias("best"), F.count("*").alias("sets")).where("sets > 1")
    votes = postings.join(best, "gram").where("set_key != best.set_key").groupBy("set_key", "best").count()
    pairs = votes.groupBy(F.col("set_key").alias("a")).agg(F.max_by("best.set_key", F.struct("count", "best")).alias("b"))

    # what is left: pairs that share enough prefix n-grams and aren't in one group yet
    groups = connected_components(_links(pairs, sets, percent))
    grouped = postings.join(groups.withColumnRenamed("a", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    mixed = grouped.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max_by("root", rank).alias("main")).where("low != high")
    members = grouped.join(mixed.select("gram", "main"), "gram")
    others = members.where("root != main").select("gram", *(F.col(k).alias(f"{k}_2") for k in ("set_key", "n", "shared", *_BITMAP, "matches", "root")))
    differ = " + ".join(f"bit_count({k} ^ {k}_2)" for k in _BITMAP)
    most = f"least(shared, shared_2, (shared + shared_2 - ({differ})) div 2)"
    enough = f"{most} * {100 + percent} >= {percent} * (n + n_2)"
    once = "(root = main or set_key < set_key_2)"
    found = members.join(others, "gram").where(f"root != root_2 and {once} and {enough}")
    pairs = found.groupBy(F.least("set_key", "set_key_2").alias("a"), F.greatest("set_key", "set_key_2").alias("b")).agg(
        F.count("*").alias("common"), F.min(F.least("matches", "matches_2")).alias("least"),
        F.min(F.struct("root", "root_2")).alias("roots")).where("common >= least")
    joined = pairs.join(_links(pairs.select("a", "b"), sets, percent), ["a", "b"], "left_semi")
    merged = connected_components(joined.select(F.col("roots.root").alias("a"), F.col("roots.root_2").alias("b")))
    drop_layer(postings)

    roots = sets.select("set_key", "first_id").join(groups.withColumnRenamed("a", "set_key"), "set_key", "left")
    roots = roots.withColumn("root", F.coalesce("root", "set_key"))
    roots = roots.join(merged.select(F.col("a").alias("root"), F.col("root").alias("top")), "root", "left")
    roots = roots.select("set_key", "first_id", F.coalesce("top", "root").alias("root"))
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = roots.join(least, "root").select("set_key", "component_id")
    return documents.select("doc_id", F.col("n").alias("n_shingles"), "set_key").join(component, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
