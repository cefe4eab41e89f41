"""Near duplicates by MinHash: banded candidates, sequential Bayesian pruning, exact verification.

Each distinct shingle set gets 512 min-hashes. Sets that agree in all hashes of a band are candidates.
They are compared by one bit of each hash, 64 at a time: after every batch, a pair goes if the
posterior probability that its similarity reaches the threshold is below `miss`. Each set also carries
a parity bitmap of its shingles: bits that differ between two sets bound their overlap from above, which
rules out most other pairs of short texts for certain. Who is left is compared on the full sets.

A large group of near copies would give very many pairs, so each set is first compared with one other.
A set is central if its bands' buckets are large: the text that others were copied from shares more buckets
with them than they do with each other. Of the most central members of its buckets, each set is compared
with that with which it shares most. Then the groups
found so far are compared by one member for each bucket. This joins nearly all of a group; after that,
only sets of different groups are paired, and the batches are compared inside that join.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattpanel.llm.components import connected_components
from wattpanel.llm.hot_keys import join_hot, numbered_rows
from wattpanel.llm.words import find_words, mix, slices, text_bytes, window_hashes, word_hashes
from wattpanel.sources.store import materialize

HASHES, BATCH = 512, 64
#: A pair at similarity 0.8 shares no band of 6 hashes among 48 with a probability of 5 in ten million.
BANDS, BAND_HASHES = 48, 6
BITS = [f"bits{k}" for k in range(HASHES // BATCH)]
PARITY = [f"parity{k}" for k in range(8)]
#: What two sets are compared by before their texts are read.
SKETCH = ["n", *BITS, *PARITY]
#: Ids of texts to compare are broadcast up to this many, 8 bytes each; beyond that both sides are shuffled.
BROADCAST_IDS = 1_000_000
#: Times that groups are compared by single members; what this misses, the pairs of all members find.
GROUP_ROUNDS = 1
#: Odd factors, which order 32-bit hashes anew; shingles hashed at a time.
_FACTORS = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]
_BLOCK = 256


def least_matches(percent: int, miss: float) -> list[int]:
    """After each batch, the fewest equal bits with which a pair may still reach the similarity.

    Bits are equal with probability (1 + similarity) / 2; before the first batch every similarity is
    taken as equally likely."""
    p = np.linspace(0.5, 1, 40_001)[1:-1]
    reached = p >= (1 + percent / 100) / 2
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(p) + (n - m) * np.log1p(-p)
            weight = np.exp(log - log.max())
            if weight[reached].sum() >= miss * weight.sum():
                break
        out.append(m)
    return out


def _shingles(column, size: int):
    """Each text's distinct shingle hashes in order; a text of fewer words has its whole sequence."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, first = find_words(part, offsets[a : b + 1] - offsets[a])
        words = word_hashes(part, starts, ends, lower=True)
        grams = window_hashes(words, size)
        for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            yield np.unique(grams[i : j - size + 1]) if j - i >= size else window_hashes(words[i:j], j - i) if j > i else words[:0]


def _min_hashes(grams: np.ndarray) -> np.ndarray:
    low = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), _BLOCK):
        np.minimum(out, (low[i : i + _BLOCK] * _FACTORS).min(axis=1), out=out)
    return out


def sign_documents(docs: DataFrame, text_col: str, size: int) -> DataFrame:
    """Per row its set's size and digest, the batches' bits, the parity bitmap and a hash of each band."""

    def sign(batches):
        for batch in batches:
            sizes, keys, hashes = [], [], []
            odd = np.zeros((batch.num_rows, 64 * len(PARITY)), np.uint8)
            for row, grams in enumerate(_shingles(batch.column(2), size)):
                odd[row] = np.bincount((grams % np.uint64(odd.shape[1])).astype(np.int64), minlength=odd.shape[1]) & 1
                sizes.append(len(grams))
                keys.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                hashes.append(_min_hashes(grams))
            signed = np.array(hashes, np.uint32).reshape(-1, HASHES)
            low = mix(signed.astype(np.uint64) + np.uint64(1))  # a min-hash is small: its own last bits aren't even
            bits = np.packbits((low & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            parity = np.packbits(odd, axis=1).view(np.int64)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :]
            for k in range(BAND_HASHES):
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + low[:, k * BANDS : (k + 1) * BANDS])
            ends = np.arange(0, len(sizes) * BANDS + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column(0), "doc_id": batch.column(1), "n": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
                **{name: np.ascontiguousarray(bits[:, k]) for k, name in enumerate(BITS)},
                **{name: np.ascontiguousarray(parity[:, k]) for k, name in enumerate(PARITY)},
                "bands": pa.ListArray.from_arrays(ends, bands.astype(np.int64).ravel()),
            })

    longs = ", ".join(f"{b} long" for b in [*BITS, *PARITY])
    return docs.select("row", "doc_id", text_col).mapInArrow(sign, f"row long, doc_id long, n long, set_key binary, {longs}, bands array<long>")


def _may_reach(percent: int, miss: float) -> str:
    """SQL: neither the parity bitmaps nor any batch rule the pair out. Its sides' bits are `bits0` and `bits0_2`, and so on."""
    differ = " + ".join(f"bit_count({name} ^ {name}_2)" for name in PARITY)
    most = f"least(n, n_2, (n + n_2 - ({differ})) div 2)"
    equal, tests = "0", [f"{most} * {100 + percent} >= {percent} * (n + n_2)"]
    for name, least in zip(BITS, least_matches(percent, miss), strict=True):
        equal += f" + bit_count(~({name} ^ {name}_2))"
        tests.append(f"{equal} >= {least}")
    return " and ".join(tests)


def _verified(pairs: DataFrame, docs: DataFrame, text_col: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of rows whose full shingle sets are similar enough."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(_shingles(batch.column(2), size), _shingles(batch.column(3), size), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = materialize(pairs, "candidates")
    left, right = (docs.select(F.col("row").alias(k), F.col(text_col).alias(t)) for k, t in (("a", "x"), ("b", "y")))
    return join_hot(pairs, right, "b").join(left, "a").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def _texts_of(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents among `rows`, stored: only these texts move between machines for every comparison."""
    rows = materialize(rows, "compared-rows")
    return materialize(docs.join(F.broadcast(rows) if rows.count() <= BROADCAST_IDS else rows, "row", "left_semi"), "compared-texts")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (`row`, `root`) after links between rows have joined some of them."""
    for side in ("a", "b"):
        links = links.join(groups.select(F.col("row").alias(side), F.col("root").alias(f"{side}_root")), side)
    tops = connected_components(links.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    found = groups.join(tops.select(F.col("a").alias("root"), F.col("root").alias("top")), "root", "left")
    return materialize(found.select("row", F.coalesce("top", "root").alias("root")), "groups")


def find_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2, percent: int = 80, miss: float = 1e-7,
) -> DataFrame:
    """Per document `doc_id`, `n_shingles`, `component_id` (the least id reachable by links) and `kept`.

    A-Z count as a-z; a set is the distinct runs of `size` words, or the whole text if it is shorter.
    Texts with a Jaccard similarity of `percent` in a hundred are linked. A null or blank text has no
    links. Rows that repeat the least id of their group are all kept. A document without an id is kept only
    as the first of a group in which none has one; `component_id` is null there."""
    docs = numbered_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")), "doc_id")
    signed = materialize(sign_documents(docs, "text", size), "signatures")
    firsts = signed.where("set_key is not null").groupBy("set_key").agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id"))
    firsts = materialize(firsts, "distinct-sets")
    sets = materialize(signed.join(firsts.select("row"), "row").drop("doc_id", "set_key"), "distinct-signatures")

    bands = sets.select("row", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    ranked = bands.join(shared, "band").groupBy("row").agg(F.sum("n").alias("weight"), F.collect_list("band").alias("bands"))
    members = materialize(ranked.select("row", "weight", F.explode("bands").alias("band")), "buckets")
    bits, bits_2 = sets.select("row", *SKETCH), sets.select(F.col("row").alias("b"), *[F.col(b).alias(f"{b}_2") for b in SKETCH])
    texts = _texts_of(docs, members.select("row").distinct())

    def linked(pairs: DataFrame) -> DataFrame:
        likely = join_hot(materialize(pairs, "pairs"), bits_2, "b").join(bits, "row").where(_may_reach(percent, miss))
        return materialize(_verified(likely.select(F.col("row").alias("a"), "b"), texts, "text", size, percent), "verified")

    # each set with one other
    central = members.groupBy("band").agg(F.max_by("row", F.struct("weight", "row")).alias("b"))
    votes = members.join(central, "band").where("row != b").groupBy("row", "b").count()
    groups = _joined(sets.select("row", F.col("row").alias("root")), linked(votes.groupBy("row").agg(F.max_by("b", F.struct("count", "b")).alias("b"))))

    # one set of each group in a bucket with one of the bucket's largest group, others in every bucket
    for _ in range(GROUP_ROUNDS):
        heads = members.join(groups, "row").groupBy("band", "root").agg(F.max_by("row", F.xxhash64("row", "band")).alias("row"), F.count("*").alias("n"))
        heads = materialize(heads, "bucket-groups")
        largest = heads.groupBy("band").agg(F.max_by("row", F.struct("n", "root")).alias("b"))
        links = linked(heads.join(largest, "band").where("row != b").select("row", "b").distinct())
        if links.isEmpty():
            break
        groups = _joined(groups, links)

    # all sets that share a bucket but no group, each pair in the first bucket that it shares
    grouped = materialize(members.select("row", "band").join(groups, "row"), "grouped-buckets")
    mixed = grouped.groupBy("band").agg(F.min("root").alias("main"), F.max("root").alias("high")).where("main != high")
    open_bands = grouped.join(mixed.select("band", "main"), "band")
    whole = open_bands.groupBy("row", "root").agg(F.collect_list(F.struct("band", "main")).alias("open")).join(bits, "row")
    earlier = F.expr("transform(filter(open, x -> x.band < bucket.band), x -> x.band)").alias("earlier")
    open_rows = whole.select("*", F.explode("open").alias("bucket")).select("row", "root", "bucket.*", earlier, *SKETCH)
    open_rows = materialize(open_rows, "mixed-buckets")
    others = open_rows.where("root != main").drop("main").withColumnsRenamed({c: f"{c}_2" for c in ["row", "root", "earlier", *SKETCH]})
    once = f"root != root_2 and (root = main or row < row_2) and {_may_reach(percent, miss)} and not arrays_overlap(earlier, earlier_2)"
    found = open_rows.join(others, "band").where(once)
    found = found.select(F.least("row", "row_2").alias("a"), F.greatest("row", "row_2").alias("b"))
    groups = _joined(groups, _verified(found, texts, "text", size, percent))

    roots = materialize(firsts.join(groups, "row"), "set-roots")
    least = roots.groupBy("root").agg(F.min("first_id").alias("component_id"), F.min(F.struct(F.col("first_id").isNull(), "first_id", "row")).alias("kept"))
    component = join_hot(roots.select("set_key", "root"), least.select("root", "component_id", F.col("kept.row").alias("kept_row")), "root")
    out = join_hot(signed.where("set_key is not null").select("doc_id", "n", "row", "set_key"), component, "set_key")
    blank = signed.where("set_key is null").select("doc_id", "n", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull() & (F.col("row") == F.col("kept_row")))
    return out.select("doc_id", "n", "component_id", kept.alias("kept")).unionByName(blank).withColumnRenamed("n", "n_shingles")
