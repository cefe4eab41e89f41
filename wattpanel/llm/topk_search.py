"""Exact top-k search by inner product, with vectors grouped by length.

Candidates are sorted by length and cut into buckets. The longest ones give each query a first list,
whose last score must be beaten. For a bucket that turns into a least cosine for each query: above one,
the bucket is skipped; where it is high, candidates must come close to the query in its largest
coordinate; where it is low, only those long enough are left. What remains gets its exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattpanel.sources.store import materialize

#: Candidates in a bucket, queries in a block, and the cosine from which coordinates prune better than lengths.
BUCKET, BLOCK, HIGH_COSINE = 8192, 512, 0.6


def _blocks(vectors: DataFrame, size: int, order: list) -> DataFrame:
    """Vectors in numbered blocks of about `size` rows, alike in `order`."""
    count = max(1, -(-vectors.count() // size))
    spread = vectors.repartitionByRange(count, *order)
    return materialize(spread.withColumn("block", F.spark_partition_id()), "vectors")


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, vectors and lengths; vectors are int64, or float64 where that is exact and faster."""
    ids = table.column("id").to_numpy()
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    x = flat.reshape(len(ids), -1) if len(ids) else flat.reshape(0, 1)
    return ids, x, np.sqrt((x.astype(np.float64) ** 2).sum(1))


def _search(queries: pa.Table, bucket: pa.Table, k: int) -> pa.Table:
    """The best candidates of one bucket for one block of queries."""
    names, q, long_q = _read(queries)
    ids, p, long_p = _read(bucket)
    least = queries.column("least").to_numpy()
    order = np.argsort(-long_p, kind="stable")
    ids, p, long_p = ids[order], p[order], long_p[order]
    exact = long_q.max(initial=0) * long_p.max(initial=0) < 2**52
    products = np.float64 if exact else np.int64
    p_product, unit = p.astype(products), p / np.maximum(long_p, 1e-300)[:, None]
    out = []
    for row in range(len(names)):
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(least[row] / (long_q[row] * long_p[0]), nan=0.0, posinf=np.inf, neginf=-np.inf) - 1e-9
        if cosine > 1:
            continue
        if cosine > HIGH_COSINE:  # |unit_f - cos * q_f| <= sin * sqrt(1 - q_f^2) for the true angle
            f = int(np.abs(q[row]).argmax())
            own = q[row, f] / long_q[row]
            far = np.sqrt(max(0.0, 1 - cosine**2)) * np.sqrt(max(0.0, 1 - own**2)) + 1e-9
            at = np.flatnonzero(unit[:, f] * np.sign(own) >= cosine * abs(own) - far)
        elif cosine > 0:
            at = np.arange(np.searchsorted(-long_p, -(least[row] / long_q[row]) * (1 - 1e-9), "right"))
        else:
            at = np.arange(len(ids))
        at = at[ids[at] != names[row]]
        score = (p_product[at] @ q[row].astype(products)).astype(np.int64)
        if len(at) > k:
            edge = np.partition(score, len(at) - k)[len(at) - k]
            keep = score >= edge
            at, score = at[keep], score[keep]
        best = np.lexsort((ids[at], -score))[:k]
        out.append((np.full(len(best), names[row]), ids[at[best]], score[best]))
    parts = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), parts, strict=True)))


def top_k_products(candidates: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query the `k` candidates with the largest inner product, ties to the smaller id.

    Both tables have `id` (long) and `vector` (array of long), all of one size. A candidate with the query's
    own id doesn't count. Returns `query_id`, `rank` from 1, `vec_id` and `score`. Rows with a null id, a
    null vector or null components take no part; of rows that repeat an id with one vector, one counts."""
    whole = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    candidates, queries = (t.select("id", "vector").where(whole).distinct() for t in (candidates, queries))
    length = F.expr("aggregate(vector, 0D, (a, x) -> a + cast(x as double) * x)")
    buckets = _blocks(candidates.withColumn("size", length), BUCKET, [F.desc("size"), F.col("id")])
    asked = _blocks(queries, BLOCK, [F.col("id")])
    blocks = [r[0] for r in asked.select("block").distinct().collect()]
    schema = "query_id long, vec_id long, score long"

    def search(asked: DataFrame, buckets: DataFrame) -> DataFrame:
        """Each block of the given queries meets each bucket in a task of its own."""
        numbers = buckets.select("block").distinct().withColumnRenamed("block", "bucket")
        numbers = [r[0] for r in numbers.collect()]
        left = asked.withColumn("bucket", F.explode(F.lit(numbers or [0])))
        right = buckets.withColumnRenamed("block", "bucket").withColumn("block", F.explode(F.lit(blocks or [0])))
        pairs = left.groupBy("block", "bucket").cogroup(right.groupBy("block", "bucket"))
        return pairs.applyInArrow(lambda a, b: _search(a, b, k) if a.num_rows and b.num_rows else _search(a.slice(0, 0), b.slice(0, 0), k), schema)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = materialize(search(asked.withColumn("least", F.lit(float("-inf"))), buckets.where("block = 0")), "first-lists")
    full = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").cast("double").alias("low")).where(f"n >= {k}")
    beat = asked.join(full.select(F.col("query_id").alias("id"), "low"), "id", "left").withColumn("least", F.coalesce("low", F.lit(float("-inf")))).drop("low")
    found = first.union(search(beat, buckets.where("block > 0")))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")
    return ranked.select("query_id", "rank", "vec_id", "score")
