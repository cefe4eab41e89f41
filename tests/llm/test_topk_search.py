"""Top-k search against all products."""

import numpy as np

from wattpanel.llm import topk_search


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BUCKET", 60)
    monkeypatch.setattr(topk_search, "BLOCK", 20)
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(0, 1, (300, 8)) * rng.choice([1, 5, 40], (300, 1))).astype(int)
    x[50:90] = x[50]
    x[7] = 0
    x[100:140] = x[100] + rng.integers(-1, 2, (40, 8))
    rows = [(int(k), [int(v) for v in r], 1.0) for k, r in enumerate(x)]
    odd = [(900, None, 1.0), (901, [1, None, 2, 3, 4, 5, 6, 7], 1.0), (None, rows[3][1], 1.0), rows[9]]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>, score double")
    got = topk_search.top_k_products(table, table.where("id % 5 = 0"), 12).collect()
    want = set()
    for q in range(0, 300, 5):
        best = sorted((-int(x[q] @ x[p]), p) for p in range(300) if p != q)[:12]
        want |= {(q, n + 1, p, -s) for n, (s, p) in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_few_rows(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "id long, vector array<long>")
    assert [tuple(r) for r in topk_search.top_k_products(table, table.where("id = 1")).collect()] == [(1, 1, 2, 11)]
    assert topk_search.top_k_products(table.limit(0), table.limit(0)).count() == 0
