"""Exact search against a full ranking."""

import math

from pyspark.sql import functions as F

from orewatch.llm import vector_search
from orewatch.llm.vector_search import nearest, nearest_embeddings


def brute_force(rows, is_query, k=10):
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for query_id, query in vectors:
        if is_query(query_id):
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id and len(v) == len(query))
            found += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 16)  # so that the few rows here fill several blocks
    rows = [(i, [float(i % 7), -float(i % 3), 0.5]) for i in range(90)]  # many ties
    rows += [(90, None), (91, [1.0, None, 2.0]), (92, [float("nan"), 1.0, 1.0]), (93, [1.0, float("inf"), 0.0]), (100, [1.0, 2.0]), (101, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    got = sorted(tuple(r) for r in nearest(frame, F.col("vec_id") % 10 == 0).collect())
    assert got == brute_force(rows, lambda i: i % 10 == 0)
    assert nearest(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert nearest(frame.where("vec_id = 10"), F.col("vec_id") % 10 == 0).count() == 0


def test_stored_embeddings(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(tuple(r) for r in nearest_embeddings(spark, sf001).collect()) == brute_force(rows, lambda i: i % 100 == 0)
