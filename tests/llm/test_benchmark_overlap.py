"""Benchmark passages in documents, against a brute-force search over windows."""

import hashlib
import re

import pytest

from orewatch.llm.benchmark_overlap import benchmark_overlap, find_overlaps

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute_force(docs, items, size=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for start in range(max(len(words) - size, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[start:start + size]), set()).add(item)
    rows = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for length in {len(w) for w in windows}:
            for start in range(len(words) - length + 1):
                window = tuple(words[start:start + length])
                if window in windows:
                    hit |= set(range(start, start + length))
                    found |= windows[window]
        ids = sorted(str(i) for i in found if i is not None)
        rows.append((doc_id, len(words), len(hit), ids))
    return sorted(rows, key=str)


ITEM = "one Two three four five six seven eight nine ten eleven twelve"
DOCS = [
    (1, "before. " + ITEM.upper() + " after"), (2, "one two three four five six seven eight nine"), (3, None),
    (4, ""), (5, "... !!"), (6, "word " * 3000 + ITEM + " " + ITEM + " word" * 3000), (7, "word word"),
    (8, "über ÜBER straße"), (8, "über ÜBER straße"), (None, ITEM),
]
ITEMS = [(10, ITEM), (9, ITEM), (11, "word word"), (12, "über Über"), (13, None), (14, ""), (None, "nine ten"), (15, "straße")]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 500])
def test_matches_brute_force_on_odd_rows(spark, broadcast_bytes):
    docs = spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, item_ids string")
    items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, words string")
    got = find_overlaps(docs, items, broadcast_bytes=broadcast_bytes)
    assert sorted((tuple(r) for r in got.collect()), key=str) == brute_force(DOCS, ITEMS)


def test_empty_tables(spark):
    docs, items = "doc_id long, text string", "item_id long, text string"
    assert find_overlaps(spark.createDataFrame([], docs), spark.createDataFrame(ITEMS, items)).count() == 0
    assert find_overlaps(spark.createDataFrame(DOCS, docs), spark.createDataFrame([], items)).count() == len(DOCS)


def test_matches_brute_force_on_stored_documents(spark, sf001):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*columns).collect()]
    expected = [(d, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
                for d, n, hit, ids in brute_force(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))]
    got = sorted((tuple(r) for r in benchmark_overlap(spark, sf001).collect()), key=str)
    assert got == sorted(expected, key=str)
    assert any(row[-1] for row in got)
