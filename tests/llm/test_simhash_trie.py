"""SimHash near-duplicates against brute-force fingerprints, distances and components."""

import re

import numpy as np
import pytest
import xxhash

from orewatch.llm import simhash_trie
from orewatch.llm.components import connected_components
from orewatch.llm.simhash_trie import fingerprint, near_duplicate_documents, near_duplicates, trie_components


def brute_fingerprint(text, size=4):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(prints, max_bits=4):
    """Smallest id reachable from each id, for a dict of id to fingerprint."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits)
            changed |= least < label[i]
            label[i] = min(least, label[i])
    return label


@pytest.mark.parametrize("text", [None, "", " \t ", "One", "one two THREE", "a b c d e f g", "É é x y\nz w", "a b " * 70000])
def test_fingerprint(text):
    assert fingerprint(text) & (2**64 - 1) == brute_fingerprint(text)


def test_trie_walk_finds_all_components():
    rng = np.random.default_rng(3)
    centers = rng.integers(0, 2**64, 12, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 6))) for _ in range(600)], np.uint64)
    prints = np.unique(centers[rng.integers(0, 12, 600)] ^ flips)
    labels = trie_components(np.zeros(len(prints), np.int64), prints, 4)
    expected = brute_components(dict(enumerate(prints.tolist())))
    assert len(set(zip(labels.tolist(), expected.values()))) == len(set(labels.tolist())) == len(set(expected.values()))


def test_components_of_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(100, 140)]
    star = [(7, i) for i in range(1, 30)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(chain + star + [(50, 50)], "node long, other long")).collect())
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 1 for i in range(1, 30)}}


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(simhash_trie, "CHUNK", 4)  # so that the few rows here are cut into chunks
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(base[:i] + ["other"] + base[i + 1:])) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "  "), (103, rows[5][1]), (104, rows[5][1]), (None, rows[5][1]), (105, "alone")]
    got = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in got if r.doc_id is not None}
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == {None: None, **brute_components(prints)}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    prints = {i: fingerprint(text) & (2**64 - 1) for i, text in texts.items()}
    expected = brute_components(prints)
    got = near_duplicate_documents(spark, sf001).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert len(set(expected.values())) < len(expected)
