"""Near-duplicate documents by 64-bit SimHash fingerprints and a binary trie self-join.

Two documents link if their fingerprints differ in at most ``max_bits`` bits, and
linked documents form components. Documents with equal fingerprints are merged
first, so exact copies cost one row however many there are.

The trie join is dealt out by the pigeonhole principle: with the 64 bits cut into
``blocks`` parts, two fingerprints within the limit agree on at least
``blocks - max_bits`` whole parts, so each choice of that many parts is a key under
which tries are joined on their own. Inside a key, pairs of trie nodes are walked
down together, counting the bits in which they differ and dropping a pair once
it exceeds the limit. A key with many fingerprints is cut into chunks and each pair of
chunks becomes a task group of its own. Every group returns a spanning star per
local component, never all pairs.

Nulls and edge cases: a text without words has fingerprint zero, which links like
any other. Rows without doc_id get a fingerprint but no component, and link nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm.components import connected_components
from orewatch.llm.tables import broadcast_if_small, map_texts, materialize, read

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
CHUNK = 2048  # fingerprints of one key that are joined in one piece
STEP = 1 << 16  # shingles, or node pairs, handled at once


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles, repeats included, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()  # on bytes, both touch only ASCII
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], stops[:-1] + 1])
    size = min(shingle_words, len(words))
    edges = list(zip(starts[:len(words) - size + 1].tolist(), stops[size - 1:].tolist()))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(edges), STEP):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in edges[first:first + STEP]],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(edges), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    return map_texts(docs, ["doc_id"], "fingerprint long",
                     lambda: lambda text: (fingerprint(text, shingle_words),))


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking left[i] with right[i]: each node's label is a node of its component."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (up := labels[labels])).any():
            labels = up


def trie_components(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by (group, print), an index per row that is shared by linked rows of its group."""
    n = len(prints)
    labels = np.arange(n)
    edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    # A node is a run of rows with a common prefix; a pair has two nodes and the bits in which their prefixes differ.
    pairs = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)])
    for bit in range(63, -2, -1):
        sizes = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2])
        small = (sizes <= 64) | (bit < 0)
        for first in range(0, int(small.sum()), STEP):
            a, b, c, d, _ = pairs[:, small][:, first:first + STEP]
            width = d - c
            size = (b - a) * width
            pair = np.repeat(np.arange(len(a)), size)
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            left, right = a[pair] + nth // width[pair], c[pair] + nth % width[pair]
            near = (left < right) & (labels[left] != labels[right])
            left, right = left[near], right[near]
            near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
            labels = _merge(labels, left[near], right[near])
        pairs = pairs[:, ~small]
        if not pairs.size or bit < 0:
            break
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a, b, c, d, bits = pairs
        mid, other = b - (ones[b] - ones[a]), d - (ones[d] - ones[c])
        crossed = a != c  # a node paired with itself has only one mixed pair
        pairs = np.concatenate([
            np.stack([a, mid, c, other, bits]), np.stack([mid, b, other, d, bits]),
            np.stack([a, mid, other, d, bits + 1]), np.stack([mid, b, c, other, bits + 1])[:, crossed]], axis=1)
        pairs = pairs[:, (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] <= max_bits)]
    return labels


def _stars(groups: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Each linked row's id with the smallest id of its local component."""
    labels = trie_components(groups, prints, max_bits)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, ids)
    least = least[labels]
    linked = least != ids
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(least[linked])], names=["node", "other"])


def _join_tries(max_bits: int):
    """Work through a partition sorted by group, a bounded number of whole groups at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([old, new.to_numpy()]) for old, new in zip(held, batch.columns)]
            if len(held[0]) >= 4 * CHUNK:
                whole = int(np.searchsorted(held[0], held[0][-1]))
                if whole:
                    yield _stars(held[0][:whole], held[1][:whole].view(np.uint64), held[2][:whole], max_bits)
                    held = [column[whole:] for column in held]
        if len(held[0]):
            yield _stars(held[0], held[1].view(np.uint64), held[2], max_bits)
    return run


def _keys(count: int, max_bits: int) -> list[int]:
    """Bit masks to match exactly, of as many bits as keep the expected rows of a key below some hundreds."""
    blocks = max_bits + 1
    while count / 2 ** (64 * (blocks - max_bits) / blocks) > CHUNK / 4 and blocks < 2 * max_bits:
        blocks += 1
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, other) that connect the ids of all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one row per fingerprint: ``fingerprint`` and a unique ``id``.
    """
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in _keys(distinct.count(), max_bits)]
    keyed = distinct.select(
        "fingerprint", "id",
        F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(mask))
                                     .alias("part")) for i, mask in enumerate(masks)])).alias("key"))
    large = materialize(keyed.groupBy("key").count().where(F.col("count") > CHUNK)
                        .select("key", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = (keyed.join(broadcast_if_small(large), "key", "left")
             .withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn("own", chunk)
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select(F.xxhash64("key", F.least("own", "with"), F.greatest("own", "with")).alias("group"),
                     "fingerprint", "id"))
    # Sorting by the sign-flipped value puts fingerprints in the order of unsigned numbers.
    unsigned = F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)))
    return (dealt.repartition("group").sortWithinPartitions("group", unsigned)
            .mapInArrow(_join_tries(max_bits), "node long, other long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: its fingerprint (signed) and the smallest doc_id of its component."""
    prints = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    roots = connected_components(link_fingerprints(distinct, max_bits))
    labelled = materialize(distinct.join(roots, distinct.id == roots.node, "left")
                           .select(F.col("fingerprint").alias("_print"), F.coalesce("root", "id").alias("component")))
    return (prints.join(labelled, F.col("fingerprint") == F.col("_print"), "left")
            .select("doc_id", "fingerprint",
                    F.when(F.col("doc_id").isNotNull(), F.col("component")).alias("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the component it belongs to."""
    found = near_duplicates(read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
