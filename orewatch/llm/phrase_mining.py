"""Collocations: phrases whose words meet far more often than chance would have it, for each language.

Phrases are counted in suffix trees that end after ``LONGEST`` words. Each position of the text is
a suffix; equal suffixes are one leaf, and a phrase occurs as often as the leaves below its node
say. The trees are built apart: leaves are grouped by their first words so that no group exceeds a
budget, and a prefix with too many leaves is told apart by a further word. Within a group
the leaves arrive in order, so only the path to the current leaf is held in memory.

Only phrases that occur ``least`` times matter, and all parts of such a phrase occur as often. So
suffixes end where a part of them can't be frequent. That is known from counts of hashed phrases of
one, two and three words, which need a fixed amount of memory. Different phrases that share a hash
only make suffixes longer than needed; they never change a count.

Nulls and edge cases: a null text is empty, a null language is ``und``. Repeated rows count each
time. Texts of any length are worked through in blocks. Other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orewatch.llm.tables import materialize, read

LONGEST = 5
FILTERED = 3  # phrases of up to this many words are counted by hash first; longer ones hardly shorten suffixes further
BITS, PART = 27, 22  # hash values told apart, and those counted in one place, as powers of two
BLOCK = 1 << 21  # bytes worked on at once
HELD = 1 << 20  # hashes or phrases held before they are passed on
BUDGET = 1 << 20  # leaves of one group
BUCKETS = 1 << 16
LONG_WORD = 256
FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)

_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")], _KIND[list(b".,;:!?\n\x0b\x0c\r")] = 1, 2
_GAP = re.compile(rb"[ \t]+")
_FOLLOWING = re.compile(rb"(?:[^ \t]*[ \t]*){%d}" % (LONGEST - 1))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes, int]]:
    """Language, lower-cased texts joined by line ends, and before which byte the block's own phrases begin."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text, begin = (text.as_py() or b"").lower(), 0  # of bytes, only A-Z
            while len(text) - begin > BLOCK and (gap := _GAP.search(text, begin + BLOCK)):
                yield lang, text[begin:_FOLLOWING.match(text, gap.end()).end()], gap.end() - begin
                begin = gap.end()
            held.setdefault(lang, []).append(text[begin:])
            sizes[lang] = sizes.get(lang, 0) + len(text) - begin
            if sizes[lang] > BLOCK:
                yield lang, (data := b"\n".join(held.pop(lang))), len(data)
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, (data := b"\n".join(texts)), len(data)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Block:
    """The words of a block: where they begin and end, the piece they stand in, and their hashes."""

    powers = np.ones((1, 2), np.uint64)
    inverses = np.ones((1, 2), np.uint64)

    def __init__(self, lang: str, data: bytes, hashes: int = 1):
        values = np.frombuffer(data, np.uint8)
        kinds = _KIND[values]
        inside = np.concatenate([[False], kinds == 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.data, self.starts, self.ends = data, edges[::2], edges[1::2]
        self.pieces = np.cumsum(kinds == 2, dtype=np.int32)[self.starts]
        if len(Block.powers) < len(data):
            Block.powers = np.cumprod(np.broadcast_to(FACTORS, (len(data), 2)), 0)
            Block.inverses = np.cumprod(np.broadcast_to(np.array([pow(int(f), -1, 1 << 64) for f in FACTORS], np.uint64),
                                                        (len(data), 2)), 0)
        columns = []
        for k in range(hashes):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((values + np.uint64(1)) * Block.powers[:len(data), k])])
            columns.append((sums[self.ends] - sums[self.starts]) * Block.inverses[self.starts, k])
        self.hashes = np.stack(columns, 1)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD):  # sums of powers can't tell some long words apart
            self.hashes[i] = [xxhash.xxh64_intdigest(data[self.starts[i]:self.ends[i]], seed) for seed in range(hashes)]
        self.hashes = _mix(self.hashes + np.uint64(zlib.crc32(lang.encode())))

    def phrases(self, filters: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length: where phrases begin that may be frequent, and the hashes of all phrases."""
        open_, codes = np.ones(len(self.starts), bool), self.hashes
        for k in range(longest):
            if k:
                open_ = open_[:-1] & open_[1:] & (self.pieces[k:] == self.pieces[:-k])
                codes = _mix(codes[:-1] * np.uint64(31) + self.hashes[k:])
            if k < len(filters):
                place = codes[:, 0] >> np.uint64(64 - BITS)
                open_ = open_ & ((filters[k][place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0)
            yield open_, codes

    def phrase(self, first: int, size: int) -> bytes:
        return b" ".join([self.data[self.starts[i]:self.ends[i]] for i in range(first, first + size)])


def _unpacked(filters: list[Broadcast[bytes]]) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(packed.value), np.uint8) for packed in filters]


def _possible(texts: DataFrame, filters: list[Broadcast[bytes]], least: int) -> Broadcast[bytes]:
    """One bit for each hash value: whether phrases one word longer than those filtered so far reach ``least``. Compressed."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = _unpacked(filters), []

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            edges = np.searchsorted(values, np.arange((1 << (BITS - PART)) + 1) << PART)
            full = np.flatnonzero(np.diff(edges))
            held.clear()
            return pa.RecordBatch.from_pydict({
                "part": pa.array(full, pa.int32()),
                "hashes": [values[edges[p]:edges[p + 1]].astype("<u4").tobytes() for p in full],
                "counts": [counts[edges[p]:edges[p + 1]].astype("<u4").tobytes() for p in full]})
        for lang, data, own in _blocks(batches):
            block = Block(lang, data)
            *_, (open_, codes) = block.phrases(known, len(known) + 1)
            held.append(codes[open_ & (block.starts[:len(open_)] < own), 0] >> np.uint64(64 - BITS))
            if sum(map(len, held)) > HELD:
                yield flush()
        if held:
            yield flush()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, hashes, counts in zip(*[column.to_pylist() for column in batch.columns]):
                total = totals.setdefault(part, np.zeros(1 << PART, np.int64))
                total[np.frombuffer(hashes, "<u4") & ((1 << PART) - 1)] += np.frombuffer(counts, "<u4")
        for part, total in totals.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "bits": [np.packbits(total >= least, bitorder="little").tobytes()]})

    counted = texts.mapInArrow(count, "part int, hashes binary, counts binary")
    found = counted.repartition(1 << (BITS - PART), "part").mapInArrow(add, "part int, bits binary").toArrow()
    bits = np.zeros((1 << (BITS - PART), 1 << (PART - 3)), np.uint8)
    for part, row in zip(found["part"].to_pylist(), found["bits"]):
        bits[part] = np.frombuffer(row.as_py(), np.uint8)
    return texts.sparkSession.sparkContext.broadcast(zlib.compress(bits.tobytes(), 1))


def _leaves(texts: DataFrame, filters: list[Broadcast[bytes]]) -> DataFrame:
    """All suffixes, each as long as it may be frequent, with how often they occur: lang, words, count."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _unpacked(filters)
        held: dict[tuple[str, bytes], int] = {}

        def flush() -> pa.RecordBatch:
            langs, phrases = zip(*held)
            rows = pa.RecordBatch.from_pydict({"lang": langs, "phrase": pa.array(phrases, pa.binary()), "count": list(held.values())})
            held.clear()
            return rows
        for lang, data, own in _blocks(batches):
            block = Block(lang, data, 2)
            sizes, keys = np.zeros(len(block.starts), np.int8), np.zeros((len(block.starts), 2), np.uint64)
            for open_, codes in block.phrases(known, LONGEST):
                sizes[:len(open_)] += open_
                keys[:len(open_)][open_] = codes[open_]
            mine = np.flatnonzero(block.starts < own)
            mine = mine[np.lexsort((keys[mine, 1], keys[mine, 0]))]
            new = np.flatnonzero(np.concatenate([[True], (keys[mine[1:]] != keys[mine[:-1]]).any(1)])[:len(mine)])
            for first, count in zip(mine[new].tolist(), np.diff(new, append=len(mine)).tolist()):
                leaf = lang, block.phrase(first, int(sizes[first]))
                held[leaf] = held.get(leaf, 0) + count
            if len(held) > HELD:
                yield flush()
        if held:
            yield flush()

    leaves = texts.mapInArrow(cut, "lang string, phrase binary, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    words = F.array_remove(F.split(F.col("phrase").cast("string"), " "), "")
    return materialize(leaves.select("lang", words.alias("words"), "count"))


def group_prefixes(leaves: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Number the groups of leaves with the same first words: adds ``group``, and ``depth``, the words that all its prefixes have.

    Prefixes are dealt into at most BUCKETS buckets, whose sizes fit the driver at any size of
    the corpus. Buckets are packed into groups up to the budget; the leaves of one beyond it are dealt anew by one more word.
    """
    leaves, groups = leaves.withColumns({"group": F.lit(None).cast("int"), "depth": F.lit(None).cast("int")}), 0
    for depth in range(1, LONGEST + 1):
        bucket = F.pmod(F.xxhash64("lang", F.slice("words", 1, depth)), F.lit(BUCKETS)).cast("int")
        sizes = leaves.where("group IS NULL").groupBy(bucket.alias("_bucket")).count().orderBy("_bucket").collect()
        packed, room = [], 0
        for row in sizes:
            if row["count"] <= budget or depth == LONGEST:
                if row["count"] > room:
                    groups, room = groups + 1, budget
                room -= row["count"]
                packed.append((row["_bucket"], groups))
        table = leaves.sparkSession.createDataFrame(packed, "_bucket int, _group int")
        joined = leaves.withColumn("_bucket", F.when(F.col("group").isNull(), bucket)).join(F.broadcast(table), "_bucket", "left")
        leaves = joined.select("lang", "words", "count", F.coalesce("group", "_group").alias("group"),
                               F.when(F.col("_group").isNotNull(), depth).otherwise(F.col("depth")).alias("depth"))
        if len(packed) == len(sizes):
            break
    return leaves


def count_nodes(grouped: DataFrame, least: int) -> DataFrame:
    """Build the tree of each group and return its nodes' totals: lang, phrase, size, count. The root's phrase is empty."""
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list = []  # group, language and words that lead to the open leaf
        sums: list[int] = []  # leaves below each open node; the first is the root of the language
        shared = 0  # words that other groups' prefixes may begin with as well
        found: list[tuple] = []

        def close(keep: int) -> None:
            while len(path) > max(keep, 1):
                total = sums.pop()
                size = len(path) - 2
                if total >= least or size < shared:
                    found.append((path[1], " ".join(path[2:]), size, total))
                if size:
                    sums[-1] += total
                path.pop()
        columns = ["lang", "phrase", "size", "count"]
        schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("count", pa.int64())])

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], schema.field(i).type) for i in range(4)], names=columns)
            found.clear()
            return batch
        for batch in batches:
            for group, lang, words, depth, count in zip(*[column.to_pylist() for column in batch.columns]):
                leaf, same = [group, lang, *words], 0
                while same < min(len(leaf), len(path)) and leaf[same] == path[same]:
                    same += 1
                close(same if same > 1 else 0)
                if same < 2:
                    path[:], shared = [group], depth
                sums.extend([0] * (len(leaf) - len(path)))
                path.extend(leaf[len(path):])
                sums[-1] += count
            yield rows()
        close(0)
        yield rows()

    order = ["group", "lang", "words"]
    nodes = (grouped.select(*order, "depth", "count").repartition("group").sortWithinPartitions(*order)
             .mapInArrow(totals, "lang string, phrase string, size int, count long"))
    return nodes.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count"))


def count_phrases(docs: DataFrame, least: int = 100, budget: int = BUDGET) -> DataFrame:
    """Per language, all phrases of up to LONGEST words that occur ``least`` times, and the number of all words as phrase ''."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    filters: list[Broadcast[bytes]] = []
    for _ in range(FILTERED):
        filters.append(_possible(texts, filters, least))
    nodes = count_nodes(group_prefixes(_leaves(texts, filters), budget), least)
    return materialize(nodes.where((F.col("count") >= least) | (F.col("size") == 0)))


def collocations(counts: DataFrame, limit: int, absorbed: int = 100) -> DataFrame:
    """The highest-scoring phrases of two and more words of each language.

    A phrase scores by its weakest cut: how much more often its two parts meet than independent
    parts would, in thousandths. A phrase is left out if a longer one around it occurs at least ``absorbed``
    percent as often.
    """
    phrases = counts.where("size > 0")
    candidates = counts.where("size > 1").withColumnRenamed("count", "a")
    words = F.split("phrase", " ")
    inner = F.expr("""flatten(transform(sequence(2, size - 1), m ->
        transform(sequence(1, size - m + 1), i -> array_join(slice(words, i, m), ' '))))""")
    around = (candidates.where("size > 2").withColumn("words", words).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (candidates.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(F.lit(100) * F.col("longer") < F.lit(absorbed) * F.col("a"), F.lit(True))))
    cuts = (kept.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left_part"),
                    F.expr("substring_index(phrase, ' ', k - size)").alias("right_part")))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = (cuts.join(part("left_part", "l"), ["lang", "left_part"]).join(part("right_part", "r"), ["lang", "right_part"])
            .join(counts.where("size = 0").select("lang", F.col("count").alias("n")), "lang"))
    wide = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"(1000 * {wide('a')} * {wide('n')}) DIV ({wide('l')} * {wide('r')})")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return _top(scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), limit)


def _top(scored: DataFrame, limit: int) -> DataFrame:
    """Rank within shares of a language first, so that no task ranks all of its phrases."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    nth: Column = F.row_number()
    share = F.pmod(F.xxhash64("phrase"), F.lit(256))
    leaders = scored.withColumn("rank", nth.over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= limit)
    ranked = leaders.withColumn("rank", nth.over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= limit)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return collocations(count_phrases(read(spark, tables_dir, "documents")), 2000)
