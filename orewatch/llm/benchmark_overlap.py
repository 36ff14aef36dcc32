"""Find benchmark passages inside documents, by a prefix-filtered set join.

Each benchmark item becomes windows of consecutive words; a document word is hit
if it lies inside any occurrence of a window. A window is a set of short
shingles, and a document that contains the window contains every one of them, so
a single shingle, the prefix, is enough to find all candidates. The prefix is the
window's rarest shingle over all documents, which keeps candidates few however
common the window's other words are. A candidate must then lie within the
document (position and length bounds) and equal the window word by word.

Nulls and edge cases: a null text has no words, and an item without words has no
windows. An item without id still marks words as hit but is not listed. Rows that
repeat a doc_id are judged one by one. Columns other than the id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm.tables import ascii_lower, materialize, read

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BROADCAST_BYTES = 64 << 20

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased runs of digits, letters and anything outside ASCII, in order."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def shingle(words: Column, at: Column, size: int) -> Column:
    """Hash of the ``size`` words from position ``at``."""
    return F.xxhash64(F.lit(size), *[F.get(words, at + i) for i in range(size)])


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window with the ids of the items that hold it; a shorter item is one window."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    starts = words.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
    return (starts.groupBy(F.slice("words", F.col("start") + 1, window_words).alias("window"))
            .agg(F.collect_set("item_id").alias("item_ids")))


def _shingles_in(documents: DataFrame, sizes: list[int]) -> DataFrame:
    """One row per document word (one without a position for a document without words) and shingle size."""
    placed = documents.select("*", F.posexplode_outer("words").alias("at", "_word")).drop("_word")
    keys = [F.when(F.col("at") + size <= F.size("words"), shingle(F.col("words"), F.col("at"), size))
            for size in sizes]
    if len(keys) == 1:
        return placed.withColumn("key", keys[0])
    return placed.withColumn("key", F.explode(F.array(*keys)))


def _prefixes(windows: DataFrame, documents: DataFrame, sizes: list[int], blocks: int) -> DataFrame:
    """For each window that can occur, its rarest shingle over all documents and where in the window it is."""
    size = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    placed = windows.select("*", F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("offset"))
    key = F.coalesce(*[F.when(size == s, shingle(F.col("window"), F.col("offset"), s)) for s in sizes])
    placed = materialize(placed.withColumn("key", key))
    wanted = placed.select("key").distinct()
    counts = [
        _shingles_in(documents, sizes).select("key")
        .join(F.broadcast(wanted.where(F.pmod("key", F.lit(blocks)) == block)), "key").groupBy("key").count()
        for block in range(blocks)
    ]
    frequency = counts[0]
    for more in counts[1:]:
        frequency = frequency.unionAll(more)
    return (placed.join(frequency, "key").groupBy("window")
            .agg(F.min(F.struct("count", "key", "offset")).alias("rarest"), F.first("item_ids").alias("item_ids"),
                 F.count("*").alias("found"))
            .where(F.col("found") == F.size("window") - F.least(F.size("window"), F.lit(SHINGLE_WORDS)) + 1)
            .select("rarest.key", "rarest.offset", "window", "item_ids"))


def find_overlaps(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per document: words, words hit, and the benchmark items found, as counts and sorted ids.

    The windows are broadcast, in as many blocks as keep each below
    ``broadcast_bytes``; every block is searched over all documents.
    """
    documents = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                            words_of(F.col("text")).alias("words"))
    windows = materialize(item_windows(items, window_words))
    text_bytes = F.octet_length(F.concat_ws(" ", "window")) + 8 * F.size("item_ids") + 200
    size, lengths = windows.agg(F.sum(text_bytes * F.size("window")),
                                F.collect_set(F.least(F.size("window"), F.lit(SHINGLE_WORDS)))).first()
    sizes = sorted(lengths) or [SHINGLE_WORDS]
    blocks = 1 + (size or 0) // broadcast_bytes
    prefixes = materialize(_prefixes(windows, documents, sizes, blocks))

    start = F.col("at") - F.col("offset")
    length = F.size("window")
    same = ((start >= 0) & (start + length <= F.size("words"))
            & (F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")))
    found = None
    for block in range(blocks):
        part = F.broadcast(prefixes.where(F.pmod("key", F.lit(blocks)) == block))
        hits = (_shingles_in(documents, sizes).join(part, "key", "left")
                .withColumn("hit", F.coalesce(same, F.lit(False)))
                .where(F.col("hit") | (F.coalesce("at", F.lit(0)) == 0))
                .select("row_id", "doc_id", F.size("words").cast("long").alias("n_words"),
                        F.when(F.col("hit"), F.struct(start.alias("start"), (start + length).alias("stop")))
                        .alias("span"),
                        F.when(F.col("hit"), F.col("item_ids")).alias("item_ids")))
        found = hits if found is None else found.unionAll(hits)

    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("words"), F.lit(0).alias("edge")),
        lambda seen, span: F.struct(
            (seen.words + F.greatest(span.stop - F.greatest(span.start, seen.edge), F.lit(0))).alias("words"),
            F.greatest(seen.edge, span.stop).alias("edge")),
        lambda seen: seen.words.cast("long"))
    ids = F.array_sort(F.transform(F.array_distinct(F.flatten("item_sets")), lambda i: i.cast("string")))
    return (found.groupBy("row_id", "doc_id")
            .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"),
                 F.collect_set("item_ids").alias("item_sets"))
            .select("doc_id", "n_words", covered.alias("n_hit"), ids.alias("item_ids")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many words of them, and a digest of the items' ids."""
    found = find_overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
