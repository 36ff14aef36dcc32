"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, and all but the last return
documents again. ``run`` writes every stage's result as Parquet and reads it back, so a
lost executor never costs more than the stage at work.

Stages decide on rows, not on ids: rows with a null or repeated ``doc_id`` are documents of their own.
A null text is empty. Without a single language label in the corpus, ``lang`` stays as it is, and only texts without letters go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orewatch.llm import benchmark_overlap, bpe_automaton, language_codes, randomness_scan, simhash_trie
from orewatch.llm.tables import broadcast_if_small, materialize, read
from orewatch.session import scratch_dir, written


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a number for each row, and the same with that number as their doc_id. Written once, so numbers stay."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    return rows, rows.withColumn("doc_id", F.col("_row")).drop("_row")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose row number isn't among the rejected ones' ids."""
    rejected = materialize(rejected.select(F.col("doc_id").alias("_row")))
    return rows.join(broadcast_if_small(rejected), "_row", "left_anti").drop("_row")


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no identifiable language; the rest carry the predicted one in ``lang``."""
    if docs.where("lang IS NOT NULL").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = language_codes.train(docs)
    return language_codes.label_languages(docs, model).where("lang <> 'und'")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    rows, by_row = numbered(docs)
    groups = simhash_trie.near_duplicates(by_row).select(F.col("doc_id").alias("_row"), "component_id")
    members = materialize(rows.select("_row", "doc_id").join(groups, "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first["_row"].alias("_row"))
    return without(rows, members.join(kept, "_row", "left_anti").select(F.col("_row").alias("doc_id")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    rows, by_row = numbered(docs)
    found = benchmark_overlap.find_overlaps(by_row, read(spark, sf_dir, "benchmark"))
    return without(rows, found.where("n_hit > 0"))


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each secret."""
    found = randomness_scan.find_secrets(docs)
    text = randomness_scan.mask_secrets(F.col("text"), F.col("secrets"))
    return (found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe_automaton.encode_documents(docs)


STAGES = [
    ("language identification", identified_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secrets", masked_secrets),
    ("token ids", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = read(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
