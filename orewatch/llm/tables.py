"""Shared pieces of the text operators: reading tables, cutting lineage, bounded samples, small joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orewatch.session import checkpoint_root

BROADCAST_ROWS = 2_000_000  # of one or two numbers each: some tens of MB


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(frame: DataFrame) -> DataFrame:
    """The same rows, written to the cluster's shared checkpoint folder, so a lost executor costs a re-read."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialized table of narrow rows for broadcast if it has few rows; else joins shuffle it."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that on pure ASCII texts, and faster."""
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def id_bucket(column: Column, buckets: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``buckets``: a stable split into folds."""
    return F.crc32(column.cast("string")) % buckets


def sample_per_group(rows: DataFrame, key: str, group: str, size: int) -> DataFrame:
    """At most ``size`` rows of each group, chosen by a hash of the key, the same ones in every run.

    A large group is first thinned to about twice as many rows by their hashes, so that
    ranking them never gathers a whole group in one task. For this the groups' sizes are
    broadcast; groups must be few, as the classes of a label are.
    """
    counts = rows.groupBy(group).agg(F.count("*").alias("_count"))
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 30)) * F.col("_count") < 2 * size * (1 << 30)
    rows = rows.join(F.broadcast(counts), group).where(drawn).select(rows.columns)
    order = Window.partitionBy(group).orderBy(F.xxhash64(key), key)
    return rows.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= size).drop("_nth")


def map_texts(docs: DataFrame, keys: list[str], schema: str,
              start: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """Apply a Python function to the ``text`` of each row, in Arrow batches.

    ``start`` runs once in each task and returns the function, which returns the
    values of the columns in ``schema`` that follow ``keys``.
    """
    selected = docs.select(*dict.fromkeys([*keys, "text"]))
    place = selected.columns.index("text")
    key_types = ", ".join(f"`{k}` {selected.schema[k].dataType.simpleString()}" for k in keys)
    result = f"{key_types}, {schema}"
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            values = [function(text.as_py()) for text in batch.column(place)]
            columns = [pa.array(column) for column in zip(*values)] if values else [pa.array([])] * len(names)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], *columns], names=[*keys, *names])

    return selected.mapInArrow(run, result)
