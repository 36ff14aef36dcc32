"""Parsing raw landing CSV files, held one text line per row, into typed tables.

The landing store keeps each file as rows ``(file_path, line_no, line)``.  A
file's first line is its header, and columns bind by header name, so feeds
whose columns come in another order, or with any number of others, parse the same.
Parsing runs entirely in built-in expressions: a pattern splits a line
(double-quote quoting, doubled quotes inside quotes), the header row of each file is joined on ``file_path``,
and values are typed with guarded casts so a bad value becomes NULL while its
row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orewatch.functions import strip_ws
from orewatch.schemas import FEEDS

# Field texts that mean "no value", exactly as written.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NaN"]

# One field with the comma before it: quoted, with doubled quotes inside, or plain.
FIELD_PATTERN = r',(?:"[^"]*+(?:""[^"]*+)*+"|[^,]*+)'

DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$"
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def split_fields(text: Column) -> Column:
    """The comma-separated, double-quoted fields of a line as an array of strings."""
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(0))
    quoted = lambda f: F.replace(F.substring(f, F.lit(3), F.length(f) - 3), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(f.startswith(',"') & f.endswith('"') & (F.length(f) > 2), quoted(f))
                       .otherwise(F.substring(f, F.lit(2), F.length(f))))


def missing_to_null(v: Column) -> Column:
    return F.when(~v.isin(MISSING_TOKENS), v)


def parse_double(v: Column) -> Column:
    """Decimal text as a double; anything else NULL."""
    return F.when(v.rlike(DECIMAL_PATTERN), F.trim(v).try_cast("double"))


def parse_integral(v: Column) -> Column:
    """A number that must be integral (``1.0`` gives 1, ``1.5`` gives NULL)."""
    d = parse_double(v)
    return F.when(d == F.floor(d), d.try_cast("int"))


def parse_timestamp(v: Column) -> Column:
    """``YYYY-MM-DD[T ]HH:MM:SS`` with an optional zone suffix that is dropped (wall clock kept)."""
    wall = F.concat_ws(" ", F.regexp_extract(v, TIMESTAMP_PATTERN, 1), F.regexp_extract(v, TIMESTAMP_PATTERN, 2))
    return F.when(v.rlike(TIMESTAMP_PATTERN), wall.try_cast("timestamp_ntz"))


def parse_date(v: Column) -> Column:
    return F.when(v.rlike(DATE_PATTERN), v.try_cast("date"))


def _typed(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DoubleType):
        return parse_double(v)
    if isinstance(dtype, T.IntegerType):
        return parse_integral(v)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp(v)
    if isinstance(dtype, T.DateType):
        return parse_date(v)
    return v


def feed_files(feed_lines: DataFrame, feed_name: str) -> DataFrame:
    """The landing lines of every file named ``feed_name``."""
    return feed_lines.where(F.col("file_path").endswith("/" + feed_name))


def bound_text(fields: Column, header: Column, name: str) -> Column:
    """The text of column ``name`` in a line's ``fields``; NULL if it is missing."""
    pos = F.array_position(header, name).cast("int")
    return missing_to_null(F.when(pos > 0, F.try_element_at(fields, pos)))


def bind_columns(fields: Column, header: Column, schema: T.StructType) -> list[Column]:
    """Typed columns of ``schema`` picked from a line's ``fields`` by the file's ``header`` names."""
    return [_typed(bound_text(fields, header, field.name), field.dataType).cast(field.dataType).alias(field.name)
            for field in schema.fields]


def header_names(fields: Column) -> Column:
    return F.transform(fields, lambda h: strip_ws(h))


def split_lines(feed_lines: DataFrame) -> DataFrame:
    """Every non-header line with its ``_fields`` and the ``_header`` names of its file.

    Each file's header row is joined back onto its lines by ``file_path``.
    """
    lines = feed_lines.select("file_path", "line_no", clean_line(F.col("line")).alias("_line"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", header_names(split_fields(F.col("_line"))).alias("_header"))
    return (lines.where(F.col("line_no") > 1).join(headers, "file_path", "left")
            .withColumn("_fields", split_fields(F.col("_line"))))


def parse_feed(feed_lines: DataFrame, feed_name: str, schema: T.StructType) -> DataFrame:
    """Typed rows of every ``feed_name`` file: ``file_path, line_no`` and ``schema``'s columns.

    One row per non-header line, repeated lines included.
    """
    data = split_lines(feed_files(feed_lines, feed_name))
    return data.select("file_path", "line_no", *bind_columns(F.col("_fields"), F.col("_header"), schema))


def feed_rejects(feed_lines: DataFrame) -> DataFrame:
    """Every value that is present in a landing file but can't be read as its column's type.

    One row per such field, for all feeds in one scan. With the missing-value texts and missing
    fields, these rows account for every NULL in the typed columns of the parsed feeds.
    """
    fields, header = F.col("_fields"), F.col("_header")

    def rejected(schema: T.StructType) -> Column:
        cells = []
        for field in schema.fields:
            if not isinstance(field.dataType, T.StringType):
                text = bound_text(fields, header, field.name)
                unreadable = text.isNotNull() & _typed(text, field.dataType).cast(field.dataType).isNull()
                cells.append(F.when(unreadable, F.struct(F.lit(field.name).alias("column_name"), text.alias("raw_value"))))
        return F.filter(F.array(*cells), lambda cell: cell.isNotNull())

    feed = F.substring_index("file_path", "/", -1)
    cells = F.coalesce(*[F.when(feed == name, rejected(schema)) for name, (_, schema) in FEEDS.items()])
    return split_lines(feed_lines.where(feed.isin(list(FEEDS)))).select("file_path", "line_no", F.inline(cells))


def feed_cells(feed_lines: DataFrame) -> DataFrame:
    """Every present value of every known feed by file, line and column name as the header writes it.

    ``declared`` tells whether the feed's schema has the column; values of others are kept here and nowhere else.
    Of columns with the same name the first counts.
    """
    cells = _named_headers(feed_lines).select("file_path", F.posexplode("names").alias("_i", "column_name"), "names", "expected").where(
        F.array_position("names", F.col("column_name")) == F.col("_i") + 1)
    columns = cells.groupBy("file_path").agg(F.collect_list(F.struct(
        "_i", "column_name", F.array_contains("expected", F.col("column_name")).alias("declared"))).alias("columns"))
    lines = feed_lines.where("line_no > 1").select("file_path", "line_no", split_fields(clean_line(F.col("line"))).alias("_fields"))
    values = F.transform("columns", lambda c: F.struct(
        c.column_name.alias("column_name"), c.declared.alias("declared"), missing_to_null(F.get("_fields", c["_i"])).alias("value")))
    return lines.join(columns, "file_path").select("file_path", "line_no", F.inline(values)).where("value IS NOT NULL")


def _named_headers(feed_lines: DataFrame) -> DataFrame:
    """Per file of a known feed, the ``names`` in its header (none without one) and the ``expected`` ones."""
    feed = F.substring_index("file_path", "/", -1)
    expected = F.coalesce(*[F.when(feed == name, F.array(*[F.lit(f.name) for f in schema.fields])) for name, (_, schema) in FEEDS.items()])
    header = F.max(F.when(F.col("line_no") == 1, F.col("line")))
    files = feed_lines.where(feed.isin(list(FEEDS))).groupBy("file_path").agg(header.alias("header"))
    return files.select("file_path", F.coalesce(split_fields(clean_line(F.col("header"))), F.array().cast("array<string>")).alias("names"),
                        expected.alias("expected"))


def feed_column_drift(feed_lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Per file and column that its header names or its feed declares: its place, and how many lines fill it.

    ``cells`` are the stored ``feed_cells``.
    """
    columns = _named_headers(feed_lines).select("file_path", "names", "expected", F.explode(F.array_union("names", "expected")).alias("column_name"))
    place = F.array_position("names", F.col("column_name")).cast("int")
    filled = cells.groupBy("file_path", "column_name").agg(F.count("*").alias("filled"))
    return columns.join(filled, ["file_path", "column_name"], "left").select(
        "file_path", "column_name", F.when(place > 0, place).alias("position"),
        F.array_contains("expected", F.col("column_name")).alias("declared"), F.coalesce("filled", F.lit(0)).alias("filled"))


def parse_whole_files(files: DataFrame, schema: T.StructType, path_col: str = "file_path",
                      text_col: str = "value") -> DataFrame:
    """Typed rows from whole-file rows (one row per file holding its full text).

    The header is the file's first line, so parsing needs no join and works on
    a stream as well as on a batch.  One final line break ends the last line
    rather than starting an empty one.
    """
    all_lines = F.split(F.regexp_replace(F.col(text_col), "\n$", ""), "\n")
    header = header_names(split_fields(clean_line(F.element_at(all_lines, 1))))
    exploded = files.select(F.col(path_col).alias("file_path"), header.alias("_header"),
                            F.posexplode(all_lines).alias("_i", "_line"))
    data = exploded.where(F.col("_i") > 0).select(
        "file_path", (F.col("_i") + 1).cast("int").alias("line_no"), "_header",
        split_fields(clean_line(F.col("_line"))).alias("_fields"))
    return data.select("file_path", "line_no", *bind_columns(F.col("_fields"), F.col("_header"), schema))


def read_landing_lines(spark, path: str, relative_to: str | None = None) -> DataFrame:
    """Landing CSV files on storage as ``(file_path, line_no, line)`` rows.

    ``path`` is a folder or glob of files.  Each file is read whole by one task
    (files are bounded batches) and split into numbered lines, so every loader
    and parser that takes landing lines also takes real files.  With
    ``relative_to``, ``file_path`` is given relative to that folder.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), "value")
    if relative_to:
        prefix = relative_to.rstrip("/") + "/"
        at = F.instr("file_path", prefix)
        rel = F.expr(f"substr(file_path, instr(file_path, '{prefix}') + {len(prefix)})")
        files = files.withColumn("file_path", F.when(at > 0, rel).otherwise(F.col("file_path")))
    all_lines = F.split(F.regexp_replace("value", "\n$", ""), "\n")
    return files.select("file_path", F.posexplode(all_lines).alias("_i", "line")).select(
        "file_path", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def _feed_schema(feed_name: str) -> T.StructType:
    return FEEDS[feed_name][1]


def parse_telemetry_feed(feed_lines: DataFrame) -> DataFrame:
    return parse_feed(feed_lines, "telemetry.csv", _feed_schema("telemetry.csv"))


def parse_downtime_feed(feed_lines: DataFrame) -> DataFrame:
    return parse_feed(feed_lines, "downtime_events.csv", _feed_schema("downtime_events.csv"))


def parse_equipment_feed(feed_lines: DataFrame) -> DataFrame:
    return parse_feed(feed_lines, "equipment_metadata.csv", _feed_schema("equipment_metadata.csv"))


def parse_targets_feed(feed_lines: DataFrame) -> DataFrame:
    return parse_feed(feed_lines, "benchmarks.csv", _feed_schema("benchmarks.csv"))


def parse_assay_feed(feed_lines: DataFrame) -> DataFrame:
    return parse_feed(feed_lines, "lab_assays.csv", _feed_schema("lab_assays.csv"))


def parse_price_feed(feed_lines: DataFrame) -> DataFrame:
    return parse_feed(feed_lines, "power_prices.csv", _feed_schema("power_prices.csv"))
