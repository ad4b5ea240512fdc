"""Landed CSV files: schema inference, batch reads and the streaming file source.

Files are comma- (or otherwise) separated text with a header line; values with
the delimiter, quotes or line breaks are quoted with doubled quotes inside.
A record may span lines, so files are read whole (``multiLine``); gzip files
(``.csv.gz``) are decompressed by Spark's codec on the executors. Empty fields
read as NULL and no value is trimmed or re-cased.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tierflow.sources.control import FeedConfig

# Text that is a number; Java also reads suffixes such as ``7d`` as one.
NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Files older than this (relative to the newest file) are still picked up by
# the stream: feeds replay months of landed files.
STREAM_MAX_FILE_AGE = "36500d"
UNFIT = "_unfit"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

TYPE_ORDER = ("int", "bigint", "double", "timestamp", "string")
SPARK_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}


def csv_options(sep: str | None = ",") -> dict[str, str]:
    """Reader options shared by every CSV read of a feed."""
    return {
        "header": "true",
        "multiLine": "true",
        "sep": sep or ",",
        "quote": '"',
        "escape": '"',
        "mode": "PERMISSIVE",
        "timeZone": "UTC",
        "timestampFormat": TIMESTAMP_TEXT,
    }


def feed_glob(feed: FeedConfig) -> tuple[str, str]:
    """(directory, file-name glob) of a feed under its landing root."""
    return feed.source_bucket_path.rstrip("/"), feed.source_file_pattern


def resolve(root: str, feed: FeedConfig) -> str:
    """The feed's landing directory below ``root`` (config paths are relative)."""
    directory, _ = feed_glob(feed)
    if "://" in directory or directory.startswith("/"):
        return directory
    return f"{root.rstrip('/')}/{directory}"


def with_file_columns(df: DataFrame) -> DataFrame:
    """Base name, size and modification time of each record's file."""
    return df.withColumns(
        {
            "_filename": F.col("_metadata.file_name"),
            "_file_size": F.col("_metadata.file_size"),
            "_file_landed_at": F.col("_metadata.file_modification_time"),
        }
    )


def read_feed_files(
    spark: SparkSession, directory: str, pattern: str, schema: StructType, sep: str | None = ","
) -> DataFrame:
    """Batch-read every file matching ``pattern`` under ``directory`` with a fixed schema.

    Columns bind by position, so columns a feed adds at the end of later files
    read NULL from earlier files.
    """
    reader = spark.read.options(**csv_options(sep)).option("pathGlobFilter", pattern).schema(schema)
    return with_file_columns(reader.csv(directory))


def stream_feed_files(
    spark: SparkSession,
    directory: str,
    pattern: str,
    schema: StructType,
    sep: str | None = ",",
    files_per_trigger: int | None = 1,
    source_format: str = "csv",
) -> DataFrame:
    """Stream newly landed files oldest first, ``files_per_trigger`` per micro-batch."""
    reader = (
        spark.readStream.format(source_format)
        .options(**csv_options(sep))
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", STREAM_MAX_FILE_AGE)
        .option("latestFirst", "false")
        .schema(schema)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return with_file_columns(reader.load(directory))


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def stream_landed_files(
    spark: SparkSession,
    directory: str,
    pattern: str,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """A stream of landed files (path, size, arrival time), oldest first.

    Only file metadata is read: the binary content column is never selected,
    so the source lists files without opening them. Each micro-batch then
    reads its own files with the feed's CSV settings. Files without records
    (header-only files) still form a batch, so they can be audited.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFileAge", STREAM_MAX_FILE_AGE)
        .option("latestFirst", "false")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.load(directory).select(
        "path", F.col("length").alias("file_size"), F.col("modificationTime").alias("landed_at")
    )


def group_by_header(spark: SparkSession, paths: Sequence[str], sep: str | None = ",") -> dict[tuple[str, ...], list[str]]:
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        groups.setdefault(tuple(header_columns(spark, p, sep)), []).append(p)
    return groups


def read_files_by_header(
    spark: SparkSession, paths: Sequence[str], known: StructType, sep: str | None = ","
) -> DataFrame:
    """Read files binding columns by each file's own header; files sharing a header read together.

    A value that its column's type can't hold becomes NULL, and its text is kept in
    ``_unfit`` (column name and raw value), which is NULL for all other rows.
    """
    types = {f.name: f.dataType for f in known.fields}
    parts = []
    for header, group in group_by_header(spark, paths, sep).items():
        schema = StructType([StructField(c, StringType()) for c in header])
        rows = with_file_columns(spark.read.options(**csv_options(sep)).schema(schema).csv(list(group)))
        parts.append(_typed(rows, {c: types[c] for c in header if not isinstance(types.get(c, StringType()), StringType)}))
    if not parts:
        raise ValueError("no files to read")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _typed(rows: DataFrame, types: dict[str, DataType]) -> DataFrame:
    """Text columns as ``types``, with what doesn't fit in ``_unfit``."""
    values, unfit, typed = _typed_columns(tuple(types.items()))
    return rows.withColumns(values).withColumn(UNFIT, unfit).withColumns(typed).drop(*values)


@lru_cache(maxsize=64)
def _typed_columns(types: tuple[tuple[str, DataType], ...]) -> tuple[dict[str, Column], Column, dict[str, Column]]:
    """Built once for files with the same columns: an ingest needs them for every micro-batch.

    Values are read into columns of their own first, so that each text is parsed only once.
    """
    values = {f"_typed_{c}": typed_value(F.col(c), kind) for c, kind in types}
    lost = {c: F.col(c).isNotNull() & F.col(f"_typed_{c}").isNull() for c, _ in types}
    found = F.array(*(F.when(is_lost, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c, is_lost in lost.items()))
    found = F.filter(found.cast("array<struct<column_name: string, raw_value: string>>"), lambda x: x.isNotNull())
    return values, F.when(reduce(Column.__or__, lost.values(), F.lit(False)), found), {c: F.col(f"_typed_{c}") for c, _ in types}


def _is_integral(v: Column) -> Column:
    return v.rlike(r"^[+-]?[0-9]+$")


def _as_timestamp(v: Column) -> Column:
    """The time in a text of the shape of one. Dashes come first: finding them costs less than a pattern."""
    dashes = (F.substring(v, 5, 1) == "-") & (F.substring(v, 8, 1) == "-")
    return F.when(dashes & v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"), v.try_cast("timestamp"))


def typed_value(v: Column, kind: DataType) -> Column:
    """A text as a value of ``kind``; null where ``value_rank`` says that this type can't hold it."""
    name = kind.simpleString()
    if name == "timestamp":
        return _as_timestamp(v)
    if name != "double":
        return F.when(_is_integral(v), v.try_cast(kind))
    return F.when(v.rlike(NUMBER_SHAPE) | (_is_integral(v) & v.try_cast("bigint").isNotNull()), v.try_cast(kind))


def value_rank(v: Column) -> Column:
    """Rank of the narrowest type that holds one non-empty text value."""
    # Shapes come first: a cast that fails costs far more than a pattern. Most texts are settled without a cast.
    return (
        F.when(_as_timestamp(v).isNotNull(), F.lit(3))
        .when(~v.rlike(NUMBER_SHAPE.replace(r"\z", "$")), F.lit(4))
        .when(F.contains(v, F.lit(".")), F.when(v.rlike(NUMBER_SHAPE), F.lit(2)).otherwise(F.lit(4)))
        .when(_is_integral(v) & v.try_cast("int").isNotNull(), F.lit(0))
        .when(_is_integral(v) & v.try_cast("bigint").isNotNull(), F.lit(1))
        .when(v.rlike(NUMBER_SHAPE) & v.try_cast("double").isNotNull(), F.lit(2))
        .otherwise(F.lit(4))
    )


def ranks_seen(rows: DataFrame, columns: Sequence[str], by: dict[str, Column] | None = None) -> DataFrame:
    """One bit for each rank that a text column's non-empty values have, as ``ranks_0`` and so on; null without values.

    Grouped by the columns in ``by``. Ranks are found before they are aggregated: Java
    runs both in one step several times slower.
    """
    names = {f"ranks_{n}": F.col(f"`{c}`") for n, c in enumerate(columns)}
    ranks = rows.select(*(c.alias(name) for name, c in (by or {}).items()), *(F.when(v.isNotNull(), value_rank(v)).alias(name) for name, v in names.items()))
    return ranks.groupBy(*(by or {})).agg(*(F.bit_or(F.call_function("shiftleft", F.lit(1), F.col(name))).alias(name) for name in names))


def landed_files(spark: SparkSession, directory: str, pattern: str) -> list[tuple[str, str]]:
    """(path, base name) of every file matching ``pattern``, in arrival order then name.

    The listing is a metadata-only scan (file contents are not read).
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
        .select("path", F.col("modificationTime").alias("mtime"), F.col("_metadata.file_name").alias("name"))
        .orderBy("mtime", "name")
        .collect()
    )
    return [(r.path, r.name) for r in listing]


def infer_header_schemas(
    spark: SparkSession, directory: str, pattern: str, sep: str | None = ","
) -> DataFrame:
    """Infer each header column's type over every file matching ``pattern``.

    Headers may differ between files (a feed can add a column). Each file's
    header line is read through the file system; files sharing a header are
    scanned together, and one aggregate per header group classifies every
    non-empty value, keeping the narrowest type that holds them all:
    int < bigint < double, and timestamp; any mix of numbers and times, or any
    other text, is string. Returns ``column_name``, ``position`` (first
    appearance over files in arrival order, then header order) and ``data_type``.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    order: list[str] = []
    for path, _ in landed_files(spark, directory, pattern):
        header = tuple(header_columns(spark, path, sep))
        groups.setdefault(header, []).append(path)
        order.extend(c for c in header if c not in order)
    numeric: dict[str, int] = {}
    timey: dict[str, bool] = {}
    texty: dict[str, bool] = {}
    for header, paths in groups.items():
        names = [c for c in header if c]
        if not names:
            continue
        schema = StructType([StructField(c, StringType()) for c in names])
        rows = spark.read.options(**csv_options(sep)).schema(schema).csv(paths)
        seen = ranks_seen(rows, names).first()
        for c, ranks in zip(names, seen):
            numbers = (ranks or 0) & 0b111
            if numbers:
                numeric[c] = max(numeric.get(c, 0), numbers.bit_length() - 1)
            timey[c] = timey.get(c, False) or bool((ranks or 0) & 0b1000)
            texty[c] = texty.get(c, False) or bool((ranks or 0) & 0b10000)
    out = []
    for pos, c in enumerate(order, start=1):
        if texty.get(c) or (c in numeric and timey.get(c)):
            data_type = "string"
        elif timey.get(c):
            data_type = "timestamp"
        elif c in numeric:
            data_type = TYPE_ORDER[numeric[c]]
        else:
            data_type = "string"
        out.append((c, pos, data_type))
    return spark.createDataFrame(out, "column_name string, position int, data_type string")


def schema_from_inference(inferred: DataFrame) -> StructType:
    """Collect the (small) per-column result into a StructType."""
    rows = inferred.orderBy("position").collect()
    return StructType([StructField(r.column_name, SPARK_TYPES[r.data_type]) for r in rows])


def header_columns(spark: SparkSession, path: str, sep: str | None = ",") -> list[str]:
    """The header names of one file.

    Only the first line is read, through the file system's own input stream
    (decompressed by the codec its extension names), without a Spark job.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
        source = codec.createInputStream(stream) if codec is not None else stream
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(source, "UTF-8"))
        line = reader.readLine() or ""
    finally:
        stream.close()
    return next(csv.reader(io.StringIO(line.lstrip("\ufeff")), delimiter=sep or ","), [])

