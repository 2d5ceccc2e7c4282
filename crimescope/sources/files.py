"""CSV and JSON sources and sinks, including keyed JSON documents and position-based CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Texts keep their spaces, quotes and line breaks through a CSV file.
CSV_TEXT = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Readers that allow line breaks in texts take a CSV file whole, so files stay small: some 20 MB of report lines.
RECORDS_PER_FILE = 100_000


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             line_breaks: bool = True) -> DataFrame:
    """A headed CSV; every column is text unless a schema is given.

    Texts with line breaks in them tie each file to one task.  Without ``line_breaks`` a large file is split
    and read by many tasks.
    """
    reader = spark.read.options(**CSV_TEXT, multiLine=line_breaks)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_positional_scan(spark: SparkSession, path: str, positions: Sequence[int], schema: T.StructType) -> DataFrame:
    """A headed CSV read by column position: the header is skipped and the fields at
    ``positions`` (0-based) become the schema's columns, cast to its types (NULL when they do not convert).
    """
    raw = csv_scan(spark, path)
    cols = raw.columns
    return raw.select(*[F.col(f"`{cols[p]}`").try_cast(field.dataType).alias(field.name)
                        for p, field in zip(positions, schema.fields)])


def csv_sink(df: DataFrame, path: str, index: bool = False) -> None:
    """Writes a headed CSV folder, replacing any earlier one; ``index=True`` adds an unnamed
    leading index column numbered from 0, as spreadsheet exports carry.  No file has more than
    ``RECORDS_PER_FILE`` records, so that many tasks can read a large table back."""
    out = df
    if index:
        from crimescope.operators.windows import sequential_id
        numbered = sequential_id(df, [F.col(c).asc_nulls_first() for c in df.columns], id_col="_index")
        out = numbered.select((F.col("_index") - 1).alias(""), *[F.col(c) for c in df.columns])
    out.write.mode("overwrite").options(**CSV_TEXT, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def json_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              multi_line: bool = False) -> DataFrame:
    """JSON records, one per line, or whole documents holding an array of records."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_sink(df: DataFrame, path: str) -> None:
    """Writes JSON records (NULL fields kept), replacing any earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def keyed_json_sink(df: DataFrame, path: str, key: str, shards: int | None = None,
                    records_per_document: int = 50_000) -> None:
    """Writes records as keyed JSON documents ``{key: record, ...}``.

    Records are hashed by key into ``shards`` documents (by default enough for at most about
    ``records_per_document`` records each), each a file of its own, so no document grows with the
    data or passes through a single task.  ``shards=1`` writes one document, for bounded records.
    """
    n = shards or max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // records_per_document))
    record = F.struct(*[F.col(c) for c in df.columns if c != key])
    docs = (df.withColumn("_shard", F.pmod(F.xxhash64(F.col(key)), F.lit(n)))
            .groupBy("_shard")
            .agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col(key).cast("string"), record))))
                 .alias("value")))
    docs.write.mode("overwrite").partitionBy("_shard").text(path)


def keyed_json_scan(spark: SparkSession, path: str, schema: T.StructType, where: dict | None = None) -> DataFrame:
    """Reads keyed JSON documents, drops the keys, and keeps the records whose fields equal ``where``."""
    docs = spark.read.text(path, wholetext=True)
    records = docs.select(F.explode(F.map_values(
        F.from_json("value", T.MapType(T.StringType(), schema)))).alias("r")).select("r.*")
    for name, value in (where or {}).items():
        records = records.filter(F.col(name) == F.lit(value))
    return records
