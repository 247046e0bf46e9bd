"""Lossless CSV reads and writes, and helpers for reading text files with line numbers."""

from __future__ import annotations

import csv
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    sort_array,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from tillmark.errors import SchemaMismatchError
from tillmark.sources.literals import literal_table
from tillmark.sources.scratch import materialize

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files with headers and read them back. Nulls are written as empty fields, empty strings as ``""``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path, lineSep="\n")
    return _reader(df.sparkSession).csv(path, df.schema, lineSep="\n")


def read_by_header(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> DataFrame:
    """Read the schema's columns from well-formed CSV files by exact header name, regardless of column order.

    A missing or duplicate column fails immediately; a malformed record fails when it is read.
    """
    result_df = literal_table(spark, [], schema)
    for header, files in _group_files_by_header(spark, path):
        (names,) = csv.reader([header.removeprefix("\ufeff")])
        if invalid_columns := [name for name in schema.names if names.count(name) != 1]:
            raise SchemaMismatchError(
                f"{files[0]}: column {', '.join(invalid_columns)} is missing from the header, or repeated"
            )
        fields = [
            schema[n] if n in schema.names else StructField(f"_{i}", StringType())
            for i, n in enumerate(names)
        ]
        # An explicit line separator preserves carriage returns inside fields.
        line_sep = None if header.endswith("\r") else "\n"
        df = _reader(spark).csv(
            path, StructType(fields), lineSep=line_sep, multiLine=multi_line
        )
        result_df = result_df.union(
            df.filter(col("_metadata.file_path").isin(files)).select(schema.names)
        )
    return result_df


def _reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads "" as null by default; a nullValue that never occurs keeps empty strings distinct from nulls.
    return spark.read.options(**_CSV_OPTIONS, nullValue=uuid4().hex, mode="FAILFAST")


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    df = (
        read_text_blocks(spark.read, path)
        .filter("block = 0")
        .withColumn("serial", monotonically_increasing_id())
    )
    headers_df = df.groupBy("file_path").agg(
        min_by("line_text", "serial").alias("header")
    )
    return sorted(
        headers_df.groupBy("header")
        .agg(sort_array(collect_list("file_path")))
        .collect()
    )


def read_text_blocks(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read text files as one row per line, with the source file and block offset."""
    return reader.text(path, lineSep="\n").select(
        col("_metadata.file_path"),
        expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def with_line_numbers(blocks_df: DataFrame) -> DataFrame:
    """Add per-file line numbers. Blocks are numbered separately, so large files stay split across partitions."""
    lines_df = materialize(
        blocks_df.withColumn("serial", monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            "file_path",
            "block",
            (F.sum("size").over(cumulative_window) - col("last_serial")).alias("shift"),
        )
    )
    return lines_df.join(offsets_df, ["file_path", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )
