"""Parquet inputs of a run, read with declared schemas.

Each input lives as ``<base_dir>/<name>.parquet``. Reading with the declared schema keeps
column types stable and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "company_tickers": T.StructType([
        T.StructField("entry_key", T.StringType()),
        T.StructField("cik_str", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("title", T.StringType()),
    ]),
    "filing_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker_or_cik", T.StringType()),
        T.StructField("form_type", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]),
    "submissions": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "responses": T.StructType([
        T.StructField("call_id", T.LongType()),
        T.StructField("filing_id", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("call_type", T.StringType()),
        T.StructField("response_text", T.StringType()),
        T.StructField("logprobs", T.ArrayType(T.DoubleType())),
        T.StructField("call_time_seconds", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("called_at", T.TimestampType()),
    ]),
    "cleaned_texts": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]),
    "extraction_queries": T.StructType([
        T.StructField("query_id", T.IntegerType()),
        T.StructField("query", T.StringType()),
    ]),
    "statement_keywords": T.StructType([
        T.StructField("keyword", T.StringType()),
        T.StructField("statement", T.StringType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables get their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_staged_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a staged archive folder as a file listing shaped like ``submissions``.

    Uses Spark's binary-file source with recursive lookup, so a tree with or without the
    ``sec-edgar-filings`` wrapper folder yields the same columns as the stored listing.
    """
    from pyspark.sql import functions as F

    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("modification_time"),
            F.col("length"),
            F.col("content"),
        )
    )
