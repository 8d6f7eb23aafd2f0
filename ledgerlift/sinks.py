"""Writers and readers for the outputs of a run.

CSV is the export format (with a header row, empty strings kept distinct from nulls,
and surrounding spaces preserved); Parquet is used between stages and for zones that
later jobs read. Readers always pass the declared schema, so partition values such as
``year=03`` come back as the strings they were written as.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

NULL_TOKEN = "\\N"
# Empty strings keep Spark's defaults: written as a quoted "" and read back as "", while a
# null is written as the null token; a bare empty field would read back as null. A text
# value equal to the null token itself reads back as null.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_TOKEN,
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Map columns cannot go to CSV; write them as JSON text."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.MapType, T.ArrayType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = _csv_ready(df).write.mode(mode).options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)


def csv_schema(df: DataFrame) -> T.StructType:
    """The schema a CSV export of ``df`` is read back with (complex columns as strings)."""
    fields = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.MapType, T.ArrayType, T.StructType)):
            fields.append(T.StructField(field.name, T.StringType()))
        else:
            fields.append(field)
    return T.StructType(fields)


def write_csv_and_read_back(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Export as CSV, then return the export as read back with the declared schema."""
    schema = csv_schema(df)
    write_csv(df, path, partition_by)
    back = read_csv(spark, path, schema)
    return back.select(*[f.name for f in schema.fields])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def write_parquet_and_read_back(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    schema = df.schema
    write_parquet(df, path, partition_by)
    return read_parquet(spark, path, schema)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` so that only the partitions it holds are replaced (dynamic overwrite).

    Rewriting a partition (a run, a batch) therefore replaces its rows instead of adding
    a second copy, which makes reruns and restarts idempotent.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def append_call_log(call_log: DataFrame, path: str, run_id: str) -> bool:
    """Add one run's call log to the history partitioned by run_id; rerunning replaces it.

    A failed write is logged and reported as False; it never fails the run.
    """
    try:
        replace_partitions(call_log.withColumn("run_id", F.lit(run_id)), path, ["run_id"])
        return True
    except Exception as exc:  # the history is an audit aid; losing one write must not stop a run
        log.warning("call log history write for run %s failed: %s", run_id, exc)
        return False


# --- the outputs of a run, each with its fixed format and layout ---------------------

def write_catalog(catalog: DataFrame, path: str) -> None:
    """The filing catalog as CSV with a header row."""
    write_csv(catalog, path)


def write_raw_filings(filings: DataFrame, path: str) -> None:
    """Decoded filings as Parquet partitioned by form and two-digit year (read back with a schema)."""
    write_parquet(filings, path, ["form_type", "year"])


def write_passages(passages: DataFrame, path: str) -> None:
    """One passage row per filing, as Parquet, so extraction can restart from it."""
    write_parquet(passages, path)


def write_call_log(call_log: DataFrame, path: str, run_id: str) -> bool:
    """Add a run's call log to the history; see ``append_call_log``."""
    return append_call_log(call_log, path, run_id)


def write_facts(facts: DataFrame, path: str, by: list[str] | None = None) -> None:
    """Facts as CSV with a header; ``by`` splits the export (per pass, per ticker) into folders.

    Reading the folder root gives the combined facts, each folder one part of them.
    """
    write_csv(facts, path, partition_by=by)


def write_statistics(statistics: DataFrame, path: str) -> None:
    """Per-filing status or statistics as CSV with a header, written even when empty."""
    write_csv(statistics, path)
