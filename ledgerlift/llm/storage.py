"""Tables that cut a long job into steps: written once, then read like any other input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from files every executor can read, so a lost executor costs only
    its running tasks, and Spark knows the table's size when it chooses a join.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")
