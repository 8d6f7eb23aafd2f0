"""Readers of plain files: cleaned passages of earlier runs and the downloaded company snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.functions.paths import file_name_of
from ledgerlift.operators.catalog import company_directory
from ledgerlift.operators.selection import passage_name_columns

MEMBERS = "map<string,struct<cik_str:string,ticker:string,title:string>>"


def read_passage_folder(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text files at any depth below ``root``: file_name, ticker, file_year, passage.

    Each file is one row with its whole text unchanged; equal names in several folders each keep theirs.
    Ticker and year come from names such as ``BRK-B-10k-23.txt``.
    """
    texts = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    found = texts.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("passage"))
    # Spark gives no row for an empty file, so those come from the list of files that its reader keeps anyway.
    listed = spark.createDataFrame([(path,) for path in texts.inputFiles()], "path string")
    # One of the two writes file:/ and the other file:/// before a local path.
    same = F.regexp_replace("path", "^([a-zA-Z0-9+.-]+:)/+", "$1/").alias("same")
    empty = listed.select("path", same).join(found.select(same), "same", "left_anti").select("path", F.lit("").alias("passage"))
    name = F.url_decode(F.replace(file_name_of(F.col("path")), F.lit("+"), F.lit("%2B")))
    named = found.unionByName(empty).select(name.alias("file_name"), "passage")
    return named.select("file_name", *passage_name_columns(F.col("file_name")), "passage")


def read_company_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The company directory from its downloaded JSON file: one object with a member per company.

    The file is one JSON value, so it is read as one row; the companies become rows at once.
    """
    members = spark.read.text(path, wholetext=True).select(F.explode(F.from_json("value", MEMBERS)).alias("entry_key", "company"))
    return company_directory(members.select("entry_key", "company.*"))
