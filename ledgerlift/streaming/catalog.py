"""Streaming filing catalog: keep the catalog current while submission files keep arriving.

The staged listing is read as a stream. Each listing row is kept once per path (a
stateful de-duplication with no watermark, so a file that arrives late is never dropped)
and appended to a Parquet table by a file sink, whose checkpoint makes every row land
exactly once across stops and restarts. The catalog is an aggregate over that table:
one row per filing folder with the number of distinct files and the earliest time one
of them was staged. Per trigger the stream only touches new rows; the aggregate is a
plain grouped scan with partial aggregation before its shuffle, so a company that owns
many filings spreads over many folder keys.

The de-duplication state holds one path per staged file; keep it in the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``) when that number is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.functions import paths as P

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
])
SEEN_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType())])
CATALOG_COLUMNS = ["filing_id", "ticker", "form_type", "cik", "year", "filer_number", "n_files", "first_seen"]


def seen_files(listing: DataFrame) -> DataFrame:
    """Listing rows reduced to (path, modification_time), each path once."""
    return listing.select("path", "modification_time").dropDuplicates(["path"])


def start_catalog_stream(
    spark: SparkSession, listing_dir: str, sink_dir: str, checkpoint: str,
    max_bytes_per_trigger: int = 256 << 20, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet listing files under ``listing_dir`` to ``sink_dir``.

    A trigger takes all waiting files up to a number of bytes. Each trigger opens and stores the whole
    de-duplication state, so many small files must not cost one each.
    """
    listing = (
        spark.readStream.schema(LISTING_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(listing_dir)
    )
    writer = (
        seen_files(listing).writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def catalog_of(seen: DataFrame) -> DataFrame:
    """One row per filing folder with three or more parts, from any file in it."""
    path = F.col("path")
    folder = P.path_folder(path)
    return (
        seen.where(P.folder_is_complete(folder))
        .groupBy(
            P.filing_id_of(path).alias("filing_id"),
            P.path_ticker(path).alias("ticker"),
            P.path_form(path).alias("form_type"),
            P.folder_part(folder, 1).alias("cik"),
            P.folder_part(folder, 2).alias("year"),
            P.folder_part(folder, 3).alias("filer_number"),
        )
        .agg(F.count_distinct("path").alias("n_files"), F.min("modification_time").alias("first_seen"))
        .select(*CATALOG_COLUMNS)
    )


def read_catalog(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The catalog as of the rows the stream has committed so far."""
    return catalog_of(spark.read.schema(SEEN_SCHEMA).parquet(sink_dir))
