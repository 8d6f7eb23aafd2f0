"""A curated fact table keyed by company, statement, item and year; the newest filing wins.

The table is stored as Parquet partitioned by ``bucket``, a hash of the fact key modulo the
number of buckets. The first merge sets that number from its facts, about ``bucket_rows`` to a
bucket, and the table keeps it; start a table with its largest load, or give the number. A merge
touches only the buckets its incoming keys hash to:

1. the incoming facts and the stored rows of the touched buckets are reduced to the
   newest fact per key (a hash aggregate, so the result does not depend on the order or
   batching of the merged filings, and merging the same facts again changes nothing);
2. the result is written to a staging folder below the table (``_staging/<id>``, which
   readers of the table skip), because a job cannot overwrite the files it reads;
3. the staged rows replace the touched bucket partitions with a dynamic partition
   overwrite; untouched buckets are not rewritten.

A merge that stops before step 3 leaves the table as it was; one that stops during step 3
may have replaced some touched buckets and not others, and running the same merge again
completes it, because the newest fact per key is the same however often it is merged.
The cost of a merge grows with the buckets it touches, not with the whole table, and keys
spread evenly over buckets however many facts one company has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.operators.reports import newest_facts
from ledgerlift.plans.commits import read_if_written

KEY = ["ticker", "statement", "item", "year"]
CURATED_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("statement", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("filing_id", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("amount", T.DecimalType(38, 6)),
])
LAYOUT_SCHEMA = T.StructType([T.StructField("buckets", T.IntegerType())])
MIN_BUCKETS = 8
STORED_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("bucket", T.IntegerType())])


class CuratedFacts:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None, bucket_rows: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self.bucket_rows = bucket_rows

    def _bucket_count(self, incoming: DataFrame) -> int:
        """The table's number of buckets; a new table gets one that suits the facts."""
        layout = f"{self.root}/_layout"
        row = read_if_written(self.spark, layout, LAYOUT_SCHEMA).first()
        if row is not None:
            return row["buckets"]
        count = self.buckets or max(MIN_BUCKETS, -(-incoming.count() // self.bucket_rows))
        self.spark.range(1, numPartitions=1).select(F.lit(count).cast("int").alias("buckets")).write.mode("overwrite").parquet(layout)
        return count

    def _stored(self) -> DataFrame:
        return read_if_written(self.spark, self.root, STORED_SCHEMA)

    def read(self) -> DataFrame:
        return self._stored().select(*[f.name for f in CURATED_SCHEMA.fields])

    def upsert(self, facts: DataFrame, stored: bool = False) -> list[int]:
        """Merge facts (ticker, statement, item, year, filing_id, value, unit, amount).

        Returns the buckets the merge replaced. Collecting them brings at most as many
        integers to the driver as there are buckets. Facts computed by a longer job are stored once
        first, so finding the touched buckets and merging read that copy instead of
        computing the facts twice; pass ``stored=True`` when ``facts`` already reads a
        stored table.
        """
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        incoming = facts.select(*[F.col(f.name).cast(f.dataType) for f in CURATED_SCHEMA.fields])
        if not stored:
            incoming.write.mode("overwrite").parquet(f"{staging}/incoming")
            incoming = self.spark.read.schema(CURATED_SCHEMA).parquet(f"{staging}/incoming")
        buckets = self._bucket_count(incoming)
        incoming = incoming.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int"))
        touched = sorted(r[0] for r in incoming.select("bucket").distinct().collect())
        if not touched:
            return []
        current = self._stored().where(F.col("bucket").isin(touched))
        # Facts are reduced before they move, so a figure reported by many filings travels once per task; the
        # write then adds one file per touched bucket.
        newest = newest_facts(current.unionByName(incoming), carry=("bucket",)).select(*[f.name for f in STORED_SCHEMA.fields])
        merged = newest.repartition(len(touched), "bucket")
        merged.write.mode("overwrite").parquet(f"{staging}/merged")
        (
            self.spark.read.schema(STORED_SCHEMA).parquet(f"{staging}/merged")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.root)
        )
        return touched
