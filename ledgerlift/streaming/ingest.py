"""Incremental filing ingest: batches by modification time that survive stops and restarts.

The staged listing grows while files keep arriving. Each batch ingests pending files in
order of ``modification_time`` and leaves three things under the zone folder:

* ``plan/batch_id=N``: the paths the batch takes, written first;
* ``zones/batch_id=N/zone=raw/form_type=.../year=...`` and ``zones/batch_id=N/zone=quarantine``:
  its output, written by one pass over the batch's bytes;
* ``done/batch_id=N``: the paths it finished, written last (the commit).

Every write replaces only its own batch's partitions, so repeating a batch is harmless.
On restart, a planned batch without a commit is redone from its stored plan (the same
paths, even if the listing changed meanwhile); then new batches follow. Pending files are
those not yet done (an anti-join on path), not those newer than a high-water mark, so a
file staged late with an older ``modification_time`` is still ingested exactly once.

All pending files are planned at once, oldest first, in batches of ``batch_size`` files or,
when that would make more than ``most_batches``, in that many larger ones. A batch costs a few
jobs and up to one scan of the listing whatever its size, so a fixed number of files per batch
would make a large archive pay for thousands of scans. No task ranks all files: they are
range-partitioned by time and path, and the driver only sees batch ids, time ranges and counts.
Plans and commits are read once for all waiting batches. The batches do not share a scan: each task
would then have to sort the texts of all of them at once to write them apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift import sinks
from ledgerlift.operators.catalog import QUARANTINE, RAW, ingest_outcomes, submission_files
from ledgerlift.plans.commits import read_if_written
from ledgerlift.session import ensure_checkpoint_dir

ZONE_PARTITIONS = ["batch_id", "zone", "form_type", "year"]
PLAN_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("last_time", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])
DONE_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("batch_id", T.LongType())])
RAW_COLUMNS = ["path", "filing_id", "ticker", "form_type", "cik", "year", "filer_number", "content"]
ZONES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in ("reason", "zone")]
    + [T.StructField("batch_id", T.LongType())]
)


@dataclass
class IncrementalIngest:
    """Ingest state kept under ``zone_dir``; ``run`` processes pending files batch by batch."""

    spark: SparkSession
    zone_dir: str
    batch_size: int = 10_000
    most_batches: int = 8

    def _path(self, name: str) -> str:
        return f"{self.zone_dir.rstrip('/')}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_if_written(self.spark, self._path(name), schema)

    def done(self) -> DataFrame:
        return self._read("done", DONE_SCHEMA)

    def plans(self) -> DataFrame:
        return self._read("plan", PLAN_SCHEMA)

    def raw_zone(self) -> DataFrame:
        """The raw zone: one row per ingested valid submission file."""
        return self._read("zones", ZONES_SCHEMA).where(F.col("zone") == RAW).select(*RAW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Quarantined submission files: path, reason and the batch that met them."""
        return self._read("zones", ZONES_SCHEMA).where(F.col("zone") == QUARANTINE).select("path", "reason", "batch_id")

    def _open_batches(self) -> list[Row]:
        """Planned batches without a commit, lowest id first, with the time range in which the scan finds their files."""
        time = F.col("modification_time")
        planned = self.plans().groupBy("batch_id").agg(
            F.min(time).alias("first_time"), F.max(F.coalesce("last_time", time)).alias("last_time")
        )
        return sorted(planned.join(self.done().select("batch_id").distinct(), "batch_id", "left_anti").collect())

    def _plan_pending(self, files: DataFrame) -> list[Row]:
        """Plan all pending files in batches, oldest first, and return these; every earlier batch must be done."""
        # A path listed several times is one file; its last time tells the scan how far to look for copies.
        listed = files.groupBy("path").agg(F.min("modification_time").alias("modification_time"), F.max("modification_time").alias("last_time"))
        pending = listed.join(self.done().select("path"), "path", "left_anti")
        order = ["modification_time", "path"]
        ensure_checkpoint_dir(self.spark)
        # Stored once, so that the numbers of the partitions stay fixed.
        sliced = (
            pending.repartitionByRange(max(self.spark.sparkContext.defaultParallelism, 1), *order)
            .withColumn("_slice", F.spark_partition_id()).checkpoint()
        )
        counts = sorted(map(tuple, sliced.groupBy("_slice").count().collect()))
        n_files = sum(n for _, n in counts)
        if not n_files:
            return []
        earlier = self.spark.createDataFrame(
            [(part, before) for (part, _), before in zip(counts, accumulate((n for _, n in counts), initial=0))], "_slice int, _before long"
        )
        size = max(self.batch_size, -(-n_files // self.most_batches))
        last = self.plans().agg(F.max("batch_id")).first()[0]
        first = 0 if last is None else last + 1
        rank = F.col("_before") + F.row_number().over(Window.partitionBy("_slice").orderBy(*order)) - 1
        plan = sliced.join(F.broadcast(earlier), "_slice").withColumn("batch_id", F.lit(first) + F.floor(rank / size))
        sinks.replace_partitions(plan.select("path", *order[:1], "last_time", F.col("batch_id").cast("long")), self._path("plan"), ["batch_id"])
        return self._open_batches()

    def _process(self, submissions: DataFrame, batch: Row) -> None:
        plan = self.plans().where(F.col("batch_id") == batch["batch_id"]).select("path")
        time = F.col("modification_time")
        # The scan skips files outside the batch's time range; those without a time are always read.
        within = time.isNull() | time.between(F.lit(batch["first_time"]), F.lit(batch["last_time"]))
        batch_id = F.lit(batch["batch_id"]).cast("long")
        outcomes = ingest_outcomes(submissions.where(within).join(plan, "path", "left_semi"))
        sinks.replace_partitions(outcomes.withColumn("batch_id", batch_id), self._path("zones"), ZONE_PARTITIONS)
        sinks.replace_partitions(plan.withColumn("batch_id", batch_id), self._path("done"), ["batch_id"])

    def run(self, submissions: DataFrame, max_batches: int | None = None) -> int:
        """Process batches until no file is pending (or ``max_batches``); returns batches run."""
        files = submission_files(submissions)
        waiting = self._open_batches()
        count = 0
        while max_batches is None or count < max_batches:
            waiting = waiting or self._plan_pending(files)
            if not waiting:
                break
            self._process(submissions, waiting.pop(0))
            count += 1
        return count
