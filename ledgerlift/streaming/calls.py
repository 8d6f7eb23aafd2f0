"""Streaming call scoring: audit rows for model calls as they are stored.

The response store is read as a stream. Redelivered copies of a call are dropped with a
stateful de-duplication on ``call_id`` that has no watermark, so a row stored late (after
rows with a later ``called_at``) is scored like any other and never discarded. The scored
rows are the batch call log's rows, appended by a file sink whose checkpoint makes every
call land exactly once across stops and restarts; reading the sink gives the same table
as the batch job over the whole store.

The de-duplication state holds one id per call; keep it in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) when that number is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.operators.calls import call_log
from ledgerlift.sources.tables import SCHEMAS

SCORE_COLUMNS = ["call_id", "filing_id", "call_type", "timestamp", "avg_probability", "token_count", "confidence_level"]


def call_scores(responses: DataFrame) -> DataFrame:
    """Scored successful calls, one per call_id; works on a batch or a streaming DataFrame."""
    return call_log(responses).select(
        "call_id", F.col("file_name").alias("filing_id"), "call_type", "timestamp",
        "avg_probability", "token_count", "confidence_level",
    )


def start_call_scoring_stream(
    spark: SparkSession, responses_dir: str, sink_dir: str, checkpoint: str,
    max_bytes_per_trigger: int = 256 << 20, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet response files under ``responses_dir`` to ``sink_dir``.

    A trigger takes all waiting files up to a number of bytes. Each trigger opens and stores the whole
    de-duplication state, so many small files must not cost one each.
    """
    responses = (
        spark.readStream.schema(SCHEMAS["responses"])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .parquet(responses_dir)
    )
    writer = (
        call_scores(responses).writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_call_scores(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = "call_id bigint, filing_id string, call_type string, timestamp timestamp, " \
             "avg_probability double, token_count int, confidence_level string"
    return spark.read.schema(schema).parquet(sink_dir).select(*SCORE_COLUMNS)
