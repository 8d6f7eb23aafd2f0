"""The two extraction runs over an archive and its stored model answers.

* basic run: the current refinement answer of each filing and query, read strictly
  (nested shape only, a bad item rejects the answer), flattened to facts with ticker
  and file year;
* enhanced run: the current answers of both passes, repaired and read by shape, scored
  with their call's confidence, flagged for review and given provenance columns, plus
  one status and one statistics row per filing.

Both take the archive listing and the answers as DataFrames; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift import sinks
from ledgerlift.functions import paths as P
from ledgerlift.functions.confidence import DEFAULT_REVIEW_THRESHOLD
from ledgerlift.functions.jsontext import is_strict_json, json_shape, without_fence_lines
from ledgerlift.operators import reports as R
from ledgerlift.operators.calls import REFINEMENT, current_call_rows
from ledgerlift.operators.catalog import decoded_content, submission_files
from ledgerlift.operators.inference import Model, RetryPolicy, call_ids
from ledgerlift.operators.requests import initial_requests, refinement_requests
from ledgerlift.operators.scoring import (
    attach_provenance,
    filing_recency,
    pair_metrics,
    score_facts_per_call,
    scored_current_calls,
)

BASIC_COLUMNS = [
    "filing_id", "query", "statement", "year", "item", "value", "unit", "extras", "amount", "ticker", "file_year",
]
ENHANCED_COLUMNS = [
    "filing_id", "query", "call_type", "statement", "year", "item", "value", "unit", "extras", "amount",
    "model_probability", "confidence_level", "needs_review", "model_avg_logprob", "model_token_count",
    "ticker", "file_year", "file_index", "extraction_time",
]


def staged_file_validity(submissions: DataFrame) -> DataFrame:
    """filing_id and UTF-8 validity of each staged submission file with a complete folder."""
    valid, _ = decoded_content(F.col("content"))
    return (
        submission_files(submissions)
        .where(P.folder_is_complete(P.path_folder(F.col("path"))))
        .select(P.filing_id_of(F.col("path")).alias("filing_id"), valid.alias("valid"))
    )


def ingested_filing_ids(validity: DataFrame) -> DataFrame:
    """Distinct filing ids that the ingest keeps (at least one valid file)."""
    return validity.where("valid").select("filing_id").distinct()


def strict_readings(current: DataFrame) -> DataFrame:
    """Strict reading (fence lines dropped) of current answers, shaped like parse_responses."""
    return (
        current.withColumn("text", without_fence_lines(F.col("response_text")))
        .withColumn("valid", is_strict_json(F.col("text")))
        .withColumn("shape", F.when(F.col("valid"), json_shape(F.col("text"))))
    )


def basic_readings(filing_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Strict readings of the current refinement answers to the given filings."""
    refined = responses.where(F.col("call_type") == REFINEMENT).join(filing_ids, "filing_id", "left_semi")
    current = current_call_rows(refined).select("call_id", "filing_id", "query", "call_type", "response_text")
    return strict_readings(current).drop("response_text")


def basic_facts(flat: DataFrame) -> DataFrame:
    """Facts of the basic run, from what ``flatten_strict`` made of its readings."""
    return (
        flat.where(~F.col("rejected"))
        .withColumn("ticker", P.filing_ticker_of(F.col("filing_id")))
        .withColumn("file_year", P.filing_file_year_of(F.col("filing_id")))
        .select(*BASIC_COLUMNS)
    )


def skipped_answers(readings: DataFrame, flat: DataFrame) -> DataFrame:
    """(filing_id, query, reason) of current refinement answers that gave no facts.

    They did not parse, were not an object or were rejected.
    """
    rejected = flat.where("rejected").select("filing_id", "query", F.lit("rejected: an item is not an object").alias("reason"))
    unreadable = readings.where(~F.col("valid") | (F.col("shape") != "object")).select(
        "filing_id", "query",
        F.when(~F.col("valid"), F.lit("answer is not valid JSON")).otherwise(F.lit("answer is not a JSON object")).alias("reason"),
    )
    return rejected.unionByName(unreadable)


@dataclass
class EnhancedRun:
    facts: DataFrame
    current: DataFrame
    metrics: DataFrame


def enhanced_run(
    filing_ids: DataFrame,
    files: DataFrame,
    responses: DataFrame,
    threshold: float = DEFAULT_REVIEW_THRESHOLD,
    with_file_index: bool = True,
) -> EnhancedRun:
    """Scored facts of both passes with provenance; ``files`` are submission file rows.

    Ranking the filings for ``file_index`` stores a ranked copy of the filing list; callers
    that never read ``file_index`` (status, statistics, summaries) pass
    ``with_file_index=False`` and get it as null without that work.
    """
    # Times count the calls of all filings, also of those whose cleaning failed later.
    metrics = pair_metrics(scored_current_calls(responses))
    current = scored_current_calls(responses.join(filing_ids, "filing_id", "left_semi"))
    scored = score_facts_per_call(current, threshold)
    if with_file_index:
        recency = filing_recency(files)
    else:
        recency = files.sparkSession.createDataFrame([], "filing_id string, file_index int")
    facts = attach_provenance(scored, recency, metrics)
    return EnhancedRun(facts=facts.select(*ENHANCED_COLUMNS), current=current, metrics=metrics)


def enhanced_reports(
    validity: DataFrame, responses: DataFrame, run: EnhancedRun, threshold: float = DEFAULT_REVIEW_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """(filing_status, filing_statistics) of an enhanced run."""
    status = R.filing_status(validity, responses, run.facts)
    stats = R.filing_statistics(status, run.facts, run.metrics, threshold)
    return status, stats


def union_facts(*tables: DataFrame) -> DataFrame:
    """Rows of all tables, matched by column name; missing columns become null."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


RESPONSE_COLUMNS = [
    "call_id", "filing_id", "query", "call_type", "response_text", "logprobs", "call_time_seconds",
    "model", "error", "called_at",
]


def two_pass_extract(
    spark,
    passages: DataFrame,
    queries: DataFrame,
    model: Model,
    out_dir: str,
    shape: str = "flat",
    policy=None,
    partitions: int | None = None,
) -> DataFrame:
    """Initial call, then a refinement call fed with the first answer, per filing and query.

    Both passes are stored under ``out_dir`` (``initial`` and ``refinement``) before the
    next step reads them, so the model is called once per request however many actions
    follow. The result has the columns of the response store, so every scoring and report
    job runs on it unchanged. A failed first call gets no refinement call.
    """
    policy = policy or RetryPolicy()
    first = call_ids(model.score(initial_requests(passages, queries, shape), policy, partitions)).select(*RESPONSE_COLUMNS)
    first = sinks.write_parquet_and_read_back(spark, first, f"{out_dir}/initial")
    second = call_ids(model.score(refinement_requests(passages, first), policy, partitions)).select(*RESPONSE_COLUMNS)
    second = sinks.write_parquet_and_read_back(spark, second, f"{out_dir}/refinement")
    return first.unionByName(second)
