"""Scoring extracted facts with their call's confidence, and provenance columns.

Facts inherit one probability from the call that produced them. Only the current call
of each logical call counts (see ``calls``). The figures of a call are computed before
its answer is exploded into facts, so they travel with the rows without a join back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions import paths as P
from ledgerlift.functions.confidence import DEFAULT_REVIEW_THRESHOLD, confidence_level, logprob_columns, needs_review
from ledgerlift.operators.answers import answer_facts
from ledgerlift.operators.calls import INITIAL, REFINEMENT, current_call_rows
from ledgerlift.session import ensure_checkpoint_dir

PAIR_KEY = ["filing_id", "query"]


def scored_current_calls(responses: DataFrame) -> DataFrame:
    """Current calls with their figures: key, call_id, text, seconds and log-prob stats.

    The log-probability figures are computed per row before the current call is chosen,
    so the shuffle behind that choice carries five numbers per call instead of the
    per-token array, which can be larger than the answer itself.
    """
    scored = responses.select(
        "filing_id", "query", "call_type", "call_id", "called_at", "error", "response_text",
        "call_time_seconds", *logprob_columns(F.col("logprobs")),
    )
    return current_call_rows(scored).select(
        "filing_id", "query", "call_type", "call_id", "response_text", "call_time_seconds",
        "token_count", "avg_logprob", "min_logprob", "max_logprob", "avg_probability",
    )


def score_facts_per_call(current: DataFrame, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """Facts of each current call stamped with that call's confidence figures.

    ``current`` is ``scored_current_calls`` output (any call types). Error rows of
    unreadable answers are dropped, so one pass failing leaves the other intact.
    """
    facts = answer_facts(current, keep_errors=False)
    prob = F.col("avg_probability")
    return facts.select(
        "filing_id", "query", "call_type", "call_id",
        "statement", "year", "item", "value", "unit", "extras", "amount",
        prob.alias("model_probability"),
        confidence_level(prob, unknown=None).alias("confidence_level"),
        needs_review(prob, threshold).alias("needs_review"),
        F.col("avg_logprob").alias("model_avg_logprob"),
        F.col("token_count").alias("model_token_count"),
        "call_time_seconds",
    )


def pair_metrics(current: DataFrame) -> DataFrame:
    """Per (filing_id, query): both passes' figures and the summed call seconds.

    A plain hash aggregate: each field is the maximum over the one current call of its
    pass, so no struct buffers and no sort are needed.
    """
    def of(call_type: str, col: str):
        return F.max(F.when(F.col("call_type") == call_type, F.col(col)))

    return current.groupBy(*PAIR_KEY).agg(
        of(INITIAL, "avg_logprob").alias("model_avg_logprob_1"),
        of(INITIAL, "avg_probability").alias("model_avg_probability_1"),
        of(INITIAL, "token_count").alias("model_token_count_1"),
        of(REFINEMENT, "avg_logprob").alias("model_avg_logprob_2"),
        of(REFINEMENT, "avg_probability").alias("model_avg_probability_2"),
        of(REFINEMENT, "token_count").alias("model_token_count_2"),
        F.sum(F.when(F.col("call_type").isin(INITIAL, REFINEMENT), F.col("call_time_seconds"))).alias(
            "model_total_time"
        ),
    )


def score_facts_final(current: DataFrame, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """Facts of the current refinement call only, with both passes' figures.

    The probability falls back to the first pass when the second has none; the facts
    never fall back.
    """
    refined = answer_facts(current.where(F.col("call_type") == REFINEMENT), keep_errors=False)
    joined = refined.select("filing_id", "query", "statement", "year", "item", "value", "unit").join(
        pair_metrics(current), PAIR_KEY, "left"
    )
    prob = F.coalesce(F.col("model_avg_probability_2"), F.col("model_avg_probability_1"))
    return joined.select(
        "filing_id", "query", "statement", "year", "item", "value", "unit",
        "model_avg_logprob_1", "model_avg_probability_1", "model_token_count_1",
        "model_avg_logprob_2", "model_avg_probability_2", "model_token_count_2",
        "model_total_time",
        prob.alias("model_probability"),
        confidence_level(prob, unknown=None).alias("confidence_level"),
        needs_review(prob, threshold).alias("needs_review"),
    )


def flag_for_review(scored: DataFrame, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> DataFrame:
    """Re-flag scored facts at another threshold; no row is removed."""
    return scored.withColumn("needs_review", needs_review(F.col("model_probability"), threshold))


def filing_recency(submissions_files: DataFrame, century_pivot: int = 70) -> DataFrame:
    """filing_id and file_index: rank among the company's filings of the same form, 1 newest.

    Order is year (four digits, unknown years last), then filing_id, both descending. A
    company can own a large share of all filings, so no task ranks a whole company:

    1. filings are range-partitioned by (ticker, form, year desc, filing_id desc); Spark
       samples the keys, so a large company spans several consecutive partitions, each
       holding a contiguous run of its order;
    2. that partitioning is stored once (``checkpoint``) so partition numbers stay fixed;
    3. each filing's rank is its row number inside its (company, form, partition) slice
       plus the number of the company's filings in earlier partitions, taken from
       per-partition counts (at most one row per company and partition).
    """
    ids = submissions_files.select(
        P.filing_id_of(F.col("path")).alias("filing_id"),
        P.path_ticker(F.col("path")).alias("ticker"),
        P.path_form(F.col("path")).alias("form_type"),
        P.folder_part(P.path_folder(F.col("path")), 2).alias("year"),
    ).dropDuplicates(["filing_id"])
    keyed = ids.select(
        "filing_id", "ticker", "form_type",
        F.coalesce(P.year4(F.col("year"), century_pivot), F.lit(-1)).alias("_y"),
    )
    group = ["ticker", "form_type"]
    order = [F.col("ticker").asc(), F.col("form_type").asc(), F.col("_y").desc(), F.col("filing_id").desc()]
    spark = keyed.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(spark.sparkContext.defaultParallelism, 1)
    sliced = (
        keyed.repartitionByRange(parts, *order)
        .withColumn("_p", F.spark_partition_id())
        .checkpoint()
    )
    counts = sliced.groupBy(*group, "_p").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_p", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, "_p").orderBy(F.col("_y").desc(), F.col("filing_id").desc())
    ranked = sliced.withColumn("_r", F.row_number().over(within))
    return ranked.join(offsets, [*group, "_p"]).select(
        "filing_id", (F.col("_offset") + F.col("_r")).cast("int").alias("file_index")
    )


def attach_provenance(scored: DataFrame, recency: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add ticker, file_year, file_index and extraction_time to scored facts.

    ``recency`` is ``filing_recency`` output and ``metrics`` is ``pair_metrics`` output;
    extraction_time is the summed seconds of the current calls of the filing and query.
    """
    return (
        scored.join(recency, "filing_id", "left")
        .join(metrics.select(*PAIR_KEY, F.col("model_total_time").alias("extraction_time")), PAIR_KEY, "left")
        .withColumn("ticker", P.filing_ticker_of(F.col("filing_id")))
        .withColumn("file_year", P.filing_file_year_of(F.col("filing_id")))
    )
