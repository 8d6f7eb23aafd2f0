"""Model-call bookkeeping: statistics, audit log, current calls and failures.

The response store holds every attempt: failed calls, retries with new ids, identical
redeliveries and rows stored late. A call is identified by ``call_id``; a logical call
by ``(filing_id, query, call_type)``. The *current* call of a logical call is its
successful attempt (null error, non-null text) with the latest ``called_at``, then the
highest ``call_id``. Storage order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions.confidence import confidence_level, logprob_columns
from ledgerlift.operators.answers import distinct_calls

CALL_KEY = ["filing_id", "query", "call_type"]
INITIAL = "initial_call"
REFINEMENT = "refinement_call"


def succeeded() -> F.Column:
    return F.col("error").isNull() & F.col("response_text").isNotNull()


def scored_calls(responses: DataFrame, *columns: str) -> DataFrame:
    """One row per call_id with the given columns and its log-probability figures.

    The figures are computed on every stored row before copies are dropped: redelivered
    rows of a call are identical, so the result is the same, and the shuffle behind the
    de-duplication carries five numbers per call instead of the per-token array.
    """
    return responses.select(*dict.fromkeys(["call_id", *columns]), *logprob_columns(F.col("logprobs"))).dropDuplicates(
        ["call_id"]
    )


def logprob_stats(responses: DataFrame) -> DataFrame:
    """Per successful (null error) call: token_count and log-probability figures."""
    calls = scored_calls(responses.where(F.col("error").isNull()))
    return calls.select("call_id", "token_count", "avg_logprob", "min_logprob", "max_logprob", "avg_probability")


def confidence_levels(stats: DataFrame) -> DataFrame:
    """call_id, avg_probability and its HIGH/MEDIUM/LOW/UNKNOWN level."""
    return stats.select("call_id", "avg_probability", confidence_level(F.col("avg_probability")).alias("level"))


def call_log(responses: DataFrame) -> DataFrame:
    """One audit row per successful call, with text, length, timing and confidence."""
    calls = scored_calls(
        responses.where(F.col("error").isNull()),
        "called_at", "filing_id", "query", "call_type", "response_text", "call_time_seconds", "model",
    )
    return calls.select(
        "call_id",
        F.col("called_at").alias("timestamp"),
        F.col("filing_id").alias("file_name"),
        "query",
        "call_type",
        "response_text",
        F.coalesce(F.char_length("response_text"), F.lit(0)).cast("int").alias("response_length"),
        "call_time_seconds",
        "model",
        F.lit(0.0).alias("temperature"),
        "token_count", "avg_logprob", "min_logprob", "max_logprob", "avg_probability",
    ).select(
        "call_id", "timestamp", "file_name", "query", "call_type", "response_text", "response_length",
        "call_time_seconds", "model", "temperature",
        F.col("avg_logprob").alias("avg_log_probability"),
        "avg_probability",
        "token_count",
        F.col("min_logprob").alias("min_log_probability"),
        F.col("max_logprob").alias("max_log_probability"),
        confidence_level(F.col("avg_probability")).alias("confidence_level"),
    )


def current_call_rows(responses: DataFrame) -> DataFrame:
    """The current successful row of every logical call, all columns kept.

    One shuffle on the logical-call key; redelivered copies of a call land in the same
    group and are identical, so no separate de-duplication pass is needed.
    """
    w = Window.partitionBy(*CALL_KEY).orderBy(F.col("called_at").desc(), F.col("call_id").desc())
    return (
        responses.where(succeeded())
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .drop("_rank")
    )


def call_outcomes(responses: DataFrame) -> DataFrame:
    """One row per call_id: key, time, model, error and whether it succeeded.

    The success flag is taken per stored row before copies are dropped, so the answer
    text, needed only for that test, never travels through the shuffle.
    """
    return responses.select(
        "call_id", *CALL_KEY, "called_at", "model", "error", succeeded().alias("ok")
    ).dropDuplicates(["call_id"])


def current_calls(responses: DataFrame) -> DataFrame:
    """Per logical call with a success: the current call and attempt counts.

    A hash aggregate picks the latest success as the maximum of a (called_at, call_id,
    model) struct, so groups are reduced before the shuffle.
    """
    calls = call_outcomes(responses)
    latest = F.max(F.when(F.col("ok"), F.struct("called_at", "call_id", "model")))
    return (
        calls.groupBy(*CALL_KEY)
        .agg(
            latest.alias("_cur"),
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("error").isNotNull()).alias("failed_attempts"),
        )
        .where(F.col("_cur").isNotNull())
        .select(
            *CALL_KEY,
            F.col("_cur.call_id").alias("call_id"),
            F.col("_cur.called_at").alias("called_at"),
            F.col("_cur.model").alias("model"),
            "attempts",
            "failed_attempts",
        )
    )


def call_failures(responses: DataFrame) -> DataFrame:
    """Failed calls per (error, model) and how many a later successful call recovered."""
    calls = call_outcomes(responses)
    last_success = calls.where(F.col("ok")).groupBy(*CALL_KEY).agg(F.max("called_at").alias("_last_ok"))
    failed = calls.where(F.col("error").isNotNull())
    joined = failed.join(last_success, CALL_KEY, "left")
    return joined.groupBy("error", "model").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("_last_ok") > F.col("called_at")).alias("recovered"),
    )


def call_probability_summary(responses: DataFrame) -> DataFrame:
    """Per filing: successful calls and the mean, min and max of their probability."""
    stats = scored_calls(responses.where(F.col("error").isNull()), "filing_id")
    return stats.groupBy("filing_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("avg_probability").alias("mean_probability"),
        F.min("avg_probability").alias("min_probability"),
        F.max("avg_probability").alias("max_probability"),
    )


def model_summary(responses: DataFrame) -> DataFrame:
    """Per model: calls, failures, mean seconds, mean probability and unscored successes."""
    calls = scored_calls(responses, "model", "error", "call_time_seconds")
    ok = F.col("error").isNull()
    return calls.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~ok).alias("failures"),
        F.avg("call_time_seconds").alias("mean_seconds"),
        F.avg(F.when(ok, F.col("avg_probability"))).alias("mean_probability"),
        F.count_if(ok & F.col("avg_probability").isNull()).alias("unscored"),
    )


def approx_call_time_quantiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 call seconds per (model, call_type), with exact n.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so a group of any size is never gathered in one place; ``accuracy`` 10000 bounds the
    rank error by n/10000.
    """
    calls = distinct_calls(responses).where(F.col("call_time_seconds").isNotNull())
    q = F.percentile_approx("call_time_seconds", [0.5, 0.9, 0.99], accuracy)
    return calls.groupBy("model", "call_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "model", "call_type", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# DuckDB statements of the call reports over the stored tables, used to test the jobs above.
DISTINCT_CALLS_SQL = "SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY call_id) = 1"

LOGPROB_STATS_SQL = f"""
WITH calls AS ({DISTINCT_CALLS_SQL}),
s AS (
  SELECT call_id, logprobs,
         coalesce(len(logprobs), 0) AS n,
         len(list_filter(logprobs, lambda x: x IS NULL OR isnan(x))) AS bad
  FROM calls WHERE error IS NULL
)
SELECT call_id, CAST(n AS INTEGER) AS token_count,
       CASE WHEN n > 0 AND bad = 0 THEN list_sum(logprobs) / n END AS avg_logprob,
       CASE WHEN n > 0 AND bad = 0 THEN list_min(logprobs) END AS min_logprob,
       CASE WHEN n > 0 AND bad = 0 THEN list_max(logprobs) END AS max_logprob,
       CASE WHEN n > 0 AND bad = 0 THEN exp(list_sum(logprobs) / n) END AS avg_probability
FROM s
"""

CONFIDENCE_LEVELS_SQL = f"""
SELECT call_id, avg_probability,
       CASE WHEN avg_probability IS NULL THEN 'UNKNOWN' WHEN avg_probability > 0.8 THEN 'HIGH'
            WHEN avg_probability > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS level
FROM ({LOGPROB_STATS_SQL})
"""

CALL_LOG_SQL = f"""
SELECT c.call_id, c.called_at AS "timestamp", c.filing_id AS file_name, c.query, c.call_type, c.response_text,
       CAST(coalesce(length(c.response_text), 0) AS INTEGER) AS response_length, c.call_time_seconds, c.model,
       0.0::DOUBLE AS temperature, s.avg_logprob AS avg_log_probability, s.avg_probability, s.token_count,
       s.min_logprob AS min_log_probability, s.max_logprob AS max_log_probability,
       CASE WHEN s.avg_probability IS NULL THEN 'UNKNOWN' WHEN s.avg_probability > 0.8 THEN 'HIGH'
            WHEN s.avg_probability > 0.5 THEN 'MEDIUM' ELSE 'LOW' END AS confidence_level
FROM ({DISTINCT_CALLS_SQL}) c JOIN ({LOGPROB_STATS_SQL}) s USING (call_id)
"""

CURRENT_CALLS_SQL = f"""
WITH calls AS ({DISTINCT_CALLS_SQL}),
counts AS (
  SELECT filing_id, query, call_type, count(*) AS attempts, count(*) FILTER (WHERE error IS NOT NULL) AS failed_attempts
  FROM calls GROUP BY ALL
),
best AS (
  SELECT filing_id, query, call_type, call_id, called_at, model
  FROM calls WHERE error IS NULL AND response_text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY filing_id, query, call_type ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT b.filing_id, b.query, b.call_type, b.call_id, b.called_at, b.model, c.attempts, c.failed_attempts
FROM best b JOIN counts c USING (filing_id, query, call_type)
"""

CALL_FAILURES_SQL = f"""
WITH calls AS ({DISTINCT_CALLS_SQL}),
failed AS (SELECT * FROM calls WHERE error IS NOT NULL),
ok AS (SELECT filing_id, query, call_type, called_at FROM calls WHERE error IS NULL AND response_text IS NOT NULL)
SELECT f.error, f.model, count(*) AS failures,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM ok WHERE ok.filing_id = f.filing_id AND ok.query = f.query
           AND ok.call_type = f.call_type AND ok.called_at > f.called_at)) AS recovered
FROM failed f GROUP BY f.error, f.model
"""

CALL_PROBABILITY_SUMMARY_SQL = f"""
SELECT c.filing_id, count(*) AS n_calls, avg(s.avg_probability) AS mean_probability,
       min(s.avg_probability) AS min_probability, max(s.avg_probability) AS max_probability
FROM ({DISTINCT_CALLS_SQL}) c JOIN ({LOGPROB_STATS_SQL}) s USING (call_id)
GROUP BY c.filing_id
"""

MODEL_SUMMARY_SQL = f"""
SELECT c.model, count(*) AS calls, count(*) FILTER (WHERE c.error IS NOT NULL) AS failures,
       avg(c.call_time_seconds) AS mean_seconds,
       avg(s.avg_probability) FILTER (WHERE c.error IS NULL) AS mean_probability,
       count(*) FILTER (WHERE c.error IS NULL AND s.avg_probability IS NULL) AS unscored
FROM ({DISTINCT_CALLS_SQL}) c LEFT JOIN ({LOGPROB_STATS_SQL}) s USING (call_id)
GROUP BY c.model
"""

CALL_LOG_APPEND_SQL = f"""
SELECT r.run_id, l.call_id, l.file_name AS filing_id, l.call_type, l."timestamp", l.response_length,
       l.call_time_seconds, l.model, l.avg_probability, l.confidence_level
FROM ({CALL_LOG_SQL}) l CROSS JOIN (VALUES ('r1'), ('r2')) AS r(run_id)
"""
