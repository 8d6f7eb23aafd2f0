"""Run reports: filing outcomes, per-filing statistics and run-wide summaries.

Every report is an aggregate over fact rows or filings. Group keys are filings or call
types, and the aggregates (counts, sums, min/max, exact distinct counts) all combine
partially before the shuffle, so a company with a large share of filings spreads over
many tasks until the final merge of one short row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions import paths as P
from ledgerlift.functions.confidence import DEFAULT_REVIEW_THRESHOLD, HIGH_ABOVE, MEDIUM_ABOVE
from ledgerlift.operators.calls import INITIAL, REFINEMENT, succeeded
from ledgerlift.operators.catalog import LISTED_ID_SQL

FAILED_CLEANING = "failed_cleaning"
FAILED_EXTRACTION = "failed_extraction"
EMPTY_RESULT = "empty_result"
SUCCESS = "success"


def filing_status(filing_validity: DataFrame, responses: DataFrame, facts: DataFrame) -> DataFrame:
    """One outcome per staged filing: failed_cleaning, failed_extraction, empty_result, success.

    ``filing_validity`` has filing_id and ``valid`` per staged file; ``facts`` are the
    enhanced run's fact rows. A failed attempt followed by a successful retry counts as
    success.
    """
    filings = filing_validity.groupBy("filing_id").agg(F.max(F.col("valid").cast("int")).alias("_any_valid"))
    ok = succeeded()
    per_query = responses.groupBy("filing_id", "query").agg(
        F.max((ok & (F.col("call_type") == INITIAL)).cast("int")).alias("_init_ok"),
        F.max((ok & (F.col("call_type") == REFINEMENT)).cast("int")).alias("_ref_ok"),
    )
    per_filing = per_query.groupBy("filing_id").agg(
        F.count(F.lit(1)).alias("_queries"),
        F.count_if(F.col("_init_ok") == 0).alias("_no_init"),
        F.count_if((F.col("_init_ok") == 1) & (F.col("_ref_ok") == 0)).alias("_no_ref"),
    )
    with_facts = facts.groupBy("filing_id").agg(F.count(F.lit(1)).alias("_facts"))
    joined = filings.join(per_filing, "filing_id", "left").join(with_facts, "filing_id", "left")
    status = (
        F.when(F.col("_any_valid") == 0, F.lit(FAILED_CLEANING))
        .when(
            F.col("_queries").isNull() | (F.col("_no_init") > 0) | (F.col("_no_ref") > 0),
            F.lit(FAILED_EXTRACTION),
        )
        .when(F.col("_facts").isNull(), F.lit(EMPTY_RESULT))
        .otherwise(F.lit(SUCCESS))
    )
    error = (
        F.when(F.col("_any_valid") == 0, F.lit("no staged file of the filing is valid UTF-8"))
        .when(F.col("_queries").isNull(), F.lit("no model responses for the filing"))
        .when(F.col("_no_init") > 0, F.format_string("%d query(ies) without a successful initial call", F.col("_no_init")))
        .when(F.col("_no_ref") > 0, F.format_string("%d query(ies) without a successful refinement call", F.col("_no_ref")))
    )
    return joined.select("filing_id", status.alias("status"), error.alias("error"))


def _pass_stats(facts: DataFrame, threshold: float) -> DataFrame:
    p = F.col("model_probability")
    per_pass = facts.groupBy("filing_id", "call_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("avg_probability"),
        F.min(p).alias("min_probability"),
        F.max(p).alias("max_probability"),
        F.count_if(p < threshold).alias("low_confidence_count"),
        F.count_if(p > HIGH_ABOVE).alias("high_confidence_count"),
        F.countDistinct("statement").alias("unique_statements"),
        F.countDistinct("year").alias("unique_years"),
        F.countDistinct("item").alias("unique_items"),
    )
    fields = [
        "rows", "avg_probability", "min_probability", "max_probability", "low_confidence_count",
        "high_confidence_count", "unique_statements", "unique_years", "unique_items",
    ]
    aggs = []
    for n, call_type in ((1, INITIAL), (2, REFINEMENT)):
        for f in fields:
            aggs.append(F.max(F.when(F.col("call_type") == call_type, F.col(f))).alias(f"call{n}_{f}"))
    return per_pass.groupBy("filing_id").agg(*aggs)


def filing_statistics(
    status: DataFrame, facts: DataFrame, metrics: DataFrame, threshold: float = DEFAULT_REVIEW_THRESHOLD
) -> DataFrame:
    """Per filing: status, provenance, extraction seconds and both passes' statistics.

    ``metrics`` is ``pair_metrics`` of the current calls (seconds per filing and query).
    Row and count columns are 0 when a pass has no rows; probability columns stay null.
    """
    seconds = metrics.groupBy("filing_id").agg(F.sum("model_total_time").alias("extraction_time"))
    stats = _pass_stats(facts, threshold)
    joined = status.join(seconds, "filing_id", "left").join(stats, "filing_id", "left")
    cols = [
        "filing_id", "status", "error",
        P.filing_ticker_of(F.col("filing_id")).alias("ticker"),
        P.filing_file_year_of(F.col("filing_id")).alias("file_year"),
        "extraction_time",
    ]
    for n in (1, 2):
        for f in ["rows", "avg_probability", "min_probability", "max_probability", "low_confidence_count",
                  "high_confidence_count", "unique_statements", "unique_years", "unique_items"]:
            c = F.col(f"call{n}_{f}")
            if "probability" in f and "count" not in f:
                cols.append(c)
            else:
                cols.append(F.coalesce(c, F.lit(0)).cast("bigint").alias(f"call{n}_{f}"))
    return joined.select(*cols)


def extraction_summary(status: DataFrame, facts: DataFrame) -> DataFrame:
    """One row of run totals; exact counts, zeros for an empty run."""
    attempted = status.agg(F.count(F.lit(1)).alias("filings_attempted"))
    totals = facts.agg(
        F.countDistinct("filing_id").alias("filings_with_facts"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("call_type") == INITIAL).alias("rows_initial"),
        F.count_if(F.col("call_type") == REFINEMENT).alias("rows_refinement"),
        F.countDistinct("statement").alias("unique_statements"),
        F.countDistinct("year").alias("unique_years"),
        F.countDistinct("item").alias("unique_items"),
    )
    return attempted.crossJoin(totals)


def success_rate(status: DataFrame) -> DataFrame:
    """Total, successful and failed filings and the success percentage."""
    return status.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == SUCCESS).alias("successful"),
        F.count_if(F.col("status") != SUCCESS).alias("failed"),
    ).withColumn("success_pct", F.try_divide(100.0 * F.col("successful"), F.col("total")))


def confidence_distribution(facts: DataFrame) -> DataFrame:
    """Three band rows (HIGH, MEDIUM, LOW) with counts, shares and run-wide figures."""
    p = F.col("model_probability")
    totals = facts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(p > HIGH_ABOVE).alias("HIGH"),
        F.count_if((p > MEDIUM_ABOVE) & (p <= HIGH_ABOVE)).alias("MEDIUM"),
        F.count_if(p <= MEDIUM_ABOVE).alias("LOW"),
        F.avg(p).alias("mean_probability"),
        F.min(p).alias("min_probability"),
        F.max(p).alias("max_probability"),
    )
    bands = F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("row_count")) for b in ("HIGH", "MEDIUM", "LOW")])
    return totals.select(
        F.inline(bands), "total_rows", "mean_probability", "min_probability", "max_probability"
    ).select(
        "band", "row_count", "total_rows",
        F.try_divide(100.0 * F.col("row_count"), F.col("total_rows")).alias("share_pct"),
        "mean_probability", "min_probability", "max_probability",
    )


def call_comparison(facts: DataFrame) -> DataFrame:
    """Per call type: fact rows, mean probability and rows above 0.8."""
    p = F.col("model_probability")
    return facts.groupBy("call_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("mean_probability"),
        F.count_if(p > HIGH_ABOVE).alias("high_count"),
    )


def throughput_summary(statistics: DataFrame) -> DataFrame:
    """Mean and total extraction seconds of successful filings and fact rows per second."""
    ok = statistics.where(F.col("status") == SUCCESS)
    return ok.agg(
        F.count(F.lit(1)).alias("n_filings"),
        F.avg("extraction_time").alias("mean_extraction_time"),
        F.sum("extraction_time").alias("total_extraction_time"),
        F.coalesce(F.sum(F.col("call1_rows") + F.col("call2_rows")), F.lit(0)).cast("bigint").alias("total_rows"),
    ).withColumn(
        "rows_per_second",
        F.when(F.col("total_extraction_time") != 0, F.col("total_rows") / F.col("total_extraction_time")),
    )


def response_profile(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Per answer: fact rows and distinct statements, years and items (0 when none)."""
    per_call = facts.where(~F.col("error")).groupBy("call_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.countDistinct("statement").alias("unique_statements"),
        F.countDistinct("year").alias("unique_years"),
        F.countDistinct("item").alias("unique_items"),
    )
    out = calls.select("call_id", "filing_id", "call_type").join(per_call, "call_id", "left")
    return out.select(
        "call_id", "filing_id", "call_type",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("item_count", "unique_statements", "unique_years", "unique_items")],
    )


def approx_distinct_items(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (statement, year): exact row count and an approximate distinct item count.

    HyperLogLog++ sketches merge across partial aggregates, so the memory per group is
    fixed however many items a group holds.
    """
    f = facts.where(F.col("statement").isNotNull() & F.col("year").isNotNull() & F.col("item").isNotNull())
    return f.groupBy("statement", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.greatest(F.approx_count_distinct("item", rsd), F.lit(1)).alias("approx_items"),
    )


def pass_disagreement(facts: DataFrame) -> DataFrame:
    """Facts where the first and refined answers disagree or only one pass has the key."""
    key = ["filing_id", "query", "statement", "year", "item"]
    per_key = facts.groupBy(*key).agg(
        F.max(F.when(F.col("call_type") == INITIAL, F.col("amount"))).alias("amount_1"),
        F.max(F.when(F.col("call_type") == REFINEMENT, F.col("amount"))).alias("amount_2"),
        F.max((F.col("call_type") == INITIAL).cast("int")).alias("_has_1"),
        F.max((F.col("call_type") == REFINEMENT).cast("int")).alias("_has_2"),
    )
    kind = (
        F.when(F.col("_has_2") == 0, F.lit("initial_only"))
        .when(F.col("_has_1") == 0, F.lit("refinement_only"))
        .when(~F.col("amount_1").eqNullSafe(F.col("amount_2")), F.lit("changed"))
    )
    return per_key.select(*key, "amount_1", "amount_2", kind.alias("kind")).where(F.col("kind").isNotNull())


def restatement_check(facts: DataFrame) -> DataFrame:
    """Line items whose amount for a year differs between filings of the same company."""
    key = ["ticker", "statement", "item", "year"]
    per_filing = (
        facts.where(F.col("amount").isNotNull())
        .groupBy(*key, "filing_id")
        .agg(F.max("amount").alias("amount"))
    )
    return (
        per_filing.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("n_filings"),
            F.countDistinct("amount").alias("n_amounts"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where((F.col("n_filings") >= 2) & (F.col("n_amounts") >= 2))
    )


def newest_facts(facts: DataFrame, century_pivot: int = 70, carry: tuple[str, ...] = ()) -> DataFrame:
    """One fact per (ticker, statement, item, year) from the newest filing.

    The newest filing has the highest four-digit year of its folder, then the highest
    filing_id; within it the greatest amount (nulls last), then the greatest value. The
    winner is the maximum of one ordering struct, a hash aggregate that merges partial
    winners, so the result does not depend on the order in which filings arrive.
    ``carry`` names columns that are functions of the key (such as a storage bucket);
    they join the grouping keys, so input already partitioned by them is not shuffled again.
    """
    key = [*carry, "ticker", "statement", "item", "year"]
    folder = F.element_at(F.split("filing_id", "/"), -1)
    order = F.struct(
        F.coalesce(P.year4(P.folder_part(folder, 2)), F.lit(-1)).alias("y4"),
        F.col("filing_id").alias("filing_id"),
        F.col("amount").isNotNull().alias("has_amount"),
        F.col("amount").alias("amount"),
        F.col("value").alias("value"),
        F.col("unit").alias("unit"),
    )
    return facts.groupBy(*key).agg(F.max(order).alias("_w")).select(
        *key,
        F.col("_w.filing_id").alias("filing_id"),
        F.col("_w.value").alias("value"),
        F.col("_w.unit").alias("unit"),
        F.col("_w.amount").alias("amount"),
    )


def orphan_responses(responses: DataFrame, staged_ids: DataFrame) -> DataFrame:
    """Stored answers whose filing_id names no staged submission file."""
    calls = responses.dropDuplicates(["call_id"]).select("call_id", "filing_id", "query", "call_type")
    return calls.join(staged_ids.select("filing_id").distinct(), "filing_id", "left_anti").select(
        "call_id", "filing_id", "query", "call_type"
    )



# DuckDB statement of the orphan report over the stored tables, used to test the job above.
ORPHAN_RESPONSES_SQL = f"""
WITH calls AS (SELECT * FROM responses QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY call_id) = 1),
staged AS (
  SELECT DISTINCT {LISTED_ID_SQL} AS filing_id
  FROM (SELECT string_split(path, '/') AS s FROM submissions WHERE ends_with(path, '/full-submission.txt'))
)
SELECT call_id, filing_id, query, call_type FROM calls c
WHERE NOT EXISTS (SELECT 1 FROM staged s WHERE s.filing_id = c.filing_id)
"""


AGREE = "agree"
DIFFER = "differ"
NATIVE_ONLY = "native_only"
MODEL_ONLY = "model_only"


def native_model_agreement(native: DataFrame, model: DataFrame) -> DataFrame:
    """Compare facts read from the filings' own tables with a model's facts, per line item.

    Both inputs have filing_id, query, year, item and amount. Each side is first reduced to
    one amount per (filing_id, query, year, item): its greatest amount, with the number of
    rows behind it. status is ``agree`` when both sides have the key and equal amounts,
    ``differ`` when both have it otherwise (including a null amount on one side),
    ``native_only`` or ``model_only`` when one side lacks it. The join is keyed per filing,
    so a company with many filings spreads over many tasks.
    """
    key = ["filing_id", "query", "year", "item"]

    def reduce(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*key).agg(
            F.max("amount").alias(f"{side}_amount"), F.count(F.lit(1)).alias(f"{side}_rows")
        )

    joined = reduce(native, "native").join(reduce(model, "model"), key, "full_outer")
    both = F.col("native_rows").isNotNull() & F.col("model_rows").isNotNull()
    status = (
        F.when(both & F.col("native_amount").eqNullSafe(F.col("model_amount")) & F.col("native_amount").isNotNull(), F.lit(AGREE))
        .when(both, F.lit(DIFFER))
        .when(F.col("native_rows").isNotNull(), F.lit(NATIVE_ONLY))
        .otherwise(F.lit(MODEL_ONLY))
    )
    return joined.select(
        *key, "native_amount", "model_amount",
        F.coalesce(F.col("native_rows"), F.lit(0)).alias("native_rows"),
        F.coalesce(F.col("model_rows"), F.lit(0)).alias("model_rows"),
        status.alias("status"),
    )
