"""Confidence figures of a model call from its token log-probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_ABOVE = 0.8
MEDIUM_ABOVE = 0.5
DEFAULT_REVIEW_THRESHOLD = 0.7


def logprob_columns(logprobs: Column) -> list[Column]:
    """token_count, avg_logprob, min_logprob, max_logprob, avg_probability.

    The count is 0 for a null or empty array. The four figures are null for a null or
    empty array and for an array that holds a NaN; ``avg_probability`` is
    ``exp(avg_logprob)``, the geometric mean of the token probabilities.
    """
    n = F.coalesce(F.size(logprobs), F.lit(0))
    usable = (n > 0) & ~F.exists(logprobs, lambda x: F.isnan(x) | x.isNull())
    total = F.aggregate(logprobs, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    avg = F.when(usable, total / n)
    return [
        n.cast("int").alias("token_count"),
        avg.alias("avg_logprob"),
        F.when(usable, F.array_min(logprobs)).alias("min_logprob"),
        F.when(usable, F.array_max(logprobs)).alias("max_logprob"),
        F.exp(avg).alias("avg_probability"),
    ]


def confidence_level(probability: Column, unknown: str | None = "UNKNOWN") -> Column:
    """HIGH above 0.8, MEDIUM above 0.5, else LOW; ``unknown`` when there is no probability."""
    level = (
        F.when(probability > HIGH_ABOVE, F.lit("HIGH"))
        .when(probability > MEDIUM_ABOVE, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )
    return F.when(probability.isNull(), F.lit(unknown)).otherwise(level)


def needs_review(probability: Column, threshold: float = DEFAULT_REVIEW_THRESHOLD) -> Column:
    """True strictly below the threshold, false at or above it, null without a probability."""
    return probability < F.lit(threshold)
