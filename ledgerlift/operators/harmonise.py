"""Common names for line items that companies word differently.

Labels of one statement are compared by their words: lower case, without brackets and filler words,
singular, a few accounting synonyms made equal. A set-similarity join finds all pairs that share
``least_share`` of their words. It looks labels up by their rarest words only, as many as two such
labels must have in common, so no label meets all others.

Every label then takes the name of the most used label like it. Two labels that some filing lists in the same
statement and year are different items, however alike they look ("Total assets", "Total current assets"):
of such labels under one name only the closest keeps it, so no group ever holds two items of one statement.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.functions.text import normalise_title

FILLER = "a an and at by end for from in net of on other than the to used provided year period".split()
SYNONYMS = {
    "shareholder": "stockholder", "revenue": "sale", "sold": "sale", "good": "sale", "earning": "income", "profit": "income", "tax": "taxes",
    "expenditure": "spending", "addition": "spending", "sga": "selling",
}
LABEL = ["title", "item"]


def label_words(item: Column) -> Column:
    """The distinct words that tell a label's meaning; the label itself where nothing else is left."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(item), r"\([^)]*\)", " "), r"['’]s?\b", "")
    singular = F.transform(
        F.split(F.trim(F.regexp_replace(plain, r"(?U)[^\p{L}\p{N}]+", " ")), " "),
        lambda w: F.regexp_replace(F.regexp_replace(w, "ies$", "y"), "(?<=[^s]{3})(?<!u)s$", ""),
    )
    synonyms = F.create_map(*(F.lit(x) for pair in SYNONYMS.items() for x in pair))
    kept = F.filter(singular, lambda w: ~w.isin("", *FILLER))
    words = F.array_distinct(F.transform(kept, lambda w: F.coalesce(F.try_element_at(synonyms, w), w)))
    return F.when(F.size(words) > 0, words).otherwise(F.array(F.lower(item)))


def similar_labels(labels: DataFrame, least_share: float) -> DataFrame:
    """All pairs of a title's labels that share ``least_share`` of their words, both ways: title, item, other, share.

    ``labels`` has title, item and ``words``.
    """
    spread = labels.select(*LABEL, F.size("words").alias("n"), F.explode("words").alias("word"))
    rarity = spread.groupBy("title", "word").agg(F.count(F.lit(1)).alias("uses"))
    ranked = spread.join(rarity, ["title", "word"]).withColumn(
        "place", F.row_number().over(Window.partitionBy(*LABEL).orderBy("uses", "word"))
    )
    # Similar labels share at least this part of their words, so also one of the rarest of what is left.
    keys = ranked.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * F.lit(least_share)) + 1).select(*LABEL, "word", "n")
    other = keys.select("title", "word", F.col("item").alias("other"), F.col("n").alias("m"))
    pairs = keys.join(other, ["title", "word"]).where(
        (F.col("item") != F.col("other")) & (F.least("n", "m") >= F.lit(least_share) * F.greatest("n", "m"))
    ).select(*LABEL, "other").distinct()
    words = labels.select(*LABEL, "words")
    both = pairs.join(words, LABEL).join(words.select("title", F.col("item").alias("other"), F.col("words").alias("theirs")), ["title", "other"])
    share = F.size(F.array_intersect("words", "theirs")) / F.size(F.array_union("words", "theirs"))
    return both.select(*LABEL, "other", share.alias("share")).where(F.col("share") >= least_share)


def harmonised_items(facts: DataFrame, least_share: float = 0.7) -> DataFrame:
    """The common item of every label: statement, item, common_item, share, n_filings.

    ``facts`` have filing_id, statement, item and year. ``statement`` is the normalised title. ``share`` is the part of
    the words that a label has in common with its common item, 1 for the common item itself. Facts without statement
    or item have no label.
    """
    if not 0 < least_share <= 1 or math.isnan(least_share):
        raise ValueError("least_share must be above 0 and at most 1")
    listed = facts.where("statement IS NOT NULL AND item IS NOT NULL").select(
        normalise_title(F.col("statement")).alias("title"), "item", "filing_id", "year"
    ).distinct()
    labels = listed.groupBy(*LABEL).agg(F.count_distinct("filing_id").alias("n_filings")).withColumn("words", label_words(F.col("item")))
    rank = labels.select("title", F.col("item").alias("other"), F.struct("n_filings", "item").alias("their_use"))
    pairs = similar_labels(labels, least_share).join(rank, ["title", "other"]).join(
        labels.select(*LABEL, F.struct("n_filings", "item").alias("use")), LABEL
    )
    stronger = pairs.where("their_use > use")
    # A label with a more used one like it gives no name to others, so names never form chains.
    named = stronger.join(stronger.select("title", F.col("item").alias("other")).distinct(), ["title", "other"], "left_anti")
    chosen = named.groupBy(*LABEL).agg(F.max(F.struct("share", "their_use", "other")).alias("best"))
    proposed = labels.join(chosen, LABEL, "left").select(
        *LABEL, "n_filings", F.coalesce("best.other", "item").alias("common_item"), F.coalesce("best.share", F.lit(1.0)).alias("share"),
        F.col("best").isNull().alias("own"),
    )
    # Labels of one name in one statement: all but the closest are items of their own.
    together = listed.join(proposed, LABEL).withColumn("closest", F.max(F.struct("own", "share", "n_filings", "item")).over(
        Window.partitionBy("filing_id", "title", "year", "common_item")
    ))
    apart = together.where("item <> closest.item").select(*LABEL, F.lit(True).alias("apart")).distinct()
    return proposed.join(apart, LABEL, "left").select(
        F.col("title").alias("statement"), "item", F.when(F.col("apart"), F.col("item")).otherwise(F.col("common_item")).alias("common_item"),
        F.when(F.col("apart"), F.lit(1.0)).otherwise(F.col("share")).alias("share"), "n_filings",
    )
