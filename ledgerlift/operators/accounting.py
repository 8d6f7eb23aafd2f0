"""Whether a filing's extracted figures add up as accounts must.

A confident model can still take a figure from the wrong row or year or lose a sign. Figures that
belong together show it: assets equal liabilities and equity, gross profit is sales less their cost.
Rules are data, so callers can replace them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(38,6)"


@dataclass(frozen=True)
class Term:
    """A line item in a sum: subtracted with ``factor`` -1, without its sign if ``unsigned``, of an earlier year with ``years_back``."""

    item: str
    factor: int = 1
    unsigned: bool = False
    years_back: int = 0


@dataclass(frozen=True)
class Rule:
    """``reported`` must equal the sum of the terms."""

    name: str
    reported: str
    terms: Sequence[Term]


RULES = (
    Rule("gross_profit", "Gross profit", (Term("Net sales"), Term("Cost of sales", -1, unsigned=True))),
    Rule("balance", "Total assets", (Term("Total liabilities"), Term("Total stockholders' equity"))),
    Rule("cash_change", "Net increase (decrease) in cash", (Term("Cash and cash equivalents"), Term("Cash and cash equivalents", -1, years_back=1))),
)


def item_key(item: Column) -> Column:
    """The letters and digits of a label, ignoring case."""
    return F.regexp_replace(F.lower(item), r"(?U)[^\p{L}\p{N}]", "")


def accounting_checks(facts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per filing, year and rule whose figures all exist: reported, computed, difference, holds.

    ``facts`` have filing_id, item, year and amount; of several amounts for one figure the greatest counts, and years that
    are not four digits are left out. ``holds`` allows a difference of 1, as rounding gives. Every figure meets the
    rules that use it in one join with the short list of terms, and a filing's terms meet in one sum.
    """
    terms = [
        (rule.name, len(rule.terms) + 1, side, term.item, term.factor, term.unsigned, term.years_back)
        for rule in rules for side, group in ((True, [Term(rule.reported)]), (False, rule.terms)) for term in group
    ]
    wanted = facts.sparkSession.createDataFrame(
        terms, "rule string, n_terms int, is_reported boolean, label string, factor int, unsigned boolean, years_back int"
    ).withColumn("key", item_key(F.col("label")))
    figures = (
        facts.where(F.col("amount").isNotNull() & F.col("year").rlike("^[0-9]{4}$"))
        .groupBy("filing_id", item_key(F.col("item")).alias("key"), "year").agg(F.max("amount").alias("amount"))
    )
    part = F.when(F.col("unsigned"), F.abs("amount")).otherwise(F.col("amount")) * F.col("factor")
    used = figures.join(wanted, "key").select(
        "filing_id", "rule", "n_terms", "is_reported", part.alias("part"),
        F.lpad((F.col("year").cast("int") + F.col("years_back")).cast("string"), 4, "0").alias("year"),
    )
    sums = used.groupBy("filing_id", "year", "rule", "n_terms").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("is_reported"), F.col("part"))).cast(AMOUNT).alias("reported"),
        F.sum(F.when(~F.col("is_reported"), F.col("part"))).cast(AMOUNT).alias("computed"),
    ).where("n = n_terms")
    difference = (F.col("reported") - F.col("computed")).cast(AMOUNT)
    return sums.select("filing_id", "year", "rule", "reported", "computed", difference.alias("difference"), difference.between(-1, 1).alias("holds"))
