"""Common items on labels as annual reports word them, grouped by hand; filings are made up."""

from __future__ import annotations

from itertools import combinations

import pytest

from ledgerlift.operators import harmonise as HM

# One line per item that a reader would call the same.
BY_HAND = {
    "balance sheet": [
        ["Cash and cash equivalents", "Cash & cash equivalents", "Cash and cash equivalents, at end of year"],
        ["Accounts receivable, net", "Accounts receivable", "Account receivables (net of allowance)"],
        ["Inventories", "Inventory", "Inventories, net"], ["Total assets", "TOTAL ASSETS"], ["Total current assets"],
        ["Total liabilities"], ["Total current liabilities"], ["Total stockholders' equity", "Total shareholders’ equity", "Total stockholders equity (deficit)"],
        ["Total liabilities and stockholders' equity", "Total liabilities and shareholders' equity"],
        ["Property, plant and equipment, net", "Property, plant & equipment"], ["Goodwill"], ["Long-term debt", "Long term debt, net"], ["Short-term debt"],
        ["Retained earnings", "Retained earnings (deficit)"], ["Accrued liabilities"], ["Accounts payable"],
    ],
    "income statement": [
        ["Net sales", "Sales", "Revenues", "Net revenue"], ["Cost of sales", "Cost of revenues", "Cost of goods sold"], ["Gross profit"],
        ["Operating income (loss)", "Operating income"], ["Net income (loss)", "Net income", "Net earnings"], ["Interest expense", "Interest expense, net"],
        ["Income tax expense"], ["Research and development"], ["Selling, general and administrative", "Selling, general & administrative (SG&A)"],
    ],
    "cash flow statement": [
        ["Net cash provided by operating activities", "Net cash provided by (used in) operating activities"],
        ["Net cash used in investing activities", "Net cash provided by investing activities"], ["Net cash used in financing activities"],
        ["Capital expenditures"], ["Net increase (decrease) in cash", "Net increase in cash"], ["Depreciation and amortization", "Depreciation & amortization"],
    ],
}


@pytest.fixture(scope="module")
def grouped(spark):
    """Each company lists one wording of every item."""
    rows = [
        (f"C{k}/10-K/1-20-1", title.upper(), group[k % len(group)], "2020")
        for title, groups in BY_HAND.items() for k in range(12) for group in groups
    ]
    facts = spark.createDataFrame(rows, "filing_id string, statement string, item string, year string")
    return facts, HM.harmonised_items(facts).collect()


def test_precision_and_recall_on_pairs_judged_by_hand(grouped):
    facts, got = grouped
    same = {frozenset([(t, a), (t, b)]) for t, groups in BY_HAND.items() for g in groups for a, b in combinations(g, 2)}
    found = {frozenset([(a.statement, a.item), (b.statement, b.item)]) for a, b in combinations(got, 2) if (a.statement, a.common_item) == (b.statement, b.common_item)}
    assert len(found & same) / len(found) >= 0.95 and len(found & same) / len(same) >= 0.8


def test_items_of_one_statement_are_never_merged(spark, grouped):
    facts, got = grouped
    alike = [("F", "S", i, "2020") for i in ("Total assets", "Total assets, net", "Total asset")] + [("G", "S", "Assets total", "2020")]
    got = HM.harmonised_items(spark.createDataFrame(alike + [("G", None, "x", "2020"), ("G", "S", None, "2020")], facts.schema)).collect()
    names = {r.item: r.common_item for r in got}
    assert len({names[i] for _, _, i, _ in alike[:3]}) == 3 and names["Assets total"] in names


def test_join_finds_every_similar_pair(spark, grouped):
    facts, _ = grouped
    labels = facts.selectExpr("lower(statement) AS title", "item").distinct().withColumn("words", HM.label_words(facts["item"]))
    rows = labels.collect()
    slow = {
        (a.title, a.item, b.item) for a in rows for b in rows
        if a.title == b.title and a.item != b.item and len({*a.words} & {*b.words}) >= 0.5 * len({*a.words} | {*b.words})
    }
    assert {(r.title, r.item, r.other) for r in HM.similar_labels(labels, 0.5).collect()} == slow
