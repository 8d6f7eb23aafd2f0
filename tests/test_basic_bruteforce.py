"""The basic run against a plain-Python reading of the staged archive and stored answers."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerlift.operators.answers import flatten_strict
from ledgerlift.plans import jobs, runs
from stored_facts import strict_facts, staged_filing_id
from test_reports import _plain_amount


def _ingested_filing_ids(sf):
    ids = set()
    for r in pq.read_table(os.path.join(sf, "submissions.parquet"), columns=["path", "content"]).to_pylist():
        path = r["path"]
        if not path.endswith("/full-submission.txt"):
            continue
        parts = path.split("/")
        if len(parts[-2].split("-")) < 3:
            continue
        try:
            r["content"].decode("utf-8")
        except UnicodeDecodeError:
            continue
        ids.add(staged_filing_id(r["path"]))
    return ids


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_basic_run_matches_plain_reading(spark, data_dir, scale):
    sf_mid = os.path.join(data_dir, scale)
    staged = _ingested_filing_ids(sf_mid)
    rows = pq.read_table(os.path.join(sf_mid, "responses.parquet")).to_pylist()
    best = {}
    for r in rows:
        if r["call_type"] != "refinement_call" or r["error"] is not None or r["response_text"] is None:
            continue
        if r["filing_id"] not in staged:
            continue
        key = (r["filing_id"], r["query"])
        rank = (r["called_at"], r["call_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    facts = strict_facts(spark, sf_mid)
    expected = Counter()
    for (filing_id, query), (_, r) in best.items():
        ticker = filing_id.split("/")[0]
        file_year = filing_id.split("/")[-1].split("-")[1]
        for statement, year, item, val, unit in facts[r["call_id"]]:
            expected[(filing_id, query, statement, year, item, val, unit, _plain_amount(val), ticker, file_year)] += 1
    got = Counter(
        (r.filing_id, r.query, r.statement, r.year, r.item, r.value, r.unit, r.amount, r.ticker, r.file_year)
        for r in jobs.basic_extraction(spark, sf_mid).collect()
    )
    assert got == expected


def test_every_current_answer_gives_facts_or_is_listed_as_skipped(spark, tmp_path):
    # Made-up answers, some of them broken, with null keys, an older answer and a repeated delivery.
    fact = '{"Balance Sheet": {"2020": {"Cash": {"value": "5"}}}}'
    filing = "T/10-K/1-20-1"
    rows = [
        (1, filing, "old", "not read any more", 1), (2, filing, "old", fact, 2), (2, filing, "old", fact, 2),
        (3, filing, None, fact, 1), (4, None, "q", fact, 1), (5, "T/10-K/1-20-9", "q", fact, 1),
        (6, filing, "text", "no JSON", 1), (7, filing, "list", "[1]", 1), (8, filing, "item", '{"A": {"2020": {"x": 7}}}', 1),
        (9, filing, "null", None, 1), (10, filing, "no facts", "{}", 1), (11, filing, "empty", "", 1),
    ]
    responses = spark.createDataFrame(
        rows, "call_id bigint, filing_id string, query string, response_text string, called_at int"
    ).selectExpr("*", "'refinement_call' AS call_type", "CAST(NULL AS string) AS error")
    files = spark.createDataFrame([(f"file:/s/{filing}/full-submission.txt", b"text")], "path string, content binary")
    base = str(tmp_path)
    responses.selectExpr("* EXCEPT (called_at)", "timestamp_seconds(called_at) AS called_at").write.parquet(f"{base}/responses.parquet")
    files.write.parquet(f"{base}/submissions.parquet")
    facts = [(r["query"], r["item"], r["amount"], r["ticker"]) for r in jobs.basic_extraction(spark, base).collect()]
    assert sorted(facts, key=str) == [("old", "Cash", 5, "T"), (None, "Cash", 5, "T")]
    readings = jobs._basic_readings(spark, base)
    skipped = {r["query"]: r["reason"] for r in runs.skipped_answers(readings, flatten_strict(readings)).collect()}
    assert skipped == {
        "text": "answer is not valid JSON", "empty": "answer is not valid JSON", "list": "answer is not a JSON object",
        "item": "rejected: an item is not an object",
    }
