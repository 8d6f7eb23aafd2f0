"""Scored facts of the stored answers against a plain-Python reading of the same rules.

The expectation re-reads the response table with pyarrow, resolves redeliveries and
retries to the current call in Python and computes the call's probability directly, then
compares every fact.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlift.plans import jobs
from stored_facts import repaired_facts


def _current_calls(rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r["call_id"], r)
    best = {}
    for r in by_id.values():
        if r["error"] is not None or r["response_text"] is None:
            continue
        key = (r["filing_id"], r["query"], r["call_type"])
        rank = (r["called_at"], r["call_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return [r for _, r in best.values()]


def _probability(logprobs):
    if not logprobs or any(x is None or math.isnan(x) for x in logprobs):
        return None
    return math.exp(sum(logprobs) / len(logprobs))


def _level(p):
    if p is None:
        return None
    return "HIGH" if p > 0.8 else "MEDIUM" if p > 0.5 else "LOW"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_facts_per_call_matches_plain_reading(spark, data_dir, scale):
    sf_mid = os.path.join(data_dir, scale)
    rows = pq.read_table(os.path.join(sf_mid, "responses.parquet")).to_pylist()
    facts = repaired_facts(spark, sf_mid)
    expected = defaultdict(int)
    for r in _current_calls(rows):
        p = _probability(r["logprobs"])
        for f in facts[r["call_id"]]:
            key = (r["filing_id"], r["query"], r["call_type"], r["call_id"], *f[:5],
                   None if p is None else round(p, 9), _level(p), None if p is None else p < 0.7)
            expected[key] += 1
    got = defaultdict(int)
    for r in jobs.score_facts_per_call(spark, sf_mid).collect():
        p = r.model_probability
        key = (r.filing_id, r.query, r.call_type, r.call_id, r.statement, r.year, r.item, r.value, r.unit,
               None if p is None else round(p, 9), r.confidence_level, r.needs_review)
        got[key] += 1
    assert got == expected
