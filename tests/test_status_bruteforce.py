"""Filing outcomes and run totals against a plain-Python reading of the archive and answers."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlift.plans import jobs
from stored_facts import repaired_facts, staged_filing_id


def _staged(sf):
    valid = defaultdict(bool)
    for r in pq.read_table(os.path.join(sf, "submissions.parquet"), columns=["path", "content"]).to_pylist():
        parts = r["path"].split("/")
        if not r["path"].endswith("/full-submission.txt") or len(parts[-2].split("-")) < 3:
            continue
        filing_id = staged_filing_id(r["path"])
        try:
            r["content"].decode("utf-8")
            valid[filing_id] |= True
        except UnicodeDecodeError:
            valid[filing_id] |= False
    return valid


def _expected_status(spark, sf):
    valid = _staged(sf)
    rows = pq.read_table(os.path.join(sf, "responses.parquet")).to_pylist()
    def ok(r):
        return r["error"] is None and r["response_text"] is not None
    per_query = defaultdict(lambda: {"initial_call": False, "refinement_call": False})
    current = {}
    for r in rows:
        per_query[(r["filing_id"], r["query"])][r["call_type"]] |= ok(r)
        if ok(r) and valid.get(r["filing_id"]):
            key = (r["filing_id"], r["query"], r["call_type"])
            if key not in current or (r["called_at"], r["call_id"]) > (current[key]["called_at"], current[key]["call_id"]):
                current[key] = r
    facts, fact_rows = repaired_facts(spark, sf), defaultdict(int)
    for r in current.values():
        fact_rows[r["filing_id"]] += len(facts[r["call_id"]])
    queries = defaultdict(list)
    for (filing_id, _), passes in per_query.items():
        queries[filing_id].append(passes)
    status = {}
    for filing_id, any_valid in valid.items():
        if not any_valid:
            status[filing_id] = "failed_cleaning"
        elif not queries[filing_id] or any(not p["initial_call"] or not p["refinement_call"] for p in queries[filing_id]):
            status[filing_id] = "failed_extraction"
        elif fact_rows[filing_id] == 0:
            status[filing_id] = "empty_result"
        else:
            status[filing_id] = "success"
    return status, fact_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filing_status_and_run_totals(spark, data_dir, scale):
    sf_mid = os.path.join(data_dir, scale)
    expected, fact_rows = _expected_status(spark, sf_mid)
    got = {r.filing_id: (r.status, r.error) for r in jobs.filing_status(spark, sf_mid).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all((v[1] is not None) == v[0].startswith("failed") for v in got.values())
    rate = jobs.success_rate(spark, sf_mid).first()
    successful = sum(1 for s in expected.values() if s == "success")
    assert (rate.total, rate.successful, rate.failed) == (len(expected), successful, len(expected) - successful)
    summary = jobs.extraction_summary(spark, sf_mid).first()
    assert summary.filings_attempted == len(expected)
    assert summary.total_rows == sum(fact_rows.values())
    assert summary.filings_with_facts == sum(1 for n in fact_rows.values() if n > 0)
