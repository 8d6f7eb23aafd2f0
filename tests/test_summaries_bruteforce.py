"""Run summaries against plain-Python aggregates of the enhanced and basic facts."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlift.plans import jobs
from stored_facts import repaired_facts, strict_facts
from test_reports import _plain_amount
from test_scoring_bruteforce import _probability
from test_status_bruteforce import _expected_status, _staged


def _enhanced_rows(spark, sf):
    """(filing_id, call_type, probability) per enhanced fact row, and seconds per filing."""
    valid = _staged(sf)
    current = {}
    for r in pq.read_table(os.path.join(sf, "responses.parquet")).to_pylist():
        if r["error"] is None and r["response_text"] is not None and valid.get(r["filing_id"]):
            key = (r["filing_id"], r["query"], r["call_type"])
            if key not in current or (r["called_at"], r["call_id"]) > (current[key]["called_at"], current[key]["call_id"]):
                current[key] = r
    facts = repaired_facts(spark, sf)
    rows, seconds = [], defaultdict(float)
    for (filing_id, _, call_type), r in current.items():
        seconds[filing_id] += r["call_time_seconds"] or 0.0
        rows += [(filing_id, call_type, _probability(r["logprobs"]))] * len(facts[r["call_id"]])
    return rows, seconds


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_confidence_bands_and_pass_comparison(spark, data_dir, scale):
    sf = os.path.join(data_dir, scale)
    rows, _ = _enhanced_rows(spark, sf)
    probs = [p for _, _, p in rows if p is not None]
    bands = {
        "HIGH": sum(1 for p in probs if p > 0.8),
        "MEDIUM": sum(1 for p in probs if 0.5 < p <= 0.8),
        "LOW": sum(1 for p in probs if p <= 0.5),
    }
    got = {r.band: r for r in jobs.confidence_distribution(spark, sf).collect()}
    assert set(got) == set(bands)
    for band, n in bands.items():
        r = got[band]
        assert r.row_count == n and r.total_rows == len(rows)
        assert _close(r.share_pct, 100.0 * n / len(rows) if rows else None)
        assert _close(r.mean_probability, sum(probs) / len(probs) if probs else None)
    per_pass = defaultdict(list)
    for _, call_type, p in rows:
        per_pass[call_type].append(p)
    comparison = {r.call_type: r for r in jobs.call_comparison(spark, sf).collect()}
    assert set(comparison) == set(per_pass)
    for call_type, ps in per_pass.items():
        present = [p for p in ps if p is not None]
        r = comparison[call_type]
        assert r.rows == len(ps) and r.high_count == sum(1 for p in present if p > 0.8)
        assert _close(r.mean_probability, sum(present) / len(present) if present else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_throughput_over_successful_filings(spark, data_dir, scale):
    sf = os.path.join(data_dir, scale)
    rows, seconds = _enhanced_rows(spark, sf)
    status, _ = _expected_status(spark, sf)
    ok = [f for f, s in status.items() if s == "success"]
    n_rows = sum(1 for f, _, _ in rows if f in set(ok))
    total = sum(seconds[f] for f in ok)
    r = jobs.throughput_summary(spark, sf).first()
    assert r.n_filings == len(ok) and r.total_rows == n_rows
    assert _close(r.total_extraction_time, total if ok else None)
    assert _close(r.rows_per_second, n_rows / total if total else None)


# The smaller tables hold no restated items, so the larger one carries this test.
@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_restatements_match_plain_reading(spark, data_dir, scale):
    sf = os.path.join(data_dir, scale)
    valid = _staged(sf)
    best = {}
    for r in pq.read_table(os.path.join(sf, "responses.parquet")).to_pylist():
        if r["call_type"] != "refinement_call" or r["error"] is not None or r["response_text"] is None:
            continue
        if not valid.get(r["filing_id"]):
            continue
        key = (r["filing_id"], r["query"])
        if key not in best or (r["called_at"], r["call_id"]) > best[key][0]:
            best[key] = ((r["called_at"], r["call_id"]), r)
    facts = strict_facts(spark, sf)
    per_filing = defaultdict(dict)
    for (filing_id, _), (_, r) in best.items():
        for statement, year, item, val, _ in facts[r["call_id"]]:
            amount = _plain_amount(val)
            if amount is None:
                continue
            key = (filing_id.split("/")[0], statement, item, year)
            prev = per_filing[key].get(filing_id)
            per_filing[key][filing_id] = amount if prev is None else max(prev, amount)
    expected = set()
    for key, filings in per_filing.items():
        amounts = set(filings.values())
        if len(filings) >= 2 and len(amounts) >= 2:
            expected.add((*key, len(filings), len(amounts), min(amounts), max(amounts)))
    got = {tuple(r) for r in jobs.restatement_check(spark, sf).collect()}
    assert got == expected
