"""Per-filing statistics against plain-Python aggregates of the scored facts."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerlift.plans import jobs
from stored_facts import repaired_facts
from test_scoring_bruteforce import _probability
from test_status_bruteforce import _expected_status, _staged


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filing_statistics_match_plain_aggregates(spark, data_dir, scale):
    sf = os.path.join(data_dir, scale)
    valid = _staged(sf)
    status, _ = _expected_status(spark, sf)
    rows = pq.read_table(os.path.join(sf, "responses.parquet")).to_pylist()
    current = {}
    for r in rows:
        if r["error"] is None and r["response_text"] is not None:
            key = (r["filing_id"], r["query"], r["call_type"])
            if key not in current or (r["called_at"], r["call_id"]) > (current[key]["called_at"], current[key]["call_id"]):
                current[key] = r
    seconds = defaultdict(lambda: None)
    facts, read = defaultdict(list), repaired_facts(spark, sf)
    for (filing_id, _, call_type), r in current.items():
        if r["call_time_seconds"] is not None:
            seconds[filing_id] = (seconds[filing_id] or 0.0) + r["call_time_seconds"]
        if not valid.get(filing_id):
            continue
        p = _probability(r["logprobs"])
        facts[(filing_id, call_type)] += [(f[0], f[1], f[2], p) for f in read[r["call_id"]]]
    got = {r.filing_id: r for r in jobs.filing_statistics(spark, sf).collect()}
    assert set(got) == set(status)
    for filing_id, row in got.items():
        assert row.status == status[filing_id]
        assert _close(row.extraction_time, seconds[filing_id])
        for n, call_type in ((1, "initial_call"), (2, "refinement_call")):
            fs = facts[(filing_id, call_type)]
            probs = [f[3] for f in fs if f[3] is not None]
            assert getattr(row, f"call{n}_rows") == len(fs)
            assert _close(getattr(row, f"call{n}_avg_probability"), sum(probs) / len(probs) if probs else None)
            assert _close(getattr(row, f"call{n}_min_probability"), min(probs) if probs else None)
            assert _close(getattr(row, f"call{n}_max_probability"), max(probs) if probs else None)
            assert getattr(row, f"call{n}_low_confidence_count") == sum(1 for p in probs if p < 0.7)
            assert getattr(row, f"call{n}_high_confidence_count") == sum(1 for p in probs if p > 0.8)
            for i, name in enumerate(("statements", "years", "items")):
                assert getattr(row, f"call{n}_unique_{name}") == len({f[i] for f in fs if f[i] is not None})
