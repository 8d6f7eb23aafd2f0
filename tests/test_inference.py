"""Batch inference with a small backend defined here: retries, error rows and two passes."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from ledgerlift.plans import jobs
from ledgerlift.plans.runs import two_pass_extract

# The backend below is defined in this test module, which the workers cannot import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyBackend:
    """Fails the first attempt of prompts mentioning 'flaky' and every attempt of 'broken'."""

    def __init__(self):
        self.calls = {}

    def __call__(self, prompt, model, temperature, timeout):
        self.calls[prompt] = self.calls.get(prompt, 0) + 1
        if "broken" in prompt:
            raise TimeoutError("always times out")
        if "flaky" in prompt and self.calls[prompt] == 1:
            raise ConnectionError("reset")
        return json.dumps([{"Statement": "S", "Item": "I", "Year": "2020", "value": "1", "unit": "u"}]), [-0.1, -0.2]


def flaky_factory():
    return FlakyBackend()


def _passages(spark):
    # Passages and filing ids made up for these tests.
    rows = [
        ("file:/s/A/10-K/1-20-1/full-submission.txt", "A/10-K/1-20-1", 2, "Table 1\n| a |\n| --- |"),
        ("file:/s/sec-edgar-filings/A/10-K/1-20-1/full-submission.txt", "A/10-K/1-20-1", 2, "Table 1\n| a |\n| --- |"),
        ("file:/s/B/10-K/2-20-1/full-submission.txt", "B/10-K/2-20-1", 1, "Table 3\n| flaky |\n| --- |"),
        ("file:/s/C/10-K/3-20-1/full-submission.txt", "C/10-K/3-20-1", 1, "Table 1\n| broken |\n| --- |"),
        ("file:/s/D/10-K/4-20-1/full-submission.txt", "D/10-K/4-20-1", 0, ""),
    ]
    return spark.createDataFrame(rows, "path string, filing_id string, table_count int, passage string")


def _queries(spark):
    return spark.createDataFrame([(1, "Balance Sheets"), (2, "balance  sheets ")], "query_id int, query string")


def test_stored_answers_go_through_both_passes(spark, sf_mid):
    out = jobs.two_pass_extract(spark, sf_mid).collect()
    answered = {(r.filing_id, r.query) for r in out if r.call_type == "initial_call" and r.error is None}
    assert answered and {(r.filing_id, r.query) for r in out if r.call_type == "refinement_call"} == answered
    stored = {(r.filing_id, r.query, r.call_type) for r in jobs.current_calls(spark, sf_mid).collect()}
    assert all((r.error is None) == ((r.filing_id, r.query, r.call_type) in stored) for r in out)
    assert len({r.call_id for r in out}) == len(out)
