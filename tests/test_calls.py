"""Call statistics, confidence bands, current calls and the call log on rows built here."""

from __future__ import annotations

import math
from datetime import datetime

from ledgerlift.operators import calls as C

T0 = datetime(2026, 1, 5, 12, 0, 0)
T1 = datetime(2026, 1, 5, 13, 0, 0)

# Model calls made up for these tests: a redelivery, a failure and its retry, odd log-probabilities.
ROWS = [
    # call_id, filing_id, query, call_type, text, logprobs, seconds, model, error, called_at
    (1, "F/10-K/1-20-1", "Q", "initial_call", "{}", [math.log(0.9)] * 4, 1.0, "m1", None, T0),
    (1, "F/10-K/1-20-1", "Q", "initial_call", "{}", [math.log(0.9)] * 4, 1.0, "m1", None, T0),  # redelivery
    (2, "F/10-K/1-20-1", "Q", "refinement_call", None, None, 2.0, "m1", "timeout", T0),
    (3, "F/10-K/1-20-1", "Q", "refinement_call", "[]", [math.log(0.8)], 1.5, "m1", None, T1),  # retry
    (4, "G/10-K/2-21-2", "Q", "initial_call", "{}", None, 0.5, "m2", None, T0),
    (5, "G/10-K/2-21-2", "Q", "refinement_call", "{}", [], 0.5, "m2", None, T0),
    (6, "H/10-K/3-22-3", "Q", "initial_call", "{}", [math.log(0.5)], 0.5, "m2", None, T0),
    (7, "H/10-K/3-22-3", "Q", "refinement_call", "{}", [float("nan"), -0.1], 0.5, "m2", None, T0),
]
SCHEMA = ("call_id bigint, filing_id string, query string, call_type string, response_text string, "
          "logprobs array<double>, call_time_seconds double, model string, error string, called_at timestamp")


def _responses(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_confidence_bands_at_boundaries(spark):
    got = {r.call_id: (r.avg_probability, r.level) for r in C.confidence_levels(C.logprob_stats(_responses(spark))).collect()}
    assert got[1][1] == "HIGH" and abs(got[1][0] - 0.9) < 1e-9
    assert got[3][1] == "MEDIUM"  # exactly 0.8 is not above 0.8
    assert got[6][1] == "LOW"  # exactly 0.5 is not above 0.5
    assert got[4] == (None, "UNKNOWN") and got[5] == (None, "UNKNOWN") and got[7] == (None, "UNKNOWN")
    assert 2 not in got


def test_call_log_one_row_per_successful_call(spark):
    log = {r.call_id: r for r in C.call_log(_responses(spark)).collect()}
    assert sorted(log) == [1, 3, 4, 5, 6, 7]
    assert log[1].token_count == 4 and log[4].token_count == 0 and log[5].token_count == 0
    assert log[4].response_length == 2 and log[1].temperature == 0.0


def test_current_call_prefers_latest_success(spark):
    rows = C.current_call_rows(_responses(spark)).collect()
    current = {(r.filing_id, r.call_type): r.call_id for r in rows}
    assert current[("F/10-K/1-20-1", "refinement_call")] == 3
    assert current[("F/10-K/1-20-1", "initial_call")] == 1
    assert len(rows) == 6
