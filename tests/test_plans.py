"""Physical plans: Python only where it must be, one parse per document, pruned scans."""

from __future__ import annotations

import re

import pytest

from ledgerlift.plans import jobs

PYTHON_NODES = ("MapInArrow", "MapInPandas", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "filing_catalog", "call_log", "responses_to_facts", "score_facts_per_call", "score_facts_final",
    "current_calls", "model_summary", "select_filings", "latest_filings", "ticker_coverage",
])
def test_native_jobs_have_no_python_stage(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["table_facts", "clean_documents", "render_markdown", "html_table_rows", "initial_requests"])
def test_table_jobs_parse_each_document_once(spark, sf_small, name):
    assert _plan(getattr(jobs, name)(spark, sf_small)).count("MapInArrow") == 1


def test_catalog_scan_reads_paths_only(spark, sf_small):
    from ledgerlift.operators import catalog as CAT
    from ledgerlift.sources.tables import read_table

    plan = _plan(CAT.filing_catalog(read_table(spark, sf_small, "submissions")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<path:string>"], schemas


def test_logprob_scan_leaves_answer_text_unread(spark, sf_small):
    plan = _plan(jobs.logprob_stats(spark, sf_small))
    schema = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)[0]
    assert "response_text" not in schema and "logprobs" in schema and "call_id" in schema


def test_current_call_shuffle_carries_no_token_arrays(spark, sf_small):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.score_facts_per_call(spark, sf_small).explain("formatted")
    text = out.getvalue()
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert exchange_inputs and all("logprobs" not in cols for cols in exchange_inputs)
