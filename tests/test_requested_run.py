"""The run from requests to facts: results, stops and restarts, on filings and a model made up here."""

from __future__ import annotations

import json
import os
import sys
import uuid
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark import cloudpickle
from ledgerlift.plans import jobs

# The backend below is defined in this test module, which the workers cannot import.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
TABLE = "<DOCUMENT>\n<TEXT>\n<TABLE>\nBalance   2020\nCash of %s   %d\n</TABLE>\n</TEXT>"
FILINGS = [f"{name}/10-K/000000000{k}-20-000001" for k, name in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE", "FFF"])]


class RecordingModel:
    """Answers with the figure in the prompt and notes every call in a folder.

    BBB fails once and then succeeds, CCC always fails, DDD gives an unreadable first answer.
    """

    def __init__(self, folder):
        self.folder, self.failed = folder, set()

    def __call__(self, prompt, model, temperature, timeout):
        name = next(n for n in ("AAA", "BBB", "CCC", "DDD") if n in prompt)
        second = "First extraction" in prompt
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as out:
            out.write(f"{name} {second} {'Income' in prompt}")
        if name == "CCC" or name == "BBB" and prompt not in self.failed:
            self.failed.add(prompt)
            raise ConnectionError("reset")
        if name == "DDD" and not second:
            return "no figures", [-0.1], 2.0
        figure = prompt.split(f"Cash of {name} | ")[1].split(" |")[0]
        return json.dumps([{"Statement": "Balance", "Item": "Cash", "Year": "2020", "value": figure}]), [-0.1, -0.3], 2.0


def _inputs(spark):
    texts = [TABLE % (f[:3], 100 + k) for k, f in enumerate(FILINGS[:4])] + ["no table", "\xff"]
    rows = [
        (f"file:/s/{f}/full-submission.txt", datetime(2026, 1, 5), len(t), bytearray(t.encode("latin-1")))
        for f, t in zip(FILINGS, texts)
    ]
    submissions = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    queries = spark.createDataFrame([(1, "Balance Sheets"), (2, "Income"), (3, "Income")], "query_id int, query string")
    selected = spark.createDataFrame([(f, 1) for f in FILINGS], "filing_id string, file_index int")
    return selected, submissions, queries


def _rows(df):
    return sorted((tuple(r[c] for c in ("filing_id", "query", "call_type", "amount", "extraction_time", "file_index")) for r in df.collect()), key=str)


def _expected():
    facts = [
        (FILINGS[k], query, call_type, Decimal(100 + k), 4.0, 1)
        for k in (0, 1, 3) for query in ("Balance Sheets", "Income") for call_type in ("initial_call", "refinement_call")
        if (k, call_type) != (3, "initial_call")
    ]
    return sorted(facts, key=str)


def test_replayed_run_equals_the_stored_answers(spark, sf_mid):
    """Facts of the selected filings whose calls both succeeded are those of the enhanced run."""
    run = jobs.requested_extraction(spark, sf_mid, k=2)
    chosen = {r.filing_id: r.file_index for r in jobs.request_selection(spark, sf_mid, k=2).collect()}
    stored = {(r.filing_id, r.query, r.call_type) for r in jobs.current_calls(spark, sf_mid).collect()}
    expected = [
        r for r in jobs.enhanced_facts(spark, sf_mid).drop("file_index").collect()
        if r.filing_id in chosen and {(r.filing_id, r.query, c) for c in ("initial_call", "refinement_call")} <= stored
    ]
    asked = {r.query for r in spark.read.parquet(f"{sf_mid}/extraction_queries.parquet").collect()}
    rows = run.collect()
    assert rows and all(r.file_index == chosen[r.filing_id] for r in rows)
    assert Counter(str(r) for r in run.drop("file_index").collect()) == Counter(str(r) for r in expected if r.query in asked)


def test_enhanced_run_resumes_in_its_folder(spark, sf_small, tmp_path, monkeypatch):
    folder = str(tmp_path / "enhanced")
    written = []
    real = jobs.sinks.write_statistics

    def failing(table, path):
        written.append(path)
        if len(written) == 1:
            raise KeyboardInterrupt
        real(table, path)

    monkeypatch.setattr(jobs.sinks, "write_statistics", failing)
    with pytest.raises(KeyboardInterrupt):
        jobs.enhanced_extraction(spark, sf_small, run_dir=folder)
    before = os.path.getmtime(os.path.join(folder, "facts", "_SUCCESS"))
    facts = jobs.enhanced_extraction(spark, sf_small, run_dir=folder)
    assert os.path.getmtime(os.path.join(folder, "facts", "_SUCCESS")) == before and len(written) == 3
    key = ["filing_id", "query", "call_type", "item", "year"]
    assert sorted(map(str, facts.select(*key).collect())) == sorted(map(str, jobs.enhanced_facts(spark, sf_small).select(*key).collect()))
