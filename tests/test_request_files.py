"""Passages cut to size, and request files within their limits."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest

from ledgerlift.operators import request_files as RF
from ledgerlift.operators.tables import assemble_passages, clean_documents, cut_passage, markup_documents, passage_pieces


def test_tables_stay_whole_where_they_fit():
    small, long = ["Table 1", "| h |", "| - |", "| a |"], ["Table 2", "| h |", "| - |", *(f"| {k} |" for k in range(5)), "| " + "x" * 40 + " |", "| z |"]
    whole, head = "\n".join(small), "Table 2\n| h |\n| - |\n"
    assert list(cut_passage([small, small, small], 2 * len(whole) + 2)) == [f"{whole}\n\n{whole}", whole]
    assert list(cut_passage([small, long, small], 31)) == [
        whole, head + "| 0 |\n| 1 |", head + "| 2 |\n| 3 |", head + "| 4 |", head + "| " + "x" * 40 + " |", head + "| z |", whole,
    ]
    assert list(cut_passage([small[:3]], 5)) == ["Table 1\n| h |\n| - |"]
    assert list(cut_passage([], 5)) == []


def test_pieces_hold_every_row_once(spark):
    table = "<TABLE>\nItem   2020\n" + "\n".join(f"Row {k}   {k}" for k in range(40)) + "\n</TABLE>"
    files = {"A/10-K/1-20-1": table * 2, "B/10-K/1-20-1": "no table", "C/10-K/1-20-1": "<TABLE></TABLE>"}
    rows = [(f"file:/s/{p}/full-submission.txt", datetime(2026, 1, 5), 1, bytearray(t.encode())) for p, t in files.items()]
    docs = markup_documents(spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary"))
    pieces = passage_pieces(docs, 200).orderBy("path", "piece").collect()
    assert [p.piece for p in pieces] == list(range(1, len(pieces) + 1)) and {p.filing_id for p in pieces} == {"A/10-K/1-20-1"}
    assert not any(p.too_long or len(p.text) > 200 for p in pieces)
    assert [line for p in pieces for line in p.text.split("\n")[3:]] == [f"| Row {k} | {k} |" for k in range(40)] * 2
    passages = {r.path: r.passage for r in assemble_passages(clean_documents(docs)).collect() if r.table_count}
    assert {r.path: r.text for r in passage_pieces(docs, 100_000).collect()} == passages


@pytest.mark.parametrize("max_requests, max_bytes", [(7, 10**6), (10**6, 5_000), (20, 6_000), (1, 3_000)])
def test_files_keep_their_limits(spark, tmp_path, max_requests, max_bytes):
    rng = random.Random(5)
    # Queries made up for the test, with quotes, line breaks and letters of several bytes.
    pending = [(f"F{k % 40}", f'"Q"\n{k} ü ', rng.choice(["initial_call", "refinement_call"])) for k in range(300)]
    passages = [(f"F{k}", "|ñ\n" * rng.choice([1, 50, 400, 1200])) for k in range(40)]
    answers = [(k, f, q, "initial_call", "[]", None, datetime(2026, 1, 5)) for k, (f, q, call) in enumerate(pending) if call == "refinement_call"]
    schema = "call_id long, filing_id string, query string, call_type string, response_text string, error string, called_at timestamp"
    lines = RF.request_lines(
        spark.createDataFrame(pending, "filing_id string, query string, next_call string"),
        spark.createDataFrame(passages, "filing_id string, passage string"), spark.createDataFrame(answers, schema), "m",
    ).cache()
    RF.write_request_files(lines, str(tmp_path / "files"), max_requests, max_bytes)
    places = RF.request_places(lines, RF.read_request_files(spark, str(tmp_path / "files"))).collect()
    assert sorted((p.filing_id, p["query"], p.call_type) for p in places) == sorted(pending) and len({p.custom_id for p in places}) == 300

    written = {f"{f.parent.name}/{f.name}": f.read_bytes() for f in (tmp_path / "files").glob("file=*/part-*")}
    texts = dict(passages)
    for p in places:
        assert (p.file_name is None) == (p.n_bytes > max_bytes)
        if p.file_name:
            line = written[p.file_name].split(b"\n")[p.line - 1]
            request = json.loads(line)
            assert len(line) + 1 == p.n_bytes and request["custom_id"] == p.custom_id and request["temperature"] == 0 and request["logprobs"] is True
            assert texts[p.filing_id] in request["prompt"] and p["query"] in request["prompt"]
    assert all(len(data) <= max_bytes and data.count(b"\n") <= max_requests for data in written.values())
    fitting = [p.n_bytes for p in places if p.file_name]
    assert len(written) <= 4 * max(-(-len(fitting) // max_requests), -(-sum(fitting) // max_bytes)) + 1


def test_nothing_pending_writes_no_request(spark, tmp_path):
    lines = spark.createDataFrame([], "filing_id string, query string, call_type string, custom_id string, line_text string, n_bytes long")
    RF.write_request_files(lines, str(tmp_path / "files"), 5, 100)
    assert RF.request_places(lines, RF.read_request_files(spark, str(tmp_path / "files"))).count() == 0
