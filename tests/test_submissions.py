"""Submission files read whole: amended forms, bundled documents, titled and nested tables. All files are made up."""

from __future__ import annotations

from datetime import datetime

from ledgerlift.functions.markup import read_markup
from ledgerlift.operators import catalog as CAT
from ledgerlift.operators import tables as TB
from ledgerlift.streaming.catalog import catalog_of

FOLDER = "0000000012-23-000001"


def _submissions(spark, texts):
    rows = [(f"file:/staging/{k}/{FOLDER}/full-submission.txt", datetime(2026, 1, 5), len(t), bytearray(t.encode())) for k, t in texts.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_amended_forms_take_two_folders(spark):
    header = f"ACCESSION NUMBER: {FOLDER}\nCONFORMED SUBMISSION TYPE: 10-K/A\n"
    files = _submissions(spark, {"sec-edgar-filings/AAA/10-K/A": header, "AAA/10-K/A": header, "A/10-K": header, "BBB/A": ""})
    ids = {f"AAA/10-K/A/{FOLDER}", f"A/10-K/{FOLDER}", f"staging/BBB/A/{FOLDER}"}
    assert {r.filing_id for r in CAT.scan_filings(files).collect()} == ids
    assert {(r.ticker, r.form_type) for r in CAT.filing_catalog(files).collect()} == {("AAA", "10-K/A"), ("A", "10-K"), ("staging", "BBB/A")}
    assert {(r.filing_id, r.form_type, r.n_files) for r in catalog_of(files).collect()} == {
        (f"AAA/10-K/A/{FOLDER}", "10-K/A", 2), (f"A/10-K/{FOLDER}", "10-K", 1), (f"staging/BBB/A/{FOLDER}", "BBB/A", 1),
    }
    assert {(r.filing_id[:3], r.agrees) for r in CAT.filing_headers(files).collect()} == {("AAA", True), ("A/1", False), ("sta", None)}


def test_bundled_documents(spark):
    text = "\n".join([
        "<TYPE>header", "<DOCUMENT>", "<TYPE> 10-K ", "<FILENAME>a.htm", "<DESCRIPTION>", "<TEXT>rest of line", "one", "</TEXT>", "two", " <TEXT>", "</TEXT>", "three", "</DOCUMENT>", "lost",
        "<DOCUMENT><TYPE>no", "<text>", "<DOCUMENT>", "<TEXT>", "", "<TYPE>in text", "<DOCUMENT>", "<TEXT>", "</TEXT>", "</DOCUMENT>", "<DOCUMENT>", "<TEXT>",
    ])
    got = CAT.submission_documents(_submissions(spark, {"A/10-K": text.replace("\n", "\r\n"), "B/10-K": "none", "C/10-K": ""})).collect()
    assert sorted((r.position, r.type, r.file_name, r.description, r.text) for r in got) == [
        (1, "10-K", "a.htm", None, "one\n</TEXT>\ntwo\n <TEXT>"), (2, None, None, None, None), (3, None, None, None, "\n<TYPE>in text"),
        (4, None, None, None, ""), (5, None, None, None, ""),
    ]


def test_tables_under_a_title(spark):
    text = (
        "CONSOLIDATED  balance\n Sheets \n<table><tr><td>Cash flows</td></tr></table>"
        "<p>Balance <b>Sheets</b></p><table><caption>Cash&nbsp;flows<table><caption>balance sheets</caption></table></caption></table>"
        "see the cash flows below<script>cash flows</script><!-- cash flows --><table></table>"
        "notes\nCash flows\nin thousands<table></table>"
    )
    queries = spark.createDataFrame([(1, "Consolidated Balance Sheets"), (2, "cash  FLOWS "), (3, "Cash flows"), (4, "balance sheets"), (5, " ")], "query_id int, query string")
    got = TB.titled_tables(_submissions(spark, {"A/10-K": text, "B/10-K": "<![x"}), queries).collect()
    assert sorted((r.table_index, r.query_id) for r in got) == [(1, 1), (2, 2), (2, 3), (2, 4), (5, 2), (5, 3)]


def test_unclosed_tables_do_not_multiply_text(spark):
    few = read_markup("<p style='x'>" + "<table><tr><td>1 text" * 3)
    assert few["error"] is None and [t["tr_count"] for t in few["tables"]] == [3, 2, 1]
    for style in ("", " style='x'"):
        many = read_markup(f"<p{style}>" + "<table><tr><td>1 text" * 5_000)
        assert "nested tables" in many["error"] and many["tables"] is None
    cleaned = TB.filing_cleaning(TB.markup_documents(_submissions(spark, {"A/10-K": "<table><tr><td>1 text" * 5_000})))
    assert [(r.status, "nested" in r.error) for r in cleaned.collect()] == [("failed_cleaning", True)]
