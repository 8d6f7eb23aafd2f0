"""Markup reading, table harvesting and native facts on small documents built here."""

from __future__ import annotations

import tracemalloc
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlift.functions.markup import read_markup, read_markup_batches
from ledgerlift.operators import native as N
from ledgerlift.operators import tables as TB

# Filing documents below are made up for these tests, including the malformed parts.
STYLED = """<html><head><style>p {}</style></head><body>
<p style="x">Consolidated Balance Sheets</p>
<table><tr><td>Exhibit</td><td>Page</td></tr><tr><td>Index</td><td>4</td></tr></table>
<table>
<tr><td>(in thousands)</td><td></td><td><b>2023</b></td><td></td><td>2022</td></tr>
<tr><td></td></tr>
<tr><td>Cash &amp; equivalents</td><td>$</td><td>1,200</td><td>$</td><td>(300</td><td>)</td></tr>
<tr><td>Total <b>assets</b></td><td></td><td>5,000</td><td></td><td>4,500</td></tr>
<tr><td>Goodwill</td><td></td><td>&#8212;</td><td></td><td>7</td></tr>
<tr><td>Short row</td><td>9</td></tr>
<tr><td><table><tr><td>Segment A</td><td>12</td></tr></table></td></tr>
</table>
<script>var t = '<table><tr><td>1</td></tr></table>';</script>
<p>a < b and 3 > 2<br>end</p>
</body></html>"""

PLAIN = """<TABLE>
<CAPTION>
          CONSOLIDATED STATEMENTS OF CASH FLOWS
               (in millions)
</CAPTION>
<S>                               <C>          <C>
                                     2019         2018
                                   --------     --------
Net cash provided by operating activities       9,849          7,223
Capital expenditures               $   (319)    $   (386)
                                   ========     ========
</TABLE>"""


def test_markup_reader_routes_and_counts():
    styled = read_markup(STYLED)
    assert styled["error"] is None and styled["is_styled"] is True
    assert [t["table_index"] for t in styled["tables"]] == [1, 2, 3]  # the nested table has its own index
    assert styled["tables"][0]["rows"] is None  # too few rows for a numeric table
    rows = styled["tables"][1]["rows"]
    assert rows[2][0] == "Cash & equivalents" and rows[3][0] == "Total assets"
    assert [""] in rows  # a row with one empty cell stays
    plain = read_markup(PLAIN)
    assert plain["is_styled"] is False and plain["tables"][0]["rows"] is None
    assert "CONSOLIDATED STATEMENTS OF CASH FLOWS" in plain["tables"][0]["text"]


def _docs(spark):
    rows = [("file:/s/AAA/10-K/0000000001-23-000001/full-submission.txt", STYLED.encode()),
            ("file:/s/sec-edgar-filings/BBB/10-K/0000000002-19-000002/full-submission.txt", PLAIN.encode()),
            ("file:/s/CCC/10-K/0000000003-20-000003/full-submission.txt", b"\xff\xfe not utf-8"),
            ("file:/s/DDD/10-K/0000000004-20-000004/full-submission.txt", b"")]
    subs = spark.createDataFrame(
        [(p, None, len(c), c) for p, c in rows], "path string, modification_time timestamp, length bigint, content binary"
    )
    return TB.markup_documents(subs)


def _keywords(spark):
    return spark.createDataFrame(
        [("balance sheet", "Balance Sheet"), ("total assets", "Balance Sheet"),
         ("cash flows", "Cash Flow Statement"), ("operating activities", "Cash Flow Statement"),
         ("statements of operations", "Income Statement")],
        "keyword string, statement string",
    )


def _queries(spark):
    return spark.createDataFrame(
        [(1, "Consolidated Balance Sheets"), (2, " consolidated statements of  CASH flows "), (3, "Unrelated title")],
        "query_id int, query string",
    )


def test_passages_keep_table_order_and_routes(spark):
    passages = {r.filing_id.split("/")[0]: r for r in TB.assemble_passages(TB.clean_documents(_docs(spark))).collect()}
    assert set(passages) == {"AAA", "BBB", "DDD"}
    assert passages["DDD"].table_count == 0 and passages["DDD"].passage == ""
    styled = passages["AAA"]
    assert styled.table_count == 1 and styled.passage.startswith("Table 2\n| (in thousands) |")
    plain = passages["BBB"]
    assert plain.table_count == 1 and "| 2019 | 2018 |" in plain.passage


def test_native_facts(spark):
    facts = N.table_facts(_docs(spark), _keywords(spark), _queries(spark)).collect()
    got = sorted((r.filing_id.split("/")[0], r.query_id, r.statement, r.year, r.item, r.value, r.unit, r.amount) for r in facts)
    expected = sorted([
        ("AAA", 1, "Balance Sheet", "2023", "Cash & equivalents", "1,200", "thousands", Decimal("1200")),
        ("AAA", 1, "Balance Sheet", "2022", "Cash & equivalents", "(300)", "thousands", Decimal("-300")),
        ("AAA", 1, "Balance Sheet", "2023", "Total assets", "5,000", "thousands", Decimal("5000")),
        ("AAA", 1, "Balance Sheet", "2022", "Total assets", "4,500", "thousands", Decimal("4500")),
        ("AAA", 1, "Balance Sheet", "2023", "Goodwill", "—", "thousands", None),
        ("AAA", 1, "Balance Sheet", "2022", "Goodwill", "7", "thousands", Decimal("7")),
        ("BBB", 2, "Cash Flow Statement", "2019", "Net cash provided by operating activities", "9,849", "millions", Decimal("9849")),
        ("BBB", 2, "Cash Flow Statement", "2018", "Net cash provided by operating activities", "7,223", "millions", Decimal("7223")),
        ("BBB", 2, "Cash Flow Statement", "2019", "Capital expenditures", "(319)", "millions", Decimal("-319")),
        ("BBB", 2, "Cash Flow Statement", "2018", "Capital expenditures", "(386)", "millions", Decimal("-386")),
    ])
    assert got == expected


def test_mismatched_rows_are_counted_not_guessed(spark):
    quality = N.table_fact_quality(_docs(spark), _keywords(spark)).where(F.col("statement") == "Balance Sheet").first()
    # short row, the row holding the nested table, and the nested table's own row
    assert quality.fact_rows == 6 and quality.mismatched_rows == 3


def test_unreadable_documents_fail_cleaning(spark):
    out = {r.path.split("/")[-2]: r for r in TB.filing_cleaning(_docs(spark)).collect()}
    assert out["0000000003-20-000003"].status == "failed_cleaning"
    assert out["0000000004-20-000004"].status == "ok" and out["0000000004-20-000004"].passage == ""


def test_styled_route_decisions():
    cases = {
        "<html><STYLE>td {}</STYLE><table><tr><td>1</td></tr></table></html>": True,
        '<link REL="Alternate StyleSheet" href="a.css"><table></table>': True,
        '<p style="">x</p>': True,
        "<p>style=\"color:red\" written as text</p>": False,
        "<!-- <p style='x'> --><table><tr><td>1</td></tr></table>": False,
        "<script>var s = '<p style=\"x\">';</script>": False,
        '<link rel="icon" href="a.ico">': False,
    }
    for doc, styled in cases.items():
        assert read_markup(doc)["is_styled"] is styled, doc


def test_tables_inside_scripts_and_nested_tables():
    doc = ("<table><tr><td>a</td></tr><tr><td><table><tr><td>9</td></tr></table></td></tr></table>"
           "<script>document.write('<table><tr><td>1</td></tr></table>')</script>")
    tables = read_markup(doc)["tables"]
    assert [(t["table_index"], t["tr_count"], t["has_digit"]) for t in tables] == [(1, 3, True), (2, 1, True)]


def test_cells_and_rows_without_end_tags_do_not_nest():
    """Made-up page in which the author left out the end tags that HTML lets them leave out."""
    rows = "".join(f"<tr><td>Item {k}<td><b>{k}" for k in range(1000))
    page = f"<p style='x'><table>{rows}</table><table><tr><td>a<table><tr><td>1<td>2</table>b<td>c</table>"
    tables = read_markup(page)["tables"]
    assert tables[0]["rows"] == [[f"Item {k}", str(k)] for k in range(1000)]
    assert [t["tr_count"] for t in tables] == [1000, 2, 1]


def test_a_batch_of_many_documents_takes_no_more_memory_than_a_few():
    def peak(n: int) -> int:
        batch = pa.RecordBatch.from_pydict({"path": [str(k) for k in range(n)], "content": [STYLED * 20] * n})
        tracemalloc.start()
        try:
            assert sum(found.num_rows for found in read_markup_batches([batch])) == n
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    peak(1)
    assert peak(40) < 2 * peak(2)


def _reader_peak(document: str, n: int, **options) -> int:
    """Most bytes that Python holds while the reader returns a batch of ``n`` copies of a document."""
    batch = pa.RecordBatch.from_pydict({"path": [str(k) for k in range(n)], "content": [document] * n})
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in read_markup_batches([batch], **options)) == n
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_batch_of_many_plain_documents_takes_no_more_memory_than_a_few():
    _reader_peak(PLAIN, 1)
    assert _reader_peak(PLAIN * 20, 40) < 2 * _reader_peak(PLAIN * 20, 2)
