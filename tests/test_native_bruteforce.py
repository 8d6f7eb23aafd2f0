"""Native table facts against a plain-Python statement of the same rules on the stored filings."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from stored_facts import staged_filing_id

from ledgerlift.functions.markup import read_markup
from ledgerlift.plans import jobs

YEAR = re.compile(r"(19|20)[0-9]{2}")
CURRENCY = re.compile(r"[$€£¥]")
AMOUNT_OR_DASH = re.compile(r"(\(?[-−]?[$€£¥]?\s*[0-9][0-9,]*(\.[0-9]+)?\s*\)?|[-–—]+)")
SCALE = re.compile(r"\bin\s+(thousands|millions|billions)\b", re.IGNORECASE)


def _norm(text):
    return " ".join(text.lower().split())


def _statement(text, keywords):
    best = None
    for kw, statement in keywords:
        pos = text.find(kw)
        if pos >= 0 and (best is None or (pos, -len(kw)) < best[0]):
            best = ((pos, -len(kw)), statement)
    return None if best is None else best[1]


def _plain_rows(text):
    rows = []
    for line in text.splitlines():
        line = line.strip()
        if line and not re.fullmatch(r"[-=]+", line):
            rows.append(re.split(r"\s{2,}", line))
    return rows


def _facts(rows):
    cells = [[c.strip() for c in row] for row in rows]
    header = next((i for i, row in enumerate(cells) if any(YEAR.fullmatch(c) for c in row)), None)
    if header is None:
        return []
    years = [c for c in cells[header] if YEAR.fullmatch(c)]
    out = []
    for row in cells[header + 1:]:
        filled = [c for c in row if c != ""]
        if not filled or not any(ch.isalpha() for ch in filled[0]):
            continue
        values = []
        for c in filled[1:]:
            if CURRENCY.fullmatch(c):
                continue
            if c == ")" and values:
                values[-1] += ")"
            else:
                values.append(c)
        if len(values) == len(years) and all(AMOUNT_OR_DASH.fullmatch(v) for v in values):
            out += [(y, filled[0], v) for y, v in zip(years, values)]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_facts_match_plain_rules(spark, data_dir, scale):
    sf = os.path.join(data_dir, scale)
    keywords = [(_norm(r["keyword"]), r["statement"]) for r in pq.read_table(os.path.join(sf, "statement_keywords.parquet")).to_pylist()]
    queries = [(r["query_id"], r["query"], _statement(_norm(r["query"]), keywords))
               for r in pq.read_table(os.path.join(sf, "extraction_queries.parquet")).to_pylist()]
    expected = Counter()
    for r in pq.read_table(os.path.join(sf, "submissions.parquet"), columns=["path", "content"]).to_pylist():
        parts = r["path"].split("/")
        if not r["path"].endswith("/full-submission.txt") or len(parts[-2].split("-")) < 3:
            continue
        try:
            text = r["content"].decode("utf-8").replace("\r\n", "\n").replace("\r", "\n")
        except UnicodeDecodeError:
            continue
        markup = read_markup(text)
        if markup["error"] is not None:
            continue
        filing_id = staged_filing_id(r["path"])
        for t in markup["tables"]:
            if markup["is_styled"]:
                if not (t["has_digit"] and t["tr_count"] >= 6):
                    continue
                rows = t["rows"]
            else:
                rows = _plain_rows(t["text"])
            flat = " ".join(c for row in rows for c in row)
            statement = _statement(flat.lower(), keywords)
            if statement is None:
                continue
            unit = SCALE.search(flat)
            unit = unit.group(1).lower() if unit else None
            for year, item, value in _facts(rows):
                for query_id, query, asked in queries:
                    if asked == statement:
                        expected[(filing_id, r["path"], query_id, query, statement, t["table_index"], year, item, value, unit)] += 1
    got = Counter(
        (r.filing_id, r.path, r.query_id, r.query, r.statement, r.table_index, r.year, r.item, r.value, r.unit)
        for r in jobs.table_facts(spark, sf).collect()
    )
    assert got == expected


def readable(content: bytes) -> bool:
    try:
        return bool(content.decode("utf-8"))
    except UnicodeDecodeError:
        return False


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_latest_filing_facts_come_from_each_companys_newest_10k(spark, data_dir, scale):
    sf = os.path.join(data_dir, scale)
    newest = {}
    for r in pq.read_table(os.path.join(sf, "submissions.parquet"), columns=["path", "content"]).to_pylist():
        parts = r["path"].split("/")
        folder = parts[-2].split("-")
        if not r["path"].endswith("/full-submission.txt") or parts[-3] != "10-K" or len(folder) < 3 or not readable(r["content"]):
            continue
        yy = folder[1] if len(folder) > 1 and folder[1].isdigit() and len(folder[1]) < 10 else None
        year4 = -1 if yy is None else int(yy) + (2000 if int(yy) < 70 else 1900)
        filing_id = staged_filing_id(r["path"])
        ticker = parts[-4]
        if ticker not in newest or (year4, filing_id) > newest[ticker]:
            newest[ticker] = (year4, filing_id)
    chosen = {filing_id for _, filing_id in newest.values()}
    facts = jobs.latest_filing_facts(spark, sf).collect()
    native = [r for r in jobs.table_facts(spark, sf).collect() if r.filing_id in chosen]
    assert sorted((r.filing_id, r.query, r.year, r.item, r.value) for r in facts) == sorted(
        (r.filing_id, r.query, r.year, r.item, r.value) for r in native
    )
    assert {r.filing_id for r in facts} == chosen
