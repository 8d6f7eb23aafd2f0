"""Approximate reports against exact answers, amounts against a plain rule, answer profiles."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlift.functions.amounts import parse_amount
from ledgerlift.operators import answers as A
from ledgerlift.plans import jobs
from stored_facts import repaired_facts


def test_approx_distinct_items_within_five_percent(spark, sf_mid):
    approx = {(r.statement, r.year): (r.n_rows, r.approx_items) for r in jobs.approx_distinct_items(spark, sf_mid).collect()}
    facts = A.responses_to_facts(jobs._t(spark, sf_mid, "responses"), keep_errors=False).where(
        F.col("statement").isNotNull() & F.col("year").isNotNull() & F.col("item").isNotNull()
    )
    exact = {(r.statement, r.year): (r.n, r.d) for r in facts.groupBy("statement", "year").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("item").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for key, (n, d) in exact.items():
        assert approx[key][0] == n
        assert approx[key][1] >= 1 and abs(approx[key][1] - d) <= 0.05 * d


def test_approx_quantiles_rank_within_one_percent(spark, sf_mid):
    rows = pq.read_table(os.path.join(sf_mid, "responses.parquet"),
                         columns=["call_id", "model", "call_type", "call_time_seconds"]).to_pylist()
    calls = {r["call_id"]: r for r in rows if r["call_time_seconds"] is not None}
    groups = defaultdict(list)
    for r in calls.values():
        groups[(r["model"], r["call_type"])].append(r["call_time_seconds"])
    out = {(r.model, r.call_type): r for r in jobs.approx_call_time_quantiles(spark, sf_mid).collect()}
    assert out.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        got = out[key]
        assert got.n == n and got.p50 <= got.p90 <= got.p99
        for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def _plain_amount(value):
    if value is None:
        return None
    text = re.sub(r"[$,\s]", "", value)
    negative = False
    if re.fullmatch(r"\(.*\)", text):
        text, negative = text[1:-1], True
    elif text.startswith("-"):
        text, negative = text[1:], True
    if not re.fullmatch(r"[0-9]+(\.[0-9]+)?", text):
        return None
    amount = Decimal(text).quantize(Decimal("0.000001"))
    return -amount if negative else amount


def test_parse_amount_matches_plain_rule(spark):
    values = ["1,250", "(40)", "-40", "$ (1,234.50)", " 7 ", "n/a", "—", "", None, "1.5", "12.", "(5", "--3",
              "1e3", "2.5E-2", "$", "()", "1 000", "0", "(0.000001)", "3,4,5"]
    df = spark.createDataFrame([(v,) for v in values], "value string").select("value", parse_amount(F.col("value")).alias("a"))
    for r in df.collect():
        assert r.a == _plain_amount(r.value), r.value


def test_response_profile_matches_plain_reading(spark, sf_mid):
    rows = pq.read_table(os.path.join(sf_mid, "responses.parquet")).to_pylist()
    calls = {}
    for r in rows:
        calls.setdefault(r["call_id"], r)
    read = repaired_facts(spark, sf_mid)
    expected = {}
    for cid, r in calls.items():
        if r["response_text"] is None:
            continue
        facts = read[cid]
        distinct = [len({f[i] for f in facts if f[i] is not None}) for i in (0, 1, 2)]
        expected[cid] = (r["filing_id"], r["call_type"], len(facts), *distinct)
    got = {r.call_id: (r.filing_id, r.call_type, r.item_count, r.unique_statements, r.unique_years, r.unique_items)
           for r in jobs.response_profile(spark, sf_mid).collect()}
    assert got == expected
