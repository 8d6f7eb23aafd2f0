"""Answer parsing, repair and flattening of made-up answers, with the expected rows written by hand."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerlift.operators import answers as A

# Made-up model answers, including malformed ones, written for these tests.
ANSWERS = {
    "nested": '{"Balance Sheet": {"2023": {"Cash": {"value": "1,200", "unit": "thousands"}}}}',
    "fenced": '```json\n{"Income Statement": {"2022": {"Revenue": {"value": 5, "unit": "millions"}}}}\n```',
    "in prose": 'Here is the data: {"Income Statement": {"2022": {"Revenue": {"value": "(45)", "unit": "USD"},}}} hope it helps',
    "records": '[{"Statement": "Balance Sheet", "Item": "Cash", "Year": "2023", "value": "10", "unit": "k"}, 1, {}]',
    "unwrapped": '{"Statement": "A", "Item": "x", "Year": "2020", "value": "1"}, {"Statement": "A", "Item": "y", "Year": "2020", "value": "2"}',
    "cut off": '[{"Statement": "A", "Item": "x", "Year": "2020", "value": "1"}, {"Statement": "A", "Item": "y", "Ye',
    "bad item": '{"Cash Flow": {"2021": {"Capex": {"value": "3", "unit": "k", "note": "restated"}, "Bad": 7}}}',
    "open brace": '{"Cash Flow": {"2021": {"Capex": {"Value": "3", "unit": "k"}}}',
    "renamed": '{"Cash Flow": {"2021": {"Capex": {"Item": "Capital spending", "Year": "2020", "value": "4"}}}}',
    "null year": '{"Cash Flow": {"2021": {"Capex": {"Year": null, "value": "6"}}}}',
    "as written": '{"A": {"2020": {"x": {"value": 1250.0, "unit": 1e3, "note": {"n": [1.50, null, "7"]}}, "y \\\\": {"value": "1e5"}, "z\\": 4": {"value": -2.5E2}}}}',
    "many digits": '[{"Item": "9, 8", "Year": 2020, "value": 1234567890123456789012345678901234567890123}]',
    "no json": "no json here at all",
    "wrapper": '{"data": [{"Statement": "A", "Item": "x", "Year": "2020", "value": "1"}]}',
    "scalar": '"just a string"',
    "empty": "",
    "blank": "   ",
    "not a number": '{"a": NaN}',
}
NAMES = list(ANSWERS)
VALID = {"as written", "many digits", "nested", "fenced", "records", "bad item", "renamed", "null year", "wrapper", "scalar"}
STAGES = dict.fromkeys(VALID, 1) | {"in prose": 2, "unwrapped": 2, "cut off": 2, "open brace": 3}
NESTED = {
    ("nested", "Balance Sheet", "2023", "Cash", "1,200", "thousands", ""),
    ("fenced", "Income Statement", "2022", "Revenue", "5", "millions", ""),
    ("in prose", "Income Statement", "2022", "Revenue", "(45)", "USD", ""),
    ("bad item", "Cash Flow", "2021", "Capex", "3", "k", 'note="restated"'),
    ("open brace", "Cash Flow", "2021", "Capex", None, "k", 'Value="3"'),
    ("renamed", "Cash Flow", "2020", "Capital spending", "4", None, ""),
    ("null year", "Cash Flow", None, "Capex", "6", None, ""),
    ("as written", "A", "2020", "x", "1250.0", "1e3", 'note={"n":[1.50,null,"7"]}'),
    ("as written", "A", "2020", "y \\", "1e5", None, ""),
    ("as written", "A", "2020", 'z": 4', "-2.5E2", None, ""),
}
RECORDS = {
    ("records", "Balance Sheet", "2023", "Cash", "10", "k", ""),
    ("many digits", None, "2020", "9, 8", "1234567890123456789012345678901234567890123", None, ""),
    ("unwrapped", "A", "2020", "x", "1", None, ""),
    ("unwrapped", "A", "2020", "y", "2", None, ""),
}


def _responses(spark):
    rows = [(i, f"T/10-K/000000000{i}-20-000001", "Q", "initial_call", text) for i, text in enumerate(ANSWERS.values())]
    return spark.createDataFrame(
        rows, "call_id bigint, filing_id string, query string, call_type string, response_text string"
    )


def _facts(rows):
    found = [
        (NAMES[r.call_id], r.statement, r.year, r.item, r.value, r.unit, ",".join(f"{k}={v}" for k, v in (r.extras or {}).items()))
        for r in rows
    ]
    assert len(found) == len(set(found))
    return set(found)


def test_strict_validity(spark):
    assert {NAMES[r.call_id] for r in A.parse_responses(_responses(spark)).collect() if r.valid} == VALID


def test_repair_stages(spark):
    got = {NAMES[r.call_id]: r for r in A.repair_responses(_responses(spark)).collect()}
    assert {name: r.stage for name, r in got.items() if r.stage is not None} == STAGES
    assert all(r.failed == (name not in STAGES) for name, r in got.items())
    assert json.loads(got["cut off"].json) == {"Statement": "A", "Item": "x", "Year": "2020", "value": "1"}
    assert [record["Item"] for record in json.loads(got["unwrapped"].json)] == ["x", "y"]


def test_lenient_flattening_skips_what_is_no_object(spark):
    assert _facts(A.flatten_lenient(A.repair_responses(_responses(spark))).collect()) == NESTED


def test_strict_flattening_rejects_whole_answers(spark):
    out = A.flatten_strict(A.parse_responses(_responses(spark))).collect()
    assert [NAMES[r.call_id] for r in out if r.rejected] == ["bad item"]
    assert _facts(r for r in out if not r.rejected) == {f for f in NESTED if f[0] in ("nested", "fenced", "renamed", "null year", "as written")}


def test_leaving_out_rejected_answers_parses_no_answer_twice(spark):
    parsed = spark.createDataFrame([(1, True, "object", ANSWERS["nested"])], "call_id bigint, valid boolean, shape string, text string")
    plan = A.flatten_strict(parsed).where("not rejected")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1


def test_facts_of_every_shape(spark):
    out = A.responses_to_facts(_responses(spark)).collect()
    assert sorted(NAMES[r.call_id] for r in out if r.error) == ["blank", "empty", "no json", "not a number", "scalar"]
    assert _facts(r for r in out if not r.error) == NESTED | RECORDS


def test_amounts_of_numbers_and_text(spark):
    out = A.responses_to_facts(_responses(spark)).where("not error").collect()
    amounts = {(NAMES[r.call_id], r.item): r.amount for r in out}
    assert (amounts["as written", "x"], amounts["as written", 'z": 4']) == (1250, -250)
    assert amounts["as written", "y \\"] is None and amounts["many digits", "9, 8"] is None
    assert (amounts["nested", "Cash"], amounts["in prose", "Revenue"], amounts["fenced", "Revenue"]) == (1200, -45, 5)


def test_no_error_rows_when_not_kept(spark):
    out = A.responses_to_facts(_responses(spark), keep_errors=False)
    assert out.where(F.col("error")).count() == 0
