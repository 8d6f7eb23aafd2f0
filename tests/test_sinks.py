"""Exports read back exactly: CSV keeps spaces, empty strings, nulls, quotes and newlines."""

from __future__ import annotations

from decimal import Decimal

from ledgerlift import sinks


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Values made up for this test.
    rows = [
        (" SPACED ", "", None, Decimal("1.500000"), {"note": "restated"}),
        ('say "hi"', "a,b", "line\nbreak", None, None),
        ("\\N", " ", "x", Decimal("-2.000000"), {}),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, amount decimal(38,6), extras map<string,string>")
    back = sinks.write_csv_and_read_back(spark, df, str(tmp_path / "csv"))
    got = sorted(map(tuple, back.collect()), key=repr)
    expected = sorted([
        (" SPACED ", "", None, Decimal("1.500000"), '{"note":"restated"}'),
        ('say "hi"', "a,b", "line\nbreak", None, None),
        (None, " ", "x", Decimal("-2.000000"), "{}"),  # a value equal to the null token reads as null
    ], key=repr)
    assert got == expected


def test_raw_filings_keep_two_digit_years(spark, tmp_path):
    df = spark.createDataFrame([("p", "10-K", "03", "text")], "path string, form_type string, year string, content string")
    sinks.write_raw_filings(df, str(tmp_path / "raw"))
    back = sinks.read_parquet(spark, str(tmp_path / "raw"), df.schema)
    assert back.collect()[0].year == "03"
