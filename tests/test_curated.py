"""Curated fact merges: newest filing wins, order and repetition do not matter."""

from __future__ import annotations

from decimal import Decimal

from ledgerlift.plans.curated import CuratedFacts

SCHEMA = "ticker string, statement string, item string, year string, filing_id string, value string, unit string, amount decimal(38,6)"

# Facts made up for these tests.
OLD = [
    ("AAA", "Balance Sheet", "Cash", "2019", "AAA/10-K/1-20-1", "10", "k", Decimal(10)),
    ("AAA", "Balance Sheet", "Cash", "2018", "AAA/10-K/1-20-1", "9", "k", Decimal(9)),
    ("BBB", "Balance Sheet", "Cash", "2019", "BBB/10-K/2-99-1", "5", "k", Decimal(5)),
]
NEW = [
    ("AAA", "Balance Sheet", "Cash", "2019", "AAA/10-K/1-21-1", "11", "k", Decimal(11)),  # restated, newer filing
    ("AAA", "Balance Sheet", "Cash", "2019", "AAA/10-K/1-21-1", "x", "k", None),  # same filing, no amount: loses
    ("BBB", "Balance Sheet", "Cash", "2019", "BBB/10-K/2-00-1", "6", "k", Decimal(6)),  # year 00 is newer than 99
    ("CCC", "Income Statement", "Revenue", "2020", "CCC/10-K/3-21-1", "7", "k", Decimal(7)),
]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_newest_wins_whatever_the_order(spark, tmp_path):
    forward = CuratedFacts(spark, str(tmp_path / "a"), buckets=4)
    forward.upsert(spark.createDataFrame(OLD, SCHEMA))
    forward.upsert(spark.createDataFrame(NEW, SCHEMA))
    backward = CuratedFacts(spark, str(tmp_path / "b"), buckets=4)
    backward.upsert(spark.createDataFrame(NEW, SCHEMA))
    backward.upsert(spark.createDataFrame(OLD, SCHEMA))
    backward.upsert(spark.createDataFrame(NEW, SCHEMA))  # merging again changes nothing
    once = CuratedFacts(spark, str(tmp_path / "c"), buckets=1)
    once.upsert(spark.createDataFrame(OLD + NEW, SCHEMA))
    expected = sorted([
        ("AAA", "Balance Sheet", "Cash", "2019", "AAA/10-K/1-21-1", "11", "k", Decimal("11.000000")),
        ("AAA", "Balance Sheet", "Cash", "2018", "AAA/10-K/1-20-1", "9", "k", Decimal("9.000000")),
        ("BBB", "Balance Sheet", "Cash", "2019", "BBB/10-K/2-00-1", "6", "k", Decimal("6.000000")),
        ("CCC", "Income Statement", "Revenue", "2020", "CCC/10-K/3-21-1", "7", "k", Decimal("7.000000")),
    ])
    assert _rows(forward.read()) == expected
    assert _rows(backward.read()) == expected
    assert _rows(once.read()) == expected


def test_merge_touches_only_its_buckets(spark, tmp_path):
    table = CuratedFacts(spark, str(tmp_path / "t"), buckets=64)
    table.upsert(spark.createDataFrame(OLD, SCHEMA))
    touched = table.upsert(spark.createDataFrame(NEW[-1:], SCHEMA))
    assert len(touched) == 1
    assert len(_rows(table.read())) == 4


def test_buckets_follow_the_first_load_and_stay(spark, tmp_path):
    rows = [(f"T{k}", "Balance Sheet", "Cash", "2019", f"T{k}/10-K/1-20-1", "1", "k", Decimal(1)) for k in range(400)]
    table = CuratedFacts(spark, str(tmp_path / "t"), bucket_rows=20)
    assert table.upsert(spark.createDataFrame(rows, SCHEMA)) == list(range(20))
    again = CuratedFacts(spark, str(tmp_path / "t"))
    assert again.upsert(spark.createDataFrame(rows, SCHEMA)) == list(range(20)) and len(_rows(again.read())) == 400
