"""Readers of plain files, on a folder tree and a snapshot that the test writes."""

from __future__ import annotations

import json

from ledgerlift.sources.files import read_company_snapshot, read_passage_folder


def test_passage_files_keep_their_text(spark, tmp_path):
    texts = {"a/BRK-B-10k-23.txt": "  one\r\ntwo \n", "b/deep/BRK-B-10k-23.txt": "[]", "plain.txt": "é\n\n", "b/X-10k-xx.txt": "", "c/a b+%-10k-01.txt": "x"}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    got = sorted(map(tuple, read_passage_folder(spark, str(tmp_path)).collect()), key=str)
    assert got == sorted([
        ("BRK-B-10k-23.txt", "BRK-B", "23", "  one\r\ntwo \n"), ("BRK-B-10k-23.txt", "BRK-B", "23", "[]"), ("plain.txt", None, None, "é\n\n"),
        ("X-10k-xx.txt", "X", "xx", ""), ("a b+%-10k-01.txt", "a b+%", "01", "x"),
    ], key=str)


def test_company_snapshot(spark, tmp_path):
    members = {"0": {"cik_str": 12, "ticker": " aB", "title": "É"}, "1": {"cik_str": 123456789012, "ticker": "C", "title": None}}
    (tmp_path / "tickers.json").write_text(json.dumps(members, indent=1))
    got = {tuple(r) for r in read_company_snapshot(spark, str(tmp_path / "tickers.json")).collect()}
    assert got == {("0", "0000000012", " aB", "É"), ("1", "123456789012", "C", None)}
