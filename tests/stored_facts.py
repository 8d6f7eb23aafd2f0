"""Facts of stored answers by call, for tests of what happens to them afterwards.

They are read with the answer operators, whose own results ``test_answers.py`` states by hand.
"""

from __future__ import annotations

import os
from collections import defaultdict

from ledgerlift.operators import answers as A

FIELDS = ("statement", "year", "item", "value", "unit")


def _by_call(rows):
    facts = defaultdict(list)
    for row in rows.select("call_id", *FIELDS).collect():
        facts[row["call_id"]].append(tuple(row[name] for name in FIELDS))
    return facts


def repaired_facts(spark, sf):
    return _by_call(A.responses_to_facts(spark.read.parquet(os.path.join(sf, "responses.parquet")), keep_errors=False))


def strict_facts(spark, sf):
    parsed = A.parse_responses(spark.read.parquet(os.path.join(sf, "responses.parquet")))
    return _by_call(A.flatten_strict(parsed).where("not rejected"))


def staged_filing_id(path):
    """``ticker/form/folder`` of a staged file; the form of an amended filing takes two folders."""
    folders = path.split("/")[:-1]
    return "/".join(folders[-4 if folders[-2] == "A" else -3:])
