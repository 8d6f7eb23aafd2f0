"""Personal data against a plain reading of the usual forms, and on spans in other forms.

All addresses, numbers and texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from ledgerlift.llm import personal_data as pii

USUAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def card_number(rng: random.Random, form: str = "%s%s%s%s") -> str:
    body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    number = next(body + d for d in "0123456789" if plain_luhn(body + d))
    return form % tuple(number[k : k + 4] for k in range(0, 16, 4))


def plain_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for kind, (name, pattern) in enumerate(USUAL.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if name == "ip" else False,
                "card": 14 <= len(digits) <= 19 and plain_luhn(digits), "phone": 10 <= len(digits) <= 15,
            }[name]
            if good:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_usual_forms_equal_a_plain_reading():
    rng = random.Random(4)
    odd = ["a@b.c%d@e.f", "1.2.3.4.5.6.7.8", "@x.y", "é@x.fr", "+1 (416) 555-4060", "999.1.1.1", "00001.2.3.004", "+123", "x@y", "a@b.c@d.e.f"]
    for _ in range(3000):
        text = "".join(rng.choice(["a", "7", "12", ".", "@", "-", "+", " ", "(", ")", "%", "ß", "4111 1111 1111 1111", rng.choice(odd)]) for _ in range(14))
        assert pii.usual_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    long = "a" * 300_000
    assert pii.usual_spans(long + "@b " + "1" * 300_000 + " +" + "(" * 300_000) == []
    assert pii.proposed_spans(long + " @ " + "7" * 300_000, []) == []


def made_up_documents(count: int) -> tuple[list[tuple[int, str]], dict[int, bool]]:
    """Documents with one phone or card number in a loose form (true) or an order number or date (false)."""
    rng, rows, truth = random.Random(9), [], {}
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    for k in range(count):
        personal = k % 2 == 0
        if personal:
            text = rng.choice([
                f"please call ({digits(3)}) {digits(3)}-{digits(4)} today", f"tel {digits(3)}-{digits(3)}-{digits(4)} until five",
                f"the card {card_number(rng, '%s/%s/%s/%s')} was used", f"write to jo{k} (at) mail (dot) com soon",
            ])
        else:
            text = rng.choice([
                f"order {digits(3)}-{digits(2)}-{digits(2)} was sent", f"date 20{rng.randint(10, 24)}-{rng.randint(10, 12)}-{rng.randint(10, 28)} it was",
                f"serial {digits(4)} {digits(4)} {digits(4)} {digits(2)} of the machine",
            ])
        rows.append((k, text))
        truth[k] = personal
    return rows, truth


def test_proposals_are_told_apart_without_labels(spark):
    rows, _ = made_up_documents(600)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classifier = pii.learn_spans(pii.find_spans(docs))
    unseen, truth = made_up_documents(900)
    unseen, truth = unseen[600:], {k: v for k, v in truth.items() if k >= 600}
    got = pii.detect_personal_data(spark.createDataFrame(unseen, "doc_id long, text string"), classifier).collect()
    right = sum((row["n_added"] > 0) == truth[row["doc_id"]] for row in got)
    assert len(got) == 300 and right >= 280


def test_reliable_labelers_are_recognised():
    rng = np.random.default_rng(2)
    truth = rng.random(4000) < 0.4
    accuracy = [0.95, 0.9, 0.9, 0.85, 0.55, 0.55]
    votes = np.column_stack([np.where(rng.random(4000) < a, truth, ~truth) for a in accuracy]).astype(int) * 2
    codes, place, times = np.unique((votes * 3 ** np.arange(6)).sum(axis=1), return_inverse=True, return_counts=True)
    likely, reliability = pii.vote_likelihoods(codes, times)
    assert ((likely[place] > 0.5) == truth).mean() > 0.94
    assert reliability[1, 0, 2] > reliability[1, 4, 2] + 0.2


def test_every_row_has_a_result(spark):
    text = "Mail a.b@mail.example.com or +1 (416) 555-4060, 10.0.0.1; card 4111-1111-1111-1111."
    rows = [(1, text, "x"), (1, text, "x"), (2, None, None), (3, "", "y"), (None, "no data", "z"), (4, "é" * 50_000 + " " + text, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = pii.detect_personal_data(docs).orderBy("doc_id").collect()
    assert [row["doc_id"] for row in got] == [None, 1, 1, 2, 3, 4] and got[1] == got[2]
    assert [got[1][f"n_{k}"] for k in pii.KINDS] == [1, 1, 1, 1]
    expected = ",".join(f"{pii.KINDS[kind]}:{first}:{end}" for first, kind, end in plain_spans(text))
    assert got[1]["spans"] == expected and got[1]["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
    assert got[3]["spans"] == "" and got[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert got[5]["spans"].startswith("email:50006:")
    assert pii.detect_personal_data(docs.limit(0)).count() == 0
