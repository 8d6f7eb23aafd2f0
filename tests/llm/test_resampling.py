"""Importance resampling against a plain calculation of every figure."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ledgerlift.llm import target_resampling as tr


def plain_result(docs: list[tuple], targets: list, percent: int, least_words: int) -> list[tuple]:
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def buckets(text):
        found = words(text)
        return [zlib.crc32(f.encode()) % 10000 for f in found + [f"{a} {b}" for a, b in zip(found, found[1:])]]

    corpus, target = Counter(b for _, t in docs for b in buckets(t)), Counter(b for t in targets for b in buckets(t))
    s_all, t_all = sum(corpus.values()), sum(target.values())
    rows = []
    for doc_id, text in docs:
        found = buckets(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, len(words(text))))
    order = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(order[: len(order) * percent // 100])}
    return sorted(((*r[:4], rank.get(r[0])) for r in rows), key=str)


@pytest.mark.parametrize("percent, least_words", [(25, 20), (100, 3), (0, 0), (60, 0)])
def test_figures_and_ranks_equal_a_plain_calculation(spark, percent, least_words):
    rng = random.Random(percent)
    vocabulary = ["Alpha", "beta-gamma", "É", "x1", "don't", "ß", "the", "of", "日本"]
    docs = [(k, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 60)))) for k in range(300)]
    docs += [(900, None), (901, ""), (902, " \x00\n-"), (903, "w" * 100_000)]
    targets = ["the alpha of the beta", None, "", "the alpha"]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int")
    got = tr.resample(table, spark.createDataFrame([(t,) for t in targets], "text string"), percent, least_words)
    rows = sorted(((r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in got.collect()), key=str)
    assert rows == plain_result(docs, targets, percent, least_words)


def test_ties_and_repeated_rows_take_one_rank_each(spark):
    docs = spark.createDataFrame([(k // 2, "same words here") for k in range(40)], "doc_id long, text string")
    got = tr.resample(docs, docs.limit(0), percent=50, least_words=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 21))
    assert {r["weight"] for r in got} == {got[0]["weight"]}
    assert tr.resample(docs.limit(0), docs).count() == 0
